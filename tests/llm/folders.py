"""Corpus folders for the tests."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from lanewise.llm.tables import TABLES
from tests.support import arrow_table, data_folder


def write_corpus(folder: Path, **tables: list) -> str:
    """Write a corpus folder with the given rows in the named tables, leaving all other tables empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sample_table(name: str) -> pd.DataFrame:
    table = pd.read_parquet(f"{data_folder('sf0.01')}/{name}.parquet")
    return table.set_index(table.columns[0])
