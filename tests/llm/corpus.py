"""Synthetic texts for the corpus tests, and edge-case rows that every operator must handle."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_frame

_SYLLABLES = "an ba ce de el fo ga hi ja ko la me ne or pa qu ra se ti un ve wa".split()
VOCABULARY = [prefix + suffix for prefix in _SYLLABLES for suffix in ("", *_SYLLABLES)]
# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = "id key row node digest size identity copies ids words score count pii toxicity anomaly salt value".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, skewed towards the start of the vocabulary."""
    rng = np.random.default_rng(seed)
    words = [VOCABULARY[int(len(VOCABULARY) * draw**2)] for draw in rng.random(n_words)]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCS = [
    (9001, None, None),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b", "odd"),
    (9004, "word", None),
    (9005, "É\x00😀 中文 ǅ x\n\nİ ß <|endoftext|>  it's 'll\n 12345  \n", "odd"),
    (9006, prose(9006, 250_000), "odd"),
    (9007, "a" * 200_000, "odd"),
    *[(9008, prose(9008), "odd")] * 2,
    (None, prose(9009), "odd"),
]


def documents(
    spark: SparkSession, rows: list[tuple], add_colliding_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from rows of ID, text and optional source, with extra columns to expose name collisions."""
    docs = make_frame(
        spark, "doc_id bigint, text string, source string", rows
    ).coalesce(3)
    return docs.withColumns(
        {
            name: F.lit("theirs")
            for name in COLLIDING_COLUMN_NAMES
            if add_colliding_columns
        }
    )


def make_doc_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "made up") for doc_id, text in enumerate(texts)]


def by_id(row: tuple) -> tuple:
    """Return a sort key on the first column, with nulls first as in ``collect_sorted_rows``."""
    return row[0] is not None, row[0]
