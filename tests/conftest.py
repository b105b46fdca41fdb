from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lanewise.session import get_session
from lanewise.sources.schemas import TABLE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import arrow_table, data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            # DST skips midnight in this zone in some years; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
        },
    )


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Create a data folder of the shared tables at scale factor 0.01, with handwritten edge-case rows appended."""
    folder = tmp_path_factory.mktemp("tables")
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = arrow_table(schema, EDGE_CASE_ROWS[name])
        sample = pq.read_table(f"{data_folder('sf0.01')}/{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
