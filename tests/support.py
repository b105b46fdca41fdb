"""Shared test helpers."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.sources.schemas import TABLE_SCHEMAS

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "0",
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: str | StructType, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_frame(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_shuffled_copy(source_dir: str, output_dir: Path, *table_names: str) -> str:
    """Copy each named table into three part files in random row order and return the directory."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def run_jobs_concurrently(
    request, run_job: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``run_job(job)`` for each distinct ``job`` parameter of the module's selected tests.

    Query planning dominates the runtime on small tables, so running a few jobs concurrently is much faster.
    """
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "job" in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the selected columns from left to right with nulls first."""
    selected_columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]


def count_nonempty_partitions(df: DataFrame) -> int:
    """Count the partitions that contain at least one row."""
    return df.selectExpr("spark_partition_id()").distinct().count()


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    return Counter(map(repr, left_df.collect())) == Counter(
        map(repr, right_df.collect())
    )


def read_written_csv(path: Path | str) -> list[dict]:
    """Read records from CSV part files in path order, without using Spark."""
    records = []
    for part_path in sorted(Path(path).rglob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB result, ignoring row order."""
    assert_close(df.toArrow(), run_sql(sql, data_dir))


def assert_close(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(),
            expected.value_lengths(),
            err_msg=f"lengths of {name}",
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)
