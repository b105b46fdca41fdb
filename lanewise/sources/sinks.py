"""Writers for job outputs. Each output has its own path in the job's folder and is replaced on rerun."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.sources.csv_files import DIALECT
from lanewise.sources.files import archive_existing_output

_CSV_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def safe_folder_name(value: Column) -> Column:
    """Return ``value`` if it is a safe folder name on any file system, otherwise a name based on its MD5 hash."""
    return F.when(value.rlike(r"^[a-z0-9_-]{1,80}\z"), value).otherwise(
        F.concat(F.lit("md5."), F.md5(value))
    )


def partition_column_name(column: str) -> str:
    """Return the name of the partition column derived from ``column``."""
    return f"by_{column}"


def partitioned_writer(
    frame: DataFrame, column: str, gather: bool = True
) -> DataFrameWriter:
    """Return a writer with one partition per value of ``column``, keeping the original column in the data files.

    ``gather`` rebalances by partition key to avoid small files, while still splitting skewed keys across tasks.
    Low-cardinality columns can skip that shuffle.
    """
    partition_column = partition_column_name(column)
    keyed_df = frame.withColumn(partition_column, safe_folder_name(F.col(column)))
    return (
        keyed_df.hint("rebalance", partition_column) if gather else keyed_df
    ).write.partitionBy(partition_column)


def write_csv(
    frame: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str | Column] = (),
    per: str | None = None,
    decimals: Mapping[str, int] | None = None,
) -> str:
    """Write ``<folder>/<name>.csv`` as part files with headers and return its path.

    ``order_by`` sorts rows globally across the part files in file name order; ``per`` partitions the output by that
    column instead. ``decimals`` maps columns to the decimal places to round to. Arrays are serialized as JSON.
    """
    formatted_columns = {
        column: F.bround(column, scale) for column, scale in (decimals or {}).items()
    }
    formatted_columns |= {
        field.name: F.to_json(field.name)
        for field in frame.schema
        if isinstance(field.dataType, ArrayType)
    }
    output_df = (frame.orderBy(*order_by) if order_by else frame).withColumns(
        formatted_columns
    )
    path = archive_existing_output(frame.sparkSession, f"{folder}/{name}.csv")
    (
        partitioned_writer(output_df, per, gather=False) if per else output_df.write
    ).options(**_CSV_OPTIONS).csv(path)
    return path


def write_json(frame: DataFrame, folder: str, name: str) -> str:
    """Write ``<folder>/<name>.json`` with one JSON record per line and return its path."""
    path = archive_existing_output(frame.sparkSession, f"{folder}/{name}.json")
    frame.write.json(path)
    return path


def write_parquet(
    frame: DataFrame, folder: str, name: str, per: str, gather: bool = True
) -> str:
    """Write ``<folder>/<name>.parquet`` partitioned by ``per`` (see ``partitioned_writer``) and return its path."""
    path = archive_existing_output(frame.sparkSession, f"{folder}/{name}.parquet")
    partitioned_writer(frame, per, gather).parquet(path)
    return path
