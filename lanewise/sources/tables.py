"""Readers for the input tables in a data folder, stored as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.runtime import run_concurrently, create_scratch_folder
from lanewise.sources import files
from lanewise.sources.csv_files import read_csv
from lanewise.sources.schemas import LINE_NUMBER, TABLE_SCHEMAS

# Below this many bytes per core, Spark scans a table with fewer than half of the cores.
_SMALL_BYTES_PER_CORE = 2 << 20
# Each row of these tables holds a whole series and costs hundreds of times more to process than a plain row.
_PACKED_TABLES = ("series_records",)
PACKED_BYTES_PER_TASK = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the known tables with its declared schema, preferring Parquet to CSV.

    Set ``spread`` for jobs with expensive per-row work, to repartition a small table across all
    cores. A large table already scans in parallel and is not shuffled, unless it holds packed series.
    """
    schema = TABLE_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        df = read_parquet(spark, path, schema)
    else:
        path = f"{data_dir}/{name}.csv"
        df = read_csv(
            spark,
            path,
            schema,
            order_as=LINE_NUMBER if LINE_NUMBER in schema.names else None,
        )
    if not spread:
        return df
    return (
        _repartition_by_size(df, path)
        if name in _PACKED_TABLES
        else repartition_if_small(df, path)
    )


def stage_csv_as_parquet(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> str:
    """Stage CSV tables as Parquet for repeated scans. Return the new folder, or ``data_dir`` if any is already Parquet."""
    if any(files.exists(spark, f"{data_dir}/{name}.parquet") for name in names):
        return data_dir
    staging_dir = create_scratch_folder(spark)

    def convert(name: str) -> None:
        read_table(spark, data_dir, name).write.parquet(f"{staging_dir}/{name}.parquet")

    run_concurrently(spark, *(partial(convert, name) for name in names))
    return staging_dir


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the declared columns, raising an error for missing ones that Spark would silently read as null."""
    df = spark.read.schema(schema).parquet(path)
    file_columns = {name.lower() for name in _read_column_names(spark, path)}
    if missing_columns := [
        name for name in df.columns if name.lower() not in file_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names from the first file's footer and partition path, without running a Spark job."""
    first_file = files.first_file(spark, path)
    if first_file is None:
        raise FileNotFoundError(f"No Parquet file in {path}")
    _, hadoop_path = files.resolve_hadoop_path(spark, first_file)
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        names = [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]
    return names + [
        folder.partition("=")[0]
        for folder in first_file.split("/")[:-1]
        if "=" in folder
    ]


def _repartition_by_size(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` into partitions of bounded size, with the same number per core.

    A scan cannot split a row group, so most of even a large table may end up in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(
        -files.size_in_bytes(df.sparkSession, path) // (cores * PACKED_BYTES_PER_TASK)
    )
    return df.repartition(cores * max(tasks_per_core, 1))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path`` across all cores, unless it is large enough to scan in parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(df.sparkSession, path) < cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df
