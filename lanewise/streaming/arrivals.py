"""Helpers for reading file streams and starting checkpointed streaming queries.

A job's folder holds its ``table`` and its ``checkpoint``. No job sets a watermark: volumes and
duplicates can arrive weeks late, and late data must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewise.sources.csv_files import READ_OPTIONS
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.stores import KeyedTable

# Split a large backlog into several micro-batches, so that an interruption loses only one of them.
BYTES_PER_BATCH = 1 << 40
_CSV_OPTIONS = {**READ_OPTIONS, "enforceSchema": False}
FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", _CSV_OPTIONS),
    "multi_line_csv": ("csv", {**_CSV_OPTIONS, "multiLine": True}),
}


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files that arrive anywhere under ``input_dir``, using the schema of ``table``.

    A stream cannot inspect files in advance. Large ``csv`` files are split across many
    tasks, so files with line breaks in quoted fields must be declared as ``multi_line_csv``.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    source, options = FORMATS[file_format]
    reader = spark.readStream.format(source).schema(TABLE_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH, **options
    ).load(input_dir)


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval. Without one, process the available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, str], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch(changed_rows, label)`` per micro-batch; a replay keeps its label."""
    writer = stream.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(
            lambda batch_df, batch_id: merge_batch(batch_df, f"batch-{batch_id}")
        ),
        folder,
        every,
    )


def upsert_changes(table: KeyedTable, changes: DataFrame, label: str) -> None:
    """Upsert the changed rows of a streaming aggregation.

    A batch committed to the table just before an interruption is replayed on restart. It must still
    be fully evaluated, because that is what updates the query's state store.
    """
    if table.has(label):
        changes.write.format("noop").mode("append").save()
    else:
        table.upsert(changes, label)
