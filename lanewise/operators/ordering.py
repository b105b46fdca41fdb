"""Row numbering, replication and sampling without shuffling a table into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.runtime import materialize, estimate_task_count

CHUNK_ROWS = 100_000
_REPEAT_SKEW_THRESHOLD = 100
# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a zero-based global row number. ``order_by`` must have no ties.

    Each task sorts and numbers one range partition, offset by the row count of the preceding partitions.
    """
    partitioned, partition_id = _range_partition_with_ids(df, order_by, name)
    return partitioned.withColumn(
        name,
        _partition_offset(partitioned, partition_id, F.count("*"))
        + F.col(name) % (1 << _ROW_OFFSET_BITS),
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], value_col: str, name: str
) -> DataFrame:
    """Add the exclusive running total of the integer ``value_col``, partitioned as in ``with_global_row_number``."""
    partitioned, partition_id = _range_partition_with_ids(df, order_by, name)
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy(name)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(value_col).over(running_window) - F.col(value_col)
    return partitioned.withColumn(
        name,
        _partition_offset(partitioned, partition_id, F.sum(value_col)) + local_total,
    )


def _range_partition_with_ids(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> tuple[DataFrame, Column]:
    """Return the sorted, materialized rows with increasing IDs in ``name``, and their partition ID expression."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    return partitioned, F.shiftright(name, _ROW_OFFSET_BITS).cast("int")


def _partition_offset(
    partitioned: DataFrame, partition_id: Column, total: Column
) -> Column:
    """Return the sum of ``total`` over the preceding partitions. Collects one value per partition to the driver."""
    totals = dict(partitioned.groupBy(partition_id).agg(total).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.get(F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id)


def split_into_chunks(
    df: DataFrame, count: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per chunk of its ``count`` copies, with the chunk's offset in ``chunk_start``.

    Pass the columns that identify a row as ``spread_by`` to repartition the chunks across the cluster.
    """
    starts = f"sequence(0, {count} - 1, {CHUNK_ROWS})"
    chunks = df.filter(f"{count} > 0").selectExpr(
        "*", f"explode({starts}) AS chunk_start"
    )
    return (
        chunks.repartition(estimate_task_count(df), *spread_by, "chunk_start")
        if spread_by
        else chunks
    )


def expand_chunks(chunks: DataFrame, count: str, name: str) -> DataFrame:
    """Explode the output of ``split_into_chunks`` into one row per copy, with a zero-based index in ``name``."""
    chunk_end = f"chunk_start + least({CHUNK_ROWS}, {count} - chunk_start) - 1"
    return chunks.selectExpr(
        "*", f"explode(sequence(chunk_start, {chunk_end})) AS {name}"
    )


def repeat_rows(
    df: DataFrame, count: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``count`` times, in chunks to bound memory use."""
    return expand_chunks(split_into_chunks(df, count, spread_by), count, name).drop(
        "chunk_start"
    )


def materialize_and_repeat(df: DataFrame, count: str) -> DataFrame:
    """Materialize the rows, then repeat each ``count`` times. Repartitions to avoid skew if any count is large."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.max(count).alias("most")))
    spread_by = (
        materialized.columns
        if (observation.get["most"] or 0) > _REPEAT_SKEW_THRESHOLD
        else ()
    )
    return repeat_rows(materialized, count, "copy_no", spread_by).drop(count, "copy_no")


def sample_rows(
    df: DataFrame,
    size: int,
    identity: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows of a smaller table, regardless of row order.

    Duplicates are sampled independently. Each row gets a random sort key from its ``identity`` columns and
    the lowest keys are selected. A pre-filter keeps slightly more than ``size`` rows, so the sort stays small.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("copies"))
    random_key = Draws(seed, *(identity or columns), "copy_no").unit("sample")
    keyed_rows = repeat_rows(
        row_counts, "copies", "copy_no", spread_by=columns
    ).withColumn("ticket", random_key)
    fraction = (size + 6 * math.sqrt(size) + 10) / n_rows
    while (
        candidates := materialize(keyed_rows.filter(F.col("ticket") < fraction))
    ).count() < size:
        fraction *= 2
    return candidates.orderBy("ticket", *columns).limit(size).select(*columns)
