"""Aggregate corpus-wide counts into a fixed-size table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.texts import SLICE_BYTES, TextBatch, iter_text_slices

_BLOCK_CELLS = 1 << 14
_TASKS_PER_SUM = 1024
_BLOCK_SCHEMA = "block bigint, counts binary"


def aggregate_counts(
    texts_df: DataFrame,
    count_fn: Callable[[TextBatch, np.ndarray], None],
    n_cells: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum the counts that ``count_fn(texts, table)`` adds in place, over a single-column DataFrame of texts.

    Each task builds a local table. The table blocks are merged by a streaming two-level tree aggregation,
    which limits fan-in per task. Only ``n_cells`` values are collected, regardless of corpus size.
    """
    n_blocks = -(-n_cells // _BLOCK_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n_blocks, _BLOCK_CELLS), np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch.column(0), slice_bytes):
                count_fn(text_slice, table.ravel()[:n_cells])
        return _pack_blocks(enumerate(table))

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for block_id, counts in _unpack_blocks(batches):
            totals[block_id] += counts
        return _pack_blocks(totals.items())

    blocks_df = texts_df.mapInArrow(count_partition, _BLOCK_SCHEMA)
    for partition_keys in (
        ["block", F.expr(f"spark_partition_id() DIV {_TASKS_PER_SUM}")],
        ["block"],
    ):
        blocks_df = blocks_df.repartition(*partition_keys).mapInArrow(
            sum_blocks, _BLOCK_SCHEMA
        )
    total = np.zeros((n_blocks, _BLOCK_CELLS), np.int64)
    for block_id, counts in _unpack_blocks(blocks_df.toArrow().to_batches()):
        total[block_id] = counts
    return total.ravel()[:n_cells]


def _pack_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Serialise each non-zero block using the smallest integer dtype that fits its counts."""
    for block_id, counts in blocks:
        if max_count := counts.max():
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "counts": [counts.astype(np.min_scalar_type(max_count)).tobytes()],
                }
            )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            buffer = counts.as_buffer()
            yield block_id, np.frombuffer(
                buffer, f"<u{len(buffer) // _BLOCK_CELLS}"
            ).astype(np.int64)
