"""Distributed matrix sums over a DataFrame, such as the cross products used in regression or covariance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ROW_SCHEMA = "row bigint, cells binary"


def sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the sum of ``matrix_fn(batch)`` over all batches of ``df``, or zeros if it is empty.

    Each task computes a partial sum. The partial sums are repartitioned by matrix row index and
    aggregated incrementally, so the driver collects only one matrix regardless of the number of tasks.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _pack_rows(
            dict(enumerate(sum(map(matrix_fn, batches), np.zeros(shape))))
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _pack_rows(_sum_rows(batches))

    rows_df = (
        df.mapInArrow(compute_partial_sum, _ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(merge_partial_sums, _ROW_SCHEMA)
    )
    total = np.zeros(shape)
    for row_index, cells in _sum_rows(rows_df.toArrow().to_batches()).items():
        total[row_index] = cells
    return total


def _pack_rows(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            {"row": list(rows), "cells": [cells.tobytes() for cells in rows.values()]}
        )


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(float)
    for batch in batches:
        for row_index, cells in zip(
            batch["row"].to_pylist(), batch["cells"].to_pylist()
        ):
            sums[row_index] += np.frombuffer(cells)
    return sums
