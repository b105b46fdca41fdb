"""Evaluate a model across multiple context lengths and all horizons from a fixed cutoff."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.forecasting.batch import (
    WINDOW_FIELDS,
    Batch,
    Model,
    iter_batches,
    field_to_matrix,
)
from lanewise.forecasting.models import nanmean_or_zero
from lanewise.functions.arrays import tail
from lanewise.operators.accuracy import MIN_MASE_SCALE, MIN_SMAPE_DENOMINATOR
from lanewise.runtime import estimate_task_count
from lanewise.sources.schemas import METRICS

LENGTHS_PER_BLOCK, HORIZONS_PER_BLOCK = 25, 16
# Maps a batch and its actuals to the scored horizons and the means of ``_compute_error_terms`` per series and horizon.
_Scorer = Callable[[Batch, np.ndarray], tuple[np.ndarray, np.ndarray]]
_SUM_COLUMNS = ("n_series", "n_scaled", *METRICS)
_PARTIAL_SUMS_SCHEMA = f"dataset string, context_len int, horizon int, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"


def sweep_scores(
    windows: DataFrame, predict: Model, lengths: Sequence[int]
) -> DataFrame:
    """Compute ``accuracy.mean_scores`` per dataset, context length and horizon, over windows with enough context.

    The model runs once per context length, and each horizon is scored on a prefix of that forecast.
    """
    work_items = windows.selectExpr("*", "0 AS length_block")

    def score(batch: Batch, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            batch.steps,
            _compute_error_terms(actual, predict(batch)).cumsum(axis=2) / batch.steps,
        )

    return _mean_scores(work_items, [sorted(set(lengths))], score)


def reforecast_scores(
    windows: DataFrame, predict: Model, lengths: Sequence[int]
) -> DataFrame:
    """Like ``sweep_scores``, but rerun the model for each horizon with only that many target dates.

    The cost is quadratic in a window's horizon, so the work is split into blocks of context lengths
    and horizons. Each block becomes a row with only the values it needs, which any task can process.
    """
    sorted_lengths = sorted(set(lengths))
    length_blocks = [
        sorted_lengths[start : start + LENGTHS_PER_BLOCK]
        for start in range(0, len(sorted_lengths), LENGTHS_PER_BLOCK)
    ]
    bounds_sql = ", ".join(
        f"struct({block[0]} AS shortest, {block[-1]} AS longest)"
        for block in length_blocks
    )
    work_items = (
        windows.selectExpr(
            "*", f"posexplode(array({bounds_sql})) AS (length_block, lengths)"
        )
        .filter("context_len >= lengths.shortest")
        .selectExpr(
            "*", f"explode(sequence(0, horizon - 1, {HORIZONS_PER_BLOCK})) AS n_earlier"
        )
        .withColumn(
            "horizon", F.expr(f"least(horizon, n_earlier + {HORIZONS_PER_BLOCK})")
        )
        .withColumns(
            {
                "holdout_values": F.expr("slice(holdout_values, 1, horizon)"),
                "context_values": tail(
                    F.col("context_values"), F.col("lengths.longest")
                ),
                "context_offset": F.expr(
                    "context_offset + greatest(context_len - lengths.longest, 0)"
                ),
            }
        )
    )

    def score(batch: Batch, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        horizons = batch.steps[
            (len(batch.steps) - 1) // HORIZONS_PER_BLOCK * HORIZONS_PER_BLOCK :
        ]
        terms_by_horizon = (
            _compute_error_terms(
                actual[:, :n], predict(batch._replace(steps=batch.steps[:n]))
            )
            for n in horizons
        )
        return horizons, np.stack(
            [terms.mean(axis=2) for terms in terms_by_horizon], axis=2
        )

    # Range partitioning co-locates a block's rows for batching and pre-aggregation, but still splits a skewed block.
    block_key = F.xxhash64("dataset", "length_block", "horizon")
    return _mean_scores(
        work_items.repartitionByRange(
            2 * estimate_task_count(windows), block_key, "series_id"
        ),
        length_blocks,
        score,
    )


def _mean_scores(
    work_items: DataFrame, length_blocks: Sequence[Sequence[int]], score: _Scorer
) -> DataFrame:
    """Score each row at the lengths in its ``length_block``. Rows go to Python once; only partial sums come back."""

    def aggregate_block(
        windows: pa.StructArray, lengths: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        context_lens = windows.field("context_len").to_numpy()
        datasets = windows.field("dataset").dictionary_encode(null_encoding="encode")
        for rows, batch in iter_batches(windows):
            actual = field_to_matrix(windows, "holdout_values", rows)
            partial_sums = []
            for length in (
                length for length in lengths if length <= context_lens[rows].max()
            ):
                has_enough_context = context_lens[rows] >= length
                truncated_batch = batch.cut(has_enough_context, length)
                horizons, mean_terms = score(
                    truncated_batch, actual[has_enough_context]
                )
                dataset_codes, group_indices = np.unique_inverse(
                    datasets.indices.to_numpy()[rows[has_enough_context]]
                )
                sums = np.zeros((len(dataset_codes), len(horizons), len(_SUM_COLUMNS)))
                np.add.at(
                    sums,
                    group_indices,
                    _compute_metric_contributions(truncated_batch, *mean_terms),
                )
                keys = np.meshgrid(dataset_codes, length, horizons, indexing="ij")
                partial_sums.append(
                    np.column_stack(
                        [
                            *(key.ravel() for key in keys),
                            sums.reshape(-1, len(_SUM_COLUMNS)),
                        ]
                    )
                )
            if partial_sums:
                columns = np.concatenate(partial_sums).T
                dataset_column, *length_columns = columns[:3].astype(np.int32)
                names = ["dataset", "context_len", "horizon", *_SUM_COLUMNS]
                yield pa.record_batch(
                    [
                        datasets.dictionary.take(dataset_column),
                        *length_columns,
                        *columns[3:],
                    ],
                    names=names,
                )

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in map(pa.RecordBatch.to_struct_array, record_batches):
            block_ids = windows.field("length_block").to_numpy()
            for block_id in np.unique(block_ids):
                yield from aggregate_block(
                    windows.filter(block_ids == block_id), length_blocks[block_id]
                )

    inputs = work_items.select(
        "dataset",
        "length_block",
        "context_len",
        "context_values",
        "holdout_values",
        *WINDOW_FIELDS,
    )
    count_columns = {
        name: "n_scaled" if name == "mase" else "n_series" for name in METRICS
    }
    mean_aggs = (
        F.expr(f"try_divide(sum({name}), sum({count_column})) AS {name}")
        for name, count_column in count_columns.items()
    )
    grouped = inputs.mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA).groupBy(
        "dataset", "context_len", "horizon"
    )
    return grouped.agg(F.expr("bigint(sum(n_series)) AS n_series"), *mean_aggs)


def _compute_error_terms(actual: np.ndarray, forecast: np.ndarray) -> np.ndarray:
    """Compute the absolute, squared and symmetric errors per series and step."""
    error = np.abs(actual - forecast)
    denominator = np.abs(actual) + np.abs(forecast)
    return np.stack(
        [
            error,
            error * error,
            error / np.where(denominator < MIN_SMAPE_DENOMINATOR, np.inf, denominator),
        ]
    )


def _compute_metric_contributions(
    batch: Batch, mae: np.ndarray, mse: np.ndarray, smape: np.ndarray
) -> np.ndarray:
    """Compute each series' contribution to ``_SUM_COLUMNS`` for each horizon."""
    scale = nanmean_or_zero(
        np.abs(batch.history[:, batch.season :] - batch.history[:, : -batch.season])
    )
    has_valid_scale = scale >= MIN_MASE_SCALE
    mase = mae / np.where(has_valid_scale, scale, np.inf)
    return np.dstack(
        np.broadcast_arrays(1.0, has_valid_scale, mase, mae, np.sqrt(mse), smape)
    )
