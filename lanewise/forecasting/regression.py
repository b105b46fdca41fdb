"""Ridge regression forecaster using scale-invariant level, trend and seasonality features.

Each context is scaled independently, so one model handles series of any magnitude, including unseen
ones. Fitting needs only sums of cross products, which tasks pre-aggregate before the shuffle. The solver
thus receives 66 numbers per model regardless of data volume or skew, even with a third of the data in one dataset.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lanewise.forecasting.batch import (
    WINDOW_FIELDS,
    Batch,
    Model,
    iter_batches,
    map_batches,
    field_to_matrix,
    compute_scale,
)
from lanewise.forecasting.scoring import make_model_forecaster, wrap_model
from lanewise.forecasting.signals import SIGNALS, compute_level_and_signals
from lanewise.forecasting.tiling import RECORD_FIELDS, tile, filter_tileable_records
from lanewise.operators.scaling import SCALERS
from lanewise.runtime import with_columns_evaluated_once
from lanewise.sources import files

LOSSES = ("mse", "mae")
# The ridge penalty is a fraction of each signal's sum of squares, plus a constant.
RELATIVE_PENALTY = 1e-3
ABSOLUTE_PENALTY = 1e-2
# With MAE loss, errors below this fraction of the range all get the same sample weight.
_MIN_ERROR = 0.05
# The moments are the upper triangle of the cross-product matrix of the signals and the target.
_TRIU_INDICES = np.triu_indices(len(SIGNALS) + 1)


def _predict(weights: np.ndarray, batch: Batch) -> np.ndarray:
    level, signals = compute_level_and_signals(batch)
    return level + (signals * weights[:, None]).sum(axis=2)


def _compute_moments(
    batch: Batch,
    actual: np.ndarray,
    use_running_mean: np.ndarray,
    regression: Regression,
    loss: str,
) -> np.ndarray:
    """Compute each window's weighted cross products of signals and target, summed over non-missing steps.

    Targets far outside their context's range are down-weighted so that a few outliers cannot dominate
    the fit. With MAE loss, each step is weighted by the inverse of its error under the current ``regression``.
    """
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        center, spread = compute_scale(batch.history, regression.scaler)
        level, signals = compute_level_and_signals(
            batch._replace(history=(batch.history - center) / spread)
        )
        terms = np.dstack([signals, (actual - center) / spread - level])
        terms[use_running_mean] = (
            terms[use_running_mean].cumsum(axis=1) / batch.steps[:, None]
        )
        if loss == "mse":
            sample_weights = 1 / (terms[..., -1] ** 2).clip(min=1)
        else:
            sample_weights = 1 / np.abs(terms @ [*_solve(regression.moments), -1]).clip(
                min=_MIN_ERROR
            )
        terms *= np.sqrt(sample_weights)[..., None]
        terms[~np.isfinite(terms).all(axis=2)] = 0
        return np.nan_to_num(terms.mT @ terms, posinf=0, neginf=0)[
            :, _TRIU_INDICES[0], _TRIU_INDICES[1]
        ]


def sum_moments(
    examples: DataFrame,
    regression: Regression,
    loss: str = "mse",
    by: str | None = None,
) -> DataFrame:
    """Sum ``moment`` per ``group`` and ``cell``, where groups come from the string column ``by``.

    Examples are either records or windows. Records are tiled inside the Spark task so that each is sent
    to Python only once. Windows need a ``task`` column, where 1 makes the holdout's running means the target.
    """
    is_record_input = "target_values" in examples.columns
    if is_record_input:
        examples = filter_tileable_records(examples)
        fields = RECORD_FIELDS
    else:
        fields = ("task", "context_values", "holdout_values", *WINDOW_FIELDS)

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            windows = (
                tile(record_batch) if is_record_input else record_batch
            ).to_struct_array()
            groups = windows.field("group").dictionary_encode(null_encoding="encode")
            use_running_mean = (
                np.zeros(len(windows), bool)
                if is_record_input
                else windows.field("task").to_numpy() == 1
            )
            sums = np.zeros((len(groups.dictionary), len(_TRIU_INDICES[0])))
            for rows, batch in iter_batches(windows):
                if (has_history := np.isfinite(batch.history).any(axis=1)).any():
                    rows = rows[has_history]
                    batch = batch.cut(has_history, batch.history.shape[1])
                    moments = _compute_moments(
                        batch,
                        field_to_matrix(windows, "holdout_values", rows),
                        use_running_mean[rows],
                        regression,
                        loss,
                    )
                    np.add.at(sums, groups.indices.to_numpy()[rows], moments)
            group_indices, cell_indices = np.indices(sums.shape, np.int32).reshape(
                2, -1
            )
            yield pa.record_batch(
                {
                    "group": groups.dictionary.take(group_indices),
                    "cell": cell_indices,
                    "moment": sums.ravel(),
                }
            )

    group_col = (F.col(by) if by else F.lit("")).alias("group")
    inputs = examples.select(group_col, *fields)
    partial_sums = inputs.mapInArrow(
        compute_partial_sums, "group string, cell int, moment double"
    )
    return partial_sums.groupBy("group", "cell").agg(F.sum("moment").alias("moment"))


def _solve(moments: Sequence[float]) -> list[float]:
    cross_products = np.zeros((len(SIGNALS) + 1,) * 2)
    cross_products[_TRIU_INDICES] = cross_products.T[_TRIU_INDICES] = moments
    gram = cross_products[:-1, :-1]
    penalty = np.diag(RELATIVE_PENALTY * gram.diagonal() + ABSOLUTE_PENALTY)
    # Round to make refits reproducible: the last digits depend on task completion order.
    return np.linalg.solve(gram + penalty, cross_products[:-1, -1]).round(6).tolist()


@F.arrow_udf(ArrayType(DoubleType()))
def _solve_per_group(moments: pa.Array) -> pa.Array:
    return pa.array(map(_solve, moments.to_pylist()), pa.list_(pa.float64()))


def fit_per_group(histories: DataFrame, by: str) -> DataFrame:
    """Fit one model per value of ``by`` on that group's full histories and return its ``weights``."""
    moments = F.expr("sort_array(collect_list(struct(cell, moment))).moment AS moments")
    group_moments = (
        sum_moments(histories, Regression(), by=by)
        .groupBy(F.col("group").alias(by))
        .agg(moments)
    )
    return group_moments.select(by, _solve_per_group("moments").alias("weights"))


@F.arrow_udf(ArrayType(DoubleType()))
def _forecast_per_window(table: pa.Array) -> pa.Array:
    return map_batches(
        table,
        lambda batch, rows: wrap_model(
            partial(_predict, field_to_matrix(table, "weights", rows))
        )(batch),
    )


def forecast_with_weights(windows: DataFrame) -> DataFrame:
    """Forecast each window using its ``weights`` column, falling back to its recent level if that is null."""
    weights = F.expr(f"coalesce(weights, array_repeat(0D, {len(SIGNALS)})) AS weights")
    forecast = _forecast_per_window(F.struct("context_values", weights, *WINDOW_FIELDS))
    return with_columns_evaluated_once(windows, forecast=forecast).drop("weights")


@dataclass(frozen=True)
class Regression:
    """A ridge regression fitted across many series. Stores its moments to support incremental training."""

    moments: tuple[float, ...] = (0.0,) * len(_TRIU_INDICES[0])
    scaler: str = "min_max"

    def __post_init__(self) -> None:
        if self.scaler not in SCALERS:
            raise ValueError(
                f"Unknown scaler {self.scaler!r}; choose from {', '.join(SCALERS)}"
            )

    def refined(self, examples: DataFrame, loss: str = "mse") -> Regression:
        """Return a new model fitted on all previous training data plus ``examples`` (see ``sum_moments``).

        MAE loss requires existing weights, so the first fit always uses MSE.
        """
        if loss not in LOSSES:
            raise ValueError(f"Unknown loss {loss!r}; choose from {', '.join(LOSSES)}")
        new_moments = dict(
            sum_moments(examples, self, loss if any(self.moments) else "mse")
            .drop("group")
            .collect()
        )
        return replace(
            self,
            moments=tuple(
                moment + new_moments.get(cell, 0.0)
                for cell, moment in enumerate(self.moments)
            ),
        )

    def forecast(self, windows: DataFrame) -> DataFrame:
        """Forecast ``windows`` with the fitted model and the scaler used in training."""
        return make_model_forecaster(self.model, scaler=self.scaler)(windows)

    @property
    def weights(self) -> dict[str, float]:
        return dict(zip(SIGNALS, _solve(self.moments)))

    @property
    def model(self) -> Model:
        """The fitted model, usable with any forecasting style and in the dropout ensemble."""
        return partial(_predict, np.array([_solve(self.moments)]))

    def save(self, spark: SparkSession, path: str) -> None:
        content = json.dumps(
            {"scaler": self.scaler, "weights": self.weights, "moments": self.moments},
            indent=1,
        )
        files.write_bytes(
            spark, files.archive_existing_output(spark, path), content.encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Regression:
        saved = json.loads(files.read_bytes(spark, path))
        if tuple(saved["weights"]) != SIGNALS:
            raise ValueError(f"{path} holds a model of other signals")
        return cls(tuple(saved["moments"]), saved.get("scaler", cls.scaler))
