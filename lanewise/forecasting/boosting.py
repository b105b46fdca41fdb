"""Global nonlinear forecaster: gradient-boosted trees trained on one row per window and step.

Each row holds the ``lags`` features of the scaled history and the cyclic encoding of the step's date.
This lets the trees learn a calendar effect from some series and apply it to others whose history
doesn't cover that date. Training uses all rows, with MLlib when they are few enough to cache
and the ``trees`` module otherwise. Scoring runs in the JVM with MLlib.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting.batch import (
    Batch,
    iter_batches,
    map_batches,
    field_to_matrix,
    compute_scale,
    window_fields,
)
from lanewise.forecasting.lags import HISTORY_FEATURES, compute_history_features
from lanewise.forecasting.trees import (
    BLOCK_SCHEMA,
    BoostingParams,
    Split,
    compute_bin_edges,
    boosted_trees,
    get_code_dtype,
    pack_blocks,
)
from lanewise.functions.draws import DEFAULT_SEED
from lanewise.functions.encodings import CYCLES, cyclic_encoding, build_sin_cos_table
from lanewise.operators.scaling import with_scale
from lanewise.operators.windows import step_time
from lanewise.runtime import materialize, materialized, with_columns_evaluated_once
from lanewise.sources import files

CALENDAR_FEATURES = tuple(
    f"{field}_{wave}_{n}"
    for field, (_, octaves) in CYCLES.items()
    for wave in ("sin", "cos")
    for n in range(octaves)
)
FEATURES = (*HISTORY_FEATURES, *CALENDAR_FEATURES)
_LOSSES = {"mse": "squared", "mae": "absolute"}
# Up to this row count, MLlib's cached training data fits even in a small heap.
_MOST_CACHED_ROWS = 500_000
# Approximate sample size for computing bin edges. As in MLlib, n_bins squared is used if larger.
_EDGE_ROWS = 10_000


def _build_step_features(windows: DataFrame, scaler: str) -> DataFrame:
    """Return one row per window and ``step``, with ``ts``, ``y_true`` (if available) and the model features."""

    def featurize_batch(batch: Batch, rows: np.ndarray) -> np.ndarray:
        center, spread = compute_scale(batch.history, scaler)
        return compute_history_features(
            batch._replace(history=(batch.history - center) / spread)
        ).reshape(len(rows), -1)

    @F.arrow_udf("array<double>")
    def features_udf(window_structs: pa.Array) -> pa.Array:
        return map_batches(window_structs, featurize_batch)

    n_features = len(HISTORY_FEATURES)
    inputs = F.struct("context_values", *window_fields(windows))
    scale_cols = {name: F.col(name) for name in ("center", "spread")}
    features_df = with_columns_evaluated_once(
        with_scale(windows, scaler), lags=features_udf(inputs), **scale_cols
    )
    steps_df = features_df.selectExpr("*", "explode(sequence(1, horizon)) AS step")
    step_lags = F.expr(f"slice(lags, {n_features} * (step - 1) + 1, {n_features})")
    return steps_df.withColumns(
        {"lags": step_lags, "ts": step_time(windows, F.col("step"))}
    ).withColumns(
        {
            "y_true": F.expr("get(holdout_values, step - 1)"),
            "anchor": F.expr("center + spread * lags[0]"),
            "unit": F.expr("spread * lags[1]"),
            "lags": array_to_vector("lags"),
            "calendar": array_to_vector(
                cyclic_encoding(F.col("ts"), F.year(step_time(windows, F.lit(0))))
            ),
        }
    )


def _cycle_values(batch: Batch) -> list[np.ndarray]:
    """Return the raw value that ``cyclic_encoding`` encodes for each ``CYCLES`` field, indexed by series and step."""
    times = batch._replace(steps=np.append(0, batch.steps)).target_dates
    minutes, days, months = (times.astype(f"datetime64[{unit}]") for unit in "mDM")
    years = months.astype(np.int64) // 12
    fields = {
        "cal_minute": minutes.astype(np.int64) % 60,
        "cal_hour": minutes.astype(np.int64) // 60 % 24,
        "year_age": (years[:, :1] - years).clip(0, CYCLES["year_age"][0]),
        "cal_month": months.astype(np.int64) % 12 + 1,
        "cal_day": (days - months).astype(np.int64) + 1,
        "day_of_week": (days.astype(np.int64) + 3) % 7 + 1,
    }
    return [fields[name][:, 1:] for name in CYCLES]


def _iter_training_batches(
    record_batch: pa.RecordBatch, scaler: str
) -> Iterator[tuple[np.ndarray, np.ndarray, list, np.ndarray]]:
    """Yield each batch's row indices with its history features, cycle values and labels, indexed by row and step."""
    windows = record_batch.to_struct_array()
    for rows, batch in iter_batches(windows):
        center, spread = compute_scale(batch.history, scaler)
        lags = compute_history_features(
            batch._replace(history=(batch.history - center) / spread)
        )
        anchor = center + spread * lags[..., 0]
        unit = spread * lags[..., 1]
        labels = np.arcsinh(
            (field_to_matrix(windows, "holdout_values", rows) - anchor) / unit
        )
        if not (np.isfinite(labels).all() and np.isfinite(lags).all()):
            raise ValueError("Trees cannot learn from missing or infinite values")
        yield rows, lags, _cycle_values(batch), labels


def _compute_feature_bin_edges(
    windows: DataFrame, n_rows: int, scaler: str, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a systematic sample in which every step is equally likely."""
    stride = max(n_rows / max(_EDGE_ROWS, n_bins**2), 1.0)
    sin_cos_tables = _build_sin_cos_tables()

    def sample_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for rows, lags, cycles, _ in _iter_training_batches(record_batch, scaler):
                sample_mask = (
                    record_batch["first_drawn"].to_numpy()[rows, None]
                    - np.arange(lags.shape[1])
                ) % stride < 1
                values = np.hstack(
                    [
                        lags[sample_mask],
                        *(
                            table[cycle[sample_mask]]
                            for table, cycle in zip(sin_cos_tables, cycles)
                        ),
                    ]
                )
                yield pa.record_batch(list(values.T), FEATURES)

    sampled_windows = windows.withColumn("first_drawn", F.rand(seed) * stride).filter(
        "first_drawn < horizon"
    )
    sample = sampled_windows.mapInArrow(
        sample_features, ", ".join(f"{name} double" for name in FEATURES)
    ).toArrow()
    return [compute_bin_edges(values.to_numpy(), n_bins) for values in sample]


def _build_sin_cos_tables() -> list[np.ndarray]:
    return [np.array(build_sin_cos_table(*cycle)) for cycle in CYCLES.values()]


def _build_binned_blocks(
    windows: DataFrame, scaler: str, bin_edges: Sequence[np.ndarray], n_codes: int
) -> DataFrame:
    """Pack each step's label and codes into blocks. Codes are history feature bin indices followed by cycle values."""

    def encode(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            codes, labels = [], []
            for _, lags, cycles, batch_labels in _iter_training_batches(
                record_batch, scaler
            ):
                bins = [
                    np.searchsorted(bin_edges[i], lags[..., i])
                    for i in range(len(HISTORY_FEATURES))
                ]
                codes.append(
                    np.stack(
                        [
                            values.astype(get_code_dtype(n_codes)).ravel()
                            for values in bins + cycles
                        ]
                    )
                )
                labels.append(batch_labels.ravel())
            yield from pack_blocks(np.hstack(codes), np.concatenate(labels))

    return windows.mapInArrow(encode, BLOCK_SCHEMA)


def _build_candidate_splits(
    bin_edges: Sequence[np.ndarray], n_codes: int
) -> list[Split]:
    """Build one split per bin edge. A cycle's sine and cosine features all derive from its value, so they share an input."""
    lookup_tables = [
        np.append(edges, np.inf)[:, None]
        for edges in bin_edges[: len(HISTORY_FEATURES)]
    ] + _build_sin_cos_tables()
    features = [
        (input_idx, values)
        for input_idx, table in enumerate(lookup_tables)
        for values in table.T
    ]
    return [
        Split(
            feature_idx,
            threshold,
            input_idx,
            np.pad(values <= threshold, (0, n_codes - len(values))),
        )
        for feature_idx, (input_idx, values) in enumerate(features)
        for threshold in bin_edges[feature_idx].tolist()
    ]


@dataclass(frozen=True)
class BoostedForecaster:
    """A fitted gradient-boosted tree ``pipeline`` and the ``scaler`` applied to its training histories."""

    pipeline: PipelineModel
    scaler: str

    @classmethod
    def fit(
        cls,
        windows: DataFrame,
        params: BoostingParams = BoostingParams(),
        scaler: str = "min_max",
        loss: str = "mse",
        seed: int = DEFAULT_SEED,
    ) -> BoostedForecaster:
        """Train on every holdout step. The windows must have no missing values."""
        if loss not in _LOSSES:
            raise ValueError(f"Unknown loss {loss!r}; choose from {', '.join(_LOSSES)}")
        assembler = VectorAssembler(
            inputCols=["lags", "calendar"], outputCol="features"
        )
        train_windows = with_scale(windows, scaler).select(
            "context_values", "holdout_values", *window_fields(windows)
        )
        n_rows = train_windows.agg(F.sum("horizon")).first()[0] or 0
        if n_rows > _MOST_CACHED_ROWS:
            bin_edges = _compute_feature_bin_edges(
                train_windows, n_rows, scaler, int(params.n_bins), seed
            )
            n_codes = max(
                int(params.n_bins), *(period + 1 for period, _ in CYCLES.values())
            )
            blocks = _build_binned_blocks(train_windows, scaler, bin_edges, n_codes)
            model = boosted_trees(
                blocks,
                _build_candidate_splits(bin_edges, n_codes),
                len(FEATURES),
                n_codes,
                params,
                loss,
            )
            return cls(PipelineModel([assembler, model]), scaler)
        regressor = GBTRegressor(
            maxIter=params.n_trees,
            maxDepth=params.max_depth,
            maxBins=params.n_bins,
            minInstancesPerNode=params.least_leaf_rows,
            stepSize=params.learning_rate,
            lossType=_LOSSES[loss],
            seed=seed,
        )
        # The asinh transform keeps outliers from dominating the loss.
        label_sql = "asinh((y_true - anchor) / unit) AS label"
        with materialized(
            _build_step_features(windows, scaler).selectExpr(
                "lags", "calendar", label_sql
            )
        ) as train_df:
            return cls(Pipeline(stages=[assembler, regressor]).fit(train_df), scaler)

    def forecast_steps(self, windows: DataFrame) -> DataFrame:
        """Return one row per window and ``step``, with ``ts``, ``y_true``, ``yhat`` and the context's ``spread``."""
        scored_df = self.pipeline.transform(_build_step_features(windows, self.scaler))
        yhat = F.expr("anchor + unit * sinh(prediction) AS yhat")
        return scored_df.select(
            *windows.columns, "spread", "step", "ts", "y_true", yhat
        )

    def forecast(self, windows: DataFrame) -> DataFrame:
        """Implement the ``Forecaster`` interface. Attaching the per-step predictions to their window costs a join."""
        indexed_windows = materialize(
            windows.withColumn("window_no", F.monotonically_increasing_id())
        )
        forecast = F.expr(
            "sort_array(collect_list(struct(step, yhat))).yhat AS forecast"
        )
        forecasts_df = (
            self.forecast_steps(indexed_windows).groupBy("window_no").agg(forecast)
        )
        return indexed_windows.join(forecasts_df, "window_no").drop("window_no")

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as each feature's fraction of the total split gain."""
        return dict(
            zip(
                FEATURES,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pipeline.save(f"{files.archive_existing_output(spark, folder)}/pipeline")
        files.write_bytes(spark, f"{folder}/scaler.txt", self.scaler.encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedForecaster:
        return cls(
            PipelineModel.load(f"{folder}/pipeline"),
            files.read_bytes(spark, f"{folder}/scaler.txt").decode(),
        )
