"""Jobs that run and evaluate forecasters on the benchmark series.

A ``model`` is any function that takes a ``lanewise.forecasting.batch.Batch``. Use
``models.make_per_series_model`` to adapt a function of a single series' history, history dates and
target dates. Forecast-only jobs also accept an ``expressions.ColumnModel``, which runs as native
Spark expressions.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting import Forecaster, expressions, models
from lanewise.forecasting.baselines import seasonal_naive
from lanewise.forecasting.batch import Model
from lanewise.forecasting.ensemble import ENSEMBLE, DropoutEnsemble, build_forecaster
from lanewise.forecasting.expressions import ColumnModel
from lanewise.forecasting.regression import fit_per_group, forecast_with_weights
from lanewise.forecasting.scoring import STYLES, make_model_forecaster, wrap_model
from lanewise.forecasting.smoothing import exponential_smoothing
from lanewise.forecasting.sweep import reforecast_scores, sweep_scores
from lanewise.functions.draws import DEFAULT_SEED
from lanewise.operators.accuracy import mean_scores, score_series
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.windows import (
    CONTEXT_LIMIT,
    filter_complete_records,
    build_complete_windows,
    contexts_to_records,
    build_windows,
    forecast_steps,
    truncate_records,
)
from lanewise.plans.features import read_series_records
from lanewise.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    estimate_task_count,
)
from lanewise.sources.sinks import partitioned_writer, write_parquet
from lanewise.sources.stores import DatasetStore, KeyedTable

__all__ = [
    "batch_model_scoring",
    "benchmark_datasets",
    "benchmark_fitted_models",
    "compare_prediction_styles",
    "context_horizon_sweep",
    "direct_forecast",
    "dropout_ensemble",
    "local_model_forecast",
    "recursive_forecast",
    "reforecast_horizons",
    "series_metrics",
]

# 50 context lengths, evenly spaced from 4 to CONTEXT_LIMIT.
SWEEP_LENGTHS = tuple(4 + (CONTEXT_LIMIT - 4) * step // 49 for step in range(50))
FIT_HISTORY_LENGTH = 2048

_MEAN_METRICS_SCHEMA = (
    "n_series bigint, mase double, mae double, rmse double, smape double"
)
DATASET_SCORES_SCHEMA = f"model_name string, pred_style string, run_key string, dataset string, {_MEAN_METRICS_SCHEMA}"
SWEEP_SCORES_SCHEMA = f"run_key string, dataset string, context_len int, horizon int, {_MEAN_METRICS_SCHEMA}"
PREDICTIONS_SCHEMA = (
    "series_id bigint, dataset string,"
    " context_values array<double>, holdout_values array<double>, forecast array<double>"
)


def _run_forecaster(
    spark: SparkSession, data_dir: str, forecaster: Forecaster
) -> DataFrame:
    forecasts = forecaster(build_complete_windows(read_series_records(spark, data_dir)))
    return forecast_steps(forecasts).select("series_id", "step", "ts", "y_true", "yhat")


def _resolve_model_name(model: Model, model_name: str | None) -> str:
    """Return the name to store a model's results under. It must be unique across models."""
    if model_name:
        return model_name
    if not getattr(model, "__qualname__", "").isidentifier():
        raise ValueError("This model has no name of its own; pass model_name")
    return f"{model.__module__}.{model.__qualname__}"


def batch_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model: Model | ColumnModel = models.drift,
    scaler: str = "min_max",
) -> DataFrame:
    """Apply a model to every series, predicting the full horizon at once."""
    return _run_forecaster(
        spark, data_dir, make_model_forecaster(model, "multipoint", scaler)
    )


def direct_forecast(
    spark: SparkSession,
    data_dir: str,
    model: Model | ColumnModel = expressions.TREND_LINE,
    scaler: str = "min_max",
) -> DataFrame:
    """Apply a single-date model to every series, predicting each date independently from the same history."""
    return _run_forecaster(
        spark, data_dir, make_model_forecaster(model, "direct", scaler)
    )


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    model: Model | ColumnModel = expressions.RECENT_MEAN,
    scaler: str = "min_max",
) -> DataFrame:
    """Apply a one-step model to every series, feeding each prediction back until the horizon is reached."""
    return _run_forecaster(
        spark, data_dir, make_model_forecaster(model, "auto_regressive", scaler)
    )


def local_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and fit an exponential smoothing model for each series, and forecast its holdout."""
    return _run_forecaster(
        spark, data_dir, make_model_forecaster(exponential_smoothing)
    )


def dropout_ensemble(
    spark: SparkSession,
    data_dir: str,
    model: Model = models.trend_line,
    combine: str = "mean",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reduce forecast variance by ensembling four runs that drop progressively more history points."""
    forecasts = DropoutEnsemble(model, combine=combine, seed=seed)(
        build_complete_windows(read_series_records(spark, data_dir))
    )
    drop_counts_expr = "transform(dropped, gaps -> size(gaps)) AS drop_counts"
    return forecasts.selectExpr(
        "series_id", "context_len", drop_counts_expr, "dropped", "forecast AS yhat"
    )


def series_metrics(
    spark: SparkSession, data_dir: str, forecaster: Forecaster = seasonal_naive
) -> DataFrame:
    """Compute per-series error metrics to identify series that are hard to forecast."""
    scores = score_series(
        forecaster(build_complete_windows(read_series_records(spark, data_dir)))
    )
    return scores.select("series_id", "dataset", "mase", "mae", "rmse", "smape")


def compare_prediction_styles(
    spark: SparkSession,
    data_dir: str,
    model: Model = models.recent_mean,
    styles: Sequence[str] = (*STYLES, ENSEMBLE),
) -> DataFrame:
    """Evaluate a model by dataset and prediction style to help select the best style."""
    windows = materialize(build_complete_windows(read_series_records(spark, data_dir)))
    style_forecasts = (
        build_forecaster(model, style)(windows).withColumn("pred_style", F.lit(style))
        for style in styles
    )
    forecasts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), style_forecasts
    )
    return mean_scores(score_series(forecasts), ["dataset", "pred_style"])


def benchmark_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = models.last_season,
    style: str = "multipoint",
    model_name: str | None = None,
    scaler: str = "none",
    context_limit: int = CONTEXT_LIMIT,
) -> DataFrame:
    """Backtest a model on every dataset and store predictions and scores. Reruns skip completed datasets."""
    forecaster = build_forecaster(model, style, scaler)
    resolved_name = _resolve_model_name(model, model_name)

    def write_results(records: DataFrame, folder: str) -> None:
        output_cols = (
            "series_id",
            "dataset",
            "context_values",
            "holdout_values",
            "forecast",
        )
        forecasts = materialize(
            forecaster(build_complete_windows(records, context_limit)).select(
                *output_cols, "season", "horizon"
            )
        )
        run_key = F.expr(f"concat('{context_limit}_', max(horizon)) AS run_key")
        metadata_cols = (
            F.lit(resolved_name).alias("model_name"),
            F.lit(style).alias("pred_style"),
            run_key,
        )
        scores = mean_scores(score_series(forecasts), ["dataset"], *metadata_cols)
        run_concurrently(
            spark,
            partial(
                partitioned_writer(forecasts.select(*output_cols), "dataset").parquet,
                f"{folder}/predictions",
            ),
            partial(scores.write.parquet, f"{folder}/scores"),
        )

    store = DatasetStore(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/{resolved_name}/{style}/{scaler}/context_{context_limit}",
    )
    store.fill(
        truncate_records(read_series_records(spark, data_dir), context_limit),
        write_results,
    )
    return store.read("scores", DATASET_SCORES_SCHEMA).drop(
        "model_name", "pred_style", "run_key"
    )


def context_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = models.drift,
    style: str = "multipoint",
    model_name: str | None = None,
    scaler: str = "none",
    lengths: Sequence[int] = SWEEP_LENGTHS,
) -> DataFrame:
    """Evaluate a model by dataset, context length and horizon. Reruns skip completed datasets."""
    predict = wrap_model(model, style, scaler)

    def score_windows(windows: DataFrame) -> DataFrame:
        # Range partitioning co-locates a dataset's series, so partial aggregation reduces the shuffle,
        # while still splitting a skewed dataset across partitions.
        return sweep_scores(
            windows.repartitionByRange(
                estimate_task_count(windows), "dataset", "series_id"
            ),
            predict,
            lengths,
        )

    run_prefix = f"{resolve_output_folder(spark, output_dir)}/{_resolve_model_name(model, model_name)}/{style}/{scaler}/sweep"
    return _run_incremental_sweep(spark, data_dir, run_prefix, lengths, score_windows)


def reforecast_horizons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = models.last_stretch,
    style: str = "multipoint",
    model_name: str | None = None,
    scaler: str = "none",
    lengths: Sequence[int] = SWEEP_LENGTHS,
) -> DataFrame:
    """Evaluate a model whose early steps depend on the horizon by rerunning it per context length and horizon.

    Scores are partitioned by dataset, and reruns skip completed datasets.
    """
    score_windows = partial(
        reforecast_scores, predict=wrap_model(model, style, scaler), lengths=lengths
    )
    run_prefix = f"{resolve_output_folder(spark, output_dir)}/{_resolve_model_name(model, model_name)}/{style}/{scaler}/reforecast"
    return _run_incremental_sweep(spark, data_dir, run_prefix, lengths, score_windows)


def _run_incremental_sweep(
    spark: SparkSession,
    data_dir: str,
    run: str,
    lengths: Sequence[int],
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute and store scores for datasets not yet processed for ``run`` and ``lengths``, then return all scores."""
    context_limit = max(CONTEXT_LIMIT, *lengths)

    def write_scores(records: DataFrame, folder: str) -> None:
        scores = score(build_complete_windows(records, context_limit))
        keyed_scores = scores.selectExpr(
            "*", "concat(context_len, '_', horizon) AS run_key"
        )
        partitioned_writer(keyed_scores, "dataset").parquet(f"{folder}/scores")

    store = DatasetStore(
        spark, f"{run}_{zlib.crc32(str(sorted(lengths)).encode()):08x}"
    )
    store.fill(
        truncate_records(
            read_series_records(spark, data_dir, spread=False), context_limit
        ),
        write_scores,
    )
    return store.read("scores", SWEEP_SCORES_SCHEMA).drop("run_key")


def results_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of mean MASE, keyed by fitted model and dataset."""
    schema = "model_name string, dataset string, mase double"
    return KeyedTable(spark, f"{folder}/results", schema, ["model_name", "dataset"])


def benchmark_fitted_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "dataset_regression",
) -> DataFrame:
    """Fit a model on each dataset's history, forecast its holdouts and upsert the scores into the results table."""
    folder = resolve_output_folder(spark, output_dir)
    records = filter_complete_records(read_series_records(spark, data_dir))
    histories = contexts_to_records(build_windows(records, FIT_HISTORY_LENGTH))
    weights = materialize(fit_per_group(histories, "dataset"))
    join_key_source = read_series_records(spark, data_dir, spread=False)
    windows = join_lookups(
        build_windows(records),
        Lookup(weights, ["dataset"], "left"),
        keys_like=join_key_source,
    )
    forecasts = materialize(
        score_series(forecast_with_weights(windows)).drop("context_values")
    )
    predictions = forecast_steps(forecasts).select(
        "series_id", "step", "dataset", "y_true", "yhat"
    )
    scores = forecasts.groupBy("dataset").agg(
        F.avg("mase").alias("mase"), F.lit(model_name).alias("model_name")
    )
    run_concurrently(
        spark,
        partial(
            write_parquet,
            predictions,
            folder,
            f"{model_name}_predictions",
            per="dataset",
        ),
        partial(results_table(spark, folder).upsert, scores, f"run-{uuid.uuid4().hex}"),
    )
    return predictions
