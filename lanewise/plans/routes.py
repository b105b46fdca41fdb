"""Jobs that forecast the dense routes of a weekly panel and evaluate forecast accuracy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting import Forecaster
from lanewise.forecasting.baselines import SEASONAL_NAIVE, line, seasonal_naive
from lanewise.forecasting.batch import Model
from lanewise.forecasting.models import dated_line, trend_line
from lanewise.forecasting.scoring import make_model_forecaster
from lanewise.forecasting.training import learned_forecast
from lanewise.functions.geo import origin_of
from lanewise.operators.accuracy import (
    KPI_DECIMALS,
    top_origins_by_volume,
    sum_history_blocks,
    compute_kpis,
    score_route_months,
    origin_errors,
    pooled_metric_aggs,
    score_routes,
    concat_history_and_forecasts,
)
from lanewise.operators.panel import (
    build_dense_series,
    pack_splits,
    rolling_windows,
    route_windows,
    series_keys,
)
from lanewise.operators.paths import join_actuals, point_forecasts
from lanewise.operators.windows import route_steps
from lanewise.plans.panels import read_splits
from lanewise.runtime import materialize, resolve_output_folder, run_concurrently
from lanewise.sources.sinks import write_csv
from lanewise.sources.tables import read_table

__all__ = [
    "backtest_sparse_routes",
    "forecast_kpis",
    "forecast_routes_backtest",
    "forecast_routes_future",
    "four_week_blocks",
    "pooled_metrics",
    "rolling_route_backtest",
    "route_mase",
    "route_model_scoring",
    "sample_median_forecast",
    "sampled_forecast_backtest",
    "seasonal_naive_backtest",
    "seasonal_naive_future",
    "splits_to_accuracy_report",
    "stitch_forecast",
    "top_origin_errors",
]

FUTURE_WEEKS = 24
BASELINES = MappingProxyType({SEASONAL_NAIVE: seasonal_naive, "line": line})
ALL_ORIGINS = "all"


def read_windows(
    spark: SparkSession, data_dir: str, future_weeks: int | None = None
) -> DataFrame:
    """Return one window per dense route, for a backtest or for forecasting ``future_weeks`` ahead."""
    return route_windows(
        build_dense_series(read_table(spark, data_dir, "route_panel")), future_weeks
    )


def to_backtest_rows(forecasts: DataFrame) -> DataFrame:
    """Return one row per route and test week, with the actual and forecast volumes."""
    return route_steps(forecasts).select(
        *series_keys(forecasts), "ds", "y_true", "yhat"
    )


def to_future_rows(forecasts: DataFrame, on_sundays: bool = False) -> DataFrame:
    """Return one row per route and future week, with its planning month and forecast volume."""
    return route_steps(forecasts, on_sundays).select(
        *series_keys(forecasts), "week_idx", "ds", "month_idx", "yhat"
    )


def _with_model_name(backtest: DataFrame, model_name: str) -> DataFrame:
    return backtest.withColumn("model_name", F.lit(model_name))


def _write_kpis(scores: DataFrame, folder: str, name: str) -> None:
    write_csv(compute_kpis(scores), folder, name, decimals=KPI_DECIMALS)


def _write_origin_errors(errors: DataFrame, folder: str, name: str) -> None:
    sort_cols = ["model_name", F.desc("total_y_true"), "origin"]
    write_csv(
        errors, folder, name, order_by=sort_cols, decimals={"demand_error_pct": 1}
    )


def seasonal_naive_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the four-week seasonal naive baseline and write its predictions and KPIs."""
    folder = resolve_output_folder(spark, output_dir)
    windows = materialize(read_windows(spark, data_dir))
    backtest = to_backtest_rows(seasonal_naive(windows))
    scores = score_routes(_with_model_name(backtest, SEASONAL_NAIVE), windows)
    run_concurrently(
        spark,
        partial(write_csv, backtest, folder, "seasonal_naive_predictions"),
        partial(_write_kpis, scores, folder, "seasonal_naive_kpis"),
    )
    return backtest


def seasonal_naive_future(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = FUTURE_WEEKS,
    on_sundays: bool = False,
) -> DataFrame:
    """Forecast every dense route by repeating its last four weeks, and write the result."""
    future_forecast = to_future_rows(
        seasonal_naive(materialize(read_windows(spark, data_dir, weeks))), on_sundays
    )
    write_csv(
        future_forecast,
        resolve_output_folder(spark, output_dir),
        "seasonal_naive_future",
    )
    return future_forecast


def _write_backtest(
    windows: DataFrame, forecaster: Forecaster, folder: str, model_name: str
) -> DataFrame:
    """Forecast the test weeks, write predictions, KPIs and errors by origin, and return the per-step rows."""
    steps = materialize(route_steps(forecaster(windows)))
    backtest = steps.select(*series_keys(windows), "ds", "y_true", "yhat")
    model_backtest = _with_model_name(backtest, model_name)
    run_concurrently(
        windows.sparkSession,
        partial(write_csv, backtest, folder, f"{model_name}_predictions"),
        partial(
            _write_kpis,
            score_routes(model_backtest, windows),
            folder,
            f"{model_name}_kpis",
        ),
        partial(
            _write_origin_errors,
            origin_errors(model_backtest),
            folder,
            f"{model_name}_origin_errors",
        ),
    )
    return steps


def _write_future_forecast(
    windows: DataFrame,
    forecaster: Forecaster,
    folder: str,
    model_name: str,
    on_sundays: bool = False,
) -> DataFrame:
    future_forecast = materialize(to_future_rows(forecaster(windows), on_sundays))
    write_csv(future_forecast, folder, f"{model_name}_future")
    return future_forecast


def forecast_routes_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecaster: Forecaster = learned_forecast,
    model_name: str = "learned",
) -> DataFrame:
    """Backtest all routes and write predictions and metrics. The default forecaster trains on route histories."""
    windows = materialize(read_windows(spark, data_dir))
    steps = _write_backtest(
        windows, forecaster, resolve_output_folder(spark, output_dir), model_name
    )
    return steps.select(*series_keys(windows), "ds", "y_true", "yhat")


def forecast_routes_future(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = FUTURE_WEEKS,
    on_sundays: bool = False,
    forecaster: Forecaster = learned_forecast,
    model_name: str = "learned",
) -> DataFrame:
    """Write all route forecasts for the hub planning horizon. The default forecaster trains on route histories."""
    windows = materialize(read_windows(spark, data_dir, weeks))
    return _write_future_forecast(
        windows,
        forecaster,
        resolve_output_folder(spark, output_dir),
        model_name,
        on_sundays,
    )


def route_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model = trend_line,
    model_name: str = "line",
    scaler: str = "none",
    weeks: int = FUTURE_WEEKS,
) -> DataFrame:
    """Run a custom model on each dense route's full history, and write its backtest and future forecast."""
    series = materialize(build_dense_series(read_table(spark, data_dir, "route_panel")))
    shared_args = (
        make_model_forecaster(model, scaler=scaler),
        resolve_output_folder(spark, output_dir),
        model_name,
    )
    backtest, future_forecast = run_concurrently(
        spark,
        partial(_write_backtest, route_windows(series), *shared_args),
        partial(_write_future_forecast, route_windows(series, weeks), *shared_args),
    )
    keys = series_keys(series)
    week_cols = ("week_idx", "ds", "month_idx")
    return backtest.selectExpr(
        *keys, "'test' AS split_name", *week_cols, "y_true", "yhat"
    ).union(future_forecast.selectExpr(*keys, "'future'", *week_cols, "NULL", "yhat"))


def _forecast_by_model(
    forecasters: Mapping[str, Forecaster], windows: DataFrame
) -> DataFrame:
    """Run each forecaster on the windows and union the results, adding ``forecast`` and ``model_name``."""
    output_cols = (*windows.columns, "forecast")
    forecasts = (
        _with_model_name(forecaster(windows).select(*output_cols), name)
        for name, forecaster in forecasters.items()
    )
    return reduce(DataFrame.unionByName, forecasts)


def _read_split_windows(spark: SparkSession, splits_dir: str) -> DataFrame:
    """Read the split files under a folder and return a dated window per route with both history and test rows."""
    series = pack_splits(read_splits(spark, splits_dir, search=True))
    return route_windows(series.filter("n_train + n_val > 0 AND n_test > 0"))


def backtest_sparse_routes(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str | None = None,
    model: Model = dated_line,
    model_name: str = "dated_line",
    scaler: str = "none",
) -> DataFrame:
    """Backtest a custom model on split files with missing weeks, and write predictions for the actual test dates.

    The model receives each route's train and val rows with their dates, and predicts all its test dates at once.
    """
    steps = route_steps(
        make_model_forecaster(model, scaler=scaler)(
            _read_split_windows(spark, splits_dir)
        )
    )
    backtest = materialize(
        steps.select(*series_keys(steps), "ds", "step", "y_true", "yhat")
    )
    write_csv(
        backtest, resolve_output_folder(spark, output_dir), f"{model_name}_predictions"
    )
    return backtest


def splits_to_accuracy_report(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str | None = None,
    forecasters: Mapping[str, Forecaster] = BASELINES,
) -> DataFrame:
    """Backtest forecasters on saved train, val and test files, and report their accuracy overall and by origin."""
    windows = materialize(_read_split_windows(spark, splits_dir))
    folder = resolve_output_folder(spark, output_dir)
    if windows.isEmpty():
        raise ValueError(f"No route in {splits_dir} has both a history and test weeks")
    steps = route_steps(_forecast_by_model(forecasters, windows))
    backtest = materialize(
        steps.select(*series_keys(windows), "model_name", "ds", "y_true", "yhat")
    )
    origins = F.explode(F.array(origin_of(F.col("unique_id")), F.lit(ALL_ORIGINS)))
    scores = score_routes(backtest, windows).withColumn("origin", origins)
    report = materialize(compute_kpis(scores, ["model_name", "origin"], totals=True))
    decimals = {"demand_error_pct": 1, **KPI_DECIMALS}
    run_concurrently(
        spark,
        partial(write_csv, backtest, folder, "predictions", per="model_name"),
        partial(
            write_csv,
            report.filter(report.origin == ALL_ORIGINS),
            folder,
            "kpis",
            decimals=decimals,
        ),
        partial(_write_origin_errors, origin_errors(backtest), folder, "origin_errors"),
    )
    return report


def rolling_route_backtest(
    spark: SparkSession,
    data_dir: str,
    forecasters: Mapping[str, Forecaster] = BASELINES,
    weeks: int = FUTURE_WEEKS,
) -> DataFrame:
    """Run a rolling backtest with monthly cutoffs and report accuracy by planning month.

    All cutoffs are forecast at once, so a forecaster that trains across windows would leak future data.
    ``learned_forecast`` is rejected for this reason.
    """
    if learned_forecast in forecasters.values():
        raise ValueError(
            "learned_forecast would see each cut-off's future in the contexts of the later ones"
        )
    series = materialize(build_dense_series(read_table(spark, data_dir, "route_panel")))
    group_cols = ["network_id", "model_name", "month_idx"]
    kpis = compute_kpis(
        score_route_months(
            _forecast_by_model(forecasters, rolling_windows(series, weeks))
        ),
        group_cols,
        totals=True,
    )
    return kpis.select(
        *group_cols, "n", "total_y_true", "total_yhat", "mae_pct", "rmse_pct"
    )


def sample_median_forecast(
    spark: SparkSession, data_dir: str, quantile: float = 0.5
) -> DataFrame:
    """Aggregate each model's sample paths into one non-negative point forecast per step."""
    return point_forecasts(read_table(spark, data_dir, "forecast_paths"), quantile)


def read_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external models' point forecasts for the test split."""
    return point_forecasts(
        read_table(spark, data_dir, "forecast_paths").filter("split_name = 'test'")
    )


def backtest_external_models(
    spark: SparkSession, data_dir: str, keep_windows: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the external models' backtest and the route windows, which ``keep_windows`` materializes for reuse."""

    def load_windows() -> DataFrame:
        return (
            materialize(read_windows(spark, data_dir))
            if keep_windows
            else read_windows(spark, data_dir)
        )

    forecasts, windows = run_concurrently(
        spark, partial(read_test_forecasts, spark, data_dir), load_windows
    )
    joined = join_actuals(forecasts, windows)
    return (
        joined.select(
            *series_keys(windows), "model_name", "step", "ds", "y_true", "yhat"
        ),
        windows,
    )


def sampled_forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join external models' point forecasts to the test actuals, and write the results per model."""
    backtest = materialize(backtest_external_models(spark, data_dir)[0])
    write_csv(
        backtest,
        resolve_output_folder(spark, output_dir),
        "outside_predictions",
        per="model_name",
    )
    return backtest


def four_week_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's history into four-week totals, aligned to its last week."""
    return sum_history_blocks(read_windows(spark, data_dir))


def route_mase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly MASE per model and route, scaled by the route's mean absolute month-to-month change."""
    external_backtest, windows = backtest_external_models(
        spark, data_dir, keep_windows=True
    )
    baseline = _with_model_name(
        to_backtest_rows(seasonal_naive(windows)), SEASONAL_NAIVE
    )
    return score_routes(external_backtest.drop("step").unionByName(baseline), windows)


def forecast_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute KPIs per network for the external models and the baseline, and write the rounded values."""
    kpis = materialize(compute_kpis(route_mase(spark, data_dir)))
    write_csv(
        kpis,
        resolve_output_folder(spark, output_dir),
        "forecast_kpis",
        decimals=KPI_DECIMALS,
    )
    return kpis


def top_origin_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 20
) -> DataFrame:
    """Return each model's errors for the highest-volume origins. The output file includes all origins."""
    errors = materialize(origin_errors(backtest_external_models(spark, data_dir)[0]))
    _write_origin_errors(
        errors, resolve_output_folder(spark, output_dir), "origin_errors"
    )
    leading_cols = ("model_name", "origin", "place")
    return top_origins_by_volume(errors, limit).select(
        *leading_cols, *errors.drop(*leading_cols).columns
    )


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's metrics over all its weekly predictions, weighted equally."""
    return (
        backtest_external_models(spark, data_dir)[0]
        .groupBy("model_name")
        .agg(*pooled_metric_aggs())
    )


def stitch_forecast(
    spark: SparkSession, data_dir: str, model_name: str = "primary"
) -> DataFrame:
    """Concatenate each route's history and one model's backtest into a continuous series for plotting."""
    backtest, windows = backtest_external_models(spark, data_dir, keep_windows=True)
    return concat_history_and_forecasts(
        backtest.filter(F.col("model_name") == model_name), windows
    )
