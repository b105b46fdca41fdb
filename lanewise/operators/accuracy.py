"""Forecast accuracy metrics: on monthly totals for routes, and per time step for benchmark series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arrays import absolute_changes, block_sums, mean
from lanewise.functions.calendar import DAYS_PER_WEEK, WEEKS_PER_MONTH
from lanewise.functions.geo import origin_of
from lanewise.functions.numbers import non_negative, percent_difference
from lanewise.operators.panel import series_keys
from lanewise.runtime import with_columns_evaluated_once
from lanewise.sources.schemas import METRICS

# Guards for near-zero denominators: MASE becomes null, an sMAPE term becomes 0, or the constant is used instead.
MIN_MASE_SCALE = 1e-10
MIN_SMAPE_DENOMINATOR = 1e-9
POOLED_MAPE_FLOOR = 1.17e-6
POOLED_SMAPE_FLOOR = 1e-7
ZERO_MEAN_FALLBACK = 1e-5

KPI_DECIMALS = {
    "zero_pct": 1,
    "mae_pct": 2,
    "rmse_pct": 2,
    "smape": 4,
    "smape_nonzero": 4,
    "mase": 4,
}


def scaled_error(error: Column, scale: Column) -> Column:
    """Return MASE: the error divided by the in-sample naive error, or null if the history is constant."""
    return F.when(scale >= MIN_MASE_SCALE, error / scale)


def symmetric_error(actual: Column, forecast: Column) -> Column:
    """Return a single sMAPE term in the range 0 to 1."""
    denominator = F.abs(actual) + F.abs(forecast)
    return F.when(denominator < MIN_SMAPE_DENOMINATOR, 0.0).otherwise(
        F.abs(actual - forecast) / denominator
    )


def sum_history_blocks(
    windows: DataFrame, block_size: int = WEEKS_PER_MONTH
) -> DataFrame:
    """Sum each route's context in blocks of ``block_size`` weeks, aligned to the end of the context."""
    keys = series_keys(windows)
    blocks = windows.select(
        *keys,
        F.expr(
            f"date(start_ts) + {DAYS_PER_WEEK} * (context_len % {block_size}) AS start_ds"
        ),
        F.posexplode(block_sums(F.col("context_values"), block_size)).alias(
            "place", "y"
        ),
    )
    return blocks.selectExpr(
        *keys,
        "place + 1 AS block_no",
        f"start_ds + {DAYS_PER_WEEK * block_size} * place AS first_ds",
        f"first_ds + {DAYS_PER_WEEK * (block_size - 1)} AS last_ds",
        "y",
    )


def score_routes(backtest: DataFrame, windows: DataFrame, lag: int = 1) -> DataFrame:
    """Compute MASE on totals per model and route, scaled by the route's mean absolute change over ``lag`` months."""
    keys = series_keys(windows)
    monthly_history = with_columns_evaluated_once(
        windows, months=block_sums(F.col("context_values"), WEEKS_PER_MONTH)
    )
    scales = monthly_history.select(
        *keys, mean(absolute_changes(F.col("months"), lag)).alias("naive_scale")
    )
    totals = backtest.groupBy(*keys, "model_name").agg(
        F.expr("sum(y_true) AS y_total"), F.expr("sum(yhat) AS yhat_total")
    )
    mase = scaled_error(F.expr("abs(y_total - yhat_total)"), F.col("naive_scale"))
    return totals.join(scales, keys, "left").withColumn("mase", mase)


def score_route_months(forecasts: DataFrame) -> DataFrame:
    """Compute totals like ``score_routes``, with a null MASE, for each fully observed forecast ``month_idx``."""
    clipped = with_columns_evaluated_once(
        forecasts, forecast=F.transform("forecast", non_negative)
    )
    monthly_forecasts = with_columns_evaluated_once(
        clipped, forecast=block_sums(F.col("forecast"), WEEKS_PER_MONTH)
    )
    actual = F.posexplode(block_sums(F.col("holdout_values"), WEEKS_PER_MONTH)).alias(
        "place", "y_total"
    )
    return monthly_forecasts.select("*", actual).selectExpr(
        "*",
        "place + 1 AS month_idx",
        "forecast[place] AS yhat_total",
        "double(NULL) AS mase",
    )


def compute_kpis(
    scores: DataFrame, group_cols: Sequence[str] = (), totals: bool = False
) -> DataFrame:
    """Aggregate ``score_routes`` output, by default per model and network. MAE and RMSE are percentages of the mean actual."""
    group_cols = group_cols or [
        name for name in ("network_id", "model_name") if name in scores.columns
    ]
    actual = F.sum("y_total")
    forecast = F.sum("yhat_total")
    total_aggs = {
        "total_y_true": actual,
        "total_yhat": forecast,
        "demand_error_pct": percent_difference(forecast, actual),
    }
    errors = scores.selectExpr(
        "*",
        "abs(y_total - yhat_total) AS error",
        "coalesce(try_divide(200 * error, abs(y_total) + abs(yhat_total)), 0) AS symmetric",
    )
    mean_actual = f"coalesce(nullif(avg(y_total), 0), {ZERO_MEAN_FALLBACK})"
    return errors.groupBy(*group_cols).agg(
        *(column.alias(name) for name, column in total_aggs.items() if totals),
        F.expr("count(*) AS n"),
        F.expr("count_if(y_total > 0) AS n_nonzero"),
        F.expr("100 * (1 - count_if(y_total > 0) / count(*)) AS zero_pct"),
        F.expr(f"100 * avg(error) / {mean_actual} AS mae_pct"),
        F.expr(f"100 * sqrt(avg(error * error)) / {mean_actual} AS rmse_pct"),
        F.expr("avg(symmetric) AS smape"),
        F.expr("avg(symmetric) FILTER (WHERE y_total > 0) AS smape_nonzero"),
        F.expr("avg(mase) AS mase"),
    )


def origin_errors(backtest: DataFrame) -> DataFrame:
    """Compute actual totals, forecast totals and percentage error per model and origin."""
    totals = backtest.groupBy(
        "model_name", origin_of(F.col("unique_id")).alias("origin")
    ).agg(
        F.expr("sum(y_true) AS total_y_true"),
        F.expr("sum(yhat) AS total_yhat"),
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(y_true > 0) AS n_nonzero"),
    )
    return totals.withColumn(
        "demand_error_pct",
        percent_difference(F.col("total_yhat"), F.col("total_y_true")),
    )


def top_origins_by_volume(errors: DataFrame, limit: int = 20) -> DataFrame:
    """Return each model's top ``limit`` origins by actual volume, with their rank in ``place``."""
    volume_window = Window.partitionBy("model_name").orderBy(
        F.desc("total_y_true"), "origin"
    )
    return errors.withColumn("place", F.row_number().over(volume_window)).filter(
        f"place <= {limit}"
    )


def pooled_metric_aggs() -> list[Column]:
    """Return metric aggregations over ``y_true`` and ``yhat`` that weight every point equally."""
    error = "abs(y_true - yhat)"
    return [
        F.expr("count(*) AS n_points"),
        F.expr(f"avg({error} * {error}) AS mse"),
        F.expr(f"avg({error} / greatest(abs(y_true), {POOLED_MAPE_FLOOR})) AS mape"),
        F.expr(
            f"200 * avg({error} / greatest(y_true + yhat, {POOLED_SMAPE_FLOOR})) AS smape"
        ),
    ]


def concat_history_and_forecasts(backtest: DataFrame, windows: DataFrame) -> DataFrame:
    """Union history and forecasts into one continuous series per route of a single model's backtest."""
    keys = series_keys(windows)
    history = (
        windows.join(backtest, keys, "left_semi")
        .selectExpr(*keys, "start_ts", "posexplode(context_values) AS (place, y)")
        .selectExpr(
            *keys,
            f"date(start_ts) + {DAYS_PER_WEEK} * place AS ds",
            "y",
            "y AS pred",
            "false AS is_forecast",
        )
    )
    return history.unionByName(
        backtest.selectExpr(
            *keys, "ds", "y_true AS y", "yhat AS pred", "true AS is_forecast"
        )
    )


def score_series(forecasts: DataFrame) -> DataFrame:
    """Add each window's ``mase``, ``mae``, ``rmse`` and ``smape`` over its full horizon."""
    temp_cols = {
        "changes": absolute_changes(F.col("context_values"), F.col("season")),
        "errors": F.expr(
            "zip_with(holdout_values, forecast, (actual, guess) -> abs(actual - guess))"
        ),
        "symmetric": F.zip_with("holdout_values", "forecast", symmetric_error),
    }
    scored = with_columns_evaluated_once(
        with_columns_evaluated_once(forecasts, **temp_cols),
        naive_scale=mean(F.col("changes")),
        mae=mean(F.col("errors")),
        rmse=F.expr(
            "sqrt(aggregate(errors, 0D, (so_far, error) -> so_far + error * error) / size(errors))"
        ),
        smape=mean(F.col("symmetric")),
    )
    return scored.withColumn(
        "mase", scaled_error(F.col("mae"), F.col("naive_scale"))
    ).drop(*temp_cols)


def mean_scores(
    scores: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the series count, the unweighted mean of each metric and any ``extra_aggs`` per group."""
    means = (F.avg(metric).alias(metric) for metric in METRICS)
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_series"), *means, *extra_aggs
    )
