"""Streaming queries over weekly route volumes. Each route's rows are partially aggregated before the shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.calendar import DAYS_PER_WEEK, WEEKS_PER_MONTH, add_weeks
from lanewise.operators.panel import filter_valid_rows, weekly_totals, with_density
from lanewise.runtime import materialize
from lanewise.sources.stores import KeyedTable
from lanewise.streaming.arrivals import start_merge_stream, upsert_changes

_SERIES_KEYS = ["network_id", "unique_id"]
_ROUTE_KEY_SCHEMA = "network_id bigint, unique_id string"
# A forecast repeats the four weeks that start this many days before a route's latest date.
_LOOKBACK_DAYS = (WEEKS_PER_MONTH - 1) * DAYS_PER_WEEK


def route_stats_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the statistics table maintained by ``start_route_stats_stream``."""
    stats_schema = "first_ds date, last_ds date, active_weeks bigint, total_volume_m3 double, density double"
    return KeyedTable(
        spark, f"{folder}/table", f"{_ROUTE_KEY_SCHEMA}, {stats_schema}", _SERIES_KEYS
    )


def start_route_stats_stream(
    volumes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each route's activity and density, keeping its distinct dates and total volume as state."""
    activity = (
        filter_valid_rows(volumes)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.expr("min(ds) AS first_ds"),
            F.expr("max(ds) AS last_ds"),
            F.expr("size(collect_set(ds)) AS active_weeks"),
            F.expr("sum(y) AS total_volume_m3"),
        )
    )
    table = route_stats_table(volumes.sparkSession, folder)
    return start_merge_stream(
        with_density(activity), partial(upsert_changes, table), folder, every
    )


def _recent_weeks_table(spark: SparkSession, folder: str) -> KeyedTable:
    state_schema = (
        "first_ds date, last_ds date, recent map<date, double>, forecast array<double>"
    )
    return KeyedTable(
        spark, f"{folder}/table", f"{_ROUTE_KEY_SCHEMA}, {state_schema}", _SERIES_KEYS
    )


def read_current_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forecasts maintained by ``start_forecast_stream``, one row per route and week."""
    weeks = (
        _recent_weeks_table(spark, folder)
        .read()
        .selectExpr("*", "posexplode(forecast) AS (place, yhat)")
    )
    return weeks.selectExpr(
        *_SERIES_KEYS,
        "place + 1 AS week_idx",
        f"last_ds + {DAYS_PER_WEEK} * week_idx AS ds",
        "yhat",
    )


def start_forecast_stream(
    volumes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a forecast that repeats each route's last four weeks, or its last week if its history is shorter.

    The table is the only state. A route's latest date never decreases, so besides the forecast it
    needs only its first date and the totals for dates within the lookback window.
    """
    table = _recent_weeks_table(volumes.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        state_df = table.look_up(batch_df.select(*_SERIES_KEYS).distinct())
        history_df = state_df.selectExpr(
            *_SERIES_KEYS, "first_ds", "explode(recent) AS (ds, y)"
        )
        weeks = (
            history_df.unionByName(
                batch_df.selectExpr(*_SERIES_KEYS, "ds AS first_ds", "ds", "y")
            )
            .groupBy(*_SERIES_KEYS, "ds")
            .agg(F.min("first_ds").alias("first_ds"), F.sum("y").alias("y"))
        )
        routes = weeks.groupBy(*_SERIES_KEYS).agg(
            F.expr("min(first_ds) AS first_ds"),
            F.expr("max(ds) AS last_ds"),
            F.expr("collect_list(struct(ds, y)) AS weeks"),
        )
        lags_expr = f"sequence({_LOOKBACK_DAYS}, 0, -{DAYS_PER_WEEK})"
        source_date_expr = f"if(datediff(last_ds, first_ds) < {_LOOKBACK_DAYS}, last_ds, last_ds - days_back)"
        updates_df = routes.selectExpr(
            "*",
            f"map_from_entries(filter(weeks, week -> datediff(last_ds, week.ds) <= {_LOOKBACK_DAYS})) AS recent",
            f"transform({lags_expr}, days_back -> coalesce(recent[{source_date_expr}], 0)) AS forecast",
        )
        table.upsert(updates_df, label)

    return start_merge_stream(filter_valid_rows(volumes), merge_batch, folder, every)


def forecast_errors_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the error metrics table maintained by ``start_forecast_errors_stream``."""
    schema = "network_id bigint, model_name string, n_points bigint, total_y double, total_yhat double, mae double"
    return KeyedTable(spark, f"{folder}/table", schema, ["network_id", "model_name"])


def materialize_dated_forecasts(forecasts: DataFrame, first_week: str) -> DataFrame:
    """Assign weekly dates to point forecasts, with step 1 on ``first_week``, and materialize them for repeated joins."""
    week = add_weeks(F.to_date(F.lit(first_week)), F.expr("step - 1"))
    return materialize(
        forecasts.select(*_SERIES_KEYS, "model_name", week.alias("ds"), "yhat")
    )


def start_forecast_errors_stream(
    volumes: DataFrame, forecasts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each model's error per network as actuals for ``materialize_dated_forecasts`` arrive or are revised.

    State is kept only for forecast weeks, and metrics are recomputed only for networks whose actuals changed.
    """
    spark = volumes.sparkSession
    join_keys = [*_SERIES_KEYS, "ds"]
    actuals = KeyedTable(
        spark,
        f"{folder}/actuals",
        f"{_ROUTE_KEY_SCHEMA}, ds date, y double",
        join_keys,
        bucket_by=["network_id"],
    )
    errors = forecast_errors_table(spark, folder)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        upsert_changes(actuals, batch_df, label)
        changed_networks = actuals.delivered(label).select("network_id").distinct()
        metrics_df = (
            actuals.look_up(changed_networks)
            .join(forecasts, join_keys)
            .groupBy("network_id", "model_name")
            .agg(
                F.expr("count(*) AS n_points"),
                F.expr("sum(y) AS total_y"),
                F.expr("sum(yhat) AS total_yhat"),
                F.expr("avg(abs(y - yhat)) AS mae"),
            )
        )
        errors.upsert(metrics_df, label)

    first_ds, last_ds = forecasts.agg(F.min("ds"), F.max("ds")).first()
    return start_merge_stream(
        weekly_totals(volumes.filter(F.col("ds").between(first_ds, last_ds))),
        merge_batch,
        folder,
        every,
    )
