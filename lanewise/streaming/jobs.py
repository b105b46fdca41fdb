"""Entry points for the file-based streaming jobs.

Each job processes the new files in ``inbox`` and returns its output table. With a trigger interval in ``every``,
such as "5 minutes", it keeps running instead. Restarting with the same ``state_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.order_lines import CUTOFF, LineLookups
from lanewise.plans.orders import read_shop
from lanewise.plans.routes import read_test_forecasts
from lanewise.streaming import orders, routes
from lanewise.streaming.arrivals import read_file_stream

__all__ = [
    "stream_clean_orders",
    "stream_forecast_error",
    "stream_forecast_refresh",
    "stream_route_stats",
    "stream_weekly_panel",
]


def stream_clean_orders(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean order exports as they arrive, and maintain a deduplicated table."""
    exports = read_file_stream(spark, inbox, "shop_orders", file_format)
    orders.start_clean_orders_stream(exports, state_dir, every).awaitTermination()
    return orders.read_clean_orders(spark, state_dir)


def stream_weekly_panel(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    data_dir: str,
    cutoff: str = CUTOFF,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Update weekly route volumes as order lines arrive, using the static lookup tables in ``data_dir``."""
    lookups = LineLookups.of(
        read_shop(spark, data_dir).as_written(), cutoff=cutoff
    ).materialized()
    items = read_file_stream(spark, inbox, "order_items", file_format)
    orders.start_weekly_panel_stream(
        items, lookups, state_dir, every
    ).awaitTermination()
    return orders.read_current_panel(spark, state_dir)


def stream_route_stats(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Track each route's activity and density as weekly volumes arrive, including late data."""
    volumes = read_file_stream(spark, inbox, "route_panel", file_format)
    routes.start_route_stats_stream(volumes, state_dir, every).awaitTermination()
    return routes.route_stats_table(spark, state_dir).read()


def stream_forecast_refresh(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Refresh each route's four-week baseline forecast as new and late weekly volumes arrive."""
    volumes = read_file_stream(spark, inbox, "route_panel", file_format)
    routes.start_forecast_stream(volumes, state_dir, every).awaitTermination()
    return routes.read_current_forecasts(spark, state_dir)


def stream_forecast_error(
    spark: SparkSession,
    inbox: str,
    state_dir: str,
    data_dir: str,
    first_week: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Track the error of the test forecasts in ``data_dir``, which start on ``first_week``, as actuals arrive."""
    forecasts = routes.materialize_dated_forecasts(
        read_test_forecasts(spark, data_dir), first_week
    )
    volumes = read_file_stream(spark, inbox, "route_panel", file_format)
    routes.start_forecast_errors_stream(
        volumes, forecasts, state_dir, every
    ).awaitTermination()
    return routes.forecast_errors_table(spark, state_dir).read()
