"""End-to-end pipelines from the shop's raw exports to model-ready files and hub plans.

Stages exchange data through files. With ``resume``, completed stages are skipped, so an interrupted
job continues where it left off, even without the raw exports. Outputs written with different
settings are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting import Forecaster
from lanewise.forecasting.baselines import line
from lanewise.operators.freight import compute_line_rates, exact_median_rate
from lanewise.operators.hub_inputs import PlanningConfig
from lanewise.operators.order_lines import CUTOFF, LineLookups
from lanewise.operators.panel import SPLITS, SplitRule, pack_splits, route_windows
from lanewise.operators.shop import Shop, read_as_written
from lanewise.plans.hubs import solve_hub_plans
from lanewise.plans.orders import read_shop, write_mappings, write_panel, write_regions
from lanewise.plans.panels import read_panel, read_splits, write_splits
from lanewise.plans.routes import FUTURE_WEEKS, to_future_rows
from lanewise.runtime import (
    intermediates,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from lanewise.sources.csv_files import read_csv
from lanewise.sources.files import archive_existing_output
from lanewise.sources.schemas import REGIONS_SCHEMA
from lanewise.sources.settings import has_settings, save_or_validate_settings
from lanewise.sources.sinks import write_csv
from lanewise.sources.tables import stage_csv_as_parquet, read_table

__all__ = ["orders_to_hub_plan", "orders_to_splits"]


class _Stage(NamedTuple):
    """A pipeline stage, its CSV outputs and all settings that affect them."""

    outputs: Sequence[str]
    run: Callable[[], object]
    settings: dict[str, Any]


def _run_stages(
    spark: SparkSession, folder: str, resume: bool, *stages: _Stage
) -> None:
    """Run stages in order. With ``resume``, start after the last completed stage.

    A stage's settings are saved once all its outputs are written and serve as its completion marker.
    """
    paths = [[f"{folder}/{name}.csv" for name in stage.outputs] for stage in stages]
    completed_stages = (
        i + 1
        for i, stage_paths in enumerate(paths)
        if resume and all(has_settings(spark, path) for path in stage_paths)
    )
    if start_index := max(completed_stages, default=0):
        save_or_validate_settings(
            spark, paths[start_index - 1][0], stages[start_index - 1].settings
        )
    # Archive stale outputs first, so a later resume doesn't mistake them for this run's.
    for path in (path for stage_paths in paths[start_index:] for path in stage_paths):
        archive_existing_output(spark, path)
    for stage, stage_paths in zip(stages[start_index:], paths[start_index:]):
        with intermediates():
            stage.run()
        for path in stage_paths:
            save_or_validate_settings(spark, path, stage.settings)


def orders_to_splits(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str | None = None,
    resume: bool = False,
    cutoff: str = CUTOFF,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Build region mappings, a weekly panel and train/validation/test splits from raw exports."""
    folder = resolve_output_folder(spark, processed_dir)
    mapping_names = ("customer_regions", "seller_regions")

    def build_panel() -> None:
        items, orders, products = (
            read_as_written(read_table(spark, raw_dir, name))
            for name in ("order_items", "shop_orders", "products")
        )
        customers, sellers = (
            read_csv(spark, f"{folder}/{name}.csv") for name in mapping_names
        )
        write_panel(
            items,
            LineLookups.from_mappings(orders, products, customers, sellers, cutoff),
            folder,
        )

    def build_splits() -> None:
        write_splits(read_panel(spark, f"{folder}/weekly_panel.csv"), folder, rule)

    _run_stages(
        spark,
        folder,
        resume,
        _Stage(mapping_names, partial(write_mappings, spark, raw_dir, folder), {}),
        _Stage(("weekly_panel", "panel_metadata"), build_panel, {"cutoff": cutoff}),
        _Stage(
            (*SPLITS, "split_stats"), build_splits, {"cutoff": cutoff, **asdict(rule)}
        ),
    )
    return read_splits(spark, folder)


def orders_to_hub_plan(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str | None = None,
    forecaster: Forecaster = line,
    resume: bool = False,
    cutoff: str = CUTOFF,
    rule: SplitRule = SplitRule(),
    planning: PlanningConfig = PlanningConfig(),
) -> DataFrame:
    """Build six monthly hub plans from raw exports, using the shop's historical freight rate by default.

    Routes are forecast with a linear trend unless another ``forecaster`` is given. The demand
    forecast and freight rate are independent, so they are computed concurrently.
    """
    folder = resolve_output_folder(spark, processed_dir)

    def forecast_demand(shop_dir: str) -> None:
        splits = orders_to_splits(spark, shop_dir, folder, resume, cutoff, rule)
        write_csv(
            to_future_rows(
                forecaster(route_windows(pack_splits(splits), FUTURE_WEEKS))
            ),
            folder,
            "future_forecast",
        )

    def write_freight_rate(shop_dir: str) -> None:
        rates = compute_line_rates(
            read_shop(spark, shop_dir).as_written(),
            read_csv(spark, f"{folder}/regions.csv", REGIONS_SCHEMA),
        )
        write_csv(exact_median_rate(rates), folder, "freight_rate")

    def resolve_freight_rate(shop_dir: str) -> float:
        regions_stage = _Stage(
            ["regions"], partial(write_regions, spark, raw_dir, folder), {}
        )
        if planning.rate is not None:
            _run_stages(spark, folder, resume, regions_stage)
            return float(planning.rate)
        _run_stages(
            spark,
            folder,
            resume,
            regions_stage,
            _Stage(["freight_rate"], partial(write_freight_rate, shop_dir), {}),
        )
        return float(read_csv(spark, f"{folder}/freight_rate.csv").first().rate)

    with intermediates():
        shop_dir = (
            raw_dir if resume else stage_csv_as_parquet(spark, raw_dir, Shop._fields)
        )
        _, rate = run_concurrently(
            spark,
            partial(forecast_demand, shop_dir),
            partial(resolve_freight_rate, shop_dir),
        )
    # The shop is planned as a single network. Materialize its ID so Spark can't constant-fold the join key.
    demand_forecast = read_csv(spark, f"{folder}/future_forecast.csv")
    routes = materialize(
        demand_forecast.selectExpr(
            "0 AS network_id", "unique_id", "int(week_idx) AS step", "double(yhat)"
        )
    )
    solutions = solve_hub_plans(
        routes,
        read_csv(spark, f"{folder}/regions.csv", REGIONS_SCHEMA),
        replace(planning, rate=rate),
    )
    plans = materialize(
        solutions.drop("network_id", "max_hubs", "n_priced").withColumn(
            "rate", F.lit(rate)
        )
    )
    write_csv(plans, folder, "hub_plans", order_by=["month_idx"])
    return plans.select(
        "month_idx",
        "status",
        "total_demand",
        "capacity",
        "rate",
        "opened_hubs",
        "total_cost",
    )
