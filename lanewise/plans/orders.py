"""Jobs that derive regions, a weekly route panel and a freight rate from the shop's orders."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.operators.freight import (
    approximate_median_rate,
    compute_line_rates,
    trim_outliers,
    exact_median_rate,
)
from lanewise.operators.order_lines import (
    CUTOFF,
    PANEL_COLUMNS,
    LineLookups,
    fill_volumes,
    with_product_volume,
    median_volume_cm3,
    panel_summary,
    enrich_order_lines,
    weekly_volumes,
)
from lanewise.operators.ordering import repeat_rows, sample_rows
from lanewise.operators.regions import region_centres, region_mapping, region_nodes
from lanewise.operators.shop import Shop, read_as_written
from lanewise.plans.cleaning import PARTY_TABLES
from lanewise.runtime import (
    materialize,
    materialize_result,
    resolve_output_folder,
    run_concurrently,
)
from lanewise.sources.sinks import write_csv
from lanewise.sources.tables import read_table

__all__ = [
    "build_region_nodes",
    "build_weekly_panel",
    "cleaned_weekly_panel",
    "freight_line_sample",
    "freight_rate",
    "freight_rate_approx",
    "line_freight_rates",
    "panel_metadata",
    "product_volumes",
    "region_mappings",
    "routed_order_lines",
    "trimmed_freight_lines",
]

_LINE_COLUMNS = ("order_id", "origin", "destination")


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the five raw order tables from ``data_dir``."""
    return Shop(*(read_table(spark, data_dir, name) for name in Shop._fields))


def read_region_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region centres from the geolocation table in ``data_dir``."""
    return region_centres(read_table(spark, data_dir, "geolocation"))


def _read_region_mapping(spark: SparkSession, data_dir: str, party: str) -> DataFrame:
    return region_mapping(
        read_as_written(read_table(spark, data_dir, PARTY_TABLES[party])), party
    )


def write_mappings(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write ``customer_regions.csv`` and ``seller_regions.csv``."""
    mappings = {
        f"{party}_regions": _read_region_mapping(spark, data_dir, party)
        for party in PARTY_TABLES
    }
    run_concurrently(
        spark,
        *(
            partial(write_csv, mapping, folder, name)
            for name, mapping in mappings.items()
        ),
    )


def write_regions(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write ``regions.csv`` and return its rows."""
    regions = materialize(region_nodes(read_table(spark, data_dir, "geolocation")))
    write_csv(regions, folder, "regions", order_by=["region_id"])
    return regions


def write_panel(order_items: DataFrame, lookups: LineLookups, folder: str) -> DataFrame:
    """Write ``panel_metadata.csv`` and ``weekly_panel.csv``, and return the panel."""
    weekly_aggregates = materialize(
        weekly_volumes(enrich_order_lines(order_items, lookups))
    )
    panel = weekly_aggregates.select(*PANEL_COLUMNS)
    run_concurrently(
        order_items.sparkSession,
        partial(
            write_csv,
            panel_summary(weekly_aggregates, lookups.fallback_cm3),
            folder,
            "panel_metadata",
        ),
        partial(write_csv, panel, folder, "weekly_panel", order_by=["unique_id", "ds"]),
    )
    return panel


def region_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every customer and seller to its two-digit postal regions."""
    mappings = (
        _read_region_mapping(spark, data_dir, party).selectExpr(
            f"'{party}' AS party", f"{party}_id AS party_id", "region_id"
        )
        for party in PARTY_TABLES
    )
    return reduce(DataFrame.unionByName, mappings)


def build_region_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each postal region's centre and state, along with the customer and seller region mappings."""
    writer_args = (spark, data_dir, resolve_output_folder(spark, output_dir))
    regions, _ = run_concurrently(
        spark,
        partial(write_regions, *writer_args),
        partial(write_mappings, *writer_args),
    )
    return regions


def product_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product row's shipping volume, imputing the median when dimensions are missing or invalid."""
    products = with_product_volume(
        read_as_written(read_table(spark, data_dir, "products"))
    )
    return fill_volumes(products, median_volume_cm3(products)).select(
        "product_id", "item_volume_m3", "was_filled"
    )


def routed_order_lines(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Enrich each line of a valid order with its week, origin, destination and volume."""
    shop = read_shop(spark, data_dir).as_written()
    lines = enrich_order_lines(shop.order_items, LineLookups.of(shop, cutoff=cutoff))
    return repeat_rows(lines, "copies", "copy_no").drop("copies", "copy_no")


def build_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Write the shipped volume per route and week, along with the panel metadata."""
    shop = read_shop(spark, data_dir).as_written()
    return write_panel(
        shop.order_items,
        LineLookups.of(shop, cutoff=cutoff),
        resolve_output_folder(spark, output_dir),
    )


def panel_metadata(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Summarise the weekly panel's size, total volume and use of the fallback volume."""
    shop = read_shop(spark, data_dir).as_written()
    lookups = LineLookups.of(shop, cutoff=cutoff)
    return panel_summary(
        weekly_volumes(enrich_order_lines(shop.order_items, lookups)),
        lookups.fallback_cm3,
    )


def cleaned_weekly_panel(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Build the weekly panel from cleaned tables, with join keys normalised and rows deduplicated."""
    shop = read_shop(spark, data_dir).cleaned()
    return weekly_volumes(
        enrich_order_lines(shop.order_items, LineLookups.of(shop, cutoff=cutoff))
    ).select(*PANEL_COLUMNS)


def _read_freight_rates(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    return compute_line_rates(
        read_shop(spark, data_dir).as_written(),
        read_region_centres(spark, data_dir),
        keep,
    )


def line_freight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's freight rate per kilometre per cubic metre."""
    return _read_freight_rates(spark, data_dir, _LINE_COLUMNS)


def trimmed_freight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines used for the freight rate: those with rates between the 5th and 95th percentiles."""
    return trim_outliers(line_freight_rates(spark, data_dir))[0]


def freight_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median freight rate after trimming the top and bottom 5% of rates."""
    return materialize_result(
        lambda: exact_median_rate(_read_freight_rates(spark, data_dir))
    )


def freight_rate_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the freight rate and its trimming bounds from a single quantile sketch, within ``rank_error``."""
    return materialize_result(
        lambda: approximate_median_rate(
            _read_freight_rates(spark, data_dir), rank_error
        )
    )


def freight_line_sample(
    spark: SparkSession, data_dir: str, size: int = 200_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible, uniform sample of order lines with their freight rates."""
    # Exclude distance and rate: they derive from these columns, and their floating-point values vary with summation order.
    key_columns = (*_LINE_COLUMNS, "freight_value", "item_volume_m3")
    return materialize_result(
        lambda: sample_rows(
            line_freight_rates(spark, data_dir), size, key_columns, seed
        )
    )
