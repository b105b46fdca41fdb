"""Aggregate order lines into weekly shipped volume per route."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.calendar import week_start
from lanewise.functions.geo import route_key
from lanewise.operators.cleaning import deduplicate_with_counts
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.quantiles import medians
from lanewise.operators.regions import region_mapping
from lanewise.operators.shop import PRODUCT_DIMENSION_COLUMNS, Shop
from lanewise.runtime import materialize, run_concurrently, with_columns_evaluated_once

# The statuses of orders that ship, and the Monday from which the exports are incomplete.
VALID_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")
CUTOFF = "2018-08-27"

CM3_PER_M3 = 1e6
DEFAULT_VOLUME_CM3 = 1000.0
PANEL_COLUMNS = ("unique_id", "ds", "y", "total_items")


def filter_valid_orders(
    orders: DataFrame, statuses: Sequence[str] = VALID_STATUSES, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the orders in ``statuses`` purchased before the ``cutoff`` date, with their week start as ``ds``."""
    shippable_orders = orders.filter(F.col("order_status").isin(*statuses))
    dated_orders = with_columns_evaluated_once(
        shippable_orders, bought=F.expr("CAST(order_purchase_timestamp AS date)")
    )
    return dated_orders.filter(F.col("bought") < F.to_date(F.lit(cutoff))).select(
        "order_id", "customer_id", week_start(F.col("bought")).alias("ds")
    )


def with_product_volume(products: DataFrame) -> DataFrame:
    """Add ``volume_cm3`` from the product dimensions, or null if the result is not positive."""
    with_volume = with_columns_evaluated_once(
        products, volume_cm3=F.expr(" * ".join(PRODUCT_DIMENSION_COLUMNS))
    )
    return with_volume.withColumn(
        "volume_cm3", F.expr("if(volume_cm3 > 0, volume_cm3, NULL)")
    )


def median_volume_cm3(
    measured: DataFrame, default: float = DEFAULT_VOLUME_CM3
) -> float:
    """Return the median of the valid product volumes, used to impute missing ones."""
    return medians(measured, ["volume_cm3"], default)["volume_cm3"]


def fill_volumes(measured: DataFrame, fallback_cm3: float) -> DataFrame:
    """Add ``item_volume_m3``, imputing nulls from ``fallback_cm3`` and flagging them in ``was_filled``."""
    return measured.withColumns(
        {
            "item_volume_m3": F.coalesce("volume_cm3", F.lit(fallback_cm3))
            / CM3_PER_M3,
            "was_filled": F.isnull("volume_cm3"),
        }
    )


@dataclass(frozen=True)
class LineLookups:
    """Lookup tables that provide an order line's week, origin, destination and volume.

    Orders and products are deduplicated with counts, so a line is weighted by the number of
    duplicates instead of fanning out in the join.
    """

    orders: DataFrame
    sellers: DataFrame
    products: DataFrame
    fallback_cm3: float

    @classmethod
    def of(cls, shop: Shop, cutoff: str = CUTOFF) -> LineLookups:
        customers = region_mapping(shop.shop_customers, "customer")
        sellers = region_mapping(shop.sellers, "seller")
        return cls.from_mappings(
            shop.shop_orders, shop.products, customers, sellers, cutoff
        )

    @classmethod
    def from_mappings(
        cls,
        orders: DataFrame,
        products: DataFrame,
        customers: DataFrame,
        sellers: DataFrame,
        cutoff: str = CUTOFF,
    ) -> LineLookups:
        """Build the lookups from typed orders and products and the two region mappings."""
        product_volumes = with_product_volume(products).select(
            "product_id", "volume_cm3"
        )
        destinations = Lookup(
            customers.withColumnRenamed("region_id", "destination"), ["customer_id"]
        )
        enriched_orders, fallback_cm3 = run_concurrently(
            orders.sparkSession,
            partial(
                join_lookups,
                filter_valid_orders(orders, cutoff=cutoff),
                destinations,
                keys_like=orders,
            ),
            partial(median_volume_cm3, product_volumes),
        )
        return cls(
            orders=deduplicate_with_counts(
                enriched_orders.drop("customer_id"), "order_copies"
            ),
            sellers=sellers.withColumnRenamed("region_id", "origin"),
            products=deduplicate_with_counts(product_volumes, "product_copies"),
            fallback_cm3=fallback_cm3,
        )

    def materialized(self) -> LineLookups:
        """Return a copy with the lookup tables materialized, for reuse across batches of order lines."""
        tables = (self.orders, self.sellers, self.products)
        orders, sellers, products = run_concurrently(
            self.orders.sparkSession, *(partial(materialize, table) for table in tables)
        )
        return replace(self, orders=orders, sellers=sellers, products=products)


def enrich_order_lines(items: DataFrame, lookups: LineLookups) -> DataFrame:
    """Enrich typed order items with their week, origin, destination and volume; ``copies`` is the row weight."""
    joined = join_lookups(
        items.select("order_id", "order_item_id", "seller_id", "product_id"),
        Lookup(lookups.orders, ["order_id"]),
        Lookup(lookups.sellers, ["seller_id"]),
        Lookup(lookups.products, ["product_id"], "left"),
    )
    return fill_volumes(joined, lookups.fallback_cm3).selectExpr(
        "order_id",
        "order_item_id",
        "ds",
        "origin",
        "destination",
        "item_volume_m3",
        "product_copies IS NULL AS unknown_product",
        "order_copies * coalesce(product_copies, 1) AS copies",
    )


def weekly_volumes(lines: DataFrame) -> DataFrame:
    """Aggregate enriched lines by route and week: cubic metres, items with an ID and lines with an unknown product."""
    route = route_key(F.col("origin"), F.col("destination")).alias("unique_id")
    return lines.groupBy(route, "ds").agg(
        F.expr("sum(item_volume_m3 * copies) AS y"),
        F.expr("sum(if(order_item_id IS NULL, 0, copies)) AS total_items"),
        F.expr("sum(if(unknown_product, copies, 0)) AS unknown_lines"),
    )


def panel_summary(panel: DataFrame, fallback_cm3: float) -> DataFrame:
    """Return five summary metrics for a ``weekly_volumes`` panel, as rows of ``metric`` and ``metric_value``."""
    metrics = F.expr(f"""map(
            'rows_panel', double(count(*)),
            'active_routes', double(count(DISTINCT unique_id)),
            'total_volume_m3', coalesce(sum(y), 0D),
            'rows_missing_product_volume_filled', coalesce(double(sum(unknown_lines)), 0D),
            'median_product_volume_cm3_fallback', double('{fallback_cm3!r}'))""")
    return panel.agg(metrics.alias("figures")).select(
        F.explode("figures").alias("metric", "metric_value")
    )
