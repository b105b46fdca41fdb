"""Estimate the freight rate per kilometre and cubic metre from order line freight charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lanewise.operators.cleaning import deduplicate_with_counts
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.order_lines import (
    CM3_PER_M3,
    fill_volumes,
    with_product_volume,
    median_volume_cm3,
)
from lanewise.operators.ordering import materialize_and_repeat
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.regions import party_regions, with_distance
from lanewise.operators.shop import Shop
from lanewise.runtime import with_columns_evaluated_once

# Fallbacks for when there is no freight history, or no line has a known volume.
DEFAULT_RATE = 6.0
DEFAULT_LINE_VOLUME_M3 = 0.05
# Lines at or below this distance give no meaningful per-kilometre rate.
MIN_DISTANCE_KM = 1e-6
TRIM_QUANTILES = (0.05, 0.95)


def join_freight_lines(shop: Shop) -> DataFrame:
    """Join items with a positive freight charge to their order, customer, seller and product.

    Lookups are deduplicated before the join; ``copies`` counts the rows it would otherwise produce.
    """

    def build_deduped_lookup(df: DataFrame, entity: str, how: str = "inner") -> Lookup:
        return Lookup(
            deduplicate_with_counts(df, f"{entity}_copies"), [f"{entity}_id"], how
        )

    items = with_columns_evaluated_once(
        shop.order_items, freight_value=F.col("freight_value")
    ).filter("freight_value > 0")
    destination_lookup = build_deduped_lookup(
        party_regions(shop.shop_customers, "customer", "destination"), "customer"
    )
    order_destinations = join_lookups(
        shop.shop_orders.select("order_id", "customer_id"), destination_lookup
    )
    orders = order_destinations.groupBy("order_id", "destination").agg(
        F.sum("customer_copies").alias("order_copies")
    )
    return join_lookups(
        items.select("order_id", "seller_id", "product_id", "freight_value"),
        Lookup(orders, ["order_id"]),
        build_deduped_lookup(party_regions(shop.sellers, "seller", "origin"), "seller"),
        build_deduped_lookup(
            with_product_volume(shop.products).select("product_id", "volume_cm3"),
            "product",
            "left",
        ),
    ).selectExpr(
        "* EXCEPT (order_copies, seller_copies, product_copies)",
        "order_copies * seller_copies * coalesce(product_copies, 1) AS copies",
    )


def compute_line_rates(
    shop: Shop, centroids: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``rate`` of each line shipped between two regions with known centroids.

    ``extra_cols`` are passed through as the first output columns. The joined lines are materialized
    once, because both the median volume and the rate quantiles scan them.
    """
    lines_with_distance = with_distance(
        join_freight_lines(shop), centroids, "origin", "destination"
    )
    lines = materialize_and_repeat(
        lines_with_distance.select(
            *extra_cols, "freight_value", "volume_cm3", "distance_km", "copies"
        ),
        "copies",
    )
    fallback_cm3 = median_volume_cm3(lines, DEFAULT_LINE_VOLUME_M3 * CM3_PER_M3)
    return fill_volumes(
        lines.filter(F.col("distance_km") > MIN_DISTANCE_KM), fallback_cm3
    ).selectExpr(
        *extra_cols,
        "freight_value",
        "item_volume_m3",
        "distance_km",
        "try_divide(freight_value, distance_km * item_volume_m3) AS rate",
    )


def trim_outliers(
    rates: DataFrame, trim_quantiles: tuple[float, float] = TRIM_QUANTILES
) -> tuple[DataFrame, Row]:
    """Return the rows with ``rate`` between two exact quantiles, and a Row of ``n_rates``, ``q_low`` and ``q_high``."""
    quantile_specs = {
        "q_low": ("rate", trim_quantiles[0]),
        "q_high": ("rate", trim_quantiles[1]),
    }
    stats = exact_quantiles(
        rates, quantile_specs, F.count("rate").alias("n_rates")
    ).first()
    return rates.filter(F.col("rate").between(stats.q_low, stats.q_high)), stats


def exact_median_rate(
    rates: DataFrame, trim_quantiles: tuple[float, float] = TRIM_QUANTILES
) -> DataFrame:
    """Return one row with the ``trim_outliers`` statistics and the exact median ``rate`` after trimming."""
    trimmed_rates, (n_rates, q_low, q_high) = trim_outliers(rates, trim_quantiles)
    return exact_quantiles(trimmed_rates, {"rate": ("rate", 0.5)}).select(
        F.lit(n_rates).cast("bigint").alias("n_rates"),
        F.lit(q_low).cast("double").alias("q_low"),
        F.lit(q_high).cast("double").alias("q_high"),
        F.coalesce("rate", F.lit(DEFAULT_RATE)).alias("rate"),
    )


def approximate_median_rate(
    rates: DataFrame,
    rank_error: float,
    trim_quantiles: tuple[float, float] = TRIM_QUANTILES,
) -> DataFrame:
    """Approximate ``exact_median_rate`` with a single sketch. Each quantile is within ``rank_error`` of its target rank."""
    sketch = F.percentile_approx(
        "rate",
        [trim_quantiles[0], sum(trim_quantiles) / 2, trim_quantiles[1]],
        round(2 / rank_error),
    )
    return rates.agg(
        F.count("rate").alias("n_rates"), sketch.alias("sketch")
    ).selectExpr(
        "n_rates",
        "sketch[0] AS q_low",
        "sketch[2] AS q_high",
        f"coalesce(sketch[1], {DEFAULT_RATE}D) AS rate",
    )
