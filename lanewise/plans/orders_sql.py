"""Independent DuckDB reference queries for testing the order jobs."""

from __future__ import annotations

from collections.abc import Mapping

from lanewise.plans.cleaning_sql import CLEAN_TABLES, number, prefix, text, timestamp

TYPED_TABLES = {
    "order_items": f"""
        SELECT {text("order_id")} AS order_id, {text("order_item_id")} AS order_item_id,
            {text("product_id")} AS product_id, {text("seller_id")} AS seller_id,
            {number("freight_value")} AS freight_value, {timestamp("shipping_limit_date")} AS shipping_limit_date
        FROM order_items""",
    "shop_orders": f"""
        SELECT {text("order_id")} AS order_id, {text("customer_id")} AS customer_id, order_status,
            {timestamp("order_purchase_timestamp")} AS order_purchase_timestamp
        FROM shop_orders""",
    "shop_customers": f"""
        SELECT {text("customer_id")} AS customer_id, {prefix("customer_zip_code_prefix")} AS customer_zip_code_prefix
        FROM shop_customers""",
    "sellers": f"""
        SELECT {text("seller_id")} AS seller_id, {prefix("seller_zip_code_prefix")} AS seller_zip_code_prefix
        FROM sellers""",
    "products": f"""
        SELECT {text("product_id")} AS product_id, {number("product_length_cm")} AS product_length_cm,
            {number("product_width_cm")} AS product_width_cm, {number("product_height_cm")} AS product_height_cm
        FROM products""",
}


def great_circle_km(start: str, end: str) -> str:
    return f"""2 * 6371 * asin(sqrt(sin(radians({end}.lat - {start}.lat) / 2) ** 2
        + cos(radians({start}.lat)) * cos(radians({end}.lat)) * sin(radians({end}.lng - {start}.lng) / 2) ** 2))"""


def _region_mapping_sql(addresses_sql: str, party: str) -> str:
    return f"""SELECT DISTINCT {party}_id, {party}_zip_code_prefix[1:2] AS region_id FROM ({addresses_sql})
        WHERE {party}_id IS NOT NULL AND region_id IS NOT NULL"""


def _sizes(tables: Mapping[str, str]) -> str:
    return f"""SELECT product_id, product_length_cm * product_width_cm * product_height_cm AS raw_cm3,
        if(raw_cm3 > 0, raw_cm3, NULL) AS cm3 FROM ({tables["products"]})"""


def _fallback_volume_sql(tables: Mapping[str, str]) -> str:
    return f"(SELECT coalesce(median(cm3), 1000) FROM ({_sizes(tables)}))"


def _routed_lines_sql(tables: Mapping[str, str]) -> str:
    return f"""
        SELECT order_id, order_item_id, date_trunc('week', order_purchase_timestamp)::DATE AS ds,
            seller.region_id AS origin, customer.region_id AS destination,
            coalesce(cm3, {_fallback_volume_sql(tables)}) / 1e6 AS item_volume_m3, product.product_id IS NULL AS unknown_product
        FROM ({tables["order_items"]})
        JOIN ({tables["shop_orders"]}) USING (order_id)
        JOIN ({_region_mapping_sql(tables["shop_customers"], "customer")}) AS customer USING (customer_id)
        JOIN ({_region_mapping_sql(tables["sellers"], "seller")}) AS seller USING (seller_id)
        LEFT JOIN ({_sizes(tables)}) AS product USING (product_id)
        WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
            AND order_purchase_timestamp < TIMESTAMP '2018-08-27'"""


def weekly_panel_sql(tables: Mapping[str, str]) -> str:
    return f"""SELECT origin || '_' || destination AS unique_id, ds, sum(item_volume_m3) AS y,
        count(order_item_id) AS total_items FROM ({_routed_lines_sql(tables)}) GROUP BY ALL"""


REGION_NODES = f"""
WITH points AS (
    SELECT {prefix("geolocation_zip_code_prefix")} AS code, code[1:2] AS region_id, {number("geolocation_lat")} AS lat,
        {number("geolocation_lng")} AS lng, {text("geolocation_state")} AS state
    FROM geolocation WHERE code IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
), voted AS (SELECT *, count(state) OVER (PARTITION BY region_id, state) AS votes FROM points)
SELECT region_id, avg(lat) AS lat, avg(lng) AS lng, first(state ORDER BY votes DESC, state) AS state,
    count(*) AS n_prefixes
FROM voted GROUP BY region_id"""

REGION_MAPPINGS = f"""
SELECT 'customer' AS party, customer_id AS party_id, region_id
FROM ({_region_mapping_sql(TYPED_TABLES["shop_customers"], "customer")})
UNION ALL SELECT 'seller', * FROM ({_region_mapping_sql(TYPED_TABLES["sellers"], "seller")})"""

PRODUCT_VOLUMES = f"""
SELECT product_id, coalesce(cm3, {_fallback_volume_sql(TYPED_TABLES)}) / 1e6 AS item_volume_m3, cm3 IS NULL AS was_filled
FROM ({_sizes(TYPED_TABLES)})"""

ROUTED_ORDER_LINES = _routed_lines_sql(TYPED_TABLES)
WEEKLY_PANEL = weekly_panel_sql(TYPED_TABLES)
CLEANED_WEEKLY_PANEL = weekly_panel_sql(CLEAN_TABLES)

PANEL_METADATA = f"""
UNPIVOT (
    SELECT count(DISTINCT (origin, destination, ds))::DOUBLE AS rows_panel,
        count(DISTINCT (origin, destination))::DOUBLE AS active_routes,
        coalesce(sum(item_volume_m3), 0) AS total_volume_m3,
        (count(*) FILTER (unknown_product))::DOUBLE AS rows_missing_product_volume_filled,
        {_fallback_volume_sql(TYPED_TABLES)} AS median_product_volume_cm3_fallback
    FROM ({ROUTED_ORDER_LINES})
) ON COLUMNS(*) INTO NAME metric VALUE metric_value"""

LINE_FREIGHT_RATES = f"""
WITH centres AS ({REGION_NODES}), combined AS (
    SELECT order_id, seller_zip_code_prefix[1:2] AS origin, customer_zip_code_prefix[1:2] AS destination,
        freight_value, coalesce(cm3 / 1e6, median(cm3 / 1e6) OVER (), 0.05) AS item_volume_m3
    FROM ({TYPED_TABLES["order_items"]})
    JOIN ({TYPED_TABLES["shop_orders"]}) USING (order_id)
    JOIN ({TYPED_TABLES["shop_customers"]}) USING (customer_id)
    JOIN ({TYPED_TABLES["sellers"]}) USING (seller_id)
    LEFT JOIN ({_sizes(TYPED_TABLES)}) USING (product_id)
    WHERE freight_value > 0
)
SELECT combined.*, {great_circle_km("a", "b")} AS distance_km, freight_value / (distance_km * item_volume_m3) AS rate
FROM combined JOIN centres AS a ON a.region_id = origin JOIN centres AS b ON b.region_id = destination
WHERE distance_km > 1e-6"""

FREIGHT_RATE = f"""
WITH rates AS MATERIALIZED ({LINE_FREIGHT_RATES}), limits AS (
    SELECT count(*) AS n_rates, quantile_cont(rate, 0.05) AS q_low, quantile_cont(rate, 0.95) AS q_high FROM rates
)
SELECT *, coalesce((SELECT median(rate) FROM rates WHERE rate BETWEEN q_low AND q_high), 6) AS rate FROM limits"""

TRIMMED_FREIGHT_LINES = f"""
SELECT * FROM ({LINE_FREIGHT_RATES})
QUALIFY rate BETWEEN quantile_cont(rate, 0.05) OVER () AND quantile_cont(rate, 0.95) OVER ()"""
