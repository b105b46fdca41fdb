"""Independent DuckDB reference queries used to test the cleaning jobs."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]+"


def text(cell: str) -> str:
    return f"(CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN {cell} END)"


def _strip_whitespace(cell: str) -> str:
    return f"regexp_replace({text(cell)}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def number(cell: str) -> str:
    value = f"try_cast({_strip_whitespace(cell)} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({_strip_whitespace(cell)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def timestamp(cell: str) -> str:
    matches_format = rf"regexp_full_match({_strip_whitespace(cell)}, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')"
    value = f"try_strptime({_strip_whitespace(cell)}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])"
    return f"(CASE WHEN {matches_format} AND year({value}) > 0 THEN {value} END)"


def prefix(cell: str) -> str:
    value = number(cell)
    return f"(CASE WHEN {value} BETWEEN 0 AND 999999999 AND {value} % 1 = 0 THEN printf('%05d', {value}::BIGINT) END)"


def _normalize_name(cell: str, case: str = "lower") -> str:
    return f"(CASE WHEN lower({_strip_whitespace(cell)}) NOT IN ('', 'nan', 'none') THEN {case}({_strip_whitespace(cell)}) END)"


def _select_list(transform, *columns: str) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns)


def _address_columns(party: str) -> str:
    return f"""{_select_list(prefix, f"{party}_zip_code_prefix")}, {_select_list(_normalize_name, f"{party}_city")},
        {_normalize_name(f"{party}_state", "upper")} AS {party}_state"""


def _fill_with_median(measure: str) -> str:
    return f"coalesce({number(measure)}, median({number(measure)}) OVER (), 0)"


CLEAN_ORDERS = f"""
SELECT DISTINCT {_select_list(_normalize_name, "order_id", "customer_id")}, {_select_list(text, "order_status")},
    {_select_list(timestamp, "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date")},
    {_select_list(timestamp, "order_delivered_customer_date", "order_estimated_delivery_date")}
FROM shop_orders"""

CLEAN_ORDER_ITEMS = f"""
SELECT DISTINCT {_select_list(_normalize_name, "order_id")}, {_select_list(number, "order_item_id")},
    {_select_list(_normalize_name, "product_id", "seller_id")}, {_select_list(timestamp, "shipping_limit_date")},
    {_select_list(number, "price", "freight_value")}
FROM order_items"""

CLEAN_PRODUCTS = f"""
SELECT DISTINCT {_select_list(_normalize_name, "product_id")},
    coalesce(lower({_strip_whitespace("product_category_name")}), 'unknown') AS product_category_name,
    {_select_list(_fill_with_median, "product_name_lenght", "product_description_lenght", "product_photos_qty")},
    {_select_list(_fill_with_median, "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")}
FROM products"""

CLEAN_GEOLOCATION = f"""
SELECT min(line_no) AS line_no, {_select_list(prefix, "geolocation_zip_code_prefix")},
    {_select_list(number, "geolocation_lat", "geolocation_lng")}, {_select_list(_normalize_name, "geolocation_city")},
    {_normalize_name("geolocation_state", "upper")} AS geolocation_state
FROM geolocation GROUP BY ALL"""

CLEAN_REVIEWS = f"""
SELECT DISTINCT {_select_list(_normalize_name, "review_id", "order_id")}, {_select_list(number, "review_score")},
    {_select_list(text, "review_comment_title", "review_comment_message")},
    {_select_list(timestamp, "review_creation_date", "review_answer_timestamp")}
FROM order_reviews"""

CLEAN_TABLES = {
    "order_items": CLEAN_ORDER_ITEMS,
    "shop_orders": CLEAN_ORDERS,
    "shop_customers": f"SELECT DISTINCT {_select_list(_normalize_name, 'customer_id')}, {_address_columns('customer')} FROM shop_customers",
    "sellers": f"SELECT DISTINCT {_select_list(_normalize_name, 'seller_id')}, {_address_columns('seller')} FROM sellers",
    "products": CLEAN_PRODUCTS,
    "geolocation": CLEAN_GEOLOCATION,
    "order_reviews": CLEAN_REVIEWS,
}

CLEAN_ADDRESSES = f"""
SELECT * FROM (
    SELECT 'customer', * FROM ({CLEAN_TABLES["shop_customers"]})
    UNION ALL SELECT 'seller', * FROM ({CLEAN_TABLES["sellers"]})
) AS addresses(party, party_id, zip_code_prefix, city, state)"""

_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, * FROM (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM ({query}))
        UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))"""
    for table_name, query in CLEAN_TABLES.items()
)

MISSING_VALUE_REPORT = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS place,
    n_missing, 100 * n_missing / n_rows AS missing_pct
FROM ({_NULL_COUNTS_SQL}) WHERE n_missing > 0 QUALIFY place <= 8"""
