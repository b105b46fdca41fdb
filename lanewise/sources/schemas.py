"""Schemas of the input tables. Types are always declared, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
# Numeric columns of the product catalogue. The "lenght" misspelling matches the shop's exports.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
METRICS = ("mase", "mae", "rmse", "smape")
# A row's position in its source file, for jobs that depend on file order.
LINE_NUMBER = "line_no"


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


# Shop exports are read as raw strings. See lanewise.functions.cells for the parsing rules.
SHOP_EXPORT_SCHEMAS = {
    "order_items": _struct(
        **_string_fields("order_id", "order_item_id", "product_id", "seller_id"),
        **_string_fields("shipping_limit_date", "price", "freight_value"),
    ),
    "shop_orders": _struct(
        **_string_fields(
            "order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS
        )
    ),
    "shop_customers": _struct(
        **_string_fields(
            "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"
        )
    ),
    "sellers": _struct(
        **_string_fields(
            "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
        )
    ),
    "products": _struct(
        **_string_fields("product_id", "product_category_name", *PRODUCT_MEASURES)
    ),
    "geolocation": _struct(
        line_no=LongType(),
        **_string_fields(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        ),
        **_string_fields("geolocation_city", "geolocation_state"),
    ),
    "order_reviews": _struct(
        **_string_fields(
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
        ),
        **_string_fields("review_creation_date", "review_answer_timestamp"),
    ),
}

TABLE_SCHEMAS = {
    **SHOP_EXPORT_SCHEMAS,
    "route_panel": _struct(
        network_id=LongType(),
        unique_id=StringType(),
        ds=DateType(),
        y=DoubleType(),
        total_items=LongType(),
    ),
    "forecast_paths": _struct(
        network_id=LongType(),
        **_string_fields("unique_id", "model_name", "split_name"),
        path_no=IntegerType(),
        path_values=ArrayType(DoubleType()),
    ),
    "series_records": _struct(
        series_id=LongType(),
        **_string_fields("dataset", "item_id", "freq"),
        horizon=IntegerType(),
        start_ts=TimestampNTZType(),
        target_values=ArrayType(DoubleType()),
    ),
    "run_scores": _struct(
        run_id=LongType(),
        **_string_fields("model_name", "pred_style", "dataset", "run_key"),
        negated=BooleanType(),
        **_double_fields(*METRICS),
    ),
    "series_recipes": _struct(
        recipe_id=LongType(),
        freq=StringType(),
        start_ts=TimestampNTZType(),
        n_points=IntegerType(),
        form=StringType(),
        blend_id=LongType(),
        scale_config=_struct(
            **_double_fields("base", "linear", "exp", "a", "m", "w", "h", "minute")
        ),
        offset_config=_struct(**_double_fields("linear", "exp")),
        noise_config=_struct(**_double_fields("k", "median", "scale")),
        harmonics=ArrayType(
            _struct(
                component=StringType(),
                n=IntegerType(),
                **_double_fields("sin_coef", "cos_coef"),
            )
        ),
    ),
}

REGIONS_SCHEMA = _struct(
    region_id=StringType(),
    **_double_fields("lat", "lng"),
    state=StringType(),
    n_prefixes=LongType(),
)
