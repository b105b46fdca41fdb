"""Cleaning of raw shop exports. Parsing rules are selected by column name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions import cells
from lanewise.operators.quantiles import medians
from lanewise.runtime import persist_on_disk, with_columns_evaluated_once
from lanewise.sources.schemas import (
    LINE_NUMBER,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASURES,
)

NUMBER_COLUMNS = (
    "order_item_id",
    "price",
    "freight_value",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "review_score",
    "geolocation_lat",
    "geolocation_lng",
    *PRODUCT_MEASURES,
)
TIME_COLUMNS = (
    "shipping_limit_date",
    *ORDER_TIMESTAMP_COLUMNS,
    "review_creation_date",
    "review_answer_timestamp",
)
CATEGORY = "product_category_name"
DUPLICATE_COUNT_COLUMN = "copies"


def get_cleaning_rule(column_name: str) -> Callable[[str], Column]:
    """Return the cleaning function for ``column_name``."""
    if column_name in NUMBER_COLUMNS:
        return cells.number
    if column_name in TIME_COLUMNS:
        return cells.timestamp
    if "zip_code_prefix" in column_name:
        return cells.postal_prefix
    if column_name.endswith(("_id", "_city")):
        return cells.lower_name
    if column_name.endswith("_state"):
        return cells.upper_name
    return cells.text


def normalize_cells(df: DataFrame) -> DataFrame:
    """Apply each string column's cleaning rule. This is stateless, so it also supports streaming DataFrames."""
    rules = {
        name: get_cleaning_rule(name) for name, dtype in df.dtypes if dtype == "string"
    }
    if CATEGORY in rules and "product_id" in rules:
        rules[CATEGORY] = cells.category
    if not rules:
        return df
    cleaned_df = with_columns_evaluated_once(
        df, **{name: rule(name) for name, rule in rules.items()}
    )
    return cleaned_df.select(*(f"`{name}`" for name in df.columns))


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with each column's exact median, or with 0 if the column is entirely null."""
    if not columns:
        return df
    # Persist the input because computing the medians scans it at least twice before the fill.
    persisted_df = persist_on_disk(df)
    return persisted_df.fillna(medians(persisted_df, columns, default=0.0))


def deduplicate_with_counts(
    df: DataFrame, count_col: str = DUPLICATE_COUNT_COLUMN
) -> DataFrame:
    """Deduplicate rows and store their occurrence count in ``count_col``. Nulls compare as equal.

    If present, ``line_no`` is excluded from the comparison and its minimum is kept.
    """
    dedup_keys = [f"`{column}`" for column in df.columns if column != LINE_NUMBER]
    line_number_aggs = (
        [F.min(LINE_NUMBER).alias(LINE_NUMBER)] if LINE_NUMBER in df.columns else []
    )
    deduped_df = df.groupBy(*dedup_keys).agg(
        F.count("*").alias(count_col), *line_number_aggs
    )
    return (
        deduped_df.select(*(f"`{column}`" for column in df.columns), count_col)
        if line_number_aggs
        else deduped_df
    )


def clean_with_duplicate_counts(df: DataFrame) -> DataFrame:
    """Normalise values, impute product measures, then deduplicate with occurrence counts in ``copies``.

    Medians are computed before deduplication, so every occurrence of a row contributes to them.
    """
    measure_cols = [name for name in PRODUCT_MEASURES if name in df.columns]
    return deduplicate_with_counts(fill_with_medians(normalize_cells(df), measure_cols))


def clean_table(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a raw export after normalising values and imputing product measures."""
    return clean_with_duplicate_counts(df).drop(DUPLICATE_COUNT_COLUMN)


def quality_metric_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for ``rows_in``, ``rows_out`` and per-column null counts (``missing``).

    The aggregates expect deduplicated rows with a ``copies`` column.
    """
    null_counts = F.expr(
        f"array({', '.join(f'count_if(`{name}` IS NULL)' for name in columns)})"
    )
    return [
        F.expr(f"coalesce(sum({DUPLICATE_COUNT_COLUMN}), 0)").alias("rows_in"),
        F.count("*").alias("rows_out"),
        F.map_from_arrays(F.lit(list(columns)), null_counts).alias("missing"),
    ]


def top_null_columns(limit: int = 8) -> Column:
    """List the columns with the most nulls from ``quality_metric_aggs``, by descending count and then name."""
    return F.expr(f"""transform(
            slice(sort_array(transform(filter(map_entries(missing), entry -> entry.value > 0),
                entry -> struct(-entry.value AS lack, entry.key AS name))), 1, {limit}),
            entry -> struct(entry.name AS column_name, -entry.lack AS n_missing,
                -100D * entry.lack / rows_out AS missing_pct))""")
