"""Jobs that clean the shop's raw exports and report data quality metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import cells
from lanewise.operators.cleaning import (
    DUPLICATE_COUNT_COLUMN,
    clean_with_duplicate_counts,
    clean_table,
    top_null_columns,
    normalize_cells,
    quality_metric_aggs,
)
from lanewise.operators.order_lines import DEFAULT_VOLUME_CM3, with_product_volume
from lanewise.runtime import intermediates, resolve_output_folder, run_concurrently
from lanewise.sources.csv_files import SUFFIX, list_csv, read_csv, read_csv_cells
from lanewise.sources.files import find_all_by_name
from lanewise.sources.schemas import PRODUCT_MEASURES, SHOP_EXPORT_SCHEMAS
from lanewise.sources.sinks import write_csv, write_json
from lanewise.sources.tables import read_table

__all__ = [
    "clean_addresses",
    "clean_geolocation",
    "clean_order_items",
    "clean_orders",
    "clean_products",
    "clean_reviews",
    "load_appended_exports",
    "missing_value_report",
    "normalize_archive",
    "product_medians_approx",
]

PARTY_TABLES = {"customer": "shop_customers", "seller": "sellers"}
_QUALITY_METRICS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "rows_in": pa.int64(),
        "rows_out": pa.int64(),
        "missing": pa.map_(pa.string(), pa.int64()),
        "output": pa.string(),
    }
)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize IDs and timestamps in raw orders and drop duplicate rows."""
    return clean_table(read_table(spark, data_dir, "shop_orders", spread=True))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize IDs, numbers and timestamps in raw order lines and drop duplicate rows."""
    return clean_table(read_table(spark, data_dir, "order_items", spread=True))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize products, filling missing categories with "unknown" and missing measures with the median."""
    return clean_table(read_table(spark, data_dir, "products"))


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate geolocation records, keeping the line number of the first occurrence."""
    return clean_table(read_table(spark, data_dir, "geolocation"))


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer and seller addresses and union them into one table."""
    address_dfs = (
        clean_table(read_table(spark, data_dir, table_name)).selectExpr(
            f"'{party}' AS party",
            f"{party}_id AS party_id",
            *(
                f"{party}_{name} AS {name}"
                for name in ("zip_code_prefix", "city", "state")
            ),
        )
        for party, table_name in PARTY_TABLES.items()
    )
    return reduce(DataFrame.unionByName, address_dfs)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize IDs, scores and timestamps in reviews, leaving free text unchanged."""
    return clean_table(read_table(spark, data_dir, "order_reviews"))


def missing_value_report(
    spark: SparkSession, data_dir: str, limit: int = 8
) -> DataFrame:
    """Return the columns with the most nulls in each cleaned export."""

    def compute_metrics(name: str) -> DataFrame:
        raw_df = read_table(spark, data_dir, name)
        return clean_with_duplicate_counts(raw_df).agg(
            F.lit(name).alias("table_name"), *quality_metric_aggs(raw_df.columns)
        )

    metrics = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(compute_metrics, name) for name in SHOP_EXPORT_SCHEMAS)
        ),
    )
    ranked = metrics.select(
        "table_name", F.posexplode(top_null_columns(limit)).alias("before", "worst")
    )
    return ranked.selectExpr(
        "table_name",
        "worst.column_name",
        "before + 1 AS place",
        "worst.n_missing",
        "worst.missing_pct",
    )


def product_medians_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the product imputation medians in one scan, with relative rank error at most ``rank_error``."""
    products = with_product_volume(
        normalize_cells(read_table(spark, data_dir, "products"))
    )
    defaults = dict.fromkeys(PRODUCT_MEASURES, 0.0) | {"volume_cm3": DEFAULT_VOLUME_CM3}
    median_exprs = ", ".join(
        f"""struct('{name}' AS measure_name, count({name}) AS n_values,
            coalesce(percentile_approx({name}, 0.5, {round(2 / rank_error)}), {default}D) AS median_value)"""
        for name, default in defaults.items()
    )
    return products.agg(F.expr(f"array({median_exprs}) AS estimates")).select(
        F.inline("estimates")
    )


def normalize_archive(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Clean every CSV export in a folder, and write the cleaned files and a JSON quality report.

    Files are cleaned concurrently, and quality metrics are collected during each write.
    """

    def clean_file(name: str, path: str) -> dict:
        raw_df = read_csv(spark, path, SHOP_EXPORT_SCHEMAS.get(name))
        observation = Observation()
        with intermediates():
            cleaned_df = clean_with_duplicate_counts(raw_df).observe(
                observation, *quality_metric_aggs(raw_df.columns)
            )
            output_path = write_csv(
                cleaned_df.drop(DUPLICATE_COUNT_COLUMN), output_dir, name
            )
        return {"table_name": name, **observation.get, "output": output_path}

    output_dir = resolve_output_folder(spark, output_dir)
    if input_dir.rstrip("/") == output_dir:
        raise ValueError(
            "The cleaned files would take the place of the raw ones; choose another output folder"
        )
    metrics = run_concurrently(
        spark,
        *(partial(clean_file, *entry) for entry in list_csv(spark, input_dir).items()),
    )
    report = (
        spark.createDataFrame(pa.Table.from_pylist(metrics, _QUALITY_METRICS_SCHEMA))
        .withColumn("worst", top_null_columns())
        .selectExpr(
            "table_name",
            "rows_in",
            "rows_out",
            "rows_in - rows_out AS duplicates_removed",
            "map_from_arrays(worst.column_name, worst.missing_pct) AS top_missing_percent",
            "output",
        )
    )
    report_path = write_json(report.orderBy("table_name"), output_dir, "quality_report")
    return (
        spark.read.schema(report.schema)
        .json(report_path)
        .drop("top_missing_percent", "output")
    )


def load_appended_exports(
    spark: SparkSession,
    root: str,
    table_names: Sequence[str] = ("geolocation", "order_reviews"),
) -> DataFrame:
    """Find CSV exports by name under ``root`` and return each record's cells and record number.

    Exports appended to on different systems have mixed line endings, which are handled without
    dropping or splitting records. Missing values become null; all other cells are left unchanged.
    """

    def load_export(name: str, path: str) -> DataFrame:
        cells_with_nulls = F.transform(
            "cells", lambda cell: F.when(~cell.isin(*cells.MISSING_TOKENS), cell)
        )
        return read_csv_cells(spark, path).select(
            F.lit(name).alias("table_name"),
            "record_no",
            cells_with_nulls.alias("cells"),
        )

    paths = find_all_by_name(spark, root, [name + SUFFIX for name in table_names])
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(load_export, *entry) for entry in zip(table_names, paths))
        ),
    )
