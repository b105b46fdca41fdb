"""Streaming queries over the shop's orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewise.operators.cleaning import normalize_cells
from lanewise.operators.order_lines import PANEL_COLUMNS, LineLookups
from lanewise.plans.upserts import merge_order_lines, read_stored_panel
from lanewise.streaming.arrivals import start, start_merge_stream


def start_clean_orders_stream(
    orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate incoming orders, and append them to a Parquet table.

    Duplicates can arrive arbitrarily late, so the state holds every distinct row. A large history needs
    the RocksDB state store, which ``lanewise.session`` configures.
    """
    deduplicated_df = normalize_cells(orders).dropDuplicates()
    return start(
        deduplicated_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        every,
    )


def read_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders written by ``start_clean_orders_stream``."""
    return spark.read.parquet(f"{folder}/table")


def start_weekly_panel_stream(
    items: DataFrame, lookups: LineLookups, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge order lines into weekly route totals, however late they arrive. Prefer ``materialized`` lookups.

    Each micro-batch is merged as a batch job, with the panel as the only state. This lets the joins
    detect and redistribute a skewed seller key, which joins inside a stateful stream cannot do.
    """
    return start_merge_stream(
        items,
        lambda batch_df, label: merge_order_lines(
            batch_df, lookups, f"{folder}/table", label
        ),
        folder,
        every,
    )


def read_current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the panel maintained by ``start_weekly_panel_stream``."""
    return read_stored_panel(spark, f"{folder}/table").select(*PANEL_COLUMNS)
