"""Jobs that incrementally upsert a delivery (a batch of input rows) into a stored table.

Each delivery is identified by a label. Upserts are idempotent and atomic: repeating a label is a
no-op, and an interrupted upsert leaves the table unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.order_lines import (
    LineLookups,
    enrich_order_lines,
    weekly_volumes,
)
from lanewise.operators.scores import (
    RUN_KEYS,
    has_valid_key,
    get_latest_runs,
    parse_valid_runs,
)
from lanewise.operators.shop import read_as_written
from lanewise.plans.orders import read_shop
from lanewise.runtime import materialized, run_concurrently
from lanewise.sources.csv_files import conform_to_schema, read_csv_folder
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.stores import DELIVERY_NUMBER, KeyedTable, list_deliveries

__all__ = ["score_store_upsert", "weekly_panel_upsert"]

_PANEL_KEYS = ["unique_id", "ds"]
_PANEL_SCHEMA = (
    "unique_id string, ds date, y double, total_items bigint, change_kind string"
)
_SCORES_SCHEMA = (
    "model_name string, pred_style string, dataset string, run_key string, run_id bigint,"
    " context_len int, horizon int, batch_size int, mase double, mae double, rmse double, smape double"
)


def merge_order_lines(
    order_items: DataFrame, lookups: LineLookups, store_dir: str, label: str
) -> None:
    """Add a delivery of raw order lines, including late-arriving ones, to the stored panel's weekly totals."""
    table = KeyedTable(order_items.sparkSession, store_dir, _PANEL_SCHEMA, _PANEL_KEYS)
    if table.has(label):
        return
    with materialized(
        weekly_volumes(enrich_order_lines(read_as_written(order_items), lookups))
    ) as incoming:
        existing = table.look_up(incoming.select(*_PANEL_KEYS)).selectExpr(
            *_PANEL_KEYS, "y AS stored_y", "total_items AS stored_items"
        )
        merged = incoming.join(existing, _PANEL_KEYS, "left").selectExpr(
            *_PANEL_KEYS,
            "y + coalesce(stored_y, 0) AS y",
            "total_items + coalesce(stored_items, 0) AS total_items",
            "if(stored_items IS NULL, 'inserted', 'updated') AS change_kind",
        )
        table.upsert(merged, label)


def read_stored_panel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a stored weekly panel, with ``change_kind`` showing how the latest delivery affected each row."""
    latest_delivery = len(list_deliveries(spark, store_dir))
    change_kind = F.expr(
        f"if({DELIVERY_NUMBER} = {latest_delivery}, change_kind, 'unchanged')"
    )
    panel = KeyedTable(spark, store_dir, _PANEL_SCHEMA, _PANEL_KEYS).read_numbered()
    return panel.withColumn("change_kind", change_kind).drop(DELIVERY_NUMBER)


def weekly_panel_upsert(
    spark: SparkSession, data_dir: str, store_dir: str, label: str
) -> DataFrame:
    """Upsert the order lines in ``data_dir`` into a stored weekly panel as delivery ``label``."""
    shop = read_shop(spark, data_dir)
    merge_order_lines(
        shop.order_items, LineLookups.of(shop.as_written()), store_dir, label
    )
    return read_stored_panel(spark, store_dir)


def _score_tables(spark: SparkSession, store_dir: str) -> tuple[KeyedTable, KeyedTable]:
    return (
        KeyedTable(
            spark, f"{store_dir}/scores", _SCORES_SCHEMA, RUN_KEYS, precedence="run_id"
        ),
        KeyedTable(
            spark,
            f"{store_dir}/malformed",
            TABLE_SCHEMAS["run_scores"].toDDL(),
            ["run_id"],
        ),
    )


def merge_run_scores(runs: DataFrame, store_dir: str, label: str) -> None:
    """Upsert a delivery of runs, quarantining those with malformed keys. Metric columns are optional."""
    spark = runs.sparkSession
    conformed_runs = conform_to_schema(runs, TABLE_SCHEMAS["run_scores"])
    scores_table, malformed_table = _score_tables(spark, store_dir)
    run_concurrently(
        spark,
        partial(
            scores_table.upsert,
            get_latest_runs(parse_valid_runs(conformed_runs)),
            label,
        ),
        partial(
            malformed_table.upsert,
            conformed_runs.filter(~has_valid_key().eqNullSafe(True)),
            label,
        ),
    )


def read_stored_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored run with the highest ``run_id`` for each configuration, regardless of arrival order."""
    return _score_tables(spark, store_dir)[0].read()


def read_malformed_runs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a score store's quarantined runs with their original values."""
    return _score_tables(spark, store_dir)[1].read()


def score_store_upsert(
    spark: SparkSession, results_dir: str, store_dir: str, label: str
) -> DataFrame:
    """Upsert a folder of CSV result files into a score store as delivery ``label``."""
    merge_run_scores(
        read_csv_folder(spark, results_dir, TABLE_SCHEMAS["run_scores"]),
        store_dir,
        label,
    )
    return read_stored_scores(spark, store_dir)
