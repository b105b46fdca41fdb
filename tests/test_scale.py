"""Tests for physical plan properties that determine whether jobs scale on a cluster."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lanewise.operators import ordering
from lanewise.operators.freight import compute_line_rates, join_freight_lines
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.order_lines import (
    LineLookups,
    enrich_order_lines,
    weekly_volumes,
)
from lanewise.operators.shop import Shop
from lanewise.plans import (
    benchmarks,
    cleaning,
    features,
    hubs,
    orders,
    panels,
    rankings,
    routes,
    training,
)
from lanewise.sources import files, stores
from lanewise.sources.csv_files import conform_to_schema
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.stores import DatasetStore, KeyedTable
from tests.support import (
    assert_close,
    make_frame,
    collect_sorted_rows,
    run_jobs_concurrently,
    write_tables,
)

JVM_ONLY_JOBS = (
    cleaning.clean_orders,
    orders.routed_order_lines,
    panels.split_stats,
    routes.route_mase,
    hubs.shipping_cost_matrix,
    hubs.hub_set_bounds,
    features.cyclic_features,
    rankings.pending_runs,
    rankings.critical_difference,
    training.recipe_components,
    training.mixup_series,
    benchmarks.direct_forecast,
    benchmarks.recursive_forecast,
)
SINGLE_PYTHON_PASS_JOBS = (
    benchmarks.batch_model_scoring,
    benchmarks.dropout_ensemble,
    hubs.allocate_demand,
)
OPTIMIZATIONS_DISABLED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
SHIPPED_ORDER_EXPRS = (
    "'shipped' AS order_status",
    "'2018-01-01' AS order_purchase_timestamp",
)


def collect_with_max_partition_share(df):
    table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return (
        table.drop_columns("task"),
        table["task"].to_pandas().value_counts(normalize=True).max(),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, data_dir, request):
    for futures in run_jobs_concurrently(
        request, lambda job: get_executed_plan(job(spark, data_dir))
    ):
        return {job: future.result() for job, future in futures.items()}


@pytest.mark.parametrize(
    "job", JVM_ONLY_JOBS + SINGLE_PYTHON_PASS_JOBS, ids=lambda job: job.__name__
)
def test_plans_avoid_cross_joins_and_unnecessary_python_udfs(plans, job):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans[job]
    )
    assert plans[job].count("ArrowEvalPython") == (job in SINGLE_PYTHON_PASS_JOBS)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    lines_plan = get_executed_plan(orders.routed_order_lines(spark, data_dir))
    demand_plan = get_executed_plan(hubs.period_demand(spark, data_dir))
    assert (
        "In(order_status" in lines_plan
        and "price" not in lines_plan
        and "customer_city" not in lines_plan
    )
    assert (
        "EqualTo(model_name,primary)" in demand_plan
        and "EqualTo(split_name,future)" in demand_plan
    )


def make_shop(spark, **table_specs):
    """Build a typed Shop from per-table specs: a row count followed by SQL expressions over ``id``."""
    tables = {
        name: spark.range(0, n, 1, 8).selectExpr(*columns)
        for name, (n, *columns) in table_specs.items()
    }
    return Shop(
        **{
            name: conform_to_schema(table, TABLE_SCHEMAS[name])
            for name, table in tables.items()
        }
    ).as_written()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_reduces_skew_without_changing_join_result(spark, configure, how):
    configure(OPTIMIZATIONS_DISABLED_CONF)
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 3001 END AS key"
    )
    lookup = spark.range(3000).selectExpr("id % 2000 AS key", "id AS value")
    salted, salted_share = collect_with_max_partition_share(
        join_lookups(df, Lookup(lookup, ["key"], how))
    )
    unsalted, unsalted_share = collect_with_max_partition_share(
        df.join(lookup, "key", how)
    )
    assert salted_share < 0.2 < unsalted_share
    assert_close(salted, unsalted)


def test_hot_key_below_one_percent_of_rows_is_salted(spark, configure):
    configure(OPTIMIZATIONS_DISABLED_CONF)
    df = spark.range(0, 2_000_000, 1, 16).selectExpr(
        "if(id % 125 = 0, 0, id) AS key", "id"
    )
    joined = join_lookups(
        df, Lookup(spark.range(3000).selectExpr("id AS key"), ["key"])
    )
    hot_rows, max_share = collect_with_max_partition_share(joined.where("key = 0"))
    assert len(hot_rows) == 16_000 and max_share < 0.4


def test_stores_avoid_skew_on_hot_keys(spark, configure, tmp_path):
    configure(OPTIMIZATIONS_DISABLED_CONF)
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "string(if(id % 2 = 0, 0, id % 100)) AS dataset"
    )
    store = DatasetStore(spark, str(tmp_path / "datasets"))
    store.fill(df.where("dataset = '1'"), lambda records, folder: None)
    table = KeyedTable(
        spark, str(tmp_path / "keyed"), "id bigint, dataset string", ["dataset", "id"]
    )
    table.upsert(df, "all")
    for result_df in (
        store.pending(df),
        table.versions_of(df.select("dataset").where("dataset != '1'").distinct()),
    ):
        rows, max_share = collect_with_max_partition_share(result_df)
        assert len(rows) == 59_400 and max_share < 0.2


def test_fan_out_from_duplicate_lookup_keys_avoids_skew(spark, configure, monkeypatch):
    configure(OPTIMIZATIONS_DISABLED_CONF)
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 500)
    order, customer, seller, product = (
        f"id DIV 99999 AS {n}_id" for n in ("order", "customer", "seller", "product")
    )
    shop = make_shop(
        spark,
        order_items=(2, "5 AS freight_value", order, seller, product),
        shop_orders=(3, order, customer),
        shop_customers=(1, customer, "31000 AS customer_zip_code_prefix"),
        sellers=(20_000, seller, "4000 AS seller_zip_code_prefix"),
        products=(1, product),
    )
    centroids = make_frame(
        spark,
        "region_id string, lat double, lng double",
        [("04", 0.0, 0.0), ("31", 0.0, 1.0)],
    )
    lines, max_share = collect_with_max_partition_share(
        compute_line_rates(shop, centroids)
    )
    assert (
        len(lines) == 120_000
        and max_share < 0.15 + 1 / spark.sparkContext.defaultParallelism
    )


def test_order_lines_avoid_skew_on_hot_order_seller_and_product_keys(spark, configure):
    configure(OPTIMIZATIONS_DISABLED_CONF)
    keys = (
        f"if(id % 3 = 0, 0, id % 2000) AS {name}_id"
        for name in ("order", "seller", "product")
    )
    shop = make_shop(
        spark,
        order_items=(60_000, "1 AS order_item_id", "5 AS freight_value", *keys),
        shop_orders=(2000, "id AS order_id", "id AS customer_id", *SHIPPED_ORDER_EXPRS),
        shop_customers=(
            2000,
            "id AS customer_id",
            "id * 40 AS customer_zip_code_prefix",
        ),
        sellers=(2000, "id AS seller_id", "id * 40 AS seller_zip_code_prefix"),
        products=(2000, "id AS product_id"),
    )
    for lines in (
        enrich_order_lines(shop.order_items, LineLookups.of(shop)),
        join_freight_lines(shop),
    ):
        table, max_share = collect_with_max_partition_share(lines)
        assert len(table) == 60_000 and max_share < 0.2


def test_duplicate_rows_are_weighted_to_avoid_join_fan_out(spark):
    copies = 100_000
    shop = make_shop(
        spark,
        order_items=(
            copies,
            "id AS order_item_id",
            *(f"id DIV {copies} AS {n}_id" for n in ("order", "seller", "product")),
        ),
        shop_orders=(copies, "0 AS order_id", "0 AS customer_id", *SHIPPED_ORDER_EXPRS),
        shop_customers=(
            copies,
            "0 AS customer_id",
            "31000 AS customer_zip_code_prefix",
        ),
        sellers=(copies, "0 AS seller_id", "4000 AS seller_zip_code_prefix"),
        products=(copies, "0 AS product_id"),
    )
    panel = weekly_volumes(enrich_order_lines(shop.order_items, LineLookups.of(shop)))
    assert collect_sorted_rows(panel, "unique_id", "total_items") == [
        ("04_31", copies**3)
    ]


def test_numbered_rows_use_checkpoint_files_instead_of_executor_cache(spark, data_dir):
    input_files = training.mix_sources(spark, data_dir).inputFiles()
    assert input_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in input_files
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    "storing",
    [
        features.store_benchmark_series,
        benchmarks.benchmark_datasets,
        benchmarks.context_horizon_sweep,
    ],
)
def test_dataset_batching_materializes_truncated_series_and_preserves_results(
    spark, tmp_path, monkeypatch, storing
):
    values = [float(step % 11) for step in range(3000)]
    records = [
        (n, f"set {n}", "item", "daily", 2, datetime(2010, 1, 1), values)
        for n in range(2)
    ]
    input_dir = write_tables(tmp_path, series_records=records)
    materialize = stores.materialize
    max_lengths = []
    single_batch_result = storing(spark, input_dir).toArrow()

    def materialize_spy(df, partition_by):
        max_lengths.append(df.selectExpr("max(size(target_values))").first()[0])
        return materialize(df, partition_by)

    monkeypatch.setattr(stores, "materialize", materialize_spy)
    monkeypatch.setattr(DatasetStore, "datasets_per_wave", 1)
    assert_close(storing(spark, input_dir).toArrow(), single_batch_result)
    assert max_lengths == [512 + 2]


@pytest.mark.parametrize(
    "job",
    [features.position_features, benchmarks.direct_forecast],
    ids=lambda job: job.__name__,
)
def test_large_series_row_group_is_split_into_bounded_partitions(
    spark, tmp_path, monkeypatch, job
):
    cores = spark.sparkContext.defaultParallelism
    records = [
        (n, "set", "item", "daily", 2, datetime(2010, 1, 1), [n / 7, 1.0, 4.0, 2.0])
        for n in range(30 * cores)
    ]
    input_dir = write_tables(tmp_path, series_records=records)
    expected = job(spark, input_dir).toArrow()
    n_bytes = files.size_in_bytes(spark, f"{input_dir}/series_records.parquet")
    monkeypatch.setattr("lanewise.sources.tables._SMALL_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        "lanewise.sources.tables.PACKED_BYTES_PER_TASK", n_bytes // (3 * cores)
    )
    repartitioned, max_share = collect_with_max_partition_share(job(spark, input_dir))
    assert max_share < 0.4 / cores
    assert_close(repartitioned, expected)
