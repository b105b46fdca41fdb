"""Tests that a keyed table splits into buckets as it grows, and small lookups and upserts skip unrelated buckets."""

from pathlib import Path

import pytest

from lanewise.sources.stores import KeyedTable, new_delivery
from tests.support import make_frame, collect_sorted_rows

N_KEYS = 20_000


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "bucket_bytes", 20_000)
    monkeypatch.setattr(KeyedTable, "snapshot_every", 3)
    table = KeyedTable(
        spark,
        str(tmp_path),
        "shop bigint, key bigint, value int",
        ["shop", "key"],
        bucket_by=["shop"],
    )
    table.upsert(
        spark.range(N_KEYS).selectExpr("id DIV 4 AS shop", "id AS key", "0 AS value"),
        "all",
    )
    return table


def get_input_segments(df):
    return {Path(path).parent for path in df.inputFiles()}


def test_lookup_reads_only_matching_buckets(spark, table):
    assert len(get_input_segments(table.read())) > 5 and table.read().count() == N_KEYS
    for schema, lookup_rows, expected_keys in (
        ("shop int", [(7,)], [28, 29, 30, 31]),
        ("key int, shop int", [(29, 7)], [29]),
    ):
        result_df = table.look_up(make_frame(spark, schema, lookup_rows))
        assert (
            collect_sorted_rows(result_df, "key") == [(key,) for key in expected_keys]
            and len(get_input_segments(result_df)) == 1
        )
    assert collect_sorted_rows(
        table.look_up(make_frame(spark, "key int", [(29,)])), "shop"
    ) == [(7,)]
    assert not get_input_segments(table.look_up(make_frame(spark, "shop int", [])))
    assert table.look_up(spark.range(N_KEYS).selectExpr("id AS shop")).count() == N_KEYS


def test_small_upserts_compact_only_the_affected_bucket(spark, table):
    segments_before = get_input_segments(table.read())
    for value in (1, 2):
        table.upsert(
            make_frame(spark, table.schema, [(7, 29, value)]), f"change-{value}"
        )
    table.upsert(make_frame(spark, table.schema, []), "nothing")
    segments_after = get_input_segments(table.read())
    assert (
        len(segments_before - segments_after)
        == len(segments_after - segments_before)
        == 1
    )
    assert (
        collect_sorted_rows(table.read().filter("value > 0"))
        == collect_sorted_rows(table.delivered("change-2"))
        == [(7, 29, 2)]
    )
    assert table.read().count() == N_KEYS and table.delivered("nothing").isEmpty()
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_buckets_split_on_growth_without_losing_rows(spark, table):
    n_segments_before = len(get_input_segments(table.read()))
    updates_df = spark.range(N_KEYS // 2, 5 * N_KEYS).selectExpr(
        "nullif(id DIV 4, 9999) AS shop", "id AS key", "1 AS value"
    )
    table.upsert(updates_df, "more")
    assert len(get_input_segments(table.read())) > 2 * n_segments_before
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, N_KEYS // 2),
        (1, updates_df.count()),
    ]


def test_upsert_preserves_rows_from_unbucketed_deliveries(spark, tmp_path):
    for rows in ([(1, 1), (2, 1)], [(2, 2)]):
        with new_delivery(spark, str(tmp_path), f"plain-{len(rows)}") as delivery:
            versioned_rows = [(*row, delivery.number) for row in rows]
            make_frame(
                spark, "key int, value int, delivery_no int", versioned_rows
            ).write.parquet(delivery.folder)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.upsert(make_frame(spark, table.schema, [(3, 3)]), "bucketed")
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2), (3, 3)]
