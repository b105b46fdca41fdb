"""Tests that streaming jobs and upserts match batch results regardless of arrival order, failures and replays."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise.plans import upserts
from lanewise.plans.cleaning_sql import CLEAN_ORDERS
from lanewise.plans.orders_sql import WEEKLY_PANEL
from lanewise.plans.panels_sql import ROUTE_STATS
from lanewise.sources import files
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.streaming import jobs
from lanewise.streaming.arrivals import read_file_stream, start_merge_stream
from tests.support import (
    TINY_SPLITS_CONF,
    arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    count_nonempty_partitions,
    write_tables,
)

WEEKS = [date(2018, 7, 30) + timedelta(weeks=n) for n in range(12)]


def split_into_random_halves(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(table)), 2
        )
    ]


def volumes(*rows):
    return arrow_table(
        TABLE_SCHEMAS["route_panel"],
        [(network, route, WEEKS[week], y) for network, route, week, y in rows],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the input directory and runs a streaming job on it."""
    (input_dir := tmp_path / "inbox").mkdir()

    def run_job(job, table, *args):
        if table is not None:
            pq.write_table(
                table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        return job(spark, str(input_dir), str(tmp_path / "state"), *args)

    return run_job


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes the next batch fail just before or after its commit marker is written."""
    original_write_bytes = files.write_bytes

    def inject_failure(marked):
        def fail_once(*args):
            monkeypatch.setattr(files, "write_bytes", original_write_bytes)
            if marked:
                original_write_bytes(*args)
            raise InterruptedError

        monkeypatch.setattr(files, "write_bytes", fail_once)

    return inject_failure


def test_orders_are_deduplicated_across_batches(deliver, data_dir):
    first, second = split_into_random_halves(data_dir, "shop_orders")
    for batch in (first, second, first):
        stored_df = deliver(jobs.stream_clean_orders, batch)
    assert_matches_sql(stored_df, CLEAN_ORDERS, data_dir)


def test_streaming_panel_matches_batch_panel(deliver, data_dir):
    for batch in split_into_random_halves(data_dir, "order_items"):
        panel = deliver(jobs.stream_weekly_panel, batch, data_dir)
    assert_matches_sql(panel, WEEKLY_PANEL, data_dir)


@pytest.mark.parametrize(
    "marked", [False, True], ids=["stopped before storing", "stopped after storing"]
)
def test_route_stats_count_replayed_batch_once(deliver, stop_once, data_dir, marked):
    first, second = split_into_random_halves(data_dir, "route_panel")
    stop_once(marked)
    with pytest.raises(StreamingQueryException):
        deliver(jobs.stream_route_stats, first)
    stats = deliver(jobs.stream_route_stats, second)
    assert_matches_sql(
        stats, f"SELECT {', '.join(stats.columns)} FROM ({ROUTE_STATS})", data_dir
    )


def test_forecasts_refresh_on_new_and_late_data(deliver, stop_once):
    def refresh_forecasts(batch):
        rows = collect_sorted_rows(
            deliver(jobs.stream_forecast_refresh, batch),
            "unique_id",
            "week_idx",
            "ds",
            "yhat",
        )
        return {
            route: (day, [row[3] for row in rows if row[0] == route])
            for route, _, day, _ in rows[::4]
        }

    initial_batch = volumes(
        (1, "a", 3, 2.0), (1, "a", 5, 4.0), (1, "b", 0, 7.0), (1, "b", 9, -1.0)
    )
    assert refresh_forecasts(initial_batch) == {
        "a": (WEEKS[6], [4, 4, 4, 4]),
        "b": (WEEKS[1], [7, 7, 7, 7]),
    }
    stop_once(marked=True)
    with pytest.raises(StreamingQueryException):
        refresh_forecasts(volumes((1, "a", 0, 9.0), (1, "a", 5, 1.0)))
    assert refresh_forecasts(None) == {
        "a": (WEEKS[6], [0, 2, 0, 5]),
        "b": (WEEKS[1], [7, 7, 7, 7]),
    }
    assert refresh_forecasts(volumes((1, "a", 7, 3.0)))["a"] == (WEEKS[8], [0, 5, 0, 3])


def test_late_actuals_update_forecast_error(deliver, stop_once, tmp_path):
    forecast_paths = [
        (network, "a", "primary", "test", 0, [5.0, 1.0]) for network in (1, 2, 3)
    ]
    job_args = (
        write_tables(tmp_path / "rest", forecast_paths=forecast_paths),
        str(WEEKS[0]),
    )
    errors = deliver(
        jobs.stream_forecast_error,
        volumes((1, "a", 0, 2.0), (2, "a", 1, 1.0), (3, "a", 2, 8.0)),
        *job_args,
    )
    assert collect_sorted_rows(errors) == [
        (1, "primary", 1, 2, 5, 3),
        (2, "primary", 1, 1, 1, 0),
    ]
    stop_once(marked=True)
    with pytest.raises(StreamingQueryException):
        deliver(
            jobs.stream_forecast_error,
            volumes((1, "a", 0, 4.0), (1, "a", 1, 3.0)),
            *job_args,
        )
    errors = deliver(jobs.stream_forecast_error, None, *job_args)
    assert collect_sorted_rows(errors) == [
        (1, "primary", 2, 9, 6, 1.5),
        (2, "primary", 1, 1, 1, 0),
    ]


def test_stream_reads_csv_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/monday.csv").write_text(
        "network_id,unique_id,ds,y,total_items\n1,04_31,2018-07-30,1.5,2\n"
    )
    stats = jobs.stream_route_stats(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state"), file_format="csv"
    )
    assert collect_sorted_rows(stats) == [(1, "04_31", WEEKS[0], WEEKS[0], 1, 1.5, 1.0)]


@pytest.mark.parametrize(
    ("file_format", "cell"), [("csv", "04_31"), ("multi_line_csv", "04\n31")]
)
def test_csv_input_is_split_unless_declared_multiline(
    spark, tmp_path, configure, file_format, cell
):
    configure(TINY_SPLITS_CONF)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/large.csv").write_text(
        "network_id,unique_id,ds,y,total_items\n" + f'1,"{cell}",,1,1\n' * 999
    )
    batch_stats = []

    def record_batch_stats(batch_df, label):
        batch_stats.append(
            (
                collect_sorted_rows(batch_df.groupBy("unique_id").count()),
                count_nonempty_partitions(batch_df) > 1,
            )
        )

    stream = read_file_stream(
        spark, str(tmp_path / "inbox"), "route_panel", file_format
    )
    start_merge_stream(
        stream, record_batch_stats, str(tmp_path), every=None
    ).awaitTermination()
    assert batch_stats == [([(cell, 999)], file_format == "csv")]


def test_repeated_or_interrupted_upsert_does_not_double_count_items(
    spark, stop_once, tmp_path
):
    def upsert(label, *order_ids):
        input_dir = write_tables(
            tmp_path / label,
            order_items=[(order_id, "1", "unlisted", "s") for order_id in order_ids],
            shop_orders=[(str(n), "c", "shipped", str(WEEKS[n])) for n in range(3)],
            shop_customers=[("c", "31000")],
            sellers=[("s", "4000")],
        )
        stored_df = upserts.weekly_panel_upsert(
            spark, input_dir, str(tmp_path / "store"), label
        )
        return collect_sorted_rows(stored_df, "ds", "y", "total_items", "change_kind")

    assert upsert("may", "0", "1") == [
        (WEEKS[0], 0.001, 1, "inserted"),
        (WEEKS[1], 0.001, 1, "inserted"),
    ]
    stop_once(marked=False)
    with pytest.raises(InterruptedError):
        upsert("june", "1", "2")
    expected = [
        (WEEKS[0], 0.001, 1, "unchanged"),
        (WEEKS[1], 0.002, 2, "updated"),
        (WEEKS[2], 0.001, 1, "inserted"),
    ]
    assert upsert("june", "1", "2") == upsert("june", "1", "2") == expected


def test_score_upsert_keeps_latest_run_regardless_of_arrival_order(spark, tmp_path):
    def upsert(label, metrics, *runs):
        (tmp_path / label).mkdir()
        lines = [
            f"model_name,pred_style,dataset,run_id,run_key,negated,{metrics}",
            *(f"m,s,d,{run}" for run in runs),
        ]
        (tmp_path / label / "scores.csv").write_text("\n".join(lines))
        stored_df = upserts.score_store_upsert(
            spark, str(tmp_path / label), str(tmp_path / "store"), label
        )
        return collect_sorted_rows(
            stored_df, "run_id", "context_len", "horizon", "batch_size", "mase", "mae"
        )

    upsert("first", "mase", "9,512_24,true,-0.5", "1,64_8_32,false,1", "2,best,false,1")
    expected = [(4, 64, 8, 32, None, 7.0), (9, 512, 24, None, 0.5, None)]
    late_runs = ("3,512_24,false,2,2", "4,64_8_32,false,NaN,7", "2,best,false,1,")
    assert (
        upsert("second", "mase,mae", *late_runs)
        == upsert("sent-again", "mase,mae", *late_runs)
        == expected
    )
    assert collect_sorted_rows(
        upserts.read_malformed_runs(spark, str(tmp_path / "store")), "run_id", "run_key"
    ) == [(2, "best")]
