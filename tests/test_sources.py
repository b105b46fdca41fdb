"""Tests for CSV readers, sinks, settings and stores."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lanewise.operators.regions import region_centres
from lanewise.runtime import (
    intermediates,
    materialize,
    materialized,
    run_concurrently,
    shared_folder,
)
from lanewise.sources.csv_files import list_csv, read_csv, read_csv_folder, read_header
from lanewise.sources.files import find_by_name
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.settings import TrainingSettings, load_settings
from lanewise.sources.sinks import partitioned_writer, write_csv
from lanewise.sources.stores import DatasetStore, KeyedTable
from lanewise.sources.tables import read_table
from tests.support import (
    TINY_SPLITS_CONF,
    make_frame,
    read_written_csv,
    collect_sorted_rows,
    count_nonempty_partitions,
)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic values, each an edge case for at least one CSV dialect.
    texts = [
        "a\r\nb",
        "a\nb",
        "a\r",
        " x ",
        '"',
        '""',
        'a"',
        "\\",
        '\\"',
        "#x",
        "x,y",
        "é😀" * 15_000,
        "",
        None,
    ]
    df = make_frame(
        spark,
        "first string, n string, last string",
        [(t, str(n), t) for n, t in enumerate(texts)],
    )
    assert collect_sorted_rows(
        read_csv(spark, write_csv(df, str(tmp_path), "texts"))
    ) == collect_sorted_rows(df)


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_bytes(
        b'\xef\xbb\xbf"unique_id",note,y\r\n04_31,"one\r\ntwo",1.5\r\n05_31,,oops\r\n'
    )
    panel_df = read_csv(spark, str(path), TABLE_SCHEMAS["route_panel"])
    assert panel_df.dtypes == [
        ("unique_id", "string"),
        ("note", "string"),
        ("y", "double"),
    ]
    assert collect_sorted_rows(panel_df) == [
        ("04_31", "one\r\ntwo", 1.5),
        ("05_31", None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_splits_plain_files_and_preserves_multiline_fields(
    spark, tmp_path, configure, line_end
):
    configure(TINY_SPLITS_CONF)
    for name, last_field in (("plain", '"x, ""y"""'), ("broken", '"x\ny"')):
        lines = [
            "\N{BYTE ORDER MARK}n,note",
            *(f'{n},"a,b"' for n in range(999)),
            f"999,{last_field}",
        ]
        (tmp_path / f"{name}.csv").write_bytes(line_end.join(lines).encode())
    plain_df, multiline_df = (
        read_csv(spark, str(tmp_path / f"{name}.csv")) for name in ("plain", "broken")
    )
    assert (
        collect_sorted_rows(plain_df.groupBy("note").count())
        == [("a,b", 999), ('x, "y"', 1)]
        and count_nonempty_partitions(plain_df) > 1
    )
    assert collect_sorted_rows(multiline_df.groupBy("note").count()) == [
        ("a,b", 999),
        ("x\ny", 1),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_single_task_read_with_newlines_and_stray_quotes(
    spark, tmp_path, configure, line_end
):
    # Synthetic fields, including deliberate stray quotes and one field that spans several input splits.
    fields = [
        "a",
        "",
        '""',
        '"x\ny"',
        '"x\r\n\r\ny"',
        '5" disk',
        '"a,""\n""b"',
        '"\n"',
        '"a"b',
        " é ",
        '"\n\n,"',
        "#",
    ]
    rows = [",".join(row_fields) for row_fields in product(fields, repeat=3)]
    rows[500:500] = ["", "short", "1,2,3,4", 'a,"' + 'long, ""line""\n' * 1000 + '",b']
    path = tmp_path / "notes.csv"
    lines = ['\N{BYTE ORDER MARK}"text",a note,file', *rows, ""]
    path.write_bytes("\n".join(lines).encode())
    expected_rows = read_csv(spark, str(path)).collect()
    path.write_bytes(line_end.join(lines).encode())
    configure(
        {**TINY_SPLITS_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    split_df = read_csv(spark, str(path))
    assert split_df.collect() == expected_rows and len(expected_rows) == len(rows) - 1
    assert count_nonempty_partitions(split_df) > 1
    assert (
        read_csv(spark, str(path), order_as="place")
        .orderBy("place")
        .drop("place")
        .collect()
        == expected_rows
    )


def test_wide_header_and_large_settings_file_are_not_truncated(spark, tmp_path):
    column_names = tuple(f"a_rather_long_column_name_{n:06}" for n in range(3000))
    (tmp_path / "wide.csv").write_text(",".join(column_names) + "\n")
    assert read_header(spark, str(tmp_path / "wide.csv")).columns == column_names
    (tmp_path / "roomy.json").write_text("{" + " " * 2_000_000 + '"epochs": 5}')
    assert load_settings(spark, str(tmp_path / "roomy.json")).epochs == 5


def test_read_table_rejects_missing_parquet_columns_but_accepts_partition_columns(
    spark, tmp_path
):
    panel_df = make_frame(spark, TABLE_SCHEMAS["route_panel"], [(1, "04_31")])
    panel_df.withColumnRenamed("y", "volume").write.parquet(
        f"{tmp_path}/misnamed/route_panel.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns y"):
        read_table(spark, f"{tmp_path}/misnamed", "route_panel")
    panel_df.write.parquet(
        f"{tmp_path}/by_network/route_panel.parquet", partitionBy="network_id"
    )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/by_network", "route_panel"), "network_id"
    ) == [(1,)]


def test_missing_or_empty_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No such folder"):
        list_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        list_csv(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="sellers"):
        read_table(spark, str(tmp_path), "sellers")
    (tmp_path / "blank.csv").touch()
    with pytest.raises(ValueError, match="is empty"):
        read_csv(spark, str(tmp_path / "blank.csv"))


def test_find_by_name_returns_first_match_in_sorted_order(spark, tmp_path):
    for folder in ("b", "a/z", "a/c"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "panel.csv").touch()
    assert find_by_name(spark, str(tmp_path), "panel.csv") == str(
        tmp_path / "a/c/panel.csv"
    )
    with pytest.raises(FileNotFoundError):
        find_by_name(spark, str(tmp_path), "other.csv")


def test_read_csv_folder_unions_files_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("run_id,mase\n1,0.5\n")
    (tmp_path / "b.csv").write_text("mae,note,run_id\n3,x,2\n")
    runs_df = read_csv_folder(spark, str(tmp_path), TABLE_SCHEMAS["run_scores"])
    assert collect_sorted_rows(runs_df, "run_id", "mase", "mae") == [
        (1, 0.5, None),
        (2, None, 3.0),
    ]


def test_missing_line_numbers_fall_back_to_file_order(spark, tmp_path, configure):
    configure(TINY_SPLITS_CONF)
    header = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_state\n"
    (tmp_path / "geolocation.csv").write_text(
        header + "1001,5,6,A\n01001,1,1,A\n1002,7,8,A\n" + "1001,9,9,A\n" * 999
    )
    assert collect_sorted_rows(
        region_centres(read_table(spark, str(tmp_path), "geolocation"))
    ) == [("01", 6.0, 7.0)]


def test_written_csv_is_sorted_rounded_and_formatted(spark, tmp_path):
    rows = [(2, 0.126, datetime(2018, 1, 2), ["a", "b"]), (1, 1 / 3, None, None)]
    df = make_frame(
        spark, "n int, share double, at timestamp_ntz, hubs array<string>", rows
    )
    path = write_csv(df, str(tmp_path), "report", order_by=["n"], decimals={"share": 2})
    assert read_written_csv(path) == [
        {"n": "1", "share": "0.33", "at": "", "hubs": ""},
        {"n": "2", "share": "0.13", "at": "2018-01-02 00:00:00", "hubs": '["a","b"]'},
    ]


def test_rerun_replaces_output_and_archives_previous_version(spark, tmp_path):
    for value in (1, 2):
        path = write_csv(spark.range(value, value + 1), str(tmp_path), "report")
    assert read_written_csv(path) == [{"id": "2"}]
    assert read_written_csv(tmp_path / "_superseded") == [{"id": "1"}]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_table_on_context_exit(spark):
    with materialized(spark.range(3)) as temp_df:
        folder = Path(temp_df.inputFiles()[0].removeprefix("file:")).parent
        assert temp_df.count() == 3 and folder.exists()
    assert not folder.exists()


def test_intermediates_cleans_up_in_scope_tables_across_threads(spark):
    with materialized(spark.range(3)) as temp_df:
        retained_df = materialize(temp_df)
    with intermediates():
        scoped_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, lambda: materialize(retained_df)),
        ]
        paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in scoped_dfs]
    assert retained_df.count() == 3 and not any(path.exists() for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}), "output")


def test_shared_folder_returns_unique_paths_under_one_root_in_local_mode():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    first_path, second_path = (Path(shared_folder(session, "output")) for _ in range(2))
    assert (
        first_path != second_path
        and first_path.parent == second_path.parent
        and first_path.parent.is_dir()
    )


def test_load_settings_parses_json_and_yaml_and_rejects_unknown_keys(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"version": "v7", "epochs": 5}')
    (tmp_path / "typo.json").write_text('{"epocs": 5}')
    assert load_settings(spark, str(tmp_path / "good.json")) == TrainingSettings(
        version="v7", epochs=5
    )
    with pytest.raises(ValueError, match="epocs"):
        load_settings(spark, str(tmp_path / "typo.json"))
    pytest.importorskip("yaml")
    (tmp_path / "good.yaml").write_text("version: v7\n")
    assert load_settings(spark, str(tmp_path / "good.yaml")).version == "v7"


def test_upsert_replaces_by_key_and_is_idempotent_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(1, 5):
        changes = {batch_id: batch_id, batch_id + 1: batch_id}
        expected |= changes
        table.upsert(
            make_frame(spark, table.schema, list(changes.items())), f"day-{batch_id}"
        )
        table.upsert(make_frame(spark, table.schema, [(1, -1)]), "day-1")
        assert dict(collect_sorted_rows(table.read())) == expected
        assert dict(collect_sorted_rows(table.delivered(f"day-{batch_id}"))) == changes
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(
        table.look_up(make_frame(spark, "key int", [(4,), (9,)]))
    ) == [(4, 4)]


def test_failed_upsert_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    with pytest.raises(PySparkException):
        table.upsert(spark.range(8).filter("assert_true(id < 7) IS NULL"), "first")
    assert not table.has("first") and table.read().isEmpty()
    table.upsert(spark.range(8), "first")
    assert table.read().count() == 8


def test_interrupted_dataset_store_resumes_after_last_committed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DatasetStore, "datasets_per_wave", 7)
    dataset_names = ["a", "b", "c", "d", "e", "", "007", "Odd/Set=é"]
    records_df = make_frame(
        spark,
        "dataset string, n int",
        [(name, n) for name in dataset_names for n in range(2)],
    )
    store = DatasetStore(spark, str(tmp_path))
    written_batches = []

    def write_batch(batch_df, folder):
        partitioned_writer(batch_df, "dataset").parquet(f"{folder}/rows")
        written_batches.append({row.dataset for row in batch_df.collect()})
        if len(written_batches) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        store.fill(records_df, write_batch)
    assert {
        row.dataset for row in store.read("rows", "dataset string").collect()
    } == written_batches[0]
    store.fill(records_df, write_batch)
    store.fill(records_df, write_batch)
    assert written_batches[2:] == [set(dataset_names) - written_batches[0]]
    assert collect_sorted_rows(
        store.read("rows", "dataset string, n int")
    ) == collect_sorted_rows(records_df)
    for name in dataset_names[-3:]:
        assert collect_sorted_rows(
            store.read_dataset("rows", "dataset string, n int", name)
        ) == [(name, 0), (name, 1)]
