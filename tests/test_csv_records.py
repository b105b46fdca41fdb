"""Tests that CSV parsing matches Python's csv module regardless of line endings and input splits."""

import csv
import io
import random
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.plans import cleaning, panels
from lanewise.sources import csv_records, files
from lanewise.sources.csv_files import read_csv, read_header
from lanewise.sources.csv_records import RecordSplitter
from tests.support import (
    TINY_SPLITS_CONF,
    collect_sorted_rows,
    count_nonempty_partitions,
)

# Synthetic cell values that cover edge cases in record boundary detection.
PLAIN_CELLS = ["a", "é😀", " padded ", "x,y", 'say "hi"', '"', "\\", '\\"', "#", None]
MULTILINE_CELLS = [
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    "\r",
    '",\n"',
    '\r\n""\r\n',
    "a\n\n\nb",
]
MIXED_LINE_ENDINGS = ("\r\n", "\n", "\r")


def csv_bytes(rows, endings=MIXED_LINE_ENDINGS):
    def format_cell(cell):
        return (
            '"{}"'.format(cell.replace('"', '""'))
            if set(cell or "") & set(',"\r\n')
            else cell or ""
        )

    records = [",".join(map(format_cell, row)) for row in rows]
    return "".join(
        [*map(str.__add__, records[:-1], cycle(endings)), records[-1]]
    ).encode("utf-8-sig")


def make_random_rows(cells, count):
    rng = random.Random(count)
    return [(rng.choice(cells), str(n), rng.choice(cells)) for n in range(count)]


@given(st.lists(st.text('a,"\r\n', max_size=12), max_size=6))
def test_record_splitter_matches_python_csv_reader(chunks):
    splitter = RecordSplitter()
    records = [
        record
        for chunk in chunks
        for record in splitter.feed(
            np.frombuffer(f"{chunk}\n".encode(), np.uint8)
        ).to_pylist()
    ]
    parsed = [
        next(csv.reader([record.decode()]))
        for record in [*records, splitter.unfinished]
        if record
    ]
    full_input = io.StringIO("".join(f"{chunk}\n" for chunk in chunks), newline="")
    assert parsed == [record for record in csv.reader(full_input) if record]


@pytest.mark.parametrize(
    "endings",
    [MIXED_LINE_ENDINGS, ("\r",), ("\n", "\r\n\r\n", "\r \n")],
    ids=["mixed", "CR", "blank lines"],
)
@pytest.mark.parametrize(
    "cells", [PLAIN_CELLS, PLAIN_CELLS + MULTILINE_CELLS], ids=["plain", "broken"]
)
def test_rows_do_not_depend_on_split_size(spark, tmp_path, configure, endings, cells):
    rows = make_random_rows(cells, 1500)
    path = tmp_path / "export.csv"
    path.write_bytes(csv_bytes([("first", "n", "last"), *rows], endings))
    assert read_csv(spark, str(path)).collect() == rows
    configure({**TINY_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "1999"})
    numbered_df = read_csv(spark, str(path), order_as="record_no")
    assert read_csv(spark, str(path)).collect() == rows
    assert (
        numbered_df.collect() == [(n, *row) for n, row in enumerate(rows, start=1)]
        and count_nonempty_partitions(numbered_df) > 8
    )
    assert "Exchange" not in numbered_df._jdf.queryExecution().executedPlan().toString()


def test_byte_ranges_are_unaffected_by_later_config_changes(spark, tmp_path, configure):
    rows = [
        *make_random_rows(MULTILINE_CELLS, 400),
        ("a long,\r\ncell" * 2000, "400", "\n" * 9000),
        ("a", "401", "b"),
    ]
    (tmp_path / "export.csv").write_bytes(csv_bytes([("first", "n", "last"), *rows]))
    configure(TINY_SPLITS_CONF)
    df = read_csv(spark, str(tmp_path / "export.csv"))
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    assert df.filter("n != '7'").collect() == rows[:7] + rows[8:]


def test_records_are_numbered_consecutively_across_part_files(spark, tmp_path):
    header = ("two\r\nlines", "n")
    parts = [
        b"",
        csv_bytes([header, ("a", "1")]),
        csv_bytes([header]),
        csv_bytes([header, ("b", "2")]) + b'\nc,"3\n',
    ]
    for part_index, content in enumerate([*parts, csv_bytes([header, ("d", "4")])]):
        (tmp_path / f"part-{part_index}.csv").write_bytes(content)
    assert read_header(spark, str(tmp_path)).columns == header
    expected = [(n, cell, str(n)) for n, cell in enumerate("abcd", start=1)]
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path), order_as="place"))
        == expected
    )


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 1000)
    (tmp_path / "export.csv").write_text('a,b\n1,2\n3,"4\n' + "5,6\n" * 300)
    with pytest.raises(ValueError, match="Record 2 of .* not closed"):
        read_csv(spark, str(tmp_path / "export.csv"))


@pytest.mark.parametrize(
    "endings", [("\r\n", "\n", "\n"), ("\n", "\r\n", "\r\n"), ("\r", "\n", "\r")]
)
def test_load_panel_reads_all_rows_with_mixed_line_endings(spark, tmp_path, endings):
    rows = [("1", "04_31", f"2018-01-0{day}", f"{day}.5") for day in (1, 2, 3)]
    (tmp_path / "route_panel.csv").write_bytes(
        csv_bytes([("network_id", "unique_id", "ds", "y"), *rows], endings)
    )
    assert collect_sorted_rows(panels.load_panel(spark, str(tmp_path)), "y") == [
        (1.5,),
        (2.5,),
        (3.5,),
    ]


def test_load_appended_exports_finds_files_and_numbers_raw_records(spark, tmp_path):
    rows = [(" x\r", "NA"), (" x\r", "NA"), (None, None), ("na", "\\😀")]
    for subdir, content in (("a/deep", rows), ("b", [("later", "match")])):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "notes.csv").write_bytes(
            csv_bytes([("record_no", "record_no"), *content])
        )
    assert collect_sorted_rows(
        cleaning.load_appended_exports(spark, str(tmp_path), ["notes"])
    ) == [
        ("notes", 1, [" x\r", None]),
        ("notes", 2, [" x\r", None]),
        ("notes", 3, [None, None]),
        ("notes", 4, ["na", "\\😀"]),
    ]
    with pytest.raises(FileNotFoundError, match="No other.csv below"):
        cleaning.load_appended_exports(spark, str(tmp_path), ["notes", "other"])


def test_wide_directory_search_uses_spark_file_listing(spark, tmp_path, monkeypatch):
    root = tmp_path / "my [exports] 100%"
    for subdir in (
        *(f"day {n}" for n in range(200)),
        "a+é %20/z",
        "a+é %20-b",
        "_superseded",
        ".hidden",
    ):
        (root / subdir).mkdir(parents=True)
        (root / subdir / "panel.csv").touch()
    (root / "day 7/parts.csv").mkdir()
    (root / "day 7/parts.csv/part-0.csv").write_text("a\n")
    monkeypatch.delattr(files, "children")
    paths = files.find_all_by_name(spark, str(root), ["panel.csv", "parts.csv"])
    assert paths == [str(root / "a+é %20/z/panel.csv"), str(root / "day 7/parts.csv")]
