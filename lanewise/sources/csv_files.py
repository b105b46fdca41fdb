"""Readers for UTF-8 CSV files with a header. A "file" may also be a folder of part files with the same header.

Records may use any mix of LF, CRLF and CR line endings, and quoted fields may contain any of them. Files
of any size are read in parallel, and the resulting rows do not depend on the input splits.
"""

from __future__ import annotations

import codecs
import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lanewise.sources import files
from lanewise.sources.csv_records import RecordSplitter, read_numbered_records

SUFFIX = ".csv"
# Quotes inside a field are escaped by doubling. Backslashes are literal.
DIALECT = {"header": True, "escape": '"'}
# Unquoted empty fields are always null. A Unicode noncharacter as nullValue keeps a quoted "" from being null too.
READ_OPTIONS = {**DIALECT, "nullValue": "\uffff"}
# Match a line that ends inside a quoted field. A quote is an opening quote only at the start of a field.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_PROBE_BYTES = 1 << 13


class Header(NamedTuple):
    """The ``columns`` of a CSV file, and the ``part`` file that they were read from."""

    columns: tuple[str, ...]
    part: str


def read_header(spark: SparkSession, path: str) -> Header:
    """Read the header of a CSV file, ignoring any byte-order mark."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No such file: {path}")
    if files.is_folder(spark, path):
        parts = (entry.path for entry in files.walk(spark, path) if not entry.is_folder)
    else:
        parts = [path]
    for part in parts:
        if record := _read_first_record(spark, part):
            return Header(tuple(next(csv.reader([record.decode()]))), part)
    raise ValueError(f"{path} is empty")


def _read_first_record(
    spark: SparkSession, path: str, n_bytes: int = _PROBE_BYTES
) -> bytes | None:
    head = files.read_range(spark, path, 0, n_bytes)
    at_eof = len(head) < n_bytes
    records = RecordSplitter().feed(
        np.frombuffer(head.removeprefix(codecs.BOM_UTF8) + b"\n" * at_eof, np.uint8)
    )
    if len(records):
        return records[0].as_py()
    return None if at_eof else _read_first_record(spark, path, 8 * n_bytes)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required_columns: Sequence[str] = (),
    order_as: str | None = None,
) -> DataFrame:
    """Read a CSV file, preserving its column order. Columns not declared in ``schema`` are read as strings.

    If ``order_as`` names a column missing from the file, it is prepended as a 1-based row number in file order.
    """
    header = read_header(spark, path)
    missing_columns = [name for name in required_columns if name not in header.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return _scan_csv(
        spark, [path], header, schema, None if order_as in header.columns else order_as
    )


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read each record as a ``record_no`` and a ``cells`` array with one string per column, ignoring header names."""
    header = read_header(spark, path)
    names = tuple(f"cell_{index}" for index in range(len(header.columns)))
    rows = _scan_csv(spark, [path], header._replace(columns=names), None, "record_no")
    return rows.select("record_no", F.array(*names).alias("cells"))


def _scan_csv(
    spark: SparkSession,
    paths: list[str],
    header: Header,
    schema: StructType | None,
    order_as: str | None = None,
) -> DataFrame:
    """Read with Spark's CSV reader, or split into records for ``from_csv`` if they are multiline or need numbering."""
    column_types = {field.name: field.dataType for field in schema or ()}
    read_schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in header.columns
        ]
    )
    if not order_as and _has_single_line_records(spark, paths):
        return (
            spark.read.schema(read_schema)
            .options(**READ_OPTIONS, recursiveFileLookup=True)
            .csv(paths)
        )
    parsed = F.from_csv(
        "text", F.lit(read_schema.toDDL()), {**READ_OPTIONS, "header": False}
    )
    records = read_numbered_records(
        spark, paths, _detect_line_separator(spark, header.part)
    )
    # The inline generator ensures each record is parsed once, however many filters and columns use its fields.
    return records.select(
        *([F.col("record_no").alias(order_as)] if order_as else []),
        F.inline(F.array(parsed)),
    )


def _has_single_line_records(spark: SparkSession, paths: list[str]) -> bool:
    lines = spark.read.text(paths, recursiveFileLookup=True)
    return lines.filter(
        lines.value.contains('"') & lines.value.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).isEmpty()


def _detect_line_separator(spark: SparkSession, path: str) -> bytes:
    """Sample evenly spaced byte ranges and return LF or CR, whichever appears in more samples."""
    size = files.size_in_bytes(spark, path)
    samples = [
        files.read_range(spark, path, start, _PROBE_BYTES)
        for start in range(0, size, _PROBE_BYTES + size // 4)
    ]
    return max(
        (b"\n", b"\r"),
        key=lambda separator: sum(separator in sample for sample in samples),
    )


def list_csv(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to a folder's CSV paths, in name order. Raise ``FileNotFoundError`` if there are none."""
    paths_by_table = {
        entry.name.removesuffix(SUFFIX): entry.path
        for entry in files.children(spark, folder)
        if entry.name.endswith(SUFFIX)
    }
    if not paths_by_table:
        raise FileNotFoundError(f"No CSV file in {folder}")
    return paths_by_table


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Union all CSV files in a folder into one DataFrame, filling missing columns with nulls."""
    headers = {
        path: read_header(spark, path) for path in list_csv(spark, folder).values()
    }
    paths_by_columns = defaultdict(list)
    for path, header in headers.items():
        paths_by_columns[header.columns].append(path)
    scans = (
        _scan_csv(spark, paths, headers[paths[0]], schema)
        for paths in paths_by_columns.values()
    )
    return reduce(
        DataFrame.unionByName, (conform_to_schema(scan, schema) for scan in scans)
    )


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``frame`` with nulls."""
    existing_columns = set(frame.columns)
    source_exprs = (
        f"`{name}`" if name in existing_columns else "NULL" for name in schema.names
    )
    return frame.selectExpr(
        *(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for source_expr, field in zip(source_exprs, schema)
        )
    )
