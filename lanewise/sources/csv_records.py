"""Split CSV files into numbered records by byte range, without shuffling their contents.

A record ends at an LF, CR or CRLF outside a quoted field. A quote is an opening quote only at the
start of a field; elsewhere in an unquoted field it is literal. Blank lines are skipped.

A task cannot tell whether its byte range starts inside a quoted field, so the first pass summarizes
each range for both cases. Chaining the summaries resolves each range's actual quote state and first
record number. The second pass then splits the records in place. Only one entry per range is
transferred, as in Spark's own scan planning, along with any partial record that the range must complete.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.runtime import broadcast_with_code

# A record longer than this is assumed to have an unclosed quote.
LONGEST_RECORD_BYTES = 1 << 28
# With the wrong quote state a whole range can look like one partial record, so collect long remainders only on demand.
_MAX_INLINE_REMAINDER_BYTES = 1 << 12
_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "starts_quoted": pa.bool_(),
        "n_records": pa.int64(),
        "rest_bytes": pa.int64(),
        "rest": pa.binary(),
    }
)

# The file path and start offset of a byte range.
_RangeKey = tuple[str, int]


class _RangeStart(NamedTuple):
    """Initial parser state of a range, including any carried-over partial record and the first record number."""

    unfinished: bytes
    record_no: int
    awaits_header: bool
    ends_file: bool


class RecordSplitter:
    """Incremental splitter that consumes chunks of whole lines and returns the records each chunk completes."""

    def __init__(self, unfinished: bytes = b"") -> None:
        self._unfinished = [np.frombuffer(unfinished, np.uint8)] if unfinished else []

    @property
    def unfinished(self) -> bytes:
        """The buffered partial record whose quoted field is still open."""
        return b"".join(self._unfinished)

    def feed(self, lines: np.ndarray) -> pa.Array:
        ends = _find_unquoted_line_breaks(lines, bool(self._unfinished))
        if not len(ends):
            self._unfinished.append(lines)
            return pa.array([], pa.large_binary())
        text = np.concatenate([*self._unfinished, lines])
        remainder = lines[ends[-1] + 1 :]
        self._unfinished = [remainder] if len(remainder) else []
        ends += len(text) - len(lines)
        offsets = np.append(0, np.column_stack([ends, ends + 1]))
        non_blank = np.maximum.reduceat(text, offsets[:-1])[::2] > ord(" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            2 * np.flatnonzero(non_blank)
        )


def _find_unquoted_line_breaks(lines: np.ndarray, starts_quoted: bool) -> np.ndarray:
    """Return the positions of LF and CR bytes outside quoted fields.

    An even-length run of quotes leaves the quote state unchanged. An odd-length run closes an open field, and
    opens one only at the start of a field. It therefore toggles the state there and resets it to unquoted elsewhere.
    """
    quotes = np.flatnonzero(lines == _QUOTE)
    runs = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[runs[np.diff(runs, append=len(quotes)) % 2 == 1]]
    toggles = np.append(
        starts_quoted,
        (odd_runs == 0) | np.isin(lines[odd_runs - 1], (_COMMA, _LF, _CR)),
    )
    n_toggles = toggles.cumsum()
    is_quoted = (n_toggles - np.maximum.accumulate(n_toggles * ~toggles)) % 2 == 1
    line_breaks = np.flatnonzero((lines == _LF) | (lines == _CR))
    return line_breaks[~is_quoted[odd_runs.searchsorted(line_breaks)]]


def read_numbered_records(
    spark: SparkSession, paths: Sequence[str], line_break: bytes = b"\n"
) -> DataFrame:
    """Return the ``text`` of each non-header record with a 1-based ``record_no`` that continues across files in order.

    Ranges are split at ``line_break`` (LF or CR). Both give the same rows; the more frequent one balances tasks better.
    """
    lines = _pin_input_splits(
        spark.read.text(
            list(paths), lineSep=line_break.decode(), recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS offset",
            "binary(value) AS line",
        )
    )
    starts, missing_remainders = _resolve_range_starts(
        _summarize_ranges(lines, line_break)
    )
    if missing_remainders:
        starts, _ = _resolve_range_starts(
            _summarize_ranges(lines, line_break, missing_remainders)
        )
    broadcast_starts = broadcast_with_code(spark, starts)

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_key, runs in _group_by_range(batches, line_break):
            start = broadcast_starts.value[range_key]
            record_no = start.record_no
            n_headers = int(start.awaits_header)
            for records in filter(len, _iter_range_records(start, runs)):
                texts = records[n_headers:].cast(pa.binary())
                n_headers = 0
                yield pa.record_batch(
                    {"record_no": record_no + np.arange(len(texts)), "text": texts}
                )
                record_no += len(texts)

    return lines.mapInArrow(split_records, "record_no bigint, text binary").selectExpr(
        "record_no", "string(text) AS text"
    )


def _iter_range_records(
    start: _RangeStart, runs: Iterator[np.ndarray]
) -> Iterator[pa.Array]:
    """Yield the records of a range. A record with an unclosed quote is terminated at end of file."""
    splitter = RecordSplitter(start.unfinished)
    yield from map(splitter.feed, runs)
    if start.ends_file and splitter.unfinished:
        yield pa.array([splitter.unfinished.rstrip(b"\r\n")])


def _pin_input_splits(scan: DataFrame) -> DataFrame:
    """Pin the input splits of ``scan``, which Spark would otherwise replan whenever the cluster is resized."""
    spark = scan.sparkSession
    planned_rdd = scan._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            planned_rdd, scan._jdf.schema(), False
        ),
        spark,
    )


def _group_by_range(
    batches: Iterator[pa.RecordBatch], line_break: bytes
) -> Iterator[tuple[_RangeKey, Iterator[np.ndarray]]]:
    """Group a task's input by byte range, yielding each range key with its bytes in chunks of whole lines."""

    def iter_chunks() -> Iterator[tuple[_RangeKey, np.ndarray]]:
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            offsets = batch["offset"].to_numpy()
            start_rows = np.flatnonzero(
                np.diff(file_ids, prepend=-1) | np.diff(offsets, prepend=-1)
            )
            for start_row, end_row in zip(start_rows, [*start_rows[1:], len(batch)]):
                lines = batch["line"][start_row:end_row].cast(pa.large_binary())
                _, bounds, data = lines.buffers()
                bounds = np.frombuffer(
                    bounds, np.int64, len(lines) + 1, 8 * lines.offset
                )
                text = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
                range_key = batch["file"][start_row].as_py(), int(offsets[start_row])
                yield range_key, np.insert(
                    text, bounds[1:] - bounds[0], ord(line_break)
                )

    return (
        (range_key, map(itemgetter(1), group))
        for range_key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarize_ranges(
    lines: DataFrame, line_break: bytes, required_remainders: Collection[tuple] = ()
) -> list[dict]:
    """Collect the completed record count and trailing remainder (``rest``) for each range and initial quote state."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in _group_by_range(batches, line_break):
            splitters, counts = (RecordSplitter(), RecordSplitter(b'"')), np.zeros(
                2, int
            )
            for chunk in chunks:
                counts += [len(splitter.feed(chunk)) for splitter in splitters]
            for starts_quoted, splitter, count in zip((False, True), splitters, counts):
                remainder = splitter.unfinished[starts_quoted and not count :]
                include = (
                    len(remainder) <= _MAX_INLINE_REMAINDER_BYTES
                    or (*key, starts_quoted) in required_remainders
                )
                row = (
                    *key,
                    starts_quoted,
                    count,
                    len(remainder),
                    remainder if include else None,
                )
                yield pa.record_batch([[value] for value in row], _RANGE_SUMMARY_SCHEMA)

    return (
        lines.mapInArrow(summarize, from_arrow_schema(_RANGE_SUMMARY_SCHEMA))
        .toArrow()
        .to_pylist()
    )


def _resolve_range_starts(
    summaries: list[dict],
) -> tuple[dict[_RangeKey, _RangeStart], set[tuple]]:
    """Chain each file's summaries in offset order to resolve the initial state of every range.

    Return the states and the keys of the summaries whose remainder still needs to be collected.
    """
    summaries_by_key = {
        (row["file"], row["offset"], row["starts_quoted"]): row for row in summaries
    }
    starts = {}
    missing_remainders = set()
    n_preceding = 0
    for file, keys in groupby(
        sorted({summary_key[:2] for summary_key in summaries_by_key}), itemgetter(0)
    ):
        keys = list(keys)
        unfinished = b""
        n_pending_bytes = 0
        n_completed = 0
        for key in keys:
            starts[key] = _RangeStart(
                unfinished,
                n_preceding + max(n_completed, 1),
                not n_completed,
                key == keys[-1],
            )
            summary = summaries_by_key[summary_key := (*key, n_pending_bytes > 0)]
            if summary["rest"] is None:
                missing_remainders.add(summary_key)
            if summary["n_records"]:
                unfinished, n_pending_bytes = b"", 0
            elif unfinished and key != keys[-1]:
                # The record spans this entire range, so the range only needs to know that a quote is open.
                starts[key] = starts[key]._replace(unfinished=b'"')
            unfinished = unfinished + (summary["rest"] or b"")
            n_pending_bytes = n_pending_bytes + summary["rest_bytes"]
            n_completed += summary["n_records"]
            if n_pending_bytes > LONGEST_RECORD_BYTES:
                raise ValueError(
                    f"Record {n_completed} of {file} opens a quote that is not closed"
                )
        n_preceding += max(n_completed + (n_pending_bytes > 0) - 1, 0)
    return starts, missing_remainders
