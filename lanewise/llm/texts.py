"""Vectorized text processing: exposes a column slice as one byte buffer so NumPy can process all its words at once.

Each task processes its rows in slices with a fixed byte limit. A longer text gets its own slice and is
never truncated, so memory usage scales with the longest text rather than the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` within each group delimited by ``bounds``. Empty groups sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


class Spans(NamedTuple):
    """Byte ranges in ascending order. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class TextBatch:
    """Texts in a contiguous UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls become empty."""

    def __init__(self, array: pa.Array) -> None:
        self.array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(array) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def strings(self) -> list[str]:
        return [text.decode(errors="replace") for text in self.array.to_pylist()]

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        is_first[boundaries], is_last[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_first)
        return Spans(
            starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def contents(self, spans: Spans) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.data))
        return self.between(offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, of any length, in eight-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        lengths = ends - starts
        hashes = (
            mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += group_sums(
            mix64(tail_blocks ^ mix64(offsets)),
            counts_to_offsets(n_tail_blocks),
            np.uint64,
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and the offsets that group them by text.

        A text with fewer than ``n`` words, including an empty one, yields a single zero-padded n-gram.
        """
        words = self.words()
        ngram_counts = np.maximum(words.counts - n + 1, 1)
        padded_offsets = counts_to_offsets(ngram_counts + n - 1)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = self.hashes(
            words.starts, words.ends
        )
        ngram_hashes = word_hashes
        for position in range(1, n):
            ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[position:]
        return ngram_hashes[
            concat_ranges(padded_offsets[:-1], ngram_counts)
        ], counts_to_offsets(ngram_counts)


def iter_text_slices(
    array: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield all texts in order, in slices of about ``slice_bytes`` bytes."""
    batch, start = TextBatch(array), 0
    while start < len(batch):
        end_within_limit = (
            np.searchsorted(batch.offsets, batch.offsets[start] + slice_bytes, "right")
            - 1
        )
        end = max(start + 1, int(end_within_limit))
        yield TextBatch(batch.array[start:end])
        start = end


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_text_udf(
    func: Callable[[TextBatch], pa.Array],
    text: str | Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, producing one ``return_type`` value per row."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in iter_text_slices(batch, slice_bytes)]
        )

    # The UDF is pure. It is marked nondeterministic only to stop Spark from re-evaluating it for a downstream filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)
