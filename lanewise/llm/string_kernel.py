"""Blended-spectrum presence kernel between input texts and a fixed set of landmark texts.

The similarity of two texts is the number of distinct n-grams they share, of all lengths up to ``max_order``,
divided by the geometric mean of their distinct n-gram counts (Ionescu, Popescu and Cahill, EMNLP 2014).
N-grams are UTF-8 byte sequences from the lowercased text, with word separators collapsed to a single space.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.texts import TextBatch, iter_text_slices

# Each key packs the text's row index into its two high bytes and an n-gram into the other six.
MAX_NGRAM_ORDER = 6
_ROW_SHIFT = 8 * MAX_NGRAM_ORDER
_BATCH_TEXTS, _BATCH_BYTES = 256, 1 << 17
_SPACE = ord(" ")
_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def extract_distinct_ngrams(
    texts: TextBatch, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and integer encoding of each distinct n-gram in each text.

    Texts are padded with a space at both ends. Only the longest n-grams need sorting, since the
    shorter ones are their prefixes.
    """
    lowercased = TextBatch(pc.utf8_lower(texts.array.view(pa.large_string())))
    # Terminate each text with a zero byte. N-grams that contain one are dropped.
    separators = np.tile(
        np.array([_SPACE, 0, _SPACE], np.uint8), len(lowercased.offsets)
    )
    data = np.insert(
        _WORD_BYTES.take(lowercased.data), lowercased.offsets.repeat(3), separators
    )[1:-1]
    data = np.append(
        data[1:][(data[1:] != _SPACE) | (data[:-1] != _SPACE)], np.zeros(8, np.uint8)
    )
    sizes = np.diff(np.flatnonzero(data == 0)[: len(texts)], prepend=-1)
    keys = (
        np.ndarray(len(data) - 8, ">u8", data, strides=(1,))
        >> 64 - 8 * max_order
        << _ROW_SHIFT - 8 * max_order
    )
    keys |= (np.arange(len(texts), dtype=np.uint64) << _ROW_SHIFT).repeat(sizes)
    terminator_positions = np.flatnonzero(data[:-8] == 0)
    for length in range(max_order - 1):
        unused_bits = _ROW_SHIFT - 8 * length
        positions = (terminator_positions - length)[sizes > length]
        keys[positions] = keys[positions] >> unused_bits << unused_bits
    keys.sort()
    distinct_keys = []
    for unused_bits in range(_ROW_SHIFT - 8 * max_order, _ROW_SHIFT, 8):
        keys = keys >> unused_bits
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        is_complete = keys.astype(np.uint8) > 0
        keys = keys << unused_bits
        distinct_keys.append(keys[is_complete].view(np.int64))
    distinct_keys = np.concatenate(distinct_keys)
    return distinct_keys >> _ROW_SHIFT, distinct_keys & (1 << _ROW_SHIFT) - 1


@dataclass(frozen=True)
class NgramTable:
    """A lookup table with one row of ``values`` per n-gram. Maps a text to the normalised sum of its n-grams' rows."""

    max_order: int
    grams: np.ndarray
    values: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.grams)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks = (
            texts[start : start + _BATCH_TEXTS]
            for start in range(0, len(texts), _BATCH_TEXTS)
        )
        return np.concatenate(
            [
                self._product(batch)
                for chunk in chunks
                for batch in iter_text_slices(chunk, _BATCH_BYTES)
            ]
        )

    def _product(self, texts: TextBatch) -> np.ndarray:
        """Multiply the batch's presence matrix by ``values`` and normalise, using only n-grams found in the batch."""
        rows, ngrams = extract_distinct_ngrams(texts, self.max_order)
        # Unknown n-grams get index -1, so they map to an extra last column that is excluded from the product.
        indices = self._index.get_indexer(ngrams)
        in_batch = np.zeros(len(self.grams) + 1, bool)
        in_batch[indices] = in_batch[-1] = True
        presence = np.zeros(
            (len(texts), np.count_nonzero(in_batch)),
            np.result_type(self.values, np.float32),
        )
        presence[rows, (in_batch.cumsum() - 1)[indices]] = 1
        return (
            presence[:, :-1]
            @ self.values[in_batch[:-1]]
            / np.sqrt(np.bincount(rows))[:, None]
        )


@dataclass(frozen=True)
class LandmarkKernel:
    """The landmarks' n-gram ``presence`` matrix and the square roots of their distinct n-gram counts (``norms``)."""

    presence: NgramTable
    norms: np.ndarray

    @classmethod
    def of(cls, landmarks: pa.Array, max_order: int) -> LandmarkKernel:
        rows, ngrams = extract_distinct_ngrams(TextBatch(landmarks), max_order)
        vocabulary, indices = np.unique(ngrams, return_inverse=True)
        presence = np.zeros((len(vocabulary), len(landmarks)), np.uint8)
        presence[indices, rows] = 1
        return cls(
            NgramTable(max_order, vocabulary, presence), np.sqrt(np.bincount(rows))
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return self.presence(texts) / self.norms

    def times(self, coefficients: np.ndarray) -> NgramTable:
        """Return a table that computes ``kernel @ coefficients`` without materializing the kernel matrix.

        Values are rounded to multiples of ``2**-32`` so that sums do not depend on batching.
        """
        table = self.presence
        scaled_coefficients = coefficients / self.norms[:, None]
        chunks = np.array_split(table.values, 1 + table.values.size // (1 << 22))
        values = np.concatenate([chunk @ scaled_coefficients for chunk in chunks])
        return NgramTable(
            table.max_order, table.grams, np.round(values * 2.0**32) / 2.0**32
        )
