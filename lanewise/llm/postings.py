"""Inverted index shards that store each term's postings in compressed blocks, with a maximum impact per block.

Document IDs are local to a shard. A block holds up to ``BLOCK_POSTINGS`` pairs of a delta-encoded
document ID and a term frequency, stored as varints. Its first and last document IDs and its maximum
impact are stored as metadata, so a search can skip the block without decompressing it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.texts import (
    Spans,
    TextBatch,
    counts_to_offsets,
    group_sums,
    concat_ranges,
    iter_text_slices,
)

BLOCK_POSTINGS = 128
# A term is a contiguous run of ASCII alphanumeric or non-ASCII characters.
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_ARRAY_DTYPES = {
    "term_sizes": np.int32,
    "term_bytes": np.uint8,
    "doc_counts": np.int32,
    "dampers": np.int64,
    "first_docs": np.int32,
    "last_docs": np.int32,
    "maxima": np.int32,
    "block_sizes": np.int16,
    "blocks": np.uint8,
}
SHARD_COLUMNS = tuple(_ARRAY_DTYPES)
VOCABULARY_COLUMNS = SHARD_COLUMNS[:3]


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, which makes scores independent of summation order.

    ``n_docs`` is the number of documents with at least one term, and ``n_terms`` is the total number of
    term occurrences in the corpus. Each term contributes its ``weight`` times its ``impact`` to a score.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_count: int) -> int:
        """Return a term's inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * doc_count + 1)))

    def dampers(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency, in thousandths, giving half the maximum impact."""
        scaled_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    @staticmethod
    def impact(frequencies: np.ndarray, dampers: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency in millionths."""
        return 1_000_000_000 * frequencies // (1000 * frequencies + dampers)


def term_spans(texts: TextBatch) -> Spans:
    return texts.runs(_IS_TERM_BYTE.take(texts.data))


def factorize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased vocabulary, the term ID of each occurrence, and the term count of each text."""
    terms, lengths = [], []
    for batch in iter_text_slices(texts):
        lowercased = TextBatch(pc.ascii_lower(batch.array.view(pa.large_string())))
        spans = term_spans(lowercased)
        terms.append(lowercased.contents(spans))
        lengths.append(spans.counts)
    encoded = pa.concat_arrays(terms).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(lengths)


def build_shard(texts: pa.Array, scorer: Bm25) -> dict[str, bytes] | None:
    """Build the ``SHARD_COLUMNS``, assigning document IDs in input order. Return None if ``texts`` has no terms."""
    vocabulary, term_ids, lengths = factorize_terms(texts)
    if not len(vocabulary):
        return None
    occurrences = term_ids.astype(np.int64) << 32
    occurrences |= np.arange(len(texts), dtype=np.int32).repeat(lengths)
    postings, frequencies = np.unique(occurrences, return_counts=True)
    doc_ids = postings.astype(np.int32)
    doc_counts = np.bincount(postings >> 32)
    length_norms = scorer.dampers(lengths)
    del term_ids, occurrences, postings

    n_blocks = _block_counts(doc_counts)
    starts = counts_to_offsets(doc_counts)[:-1].repeat(
        n_blocks
    ) + BLOCK_POSTINGS * concat_ranges(0, n_blocks)
    offsets = np.append(starts, len(doc_ids))
    deltas = np.diff(doc_ids, prepend=doc_ids[:1])
    deltas[starts] = 0
    blocks, widths = _encode_varints(
        np.stack([deltas, frequencies], axis=1, dtype=np.int32).ravel()
    )
    vocabulary_batch = TextBatch(vocabulary)
    arrays = {
        "term_sizes": np.diff(vocabulary_batch.offsets),
        "term_bytes": vocabulary_batch.data,
        "doc_counts": doc_counts,
        "dampers": length_norms,
        "first_docs": doc_ids[starts],
        "last_docs": doc_ids[offsets[1:] - 1],
        "maxima": np.maximum.reduceat(
            Bm25.impact(frequencies, length_norms[doc_ids]), starts
        ),
        "block_sizes": group_sums(widths, 2 * offsets),
        "blocks": blocks,
    }
    return {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    }


def read_shard_array(shard: pa.StructScalar, name: str) -> np.ndarray:
    return np.frombuffer(shard[name].as_buffer(), _ARRAY_DTYPES[name])


def find_terms(shard: pa.StructScalar, query_terms: pa.Array) -> np.ndarray:
    """Return the shard-local term ID for each of the distinct ``query_terms``, or -1 if the term is absent."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(read_shard_array(shard, "term_sizes"))),
        shard["term_bytes"].as_buffer(),
    ]
    vocabulary = pa.Array.from_buffers(
        pa.large_binary(), len(read_shard_array(shard, "term_sizes")), buffers
    )
    query_indices = pc.index_in(vocabulary, query_terms).fill_null(-1).to_numpy()
    term_ids = np.full(len(query_terms), -1)
    term_ids[query_indices[query_indices >= 0]] = np.flatnonzero(query_indices >= 0)
    return term_ids


class PostingLists:
    """Reader for a shard's posting lists. Term ``t`` has ``n_blocks[t]`` blocks starting at ``first_blocks[t]``."""

    def __init__(self, shard: pa.StructScalar) -> None:
        (
            self.first_docs,
            self.last_docs,
            self.maxima,
            self._dampers,
            self._sizes,
            self._blocks,
        ) = (
            read_shard_array(shard, name)
            for name in (
                "first_docs",
                "last_docs",
                "maxima",
                "dampers",
                "block_sizes",
                "blocks",
            )
        )
        self.n_docs = len(self._dampers)
        self.n_blocks = _block_counts(read_shard_array(shard, "doc_counts"))
        self.first_blocks = counts_to_offsets(self.n_blocks)[:-1]
        self.term_maxima = np.maximum.reduceat(self.maxima, self.first_blocks)
        self._offsets = counts_to_offsets(self._sizes)

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated document IDs and impacts of ``blocks``, and the posting count of each block."""
        sizes = self._sizes[blocks]
        values, last_byte_indices = _decode_varints(
            self._blocks[concat_ranges(self._offsets[blocks], sizes)]
        )
        offsets = np.searchsorted(last_byte_indices, counts_to_offsets(sizes)) // 2
        counts = np.diff(offsets)
        cumulative_deltas = values[::2].cumsum()
        doc_ids = cumulative_deltas + (
            self.first_docs[blocks] - cumulative_deltas[offsets[:-1]]
        ).repeat(counts)
        return doc_ids, Bm25.impact(values[1::2], self._dampers[doc_ids]), counts


def _block_counts(doc_counts: np.ndarray) -> np.ndarray:
    return -(-doc_counts // BLOCK_POSTINGS)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as unsigned LEB128 varints, returning the encoded bytes and each value's width in bytes."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, 32, 7):
        widths += values >= 1 << shift
    data = values.astype(np.uint8).repeat(widths)
    multibyte = np.flatnonzero(widths > 1)
    starts = multibyte + counts_to_offsets(widths[multibyte] - 1)[:-1]
    shifted = values[multibyte].repeat(widths[multibyte]) >> 7 * concat_ranges(
        0, widths[multibyte]
    )
    data[concat_ranges(starts, widths[multibyte])] = (
        shifted & 127 | (shifted > 127) << 7
    )
    return data, widths


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_encode_varints``, returning the values and the index of each value's last byte."""
    last_byte_indices = np.flatnonzero(data < 128)
    values = data[last_byte_indices].astype(np.int64)
    pending = np.arange(len(last_byte_indices))
    lookback = 1
    while len(pending := pending[data[last_byte_indices[pending] - lookback] > 127]):
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - lookback] & 127
        )
        lookback += 1
    return values, last_byte_indices
