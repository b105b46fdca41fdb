"""MinHash LSH banding for candidate generation, with exact Jaccard verification of texts that share a band."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.llm.texts import TextBatch, mix64, iter_text_slices

_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH banding that matches texts whose ``ngram_words``-word shingles reach a Jaccard similarity of ``threshold``.

    A pair at the threshold shares a band with probability ``recall``, and more similar pairs with
    higher probability. Among the band and row counts that achieve this within ``max_hashes``, the
    configuration with the most rows per band is used because it yields the fewest false positives.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and ngram_words at least 1"
            )
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(
                f"A recall of {self.recall} needs more than {self.max_hashes} hashes"
            )

    def _bands_needed(self, n_rows: int) -> int:
        collision_prob = self.threshold**n_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of bands and the number of rows per band."""
        n_rows = 1
        while (n_rows + 1) * self._bands_needed(n_rows + 1) <= self.max_hashes:
            n_rows += 1
        return self._bands_needed(n_rows), n_rows

    def band_hashes(self, texts: TextBatch) -> pa.ListArray:
        """Return the list of band hashes for each text. Different bands never share a hash."""
        (n_bands, n_rows), (ngrams, offsets) = self.shape, texts.ngrams(
            self.ngram_words
        )
        low, high = mix64(ngrams).view(np.uint32).reshape(-1, 2).T.copy()
        salts = mix64(
            np.arange(n_bands * n_rows, dtype=np.uint64) ^ mix64(np.array([self.seed]))
        )
        minhashes = [
            np.minimum.reduceat(low * factor + high, offsets[:-1])
            for factor in salts.astype(np.uint32) | 1
        ]
        bands = mix64(np.transpose(minhashes) + salts).reshape(-1, n_rows).sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(0, len(bands) + 1, n_bands), bands.view(np.int64)
        )

    def similar(self, texts: pa.Array) -> np.ndarray:
        """Return a square boolean matrix marking the text pairs whose exact Jaccard similarity meets the threshold."""
        ngram_sets = self._sets(TextBatch(texts))
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        overlaps = _intersection_sizes(
            np.concatenate(ngram_sets),
            np.repeat(np.arange(len(ngram_sets)), sizes),
            len(ngram_sets),
        )
        return overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold

    def similarities(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return the exact element-wise Jaccard similarity between the texts in ``left`` and ``right``."""
        sides = (
            (ngrams for texts in iter_text_slices(side) for ngrams in self._sets(texts))
            for side in (left, right)
        )
        sizes = (
            (len(np.intersect1d(*pair, assume_unique=True)), sum(map(len, pair)))
            for pair in zip(*sides)
        )
        return pa.array(
            [overlap / (total - overlap) for overlap, total in sizes], pa.float64()
        )

    def _sets(self, texts: TextBatch) -> list[np.ndarray]:
        ngrams, offsets = texts.ngrams(self.ngram_words)
        return [
            np.unique_counts(text_ngrams).values
            for text_ngrams in np.split(ngrams, offsets[1:-1])
        ]


def _intersection_sizes(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets by multiplying chunks of their incidence matrix."""
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = set_ids[order]
    is_duplicate = elements[1:] == elements[:-1]
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    columns = np.cumsum(~np.append(False, is_duplicate)[is_shared]) - 1
    set_ids = set_ids[is_shared]
    overlaps = np.zeros((n_sets, n_sets))
    chunk_width = max(1, _CELLS_PER_BATCH // n_sets)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, columns[chunk_slice][-1] - start + 1), np.float32)
        incidence[set_ids[chunk_slice], columns[chunk_slice] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
