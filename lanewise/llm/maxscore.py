"""Top-k retrieval for a single query on a single shard, using Block-Max MaxScore.

MaxScore (Turtle and Flood, 1995) sorts a query's posting lists by their score upper bounds. The lowest
lists, whose combined bounds fall below the top-k threshold, are non-essential: only the essential lists
generate candidates. The maxima of the blocks that cover a candidate then bound the contribution of the
non-essential lists (Chakrabarti, Chaudhuri and Ganti, ICDE 2011), and a block is decompressed only for
candidates that this bound does not prune. Documents are processed in windows, and the lists are
split into essential and non-essential again as the threshold rises.
"""

from __future__ import annotations

import numpy as np

from lanewise.llm.postings import PostingLists
from lanewise.llm.texts import concat_ranges

# The first window spans k times this many documents, and each subsequent window grows by this factor.
_WINDOW_GROWTH = 8


class _SearchState:
    """A query's posting blocks, in ascending order of term upper bound, and the accumulated document scores."""

    def __init__(
        self, postings: PostingLists, term_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        upper_bounds = weights * postings.term_maxima[term_ids]
        order = upper_bounds.argsort()
        n_blocks = postings.n_blocks[term_ids[order]]
        self.scores = np.zeros(postings.n_docs, np.int64)
        self._lists = postings
        self._reach = upper_bounds[order].cumsum()
        self._blocks = concat_ranges(postings.first_blocks[term_ids[order]], n_blocks)
        self._ranks = np.arange(len(term_ids)).repeat(n_blocks)
        self._weights = weights[order].repeat(n_blocks)
        self._firsts, self._lasts = (
            postings.first_docs[self._blocks],
            postings.last_docs[self._blocks],
        )
        self._ceilings = self._weights * postings.maxima[self._blocks]

    def reaching(self, threshold: int, start: int, end: int) -> np.ndarray:
        """Return the documents in ``[start, end)`` that score at least ``threshold``, finalizing their ``scores``."""
        n_deferred = np.searchsorted(self._reach, threshold)
        pending_blocks = np.flatnonzero((self._lasts >= start) & (self._firsts < end))
        self.scores[start:end] = 0
        self._add(pending_blocks[self._ranks[pending_blocks] >= n_deferred])
        candidates = start + np.flatnonzero(self.scores[start:end])
        while n_deferred and len(candidates):
            pending_blocks = pending_blocks[self._ranks[pending_blocks] < n_deferred]
            candidates = candidates[
                self.scores[candidates] + self._headroom(pending_blocks, candidates)
                >= threshold
            ]
            n_deferred //= 2
            starts, ends = self._covered(pending_blocks, candidates)
            self._add(
                pending_blocks[
                    (self._ranks[pending_blocks] >= n_deferred) & (ends > starts)
                ]
            )
        return candidates[self.scores[candidates] >= threshold]

    def _covered(
        self, blocks: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of the candidates within each block's document ID range."""
        return candidates.searchsorted(self._firsts[blocks]), candidates.searchsorted(
            self._lasts[blocks], "right"
        )

    def _headroom(self, blocks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the blocks' contribution to each candidate's score."""
        starts, ends = self._covered(blocks, candidates)
        deltas = np.zeros(len(candidates) + 1, np.int64)
        np.add.at(deltas, starts, self._ceilings[blocks])
        np.subtract.at(deltas, ends, self._ceilings[blocks])
        return deltas[:-1].cumsum()

    def _add(self, blocks: np.ndarray) -> None:
        if len(blocks):
            doc_ids, impacts, counts = self._lists.decompress(self._blocks[blocks])
            np.add.at(
                self.scores, doc_ids, impacts * self._weights[blocks].repeat(counts)
            )


def find_top_k_documents(
    postings: PostingLists,
    term_ids: np.ndarray,
    weights: np.ndarray,
    previous_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's top-k document IDs and their positive scores, ordered by descending score, then by ID.

    ``previous_scores`` holds the top scores from previously searched shards, zero-padded to length k.
    Documents that these scores push out of the top k are pruned.
    """
    state = _SearchState(postings, term_ids, weights)
    k = len(previous_scores)
    doc_ids = scores = np.empty(0, np.int64)
    start = 0
    width = postings.n_docs if previous_scores.all() else _WINDOW_GROWTH * k
    while start < postings.n_docs:
        threshold = max(np.sort(np.concatenate([previous_scores, scores]))[-k], 1)
        hits = state.reaching(threshold, start, start + width)
        doc_ids = np.concatenate([doc_ids, hits])
        scores = np.concatenate([scores, state.scores[hits]])
        top_k = np.argsort(-scores, kind="stable")[:k]
        doc_ids = doc_ids[top_k]
        scores = scores[top_k]
        start = start + width
        width = _WINDOW_GROWTH * width
    return doc_ids, scores
