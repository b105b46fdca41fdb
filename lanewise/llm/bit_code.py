"""Huffman coding of bytes as binary decisions.

Using a separate code for each preceding byte takes about three decisions per byte instead of eight.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from lanewise.llm.texts import counts_to_offsets, concat_ranges


def _build_huffman_paths(counts: tuple[int, ...]) -> list[list[int]]:
    """Build a Huffman tree and return each byte's root-to-leaf path, with branches encoded as ``2 * node + bit``."""
    pseudocount = 1 + sum(counts) // (1 << 16)
    heap = sorted((count + pseudocount, [byte]) for byte, count in enumerate(counts))
    paths = [[] for _ in heap]
    while len(heap) > 1:
        children = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, leaves) in enumerate(children):
            for byte in leaves:
                paths[byte].insert(0, 2 * len(heap) + bit)
        heapq.heappush(
            heap, (children[0][0] + children[1][0], children[0][1] + children[1][1])
        )
    return paths


class HuffmanCode(NamedTuple):
    """Flattened Huffman paths, indexed by byte pair (previous byte, current byte).

    The path for ``pair`` is the ``lengths[pair]`` entries of ``branches`` starting at ``starts[pair]``.
    Nodes are numbered from the root, so branch IDs increase along each path.
    """

    starts: np.ndarray
    lengths: np.ndarray
    branches: np.ndarray

    @classmethod
    def from_counts(cls, pair_counts: np.ndarray) -> HuffmanCode:
        rows = list(map(tuple, pair_counts.reshape(256, 256).tolist()))
        paths_by_row = {row: _build_huffman_paths(row) for row in set(rows)}
        paths = [path for row in rows for path in paths_by_row[row]]
        lengths = np.array([len(path) for path in paths], np.uint8)
        return cls(
            counts_to_offsets(lengths)[:-1].astype(np.int32),
            lengths,
            np.concatenate(paths).astype(np.int16),
        )

    def branches_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the concatenated paths of the given byte pairs."""
        return self.branches.take(
            concat_ranges(self.starts.take(pairs), self.lengths.take(pairs))
        )
