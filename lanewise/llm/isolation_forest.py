"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are the rows that few random splits isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of further splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per array row, with the children of node n at 2n and 2n + 1.

    An internal node splits ``feature`` at ``cut``, sampled between the ``low`` and ``high`` of its
    training rows. A leaf has a non-negative ``rest``: the expected remaining path length of its rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rest: np.ndarray
    usual_depth: float
    resolution: float

    @classmethod
    def grow(
        cls,
        rows: np.ndarray,
        n_trees: int,
        tree_rows: int,
        resolution: float,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on its own sample of ``tree_rows`` rows. Differences below ``resolution`` have little effect."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        n_nodes = 2 << math.ceil(math.log2(max(tree_rows, 1)))
        feature = np.zeros((n_trees, n_nodes), np.intp)
        cut, low, high = np.zeros((3, n_trees, n_nodes))
        remaining_depth = np.full((n_trees, n_nodes), -1.0)
        for tree in range(n_trees):
            stack = [(1, rows[rng.choice(len(rows), tree_rows, replace=False)])]
            while stack:
                node, node_rows = stack.pop()
                idx = tree, node
                if len(node_rows) <= 1 or 2 * node >= n_nodes:
                    remaining_depth[idx] = _average_path_length(len(node_rows))
                    continue
                feature[idx] = rng.integers(rows.shape[1])
                values = node_rows[:, feature[idx]]
                low[idx], high[idx] = values.min(), values.max()
                cut[idx] = rng.uniform(low[idx], high[idx])
                stack += [
                    (2 * node, node_rows[values <= cut[idx]]),
                    (2 * node + 1, node_rows[values > cut[idx]]),
                ]
        return cls(
            feature,
            cut,
            low,
            high,
            remaining_depth,
            _average_path_length(tree_rows),
            resolution,
        )

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for rows isolated immediately, 0.5 at the average path length.

        A forest fitted on fewer than two rows scores every row 0.5.
        """
        if not self.usual_depth:
            return np.full(len(rows), 0.5)
        mean_depth = sum(
            self._path_lengths(tree, rows) for tree in range(len(self.cut))
        ) / len(self.cut)
        return 2 ** (-mean_depth / self.usual_depth)

    def _path_lengths(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's expected path length, as if it had been in the tree's training sample.

        A row outside a node's range would have widened that range, and a split in the gap would have
        isolated it there. Without this correction, a far outlier would score like the outermost inlier.
        """
        lengths = np.zeros(len(rows))
        row_idx = np.arange(len(rows))
        node = np.ones(len(rows), np.intp)
        reach_prob = np.ones(len(rows))
        while len(row_idx):
            remaining = self.rest[tree, node]
            lengths[row_idx] += reach_prob * np.where(remaining < 0, 1, remaining)
            row_idx = row_idx[remaining < 0]
            node = node[remaining < 0]
            reach_prob = reach_prob[remaining < 0]
            value = rows[row_idx, self.feature[tree, node]]
            low = self.low[tree, node]
            high = self.high[tree, node]
            widened_range = np.maximum(high, value) - np.minimum(low, value)
            reach_prob = (
                reach_prob
                * (high - low + self.resolution)
                / (widened_range + self.resolution)
            )
            node = 2 * node + (value > self.cut[tree, node])
        return lengths
