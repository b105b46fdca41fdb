"""Histogram-based gradient-boosted regression trees on examples encoded as one byte per input.

The algorithm and the fitted model match MLlib's ``GBTRegressor``. MLlib caches each example as JVM
objects taking hundreds of bytes. Here, examples are packed into binary blocks, and for each tree
level Spark sums their gradients by node, input and bin code. Only those sums leave the executors.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.runtime import intermediates, materialized, create_scratch_folder
from lanewise.sources import files

BLOCK_SCHEMA = "codes binary, residuals binary"
ROWS_PER_BLOCK = 1 << 15
# Training targets for each tree after the first, computed from the residuals of the previous trees.
GRADIENTS = {
    "mse": lambda residuals: 2 * residuals,
    "mae": lambda residuals: np.where(residuals < 0, -1.0, 1.0),
}
# Readers load a whole row group into memory, so limit each row group to a few blocks.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_CELLS_PER_TASK = 1 << 13
# Treat gains within this tolerance as tied, so that summation order does not affect split selection.
_TIE_TOLERANCE = 1e-9
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: tree count, maximum depth, bins per feature, minimum leaf size and learning rate."""

    n_trees: int = 16
    max_depth: int = 6
    n_bins: int = 64
    least_leaf_rows: int = 20
    learning_rate: float = 0.15

    def __post_init__(self) -> None:
        counts = (
            self.n_trees,
            self.max_depth + 1,
            self.n_bins - 1,
            self.least_leaf_rows,
        )
        if min(counts) < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(f"No trees can be grown with {self}")


class Split(NamedTuple):
    """A ``feature <= threshold`` split, with its outcome for each bin code of the underlying ``input``."""

    feature: int
    threshold: float
    input: int
    goes_left: np.ndarray


@dataclass
class _Node:
    """A tree node with its gradient count and sum. A split node's children are at ``left`` and ``left + 1``."""

    count: float
    total: float
    split: Split | None = None
    gain: float = 0.0
    left: int = -1


def compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that form at most ``n_bins`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    edges = []
    stride = len(values) / n_bins
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = stride * (len(edges) + 1)
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def get_code_dtype(n_codes: int) -> np.dtype:
    return np.min_scalar_type(n_codes - 1)


def pack_blocks(codes: np.ndarray, residuals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack examples into ``BLOCK_SCHEMA`` rows. ``codes`` needs one row per input and the ``get_code_dtype`` dtype."""
    for start in range(0, len(residuals), ROWS_PER_BLOCK):
        rows = slice(start, start + ROWS_PER_BLOCK)
        yield pa.record_batch(
            {
                "codes": [codes[:, rows].tobytes()],
                "residuals": [residuals[rows].tobytes()],
            }
        )


def _unpack_blocks(
    record_batches: Iterator[pa.RecordBatch], n_codes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for record_batch in record_batches:
        for packed_codes, packed_residuals in zip(
            record_batch["codes"], record_batch["residuals"]
        ):
            residuals = np.frombuffer(packed_residuals.as_buffer())
            yield np.frombuffer(
                packed_codes.as_buffer(), get_code_dtype(n_codes)
            ).reshape(-1, len(residuals)), residuals


class _RoutingTable(NamedTuple):
    """Lookup tables for tree traversal: the input each node splits on, and the next node for each bin code."""

    inputs: np.ndarray
    following: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Sequence[_Node], n_codes: int, depth: int) -> _RoutingTable:
        next_nodes = [
            (
                node.left + ~node.split.goes_left
                if node.split
                else np.full(n_codes, node_id)
            )
            for node_id, node in enumerate(tree)
        ]
        return cls(
            np.array([node.split.input if node.split else 0 for node in tree]),
            np.array(next_nodes),
            depth,
        )

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        example_indices = np.arange(codes.shape[1])
        node_ids = np.zeros_like(example_indices)
        input_offsets = self.inputs * len(example_indices)
        for _ in range(self.depth):
            node_ids = self.following.take(
                node_ids * self.following.shape[1]
                + codes.take(input_offsets.take(node_ids) + example_indices)
            )
        return node_ids


def boosted_trees(
    blocks: DataFrame,
    splits: Sequence[Split],
    n_features: int,
    n_codes: int,
    boosting: BoostingParams,
    loss: str,
) -> GBTRegressionModel:
    """Fit boosted trees on ``pack_blocks`` output using candidate ``splits``. The initial residuals are the labels."""
    trees = []
    weights = [1.0] + [float(boosting.learning_rate)] * (int(boosting.n_trees) - 1)
    with ExitStack() as stack:
        for weight in weights:
            # Drop the previous tree's materialized blocks as soon as the new ones are written.
            with stack.pop_all():
                blocks = stack.enter_context(materialized(blocks, **_PARQUET_OPTIONS))
            trees.append(
                _grow(blocks, splits, n_codes, boosting, loss if trees else None)
            )
            blocks = _update_residuals(
                blocks, trees[-1], weight, n_codes, int(boosting.max_depth)
            )
    return _to_mllib_model(blocks.sparkSession, trees, weights, n_features)


def _grow(
    blocks: DataFrame,
    splits: Sequence[Split],
    n_codes: int,
    boosting: BoostingParams,
    loss: str | None,
) -> list[_Node]:
    """Grow a tree level by level. Aggregate only the smaller sibling and derive the other by histogram subtraction."""
    n_inputs = 1 + max((split.input for split in splits), default=0)
    [root_histogram] = _compute_histograms(
        blocks, _RoutingTable.of([_Node(0, 0)], n_codes, 0), [0], n_inputs, loss
    )
    tree = [_Node(*root_histogram[:, 0].sum(axis=1).tolist())]
    histograms = {0: root_histogram}
    for depth in range(1, int(boosting.max_depth) + 1):
        parents = (
            _split_level(tree, histograms, splits, boosting.least_leaf_rows)
            if splits
            else []
        )
        if not parents or depth == boosting.max_depth:
            break
        sibling_pairs = [
            sorted(
                (tree[n].left, tree[n].left + 1), key=lambda child: tree[child].count
            )
            for n in parents
        ]
        smaller_histograms = _compute_histograms(
            blocks,
            _RoutingTable.of(tree, n_codes, depth),
            [pair[0] for pair in sibling_pairs],
            n_inputs,
            loss,
        )
        parent_histograms, histograms = histograms, {}
        for parent, (smaller, larger), histogram in zip(
            parents, sibling_pairs, smaller_histograms
        ):
            histograms |= {
                smaller: histogram,
                larger: parent_histograms[parent] - histogram,
            }
    return tree


def _compute_histograms(
    blocks: DataFrame,
    routing_table: _RoutingTable,
    node_ids: list[int],
    n_inputs: int,
    loss: str | None,
) -> np.ndarray:
    """Compute gradient counts and sums, in that order, by input and bin code for each node in ``node_ids``."""
    n_codes = routing_table.following.shape[1]
    cells_per_input = len(node_ids) * n_codes
    node_offsets = np.full(len(routing_table.inputs), -1)
    node_offsets[node_ids] = np.arange(0, cells_per_input, n_codes)

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((2, n_inputs, cells_per_input))
        for codes, residuals in _unpack_blocks(record_batches, n_codes):
            cell_offsets = node_offsets.take(routing_table.leaves(codes))
            if routing_table.depth:
                rows = np.flatnonzero(cell_offsets >= 0)
                cell_offsets = cell_offsets.take(rows)
                codes = codes.take(rows, axis=1)
                residuals = residuals.take(rows)
            gradients = GRADIENTS[loss](residuals) if loss else residuals
            for count, total, input_codes in zip(counts, totals, codes):
                cells = cell_offsets + input_codes
                count += np.bincount(cells, minlength=cells_per_input)
                total += np.bincount(cells, gradients, cells_per_input)
        nonempty_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty_cells,
                "count": counts.take(nonempty_cells),
                "total": totals.take(nonempty_cells),
            }
        )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "cell bigint, count double, total double"
    )
    by_cell = partial_sums.repartition(
        -(-n_inputs * cells_per_input // _CELLS_PER_TASK), "cell"
    ).groupBy("cell")
    cells, *sums = (
        column.to_numpy()
        for column in by_cell.agg(F.sum("count"), F.sum("total")).toArrow()
    )
    histograms = np.zeros((2, n_inputs * cells_per_input))
    histograms[:, cells] = sums
    return histograms.reshape(2, n_inputs, len(node_ids), n_codes).transpose(2, 0, 1, 3)


def _split_level(
    tree: list[_Node],
    histograms: dict[int, np.ndarray],
    splits: Sequence[Split],
    min_leaf_rows: int,
) -> list[int]:
    """Split each node in a level to maximize variance reduction, and return the IDs of the nodes that were split."""
    inputs = np.array([split.input for split in splits])
    goes_left = np.array([split.goes_left for split in splits])
    for node_id, histogram in histograms.items():
        node = tree[node_id]
        left_counts, left_totals = np.einsum(
            "ksc,sc->ks", histogram[:, inputs], goes_left
        )
        right_counts = node.count - left_counts
        gains = (left_totals - left_counts * node.total / node.count) ** 2 / (
            left_counts * right_counts
        ).clip(min=1)
        gains[np.minimum(left_counts, right_counts) < min_leaf_rows] = 0
        best = int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)))
        if gains[best] > (_TIE_TOLERANCE * node.total / node.count) ** 2:
            node.split, node.gain, node.left = (
                splits[best],
                float(gains[best]),
                len(tree),
            )
            left_count = float(left_counts[best])
            left_total = float(left_totals[best])
            tree += [
                _Node(left_count, left_total),
                _Node(node.count - left_count, node.total - left_total),
            ]
    return [node_id for node_id in histograms if tree[node_id].split]


def _update_residuals(
    blocks: DataFrame, tree: Sequence[_Node], weight: float, n_codes: int, depth: int
) -> DataFrame:
    """Subtract a tree's weighted predictions from the residuals in each block."""
    routing_table = _RoutingTable.of(tree, n_codes, depth)
    weighted_predictions = np.array([weight * node.total / node.count for node in tree])

    def subtract_predictions(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for codes, residuals in _unpack_blocks(record_batches, n_codes):
            yield from pack_blocks(
                codes,
                residuals - weighted_predictions.take(routing_table.leaves(codes)),
            )

    return blocks.mapInArrow(subtract_predictions, BLOCK_SCHEMA)


def _to_mllib_model(
    spark: SparkSession, trees: list[list[_Node]], weights: list[float], width: int
) -> GBTRegressionModel:
    """Save and reload the trees as an MLlib model with ``width`` features. Impurities, unused in prediction, are 0."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            identifiers
            | {"timestamp": 0, "sparkVersion": spark.version}
            | params
            | extra_fields
        )

    def serialize_node(node_id: int, node: _Node) -> tuple:
        mean = node.total / node.count
        common_fields = (
            node_id,
            mean,
            0.0,
            [node.count, node.total, node.total * mean],
            int(node.count),
        )
        if node.split:
            return (
                *common_fields,
                node.gain,
                node.left,
                node.left + 1,
                (node.split.feature, [node.split.threshold], -1),
            )
        return (*common_fields, -1.0, -1, -1, (-1, [], -1))

    tree_metadata_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), weight)
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, serialize_node(*indexed_node))
        for tree_id, tree in enumerate(trees)
        for indexed_node in enumerate(tree)
    ]
    with intermediates():
        folder = create_scratch_folder(spark)
        model_metadata = build_metadata(
            "GBTRegressionModel", numFeatures=width, numTrees=len(trees)
        )
        files.write_bytes(
            spark, f"{folder}/metadata/part-00000", model_metadata.encode()
        )
        for name, rows, ddl in (
            ("treesMetadata", tree_metadata_rows, _TREE_METADATA_SCHEMA),
            ("data", node_rows, _NODE_DATA_SCHEMA),
        ):
            table = pa.Table.from_struct_array(
                pa.array(rows, pa.struct(to_arrow_schema(StructType.fromDDL(ddl))))
            )
            spark.createDataFrame(table).write.parquet(f"{folder}/{name}")
        return GBTRegressionModel.load(folder)
