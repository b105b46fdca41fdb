"""N-gram Jaccard self-join that finds near-duplicate classes and counts each document's links.

Exact duplicates are first collapsed into one node. Nodes that share a band hash fall into the same
bucket, where they are compared on their full n-gram sets. A pair is counted only in the first band it
shares and is never materialized as a row: a bucket emits a link count and one spanning edge per node.
Large buckets are split into blocks, and each pair of blocks is a tile that any task can process.

A large cluster of near duplicates would still need a quadratic number of tiles, so each node of a
large bucket is first compared with one centre node. The nodes close to a centre form its core. Pairs
within a core need no comparison, because Jaccard distance satisfies the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.components import find_connected_components
from lanewise.llm.minhash import Banding
from lanewise.llm.texts import apply_text_udf
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.runtime import materialize, materialize_result, estimate_task_count

BLOCK_TEXTS = 400
BLOCK_BYTES = 1 << 22
_TILES_PER_BATCH = 500


class _DuplicateClasses(NamedTuple):
    """``rows`` holds each input row's id and digest; ``texts`` holds each digest's ``n_links`` and class's ``first``."""

    rows: DataFrame
    texts: DataFrame


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _compute_signatures(texts: DataFrame, banding: Banding) -> DataFrame:
    bands = apply_text_udf(banding.band_hashes, "text", "array<bigint>").alias("bands")
    return texts.select(
        "id", "digest", F.expr("coalesce(octet_length(text), 0) AS n_bytes"), bands
    )


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node to its text. The join key includes ``id``, so exact duplicates do not skew one task."""
    row_key = F.xxhash64("id", "digest")
    join_keys = ["row_key", "digest"]
    lookup = nodes.withColumn("row_key", row_key).drop("id").hint("shuffle_hash")
    return (
        texts.withColumn("row_key", row_key)
        .drop("id")
        .join(lookup, join_keys)
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _assign_buckets(nodes: DataFrame, block_texts: int) -> DataFrame:
    """Return a row per node and non-singleton ``bucket``. ``load`` is the block capacity that the node uses."""
    load = F.expr(
        f"least(greatest(n_bytes, {max(1, BLOCK_BYTES // block_texts)}), {BLOCK_BYTES}) AS load"
    )
    assignments = nodes.select(
        "node", load, F.posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = (
        assignments.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return materialize(
        join_lookups(assignments, Lookup(shared_buckets, ["bucket"], "left_semi"))
    )


def _select_centres(assignments: DataFrame, large: DataFrame) -> DataFrame:
    """Pick a ``centre`` for each node of the ``large`` buckets: the member of its buckets with the most total bucket load."""
    large_members = join_lookups(
        assignments.select("node", "bucket"), Lookup(large, ["bucket"])
    )
    scored = large_members.withColumn(
        "company", F.sum("load").over(Window.partitionBy("node"))
    )
    bucket_centres = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("best")
    )
    candidates = join_lookups(
        assignments.select("node", "bucket"), Lookup(bucket_centres, ["bucket"])
    )
    return materialize(
        candidates.groupBy("node").agg(F.expr("max(best).node AS centre"))
    )


def _assign_cores(
    texts: DataFrame,
    nodes: DataFrame,
    assignments: DataFrame,
    banding: Banding,
    closeness: float,
) -> DataFrame:
    """Return ``copies`` and ``core`` for each node of a large bucket.

    ``core`` is the node's centre if their similarity is at least ``closeness``, and otherwise the node itself.
    """
    large = materialize(
        assignments.groupBy("bucket")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > BLOCK_BYTES)
    )
    if large.isEmpty():
        return nodes.selectExpr("node", "copies", "node AS core").limit(0)
    centres = _select_centres(assignments, large)
    members = materialize(
        _with_text(
            nodes.select("id", "digest", "node", "copies").join(centres, "node"), texts
        )
    )
    centre_texts = members.selectExpr("node AS centre", "text AS other").join(
        centres.select("centre").distinct(), "centre"
    )
    is_close = F.arrow_udf(banding.similarities, "double")("text", "other") >= closeness
    core = F.when(is_close, F.col("centre")).otherwise(F.col("node")).alias("core")
    return materialize(
        join_lookups(members, Lookup(centre_texts, ["centre"])).select(
            "node", "copies", core
        )
    )


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    """For each node, count the documents of the other nodes in its core, with the core's minimum node as ``root``."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return join_lookups(cores, Lookup(totals, ["core"])).selectExpr(
        "node", "total - copies AS n_links", "root"
    )


def _build_bucket_memberships(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Return ``core`` and ``buckets`` (with band, block and partner count) for each node with pairs left to compare.

    Similar texts share most bands, so buckets with identical members are deduplicated, keeping the first.
    A bucket's largest core fills its last (inner) blocks, which are compared only with the outer blocks.
    """
    assignments = assignments.join(cores.select("node", "core"), "node", "left")
    core_stats = assignments.groupBy("bucket", "core").agg(
        F.expr("min(band) AS band"),
        F.expr("min(node) AS least"),
        F.expr("bit_xor(xxhash64(node)) AS members"),
        F.expr("sum(load) AS load"),
    )
    buckets = core_stats.groupBy("bucket").agg(
        F.expr("min(band) AS band"),
        F.expr("min(least) AS least"),
        F.expr("bit_xor(members) AS members"),
        F.expr("sum(load) AS load"),
        F.expr("max(struct(nvl2(core, load, 0) AS load, core)) AS largest"),
    )
    deduped = buckets.groupBy("least", "members", "load", "largest").agg(
        F.min_by("bucket", "band").alias("bucket")
    )
    layouts = deduped.filter("load > largest.load").selectExpr(
        "bucket",
        "largest.core AS inner_core",
        f"int(ceil(largest.load / {BLOCK_BYTES})) AS n_inner",
        f"int(ceil((load - largest.load) / {BLOCK_BYTES})) AS n_outer",
    )
    block = "if(core = inner_core, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS block"
    n_partners = "if(core = inner_core, n_outer, n_outer + n_inner) AS n_partners"
    joined = join_lookups(assignments.drop("load"), Lookup(layouts, ["bucket"]))
    return joined.groupBy("node").agg(
        F.expr("coalesce(min(core), node) AS core"),
        F.expr(f"collect_list(struct(bucket, band, {block}, {n_partners})) AS buckets"),
    )


def _tiles(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each member's text to every tile that includes one of its blocks, partitioned and sorted by tile."""
    member_texts = _with_text(
        members.select("id", "digest", "node", "core", "copies", "bands", "buckets"),
        texts,
    )
    blocks = member_texts.selectExpr(
        "node", "core", "copies", "bands", "text", "inline(buckets)"
    )
    tiles = blocks.selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS partner"
    ).selectExpr(
        "struct(bucket, least(block, partner) AS low, greatest(block, partner) AS high) AS tile",
        *(
            "block",
            "node",
            "core",
            "copies",
            "slice(bands, 1, band) AS earlier_bands",
            "text",
        ),
    )
    return tiles.repartition(estimate_task_count(texts), "tile").sortWithinPartitions(
        "tile", "node"
    )


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same value in ``column``."""

    def iter_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            offset = 0
            for value, run in groupby(batch[column].to_pylist()):
                length = sum(1 for _ in run)
                yield value, batch.slice(offset, length)
                offset += length

    for _, run in groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([batch for _, batch in run])


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of an adjacency matrix with the minimum vertex of its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def _verify_candidates(tile: pa.RecordBatch, banding: Banding) -> np.ndarray:
    """Return a (node, linked document count, minimum reachable node) row for each node with a link in the tile."""
    nodes, cores, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "core", "copies", "block")
    )
    tile_key = tile["tile"][0].as_py()
    is_candidate = (cores[:, None] != cores) & (
        (blocks[:, None] != blocks) | (tile_key["low"] == tile_key["high"])
    )
    for hashes in tile["earlier_bands"].flatten().to_numpy().reshape(len(nodes), -1).T:
        is_candidate &= hashes[:, None] != hashes
    candidate_idx = np.flatnonzero(is_candidate.any(axis=1))
    if not len(candidate_idx):
        return np.empty((0, 3), np.int64)
    adjacency = is_candidate[np.ix_(candidate_idx, candidate_idx)] & banding.similar(
        tile["text"].take(candidate_idx)
    )
    nodes = nodes[candidate_idx]
    n_links = adjacency @ copies[candidate_idx]
    return np.column_stack([nodes, n_links, nodes[_label_components(adjacency)]])[
        n_links > 0
    ]


def _link_similar_texts(
    texts: DataFrame,
    signatures: DataFrame,
    banding: Banding,
    block_texts: int,
    closeness: float,
) -> DataFrame:
    """Return each distinct text's minimum ``id``, ``digest``, class ``root`` and ``n_links`` per copy.

    All nodes of a core are treated as linked, which is exact if ``closeness`` is halfway from the threshold to 1.
    At the threshold itself, cores are larger and connected only through their centre, which suffices for the classes.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _verify_candidates(tile, banding)
            for tile in _group_consecutive_rows(batches, "tile")
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk).T), names=["node", "n_links", "root"]
            )

    deduped = signatures.groupBy("digest", "n_bytes", "bands").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    nodes = materialize(deduped.withColumn("node", F.monotonically_increasing_id()))
    assignments = _assign_buckets(nodes, block_texts)
    cores = _assign_cores(texts, nodes, assignments, banding, closeness)
    tiles = _tiles(
        texts, nodes.join(_build_bucket_memberships(assignments, cores), "node")
    )
    verified = tiles.mapInArrow(
        verify_tiles, "node bigint, n_links bigint, root bigint"
    )
    links = materialize(verified.unionByName(_count_intra_core_links(cores)))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = nodes.join(
        find_connected_components(links.filter("root < node")), "node", "left"
    ).join(counts, "node", "left")
    n_links = "copies - 1 + coalesce(n_links, 0) AS n_links"
    return clustered.selectExpr("id", "digest", "coalesce(root, node) AS root", n_links)


def _cluster_documents(
    docs: DataFrame,
    key: str,
    text: str,
    banding: Banding,
    block_texts: int,
    closeness: float,
) -> _DuplicateClasses:
    texts = docs.select(
        F.col(key).alias("id"), _digest(text).alias("digest"), F.col(text).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, banding))
    clustered = materialize_result(
        partial(_link_similar_texts, texts, signatures, banding, block_texts, closeness)
    )
    canonical = clustered.groupBy("root").agg(
        F.min(F.struct(F.isnull("id"), "id", "digest")).alias("first")
    )
    return _DuplicateClasses(
        signatures.select("id", "digest"),
        join_lookups(clustered.drop("id"), Lookup(canonical, ["root"])),
    )


def near_duplicate_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    banding: Banding = Banding(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's ``key``, ``class_id`` (minimum key of its component) and ``n_links`` (other similar rows).

    Words are split on ASCII whitespace and are case-sensitive. A text too short for an n-gram is
    linked to texts with the same words, so all null and blank texts form one class. The similarity
    threshold is inclusive. Duplicate rows are linked to each other and are all returned; a class
    with only null keys has a null ``class_id``. ``block_texts`` controls the tile size and does not
    affect the result.
    """
    rows, texts = _cluster_documents(
        docs, key, text, banding, block_texts, closeness=(1 + banding.threshold) / 2
    )
    joined = join_lookups(rows, Lookup(texts, ["digest"]))
    return joined.select(
        F.col("id").alias(key), F.col("first.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    banding: Banding = Banding(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Deduplicate to one unchanged row per class of ``near_duplicate_classes``, keeping the minimum key."""
    texts = _cluster_documents(
        docs, key, text, banding, block_texts, closeness=banding.threshold
    ).texts
    canonical = texts.filter("digest = first.digest").select(
        F.xxhash64("first.id", "digest").alias("row_key"), "digest"
    )
    packed = docs.select(
        F.col(key).alias("id"),
        _digest(text).alias("digest"),
        F.struct("*").alias("row"),
    )
    keyed = packed.select(F.xxhash64("id", "digest").alias("row_key"), "digest", "row")
    matched = keyed.join(canonical.hint("shuffle_hash"), canonical.columns, "left_semi")
    return matched.dropDuplicates(canonical.columns).select("row.*")
