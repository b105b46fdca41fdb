"""Test the MinHash join against a brute-force all-pairs comparison."""

import random

import pytest

from lanewise.llm import jaccard_join, queries
from lanewise.llm.components import find_connected_components
from lanewise.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from lanewise.llm.minhash import Banding
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    by_id,
    documents,
    make_doc_rows,
    prose,
    words_of,
)
from tests.llm.folders import write_corpus
from tests.support import make_frame, collect_sorted_rows


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build a cluster near the threshold, a long chain, pairs at and just below the threshold, and shared passages."""
    unique_words = [f"w{n}" for n in range(900)]
    cluster = [apply_random_edits(prose(1, 150), seed, seed % 5) for seed in range(150)]
    chain = [" ".join(unique_words[start : start + 100]) for start in range(0, 400, 8)]
    borderline = [
        " ".join(unique_words[start:end])
        for start, end in ((600, 614), (600, 612), (700, 804), (700, 783))
    ]
    passages = [f"{prose(2, 70)} {prose(seed, 30)}" for seed in range(10, 60)]
    texts = [*cluster, *chain, *borderline, *passages, "a b", "a\n b", "b a", "A b"]
    shuffled = random.Random(0).sample(texts, len(texts))
    return [
        *make_doc_rows(shuffled),
        *EDGE_CASE_DOCS,
        (9004, "another text under a used id", None),
    ]


@pytest.fixture(scope="module")
def expected():
    """Return each row with the first row of its duplicate class and its link count, computed by brute force."""
    rows = sorted(make_near_duplicate_rows(), key=lambda row: (row[0] is None, row[0]))
    tokenized = [words_of(text) for _, text, _ in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    links = [
        [
            n
            for n, right in enumerate(shingles)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        ]
        for left in shingles
    ]
    roots = list(range(len(rows)))
    while roots != (
        next_roots := [min(roots[n] for n in neighbors) for neighbors in links]
    ):
        roots = next_roots
    return [
        (row, rows[root], len(neighbors) - 1)
        for row, root, neighbors in zip(rows, roots, links)
    ]


@pytest.mark.parametrize("block_texts", [7, 400])
def test_classes_and_link_counts_match_brute_force(spark, expected, block_texts):
    actual = collect_sorted_rows(
        near_duplicate_classes(
            documents(spark, make_near_duplicate_rows()), block_texts=block_texts
        )
    )
    assert actual == sorted(
        ((row[0], first_row[0], n_links) for row, first_row, n_links in expected),
        key=by_id,
    )


@pytest.mark.parametrize("block_texts", [3, 400])
def test_deduplication_keeps_first_row_of_each_class_unchanged(
    spark, expected, block_texts
):
    docs = documents(spark, make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(docs, block_texts=block_texts)
    first_rows = sorted(
        {first_row for _, first_row, _ in expected},
        key=lambda row: (by_id(row), row[1]),
    )
    assert (
        deduplicated_df.columns == docs.columns
        and collect_sorted_rows(deduplicated_df, "doc_id", "text", "source")
        == first_rows
    )


def test_counts_links_in_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    base_text = prose(3, 300)
    original_tiles = jaccard_join._tiles
    n_compared = []

    def tiles_spy(*dfs):
        tiles = original_tiles(*dfs)
        n_compared.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    # The last text is a near-duplicate of all the others, but not similar enough to share their core.
    texts = [
        *(apply_random_edits(base_text, seed, 1) for seed in range(1000)),
        f"{base_text} {prose(4, 45)}",
    ]
    classes_df = near_duplicate_classes(
        documents(spark, make_doc_rows(texts)), block_texts=20
    )
    assert collect_sorted_rows(classes_df) == [
        (doc_id, 0, 1000) for doc_id in range(1001)
    ]
    assert 0 < n_compared[0] <= Banding().shape[0] * len(texts)


def test_empty_table_has_no_classes(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.9)]
)
def test_banding_meets_target_recall_at_threshold(threshold, recall):
    n_bands, n_rows = Banding(threshold, recall=recall).shape
    assert 1 - (1 - threshold**n_rows) ** n_bands >= recall and n_bands * n_rows <= 192
    assert (
        threshold == 1
        or 1 - (1 - threshold ** (n_rows + 1)) ** (192 // (n_rows + 1)) < recall
    )


def test_connected_components_maps_shuffled_path_to_min_node(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = find_connected_components(
        make_frame(spark, "node bigint, root bigint", edges)
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
