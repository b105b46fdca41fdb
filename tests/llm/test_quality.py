"""Tests for quality rule statistics against a Python reference, and for the isolation forest on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm import quality, queries
from lanewise.llm.isolation_forest import IsolationForest
from lanewise.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    by_id,
    documents,
    make_doc_rows,
    prose,
    words_of,
)
from tests.llm.folders import read_sample_table, write_corpus
from tests.support import data_folder, make_frame, collect_sorted_rows


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    repeated = len(
        {
            start + step
            for start, trigram in enumerate(trigrams)
            if freqs[trigram] > 1
            for step in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, repeated, len(words) < 50 or 2 * repeated > len(words)


def test_counts_match_reference_and_only_fixed_rules_apply_without_labels(
    spark, tmp_path
):
    parts = ["a", "b", "é", "#", "|", " ", " ", "\n", "\r\n", " "]
    rows = [
        *make_doc_rows(
            ["".join(random.Random(size).choices(parts, k=size)) for size in range(400)]
        ),
        *EDGE_CASE_DOCS,
    ]
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:7] for row in actual] == sorted(
        ((doc_id, *reference_counts(text)) for doc_id, text, _ in rows), key=by_id
    )
    assert {row[6:8] for row in actual} == {(True, False), (False, True)}


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    classified_df = quality.classify_quality(
        docs, labels.where("doc_id % 2 = 0")
    ).where("doc_id % 2 = 1 AND NOT base_failed")
    keep_rates = (
        classified_df.toPandas()
        .join(read_sample_table("labels"), on="doc_id", how="inner")
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[0] == 0 and keep_rates[1] > 0.98


def test_labels_calibrate_anomaly_threshold(spark):
    def make_noisy(seed, interval):
        return " ".join(
            word + "#" * (n % interval == 0)
            for n, word in enumerate(prose(seed).split())
        )

    texts = [
        *map(prose, range(200)),
        *(make_noisy(seed, 5) for seed in range(4)),
        *(make_noisy(seed, 1) for seed in range(4)),
    ]
    docs = documents(spark, [*make_doc_rows(texts), *EDGE_CASE_DOCS])

    def get_rejected_ids(first_bad_id):
        rows = [
            *((n, int(n < first_bad_id)) for n in range(len(texts))),
            (207, 1),
            (None, 0),
            (9008, None),
        ]
        classified_df = quality.classify_quality(
            docs, make_frame(spark, "doc_id bigint, quality int", rows)
        )
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                classified_df.where("NOT kept AND doc_id < 9000"), "doc_id"
            )
        ]

    assert (get_rejected_ids(200), get_rejected_ids(204)) == (
        list(range(200, 208)),
        list(range(204, 208)),
    )


def test_outliers_have_short_paths_even_along_a_constant_feature():
    inliers = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(
        inliers, n_trees=100, tree_rows=128, resolution=0.05, seed=1
    )
    centre, edge, far, off_plane = forest.anomaly(
        np.array([[0, 0, 0], [2, 2, 0], [9, 9, 0], [0, 0, 5.0]])
    )
    assert (
        centre < 0.5
        and centre < edge < far
        and off_plane > np.quantile(forest.anomaly(inliers), 0.99)
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_corpus(tmp_path)).isEmpty()


def test_anomaly_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(6)
    forest = IsolationForest.grow(rng.normal(size=(200, 3)), 7, 32, 0.1, seed=1)
    rows = 2 * rng.normal(size=(40, 3))

    def path_length(tree, node, row):
        index = tree, node
        if forest.rest[index] >= 0:
            return forest.rest[index]
        value = row[forest.feature[index]]
        span = (forest.low[index], forest.high[index])
        descend_prob = (np.ptp(span) + 0.1) / (np.ptp([*span, value]) + 0.1)
        return 1 + descend_prob * path_length(
            tree, 2 * node + int(value > forest.cut[index]), row
        )

    expected = [
        2
        ** -(
            np.mean([path_length(tree, 1, row) for tree in range(7)])
            / forest.usual_depth
        )
        for row in rows
    ]
    assert forest.anomaly(rows) == pytest.approx(expected)


def test_calibrated_threshold_minimizes_misclassifications(spark, monkeypatch):
    rng = random.Random(7)
    rows = [
        (round(rng.gauss(0.45 if good else 0.6, 0.06), 2) + 0.005, good)
        for good in [True, True, False] * 100
    ]
    monkeypatch.setattr(quality, "_anomaly", lambda forest: F.col("anomaly"))

    def count_errors(threshold):
        return sum((anomaly < threshold) != good for anomaly, good in rows)

    best_threshold = quality._calibrate_threshold(
        make_frame(spark, "anomaly double, good boolean", rows), None
    )
    assert (
        count_errors(best_threshold)
        == min(count_errors(anomaly) for anomaly, _ in rows)
        > 0
    )
