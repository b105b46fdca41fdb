"""Tests that balanced sampling preserves inclusion probabilities and keeps each sample near word and document totals."""

from collections import Counter

import numpy as np
import pytest

from lanewise.llm import cube, queries
from lanewise.llm.mixing import SourceMix
from tests.llm.corpus import EDGE_CASE_DOCS, documents, words_of
from tests.llm.folders import write_corpus
from tests.support import collect_sorted_rows, have_same_rows


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.array([0, 0, 5, 5, 5, 8, 20, 40, 90, 300])
    probs = np.linspace(0.1, 0.9, 10)
    results = []
    for rng in map(np.random.default_rng, range(1500)):
        results.append(
            result := cube.run_final_flight_phase(
                cube.run_fast_flight_phase(probs, sizes, rng, leave=5), sizes, rng
            )
        )
        assert (result.sum(), result @ sizes) == pytest.approx(
            (probs.sum(), probs @ sizes)
        ) and len(cube.find_undecided(result)) <= 2
        assert set(cube.run_landing_phase(result, sizes, rng)) == {0, 1}
    assert np.mean(results, axis=0) == pytest.approx(probs, abs=0.04)


def test_multi_block_source_meets_word_and_document_targets(spark):
    sizes = np.random.default_rng(0).lognormal(3, 1, 2400).astype(int)
    rows = [
        (n, "w " * size, "hot" if n % 4 else "cold") for n, size in enumerate(sizes)
    ]
    mix = SourceMix({"hot": 1, "cold": 1}, budget=0.9, block_docs=512)
    plan = mix.plan(documents(spark, rows))
    for (size, target), group in plan.toPandas().groupby(["source_size", "target"]):
        assert (
            target == pytest.approx(0.45 * sizes.sum())
            and abs(group["size"] @ group.copies - target) < 25
        )
        assert (
            abs(group.copies.sum() - len(group) * target / size) < 2
            and group.copies.max() - group.copies.min() == 1
        )
    assert have_same_rows(plan, mix.plan(documents(spark, rows[::-1]).repartition(5)))


def test_caps_targets_at_three_times_source_size_and_redistributes_excess(
    spark, tmp_path
):
    sources = {"a": 800, "b": 70, "c": 10, "d": 0, None: 120}
    rows = [
        (1000 * n + k, "w " * min(size, 10), None, name)
        for n, (name, size) in enumerate(sources.items())
        for k in range(size // 10 or 1)
    ]
    mixed = queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    totals = collect_sorted_rows(mixed.groupBy("source_size", "target").sum("taken"))
    assert totals == [
        (0, 0, 0),
        (10, 30, 30),
        (70, 210, 210),
        (120, 360, 360),
        (800, 400, 400),
    ]
    assert queries.source_mix(spark, write_corpus(tmp_path)).isEmpty()


def test_keeps_duplicate_rows_within_repeat_limit(spark):
    docs = documents(
        spark,
        [*[(1, "a b", "small")] * 4, *((n, "w " * 8, "large") for n in range(2, 6))],
    )
    plan = SourceMix({"small": 1, "large": 1}).plan(docs)
    assert collect_sorted_rows(
        plan.where("doc_id = 1"), "source_size", "target", "copies"
    ) == [(8, 20, n) for n in (2, 2, 3, 3)]


def test_edge_case_rows_are_repeated_unchanged(spark):
    docs = documents(spark, [*EDGE_CASE_DOCS, (1, "left out", "unlisted")])
    expected_df = documents(spark, EDGE_CASE_DOCS * 2)
    assert have_same_rows(
        SourceMix({"odd": 1, None: 1}, budget=5, max_repeats=2).apply(docs), expected_df
    )
    with pytest.raises(ValueError, match="negative"):
        SourceMix({"odd": -1}).plan(docs)


def reference_targets(sizes, weights):
    """Allocate the total word count by weight, capping sources one by one at three times their size."""
    targets, remaining = {}, sum(sizes.values())
    while uncapped := sizes.keys() - targets.keys():
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = next(
            (name for name in uncapped if shares[name] > 3 * sizes[name]), None
        )
        if over_cap is None:
            return targets | shares
        targets[over_cap], remaining = (
            3 * sizes[over_cap],
            remaining - 3 * sizes[over_cap],
        )


def test_sources_with_few_long_documents_meet_targets(spark):
    lengths = np.random.default_rng(4).lognormal(5, 1.6, 40).astype(int) + 1
    rows = [
        (n, "\t" + "é\xa0é \n" * size, f"source {n % 14}")
        for n, size in enumerate([*lengths, 60_001])
    ]
    weights = {f"source {n}": 1 + n % 3 for n in range(14)}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    mix = SourceMix(weights, budget=1)
    by_source = Counter()
    by_document = Counter()
    for row in mix.apply(documents(spark, rows)).collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.size == "theirs"
        by_source[row.source] += len(words_of(row.text))
        by_document[row.doc_id] += len(words_of(row.text))
    plan = mix.plan(documents(spark, rows)).collect()
    assert by_source == pytest.approx(
        reference_targets(sizes, weights), rel=0.01
    ) and any(row.part for row in plan)
    assert all(
        by_document[row.doc_id] == row.size * row.copies + row.part <= 3 * row.size
        for row in plan
    )
