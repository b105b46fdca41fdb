"""Tests for ranking job options. Default behaviour is checked against SQL elsewhere."""

import math

import numpy as np
import pytest

from lanewise.operators.scores import nemenyi_critical_value
from lanewise.plans import rankings
from tests.support import collect_sorted_rows, write_tables

SCORES = {
    ("a", "x"): 0.5,
    ("b", "x"): 0.5,
    ("c", "x"): 0.9,
    ("a", "y"): 2.0,
    ("b", "y"): 1.0,
    ("a", "z"): 4.0,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    runs = [
        (n, model, "multipoint", dataset, "512_8", False, mase)
        for n, ((model, dataset), mase) in enumerate(SCORES.items())
    ]
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        run_scores=runs,
        series_records=list(enumerate("xyzz")),
    )


def test_result_files_are_ranked_using_min_rank_for_ties(spark, tmp_path):
    for n, ((model, dataset), mase) in enumerate(SCORES.items()):
        header = "model_name,dataset,pred_style,run_key,run_id,negated,mase"
        (tmp_path / f"{model}_{dataset}.csv").write_text(
            f"{header}\n{model},{dataset},multipoint,512_8,{n},true,-{mase}\n"
        )
    ranks = rankings.rank_models(spark, str(tmp_path), ["a", "b", "c"])
    assert collect_sorted_rows(ranks) == [
        ("a", 1, 1, 0.5, None),
        ("b", 1, 1, 0.5, None),
        ("c", 1, 3, 0.9, None),
    ]


def test_missing_scores_are_filled_only_on_request(spark, folder):
    assert collect_sorted_rows(rankings.leaderboard(spark, folder, ["b", "c"])) == [
        ("x", 0.5, 0.9),
        ("y", 1, None),
    ]
    assert collect_sorted_rows(
        rankings.leaderboard(spark, folder, ["b", "c"], fill=9.0)
    ) == [("x", 0.5, 0.9), ("y", 1, 9)]


def test_critical_difference_depends_on_model_count(spark, folder):
    expected_gap = pytest.approx(1.959964 / math.sqrt(2))
    assert collect_sorted_rows(
        rankings.critical_difference(spark, folder, ["b", "a"])
    ) == [("a", "b", 0.5, expected_gap, False)]
    assert rankings.critical_difference(spark, folder, ["a", "never run"]).isEmpty()
    with pytest.raises(ValueError, match="at least two models"):
        rankings.critical_difference(spark, folder, ["a"])


def test_datasets_can_be_included_or_excluded(spark, folder):
    assert collect_sorted_rows(
        rankings.pending_runs(spark, folder, ["c"], ["multipoint"], ["y"])
    ) == [("c", "multipoint", "z", 2)]
    summary = rankings.score_summary(spark, folder, only=["x", "y"], excluded=["x"])
    assert collect_sorted_rows(summary, "model_name", "n_datasets", "mean_mase") == [
        ("a", 1, 2),
        ("b", 1, 1),
    ]


def test_critical_values_match_published_tables():
    # Critical values at alpha = 0.05: Nemenyi for 2 to 10 models, studentised range for 11 to 20 groups.
    nemenyi = [
        1.959964,
        2.343701,
        2.569032,
        2.727774,
        2.849705,
        2.94832,
        3.030879,
        3.10173,
        3.163684,
    ]
    studentised_ranges = [
        4.552,
        4.622,
        4.685,
        4.743,
        4.796,
        4.845,
        4.891,
        4.934,
        4.974,
        5.012,
    ]
    assert [nemenyi_critical_value(count) for count in range(2, 11)] == pytest.approx(
        nemenyi, abs=1.1e-6
    )
    assert [
        round(nemenyi_critical_value(count) * math.sqrt(2), 3)
        for count in range(11, 21)
    ] == studentised_ranges
    simulated_ranges = np.ptp(
        np.random.default_rng(0).normal(size=(20_000, 100)), axis=1
    )
    assert np.mean(
        simulated_ranges > nemenyi_critical_value(100, alpha=0.1) * math.sqrt(2)
    ) == pytest.approx(0.1, abs=0.01)


def test_critical_difference_supports_twelve_models(spark, tmp_path):
    models = [f"model {n:02}" for n in range(12)]
    runs = [
        (n, models[n % 12], "multipoint", f"set {n // 12}", "512_8", False, n % 12)
        for n in range(120)
    ]
    pairs = rankings.critical_difference(
        spark, write_tables(tmp_path, run_scores=runs), models
    ).collect()
    assert len(pairs) == 66 and pairs[0].critical_gap == pytest.approx(
        3.268 * math.sqrt(12 * 13 / 60), 1e-4
    )
    assert all(pair.differs == (pair.rank_gap >= 6) for pair in pairs)
