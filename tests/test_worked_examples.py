"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

import math
from datetime import date, datetime

import pytest

from lanewise.plans import features, orders, panels, rankings, routes, training
from tests.odd_rows import weekly_dates
from tests.support import collect_sorted_rows, write_tables

KM_PER_DEGREE = math.pi * 6371 / 180
WEEKS = weekly_dates(32)
SCORES = {
    "far": (2.0, 1.0),
    "near": (1.5, 1.0),
    "tied": (1.5, 1.0),
    "even": (1.0, 1.125),
    "won": (0.5, 1.0),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    runs = [
        (model, dataset, mase)
        for dataset, scores in SCORES.items()
        for model, mase in zip(("alder", "birch"), scores)
    ] + [("alder", "alone", 9.0)]
    harmonic = {"component": "a", "n": 3, "sin_coef": 1.0, "cos_coef": 0.0}
    scale = {"base": 10.0, "linear": 2.0, "a": 0.5}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        shop_orders=[
            ("o1", "c1", "delivered", "2018-01-03"),
            (" O1", "C1", "delivered", "2018-01-03"),
        ],
        order_items=[
            *[("o1", "1", "box", "s1", None, "1", "30")] * 2,
            ("O1 ", "2", "unlisted", "S1", None, "1", "10"),
            ("o1", None, "crate", "s1", None, "1", "0"),
        ],
        shop_customers=[("c1", "31000")],
        sellers=[("s1", "4000")],
        products=[
            ("box", *[None] * 5, "100", "100", "50"),
            ("crate", *[None] * 5, "100", "100", "150"),
        ],
        geolocation=[(1, "4000", "0", "0"), (2, "31000", "0", "3")],
        route_panel=[
            (1, "04_31", week, y, 1)
            for week, y in zip(WEEKS, [1.0] * 28 + [2.0, 4.0, 1.0, 5.0])
        ],
        forecast_paths=[(1, "04_31", "primary", "test", 0, [2.0, 2.0, 3.0, -1.0])],
        series_records=[
            (1, "set", None, "daily", 3, datetime(2020, 1, 1), [7.0, 2.0, 4.0, 9.0]),
            (2, "set", None, "daily", 3, datetime(2020, 2, 1), [5.0, math.nan]),
        ],
        run_scores=[
            (n, model, "multipoint", dataset, "512_8", False, mase)
            for n, (model, dataset, mase) in enumerate(runs)
        ],
        series_recipes=[
            (
                1,
                "monthly",
                datetime(2021, 1, 31),
                3,
                "sum",
                None,
                scale,
                {"linear": 1.0},
                {},
                [harmonic],
            )
        ],
    )


def test_cleaned_weekly_panel_normalizes_keys_and_deduplicates(spark, folder):
    box_volume = 0.5
    crate_volume = 1.5
    median_volume = 1.0
    panel_rows = collect_sorted_rows(orders.cleaned_weekly_panel(spark, folder))
    assert panel_rows == [
        ("04_31", date(2018, 1, 1), box_volume + crate_volume + median_volume, 2)
    ]


def test_line_freight_rate_is_per_kilometre_and_cubic_metre(spark, folder):
    expected_row = (
        "o1",
        "04",
        "31",
        30,
        0.5,
        pytest.approx(3 * KM_PER_DEGREE),
        pytest.approx(20 / KM_PER_DEGREE),
    )
    assert collect_sorted_rows(orders.line_freight_rates(spark, folder)) == [
        expected_row,
        expected_row,
    ]


def test_pooled_metrics_weight_weeks_equally(spark, folder):
    mse = (0 + 4 + 4 + 25) / 4
    mape = (0 + 0.5 + 2 + 1) / 4
    smape = 200 * (0 + 1 / 3 + 1 / 2 + 1) / 4
    assert collect_sorted_rows(routes.pooled_metrics(spark, folder)) == [
        ("primary", 4, mse, mape, pytest.approx(smape))
    ]


def test_stitch_forecast_appends_forecast_to_history(spark, folder):
    forecast = [(2, 2, True), (4, 2, True), (1, 3, True), (5, 0, True)]
    expected = [
        (week, *point) for week, point in zip(WEEKS, [(1, 1, False)] * 28 + forecast)
    ]
    assert (
        collect_sorted_rows(
            routes.stitch_forecast(spark, folder), "ds", "y", "pred", "is_forecast"
        )
        == expected
    )


def test_short_series_is_left_padded(spark, folder):
    padded_df = features.left_padded_series(spark, folder).filter("series_id = 2")
    assert collect_sorted_rows(padded_df, "slot", "ts", "y", "is_pad") == [
        (0, None, 0, True),
        (1, None, 0, True),
        (2, datetime(2020, 2, 1), 5, False),
        (3, datetime(2020, 2, 2), None, False),
    ]


def test_targets_are_labelled_with_their_running_mean(spark, folder):
    assert collect_sorted_rows(features.mean_to_date_labels(spark, folder)) == [
        (1, 1, 2, 2),
        (1, 2, 4, 3),
        (1, 3, 9, 5),
    ]


def test_score_gaps_are_banded_and_ordered_worst_first(spark, folder):
    assert collect_sorted_rows(
        rankings.score_gap_bands(spark, folder), "place", "dataset", "score_gap", "band"
    ) == [
        (1, "far", 1.0, "Way Worse"),
        (2, "near", 0.5, "Worse"),
        (3, "tied", 0.5, "Worse"),
        (4, "won", -0.5, "Better"),
    ]


def test_melt_scores_keeps_partially_scored_datasets(spark, folder):
    fully_scored_rows = [
        (dataset, model, mase)
        for dataset, scores in SCORES.items()
        for model, mase in zip(("alder", "birch"), scores)
    ]
    melted_rows = collect_sorted_rows(
        rankings.melt_scores(spark, folder), "dataset", "model_name", "mase"
    )
    assert melted_rows == sorted([("alone", "alder", 9), *fully_scored_rows])


def test_recipe_components_computes_trend_and_seasonality_at_month_ends(spark, folder):
    assert collect_sorted_rows(
        training.recipe_components(spark, folder), "ts", "trend", "season"
    ) == [
        (datetime(2021, 1, 31), 10 + 2 * (0 - 59), pytest.approx(1.5)),
        (datetime(2021, 2, 28), 10 + 2 * (28 - 59), pytest.approx(1.0)),
        (datetime(2021, 3, 31), 10, pytest.approx(0.5)),
    ]


def test_multivariate_windows_keeps_full_context_for_long_series(spark, tmp_path):
    weeks = weekly_dates(700)
    panel_rows = [
        (1, "04_31", week, float(n), 2 * n) for n, week in enumerate(weeks)
    ] + [(1, "young", weeks[0], 1.0, 1)]
    [window] = panels.multivariate_windows(
        spark, write_tables(tmp_path, route_panel=panel_rows)
    ).collect()
    assert (window.context_ds, window.holdout_ds) == (weeks[:696], weeks[696:])
    assert (window.context_y, window.holdout_y) == (
        list(range(696)),
        [696, 697, 698, 699],
    )
    assert window.context_total_items == list(range(0, 1392, 2))
