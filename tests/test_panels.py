"""Tests for panels, splits and accuracy metrics, using cases small enough to verify by hand."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.forecasting.baselines import seasonal_naive
from lanewise.forecasting.models import make_per_series_model
from lanewise.forecasting.scoring import make_model_forecaster
from lanewise.operators.accuracy import compute_kpis, score_routes
from lanewise.operators.panel import (
    SplitRule,
    build_dense_series,
    pack_splits,
    route_windows,
    split_by_position,
    unpack_splits,
)
from lanewise.plans import panels, routes
from lanewise.sources.schemas import TABLE_SCHEMAS
from tests.odd_rows import LAST_WEEK, weekly_dates
from tests.support import (
    make_frame,
    read_written_csv,
    collect_sorted_rows,
    write_tables,
)

PERMISSIVE_SPLIT_RULE = SplitRule(min_active_weeks=1, min_density=0, min_recent_weeks=0)


def make_route_rows(route_id, volumes, last_week=LAST_WEEK):
    return [
        (1, route_id, day, float(y))
        for day, y in zip(weekly_dates(len(volumes), last_week), volumes)
        if y is not None
    ]


def make_panel(spark, rows):
    return make_frame(spark, TABLE_SCHEMAS["route_panel"], rows)


def test_gaps_are_filled_through_last_panel_week(spark):
    rows = [
        *make_route_rows("a", [2, None, 3, None]),
        (1, "a", LAST_WEEK - timedelta(days=2), 9.0),
        *make_route_rows("too young", [1, 1]),
    ]
    series = build_dense_series(
        make_panel(spark, rows),
        replace(PERMISSIVE_SPLIT_RULE, val_weeks=1, test_weeks=1),
    )
    expected = zip(
        ["a"] * 4, weekly_dates(4), [2, 0, 3, 0], ["train", "train", "val", "test"]
    )
    assert collect_sorted_rows(unpack_splits(series).drop("network_id")) == list(
        expected
    )
    assert collect_sorted_rows(pack_splits(unpack_splits(series))) == [
        (*row, list(weekly_dates(4))) for row in collect_sorted_rows(series)
    ]


ROWS = st.lists(
    st.tuples(
        st.just(1),
        st.sampled_from(["a", "b", "c", "d", None]),
        st.sampled_from(
            [
                *weekly_dates(14),
                *weekly_dates(5, date(2018, 6, 1)),
                LAST_WEEK + timedelta(days=2),
            ]
        ),
        st.sampled_from([0.0, 0.5, 3.0, -1.0]),
    ),
    min_size=25,
    max_size=60,
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(ROWS, st.integers(1, 3), st.integers(1, 3))
def test_dense_splits_match_reference_loop(spark, rows, val_weeks, test_weeks):
    totals, expected = defaultdict(Counter), []
    for _, route_id, day, y in rows:
        if route_id and y >= 0:
            totals[route_id][day] += y
    latest = max((day for weeks in totals.values() for day in weeks), default=None)
    for route_id, weeks in sorted(totals.items()):
        grid = [
            min(weeks) + timedelta(weeks=n)
            for n in range((latest - min(weeks)).days // 7 + 1)
        ]
        ages = [(latest - day).days / 7 + 1 for day in grid]
        splits = [
            (
                "test"
                if age <= test_weeks
                else "val" if age <= test_weeks + val_weeks else "train"
            )
            for age in ages
        ]
        if (
            len(weeks) >= max(3, 0.4 * ((max(weeks) - min(weeks)).days // 7 + 1))
            and len(set(splits)) == 3
        ):
            expected += [
                (1, route_id, day, weeks[day], split)
                for day, split in zip(grid, splits)
            ]
    rule = SplitRule(
        3, 0.4, min_recent_weeks=0, val_weeks=val_weeks, test_weeks=test_weeks
    )
    assert (
        collect_sorted_rows(
            unpack_splits(build_dense_series(make_panel(spark, rows), rule))
        )
        == expected
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(ROWS, st.integers(0, 6), st.integers(0, 6))
def test_split_by_position_matches_list_slicing(spark, rows, val_len, test_len):
    expected = Counter()
    for route_id in {row[1] for row in rows}:
        series = sorted(row for row in rows if row[1] == route_id)
        splits = (
            ["train"] * max(1, len(series) - val_len - test_len)
            + ["val"] * val_len
            + ["test"] * test_len
        )
        expected.update((*row[1:], split) for row, split in zip(series, splits))
    result_df = split_by_position(
        make_panel(spark, rows), ["unique_id"], "ds", val_len, test_len
    )
    assert (
        Counter(collect_sorted_rows(result_df, "unique_id", "ds", "y", "split_name"))
        == expected
    )


def test_density_can_be_measured_before_holdout_period(spark):
    panel = make_panel(
        spark,
        [
            *make_route_rows("closing", [1] * 40 + [None] * 9),
            *make_route_rows("opening", [1] * 33),
        ],
    )
    assert collect_sorted_rows(build_dense_series(panel), "unique_id") == [("opening",)]
    assert collect_sorted_rows(
        build_dense_series(panel, as_of=date(2018, 6, 25)), "unique_id", "n_train"
    ) == [("closing", 41)]


def test_backtest_kpis_match_hand_computed_values(spark):
    panel = make_panel(
        spark,
        [
            *make_route_rows("a", [*range(1, 11), 10, 10, 10, 10]),
            *make_route_rows("b", [0] * 14),
        ],
    )
    windows = route_windows(build_dense_series(panel, PERMISSIVE_SPLIT_RULE))
    backtest = routes.to_backtest_rows(seasonal_naive(windows)).selectExpr(
        "*", "'baseline' AS model_name"
    )
    kpis = (
        compute_kpis(score_routes(backtest, windows))
        .drop("network_id", "model_name")
        .first()
        .asDict()
    )
    errors = {
        "mae_pct": 15,
        "rmse_pct": 21.2132,
        "smape": 8.1081,
        "smape_nonzero": 16.2162,
        "mase": 0.375,
    }
    assert kpis == pytest.approx(
        {"n": 2, "n_nonzero": 1, "zero_pct": 50, **errors}, abs=1e-4
    )


def test_written_reports_are_rounded_and_complete(spark, tmp_path):
    rows = [
        row
        for origin in range(3)
        for row in make_route_rows(f"0{origin}_31", [*range(36), *[origin + 3] * 4])
    ]
    paths = [
        (1, f"0{origin}_31", model, "test", 0, [1.0] * 4)
        for origin in range(3)
        for model in ("a", "B")
    ]
    input_dir = write_tables(tmp_path / "in", route_panel=rows, forecast_paths=paths)
    output_dir = tmp_path / "out"
    routes.forecast_kpis(spark, input_dir, str(output_dir))
    kpis = {
        row["model_name"]: row
        for row in read_written_csv(output_dir / "forecast_kpis.csv")
    }
    assert (kpis["a"]["rmse_pct"], kpis["a"]["smape"], len(kpis)) == (
        "77.73",
        "117.7778",
        3,
    )
    assert (
        routes.top_origin_errors(spark, input_dir, str(output_dir), limit=1).count()
        == 2
    )
    errors = [
        row["demand_error_pct"]
        for row in read_written_csv(output_dir / "origin_errors.csv")
    ]
    assert errors == ["-80.0", "-75.0", "-66.7"] * 2
    routes.sampled_forecast_backtest(spark, input_dir, str(output_dir))
    models = [
        {row["model_name"] for row in read_written_csv(partition)}
        for partition in output_dir.glob("outside_predictions.csv/by_*")
    ]
    assert sorted(map(sorted, models)) == [["B"], ["a"]]


def test_splits_are_written_sorted_with_stats(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        route_panel=[
            *make_route_rows("b", [1] * 32),
            *make_route_rows("a", [1] * 33 + [None]),
        ][::-1],
    )
    panels.build_dense_splits(spark, input_dir, str(tmp_path))
    written = [
        (row["unique_id"], row["ds"]) for row in read_written_csv(tmp_path / "val.csv")
    ]
    assert written == [
        (route_id, str(day))
        for route_id in "ab"
        for day in weekly_dates(4, date(2018, 7, 23))
    ]
    stats = sorted(
        tuple(row.values()) for row in read_written_csv(tmp_path / "split_stats.csv")
    )
    assert stats == [
        ("test", "8", "2", "0.125"),
        ("train", "50", "2", "0.0"),
        ("val", "8", "2", "0.0"),
    ]


@pytest.mark.parametrize(
    ("volumes", "rule", "message"),
    [
        ([-1], PERMISSIVE_SPLIT_RULE, "empty"),
        ([1] * 31, SplitRule(), "No route is dense"),
        ([1] * 8, PERMISSIVE_SPLIT_RULE, "train, val"),
    ],
)
def test_panel_without_splits_raises(spark, volumes, rule, message):
    with pytest.raises(ValueError, match=message):
        panels.require_dense_series(
            make_panel(spark, make_route_rows("a", volumes)), rule
        )


def test_short_series_shrink_test_split_first(spark, tmp_path):
    lines = [
        f"x{n},{name},2018-01-{n + 1:02}"
        for name, count in (("a", 1), ("b", 6), ("", 10))
        for n in range(count)
    ]
    (tmp_path / "any.csv").write_text(
        "\n".join(["note,shop,day", *reversed(lines), *["same,d,"] * 12])
    )
    result_df = panels.split_panel_by_position(
        spark, str(tmp_path / "any.csv"), f"{tmp_path}/any", ["shop"], "day", 4, 4
    )
    row_counts = (
        result_df.groupBy("shop")
        .pivot("split_name", ["train", "val", "test"])
        .count()
        .fillna(0)
    )
    assert collect_sorted_rows(row_counts) == [
        (None, 2, 4, 4),
        ("a", 1, 0, 0),
        ("b", 1, 4, 1),
        ("d", 4, 4, 4),
    ]
    test_rows = read_written_csv(tmp_path / "any_test.csv")
    assert list(test_rows[0]) == ["note", "shop", "day"]
    assert [row["note"] for row in test_rows] == [
        "x6",
        "x7",
        "x8",
        "x9",
        "x5",
        *["same"] * 4,
    ]


def test_invalid_panel_files_are_rejected(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    contents = {
        "good": "network_id,unique_id,ds,y\n1,a,2018-01-01,1\n1,a,2018-01-01,2\n1,a,x,4\n",
        "no_y": "network_id,unique_id,ds\n1,a,2018-01-01\n",
        "misspelled": "netwrok_id,unique_id,ds,y\n1,a,2018-01-01,1\n",
        "no_rows": "network_id,unique_id,ds,y\n",
    }
    for name, content in contents.items():
        (tmp_path / "deep" / f"{name}.csv").write_text(content)
    assert collect_sorted_rows(panels.load_panel(spark, str(tmp_path), "good.csv")) == [
        (1, "a", date(2018, 1, 1), 3.0, 2)
    ]
    for name, message in (
        ("no_y", "columns y"),
        ("misspelled", "columns network_id"),
        ("no_rows", "has no rows"),
    ):
        with pytest.raises(ValueError, match=message):
            panels.load_panel(spark, str(tmp_path), f"{name}.csv")
    for invalid_kwargs, message in (
        ({"val_len": -1}, "negative"),
        ({"time_column": "day"}, "lacks the columns day"),
    ):
        with pytest.raises(ValueError, match=message):
            panels.split_panel_by_position(
                spark,
                str(tmp_path / "deep/good.csv"),
                f"{tmp_path}/out",
                **invalid_kwargs,
            )


@pytest.mark.parametrize(
    "times",
    [
        [f"2018-01-01 {hour}:30:00" for hour in range(3, 15)],
        [str(step) for step in range(1, 13)],
        [f"{step / 2:+}" for step in range(-6, 6)],
        [str(1_700_000_000_000_000_000 + nanosecond) for nanosecond in range(12)],
        [f"2018-W{week:02}" for week in range(1, 13)],
    ],
    ids=["hours", "integers", "signed decimals", "nanoseconds", "labels"],
)
def test_generic_panel_splits_chronologically_and_preserves_values(
    spark, tmp_path, times
):
    rows = [
        {"unique_id": "a", "ds": time, "y": f"{-n}e0", "total_items": "1.0"}
        for n, time in enumerate(times)
    ]
    lines = [",".join(rows[0]), *(",".join(row.values()) for row in reversed(rows))]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    panels.split_panel_by_position(spark, str(tmp_path / "in.csv"), f"{tmp_path}/out")
    written = [
        read_written_csv(tmp_path / f"out_{name}.csv")
        for name in ("train", "val", "test")
    ]
    assert written == [rows[:10], rows[10:11], rows[11:]]


def test_route_jobs_accept_custom_forecaster(spark, tmp_path):
    def week_index_model(history, history_dates, target_dates):
        return len(history) + (target_dates - history_dates[-1]) / np.timedelta64(
            7, "D"
        )

    input_dir = write_tables(
        tmp_path / "in", route_panel=make_route_rows("04_31", [1] * 600)
    )
    output_dir = tmp_path / "out"
    model_kwargs = {
        "forecaster": make_model_forecaster(
            make_per_series_model(week_index_model), scaler="none"
        ),
        "model_name": "mine",
    }
    assert collect_sorted_rows(
        routes.forecast_routes_backtest(spark, input_dir, **model_kwargs), "yhat"
    ) == [(597,), (598,), (599,), (600,)]
    assert collect_sorted_rows(
        routes.forecast_routes_future(spark, input_dir, weeks=2, **model_kwargs), "yhat"
    ) == [(601,), (602,)]
    scored = routes.route_model_scoring(
        spark,
        input_dir,
        str(output_dir),
        make_per_series_model(week_index_model),
        "mine",
    )
    assert collect_sorted_rows(scored, "yhat", "y_true") == [
        (week, 1 if week <= 600 else None) for week in range(597, 625)
    ]
    row_counts = {
        path.name: len(read_written_csv(path)) for path in output_dir.iterdir()
    }
    assert row_counts == {
        "mine_predictions.csv": 4,
        "mine_future.csv": 24,
        "mine_kpis.csv": 1,
        "mine_origin_errors.csv": 1,
    }


def test_written_splits_are_backtested_and_reported(spark, tmp_path):
    def write_split(name, *rows):
        lines = (f"{day},{y},{unique_id}" for _, unique_id, day, y in rows)
        (tmp_path / "in/deep" / f"{name}.csv").write_text(
            "\n".join(["ds,y,unique_id", *lines])
        )

    def run_report():
        return routes.splits_to_accuracy_report(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", {"naive": seasonal_naive}
        )

    (tmp_path / "in/deep").mkdir(parents=True)
    rows = make_route_rows("04_31", [1, 1, 1, 1, 2, 2, 2, 2, 5, 5, 5, 5])
    write_split("train", *rows[:4], *make_route_rows("05_31", [1]))
    write_split("val", *rows[4:8])
    with pytest.raises(FileNotFoundError, match="test.csv"):
        run_report()
    write_split("test", *make_route_rows("06_31", [1]))
    with pytest.raises(ValueError, match="No route"):
        run_report()
    write_split("test", *rows[:7:-1], *make_route_rows("06_31", [1]))
    metrics = collect_sorted_rows(
        run_report(),
        "origin",
        "total_y_true",
        "total_yhat",
        "demand_error_pct",
        "n",
        "mae_pct",
        "mase",
    )
    assert metrics == [(origin, 20, 8, -60, 1, 60, 3) for origin in ("04", "all")]
    row_counts = {
        path.name: len(read_written_csv(path)) for path in (tmp_path / "out").iterdir()
    }
    assert row_counts == {"predictions.csv": 4, "kpis.csv": 1, "origin_errors.csv": 1}
