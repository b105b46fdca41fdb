"""Model input tests: irregular dates, a separate forecast per horizon, and JVM/Python parity."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.forecasting import expressions, models, sweep
from lanewise.forecasting.expressions import ColumnModel
from lanewise.forecasting.models import make_per_series_model
from lanewise.forecasting.scoring import STYLES, make_model_forecaster
from lanewise.operators.panel import pack_splits, route_windows
from lanewise.operators.scaling import SCALERS
from lanewise.operators.windows import build_complete_windows, route_steps
from lanewise.plans import benchmarks, panels, routes
from lanewise.plans.routes_sql import SPARSE_ROUTE_BACKTEST
from lanewise.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_close,
    assert_matches_sql,
    make_frame,
    read_written_csv,
    collect_sorted_rows,
    write_tables,
)


def week(number):
    return date(2018, 1, 1) + timedelta(weeks=number)


def write_splits(output_dir, **splits):
    for name, rows in splits.items():
        lines = (f"{route},{week(number)},{volume}\n" for route, number, volume in rows)
        (output_dir / f"{name}.csv").write_text("".join(["unique_id,ds,y\n", *lines]))
    return str(output_dir)


def test_sparse_routes_match_sql(spark, data_dir, tmp_path):
    panels.build_sparse_splits(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        routes.backtest_sparse_routes(spark, str(tmp_path)),
        SPARSE_ROUTE_BACKTEST,
        data_dir,
    )


def test_missing_weeks_do_not_shift_dates(spark, tmp_path):
    splits_dir = write_splits(
        tmp_path,
        train=[
            ("04_31", 4, 3),
            ("04_31", 1, 1),
            ("04_31", 4, 1),
            ("05_31", 2, 7),
            ("04_31", 2, "NaN"),
        ],
        val=[("06_31", 5, 1)],
        test=[("04_31", 9, 0), ("04_31", 6, 5), ("05_31", 8, 2), ("07_31", 6, 1)],
    )
    expected = [
        ("04_31", week(6), 1, 5, 6),
        ("04_31", week(9), 2, 0, 9),
        ("05_31", week(8), 1, 2, 7),
    ]
    assert (
        collect_sorted_rows(
            routes.backtest_sparse_routes(spark, splits_dir, f"{splits_dir}/out")
        )
        == expected
    )
    routes.splits_to_accuracy_report(spark, splits_dir, f"{splits_dir}/out")
    for name in ("dated_line_predictions", "predictions"):
        written = {
            (record["unique_id"], record["ds"])
            for record in read_written_csv(f"{splits_dir}/out/{name}.csv")
        }
        assert written == {(route, str(day)) for route, day, *_ in expected}


@pytest.mark.parametrize(
    ("style", "ahead", "gaps"),
    [
        ("direct", None, [14, 35]),
        ("auto_regressive", None, [14, 21]),
        ("multipoint", 2, [7, 14]),
    ],
)
def test_model_receives_actual_dates_in_every_style(spark, style, ahead, gaps):
    def days_since_last(history, history_dates, target_dates):
        assert list(history_dates[:3].astype("datetime64[D]")) == [
            week(0),
            week(1),
            week(4),
        ]
        return (target_dates - history_dates[-1]) / np.timedelta64(1, "D")

    split_by_week = {0: "train", 1: "train", 4: "val", 6: "test", 9: "test"}
    rows = [
        ("04_31", week(number), 1.0, name) for number, name in split_by_week.items()
    ]
    series = pack_splits(
        make_frame(
            spark, "unique_id string, ds date, y double, split_name string", rows
        )
    )
    forecasts = make_model_forecaster(
        make_per_series_model(days_since_last), style, "none"
    )(route_windows(series, ahead))
    assert collect_sorted_rows(route_steps(forecasts), "ds", "yhat") == list(
        zip(map(week, (10, 11) if ahead else (6, 9)), gaps)
    )


def make_synthetic_records():
    rng = random.Random(8)
    series_specs = product(("daily", "monthly"), (1, 5, 7), (8, 12, 40))
    return [
        (
            n,
            f"set {n % 2}",
            "item",
            freq,
            horizon,
            datetime(2019, 1, 31),
            [rng.gauss(3, 2) for _ in range(length)],
        )
        for n, (freq, horizon, length) in enumerate(series_specs)
    ]


@pytest.mark.parametrize(
    ("style", "scaler"),
    [*zip(STYLES, SCALERS), *product(["auto_regressive"], SCALERS[:2])],
)
def test_expression_models_match_python_equivalents(spark, style, scaler):
    def nonlinear_model(history, history_dates, target_dates):
        return np.sin(history[-1]) ** 2 + history[0] * (
            target_dates.astype("datetime64[M]").astype(int) % 12 + 1
        )

    model_pairs = [
        (expressions.TREND_LINE, models.trend_line),
        (expressions.RECENT_MEAN, models.recent_mean),
        (
            ColumnModel(
                lambda y, step, time: F.sin(F.element_at(y, -1)) ** 2
                + y[0] * F.month(time)
            ),
            make_per_series_model(nonlinear_model),
        ),
    ]
    windows = build_complete_windows(
        make_frame(spark, TABLE_SCHEMAS["series_records"], make_synthetic_records())
    ).coalesce(1)
    for pair in model_pairs:
        native_df, python_df = (
            make_model_forecaster(model, style, scaler)(windows).select(
                "series_id", "forecast"
            )
            for model in pair
        )
        assert_close(native_df.toArrow(), python_df.toArrow())
        assert "Python" not in native_df._jdf.queryExecution().executedPlan().toString()


def test_reforecasting_matches_reference_loop_and_resumes(spark, tmp_path, monkeypatch):
    def horizon_dependent_model(history, history_dates, target_dates):
        first_day = history_dates[0].astype("datetime64[D]").astype(int)
        return (
            history.mean()
            + np.arange(len(target_dates), 0, -1) / len(history)
            + first_day % 3
        )

    monkeypatch.setattr(sweep, "LENGTHS_PER_BLOCK", 2)
    monkeypatch.setattr(sweep, "HORIZONS_PER_BLOCK", 3)
    records = [record for record in make_synthetic_records() if record[3] == "daily"]
    lengths = (2, 5, 9, 30, 99)
    scores = defaultdict(list)
    for (_, dataset, _, _, max_horizon, start, values), length in product(
        records, lengths
    ):
        cutoff, values, days = (
            len(values) - max_horizon,
            np.array(values),
            np.datetime64(start, "D") + np.arange(len(values)),
        )
        for horizon in range(1, max_horizon + 1) if length <= cutoff else ():
            context = slice(cutoff - length, cutoff)
            target = slice(cutoff, cutoff + horizon)
            forecast = horizon_dependent_model(
                values[context], days[context], days[target]
            )
            error = np.abs(values[target] - forecast)
            seasonal_diffs = np.abs(values[context][7:] - values[context][:-7])
            mase = (
                error.mean() / seasonal_diffs.mean()
                if len(seasonal_diffs)
                else math.nan
            )
            smape = np.mean(error / (np.abs(values[target]) + np.abs(forecast)))
            scores[dataset, length, horizon].append(
                (mase, error.mean(), np.mean(error**2) ** 0.5, smape)
            )

    job_dirs = write_tables(tmp_path, series_records=records), str(tmp_path / "out")
    result_df = benchmarks.reforecast_horizons(
        spark,
        *job_dirs,
        make_per_series_model(horizon_dependent_model),
        model_name="fickle",
        lengths=lengths,
    )
    assert {
        row[:3]: row[3:] for row in collect_sorted_rows(result_df.fillna(math.nan))
    } == {
        key: pytest.approx((len(metrics), *np.mean(metrics, axis=0)), nan_ok=True)
        for key, metrics in scores.items()
    }
    resumed_df = benchmarks.reforecast_horizons(
        spark, *job_dirs, lambda batch: 1 / 0, model_name="fickle", lengths=lengths
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(result_df)
