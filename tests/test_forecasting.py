"""Tests for model scoring on windows: prediction styles, scalers, dates and the dropout ensemble."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PythonException

from lanewise.forecasting import models
from lanewise.forecasting.baselines import seasonal_naive
from lanewise.forecasting.batch import Batch
from lanewise.forecasting.ensemble import DropoutEnsemble
from lanewise.forecasting.scoring import STYLES, make_model_forecaster, wrap_model
from lanewise.forecasting.smoothing import exponential_smoothing
from lanewise.functions.calendar import MINUTES_PER_STEP, MONTHS_PER_STEP
from lanewise.operators.scaling import SCALERS, scaled_points, with_scale
from lanewise.operators.windows import (
    build_complete_windows,
    forecast_steps,
    route_steps,
)
from lanewise.plans import benchmarks
from lanewise.plans.features_sql import HOLDOUT_WINDOWS
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.stores import DatasetStore
from tests.support import (
    make_frame,
    write_shuffled_copy,
    collect_sorted_rows,
    run_sql,
    have_same_rows,
    write_tables,
)

START = datetime(2016, 1, 31, 22, 30)


def record(series_id, values, horizon, freq="quarterly", dataset="set", start=START):
    return (
        series_id,
        dataset,
        None,
        freq,
        horizon,
        start,
        [float(value) for value in values],
    )


def make_windows(spark, *records):
    return build_complete_windows(
        make_frame(spark, TABLE_SCHEMAS["series_records"], list(records))
    )


def batch_of(*histories, horizon=3, season=1):
    max_len = max(map(len, histories))
    n_series = len(histories)
    padded = np.array(
        [[np.nan] * (max_len - len(history)) + list(history) for history in histories],
        dtype=float,
    )
    starts = np.full(n_series, np.datetime64(START))
    return Batch(
        padded,
        np.arange(1, horizon + 1),
        "daily",
        season,
        starts,
        np.array([len(h) - 1 for h in histories]),
    )


@pytest.mark.parametrize(
    "forecaster",
    [seasonal_naive, make_model_forecaster(models.last_season, scaler="none")],
)
def test_seasonal_naive_repeats_last_season_or_last_value(spark, forecaster):
    windows = make_windows(
        spark, record(1, [*range(1, 7), *[0] * 6], 6), record(2, [7, 8, 9, 0, 0, 0], 3)
    )
    assert collect_sorted_rows(forecaster(windows), "series_id", "forecast") == [
        (1, [3, 4, 5, 6, 3, 4]),
        (2, [9, 9, 9]),
    ]


@pytest.mark.parametrize("style", STYLES)
def test_model_input_dates_match_spark_timestamps(spark, style):
    def predict_elapsed_seconds(history, history_dates, target_dates):
        assert history_dates[0] == np.datetime64(START) and len(history_dates) == len(
            history
        )
        assert history_dates[-1] < target_dates[0] and (
            style == "multipoint" or len(target_dates) == 1
        )
        return (target_dates - np.datetime64(START)) / np.timedelta64(1, "s")

    frequencies = [*MINUTES_PER_STEP, *MONTHS_PER_STEP]
    windows = make_windows(
        spark, *(record(n, range(17), 14, freq) for n, freq in enumerate(frequencies))
    )
    steps = forecast_steps(
        make_model_forecaster(
            models.make_per_series_model(predict_elapsed_seconds), style, "none"
        )(windows)
    ).collect()
    assert len(steps) == 7 * 14
    assert [step.yhat for step in steps] == [
        (step.ts - START).total_seconds() for step in steps
    ]


@pytest.mark.parametrize("scaler", SCALERS)
def test_model_scaling_matches_scaling_operator(spark, scaler):
    windows = make_windows(
        spark,
        record(1, [1, 2, 3, 10, 0, 0], 2),
        record(2, [5, 9, 9], 2),
        record(3, range(9), 2),
    )
    stub_model = models.make_per_series_model(
        lambda history, history_dates, target_dates: [0.0, 1.0]
    )
    for row in with_scale(
        make_model_forecaster(stub_model, scaler=scaler)(windows), scaler
    ).collect():
        assert row.forecast == pytest.approx([row.center, row.center + row.spread])


def test_robust_scaling_uses_lower_median_and_clips_to_limit(spark):
    points = scaled_points(
        make_windows(spark, record(1, [1, 2, 3, 10, -99], 1)), "robust", limit=2.0
    ).collect()
    assert [(point.center, point.spread) for point in points] == [
        pytest.approx((2, 3.001))
    ] * 5
    assert [point.scaled for point in points] == pytest.approx(
        [-1 / 3.001, 0, 1 / 3.001, 2, -2]
    )


def test_autoregressive_style_rescales_at_every_step():
    def predict_twice_range(batch):
        return np.full((len(batch.history), 1), 2.0)

    assert wrap_model(predict_twice_range, "auto_regressive")(batch_of([0, 100]))[
        0
    ] == pytest.approx([200, 400, 800], 1e-3)
    assert wrap_model(predict_twice_range, "direct")(batch_of([0, 100]))[
        0
    ] == pytest.approx([200, 200, 200], 1e-3)


def test_simple_models_skip_missing_values():
    batch = batch_of([1, np.nan, 5, 7, np.nan], [4], horizon=2, season=2)
    assert models.drift(batch).tolist() == [[11, 13], [4, 4]]
    assert models.trend_line(batch) == pytest.approx(np.array([[11, 13], [4, 4]]))
    assert models.recent_mean(batch, 2).tolist() == [[6, 6], [4, 4]]
    assert models.last_season(batch).tolist() == [[7, 7], [4, 4]]


def test_histories_can_be_padded_to_fixed_length():
    def echo_history(history, history_dates, target_dates):
        assert len(set(history_dates[:3])) == 1
        return history

    assert models.make_per_series_model(echo_history, pad_to=4)(
        batch_of([5, np.nan, 3], horizon=4)
    ).tolist() == [[3, 3, 5, 3]]


def test_invalid_options_and_wrong_output_shape_raise(spark):
    with pytest.raises(ValueError, match="Unknown style"):
        make_model_forecaster(models.drift, style="sideways")
    with pytest.raises(ValueError, match="Unknown scaler"):
        make_model_forecaster(models.drift, scaler="log")
    with pytest.raises(ValueError, match="mean or median"):
        DropoutEnsemble(models.drift, combine="mode")
    with pytest.raises(PythonException, match="were asked for"):
        make_model_forecaster(lambda batch: [[1.0]])(
            make_windows(spark, record(1, range(9), 2))
        ).collect()


def test_smoothing_fits_trend_and_seasonality_and_handles_short_series():
    time = np.arange(72)
    signal = 10 + 0.2 * time + np.array([3, -1, -4, 2])[time % 4]
    noisy = signal[:68] + np.random.default_rng(0).normal(0, 0.1, 68)
    forecast = exponential_smoothing(
        batch_of(noisy, [5] * 30, [2], horizon=4, season=4)
    )
    assert forecast == pytest.approx(np.array([signal[68:], [5] * 4, [2] * 4]), abs=0.6)


@pytest.mark.parametrize("combine", ["mean", "median"])
def test_dropout_ensemble_combines_linear_fits_of_retained_points(
    spark, data_dir, combine
):
    windows = {
        row["series_id"]: row for row in run_sql(HOLDOUT_WINDOWS, data_dir).to_pylist()
    }
    forecasts = benchmarks.dropout_ensemble(spark, data_dir, combine=combine).collect()
    assert sorted(row.series_id for row in forecasts) == sorted(windows)
    for row in forecasts:
        context, horizon = np.array(windows[row.series_id]["context_values"]), len(
            row.yhat
        )
        assert horizon == len(
            windows[row.series_id]["holdout_values"]
        ) and row.context_len == len(context)
        assert row.drop_counts == [
            2 * len(context) * member // 15 for member in range(4)
        ]
        member_forecasts = []
        for dropped_indices, drop_count in zip(
            row.dropped, row.drop_counts, strict=True
        ):
            retained_indices = np.setdiff1d(range(len(context)), dropped_indices)
            assert (
                dropped_indices == sorted(dropped_indices)
                and len(retained_indices) == len(context) - drop_count
            )
            coefficients = np.polyfit(
                retained_indices,
                context[retained_indices],
                min(len(retained_indices) - 1, 1),
            )
            member_forecasts.append(
                np.polyval(coefficients, len(context) + np.arange(horizon))
            )
        np.testing.assert_allclose(
            row.yhat,
            getattr(np, combine)(member_forecasts, axis=0),
            rtol=1e-8,
            atol=1e-8,
        )
    relative_positions = np.concatenate(
        [(np.array(row.dropped[3]) + 0.5) / row.context_len for row in forecasts]
    )
    assert relative_positions.mean() == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    "job", [benchmarks.dropout_ensemble, benchmarks.local_model_forecast]
)
def test_forecasts_do_not_depend_on_row_order(spark, data_dir, tmp_path, job):
    assert have_same_rows(
        job(spark, data_dir),
        job(spark, write_shuffled_copy(data_dir, tmp_path, "series_records")),
    )


def test_route_forecasts_are_non_negative_and_can_be_dated_on_sundays(spark):
    declining_windows = make_windows(
        spark, record(1, [5, 3, 0, 0], 2, "weekly", start=datetime(2018, 8, 13))
    )
    weekly_forecasts = route_steps(
        make_model_forecaster(models.drift, scaler="none")(declining_windows),
        on_sundays=True,
    )
    assert collect_sorted_rows(weekly_forecasts, "ds", "yhat") == [
        (date(2018, 9, 2), 1.0),
        (date(2018, 9, 9), 0.0),
    ]


def test_compare_prediction_styles_reports_mae_per_style(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, series_records=[record(1, [0, 0, 0, 8, 2, 2], 2)]
    )
    mae_by_style = dict(
        collect_sorted_rows(
            benchmarks.compare_prediction_styles(spark, input_dir), "pred_style", "mae"
        )
    )
    # Two of the four members are exact. The others drop one point and predict 0 if it is the 8, otherwise 8 / 3.
    dropped_indices = benchmarks.dropout_ensemble(spark, input_dir).first().dropped[2:]
    ensemble_mae = (
        abs(sum((0 if index == 3 else 8 / 3) - 2 for [index] in dropped_indices)) / 4
    )
    assert mae_by_style == pytest.approx(
        {
            "multipoint": 0,
            "direct": 0,
            "auto_regressive": 0.25,
            "ensemble": ensemble_mae,
        }
    )


@pytest.mark.parametrize(
    "job", [benchmarks.benchmark_datasets, benchmarks.context_horizon_sweep]
)
def test_same_named_models_from_different_modules_have_separate_scores(
    spark, tmp_path, job
):
    input_dir = write_tables(
        tmp_path / "in", series_records=[record(1, [1, 2, 3, 4, 5], 1)]
    )

    def compute_mae(module, prediction):
        def predict(batch):
            return np.full((len(batch.history), len(batch.steps)), prediction)

        predict.__module__, predict.__qualname__ = module, "predict"
        return job(spark, input_dir, str(tmp_path / "scores"), predict).first().mae

    assert (compute_mae("team_a", 5.5), compute_mae("team_b", 1000.0)) == (0.5, 995)


@pytest.mark.parametrize(
    "job", [benchmarks.benchmark_datasets, benchmarks.context_horizon_sweep]
)
def test_restart_scores_only_new_datasets(spark, tmp_path, job):
    def run_job(name, *records):
        input_dir = write_tables(tmp_path / name, series_records=list(records))
        return collect_sorted_rows(
            job(spark, input_dir, str(tmp_path / "scores"), models.drift),
            "dataset",
            "mae",
        )

    assert run_job("first", record(1, [1, 2, 3, 4, 6], 1, dataset="old")) == [
        ("old", 1)
    ]
    updated_records = [
        record(n, [1, 2, 3, 4, 9], 1, dataset=name)
        for n, name in enumerate(("old", "new"))
    ]
    assert run_job("second", *updated_records) == [("new", 4), ("old", 1)]


def test_benchmark_results_are_stored_by_model_style_and_dataset(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        series_records=[record(1, [1, 2, 4, 4], 2), record(2, [0, 0], 1, dataset="b")],
    )
    with pytest.raises(ValueError, match="model_name"):
        benchmarks.benchmark_datasets(
            spark, input_dir, str(tmp_path), lambda batch: batch.history
        )
    benchmarks.benchmark_datasets(
        spark, input_dir, str(tmp_path), models.drift, "direct"
    )
    model_name = "lanewise.forecasting.models.drift"
    store = DatasetStore(spark, str(tmp_path / model_name / "direct/none/context_512"))
    assert collect_sorted_rows(
        store.read_dataset("predictions", benchmarks.PREDICTIONS_SCHEMA, "set")
    ) == [(1, "set", [1, 2], [4, 4], [3, 4])]
    runs = collect_sorted_rows(
        store.read("scores", benchmarks.DATASET_SCORES_SCHEMA),
        "model_name",
        "pred_style",
        "dataset",
        "run_key",
    )
    assert runs == [
        (model_name, "direct", "b", "512_1"),
        (model_name, "direct", "set", "512_2"),
    ]
