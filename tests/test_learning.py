"""Tests for learned forecasters: holdout accuracy, data leakage, and checkpointing and resuming."""

import json
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanewise.forecasting.regression import Regression, fit_per_group
from lanewise.forecasting.tiling import (
    tile,
    filter_tileable_records,
    build_tiled_windows,
)
from lanewise.forecasting.training import train_in_epochs
from lanewise.operators import ordering
from lanewise.operators.windows import build_complete_windows, forecast_steps
from lanewise.plans import benchmarks, routes, training
from lanewise.plans.features_sql import HOLDOUT_WINDOWS
from lanewise.plans.panels_sql import DENSE_SPLITS
from lanewise.plans.routes_sql import SEASONAL_NAIVE_BACKTEST, SEASONAL_NAIVE_FUTURE
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.settings import TrainingSettings
from lanewise.sources.tables import read_table
from tests.odd_rows import recipe, weekly_dates
from tests.support import (
    assert_close,
    make_frame,
    read_written_csv,
    collect_sorted_rows,
    run_sql,
    have_same_rows,
    write_tables,
)

SERIES_KEYS = ["network_id", "unique_id"]


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def error_ratio_to_baseline(backtest, data_dir):
    """Return the ratio of a route backtest's mean squared scaled error to that of the seasonal naive baseline."""
    forecasts = backtest.toArrow()
    baseline = run_sql(SEASONAL_NAIVE_BACKTEST, data_dir)
    assert_close(forecasts.drop_columns("yhat"), baseline.drop_columns("yhat"))
    assert np.isfinite(forecasts["yhat"]).all() and np.min(forecasts["yhat"]) >= 0
    history = (
        run_sql(DENSE_SPLITS, data_dir)
        .to_pandas()
        .query("split_name != 'test'")
        .groupby(SERIES_KEYS)
        .y
    )
    ranges = history.max() - history.min() + 0.002
    errors = [
        table.to_pandas().set_index(SERIES_KEYS).eval("y_true - yhat")
        for table in (forecasts, baseline)
    ]
    model_mse, baseline_mse = (
        ((error / ranges.reindex(error.index)) ** 2).mean() for error in errors
    )
    return model_mse / baseline_mse


def median_error_ratio(forecasts, data_dir, baseline):
    """Return the median, across benchmark series, of the ratio of forecast MAE to a constant ``baseline``'s MAE."""
    rows_by_series = dict(
        list(forecasts.toArrow().to_pandas().sort_values("step").groupby("series_id"))
    )
    windows = run_sql(HOLDOUT_WINDOWS, data_dir).to_pylist()
    ratios = []
    assert rows_by_series.keys() == {window["series_id"] for window in windows}
    for window in windows:
        rows = rows_by_series[window["series_id"]]
        assert (
            rows.y_true.tolist() == window["holdout_values"]
            and np.isfinite(rows.yhat).all()
        )
        if (
            baseline_mae := (rows.y_true - baseline(window["context_values"]))
            .abs()
            .mean()
        ) > 1e-9:
            ratios.append((rows.y_true - rows.yhat).abs().mean() / baseline_mae)
    return np.median(ratios)


def last_value(context):
    return context[-1]


@pytest.fixture(scope="module")
def seasonal_records(spark):
    rng = np.random.default_rng(0)
    series = [rng.lognormal(3, 2) * np.tile(rng.normal(size=7), 12) for _ in range(30)]
    rows = [
        (n, "set", None, "daily", 7, datetime(2020, 1, 1), values.tolist())
        for n, values in enumerate(series)
    ]
    return make_frame(spark, TABLE_SCHEMAS["series_records"], rows)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    (output_dir / "settings.json").write_text(
        json.dumps({"output_dir": str(output_dir), "version": "v3"})
    )
    return output_dir, training.train_global_forecaster(
        spark, data_dir, str(output_dir / "settings.json")
    )


def test_route_model_beats_baseline_without_test_set_leakage(spark, data_dir, tmp_path):
    backtest = routes.forecast_routes_backtest(spark, data_dir, str(tmp_path / "out"))
    assert error_ratio_to_baseline(backtest, data_dir) < 0.8
    assert (
        len(read_written_csv(tmp_path / "out/learned_predictions.csv"))
        == backtest.count()
    )
    assert {"mae_pct", "smape", "mase"} < read_written_csv(
        tmp_path / "out/learned_kpis.csv"
    )[0].keys()
    origin_errors = read_written_csv(tmp_path / "out/learned_origin_errors.csv")
    assert sum(int(origin["n_rows"]) for origin in origin_errors) == backtest.count()

    panel = read_table_rows(data_dir, "route_panel")
    for row in panel:
        if row["y"] and row["ds"] and row["ds"] >= weekly_dates(4)[0]:
            row["y"] *= 2
    perturbed = routes.forecast_routes_backtest(
        spark, write_tables(tmp_path / "doubled", route_panel=panel)
    )
    assert have_same_rows(backtest.drop("y_true"), perturbed.drop("y_true"))


def test_future_forecast_stays_near_recent_level(spark, data_dir):
    forecasts = routes.forecast_routes_future(spark, data_dir).toArrow()
    baseline = run_sql(SEASONAL_NAIVE_FUTURE, data_dir)
    assert_close(forecasts.drop_columns("yhat"), baseline.drop_columns("yhat"))
    assert np.isfinite(forecasts["yhat"]).all() and np.min(forecasts["yhat"]) >= 0
    forecast_totals, baseline_totals = (
        table.to_pandas().query("month_idx == 1").groupby(SERIES_KEYS).yhat.sum()
        for table in (forecasts, baseline)
    )
    assert (
        0.85 < (forecast_totals / baseline_totals)[baseline_totals > 0].median() < 1.15
    )


def test_local_models_beat_last_value_baseline(spark, data_dir):
    assert (
        median_error_ratio(
            benchmarks.local_model_forecast(spark, data_dir), data_dir, last_value
        )
        < 0.8
    )


def test_dataset_models_have_no_target_or_cross_dataset_leakage(
    spark, data_dir, tmp_path
):
    results = benchmarks.results_table(spark, str(tmp_path))
    records = read_table_rows(data_dir, "series_records")
    selected_dataset = records[0]["dataset"]
    existing_rows = [
        ("other_model", selected_dataset, 1.5),
        ("dataset_regression", selected_dataset, -1.0),
    ]
    results.upsert(make_frame(spark, results.schema, existing_rows), "earlier")
    forecasts = benchmarks.benchmark_fitted_models(spark, data_dir, str(tmp_path))
    assert median_error_ratio(forecasts, data_dir, last_value) < 0.8
    merged = {
        (model, dataset): mase
        for model, dataset, mase in collect_sorted_rows(results.read())
    }
    assert (
        merged["other_model", selected_dataset] == 1.5
        and merged["dataset_regression", selected_dataset] > 0
    )

    selected_rows = [row for row in records if row["dataset"] == selected_dataset]
    for row in selected_rows:
        row["target_values"][-1:] = [
            value and value + 100 for value in row["target_values"][-1:]
        ]
    perturbed = benchmarks.benchmark_fitted_models(
        spark, write_tables(tmp_path / "alone", series_records=selected_rows)
    )
    assert have_same_rows(
        forecasts.where(forecasts.dataset == selected_dataset).drop("y_true"),
        perturbed.drop("y_true"),
    )


def test_global_model_beats_mean_baseline_on_unseen_series(data_dir, trained):
    output_dir, forecasts = trained
    assert median_error_ratio(forecasts, data_dir, np.mean) < 0.7
    assert {"dataset", "mase", "mae", "rmse", "smape"} < read_written_csv(
        output_dir / "v3/benchmark_scores.csv"
    )[0].keys()
    errors = read_written_csv(output_dir / "v3/validation_errors.csv")
    assert sorted(epoch["epoch"] for epoch in errors) == ["1", "2"]
    assert all(
        0 < float(epoch["scaled_mse"]) < 0.2 and {"mape", "smape"} < epoch.keys()
        for epoch in errors
    )


def test_validation_reuses_epoch_checkpoints(spark, data_dir, trained):
    output_dir, _ = trained
    errors = training.training_validation(
        spark, data_dir, str(output_dir / "settings.json")
    )
    saved_mse = {
        int(row["epoch"]): float(row["mse"])
        for row in read_written_csv(output_dir / "v3/validation_errors.csv")
    }
    assert dict(collect_sorted_rows(errors, "epoch", "mse")) == pytest.approx(saved_mse)
    assert len(list(output_dir.glob("v3/progress/*/model.json"))) == 2


def test_model_trained_on_synthetic_data_forecasts_routes_zero_shot(
    spark, data_dir, trained, tmp_path
):
    backtest = training.zero_shot_route_forecast(spark, data_dir)
    assert error_ratio_to_baseline(backtest, data_dir) < 0.9
    network_rows = [
        row
        for row in read_table_rows(data_dir, "route_panel")
        if row["network_id"] == 1
    ]
    input_dir = write_tables(tmp_path, route_panel=network_rows)
    saved_model_backtest = training.zero_shot_route_forecast(
        spark, input_dir, model_file=str(trained[0] / "v3/model.json")
    )
    assert have_same_rows(backtest.where("network_id = 1"), saved_model_backtest)


def test_regression_recovers_pure_seasonality(spark, seasonal_records):
    model = Regression().refined(seasonal_records)
    steps = (
        forecast_steps(model.forecast(build_complete_windows(seasonal_records)))
        .toArrow()
        .to_pandas()
    )
    assert (
        (steps.yhat - steps.y_true).abs()
        / steps.groupby("series_id").y_true.transform("std")
    ).max() < 0.15


@pytest.mark.parametrize("loss", ["mse", "mae"])
def test_resumed_training_matches_uninterrupted_training(
    spark, seasonal_records, tmp_path, loss
):
    def train(run_name, **overrides):
        settings = TrainingSettings(**{"loss": loss, **overrides})
        return list(
            train_in_epochs(
                spark,
                lambda epoch: seasonal_records,
                str(tmp_path / run_name),
                settings,
            )
        )

    [first_epoch] = train("stopped", epochs=1)
    resumed = train("stopped", epochs=2)
    uninterrupted = train("unbroken", epochs=2)
    assert resumed[0] == first_epoch != resumed[1]
    assert resumed[1].weights == uninterrupted[1].weights
    with pytest.raises(ValueError, match=r"other settings \(scaler, seed\)"):
        train("stopped", seed=7, scaler="robust")


@pytest.mark.parametrize(
    ("length", "horizon"), [(2, 5), (7, 1), (100, 7), (2048, 24), (3000, 900)]
)
def test_tiled_windows_cover_full_history(spark, length, horizon):
    row = (
        1,
        "set",
        None,
        "daily",
        horizon,
        datetime(2020, 1, 1),
        [float(n) for n in range(length)],
    )
    history = make_frame(spark, TABLE_SCHEMAS["series_records"], [row])
    [batch] = filter_tileable_records(history).toArrow().to_batches()
    columns = ["context_offset", "context_values", "holdout_values"]
    windows = sorted(zip(*tile(batch).select(columns).to_pydict().values()))
    assert windows == collect_sorted_rows(build_tiled_windows(history), *columns)
    assert (
        windows[0][1] + [value for _, _, holdout in windows for value in holdout]
        == row[-1]
    )
    assert all(
        context[0] == offset and context[-1] + 1 == holdout[0]
        for offset, context, holdout in windows
    )


def test_perturbing_any_history_position_changes_fitted_weights(spark):
    values = np.random.default_rng(0).normal(size=2048).cumsum()
    values[[300, 301]] = np.nan, np.inf
    perturbed = {
        str(pos): np.where(np.arange(2048) == pos, 40, values)
        for pos in (-1, 0, 302, 700, 1400, 2047)
    }
    rows = [
        (0, name, None, "daily", 24, datetime(2020, 1, 1), series.tolist())
        for name, series in perturbed.items()
    ]
    weights = fit_per_group(
        make_frame(spark, TABLE_SCHEMAS["series_records"], rows), "dataset"
    ).collect()
    assert len({tuple(row.weights) for row in weights}) == len(perturbed)
    assert np.isfinite([row.weights for row in weights]).all()


def test_fitted_weights_do_not_depend_on_chunking(spark, tmp_path, monkeypatch):
    recipes = [recipe(n, "daily", 250, "product", linear=0.01, w=0.3) for n in range(4)]
    input_dir = write_tables(tmp_path, series_recipes=recipes)
    for version in ("whole", "chunked"):
        (tmp_path / "run.json").write_text(
            json.dumps({"output_dir": str(tmp_path), "version": version, "epochs": 1})
        )
        training.training_validation(spark, input_dir, str(tmp_path / "run.json"))
        monkeypatch.setattr(ordering, "CHUNK_ROWS", 60)
    unchunked, chunked = (
        Regression.load(spark, f"{tmp_path}/{version}/model.json")
        for version in ("whole", "chunked")
    )
    assert unchunked.weights == chunked.weights and any(unchunked.weights.values())


def test_augmented_training_scores_each_epoch_and_resumes(spark, data_dir, tmp_path):
    def train(version, **overrides):
        (tmp_path / "run.json").write_text(
            json.dumps({"output_dir": str(tmp_path), "version": version, **overrides})
        )
        return training.train_augmented_forecaster(
            spark, data_dir, str(tmp_path / "run.json")
        )

    def compute_error_ratio(scores):
        holdouts = build_complete_windows(read_table(spark, data_dir, "series_records"))
        forecasts = holdouts.join(
            scores.selectExpr("series_id", "yhat AS forecast"), "series_id"
        )
        return median_error_ratio(forecast_steps(forecasts), data_dir, np.mean)

    first_epoch = train("full", epochs=1)
    resumed = train("full", epochs=2)
    assert (
        have_same_rows(first_epoch, resumed.where("epoch = 1"))
        and compute_error_ratio(resumed.where("epoch = 2")) < 0.7
    )
    csv_rows = read_written_csv(tmp_path / "full/benchmark_scores_epoch_2.csv")
    mae_by_dataset = {row["dataset"]: float(row["mae"]) for row in csv_rows}
    assert mae_by_dataset == pytest.approx(
        dict(
            collect_sorted_rows(
                resumed.where("epoch = 2").groupBy("dataset").avg("mae")
            )
        )
    )
    assert (
        len(list(tmp_path.glob("full/progress/*/model.json"))) == 2
        and (tmp_path / "full/model.json").exists()
    )

    no_augmentation = dict.fromkeys(
        ("mixup_odds", "level_shift_share", "spike_share", "spikes_only_odds"), 0
    )
    assert not have_same_rows(
        first_epoch, train("plain", epochs=1, augmentation=no_augmentation)
    )
    assert compute_error_ratio(train("robust", epochs=1, scaler="robust")) < 0.7
