"""Tests for the gradient-boosted forecaster: accuracy, calendar features and target leakage."""

import json
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from lanewise.forecasting import boosting, trees
from lanewise.forecasting.boosting import (
    CALENDAR_FEATURES,
    BoostedForecaster,
    BoostingParams,
)
from lanewise.forecasting.regression import Regression
from lanewise.forecasting.tiling import build_tiled_windows
from lanewise.functions.calendar import STEPS_PER_SEASON
from lanewise.operators.windows import (
    contexts_to_records,
    build_windows,
    forecast_steps,
)
from lanewise.plans import training
from lanewise.plans.training_sql import NOISELESS_CORPUS
from lanewise.runtime import materialize
from lanewise.sources.schemas import TABLE_SCHEMAS
from tests.support import make_frame, read_written_csv, run_sql, have_same_rows


def test_reloaded_model_beats_seasonal_naive_without_target_leakage(
    spark, data_dir, tmp_path, monkeypatch
):
    original_fit = BoostedForecaster.fit
    train_end_by_recipe = {}

    def spy_fit(windows, *args):
        window_ends = windows.groupBy("recipe_id").agg(
            F.expr("max(context_offset + context_len + horizon)")
        )
        train_end_by_recipe.update(window_ends.collect())
        return original_fit(windows, *args)

    monkeypatch.setattr(BoostedForecaster, "fit", spy_fit)
    (tmp_path / "settings.json").write_text(json.dumps({"output_dir": str(tmp_path)}))
    result = training.train_calendar_forecaster(
        spark, data_dir, str(tmp_path / "settings.json")
    ).toPandas()
    by_recipe = dict(list(result.sort_values("step").groupby("recipe_id")))
    mae_ratios = []
    squared_errors = []
    for recipe_id, series in (
        run_sql(NOISELESS_CORPUS, data_dir)
        .to_pandas()
        .sort_values("pos")
        .groupby("recipe_id")
    ):
        if len(series) < 40 or not np.isfinite(series.y).all():
            continue
        forecast = by_recipe.pop(recipe_id)
        cutoff = len(series) - min(60, len(series) - 30)
        context = series.y.values[:cutoff][-323:]
        target = series[cutoff:]
        assert (
            train_end_by_recipe[recipe_id] == cutoff
            and list(forecast.ts) == list(target.ts)
            and np.isfinite(forecast.yhat).all()
        )
        np.testing.assert_allclose(forecast.y_true, target.y, rtol=1e-9, atol=1e-9)
        baseline = np.resize(
            context[-STEPS_PER_SEASON.get(series.freq.iloc[0], 1) :], len(target)
        )
        if (baseline_mae := np.abs(target.y - baseline).mean()) >= 1e-9:
            mae_ratios.append(
                np.abs(forecast.y_true - forecast.yhat).mean() / baseline_mae
            )
        squared_errors.extend(
            ((forecast.y_true - forecast.yhat) / (np.ptp(context) + 0.002)) ** 2
        )
    assert not by_recipe and len(mae_ratios) > 100 and np.median(mae_ratios) < 0.9
    [overall] = (
        row
        for row in read_written_csv(tmp_path / "v1/target_errors.csv")
        if row["freq"] == "all"
    )
    assert float(overall["scaled_mse"]) == pytest.approx(np.mean(squared_errors))


def test_trees_outperform_ridge_on_month_end_spike(spark, tmp_path):
    rng, records = np.random.default_rng(2), []
    for n in range(120):
        days = [
            datetime(2017, 1, 1) + timedelta(days=3 * n + step) for step in range(60)
        ]
        values = [10 + 5 * (day.day > 26) + rng.normal(0, 0.5) for day in days]
        records.append((n, "shops", "item", "daily", 15, days[0], values))
    windows = materialize(
        build_windows(
            make_frame(spark, TABLE_SCHEMAS["series_records"], records)
        ).coalesce(2)
    )
    histories = contexts_to_records(windows)
    model_dir = str(tmp_path / "model")
    fitted = BoostedForecaster.fit(
        build_tiled_windows(histories), BoostingParams(n_trees=4, max_depth=5)
    )
    fitted.save(spark, model_dir)
    reloaded = BoostedForecaster.load(spark, model_dir)

    def month_end_mae(forecasts):
        return (
            forecast_steps(forecasts)
            .where("day(ts) > 26")
            .selectExpr("avg(abs(y_true - yhat))")
            .first()[0]
        )

    assert month_end_mae(reloaded.forecast(windows)) < 0.5 * month_end_mae(
        Regression().refined(histories).forecast(windows)
    )
    assert max(CALENDAR_FEATURES, key=reloaded.importances.get).startswith("cal_day")
    masked_windows = windows.withColumn(
        "holdout_values", F.expr("array_repeat(-1D, horizon)")
    )
    columns = ("series_id", "step", "yhat")
    assert have_same_rows(
        reloaded.forecast_steps(masked_windows).select(*columns),
        fitted.forecast_steps(windows).select(*columns),
    )


def dated_windows(spark):
    """Build windows from synthetic series of every frequency, with a month-end spike in the daily series."""
    rng, records = np.random.default_rng(5), []
    for n in range(90):
        freq = (
            "daily",
            "minute",
            "daily",
            "hourly",
            "daily",
            "weekly",
            "monthly",
            "quarterly",
            "yearly",
        )[n % 9]
        start = datetime(1965, 1, 31) + timedelta(days=97 * n, minutes=137 * n)
        spike = [
            4 * (freq == "daily") * ((start + timedelta(days=step)).day > 24)
            for step in range(48)
        ]
        records.append(
            (
                n,
                "shops",
                "item",
                freq,
                12,
                start,
                (spike + rng.normal(0, 1, 48).cumsum() / 3).tolist(),
            )
        )
    return materialize(
        build_tiled_windows(
            make_frame(spark, TABLE_SCHEMAS["series_records"], records)
        ).coalesce(2)
    )


@pytest.mark.parametrize(
    ("loss", "loss_type", "n_bins"), [("mse", "squared", 300), ("mae", "absolute", 16)]
)
def test_trees_trained_on_packed_examples_match_mllib(
    spark, monkeypatch, loss, loss_type, n_bins
):
    monkeypatch.setattr(boosting, "_MOST_CACHED_ROWS", 0)
    windows = dated_windows(spark)
    fitted = BoostedForecaster.fit(
        windows, BoostingParams(n_trees=3, max_depth=3, n_bins=n_bins), loss=loss
    )
    scored_df = fitted.pipeline.transform(
        boosting._build_step_features(windows, "min_max")
    )
    train_df = materialize(
        scored_df.selectExpr(
            "features", "prediction AS own", "asinh((y_true - anchor) / unit) AS label"
        )
    )
    mllib_model = GBTRegressor(
        maxIter=3,
        maxDepth=3,
        maxBins=n_bins,
        minInstancesPerNode=20,
        stepSize=0.15,
        lossType=loss_type,
    ).fit(train_df)
    assert (
        mllib_model.transform(train_df)
        .selectExpr("max(abs(own - prediction))")
        .first()[0]
        < 1e-9
    )
    assert sum(map(fitted.importances.get, CALENDAR_FEATURES)) > 0


def test_training_packs_all_steps_compactly_and_removes_temp_files(
    spark, tmp_path, monkeypatch
):
    windows = dated_windows(spark)
    original_grow = trees._grow
    calls = []

    def spy_grow(blocks, *args):
        tree = original_grow(blocks, *args)
        n_bytes = blocks.selectExpr("sum(length(codes) + length(residuals))").first()[0]
        calls.append((tree[0].count, n_bytes, len(list(tmp_path.iterdir()))))
        return tree

    monkeypatch.setattr(
        "lanewise.runtime.shared_folder",
        lambda spark, label: tempfile.mkdtemp(dir=tmp_path),
    )
    monkeypatch.setattr(trees, "_grow", spy_grow)
    monkeypatch.setattr(trees, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(boosting, "_MOST_CACHED_ROWS", 1000)
    monkeypatch.setattr(boosting, "_EDGE_ROWS", 200)
    BoostedForecaster.fit(windows, BoostingParams(n_trees=2, max_depth=2, n_bins=8))
    n_steps = 90 * 36
    assert calls == [(n_steps, 31 * n_steps, 1)] * 2 and not list(tmp_path.iterdir())
