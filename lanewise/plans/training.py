"""Jobs that prepare training series and train a global model for zero-shot forecasting."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting.baselines import seasonal_naive
from lanewise.forecasting.boosting import BoostedForecaster, BoostingParams
from lanewise.forecasting.regression import Regression
from lanewise.forecasting.tiling import build_tiled_windows
from lanewise.forecasting.training import train_in_epochs, validate
from lanewise.functions.calendar import lookup_by_frequency
from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.operators.accuracy import mean_scores, score_series
from lanewise.operators.augment import (
    MIN_SERIES_LENGTH,
    assign_mixup_groups,
    with_level_shifts,
    with_mixup,
    with_noise,
    with_peak_spikes,
    with_spikes,
)
from lanewise.operators.batches import (
    CONTEXT_LENGTHS,
    HORIZON_LENGTHS,
    Augmentation,
    BatchMix,
    assemble_batches,
    build_augmented_windows,
    build_examples,
    assign_batches,
    filter_trainable,
)
from lanewise.operators.recipes import recipe_points, recipe_records, trend_and_season
from lanewise.operators.windows import (
    build_complete_windows,
    build_windows,
    forecast_steps,
)
from lanewise.plans.features import read_series_records
from lanewise.plans.routes import to_backtest_rows, read_windows
from lanewise.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    with_columns_evaluated_once,
)
from lanewise.sources.schemas import METRICS
from lanewise.sources.settings import TrainingSettings, load_settings
from lanewise.sources.sinks import write_csv, write_parquet
from lanewise.sources.tables import read_table

__all__ = [
    "add_level_shifts",
    "add_noise",
    "add_peak_spikes",
    "add_spikes",
    "assemble_training_batches",
    "build_training_corpus",
    "mix_sources",
    "mixup_series",
    "recipe_components",
    "train_augmented_forecaster",
    "train_calendar_forecaster",
    "train_global_forecaster",
    "training_examples",
    "training_validation",
    "zero_shot_route_forecast",
]

MODEL_FILE = "model.json"
TREES_FOLDER = "boosted_trees"
# Number of steps between seasonal peaks, by frequency.
PEAK_PERIODS = MappingProxyType(
    {
        "minute": 60,
        "hourly": 24,
        "daily": 7,
        "weekly": 52,
        "monthly": 12,
        "quarterly": 4,
    }
)


def recipe_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and the seasonal factor of every recipe at every point of its date grid."""
    return trend_and_season(read_table(spark, data_dir, "series_recipes"))


def _version_folder(spark: SparkSession, settings: TrainingSettings) -> str:
    return f"{resolve_output_folder(spark, settings.output_dir)}/{settings.version}"


def build_training_corpus(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Generate timestamped training series from recipes and write them partitioned by frequency."""
    settings = load_settings(spark, settings_file)
    points = recipe_points(read_table(spark, data_dir, "series_recipes"), settings.seed)
    corpus = points.select("recipe_id", "pos", "freq", "ts", "y", "noise")
    path = write_parquet(
        corpus, _version_folder(spark, settings), "corpus", per="freq", gather=False
    )
    return spark.read.schema(corpus.schema).parquet(path).select(*corpus.columns)


def add_noise(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each series with multiplicative noise of a random scale."""
    noisy = with_noise(
        read_series_records(spark, data_dir).filter("size(target_values) > 0"),
        Draws(seed, "series_id"),
    )
    return noisy.select(
        "series_id", "n_values", "noise_shape", "noise_scale", "draws", "noisy_values"
    )


def _read_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_series_records(spark, data_dir).filter(
        f"size(target_values) >= {MIN_SERIES_LENGTH}"
    )


def add_level_shifts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment series with random level shifts."""
    shifted = with_level_shifts(
        _read_long_series(spark, data_dir), Draws(seed, "series_id")
    )
    return shifted.select(
        "series_id", "n_values", "spacing", "breaks", "factors", "shifted_values"
    )


def add_spikes(
    spark: SparkSession, data_dir: str, upright: str = "add", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment series with regular, patchy or random triangular spikes."""
    spiked = with_spikes(
        _read_long_series(spark, data_dir), Draws(seed, "series_id"), upright
    )
    return spiked.select(
        "series_id",
        "n_values",
        "ramp",
        "kind",
        "centres",
        "heights",
        "inverted",
        "spiked_values",
    )


def add_peak_spikes(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, int] = PEAK_PERIODS,
    upright: str = "multiply",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Augment each series with spikes that recur at its frequency's period, timed from its seasonal peak."""
    if min(periods.values(), default=0) < 1:
        raise ValueError("Spikes need a period of at least one step")
    series = read_series_records(spark, data_dir).withColumn(
        "period", lookup_by_frequency(periods, F.col("freq"))
    )
    spike_cols = ("kind", "ramp", "centres", "height", "inverted", "spiked_values")
    spiked = with_peak_spikes(series, Draws(seed, "series_id"), upright)
    return spiked.select("series_id", "n_values", "period", "peak", *spike_cols)


def mixup_series(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply mixup, replacing each series with a random convex combination of a small group of series."""
    rng = Draws(seed, "series_id")
    groups = assign_mixup_groups(
        filter_trainable(read_series_records(spark, data_dir, spread=False)),
        "series_id",
        rng,
    )
    mixed = with_mixup(groups, ["pool", "group_no"], "series_id", rng)
    return mixed.select("series_id", "members", "weights", "mixed_values")


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    mix: BatchMix = BatchMix(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign benchmark records and recipes to shuffled batches with a fixed proportion from each source."""
    records, recipes = (
        read_table(spark, data_dir, name)
        for name in ("series_records", "series_recipes")
    )
    return assign_batches(
        records.selectExpr("'record' AS source_name", "series_id AS source_id"),
        recipes.selectExpr("'recipe' AS source_name", "recipe_id AS source_id"),
        mix,
        seed,
    )


def training_examples(
    spark: SparkSession,
    data_dir: str,
    single_step: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Slice series into training examples with random lengths, step ranges and label tasks."""
    series = filter_trainable(read_series_records(spark, data_dir, spread=False))
    examples = build_examples(series, Draws(seed, "series_id"), single_step)
    return examples.select(
        "series_id",
        "context_len",
        "horizon_len",
        "task",
        "step_from",
        "step_to",
        "history",
        "labels",
    )


def assemble_training_batches(
    spark: SparkSession,
    data_dir: str,
    mix: BatchMix = BatchMix(),
    augmentation: Augmentation = Augmentation(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build batches of augmented, labelled training examples from records and recipe series."""
    series_cols = ("freq", "start_ts", "target_values")
    records = read_series_records(spark, data_dir, spread=False).selectExpr(
        "'record' AS source_name", "series_id AS source_id", *series_cols
    )
    recipes = recipe_records(
        read_table(spark, data_dir, "series_recipes"), seed
    ).selectExpr("'recipe' AS source_name", "recipe_id AS source_id", *series_cols)
    sources = run_concurrently(
        spark,
        *(
            partial(materialize, filter_trainable(source))
            for source in (records, recipes)
        ),
    )
    batches = assemble_batches(
        *sources, ["source_name", "source_id"], mix, augmentation, seed
    )
    batch_cols = ("batch_no", "slot", "source_name", "source_id", "freq")
    augmentation_cols = ("is_mixed", "is_shifted", "is_spiked", "is_spikes_only")
    example_cols = (
        "context_len",
        "horizon_len",
        "task",
        "step_from",
        "step_to",
        "history_start",
        "target_start",
    )
    return batches.select(
        *batch_cols, *augmentation_cols, *example_cols, "history", "labels"
    )


def _train(
    spark: SparkSession, data_dir: str, settings: TrainingSettings, folder: str
) -> tuple[Regression, DataFrame]:
    """Train on recipe series and save the model. Return the reloaded model and per-epoch validation errors."""
    rng = Draws(settings.seed, "recipe_id")
    series = recipe_records(
        read_table(spark, data_dir, "series_recipes"), settings.seed
    )
    corpus = materialize(
        series.withColumn("held_out", rng.chance("held out", settings.validation_share))
    )

    def get_epoch_series(epoch: int, held_out: bool = False) -> DataFrame:
        """Return the training or held-out series, each with a tiling horizon resampled per epoch."""
        horizon = rng.at(F.lit(epoch)).integer("horizon", *HORIZON_LENGTHS)
        return corpus.filter(corpus.held_out == held_out).withColumn("horizon", horizon)

    epoch_models = list(
        train_in_epochs(spark, get_epoch_series, f"{folder}/progress", settings)
    )
    epoch_models[-1].save(spark, f"{folder}/{MODEL_FILE}")
    validation_windows = build_tiled_windows(get_epoch_series(0, held_out=True))
    return Regression.load(spark, f"{folder}/{MODEL_FILE}"), validate(
        epoch_models, validation_windows
    )


def train_global_forecaster(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Train a global model on recipe series, resuming from any checkpoint, and forecast the benchmark series.

    Validation errors on held-out recipes and scores per benchmark dataset are written alongside the model.
    """
    settings = load_settings(spark, settings_file)
    folder = _version_folder(spark, settings)
    model, errors = _train(spark, data_dir, settings, folder)

    def run_benchmark() -> DataFrame:
        forecasts = model.forecast(
            build_complete_windows(read_series_records(spark, data_dir))
        )
        scores = materialize(score_series(forecasts).drop("context_values"))
        write_csv(mean_scores(scores, ["dataset"]), folder, "benchmark_scores")
        return forecast_steps(scores).select("series_id", "step", "y_true", "yhat")

    return run_concurrently(
        spark, run_benchmark, partial(write_csv, errors, folder, "validation_errors")
    )[0]


def train_augmented_forecaster(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Train on recipe series with new augmentations per epoch, scoring all benchmark series after each epoch.

    Mean scores by dataset are written as each epoch ends. An interrupted run resumes from its checkpoint.
    """
    settings = load_settings(
        spark, settings_file, TrainingSettings(epochs=3, augmentation={})
    )
    folder = _version_folder(spark, settings)
    augmentation = Augmentation(**settings.augmentation or {})
    corpus, benchmark_windows = run_concurrently(
        spark,
        lambda: materialize(
            filter_trainable(
                recipe_records(
                    read_table(spark, data_dir, "series_recipes"), settings.seed
                )
            )
        ),
        lambda: materialize(
            build_complete_windows(read_series_records(spark, data_dir))
        ),
    )

    def build_epoch_windows(epoch: int) -> DataFrame:
        return build_augmented_windows(
            corpus, "recipe_id", augmentation, seed=settings.seed << 32 | epoch
        )

    all_scores = []
    for epoch, model in enumerate(
        train_in_epochs(spark, build_epoch_windows, f"{folder}/progress", settings),
        start=1,
    ):
        scores = score_series(model.forecast(benchmark_windows))
        epoch_scores = scores.selectExpr(
            f"{epoch} AS epoch", "series_id", "dataset", "forecast AS yhat", *METRICS
        )
        all_scores.append(materialize(epoch_scores))
        write_csv(
            mean_scores(all_scores[-1], ["epoch", "dataset"]),
            folder,
            f"benchmark_scores_epoch_{epoch}",
        )
    model.save(spark, f"{folder}/{MODEL_FILE}")
    return reduce(DataFrame.union, all_scores)


def train_calendar_forecaster(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Train boosted trees on history and calendar features of noiseless recipe series, and forecast the test windows.

    Training uses all values before each series' final, held-out window. The model is saved and reloaded to forecast.
    Its errors and those of the seasonal naive baseline, scaled by each context's spread, are written alongside it.
    If no series is long enough, training is skipped and the result is empty.
    """
    settings = load_settings(spark, settings_file)
    folder, (min_context, max_context) = (
        _version_folder(spark, settings),
        CONTEXT_LENGTHS,
    )
    series = filter_trainable(
        recipe_records(read_table(spark, data_dir, "series_recipes"), noisy=False)
    )
    horizon = F.least(F.lit(HORIZON_LENGTHS[1]), F.size("target_values") - min_context)
    corpus = materialize(series.withColumn("horizon", horizon))
    if corpus.isEmpty():
        return corpus.selectExpr(
            "recipe_id",
            "horizon AS step",
            "start_ts AS ts",
            "0D AS y_true",
            "0D AS yhat",
        )
    histories = corpus.withColumn(
        "target_values",
        F.expr("slice(target_values, 1, size(target_values) - horizon)"),
    )
    fit_args = (
        BoostingParams(**settings.boosting or {}),
        settings.scaler,
        settings.loss,
        settings.seed,
    )
    BoostedForecaster.fit(build_tiled_windows(histories, max_context), *fit_args).save(
        spark, f"{folder}/{TREES_FOLDER}"
    )

    test_windows = with_columns_evaluated_once(
        seasonal_naive(build_windows(corpus, max_context)), forecast=F.col("forecast")
    )
    steps = BoostedForecaster.load(spark, f"{folder}/{TREES_FOLDER}").forecast_steps(
        test_windows
    )
    output_cols = ("recipe_id", "step", "ts", "y_true", "yhat")
    steps = materialize(
        steps.selectExpr(
            *output_cols, "freq", "spread", "forecast[step - 1] AS seasonal"
        )
    )
    errors = steps.rollup("freq").agg(
        F.expr("count_if(step = 1) AS n_series"),
        F.expr("avg(pow((y_true - yhat) / spread, 2)) AS scaled_mse"),
        F.expr("avg(pow((y_true - seasonal) / spread, 2)) AS seasonal_scaled_mse"),
    )
    write_csv(
        errors.fillna({"freq": "all"}), folder, "target_errors", order_by=["freq"]
    )
    return steps.select(*output_cols)


def training_validation(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Return per-epoch validation errors on held-out recipes, training only the epochs without a checkpoint."""
    settings = load_settings(spark, settings_file)
    return _train(spark, data_dir, settings, _version_folder(spark, settings))[1]


def zero_shot_route_forecast(
    spark: SparkSession,
    data_dir: str,
    settings_file: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Forecast the routes' test weeks with a model trained only on recipe series, and write the predictions.

    The model is loaded from ``model_file`` if given, and trained first otherwise.
    """
    settings = load_settings(spark, settings_file)
    folder = _version_folder(spark, settings)

    def load_or_train_model() -> Regression:
        return (
            Regression.load(spark, model_file)
            if model_file
            else _train(spark, data_dir, settings, folder)[0]
        )

    model, windows = run_concurrently(
        spark, load_or_train_model, lambda: materialize(read_windows(spark, data_dir))
    )
    backtest = materialize(to_backtest_rows(model.forecast(windows)))
    write_csv(backtest, folder, "zero_shot_predictions")
    return backtest
