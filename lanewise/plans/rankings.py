"""Jobs that aggregate benchmark scores and rank models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.scores import (
    compare_to_baseline,
    mean_ranks,
    unpivot_scores,
    filter_datasets,
    run_nemenyi_test,
    rank_models_per_dataset,
    find_pending_runs,
    pivot_scores,
    get_latest_scores,
    summary_by_context,
)
from lanewise.sources.csv_files import read_csv_folder
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.tables import read_table

__all__ = [
    "critical_difference",
    "dataset_ranks",
    "leaderboard",
    "melt_scores",
    "pending_runs",
    "rank_models",
    "score_gap_bands",
    "score_summary",
]

# Models to compare and the prediction styles to run for each.
MODELS = ("alder", "birch", "cedar", "hazel", "larch", "maple", "rowan")
PREDICTION_STYLES = ("multipoint", "auto_regressive", "ensemble")


def _ranks(runs: DataFrame, models: Sequence[str]) -> DataFrame:
    return rank_models_per_dataset(get_latest_scores(runs, models), len(set(models)))


def pending_runs(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    styles: Sequence[str] = PREDICTION_STYLES,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """List benchmark runs with no result yet, so a restarted evaluation can skip completed runs."""
    records, runs = (
        read_table(spark, data_dir, name) for name in ("series_records", "run_scores")
    )
    return find_pending_runs(
        filter_datasets(records, excluded=excluded), runs, models, styles
    )


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    fill: float | None = None,
) -> DataFrame:
    """Pivot the latest scores to one row per dataset and one column per model."""
    return pivot_scores(
        get_latest_scores(read_table(spark, data_dir, "run_scores"), models),
        models,
        fill,
    )


def melt_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    fill: float | None = None,
) -> DataFrame:
    """Unpivot the leaderboard to one row per score for plotting, including partially scored datasets."""
    return unpivot_scores(leaderboard(spark, data_dir, models, fill))


def dataset_ranks(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Rank the models on each dataset that has a score for every model."""
    return _ranks(read_table(spark, data_dir, "run_scores"), models)


def rank_models(
    spark: SparkSession, results_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Read a folder of CSV result files and report each model's mean rank and score."""
    return mean_ranks(
        _ranks(read_csv_folder(spark, results_dir, TABLE_SCHEMAS["run_scores"]), models)
    )


def critical_difference(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = MODELS,
    alpha: float = 0.05,
) -> DataFrame:
    """Run the Nemenyi test for significant pairwise differences in mean rank across any number of models."""
    return run_nemenyi_test(
        mean_ranks(dataset_ranks(spark, data_dir, models)), models, alpha
    )


def score_summary(
    spark: SparkSession,
    data_dir: str,
    only: Sequence[str] = (),
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Summarise each model's score by context length, averaging repeated runs first."""
    return summary_by_context(
        filter_datasets(read_table(spark, data_dir, "run_scores"), only, excluded)
    )


def score_gap_bands(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MODELS[0],
    baseline: str = MODELS[1],
) -> DataFrame:
    """List the datasets on which one model is clearly worse or better than a baseline, worst first."""
    scores = get_latest_scores(
        read_table(spark, data_dir, "run_scores"), [model_name, baseline]
    )
    return compare_to_baseline(scores, model_name, baseline)
