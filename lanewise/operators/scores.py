"""Model comparison based on benchmark run scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import finite
from lanewise.functions.ranges import studentised_range_quantile
from lanewise.operators.ordering import with_global_row_number
from lanewise.operators.windows import CONTEXT_LIMIT
from lanewise.sources.schemas import METRICS

RUN_KEYS = ("model_name", "pred_style", "dataset", "run_key")
# Exclusive lower bound on the score gap for each band, worst first. Any other gap is labelled "Better".
GAP_BANDS = {"Way Worse": 0.7, "Worse": 0.2, "Nearly Equal": -0.2}


def has_valid_key() -> Column:
    """Check whether ``run_key`` has the format ``context_horizon`` or ``context_horizon_batch``."""
    return F.col("run_key").rlike(r"^[0-9]{1,9}(_[0-9]{1,9}){1,2}\z")


def signed(metric: str) -> Column:
    """Return the metric with its sign restored if ``negated``, or null if it is not finite."""
    return finite(F.expr(f"if(negated, -{metric}, {metric})"))


def parse_valid_runs(runs: DataFrame) -> DataFrame:
    """Filter to runs with a valid key, parse the key into integer columns and restore metric signs."""
    key_fields = ("context_len", "horizon", "batch_size")
    return runs.filter(has_valid_key()).withColumns(
        {
            name: F.expr(f"try_cast(get(split(run_key, '_'), {index}) AS int)")
            for index, name in enumerate(key_fields)
        }
        | {metric: signed(metric) for metric in METRICS}
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the run with the highest ``run_id`` for each model, style, dataset and run key."""
    value_cols = [name for name in runs.columns if name not in RUN_KEYS]
    latest = runs.groupBy(*RUN_KEYS).agg(
        *(F.max_by(name, "run_id").alias(name) for name in value_cols)
    )
    return latest.select(*runs.columns)


def filter_datasets(
    df: DataFrame, included: Sequence[str] = (), excluded: Sequence[str] = ()
) -> DataFrame:
    """Filter to the ``included`` datasets (all if empty), then drop the ``excluded`` ones."""
    filtered = df.filter(F.col("dataset").isin(*included)) if included else df
    return filtered.filter(~F.col("dataset").isin(*excluded)) if excluded else filtered


def find_pending_runs(
    records: DataFrame,
    runs: DataFrame,
    models: Sequence[str],
    styles: Sequence[str],
    context_len: int = CONTEXT_LIMIT,
) -> DataFrame:
    """Return each (model, style, dataset) with no run at ``context_len``, with the dataset's record count."""
    expected = (
        records.groupBy("dataset")
        .agg(F.count("*").alias("n_records"))
        .withColumn("model_name", F.explode(F.lit(list(models))))
        .withColumn("pred_style", F.explode(F.lit(list(styles))))
    )
    keys = ["model_name", "pred_style", "dataset"]
    completed = (
        runs.filter(F.col("run_key").startswith(f"{context_len}_"))
        .select(*keys)
        .distinct()
    )
    return expected.join(completed, keys, "left_anti")


def get_latest_scores(
    runs: DataFrame,
    models: Sequence[str],
    style: str = "multipoint",
    context_len: int = CONTEXT_LIMIT,
) -> DataFrame:
    """Return each model's latest ``mase`` per dataset, with no fallback to earlier runs if it is missing."""
    comparable = runs.filter(
        F.col("model_name").isin(*models)
        & (F.col("pred_style") == style)
        & F.col("run_key").startswith(f"{context_len}_")
    )
    latest = comparable.groupBy("dataset", "model_name").agg(
        F.max_by(signed("mase"), "run_id").alias("mase")
    )
    return latest.filter("mase IS NOT NULL")


def pivot_scores(
    scores: DataFrame, models: Sequence[str], fill_value: float | None = None
) -> DataFrame:
    """Pivot to one row per dataset and one column per model, replacing nulls with ``fill_value`` if given."""
    columns = (
        F.max(F.when(F.col("model_name") == model, F.col("mase"))).alias(model)
        for model in models
    )
    pivoted = scores.groupBy("dataset").agg(*columns)
    return pivoted if fill_value is None else pivoted.fillna(fill_value)


def unpivot_scores(pivoted: DataFrame) -> DataFrame:
    """Unpivot the output of ``pivot_scores`` into rows of ``dataset``, ``model_name`` and ``mase``."""
    return pivoted.unpivot("dataset", None, "model_name", "mase").filter(
        "mase IS NOT NULL"
    )


def rank_models_per_dataset(scores: DataFrame, n_models: int) -> DataFrame:
    """Add ``model_rank``, keeping only datasets with a score for every model; ties share the lowest rank."""
    rank_window = Window.partitionBy("dataset").orderBy("mase")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = scores.withColumns(
        {
            "model_rank": F.rank().over(rank_window),
            "n_scored": F.count("*").over(full_window),
        }
    )
    return ranked.filter(f"n_scored = {n_models}").drop("n_scored")


def mean_ranks(ranks: DataFrame) -> DataFrame:
    """Compute each model's mean rank and the mean and sample standard deviation of its scores."""
    return ranks.groupBy("model_name").agg(
        F.expr("count(*) AS n_datasets"),
        F.expr("avg(model_rank) AS mean_rank"),
        F.expr("avg(mase) AS mean_mase"),
        F.expr("stddev_samp(mase) AS std_mase"),
    )


def nemenyi_critical_value(n_models: int, alpha: float = 0.05) -> float:
    """Return the Nemenyi critical value (Demsar, JMLR 2006), rounded to six decimals to match published tables."""
    return round(studentised_range_quantile(1 - alpha, n_models) / math.sqrt(2), 6)


def run_nemenyi_test(
    ranks: DataFrame, models: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run the Nemenyi test at significance level ``alpha`` on the ``mean_ranks`` of each pair of ``models``."""
    k = len(models)
    if k < 2:
        raise ValueError("The test needs at least two models")
    pairs = F.lit([list(pair) for pair in combinations(sorted(models), 2)])
    summary = ranks.agg(
        F.expr("max(n_datasets) AS n_datasets"),
        F.expr(
            "map_from_entries(collect_list(struct(model_name, mean_rank))) AS ranks"
        ),
    )
    return (
        summary.filter("n_datasets > 0")
        .withColumn("pair", F.explode(pairs))
        .selectExpr(
            "pair[0] AS model_a",
            "pair[1] AS model_b",
            "abs(ranks[model_a] - ranks[model_b]) AS rank_gap",
            f"{nemenyi_critical_value(k, alpha)}D * sqrt({k * (k + 1)} / (6 * n_datasets)) AS critical_gap",
            "rank_gap > critical_gap AS differs",
        )
    )


def summary_by_context(runs: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of ``mase`` across datasets by model, style and context length.

    Repeated runs are averaged first, so that each dataset counts once.
    """
    group_keys = ["model_name", "pred_style", "context_len"]
    scored = parse_valid_runs(runs).filter("mase IS NOT NULL")
    by_dataset = scored.groupBy(*group_keys, "dataset").agg(F.avg("mase").alias("mase"))
    return by_dataset.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_datasets"),
        F.expr("avg(mase) AS mean_mase"),
        F.expr("stddev_samp(mase) AS std_mase"),
    )


def compare_to_baseline(scores: DataFrame, model: str, baseline: str) -> DataFrame:
    """Return the datasets on which ``model`` is clearly worse or better than ``baseline``, ranked worst first."""
    gaps = pivot_scores(scores, [model, baseline]).selectExpr(
        "dataset", f"`{model}` - `{baseline}` AS score_gap"
    )
    cases = " ".join(
        f"WHEN score_gap > {threshold}D THEN '{band}'"
        for band, threshold in GAP_BANDS.items()
    )
    banded = gaps.selectExpr("*", f"CASE {cases} ELSE 'Better' END AS band")
    large_gaps = banded.filter("score_gap IS NOT NULL AND band != 'Nearly Equal'")
    numbered = with_global_row_number(
        large_gaps, [F.desc("score_gap"), "dataset"], "place"
    )
    return numbered.withColumn("place", F.expr("int(place + 1)"))
