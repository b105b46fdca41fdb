"""Training example generation, batch assignment and augmentation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arrays import all_finite, tail
from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.operators.augment import (
    MIN_SERIES_LENGTH,
    with_level_shifts,
    with_mixup,
    with_spikes,
)
from lanewise.operators.ordering import with_global_row_number
from lanewise.operators.scaling import perturb_constant_series
from lanewise.operators.windows import build_windows, timestamp_at_position
from lanewise.runtime import (
    run_concurrently,
    estimate_task_count,
    with_columns_evaluated_once,
)

# The (min, max) lengths of an example's history and target.
CONTEXT_LENGTHS = (30, 323)
HORIZON_LENGTHS = (10, 60)
_MAX_EXAMPLE_LENGTH = CONTEXT_LENGTHS[1] + HORIZON_LENGTHS[1]
# Half of all examples keep only a subrange of their target, starting at this step or later.
FIRST_PARTIAL_STEP = 5
# The (min, max) fraction of examples labelled with running means (task 1).
MEAN_TASK_SHARES = (0.1, 0.5)


@dataclass(frozen=True)
class BatchMix:
    """Batch size and mixing ratio for two sources.

    Over the first ``ramp_batches`` batches, the first source's share rises linearly from
    ``ramp_from`` to ``first_share``.
    """

    size: int = 64
    first_share: float = 0.7
    ramp_batches: int = 0
    ramp_from: float = 0.2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.size * self.first_share < self.size
            or not 0 <= self.ramp_from <= 1
        ):
            raise ValueError(f"Both sources need a place in a batch: {self}")

    def first_quota(self, batch_no: int) -> int:
        """Return the number of slots allocated to the first source in the given batch."""
        progress = (
            1
            if batch_no >= self.ramp_batches - 1
            else batch_no / (self.ramp_batches - 1)
        )
        share = self.ramp_from + (self.first_share - self.ramp_from) * progress
        # Round before truncating so floating-point error (e.g. a share just below 0.5) does not drop a slot.
        return int(round(self.size * share, 9))

    def batch_of(self, index_col: str, is_first: bool) -> Column:
        """Map a source's row index in ``index_col`` to a batch number. Both are zero-based."""
        cases, offset, previous_quota = [], 0, None
        for batch_no in range(max(self.ramp_batches, 1)):
            quota = (
                self.first_quota(batch_no)
                if is_first
                else self.size - self.first_quota(batch_no)
            )
            if quota and quota != previous_quota:
                cases.append(
                    f"WHEN {index_col} >= {offset} THEN {batch_no} + ({index_col} - {offset}) DIV {quota}"
                )
            offset, previous_quota = offset + quota, quota
        return F.expr(f"CASE {' '.join(reversed(cases))} END")


@dataclass(frozen=True)
class Augmentation:
    """Augmentation probabilities and limits. Each batch samples each share between 0 and its limit."""

    mixup_odds: float = 0.1
    level_shift_share: float = 0.05
    spike_share: float = 0.05
    spikes_only_odds: float = 0.05
    spikes_only_share: float = 0.05


def filter_trainable(series: DataFrame) -> DataFrame:
    """Keep the series that are long enough for an example and contain only finite values."""
    return series.filter(f"size(target_values) >= {MIN_SERIES_LENGTH}").filter(
        all_finite(F.col("target_values"))
    )


def assign_batches(
    first_df: DataFrame,
    second_df: DataFrame,
    mix: BatchMix = BatchMix(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign ``batch_no`` and ``slot`` to the series keys of two sources, each in random order.

    Every batch takes its quota from each source until that source is exhausted, so each series appears exactly once.
    """
    draws = Draws(seed, *first_df.columns)
    indexed_dfs = run_concurrently(
        first_df.sparkSession,
        *(partial(_with_random_order, df, draws) for df in (first_df, second_df)),
    )
    first_batched, second_batched = (
        df.withColumn("batch_no", mix.batch_of("turn", is_first))
        for df, is_first in zip(indexed_dfs, (True, False))
    )
    return _with_slots(first_batched.unionByName(second_batched).drop("turn"), draws)


def _with_random_order(keys: DataFrame, draws: Draws) -> DataFrame:
    return with_global_row_number(keys, [draws.ticket("turn"), *keys.columns], "turn")


def _with_slots(keys: DataFrame, draws: Draws) -> DataFrame:
    batch_window = Window.partitionBy("batch_no").orderBy(
        draws.ticket("slot"), *keys.columns
    )
    return keys.withColumn("slot", F.row_number().over(batch_window) - 1)


def _with_history_and_labels(
    df: DataFrame, draws: Draws, single_step: bool = False
) -> DataFrame:
    """Derive ``history`` and ``labels`` using each row's ``context_len``, ``horizon_len`` and ``task``."""
    horizon = F.col("horizon_len")
    if single_step:
        step_from = step_to = draws.integer("step", 1, horizon)
    else:
        endpoints = [
            draws.integer(name, FIRST_PARTIAL_STEP, horizon)
            for name in ("one end", "other end")
        ]
        use_full_target = draws.chance("whole target", 0.5)
        step_from = F.when(use_full_target, 1).otherwise(F.least(*endpoints))
        step_to = F.when(use_full_target, horizon).otherwise(F.greatest(*endpoints))
    sliced_df = with_columns_evaluated_once(
        df,
        task=F.col("task"),
        step_from=step_from,
        step_to=step_to,
        history=F.expr("slice(target_values, -horizon_len - context_len, context_len)"),
        target=F.expr("slice(target_values, -horizon_len, horizon_len)"),
    )
    labels_expr = """transform(sequence(step_from, step_to), step -> if(task = 0, target[step - 1],
        aggregate(slice(target, 1, step), 0D, (so_far, value) -> so_far + value) / step))"""
    return sliced_df.selectExpr(
        "* EXCEPT (target, target_values)", f"{labels_expr} AS labels"
    )


def build_examples(
    series: DataFrame, draws: Draws, single_step: bool = False
) -> DataFrame:
    """Build one example from the end of each series, with random lengths, label steps and task.

    Expects series that pass ``filter_trainable``. With ``single_step``, each example labels one
    random step, for models that predict one date at a time.
    """
    series_len = F.size("target_values")
    max_horizon = F.least(F.lit(HORIZON_LENGTHS[1]), series_len - CONTEXT_LENGTHS[0])
    max_context = F.least(F.lit(CONTEXT_LENGTHS[1]), series_len - F.col("horizon_len"))
    example_specs = (
        series.withColumn(
            "horizon_len", draws.integer("horizon", HORIZON_LENGTHS[0], max_horizon)
        )
        .withColumn(
            "context_len", draws.integer("context", CONTEXT_LENGTHS[0], max_context)
        )
        .withColumn("task", draws.chance("task", sum(MEAN_TASK_SHARES) / 2).cast("int"))
    )
    return _with_history_and_labels(example_specs, draws, single_step)


def assemble_batches(
    first_df: DataFrame,
    second_df: DataFrame,
    keys: Sequence[str],
    mix: BatchMix = BatchMix(),
    augmentation: Augmentation = Augmentation(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Combine two sources into augmented batches, with one example per series.

    Both sources must pass ``filter_trainable`` and have the ``keys``, ``freq``, ``start_ts`` and
    ``target_values`` columns. Each example is sliced from the end of its series. Examples in a batch
    have the same context and horizon lengths, unless a series is too short for them.
    """
    series_tails = first_df.unionByName(second_df).withColumns(
        {
            "end_pos": F.size("target_values"),
            "target_values": tail(F.col("target_values"), _MAX_EXAMPLE_LENGTH),
        }
    )
    assignments = assign_batches(
        first_df.select(*keys), second_df.select(*keys), mix, seed
    )
    batch_draws = Draws(seed, "batch_no")
    context_len = F.least(
        batch_draws.integer("context", *CONTEXT_LENGTHS),
        F.expr("size(target_values) - horizon_len"),
    )
    example_specs = _batch_and_augment(
        series_tails, assignments, augmentation, batch_draws
    ).withColumn("context_len", context_len)
    examples = perturb_constant_series(
        _with_history_and_labels(example_specs, batch_draws),
        batch_draws.at("slot"),
        "history",
    )
    return examples.withColumns(
        {
            "history": F.col("guarded_values"),
            "history_start": timestamp_at_position(
                F.expr("end_pos - horizon_len - context_len")
            ),
            "target_start": timestamp_at_position(F.expr("end_pos - horizon_len")),
        }
    ).drop("guarded_values", "bump", "is_constant", "end_pos")


def build_augmented_windows(
    series: DataFrame,
    key: str,
    augmentation: Augmentation,
    seed: int,
    batch_size: int = BatchMix.size,
) -> DataFrame:
    """Split series into windows covering all values, augment them in batches, and assign each a ``task``.

    Expects series that pass ``filter_trainable``. Each series is split from its end into segments
    of the same random length; the oldest segment may overlap the next.
    """
    length = F.least(
        Draws(seed, key).integer("length", MIN_SERIES_LENGTH, _MAX_EXAMPLE_LENGTH),
        F.size("target_values"),
    )
    starts_expr = "transform(sequence(size(target_values) - length, 1 - length, -length), start -> greatest(start, 0))"
    segments = with_columns_evaluated_once(series, length=length).selectExpr(
        "*", f"explode({starts_expr}) AS first_pos"
    )
    segments = segments.withColumn(
        "target_values", F.expr("slice(target_values, first_pos + 1, length)")
    )
    draws = Draws(seed, key, "first_pos")
    indexed_keys = _with_random_order(segments.select(key, "first_pos"), draws)
    assignments = _with_slots(
        indexed_keys.selectExpr(key, "first_pos", f"turn DIV {batch_size} AS batch_no"),
        draws,
    )
    batched_df = _batch_and_augment(
        segments, assignments, augmentation, Draws(seed, "batch_no")
    )
    return build_windows(batched_df.withColumnRenamed("horizon_len", "horizon"))


def _batch_and_augment(
    series: DataFrame,
    assignments: DataFrame,
    augmentation: Augmentation,
    batch_draws: Draws,
) -> DataFrame:
    """Join series to their batch ``assignments``, augment them, and sample ``horizon_len`` and ``task``."""
    keys = assignments.drop("batch_no", "slot").columns
    series_draws = batch_draws.at("slot")
    batched_df = series.join(assignments, keys).repartition(
        estimate_task_count(series), "batch_no"
    )
    max_horizon = F.size("target_values") - CONTEXT_LENGTHS[0]
    return _apply_augmentations(
        batched_df, augmentation, batch_draws, series_draws
    ).withColumns(
        {
            "horizon_len": F.least(
                batch_draws.integer("horizon", *HORIZON_LENGTHS), max_horizon
            ),
            "task": series_draws.chance(
                "task", batch_draws.uniform("task share", *MEAN_TASK_SHARES)
            ).cast("int"),
        }
    )


def _apply_augmentations(
    batched_df: DataFrame, config: Augmentation, batch_draws: Draws, series_draws: Draws
) -> DataFrame:
    """Overwrite ``target_values`` with augmented values and flag the augmentations applied to each series."""

    def sample_flag(name: str, max_share: float) -> Column:
        return series_draws.chance(
            name, batch_draws.uniform(f"{name} share", 0.0, max_share)
        )

    # Slots are randomly ordered, so the first few in a batch are an unbiased sample for mixup.
    flags = {
        "is_mixed": batch_draws.chance("mixup", config.mixup_odds)
        & (F.col("slot") < batch_draws.integer("mixed", 2, 4)),
        "is_shifted": sample_flag("shifted", config.level_shift_share),
        "is_spiked": sample_flag("spiked", config.spike_share),
        "is_spikes_only": batch_draws.chance("replace", config.spikes_only_odds)
        & sample_flag("replaced", config.spikes_only_share),
    }
    flagged_df = with_columns_evaluated_once(batched_df, **flags)
    columns = flagged_df.columns

    def replace_target_values(df: DataFrame, values_expr: str) -> DataFrame:
        return with_columns_evaluated_once(
            df, target_values=F.expr(values_expr)
        ).select(*columns)

    grouped_df = flagged_df.selectExpr("*", "if(is_mixed, 0, slot) AS group_no")
    mixup_df = with_mixup(
        grouped_df, ["batch_no", "group_no"], "slot", series_draws, keep_length=True
    )
    mixed_df = replace_target_values(
        mixup_df, "if(is_mixed, mixed_values, target_values)"
    )
    shifted_df = replace_target_values(
        with_level_shifts(mixed_df, series_draws),
        "if(is_shifted, shifted_values, target_values)",
    )
    return replace_target_values(
        with_spikes(shifted_df, series_draws),
        """CASE WHEN is_spikes_only THEN transform(spike_mask, spike -> if(inverted, -spike, spike))
            WHEN is_spiked THEN spiked_values ELSE target_values END""",
    )
