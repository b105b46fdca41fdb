"""Random data augmentations for training series, applied to each row's ``target_values``.

All random draws are keyed, so a seed gives the same result regardless of partitioning. Missing values stay null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arrays import segment_indices, total
from lanewise.functions.draws import Draws
from lanewise.functions.numbers import finite
from lanewise.runtime import with_columns_evaluated_once

# Minimum length needed for level shifts, spikes, or a split into history and target.
MIN_SERIES_LENGTH = 40

# Sampling options and their probabilities. A (low, high) pair is a range to sample uniformly.
NOISE_SHAPES = (1.0, 5.0)
NOISE_SCALES = {(0.0, 0.1): 0.6, (0.2, 0.5): 0.3, (0.7, 0.9): 0.1}
SHIFT_SPACINGS = {"equal": 0.4, "regular": 0.5, "random": 0.1}
SHIFT_FACTORS = {"low": (0.4, 0.8), "high": (1.0, 2.0), "random": (0.1, 2.0)}
SPIKE_KINDS = {"regular": 0.4, "patchy": 0.5, "random": 0.1}
PEAK_SPIKE_KINDS = {"regular": 0.3, "patchy": 0.7}
SPIKE_HEIGHTS = {(0.5, 2.0): 0.7, (2.5, 5.0): 0.3}
SPIKE_RAMPS_FROM_120_VALUES = {1: 0.7, 2: 0.3}
SPIKE_RAMPS_FROM_250_VALUES = {1: 0.4, 2: 0.45, 3: 0.15}
INVERSION_PROBABILITY = 0.3
SPIKE_MODES = ("add", "multiply")

# Approximate size of the random pools within which mixup groups are formed.
_POOL_SIZE = 512


def draw_from_ranges(draws: Draws, name: str, bounds: Column) -> Column:
    """Sample uniformly within ``bounds``, a (low, high) pair such as one selected by ``Draws.choice``."""
    return draws.uniform(name, bounds[0], bounds[1])


def _with_value_count(series: DataFrame) -> DataFrame:
    return series.withColumn("n_values", F.size("target_values"))


def with_noise(series: DataFrame, draws: Draws) -> DataFrame:
    """Add ``noisy_values`` by applying multiplicative Weibull noise, with shape and scale sampled per series."""
    params_df = with_columns_evaluated_once(
        _with_value_count(series),
        noise_shape=draws.uniform("noise shape", *NOISE_SHAPES),
        noise_scale=draw_from_ranges(
            draws, "noise scale", draws.choice("noise range", NOISE_SCALES)
        ),
    )
    weibull_samples = F.transform(
        "target_values",
        lambda _, pos: draws.at(pos).weibull("noise", F.col("noise_shape")),
    )
    noisy = F.zip_with(
        "target_values",
        "draws",
        lambda value, sample: finite(value) * (1 + F.col("noise_scale") * (sample - 1)),
    )
    return with_columns_evaluated_once(params_df, draws=weibull_samples).withColumn(
        "noisy_values", noisy
    )


def with_level_shifts(series: DataFrame, draws: Draws) -> DataFrame:
    """Add ``shifted_values`` by splitting each series at random ``breaks`` and scaling each segment by its own factor."""
    max_run_length = F.expr("n_values DIV 2 - 1")
    n_break_positions = F.expr("n_values - n_values DIV 10")
    break_params = {
        "n_even": draws.integer("even breaks", 3, 6),
        "first_run": draws.integer("first run", 1, max_run_length),
        "second_run": draws.integer("second run", 1, max_run_length),
        "n_random": draws.integer("random breaks", 1, 2),
        "first_break": draws.integer("first break", 0, n_break_positions - 1),
        "break_gap": draws.integer("break gap", 1, n_break_positions - 1),
        "n_free": n_break_positions,
    }
    params_df = with_columns_evaluated_once(
        _with_value_count(series),
        spacing=draws.choice("spacing", SHIFT_SPACINGS),
        **break_params,
    )
    breaks = F.expr("""CAST(CASE spacing
            WHEN 'equal' THEN transform(sequence(1, n_even), n -> double(n_values) * n / (n_even + 1))
            WHEN 'regular' THEN filter(
                transform(sequence(1, 2 * (n_values DIV (first_run + second_run)) + 1),
                    n -> n DIV 2 * (first_run + second_run) + n % 2 * first_run),
                place -> place <= n_values)
            ELSE sort_array(slice(array(first_break, (first_break + break_gap) % n_free), 1, n_random))
        END AS array<double>)""")

    def sample_factor(segment: Column) -> Column:
        low_range, high_range, full_range = (
            F.lit(list(bounds)) for bounds in SHIFT_FACTORS.values()
        )
        bounds = (
            F.when(F.col("spacing") == "random", full_range)
            .when(segment % 2 == 0, low_range)
            .otherwise(high_range)
        )
        return draw_from_ranges(draws.at(segment), "factor", bounds)

    breaks_df = with_columns_evaluated_once(params_df, breaks=breaks).drop(
        *break_params
    )
    factors_df = with_columns_evaluated_once(
        breaks_df,
        factors=F.transform(F.expr("sequence(0, size(breaks))"), sample_factor),
    )
    segments = segment_indices(F.col("breaks"), F.col("n_values"))
    shifted = F.zip_with(
        "target_values",
        segments,
        lambda value, segment: finite(value) * F.get("factors", segment),
    )
    return factors_df.withColumn("shifted_values", shifted)


def with_spikes(series: DataFrame, draws: Draws, upright: str = "add") -> DataFrame:
    """Add a ``spike_mask`` of triangular spikes on a baseline of 1, and the resulting ``spiked_values``.

    ``upright`` sets how a non-inverted mask is applied: "add" gives ``value + mask + 1`` and "multiply"
    gives ``value * mask``. An ``inverted`` mask is negated and uses the other mode.
    """
    # Periodic spikes cover 5% to 15% of a series.
    gap = draws.integer("gap", F.expr("ceil(40 * ramp / 3)"), F.expr("40 * ramp - 1"))
    centres_df = _with_spike_centres(_with_value_count(series), draws, SPIKE_KINDS, gap)

    def sample_height(centre: Column) -> Column:
        # Periodic spikes share one height range per series; random spikes each sample their own.
        range_draws = draws.at(F.when(F.col("kind") == "random", centre))
        return draw_from_ranges(
            draws.at(centre),
            "height",
            range_draws.choice("height range", SPIKE_HEIGHTS),
        )

    return _apply_spike_mask(
        _with_spike_mask(
            with_columns_evaluated_once(
                centres_df, heights=F.transform("centres", sample_height)
            )
        ),
        upright,
    )


def with_peak_spikes(
    series: DataFrame, draws: Draws, upright: str = "multiply"
) -> DataFrame:
    """Add spikes like ``with_spikes``, with one ``height`` per series, spaced by ``period`` and offset by the first period's ``peak``."""
    first_period = F.transform(F.slice("target_values", 1, F.col("period")), finite)
    peaks_df = with_columns_evaluated_once(
        _with_value_count(series).filter("period < n_values"),
        peak=F.coalesce(
            F.array_position(first_period, F.array_max(first_period)) - 1, F.lit(0)
        ).cast("int"),
        height=draw_from_ranges(
            draws, "height", draws.choice("height range", SPIKE_HEIGHTS)
        ),
    )
    centres_df = _with_spike_centres(peaks_df, draws, PEAK_SPIKE_KINDS, F.col("period"))
    mask_df = _with_spike_mask(
        with_columns_evaluated_once(
            centres_df, heights=F.expr("array_repeat(height, size(centres))")
        )
    )
    rotated = "concat(slice(spike_mask, period - peak + 1, n_values), slice(spike_mask, 1, period - peak))"
    return _apply_spike_mask(mask_df.withColumn("spike_mask", F.expr(rotated)), upright)


def _with_spike_centres(
    series: DataFrame, draws: Draws, kind_probs: Mapping[str, float], gap: Column
) -> DataFrame:
    n_values = F.col("n_values")
    params_df = with_columns_evaluated_once(
        series,
        ramp=F.when(n_values >= 250, draws.choice("ramp", SPIKE_RAMPS_FROM_250_VALUES))
        .when(n_values >= 120, draws.choice("ramp", SPIKE_RAMPS_FROM_120_VALUES))
        .otherwise(1),
        kind=draws.choice("kind", kind_probs),
        inverted=draws.chance("inverted", INVERSION_PROBABILITY),
    )
    # The "patchy" kind keeps only the first `n_kept` of every `patch` spikes.
    max_patch_size = F.expr("greatest(floor(0.7 * ceil(n_values / gap)), 3) - 1")
    patch_params_df = with_columns_evaluated_once(
        params_df.withColumn("gap", gap).withColumn(
            "patch", draws.integer("patch", 2, max_patch_size)
        ),
        gap=F.col("gap"),
        patch=F.col("patch"),
        n_kept=draws.integer("kept", F.expr("ceil(0.4 * patch)"), F.expr("patch - 1")),
    )
    periodic_centres = F.expr("""filter(sequence(gap - 1, n_values - 2, gap),
            (_, n) -> kind = 'regular' OR n_values < 64 OR n % patch < n_kept)""")
    random_centres = draws.subset("centres", draws.integer("spikes", 4, 19), n_values)
    centres = F.when(F.col("kind") == "random", random_centres).otherwise(
        periodic_centres
    )
    return with_columns_evaluated_once(patch_params_df, centres=centres).drop(
        "gap", "patch", "n_kept"
    )


def _with_spike_mask(spikes_df: DataFrame) -> DataFrame:
    spike_starts = F.expr("transform(centres, centre -> centre - ramp + 1)")
    mask = F.expr(
        """transform(spikes_begun, (n, pos) ->
            if(n = 0, 1D, 1 + heights[n - 1] * greatest(ramp - abs(pos - centres[n - 1]), 0)))"""
    )
    indexed_df = with_columns_evaluated_once(
        spikes_df, spikes_begun=segment_indices(spike_starts, F.col("n_values"))
    )
    return with_columns_evaluated_once(indexed_df, spike_mask=mask).drop("spikes_begun")


def _apply_spike_mask(mask_df: DataFrame, upright: str) -> DataFrame:
    if upright not in SPIKE_MODES:
        raise ValueError(
            f"Unknown spike mode {upright!r}; choose from {', '.join(SPIKE_MODES)}"
        )

    def apply_spike(value: Column, spike: Column) -> Column:
        signed = F.when(F.col("inverted"), -spike).otherwise(spike)
        return F.when(
            F.col("inverted") == (upright == "add"), value * signed
        ).otherwise(value + signed + 1)

    return mask_df.withColumn(
        "spiked_values",
        F.zip_with(F.transform("target_values", finite), "spike_mask", apply_spike),
    )


def assign_mixup_groups(series: DataFrame, key: str, draws: Draws) -> DataFrame:
    """Randomly assign the series to groups of 2 to 4, identified by ``pool`` and ``group_no``.

    Groups are formed within pools of a few hundred series, which bounds the sort in each window partition.
    """
    n_pools = max(1, series.count() // _POOL_SIZE)
    pool_window = Window.partitionBy("pool").orderBy(draws.ticket("order"), key)
    full_pool_window = pool_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = series.withColumn(
        "pool", F.pmod(draws.ticket("pool"), n_pools)
    ).withColumns(
        {
            "turn": F.row_number().over(pool_window) - 1,
            "pool_size": F.count("*").over(full_pool_window),
        }
    )
    # Group sizes cycle through 2, 3 and 4 within a pool. The remaining 2 to 10 series are
    # distributed evenly across as few groups as possible.
    return ranked_df.selectExpr(
        "*", "greatest(pool_size - 2, 0) DIV 9 * 9 AS rest_from"
    ).selectExpr(
        *series.columns,
        "pool",
        """CASE WHEN turn >= rest_from THEN rest_from + (turn - rest_from) % ceil((pool_size - rest_from) / 4)
            ELSE turn - turn % 9 + int(turn % 9 >= 2) + int(turn % 9 >= 5) END AS group_no""",
    )


def with_mixup(
    series: DataFrame,
    group_cols: Sequence[str],
    key: str,
    draws: Draws,
    keep_length: bool = False,
) -> DataFrame:
    """Add ``mixed_values``, a random convex combination of the group's ``members`` with weights sampled per series.

    Groups should be small. Members are right-aligned and truncated to the shortest. With ``keep_length``,
    each series keeps its length and shorter members are left-padded with their first value.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(group_cols)})"
    members_df = with_columns_evaluated_once(
        series,
        originals=F.expr(
            f"sort_array(collect_list(struct({key} AS member, target_values AS series)) {over_clause})"
        ),
        n_mixed=(
            F.size("target_values")
            if keep_length
            else F.expr(f"min(size(target_values)) {over_clause}")
        ),
    )
    raw_weights = F.transform(
        F.col("originals.member"), lambda member: draws.at(member).unit("weight")
    )
    weights_df = with_columns_evaluated_once(
        members_df, members=F.col("originals.member"), weights=raw_weights
    )
    normalized_df = with_columns_evaluated_once(
        weights_df,
        weights=F.transform("weights", lambda weight: weight / total(F.col("weights"))),
    )
    member_values = "originals[n].series"
    aligned = f"slice(array_repeat({member_values}[0], n_mixed - size({member_values})) || {member_values}, -n_mixed, n_mixed)"
    mixed = f"""aggregate(sequence(0, size(members) - 1), array_repeat(0D, n_mixed),
        (mix, n) -> zip_with(mix, {aligned}, (so_far, value) -> so_far + weights[n] * value))"""
    return normalized_df.selectExpr(
        "* EXCEPT (originals, n_mixed)", f"{mixed} AS mixed_values"
    )
