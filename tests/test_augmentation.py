"""Tests for random augmentations: recompute each result from its reported draws and check their distributions."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, cycle, islice

import numpy as np
import pyarrow.parquet as pq
import pytest

from lanewise.functions.draws import Draws
from lanewise.operators import augment, ordering
from lanewise.operators.batches import (
    Augmentation,
    BatchMix,
    build_augmented_windows,
    assign_batches,
)
from lanewise.operators.recipes import recipe_records
from lanewise.plans import features, training
from lanewise.plans.features_sql import HOLDOUT_WINDOWS
from lanewise.runtime import materialize
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.tables import read_table
from tests.odd_rows import recipe
from tests.support import (
    make_frame,
    write_shuffled_copy,
    collect_sorted_rows,
    run_sql,
    have_same_rows,
    write_tables,
)

SEEDED_JOBS = (
    training.add_noise,
    training.add_level_shifts,
    training.add_spikes,
    training.mixup_series,
    training.mix_sources,
    training.training_examples,
    training.add_peak_spikes,
    features.constant_guard,
)


@pytest.fixture(scope="module")
def series(data_dir):
    """Map each series ID to its values, replacing nulls and infinities with NaN."""
    rows = pq.read_table(f"{data_dir}/series_records.parquet").to_pylist()
    arrays = {
        row["series_id"]: np.array(row["target_values"], dtype=float) for row in rows
    }
    return {
        key: np.where(np.isfinite(values), values, np.nan)
        for key, values in arrays.items()
    }


def collect_and_check_coverage(df, series, least, complete=False):
    """Collect the rows and assert that there is exactly one per eligible series."""
    rows = df.collect()
    expected_ids = [
        key
        for key, values in series.items()
        if len(values) >= least and not (complete and np.isnan(values).any())
    ]
    assert sorted(row.series_id for row in rows) == sorted(expected_ids)
    return rows


def assert_values_close(actual, expected):
    assert [value is None for value in actual] == np.isnan(expected).tolist()
    np.testing.assert_allclose(
        np.array(actual, dtype=float), expected, rtol=1e-10, atol=1e-10
    )


def assert_probabilities(outcomes, expected_probs):
    observed_probs = {
        outcome: count / len(outcomes) for outcome, count in Counter(outcomes).items()
    }
    assert observed_probs == pytest.approx(
        expected_probs, abs=1.8 / math.sqrt(len(outcomes))
    )


def find_containing_range(value, ranges):
    return next((low, high) for low, high in ranges if low <= value <= high)


@pytest.mark.parametrize("job", SEEDED_JOBS, ids=lambda job: job.__name__)
def test_seeded_job_is_deterministic_regardless_of_row_order(
    spark, data_dir, tmp_path, job
):
    shuffled_dir = write_shuffled_copy(
        data_dir, tmp_path, "series_records", "series_recipes"
    )
    assert have_same_rows(
        job(spark, data_dir, seed=7), job(spark, shuffled_dir, seed=7)
    )


def test_different_seeds_give_different_results(spark, data_dir):
    assert not have_same_rows(
        training.add_noise(spark, data_dir, seed=1),
        training.add_noise(spark, data_dir, seed=2),
    )


def test_noise(spark, data_dir, series):
    rows = collect_and_check_coverage(
        training.add_noise(spark, data_dir), series, least=1
    )
    for row in rows:
        assert (
            1 <= row.noise_shape <= 5
            and row.n_values == len(row.draws)
            and min(row.draws) > 0
        )
        assert_values_close(
            row.noisy_values,
            series[row.series_id] * (1 + row.noise_scale * (np.array(row.draws) - 1)),
        )
    scale_probs = {(0, 0.1): 0.6, (0.2, 0.5): 0.3, (0.7, 0.9): 0.1}
    assert_probabilities(
        [find_containing_range(row.noise_scale, scale_probs) for row in rows],
        scale_probs,
    )
    quartiles = [
        int(4 * 0.5 ** (draw**row.noise_shape)) for row in rows for draw in row.draws
    ]
    assert_probabilities(quartiles, dict.fromkeys(range(4), 0.25))


def test_level_shifts(spark, data_dir, series):
    rows = collect_and_check_coverage(
        training.add_level_shifts(spark, data_dir), series, least=40
    )
    for row in rows:
        length, breaks = row.n_values, row.breaks
        ranges = cycle([(0.1, 2)] if row.spacing == "random" else [(0.4, 0.8), (1, 2)])
        assert len(row.factors) == len(breaks) + 1 and breaks == sorted(set(breaks))
        assert all(
            low <= factor <= high for factor, (low, high) in zip(row.factors, ranges)
        )
        if row.spacing == "equal":
            assert 3 <= len(breaks) <= 6 and breaks == pytest.approx(
                np.linspace(0, length, len(breaks) + 2)[1:-1]
            )
        elif row.spacing == "regular":
            segment_lengths = [breaks[0], breaks[1] - breaks[0]]
            assert all(
                1 <= segment_length < length // 2 for segment_length in segment_lengths
            )
            assert breaks == [
                end
                for end in accumulate(islice(cycle(segment_lengths), length))
                if end <= length
            ]
        else:
            assert (
                len(breaks) in (1, 2)
                and 0 <= breaks[0]
                and breaks[-1] < length - length // 10
            )
        segment_ids = np.searchsorted(breaks, np.arange(length), side="right")
        assert_values_close(
            row.shifted_values,
            series[row.series_id] * np.array(row.factors)[segment_ids],
        )
    assert_probabilities(
        [row.spacing for row in rows], {"equal": 0.4, "regular": 0.5, "random": 0.1}
    )


def test_spikes(spark, data_dir, series):
    rows = collect_and_check_coverage(
        training.add_spikes(spark, data_dir), series, least=40
    )
    n_irregular = 0
    for row in rows:
        length = row.n_values
        ramp = row.ramp
        period = row.centres[0] + 1
        periodic_centres = list(range(period - 1, length - 1, period))
        assert 1 <= ramp <= 1 + (length >= 120) + (
            length >= 250
        ) and row.centres == sorted(set(row.centres))
        if row.kind == "random":
            assert 4 <= len(row.centres) <= 19 and row.centres[-1] < length
        else:
            assert math.ceil(40 * ramp / 3) <= period < 40 * ramp and set(
                row.centres
            ) <= set(periodic_centres)
            assert row.centres == periodic_centres or (
                row.kind == "patchy" and length >= 64
            )
            n_irregular += row.centres != periodic_centres
        mask = np.ones(length)
        for centre, height in zip(row.centres, row.heights, strict=True):
            assert find_containing_range(height, [(0.5, 2), (2.5, 5)])
            distance = np.abs(np.arange(length) - centre)
            mask = np.where(distance < ramp, 1 + height * (ramp - distance), mask)
        values = series[row.series_id]
        assert_values_close(
            row.spiked_values, -mask * values if row.inverted else values + mask + 1
        )
    assert n_irregular > len(rows) / 4
    assert_probabilities(
        [row.kind for row in rows], {"regular": 0.4, "patchy": 0.5, "random": 0.1}
    )
    assert_probabilities([row.inverted for row in rows], {True: 0.3, False: 0.7})


def test_mixup(spark, data_dir, series):
    rows = collect_and_check_coverage(
        training.mixup_series(spark, data_dir), series, least=40, complete=True
    )
    members_by_id = {row.series_id: row.members for row in rows}
    for row in rows:
        assert row.members == sorted(
            key for key, members in members_by_id.items() if members == row.members
        )
        assert min(row.weights) > 0 and sum(row.weights) == pytest.approx(1)
        min_length = min(len(series[member]) for member in row.members)
        assert_values_close(
            row.mixed_values,
            np.dot(
                row.weights, [series[member][-min_length:] for member in row.members]
            ),
        )
    assert {len(members) for members in members_by_id.values()} == {2, 3, 4}
    assert len({tuple(row.weights) for row in rows}) == len(rows)


@pytest.mark.parametrize("count", [1, 2, 5, 10, 3000])
def test_mixup_has_no_singleton_groups_unless_input_has_one_series(
    spark, monkeypatch, count
):
    monkeypatch.setattr(augment, "_POOL_SIZE", 30)
    groups = (
        augment.assign_mixup_groups(spark.range(count), "id", Draws(1, "id"))
        .groupBy("pool", "group_no")
        .count()
    )
    sizes = [row["count"] for row in groups.collect()]
    assert sum(sizes) == count and set(sizes) <= ({1} if count == 1 else {2, 3, 4})


def test_only_constant_contexts_are_perturbed(spark, data_dir):
    contexts = {
        row["series_id"]: row["context_values"]
        for row in run_sql(HOLDOUT_WINDOWS, data_dir).to_pylist()
    }
    rows = features.constant_guard(spark, data_dir).collect()
    assert len(rows) == len(contexts) and any(row.is_constant for row in rows)
    for row in rows:
        first, *rest = contexts[row.series_id]
        assert row.is_constant == (set(rest) <= {first})
        assert 0.1 <= row.bump <= 1 if row.is_constant else row.bump == 0
        assert row.guarded_values == [first + row.bump, *rest]


def assert_example(row, values):
    target = values[-row.horizon_len :]
    labels = target.cumsum() / np.arange(1, len(target) + 1) if row.task else target
    assert_values_close(
        row.history[1:],
        values[-row.horizon_len - row.context_len : -row.horizon_len][1:],
    )
    assert_values_close(row.labels, labels[row.step_from - 1 : row.step_to])


def test_training_examples(spark, data_dir, series):
    rows = collect_and_check_coverage(
        training.training_examples(spark, data_dir), series, least=40, complete=True
    )
    for row in rows:
        values = series[row.series_id]
        assert 10 <= row.horizon_len <= min(60, len(values) - 30)
        assert 30 <= row.context_len <= min(323, len(values) - row.horizon_len)
        assert (row.step_from, row.step_to) == (
            1,
            row.horizon_len,
        ) or 5 <= row.step_from <= row.step_to <= row.horizon_len
        assert row.history[0] == values[-row.horizon_len - row.context_len]
        assert_example(row, values)
    assert_probabilities([row.step_from == 1 for row in rows], {True: 0.5, False: 0.5})
    assert_probabilities([row.task for row in rows], {0: 0.7, 1: 0.3})


def test_single_step_examples_have_one_label(spark, data_dir, series):
    rows = training.training_examples(spark, data_dir, single_step=True).collect()
    assert min(row.step_from for row in rows) == 1
    for row in rows:
        assert row.step_from == row.step_to <= row.horizon_len
        assert_example(row, series[row.series_id])


@pytest.mark.parametrize(
    ("mix", "quotas"),
    [
        (BatchMix(), [44]),
        (BatchMix(size=10, ramp_batches=6), [2, 3, 4, 5, 6, 7]),
        (BatchMix(4, 0.5, 4), [0, 1, 1, 2]),
    ],
    ids=["fixed", "rising", "rising from none"],
)
def test_batches_fill_quota_until_source_is_exhausted(spark, mix, quotas):
    remaining = {"a": 200, "b": 130}
    sources = [
        spark.range(count).selectExpr(f"'{name}' AS source", "id")
        for name, count in remaining.items()
    ]
    batched_df = assign_batches(*sources, mix)
    batches = defaultdict(list)
    assert collect_sorted_rows(batched_df, "source", "id") == collect_sorted_rows(
        sources[0].union(sources[1])
    )
    for batch_no, slot, source in collect_sorted_rows(
        batched_df, "batch_no", "slot", "source"
    ):
        assert slot == len(batches[batch_no])
        batches[batch_no].append(source)
    assert any(batch != sorted(batch) for batch in batches.values())
    for batch_no in range(len(batches)):
        quota = quotas[min(batch_no, len(quotas) - 1)]
        for name, n_slots in (("a", quota), ("b", mix.size - quota)):
            assert batches[batch_no].count(name) == min(n_slots, remaining[name])
            remaining[name] -= batches[batch_no].count(name)


def test_assembled_batches_contain_each_eligible_series_once(spark, data_dir, series):
    heavy_augmentation = Augmentation(1.0, 0.5, 0.5, 1.0, 0.3)
    rows = training.assemble_training_batches(
        spark, data_dir, augmentation=heavy_augmentation
    ).collect()
    corpus = (
        training.build_training_corpus(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )
    sources = {
        ("recipe", key): (points.y * points.noise).to_numpy()
        for key, points in corpus.groupby("recipe_id")
    }
    sources |= {("record", key): values for key, values in series.items()}
    eligible_keys = [
        key
        for key, values in sources.items()
        if len(values) >= 40 and not np.isnan(values).any()
    ]
    assert sorted((row.source_name, row.source_id) for row in rows) == sorted(
        eligible_keys
    )
    assert Counter(row.source_name for row in rows if row.batch_no == 0) == {
        "record": 44,
        "recipe": 20,
    }
    assert len({(row.batch_no, row.slot) for row in rows}) == len(rows)

    flags = ("is_mixed", "is_shifted", "is_spiked", "is_spikes_only")
    horizons = defaultdict(set)
    timestamps = corpus.groupby("recipe_id").ts.agg(list)
    assert all(any(row[flag] for row in rows) for flag in flags)
    for row in rows:
        values = sources[row.source_name, row.source_id]
        assert (
            len(row.history) == row.context_len
            and len(row.labels) == row.step_to - row.step_from + 1
        )
        assert np.isfinite(row.history + row.labels).all() and len(set(row.history)) > 1
        if row.source_name == "recipe":
            assert (
                row.history_start
                == timestamps[row.source_id][-row.horizon_len - row.context_len]
            )
            assert row.target_start == timestamps[row.source_id][-row.horizon_len]
        if not any(row[flag] for flag in flags):
            assert_example(row, values)
            horizons[row.batch_no] |= {row.horizon_len} if len(values) >= 90 else set()
        elif (
            original := values[-row.horizon_len - row.context_len : -row.horizon_len]
        ).any():
            assert row.history[1:] != original[1:].tolist()
    assert max(map(len, horizons.values())) == 1


def test_corpus_has_centred_noise_and_is_partitioned_by_frequency(spark, tmp_path):
    recipes = [
        recipe(1, "daily", 4000, "sum"),
        recipe(2, "monthly", 50, "season_only", a=0.5),
    ]
    (tmp_path / "settings.json").write_text(
        f'{{"output_dir": "{tmp_path}", "version": "v2"}}'
    )
    input_dir = write_tables(tmp_path / "in", series_recipes=recipes)
    corpus = (
        training.build_training_corpus(
            spark, input_dir, str(tmp_path / "settings.json")
        )
        .toArrow()
        .to_pandas()
    )
    assert set(corpus.query("recipe_id == 2").noise) == {1}
    weibull_draws = (corpus.query("recipe_id == 1").noise - 1) / 0.2 + 3
    assert_probabilities(
        [int(4 * 0.5 ** ((draw / 3) ** 2)) for draw in weibull_draws],
        dict.fromkeys(range(4), 0.25),
    )
    assert sorted(path.name for path in tmp_path.glob("v2/corpus.parquet/by_*")) == [
        "by_freq=daily",
        "by_freq=monthly",
    ]


def test_long_recipe_yields_one_series_regardless_of_chunk_size(
    spark, monkeypatch, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        series_recipes=[recipe(1, "daily", 220, "product", linear=0.01, w=0.3)],
    )
    recipes = read_table(spark, input_dir, "series_recipes")
    unchunked = (
        recipe_records(recipes).collect(),
        training.assemble_training_batches(spark, input_dir).collect(),
    )
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 100)
    assert (
        recipe_records(recipes).collect(),
        training.assemble_training_batches(spark, input_dir).collect(),
    ) == unchunked
    assert [len(rows) for rows in unchunked] == [1, 1] and len(
        unchunked[0][0].target_values
    ) == 220


def test_augmented_windows_cover_every_value_in_full_batches(spark):
    lengths = {n: 40 + 37 * n for n in range(60)}
    rows = [recipe(n, "daily", size, "sum") for n, size in lengths.items()]
    recipes = make_frame(spark, TABLE_SCHEMAS["series_recipes"], rows)
    records = materialize(recipe_records(recipes))
    originals = dict(collect_sorted_rows(records, "recipe_id", "target_values"))
    covered = defaultdict(set)
    windows = build_augmented_windows(
        records, "recipe_id", Augmentation(0, 0, 0, 0, 0), seed=1
    ).collect()
    for row in windows:
        values = row.context_values + row.holdout_values
        assert values == originals[row.recipe_id][row.context_offset :][: len(values)]
        covered[row.recipe_id] |= set(
            range(row.context_offset, row.context_offset + len(values))
        )
    assert {key: len(positions) for key, positions in covered.items()} == lengths
    assert sorted(Counter(row.batch_no for row in windows).values())[1:] == [64] * (
        (len(windows) - 1) // 64
    )
    assert {row.task for row in windows} == {0, 1}

    def get_spans(rows):
        return sorted(
            (row.recipe_id, row.context_offset, row.context_len + row.horizon)
            for row in rows
        )

    mixed = build_augmented_windows(
        records, "recipe_id", Augmentation(mixup_odds=1), seed=1, batch_size=4
    ).collect()
    assert (
        get_spans(mixed) == get_spans(windows)
        and sum(row.is_mixed for row in mixed) > len(mixed) / 2
    )


@pytest.mark.parametrize("upright", ["multiply", "add"])
def test_peak_spikes(spark, data_dir, series, upright):
    rows = training.add_peak_spikes(spark, data_dir, upright=upright).collect()
    frequencies = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "series_records"), "series_id", "freq"
        )
    )
    periods = {
        key: training.PEAK_PERIODS.get(freq, math.inf)
        for key, freq in frequencies.items()
    }
    assert sorted(row.series_id for row in rows) == sorted(
        key for key in periods if periods[key] < len(series[key])
    )
    for row in rows:
        values = series[row.series_id]
        period = periods[row.series_id]
        assert (row.period, row.peak) == (
            period,
            np.nan_to_num(values[:period], nan=-np.inf).argmax(),
        )
        periodic_centres = list(range(period - 1, len(values) - 1, period))
        assert (
            row.centres == periodic_centres
            if row.kind == "regular" or len(values) < 64
            else set(row.centres) <= set(periodic_centres)
        )
        mask = np.ones(len(values))
        for centre in row.centres:
            for pos in range(
                max(centre - row.ramp + 1, 0), min(centre + row.ramp, len(values))
            ):
                mask[pos] = 1 + row.height * (row.ramp - abs(pos - centre))
        mask = np.roll(mask, row.peak - period) * (-1 if row.inverted else 1)
        is_additive = row.inverted == (upright == "multiply")
        assert_values_close(
            row.spiked_values, values + mask + 1 if is_additive else values * mask
        )
    assert_probabilities([row.kind for row in rows], augment.PEAK_SPIKE_KINDS)
    assert_probabilities(
        [find_containing_range(row.height, augment.SPIKE_HEIGHTS) for row in rows],
        augment.SPIKE_HEIGHTS,
    )
