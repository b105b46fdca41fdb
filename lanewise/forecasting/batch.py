"""Batched model input: histories of series with the same frequency, seasonal period and horizon."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanewise.functions.calendar import MINUTES_PER_STEP, MONTHS_PER_STEP
from lanewise.operators.scaling import EPSILON

SERIES_PER_BATCH = 512
# Window columns needed to build a batch, in addition to the context values.
WINDOW_FIELDS = ("context_offset", "start_ts", "freq", "season", "horizon")


class Batch(NamedTuple):
    """A batch of series. ``history`` has one row per series, latest value last, with NaN for missing values.

    ``steps`` are the offsets to forecast, relative to the last column. ``start`` is the timestamp
    of each series' position 0, and ``last_position`` is the position of its last column. For
    irregularly spaced series, ``times`` holds the timestamp of every position.
    """

    history: np.ndarray
    steps: np.ndarray
    freq: str
    season: int
    start: np.ndarray
    last_position: np.ndarray
    times: np.ndarray | None = None

    @property
    def ages(self) -> np.ndarray:
        """Offset of each history column on the same axis as ``steps``: 0 for the last, negative for earlier ones."""
        return np.arange(1 - self.history.shape[1], 1)

    @property
    def history_dates(self) -> np.ndarray:
        return self._dates(self.ages)

    @property
    def target_dates(self) -> np.ndarray:
        return self._dates(self.steps)

    def cut(self, rows: np.ndarray | slice, length: int) -> Batch:
        """Return a batch of the selected series, with history truncated to the last ``length`` columns."""
        history = self.history[rows, -length:]
        start = self.start[rows]
        last_position = self.last_position[rows]
        times = None if self.times is None else self.times[rows]
        return self._replace(
            history=history, start=start, last_position=last_position, times=times
        )

    def _dates(self, offsets: np.ndarray) -> np.ndarray:
        """Compute timestamps on demand, since sending them from Spark would double the data transferred."""
        start = self.start[:, None]
        positions = self.last_position[:, None].astype(np.int64) + offsets
        if self.times is not None:
            return np.take_along_axis(self.times, positions.clip(min=0), axis=1)
        if self.freq in MINUTES_PER_STEP:
            return start + positions * np.timedelta64(MINUTES_PER_STEP[self.freq], "m")
        first_month = start.astype("datetime64[M]")
        first_day = start.astype("datetime64[D]")
        months = first_month + positions * MONTHS_PER_STEP[self.freq]
        month_ends = (months + 1).astype("datetime64[D]") - 1
        return np.minimum(months + (first_day - first_month), month_ends) + (
            start - first_day
        )


# A model returns one row per series and one column per step.
Model = Callable[[Batch], np.ndarray]


def window_fields(windows: DataFrame) -> tuple[str, ...]:
    """Return ``WINDOW_FIELDS``, plus ``times`` if that column is present."""
    return (*WINDOW_FIELDS, "times") if "times" in windows.columns else WINDOW_FIELDS


def iter_batches(windows: pa.StructArray) -> Iterator[tuple[np.ndarray, Batch]]:
    """Group windows into batches and yield each batch with its source row indices.

    A history's padded width depends only on its own length, so its forecast is bit-for-bit
    identical regardless of which other series are in the same task.
    """
    contexts = windows.field("context_values")
    lengths = pc.list_value_length(contexts).to_numpy()
    last_positions = windows.field("context_offset").to_numpy() + lengths - 1
    starts = windows.field("start_ts").to_numpy()
    group_keys = pa.table(
        {name: windows.field(name) for name in ("freq", "season", "horizon")}
    )
    group_keys = group_keys.append_column(
        "width", [2 ** np.ceil(np.log2(lengths.clip(min=1))).astype(int)]
    ).to_pandas()
    for (freq, season, horizon, width), group_rows in group_keys.groupby(
        list(group_keys), dropna=False
    ).indices.items():
        for rows in np.array_split(group_rows, -(-len(group_rows) // SERIES_PER_BATCH)):
            history = np.full((len(rows), width), np.nan)
            context_mask = np.arange(width) >= width - lengths[rows, None]
            history[context_mask] = (
                contexts.take(rows).flatten().to_numpy(zero_copy_only=False)
            )
            batch = Batch(
                history,
                np.arange(1, horizon + 1),
                freq,
                int(season),
                starts[rows],
                last_positions[rows],
            )
            if "times" in windows.type.names:
                batch_times = windows.field("times").take(rows)
                padded_times = pc.list_slice(
                    batch_times, 0, width + horizon, return_fixed_size_list=True
                )
                times = (
                    padded_times.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(rows), -1)
                )
                batch = batch._replace(times=times, last_position=lengths[rows] - 1)
            yield rows, batch


def compute_scale(
    history: np.ndarray, scaler: str
) -> tuple[np.ndarray | float, np.ndarray | float]:
    """Compute center and spread as in ``operators.scaling.with_scale``, for histories that change within a task."""
    if scaler == "none":
        return 0.0, 1.0
    if scaler == "min_max":
        low, high = (
            ufunc.reduce(history, axis=1, keepdims=True) for ufunc in (np.fmin, np.fmax)
        )
        return low - EPSILON, high - low + 2 * EPSILON
    sorted_history = np.sort(history, axis=1)
    ranks = ((~np.isnan(history)).sum(axis=1, keepdims=True) - 1) * np.array(
        [0.25, 0.5, 0.75]
    )
    lower, upper = (
        np.take_along_axis(sorted_history, round_fn(ranks).astype(int), axis=1)
        for round_fn in (np.floor, np.ceil)
    )
    quartiles = lower + (upper - lower) * (ranks % 1)
    return lower[:, 1:2], quartiles[:, 2:] - quartiles[:, :1] + EPSILON


def field_to_matrix(
    windows: pa.StructArray, field: str, rows: np.ndarray
) -> np.ndarray:
    """Stack the selected windows' equal-length ``field`` arrays into a matrix with one row per window."""
    return (
        windows.field(field)
        .take(rows)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
    )


def map_batches(
    windows: pa.StructArray, batch_fn: Callable[[Batch, np.ndarray], np.ndarray]
) -> pa.Array:
    """Apply ``batch_fn(batch, rows)`` to every batch and return the results in the original window order."""
    row_indices, values, widths = [], [], [[0]]
    for rows, batch in iter_batches(windows):
        result = batch_fn(batch, rows)
        row_indices.append(rows)
        values.append(result.ravel())
        widths.append(np.full(len(rows), result.shape[1]))
    list_array = pa.ListArray.from_arrays(
        np.concatenate(widths).cumsum(dtype=np.int32), np.concatenate(values)
    )
    return list_array.take(np.concatenate(row_indices).argsort())
