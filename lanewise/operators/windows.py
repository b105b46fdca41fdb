"""Time series stored as one array per row, and the forecast windows built from them.

A *record* has ``freq``, ``horizon``, ``start_ts`` and ``target_values``. A *window* has the first
three, plus:

- ``context_values``, the ``context_len`` values used as model input;
- ``context_offset``, the position of the first context value in the full series;
- ``holdout_values``, the values to predict, if known;
- ``season``, the number of steps in a season.

Windows of irregularly spaced series also have ``times``: the context timestamps followed by the
horizon timestamps.

Array-backed series are transformed in their row or exploded within their partition to avoid a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arrays import all_finite, tail
from lanewise.functions.calendar import (
    DAYS_PER_WEEK,
    month_index,
    season_length,
    time_at,
)
from lanewise.functions.numbers import finite, non_negative
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.runtime import materialize

CONTEXT_LIMIT = 512


def timestamp_at_position(position: Column) -> Column:
    """Return the timestamp at ``position`` in the current row's full series."""
    return time_at(F.col("start_ts"), F.col("freq"), position)


def step_time(windows: DataFrame, step: Column) -> Column:
    """Return the timestamp of ``step`` in each window, where step 0 is the last context value."""
    if "times" in windows.columns:
        return F.try_element_at("times", F.col("context_len") + step)
    return timestamp_at_position(F.expr("context_offset + context_len - 1") + step)


def _recent_length(context_limit: int) -> Column:
    return F.expr(f"int(least(size(target_values), {context_limit}L + horizon))")


def explode_records(records: DataFrame) -> DataFrame:
    """Explode records to one row per value, with zero-based ``pos``, timestamp ``ts`` and ``y`` (null if missing)."""
    points = records.selectExpr("*", "posexplode(target_values) AS (pos, y)").drop(
        "target_values"
    )
    return points.withColumns(
        {"ts": timestamp_at_position(F.col("pos")), "y": finite(F.col("y"))}
    )


def truncate_records(
    records: DataFrame, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Truncate each record to its horizon and preceding context; ``first_pos`` is the number of values dropped."""
    length = _recent_length(context_limit)
    return records.withColumns(
        {
            "first_pos": F.size("target_values") - length,
            "target_values": tail(F.col("target_values"), length),
        }
    )


def explode_truncated_records(truncated: DataFrame) -> DataFrame:
    """Explode the output of ``truncate_records``, keeping the original timestamps while ``pos`` restarts at 0."""
    return explode_records(truncated).withColumn(
        "ts", timestamp_at_position(F.expr("first_pos + pos"))
    )


def left_pad(records: DataFrame, context_limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Return one row per record and ``slot``, left-padding with zeros to the dataset's longest truncated series."""
    # Materialize first, so that Spark knows the lookup's actual size and broadcasts it only if it is small.
    max_lengths = materialize(
        records.groupBy("dataset").agg(F.expr("max(size(target_values)) AS longest"))
    )
    slots = (
        join_lookups(
            truncate_records(records, context_limit), Lookup(max_lengths, ["dataset"])
        )
        .withColumn(
            "n_pads",
            F.expr(
                f"int(least(longest, {context_limit}L + horizon)) - size(target_values)"
            ),
        )
        .selectExpr(
            "*",
            "posexplode(concat(array_repeat(0D, n_pads), target_values)) AS (slot, y)",
        )
    )
    return slots.drop("target_values").withColumns(
        {
            "ts": timestamp_at_position(
                F.expr("if(slot < n_pads, NULL, first_pos + slot - n_pads)")
            ),
            "y": finite(F.col("y")),
            "is_pad": F.expr("slot < n_pads"),
        }
    )


def with_season(records: DataFrame) -> DataFrame:
    """Add a ``season`` column derived from ``freq``, unless one already exists."""
    return (
        records
        if "season" in records.columns
        else records.withColumn("season", season_length(F.col("freq")))
    )


def build_windows(records: DataFrame, context_limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Hold out each record's last ``horizon`` values, dropping records that would have no context.

    For truncated records, ``first_pos`` gives the offset into the full series.
    """
    offset = "first_pos" if "first_pos" in records.columns else "0"
    return (
        with_season(records)
        .filter("size(target_values) > horizon")
        .selectExpr(
            "*",
            f"least(greatest(size(target_values) - horizon, 0), {context_limit}) AS context_len",
        )
        .selectExpr(
            "*",
            f"{offset} + greatest(size(target_values) - horizon - context_len, 0) AS context_offset",
        )
        .selectExpr(
            "* EXCEPT (target_values)",
            f"slice(target_values, context_offset - {offset} + 1, context_len) AS context_values",
            "slice(target_values, -horizon, horizon) AS holdout_values",
        )
    )


def filter_complete_records(
    records: DataFrame, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Keep records with no missing values in their context or holdout; older values are ignored."""
    return records.filter(
        all_finite(tail(F.col("target_values"), _recent_length(context_limit)))
    )


def build_complete_windows(
    records: DataFrame, context_limit: int = CONTEXT_LIMIT
) -> DataFrame:
    """Build the windows that can be scored: those with a non-empty context and no missing values."""
    return build_windows(filter_complete_records(records, context_limit), context_limit)


def panel_to_windows(
    panel: DataFrame,
    keys: Sequence[str],
    time_col: str,
    inputs: Sequence[str],
    targets: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Split each long-format series into a ``holdout`` of ``targets`` and a ``context`` of all earlier ``inputs``.

    Both are arrays of timestamped structs, oldest first. Expects one row per series and timestamp.
    """

    def select_fields(fields: Sequence[str], expr: str) -> Column:
        return F.transform(
            F.expr(expr),
            lambda row: F.struct(
                *(row[name].alias(name) for name in (time_col, *fields))
            ),
        )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys([time_col, *inputs, *targets])))
    ).alias("rows")
    series = panel.groupBy(*keys).agg(sorted_rows).filter(f"size(rows) > {horizon}")
    return series.select(
        *keys,
        select_fields(inputs, f"slice(rows, 1, size(rows) - {horizon})").alias(
            "context"
        ),
        select_fields(targets, f"slice(rows, -{horizon}, {horizon})").alias("holdout"),
    )


def contexts_to_records(windows: DataFrame) -> DataFrame:
    """Convert each window's context into a training record, dropping the holdout."""
    renamed = windows.withColumnsRenamed(
        {"context_values": "target_values", "context_offset": "first_pos"}
    )
    return renamed.drop("context_len", "holdout_values")


def explode_windows(windows: DataFrame) -> DataFrame:
    """Return one row per context or holdout value ``y``, with ``window_pos``, ``pos`` and ``is_target``."""
    return windows.selectExpr(
        "* EXCEPT (context_values, holdout_values)",
        "posexplode(concat(context_values, holdout_values)) AS (window_pos, y)",
    ).selectExpr(
        "*",
        "context_offset + window_pos AS pos",
        "window_pos >= context_len AS is_target",
    )


def running_mean_labels(windows: DataFrame, key: str = "series_id") -> DataFrame:
    """Return one row per holdout ``step``, with its value and the cumulative mean of the holdout."""
    steps = windows.selectExpr(
        key, "posexplode(holdout_values) AS (place, point_label)"
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return steps.select(
        key,
        F.expr("place + 1 AS step"),
        "point_label",
        F.avg("point_label").over(running_window).alias("mean_label"),
    )


def forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Explode each window's ``forecast`` to one row per ``step``, with ``ts``, ``y_true`` and ``yhat``."""
    pairs = forecasts.selectExpr(
        "*", "posexplode(arrays_zip(holdout_values, forecast)) AS (place, pair)"
    )
    steps = pairs.drop("context_values", "holdout_values", "forecast")
    return (
        steps.withColumn("ts", step_time(forecasts, F.expr("place + 1")))
        .drop("times")
        .selectExpr(
            "* EXCEPT (place, pair)",
            "place + 1 AS step",
            "pair.holdout_values AS y_true",
            "pair.forecast AS yhat",
        )
    )


def route_steps(forecasts: DataFrame, on_sundays: bool = False) -> DataFrame:
    """Return ``forecast_steps`` with week date ``ds``, ``week_idx``, ``month_idx`` and forecast volumes floored at 0.

    Set ``on_sundays`` to use the week-ending Sunday as the date, as weekly reports often do.
    """
    date_expr = (
        f"date(ts) + {DAYS_PER_WEEK - 1} - weekday(ts)" if on_sundays else "date(ts)"
    )
    return forecast_steps(forecasts).withColumns(
        {
            "ds": F.expr(date_expr),
            "week_idx": F.col("step"),
            "month_idx": month_index(F.col("step")),
            "yhat": non_negative(F.col("yhat")),
        }
    )
