"""Weekly panels: long-format tables of ``unique_id``, ``ds`` and ``y``, with an optional ``network_id``.

``weekly_totals`` aggregates to one row per series and date. Series length is then bounded by the date
range rather than the input size, so each series can safely be filtered, gap-filled and split in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.calendar import DAYS_PER_WEEK, WEEKS_PER_MONTH
from lanewise.functions.cells import natural_sort_key
from lanewise.functions.numbers import is_finite
from lanewise.runtime import materialize, with_columns_evaluated_once

SPLITS = ("train", "val", "test")
ROW_ID = "_row_id"


@dataclass(frozen=True)
class SplitRule:
    """Minimum activity for a route to be forecast, and the lengths of the validation and test splits."""

    min_active_weeks: int = 32
    min_density: float = 0.5
    recent_weeks: int = 12
    min_recent_weeks: int = 4
    val_weeks: int = 4
    test_weeks: int = 4


def series_keys(df: DataFrame) -> list[str]:
    """Return the columns that identify a series."""
    return [name for name in ("network_id", "unique_id") if name in df.columns]


def filter_valid_rows(panel: DataFrame) -> DataFrame:
    """Keep the rows with a route, a date and a finite, non-negative volume."""
    return panel.filter("unique_id IS NOT NULL AND ds IS NOT NULL AND y >= 0").filter(
        is_finite(F.col("y"))
    )


def weekly_totals(panel: DataFrame) -> DataFrame:
    """Sum the valid rows by series and date, with the row count in ``n_rows``."""
    grouped = filter_valid_rows(panel).groupBy(*series_keys(panel), "ds")
    return grouped.agg(F.sum("y").alias("y"), F.count("*").alias("n_rows"))


def latest_date(panel: DataFrame) -> date | None:
    """Return the latest date among the panel's valid rows, or None if there are none."""
    return filter_valid_rows(panel).agg(F.max("ds")).first()[0]


def with_density(stats: DataFrame) -> DataFrame:
    """Add ``span_weeks``, from a series' first to last date, and ``density``, the active fraction of those weeks."""
    span = f"(datediff(last_ds, first_ds) DIV {DAYS_PER_WEEK} + 1)"
    return stats.selectExpr(
        "*", f"{span} AS span_weeks", f"active_weeks / {span} AS density"
    )


def _day(day: date | None) -> str:
    return f"DATE '{day}'" if day else "CAST(NULL AS date)"


def route_activity(
    weekly: DataFrame, as_of: date | None, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Return one row per series with its span, density and recent activity up to ``as_of``, and all its ``weeks``."""
    as_of_filter = f"FILTER (WHERE ds <= {_day(as_of)})"
    recent_start = f"{_day(as_of)} - {DAYS_PER_WEEK * (rule.recent_weeks - 1)}"
    stats = weekly.groupBy(*series_keys(weekly)).agg(
        F.expr(f"min(ds) {as_of_filter} AS first_ds"),
        F.expr(f"max(ds) {as_of_filter} AS last_ds"),
        F.expr(f"count(*) {as_of_filter} AS active_weeks"),
        F.expr(f"sum(y) {as_of_filter} AS total_volume_m3"),
        F.expr(
            f"count_if(ds BETWEEN {recent_start} AND {_day(as_of)}) AS recent_nonzero"
        ),
        F.expr("sort_array(collect_list(struct(ds, y))) AS weeks"),
    )
    return with_density(stats).selectExpr(
        "* EXCEPT (recent_nonzero)",
        "recent_nonzero",
        f"""active_weeks >= {rule.min_active_weeks} AND density >= {rule.min_density}D
            AND recent_nonzero >= {rule.min_recent_weeks} AS is_dense""",
    )


def fill_gaps(
    routes: DataFrame, end_date: date | None, fill_value: float = 0.0
) -> DataFrame:
    """Convert ``weeks`` to ``volumes``, with one value per week from ``first_ds`` through ``end_date``.

    Missing weeks get ``fill_value``, and dates off the weekly grid are dropped.
    """
    aligned_weeks = (
        f"filter(weeks, week -> datediff(week.ds, first_ds) % {DAYS_PER_WEEK} = 0)"
    )
    gap_end = f"coalesce(get(weeks, place + 1).ds - 1, {_day(end_date)})"
    padding = f"array_repeat({fill_value}D, int(datediff({gap_end}, week.ds) DIV {DAYS_PER_WEEK}))"
    volumes = F.expr(
        f"flatten(transform(weeks, (week, place) -> concat(array(week.y), {padding})))"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(routes, weeks=F.expr(aligned_weeks)),
        volumes=volumes,
    ).drop("weeks")


def split_by_date(
    routes: DataFrame, end_date: date | None, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Add the chronological split sizes ``n_train``, ``n_val`` and ``n_test``, with test ending at ``end_date``."""

    def weeks_before_holdout(holdout_weeks: int) -> str:
        holdout_start = f"{_day(end_date)} - {DAYS_PER_WEEK * (holdout_weeks - 1)}"
        return f"int(least(greatest(ceil(datediff({holdout_start}, first_ds) / {DAYS_PER_WEEK}), 0), size(volumes)))"

    return routes.selectExpr(
        "*",
        f"{weeks_before_holdout(rule.val_weeks + rule.test_weeks)} AS n_train",
        f"{weeks_before_holdout(rule.test_weeks)} - n_train AS n_val",
        "size(volumes) - n_train - n_val AS n_test",
    )


def build_dense_series(
    panel: DataFrame, rule: SplitRule = SplitRule(), as_of: date | None = None
) -> DataFrame:
    """Return one row per dense series that spans all three splits, with gap-filled ``volumes`` and split sizes.

    Density is measured on the whole panel by default. Pass an earlier ``as_of`` to avoid leakage from held-out weeks.
    """
    keys = series_keys(panel)
    end_date = latest_date(panel)
    # Shuffling plain rows is cheaper than shuffling many single-week lists from a partial aggregation.
    weekly = weekly_totals(panel).repartition(*keys)
    dense_routes = (
        route_activity(weekly, as_of or end_date, rule)
        .filter("is_dense")
        .select(*keys, "first_ds", "weeks")
    )
    series = split_by_date(fill_gaps(dense_routes, end_date), end_date, rule)
    return series.filter("least(n_train, n_val, n_test) > 0")


def _stack_splits(series: DataFrame) -> DataFrame:
    return series.selectExpr(
        *series_keys(series),
        "first_ds",
        """stack(3,
            'train', 0, slice(volumes, 1, n_train),
            'val', n_train, slice(volumes, n_train + 1, n_val),
            'test', n_train + n_val, slice(volumes, n_train + n_val + 1, n_test)) AS (split_name, before, volumes)""",
    )


def unpack_splits(series: DataFrame) -> DataFrame:
    """Explode the output of ``build_dense_series`` into a panel with a ``split_name`` column."""
    weeks = _stack_splits(series).selectExpr("*", "posexplode(volumes) AS (place, y)")
    date_expr = f"first_ds + {DAYS_PER_WEEK} * (before + place)"
    return weeks.selectExpr(
        *series_keys(series), f"{date_expr} AS ds", "y", "split_name"
    )


def split_without_gap_fill(
    panel: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Label all ``weekly_totals`` with a ``split_name`` using the ``split_by_date`` cutoffs, without filling gaps."""
    weeks_ago = f"datediff({_day(latest_date(panel))}, ds) / {DAYS_PER_WEEK}"
    split_expr = f"""CASE WHEN {weeks_ago} <= {rule.test_weeks - 1} THEN 'test'
        WHEN {weeks_ago} <= {rule.test_weeks + rule.val_weeks - 1} THEN 'val' ELSE 'train' END"""
    return weekly_totals(panel).selectExpr(
        *series_keys(panel), "ds", "y", f"{split_expr} AS split_name"
    )


def pack_splits(splits: DataFrame) -> DataFrame:
    """Aggregate a panel with a ``split_name`` column into one row per series, whose ``dates`` may have gaps.

    Invalid rows are dropped, and rows with the same series, split and date are summed.
    """
    keys = series_keys(splits)
    weekly = (
        filter_valid_rows(splits)
        .groupBy(*keys, "split_name", "ds")
        .agg(F.sum("y").alias("y"))
    )
    series = (
        weekly.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.expr("min(ds) AS first_ds"),
            F.expr(
                "sort_array(collect_list(struct(split_name = 'test', ds, y))) AS weeks"
            ),
            *(
                F.expr(f"int(count_if(split_name = '{name}')) AS n_{name}")
                for name in SPLITS
            ),
        )
    )
    return series.selectExpr(
        *keys,
        "first_ds",
        "weeks.y AS volumes",
        "n_train",
        "n_val",
        "n_test",
        "weeks.ds AS dates",
    )


def split_sizes(series: DataFrame) -> DataFrame:
    """Return the row count, series count and fraction of zero volumes for each split of ``build_dense_series``."""
    counts = _stack_splits(series).selectExpr(
        "split_name", "size(volumes) AS n", "size(array_remove(volumes, 0D)) AS used"
    )
    return counts.groupBy("split_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_series"),
        F.expr("sum(n - used) / sum(n) AS zero_ratio"),
    )


def sort_keys(df: DataFrame, *columns: str) -> list[Column]:
    """Return sort keys that order string columns by their parsed number or timestamp, and other columns natively."""
    typed_cols = [
        (F.col(f"`{name}`"), dict(df.dtypes)[name] == "string") for name in columns
    ]
    string_cols = [col for col, is_string in typed_cols if is_string]
    return [
        *(natural_sort_key(col) if is_string else col for col, is_string in typed_cols),
        *string_cols,
    ]


def split_by_position(
    panel: DataFrame,
    keys: Sequence[str],
    time_col: str,
    val_len: int = 1,
    test_len: int = 1,
) -> DataFrame:
    """Add a unique ``_row_id`` and a ``split_name`` based on position within each series. No rows are dropped.

    Each series keeps at least one train row, and short series lose test rows before validation rows. Ties
    in ``time_col`` are broken by the other columns, all ordered by ``sort_keys``. Each task shuffles only
    its last few rows per series for ranking, so a large series never has to fit in a single partition.
    """
    if val_len < 0 or test_len < 0:
        raise ValueError("val_len and test_len must not be negative")
    missing_columns = [name for name in (*keys, time_col) if name not in panel.columns]
    if missing_columns:
        raise ValueError(f"The panel lacks the columns {', '.join(missing_columns)}")
    order_by = [
        *sort_keys(
            panel,
            time_col,
            *(name for name in panel.columns if name not in (*keys, time_col)),
        ),
        F.col(ROW_ID),
    ]
    rows = materialize(panel.withColumn(ROW_ID, F.monotonically_increasing_id()))
    series_window = Window.partitionBy(*keys)
    reverse_rank = F.row_number().over(
        series_window.orderBy(*(key.desc_nulls_last() for key in order_by))
    )
    holdout = (
        rows.withColumn("_from_end", reverse_rank)
        .filter(f"_from_end <= {val_len + test_len + 1}")
        .withColumn(
            "_after_train", F.count("*").over(series_window) - F.col("_from_end")
        )
        .filter("_after_train > 0")
        .selectExpr(
            ROW_ID, f"if(_after_train <= {val_len}, 'val', 'test') AS split_name"
        )
    )
    return rows.join(holdout, ROW_ID, "left").fillna({"split_name": "train"})


def route_windows(series: DataFrame, future_weeks: int | None = None) -> DataFrame:
    """Convert the output of ``build_dense_series`` to windows, the input format for forecasters.

    For a backtest, the test weeks are the holdout. With ``future_weeks``, all weeks are context and
    the horizon extends beyond the panel. The seasonal period is a four-week month. Series from
    ``pack_splits`` keep their explicit dates as ``times``.
    """
    future_dates = f"transform(sequence(1, {future_weeks}), week -> element_at(dates, -1) + {DAYS_PER_WEEK} * week)"
    times_expr = f"CAST({f'dates || {future_dates}' if future_weeks else 'dates'} AS array<timestamp_ntz>) AS times"
    return series.selectExpr(
        *series_keys(series),
        *([times_expr] if "dates" in series.columns else []),
        "'weekly' AS freq",
        f"{WEEKS_PER_MONTH} AS season",
        f"{future_weeks or 'n_test'} AS horizon",
        "CAST(first_ds AS timestamp_ntz) AS start_ts",
        "0 AS context_offset",
        f"{'size(volumes)' if future_weeks else 'n_train + n_val'} AS context_len",
        "slice(volumes, 1, context_len) AS context_values",
        "slice(volumes, context_len + 1, size(volumes)) AS holdout_values",
    )


def rolling_windows(series: DataFrame, horizon: int) -> DataFrame:
    """Build rolling-origin windows from ``build_dense_series``, stepping back one month at a time from the series end.

    The context is all weeks up to the cutoff (at least a month), and the holdout is up to ``horizon`` weeks after it.
    """
    step = WEEKS_PER_MONTH
    eligible_series = series.filter(f"size(volumes) >= {2 * step}").drop(
        "n_train", "n_val", "n_test"
    )
    cutoffs = eligible_series.selectExpr(
        "*", f"explode(sequence(size(volumes) - {step}, {step}, -{step})) AS n_train"
    )
    windows = route_windows(
        cutoffs.selectExpr("*", "0 AS n_val", f"{horizon} AS n_test")
    )
    return windows.withColumn("holdout_values", F.slice("holdout_values", 1, horizon))
