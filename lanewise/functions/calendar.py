"""Date and time helpers for regular time series.

Timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Step size of each frequency, and its main seasonal period in steps where it has one.
MINUTES_PER_STEP = {"minute": 1, "hourly": 60, "daily": 1440, "weekly": 10080}
MONTHS_PER_STEP = {"monthly": 1, "quarterly": 3, "yearly": 12}
STEPS_PER_SEASON = {"hourly": 24, "daily": 7, "monthly": 12, "quarterly": 4}

DAYS_PER_WEEK = 7
WEEKS_PER_MONTH = 4


def time_at(start: Column, freq: Column, position: Column) -> Column:
    """Return the timestamp ``position`` steps after ``start``.

    The offset is added in one operation to avoid month-end drift: 31 January is followed by the
    last day of February and then by 31 March.
    """
    steps = position.cast("bigint")
    return F.coalesce(
        F.timestamp_add(
            "MINUTE", steps * lookup_by_frequency(MINUTES_PER_STEP, freq), start
        ),
        F.timestamp_add(
            "MONTH", steps * lookup_by_frequency(MONTHS_PER_STEP, freq), start
        ),
    )


def season_length(freq: Column) -> Column:
    """Return the frequency's main seasonal period in steps, or 1 if it has none."""
    return F.coalesce(lookup_by_frequency(STEPS_PER_SEASON, freq), F.lit(1))


def week_start(time: Column) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(time.cast("date"), "week")


def add_weeks(date: Column, weeks: Column | int) -> Column:
    return F.date_add(date, weeks * DAYS_PER_WEEK)


def month_index(week_index: Column) -> Column:
    """Map a 1-based week index to a 1-based planning month (four weeks, not a calendar month)."""
    return F.ceil(week_index / WEEKS_PER_MONTH).cast("int")


def calendar_fields(time: Column, include_time: bool = True) -> dict[str, Column]:
    """Return calendar features for forecasting models, keyed by column name. Monday is day 1 of the week."""
    date = time.cast("date")
    fields = {
        "cal_year": F.year(date),
        "cal_month": F.month(date),
        "cal_day": F.dayofmonth(date),
        "day_of_week": F.weekday(date) + 1,
        "day_of_year": F.dayofyear(date),
    }
    if include_time:
        fields |= {"cal_hour": F.hour(time), "cal_minute": F.minute(time)}
    return fields


def lookup_by_frequency(mapping: Mapping[str, float], freq: Column) -> Column:
    """Look up each row's frequency in ``mapping``, returning null if it is not found."""
    entries = (
        f"'{name}', {value!r}{'D' if isinstance(value, float) else ''}"
        for name, value in mapping.items()
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), freq)
