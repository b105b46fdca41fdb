"""Floating-point helpers that treat NaN and infinite values as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Relies on infinity times 0 being NaN. The expression is branchless so that Spark can evaluate an
    expensive ``value`` only once.
    """
    return F.nanvl(value + value * 0, F.lit(None))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def non_negative(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def percent_difference(value: Column, baseline: Column) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if ``baseline`` is 0."""
    return F.try_divide(100 * (value - baseline), baseline)
