"""Sinusoidal encodings of calendar features and window positions."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.calendar import calendar_fields
from lanewise.functions.numbers import clamp

# Maps each encoded field to (period, number of octaves), in output order.
CYCLES = {
    "cal_minute": (60, 4),
    "cal_hour": (24, 6),
    "year_age": (10, 4),
    "cal_month": (12, 4),
    "cal_day": (31, 6),
    "day_of_week": (7, 4),
}


def cyclic_encoding(
    time: Column, latest_year: Column, include_time: bool = True
) -> Column:
    """Encode a timestamp's calendar fields as 56 sine and cosine features, or 36 without minute and hour.

    The year is encoded relative to ``latest_year`` so that models do not overfit to specific years.
    """
    fields = calendar_fields(time, include_time)
    fields["year_age"] = clamp(
        latest_year - fields["cal_year"], 0, CYCLES["year_age"][0]
    )
    return F.concat(
        *(
            F.get(_sin_cos_literal(*CYCLES[name]), fields[name])
            for name in CYCLES
            if name in fields
        )
    )


def build_sin_cos_table(period: int, octaves: int) -> list[list[float]]:
    """Build a lookup table with one row per value from 0 to ``period``: sines first, then cosines."""
    return [
        [
            func(math.pi / period * 2**octave * (value - 1))
            for func in (math.sin, math.cos)
            for octave in range(octaves)
        ]
        for value in range(period + 1)
    ]


def _sin_cos_literal(period: int, octaves: int) -> Column:
    return F.from_json(
        F.lit(json.dumps(build_sin_cos_table(period, octaves))), "array<array<double>>"
    )


def position_encoding(
    position: Column, width: int = 36, base: float = 10_000.0
) -> Column:
    """Encode a position as ``width`` interleaved sines and cosines with geometrically decreasing frequencies."""
    if width < 2 or width % 2:
        raise ValueError("width must be a positive even number")
    angles = [position * base ** (-dim / width) for dim in range(0, width, 2)]
    return F.array(*(func(angle) for angle in angles for func in (F.sin, F.cos)))
