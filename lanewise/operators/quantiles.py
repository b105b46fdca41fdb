"""Exact, interpolated quantiles of columns that are too large for one task's memory.

Spark's ``percentile`` collects every distinct value in one buffer. This module first brackets the
quantile with a sketch, then clamps values to the bracket's bounds. Clamping preserves ranks, so the
result stays exact while the buffer holds only values within the bracket, and the column is never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import clamp

SKETCH_ACCURACY = 10_000
# Margin on each side of the quantile, in multiples of the sketch's rank error.
_RANK_ERROR_MARGIN = 3
# Stop narrowing a bracket once it contains at most this many values per unit of accuracy.
_BUFFER = 20


@dataclass
class _Bracket:
    """An open interval containing a quantile; ``share`` is the quantile's relative rank within it."""

    column: str
    probability: float
    share: float
    low: float = -math.inf
    high: float = math.inf

    @property
    def is_narrowed(self) -> bool:
        return (self.low, self.high) != (-math.inf, math.inf)

    def interior(self) -> Column:
        value = F.col(self.column)
        return (
            F.when((value > self.low) & (value < self.high), value)
            if self.is_narrowed
            else value
        )

    def quantile(self) -> Column:
        value = (
            clamp(F.col(self.column), self.low, self.high)
            if self.is_narrowed
            else self.column
        )
        return F.percentile(value, self.probability)


def _probability_bounds(prob: float, accuracy: int) -> list[float]:
    return [
        max(prob - _RANK_ERROR_MARGIN / accuracy, 0.0),
        min(prob + _RANK_ERROR_MARGIN / accuracy, 1.0),
    ]


def exact_quantiles(
    df: DataFrame,
    specs: Mapping[str, tuple[str, float]],
    *extra_aggs: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row with a quantile per entry of ``specs``, which maps a name to (column, probability).

    Nulls are ignored, and ``extra_aggs`` are included in the result. The sketches are computed eagerly
    in a shared scan. Each pass narrows a bracket about 1000x, so a trillion values need three passes.
    """
    brackets = {
        name: _Bracket(column, prob, prob) for name, (column, prob) in specs.items()
    }
    pending = list(brackets.values())
    while pending := _narrow_brackets(df, pending, accuracy):
        _locate_quantiles(df, pending)
    return df.agg(
        *extra_aggs,
        *(bracket.quantile().alias(name) for name, bracket in brackets.items()),
    )


def _narrow_brackets(
    df: DataFrame, brackets: list[_Bracket], accuracy: int
) -> list[_Bracket]:
    """Narrow each bracket in place using a sketch of its values; return those that are still too wide."""
    sketches = []
    for bracket in brackets:
        interior = bracket.interior()
        prob_bounds = _probability_bounds(bracket.share, accuracy)
        sketches.append(
            F.struct(
                F.count(interior), F.percentile_approx(interior, prob_bounds, accuracy)
            )
        )
    pending = []
    for bracket, (n_inside, value_bounds) in zip(brackets, df.agg(*sketches).first()):
        if n_inside <= 2 * accuracy:
            continue
        lower_prob, upper_prob = _probability_bounds(bracket.share, accuracy)
        bracket.low = value_bounds[0] if lower_prob > 0 else bracket.low
        bracket.high = value_bounds[1] if upper_prob < 1 else bracket.high
        if n_inside * 2 * (_RANK_ERROR_MARGIN + 1) / accuracy > _BUFFER * accuracy:
            pending.append(bracket)
    return pending


def _locate_quantiles(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Update each quantile's relative rank by counting the values below and inside its bracket."""
    counts = [
        F.struct(
            F.count(bracket.column),
            F.count_if(F.col(bracket.column) <= bracket.low),
            F.count(bracket.interior()),
        )
        for bracket in brackets
    ]
    for bracket, (n_values, n_below, n_inside) in zip(
        brackets, df.agg(*counts).first()
    ):
        rank = (n_values - 1) * bracket.probability
        bracket.share = min(max((rank - n_below) / max(n_inside, 1), 0.0), 1.0)


def medians(df: DataFrame, columns: Sequence[str], default: float) -> dict[str, float]:
    """Return the exact median of each column, or ``default`` if it has no non-null values."""
    row = exact_quantiles(df, {column: (column, 0.5) for column in columns}).first()
    return {
        column: default if row[column] is None else row[column] for column in columns
    }


def grouped_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probability: float,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each group's ``n_values`` and exact ``quantile``; scales to billions of values per group."""
    brackets = df.groupBy(*keys).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(
            column, _probability_bounds(probability, accuracy), accuracy
        ).alias("ends"),
    )
    value, bounds = F.col(column), F.col("ends")
    clamped = F.when(
        F.col("n_values") > 2 * accuracy, clamp(value, bounds[0], bounds[1])
    ).otherwise(value)
    # Salt the join key with a row hash to distribute a skewed group across tasks.
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumn("salt", F.pmod(F.hash(*df.columns), n_salts))
        .join(
            brackets.withColumn("salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")),
            [*keys, "salt"],
        )
        .groupBy(*keys, "n_values")
        .agg(F.percentile(clamped, probability).alias("quantile"))
    )
