"""Arithmetic on time series stored as array columns, oldest value first."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.numbers import is_finite


def positions(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``. Empty if ``count <= 0``, where ``sequence`` would count down."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def tail(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` values, or all values if there are fewer."""
    length = F.least(F.lit(count), F.size(values)).cast("int")
    return F.slice(values, F.size(values) - length + 1, length)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def mean(values: Column) -> Column:
    """Return the mean of the array, or null if it is empty."""
    return F.try_divide(total(values), F.size(values))


def all_finite(values: Column) -> Column:
    """Return true if no value is null, NaN or infinite; otherwise false or null.

    ``array_contains`` returns null if it finds a null but no match. Unlike a lambda, it uses codegen and is much faster.
    """
    non_finite_checks = [
        F.array_contains(values, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return F.greatest(*non_finite_checks) == F.lit(False)


def sorted_finite(values: Column) -> Column:
    """Drop null, NaN and infinite values and sort the rest in ascending order."""
    return F.sort_array(F.filter(values, is_finite))


def quantile_of_sorted(sorted_values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    rank = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(rank).cast("int"))
    upper = F.get(sorted_values, F.ceil(rank).cast("int"))
    fraction = rank - F.floor(rank)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def block_sums(values: Column, size: int) -> Column:
    """Sum blocks of ``size`` consecutive values, aligned to the array's end. An incomplete first block is dropped."""

    def sum_block(block_index: Column) -> Column:
        start = (F.size(values) % size + block_index * size).cast("int")
        return reduce(add, (F.get(values, start + offset) for offset in range(size)))

    return F.transform(positions(F.floor(F.size(values) / size)), sum_block)


def absolute_changes(values: Column, lag: Column | int) -> Column:
    """Return the absolute differences between values that are ``lag`` positions apart."""
    n_pairs = F.greatest(F.size(values) - lag, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, F.lit(lag) + 1, n_pairs),
        lambda lagged, current: F.abs(current - lagged),
    )


def segment_indices(starts: Column, length: Column) -> Column:
    """For each position below ``length``, count the ``starts`` (sorted ascending) at or before it.

    Concatenates one run of indices per segment, which takes linear time regardless of the number of starts.
    """
    edges = F.transform(
        starts,
        lambda start: F.greatest(F.least(F.ceil(start), length), F.lit(0)).cast("int"),
    )
    widths = F.zip_with(
        F.array_prepend(edges, 0),
        F.array_append(edges, length),
        lambda begin, end: end - begin,
    )
    return F.flatten(
        F.transform(widths, lambda width, segment: F.array_repeat(segment, width))
    )
