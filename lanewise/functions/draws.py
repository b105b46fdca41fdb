"""Deterministic random sampling based on a seed and each row's keys.

``rand()`` depends on partitioning, so a task retry or reordered input can change its values. Hashing
the keys makes results reproducible across runs and clusters.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arrays import positions

DEFAULT_SEED = 42
_BITS = 52


class Draws:
    """Hash-based random generator for rows identified by ``keys``. Each ``name`` selects an independent stream."""

    def __init__(self, seed: int, *keys: str | Column) -> None:
        self._seed = seed
        self._keys = keys

    def at(self, *keys: str | Column) -> Draws:
        """Derive a generator with additional keys, such as a position within the row's series."""
        return Draws(self._seed, *self._keys, *keys)

    def ticket(self, name: str) -> Column:
        """Return a pseudorandom 64-bit hash, usable as a sort key for random ordering."""
        return F.xxhash64(
            F.lit(zlib.crc32(f"{self._seed}:{name}".encode())), *self._keys
        )

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.ticket(name), 64 - _BITS) + 0.5) / float(
            1 << _BITS
        )

    def uniform(self, name: str, low: Column | float, high: Column | float) -> Column:
        return self.unit(name) * (high - low) + low

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return (F.floor(self.unit(name) * (high - low + 1)) + low).cast("int")

    def chance(self, name: str, probability: Column | float) -> Column:
        return self.unit(name) < probability

    def choice(self, name: str, probs: Mapping[object, float]) -> Column:
        """Sample a key of ``probs``, whose values must sum to 1. Tuple keys are returned as arrays."""
        sample = self.unit(name)
        options = [
            F.lit(list(option) if isinstance(option, tuple) else option)
            for option in probs
        ]
        cases = [
            F.when(sample < cutoff, option)
            for option, cutoff in zip(options[:-1], accumulate(probs.values()))
        ]
        return F.coalesce(*cases, options[-1])

    def weibull(self, name: str, shape: Column) -> Column:
        """Sample from a Weibull distribution with the given shape and a median of 1."""
        return F.pow(-F.log2(self.unit(name)), 1 / shape)

    def subset(self, name: str, sample_size: Column, population: Column) -> Column:
        """Sample ``sample_size`` indices below ``population`` uniformly without replacement, sorted ascending.

        Each index is packed into the low bits of its random sort key, since plain integers sort fastest.
        """
        sort_keys = F.transform(
            positions(population),
            lambda i: F.shiftleft(self.at(i).ticket(name), 32) + i,
        )
        sampled_indices = F.transform(
            F.slice(F.sort_array(sort_keys), 1, sample_size),
            lambda key: F.pmod(key, 1 << 32).cast("int"),
        )
        return F.when(sample_size > 0, F.sort_array(sampled_indices)).otherwise(
            F.array()
        )
