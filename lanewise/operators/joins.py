"""Skew-aware joins between a large table and lookup tables.

Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows compress
well. This module detects hot keys by row count and salts each in proportion to its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fraction of rows sampled to estimate key counts, and the minimum row count for a key to be worth salting.
SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_ROWS = 5_000
# Maximum size of a salt bucket, as a fraction of the table and as a fraction of one task's rows.
_PART_OF_TABLE, _PART_OF_TASK = 1e-3, 0.25
_SKETCH_ITEMS_LIMIT = 1_000_000


class Lookup(NamedTuple):
    """A lookup table for an inner join or any left join. The join ``keys`` must have the same types on both sides."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"

    @property
    def fingerprint(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"


def join_lookups(
    rows: DataFrame, *lookups: Lookup, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to each lookup in order, salting hot keys to distribute them across tasks.

    Detecting hot keys takes one extra scan of the key columns; pass ``keys_like`` to scan a cheaper
    DataFrame instead. It affects only the partitioning, never the join result.
    """
    joined = rows
    for lookup, salt_counts in zip(
        lookups, _compute_salt_counts(rows if keys_like is None else keys_like, lookups)
    ):
        if salt_counts:
            joined = _salted_join(joined, lookup, salt_counts)
        else:
            joined = joined.join(lookup.table, list(lookup.keys), lookup.how)
    return joined


def _compute_salt_counts(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, int]]:
    """Return, for each lookup, a map from key hash to salt count for the keys that exceed one bucket."""
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        round(max(1 / _PART_OF_TABLE, n_tasks / _PART_OF_TASK)),
        _SKETCH_ITEMS_LIMIT // 4,
    )
    top_k_exprs = (
        f"filter(approx_top_k({lookup.fingerprint}, {n_buckets}, {4 * n_buckets}), "
        f"key -> key.count >= {MIN_HOT_KEY_ROWS * SAMPLE_FRACTION})"
        for lookup in lookups
    )
    n_sampled, *top_keys_per_lookup = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr("count(*)", *top_k_exprs)
        .first()
    )
    return [
        {
            key: math.ceil(count * n_buckets / n_sampled)
            for key, count in top_keys
            if count * n_buckets > n_sampled
        }
        for top_keys in top_keys_per_lookup
    ]


def _salted_join(
    rows: DataFrame, lookup: Lookup, salt_counts: dict[int, int]
) -> DataFrame:
    """Join on salted keys, assigning each hot-key row one salt and replicating its lookup rows for every salt.

    The salt hashes the row's values and partition ID, which spreads duplicate rows and is reproducible
    on retry. The broadcast table of hot keys has fewer rows than there are buckets.
    """
    salt_table = pa.table(
        {
            "hot_key": pa.array(salt_counts, pa.int64()),
            "n_salts": pa.array(salt_counts.values(), pa.int32()),
        }
    )
    hot_keys = F.broadcast(rows.sparkSession.createDataFrame(salt_table))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            hot_keys, F.expr(f"{lookup.fingerprint} = hot_key"), "left"
        )
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS salt").drop(
            *hot_keys.columns
        )

    salted_rows = with_salt(
        rows, "nvl2(n_salts, pmod(hash(spark_partition_id(), *), n_salts), 0)"
    )
    replicated_lookup = with_salt(
        lookup.table, "explode(sequence(0, coalesce(n_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*lookup.keys, "salt"], lookup.how).drop(
        "salt"
    )
