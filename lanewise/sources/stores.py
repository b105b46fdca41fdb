"""Parquet tables written in atomic commits, for jobs that must recover from interruption.

Each commit (a ``Delivery``) writes a new folder and then a completion marker. Readers see only marked
folders, so an interrupted write is invisible and a retry is safe. Each store has a single writer.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.joins import Lookup, join_lookups
from lanewise.runtime import materialize, run_concurrently
from lanewise.sources import files
from lanewise.sources.csv_files import conform_to_schema
from lanewise.sources.sinks import partition_column_name, safe_folder_name

DELIVERY_NUMBER = "delivery_no"
# A table's keys hash to this many slots; each bucket covers a contiguous range of slots.
N_HASH_SLOTS = 1 << 14
_BUCKET_LAYOUT_FILE = "_buckets.json"

_log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    number: int
    label: str
    folder: str


def list_deliveries(spark: SparkSession, store: str) -> list[Delivery]:
    """List a store's committed deliveries, oldest first."""
    if not files.exists(spark, f"{store}/complete"):
        return []
    deliveries = []
    for marker in files.children(spark, f"{store}/complete"):
        number, _, label = marker.name.split("-", 2)
        deliveries.append(Delivery(int(number), label, f"{store}/{marker.name}"))
    return deliveries


@contextmanager
def new_delivery(spark: SparkSession, store: str, label: str) -> Iterator[Delivery]:
    """Yield the next delivery, and commit it if the block exits without an exception."""
    if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
        raise ValueError(
            f"A delivery label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    number = len(list_deliveries(spark, store)) + 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}-{label}"
    yield Delivery(number, label, f"{store}/{name}")
    files.write_bytes(spark, f"{store}/complete/{name}", b"")
    _log.info("Delivery %d (%s) of %s is complete", number, label, store)


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    if not folders:
        return conform_to_schema(spark.range(0).limit(0), StructType.fromDDL(schema))
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


class _Bucket(NamedTuple):
    """The hash slot range ``[start, end)``, with its live segment folders and their total size."""

    start: int = 0
    end: int = N_HASH_SLOTS
    segments: Sequence[str] = ()
    n_bytes: int = 0

    def divided(self, target_bytes: int) -> list[_Bucket]:
        """Split the slot range into enough empty buckets to hold about ``target_bytes`` each."""
        width = self.end - self.start
        n_parts = min(max(round(self.n_bytes / target_bytes), 1), width)
        return [
            _Bucket(*span)
            for span in pairwise(
                self.start + width * n // n_parts for n in range(n_parts + 1)
            )
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, where an upsert writes only the changed rows.

    The row with the highest ``precedence`` is current: by default, the most recently committed one.

    Rows are bucketed by a hash of the keys, or of ``bucket_by`` if set, so a lookup or merge touches
    only the relevant buckets. A bucket is compacted once it has ``snapshot_every`` segments, and
    is split when it grows well past ``bucket_bytes``. The latest delivery lists all live segments
    in ``_buckets.json``; any others can be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: str = DELIVERY_NUMBER
    bucket_by: Sequence[str] = ()

    snapshot_every = 16
    bucket_bytes = 1 << 28

    def has(self, label: str) -> bool:
        return any(
            delivery.label == label
            for delivery in list_deliveries(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.read_numbered().drop(DELIVERY_NUMBER)

    def read_numbered(self) -> DataFrame:
        """Read the current rows with the ``delivery_no`` that wrote each. Single-segment buckets need no shuffle."""
        buckets = self._buckets()
        compacted_df = self._stored(
            [bucket for bucket in buckets if len(bucket.segments) == 1]
        )
        to_merge = [bucket for bucket in buckets if len(bucket.segments) > 1]
        return (
            compacted_df.union(self._current(self._stored(to_merge)))
            if to_merge
            else compacted_df
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all of the key columns."""
        return self._current(self.versions_of(keys_df)).drop(DELIVERY_NUMBER)

    def versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all live row versions matching ``keys_df``. A full key has only a few, but a partial key may be skewed."""
        buckets, table_schema = self._buckets(), StructType.fromDDL(self.schema)
        keys_df = conform_to_schema(
            keys_df, StructType([table_schema[name] for name in keys_df.columns])
        )
        if len(buckets) > 1 and set(self.bucket_by or self.keys) <= set(
            keys_df.columns
        ):
            starts = {
                start
                for [start] in keys_df.select(self._bucket_of(buckets))
                .distinct()
                .collect()
            }
            buckets = [bucket for bucket in buckets if bucket.start in starts]
        versions = self._stored(buckets)
        lookup = Lookup(keys_df, keys_df.columns, "left_semi")
        return (
            versions.join(*lookup)
            if set(keys_df.columns) == set(self.keys)
            else join_lookups(versions, lookup)
        )

    def delivered(self, label: str) -> DataFrame:
        """Read the rows upserted by the committed delivery ``label``."""
        delivery = next(
            candidate
            for candidate in list_deliveries(self.spark, self.path)
            if candidate.label == label
        )
        return self._versions([f"{delivery.folder}/changes"]).drop(DELIVERY_NUMBER)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df`` (one row per key) as the delivery ``label``; a no-op if that label is already committed."""
        if self.has(label):
            return
        with new_delivery(self.spark, self.path, label) as delivery:
            df = conform_to_schema(df, StructType.fromDDL(self.schema)).withColumn(
                DELIVERY_NUMBER, F.lit(delivery.number)
            )
            buckets = self._written(df, self._buckets(), f"{delivery.folder}/changes")
            if to_compact := list(filter(self._is_due, buckets)):
                splits = [
                    split
                    for bucket in to_compact
                    for split in bucket.divided(self.bucket_bytes)
                ]
                compacted = self._written(
                    self._current(self._stored(to_compact)),
                    splits,
                    f"{delivery.folder}/compacted",
                )
                buckets = sorted([*filterfalse(self._is_due, buckets), *compacted])
            files.write_bytes(
                self.spark,
                f"{delivery.folder}/{_BUCKET_LAYOUT_FILE}",
                json.dumps(buckets).encode(),
            )

    def _is_due(self, bucket: _Bucket) -> bool:
        needs_split = (
            bucket.n_bytes > 2 * self.bucket_bytes and bucket.end - bucket.start > 1
        )
        return needs_split or len(bucket.segments) >= self.snapshot_every

    def _buckets(self) -> list[_Bucket]:
        """Load the latest bucket layout. If there is none, treat all deliveries as segments of a single bucket."""
        deliveries = list_deliveries(self.spark, self.path)
        if deliveries and files.exists(
            self.spark, layout_path := f"{deliveries[-1].folder}/{_BUCKET_LAYOUT_FILE}"
        ):
            return [
                _Bucket(*fields)
                for fields in json.loads(files.read_bytes(self.spark, layout_path))
            ]
        return [
            _Bucket(
                segments=[
                    delivery.folder.removeprefix(f"{self.path}/")
                    for delivery in deliveries
                ]
            )
        ]

    def _bucket_of(self, buckets: Sequence[_Bucket]) -> Column:
        """Return a column with the ``start`` of each row's bucket. ``buckets`` must be in ascending order."""
        if len(buckets) == 1:
            return F.lit(buckets[0].start)
        starts = [0] * N_HASH_SLOTS
        for start, end, *_ in buckets:
            starts[start:end] = [start] * (end - start)
        slot = F.pmod(
            F.xxhash64(*self.bucket_by or self.keys), F.lit(N_HASH_SLOTS)
        ).cast("int")
        return F.get(F.from_json(F.lit(json.dumps(starts)), "array<int>"), slot)

    def _written(
        self, df: DataFrame, buckets: Sequence[_Bucket], folder: str
    ) -> list[_Bucket]:
        """Write a new segment for each bucket that receives rows, and return the full updated bucket list."""
        bucketed_df = df.withColumn("by_slot", self._bucket_of(buckets))
        rebalanced_df = (
            bucketed_df.hint("rebalance", "by_slot")
            if len(buckets) > 1
            else bucketed_df
        )
        rebalanced_df.write.parquet(folder, partitionBy="by_slot")
        new_paths = {
            int(entry.name.partition("=")[2]): entry.path
            for entry in files.children(self.spark, folder)
        }

        def add_segment(bucket: _Bucket, segment: str) -> _Bucket:
            n_bytes = bucket.n_bytes + files.size_in_bytes(self.spark, segment)
            return bucket._replace(
                segments=[*bucket.segments, segment.removeprefix(f"{self.path}/")],
                n_bytes=n_bytes,
            )

        return [
            (
                add_segment(bucket, new_paths[bucket.start])
                if bucket.start in new_paths
                else bucket
            )
            for bucket in buckets
        ]

    def _stored(self, buckets: Sequence[_Bucket]) -> DataFrame:
        return self._versions(
            [
                f"{self.path}/{segment}"
                for bucket in buckets
                for segment in bucket.segments
            ]
        )

    def _versions(self, folders: Sequence[str]) -> DataFrame:
        return _read_folders(
            self.spark, folders, f"{self.schema}, {DELIVERY_NUMBER} int"
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(self.precedence))
        return (
            versions.withColumn("age", F.row_number().over(newest_first))
            .filter("age = 1")
            .drop("age")
        )


@dataclass(frozen=True)
class DatasetStore:
    """A store of results per benchmark dataset that tracks which datasets are complete."""

    spark: SparkSession
    path: str

    datasets_per_wave = 2_000
    most_waves = 32

    def datasets(self) -> DataFrame:
        """Return the names of the completed datasets."""
        return self.read("datasets", "dataset string")

    def pending(self, records: DataFrame) -> DataFrame:
        """Filter ``records`` to the datasets that are not stored yet."""
        if not list_deliveries(self.spark, self.path):
            return records
        return join_lookups(records, Lookup(self.datasets(), ["dataset"], "left_anti"))

    def fill(self, records: DataFrame, write: Callable[[DataFrame, str], None]) -> None:
        """Call ``write(records, folder)`` to write the result tables for all pending datasets.

        Large numbers of datasets are split into sequentially committed batches, so an interruption loses only one.
        Batching materializes the records once, so prune them to what ``write`` needs beforehand.
        """
        pending = self.pending(records)
        n_batches = min(
            math.ceil(
                pending.select("dataset").distinct().count() / self.datasets_per_wave
            ),
            self.most_waves,
        )
        batches = [pending] * n_batches
        if n_batches > 1:
            partitioned_df = materialize(
                pending.withColumn("wave", F.pmod(F.xxhash64("dataset"), n_batches)),
                ["wave"],
            )
            batches = [
                partitioned_df.filter(F.col("wave") == batch_id).drop("wave")
                for batch_id in range(n_batches)
            ]
        for batch_df in batches:
            with new_delivery(self.spark, self.path, "datasets") as delivery:
                write_names = partial(
                    batch_df.select("dataset").distinct().write.parquet,
                    f"{delivery.folder}/datasets",
                )
                run_concurrently(
                    self.spark, partial(write, batch_df, delivery.folder), write_names
                )

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a stored table across all datasets."""
        folders = [
            f"{delivery.folder}/{table}"
            for delivery in list_deliveries(self.spark, self.path)
        ]
        return _read_folders(self.spark, folders, schema)

    def read_dataset(self, table: str, schema: str, dataset: str) -> DataFrame:
        """Read one partition of a table partitioned by dataset, without scanning the others."""
        name = self.spark.range(1).select(safe_folder_name(F.lit(dataset))).first()[0]
        folders = (
            f"{delivery.folder}/{table}/{partition_column_name('dataset')}={name}"
            for delivery in list_deliveries(self.spark, self.path)
        )
        return _read_folders(
            self.spark,
            [path for path in folders if files.exists(self.spark, path)],
            schema,
        )
