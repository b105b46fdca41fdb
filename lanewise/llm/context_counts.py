"""Aggregate exact event counts across a corpus and return them as log-odds to each text chunk.

Each chunk sends its events and local counts to shards partitioned by context. A shard sums the counts
and responds with each event's corpus-wide log-odds. There are as many shards as chunks, so the model
scales with the corpus and is never collected or broadcast.

With more than ``FAN_OUT`` chunks, events are routed through intermediate nodes that aggregate requests
and scatter the responses (the sparse all-reduce of Zhao and Canny, ICPP 2014). The ``stop`` column holds
the destination node ID. Each node's fan-in and fan-out are capped at ``FAN_OUT``, so no context becomes
a hot key and the row count grows only with corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lanewise.llm.bit_code import HuffmanCode
from lanewise.llm.bundles import pack, unpack
from lanewise.llm.byte_contexts import ORDERS, Events, run_bounds
from lanewise.llm.texts import GOLDEN_RATIO_64, counts_to_offsets, concat_ranges

FAN_OUT = 1024
LOGIT_UNIT = 1 / 12
# A binary decision's gate index is the number of these thresholds reached by its count in the word context.
GATE_COUNTS = (3, 15, 63, 255, 1023)
REQUEST_SCHEMA = "stop int, sender int, contexts binary, events binary"
_RESPONSE_SCHEMA = "stop int, sender int, cells binary, word_counts binary"
_PRIOR_COUNT = 0.3


class EventStats(NamedTuple):
    """Corpus-wide statistics for a set of events. ``word_counts`` holds the word frequency for word-ending events.

    Event ``e`` has ``lengths[e]`` entries in ``cells``, one per binary decision, starting at ``starts[e]``.
    The low byte is the quantised logit of the branch taken. For word contexts, the high byte is the gate
    index plus 1, negated for branch 0.
    """

    starts: np.ndarray
    lengths: np.ndarray
    cells: np.ndarray
    word_counts: np.ndarray

    def cells_of(self, events: np.ndarray) -> np.ndarray:
        return self.cells.take(
            concat_ranges(self.starts.take(events), self.lengths.take(events))
        )


def _pack_events(
    contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray
) -> tuple[bytes, bytes]:
    """Serialise events as two blobs: run-length and delta-encoded contexts, and symbols with their counts."""
    bounds = run_bounds(contexts)
    return pack(
        np.diff(contexts[bounds[:-1]], prepend=np.uint64(0)), np.diff(bounds)
    ), pack(symbols, counts)


class _MergedRequests:
    """One node's requests, aggregated into distinct ``events`` in an order that is deterministic across retries."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests.sort_by("sender")
        self.stop = requests["stop"][0].as_py()
        (deltas, run_lengths), offsets = unpack(
            self._requests["contexts"], [np.uint64, np.int64]
        )
        (symbols, counts), self._bounds = unpack(
            self._requests["events"], [np.uint8, np.int64]
        )
        decoded_contexts = np.concatenate(
            [part.cumsum() for part in np.split(deltas, offsets[1:-1])]
        )
        context_ids, contexts = pd.factorize(decoded_contexts, size_hint=1 << 16)
        self._asked, keys = pd.factorize(
            context_ids.repeat(run_lengths) << 8 | symbols, size_hint=1 << 16
        )
        self._context_ids = keys >> 8
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, self._asked, counts)
        self.events = Events(contexts[self._context_ids], keys.astype(np.uint8), totals)

    def odds(self, code: HuffmanCode) -> EventStats:
        """Compute log-odds, gates and word counts, assuming this node holds every event of its contexts."""
        events = self.events
        lengths = code.lengths.take(self.events.pairs)
        bounds = counts_to_offsets(lengths)
        branches = code.branches_of(events.pairs).astype(np.int64)
        # For each context, allocate slots for both branches of every Huffman node up to the last one it visits.
        n_slots = np.zeros(len(lengths), np.int64)
        np.maximum.at(n_slots, self._context_ids, (branches[bounds[1:] - 1] | 1) + 1)
        slots = counts_to_offsets(n_slots)[self._context_ids].repeat(lengths) + branches
        branch_counts = np.bincount(slots, events.counts.repeat(lengths), n_slots.sum())
        n_taken = branch_counts[slots]
        n_sibling = branch_counts[slots ^ 1]
        logits = (
            (np.log((n_taken + _PRIOR_COUNT) / (n_sibling + _PRIOR_COUNT)) / LOGIT_UNIT)
            .round()
            .clip(-127, 127)
        )
        gates = (np.digitize(n_taken + n_sibling, GATE_COUNTS) + 1) * (
            2 * (branches & 1) - 1
        )
        gates *= np.isin(events.contexts.astype(np.uint8), ORDERS, invert=True).repeat(
            lengths
        )
        cells = np.column_stack([logits, gates]).astype(np.int8).view(np.uint16).ravel()
        word_counts = np.bincount(self._context_ids, events.counts * events.end_words)[
            self._context_ids
        ]
        return EventStats(
            bounds[:-1], lengths, cells, word_counts.astype(np.int64) * events.end_words
        )

    def replies(self, stats: EventStats) -> pa.Table:
        """Build one response row per sender, with its event statistics in request order."""
        ids_by_sender = np.split(self._asked, self._bounds[1:-1])
        return pa.table(
            {
                "stop": self._requests["sender"],
                "sender": self._requests["stop"],
                "cells": [
                    pack(stats.cells_of(event_ids)) for event_ids in ids_by_sender
                ],
                "word_counts": [
                    pack(stats.word_counts.take(event_ids))
                    for event_ids in ids_by_sender
                ],
            }
        )


@dataclass(frozen=True)
class CountExchange:
    """Sparse all-reduce between ``n_chunks`` text chunks, numbered from 0, and the same number of shards."""

    n_chunks: int
    code: HuffmanCode

    def at_stops(self, df: DataFrame, n_partitions: int | None = None) -> GroupedData:
        """Repartition and group by ``stop``, so each destination node runs in its own task."""
        return df.repartitionById(n_partitions or self.n_chunks, "stop").groupBy("stop")

    def ask(self, sender: int, events: Events, hop: int = 0) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows that report a sender's event counts and request their statistics."""
        span, (groups, group_indices) = self._spans[hop], self._dealt(events, hop)
        context_blobs, event_blobs = zip(
            *(
                _pack_events(*(field.take(idx) for field in events))
                for idx in group_indices
            )
        )
        targets, senders = (
            pa.array(ids, pa.int32())
            for ids in (groups * span + sender % span, [sender] * len(groups))
        )
        return pa.table(
            {
                "stop": targets,
                "sender": senders,
                "contexts": context_blobs,
                "events": event_blobs,
            }
        )

    def answer(self, requests_df: DataFrame, hop: int = 0) -> DataFrame:
        """Compute responses to all requests built by ``ask``. Each response's ``stop`` is the original sender."""
        span = self._spans[hop]
        n_partitions = math.ceil(self.n_chunks / span) * span
        grouped = self.at_stops(requests_df, n_partitions)

        def build_responses(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests)
            return merged.replies(merged.odds(self.code))

        def forward_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests)
            return self.ask(merged.stop, merged.events, hop + 1)

        def scatter_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests)
            return merged.replies(self.read(merged.events, responses, hop + 1))

        if span == 1:
            return grouped.applyInArrow(build_responses, _RESPONSE_SCHEMA)
        responses_df = self.answer(
            grouped.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        return grouped.cogroup(self.at_stops(responses_df, n_partitions)).applyInArrow(
            scatter_responses, _RESPONSE_SCHEMA
        )

    def read(self, events: Events, responses: pa.Table, hop: int = 0) -> EventStats:
        """Decode all of a sender's responses into statistics aligned with the ``events`` it requested."""
        order = np.concatenate(self._dealt(events, hop)[1])
        responses = responses.sort_by("sender")
        [cells], _ = unpack(responses["cells"], [np.uint16])
        lengths = self.code.lengths.take(events.pairs)
        starts = np.empty_like(order)
        word_counts = np.empty_like(order)
        starts[order] = counts_to_offsets(lengths.take(order))[:-1]
        [word_counts[order]], _ = unpack(responses["word_counts"], [np.int64])
        return EventStats(starts, lengths, cells, word_counts)

    @property
    def _spans(self) -> list[int]:
        """Number of shards served by one node at each hop."""
        n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= self.n_chunks)
        radix = next(radix for radix in count(1) if radix**n_hops >= self.n_chunks)
        return [radix**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def _dealt(self, events: Events, hop: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hash-partition events by context for a hop, returning sorted shard group IDs and each group's event indices.

        The sort key packs the group, the context's high bits and the event index, so a single sort also
        clusters similar contexts for better compression.
        """
        shards = (
            (events.contexts ^ events.contexts >> 32) * GOLDEN_RATIO_64 >> 32
        ) * np.uint64(self.n_chunks) >> 32
        groups = shards // self._spans[hop]
        group_bits = FAN_OUT.bit_length()
        min_group = groups.min()
        index_mask = np.uint64((1 << len(groups).bit_length()) - 1)
        keys = (
            groups - min_group
        ) << 64 - group_bits | events.contexts >> group_bits & ~index_mask
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        order = (keys & index_mask).view(np.int64)
        starts = run_bounds(keys >> 64 - group_bits)[:-1]
        return groups[order[starts]].astype(np.int64), np.split(order, starts[1:])
