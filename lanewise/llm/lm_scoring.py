"""Score documents under the context-mixing model, with a word-unigram model as a baseline.

The texts are hash-partitioned into chunks. A first pass sends each chunk's events to ``context_counts``,
and a second scores the chunk with the returned statistics. Whole-word counts are fetched the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.llm.bit_code import HuffmanCode
from lanewise.llm.byte_contexts import (
    Events,
    Pieces,
    byte_pairs,
    count_events,
    extract_events_and_pieces,
)
from lanewise.llm.context_counts import REQUEST_SCHEMA, CountExchange, EventStats
from lanewise.llm.context_mixing import compute_bits_per_text
from lanewise.llm.counting import aggregate_counts
from lanewise.llm.texts import TextBatch, group_sums
from lanewise.operators.ordering import repeat_rows
from lanewise.runtime import materialize

CHUNK_BYTES = 10 << 20
_PSEUDO_COUNT = 0.5
# Fixed per-row overhead, so that chunks of empty texts are bounded too.
_ROW_BYTES = 64
_METRICS_SCHEMA = "bits double, n_bytes bigint, n_words bigint, n_known bigint, log_counts double, novelty double"


def fit_huffman_code(texts: DataFrame) -> HuffmanCode:
    """Fit a Huffman code to a single-column DataFrame of texts. With no texts, every byte gets an 8-bit code."""

    def count_pairs(batch: TextBatch, counts: np.ndarray) -> None:
        counts += np.bincount(byte_pairs(batch), minlength=len(counts))

    return HuffmanCode.from_counts(aggregate_counts(texts, count_pairs, 1 << 16))


def _compute_word_stats(
    events: Events, stats: EventStats, pieces: Pieces
) -> list[np.ndarray]:
    """Return each text's word count, in-vocabulary word count, sum of log counts and sum of reciprocal counts."""
    last_events = pieces.events[0, pieces.bounds[1:] - 1]
    is_word = events.end_words[last_events] & (np.diff(pieces.bounds) > 0)
    counts = stats.word_counts[last_events] * is_word
    metrics = (
        is_word,
        counts > 0,
        np.log10(counts + _PSEUDO_COUNT) * is_word,
        (counts > 0) / counts.clip(min=1),
    )
    piece_ids = pieces.ids[1::2].astype(np.intp)
    bounds = pieces.text_bounds // 2
    return [
        group_sums(metric.take(piece_ids), bounds, np.result_type(metric, np.int64))
        for metric in metrics
    ]


def _sort_chunk(rows: pa.Table) -> tuple[pa.Table, TextBatch]:
    """Return a chunk's rows and texts sorted by length and then by text, so that every pass sees the same events."""
    sort_keys = pa.table(
        {"length": pc.binary_length(rows["text"]), "text": rows["text"]}
    )
    rows = rows.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    return rows.drop_columns("text"), TextBatch(rows["text"].combine_chunks())


def _compute_text_metrics(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Deduplicate the rows and replace ``text`` with the number of ``copies`` and the ``_METRICS_SCHEMA`` columns."""
    [n_bytes] = rows.selectExpr(
        f"coalesce(sum(octet_length(text)), 0) + {_ROW_BYTES} * count(*)"
    ).first()
    n_chunks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / chunk_bytes),
    )
    exchange = CountExchange(
        n_chunks, fit_huffman_code(rows.filter("trained_on").select("text"))
    )

    def build_requests(chunk: pa.Table) -> pa.Table:
        chunk, texts = _sort_chunk(chunk)
        weights = chunk["copies"].to_numpy() * chunk["trained_on"].to_numpy()
        return exchange.ask(chunk["stop"][0].as_py(), count_events(texts, weights))

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk, texts = _sort_chunk(chunk)
        events, order_pieces, word_pieces = extract_events_and_pieces(texts)
        stats = exchange.read(events, responses)
        bits = compute_bits_per_text(stats, order_pieces, word_pieces)
        word_stats = _compute_word_stats(events, stats, word_pieces)
        return pa.table(
            [*chunk.columns, bits, np.diff(texts.offsets), *word_stats], schema.names
        )

    partitioned = rows.withColumn(
        "stop", F.pmod(F.hash(*rows.columns), F.lit(n_chunks))
    ).repartitionById(n_chunks, "stop")
    deduped = partitioned.groupBy(*partitioned.columns).agg(
        F.count("*").alias("copies")
    )
    schema = StructType(
        [*deduped.drop("text").schema, *StructType.fromDDL(_METRICS_SCHEMA)]
    )
    chunks = deduped.groupBy("stop")
    responses = exchange.answer(chunks.applyInArrow(build_requests, REQUEST_SCHEMA))
    return chunks.cogroup(exchange.at_stops(responses)).applyInArrow(
        score_chunk, schema
    )


def score_language(
    docs: DataFrame,
    training: Column,
    key: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train both models on the rows where ``training`` is true, and score every row.

    Returns ``key``; ``trained_on``; the context-mixing model's ``log10_probability`` and ``bits_per_byte``;
    and the unigram model's ``n_tokens`` (words plus one end token), ``n_known``, ``train_tokens`` and
    ``unigram_log10_probability``, smoothed with a pseudo-count of 0.5 per token.

    Each task holds about ``chunk_bytes`` of full texts; this does not affect the scores. A null or empty
    text consists of only the end token. Duplicate rows are each counted and returned, other columns are
    ignored regardless of their names, and empty input returns no rows.
    """
    rows = docs.select(
        key, F.coalesce(text, F.lit("")), training.eqNullSafe(True)
    ).toDF("key", "text", "trained_on")
    metrics = materialize(_compute_text_metrics(rows, chunk_bytes))
    # Novelty sums to 1 over the occurrences of each word, so its total is the vocabulary size.
    total_exprs = (
        f"coalesce(sum(copies * {metric}), 0)" for metric in ("1", "n_words", "novelty")
    )
    n_end_tokens, n_words, vocab_size = map(
        round, metrics.filter("trained_on").selectExpr(*total_exprs).first()
    )
    log_total = math.log10(
        n_words + n_end_tokens + _PSEUDO_COUNT * (vocab_size + bool(n_end_tokens) + 1)
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + math.log10(n_end_tokens + _PSEUDO_COUNT)
    return repeat_rows(metrics, "copies", "copy_no").select(
        F.col("key").alias(key),
        "trained_on",
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        F.expr("bits / (n_bytes + 1) AS bits_per_byte"),
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("unigram_log10_probability"),
    )
