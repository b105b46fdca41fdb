"""Tests that the context-mixing model is a probability distribution and the unigram model matches reference counts."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.llm import byte_contexts, context_counts, context_mixing, queries
from lanewise.llm.bit_code import HuffmanCode
from lanewise.llm.lm_scoring import CHUNK_BYTES, score_language
from lanewise.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    by_id,
    documents,
    make_doc_rows,
    prose,
    words_of,
)
from tests.llm.folders import write_corpus
from tests.support import collect_sorted_rows

CORPUS = [prose(seed, 300) for seed in range(200)]


@cache
def code_of(*corpus):
    return HuffmanCode.from_counts(
        np.bincount(
            byte_contexts.byte_pairs(TextBatch(pa.array(corpus))), minlength=1 << 16
        )
    )


def compute_text_bits(corpus, *texts):
    """Return each text's code length in bits under a model trained on `corpus`, using one chunk and no Spark."""
    chunk = TextBatch(pa.array([*texts, *corpus], pa.binary()))
    exchange = context_counts.CountExchange(1, code_of(*corpus))
    weights = np.repeat([0, 1], [len(texts), len(corpus)])
    shard = context_counts._MergedRequests(
        exchange.ask(0, byte_contexts.count_events(chunk, weights))
    )
    events, *pieces = byte_contexts.extract_events_and_pieces(chunk)
    odds = exchange.read(events, shard.replies(shard.odds(exchange.code)))
    return context_mixing.compute_bits_per_text(odds, *pieces)[: len(texts)]


def test_in_distribution_text_has_lowest_bits_per_byte():
    unseen = prose(999, 300)
    texts = unseen, unseen[::-1], unseen.encode().hex()[: len(unseen)]
    prose_bpb, reversed_bpb, hex_bpb = compute_text_bits(CORPUS, *texts) / len(unseen)
    assert prose_bpb < 2.2 and 2 * prose_bpb < min(reversed_bpb, hex_bpb)


def test_text_probabilities_sum_to_one():
    corpus = ["", "a", "b", "ab"] * 3000
    short_texts = [
        b"",
        *(bytes([byte]) for byte in range(255)),
        *(b"a" + bytes([byte]) for byte in range(255)),
    ]
    assert (
        0.98
        < (
            2 ** -compute_text_bits(corpus, *{text.lower() for text in short_texts})
        ).sum()
        < 1.0001
    )


def test_online_learning_reduces_bits_within_a_text(monkeypatch):
    reversed_text = prose(1, 2000)[::-1]
    adapted_bits = compute_text_bits(CORPUS, reversed_text)
    monkeypatch.setattr(context_mixing, "_STEP_SIZE", 0.0)
    assert adapted_bits < 0.8 * compute_text_bits(CORPUS, reversed_text)


def test_score_is_independent_of_other_texts():
    texts = [prose(seed, 7 * seed**2) for seed in range(20)]
    assert compute_text_bits(CORPUS, *texts).tolist() == [
        compute_text_bits(CORPUS, text.upper())[0] for text in texts
    ]


def test_relays_preserve_scores_and_bound_request_rows_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "FAN_OUT", 3)
    texts = [
        *CORPUS,
        *(prose(seed, 300) for seed in range(195, 205)),
        prose(1)[::-1],
        "中文",
        "",
        None,
    ]
    docs = documents(spark, make_doc_rows(texts) + make_doc_rows(texts)[200:])
    scores = score_language(docs, F.col("doc_id") < 200, chunk_bytes=25_000).filter(
        "NOT trained_on"
    )
    expected = enumerate(
        (compute_text_bits(CORPUS, *texts[200:]) * -math.log10(2)).tolist(), start=200
    )
    assert collect_sorted_rows(scores, "doc_id", "log10_probability") == sorted(
        [*expected] * 2
    )
    events = byte_contexts.count_events(
        TextBatch(pa.array(CORPUS)), np.ones(len(CORPUS), int)
    )
    assert (
        len(context_counts.CountExchange(1_000_000, code_of(*CORPUS)).ask(7, events))
        <= 3
    )


def reference_decisions(code, text):
    """Yield the five contexts and the Huffman branch for each binary decision in `text`, byte by byte."""
    data = b"\xff" + text.encode().lower() + b"\xff"
    for pos in range(1, len(data)):
        word = re.search(rb"[^\s\xff]*.\Z", data[max(pos - 99, 0) : pos], re.DOTALL)[0]
        contexts = [
            *((order, data[max(pos - order, 0) : pos]) for order in (1, 2, 3, 4)),
            ("word", word),
        ]
        pair = 256 * data[pos - 1] + data[pos]
        yield from (
            (contexts, branch)
            for branch in code.branches[code.starts[pair] :][
                : code.lengths[pair]
            ].tolist()
        )


def reference_bits(counts, decisions):
    """Return total bits, mixing, refining and learning per decision. Mixer weights and map cells share one vector."""
    params = np.append(context_mixing._INITIAL_WEIGHTS, np.zeros(24))
    squared_grad_sum = np.full(len(params), 200.0)
    gradient = np.zeros(len(params))
    bits = 0.0
    for step, (contexts, branch) in enumerate(decisions, start=1):
        bit_counts = [
            (counts[context, branch | 1], counts[context, branch & ~1])
            for context in contexts
        ]
        logits = (
            np.clip(
                [
                    round(12 * math.log((ones + 0.3) / (zeros + 0.3)))
                    for ones, zeros in bit_counts
                ],
                -127,
                127,
            )
            / 12
        )
        weight_set = sum(
            sum(bit_counts[-1]) >= count for count in (3, 15, 63, 255, 1023)
        )
        weight_slice = slice(5 * weight_set, 5 * weight_set + 5)
        mixed_logit = params[weight_slice] @ logits
        cell = 30 + int(min(max(mixed_logit + 12, 0), 23))
        error = branch % 2 - 1 / (1 + math.exp(-mixed_logit - params[cell]))
        bits -= math.log2(1 - abs(error))
        gradient[weight_slice] += error * logits
        gradient[cell] += error
        if step % 512 == 0:
            squared_grad_sum += gradient**2
            params = params + 0.08 * gradient / np.sqrt(squared_grad_sum)
            gradient = 0 * gradient
    return bits


def test_scores_match_bitwise_reference_model():
    corpus = [*CORPUS[:60], *["internationalise internationally \0an"] * 3]
    code = code_of(*corpus)
    train_decisions = (
        decision for text in corpus for decision in reference_decisions(code, text)
    )
    counts = Counter(
        (context, branch)
        for contexts, branch in train_decisions
        for context in contexts
    )
    texts = [
        prose(999, 400),
        prose(999)[::-1].title(),
        "中文 \n\tan  anba",
        "internationalism \0an",
        "a",
        "",
    ]
    expected = [
        reference_bits(counts, reference_decisions(code, text)) for text in texts
    ]
    assert compute_text_bits(corpus, *texts) == pytest.approx(expected, rel=1e-4)


def test_context_includes_previous_word_and_long_word_prefix():
    infixes = [b"nation ", b"internationalisation"]
    seen = [
        first + infix + last
        for infix in infixes
        for first, last in ((b"a", b"x"), (b"b", b"y"))
    ]
    swapped = [
        first + infix + last
        for infix in infixes
        for first, last in ((b"a", b"y"), (b"b", b"x"))
    ]
    assert (
        compute_text_bits(seen * 200, *swapped)
        > compute_text_bits(seen * 200, *seen) + 3
    ).all()


@pytest.mark.parametrize("chunk_bytes", [100_000, CHUNK_BYTES])
def test_unigram_statistics_are_exact_regardless_of_chunk_size(spark, chunk_bytes):
    rows = [
        *make_doc_rows(
            [f"{prose(seed)} Only{seed} ÉÉ éé".title() for seed in range(40)]
        ),
        *EDGE_CASE_DOCS,
    ]
    doc_tokens = [
        [word.encode().lower() for word in words_of(text)] + [None]
        for _, text, _ in rows
    ]
    train_mask = [doc_id is not None and doc_id % 4 > 0 for doc_id, _, _ in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(doc_tokens, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            pytest.approx(
                math.fsum(
                    math.log10((counts[token] + 0.5) / total) for token in tokens
                ),
                rel=1e-11,
            ),
        )
        for row, is_train, tokens in zip(rows, train_mask, doc_tokens)
    ]
    scores = score_language(
        documents(spark, rows), F.col("doc_id") % 4 > 0, chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(
        scores.drop("log10_probability", "bits_per_byte")
    ) == sorted(expected, key=by_id)
    assert scores.filter(
        "log10_probability < 0 AND bits_per_byte BETWEEN 0 AND 50"
    ).count() == len(rows)


def test_returns_scores_with_empty_training_set(spark, tmp_path):
    [row] = score_language(
        documents(spark, make_doc_rows(["ab c"])), F.lit(False)
    ).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.unigram_log10_probability,
    ) == (3, 0, 0, pytest.approx(0))
    assert (row.bits_per_byte, row.log10_probability) == pytest.approx(
        (8, -5 * math.log10(256)), 1e-4
    )
    assert queries.language_scores(spark, write_corpus(tmp_path)).isEmpty()
