"""Tests for BM25 search against brute-force Python and SQL reference implementations."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import lexical_search, maxscore, postings, queries
from lanewise.llm.lexical_search import LexicalIndex
from lanewise.llm.queries_sql import BENCHMARK_MATCHES
from tests.llm.corpus import EDGE_CASE_DOCS, documents, make_doc_rows, prose
from tests.llm.folders import write_corpus
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_frame,
    collect_sorted_rows,
)


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_brute_force_ranker(rows, k1_tenths=20, b_percent=50):
    doc_terms = [(key, Counter(tokenize_terms(text))) for key, text, *_ in rows]
    n_docs = sum(bool(freqs) for _, freqs in doc_terms)
    n_terms = sum(freqs.total() for _, freqs in doc_terms)
    doc_freqs = Counter(term for _, freqs in doc_terms for term in freqs)

    def bm25_score(term_freqs, query_terms):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * term_freqs.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    def rank_documents(query, k):
        query_terms = set(tokenize_terms(query))
        scored = ((key, bm25_score(freqs, query_terms)) for key, freqs in doc_terms)
        return sorted(
            (hit for hit in scored if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0]),
        )[:k]

    return rank_documents


@given(st.lists(st.integers(0, 2**31 - 1) | st.integers(0, 300)))
def test_varint_encoding_round_trips(numbers):
    data, widths = postings._encode_varints(np.array(numbers, np.int32))
    assert (
        postings._decode_varints(data)[0].tolist() == numbers
        and len(data) == widths.sum()
    )


@pytest.mark.parametrize(
    ("k", "shape"), [(1, (20, 50)), (7, (12, 75)), (2000, (0, 100))]
)
def test_rankings_match_brute_force(spark, monkeypatch, k, shape):
    monkeypatch.setattr(lexical_search, "_SHARD_BYTES", 40_000)
    monkeypatch.setattr(lexical_search, "_QUERY_BLOCK_BYTES", 150_000)
    monkeypatch.setattr(postings, "BLOCK_POSTINGS", 8)
    texts = [*(prose(seed, 5 + seed % 90) for seed in range(900)), *[prose(9009)] * 60]
    rows = [*EDGE_CASE_DOCS, *reversed(make_doc_rows(texts))]
    query_texts = [prose(seed, 1 + seed % 30) for seed in range(20)]
    query_texts += [
        prose(9009),
        prose(9008).upper(),
        "é É😀 中文",
        "a" * 200_000,
        prose(1, 20_000),
        "unheard",
        "?!",
        "",
        None,
    ]
    query_rows = [*enumerate(query_texts), (0, query_texts[0]), (None, "word")]
    index = LexicalIndex.build(documents(spark, rows), "doc_id", "text", *shape)
    hits_df = index.search(documents(spark, query_rows), "doc_id", k=k)
    ranker = make_brute_force_ranker(rows, *shape)
    expected = [
        (qid, rank, *hit)
        for qid, text in query_rows
        for rank, hit in enumerate(ranker(text, k), start=1)
    ]
    assert index.shards.count() > 5 and hits_df.columns == [
        "query_id",
        "rank",
        "doc_id",
        "score",
    ]
    assert Counter(map(tuple, hits_df.collect())) == Counter(expected)


def test_block_maxima_prune_more_blocks_than_term_maxima(monkeypatch):
    texts = [prose(seed, 20 + seed // 40) for seed in range(6000)]
    bm25 = postings.Bm25(len(texts), sum(len(tokenize_terms(text)) for text in texts))
    [shard] = pa.array([postings.build_shard(pa.array(texts), bm25)])
    lists = postings.PostingLists(shard)
    query = prose(77, 8)
    terms = postings.find_terms(
        shard, pa.array(set(tokenize_terms(query)), pa.large_binary())
    )
    weights = np.array(
        [
            bm25.weight(count)
            for count in postings.read_shard_array(shard, "doc_counts")[terms]
        ]
    )
    expected = make_brute_force_ranker(make_doc_rows(texts))(query, 3)
    decompress = lists.decompress

    def count_blocks_read():
        blocks_read = []
        monkeypatch.setattr(
            lists,
            "decompress",
            lambda blocks: blocks_read.extend(blocks) or decompress(blocks),
        )
        assert (
            list(
                zip(
                    *maxscore.find_top_k_documents(
                        lists, terms, weights, np.zeros(3, np.int64)
                    )
                )
            )
            == expected
        )
        return len(set(blocks_read))

    reads_with_block_maxima = count_blocks_read()
    lists.maxima = lists.term_maxima.repeat(lists.n_blocks)
    assert reads_with_block_maxima < count_blocks_read() <= lists.n_blocks[terms].sum()


def test_breaks_ties_by_key_of_any_sortable_type(spark):
    docs = make_frame(
        spark,
        "url string, body string",
        [("b", "red fox"), ("a", "Red, fox"), ("c", "hen")],
    )
    hits_df = LexicalIndex.build(docs, "url", "body").search(
        docs.filter("url = 'b'"), "url", "body"
    )
    assert collect_sorted_rows(hits_df.drop("score")) == [("b", 1, "a"), ("b", 2, "b")]


@pytest.mark.parametrize(
    "tables",
    [
        {"documents": [(1, "a")]},
        {"benchmark": [(1, "a")]},
        {"documents": [(1, "?")], "benchmark": [(1,)]},
    ],
)
def test_empty_corpus_or_queries_return_no_hits(spark, tmp_path, tables):
    hits_df = queries.benchmark_matches(spark, write_corpus(tmp_path, **tables))
    assert hits_df.isEmpty() and hits_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_sample_benchmark_matches_sql(spark):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        queries.benchmark_matches(spark, folder), BENCHMARK_MATCHES, folder
    )
