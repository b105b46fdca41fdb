"""Tests for byte-level text operations against Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.counting import aggregate_counts
from lanewise.llm.texts import TextBatch, iter_text_slices
from tests.llm.corpus import EDGE_CASE_DOCS, documents, words_of

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\x00é", max_size=40)
    | st.text("ab", min_size=7, max_size=19),
    min_size=1,
)


def hashes_match_one_to_one(hashes, values):
    return (
        len(set(zip(hashes, values, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_word_and_ngram_hashes_match_only_for_equal_values(strings):
    batch = TextBatch(pa.array(["skipped", *strings], pa.string())[1:])
    doc_words = list(map(words_of, strings))
    words = batch.words()
    assert batch.contents(words).to_pylist() == [
        word.encode() for doc in doc_words for word in doc
    ]
    assert words.counts.tolist() == list(map(len, doc_words))
    assert hashes_match_one_to_one(
        batch.hashes(words.starts, words.ends), sum(doc_words, [])
    )
    trigrams = [
        tuple(doc[start : start + 3])
        for doc in doc_words
        for start in range(max(len(doc) - 2, 1))
    ]
    assert hashes_match_one_to_one(batch.ngrams(3)[0], trigrams)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_slices_preserve_every_text_without_splitting(strings):
    parts = list(iter_text_slices(pa.array(strings, pa.string()), slice_bytes=20))
    assert [text for part in parts for text in part.strings()] == [
        text or "" for text in strings
    ]
    assert all(len(part.data) <= 20 or len(part) == 1 for part in parts)


def test_aggregates_counts_across_tasks(spark):
    def count_bytes(batch, table):
        np.add.at(table, 300 * batch.data.astype(int), 1)

    docs = documents(spark, EDGE_CASE_DOCS).select("text")
    expected = np.zeros(80_000, int)
    count_bytes(TextBatch(pa.array(text for _, text, _ in EDGE_CASE_DOCS)), expected)
    assert (aggregate_counts(docs, count_bytes, 80_000) == expected).all()
    assert not aggregate_counts(docs.limit(0), count_bytes, 80_000).any()
