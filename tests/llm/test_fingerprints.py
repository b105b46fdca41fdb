"""Test consistent weighted sampling against the exact generalised Jaccard similarity."""

from collections import Counter

import pytest

from lanewise.llm.fingerprints import WeightedSampler
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, words_of
from tests.support import make_frame, collect_sorted_rows

MANY_TERMS = [f"term{n}" for n in range(3000)]
PAIRS = [
    ("a", "a a a"),
    ("a a a a b", "a b b b b"),
    ("a " * 1000 + "b", "a " * 700 + "c"),
    ("a b", "c d"),
    ("b a", "a\nb"),
    (prose(1, 400), prose(1, 300) + " " + prose(2, 100)),
    (" ".join(MANY_TERMS), " ".join(MANY_TERMS[1000:] * 2)),
]


def test_similarity_approximates_weighted_jaccard(spark):
    sampler = WeightedSampler(n_samples=4096)
    pairs = make_frame(spark, "one string, other string", PAIRS)
    fingerprinted_df = pairs.withColumns(
        {"first": sampler.fingerprint("one"), "second": sampler.fingerprint("other")}
    )
    for left, right, estimate in fingerprinted_df.select(
        "one", "other", sampler.similarity("first", "second")
    ).collect():
        bags = Counter(words_of(left)), Counter(words_of(right))
        exact = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
        assert estimate == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 4096) ** 0.5 + 1e-3
        )


def test_bigrams_distinguish_word_order(spark):
    texts = make_frame(spark, "text string", [("a b c",), ("c b a",)])
    fingerprint_dfs = (
        texts.select(WeightedSampler(term_words=n).fingerprint("text")) for n in (1, 2)
    )
    assert [df.distinct().count() for df in fingerprint_dfs] == [1, 2]


def test_fingerprint_depends_only_on_words(spark):
    def collect_fingerprints(docs):
        return collect_sorted_rows(
            docs.withColumn("own", WeightedSampler().fingerprint("text")),
            "doc_id",
            "own",
        )

    actual = collect_fingerprints(documents(spark, EDGE_CASE_DOCS))
    assert actual == collect_fingerprints(
        documents(spark, EDGE_CASE_DOCS[::-1]).coalesce(1)
    ) and len(actual) == len(EDGE_CASE_DOCS)
    assert sorted(Counter(fingerprint for _, fingerprint in actual).values()) == [
        1,
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    assert collect_fingerprints(documents(spark, [])) == []
