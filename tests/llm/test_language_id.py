"""Tests for the string kernel and kernel ridge regression against reference implementations, and held-out accuracy."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import queries
from lanewise.llm.language_id import KernelRidgeParams, LanguageClassifier
from lanewise.llm.string_kernel import LandmarkKernel
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, EDGE_CASE_DOCS, documents, prose
from tests.llm.folders import read_sample_table, write_corpus
from tests.support import data_folder, collect_sorted_rows

# Synthetic languages: character substitutions applied to the same generated prose.
SPELLINGS = {
    "plain": {},
    "shifted": str.maketrans("aeiou", "eioua"),
    "greek": str.maketrans("abcdefghijklmnopqrstuvw", "αβγδεζηθικλμνξοπρστυφχψ"),
}


def sentence(seed, n_words=30):
    lang = list(SPELLINGS)[seed % 3]
    return seed, prose(seed, n_words).translate(SPELLINGS[lang]), lang


def reference_kernel(texts, landmarks, max_order=4):
    def extract_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text or ''} ".lower().encode())
        return {
            data[i : i + order]
            for order in range(1, max_order + 1)
            for i in range(len(data) - order + 1)
        }

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(row & column) / (len(row) * len(column)) ** 0.5 for column in columns]
            for row in rows
        ]
    )


TEXTS = st.lists(
    st.none() | st.text("aAb \0.7éÉ中😀", max_size=12), min_size=1, max_size=6
)


@given(TEXTS, TEXTS, st.integers(1, 6))
def test_kernel_counts_shared_ngrams(texts, landmarks, max_order):
    actual = LandmarkKernel.of(pa.array(landmarks, pa.string()), max_order)(
        pa.array(texts, pa.string())
    )
    np.testing.assert_allclose(
        actual, reference_kernel(texts, landmarks, max_order), rtol=1e-12
    )


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    rows = [sentence(seed) for seed in range(30)]
    unseen = [sentence(seed, 4)[1] for seed in range(100, 130)]
    classifier = LanguageClassifier.fit(
        documents(spark, rows * 2), label="source", model=KernelRidgeParams(penalty=0.3)
    )
    texts = [text for _, text, _ in rows]
    targets = [[lang == name for name in sorted(SPELLINGS)] for *_, lang in rows]
    duals = np.linalg.solve(
        reference_kernel(texts, texts) + 0.3 * np.eye(len(texts)), targets
    )
    np.testing.assert_allclose(
        classifier.table(pa.array(unseen)),
        reference_kernel(unseen, texts) @ duals,
        atol=1e-7,
    )


def test_small_model_learns_rare_languages_and_handles_edge_cases(spark):
    rows = [
        *(sentence(3 * seed) for seed in range(600)),
        *[sentence(1)] * 500,
        *map(sentence, (2, 4, 5, 7)),
    ]
    ignored = [(9001, None, "void"), (9002, "12 + 3", "sums"), (9003, prose(1), None)]
    params = KernelRidgeParams(max_examples=30, n_landmarks=9, landmark_chars=100)
    classifier = LanguageClassifier.fit(
        documents(spark, rows + ignored), label="source", model=params
    )
    assert (
        classifier.languages == ("greek", "plain", "shifted")
        and len(classifier.table.grams) <= 9 * 202 * 4
    )

    greek_after_digits = (8000, "1234 " * 50_000 + sentence(2000, 200)[1], "greek")
    unseen = [*(sentence(seed, 60) for seed in range(3000, 3030)), greek_after_digits]
    predictions_df = classifier.identify(
        documents(spark, unseen + EDGE_CASE_DOCS), output="score"
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "source",
        *COLLIDING_COLUMN_NAMES,
    ]
    actual = collect_sorted_rows(predictions_df.select("doc_id", "score.*"))
    assert (
        len(actual) == len(unseen + EDGE_CASE_DOCS)
        and len(set(actual)) == len(actual) - 1
    )
    assert [row[:2] for row in actual[1:32]] == [
        (doc_id, lang) for doc_id, _, lang in unseen
    ]
    assert [row[0] for row in actual if row[1:] == ("und", 0)] == [9001, 9002, 9003]
    assert all(0 <= score <= 1 for *_, score in actual)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_sample_table("documents")
    actual = collect_sorted_rows(
        queries.document_languages(spark, data_folder("sf0.01"))
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index]
    assert [row[:2] for row in actual] == sorted(zip(docs.index, held_out))
    assert (
        np.mean(
            [
                lang == docs.lang[doc_id]
                for doc_id, is_held_out, lang, _ in actual
                if is_held_out
            ]
        )
        > 0.98
    )

    relabelled = list(zip(docs.index, docs.text, docs.lang.mask(held_out, "xx")))[::-1]
    rerun_rows = collect_sorted_rows(
        queries.document_languages(spark, write_corpus(tmp_path, documents=relabelled))
    )
    assert rerun_rows == [(*row[:3], pytest.approx(row[3], abs=1e-6)) for row in actual]


@pytest.mark.parametrize("rows", [[], [(1, "some words", None)]])
def test_language_is_undetermined_without_labels(spark, tmp_path, rows):
    result_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0)] * len(
        rows
    )
