"""End-to-end tests of the five-stage pipeline on a synthetic corpus that exercises each stage."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm import queries
from tests.llm.corpus import EDGE_CASE_DOCS, by_id, documents, prose, words_of
from tests.llm.folders import write_corpus
from tests.support import collect_sorted_rows


def test_packed_text_is_filtered_deduplicated_redacted_and_mixed(spark, tmp_path):
    texts = {
        n: prose(n) + " idiot" * (n % 10 == 0) + " jo@example.com" * (n % 10 == 1)
        for n in range(300)
    }
    duplicates = {1000 + n: f"{texts[n]} {'again' * (n % 2)}" for n in range(50)}
    rows = [(n, text, "xx", "abc"[n % 3]) for n, text in (texts | duplicates).items()]
    rows += [
        (doc_id, text and text[:500], None, "a") for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    folder = write_corpus(
        tmp_path, documents=rows, labels=[(n, 1, int(n % 10 == 0)) for n in range(200)]
    )
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, folder),
        "sequence_id",
        "offset",
        "doc_id",
        "copy_no",
        "ids",
    )

    ids_by_copy = {}
    tokenizer = Tokenizer.from_file(queries.tokenizer_path().removeprefix("file://"))
    for _, _, doc_id, copy_no, id_bytes in pieces:
        ids_by_copy[doc_id, copy_no] = (
            ids_by_copy.get((doc_id, copy_no), [])
            + np.frombuffer(id_bytes, "<u4").tolist()
        )
    word_counts = Counter()
    sources = {row[0]: row[3] for row in rows}
    for (doc_id, copy_no), token_ids in ids_by_copy.items():
        text = tokenizer.decode(token_ids[:-1], skip_special_tokens=False)
        word_counts[sources[doc_id]] += len(words_of(text))
        assert doc_id not in duplicates and "idiot" not in text and copy_no < 3
        assert doc_id not in texts or text == texts[doc_id].replace(
            "jo@example.com", "[EMAIL]"
        )
    assert np.allclose(
        [word_counts[name] / word_counts.total() for name in "abc"],
        [1 / 6, 2 / 6, 3 / 6],
        atol=0.005,
    )
    assert {doc_id for doc_id, _ in ids_by_copy} >= {
        n for n in texts if n % 3 == 2 and n % 10
    }


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, stage
):
    rows = [(doc_id, text, "one source") for doc_id, text, _ in EDGE_CASE_DOCS]
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, write_corpus(tmp_path))
    if name == "packing":
        assert collect_sorted_rows(
            result.filter("start = 0"), "doc_id"
        ) == collect_sorted_rows(docs, "doc_id")
        return
    blank_duplicates = {
        (9002, "", "one source"),
        (9003, EDGE_CASE_DOCS[2][1], "one source"),
    }
    expected = set(rows) - blank_duplicates if name == "near_duplicates" else rows
    assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert collect_sorted_rows(result, "doc_id", "text", "source") == sorted(
        expected, key=by_id
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
