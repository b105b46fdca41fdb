"""Tests for exact round-tripping of token ids through sequence packing, and for Hilbert curve ordering."""

import json
import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lanewise.llm import queries
from lanewise.llm.hilbert import compute_hilbert_keys, hilbert_index
from lanewise.llm.packing import assemble_sequences, pack_documents
from lanewise.llm.texts import TextBatch
from lanewise.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCS, documents, make_doc_rows, prose
from tests.llm.folders import write_corpus
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path().removeprefix("file://")


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "changes",
    [{}, {"normalizer": {"type": "Lowercase"}}],
    ids=["by words", "by whole texts"],
)
def test_token_ids_match_reference_tokenizer(spark, path, tmp_path, changes):
    parts = [
        *"   \n\t\x1c\x85  .,!<'_²éßЖ中😀",
        "the",
        " the",
        "'s",
        "'ll",
        "2024",
        "<|endoftext|>",
        "x" * 70,
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(random.Random(seed).choices(parts, k=40)) for seed in range(2000)),
    ]
    (custom_path := tmp_path / "tokenizer.json").write_text(
        json.dumps(json.loads(Path(path).read_text()) | changes)
    )
    vocabulary = Vocabulary.load(spark, str(custom_path))
    ids, bounds = vocabulary.encode(TextBatch(pa.array(texts)))
    assert [
        part.tolist() for part in np.split(ids, bounds[1:-1])
    ] == reference_token_ids(str(custom_path), texts)
    assert bool(vocabulary.ranks) != bool(changes)


def test_sequences_contain_every_token_once_in_hilbert_order(spark, path):
    rows = [
        *make_doc_rows([prose(seed, seed * 9) for seed in range(60)]),
        *EDGE_CASE_DOCS,
    ]
    texts = [text for _, text, _ in rows]
    sorted_docs = sorted(
        zip(
            compute_hilbert_keys(TextBatch(pa.array(texts))),
            (row[0] or 0 for row in rows),
            reference_token_ids(path, texts),
        )
    )
    pieces = pack_documents(
        documents(spark, rows), path, sequence_length=100, end_id=50256
    )

    sequences = collect_sorted_rows(assemble_sequences(pieces, 100, pad_id=-1))
    stream = [token for *_, ids in sorted_docs for token in [*ids, 50256]]
    assert [token for *_, ids in sequences for token in ids] == stream + [-1] * (
        -len(stream) % 100
    )
    assert [row[:2] for row in sequences[:-1]] == [
        (n, 100) for n in range(len(sequences) - 1)
    ]
    first_pieces = collect_sorted_rows(
        pieces.filter("start = 0"), "sequence_id", "offset", "doc_tokens"
    )
    assert [size for *_, size in first_pieces] == [
        len(ids) + 1 for *_, ids in sorted_docs
    ]


def test_pieces_include_token_id_checksum(spark, path, tmp_path):
    ids = np.array([*reference_token_ids(path, [prose(1, 1000)])[0], 0], "<u4")
    actual = collect_sorted_rows(
        queries.packed_pieces(
            spark, write_corpus(tmp_path, documents=[(7, prose(1, 1000))])
        )
    )
    parts = enumerate(np.split(ids, range(1024, len(ids), 1024)))
    assert actual == [
        (7, 1024 * n, len(part), zlib.crc32(part), len(ids), n, 0) for n, part in parts
    ]
    assert queries.packed_pieces(spark, write_corpus(tmp_path)).isEmpty()


def test_separates_repeats_and_does_not_pad_power_of_two_length(spark, path):
    pieces = pack_documents(
        documents(spark, make_doc_rows(["a", "b"]) * 2), path, repeats_apart=True
    )
    assert [
        copy_no for _, copy_no in collect_sorted_rows(pieces, "offset", "copy_no")
    ] == [0, 0, 1, 1]
    [ids] = collect_sorted_rows(assemble_sequences(pieces), "input_ids")[0]
    assert len(ids) == 8 and ids[:4] == ids[4:]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_texts_by_topic():
    topics = np.arange(400) % 10
    word_ids = np.random.default_rng(0).integers(30, size=(400, 300))
    texts = [
        " ".join(f"{topic}_{word}" for word in words)
        for topic, words in zip(topics, word_ids)
    ]
    ordered_topics = topics[compute_hilbert_keys(TextBatch(pa.array(texts))).argsort()]
    assert (np.diff(ordered_topics) == 0).mean() > 0.75
