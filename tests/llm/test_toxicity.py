"""Tests for text deobfuscation and toxicity scoring, using synthetic text with injected insults."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import deobfuscation, queries, toxicity
from lanewise.llm.texts import TextBatch
from tests.llm.corpus import EDGE_CASE_DOCS, documents, make_doc_rows, prose
from tests.llm.folders import read_sample_table, write_corpus
from tests.support import data_folder, make_frame, collect_sorted_rows, have_same_rows

INSULTS = ("idiot", "stupid", "loser", "moron")
LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP1D!!": "stupid!!",
    "l o s e r": "loser",
    "m.0.r.0.n": "moron",
    "idiooooooot": "idiot",
    "st*pid": "stupid",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "m\N{CYRILLIC SMALL LETTER O}r\N{CYRILLIC SMALL LETTER O}n": "moron",
    "ＩＤＩＯＴ": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(n)} {INSULTS[n // 5 % 4] if n % 5 == 0 else ''} {prose(1000 + n)}"
        for n in range(1000)
    ]
    near_duplicates = [f"{prose(5000, 200)} zebra idiot {n}" for n in range(30)]
    labels = [
        *((n, int(n % 5 == 0 or n >= 1000)) for n in range(1030)),
        (None, 1),
        (9008, None),
        (0, 0),
    ]
    docs = documents(spark, [*make_doc_rows(texts + near_duplicates), *EDGE_CASE_DOCS])
    return toxicity.ToxicityModel.fit(
        docs, make_frame(spark, LABELS_SCHEMA, labels), max_examples=900
    )


def evaluate_column(spark, column, texts):
    return [
        value
        for _, value in collect_sorted_rows(
            documents(spark, make_doc_rows(texts)).withColumn("own", column),
            "doc_id",
            "own",
        )
    ]


def test_restores_obfuscated_words_and_preserves_normal_text(spark, model):
    restored = evaluate_column(
        spark,
        model.restorer.restored("text"),
        [f"anba {obfuscated} anba" for obfuscated in OBFUSCATIONS],
    )
    assert restored == [f"anba {plain} anba" for plain in OBFUSCATIONS.values()]
    normal_texts = [prose(7, 500), "in 1984, 3.50 or 1 2 3 4", "привет, мир", ""]
    assert evaluate_column(
        spark, model.restorer.restored("text"), [*normal_texts, None]
    ) == [*normal_texts, ""]


@pytest.mark.parametrize(
    "text", ["1d10t", "b4 4 4n 3l", "l.0.s.3.r", "aa1ll*e", "m0r0n b@$$a"]
)
def test_viterbi_matches_brute_force_search(model, text):
    restorer = model.restorer
    code_points = deobfuscation._to_code_points(TextBatch(pa.array([text])))
    lattice = restorer._lattice(code_points, restorer.symbols[code_points])

    def path_cost(arcs):
        decoded = code_points.copy()
        decoded[lattice.places] = lattice.readings[arcs]
        ngrams = np.lib.stride_tricks.sliding_window_view(
            restorer.symbols[decoded[decoded >= 0]], 4
        )
        return (
            lattice.costs[arcs].sum()
            + restorer.costs[ngrams @ 32 ** np.arange(3, -1, -1)].sum()
        )

    paths = list(map(list, product(*map(range, lattice.bounds, lattice.bounds[1:]))))
    assert len(paths) > 4
    expected = lattice.readings[min(paths, key=path_cost)]
    assert (
        restorer._viterbi(lattice, restorer.symbols[code_points]).tolist()
        == expected.tolist()
    )


def test_viterbi_is_optimal_across_chunk_boundaries(model):
    # Shift the synthetic leetspeak so that an insult spans every position of a long obfuscated run.
    texts = [
        f"{'b4 ' * n}{' '.join(['1d10t', 'l.0.s.3.r', '$tup1d', 'm0r0n'] * 6)}"
        for n in range(30)
    ]
    restorer = model.restorer
    for text in texts:
        code_points = deobfuscation._to_code_points(TextBatch(pa.array([text])))
        lattice = restorer._lattice(code_points, restorer.symbols[code_points])
        arcs = dict(
            zip(lattice.places.tolist(), map(slice, lattice.bounds, lattice.bounds[1:]))
        )

        def min_path_cost(constraints):
            costs = {32**3 - 1: 0.0}
            for pos in range(3, len(code_points)):
                arc_slice = arcs.get(pos)
                prev_costs = costs
                costs = {}
                candidates = (
                    zip(lattice.readings[arc_slice], lattice.costs[arc_slice].tolist())
                    if arc_slice
                    else [(code_points[pos], 0)]
                )
                for (candidate, arc_cost), (state, cost) in product(
                    candidates, prev_costs.items()
                ):
                    if candidate >= 0:
                        ngram = 32 * state + int(restorer.symbols[candidate])
                        state = ngram % 32**3
                        cost = cost + float(restorer.costs[ngram])
                    if constraints.get(pos, candidate) == candidate:
                        costs[state] = min(costs.get(state, np.inf), cost + arc_cost)
            return min(costs.values())

        for chunk_chars in (5, 64, 256):
            decoded = dict(
                zip(
                    arcs,
                    restorer._viterbi(
                        lattice, restorer.symbols[code_points], chunk_chars
                    ),
                )
            )
            assert min_path_cost(decoded) == pytest.approx(min_path_cost({}))


def test_decoding_steps_stay_bounded_on_large_input(model, monkeypatch):
    calls = []
    original_fn = deobfuscation._cheapest_per
    monkeypatch.setattr(
        deobfuscation,
        "_cheapest_per",
        lambda *arrays: calls.append(0) or original_fn(*arrays),
    )
    # About 1 MB of uninterrupted synthetic leetspeak.
    [restored] = model.restorer.restored_words(
        TextBatch(pa.array(["m0r0n 1d10t " * 90_000]))
    ).strings()
    assert restored == "moron idiot " * 90_000 and len(calls) < 400


def test_detects_obfuscated_insult_in_long_text_without_false_positives(spark, model):
    toxic_texts = [f"{prose(1, 20_000)} {obfuscated}" for obfuscated in OBFUSCATIONS]
    assert min(evaluate_column(spark, model.score("text"), toxic_texts)) > 0.9
    clean_scores = evaluate_column(
        spark, model.score("text"), ["zebra", *(text for _, text, _ in EDGE_CASE_DOCS)]
    )
    assert 0 < min(clean_scores) and max(clean_scores) < 0.1


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scores = queries.toxicity_scores(spark, data_folder("sf0.01"))
    labels = read_sample_table("labels").join(scores.toPandas().set_index("doc_id"))
    positive_rates = labels[labels.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.8

    flipped_labels = [
        (doc_id, None, int(row.toxic != row.held_out))
        for doc_id, row in labels.iterrows()
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=list(read_sample_table("documents").text.items()),
        labels=flipped_labels,
    )
    assert have_same_rows(scores, queries.toxicity_scores(spark, input_dir))


def test_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    texts = [f"{prose(n)} {'idiot' * (n % 5 == 0)}" for n in range(100)]
    shared_text = " ".join(
        "zy" + "".join(letters)
        for letters in product("bcdfg", "aeiou", "klmnp", "aeiou")
    )
    docs = documents(
        spark, make_doc_rows([*texts, *(f"{shared_text} {n}" for n in range(60))])
    )
    labels = make_frame(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0 or n >= 100)) for n in range(160)]
    )
    model = toxicity.ToxicityModel.fit(docs, labels)
    toxic_score, clean_score = evaluate_column(
        spark, model.score("text"), ["anba idiot", "anba"]
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_detects_insult_despite_many_higher_ranked_terms(spark):
    vocabulary = list(
        map(
            "".join, product("bcdfg", "aeiou", "klmnp", "aeiou", "rstvw", "aeiou", "xz")
        )
    )
    term_masks = np.random.default_rng(0).random((12, len(vocabulary))) < 0.5
    texts = [" ".join(np.extract(mask, vocabulary)) for mask in term_masks]
    texts += [prose(n) + " idiot" * (n < 3) for n in range(150)]
    labels = make_frame(
        spark, LABELS_SCHEMA, [(n, int(n < 15)) for n in range(len(texts))]
    )
    model = toxicity.ToxicityModel.fit(documents(spark, make_doc_rows(texts)), labels)
    assert (term_masks.sum(axis=0) > 3).sum() > 25_000 and evaluate_column(
        spark, model.score("text"), ["an idiot"]
    )[0] > 0.5


def test_learns_no_terms_from_texts_sharing_one_doc_id(spark):
    docs = documents(spark, [(1, f"{prose(n)} idiot") for n in range(50)])
    assert not len(
        toxicity.ToxicityModel.fit(
            docs, make_frame(spark, LABELS_SCHEMA, [(1, 1)])
        ).terms
    )


def test_drops_no_documents_without_labels(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    labels = make_frame(spark, LABELS_SCHEMA, [])
    assert have_same_rows(toxicity.drop_toxic(docs, labels), docs)
    assert toxicity.with_toxicity(documents(spark, []), labels).isEmpty()
