"""Toxicity scoring: deobfuscate the text, then score it with a learned lexicon.

The lexicon is a noisy-OR model: each occurrence of a word or stem independently makes a text toxic
with a per-term probability. An insult therefore has the same weight regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.llm.deobfuscation import Deobfuscator
from lanewise.llm.minhash import Banding
from lanewise.llm.texts import (
    TextBatch,
    counts_to_offsets,
    apply_text_udf,
    mix64,
    iter_text_slices,
    make_struct_array,
)
from lanewise.operators.ordering import sample_rows
from lanewise.runtime import materialized, estimate_task_count

TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = range(4, 9)
# A term is added to the lexicon if its marginal log-likelihood gain reaches this threshold, or if it
# occurs in enough toxic examples, and rarely enough in non-toxic ones, to rule out chance.
_MIN_LIKELIHOOD_GAIN = 4.0
_SURE_EXAMPLES, _SURE_RATIO = 8, 30
# Near-duplicates of a toxic text would make all its rare words look toxic.
_NEAR_DUPLICATE_BANDING = Banding(threshold=0.7, recall=0.9, max_hashes=64)
_STRENGTHS = np.array([0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 0.9, 0.97, 0.995])
_LEAK_LIMITS = (1e-3, 0.25)


def _extract_term_hashes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word occurrence and of its prefix stems."""
    words = texts.words()
    rows = [words.rows]
    terms = [texts.hashes(words.starts, words.ends)]
    for length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[word_indices]
        rows.append(rows[0][word_indices])
        terms.append(~texts.hashes(starts, starts + length))
    return np.concatenate(rows), np.concatenate(terms).view(np.int64)


def _find_lexicon_matches(
    texts: TextBatch, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``lexicon`` index of every matching term occurrence."""
    rows, terms = _extract_term_hashes(texts)
    term_indices = (
        pc.index_in(terms, pa.array(lexicon, pa.int64())).fill_null(-1).to_numpy()
    )
    return rows[term_indices >= 0], term_indices[term_indices >= 0]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that are near-duplicates of an earlier example with the same label."""
    band_hashes = apply_text_udf(
        _NEAR_DUPLICATE_BANDING.band_hashes, "words", "array<bigint>"
    )
    table = (
        examples.select("ticket", "toxic", band_hashes.alias("bands"))
        .toArrow()
        .sort_by("ticket")
    )
    bands = table["bands"].combine_chunks()
    rows = bands.value_parent_indices().to_numpy()
    buckets = np.unique_all(
        bands.flatten().to_numpy() ^ table["toxic"].to_numpy()[rows]
    )
    first_in_bucket = rows[buckets.indices][buckets.inverse_indices]
    duplicates = table.select(["ticket"]).filter(
        np.bincount(rows, first_in_bucket < rows, len(table)) > 0
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(duplicates)),
        "ticket",
        "left_anti",
    )


def _select_candidate_terms(examples: DataFrame) -> np.ndarray:
    """Return terms found in at least two toxic examples, and in at least as many toxic as non-toxic ones."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (False, True):
                for texts in iter_text_slices(
                    batch["words"].filter(pc.equal(batch["toxic"], is_toxic)), 1 << 22
                ):
                    rows, terms = _extract_term_hashes(texts)
                    _, first_indices = np.unique(
                        terms.view(np.uint64) + mix64(rows), return_index=True
                    )
                    terms, n_texts = np.unique(terms[first_indices], return_counts=True)
                    yield pa.record_batch(
                        {"term": terms, "n_toxic": n_texts * is_toxic, "n_all": n_texts}
                    )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term bigint, n_toxic bigint, n_all bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all")
    )
    candidates = counts.filter("n_toxic >= 2 AND 2 * n_toxic >= n_all")
    scored = candidates.selectExpr(
        "term", "pow(n_toxic, 3) / pow(n_all, 2) AS promise"
    ).toArrow()
    return scored.sort_by([("promise", "descending"), ("term", "ascending")])[
        "term"
    ].to_numpy()


def _occurrence_table(examples: DataFrame, candidates: np.ndarray) -> pa.Table:
    """Collect each example's label and candidate term counts."""

    def count_terms(texts: TextBatch) -> pa.Array:
        rows, term_indices = _find_lexicon_matches(texts, candidates)
        pairs, counts = np.unique_counts(rows << 32 | term_indices)
        offsets = counts_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets,
            make_struct_array(
                term=pairs.astype(np.int32), count=counts.astype(np.int32)
            ),
        )

    term_counts = apply_text_udf(
        count_terms, "words", "array<struct<term: int, count: int>>"
    )
    return (
        examples.select("ticket", "toxic", term_counts.alias("found"))
        .toArrow()
        .sort_by("ticket")
    )


def _fit_noisy_or(table: pa.Table, n_terms: int) -> tuple[np.ndarray, float]:
    """Select terms greedily by likelihood gain and return the per-term hazards and the leak (baseline hazard).

    Hazards are additive: a text with total hazard ``h`` is toxic with probability ``1 - exp(-h)``.
    Terms that merely co-occur with a selected term add no gain, so they are excluded.
    """
    is_toxic = table["toxic"].to_numpy()
    term_counts = table["found"].combine_chunks()
    rows = term_counts.value_parent_indices().to_numpy()
    terms, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    # Smooth the non-toxic counts with a pseudocount of 0.5 so that rare terms get low weights.
    nontoxic_counts = np.bincount(terms, counts * ~is_toxic[rows], n_terms) + 0.5
    rows, terms, counts = (values[is_toxic[rows]] for values in (rows, terms, counts))
    indices_by_term = np.split(
        np.argsort(terms, kind="stable"),
        counts_to_offsets(np.bincount(terms, minlength=n_terms))[1:-1],
    )
    hazard_grid = -np.log1p(-_STRENGTHS)
    hazards = np.zeros(n_terms)
    row_hazards = np.zeros(len(is_toxic))

    def estimate_leak() -> float:
        unexplained = np.exp(-row_hazards)
        return -np.log1p(
            -np.clip(
                unexplained[is_toxic].sum() / max(unexplained.sum(), 1), *_LEAK_LIMITS
            )
        )

    def search_hazard_grid(term: int, leak: float) -> tuple[float, float]:
        indices = indices_by_term[term]
        other_hazards = (
            leak + row_hazards[rows[indices]] - counts[indices] * hazards[term]
        )
        log_ratios = np.log(
            np.expm1(-other_hazards - np.outer(hazard_grid, counts[indices]))
            / np.expm1(-other_hazards)
        )
        gains = log_ratios.sum(axis=1) - hazard_grid * nontoxic_counts[term]
        return gains.max(), hazard_grid[gains.argmax()]

    def set_hazard(term: int, hazard: float) -> None:
        row_hazards[rows[indices_by_term[term]]] += counts[indices_by_term[term]] * (
            hazard - hazards[term]
        )
        hazards[term] = hazard

    # Lazy greedy selection: gains only shrink as terms are added, so stale gains are upper bounds and only the top one is refreshed.
    initial_leak = estimate_leak()
    gains = np.array(
        [search_hazard_grid(term, initial_leak)[0] for term in range(n_terms)]
    )
    while n_terms and gains[term := gains.argmax()] >= _MIN_LIKELIHOOD_GAIN:
        gains[term], hazard = search_hazard_grid(term, initial_leak)
        if gains[term] >= max(gains.max(), _MIN_LIKELIHOOD_GAIN):
            set_hazard(term, hazard)
            gains[term] = 0
    for term in np.flatnonzero(hazards):
        set_hazard(term, search_hazard_grid(term, estimate_leak())[1])
    toxic_doc_counts = np.bincount(terms, minlength=n_terms)
    for term in np.flatnonzero(
        toxic_doc_counts
        >= np.maximum(_SURE_EXAMPLES, _SURE_RATIO * np.floor(nontoxic_counts))
    ):
        set_hazard(term, np.log1p(toxic_doc_counts[term] / nontoxic_counts[term]))
    return hazards, estimate_leak()


def _score_texts(
    restorer: Deobfuscator,
    terms: np.ndarray,
    hazards: np.ndarray,
    leak: float,
    texts: TextBatch,
) -> pa.Array:
    rows, term_indices = _find_lexicon_matches(restorer.restored_words(texts), terms)
    return pa.array(
        -np.expm1(-leak - np.bincount(rows, hazards[term_indices], len(texts)))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier: a deobfuscator, hashed lexicon ``terms``, their ``hazards`` and a baseline ``leak``."""

    restorer: Deobfuscator
    terms: np.ndarray
    hazards: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_examples: int = 20_000,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Fit the character model on all texts and the lexicon on a random sample of up to ``max_examples`` labelled texts.

        Near-duplicates are dropped first, and every term in the remaining examples is eligible for the lexicon. Exact
        duplicates become one example, labelled toxic if any of them is. Null labels, null keys and keys with multiple
        distinct texts are ignored. Without toxic examples the lexicon is empty and every text scores near 0.
        """
        restorer = Deobfuscator.fit(docs, text)
        texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        labels_by_key = (
            labels.groupBy(F.col(key).alias("key"))
            .agg((F.max(label) > 0).alias("toxic"))
            .dropna()
        )
        sampled_labels = sample_rows(
            labels_by_key.join(texts, "key", "left_semi"), max_examples, seed=seed
        )
        texts_by_key = texts.join(F.broadcast(sampled_labels), "key").groupBy(
            "key", "toxic"
        )
        labelled = texts_by_key.agg(
            F.expr("min(text) AS text"), F.expr("min(text) <=> max(text) AS is_sole")
        )
        deduplicated = (
            labelled.filter("is_sole")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        words = apply_text_udf(
            lambda batch: restorer.restored_words(batch).array, "text", "binary"
        )
        deobfuscated = deduplicated.repartition(
            estimate_task_count(sampled_labels)
        ).select(F.xxhash64("text"), "toxic", words)
        with materialized(
            deobfuscated.toDF("ticket", "toxic", "words")
        ) as materialized_examples:
            examples = _drop_near_duplicates(materialized_examples)
            candidates = _select_candidate_terms(examples)
            hazards, leak = _fit_noisy_or(
                _occurrence_table(examples, candidates), len(candidates)
            )
        return cls(restorer, candidates[hazards > 0], hazards[hazards > 0], leak)

    def score(self, text: str | Column) -> Column:
        """Return the toxicity probability of each full text. Null and empty texts get the leak probability, at most 0.25."""
        return apply_text_udf(
            partial(_score_texts, self.restorer, self.terms, self.hazards, self.leak),
            text,
            "double",
        )


def with_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a ``ToxicityModel`` and add or replace ``toxicity``, preserving the other columns.

    The score depends only on the text, so duplicate rows get the same score. Empty input gives empty output.
    """
    return docs.withColumn(
        "toxicity", ToxicityModel.fit(docs, labels, key, text).score(text)
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a ``ToxicityModel`` and return the rows scoring below ``TOXICITY_THRESHOLD``, unchanged."""
    return docs.filter(
        ToxicityModel.fit(docs, labels, key, text).score(text) < TOXICITY_THRESHOLD
    )
