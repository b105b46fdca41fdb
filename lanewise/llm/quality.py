"""Document quality filtering: two heuristic rules, followed by an isolation forest over text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.llm.isolation_forest import IsolationForest
from lanewise.llm.texts import (
    Spans,
    TextBatch,
    group_sums,
    apply_text_udf,
    mix64,
    make_struct_array,
)
from lanewise.operators.ordering import sample_rows
from lanewise.runtime import intermediates, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fallback rejection threshold, used when the labels do not include both good and bad documents.
DEFAULT_ANOMALY_THRESHOLD = 0.65

_BYTE_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_letterless_words",
    "n_odd_endings",
    *_BYTE_CLASSES,
)
# Isolation forest features. Each is capped at 1 so that they can all use the same resolution.
_RATIO_FEATURE_EXPRS = (
    "word_chars / n_words / 20",
    "n_symbols / n_words",
    "n_symbols / word_chars",
    "n_punctuation / word_chars",
    "n_capitals / word_chars",
    "n_digits / word_chars",
    "n_dup_lines / n_lines",
    "n_repeat_words / n_words",
    "n_top_word / n_words",
    "n_letterless_words / n_words",
    "n_odd_endings / n_words",
)
_RESOLUTION = 0.05
_SCORE_STEPS = 1000


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).take(data)


def _any_per_span(marked: np.ndarray, spans: Spans) -> np.ndarray:
    """Return whether each span contains a marked byte. Bytes between spans must be unmarked."""
    return np.logical_or.reduceat(marked, spans.starts)


def _occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of ``keys``, the number of times its value occurs in the array."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def _compute_text_statistics(texts: TextBatch) -> pa.StructArray:
    data = texts.data
    in_word = ~texts.is_space()
    words = texts.words()
    rows = words.rows
    word_keys = texts.hashes(words.starts, words.ends) + mix64(rows)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, _occurrence_counts(word_keys))

    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigrams = (
        mix64(mix64(word_keys[starts]) + word_keys[starts + 1]) + word_keys[starts + 2]
    )
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[starts[_occurrence_counts(trigrams) > 1, None] + np.arange(3)] = True

    lines = texts.runs(data != ord("\n"))
    has_word = _any_per_span(in_word, lines)
    line_keys = (
        lines.rows << 32 | texts.contents(lines).dictionary_encode().indices.to_numpy()
    )
    n_lines = group_sums(has_word, lines.bounds)

    is_letter = _byte_mask(data, string.ascii_letters) | (data >= 128)
    last_bytes = data[words.ends - 1]
    has_odd_ending = _byte_mask(last_bytes, string.punctuation) & ~_byte_mask(
        last_bytes, ".,;:?)'\""
    )
    counts = {
        "n_words": words.counts,
        "word_chars": group_sums(in_word & (data >> 6 != 2), texts.offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(np.unique(line_keys[has_word]) >> 32, minlength=len(texts)),
        "n_repeat_words": group_sums(is_repeated, words.bounds),
        "n_top_word": top_word_counts,
        "n_letterless_words": group_sums(
            ~_any_per_span(is_letter, words), words.bounds
        ),
        "n_odd_endings": group_sums(has_odd_ending, words.bounds),
    }
    class_counts = {
        name: group_sums(_byte_mask(data, chars), texts.offsets)
        for name, chars in _BYTE_CLASSES.items()
    }
    return make_struct_array(**counts, **class_counts)


def compute_rule_statistics(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, the full-text ``STATISTICS`` and a ``base_failed`` flag for each row.

    ``base_failed`` marks texts that are too short or too repetitive. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words within repeated trigrams.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    counts_df = docs.select(
        key,
        apply_text_udf(_compute_text_statistics, text, f"struct<{fields}>").alias(
            "counts"
        ),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_df.select(key, "counts.*").withColumn(
        "base_failed", F.expr(failure_condition)
    )


def _ratio_features() -> Column:
    return F.array(
        *(
            F.expr(f"if(n_words = 0, 0D, least(1D, {ratio}))")
            for ratio in _RATIO_FEATURE_EXPRS
        )
    )


def _anomaly(forest: IsolationForest) -> Column:
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(
                features.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURE_EXPRS))
            )
        )

    return F.arrow_udf(score, "double")(_ratio_features())


def _calibrate_threshold(labelled_df: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold that misclassifies the fewest labelled rows, taking the middle one on ties."""
    score_bin = F.floor(_anomaly(forest) * _SCORE_STEPS).alias("step")
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    for is_good, bin_index, count in (
        labelled_df.select("good", score_bin).groupBy("good", "step").count().collect()
    ):
        counts[int(is_good), bin_index + 1] = count
    if not (bad_counts.any() and good_counts.any()):
        return DEFAULT_ANOMALY_THRESHOLD
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest trained on good documents, with the anomaly threshold for rejecting a document."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        label: str = "quality",
        n_trees: int = 200,
        tree_rows: int = 128,
        seed: int = DEFAULT_SEED,
    ) -> QualityModel:
        """Fit on the labelled rows (1 = good) of ``compute_rule_statistics`` that pass the heuristic rules.

        The forest is trained on a random sample of at most ``n_trees * tree_rows`` good rows, and the
        threshold is calibrated on all labelled rows. Null labels and keys are ignored, and conflicting
        labels for a key resolve to the minimum. Without good rows, only the heuristic rules apply.
        """
        labels_by_key = (
            labels.groupBy(key).agg((F.min(label) > 0).alias("good")).dropna()
        )
        labelled_df = statistics.filter("NOT base_failed").join(labels_by_key, key)
        good_df = labelled_df.filter("good").select(
            F.col(key).alias("key"), _ratio_features().alias("shares")
        )
        with intermediates():
            sampled_rows = sample_rows(
                good_df, n_trees * tree_rows, seed=seed
            ).collect()
        features = np.array(sorted(row.shares for row in sampled_rows)).reshape(
            -1, len(_RATIO_FEATURE_EXPRS)
        )
        forest = IsolationForest.grow(features, n_trees, tree_rows, _RESOLUTION, seed)
        return cls(forest, _calibrate_threshold(labelled_df, forest))

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly`` and ``kept`` to ``compute_rule_statistics`` output. A score at the threshold is rejected."""
        scored_df = statistics.withColumn("anomaly", _anomaly(self.forest))
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") < self.threshold)
        )


def classify_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a ``QualityModel`` and return each row's statistics and prediction, scanning the texts once.

    Null or empty texts have zero counts and fail the heuristic rules. Duplicate rows get the same
    prediction, and rows with a null key are treated as unlabelled.
    """
    statistics = materialize(compute_rule_statistics(docs, key, text))
    return QualityModel.fit(statistics, labels, key).judge(statistics)
