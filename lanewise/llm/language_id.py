"""Language identification by one-vs-rest kernel ridge regression with a string kernel.

The Nyström method (Williams and Seeger, NIPS 2001) expands each regression over a few landmark
passages. Training then reduces to summing small matrices over the examples, and scoring to one matrix
product per batch of texts, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.llm.matrices import sum_matrices
from lanewise.llm.string_kernel import MAX_NGRAM_ORDER, NgramTable, LandmarkKernel
from lanewise.llm.texts import TextBatch, apply_text_udf, make_struct_array
from lanewise.runtime import broadcast_with_code, materialized, estimate_task_count

UNDETERMINED = "und"
# A label column with more distinct values than this is assumed to be the wrong column and is rejected.
MAX_LANGUAGES = 1024


@dataclass(frozen=True)
class KernelRidgeParams:
    """Hyperparameters for model size and regularization.

    Training uses at most ``max_examples`` distinct full texts, randomly sampled in equal numbers per
    language. ``n_landmarks`` of them, stratified the same way, each provide a landmark: a random passage
    of at most ``landmark_chars``. Every language gets at least one example and one landmark. These limits
    bound the amount of data that is collected and broadcast.
    """

    max_examples: int = 8_000
    n_landmarks: int = 256
    landmark_chars: int = 600
    max_order: int = 4
    penalty: float = 0.01
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        values = (
            self.max_examples,
            self.n_landmarks,
            self.landmark_chars,
            self.max_order,
            self.penalty,
        )
        if min(values) <= 0 or self.max_order > MAX_NGRAM_ORDER:
            raise ValueError(f"Not a usable model: {self}")


def _sanitize_text(text: str) -> Column:
    """Return the text with invalid UTF-8 replaced, or null if it contains no letters."""
    return F.when(F.col(text).rlike(r"\p{L}"), F.make_valid_utf8(text))


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model: the sorted ``languages`` and the ``table`` that gives a text's regression value for each."""

    languages: tuple[str, ...]
    table: NgramTable | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        model: KernelRidgeParams = KernelRidgeParams(),
    ) -> LanguageClassifier:
        """Fit on the labelled rows whose text contains a letter, deduplicated by text and label."""
        rows = docs.select(
            _sanitize_text(text).alias("text"),
            F.col(label).cast("string").alias("lang"),
        ).dropna()
        rows = rows.withColumn("ticket", F.xxhash64(F.lit(model.seed), "text"))
        counts = dict(
            rows.groupBy("lang")
            .agg(F.approx_count_distinct("ticket"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
        if not counts:
            return cls((), None)
        languages = tuple(sorted(counts))
        with materialized(
            _sample_examples(rows, counts, max(model.max_examples // len(counts), 1))
        ) as examples:
            landmarks = _select_landmarks(
                examples, max(model.n_landmarks // len(counts), 1), model.landmark_chars
            )
            kernel = LandmarkKernel.of(landmarks, model.max_order)
            n_landmarks = len(landmarks)
            kernel_bc = broadcast_with_code(docs.sparkSession, kernel)

            def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
                similarities = kernel_bc.value(batch["text"])
                one_hot = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                    :, None
                ] == range(len(languages))
                return similarities.T @ np.hstack([similarities, one_hot])

            repartitioned = examples.repartition(
                estimate_task_count(examples), "ticket"
            )
            sums = sum_matrices(
                repartitioned,
                compute_normal_equations,
                (n_landmarks, n_landmarks + len(languages)),
            )
            kernel_bc.destroy()
        # Landmarks with identical n-grams make the system singular; any solution works, so use the minimum-norm one.
        inverse = np.linalg.pinv(
            sums[:, :n_landmarks] + model.penalty * kernel(landmarks),
            rcond=1e-12,
            hermitian=True,
        )
        return cls(languages, kernel.times(inverse @ sums[:, n_landmarks:]))

    def identify(
        self, docs: DataFrame, text: str = "text", output: str = "language"
    ) -> DataFrame:
        """Add or replace ``output``: a struct of each full text's predicted ``lang`` and a ``score`` from 0 to 1.

        The score is that language's regression value, and ties go to the first language in sorted order.
        The prediction depends only on the text, so duplicate rows get the same result. A text that is null
        or has no letters is ``UNDETERMINED`` with score 0, as is every text if there were no training examples.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        table_bc = broadcast_with_code(docs.sparkSession, self.table)

        def classify(texts: TextBatch) -> pa.Array:
            scores = (
                table_bc.value(texts.array)
                if table_bc.value
                else np.zeros((len(texts), 1))
            )
            has_letter = np.diff(texts.offsets) > 0
            best_idx = np.where(has_letter, scores.argmax(axis=1), len(labels) - 1)
            return make_struct_array(
                lang=labels.take(best_idx),
                score=np.where(has_letter, scores.max(axis=1).clip(0, 1), 0),
            )

        return docs.withColumn(
            output,
            apply_text_udf(
                classify, _sanitize_text(text), "struct<lang: string, score: double>"
            ),
        )


def _sample_examples(
    rows: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample the distinct texts with the lowest ``ticket`` hashes per language, with their rank as ``place``.

    A pre-filter keeps slightly more rows than needed, to avoid shuffling a whole language into one partition.
    """
    oversample_size = 1.2 * per_language + 6 * math.sqrt(per_language) + 10
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, oversample_size / count)
        )
    )
    candidates = rows.filter(
        F.col("ticket") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    return candidates.withColumn("place", rank).filter(F.col("place") <= per_language)


def _select_landmarks(examples: DataFrame, per_language: int, n_chars: int) -> pa.Array:
    start = f"1 + int(pmod(ticket, greatest(length(text) - {n_chars}, 0) + 1))"
    selected = examples.filter(F.col("place") <= per_language)
    passages = selected.selectExpr(
        "lang", "place", f"substr(text, {start}, {n_chars}) AS passage"
    ).toArrow()
    return passages.sort_by([("lang", "ascending"), ("place", "ascending")])[
        "passage"
    ].combine_chunks()
