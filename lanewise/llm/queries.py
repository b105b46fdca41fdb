"""Report queries over a corpus directory. Each applies one operator, with default settings, to a full table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    jaccard_join,
    lm_scoring,
    main_text,
    packing,
    pii,
    quality,
    toxicity,
)
from lanewise.llm.language_id import LanguageClassifier
from lanewise.llm.lexical_search import LexicalIndex
from lanewise.llm.mixing import SourceMix
from lanewise.llm.tables import read_corpus_table
from lanewise.llm.whitening import Moments, Whitening, finite_vector_or_null
from lanewise.operators.ordering import with_global_row_number
from lanewise.runtime import (
    materialize_result,
    materialized,
    with_columns_evaluated_once,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
N_FOLDS = 5
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
LANGUAGE_ID_FOLDS, LANGUAGE_ID_TEST_FOLD = 4, 2
GRID_STEPS = 256


def in_fold(fold: int, n_folds: int = N_FOLDS) -> Column:
    """Return whether a document hashes to ``fold``, for train/test splits. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, defaulting to the local directory ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"


def round_robin_source_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    ranked_df = with_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    return ranked_df.selectExpr("source", "place % 3 + 1 AS weight")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four core PII types."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.with_pii_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        F.coalesce(F.array_max("pii.score"), F.lit(0.0)).alias("top_score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and list the pieces with a checksum of their token ids."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.with_toxicity(
        docs, toxicity_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained without the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return lm_scoring.score_language(docs, ~in_fold(LANGUAGE_TEST_FOLD)).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_log10_probability AS base_score",
        "log10_probability AS score",
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass both the heuristic rules and the isolation forest's anomaly check."""
    scored_df = quality.classify_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = main_text.with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under round-robin source weights of 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = SourceMix(round_robin_source_weights(docs)).plan(docs)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies + part AS taken",
        "copies",
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Rank the top ``k`` matching documents for each benchmark item to detect possible benchmark contamination."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = materialize_result(
        lambda: LexicalIndex.build(docs).search(items, "item_id", k=k)
    )
    return matches.withColumnRenamed("query_id", "item_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(LANGUAGE_ID_TEST_FOLD, LANGUAGE_ID_FOLDS)
    predictions = LanguageClassifier.fit(docs.filter(~is_held_out)).identify(docs)
    predicted_lang = F.col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), predicted_lang, "language.score"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per valid embedding and component.

    The fit uses the ``n`` distinct quantized points so that duplicates do not bias the components.
    ``deviation`` is a point's squared distance from their mean, multiplied by ``n`` squared. It is exact,
    or null on 64-bit overflow. ``identity_error`` is the maximum absolute difference between the identity
    matrix and the covariance of the fitted points after whitening.

    Duplicate rows are preserved, short vectors are zero-padded, and zero-variance directions are
    dropped, so the result is empty if the table is empty or all points are identical.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        finite_vector_or_null("embedding").isNotNull()
    )
    points = with_columns_evaluated_once(
        vectors,
        point=F.expr(f"transform(embedding, entry -> floor({GRID_STEPS} * entry))"),
    )
    with materialized(points.select("point").distinct()) as distinct_points:
        whitening = Whitening.fit(distinct_points, "point", n_components)
        covariance = Moments.of(
            whitening.apply(distinct_points, "point"), "whitened"
        ).covariance
        sums = sorted(
            distinct_points.select(F.posexplode("point"))
            .groupBy("pos")
            .agg(F.try_sum("col"))
            .collect()
        )
    count = whitening.moments.count
    totals = F.lit([total for _, total in sums]).cast("array<bigint>")
    diffs_sql = f"zip_with(point, totals, (entry, total) -> try_subtract(try_multiply({count}L, nvl(entry, 0)), total))"
    deviation = F.expr(
        f"aggregate({diffs_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    )
    whitened_df = whitening.apply(
        points.withColumn("totals", totals).withColumn("deviation", deviation), "point"
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))).alias(
            "identity_error"
        ),
    )
