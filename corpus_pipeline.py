"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last return only the ``documents`` columns. Null text is treated as empty,
and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import jaccard_join, packing, pii, queries, toxicity
from lanewise.llm.mixing import SourceMix
from lanewise.llm.tables import read_corpus_table
from lanewise.runtime import intermediates, resolve_output_folder
from lanewise.session import get_session
from lanewise.sources.files import archive_existing_output

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.expr("bigint(coalesce(length(text), 0))"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Duplicate rows get the same prediction."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), queries.toxicity_training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` in each group."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return _with_char_count(pii.redact_pii(docs.select(*DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Copies keep their ``doc_id``."""
    return _with_char_count(
        SourceMix(queries.round_robin_source_weights(docs)).apply(
            docs.select(*DOCUMENT_COLUMNS)
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs packed into 1024-token sequences. ``copy_no`` distinguishes copies."""
    chunks = packing.pack_documents(docs, queries.tokenizer_path(), repeats_apart=True)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_pii),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each stage writes ``<name>.parquet``, which the next one reads."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        path = archive_existing_output(spark, f"{output_root}/{name}.parquet")
        with intermediates():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir", metavar="corpus_dir")
    parser.add_argument("output_dir")
    folders = vars(parser.parse_args())
    run(get_session(), **folders)
