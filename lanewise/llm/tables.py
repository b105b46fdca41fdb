"""Schemas and reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.tables import read_parquet, repartition_if_small

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across the cores if it is too small to scan in parallel."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_if_small(read_parquet(spark, path, TABLES[name]), path)
