"""Ranked BM25 search over an inverted index that is sharded by document.

Each task indexes the texts that it reads, so neither texts nor postings are shuffled and frequent terms
cause no skew. Queries are broadcast to all shards in blocks of bounded size. Each shard returns its top k
per query, using ``maxscore``, and these are merged. The result is identical to scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from lanewise.llm import postings
from lanewise.llm.maxscore import find_top_k_documents
from lanewise.llm.postings import Bm25, PostingLists
from lanewise.llm.texts import TextBatch, counts_to_offsets, apply_text_udf
from lanewise.operators.ordering import with_running_total
from lanewise.runtime import broadcast_with_code, materialize, create_scratch_folder

# Approximate amount of text per index shard and per query block.
_SHARD_BYTES = 1 << 24
_QUERY_BLOCK_BYTES = 1 << 22
# Fixed per-row overhead, so that shards and blocks of empty texts are bounded too.
_ROW_BYTES = 64
_TASKS_PER_MERGE = 1024


class _QueryBlock(NamedTuple):
    """Tokenized queries. Query ``i`` has ``terms[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    keys: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> _QueryBlock:
        vocabulary, terms, lengths = postings.factorize_terms(
            queries["text"].combine_chunks()
        )
        pairs = np.unique(np.arange(len(queries)).repeat(lengths) << 32 | terms)
        bounds = counts_to_offsets(np.bincount(pairs >> 32, minlength=len(queries)))
        return cls(
            queries["key"].combine_chunks(), vocabulary, pairs.astype(np.int32), bounds
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index: the materialized ``shards`` (one row each), corpus ``scoring`` and document ``key`` column name."""

    shards: DataFrame
    scoring: Bm25
    key: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        k1_tenths: int = 20,
        b_percent: int = 50,
    ) -> LexicalIndex:
        """Index all terms of each full text; other columns are ignored.

        A null or empty text has no terms, is excluded from all statistics and never matches. Duplicate
        rows and rows with a null key are each indexed as a separate document.
        """
        if k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )
        rows = docs.select(key, text).toDF("key", "text")
        doc_length = apply_text_udf(
            lambda texts: pa.array(postings.term_spans(texts).counts), "text", "bigint"
        )
        totals = (
            rows.select(doc_length.alias("n"))
            .selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)")
            .first()
        )
        scoring = Bm25(*totals, k1_tenths, b_percent)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch_into_shards(batches):
                keys, texts = (
                    column.combine_chunks() for column in table.sort_by("key").columns
                )
                if shard := postings.build_shard(texts, scoring):
                    key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
                    yield pa.record_batch(
                        {"keys": key_list}
                        | {name: [value] for name, value in shard.items()}
                    )

        shard_fields = (
            StructField(name, BinaryType()) for name in postings.SHARD_COLUMNS
        )
        schema = StructType(
            [StructField("keys", ArrayType(rows.schema["key"].dataType)), *shard_fields]
        )
        return cls(materialize(rows.mapInArrow(index_partition, schema)), scoring, key)

    def search(
        self, queries: DataFrame, key: str = "query_id", text: str = "text", k: int = 10
    ) -> DataFrame:
        """Return each query's top ``k`` documents with a positive score: ``query_id``, ``rank``, their key and ``score``.

        Repeated query terms count once. Ties are broken by ascending key, nulls last. A query without
        terms returns no rows, and duplicate query rows each get their own ranking.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        rows = queries.select(key, text).toDF("key", "text")
        with_sizes = rows.selectExpr(
            "*", f"coalesce(octet_length(text), 0) + {_ROW_BYTES + 8 * k} AS size"
        )
        with_offsets = with_running_total(
            with_sizes, [F.monotonically_increasing_id()], "size", "before"
        )
        blocks = materialize(
            with_offsets.selectExpr(
                "key", "text", f"before DIV {_QUERY_BLOCK_BYTES} AS block"
            ),
            ["block"],
        )
        scratch_dir = create_scratch_folder(spark)
        schema = self._hit_schema(rows)
        for [block_id] in blocks.select("block").distinct().collect():
            block = _QueryBlock.of(blocks.filter(F.col("block") == block_id).toArrow())
            block_bc = broadcast_with_code(spark, block)
            shard_hits = self._heaps(
                block_bc, self._weights(block_bc, len(block.vocabulary)), k, schema
            )
            _merge_top_k(shard_hits, k).select(*schema.names).write.parquet(
                f"{scratch_dir}/{block_id}"
            )
            block_bc.destroy()
        hits = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(scratch_dir)
        )
        return hits.toDF("query_id", "rank", self.key, "score")

    def _hit_schema(self, queries: DataFrame) -> StructType:
        field_types = {
            "query_key": queries.schema["key"].dataType,
            "rank": IntegerType(),
            "doc_key": self.shards.schema["keys"].dataType.elementType,
            "score": LongType(),
        }
        return StructType([StructField(*field) for field in field_types.items()])

    def _weights(self, block_bc: Broadcast[_QueryBlock], n_terms: int) -> np.ndarray:
        """Compute the weight of each term in a query block from its document frequency across all shards."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(n_terms, np.int64)
            for shard in _iter_rows(batches):
                term_ids = postings.find_terms(shard, block_bc.value.vocabulary)
                doc_freqs += postings.read_shard_array(shard, "doc_counts")[
                    term_ids
                ] * (term_ids >= 0)
            yield pa.record_batch(
                {"term": np.flatnonzero(doc_freqs), "n_docs": doc_freqs[doc_freqs > 0]}
            )

        partials = self.shards.select(*postings.VOCABULARY_COLUMNS).mapInArrow(
            count_doc_freqs, "term bigint, n_docs bigint"
        )
        terms, n_docs = partials.groupBy("term").sum("n_docs").toArrow().columns
        weights = np.zeros(n_terms, np.int64)
        weights[terms.to_numpy()] = [
            self.scoring.weight(doc_freq) for doc_freq in n_docs.to_pylist()
        ]
        return weights

    def _heaps(
        self,
        block_bc: Broadcast[_QueryBlock],
        weights: np.ndarray,
        k: int,
        hit_schema: StructType,
    ) -> DataFrame:
        """Return each shard's top hits per ``query_no``. A task's earlier shards raise the pruning threshold for later ones."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = block_bc.value
            scores_by_query = np.zeros((len(block.keys), k), np.int64)
            for shard in _iter_rows(batches):
                posting_lists, term_ids, hits = (
                    PostingLists(shard),
                    postings.find_terms(shard, block.vocabulary),
                    [],
                )
                is_scorable = (term_ids >= 0) & (weights > 0)
                for terms, top_scores in zip(
                    np.split(block.terms, block.bounds[1:-1]), scores_by_query
                ):
                    terms = terms[is_scorable[terms]]
                    hits.append(
                        find_top_k_documents(
                            posting_lists, term_ids[terms], weights[terms], top_scores
                        )
                    )
                    top_scores[:] = np.sort(np.concatenate([top_scores, hits[-1][1]]))[
                        -k:
                    ]
                query_idx = np.arange(len(hits)).repeat([len(docs) for docs, _ in hits])
                docs, scores = map(np.concatenate, zip(*hits))
                columns = [
                    block.keys.take(query_idx),
                    shard["keys"].values.take(docs),
                    scores,
                    query_idx,
                ]
                yield pa.record_batch(columns, schema.names)

        schema = StructType(
            [field for field in hit_schema if field.name != "rank"]
        ).add("query_no", LongType())
        return self.shards.mapInArrow(search_partition, schema)


def _merge_top_k(shard_hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows with their ``rank``. Merging in two stages limits the fan-in per task."""
    rows = shard_hits.withColumn(
        "tasks", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
    )
    for partition_keys in (["query_no", "tasks"], ["query_no"]):
        window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_key")
        )
        rows = rows.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    return rows


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _rebatch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's rows into tables, flushing each after the row that brings it to ``_SHARD_BYTES``."""
    buffer, remaining_bytes = [], _SHARD_BYTES
    for batch in batches:
        while len(batch):
            cumulative_bytes = TextBatch(
                batch["text"]
            ).offsets + _ROW_BYTES * np.arange(len(batch) + 1)
            n_rows = min(np.searchsorted(cumulative_bytes, remaining_bytes), len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], _SHARD_BYTES
    if buffer:
        yield pa.Table.from_batches(buffer)
