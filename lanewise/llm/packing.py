"""Pack documents into training sequences in the order of a space-filling curve.

Documents are concatenated in Hilbert key order and split at sequence boundaries. Adjacent documents
in a sequence are therefore similar, and only the final sequence can be incomplete. Only keys and token
counts are range-sorted; each text is tokenized once, and its token IDs are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.hilbert import compute_hilbert_keys
from lanewise.llm.texts import (
    TextBatch,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
    iter_text_slices,
    make_struct_array,
)
from lanewise.llm.tokens import Vocabulary
from lanewise.operators.ordering import with_running_total
from lanewise.runtime import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Large slices batch more words into each tokenizer call.
_ENCODE_SLICE_BYTES = 1 << 23
_PIECE_SCHEMA = "copy_no int, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _tokenize_column(text_col: str, vocabulary: Vocabulary, end_id: int) -> Column:
    def encode(texts: TextBatch) -> pa.Array:
        token_ids, offsets = vocabulary.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        hilbert_keys = np.concatenate(
            [compute_hilbert_keys(batch) for batch in iter_text_slices(texts.array)]
        )
        return make_struct_array(
            curve_key=hilbert_keys,
            doc_tokens=np.diff(offsets),
            ids=_as_binary(token_ids, offsets),
        )

    return apply_text_udf(
        encode,
        text_col,
        "struct<curve_key: bigint, doc_tokens: bigint, ids: binary>",
        _ENCODE_SLICE_BYTES,
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using each document's ``position`` in the global token stream."""
    token_bytes = TextBatch(batch["ids"])
    positions = batch["position"].to_numpy()
    token_counts = np.diff(token_bytes.offsets) // id_type.itemsize
    first_sequence_ids = positions // sequence_length
    n_pieces = (
        (positions + token_counts - 1) // sequence_length - first_sequence_ids + 1
    )
    row_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    sequence_ids = concat_ranges(first_sequence_ids, n_pieces)
    starts = np.maximum(sequence_ids * sequence_length, positions[row_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length,
            (positions + token_counts)[row_indices],
        )
        - starts
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "copy_no": batch["copy_no"].take(row_indices),
            "start": starts - positions[row_indices],
            "length": lengths,
            "doc_tokens": token_counts[row_indices],
            "sequence_id": sequence_ids,
            "offset": starts % sequence_length,
            "ids": _as_binary(
                token_bytes.data.view(id_type).astype(_TOKEN_ID_DTYPE),
                counts_to_offsets(lengths),
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    repeats_apart: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split at sequence boundaries, returning one row per piece.

    Each piece has its document's ``key``; a ``start`` and ``length`` within the document's ``doc_tokens``;
    a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0; and ``ids`` as little-endian
    unsigned 32-bit integers. Null or empty text yields only ``end_id``. Hilbert key ties are broken by ``key``.

    Every row is packed, including duplicates. For upsampled input with a few rows per key,
    ``repeats_apart`` numbers the duplicates in ``copy_no`` and sorts by that before the Hilbert key,
    so that copies of a text are not adjacent. Otherwise ``copy_no`` is 0.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    columns = (
        F.monotonically_increasing_id(),
        key,
        _tokenize_column(text, vocabulary, end_id),
    )
    encoded_df = materialize(
        docs.select(*columns)
        .toDF("row", "key", "encoded")
        .select("row", "key", "encoded.*")
    )
    copy_no = (
        F.row_number().over(Window.partitionBy("key", "curve_key").orderBy("row")) - 1
    )
    keys_df = encoded_df.drop("ids").withColumn(
        "copy_no", copy_no if repeats_apart else F.lit(0)
    )
    positions_df = with_running_total(
        keys_df, ["copy_no", "curve_key", "key", "row"], "doc_tokens", "position"
    )
    joined_df = encoded_df.select("row", "ids").join(
        positions_df.hint("shuffle_hash"), "row"
    )

    def split_documents(
        batches: Iterator[pa.RecordBatch], id_type: np.dtype = vocabulary.id_type
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, id_type, sequence_length)
            for batch in batches
        )

    schema = f"key {encoded_df.schema['key'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return (
        joined_df.select("key", "copy_no", "position", "ids")
        .mapInArrow(split_documents, schema)
        .withColumnRenamed("key", key)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into ``input_ids``, with ``n_tokens`` and ``piece_offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    def pad_sequences(token_bytes: TextBatch) -> pa.Array:
        token_counts = np.diff(token_bytes.offsets) // _TOKEN_ID_DTYPE.itemsize
        offsets = counts_to_offsets(
            np.where(token_counts & (token_counts - 1), sequence_length, token_counts)
        )
        padded_ids = np.full(offsets[-1], pad_id, np.int32)
        padded_ids[concat_ranges(offsets[:-1], token_counts)] = token_bytes.data.view(
            _TOKEN_ID_DTYPE
        )
        return pa.ListArray.from_arrays(offsets, padded_ids)

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    input_ids = apply_text_udf(pad_sequences, concatenated_ids, "array<int>").alias(
        "input_ids"
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        input_ids,
    )
