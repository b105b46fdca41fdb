"""Batch tokenization with a ``tokenizers`` vocabulary file, much faster than encoding each text separately."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lanewise.llm.texts import (
    TextBatch,
    counts_to_offsets,
    group_sums,
    iter_text_slices,
)
from lanewise.sources import files

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its byte-to-Unicode table.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_PLAIN_WORD_BYTES = 64
_GENERAL_SLICE_BYTES = 1 << 17


def _merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order; otherwise return an empty dict."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")
    whitespace_flags = (
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    is_byte_level = (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    if not is_byte_level or any(chain(unsupported_options, affixes, whitespace_flags)):
        return {}
    unused_codepoints = count(256)
    codepoint_to_byte = {
        byte if byte in _PRINTABLE_BYTES else next(unused_codepoints): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or merged_tokens != sorted(
        merged_tokens, key=vocab.get
    ):
        return {}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks so executors do not need the file.

    Byte-level BPE never merges across the space before a word, so texts are split there and each
    distinct segment is encoded once. Plain words use ``tiktoken`` with the file's merge ``ranks``,
    which is several times faster. All other segments and vocabulary types fall back to ``tokenizers``.
    """

    definition: str
    id_type: np.dtype
    ranks: dict[bytes, int]
    added_token_leads: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        definition = files.read_bytes(spark, path).decode()
        config = json.loads(definition)
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        return cls(
            definition,
            np.dtype("<u2" if max_id < 1 << 16 else "<u4"),
            _merge_ranks(config),
            lead_bytes,
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them, without adding special tokens."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.ranks:
            spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
            is_boundary[spaces] = ~_byte_table(
                _WHITESPACE_LEAD_BYTES + self.added_token_leads
            )[texts.data[spaces + 1]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = texts.between(boundaries).dictionary_encode()
        is_plain = self._are_plain_words(TextBatch(segments.dictionary))
        plain = segments.dictionary.filter(is_plain)
        fallback = segments.dictionary.filter(~is_plain)
        chunks = [
            *map(self._encode_words, iter_text_slices(plain)),
            *map(self._encode_any, iter_text_slices(fallback, _GENERAL_SLICE_BYTES)),
        ]
        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        encoded = (
            pa.chunked_array(chunks, self._list_type)
            .combine_chunks()
            .take(positions)
            .take(segments.indices)
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def _are_plain_words(self, segments: TextBatch) -> np.ndarray:
        """Flag segments both libraries encode identically: a space plus a short word in a script long supported by Unicode."""
        lengths = np.diff(segments.offsets)
        starts = segments.offsets[:-1]
        is_unsupported_byte = _byte_table(
            bytes(range(0xE0, 0x100)) + self.added_token_leads
        )[segments.data]
        is_word = (segments.data[starts] == ord(" ")) & ~_byte_table(
            _WHITESPACE_LEAD_BYTES
        )[segments.data[starts + (lengths > 1)]]
        is_supported = (lengths <= _PLAIN_WORD_BYTES) & (
            group_sums(is_unsupported_byte, segments.offsets) == 0
        )
        return bool(self.ranks) & is_word & is_supported

    def _encode_words(self, words: TextBatch) -> pa.Array:
        """Encode all words in one call, then split the ids per word using the token byte lengths."""
        encoding, token_lengths = self._word_encoding
        try:
            ids = encoding.encode_to_numpy(words.data.tobytes().decode())
        except UnicodeDecodeError:
            return self._encode_any(words)
        offsets = np.searchsorted(counts_to_offsets(token_lengths[ids]), words.offsets)
        return pa.LargeListArray.from_arrays(offsets, ids.astype(self.id_type))

    def _encode_any(self, segments: TextBatch) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            segments.strings(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._list_type)

    @property
    def _list_type(self) -> pa.DataType:
        return pa.large_list(pa.from_numpy_dtype(self.id_type))

    @cached_property
    def _word_encoding(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        token_lengths = np.zeros(max(self.ranks.values()) + 1, np.int32)
        token_lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        return encoding, token_lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _byte_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
