"""Extract the contexts of every byte in a text batch, processing each repeated piece of text only once.

A byte's contexts are the preceding one to four bytes, plus the current word prefix or, after whitespace,
the previous word. An *event* is a (context, byte) pair. Byte 5-grams and words repeat so often that
texts have far fewer distinct events than bytes.

ASCII letters are lowercased and an end marker is appended to each text. Contexts never cross a marker.
A context key packs the context's bytes, with the most recent in the highest byte and the context type in
the lowest. For words of eight bytes or more, the key holds the most recent byte and a 55-bit hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.texts import (
    GOLDEN_RATIO_64,
    TextBatch,
    counts_to_offsets,
    group_sums,
    concat_ranges,
    mix64,
    iter_text_slices,
)

ORDERS = (1, 2, 3, 4)
# Sentinel byte that never occurs in UTF-8. It terminates a text and serves as the context of its first byte.
_END_MARKER = 0xFF
_IS_WORD_DELIMITER = np.isin(np.arange(256), [*b" \t\n\v\f\r", _END_MARKER])
_WINDOW_BYTES = 8
_SUFFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_WINDOW_BYTES + 1)], np.uint64
)
_NGRAM_MASK = _SUFFIX_MASKS[max(ORDERS) + 1]
# Batch size for factorizing keys, chosen so that intermediate arrays fit in the CPU cache.
_RUN_KEYS = 1 << 14


class Events(NamedTuple):
    """Parallel arrays in which ``counts[i]`` is the number of times ``symbols[i]`` followed ``contexts[i]``."""

    contexts: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, *parts: Events) -> Events:
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def pairs(self) -> np.ndarray:
        """Byte pair index of each event: ``256 * previous_byte + symbol``."""
        return self.contexts.view(np.uint8)[7::8].astype(np.uint16) << 8 | self.symbols

    @property
    def end_words(self) -> np.ndarray:
        """Mask of events whose context is a complete word and whose symbol is whitespace or the end marker."""
        key_bytes = self.contexts.view(np.uint8)
        return (
            (key_bytes[::8] > max(ORDERS))
            & _IS_WORD_DELIMITER.take(self.symbols)
            & ~_IS_WORD_DELIMITER.take(key_bytes[7::8])
        )


class Pieces(NamedTuple):
    """Texts dictionary-encoded as the ``ids`` of distinct pieces. The IDs of text ``i`` start at ``text_bounds[i]``.

    Piece ``p`` spans bytes ``bounds[p]`` to ``bounds[p + 1]``. ``events`` has one row per context type,
    holding the event ID of each of those bytes.
    """

    events: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    text_bounds: np.ndarray


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1], [True]])
    )


def byte_pairs(texts: TextBatch) -> np.ndarray:
    """Return the byte pair index (see ``Events.pairs``) of every byte and end marker."""
    padded, _ = _add_end_markers(texts)
    return (
        padded[_WINDOW_BYTES - 1 : -1].astype(np.uint16) << 8 | padded[_WINDOW_BYTES:]
    )


def count_events(texts: TextBatch, weights: np.ndarray) -> Events:
    """Count events across all texts using per-text ``weights``. The result may contain a few duplicate events."""
    padded, text_bounds = _add_end_markers(texts)
    word_events, pieces = _build_word_events(padded[_WINDOW_BYTES:], text_bounds)
    piece_counts = np.bincount(pieces.ids, weights.repeat(np.diff(pieces.text_bounds)))
    word_events.counts[:] = np.bincount(
        pieces.events[0], piece_counts.repeat(np.diff(pieces.bounds))
    )
    del pieces
    # Pack the text's weight ID into the low bytes of each 5-gram key, so one sort counts 5-grams for all weights.
    unique_weights, weight_ids = np.unique_inverse(weights)
    keys = _sliding_byte_windows(padded) & _NGRAM_MASK
    keys |= weight_ids.astype(np.min_scalar_type(len(unique_weights))).repeat(
        np.diff(text_bounds)
    )
    keys.sort()
    bounds = run_bounds(keys)
    keys = keys[bounds[:-1]]
    return Events.joined(
        word_events,
        _build_ngram_events(
            keys, np.diff(bounds) * unique_weights[keys & ~_NGRAM_MASK]
        )[0],
    )


def extract_events_and_pieces(texts: TextBatch) -> tuple[Events, Pieces, Pieces]:
    """Return the events of ``count_events`` with zero counts, plus the texts encoded as n-gram and word pieces."""
    padded, text_bounds = _add_end_markers(texts)
    word_events, word_pieces = _build_word_events(padded[_WINDOW_BYTES:], text_bounds)
    ids, unique_idx = _factorize(_sliding_byte_windows(padded), _NGRAM_MASK)
    ngram_events, event_ids = _build_ngram_events(
        _sliding_byte_windows(padded)[unique_idx], np.zeros(len(unique_idx), np.int64)
    )
    ngram_pieces = Pieces(
        len(word_events.counts) + event_ids,
        np.arange(len(unique_idx) + 1),
        ids,
        text_bounds,
    )
    return Events.joined(word_events, ngram_events), ngram_pieces, word_pieces


def _add_end_markers(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, append an end marker to each and left-pad the buffer with one window of markers.

    Returns the buffer and the text offsets, which exclude the padding.
    """
    lower = pc.ascii_lower(texts.array.view(pa.large_string())).view(pa.large_binary())
    terminated = TextBatch(
        pc.binary_join_element_wise(
            lower, *(pa.scalar(x, lower.type) for x in (bytes([_END_MARKER]), b""))
        )
    )
    return (
        np.append(np.full(_WINDOW_BYTES, _END_MARKER, np.uint8), terminated.data),
        terminated.offsets,
    )


def _sliding_byte_windows(padded: np.ndarray) -> np.ndarray:
    """Return a uint64 view of the eight-byte window ending at each byte after the padding."""
    return np.ndarray(
        len(padded) - _WINDOW_BYTES, "<u8", padded, offset=1, strides=(1,)
    )


def _build_ngram_events(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[Events, np.ndarray]:
    """Return the events of the given 5-grams, and each 5-gram's event ID for every context order.

    ``ngrams`` must be sorted ascending, so that 5-grams sharing an event are adjacent.
    """
    parts, event_ids, id_offset = [], [], 0
    for order in ORDERS:
        bounds = run_bounds(ngrams & _SUFFIX_MASKS[order + 1])
        unique_ngrams = ngrams[bounds[:-1]]
        contexts = unique_ngrams << 8 & _SUFFIX_MASKS[order]
        for lag in range(1, order):
            contexts[
                (contexts >> 64 - 8 * lag).astype(np.uint8) == _END_MARKER
            ] &= _SUFFIX_MASKS[lag]
        parts.append(
            Events(
                contexts | np.uint64(order),
                (unique_ngrams >> 56).astype(np.uint8),
                group_sums(counts, bounds),
            )
        )
        event_ids.append(
            (id_offset + np.arange(len(unique_ngrams))).repeat(np.diff(bounds))
        )
        id_offset += len(unique_ngrams)
    return Events.joined(*parts), np.array(event_ids)


def _build_word_events(
    data: np.ndarray, text_bounds: np.ndarray
) -> tuple[Events, Pieces]:
    """Build the word-context events and encode the texts as pieces.

    A token ends with whitespace or an end marker and yields two pieces: the transition from the
    previous token to its first byte, and its remaining bytes.
    """
    token_bounds = np.append(
        0,
        np.flatnonzero((data == 32) | (data - np.uint8(9) < 5) | (data == _END_MARKER))
        + 1,
    )
    tokens, token_ids, n_shared = _deduplicate_tokens(data, token_bounds)
    keys = _prefix_keys(tokens)
    last_idx = tokens.offsets[1:] - 1
    n_events = np.diff(tokens.offsets) - 1
    unshared_idx = concat_ranges(tokens.offsets[:-1] + n_shared, n_events - n_shared)
    # The last token ends with an end marker, so it can safely wrap around to precede the first.
    transitions = np.roll(token_ids, 1).astype(np.uint64) << 8 | data[token_bounds[:-1]]
    transition_ids, unique_idx = _factorize(transitions)
    transitions = transitions[unique_idx]
    token_keys = np.where(
        tokens.data[last_idx] == _END_MARKER, _SUFFIX_MASKS[1], keys[last_idx]
    )
    contexts = np.concatenate([keys[unshared_idx], token_keys[transitions >> 8]])
    symbols = np.concatenate(
        [tokens.data[unshared_idx + 1], transitions.astype(np.uint8)]
    )
    return Events(contexts, symbols, np.zeros(len(contexts), np.int64)), Pieces(
        np.append(
            _assign_event_ids(n_events, n_shared),
            np.arange(len(unshared_idx), len(contexts)),
        )[None],
        counts_to_offsets(np.append(n_events, np.ones(len(transitions), int))),
        np.column_stack([transition_ids + len(tokens), token_ids]).ravel(),
        2 * token_bounds.searchsorted(text_bounds),
    )


def _deduplicate_tokens(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[TextBatch, np.ndarray, np.ndarray]:
    """Deduplicate tokens by hash and sort them by their first eight bytes.

    Returns the distinct tokens, the token ID of each occurrence, and the number of events each token
    shares with the previous one in sort order.
    """
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    occurrences = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    hashes = [
        batch.hashes(batch.offsets[:-1], batch.offsets[1:])
        for batch in iter_text_slices(occurrences, 4 * _RUN_KEYS)
    ]
    ids, unique_idx = _factorize(np.concatenate(hashes))
    windows = np.ndarray(
        len(data),
        ">u8",
        np.append(data, np.zeros(_WINDOW_BYTES, np.uint8)),
        strides=(1,),
    )
    prefixes = windows[bounds[unique_idx]] & _SUFFIX_MASKS.take(
        bounds[unique_idx + 1] - bounds[unique_idx], mode="clip"
    )
    order = np.argsort(prefixes, kind="stable")
    ranks = np.empty(len(prefixes), np.int32)
    ranks[order], prefixes = np.arange(len(order)), prefixes[order]
    n_shared = sum(
        (prefixes[1:] ^ prefixes[:-1]) & mask == 0 for mask in _SUFFIX_MASKS[2:]
    )
    return (
        TextBatch(occurrences.take(unique_idx[order])),
        ranks.take(ids),
        np.append(0, n_shared),
    )


def _assign_event_ids(n_events: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
    """Assign IDs to each token's events, reusing the IDs of events shared with the previous token."""
    base_ids = counts_to_offsets(n_events - n_shared)[:-1] - n_shared
    starts = counts_to_offsets(n_events)[:-1]
    event_ids = concat_ranges(base_ids, n_events)
    for position in range(n_shared.max()):
        is_shared = n_shared > position
        source_idx = np.maximum.accumulate(np.arange(len(is_shared)) * ~is_shared)
        event_ids[starts[is_shared] + position] = (
            base_ids[source_idx[is_shared]] + position
        )
    return event_ids


def _prefix_keys(tokens: TextBatch) -> np.ndarray:
    """Compute the context key for every prefix of every token."""
    lengths = concat_ranges(1, np.diff(tokens.offsets))
    keys = _sliding_byte_windows(
        np.append(np.zeros(_WINDOW_BYTES, np.uint8), tokens.data)
    ) & _SUFFIX_MASKS.take(lengths, mode="clip")
    long_idx = np.flatnonzero(lengths >= _WINDOW_BYTES)
    hashes = mix64(keys[long_idx] + lengths[long_idx].view(np.uint64) * GOLDEN_RATIO_64)
    hash_sums = hashes.cumsum()
    starts = np.arange(len(long_idx)) - (lengths[long_idx] - _WINDOW_BYTES)
    keys |= (lengths + _WINDOW_BYTES).astype(np.uint8)
    keys[long_idx] = (
        keys[long_idx] & _SUFFIX_MASKS[1]
        | (hash_sums - hash_sums[starts] + hashes[starts]) >> 8
        | 0x80
    )
    return keys


def _factorize(
    values: np.ndarray, mask: np.uint64 = _SUFFIX_MASKS[-1]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense IDs to the distinct keys ``values & mask`` in ascending key order.

    Returns the ID of each value and the index of one occurrence of each ID. Keys are deduplicated in a
    hash table without probing, so only the table's entries and the few colliding values need sorting.
    """
    bits = min(len(values).bit_length(), 19)
    keys = np.zeros(1 << bits, np.uint64)
    source_idx = np.full(1 << bits, -1, np.int32)
    # Key 0 hashes to slot 0, so initialise that slot to another value to avoid a false hit.
    keys[0], ids, collisions = 1, np.empty(len(values), np.int32), []
    for start in range(0, len(values), _RUN_KEYS):
        batch = values[start : start + _RUN_KEYS] & mask
        ids[start : start + _RUN_KEYS] = slots = (
            batch * GOLDEN_RATIO_64 >> 64 - bits
        ).view(np.int64)
        misses = np.flatnonzero(keys.take(slots, mode="wrap") != batch)
        inserts = misses[source_idx[slots[misses]] < 0]
        source_idx[slots[inserts]] = start + inserts
        keys[slots[inserts]] = batch[source_idx[slots[inserts]] - start]
        collisions.append(start + misses[keys[slots[misses]] != batch[misses]])
    collision_idx = np.concatenate(collisions)
    occupied = np.flatnonzero(source_idx >= 0)
    unique_keys, key_ids = np.unique_inverse(
        np.append(keys[occupied], values[collision_idx] & mask)
    )
    id_by_slot = np.empty(len(keys), np.int32)
    unique_idx = np.empty(len(unique_keys), np.int64)
    id_by_slot[occupied], unique_idx[key_ids] = key_ids[: len(occupied)], np.append(
        source_idx[occupied], collision_idx
    )
    for start in range(0, len(values), _RUN_KEYS):
        ids[start : start + _RUN_KEYS] = id_by_slot.take(
            ids[start : start + _RUN_KEYS], mode="wrap"
        )
    ids[collision_idx] = key_ids[len(occupied) :]
    return ids, unique_idx
