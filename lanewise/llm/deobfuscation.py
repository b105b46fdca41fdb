"""Noisy-channel restoration of obfuscated words, such as "1d10t", "i d i o t" and "idiooot".

Every character has one or more candidate readings: itself, a letter that it resembles, or a deletion
if it only repeats a letter or spaces out a word. The candidates form a lattice, and Viterbi decoding
finds the minimum-cost path under the channel model and a character 4-gram model of the corpus.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lanewise.llm.counting import aggregate_counts
from lanewise.llm.texts import (
    TextBatch,
    counts_to_offsets,
    apply_text_udf,
    concat_ranges,
)

# Maps characters to the letters they can represent: leetspeak, masks, and Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "€": "e",
        "!": "i",
        "|": "il",
        "+": "t",
        "#": "h",
        "*": "aeiou",
    },
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
    **{"α": "a", "ι": "i", "ο": "o"},
}
# Treated as punctuation at a word boundary.
_WORD_INTERNAL_CHARS = "!|+#*"
_SEPARATORS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Maximum distance from a homoglyph or gap to a real letter, across other homoglyphs and gaps.
_MAX_LETTER_DISTANCE = 6

# Channel model: the cost of each substitution or deletion, in nats.
_SUBSTITUTION_COST = 1.0
_LONG_REPEAT_COST, _DOUBLE_COST = 0.5, 7.0
_SPACED_OUT_COST, _SPLIT_WORD_COST = -2.0, 4.0

# Model alphabet: whitespace, a to z (ignoring accents), and these character classes.
_SPACE = 0
_OTHER_LETTER = 27
_DIGIT = 28
_STOP = 29
_SIGN = 30
_END = 31
_CLASS_SIZES = {_OTHER_LETTER: 30, _DIGIT: 10, _STOP: 5, _SIGN: 30}
_SYMBOL_BITS, _CONTEXT = 5, 3
_N_SYMBOLS = 1 << _SYMBOL_BITS
_N_STATES = 1 << _SYMBOL_BITS * _CONTEXT
_SMOOTHING = 20.0
# Start of the emoji range. Lookup tables clip higher code points to this value.
_MAX_CODE_POINT = 0x1F000
# Texts are delimited by a lone surrogate, which cannot occur in decoded text.
_TEXT_END = "\ud800"
_NOTHING = -1
# Long ambiguous spans are decoded in chunks of this length, each with a warm-up overlapping the previous chunk.
_PIECE_CHARS, _RUN_UP_SHARE = 256, 1 / 8


def _char_to_symbol(character: str) -> int:
    if character.isalpha():
        base = unicodedata.normalize("NFD", character)[0]
        return string.ascii_lowercase.find(base) + 1 or _OTHER_LETTER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] == "M":
        return _OTHER_LETTER
    return _END if character == _TEXT_END else _STOP if character in ".,;:?" else _SIGN


def _to_code_points(texts: TextBatch) -> np.ndarray:
    """Encode NFKC-normalised, lowercased texts as code points, with a full context of end markers around each."""
    delimiter = _TEXT_END * _CONTEXT
    joined = delimiter.join(
        [
            "",
            *(unicodedata.normalize("NFKC", text).lower() for text in texts.strings()),
            "",
        ]
    )
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)


def _from_code_points(code_points: np.ndarray) -> pa.Array:
    return pa.array(
        code_points.tobytes()
        .decode("utf-32-le", "surrogatepass")
        .split(_TEXT_END * _CONTEXT)[1:-1]
    )


def _shift_right(values: np.ndarray, distance: int = 1) -> np.ndarray:
    """Shift values right by ``distance``. Wraparound is safe because texts are padded with end markers."""
    return np.roll(values, distance)


def _shift_left(values: np.ndarray, distance: int = 1) -> np.ndarray:
    return np.roll(values, -distance)


def _is_in(code_points: np.ndarray, characters: str | dict) -> np.ndarray:
    table = np.zeros(_MAX_CODE_POINT + 1, bool)
    table[[ord(character) for character in characters]] = True
    return table.take(code_points, mode="clip")


class _Lattice(NamedTuple):
    """Candidate readings for the positions in ``places``. Those for the i-th span ``bounds[i]`` to ``bounds[i + 1]``."""

    places: np.ndarray
    bounds: np.ndarray
    readings: np.ndarray
    costs: np.ndarray


class _ViterbiPaths(NamedTuple):
    """The minimum-cost path per chunk (``piece``) and ``state``, with the index of the path it extends (``origin``)."""

    piece: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    origin: np.ndarray

    def take(self, indices: np.ndarray) -> _ViterbiPaths:
        return _ViterbiPaths(*(field[indices] for field in self))

    @property
    def extra_cost(self) -> np.ndarray:
        """The cost of each path relative to the first path in its chunk."""
        return self.cost - self.cost[self.piece.searchsorted(self.piece)]


@dataclass(frozen=True)
class Deobfuscator:
    """Character 4-gram model. ``symbols`` maps code points to symbols; ``costs`` holds negative log-probabilities."""

    symbols: np.ndarray
    costs: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame, text: str = "text") -> Deobfuscator:
        """Count the 4-grams of all texts, and smooth each order towards the next lower one."""
        symbols = np.array(
            [
                _char_to_symbol(chr(code_point))
                for code_point in range(_MAX_CODE_POINT + 1)
            ],
            np.uint8,
        )

        def count_ngrams(texts: TextBatch, table: np.ndarray) -> None:
            ngrams = unigrams = symbols.take(
                _to_code_points(texts), mode="clip"
            ).astype(np.int32)
            for offset in range(1, _CONTEXT + 1):
                ngrams = ngrams[:-1] << _SYMBOL_BITS | unigrams[offset:]
            table += np.bincount(ngrams, minlength=len(table))

        counts = aggregate_counts(
            docs_df.select(text), count_ngrams, _N_STATES * _N_SYMBOLS
        ).reshape([_N_SYMBOLS] * (_CONTEXT + 1))
        probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for n_ignored in range(_CONTEXT, -1, -1):
            order_counts = counts.sum(axis=tuple(range(n_ignored)))
            probs = (order_counts + _SMOOTHING * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
            )
        probs /= [_CLASS_SIZES.get(symbol, 1) for symbol in range(_N_SYMBOLS)]
        return cls(symbols, -np.log(probs).astype(np.float32).ravel())

    def restored(self, text: str | Column) -> Column:
        """Return the most likely deobfuscated form of each full text, lowercased. Nulls become empty strings."""
        return apply_text_udf(
            lambda texts: _from_code_points(self._restore(texts)), text, "string"
        )

    def restored_words(self, texts: TextBatch) -> TextBatch:
        """Deobfuscate the texts and replace non-alphanumeric characters with spaces."""
        code_points = self._restore(texts)
        symbols = self.symbols.take(code_points, mode="clip")
        code_points[(symbols == _SPACE) | (symbols == _STOP) | (symbols == _SIGN)] = (
            ord(" ")
        )
        return TextBatch(_from_code_points(code_points))

    @cached_property
    def _letters(self) -> np.ndarray:
        """Zero-padded lookup table from each code point to the letters it can represent."""
        table = np.zeros(
            (max(map(ord, HOMOGLYPHS)) + 1, max(map(len, HOMOGLYPHS.values()))),
            np.int32,
        )
        for character, letters in HOMOGLYPHS.items():
            table[ord(character), : len(letters)] = list(map(ord, letters))
        return table

    def _restore(self, texts: TextBatch) -> np.ndarray:
        code_points = _to_code_points(texts)
        symbols = self.symbols.take(code_points, mode="clip")
        # No word has four identical letters in a row, so truncate runs to three before decoding.
        is_repeat = (
            (code_points == _shift_right(code_points))
            & (symbols > _SPACE)
            & (symbols <= _OTHER_LETTER)
        )
        keep_mask = ~(is_repeat & _shift_right(is_repeat) & _shift_right(is_repeat, 2))
        code_points = code_points[keep_mask]
        symbols = symbols[keep_mask]
        lattice = self._lattice(code_points, symbols)
        code_points[lattice.places] = self._viterbi(lattice, symbols)
        return code_points[code_points != _NOTHING]

    def _lattice(self, code_points: np.ndarray, symbols: np.ndarray) -> _Lattice:
        """Build the candidate lattice for each ambiguous position and the ``_CONTEXT`` positions after it."""
        is_letter = (symbols > _SPACE) & (symbols < _OTHER_LETTER)
        is_homoglyph = _is_in(code_points, HOMOGLYPHS)
        is_separator = _is_in(code_points, _SEPARATORS)
        is_wordlike = (is_letter | is_homoglyph) & ~is_separator
        is_interior = _shift_right(is_wordlike) & _shift_left(is_wordlike)
        in_word = is_wordlike | (symbols == _OTHER_LETTER)
        is_isolated = is_wordlike & ~_shift_right(in_word) & ~_shift_left(in_word)
        is_gap = (
            (is_separator | (code_points == ord(" ")))
            & _shift_right(is_isolated)
            & _shift_left(is_isolated)
        )
        is_spaced_out = is_gap & (_shift_right(is_gap, 2) | _shift_left(is_gap, 2))

        # Only substitute homoglyphs near a real letter, so numbers and other scripts are left unchanged.
        is_connector = is_homoglyph | is_spaced_out
        letter_before = is_letter
        letter_after = is_letter
        for _ in range(_MAX_LETTER_DISTANCE):
            letter_before = letter_before | (is_connector & _shift_right(letter_before))
            letter_after = letter_after | (is_connector & _shift_left(letter_after))
        near_letter = letter_before | letter_after
        is_obfuscated = is_homoglyph & (
            letter_after | (letter_before & ~_is_in(code_points, _WORD_INTERNAL_CHARS))
        )
        is_repeat = (code_points == _shift_right(code_points)) & (
            is_letter | is_obfuscated
        )
        deletion_rules = (
            (
                is_separator
                & is_interior
                & (_shift_right(is_letter) | _shift_left(is_letter)),
                _SPLIT_WORD_COST,
            ),
            (is_repeat, _DOUBLE_COST),
            (
                is_repeat & (_shift_right(is_repeat) | _shift_left(is_repeat)),
                _LONG_REPEAT_COST,
            ),
            (is_spaced_out & near_letter, _SPACED_OUT_COST),
        )
        is_ambiguous = np.logical_or.reduce(
            [is_obfuscated, *(mask for mask, _ in deletion_rules)]
        )
        positions = np.flatnonzero(
            np.logical_or.reduce(
                [_shift_right(is_ambiguous, lag) for lag in range(_CONTEXT + 1)]
            )
        )

        letters = self._letters[code_points[positions] * is_obfuscated[positions]]
        candidates = np.column_stack(
            [
                code_points[positions],
                np.full(len(positions), _NOTHING, np.int32),
                letters,
            ]
        )
        costs = np.full(candidates.shape, np.inf, np.float32)
        costs[:, 0], costs[:, 2:][letters > 0] = 0, _SUBSTITUTION_COST
        for mask, cost in deletion_rules:
            costs[mask[positions], 1] = cost
        is_valid = np.isfinite(costs)
        return _Lattice(
            positions,
            counts_to_offsets(is_valid.sum(axis=1)),
            candidates[is_valid],
            costs[is_valid],
        )

    def _viterbi(
        self, lattice: _Lattice, symbols: np.ndarray, chunk_size: int = _PIECE_CHARS
    ) -> np.ndarray:
        """Return the best candidate at each position, decoding all chunks together, one character per step.

        The model has a short context, so a chunk's warm-up usually converges to the same states and
        relative costs that the previous chunk ends with. The chunks then combine into the exact best
        path. Otherwise, decoding is retried with larger chunks, up to entire spans.
        """
        positions = lattice.places
        indices = np.arange(len(lattice.places))
        span_offsets = indices - np.maximum.accumulate(
            indices * (np.diff(positions, prepend=-1) > 1)
        )
        chunk_starts = np.flatnonzero(span_offsets % chunk_size == 0)
        continues_span = np.append(span_offsets[chunk_starts] > 0, False)
        chunks = np.arange(len(chunk_starts))
        warmup_starts = (
            chunk_starts - int(chunk_size * _RUN_UP_SHARE) * continues_span[:-1]
        )
        state = sum(
            symbols[positions[warmup_starts] - 1 - n].astype(np.intp)
            << _SYMBOL_BITS * n
            for n in range(_CONTEXT)
        )
        initial, _ = self._advance(
            lattice,
            _ViterbiPaths(chunks, state, np.zeros(len(chunks)), chunks),
            warmup_starts,
            chunk_starts,
        )
        initial = initial._replace(origin=np.arange(len(initial.piece)))
        final, backtrack = self._advance(
            lattice, initial, chunk_starts, np.append(chunk_starts[1:], len(positions))
        )

        exit_ids = np.flatnonzero(continues_span[final.piece + 1])
        entry_ids = np.flatnonzero(continues_span[initial.piece])
        before = final.take(exit_ids)
        after = initial.take(entry_ids)
        if not (
            np.array_equal(before.state, after.state)
            and np.allclose(before.extra_cost, after.extra_cost, 0)
        ):
            return self._viterbi(lattice, symbols, 4 * chunk_size)
        best_ids = _cheapest_per(final.piece, final.cost)
        entry_to_exit = dict(zip(entry_ids.tolist(), exit_ids.tolist()))
        for chunk in np.flatnonzero(continues_span)[::-1]:
            best_ids[chunk - 1] = entry_to_exit[final.origin[best_ids[chunk]]]
        return backtrack(best_ids)

    def _advance(
        self,
        lattice: _Lattice,
        paths: _ViterbiPaths,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[_ViterbiPaths, Callable[[np.ndarray], np.ndarray]]:
        """Run the forward pass to ``ends``. Return the paths, sorted by chunk and state, and a backtracking function."""
        steps, finished, candidate, parent = [], [], None, None
        while True:
            pos = starts[paths.piece] + len(steps)
            active, ended = np.flatnonzero(pos < ends[paths.piece]), np.flatnonzero(
                pos == ends[paths.piece]
            )
            steps.append((candidate, parent, ended))
            finished.append(paths.take(ended))
            if not len(active):
                break
            n_arcs = lattice.bounds[pos[active] + 1] - lattice.bounds[pos[active]]
            parent, arc = np.repeat(active, n_arcs), concat_ranges(
                lattice.bounds[pos[active]], n_arcs
            )
            candidate = lattice.readings[arc]
            ngram = paths.state[parent] << _SYMBOL_BITS | self.symbols.take(
                candidate, mode="clip"
            )
            state = np.where(
                candidate == _NOTHING, paths.state[parent], ngram % _N_STATES
            )
            cost = (
                paths.cost[parent]
                + lattice.costs[arc]
                + self.costs[ngram] * (candidate != _NOTHING)
            )
            best = _cheapest_per(paths.piece[parent] * _N_STATES + state, cost)
            candidate, parent = candidate[best], parent[best].astype(np.int32)
            paths = _ViterbiPaths(
                paths.piece[parent], state[best], cost[best], paths.origin[parent]
            )
        final_paths = _ViterbiPaths(*map(np.concatenate, zip(*finished)))
        order = np.argsort(final_paths.piece, kind="stable")

        def backtrack(best_ids: np.ndarray) -> np.ndarray:
            is_best = np.isin(np.arange(len(order)), order[best_ids])
            decoded = np.empty(len(lattice.places), np.int32)
            path = np.empty(0, np.intp)
            pos = np.empty(0, np.intp)
            offsets = counts_to_offsets(
                [len(step_paths.piece) for step_paths in finished]
            )
            for step in range(len(steps) - 1, 0, -1):
                (candidate, parent, ended), selected = (
                    steps[step],
                    is_best[offsets[step] : offsets[step + 1]],
                )
                path = np.append(path, ended[selected])
                pos = np.append(pos, ends[finished[step].piece[selected]]) - 1
                decoded[pos], path = candidate[path], parent[path]
            return decoded

        return final_paths.take(order), backtrack


def _cheapest_per(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each group, taking the first on ties."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    ordered = costs[order]
    argmins = np.flatnonzero(
        ordered
        == np.minimum.reduceat(ordered, starts).repeat(
            np.diff(starts, append=len(order))
        )
    )
    return order[argmins[argmins.searchsorted(starts)]]
