"""Language model based on online logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

A text is a byte sequence plus an end marker, with each symbol encoded as a few binary decisions.
For every decision, several contexts predict the odds observed for that exact context in the training
corpus. A mixer sums their logits using a gate-selected weight set, and an adaptive probability map
(APM) refines the result. The mixer and APM are updated online and reset for each text, so a score
depends on the text and the corpus but not on partitioning.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanewise.llm.byte_contexts import ORDERS, Pieces
from lanewise.llm.context_counts import GATE_COUNTS, LOGIT_UNIT, EventStats
from lanewise.llm.texts import counts_to_offsets, concat_ranges

# More frequent word contexts get a higher initial weight.
_WORD_WEIGHTS = np.linspace(0.3, 0.7, len(GATE_COUNTS) + 1)
_ORDER_SHARES = np.square(ORDERS) / np.square(ORDERS).sum()
_INITIAL_WEIGHTS = np.column_stack(
    [np.outer(1 - _WORD_WEIGHTS, _ORDER_SHARES), _WORD_WEIGHTS]
)
_N_GATES, _N_PREDICTORS = _INITIAL_WEIGHTS.shape
_MAP_CELLS = 24
# The mixer and APM take one AdaGrad step after each block of this many decisions.
_BLOCK_SIZE = 512
_STEP_SIZE, _INERTIA = 0.08, 200.0
# Batch sizes for text scoring and event lookups, chosen so the arrays fit in the CPU cache.
_GROUP_TEXTS, _RUN_EVENTS = 16, 1 << 13


class _Predictions:
    """Per-decision predictions for each distinct piece: one logit per order, or both bytes of the word's cell."""

    def __init__(self, stats: EventStats, pieces: Pieces) -> None:
        dtype = np.uint16 if len(pieces.events) == 1 else np.uint8
        chunks = np.array_split(
            pieces.events, 1 + pieces.events.shape[1] // _RUN_EVENTS, axis=1
        )
        table = np.concatenate(
            [
                np.column_stack([stats.cells_of(row).astype(dtype) for row in chunk])
                for chunk in chunks
            ]
        )
        offsets = counts_to_offsets(stats.lengths.take(pieces.events[0]))[pieces.bounds]
        self._pieces = pieces
        self._table = table.view(f"u{table[0].nbytes}").ravel()
        self._spans = np.column_stack([offsets[:-1], np.diff(offsets)]).astype(
            np.min_scalar_type(-len(table) - 1)
        )

    def _spans_of(self, text: int) -> np.ndarray:
        return self._spans.take(
            self._pieces.ids[slice(*self._pieces.text_bounds[text : text + 2])], axis=0
        ).T

    def count_decisions(self, text: int) -> int:
        return self._spans_of(text)[1].sum()

    def fill(self, text: int, out: np.ndarray) -> None:
        """Write a text's predictions to ``out``, one column per decision."""
        values = self._table.take(
            concat_ranges(*self._spans_of(text)), mode="wrap"
        ).view(np.int8)
        for i, row in enumerate(out):
            row[:] = values[i :: len(out)]


def compute_bits_per_text(
    stats: EventStats, order_pieces: Pieces, word_pieces: Pieces
) -> np.ndarray:
    """Return each text's code length in bits, including its end marker. Fastest when texts are sorted by length."""
    order_preds = _Predictions(stats, order_pieces)
    word_preds = _Predictions(stats, word_pieces)
    n_texts = len(order_pieces.text_bounds) - 1
    bits = []
    for start in range(0, n_texts, _GROUP_TEXTS):
        batch = range(n_texts)[start : start + _GROUP_TEXTS]
        offsets = counts_to_offsets(list(map(word_preds.count_decisions, batch)))
        predictions = np.zeros((_N_PREDICTORS + 1, offsets[-1] + _BLOCK_SIZE), np.int8)
        for text, text_preds in zip(batch, np.split(predictions, offsets[1:], axis=1)):
            order_preds.fill(text, text_preds[: len(ORDERS)])
            word_preds.fill(text, text_preds[len(ORDERS) :])
        bits.append(_mix_predictions(predictions, offsets))
    return np.concatenate(bits)


def _mix_predictions(predictions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits per text. Texts are batched longest first, and each block is scored before training on it.

    Each text's parameter vector holds the mixer weights followed by the APM cells. The mixer is
    symmetric in the two branches, so it can operate on the logit of the observed branch.
    """
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order, None] + predictions.shape[1] * np.arange(len(predictions))
    sizes = np.diff(offsets)[order]
    blocks = sliding_window_view(predictions.ravel(), _BLOCK_SIZE)
    gates = np.arange(1, _N_GATES + 1, dtype=np.int8)[:, None]
    params = np.tile(
        np.append(_INITIAL_WEIGHTS, np.zeros(_MAP_CELLS)).astype(np.float32),
        (len(order), 1),
    )
    grad_sq_sums = np.full_like(params, _INERTIA)
    bits = np.zeros(len(order))
    n_weights = _INITIAL_WEIGHTS.size
    middle_cells = (
        params.shape[1] * np.arange(len(order)) + n_weights + _MAP_CELLS // 2
    ).astype(np.float32)
    active_sizes = sizes.tolist()
    for block_start in range(0, sizes[0], _BLOCK_SIZE):
        active_sizes = [size for size in active_sizes if size > block_start]
        n_active = len(active_sizes)
        block = blocks[starts[:n_active] + block_start]
        active_params = params[:n_active]
        for row, size in enumerate(active_sizes):
            if size < block_start + _BLOCK_SIZE:
                block[row, :, size - block_start :] = 0
        inputs = block[:, :-1].astype(np.float32)
        sign = np.sign(block[:, -1]).astype(np.float32)
        gate_mask = (np.abs(block[:, -1:]) == gates).astype(np.float32)

        weights = (
            active_params[:, :n_weights].reshape(-1, _N_GATES, _N_PREDICTORS)
            * LOGIT_UNIT
        )
        logits = np.einsum("tgd,tgd->td", weights @ inputs, gate_mask)
        buckets = np.floor(sign * logits).clip(-_MAP_CELLS // 2, _MAP_CELLS // 2 - 1)
        cells = (buckets + middle_cells[:n_active, None]).astype(np.intp)
        logits += sign * active_params.take(cells, mode="wrap")
        odds_against = np.exp(-logits.clip(-30, 30))
        inverse_probs = 1 + odds_against
        bits[:n_active] += np.log2(inverse_probs).sum(axis=1)

        error = odds_against / inverse_probs
        gate_mask *= error[:, None]
        grads = (
            np.bincount(cells.ravel(), (sign * error).ravel(), active_params.size)
            .astype(np.float32)
            .reshape(active_params.shape)
        )
        grads[:, :n_weights] = (gate_mask @ inputs.mT).reshape(
            n_active, -1
        ) * LOGIT_UNIT
        grad_sq_sums[:n_active] += grads * grads
        active_params += _STEP_SIZE * grads / np.sqrt(grad_sq_sums[:n_active])
    # Subtract the padding in each text's last block, which costs exactly one bit per decision.
    return (bits - -sizes % _BLOCK_SIZE)[np.argsort(order)]
