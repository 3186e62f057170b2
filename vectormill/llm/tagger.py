"""A character-level bidirectional LSTM with CRF transitions, trained and run in NumPy.

Texts are split into overlapping windows and scored in batches. Each character takes its scores
from the window that gives it the most context. The best tag sequence is then decoded over the
whole text, so spans that cross a window boundary are not split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vectormill.functions.draws import DEFAULT_SEED
from vectormill.llm import crf
from vectormill.llm.arrays import CharacterTable, run_slices, batch_texts
from vectormill.llm.training import Adam

# Symbol IDs are ASCII codes, with all digits sharing one ID, plus these special IDs.
PADDING = 0
OTHER_LETTER = 128
OTHER_CHARACTER = 129
N_SYMBOLS = 130

EMBEDDING, HIDDEN = 7, 12
CORE, MARGIN = 416, 48
WINDOWS_PER_STEP = 512

EXAMPLE_LENGTH = 112
N_STEPS = 400
ROWS_PER_STEP = 24
RATE = 0.04
MAX_GRADIENT = 5.0


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: list[Span]


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF span tagger, where tag `i + 1` corresponds to `kinds[i]`.

    `gates` and `output` hold the weights for both directions. Each direction's input concatenates
    its hidden state, the character embedding and a constant 1 for the bias. The gate order is
    input, forget, output, candidate.
    """

    kinds: list[str]
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, kinds: Sequence[str], rng: np.random.Generator) -> Tagger:
        n_tags = len(kinds) + 1
        n_inputs = HIDDEN + EMBEDDING + 1
        embedding = rng.normal(0, 1, (N_SYMBOLS, EMBEDDING))
        letters = [OTHER_LETTER, *(code for code in range(128) if chr(code).isalpha())]
        embedding[letters] *= 0.1
        gates = rng.normal(0, n_inputs**-0.5, (2, 4 * HIDDEN, n_inputs))
        gates[:, HIDDEN : 2 * HIDDEN, -1] = 2
        output = rng.normal(0, 0.1, (2, n_tags, n_inputs))
        output[:, crf.OUTSIDE, -1] = 0.5
        arrays = (embedding, gates, output, 3 * np.eye(n_tags))
        return cls(list(kinds), *(array.astype(np.float32) for array in arrays))

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        n_steps: int = N_STEPS,
        seed: int = DEFAULT_SEED,
    ) -> Tagger:
        """Train on fully labeled texts of at most `EXAMPLE_LENGTH` characters."""
        kinds = sorted({span.kind for example in examples for span in example.spans})
        if not kinds:
            raise ValueError("the examples have no labelled span")
        symbols, tags = np.zeros((2, EXAMPLE_LENGTH, len(examples)), np.intp)
        encoder = CharacterTable(_encode_char)
        rng = np.random.default_rng(seed)
        for row, (text, spans) in enumerate(examples):
            offset = rng.integers(EXAMPLE_LENGTH - len(text) + 1)
            symbols[offset : offset + len(text), row] = encoder(text)
            for kind, start, end in spans:
                tags[offset + start : offset + end, row] = kinds.index(kind) + 1

        tagger = cls.untrained(kinds, rng)
        optimizer = Adam(tagger.parameters, RATE, n_steps)
        for _ in range(n_steps):
            batch = rng.integers(len(examples), size=ROWS_PER_STEP)
            gradients = tagger.gradients(symbols[:, batch], tags[:, batch])
            grad_norm = sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
            divisor = max(ROWS_PER_STEP, grad_norm / MAX_GRADIENT)
            optimizer.step([gradient / divisor for gradient in gradients])
        return tagger

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.output, self.transitions]

    def spans(self, texts: Iterable[str]) -> Iterator[list[Span]]:
        """Yield the predicted spans for each text. Texts in a batch do not affect each other."""
        encoder = CharacterTable(_encode_char)
        for batch in batch_texts(texts, 4 * WINDOWS_PER_STEP * CORE):
            starts = np.cumsum(
                [0, *(-(-(len(text) + MARGIN) // CORE) * CORE for text in batch)]
            )
            symbols = np.zeros(starts[-1] + 2 * MARGIN, np.uint8)
            for text, start in zip(batch, starts + MARGIN):
                symbols[start : start + len(text)] = encoder(text)
            scores = self._core_scores(
                sliding_window_view(symbols, CORE + 2 * MARGIN)[::CORE]
            )
            for text, start in zip(batch, starts):
                tags = crf.best_tags(
                    scores[:, start : start + len(text)], self.transitions
                )
                tagged = (
                    run for run in run_slices(tags) if tags[run.start] != crf.OUTSIDE
                )
                yield [
                    Span(self.kinds[tags[run.start] - 1], run.start, run.stop)
                    for run in tagged
                ]

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the loss gradient for each of `parameters` by backpropagation through time.

        `symbols` and `tags` have shape (step, row).
        """
        states = [
            [array.copy() for array in state]
            for state in self._steps(symbols, len(symbols))
        ]
        inputs, gates, cells = map(np.stack, zip(*states))
        forward, backward = np.moveaxis(self.output @ inputs, 1, 0)
        scores = (forward + backward[::-1]).transpose(0, 2, 1).astype(np.float64)
        d_scores, d_transitions = crf.loss_gradients(scores, self.transitions, tags)
        d_scores = _stack_bidirectional(
            d_scores.transpose(0, 2, 1).astype(inputs.dtype)
        )
        d_output = (d_scores @ inputs.mT).sum(axis=0)
        d_inputs = self.output.mT @ d_scores

        in_gate, forget_gate, out_gate, candidate = np.moveaxis(gates, 2, 0)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([0 * cells[:1], cells[:-1]])
        d_gates = np.stack([candidate, prev_cells, tanh_cells, in_gate], axis=2)
        d_gates[:, :, :3] *= gates[:, :, :3] * (1 - gates[:, :, :3])
        d_gates[:, :, 3] *= 1 - candidate * candidate
        dh_dc = out_gate * (1 - tanh_cells * tanh_cells)
        recurrent = self.gates[:, :, :HIDDEN].mT
        d_gates_flat = d_gates.reshape(len(symbols), 2, 4 * HIDDEN, -1)
        d_hidden, d_cell = np.zeros((2, *cells.shape[1:]), cells.dtype)
        for step in reversed(range(len(symbols))):
            d_hidden += d_inputs[step, :, :HIDDEN]
            d_cell += d_hidden * dh_dc[step]
            d_gates_flat[step] *= np.concatenate(
                [d_cell, d_cell, d_hidden, d_cell], axis=1
            )
            d_hidden = recurrent @ d_gates_flat[step]
            d_cell = d_cell * forget_gate[step]

        inputs[1:, :, :HIDDEN], inputs[0, :, :HIDDEN] = (
            inputs[:-1, :, :HIDDEN].copy(),
            0,
        )
        d_chars = np.moveaxis(
            (d_inputs + self.gates.mT @ d_gates_flat)[:, :, HIDDEN:-1], 2, 0
        )
        symbol_ids = _stack_bidirectional(symbols).ravel()
        d_embedding = [
            np.bincount(symbol_ids, grad.ravel(), N_SYMBOLS) for grad in d_chars
        ]
        d_gate_weights = (d_gates_flat @ inputs.mT).sum(axis=0)
        return [np.transpose(d_embedding), d_gate_weights, d_output, d_transitions]

    def _core_scores(self, windows: np.ndarray) -> np.ndarray:
        """Return concatenated (tag, position) emission scores, excluding the window margins."""
        scores = np.empty((len(self.transitions), len(windows), CORE), np.float32)
        for rows in np.array_split(
            np.arange(len(windows)), -(-len(windows) // WINDOWS_PER_STEP)
        ):
            logits = np.empty(
                (MARGIN + CORE, 2, len(self.transitions), len(rows)), np.float32
            )
            for out, (inputs, _, _) in zip(
                logits, self._steps(windows[rows].T, MARGIN + CORE)
            ):
                np.matmul(self.output, inputs, out=out)
            combined = logits[MARGIN:, 0] + logits[MARGIN:, 1][::-1]
            scores[:, rows[0] : rows[-1] + 1] = combined.transpose(1, 2, 0)
        return scores.reshape(len(scores), -1)

    def _steps(
        self, symbols: np.ndarray, n_steps: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the LSTM over (step, row) symbols in both directions, yielding each step's state.

        The yielded buffers are reused, so callers must copy any values they need to retain.
        """
        dtype, n_rows = self.gates.dtype, symbols.shape[1]
        inputs = np.zeros((2, HIDDEN + EMBEDDING + 1, n_rows), dtype)
        gates = np.empty((2, 4, HIDDEN, n_rows), dtype)
        cell = np.zeros((2, HIDDEN, n_rows), dtype)
        hidden, char_embedding, inputs[:, -1] = (
            inputs[:, :HIDDEN],
            inputs[:, HIDDEN:-1].mT,
            1,
        )
        gates_flat = gates.reshape(2, 4 * HIDDEN, n_rows)
        sigmoids = gates[:, :3]
        in_gate, forget_gate, out_gate, candidate = np.moveaxis(gates, 1, 0)

        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all gates.
        scaled_weights = (
            self.gates * np.repeat([0.5, 0.5, 0.5, 1], HIDDEN).astype(dtype)[:, None]
        )
        for symbol_ids in _stack_bidirectional(symbols)[:n_steps]:
            char_embedding[:] = self.embedding.take(symbol_ids, axis=0)
            np.tanh(np.matmul(scaled_weights, inputs, out=gates_flat), out=gates_flat)
            sigmoids += 1
            sigmoids *= 0.5
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=hidden)
            np.tanh(cell, out=hidden)
            hidden *= out_gate
            yield inputs, gates, cell


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([steps, steps[::-1]], axis=1))


def _encode_char(character: str) -> int:
    if character.isascii() and character != "\0":
        return ord("0") if character.isdigit() else ord(character)
    return OTHER_LETTER if character.isalpha() else OTHER_CHARACTER
