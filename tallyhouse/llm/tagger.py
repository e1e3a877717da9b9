"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in numpy.

Arrays are laid out as (step, direction, unit, window), so each time step of a batch of windows is
one matrix product. Tag 0 means "outside any span", and tag n is the n-th span kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.training import minimise

# Each window covers the characters it scores (the stride), plus a context margin on both sides.
_STRETCH, _MARGIN = 360, 28
_MAX_BATCH_WINDOWS = 384
_TRAINING_WINDOW, _TRAINING_BATCH = 96, 64
# Clipping transition scores lets emission scores dominate, so most characters can skip decoding.
_MAX_TRANSITION_SCORE = 1.0

# ASCII characters use their code points as ids. Padding and non-ASCII character classes follow.
_PADDING, _OTHER_LOWER, _OTHER_UPPER, _OTHER = range(128, 132)


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class StepState(NamedTuple):
    """The LSTM activations for both directions at one time step."""

    # The previous hidden state, the character embedding and a constant 1 for the bias.
    inputs: np.ndarray
    # The input, forget and output gates, and the candidate cell state.
    gates: np.ndarray
    memory: np.ndarray
    output: np.ndarray


class Tagger:
    """A sequence tagger that detects spans of the given ``kinds``. Call ``fit`` before use.

    A span is returned only if its text passes the validator for its kind in ``checks``, if any. All
    digits share one embedding, so use these validators to verify check digits and ranges.
    """

    def __init__(
        self,
        kinds: Sequence[str],
        checks: Mapping[str, Callable[[str], object]] | None = None,
        units: int = 12,
        width: int = 11,
    ) -> None:
        self.kinds = tuple(kinds)
        self.checks = dict(checks or {})
        self.units = units
        self._symbols = np.array(
            [_encode_character(chr(code)) for code in range(0x10000)], np.uint8
        )
        rng = np.random.default_rng(0)
        n_tags = len(self.kinds) + 1

        # Initialise same-case letters with similar embeddings to generalise to unseen words.
        embedding = rng.normal(size=(width, _OTHER + 1))
        for start, class_id in ((ord("a"), _OTHER_LOWER), (ord("A"), _OTHER_UPPER)):
            embedding[:, start : start + 26] *= 0.3
            embedding[:, start : start + 26] += embedding[:, [class_id]]
        recurrent = rng.normal(
            0, (units + width) ** -0.5, (2, 4 * units, units + width + 1)
        )
        # Use a positive bias so that the forget gates start open.
        recurrent[:, units : 2 * units, -1] = 1.5
        readout = rng.normal(0, 0.1, (2, n_tags, units))
        params = (
            embedding,
            recurrent,
            readout,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        self.parameters = [param.astype(np.float32) for param in params]

    def fit(
        self, examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 700
    ) -> Tagger:
        """Maximise the CRF likelihood of random windows of ``(text, spans)`` examples."""
        symbols, tags = [], []
        for text, spans in examples:
            symbols.append(self._encode(text, 0, _MARGIN // 4))
            tags.append(np.zeros(len(symbols[-1]), np.uint8))
            for kind, start, end in spans:
                tags[-1][start : min(end, len(text))] = self.kinds.index(kind) + 1
        symbols, tags = np.concatenate(symbols), np.concatenate(tags)
        # Windows must not start or end inside a span, as a truncated span's kind is ambiguous.
        starts = np.flatnonzero((tags == 0) & (np.roll(tags, -_TRAINING_WINDOW) == 0))
        rng = np.random.default_rng(0)
        transitions = self.parameters[-1]

        def compute_batch_gradients() -> list[np.ndarray]:
            np.clip(
                transitions,
                -_MAX_TRANSITION_SCORE,
                _MAX_TRANSITION_SCORE,
                out=transitions,
            )
            idx = (
                rng.choice(starts, _TRAINING_BATCH)
                + np.arange(_TRAINING_WINDOW)[:, None]
            )
            grads = self.gradients(
                symbols.take(idx, mode="wrap"), tags.take(idx, mode="wrap")
            )
            norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
            return [grad / max(norm, 1.0) for grad in grads]

        minimise(self.parameters, compute_batch_gradients, steps, rate=0.03)
        return self

    def __call__(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans detected in each text, in order.

        The network runs on overlapping windows, and each character is scored by the window in which
        it has context on both sides. The best tag sequence is then decoded over the whole text, so
        spans are never split or duplicated at window boundaries.
        """
        padded = [
            self._encode(t, _MARGIN, _STRETCH - len(t) % _STRETCH + _MARGIN)
            for t in texts
        ]
        windows = [
            sliding_window_view(seq, _STRETCH + 2 * _MARGIN)[::_STRETCH]
            for seq in padded
        ]
        offsets = np.cumsum([0, *map(len, windows)]) * _STRETCH
        positions, scores = self._contested(np.concatenate(windows))
        tags = np.zeros(offsets[-1], np.int8)
        tags[positions] = viterbi_decode(positions, scores, self.parameters[-1])

        spans: list[list[Span]] = [[] for _ in texts]
        boundaries = np.flatnonzero(np.diff(tags, prepend=np.int8(0)) != 0)
        for start, end in zip(boundaries, boundaries[1:]):
            if tags[start]:
                text_idx = np.searchsorted(offsets, start, side="right") - 1
                kind = self.kinds[tags[start] - 1]
                offset = offsets[text_idx]
                span = Span(kind, int(start - offset), int(end - offset))
                if self.checks.get(kind, bool)(texts[text_idx][span.start : span.end]):
                    spans[text_idx].append(span)
        return spans

    def scores(
        self, symbols: np.ndarray, states: Sequence[StepState] | None = None
    ) -> np.ndarray:
        """Return each tag's emission score at each character, with shape (step, tag, window)."""
        _, _, readout, bias, _ = self.parameters
        scores = np.empty((len(symbols), len(bias), symbols.shape[1]), bias.dtype)
        scores[:] = bias
        for t, state in enumerate(states or self._read(symbols)):
            direction_scores = readout @ state.output
            scores[t] += direction_scores[0]
            scores[-1 - t] += direction_scores[1]
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradients by backpropagation through time."""
        embedding, recurrent, readout, _, transitions = self.parameters
        states = [StepState(*map(np.copy, state)) for state in self._read(symbols)]
        d_scores, d_transitions = _crf_gradients(
            self.scores(symbols, states), tags, transitions
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)

        inputs, gates, cell, hidden = map(np.stack, zip(*states))
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cell = np.concatenate([np.zeros_like(cell[:1]), cell[:-1]])
        tanh_cell = np.tanh(cell)
        d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
        d_gates = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cell * forget_gate * (1 - forget_gate),
                tanh_cell * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_outputs = readout.mT @ d_direction_scores
        d_inputs = np.empty_like(inputs)
        d_cell = d_hidden_next = 0
        for t in reversed(range(len(states))):
            d_hidden = d_outputs[t] + d_hidden_next
            d_cell = d_cell + d_hidden * d_hidden_d_cell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[t] = recurrent.mT @ d_gates[t]
            d_cell = d_cell * forget_gate[t]
            d_hidden_next = d_inputs[t, :, : self.units]

        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1])[:, self.units : -1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_embedded[:, dim].ravel(), embedding.shape[1])
            for dim in range(len(embedding))
        ]
        return [
            np.array(d_embedding, embedding.dtype),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_direction_scores @ hidden.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _encode(self, text: str, pad_left: int, pad_right: int) -> np.ndarray:
        symbols = np.full(pad_left + len(text) + pad_right, _PADDING, np.uint8)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols[pad_left : pad_left + len(text)] = self._symbols.take(
            code_points, mode="clip"
        )
        return symbols

    def _read(self, symbols: np.ndarray) -> Iterator[StepState]:
        """Run both LSTMs over (step, window) symbols. Each step overwrites the yielded state."""
        embedding, recurrent, *_ = self.parameters
        units, vectors = self.units, embedding.T.copy()
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all the gates.
        gate_weights = recurrent.reshape(2, 4, units, -1).swapaxes(0, 1).copy()
        gate_weights[:3] /= 2
        shapes = (2, recurrent.shape[2]), (4, 2, units), (2, units), (2, units)
        state = StepState(
            *(np.zeros((*shape, symbols.shape[1]), recurrent.dtype) for shape in shapes)
        )
        inputs, gates, cell, hidden = state
        (input_gate, forget_gate, output_gate, candidate), sigmoid_gates = (
            gates,
            gates[:3],
        )
        inputs[:, -1] = 1
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            inputs[:, :units] = hidden
            inputs[:, units:-1] = vectors.take(step_symbols, axis=0).mT
            np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=hidden)
            np.multiply(np.tanh(cell, out=hidden), output_gate, out=hidden)
            yield state

    def _contested(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the characters that may be inside a span.

        At all other positions, tag 0 leads by more than the incoming and outgoing transitions can
        offset, so the best path is guaranteed to use tag 0 there.
        """
        transitions = self.parameters[-1]
        incoming_gains = (transitions - transitions[:, :1]).max(axis=0)
        max_gains = incoming_gains + (transitions - transitions[:1]).max(axis=1)
        positions, candidate_scores = [], []
        for batch_start in range(0, len(windows), _MAX_BATCH_WINDOWS):
            symbols = windows[batch_start : batch_start + _MAX_BATCH_WINDOWS].T.copy()
            scores = self.scores(symbols)[_MARGIN:-_MARGIN]
            upper_bounds = (
                scores[:, tag] + max_gains[tag] for tag in range(1, len(max_gains))
            )
            is_candidate = reduce(np.maximum, upper_bounds) >= scores[:, 0]
            is_candidate &= symbols[_MARGIN:-_MARGIN] != _PADDING
            window, step = np.nonzero(is_candidate.T)
            positions.append((batch_start + window) * _STRETCH + step)
            candidate_scores.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(candidate_scores)


def viterbi_decode(
    positions: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode all runs of consecutive ``positions`` at once, each bounded by tag 0."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(positions))
    path_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    path_scores[starts] += transitions[0]
    step_indices, idx, remaining = [], starts, lengths
    while (is_active := remaining > 1).any():
        idx = idx[is_active] + 1
        remaining = remaining[is_active] - 1
        candidate_scores = path_scores[idx - 1, :, None] + transitions
        backpointers[idx] = candidate_scores.argmax(axis=1)
        path_scores[idx] += candidate_scores.max(axis=1)
        step_indices.append(idx)

    tags = (path_scores + transitions[:, 0]).argmax(axis=1)
    for idx in reversed(step_indices):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def _encode_character(character: str) -> int:
    if character.isdecimal():
        return ord("0")
    if character.isascii():
        return ord(character)
    if character.isalpha():
        return _OTHER_UPPER if character.isupper() else _OTHER_LOWER
    return ord(" ") if character.isspace() else _OTHER


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts, using forward-backward."""
    observed = np.eye(len(transitions), dtype=scores.dtype)[
        np.pad(tags, ((1, 1), (0, 0)))
    ].mT
    exp_scores = observed.copy()
    exp_transitions = np.exp(transitions)
    exp_scores[1:-1] = np.exp(scores - scores.max(axis=1, keepdims=True))

    forward = exp_scores.copy()
    backward = exp_scores.copy()
    for t in range(1, len(exp_scores)):
        forward[t] *= exp_transitions.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
        backward[-1 - t] *= exp_transitions @ backward[-t]
        backward[-1 - t] /= backward[-1 - t].sum(axis=0)

    incoming = exp_transitions.T @ forward[:-1]
    scaled_backward = backward[1:] / (incoming * backward[1:]).sum(
        axis=1, keepdims=True
    )
    expected_pairs = exp_transitions * (forward[:-1] @ scaled_backward.mT).sum(axis=0)
    observed_pairs = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    return (incoming * scaled_backward - observed[1:])[
        :-1
    ], expected_pairs - observed_pairs
