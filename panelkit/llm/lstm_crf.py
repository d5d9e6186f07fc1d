"""A bidirectional LSTM with a conditional random field on top (Huang, Xu and Yu, 2015), in NumPy.

The batch dimension is the last axis, so each time step is a few vectorized operations on long rows.
Tag 0 is the outside (no entity) tag, which is expected at almost every position.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

from panelkit.llm.batches import true_runs

_ADAM_DECAYS = 0.9, 0.99
_GAP_PENALTY = 1000


class BiLstmCrf(NamedTuple):
    """Model weights. A leading axis of size 2 indexes the direction (forward, backward)."""

    embedding: np.ndarray  # (features, vocab_size)
    gates: np.ndarray  # (2, 4 * cells, cells + features + 1)
    output: np.ndarray  # (2, num_tags, cells)
    bias: np.ndarray  # (num_tags, 1)
    transitions: np.ndarray  # (num_tags, num_tags), indexed by [tag, next tag]

    @classmethod
    def random(
        cls, vocab_size: int, num_tags: int, cells: int, features: int, seed: int = 0
    ) -> BiLstmCrf:
        normal = np.random.default_rng(seed).normal
        gates = normal(
            0, (cells + features) ** -0.5, (2, 4 * cells, cells + features + 1)
        )
        gates[:, cells : 2 * cells, -1] = (
            0.75  # bias the forget gate to retain state initially
        )
        weights = (
            normal(0, 1, (features, vocab_size)),
            gates,
            normal(0, 0.1, (2, num_tags, cells)),
        )
        weights += 3 * np.eye(num_tags, 1), np.zeros((num_tags, num_tags))
        return cls(*(param.astype(np.float32) for param in weights))

    def emissions(
        self, symbols: np.ndarray, caches: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Compute emission scores of shape (seq_len, num_tags, batch_size).

        If given, ``caches`` collects the activations that `gradients` needs for backpropagation.
        """
        (seq_len, batch_size), cells = symbols.shape, self.output.shape[2]
        scores = np.empty((seq_len, len(self.bias), batch_size), self.bias.dtype)
        scores[:] = self.bias
        for direction, order in enumerate((range(seq_len), reversed(range(seq_len)))):
            state = np.zeros((self.gates.shape[2], batch_size), scores.dtype)
            state[-1], cell_state = 1, np.zeros((cells, batch_size), scores.dtype)
            for step in order:
                self.embedding.take(
                    symbols[step], axis=1, out=state[cells:-1], mode="clip"
                )
                gates = self.gates[direction] @ state
                np.tanh(gates, out=gates)
                gates[: 3 * cells] *= 0.5
                gates[: 3 * cells] += 0.5
                in_gate, forget_gate, out_gate, candidate = gates.reshape(
                    4, cells, batch_size
                )
                prev_cell = cell_state
                cell_state = forget_gate * cell_state + in_gate * candidate
                cell_tanh = np.tanh(cell_state)
                if caches:
                    caches[direction].append(
                        (step, state.copy(), gates, prev_cell, cell_tanh)
                    )
                np.multiply(out_gate, cell_tanh, out=state[:cells])
                scores[step] += self.output[direction] @ state[:cells]
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BiLstmCrf]:
        """Return the negative log-likelihood of the tags and its gradient for every weight."""
        caches: tuple[list, list] = [], []
        scores = self.emissions(symbols, caches)
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, self.transitions, tags
        )
        d_gates = np.zeros_like(self.gates)
        d_output = np.zeros_like(self.output)
        d_features = np.zeros((len(self.embedding), *symbols.shape), d_scores.dtype)
        cells = self.output.shape[2]
        for direction, cache in enumerate(caches):
            d_hidden = d_cell = 0
            for step, state, gates, prev_cell, cell_tanh in reversed(cache):
                in_gate, forget_gate, out_gate, candidate = gates.reshape(4, cells, -1)
                d_output[direction] += d_scores[step] @ (out_gate * cell_tanh).T
                d_hidden = d_hidden + self.output[direction].T @ d_scores[step]
                d_cell = d_cell + d_hidden * out_gate * (1 - cell_tanh**2)
                d_sigmoids = (
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * cell_tanh,
                )
                d_preactivation = np.concatenate([*d_sigmoids, d_cell * in_gate])
                sigmoids = gates[: 3 * cells]
                d_preactivation[: 3 * cells] *= 2 * sigmoids * (1 - sigmoids)
                d_preactivation[3 * cells :] *= 1 - candidate**2
                d_gates[direction] += d_preactivation @ state.T
                d_state = self.gates[direction].T @ d_preactivation
                d_features[:, step] += d_state[cells:-1]
                d_hidden = d_state[:cells]
                d_cell = d_cell * forget_gate
        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.ravel(), grad.ravel(), vocab_size)
            for grad in d_features
        ]
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return loss, BiLstmCrf(
            np.array(d_embedding), d_gates, d_output, d_bias, d_transitions
        )

    def fitted(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int = 64,
        lr: float = 0.03,
    ) -> BiLstmCrf:
        """Return a copy trained with Adam on random batches, decaying the learning rate to 0."""
        randint = np.random.default_rng(0).integers
        model = BiLstmCrf(*(param.copy() for param in self))
        moments = [np.zeros((2, *param.shape)) for param in self]
        for step in range(1, steps + 1):
            batch_idx = randint(symbols.shape[1], size=batch_size)
            _, gradients = model.gradients(symbols[:, batch_idx], tags[:, batch_idx])
            mean_rate, mean_sq_rate = (
                (1 - decay) / (1 - decay**step) for decay in _ADAM_DECAYS
            )
            for weights, gradient, (mean, mean_sq) in zip(model, gradients, moments):
                mean += mean_rate * (gradient - mean)
                mean_sq += mean_sq_rate * (gradient**2 - mean_sq)
                weights -= (
                    lr * min(1, 3 - 3 * step / steps) * mean / (np.sqrt(mean_sq) + 1e-8)
                )
        return model


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, outside_mask: np.ndarray
) -> np.ndarray:
    """Return the best tag sequence for ``scores`` of shape (num_tags, num_positions).

    Positions in ``outside_mask`` and beyond both ends are fixed to tag 0. The Viterbi algorithm
    runs only on the ambiguous spans and decodes them all in one batch.
    """
    starts, ends = true_runs(_ambiguous_positions(scores, transitions, outside_mask))
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = np.full((len(starts), len(scores)), -np.inf)
    best_scores[:, 0], backpointers = 0, []
    for step, count in enumerate(active_counts):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1).astype(np.uint8))
        best_scores[:count] = (
            path_scores.max(axis=1) + scores[:, starts[:count] + step].T
        )

    tags = np.zeros(scores.shape[1], np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers.pop()[
            np.arange(count), current_tags[:count]
        ]
    return tags


def _ambiguous_positions(
    scores: np.ndarray, transitions: np.ndarray, outside_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the best path may have a nonzero tag.

    A run of nonzero tags is on the best path only if it outscores a run of zeros. The gain at each
    position has an upper bound, so a position can be pruned if no span containing it has a positive
    total gain.
    """
    entry_gains = transitions.max(axis=0) - transitions[0, 0]
    exit_gain = transitions[1:, 0].max() - transitions[0, 0]
    gains = reduce(np.maximum, map(np.add, scores[1:], entry_gains[1:])) - scores[0]
    gains[outside_mask] = -_GAP_PENALTY
    sums = np.cumulative_sum(gains, dtype=np.float64, include_initial=True)
    max_span_gain = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(
        sums[:-1]
    )
    return (max_span_gain > -exit_gain) & ~outside_mask


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients in a scaled forward-backward pass."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    scales = np.empty_like(exp_scores[:, 0])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    backward = np.ones_like(exp_scores)
    expected_counts = np.zeros_like(exp_transitions)
    for step in range(len(exp_scores) - 1, 0, -1):
        weighted_backward = exp_scores[step] * backward[step] / scales[step]
        backward[step - 1] = exp_transitions @ weighted_backward
        expected_counts += exp_transitions * (forward[step - 1] @ weighted_backward.T)

    num_tags = len(exp_transitions)
    one_hot = tags[:, None] == np.arange(num_tags)[:, None]
    pairs = tags[:-1].astype(np.int64) * num_tags + tags[1:]
    observed_counts = np.bincount(pairs.ravel(), minlength=num_tags**2).reshape(
        num_tags, num_tags
    )
    loss = (
        np.log(scales).sum()
        - scores[one_hot].sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), forward * backward - one_hot, expected_counts - observed_counts
