"""A small bidirectional GRU with attention pooling and backpropagation, implemented in numpy.

The network processes a batch of windows at once. A window is a row of indices into a table of input vectors, with
index 0 used for padding. Weights have the direction (forward, backward) as their first axis, and the gate (reset,
update, candidate) as their second.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The logit of each window, plus the activations cached for backpropagation."""

    logits: np.ndarray
    pooled: np.ndarray
    attention: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3, 1, hidden_size)),
        "attention": np.zeros((2, hidden_size)),
        "output": np.zeros((2, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def gate_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Precompute each input vector's projection for each gate, so repeated words are projected only once."""
    return vectors @ weights["input"] + weights["gate_bias"]


def read(
    weights: Weights,
    inputs: np.ndarray,
    windows: np.ndarray,
    *,
    for_training: bool = False,
) -> ForwardPass:
    """Run the bidirectional forward pass with attention pooling. ``inputs`` comes from :func:`gate_inputs`."""
    batch_size, seq_len = windows.shape
    states = np.empty((2, seq_len, batch_size, inputs.shape[-1]), inputs.dtype)
    gates = []
    for direction in range(2):
        state = np.zeros_like(states[0, 0])
        for step in _steps(seq_len, direction):
            x_proj = inputs[direction].take(windows[:, step], axis=1)
            h_proj = state @ weights["recurrent"][direction]
            reset, update = sigmoid(x_proj[:2] + h_proj[:2])
            candidate = np.tanh(x_proj[2] + reset * h_proj[2])
            if for_training:
                gates.append((state, reset, update, candidate, h_proj[2]))
            state = np.add(
                candidate, update * (state - candidate), out=states[direction, step]
            )
    scores = np.where(
        windows.T > 0, _project_states(states, weights["attention"]), -np.inf
    )
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,dtwh->dwh", attention, states)
    return ForwardPass(
        _project_states(pooled, weights["output"]) + weights["bias"],
        pooled,
        attention,
        states,
        gates,
    )


def compute_gradients(
    weights: Weights,
    vectors: np.ndarray,
    windows: np.ndarray,
    forward: ForwardPass,
    d_logits: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the input vectors."""
    d_pooled = d_logits[:, None] * weights["output"][:, None]
    d_attention = np.einsum("dwh,dtwh->tw", d_pooled, forward.states)
    d_scores = forward.attention * (
        d_attention - (forward.attention * d_attention).sum(axis=0)
    )
    d_states = forward.attention[..., None] * d_pooled[:, None]
    d_states += d_scores[..., None] * weights["attention"][:, None, None]
    d_weights = {
        **{
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        },
        "attention": np.einsum("tw,dtwh->dh", d_scores, forward.states),
        "output": d_logits @ forward.pooled,
        "bias": d_logits.sum(keepdims=True),
    }

    d_inputs = np.zeros((*windows.shape, vectors.shape[1]), vectors.dtype)
    gates = reversed(forward.gates)
    for direction in reversed(range(2)):
        d_h_prev = 0
        for step, (h_prev, reset, update, candidate, h_proj) in zip(
            _steps(windows.shape[1], direction)[::-1], gates
        ):
            d_h = d_states[direction, step] + d_h_prev
            d_candidate = d_h * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_h * (h_prev - candidate) * update * (1 - update)
            d_x_proj = np.stack([d_reset, d_update, d_candidate])
            d_h_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_weights["input"][direction] += vectors[windows[:, step]].T @ d_x_proj
            d_weights["gate_bias"][direction] += d_x_proj.sum(axis=1, keepdims=True)
            d_weights["recurrent"][direction] += h_prev.T @ d_h_proj
            d_inputs[:, step] += (d_x_proj @ weights["input"][direction].mT).sum(axis=0)
            d_h_prev = d_h * update + (
                d_h_proj @ weights["recurrent"][direction].mT
            ).sum(axis=0)
    return d_weights, scatter_add_rows(
        windows.ravel(), d_inputs.reshape(windows.size, -1), len(vectors)
    )


def scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` into a matrix of ``num_rows`` rows, at the positions given by ``indices``."""
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in rows.T], axis=1
    ).astype(rows.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _steps(seq_len: int, direction: int) -> range:
    return range(seq_len)[::-1] if direction else range(seq_len)


def _project_states(states: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return states[0] @ projection[0] + states[1] @ projection[1]
