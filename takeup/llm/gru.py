"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for each input byte.

Inputs are byte windows in an array of shape (time, window). Both directions are computed in the same array
operations, with the backward direction reading reversed windows. The gates use a hard sigmoid and the candidate
state uses softsign, x / (1 + |x|), each of which costs a sixth as much as its exponential counterpart:

    update, reset = clip(embedding[byte] + state @ recurrence, 0, 1)
    candidate     = softsign(embedding[byte] + reset * (state @ recurrence))
    state         = update * state + (1 - update) * candidate
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Padding symbol. Its update gate (_KEEP) is saturated at 1, so it leaves the hidden state unchanged.
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_KEEP, _RESET, _PROPOSAL = range(3)
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """Model weights. Gradients use the same structure."""

    embedding: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrence: np.ndarray  # shape: (gate, direction, unit, unit)
    readout: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class,)


def init_network(n_classes: int, n_units: int, rng: np.random.Generator) -> Network:
    """Initialise small random weights, with the gates biased towards retaining the hidden state."""
    embedding = rng.normal(0, 0.05, (3, 2 * _VOCAB_SIZE, n_units))
    embedding[_KEEP] += np.linspace(0.2, 0.9, n_units)
    embedding[_RESET] += 0.6
    embedding[_PROPOSAL] *= 6
    embedding[_KEEP, PADDING::_VOCAB_SIZE] = 1e4
    recurrence = rng.normal(0, 0.2 / np.sqrt(n_units), (3, 2, n_units, n_units))
    recurrence[_PROPOSAL] *= 4
    readout = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
    return Network(
        *(
            param.astype(np.float32)
            for param in (embedding, recurrence, readout, np.zeros(n_classes))
        )
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices with shape (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _compute_hidden_states(
    network: Network, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states, saving activations for backpropagation in ``cache`` if given."""
    steps, _, n_windows = symbols.shape
    states = np.empty(
        (steps + 1, 2, n_windows, network.recurrence.shape[-1]),
        network.recurrence.dtype,
    )
    states[0] = 0
    gates, hidden_proj = np.empty((2, 3, *states[0].shape), states.dtype)
    for step in range(steps):
        prev_state = states[step]
        next_state = states[step + 1]
        network.embedding.take(symbols[step], axis=1, out=gates, mode="clip")
        np.matmul(prev_state, network.recurrence, out=hidden_proj)
        gates[:_PROPOSAL] += hidden_proj[:_PROPOSAL]
        gates[:_PROPOSAL].clip(0, 1, out=gates[:_PROPOSAL])
        update, reset, candidate = gates
        candidate += np.multiply(reset, hidden_proj[_PROPOSAL], out=next_state)
        candidate /= np.add(np.abs(candidate, out=next_state), 1, out=next_state)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if cache is not None:
            cache.append((gates.copy(), hidden_proj[_PROPOSAL].copy()))
    return states


def _probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.readout @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (time, class, window). Padded positions are 0."""
    probs = _probabilities(
        network, _compute_hidden_states(network, _bidirectional_indices(windows))
    )
    probs *= (windows != PADDING)[:, None]
    return probs


def compute_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean cross-entropy through time, using each window's label for all its unpadded positions."""
    symbols = _bidirectional_indices(windows)
    cache = []
    states = _compute_hidden_states(network, symbols, cache)
    valid_mask = windows != PADDING
    d_logits = _probabilities(network, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (valid_mask / valid_mask.sum()).astype(d_logits.dtype)[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_outputs = d_direction_logits.swapaxes(2, 3) @ network.readout

    d_inputs = np.empty((3, *d_outputs.shape), states.dtype)
    d_recurrence = np.zeros_like(network.recurrence)
    d_carry = 0
    recurrence_transposed = np.ascontiguousarray(network.recurrence.swapaxes(2, 3))
    for step in reversed(range(len(cache))):
        (gates, candidate_proj), d_gates = cache[step], d_inputs[:, step]
        update, reset, candidate = gates
        d_state = d_outputs[step] + d_carry
        d_gates[_PROPOSAL] = d_state * (1 - update) * np.square(1 - np.abs(candidate))
        d_gates[_RESET] = d_gates[_PROPOSAL] * candidate_proj
        d_gates[_KEEP] = d_state * (states[step] - candidate)
        d_gates[:_PROPOSAL] *= (gates[:_PROPOSAL] > 0) & (gates[:_PROPOSAL] < 1)
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[_PROPOSAL] *= reset
        d_recurrence += states[step].swapaxes(1, 2) @ d_hidden_proj
        d_carry = d_state * update + (d_hidden_proj @ recurrence_transposed).sum(axis=0)

    n_units = states.shape[-1]
    flat_idx = (symbols[..., None] * n_units + np.arange(n_units)).ravel()
    d_embedding = [
        np.bincount(flat_idx, d_gate.ravel(), 2 * _VOCAB_SIZE * n_units)
        for d_gate in d_inputs
    ]
    return Network(
        np.array(d_embedding, states.dtype).reshape(network.embedding.shape),
        d_recurrence,
        (d_direction_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2)),
    )


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train the weights in place with Adam, decaying the learning rate to 0 over the second half of the steps."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = compute_gradient(network, *next_batch())
        grad_norm = float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            lr
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad *= _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
