"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

A window is a row of indices into a table of input vectors, one per distinct word, so the input
projection is computed once per word rather than once per occurrence.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Create initial weights. The GRU weights' leading axes are direction and gate (update, reset, candidate)."""
    shapes = {
        "input": (2, 3, input_size, hidden_size),
        "recurrent": (2, 3, hidden_size, hidden_size),
        "attention": (2 * hidden_size, hidden_size // 2),
        "query": (hidden_size // 2, 1),
        "output": (2 * hidden_size, 1),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3, 1, hidden_size)), "intercept": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def project_inputs(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Compute each vector's input projection for every gate."""
    return vectors @ weights["input"] + weights["bias"]


class StepCache(NamedTuple):
    """Activations from one time step in one direction, cached for the backward pass."""

    time: int
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """A forward pass over a batch of ``windows``; ``logits`` holds one value per window."""

    def __init__(
        self,
        weights: Weights,
        projected: np.ndarray,
        windows: np.ndarray,
        learning: bool = False,
    ):
        self.weights = weights
        self.steps = np.ascontiguousarray(windows.T)
        self.cells: list[list[StepCache]] = [[], []]
        self.states = np.concatenate(
            [
                self._read(projected[direction], direction, learning)
                for direction in (0, 1)
            ],
            axis=2,
        )
        self.keys = np.tanh(self.states @ weights["attention"])
        scores = (self.keys @ weights["query"])[..., 0]
        scores = np.exp(scores - scores.max(axis=0))
        self.attention = scores / scores.sum(axis=0)
        # The output layer is linear, so it can be applied before pooling.
        self.votes = (self.states @ weights["output"])[..., 0]
        self.logits = (self.attention * self.votes).sum(axis=0) + weights["intercept"]

    def _read(
        self, projected: np.ndarray, direction: int, learning: bool
    ) -> np.ndarray:
        recurrent = self.weights["recurrent"][direction]
        states = np.empty((*self.steps.shape, recurrent.shape[-1]), recurrent.dtype)
        state = np.zeros_like(states[0])
        for t in range(len(states))[:: -1 if direction else 1]:
            input_proj = projected.take(self.steps[t], axis=1)
            hidden_proj = state @ recurrent
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if learning:
                self.cells[direction].append(
                    StepCache(t, state, update, reset, hidden_proj[2], candidate)
                )
            states[t] = state = candidate + update * (state - candidate)
        return states

    def gradients(
        self, vectors: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and input ``vectors``."""
        weights = self.weights
        hidden_size = self.states.shape[2] // 2
        d_step_logits = (self.attention * d_logits)[..., None]
        d_scores = (
            d_step_logits * (self.votes - self.logits + weights["intercept"])[..., None]
        )
        d_keys = d_scores * weights["query"].T * (1 - self.keys**2)
        d_states = d_step_logits * weights["output"].T + d_keys @ weights["attention"].T
        direction_grads = [
            self._unread(d_states[..., i * hidden_size : (i + 1) * hidden_size], i)
            for i in (0, 1)
        ]
        d_input_proj, d_recurrent = map(np.stack, zip(*direction_grads, strict=True))
        d_input_proj = d_input_proj.reshape(2, 3, -1, hidden_size)
        word_indices = self.steps.ravel()
        d_inputs = (d_input_proj @ weights["input"].mT).sum(axis=(0, 1))
        time_batch_axes = ([0, 1], [0, 1])
        return {
            "input": vectors[word_indices].T @ d_input_proj,
            "bias": d_input_proj.sum(axis=2, keepdims=True),
            "recurrent": d_recurrent,
            "attention": np.tensordot(self.states, d_keys, time_batch_axes),
            "query": np.tensordot(self.keys, d_scores, time_batch_axes),
            "output": np.tensordot(self.states, d_step_logits, time_batch_axes),
            "intercept": d_logits.sum(keepdims=True),
        }, scatter_add_rows(d_inputs, word_indices, len(vectors))

    def _unread(
        self, d_states: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        recurrent = self.weights["recurrent"][direction]
        d_input_proj = np.empty((3, *d_states.shape), recurrent.dtype)
        d_recurrent, d_state = np.zeros_like(recurrent), 0
        for cache in reversed(self.cells[direction]):
            d_state = d_state + d_states[cache.time]
            d_candidate = d_state * (1 - cache.update) * (1 - cache.candidate**2)
            d_update = (
                d_state
                * (cache.before - cache.candidate)
                * cache.update
                * (1 - cache.update)
            )
            d_reset = d_candidate * cache.recalled * cache.reset * (1 - cache.reset)
            d_input_proj[:, cache.time] = d_hidden_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= cache.reset
            d_recurrent += cache.before.T @ d_hidden_proj
            d_state = d_state * cache.update + (d_hidden_proj @ recurrent.mT).sum(
                axis=0
            )
        return d_input_proj, d_recurrent


def scatter_add_rows(rows: np.ndarray, indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into an array with ``n_rows`` rows."""
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in rows.T], axis=1
    ).astype(rows.dtype)


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
