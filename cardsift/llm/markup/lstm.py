"""A bidirectional LSTM in NumPy that predicts the log-odds of each page block being main text.

The design follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). Pages are concatenated without padding; time step t processes block t of every page that
has one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cardsift.llm.markup.features import FEATURE_DIM, LeafBatch

EMBEDDING_DIM = 48
HIDDEN_DIM = 24
DIRECTIONS = ("forward", "backward")

_BLOCKS_PER_BATCH = 8192

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Labeller:
    weights: Weights

    @classmethod
    def untrained(cls, seed: int = 0) -> "Labeller":
        rng = np.random.default_rng(seed)
        weights = {
            "embed": rng.normal(0, 0.1, (FEATURE_DIM, EMBEDDING_DIM)),
            "embed_bias": np.zeros(EMBEDDING_DIM),
            "output": rng.normal(0, 0.1, EMBEDDING_DIM + 2 * HIDDEN_DIM),
            "output_bias": np.zeros(1),
        }
        for direction in DIRECTIONS:
            weights[f"{direction}_input"] = rng.normal(
                0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 4 * HIDDEN_DIM)
            )
            weights[f"{direction}_state"] = rng.normal(
                0, 0.5 * HIDDEN_DIM**-0.5, (HIDDEN_DIM, 4 * HIDDEN_DIM)
            )
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN_DIM)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def log_odds(self, leaves: LeafBatch) -> np.ndarray:
        batch_starts = range(0, max(len(leaves), 1), _BLOCKS_PER_BATCH)
        embeddings = np.concatenate(
            [
                self._embed(leaves.vectors(start, start + _BLOCKS_PER_BATCH))
                for start in batch_starts
            ]
        )
        states = [
            _DirectionalPass(self.weights, direction, embeddings, leaves.offsets).states
            for direction in DIRECTIONS
        ]
        return (
            np.hstack([embeddings, *states]) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss and its gradients, by backpropagation through time."""
        embeddings = self._embed(features)
        passes = [
            _DirectionalPass(self.weights, direction, embeddings, offsets)
            for direction in DIRECTIONS
        ]
        concatenated = np.hstack(
            [embeddings, *(lstm_pass.states for lstm_pass in passes)]
        )
        logits = concatenated @ self.weights["output"] + self.weights["output_bias"]
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grads = {
            "output": concatenated.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_concatenated = np.outer(grad_logits, self.weights["output"])
        grad_embeddings, *grad_states = np.split(
            grad_concatenated, [EMBEDDING_DIM, EMBEDDING_DIM + HIDDEN_DIM], axis=1
        )
        for lstm_pass, grad_state in zip(passes, grad_states):
            grad_embeddings = grad_embeddings + lstm_pass.backpropagate(
                grad_state, grads
            )
        grad_embeddings *= embeddings > 0
        grads |= {
            "embed": features.T @ grad_embeddings,
            "embed_bias": grad_embeddings.sum(axis=0),
        }
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), grads

    def _embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed_bias"], 0
        )


def fit(
    batches: Sequence[tuple[LeafBatch, np.ndarray]],
    epochs: int,
    seed: int = 0,
    learning_rate: float = 0.01,
    weight_decay: float = 0.02,
) -> Labeller:
    """Train a labeller with AdamW, decaying the learning rate linearly to zero in the second half."""
    model = Labeller.untrained(seed)
    rng = np.random.default_rng(seed)
    first_moment, second_moment = (
        {name: 0 * w for name, w in model.weights.items()} for _ in range(2)
    )
    batch_order = [
        batch_index
        for _ in range(epochs)
        for batch_index in rng.permutation(len(batches))
    ]
    for step, batch_index in enumerate(batch_order, 1):
        leaves, labels = batches[batch_index]
        _, grads = model.gradients(
            leaves.vectors(0, len(leaves)), leaves.offsets, labels
        )
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / len(batch_order)))
        for name, grad in grads.items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-7
            update = (
                first_moment[name] / (1 - 0.9**step) / denominator
                + weight_decay * model.weights[name]
            )
            model.weights[name] -= step_size * update
    return model


class _DirectionalPass:
    """One direction of the LSTM over all pages. Gate order: input, forget, output, candidate."""

    def __init__(
        self, weights: Weights, name: str, inputs: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights = weights
        self._name = name
        self._inputs = inputs
        self._steps = _steps(offsets, backward=name == "backward")
        self._gates = inputs @ weights[f"{name}_input"] + weights[f"{name}_bias"]
        self.states, self._cells = np.zeros((2, len(inputs), HIDDEN_DIM), inputs.dtype)
        state, cell = np.zeros((2, len(offsets), HIDDEN_DIM), inputs.dtype)
        for rows in self._steps:
            gates = self._gates[rows] + state[: len(rows)] @ weights[f"{name}_state"]
            gates[:, : 3 * HIDDEN_DIM] = _sigmoid(gates[:, : 3 * HIDDEN_DIM])
            gates[:, 3 * HIDDEN_DIM :] = np.tanh(gates[:, 3 * HIDDEN_DIM :])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell[: len(rows)] + input_gate * candidate
            state = output_gate * np.tanh(cell)
            self._gates[rows], self._cells[rows], self.states[rows] = gates, cell, state

    def backpropagate(self, grad_states: np.ndarray, grads: Weights) -> np.ndarray:
        """Store this direction's weight gradients in `grads` and return the input gradient."""
        prev_states, prev_cells = np.zeros((2, *self.states.shape), self.states.dtype)
        for prev_rows, rows in zip(self._steps, self._steps[1:]):
            prev_states[rows] = self.states[prev_rows[: len(rows)]]
            prev_cells[rows] = self._cells[prev_rows[: len(rows)]]
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        grad_gates = np.hstack(gate_derivatives)
        recurrent_weights = self._weights[f"{self._name}_state"].T
        grad_state_next, grad_cell_next = np.zeros(
            (2, len(self._steps[0]), HIDDEN_DIM), self.states.dtype
        )
        for rows in reversed(self._steps):
            grad_state = grad_states[rows] + grad_state_next[: len(rows)]
            grad_cell = grad_state * dstate_dcell[rows] + grad_cell_next[: len(rows)]
            grad_gates[rows] *= np.hstack([grad_cell, grad_cell, grad_state, grad_cell])
            grad_state_next[: len(rows)] = grad_gates[rows] @ recurrent_weights
            grad_cell_next[: len(rows)] = grad_cell * forget_gate[rows]
        grads[f"{self._name}_input"] = self._inputs.T @ grad_gates
        grads[f"{self._name}_state"] = prev_states.T @ grad_gates
        grads[f"{self._name}_bias"] = grad_gates.sum(axis=0)
        return grad_gates @ self._weights[f"{self._name}_input"].T


def _steps(offsets: np.ndarray, backward: bool) -> list[np.ndarray]:
    """Return the row indices for each time step, longest page first so active pages form a prefix."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows, stride = (
        (offsets[1:][order] - 1, -1) if backward else (offsets[:-1][order], 1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        start_rows[:count] + stride * step for step, count in enumerate(active_counts)
    ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[:, start : start + HIDDEN_DIM]
        for start in range(0, 4 * HIDDEN_DIM, HIDDEN_DIM)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
