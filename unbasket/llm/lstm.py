"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated. Each timestep processes one item from every active sequence, in both directions at once,
so no padding is needed.
"""

from collections.abc import Callable, Iterator

import numpy as np

from unbasket.llm import ragged

_DIRECTIONS = np.arange(2)[:, None]


class BiLstm:
    """A ReLU input layer, one LSTM per direction, and a sigmoid output layer over both hidden states."""

    def __init__(
        self,
        n_features: int,
        embedding_size: int,
        hidden_size: int,
        seed: int,
        dtype: type = np.float32,
    ):
        rng = np.random.default_rng(seed)
        weights = {
            "input": rng.normal(0, 0.05, (n_features, embedding_size)),
            "input_bias": np.full(embedding_size, 0.1),
            "gates": rng.normal(
                0,
                (embedding_size + hidden_size) ** -0.5,
                (2, embedding_size + hidden_size, 4 * hidden_size),
            ),
            "gate_bias": np.zeros((2, 1, 4 * hidden_size)),
            "output": rng.normal(0, hidden_size**-0.5, (2, hidden_size)),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["input"] + self.weights["input_bias"], 0
        )

    def probabilities(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each item, given its full sequence."""
        return self._output(self._states(embeddings, lengths))

    def fit(
        self, next_batch: Callable[[], tuple], steps: int, learning_rate: float
    ) -> None:
        """Train with Adam on batches of (features, sequence lengths, labels), decaying the learning rate linearly to 0."""
        moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in self.weights.items()
        }
        for step in range(steps):
            step_size = (
                learning_rate
                * (1 - step / steps)
                * (1 - 0.99 ** (step + 1)) ** 0.5
                / (1 - 0.9 ** (step + 1))
            )
            for name, gradient in self.gradients(*next_batch()).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        embeddings, cache = self.embed(features), []
        states = self._states(embeddings, lengths, cache)
        d_logits = (self._output(states) - labels) / len(labels)
        d_states = self.weights["output"][:, None] * d_logits[:, None]
        d_gates = np.zeros_like(self.weights["gates"])
        d_gate_bias = np.zeros_like(self.weights["gate_bias"])
        d_embeddings = np.zeros((2, *embeddings.shape), embeddings.dtype)
        d_next_state, d_next_cell = np.zeros(
            (2, 2, len(lengths), states.shape[2]), embeddings.dtype
        )
        for (
            indices,
            inputs,
            (input_gate, forget_gate, output_gate),
            candidate,
            prev_cell,
            cell_tanh,
        ) in reversed(cache):
            active = np.s_[:, : indices.shape[1]]
            d_state = d_states[_DIRECTIONS, indices] + d_next_state[active]
            d_cell = d_state * output_gate * (1 - cell_tanh**2) + d_next_cell[active]
            d_preactivations = np.concatenate(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_state * cell_tanh * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += inputs.mT @ d_preactivations
            d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_inputs = d_preactivations @ self.weights["gates"].mT
            d_embeddings[_DIRECTIONS, indices], d_next_state[active] = np.split(
                d_inputs, [embeddings.shape[1]], axis=2
            )
            d_next_cell[active] = d_cell * forget_gate
        d_input_layer = d_embeddings.sum(axis=0) * (embeddings > 0)
        return {
            "input": features.T @ d_input_layer,
            "input_bias": d_input_layer.sum(axis=0),
            "gates": d_gates,
            "gate_bias": d_gate_bias,
            "output": d_logits @ states,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _output(self, states: np.ndarray) -> np.ndarray:
        return _sigmoid(
            np.einsum("dih,dh->i", states, self.weights["output"])
            + self.weights["output_bias"]
        )

    def _states(
        self, embeddings: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Compute hidden states in both directions. If given, ``cache`` collects activations for backpropagation."""
        hidden_size = self.weights["output"].shape[1]
        states = np.zeros((2, len(embeddings), hidden_size), embeddings.dtype)
        state, cell = np.zeros((2, 2, len(lengths), hidden_size), embeddings.dtype)
        for indices in _timestep_indices(lengths):
            inputs = np.concatenate(
                [embeddings[indices], state[:, : indices.shape[1]]], axis=2
            )
            preactivations = inputs @ self.weights["gates"] + self.weights["gate_bias"]
            input_gate, forget_gate, output_gate = (
                _sigmoid(
                    preactivations[..., gate * hidden_size : (gate + 1) * hidden_size]
                )
                for gate in range(3)
            )
            candidate = np.tanh(preactivations[..., 3 * hidden_size :])
            prev_cell = cell[:, : indices.shape[1]]
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTIONS, indices] = state = output_gate * cell_tanh
            if cache is not None:
                cache.append(
                    (
                        indices,
                        inputs,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        return states


def _timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and reverse item indices for each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = ragged.lengths_to_offsets(lengths)
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :n_active] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
