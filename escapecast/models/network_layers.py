"""Forward and backward passes of the sequence network on a single mini-batch.

The layers are an embedding, a width-3 convolution with ReLU, size-2 max pooling, an LSTM
(Hochreiter and Schmidhuber, 1997) and a sigmoid. All weights are stored in one flat vector, which
Spark sends to the tasks and averages afterwards.
"""

import math
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KERNEL_WIDTH = 3


@dataclass(frozen=True)
class Architecture:
    """Layer sizes. ``terms`` includes index 0, which is reserved for padding and out-of-vocabulary terms."""

    terms: int = 5001
    embedding: int = 32
    filters: int = 32
    memory: int = 100
    dropout: float = 0.2

    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.terms, self.embedding),
            "kernel": (KERNEL_WIDTH * self.embedding, self.filters),
            "kernel_bias": (self.filters,),
            "input": (self.filters, 4 * self.memory),
            "recurrent": (self.memory, 4 * self.memory),
            "gate_bias": (4 * self.memory,),
            "output": (self.memory, 1),
            "output_bias": (1,),
        }

    @property
    def size(self) -> int:
        """The total number of weights."""
        return sum(map(math.prod, self.shapes().values()))

    def layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return views into the flat weight vector, keyed by layer name."""
        shapes = self.shapes()
        chunks = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize matrices with Glorot-uniform values, forget gate biases to 1 and all other biases to 0."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(self.size, dtype=np.float32)
        layers = self.layers(weights)
        for matrix in (layer for layer in layers.values() if layer.ndim == 2):
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * math.sqrt(
                6 / sum(matrix.shape)
            )
        layers["gate_bias"][self.memory : 2 * self.memory] = 1
        return weights


def predict(
    architecture: Architecture, weights: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each sequence of term indexes."""
    return forward(architecture, weights, sequences)[0]


def train(
    architecture: Architecture,
    weights: np.ndarray,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, int]:
    """Take one Adam step (Kingma and Ba, 2015) per batch. Return the new weights and the number of rows processed."""
    weights, moment1, moment2, num_rows = (
        weights.copy(),
        np.zeros_like(weights),
        np.zeros_like(weights),
        0,
    )
    for step, (sequences, labels) in enumerate(batches, start=1):
        probabilities, backward = forward(architecture, weights, sequences, rng)
        gradient = backward((probabilities - labels) / len(labels))
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient * gradient - moment2)
        weights -= (
            learning_rate
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * moment1
            / (np.sqrt(moment2) + 1e-7)
        )
        num_rows += len(labels)
    return weights, num_rows


def forward(
    architecture: Architecture,
    weights: np.ndarray,
    sequences: np.ndarray,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the probabilities and a backward function that maps logit gradients to the weight gradient.

    Passing ``rng`` enables dropout.
    """
    layers = architecture.layers(weights)
    # Sort the longest sequences first so that the active rows at each time step form a contiguous prefix.
    padding = (np.cumsum(sequences != 0, axis=1) == 0).sum(axis=1) // 2
    order = np.argsort(padding, kind="stable")
    pooled, convolution_backward = _convolve(layers, sequences[order])
    input_mask, state_mask = (
        _dropout_mask((len(order), width), architecture.dropout, rng).astype(
            weights.dtype
        )
        for width in (architecture.filters, architecture.memory)
    )
    state, lstm_backward = _run_lstm(
        layers, pooled * input_mask[:, None], padding[order], state_mask
    )
    logits = (state @ layers["output"] + layers["output_bias"])[np.argsort(order), 0]

    def backward(logit_gradients: np.ndarray) -> np.ndarray:
        gradient = np.zeros_like(weights)
        gradients = architecture.layers(gradient)
        d_logits = logit_gradients[order, None].astype(weights.dtype)
        gradients["output"] += state.T @ d_logits
        gradients["output_bias"] += d_logits.sum()
        d_inputs = lstm_backward(d_logits @ layers["output"].T, gradients)
        convolution_backward(d_inputs * input_mask[:, None], gradients)
        return gradient

    return _sigmoid(logits), backward


def _convolve(
    layers: dict[str, np.ndarray], sequences: np.ndarray
) -> tuple[np.ndarray, Callable]:
    num_rows, length = sequences.shape
    trigrams = np.lib.stride_tricks.sliding_window_view(
        np.pad(sequences, ((0, 0), (1, 1))), KERNEL_WIDTH, axis=1
    )
    # Most of a batch is padding, so the all-zero trigram is computed once, as row 0.
    has_terms = trigrams.any(axis=2)
    indexes = np.vstack(
        [np.zeros((1, KERNEL_WIDTH), dtype=sequences.dtype), trigrams[has_terms]]
    )
    windows = layers["embedding"][indexes].reshape(len(indexes), -1)
    responses = np.maximum(windows @ layers["kernel"] + layers["kernel_bias"], 0)
    activations = responses[np.cumsum(has_terms).reshape(num_rows, length) * has_terms]
    first_is_max = activations[:, 0::2] >= activations[:, 1::2]

    def backward(d_pooled: np.ndarray, gradients: dict[str, np.ndarray]) -> None:
        d_activations = np.stack(
            [d_pooled * first_is_max, d_pooled * ~first_is_max], axis=2
        ).reshape(num_rows, length, -1)
        d_responses = np.vstack(
            [d_activations[~has_terms].sum(axis=0), d_activations[has_terms]]
        ) * (responses > 0)
        gradients["kernel"] += windows.T @ d_responses
        gradients["kernel_bias"] += d_responses.sum(axis=0)
        np.add.at(
            gradients["embedding"],
            indexes.ravel(),
            (d_responses @ layers["kernel"].T).reshape(indexes.size, -1),
        )

    return np.maximum(activations[:, 0::2], activations[:, 1::2]), backward


def _run_lstm(
    layers: dict[str, np.ndarray],
    inputs: np.ndarray,
    padding: np.ndarray,
    state_mask: np.ndarray,
) -> tuple[np.ndarray, Callable]:
    """Return the final hidden states and a backward function, skipping each row's leading ``padding`` steps."""
    state = np.zeros_like(state_mask)
    cell = np.zeros_like(state_mask)
    tape = []
    for step in range(padding[0], inputs.shape[1]):
        active = slice(np.searchsorted(padding, step, side="right"))
        masked_state, prev_cell = (
            state[active] * state_mask[active],
            cell[active].copy(),
        )
        gate_logits = (
            inputs[active, step] @ layers["input"]
            + masked_state @ layers["recurrent"]
            + layers["gate_bias"]
        )
        gate_logits = gate_logits.reshape(len(gate_logits), 4, -1).swapaxes(0, 1)
        (in_gate, forget_gate, out_gate), candidate = _sigmoid(
            gate_logits[:3]
        ), np.tanh(gate_logits[3])
        cell[active] = forget_gate * prev_cell + in_gate * candidate
        cell_tanh = np.tanh(cell[active])
        state[active] = out_gate * cell_tanh
        tape.append(
            (
                step,
                active,
                masked_state,
                prev_cell,
                in_gate,
                forget_gate,
                out_gate,
                candidate,
                cell_tanh,
            )
        )

    def backward(d_state: np.ndarray, gradients: dict[str, np.ndarray]) -> np.ndarray:
        d_cell = np.zeros_like(d_state)
        d_inputs = np.zeros_like(inputs)
        for (
            step,
            active,
            masked_state,
            prev_cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            d_new_cell = d_cell[active] + d_state[active] * out_gate * (
                1 - cell_tanh * cell_tanh
            )
            d_gate_logits = np.hstack(
                [
                    d_new_cell * candidate * in_gate * (1 - in_gate),
                    d_new_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_state[active] * cell_tanh * out_gate * (1 - out_gate),
                    d_new_cell * in_gate * (1 - candidate * candidate),
                ]
            )
            gradients["input"] += inputs[active, step].T @ d_gate_logits
            gradients["recurrent"] += masked_state.T @ d_gate_logits
            gradients["gate_bias"] += d_gate_logits.sum(axis=0)
            d_inputs[active, step] = d_gate_logits @ layers["input"].T
            d_state[active] = d_gate_logits @ layers["recurrent"].T * state_mask[active]
            d_cell[active] = d_new_cell * forget_gate
        return d_inputs

    return state, backward


def _dropout_mask(
    shape: tuple[int, int], rate: float, rng: np.random.Generator | None
) -> np.ndarray:
    return np.ones(shape) if rng is None else (rng.random(shape) >= rate) / (1 - rate)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
