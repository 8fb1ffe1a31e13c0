"""A task-local regression network over categorical embeddings, and its training steps on one block of rows."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from escapecast.functions.hashing import HASH_BUCKETS

EMBEDDING_WIDTH = 16
HIDDEN_UNITS = (64, 32, 10)

_MOMENTUM, _MEMORY = 0.9, 0.99
# An embedded row takes kilobytes, so rows are embedded in batches to limit memory use.
_EMBEDDING_BATCH_ROWS = 512


@dataclass(frozen=True)
class OptimizerSettings:
    """Hyperparameters for training on a block with mini-batch Adam.

    Each ``prior`` is an L2 penalty relative to the squared error summed over all records, so its effect shrinks as the
    record count grows. The embedding prior keeps the effect of rare categories close to zero.
    """

    batch_size: int = 64
    learning_rate: float = 0.005
    embedding_prior: float = 200.0
    layer_prior: float = 4.0


@dataclass(frozen=True, eq=False)
class EmbeddingNetwork:
    """One embedding per feature and hash bucket, then dense layers of ``HIDDEN_UNITS``, in a flat ``weights`` vector."""

    features: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, seed: int) -> "EmbeddingNetwork":
        """Initialize a network. Embeddings start at zero, so buckets unseen in training have no effect."""
        sizes = _layer_sizes(num_features)
        rng = np.random.default_rng(seed)
        num_weights = num_features * HASH_BUCKETS * EMBEDDING_WIDTH + sum(
            (fan_in + 1) * fan_out for fan_in, fan_out in sizes
        )
        network = cls(num_features, np.zeros(num_weights, np.float32))
        for matrix, biases in _unpack_layers(network.weights, num_features)[1]:
            matrix[:] = rng.normal(
                scale=np.sqrt(2 / max(len(matrix), 1)), size=matrix.shape
            )
            biases[:] = 0.01
        return network

    def predict(self, buckets: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of hash buckets."""
        embeddings, layers = _unpack_layers(self.weights, self.features)
        outputs = np.empty(len(buckets))
        for start in range(0, len(buckets), _EMBEDDING_BATCH_ROWS):
            embedded = embeddings[
                buckets[start : start + _EMBEDDING_BATCH_ROWS]
                + np.arange(self.features) * HASH_BUCKETS
            ]
            flattened = embedded.reshape(
                len(embedded), self.features * EMBEDDING_WIDTH
            ).astype(float)
            outputs[start : start + _EMBEDDING_BATCH_ROWS] = _forward(
                flattened, layers
            )[-1][:, 0]
        return outputs

    def trained(
        self,
        buckets: np.ndarray,
        targets: np.ndarray,
        total_records: int,
        steps: int,
        optimizer: OptimizerSettings,
        seed: list[int],
    ) -> "EmbeddingNetwork":
        """Return a copy trained for ``steps`` Adam steps on a subset of the ``total_records`` training records.

        Embeddings that these rows do not use are left unchanged.
        """
        weights = self.weights.copy()
        rng = np.random.default_rng(seed)
        embeddings = _unpack_layers(weights, self.features)[0]
        offsets = np.arange(self.features) * HASH_BUCKETS
        is_used = np.zeros(len(embeddings), bool)
        for offset, feature_buckets in zip(offsets, buckets.T):
            is_used[offset + feature_buckets] = True
        used_indices = np.flatnonzero(is_used)
        local_indices = is_used.cumsum() - 1
        params = np.append(embeddings[used_indices], weights[embeddings.size :])
        dense_start = len(used_indices) * EMBEDDING_WIDTH
        priors = np.where(
            np.arange(len(params)) < dense_start,
            optimizer.embedding_prior,
            optimizer.layer_prior,
        )
        penalties = (priors / total_records).astype(np.float32)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step, batch in enumerate(
            rng.integers(len(targets), size=(steps, optimizer.batch_size)), start=1
        ):
            grad = (
                gradient(
                    params, local_indices[buckets[batch] + offsets], targets[batch]
                )
                + penalties * params
            )
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _MEMORY) * (grad * grad - second_moment)
            # Decay the learning rate to zero within a pass, so the weights stabilize before averaging and evaluation.
            learning_rate = (
                optimizer.learning_rate
                * (1 - (step - 1) / steps)
                * (1 - _MEMORY**step) ** 0.5
            )
            params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        embeddings[used_indices], weights[embeddings.size :] = (
            params[:dense_start].reshape(-1, EMBEDDING_WIDTH),
            params[dense_start:],
        )
        return EmbeddingNetwork(self.features, weights)


def gradient(
    weights: np.ndarray, embedding_indices: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the mean squared error for rows given as ``embedding_indices``."""
    num_rows, num_features = embedding_indices.shape
    (embeddings, layers), grad = _unpack_layers(weights, num_features), np.empty_like(
        weights
    )
    embedding_grads, layer_grads = _unpack_layers(grad, num_features)
    activations = _forward(
        embeddings[embedding_indices].reshape(num_rows, num_features * EMBEDDING_WIDTH),
        layers,
    )
    error = (activations[-1] - targets[:, None]) / num_rows
    for i in reversed(range(len(layers))):
        layer_grads[i][0][:], layer_grads[i][1][:] = activations[
            i
        ].T @ error, error.sum(axis=0)
        error = error @ layers[i][0].T * (activations[i] > 0 if i else 1)
    flat_indices = embedding_indices[:, :, None] * EMBEDDING_WIDTH + np.arange(
        EMBEDDING_WIDTH
    )
    embedding_grads.ravel()[:] = np.bincount(
        flat_indices.ravel(), error.ravel(), embeddings.size
    )
    return grad


def _layer_sizes(num_features: int) -> list[tuple[int, int]]:
    return list(pairwise([num_features * EMBEDDING_WIDTH, *HIDDEN_UNITS, 1]))


def _unpack_layers(
    weights: np.ndarray, num_features: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return views of the embedding table, whatever its size, and of each layer's weight matrix and biases."""
    layers, end = [], len(weights)
    for fan_in, fan_out in reversed(_layer_sizes(num_features)):
        layer_params = weights[end - (fan_in + 1) * fan_out : end].reshape(
            fan_in + 1, fan_out
        )
        layers.insert(0, (layer_params[:-1], layer_params[-1]))
        end -= layer_params.size
    return weights[:end].reshape(-1, EMBEDDING_WIDTH), layers


def _forward(
    embedded: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    activations = [embedded]
    for matrix, biases in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ matrix + biases, 0))
    return [*activations, activations[-1] @ layers[-1][0] + layers[-1][1]]
