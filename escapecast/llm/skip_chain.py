"""A conditional random field over a chain with skip links (Sutton and McCallum 2004), within one task.

Skip links close loops, so marginals come from loopy belief propagation. Label 0 is the background. Beliefs and
messages are log odds against it, and labels with negligible odds are left out of a message (sparse propagation,
Pal et al. 2006). So only the few doubtful tokens send anything, and mere repetition cannot talk a word up.
"""

import logging
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

# Both loops end on a tolerance. These only guard against one that never settles, and reaching them is logged.
MOST_PASSES, MOST_STEPS = 300, 1000

_NEGLIGIBLE_LOG_ODDS = -2.0
_TOLERANCE = 0.01
# A fit has settled once this many steps cut its expected share of wrong labels by less than the tolerance.
_SETTLING_STEPS = 10


class Graph(NamedTuple):
    """Each token's feature numbers, one array per feature, and links of some ``kind`` from ``left`` to ``right``."""

    features: list[np.ndarray]
    left: np.ndarray
    right: np.ndarray
    kind: np.ndarray


class Potentials(NamedTuple):
    """Log weights of each feature with each label, and of each kind of link with each pair of labels.

    All links of a kind share their weights. The background has none, so the arrays start at label 1.
    """

    features: np.ndarray
    links: np.ndarray


def propagate_beliefs(
    graph: Graph, potentials: Potentials, most_passes: int = MOST_PASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Each token's log odds of the labels from 1 on, and each link's messages to its right and left end.

    A message is sent again only when it changes by more than a tolerance, so a text's result does not
    depend on the other texts in the graph.
    """
    beliefs = sum(
        potentials.features.take(numbers, axis=0) for numbers in graph.features
    )
    messages = np.zeros((2, len(graph.kind), beliefs.shape[1]), beliefs.dtype)
    directions = [
        (graph.left, graph.right, potentials.links),
        (graph.right, graph.left, potentials.links.mT),
    ]
    changed = np.logical_or.reduce(beliefs.T > _NEGLIGIBLE_LOG_ODDS)
    for _ in range(most_passes):
        sending, changed = changed, np.zeros_like(changed)
        for way, (senders, receivers, weights) in enumerate(directions):
            live = np.flatnonzero(sending[senders])
            odds = _sparse_odds(beliefs[senders[live]] - messages[1 - way, live])
            passed = np.einsum("es,esr->er", odds, np.exp(weights)[graph.kind[live]])
            change = (
                np.log1p(passed)
                - np.log1p(odds.sum(axis=1, keepdims=True))
                - messages[way, live]
            )
            matters = (np.abs(change) > _TOLERANCE).any(axis=1)
            live, change = live[matters], change[matters]
            messages[way, live] += change
            np.add.at(beliefs, receivers[live], change)
            changed[receivers[live]] = True
        if not changed.any():
            break
    else:
        logger.warning(
            "The messages to %d tokens were still changing after %d passes",
            changed.sum(),
            most_passes,
        )
    return beliefs, messages


def predict_labels(graph: Graph, potentials: Potentials) -> np.ndarray:
    """The label with the largest marginal at each token."""
    beliefs, _ = propagate_beliefs(graph, potentials)
    labels = np.zeros(len(beliefs), int)
    marked = np.logical_or.reduce(beliefs.T > 0)
    labels[marked] = beliefs[marked].argmax(axis=1) + 1
    return labels


def fit_potentials(
    graph: Graph,
    labels: np.ndarray,
    start: Potentials,
    most_steps: int,
    rate: float = 1.0,
    penalty: float = 0.01,
) -> Potentials:
    """Raise the conditional likelihood by AdaGrad, with loopy marginals and a penalty for leaving ``start``."""
    truth = np.eye(start.features.shape[1] + 1, dtype=np.float32)[labels, 1:]
    potentials = Potentials(*(weights.copy() for weights in start))
    squares = [np.ones_like(weights) for weights in potentials]
    errors = []
    for _ in range(most_steps):
        gradients, wrong_labels = _gradient(graph, truth, potentials)
        errors.append(wrong_labels / max(truth.sum(), 1))
        if (
            len(errors) > _SETTLING_STEPS
            and np.ptp(errors[-_SETTLING_STEPS - 1 :]) < _TOLERANCE
        ):
            return potentials
        for weights, prior, seen, gradient in zip(
            potentials, start, squares, gradients
        ):
            gradient -= penalty * (weights - prior)
            seen += gradient**2
            weights += rate * gradient / np.sqrt(seen)
    logger.warning("The field had not settled after %d steps", most_steps)
    return potentials


def _gradient(
    graph: Graph, truth: np.ndarray, potentials: Potentials
) -> tuple[Potentials, float]:
    """How much more often each weight's case occurs in the true labels than the model expects, and its total error."""
    beliefs, messages = propagate_beliefs(graph, potentials)
    odds = _sparse_odds(beliefs, least=-np.inf)
    surplus = truth - odds / (1 + odds.sum(axis=1, keepdims=True))
    size = len(potentials.features)
    features = np.stack(
        [
            sum(np.bincount(own, column, size) for own in graph.features)
            for column in surplus.T
        ],
        axis=1,
    )

    left = _sparse_odds(beliefs[graph.left] - messages[1], least=-np.inf)
    right = _sparse_odds(beliefs[graph.right] - messages[0], least=-np.inf)
    live = np.maximum(left, right).max(axis=1) > np.exp(_NEGLIGIBLE_LOG_ODDS)
    links = np.zeros_like(potentials.links)
    for kind, weights in enumerate(np.exp(potentials.links)):
        own = (graph.kind == kind) & live
        total = (
            1
            + left[own].sum(axis=1)
            + ((1 + left[own] @ weights) * right[own]).sum(axis=1)
        )
        links[kind] = (
            truth[graph.left[own]].T @ truth[graph.right[own]]
            - (left[own].T / total) @ right[own] * weights
        )
    return Potentials(features, links), np.abs(surplus).sum()


def _sparse_odds(
    log_odds: np.ndarray, least: float = _NEGLIGIBLE_LOG_ODDS
) -> np.ndarray:
    return np.exp(np.minimum(log_odds, 100), dtype=float) * (log_odds > least)
