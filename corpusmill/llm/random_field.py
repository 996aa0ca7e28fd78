"""A binary conditional random field (CRF) on trees, with linear chains as a special case.

A node's features give three log potentials for the (parent, node) state pairs (off, on), (on, off) and (on, on).
The (off, off) potential is zero, and a root's parent is treated as off. Sum-product message passing runs up and down
all trees of a batch together, one level at a time. On a chain this is the forward-backward algorithm.
"""

from collections import deque
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from corpusmill.core.ragged import find_run_offsets

CHAIN_WINDOW = 1 << 16


class Forest:
    """A batch of trees, defined by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        order = np.argsort(depths, kind="stable")
        self._levels = [
            order[start:end]
            for start, end in pairwise(find_run_offsets(depths[order]).tolist())
        ]

    @classmethod
    def of_chains(cls, positions: np.ndarray) -> "Forest":
        """Build linear chains of consecutive nodes from each node's position in its chain."""
        return cls(
            np.where(positions > 0, np.arange(len(positions)) - 1, -1), positions
        )

    def marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is on."""
        edge_marginals = self.infer(potentials)[0]
        return edge_marginals[:, 0] + edge_marginals[:, 2]

    def infer(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the marginals of the three (parent, node) state pairs and the log partition function."""
        off_to_on, on_to_off, on_to_on = np.ascontiguousarray(potentials.T, np.float64)
        # The extra last entry in both arrays is a virtual parent shared by all roots.
        child_messages, p_on = np.zeros((2, len(off_to_on) + 1))
        message_off, message_on = np.zeros((2, len(off_to_on)))
        for nodes in reversed(self._levels):
            message_off[nodes] = np.logaddexp(
                0, off_to_on[nodes] + child_messages[nodes]
            )
            message_on[nodes] = np.logaddexp(
                on_to_off[nodes], on_to_on[nodes] + child_messages[nodes]
            )
            np.add.at(
                child_messages,
                self.parents[nodes],
                message_on[nodes] - message_off[nodes],
            )
        p_on_given_off = np.exp(off_to_on + child_messages[:-1] - message_off)
        p_on_given_on = np.exp(on_to_on + child_messages[:-1] - message_on)
        for nodes in self._levels:
            p_on[nodes] = p_on_given_off[nodes] + p_on[self.parents[nodes]] * (
                p_on_given_on[nodes] - p_on_given_off[nodes]
            )
        p_parent_on = p_on[self.parents]
        return (
            np.column_stack(
                [
                    (1 - p_parent_on) * p_on_given_off,
                    p_parent_on * (1 - p_on_given_on),
                    p_parent_on * p_on_given_on,
                ]
            ),
            message_off.sum(),
        )


def chain_marginals(potentials: np.ndarray, is_chain_start: np.ndarray) -> np.ndarray:
    """Compute :meth:`Forest.marginals` for consecutive chains in O(log n) vectorized steps per window of n nodes."""
    windows = [
        slice(start, start + CHAIN_WINDOW)
        for start in range(0, len(potentials), CHAIN_WINDOW)
    ]

    def build_transitions(nodes: slice) -> np.ndarray:
        # A chain's first node is independent of the preceding node, so all chains can be processed as one.
        off_to_on, on_to_off, on_to_on = potentials[nodes].T.astype(np.float64)
        from_off = np.stack([np.zeros_like(off_to_on), off_to_on])
        return np.stack(
            [
                from_off,
                np.where(
                    is_chain_start[nodes], from_off, np.stack([on_to_off, on_to_on])
                ),
            ]
        )

    log_odds = np.empty(len(potentials))
    forward = [0.0]
    backward = [0.0]
    for nodes in windows:
        forward = _compute_messages(build_transitions(nodes), forward[-1])
        log_odds[nodes] = forward[1:]
    for nodes in reversed(windows):
        backward = _compute_messages(
            build_transitions(nodes).transpose(1, 0, 2)[:, :, ::-1], backward[-1]
        )
        log_odds[nodes] += backward[-2::-1]
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_messages(transitions: np.ndarray, initial_log_odds: float) -> np.ndarray:
    """Return the log odds before and after each log-space matrix ``transitions[:, :, i]``, using a prefix scan."""
    messages = np.full(transitions.shape[2] + 1, initial_log_odds)
    if transitions.shape[2] > 1:
        first = transitions[:, :, :-1:2]
        second = transitions[:, :, 1::2]
        messages[::2] = _compute_messages(
            np.logaddexp(first[:, :1] + second[0], first[:, 1:] + second[1]),
            initial_log_odds,
        )
    log_off, log_on = np.logaddexp(
        transitions[0, :, ::2], transitions[1, :, ::2] + messages[:-1:2]
    )
    messages[1::2] = log_on - log_off
    return messages


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    precision: float,
    base_potentials: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit feature-by-state MAP weights under a Gaussian prior. Their potentials are added to ``base_potentials``."""
    parent_labels = np.append(labels, False)[forest.parents]
    observed = np.column_stack(
        [~parent_labels & labels, parent_labels & ~labels, parent_labels & labels]
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = base_potentials + features @ weights.reshape(-1, 3).astype(
            features.dtype
        )
        expected, log_partition = forest.infer(potentials)
        value = (
            log_partition
            - potentials.sum(where=observed, dtype=np.float64)
            + precision / 2 * (weights @ weights)
        )
        return (
            value,
            (features.T @ (expected - observed).astype(features.dtype)).ravel()
            + precision * weights,
        )

    return _minimize_lbfgs(loss, np.zeros(3 * features.shape[1])).reshape(-1, 3)


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a convex function by L-BFGS with backtracking until the relative improvement is within ``tolerance``."""
    value, gradient = loss(x)
    history = deque(maxlen=20)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(x + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-9:
            step /= 2
        improvement = value - trial[0]
        gradient_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement <= tolerance * (abs(value) + 1) or step @ gradient_delta <= 0:
            break
        history.append((step, gradient_delta))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    gradient = gradient * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - gradient_delta @ gradient / (step @ gradient_delta)
        )
    return gradient
