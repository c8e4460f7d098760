"""A tree-structured conditional random field (CRF) with exact sum-product inference.

Each node is a `WRAPPER` around the content, part of the `CONTENT`, or `BOILERPLATE`. Descendants
of content cannot be wrappers, and all descendants of boilerplate are boilerplate. Roots have a
virtual wrapper parent. Each parent-child edge potential has two factors, both computed from the
child's features: a softmax over the child's states, and the child's vote on its parent's state.
Votes are averaged over siblings so that many short lines or long comments cannot dominate their
context.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfscope.llm.arrays import run_bounds

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)

_TRANSITION_MASK = np.where(np.tri(len(STATES), k=-1), -np.inf, 0.0)
_LEARNING_RATE, _RIDGE = 0.15, 1e-3
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Trees:
    """Nodes in document order, with their `parent` (-1 for a root), `depth` and `features`."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, with siblings adjacent."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, run_bounds(self.depth[order])[1:-1])

    @cached_property
    def _vote_shares(self) -> np.ndarray:
        return 1 / np.bincount(self.parent + 1)[self.parent + 1, None, None]

    def _log_factors(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-softmax over child states and the sibling-normalized votes.

        For each feature and parent state, `weights` has one weight per child state and one for
        the vote.
        """
        logits, votes = np.split(
            np.tensordot(self.features, weights, 1), [len(STATES)], axis=2
        )
        logits = logits + _TRANSITION_MASK
        return (
            logits - np.logaddexp.reduce(logits, 2, keepdims=True),
            votes * self._vote_shares,
        )

    def edge_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the joint distribution over (parent state, node state) for each node."""
        return self._sum_product(sum(self._log_factors(weights)))

    def _sum_product(self, log_potentials: np.ndarray) -> np.ndarray:
        # Upward pass: `inside` is the log weight of a node's subtree, given the node's state.
        inside = np.zeros((len(self.parent), len(STATES)))
        inside[:, WRAPPER] = -np.inf
        edge_probs = np.empty_like(log_potentials)
        for depth, level in reversed(list(enumerate(self.levels))):
            joint = log_potentials[level] + inside[level, None, :]
            message = np.logaddexp.reduce(joint, axis=2)
            edge_probs[level] = np.exp(joint - message[:, :, None])
            if depth:
                starts = run_bounds(self.parent[level])[:-1]
                inside[self.parent[level[starts]]] = np.add.reduceat(message, starts)
        # Downward pass: multiply conditionals by the parent's marginal to get joint probabilities.
        edge_probs[self.levels[0], CONTENT:] = 0
        for level in self.levels[1:]:
            edge_probs[level] *= edge_probs[self.parent[level]].sum(axis=1)[:, :, None]
        return edge_probs

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient for the true `states`, averaged per tree."""
        log_softmax, votes = self._log_factors(weights)
        residuals = self._sum_product(log_softmax + votes)
        parent_states = np.where(self.parent < 0, WRAPPER, states[self.parent])
        residuals[np.arange(len(states)), parent_states, states] -= 1
        parent_residuals = residuals.sum(axis=2, keepdims=True)
        score_grads = np.dstack(
            [
                residuals - parent_residuals * np.exp(log_softmax),
                parent_residuals * self._vote_shares,
            ]
        )
        return np.tensordot(self.features.T, score_grads, 1) / len(self.levels[0])


def fit_weights(batches: list[tuple[Trees, np.ndarray]], n_steps: int) -> np.ndarray:
    """Fit weights by L2-regularized maximum likelihood, using Adam with learning rate decay."""
    shape = (batches[0][0].features.shape[1], len(STATES), len(STATES) + 1)
    weights, first_moment, second_moment = np.zeros((3, *shape))
    for step in range(n_steps):
        trees, states = batches[step % len(batches)]
        gradient = trees.gradient(weights, states) + _RIDGE * weights
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return weights
