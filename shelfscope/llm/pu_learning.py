"""Logistic regression from positive and unlabelled (PU) examples (Kiryo et al., 2017).

Unlabelled data is a mixture with a fraction `prior` of positives, so the risk on the unobserved
negatives is the risk of classifying all unlabelled examples as negative, minus the contribution of
the positives. This estimate is unbiased, but overfitting drives it below zero, so it is clamped:

    risk = prior * E_pos[loss(+)] + max(0, E_all[loss(-)] - prior * E_pos[loss(-)])

With the logistic loss this is the maximum of two convex functions, which Newton's method minimizes
in a few passes. Each pass sums gradients and Hessians over all examples on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.arrays import to_flat_bytes
from shelfscope.llm.tasks import tree_sum

FEATURE_TYPE = np.float16

_MAX_PASSES = 40
_TOLERANCE = 1e-4
_SCORE_BINS = 4096
_BISECTIONS = 24
_PRIOR_CAUTION = 0.25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _QuadraticApproximation(NamedTuple):
    """Second-order Taylor approximation of a function around a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def newton_step(self) -> np.ndarray:
        return -np.linalg.solve(self.hessian, self.gradient)

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.gradient + self.hessian @ step / 2)


def _weighted_sum(
    *terms: tuple[float, _QuadraticApproximation]
) -> _QuadraticApproximation:
    return _QuadraticApproximation(
        *(sum(factor * term[i] for factor, term in terms) for i in range(3))
    )


def _minimax_step(
    first: _QuadraticApproximation, second: _QuadraticApproximation
) -> np.ndarray:
    """Return the step that minimizes the maximum of two quadratics.

    This step also minimizes a convex combination of them, whose weight is found by bisection.
    """
    weight = 0.5
    for iteration in range(_BISECTIONS):
        step = _weighted_sum((weight, first), (1 - weight, second)).newton_step()
        weight += np.sign(first.after(step) - second.after(step)) / 2 ** (iteration + 2)
    return step


class _Losses(NamedTuple):
    """Mean logistic losses of the positives under each label, and of all examples as negatives."""

    positives_as_positive: _QuadraticApproximation
    positives_as_negative: _QuadraticApproximation
    all_as_negative: _QuadraticApproximation


@dataclass(frozen=True)
class TrainingExamples:
    """A materialized table of packed `features` for PU learning.

    All rows form the unlabelled set, and the `trusted` rows also form the positive set.
    `penalties` holds each weight's ridge penalty, relative to the loss of one trusted example.
    """

    table: DataFrame
    count: int
    trusted: int
    penalties: np.ndarray

    def estimate_prior(self) -> float:
        """Estimate the positive class prior by best-bin estimation (Garg et al., 2021).

        An initial model separates trusted from unlabelled examples. Above a score threshold that
        few negatives reach, the prior is the fraction of all examples divided by the fraction of
        trusted ones. The threshold minimizes an upper bound on this ratio, with an overfitting
        margin that grows with the number of weights. The estimate is deliberately biased low:
        underestimating only slightly lowers the scores of positives, while overestimating would
        cause false positives.
        """
        weights = self._minimize(
            lambda losses: [_weighted_sum((1, losses[0]), (1, losses[2]))] * 2
        )

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            features, is_trusted = _unpack_batch(batch)
            bins = (sigmoid(-features @ weights) * (_SCORE_BINS - 1)).astype(int)
            return np.hstack(
                [
                    np.bincount(x, minlength=_SCORE_BINS)
                    for x in (bins, bins[is_trusted])
                ]
            )

        tail_counts = (
            tree_sum(self.table, compute_histograms, 2 * _SCORE_BINS)
            .reshape(2, -1)
            .cumsum(axis=1)
        )
        frac_all, frac_trusted = tail_counts[:, tail_counts[1] > 0] / [
            [self.count],
            [self.trusted],
        ]
        margin = np.sqrt(len(weights)) * (self.count**-0.5 + self.trusted**-0.5)
        best_bin = np.argmin((frac_all + margin) / frac_trusted)
        return float(
            frac_all[best_bin]
            / frac_trusted[best_bin]
            * (1 - _PRIOR_CAUTION / np.sqrt(self.trusted))
        )

    def fit(self, prior: float) -> np.ndarray:
        """Return the weights that minimize the non-negative PU risk."""

        def compute_risks(losses: _Losses) -> list[_QuadraticApproximation]:
            positive_risk = _weighted_sum((prior, losses.positives_as_positive))
            negative_risk = _weighted_sum(
                (1, losses.all_as_negative), (-prior, losses.positives_as_negative)
            )
            return [
                positive_risk,
                _weighted_sum((1, positive_risk), (1, negative_risk)),
            ]

        return self._minimize(compute_risks)

    def _minimize(
        self, risk_fn: Callable[[_Losses], list[_QuadraticApproximation]]
    ) -> np.ndarray:
        """Minimize the maximum of two convex risks plus the ridge penalty, halving failed steps."""
        ridge = self.penalties / self.trusted
        weights = np.zeros_like(ridge)
        step = np.zeros_like(ridge)
        risk = np.inf
        for _ in range(_MAX_PASSES):
            trial = weights + step
            penalty = _QuadraticApproximation(
                ridge @ trial**2 / 2, ridge * trial, np.diag(ridge)
            )
            first, second = (
                _weighted_sum((1, x), (1, penalty))
                for x in risk_fn(self._losses(trial))
            )
            if max(first.value, second.value) >= risk:
                step /= 2
                continue
            weights = trial
            risk = max(first.value, second.value)
            step = _minimax_step(first, second)
            if risk - max(first.after(step), second.after(step)) < _TOLERANCE:
                break
        return weights

    def _losses(self, weights: np.ndarray) -> _Losses:
        def sum_losses(batch: pa.RecordBatch) -> np.ndarray:
            features, is_trusted = _unpack_batch(batch)
            signed_features = -features[is_trusted], features[is_trusted], features
            return np.concatenate(
                [_negative_class_loss(x, weights) for x in signed_features]
            )

        dim = len(weights)
        totals = tree_sum(self.table, sum_losses, 3 * (1 + dim + dim**2)).reshape(3, -1)
        means = totals / [[self.trusted], [self.trusted], [self.count]]
        return _Losses(
            *(
                _QuadraticApproximation(
                    x[0], x[1 : dim + 1], x[dim + 1 :].reshape(dim, dim)
                )
                for x in means
            )
        )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = (
        to_flat_bytes(batch["features"])[0].view(FEATURE_TYPE).reshape(len(batch), -1)
    )
    return features.astype(float), batch["trusted"].to_numpy(zero_copy_only=False)


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed loss, its gradient and its Hessian, flattened into one vector."""
    logits = features @ weights
    probabilities = sigmoid(logits)
    scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
    loss = np.logaddexp(0, logits).sum()
    return np.concatenate(
        [[loss], probabilities @ features, (scaled.T @ scaled).ravel()]
    )
