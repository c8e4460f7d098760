"""Sentiment classifier trained on star ratings: calibrated naive Bayes on unigrams and bigrams.

Bigrams capture negation, which a lexicon misses. Training is count-based, so the weights do not
depend on how the rows are partitioned. Terms are hashed into a fixed number of buckets, which
caps the model at 2 MB and lets every task score texts without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import logistic
from shelfscope.functions.reviews import rating_band
from shelfscope.functions.text import words
from shelfscope.operators.cleaning import filter_before_year, filter_years
from shelfscope.operators.sentiment import SENTIMENT_YEARS

NUM_FEATURES = 2**18

# Additive smoothing: a class-neutral pseudocount added to every term.
_SMOOTHING_COUNT = 2
# Cross-validation folds, used to compute out-of-fold scores for calibration.
_NUM_FOLDS = 8
_MAX_LOG_ODDS = 50.0
_NEWTON_STEPS = 25
# Knots of the calibration curve, as quantiles of the raw log-odds.
_CALIBRATION_KNOTS = (0.03, 0.08, 0.15, 0.25, 0.4, 0.6, 0.8)
_MIN_SLOPE = 0.01


@dataclass(frozen=True)
class TermWeights:
    """Linear model whose raw log-odds for a text are `bias + sum(weights) / sqrt(term count)`.

    `curve` holds the points of a piecewise linear mapping from raw to calibrated log-odds.
    """

    weights: np.ndarray
    bias: float = 0.0
    curve: Sequence[Sequence[float]] = ((-_MAX_LOG_ODDS, _MAX_LOG_ODDS),) * 2
    name: str = "ratings"

    def with_positive_chance(self, reviews: DataFrame) -> DataFrame:
        """Add `p_positive`, the probability of positive sentiment, using only `reviewText`."""
        scored = self.with_log_odds(_with_terms(reviews))
        return scored.withColumn("p_positive", logistic(F.col("log_odds"))).drop(
            "log_odds"
        )

    def with_log_odds(self, reviews: DataFrame) -> DataFrame:
        """Replace `_terms` with `log_odds`. Only the bucket indices are sent to Python workers."""
        weights = reviews.sparkSession.sparkContext.broadcast(self.weights)
        bias, curve = self.bias, self.curve

        @F.arrow_udf("double")
        def log_odds(terms: pa.Array) -> pa.Array:
            lengths = terms.value_lengths().to_numpy()
            term_weights = weights.value[terms.flatten().to_numpy()]
            sums = np.bincount(
                np.repeat(np.arange(len(terms)), lengths), term_weights, len(terms)
            )
            return pa.array(np.interp(bias + sums / np.sqrt(lengths), *curve))

        return reviews.withColumn("log_odds", log_odds("_terms")).drop("_terms")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = pa.table({field: [value] for field, value in vars(self).items()})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermWeights:
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights), row.bias, row.curve, row.name)


def train_classifier(reviews: DataFrame) -> TermWeights:
    """Train on high- and low-rated review texts. With no examples, every text scores 0.5."""
    is_positive = (rating_band(F.col("overall")) == "high").alias("is_positive")
    examples = (
        _with_terms(reviews.select("reviewText", is_positive).dropna())
        .withColumn("fold", F.pmod(F.hash(F.lower("reviewText")), _NUM_FOLDS))
        .drop("reviewText")
    )
    counts = _count_terms(examples)
    model = _fit_naive_bayes(counts.sum(axis=0))
    # Concatenate the out-of-fold weights and offset each text's terms into its fold's slice.
    oof_weights = np.concatenate(
        [_fit_naive_bayes(counts.sum(axis=0) - held_out).weights for held_out in counts]
    )
    offsets = F.array_repeat(F.col("fold") * NUM_FEATURES, F.size("_terms"))
    offset_examples = examples.withColumn(
        "_terms", F.zip_with("_terms", offsets, lambda a, b: a + b)
    )
    return _calibrate(
        model, replace(model, weights=oof_weights).with_log_odds(offset_examples)
    )


def classify_reviews(
    reviews: DataFrame, years: tuple[int, int] = SENTIMENT_YEARS
) -> DataFrame:
    """Score the review texts in `years` with a model trained on earlier years."""
    model = train_classifier(filter_before_year(reviews, years[0]))
    texts = filter_years(reviews, *years).dropna(subset="reviewText")
    return model.with_positive_chance(
        texts.select("asin", "reviewerID", "reviewTime", "overall", "reviewText")
    )


def _with_terms(reviews: DataFrame) -> DataFrame:
    """Add `_terms`: hash buckets of the unigrams and bigrams, including start and end bigrams."""
    unigrams = F.transform(
        words(F.col("reviewText")), lambda word: F.pmod(F.hash(word), NUM_FEATURES)
    )
    bigrams = F.zip_with(
        F.array_prepend("_words", -1),
        F.array_append("_words", -1),
        lambda first, second: F.pmod(F.hash(first, second), NUM_FEATURES),
    )
    tokenized = reviews.withColumn("_words", unigrams)
    return tokenized.withColumn("_terms", F.concat("_words", bigrams)).drop("_words")


def _count_terms(examples: DataFrame) -> np.ndarray:
    """Count term occurrences in positive and negative texts, per fold and hash bucket."""
    is_positive = F.col("is_positive")
    counts_table = (
        examples.select("fold", is_positive, F.explode_outer("_terms").alias("bucket"))
        .groupBy("fold", "bucket")
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .toArrow()
    )
    fold, bucket, *occurrences = (column.to_numpy() for column in counts_table.columns)
    counts = np.zeros((_NUM_FOLDS, NUM_FEATURES, 2))
    counts[fold, bucket] = np.column_stack(occurrences)
    return counts


def _fit_naive_bayes(counts: np.ndarray) -> TermWeights:
    positive, negative = counts.T
    prior = (positive.sum() + 1) / (counts.sum() + 2)
    weights = np.log(positive / prior + _SMOOTHING_COUNT)
    weights -= np.log(negative / (1 - prior) + _SMOOTHING_COUNT)
    return TermWeights(weights, math.log(prior / (1 - prior)))


def _calibrate(model: TermWeights, oof_scores: DataFrame) -> TermWeights:
    """Fit an increasing piecewise linear calibration to overconfident out-of-fold `log_odds`."""
    score_bin = F.round("log_odds", 1).alias("level")
    # Collects at most two rows per bin.
    histogram = oof_scores.groupBy(score_bin, "is_positive").count().collect()
    bins, labels, counts = np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    if not histogram:
        return model
    knots = np.unique(
        bins[np.searchsorted(counts.cumsum() / counts.sum(), _CALIBRATION_KNOTS)]
    )

    def build_basis(scores: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones_like(scores), scores, np.maximum(scores[:, None] - knots, 0)]
        )

    # Newton's method, with L2 regularization toward the identity mapping.
    design = build_basis(bins)
    penalty = np.eye(2 + len(knots))
    coefs = np.zeros(len(penalty))
    identity_coefs = penalty[1]
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (counts * (probs - labels)) + coefs - identity_coefs
        hessian = design.T * (counts * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(hessian, gradient)
    curve_x = np.unique([-_MAX_LOG_ODDS, *knots, _MAX_LOG_ODDS])
    fitted_y = build_basis(curve_x) @ coefs
    # Enforce a minimum slope: a flat or decreasing segment would not preserve the score ranking.
    increments = np.maximum(np.diff(fitted_y), _MIN_SLOPE * np.diff(curve_x))
    curve_y = np.concatenate([[0], increments.cumsum()])
    mid_index = len(curve_x) // 2
    curve_y += fitted_y[mid_index] - curve_y[mid_index]
    return replace(model, curve=[curve_x.tolist(), curve_y.tolist()])
