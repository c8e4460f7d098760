"""A quality classifier trained only on trusted documents and unlabelled web text."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import matrix_to_binary_array, cells
from shelfscope.llm.pu_learning import FEATURE_TYPE, TrainingExamples, sigmoid
from shelfscope.llm.tasks import make_text_udf
from shelfscope.llm.words import Words
from shelfscope.operators.skew import lookup_join
from shelfscope.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

MIN_QUALITY_SCORE = 0.7
WORD_BUCKETS = 128

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "'\"():;-",
    "#$%&*+/<=>@[\\]^_`{}~",
    "|",
)
_CONTROL_CLASS = len(_CHARACTER_CLASSES)
_NON_ASCII_CLASS = len(_CHARACTER_CLASSES) + 1
_WORD_LENGTH_STEPS = (2, 4, 6, 9, 14, 25)
_WORD_COUNT_STEPS = (3, 10, 30, 100)
_REPEAT_WIDTHS = (1, 2, 5)

# Ridge penalties. The many word buckets can overfit, so they need much stronger regularization.
_INTERCEPT_PENALTY = 0.01
_SHAPE_PENALTY = 0.1
_WORD_PENALTY = 10.0


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over `text_features`, with the class prior of high-quality documents."""

    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, prior: float | None = None
    ) -> QualityClassifier:
        """Train on the `text` of all `docs`, using those with a `doc_id` in `trusted` as positives.

        No negative examples are needed. The `prior` is estimated if not provided. Duplicate
        documents each count, trusted ids are deduplicated, and a null id is never trusted. If no
        document is trusted, training is skipped and every text scores 0.5.
        """
        spark = docs.sparkSession
        features_udf = make_text_udf(
            spark, lambda texts: matrix_to_binary_array(text_features(texts)), "binary"
        )
        labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
        with scratch_scope(spark):
            features = materialize(
                docs.select("doc_id", features_udf("text").alias("features"))
            )
            joined = lookup_join(features, labels, ["doc_id"], "left")
            table, (count, positive_count) = materialize_with_metric(
                joined.select("features", F.isnotnull("trusted").alias("trusted")),
                F.struct(F.count("*"), F.count_if("trusted")),
            )
            examples = TrainingExamples(
                table, count, positive_count, _ridge_penalties()
            )
            if not positive_count:
                return cls(np.zeros_like(examples.penalties), 0.0)
            prior = examples.estimate_prior() if prior is None else prior
            return cls(examples.fit(prior), prior)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the full `text` is high quality.

        Null text is treated as empty.
        """
        return docs.withColumn("score", self._chance(docs))

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, or all rows if the model is untrained."""
        return docs.filter(self._chance(docs) >= min_score) if self.prior else docs

    def _chance(self, docs: DataFrame) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid((text_features(texts) * self.weights).sum(axis=1)))

        return make_text_udf(docs.sparkSession, predict_proba, "double")("text")


def text_features(texts: pa.Array) -> np.ndarray:
    """Return features in [0, 1] for each text: an intercept, shape features and hashed words.

    Shape features cover the character class distribution (overall and at word endings), the word
    length distribution, decay terms on the word count, and the rates of repeated words and n-grams.
    """
    words = Words(texts)
    classes = _byte_classes()[words.data]
    counts = np.maximum(words.counts, 1)
    length_bins = np.digitize(words.ends - words.starts, _WORD_LENGTH_STEPS)
    _, word_positions = cells(words.counts)
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (word_positions > 0)
    repetition_rates = [
        1
        - np.diff(words.shingle_sets(width)[1])
        / np.maximum(words.counts - width + 1, 1)
        for width in _REPEAT_WIDTHS
    ]
    columns = [
        np.ones(len(texts)),
        _normalized_histograms(
            classes, np.diff(words.byte_bounds), _NON_ASCII_CLASS + 1
        ),
        _normalized_histograms(
            classes[words.ends - 1], words.counts, _NON_ASCII_CLASS + 1
        ),
        _normalized_histograms(length_bins, words.counts, len(_WORD_LENGTH_STEPS) + 1),
        *(np.exp(-counts / scale) for scale in _WORD_COUNT_STEPS),
        _normalized_histograms(repeats_previous, words.counts, 2)[:, 1],
        *repetition_rates,
        np.sqrt(
            _normalized_histograms(
                (words.hashes % WORD_BUCKETS).astype(int), words.counts, WORD_BUCKETS
            )
        ),
    ]
    return np.column_stack(columns).astype(FEATURE_TYPE)


def _ridge_penalties() -> np.ndarray:
    penalties = np.full(text_features(pa.array([""])).shape[1], _SHAPE_PENALTY)
    penalties[0], penalties[-WORD_BUCKETS:] = _INTERCEPT_PENALTY, _WORD_PENALTY
    return penalties


def _byte_classes() -> np.ndarray:
    classes = np.repeat(np.array([_CONTROL_CLASS, _NON_ASCII_CLASS], np.uint8), 128)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        classes[list(characters.encode())] = class_id
    return classes


def _normalized_histograms(
    values: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a normalized histogram per text, given flattened `values` and per-text `counts`."""
    flat_bins = np.repeat(np.arange(len(counts)) * num_bins, counts) + values
    totals = np.bincount(flat_bins, minlength=len(counts) * num_bins).reshape(
        len(counts), num_bins
    )
    return totals / np.maximum(counts, 1)[:, None]
