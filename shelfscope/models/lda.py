"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Each pass is a Spark job that resamples the corpus, infers per-document topic mixtures on the
executors, and aggregates the sufficient statistics per topic. The driver holds only the model.

Given the same seed and partitioning, results match `pyspark.ml.clustering.LDA` with
`subsamplingRate=1` and `learningOffset=1`. That class runs inference one document at a time, which
is slow for short texts; this implementation batches documents of similar length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfscope.llm.arrays import lengths_to_bounds, to_list_array, run_bounds
from shelfscope.llm.tasks import map_batches

_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# Spark's fitted models initialize topic mixtures from this seed, regardless of the training seed.
_MIX_SEED = 1_421_925_485

# Bytes a task buffers before sorting by length, and approximate words per inference block.
_POOL_BYTES = 16 << 20
_BLOCK_SIZE_WORDS = 1 << 15
_SMALL_BLOCK_SIZE_WORDS = 1 << 13

_BERNOULLI = np.array([1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6])
_DIGAMMA_SERIES = (_BERNOULLI / np.arange(2, 16, 2)).tolist()


@dataclass(frozen=True)
class TopicModel:
    """LDA state after `steps` updates: topic-by-bucket `counts` and the document-topic `prior`.

    Each document is a row with a sparse, non-empty `features` vector.
    """

    counts: np.ndarray
    prior: np.ndarray
    steps: int = 0

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        num_buckets: int,
        num_topics: int,
        num_passes: int,
        seed: int,
    ) -> Self:
        """Fit on `vectors` of size `num_buckets`. Partitioning and row order must be stable."""
        spark = vectors.sparkSession
        rng = spark._jvm.java.util.Random(seed)
        counts = _init_gamma(spark, [rng.nextLong()], num_topics * num_buckets)
        model = cls(
            counts.reshape(num_topics, num_buckets), np.full(num_topics, 1 / num_topics)
        )
        corpus = vectors.select(
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("id"),
            *_sparse_vector_columns(),
        ).persist()
        try:
            num_partitions = corpus.agg(F.max("part") + 1).first()[0]
            for _ in range(num_passes):
                sample = corpus.sample(
                    withReplacement=True, fraction=1.0, seed=rng.nextLong()
                )
                if not sample.isEmpty():
                    base_seed = rng.nextLong()
                    partition_gammas = _init_gamma(
                        spark, range(base_seed, base_seed + num_partitions), num_topics
                    )
                    model = model._updated(*model._statistics(sample, partition_gammas))
        finally:
            corpus.unpersist()
        return model

    def mixes(self, vectors: DataFrame) -> DataFrame:
        """Replace `features` with `mix`, the document's topic proportions, which sum to 1."""
        passthrough = vectors.drop("features").schema
        prior = self.prior
        schema = StructType([*passthrough, StructField("mix", ArrayType(DoubleType()))])
        broadcast_probs = vectors.sparkSession.sparkContext.broadcast(self._chances())
        initial_gamma = _init_gamma(vectors.sparkSession, [_MIX_SEED], len(prior))

        def add_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                gamma = _infer_topic_mixtures(
                    batch,
                    broadcast_probs.value,
                    prior,
                    initial_gamma.T.repeat(len(batch), axis=1),
                )
                proportions = (gamma / gamma.sum(axis=0)).T
                mixtures = to_list_array(
                    proportions.ravel(), np.arange(len(batch) + 1) * len(prior)
                )
                yield pa.record_batch(
                    [*batch.columns[: len(passthrough)], mixtures], names=schema.names
                )

        return map_batches(
            vectors.select(*passthrough.names, *_sparse_vector_columns()),
            add_mixtures,
            schema,
        )

    def _chances(self) -> np.ndarray:
        """Return the geometric mean probability of each bucket (column) in each topic (row)."""
        return np.ascontiguousarray(np.exp(_dirichlet_expectation(self.counts.T)).T)

    def _statistics(
        self, sample: DataFrame, partition_gammas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected topic-by-bucket counts and mean log topic proportions (the E-step)."""
        prior, (num_topics, num_buckets), topic_word_probs = (
            self.prior,
            self.counts.shape,
            self._chances(),
        )
        broadcast_probs = sample.sparkSession.sparkContext.broadcast(topic_word_probs)
        topic_cols = [f"topic_{topic}" for topic in range(num_topics)]

        # Two extra columns after the buckets hold the summed log proportions and document count.
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_topics, num_buckets + 2))
            for batch in _coalesce_batches(batches):
                id_bounds = run_bounds(batch["id"].to_numpy())
                unique_docs = batch.take(id_bounds[:-1])
                sample_counts = np.diff(id_bounds)
                initial_gamma = partition_gammas.T.take(
                    unique_docs["part"].to_numpy(), axis=1
                )
                log_proportions = _dirichlet_expectation(
                    _infer_topic_mixtures(
                        unique_docs, broadcast_probs.value, prior, initial_gamma
                    )
                )
                for rows, buckets, weights in _iter_padded_blocks(
                    unique_docs, np.arange(len(unique_docs))
                ):
                    word_probs = broadcast_probs.value.take(buckets, axis=1)
                    topic_weights = np.exp(log_proportions.take(rows, axis=1))
                    normalized = _normalize_word_weights(
                        word_probs, weights * sample_counts[rows], topic_weights
                    )
                    for topic_sums, topic_weight in zip(sums, topic_weights):
                        np.add.at(
                            topic_sums,
                            buckets.ravel(),
                            (normalized * topic_weight).ravel(),
                        )
                sums[:, -2] += (log_proportions * sample_counts).sum(axis=1)
                sums[:, -1] += len(batch)
            indices = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [indices, *sums.take(indices, axis=1)], names=["place", *topic_cols]
            )

        schema = ", ".join(["place bigint", *(f"{name} double" for name in topic_cols)])
        aggregated = (
            map_batches(sample, aggregate_partition, schema)
            .groupBy("place")
            .sum(*topic_cols)
            .toArrow()
        )
        broadcast_probs.destroy()
        indices, *columns = (column.to_numpy() for column in aggregated.columns)
        totals = np.zeros((num_topics, num_buckets + 2))
        totals[:, indices] = columns
        return totals[:, :num_buckets] * topic_word_probs, totals[:, -2] / totals[:, -1]

    def _updated(
        self, expected_counts: np.ndarray, log_proportions: np.ndarray
    ) -> Self:
        """Move the counts toward `expected_counts` and update the prior by a damped Newton step."""
        steps = self.steps + 1
        learning_rate = (1 + steps) ** -_LEARNING_DECAY
        counts = (1 - learning_rate) * self.counts + learning_rate * (
            expected_counts + 1 / len(self.prior)
        )
        gradient = log_proportions - _dirichlet_expectation(self.prior)
        hessian_diag = -_trigamma(self.prior)
        correction = (gradient / hessian_diag).sum() / (
            1 / _trigamma(self.prior.sum()) + sum(1 / hessian_diag)
        )
        prior = self.prior - learning_rate * (gradient - correction) / hessian_diag
        return type(self)(counts, prior if (prior > 0).all() else self.prior, steps)


def _sparse_vector_columns() -> list[Column]:
    return [
        F.unwrap_udt("features")[name].alias(name) for name in ("indices", "values")
    ]


def _init_gamma(spark: SparkSession, seeds: Iterable[int], size: int) -> np.ndarray:
    """Sample one row of gamma variates near 1 per seed, using the same generator as Spark ML."""
    twister_cls = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")
    basis_cls = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")
    gamma_cls = getattr(spark._jvm, "breeze.stats.distributions.Gamma")
    # Py4J would pass a small seed as an int, which gives a different sequence than the equal long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_halves[0], seed_halves[1] = np.array([seed], ">i8").view(">i4").tolist()
        variates = gamma_cls(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            basis_cls(twister_cls(seed_halves)),
        ).sample(size)
        rows.append(np.fromstring(variates.mkString(" "), sep=" "))
    return np.array(rows)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that more documents of similar length can be processed together."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _POOL_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_padded_blocks(
    batch: pa.RecordBatch, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of similar-length `rows` with their word-by-document buckets and weights.

    Shorter documents are padded with zero-weight words. With fewer rows, a block may span a wider
    range of lengths.
    """
    buckets, weights = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    lengths = batch["indices"].value_lengths().to_numpy()
    offsets = lengths_to_bounds(lengths)
    order = rows[np.argsort(lengths[rows], kind="stable")]
    length_bins = np.ceil(
        np.log2(np.maximum(lengths[order], _SMALL_BLOCK_SIZE_WORDS // len(rows)))
    )
    for start, end in pairwise(
        run_bounds(length_bins + lengths[order].cumsum() // _BLOCK_SIZE_WORDS)
    ):
        block = order[start:end]
        word_idx = np.arange(lengths[block[-1]])[:, None]
        word_mask = word_idx < lengths[block]
        indices = offsets[block] + word_idx * word_mask
        yield block, buckets[indices], weights[indices] * word_mask


def _infer_topic_mixtures(
    batch: pa.RecordBatch,
    topic_word_probs: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Infer each document's unnormalized topic mixture (column), converging each independently."""
    gamma = initial_gamma.copy()
    is_active = np.ones(len(batch), bool)
    while is_active.any():
        for rows, buckets, weights in _iter_padded_blocks(
            batch, np.flatnonzero(is_active)
        ):
            word_probs = topic_word_probs.take(buckets, axis=1)
            block_gamma = gamma.take(rows, axis=1)
            block_active = is_active[rows]
            # Once a third of the documents converge, regroup the rest to skip converged columns.
            while np.count_nonzero(block_active) > len(rows) * 2 / 3:
                topic_weights = np.exp(_digamma(block_gamma))
                normalized = _normalize_word_weights(word_probs, weights, topic_weights)
                new_gamma = (
                    np.einsum("twd,wd->td", word_probs, normalized) * topic_weights
                    + prior[:, None]
                )
                delta = np.abs(new_gamma - block_gamma).sum(axis=0)
                block_gamma = np.where(block_active, new_gamma, block_gamma)
                block_active &= delta > _TOLERANCE * len(prior)
            gamma[:, rows], is_active[rows] = block_gamma, block_active
    return gamma


def _normalize_word_weights(
    word_probs: np.ndarray, weights: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each word's weight by its likelihood under the document's `topic_weights`."""
    return weights / (np.einsum("twd,td->wd", word_probs, topic_weights) + 1e-100)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return the expected log proportions under the Dirichlet distribution of each column."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma as the asymptotic series at x + 6 minus 1/x to 1/(x + 5), summed in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inv_square, series = inverse * inverse, 0.0
    for coefficient in reversed(_DIGAMMA_SERIES):
        series += coefficient
        series *= inv_square
    series += (
        (2 * x + 5)
        * ((3 * pair_product + 20) * pair_product + 24)
        / (((pair_product + 10) * pair_product + 24) * pair_product)
    )
    # Spark ML's digamma is lower by this term (under 3e-9). Apply it so the two models match.
    inv_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    series += inv_square * inv_square * (1 / 60 - inv_square * (1 / 126))
    return np.log(shifted) - 0.5 * inverse - series


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute trigamma using the asymptotic series at x + 10."""
    shifted = x + 10
    series = (
        1 / shifted
        + 0.5 / shifted**2
        + np.polyval(_BERNOULLI[::-1], shifted**-2) / shifted**3
    )
    return series + sum((x + step) ** -2 for step in range(10))
