"""Test that the cheaper batched LDA implementation matches Spark ML's results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from shelfscope.models import lda
from shelfscope.models.lda import TopicModel

NUM_BUCKETS = 400


def generate_documents(num_docs: int) -> list[dict[int, float]]:
    """Generate documents as bucket-to-weight mappings with 1 to NUM_BUCKETS terms each."""
    rng = np.random.default_rng(1)
    lengths = [1, NUM_BUCKETS, *rng.integers(2, 40, num_docs)][:num_docs]
    doc_buckets = (rng.choice(NUM_BUCKETS, length, replace=False) for length in lengths)
    return [
        {int(bucket): rng.uniform(1, 5) for bucket in buckets}
        for buckets in doc_buckets
    ]


# The single-document case covers empty partitions and iterations with an empty sample.
@pytest.mark.parametrize(("count", "topics", "seed"), [(300, 8, 1), (1, 2, -(2**40))])
def test_topics_and_topic_distributions_match_spark_ml(spark, count, topics, seed):
    features = [
        Vectors.sparse(NUM_BUCKETS, weights) for weights in generate_documents(count)
    ]
    docs_df = spark.sparkContext.parallelize(enumerate(features), 3).toDF(
        ["number", "features"]
    )
    spark_lda = LDA(
        k=topics, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    )
    reference = spark_lda.fit(docs_df)
    model = TopicModel.fit(docs_df, NUM_BUCKETS, topics, 6, seed)
    np.testing.assert_allclose(
        model.counts.T, reference.topicsMatrix().toArray(), rtol=1e-9
    )
    np.testing.assert_allclose(
        model.prior, reference.estimatedDocConcentration(), rtol=1e-9
    )
    actual = [row.mix for row in model.mixes(docs_df).collect()]
    expected = [row.topicDistribution for row in reference.transform(docs_df).collect()]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_blocks_preserve_all_terms_and_limit_padding_for_skewed_lengths():
    lengths = [3] * 30_000 + [50_000, 20]
    buckets = [range(n) for n in lengths]
    weights = [[1.0] * n for n in lengths]
    batch = pa.record_batch({"indices": list(map(list, buckets)), "values": weights})
    term_counts = np.zeros(len(batch))
    for row_indices, _, padded in lda._iter_padded_blocks(batch, np.arange(len(batch))):
        term_counts[row_indices] += padded.sum(axis=0)
        assert padded.size <= 50_000
    assert term_counts.tolist() == lengths


def test_large_partition_is_coalesced_into_bounded_batches():
    batch = pa.record_batch({"id": np.arange(500_000)})
    sizes = [coalesced.nbytes for coalesced in lda._coalesce_batches([batch] * 12)]
    assert sum(sizes) == 12 * batch.nbytes and max(sizes) <= 5 * batch.nbytes
