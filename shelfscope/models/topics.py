"""Topic modeling of product family reviews with latent Dirichlet allocation (LDA).

All families share one set of topics, so their weights are comparable. Words are hashed into a
fixed number of buckets and weighted by inverse document frequency. Every training pass covers
all reviews.
"""

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from shelfscope.functions.numbers import weighted_mean
from shelfscope.functions.text import words
from shelfscope.models.lda import TopicModel
from shelfscope.operators.families import weighted_family_reviews
from shelfscope.operators.skew import repartition_wide
from shelfscope.schemas import struct_of
from shelfscope.sources.scratch import materialize

NUM_FEATURES = 2**16

_MIN_WORD_LENGTH = 3
_MARKUP_PATTERN = r"</?[a-zA-Z][^<>]*>|&#?\w+;"
_TERMS_PER_TOPIC = 8
_NUM_PASSES = 20
_RESULT_SCHEMA = struct_of(
    family=StringType(),
    reviewYear=IntegerType(),
    topic=IntegerType(),
    terms=StringType(),
    reviews=LongType(),
    weight=DoubleType(),
    weight_change=DoubleType(),
)


def topic_trends(
    reviews: DataFrame, members: DataFrame, topics: int = 8, seed: int = 1
) -> DataFrame:
    """Return the top `terms`, `weight` and year-over-year change per family, year and topic.

    Weights sum to 1 per family and year. Only `reviews` with a content word are included.
    """
    texts = weighted_family_reviews(reviews, members, "reviewYear", "reviewText")
    # Deduplicate by word set within each family and year; `copies` is the document's weight.
    grouped = texts.groupBy("family", "reviewYear", _content_words().alias("words"))
    documents = materialize(grouped.agg(F.sum("copies").alias("copies"))).filter(
        F.size("words") > 0
    )
    if documents.isEmpty():
        return reviews.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    hashing_tf = HashingTF(
        inputCol="words", outputCol="buckets", numFeatures=NUM_FEATURES
    )
    hashed = hashing_tf.transform(
        repartition_wide(documents, ["words"]).sortWithinPartitions("words")
    )
    idf_weights = IDF(inputCol="buckets").fit(hashed).idf.toArray() + 1
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="buckets", outputCol="features"
    )
    vectors = idf_scaler.transform(hashed).select(
        "family", "reviewYear", "copies", "features"
    )
    model = TopicModel.fit(vectors, NUM_FEATURES, topics, _NUM_PASSES, seed)

    terms = _top_terms(model.counts.T, documents, hashing_tf)
    topic_shares = F.posexplode("mix").alias("topic", "share")
    prev_year_window = (
        Window.partitionBy("family", "topic").orderBy("reviewYear").rangeBetween(-1, -1)
    )
    return (
        model.mixes(vectors)
        .select("family", "reviewYear", "copies", topic_shares)
        .groupBy("family", "reviewYear", "topic")
        .agg(
            F.get(F.lit(terms), "topic").alias("terms"),
            F.sum("copies").alias("reviews"),
            weighted_mean(F.col("share"), F.col("copies")).alias("weight"),
        )
        .withColumn(
            "weight_change", F.col("weight") - F.max("weight").over(prev_year_window)
        )
    )


def _content_words() -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    content_words = F.filter(
        F.array_distinct(words(F.regexp_replace("reviewText", _MARKUP_PATTERN, " "))),
        lambda word: (F.length(word) >= _MIN_WORD_LENGTH) & ~word.isin(stop_words),
    )
    return F.sort_array(content_words)


def _top_terms(
    counts: np.ndarray, documents: DataFrame, hashing_tf: HashingTF
) -> list[str]:
    """Label each topic with the most frequent word in each of its most distinctive buckets.

    `counts` has one row per hash bucket and one column per topic.
    """
    topic_probs = counts / counts.sum(axis=0)
    corpus_probs = counts.sum(axis=1, keepdims=True) / counts.sum()
    top_buckets = np.argsort(-topic_probs * np.log(topic_probs / corpus_probs), axis=0)[
        :_TERMS_PER_TOPIC
    ]
    doc_freqs = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    word_by_bucket = dict(
        hashing_tf.transform(doc_freqs.withColumn("words", F.array("word")))
        .withColumn("bucket", F.unwrap_udt("buckets")["indices"][0])
        .filter(F.col("bucket").isin(top_buckets.ravel().tolist()))
        .groupBy("bucket")
        .agg(F.max_by("word", F.struct("count", "word")))
        .collect()
    )
    return [
        " ".join(filter(None, map(word_by_bucket.get, buckets)))
        for buckets in top_buckets.T.tolist()
    ]
