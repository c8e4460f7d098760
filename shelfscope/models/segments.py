"""Segment reviewers with k-means on activity, ratings, verified purchases and review length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.reviews import rating, verified_share
from shelfscope.sources.scratch import materialize_with_metric

# A standard deviation below this is treated as floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def segment_reviewers(
    reviews: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each reviewer's four metrics and `segment`, numbered from least to most active."""
    metrics = (
        reviews.filter(
            F.col("reviewerID").isNotNull() & rating(F.col("overall")).isNotNull()
        )
        .groupBy("reviewerID")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("overall").alias("avg_rating"),
            verified_share().alias("verified_share"),
            F.avg(F.coalesce(F.length("reviewText"), F.lit(0))).alias("avg_length"),
        )
    )
    features = [
        F.log("reviews"),
        F.col("avg_rating"),
        F.col("verified_share"),
        F.log1p("avg_length"),
    ]
    moments = F.array(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    )
    metrics, feature_stats = materialize_with_metric(metrics, moments)
    if not any(stddev for _, stddev in feature_stats):
        return metrics.withColumn("segment", F.lit(0))

    standardized = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    vectors = metrics.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = [sorted(centers).index(center) for center in centers]
    segment = F.get(F.lit(segment_ids), F.col("prediction")).alias("segment")
    return model.transform(vectors).select(*metrics.columns, segment)
