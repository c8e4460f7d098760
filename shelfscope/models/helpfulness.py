"""Predict review helpfulness with logistic regression on features available at posting time.

Features are discretized, so the training rows aggregate into a table of counts whose size does not
grow with the data. The solver iterates over that table only.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import logistic
from shelfscope.functions.reviews import is_verified, rating, vote_count
from shelfscope.operators.cleaning import filter_before_year, filter_years
from shelfscope.operators.skew import balanced_join
from shelfscope.sources.scratch import materialize, materialize_with_metric

MIN_HELPFUL_VOTES = 2

# Pseudo-count of reviews used to shrink a reviewer's helpfulness rate towards the base rate.
_HISTORY_SHRINKAGE = 5
_HISTORY_STEP = 0.1
_LOG_STEP = 0.5


def predict_helpfulness(reviews: DataFrame, year: int) -> DataFrame:
    """Train on earlier years and return `helpful` and `p_helpful` for each review in `year`."""
    features = _build_features(reviews, year)
    labeled, base_rate = materialize_with_metric(
        filter_before_year(reviews, year + 1).select(
            "asin",
            "reviewerID",
            "reviewTime",
            "reviewYear",
            (vote_count(F.col("vote")) >= MIN_HELPFUL_VOTES)
            .cast("double")
            .alias("label"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ),
        F.avg(F.when(F.col("reviewYear") < year, F.col("label"))),
    )
    output_cols = [
        "asin",
        "reviewerID",
        "reviewTime",
        (F.col("label") == 1).alias("helpful"),
    ]
    if base_rate in (None, 0, 1):
        fallback = F.lit(0.5 if base_rate is None else base_rate)
        return filter_years(labeled, year).select(
            *output_cols, fallback.alias("p_helpful")
        )

    history = materialize(_reviewer_history(labeled, base_rate))

    def join_history(df: DataFrame) -> DataFrame:
        joined = balanced_join(df, history, ["reviewerID", "reviewYear"], "left")
        return joined.fillna(0, subset="record")

    probability = _fit_probability_column(
        join_history(filter_before_year(labeled, year)), [*features, "record"]
    )
    return join_history(filter_years(labeled, year)).select(
        *output_cols, probability.alias("p_helpful")
    )


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step


def _build_features(reviews: DataFrame, year: int) -> dict[str, Column]:
    def to_log_bin(value: Column) -> Column:
        return _round_to_step(F.log1p(F.coalesce(value, F.lit(0))), _LOG_STEP)

    stars = F.rint(rating(F.col("overall")))
    return {
        "text_length": to_log_bin(F.length("reviewText")),
        "summary_length": to_log_bin(F.length("summary")),
        "photos": to_log_bin(
            F.array_size("image") if "image" in reviews.columns else F.lit(0)
        ),
        # Older reviews have had longer to accumulate votes.
        "age": to_log_bin(year - F.col("reviewYear")),
        "is_verified": is_verified(),
        **{f"has_{value}_stars": stars.eqNullSafe(value) for value in (1, 2, 3, 4)},
    }


def _reviewer_history(labeled: DataFrame, base_rate: float) -> DataFrame:
    """Compute the smoothed past helpfulness rate minus the base rate, per reviewer and year."""
    grouped = labeled.dropna(subset="reviewerID").groupBy("reviewerID", "reviewYear")
    counts = grouped.agg(F.count("*").alias("written"), F.sum("label").alias("helpful"))
    by_year = Window.partitionBy("reviewerID").orderBy("reviewYear")
    prior_years = by_year.rowsBetween(Window.unboundedPreceding, -1)
    num_reviews = F.sum("written").over(prior_years)
    num_helpful = F.sum("helpful").over(prior_years)
    excess_rate = (num_helpful - num_reviews * base_rate) / (
        num_reviews + _HISTORY_SHRINKAGE
    )
    history_score = _round_to_step(excess_rate, _HISTORY_STEP).alias("record")
    return counts.select("reviewerID", "reviewYear", history_score).filter(
        F.col("record") != 0
    )


def _fit_probability_column(train_df: DataFrame, feature_cols: list[str]) -> Column:
    counts = train_df.groupBy("label", *feature_cols).count()
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, tol=1e-4, weightCol="count"
    )
    model = estimator.fit(
        counts.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return logistic(sum(terms, F.lit(model.intercept)))
