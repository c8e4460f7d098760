"""Lexicon-based sentiment scoring, plus aspect and complaint analysis of device reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import sum_if, weighted_mean
from shelfscope.functions.reviews import rating_band
from shelfscope.functions.text import (
    split_sentences,
    sentiment_label,
    sum_word_weights,
    words,
)
from shelfscope.operators.cleaning import filter_years
from shelfscope.operators.families import weighted_family_reviews
from shelfscope.operators.purchases import purchases_by_product, roll_up
from shelfscope.operators.ranking import top_n_per_group
from shelfscope.operators.skew import balanced_join, lookup_join
from shelfscope.schemas import ASPECT_TERM, BRAND_KEY, LEXICON, conform

SENTIMENT_YEARS = (2017, 2018)

# A lexicon up to this size is inlined in the query plan; a larger one is joined.
MAX_INLINE_WORDS = 10_000


def with_sentiment(
    df: DataFrame, lexicon: DataFrame, text: str = "reviewText"
) -> DataFrame:
    """Add `score`, the summed weights of the words in column `text`, and its `sentiment` label."""
    weights = conform(lexicon, LEXICON, "lexicon").select(*LEXICON.names).dropna()
    weight_rows = weights.limit(MAX_INLINE_WORDS + 1).collect()
    if len(weight_rows) <= MAX_INLINE_WORDS:
        tokenized = df.withColumn("_words", words(F.col(text)))
        scored = tokenized.withColumn(
            "score", sum_word_weights("_words", dict(weight_rows))
        ).drop("_words")
    else:
        scored = _with_joined_score(df, weights, text)
    return scored.withColumn("sentiment", sentiment_label(F.col("score")))


def _with_joined_score(df: DataFrame, weights: DataFrame, text: str) -> DataFrame:
    keyed = df.withColumn("_digest", F.sha2(text, 256))
    texts = keyed.select("_digest", text).distinct()
    occurrences = texts.select("_digest", F.explode(words(F.col(text))).alias("word"))
    scores = (
        balanced_join(occurrences, weights, ["word"], unique=True)
        .groupBy("_digest")
        .agg(F.sum("weight").alias("score"))
    )
    scored = lookup_join(keyed, scores, ["_digest"], "left")
    return scored.drop("_digest").fillna(0, subset="score")


def sentiment_summary(
    extract: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = ("family",),
    years: tuple[int, int] = SENTIMENT_YEARS,
) -> DataFrame:
    """Compute each sentiment's count and share per `by` group, over an inclusive year range."""
    labeled = with_sentiment(filter_years(extract, *years), lexicon)
    return _with_share(labeled.groupBy(*by, "sentiment").count(), by)


def brand_sentiment_summary(
    reviews: DataFrame,
    products: DataFrame,
    lexicon: DataFrame,
    years: tuple[int, int] = SENTIMENT_YEARS,
) -> DataFrame:
    """Compute `sentiment_summary` per category and brand. Texts are scored before any shuffle."""
    labeled = with_sentiment(filter_years(reviews, *years), lexicon)
    purchases = purchases_by_product(labeled, products, *BRAND_KEY, "sentiment")
    return _with_share(
        roll_up(purchases, *BRAND_KEY, "sentiment").drop("sales"), BRAND_KEY
    )


def rating_agreement(
    reviews: DataFrame, products: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the sentiment distribution per category and rating band (high, low or none)."""
    band = F.coalesce(rating_band(F.col("overall")), F.lit("none"))
    scored = with_sentiment(reviews, lexicon).withColumn("band", band)
    counts = (
        purchases_by_product(scored, products, "main_cat", "band", "score")
        .groupBy("main_cat", "band", sentiment_label(F.col("score")).alias("sentiment"))
        .agg(
            F.sum("count").alias("count"),
            weighted_mean(F.col("score"), F.col("count")).alias("avg_score"),
        )
    )
    return _with_share(counts, ["main_cat", "band"])


def _with_share(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Each window partition has at most three rows, one per sentiment.
    return counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy(*by))
    )


def aspect_sentiment(
    reviews: DataFrame, members: DataFrame, lexicon: DataFrame, aspect_terms: DataFrame
) -> DataFrame:
    """Count and score the sentences that mention each aspect, per family."""
    terms = conform(aspect_terms, ASPECT_TERM, "aspect terms").select(
        *ASPECT_TERM.names
    )
    distinct_sentences = (
        weighted_family_reviews(reviews, members, "reviewText")
        .withColumn("sentence", F.explode(split_sentences(F.col("reviewText"))))
        .groupBy("family", "sentence")
        .agg(F.sum("copies").alias("copies"))
    )
    scored = with_sentiment(distinct_sentences, lexicon, "sentence")
    exploded_words = F.explode(F.array_distinct(words(F.col("sentence"))))
    mentions = (
        balanced_join(scored.withColumn("term", exploded_words), terms, ["term"])
        .select("family", "sentence", "aspect", "score", "copies")
        .distinct()
    )
    score, copies = F.col("score"), F.col("copies")
    return mentions.groupBy("family", "aspect").agg(
        F.sum(copies).alias("mentions"),
        sum_if(score > 0, copies).alias("positive"),
        sum_if(score < 0, copies).alias("negative"),
        weighted_mean(score, copies).alias("avg_score"),
    )


def complaint_terms(
    reviews: DataFrame, members: DataFrame, n: int = 20, min_low_reviews: int = 3
) -> DataFrame:
    """Return each family's top `n` words by smoothed ratio of low-rated to high-rated reviews."""
    band = rating_band(F.col("overall"))
    copies = F.col("copies")
    counts = (
        weighted_family_reviews(
            reviews.filter(band.isNotNull()), members, "overall", "reviewText"
        )
        .withColumn("word", F.explode(F.array_distinct(words(F.col("reviewText")))))
        .groupBy("family", "word")
        .agg(
            sum_if(band == "low", copies).alias("low_reviews"),
            sum_if(band == "high", copies).alias("high_reviews"),
        )
        .filter(F.col("low_reviews") >= min_low_reviews)
        .withColumn("ratio", (F.col("low_reviews") + 1) / (F.col("high_reviews") + 1))
    )
    order = [F.desc("ratio"), F.desc("low_reviews"), F.asc("word")]
    top = top_n_per_group(counts, ["family"], order, n)
    return top.select("family", "place", "word", "low_reviews", "high_reviews", "ratio")
