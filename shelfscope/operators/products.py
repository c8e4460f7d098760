"""Metrics per product, variant and category tree node."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.catalog import decode_ampersands, known_price
from shelfscope.functions.numbers import weighted_mean
from shelfscope.functions.reviews import rating, rating_band, verified_share, vote_count
from shelfscope.operators.cleaning import filter_categorized
from shelfscope.operators.ranking import top_n_per_group, with_rank
from shelfscope.operators.skew import lookup_join
from shelfscope.schemas import PRODUCT, REVIEW_KEY
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import materialize_unless_small

_FLOAT_TOLERANCE = 1e-9


def rating_totals(reviews: DataFrame, *group_columns: str) -> DataFrame:
    """Compute additive totals by asin and `group_columns`.

    `reviews` is the review count, `rated` the rating count and `stars` the rating sum.
    """
    stars = rating(F.col("overall"))
    return reviews.groupBy("asin", *group_columns).agg(
        F.count("*").alias("reviews"),
        F.count(stars).alias("rated"),
        F.sum(stars).alias("stars"),
    )


def pooled_ratings() -> list[Column]:
    """Return aggregate expressions that roll `rating_totals` up into `reviews` and `avg_rating`."""
    return [
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    ]


def product_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize listings, price, ratings and category rank per product, including unreviewed ones."""
    catalog = (
        filter_categorized(products)
        .dropna(subset="asin")
        .groupBy(*PRODUCT.names)
        .count()
        .groupBy("main_cat", "asin")
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("versions"),
            F.min(known_price(F.col("price"))).alias("min_price"),
        )
    )
    # Compute the median from a rating histogram to avoid collecting all of a product's ratings.
    review_stats = (
        reviews.groupBy("asin", rating(F.col("overall")).alias("stars"))
        .agg(F.count("*").alias("count"), F.max("reviewTime").alias("last_date"))
        .groupBy("asin")
        .agg(
            F.sum("count").alias("reviews"),
            F.max("last_date").alias("last_date"),
            weighted_mean(F.col("stars"), F.col("count")).alias("avg_rating"),
            F.percentile("stars", 0.5, F.col("count")).alias("median_rating"),
        )
    )
    scorecards = materialize(
        catalog.join(review_stats, "asin", "left").fillna(0, subset="reviews")
    )
    ranked = with_rank(scorecards, ["main_cat"], "reviews")
    return ranked.select(*catalog.columns, *review_stats.drop("asin").columns, "place")


def most_helpful_reviews(reviews: DataFrame) -> DataFrame:
    """Return each product's top-voted favorable and critical review, breaking ties by recency."""
    review_votes = reviews.select(
        "asin",
        rating_band(F.col("overall")).alias("band"),
        vote_count(F.col("vote")).alias("votes"),
        "reviewTime",
        "reviewerID",
        "reviewText",
        "overall",
    )
    eligible_reviews = review_votes.dropna(subset=["asin", "band"]).filter(
        F.col("votes") > 0
    )
    tie_breakers = map(F.asc_nulls_last, ["reviewerID", "reviewText", "overall"])
    sort_order = [F.desc("votes"), F.desc("reviewTime"), *tie_breakers]
    return top_n_per_group(eligible_reviews, ["asin", "band"], sort_order, 1).drop(
        "place"
    )


def review_bursts(
    reviews: DataFrame,
    min_reviewers: int = 5,
    burst_factor: int = 10,
    lookback_days: int = 30,
) -> DataFrame:
    """Find days when a product's reviewer count reaches `burst_factor` times its trailing average."""
    daily_stats = (
        reviews.dropna(subset=REVIEW_KEY)
        .groupBy("asin", F.col("reviewTime").alias("review_date"))
        .agg(
            F.count_distinct("reviewerID").alias("reviewers"),
            F.avg(rating(F.col("overall"))).alias("avg_rating"),
            verified_share().alias("verified_share"),
        )
    )
    day_window = Window.partitionBy("asin").orderBy(F.unix_date("review_date"))
    trailing_sum = F.sum("reviewers").over(day_window.rangeBetween(-lookback_days, -1))
    reviewers = F.col("reviewers")
    prior_reviewers = F.col("prior_reviewers")
    return (
        daily_stats.withColumn("prior_reviewers", F.coalesce(trailing_sum, F.lit(0)))
        .filter(
            (reviewers >= min_reviewers)
            & (reviewers * lookback_days >= prior_reviewers * burst_factor)
        )
        .select(
            "asin",
            "review_date",
            reviewers,
            prior_reviewers,
            "avg_rating",
            "verified_share",
        )
    )


def rating_shifts(
    reviews: DataFrame, min_ratings: int = 10, min_z_score: float = 3
) -> DataFrame:
    """Detect products with a sustained rating shift, reporting its month as `shifted_in`.

    Every month is a candidate change point. Its `z_score` is the difference between the mean ratings
    after and before that point, in standard errors. Each side needs at least `min_ratings` ratings.
    """
    stars = rating(F.col("overall"))
    monthly_stats = (
        reviews.filter(F.isnotnull("asin") & stars.isNotNull())
        .groupBy("asin", F.trunc("reviewTime", "month").alias("shifted_in"))
        .agg(
            F.count("*").alias("n"),
            F.sum(stars).alias("sum"),
            F.sum(stars**2).alias("squares"),
        )
    )
    month_window = Window.partitionBy("asin").orderBy("shifted_in")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, total, sum_of_squares = (
        F.sum(name).over(full_window) for name in ("n", "sum", "squares")
    )
    n_before = F.sum("n").over(preceding_window)
    total_before = F.sum("sum").over(preceding_window)
    candidate_splits = monthly_stats.select(
        "asin",
        "shifted_in",
        n_before.alias("ratings_before"),
        (total_before / n_before).alias("rating_before"),
        (n - n_before).alias("ratings_after"),
        ((total - total_before) / (n - n_before)).alias("rating_after"),
        (sum_of_squares / n - (total / n) ** 2).alias("variance"),
    )
    variance = F.col("variance")
    sample_sizes = (F.col("ratings_before"), F.col("ratings_after"))
    standard_error = F.sqrt(variance / sample_sizes[0] + variance / sample_sizes[1])
    significant_shifts = (
        candidate_splits.filter(
            (F.least(*sample_sizes) >= min_ratings) & (variance > _FLOAT_TOLERANCE)
        )
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("rating_after") - F.col("rating_before"), standard_error
            ),
        )
        .filter(F.abs("z_score") >= min_z_score)
    )
    sort_order = [F.round(F.abs("z_score"), 9).desc(), F.asc("shifted_in")]
    return top_n_per_group(significant_shifts, ["asin"], sort_order, 1).drop(
        "variance", "place"
    )


def variant_ratings(raw_reviews: DataFrame) -> DataFrame:
    """Compute the mean rating per variant (size, color or format) alongside the product's mean."""
    stars = F.col("overall")
    rated_reviews = raw_reviews.filter(
        F.col("asin").isNotNull() & rating(stars).isNotNull()
    )

    def normalize_entry(entry: Column) -> Column:
        attribute = F.lower(F.trim(F.translate(entry["key"], ":", "")))
        variant = F.lower(F.trim(entry["value"]))
        return F.struct(attribute.alias("attribute"), variant.alias("variant"))

    entries = F.array_distinct(F.transform(F.map_entries("style"), normalize_entry))
    variant_stats = (
        rated_reviews.select("asin", stars, F.inline(entries))
        .filter((F.col("attribute") != "") & (F.col("variant") != ""))
        .groupBy("asin", "attribute", "variant")
        .agg(F.count("*").alias("reviews"), F.avg(stars).alias("avg_rating"))
    )
    product_ratings = rated_reviews.groupBy("asin").agg(
        F.avg(stars).alias("product_rating")
    )
    return lookup_join(
        materialize_unless_small(variant_stats), product_ratings, ["asin"]
    )


def category_tree_ratings(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate products, reviews and mean rating per category tree node, including descendants."""
    entries = F.transform("category", lambda entry: decode_ampersands(F.trim(entry)))
    paths = raw_products.dropna(subset="asin").select(
        "asin", F.filter(entries, lambda entry: entry != "").alias("path")
    )
    depth = F.col("pos") + 1
    node = F.array_join(F.slice("path", 1, depth), " > ")
    members = (
        paths.select("*", F.posexplode("path"))
        .select("asin", depth.alias("depth"), node.alias("node"))
        .distinct()
    )
    return (
        lookup_join(
            materialize_unless_small(members),
            rating_totals(raw_reviews),
            ["asin"],
            "left",
        )
        .groupBy("depth", "node")
        .agg(F.count("*").alias("products"), *pooled_ratings())
    )
