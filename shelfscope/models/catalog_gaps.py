"""Impute missing catalog categories and prices from similar products.

Both models consist of per-feature sums. Subtracting a product's own contribution gives exactly the
model trained without it, so every prediction is leave-one-out at no extra cost. The models remain
distributed DataFrames regardless of the number of features and categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.catalog import category_name, known_price, price_amount
from shelfscope.functions.text import words
from shelfscope.operators.ranking import ranking_order, top_n_per_group
from shelfscope.operators.skew import balanced_join, lookup_join, repartition_wide
from shelfscope.sources.scratch import materialize, materialize_with_metric

# Feature shared by all products, so those without text fall back on catalog-wide statistics.
_ALL_PRODUCTS_GROUP = "*"

# Words are hashed into buckets, so the category model does not grow with the catalog.
_WORD_BUCKETS = 2**16
_FEATURE_SMOOTHING = 0.1

# Prior variance of log prices within a group, and its weight as a pseudo-count of products.
_PRIOR_VARIANCE = 1.0
_PRIOR_PRODUCTS = 2
# Groups overlap heavily, so favor low-variance ones more than inverse-variance weighting would.
_PRECISION_POWER = 4


def predict_categories(raw_products: DataFrame) -> DataFrame:
    """Return each asin's `known_cat` and a naive Bayes `predicted_cat` based on its text."""
    text = F.concat_ws(" ", "title", "brand", "description", "feature")
    exploded_words = F.explode(
        F.array_distinct(F.array_append(words(text), _ALL_PRODUCTS_GROUP))
    )
    # The size of each collected set is bounded by the number of hash buckets.
    features = F.collect_set(F.pmod(F.hash("word"), _WORD_BUCKETS))
    products = materialize(
        raw_products.dropna(subset="asin")
        .withColumn("category", _full_category())
        .select("asin", "category", exploded_words.alias("word"))
        .groupBy("asin")
        .agg(F.min("category").alias("known_cat"), features.alias("traits"))
    )
    top_categories = top_n_per_group(
        _category_scores(products), ["asin"], ranking_order("score", "category"), 1
    )
    predictions = top_categories.select(
        "asin", F.col("category").alias("predicted_cat")
    )
    return products.drop("traits").join(predictions, "asin", "left")


def _category_scores(products: DataFrame) -> DataFrame:
    """Compute each asin's log-likelihood under every category that contains another asin."""
    exploded_features = F.explode("traits").alias("trait")
    occurrences = products.select(
        exploded_features, F.col("known_cat").alias("category")
    )
    counts, vocab_size = materialize_with_metric(
        occurrences.groupBy("trait", "category").count(), F.count_distinct("trait")
    )
    counts = counts.dropna(subset="category")
    category_totals = counts.groupBy("category").agg(
        F.sum("count").alias("category_traits"),
        F.max("count").alias("category_products"),
    )
    # Partition by asin so that a product's feature scores can be summed without another shuffle.
    features = repartition_wide(products, ["asin"]).select(
        "asin", "known_cat", F.size("traits").alias("length"), exploded_features
    )
    own_count = F.col("own")
    num_features = F.col("length")
    feature_score = F.log1p((F.col("count") - own_count) / _FEATURE_SMOOTHING)
    # Fixed-point sums are order-independent, so near ties resolve deterministically.
    summed_scores = (
        balanced_join(features, counts, ["trait"])
        .withColumn("own", F.col("known_cat").eqNullSafe(F.col("category")).cast("int"))
        .filter(F.col("count") > own_count)
        .groupBy("asin", "category", own_count, num_features)
        .agg((F.sum((feature_score * 1e6).cast("bigint")) / 1e6).alias("support"))
    )
    normalizer = (
        F.col("category_traits")
        - own_count * num_features
        + _FEATURE_SMOOTHING * vocab_size
    )
    score = (
        F.log(F.col("category_products") - own_count)
        + F.col("support")
        - num_features * F.log(normalizer)
    )
    return lookup_join(summed_scores, category_totals, ["category"]).withColumn(
        "score", score
    )


def estimate_prices(raw_products: DataFrame) -> DataFrame:
    """Return each asin's lowest `known_price` and a leave-one-out `estimated_price`.

    Products in a category are grouped by shared brand, title word or category path entry. The
    estimate averages the mean log prices of a product's groups, favoring low-variance groups.
    """
    products = raw_products.dropna(subset="asin")
    min_price = F.min(known_price(price_amount(F.col("price"), thousands=True)))
    prices = materialize(products.groupBy("asin").agg(min_price.alias("known_price")))
    # Use decimals so that subtracting a product's own log price from a sum is exact.
    log_prices = prices.select(
        "asin", F.log("known_price").try_cast("decimal(8,4)").alias("level")
    )
    memberships = products.select("asin", F.explode(_price_groups()).alias("trait"))
    hashed_memberships = memberships.withColumn("trait", F.xxhash64("trait"))
    features = materialize(
        balanced_join(hashed_memberships, log_prices, ["asin"]).distinct()
    )

    log_price = F.col("level")
    group_stats = features.groupBy("trait").agg(
        F.count(log_price).alias("count"),
        F.sum(log_price).alias("sum"),
        F.sum(log_price * log_price).alias("squares"),
    )
    own_log_price = F.coalesce(log_price, F.lit(0).cast("decimal(8,4)"))
    peer_count = F.col("count") - log_price.isNotNull().cast("int")
    mean = (F.col("sum") - own_log_price).cast("double") / peer_count
    sum_sq_dev = (F.col("squares") - own_log_price * own_log_price).cast(
        "double"
    ) - peer_count * mean * mean
    variance = (sum_sq_dev + _PRIOR_VARIANCE * _PRIOR_PRODUCTS) / (
        peer_count - 1 + _PRIOR_PRODUCTS
    )
    weight = F.pow(variance * (1 + 1 / peer_count), -_PRECISION_POWER)
    estimates = (
        lookup_join(features, group_stats, ["trait"])
        .filter(peer_count > 0)
        .groupBy("asin")
        .agg(F.exp(F.sum(mean * weight) / F.sum(weight)).alias("estimated_price"))
    )
    return prices.join(estimates, "asin", "left")


def _price_groups() -> Column:
    category = F.coalesce(_full_category(), F.get("category", 0), F.lit(""))
    path = F.coalesce("category", F.array())
    tokens = F.concat(F.array(F.lit(""), F.col("brand")), words(F.col("title")), path)
    prefixes = F.array_repeat(F.concat(category, F.lit(">")), F.size(tokens))
    group_keys = F.zip_with(
        prefixes, tokens, lambda prefix, token: F.concat(prefix, token)
    )
    return F.array_append(F.array_compact(group_keys), _ALL_PRODUCTS_GROUP)


def _full_category() -> Column:
    return F.nullif(category_name(F.col("main_cat"), full_alt=True), F.lit(""))
