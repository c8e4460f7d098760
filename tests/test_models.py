"""Test that the models beat baselines on held-out data, avoid leakage, and handle edge cases."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame

from shelfscope.models import recommendations
from shelfscope.models.catalog_gaps import estimate_prices, predict_categories
from shelfscope.models.forecast import forecast_volume
from shelfscope.models.segments import segment_reviewers
from shelfscope.models.topics import topic_trends
from shelfscope.plans import jobs, predictions
from shelfscope.plans.definitions import sql_definition
from tests import quality
from tests.odd_dataset import generate_edge_case_tables, write_dataset
from tests.sql import assert_matches_sql, run_reference_query
from tests.support import (
    RAW_PRODUCTS_SCHEMA,
    RAW_REVIEWS_SCHEMA,
    data_dir,
    make_dated_reviews,
    plan_of,
    product,
    read_raw_rows,
    review,
    rows,
    table,
)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def write_modified_dataset(
    output_dir, table_name: str, predicate, updates: dict
) -> str:
    """Write the edge-case dataset, applying `updates` to matching rows of one table."""
    tables = generate_edge_case_tables()
    updated_rows = [
        row | updates if predicate(row) else row for row in tables[table_name]
    ]
    assert updated_rows != tables[table_name]
    return write_dataset(output_dir, **tables | {table_name: updated_rows})


def make_min_year_filter(min_year: int):
    return lambda row: (row.get("reviewTime") or "")[-4:] >= str(min_year)


@pytest.mark.parametrize(
    ("query", "known_part"),
    [
        (predictions.sentiment_classifier, "recent_texts"),
        (predictions.rating_prediction, "held_out_ratings"),
        (predictions.helpful_review_prediction, "held_out_helpfulness"),
        (predictions.category_volume_forecast, "held_out_volumes"),
        (predictions.category_prediction, "known_categories"),
        (predictions.price_estimation, "known_prices"),
        (predictions.reviewer_segments, "reviewer_measures"),
    ],
)
def test_predictions_are_non_null_and_other_columns_match_sql(
    spark, odd_data, query, known_part
):
    result_df = query(spark, odd_data)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(
        result_df.drop(prediction_col), odd_data, sql_definition(known_part)
    )
    assert to_pandas(result_df)[prediction_col].notna().all()


def test_sentiment_classifier_meets_auc_threshold_and_is_calibrated(spark, sample_data):
    scored = to_pandas(predictions.sentiment_classifier(spark, sample_data))
    labeled = scored[(scored.overall >= 4) | (scored.overall <= 3)]
    assert quality.area_under_curve(labeled.overall >= 4, labeled.p_positive) >= 0.83
    assert labeled.p_positive.mean() == pytest.approx(
        (labeled.overall >= 4).mean(), abs=0.05
    )
    assert scored.groupby(scored.reviewText.str.lower()).p_positive.nunique().max() == 1


def test_sentiment_probabilities_are_calibrated_in_every_bin(spark):
    # The smaller datasets have too few mid-range predictions to measure calibration reliably.
    scored_df = predictions.sentiment_classifier(spark, data_dir("sf0.1"))
    labeled = to_pandas(
        scored_df.select("overall", "p_positive").where("overall >= 4 OR overall <= 3")
    )
    for _, bin_rows in labeled.groupby(labeled.p_positive // 0.2):
        assert bin_rows.p_positive.mean() == pytest.approx(
            (bin_rows.overall >= 4).mean(), abs=0.05
        )


def test_saved_model_labels_every_extract_row(spark, sample_data):
    labeled = to_pandas(jobs.extract_sentiment_labels(spark, sample_data))
    devices = run_reference_query(sample_data, "device_family_extracts").query(
        "reviewYear >= 2017"
    )
    brand = run_reference_query(sample_data, "brand_extract").query(
        "reviewYear >= 2017"
    )
    assert Counter(labeled.extract) == Counter(devices.family) + Counter(
        brand=len(brand)
    )
    assert set(labeled.model) == {"ratings_before_2017"}
    has_letter = labeled.reviewText.fillna("").map(
        lambda text: any(map(str.isalpha, text))
    )
    assert (labeled.p_positive.notna() == has_letter).all()
    expected_labels = np.where(labeled.p_positive >= 0.5, "positive", "negative")
    assert (labeled.sentiment == np.where(has_letter, expected_labels, "neutral")).all()
    rated = labeled[has_letter & ((labeled.overall >= 4) | (labeled.overall <= 3))]
    is_positive = rated.overall >= 4
    assert ((rated.p_positive - is_positive) ** 2).mean() <= 0.7 * is_positive.var()


def test_rating_prediction_beats_mean_baseline(spark, sample_data):
    predicted = to_pandas(predictions.rating_prediction(spark, sample_data))
    assert quality.rating_error_ratio(predicted, sample_data) <= 0.97


def test_helpfulness_prediction_meets_auc_threshold(spark, sample_data):
    scored = to_pandas(predictions.helpful_review_prediction(spark, sample_data))
    assert quality.area_under_curve(scored.helpful, scored.p_helpful) >= 0.68


def test_category_prediction_beats_majority_class_baseline(spark, sample_data):
    assert (
        quality.category_gain(
            to_pandas(predictions.category_prediction(spark, sample_data))
        )
        >= 0.25
    )


def test_price_estimation_beats_median_baseline(spark, sample_data):
    estimated = to_pandas(predictions.price_estimation(spark, sample_data))
    assert quality.price_error_ratio(estimated) <= 0.85


def test_forecast_beats_seasonal_naive_baseline(spark, sample_data):
    forecast = to_pandas(predictions.category_volume_forecast(spark, sample_data))
    assert quality.forecast_error_ratio(forecast, sample_data) <= 0.8


def test_segments_are_compact(spark, sample_data):
    segments = to_pandas(predictions.reviewer_segments(spark, sample_data))
    nearest_centroid_rate, unexplained_variance = quality.evaluate_segments(segments)
    assert set(segments.segment) == set(range(5))
    assert nearest_centroid_rate >= 0.9 and unexplained_variance <= 0.6


def test_recommendations_are_personalized_with_hit_rate_near_popularity_baseline(
    spark, sample_data
):
    recs = to_pandas(predictions.product_recommendations(spark, sample_data))
    relative_hit_rate, personalization = quality.evaluate_recommendations(
        recs, sample_data
    )
    assert relative_hit_rate >= 0.8 and personalization >= 0.5


@pytest.mark.parametrize(
    ("query", "year", "change", "bounds"),
    [
        (predictions.sentiment_classifier, 2017, {"overall": 1.0}, (0, 1)),
        (
            predictions.rating_prediction,
            2018,
            {"vote": "9", "reviewText": "awful"},
            (1, 5),
        ),
        (predictions.helpful_review_prediction, 2018, {"vote": "99"}, (0, 1)),
        (predictions.category_volume_forecast, 2018, {"asin": "unlisted"}, (0, 1e6)),
    ],
)
def test_held_out_years_do_not_leak(
    spark, odd_data, tmp_path, query, year, change, bounds
):
    modified_data = write_modified_dataset(
        tmp_path, "raw_reviews", make_min_year_filter(year), change
    )
    before, after = (
        sorted(row[-1] for row in query(spark, path).collect())
        for path in (odd_data, modified_data)
    )
    assert before and before == pytest.approx(after, abs=1e-9)
    assert bounds[0] <= before[0] and before[-1] <= bounds[1]


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    train = [review("A", "R", "1 1, 2017", 1.0), review("B", "S", "1 1, 2017", 5.0)]
    results = []
    for rating in (1.0, 5.0):
        held_out = [
            review("A", "R", overall=rating),
            review("new", "new", overall=rating),
        ]
        path = write_dataset(tmp_path / str(rating), raw_reviews=train + held_out)
        results.append(
            dict(rows(predictions.rating_prediction(spark, path), "asin", "predicted"))
        )
    assert results[0] == results[1]
    assert results[0]["A"] < results[0]["new"] == 3.0


@pytest.mark.parametrize(
    ("query", "change"),
    [
        (
            predictions.category_prediction,
            {"main_cat": "Unique", "category": ["Unique"]},
        ),
        (predictions.price_estimation, {"price": "$99999"}),
    ],
)
def test_product_label_does_not_leak_into_own_prediction(
    spark, odd_data, tmp_path, query, change
):
    modified_data = write_modified_dataset(
        tmp_path, "raw_products", lambda row: row.get("asin") == "D0", change
    )
    before, after = (
        {row.asin: row for row in query(spark, path).collect()}
        for path in (odd_data, modified_data)
    )
    assert before.keys() == {
        row["asin"] for row in read_raw_rows(odd_data, "raw_products")
    } - {None}
    assert all(row[-1] for row in before.values())
    assert before["D0"][1] != after["D0"][1]
    assert before["D0"][-1] == pytest.approx(after["D0"][-1])


def test_sole_labeled_product_gets_null_prediction(spark):
    products_df = table(spark, RAW_PRODUCTS_SCHEMA, [product("A"), {"asin": "B"}])
    assert rows(predict_categories(products_df)) == [
        ("A", "Toys", None),
        ("B", None, "Toys"),
    ]
    expected_price = pytest.approx(10, rel=1e-3)
    assert rows(estimate_prices(products_df)) == [
        ("A", 10.0, None),
        ("B", None, expected_price),
    ]


def test_bias_adjusted_ratings_match_ridge_regression(spark, odd_data, any_size):
    reviews = pd.DataFrame(read_raw_rows(odd_data, "raw_reviews"))
    ratings = (
        reviews[reviews.overall.between(1, 5)]
        .groupby(["asin", "reviewerID"])
        .overall.mean()
    )
    ratings, global_mean = ratings.reset_index(), ratings.mean()
    design = np.hstack(
        [pd.get_dummies(ratings[key], dtype=float) for key in ("asin", "reviewerID")]
    )
    regularized_gram = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(
        regularized_gram, design.T @ (ratings.overall - global_mean)
    )
    product_stats = ratings.groupby("asin").overall.agg(["size", "mean"]).itertuples()
    assert rows(predictions.bias_adjusted_ratings(spark, odd_data)) == [
        (
            asin,
            count,
            pytest.approx(avg_rating),
            pytest.approx(global_mean + bias, abs=0.0005),
        )
        for (asin, count, avg_rating), bias in zip(product_stats, biases)
    ]


def test_recommendations_are_complete_regardless_of_history_chunk_size(
    spark, odd_data, as_large_data, monkeypatch
):
    expected = rows(predictions.product_recommendations(spark, odd_data))
    monkeypatch.setattr(recommendations, "STRAND_LENGTH", 5)
    history = run_reference_query(odd_data, "dated_reviews").query("reviewYear < 2018")
    history = history.dropna(subset=["asin", "reviewerID"])
    recs = to_pandas(predictions.product_recommendations(spark, odd_data))
    assert sorted(recs.itertuples(index=False)) == expected
    for reviewer, seen in history.groupby("reviewerID").asin.agg(set).items():
        unseen = set(history.asin) - seen
        reviewer_recs = recs[recs.reviewerID == reviewer]
        assert sorted(reviewer_recs.place) == list(range(1, min(10, len(unseen)) + 1))
        assert reviewer_recs.asin.is_unique and set(reviewer_recs.asin) <= unseen


def test_forecast_handles_single_month_of_history(spark):
    schema = "main_cat string, reviewYear int, reviewMonth int, count bigint"
    counts = [("Toys", 2017, 12, 5), ("Ancient", 1999, 1, 9), ("Too new", 2018, 1, 3)]
    forecast = to_pandas(forecast_volume(table(spark, schema, counts), 2018))
    assert Counter(forecast.main_cat) == {"Toys": 12, "Ancient": 12}
    assert forecast.forecast.between(0, 10).all()


def test_oldest_history_affects_forecast_seasonality(spark):
    schema = "main_cat string, reviewYear int, reviewMonth int, count bigint"
    flat_counts = [
        ("Toys", year, month, 100)
        for year in range(2011, 2018)
        for month in range(1, 13)
    ]
    baseline, with_spike = (
        dict(
            rows(
                forecast_volume(table(spark, schema, history), 2018),
                "reviewMonth",
                "forecast",
            )
        )
        for history in (
            [("Toys", 2010, 12, count), *flat_counts] for count in (100, 2_000)
        )
    )
    assert with_spike[12] / with_spike[6] > 1.2 * baseline[12] / baseline[6]


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_reviewers_share_a_segment(spark, kinds):
    reviews = [review("A", f"R{i}", overall=5.0 - i % kinds) for i in range(12)]
    segments = to_pandas(segment_reviewers(table(spark, RAW_REVIEWS_SCHEMA, reviews)))
    assert len(segments) == 12 and segments.segment.nunique() == kinds
    assert segments.groupby("avg_rating").segment.nunique().max() == 1


def test_topic_trends_track_topic_shift_between_years(spark):
    # Synthetic reviews: all about sound in one year and all about power in the next.
    terms_by_year = {
        2016: [
            "bass",
            "loud",
            "music",
            "speaker",
            "treble",
            "volume",
            "stereo",
            "audio",
        ],
        2017: [
            "battery",
            "charge",
            "drain",
            "cable",
            "outlet",
            "hours",
            "power",
            "plug",
        ],
    }
    rng = np.random.default_rng(1)
    reviews = [
        review(
            reviewTime=f"1 1, {year}",
            reviewText="The " + " ".join(rng.choice(terms, 5)),
        )
        for year, terms in terms_by_year.items()
        for _ in range(150)
    ]
    members_df = table(
        spark, "family string, asin string, copies bigint", [("echo", "A", 1)]
    )
    trends = to_pandas(
        topic_trends(
            make_dated_reviews(spark, *reviews, review()), members_df, topics=2
        )
    )
    assert trends.groupby("reviewYear").weight.sum().tolist() == pytest.approx([1, 1])
    top_topics = trends[trends.weight > 0.8].set_index("reviewYear")
    for year, terms in terms_by_year.items():
        assert (
            set(top_topics.terms[year].split()) == set(terms)
            and top_topics.reviews[year] == 150
        )
    assert top_topics.weight_change[2017] > 0.6


def test_topic_trends_detect_rare_topic_and_count_all_reviews(spark):
    # Synthetic reviews: many from a large common vocabulary, a few on a rare topic with HTML markup.
    rng = np.random.default_rng(1)
    common_terms = [
        "w" + "".join(rng.choice(list("abcdefgh"), 6)) for _ in range(6_000)
    ]
    rare_terms = ["zither", "oboe", "fugue", "lute", "rondo", "viola", "cello", "tuba"]
    common_texts = [" ".join(rng.choice(common_terms, 60)) for _ in range(4_000)]
    rare_texts = [
        " &amp; <span>".join(rng.choice(rare_terms, 6, replace=False))
        for _ in range(30)
    ]
    reviews = [review(reviewText=text) for text in [*common_texts, "singular"]]
    reviews += [review("B", reviewText=text) for text in rare_texts]
    families = [("echo", "A", 1), ("tap", "B", 1)]
    members_df = table(spark, "family string, asin string, copies bigint", families)
    trends = to_pandas(topic_trends(make_dated_reviews(spark, *reviews), members_df))
    assert trends.groupby("family").reviews.max().to_dict() == {
        "echo": 4_001,
        "tap": 30,
    }
    top_topic = trends[trends.family == "tap"].sort_values("weight").iloc[-1]
    assert top_topic.weight > 0.8 and set(top_topic.terms.split()) & set(rare_terms)
    assert not {"amp", "span"} & set(" ".join(trends.terms).split())


def test_topic_inference_is_batched(spark, monkeypatch):
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("trained one review at a time")
    )
    # Synthetic reviews.
    reviews = [
        review(reviewText=text) for text in ["loud bass", "weak battery", "loud music"]
    ]
    members_df = table(
        spark, "family string, asin string, copies bigint", [("echo", "A", 2)]
    )
    trends_df = topic_trends(make_dated_reviews(spark, *reviews), members_df, topics=2)
    assert "MapInArrow" in plan_of(trends_df)
    assert to_pandas(trends_df).reviews.tolist() == [6, 6]


@pytest.mark.parametrize(
    "query",
    [
        jobs.extract_sentiment_labels,
        predictions.reviewer_segments,
        predictions.review_topics,
    ],
)
def test_query_returns_rows_for_edge_case_data(spark, odd_data, as_large_data, query):
    assert query(spark, odd_data).count() > 0
