"""Model evaluation metrics on held-out data, computed without Spark."""

import numpy as np
import pandas as pd

from tests.sql import run_reference_query


def area_under_curve(is_positive: pd.Series, score: pd.Series) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    u_statistic = (
        score.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / num_negatives


def rating_error_ratio(predictions: pd.DataFrame, dataset_dir: str) -> float:
    """Return the RMSE relative to a baseline that predicts the training mean."""
    reviews = run_reference_query(dataset_dir, "graded_reviews").dropna(
        subset=["asin", "reviewerID"]
    )
    train_mean = reviews.stars[reviews.reviewYear < 2018].mean()
    squared_errors = (predictions.predicted - predictions.actual) ** 2, (
        train_mean - predictions.actual
    ) ** 2
    return float(np.sqrt(squared_errors[0].mean() / squared_errors[1].mean()))


def category_gain(predictions: pd.DataFrame) -> float:
    """Return the accuracy gain over a majority-class baseline."""
    labeled = predictions.dropna(subset="known_cat")
    baseline_accuracy = labeled.known_cat.value_counts(normalize=True).max()
    return (labeled.known_cat == labeled.predicted_cat).mean() - baseline_accuracy


def price_error_ratio(predictions: pd.DataFrame) -> float:
    """Return the mean absolute log error relative to a baseline that predicts the median."""
    labeled = predictions.dropna(subset="known_price")
    error = np.log(labeled.estimated_price / labeled.known_price).abs().mean()
    return (
        error / np.log(labeled.known_price.median() / labeled.known_price).abs().mean()
    )


def forecast_error_ratio(forecast: pd.DataFrame, dataset_dir: str) -> float:
    """Return the absolute error relative to a seasonal naive (previous-year) baseline."""
    last_year = run_reference_query(dataset_dir, "category_count").query(
        "reviewYear == 2017"
    )
    joined = forecast.merge(last_year, "left", on=["main_cat", "reviewMonth"]).fillna(0)
    return (joined.forecast - joined.actual).abs().sum() / (
        joined["count"] - joined.actual
    ).abs().sum()


def evaluate_segments(segments: pd.DataFrame) -> tuple[float, float]:
    """Return the share of points nearest their own centroid and the within-cluster variance ratio."""
    features = [np.log(segments.reviews), segments.avg_rating, segments.verified_share]
    points = np.column_stack([*features, np.log1p(segments.avg_length)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(labels.max() + 1)]
    )
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(points)), labels].sum()
    return (squared_distances.argmin(axis=1) == labels).mean(), inertia / (
        points**2
    ).sum()


def evaluate_recommendations(
    recommendations: pd.DataFrame, dataset_dir: str
) -> tuple[float, float]:
    """Return 2018 hits relative to a popularity baseline and the share of lists that differ from it."""
    reviews = run_reference_query(dataset_dir, "dated_reviews").dropna(
        subset=["asin", "reviewerID"]
    )
    history = reviews[reviews.reviewYear < 2018].drop_duplicates(["asin", "reviewerID"])
    train_items = history.groupby("reviewerID").asin.agg(set).to_dict()
    test_items = (
        reviews[reviews.reviewYear == 2018]
        .groupby("reviewerID")
        .asin.agg(set)
        .to_dict()
    )
    popular_items = (
        history.groupby("asin").size().sort_values(ascending=False, kind="stable").index
    )
    hits = baseline_hits = num_personalized = 0
    for reviewer, recommended in (
        recommendations.groupby("reviewerID").asin.agg(set).items()
    ):
        seen = train_items[reviewer]
        assert len(recommended) == 10 and not recommended & seen
        baseline = set(
            [asin for asin in popular_items[: len(seen) + 10] if asin not in seen][:10]
        )
        hits += bool(recommended & test_items.get(reviewer, set()))
        baseline_hits += bool(baseline & test_items.get(reviewer, set()))
        num_personalized += recommended != baseline
    assert recommendations.reviewerID.nunique() == len(train_items)
    return hits / baseline_hits, num_personalized / len(train_items)
