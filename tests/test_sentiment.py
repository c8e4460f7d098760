"""Lexicon-based sentiment scoring. All review texts are synthetic."""

import itertools
import time

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import sentiment
from shelfscope.operators.sentiment import (
    aspect_sentiment,
    sentiment_summary,
    with_sentiment,
)
from shelfscope.schemas import ASPECT_TERM, LEXICON
from tests.support import make_dated_reviews, sort_rows, review, rows, table


@pytest.fixture
def lexicon(spark):
    return table(
        spark, LEXICON, [("great", 3), ("bad", -2), ("génial", 2), ("t", -1), ("ok", 0)]
    )


@pytest.mark.parametrize("max_inline_words", [100, 2])
def test_scores_match_for_inlined_and_joined_lexicon(
    spark, lexicon, monkeypatch, max_inline_words
):
    monkeypatch.setattr(sentiment, "MAX_INLINE_WORDS", max_inline_words)
    expected = [
        *[("GREAT, great... not bad", 4, "positive")] * 2,
        ("bad4<b>bad</b>don't", -5, "negative"),
        ("GÉNIAL", 2, "positive"),
        ("ge\N{COMBINING ACUTE ACCENT}nial greatest ok", 0, "neutral"),
        ("", 0, "neutral"),
        (None, 0, "neutral"),
    ]
    texts = table(spark, "reviewText string", expected)
    assert rows(with_sentiment(texts, lexicon)) == sort_rows(expected)


def test_largest_inlined_lexicon_is_planned_quickly(spark):
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=4)]
    lexicon = table(spark, LEXICON, [(word, 1) for word in ["it's", *words[1:]]])
    start_time = time.monotonic()
    scored = with_sentiment(
        make_dated_reviews(spark, review(reviewText="abcd it's jjjj")), lexicon
    )
    assert time.monotonic() - start_time < 10
    assert rows(scored, "score") == [(2,)]


def test_empty_lexicon_scores_reviews_as_neutral(spark):
    scored = with_sentiment(
        make_dated_reviews(spark, review(reviewText="great")), table(spark, LEXICON, [])
    )
    assert rows(scored, "score", "sentiment") == [(0, "neutral")]


def test_sentiment_summary_filters_by_year_range(spark, lexicon):
    text_by_year = {2014: "bad", 2015: "bad", 2016: "great", 2017: "great"}
    reviews = [
        review(reviewTime=f"1 1, {year}", reviewText=text)
        for year, text in text_by_year.items()
    ]
    extract = make_dated_reviews(spark, *reviews).withColumn("family", F.lit("echo"))
    assert rows(sentiment_summary(extract, lexicon, years=(2015, 2016))) == [
        ("echo", "negative", 1, 0.5),
        ("echo", "positive", 1, 0.5),
    ]


def test_sentence_is_counted_once_per_mentioned_aspect(spark, lexicon):
    reviews = make_dated_reviews(
        spark, review(reviewText="Great battery charge! Bad charge\nBad charge.Great")
    )
    members = table(
        spark, "family string, asin string, copies bigint", [("echo", "A", 1)]
    )
    terms = [("battery", "battery"), ("charge", "battery"), ("bad", "quality")]
    assert rows(
        aspect_sentiment(reviews, members, lexicon, table(spark, ASPECT_TERM, terms))
    ) == [
        ("echo", "battery", 3, 1, 2, pytest.approx(-1 / 3)),
        ("echo", "quality", 2, 0, 2, -2.0),
    ]
