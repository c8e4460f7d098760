"""Check that the inverted index is built without shuffling terms."""

from collections import Counter

from shelfscope.jobs.search import index_reviews
from tests.support import make_dated_reviews, plan_of, recorded_writes, review, rows


def test_term_frequencies_are_computed_without_shuffle(spark, tmp_path):
    # Synthetic reviews, including one duplicate and two with no tokens.
    texts = [
        "Loud, loud and clear",
        "clear",
        "clear",
        "Größe größe 42 fit",
        "123",
        None,
    ]
    with recorded_writes() as written:
        index_reviews(
            make_dated_reviews(spark, *(review(reviewText=text) for text in texts)),
            f"{tmp_path}/i",
        )
    (plan,) = (plan_of(df) for df in written if "term" in df.columns)
    assert "Exchange" not in plan

    postings = spark.read.parquet(f"{tmp_path}/i/postings")
    joined = postings.join(
        spark.read.parquet(f"{tmp_path}/i/documents"), ["document", "length"]
    )
    normalized = {
        texts[0]: "loud loud and clear",
        texts[1]: "clear",
        texts[3]: "größe größe fit",
    }
    expected = [
        (text, *term_count)
        for text in normalized
        for term_count in Counter(normalized[text].split()).items()
    ]
    assert rows(joined, "reviewText", "term", "count") == sorted(expected)
