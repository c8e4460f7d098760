from collections import Counter

import pytest

from shelfscope.llm.fingerprints import (
    SAMPLES,
    compute_fingerprints,
    estimate_similarity,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import plan_of, table

PAIRS = [
    ("a " * 10 + "b " * 3 + "c", "a " * 4 + "b " * 9 + "d"),
    ("a", "a a a a"),
    ("a " * 300, "a " * 200 + "b"),
    (generate_text(1, 400), generate_text(1, 300) + " " + generate_text(2, 100)),
    (generate_text(1, 50), generate_text(2, 50)),
    ("One two", "TWO\n one"),
]


def test_collision_rate_approximates_generalized_jaccard_similarity(spark):
    docs = documents(spark, [text for pair in PAIRS for text in pair])
    fingerprints = [
        fingerprint
        for _, fingerprint in sorted(
            compute_fingerprints(docs, samples=4_096).collect()
        )
    ]
    pairs_df = table(
        spark, "one string, other string", zip(fingerprints[::2], fingerprints[1::2])
    )
    for pair, (estimate,) in zip(
        PAIRS, pairs_df.select(estimate_similarity("one", "other")).collect()
    ):
        left, right = (Counter(text.lower().split()) for text in pair)
        assert estimate == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.025
        )


def test_edge_case_and_duplicate_rows_get_one_fingerprint_per_id(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[-1]),
    ]
    actual = compute_fingerprints(
        table(spark, DOCUMENT_SCHEMA, records).repartition(3)
    ).collect()
    fingerprints = dict(actual)
    assert len(actual) == len(fingerprints) == len(EDGE_CASE_TEXTS) + 1
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[None] == fingerprints[len(EDGE_CASE_TEXTS) - 1]
    )
    assert len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) - 2
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {8 * SAMPLES}


def test_plan_has_no_python_udfs_and_splits_text_once(spark, sample_data):
    plan = plan_of(
        compute_fingerprints(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("regexp_extract_all") == 1
