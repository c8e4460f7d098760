import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import language, queries
from shelfscope.llm.language import LanguageIdentifier
from shelfscope.llm.pu_learning import FEATURE_TYPE, TrainingExamples, sigmoid
from shelfscope.llm.quality import QualityClassifier
from shelfscope.llm.tasks import tree_sum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import read_raw_rows, table

SENTENCES = [
    ("the weather is nice and we should walk through the town", "en"),
    ("das Wetter ist schön und wir sollten durch die Stadt gehen", "de"),
    ("погода хорошая и нам стоит пройтись по городу", "ru"),
    ("this one has no label", None),
    (None, "en"),
]


def test_quality_classifier_is_accurate_on_held_out_labels(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(sample_data, "labels")
    }
    scored = queries.quality_scores(spark, sample_data).collect()
    assert len(scored) == len(read_raw_rows(sample_data, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for quality in 0, 1:
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out]) >= 0.95


def test_pu_learning_recovers_class_prior_and_true_probabilities(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(8_000) < 0.6
    points = rng.normal(np.where(is_positive, 2.0, -2.0))
    features = np.column_stack([np.ones_like(points), points]).astype(FEATURE_TYPE)
    trusted = is_positive & (rng.random(len(points)) < 0.4)
    records = zip(map(np.ndarray.tobytes, features), trusted.tolist())
    training_df = table(spark, "features binary, trusted boolean", records)
    examples = TrainingExamples(
        training_df, len(points), trusted.sum(), np.full(2, 0.01)
    )
    assert examples.estimate_prior() == pytest.approx(0.6, abs=0.03)
    assert (
        np.abs(sigmoid(features @ examples.fit(0.6)) - sigmoid(4 * points)).mean()
        < 0.03
    )

    # With an overestimated prior, the unbiased risk has no minimum but the clamped risk does.
    losses = np.logaddexp(0, features @ examples.fit(0.7))
    assert losses.mean() - 0.7 * losses[trusted].mean() == pytest.approx(0, abs=0.01)


def test_quality_classifier_trains_without_negative_labels_and_scores_edge_cases(spark):
    clean_texts = [generate_text(seed, 80) for seed in range(160)]
    noisy_texts = [
        generate_text(seed, 80).upper().replace(" ", "!! ") for seed in range(40)
    ]
    docs = documents(spark, clean_texts + noisy_texts + EDGE_CASE_TEXTS * 2)
    trusted_df = table(
        spark, "doc_id long", [(None,), (0,), *((i,) for i in range(0, 160, 2))]
    )
    model = QualityClassifier.fit(docs, trusted_df)
    scores = [
        row.score
        for row in collect_sorted_by_id(
            model.score(docs.withColumn("score", F.lit("x")))
        )
    ]
    assert min(scores[:160]) > 0.7 > max(scores[160:200])
    edge_scores = scores[200:]
    assert (
        edge_scores[0] == edge_scores[1]
        and edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert all(0 <= score <= 1 for score in edge_scores)


def test_quality_filter_keeps_all_rows_without_trusted_documents(spark):
    docs = documents(spark, ["some text", None])
    model = QualityClassifier.fit(docs, docs.limit(0))
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
    assert model.keep_good(docs).count() == 2


def test_tree_sum_handles_more_partitions_than_fan_in(spark):
    df = spark.range(1_000, numPartitions=70)
    assert tree_sum(df, lambda batch: np.array([len(batch), 0.0]), 2).tolist() == [
        1_000,
        0,
    ]


def test_language_identifier_is_accurate_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows(sample_data, "documents")
    }
    predictions = queries.document_languages(spark, sample_data).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_texts_without_letters_have_no_language(spark):
    model = LanguageIdentifier.fit(
        table(spark, "text string, lang string", SENTENCES * 2)
    )
    mixed_language_text = "the town " * 500 + "die Stadt " * 5_000
    docs = documents(
        spark,
        ["WE WALK!!", "wir gehen", "по городу", mixed_language_text, *EDGE_CASE_TEXTS],
    )
    predictions = collect_sorted_by_id(model.identify(docs))
    assert [row.lang_pred for row in predictions[:4]] == ["en", "de", "ru", "de"]
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == has_letter == (row.score > 0)
    identified = model.identify(model.keep_identified(docs)).collect()
    assert len(identified) >= 4 and all(row.lang_pred != "und" for row in identified)


def test_unseen_languages_are_filtered_out(spark, sample_data):
    labelled_df = spark.read.parquet(f"{sample_data}/documents.parquet").select(
        "text", "lang"
    )
    unseen_records = [(SENTENCES[2][0], None), ("今日はいい天気ですね", None)]
    docs = labelled_df.union(table(spark, "text string, lang string", unseen_records))
    identified = (
        LanguageIdentifier.fit(docs).keep_identified(docs).select("lang").collect()
    )
    assert (
        all(row.lang for row in identified)
        and len(identified) >= 0.99 * labelled_df.count()
    )


def test_language_is_undetermined_without_labels(spark):
    docs = table(spark, "text string, lang string", [("word", None), ("42", None)])
    model = LanguageIdentifier.fit(docs)
    assert {row.lang_pred for row in model.identify(docs).collect()} == {"und"}
    assert [row.text for row in model.keep_identified(docs).collect()] == ["word"]


def test_fit_raises_when_too_many_languages_to_broadcast(spark):
    records = [("word", str(i)) for i in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        LanguageIdentifier.fit(table(spark, "text string, lang string", records))
