"""Keyword search over review texts using an inverted index and BM25 ranking."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import words
from shelfscope.operators.ranking import top_n_per_group
from shelfscope.operators.skew import lookup_join, selective_join
from shelfscope.schemas import ASPECT_TERM, conform
from shelfscope.sources.files import Location, join_path
from shelfscope.sources.keyed import KEY_HASH_COLUMN, sort_by_key_hash, look_up
from shelfscope.sources.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_DOCUMENT_COLUMNS = ("asin", "reviewerID", "reviewTime", "reviewText")
_POSTING_COLUMNS = ("document", "length", "count")
_SCORE_DECIMALS = 6
_COMPRESSION = "zstd"


def index_reviews(reviews: DataFrame, index_path: str) -> None:
    """Atomically write an inverted index of the distinct reviews that contain words."""
    spark = reviews.sparkSession
    target = Location.of(spark, index_path)
    target.require_absent()
    # These IDs depend on row order, so downstream steps use only the persisted values.
    doc_id = F.monotonically_increasing_id().alias("document")
    with target.parent.staging() as staging_dir:
        paths = {
            name: str(staging_dir / "index" / name)
            for name in ("documents", "postings", "totals")
        }
        deduplicated = (
            reviews.filter(F.col("reviewText").rlike(r"\p{L}"))
            .select(*_DOCUMENT_COLUMNS)
            .distinct()
        )
        doc_length = F.size(words(F.col("reviewText"))).alias("length")
        docs_with_ids = sort_by_key_hash(
            deduplicated.select("*", doc_id, doc_length), ["document"]
        )
        docs_with_ids.write.parquet(paths["documents"], compression=_COMPRESSION)

        documents = spark.read.parquet(paths["documents"])
        _build_postings(documents).write.parquet(
            paths["postings"], compression=_COMPRESSION
        )
        corpus_stats = documents.agg(
            F.count("*").alias("documents"), F.avg("length").alias("length")
        )
        corpus_stats.write.parquet(paths["totals"])
        (staging_dir / "index").move_to(target)


def search_reviews(index_path: str, searches: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` reviews for each `aspect` in `searches` that contain any of its `term`s.

    Ties are broken by most recent review, then by ascending asin, reviewerID and text.
    """
    spark = searches.sparkSession
    terms = (
        conform(searches, ASPECT_TERM, "searches").select(*ASPECT_TERM.names).distinct()
    )
    scores = materialize(_score_documents(index_path, materialize(terms)))
    rounded_score = F.round("score", _SCORE_DECIMALS)
    # Fetch texts only for the top N reviews, including ties at the cutoff.
    top_scores = top_n_per_group(scores, ["aspect"], [rounded_score.desc()], top_n)
    cutoffs = top_scores.groupBy("aspect").agg(F.min(rounded_score).alias("bar"))
    candidates = lookup_join(scores, cutoffs, ["aspect"], unique=True).filter(
        rounded_score >= F.col("bar")
    )
    candidates = materialize(candidates)
    documents = look_up(
        spark.read.parquet(join_path(index_path, "documents")),
        candidates.select("document"),
    )
    tie_breakers = (
        F.asc_nulls_last(name) for name in _DOCUMENT_COLUMNS if name != "reviewTime"
    )
    sort_order = [rounded_score.desc(), F.desc("reviewTime"), *tie_breakers]
    scored_docs = selective_join(documents, candidates, ["document"])
    top_reviews = top_n_per_group(scored_docs, ["aspect"], sort_order, top_n)
    return top_reviews.select("aspect", "place", *_DOCUMENT_COLUMNS, "score")


def _build_postings(documents: DataFrame) -> DataFrame:
    """Build a postings table keyed by `term`, with the term frequency per document in `count`.

    Each document is a single row, so counting its terms needs no shuffle. Postings are sorted as
    one list per term and batch, which uses far less memory than sorting individual rows.
    """

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_rows = batch.drop_columns("terms").take(
                batch["terms"].value_parent_indices()
            )
            occurrences = pa.table(parent_rows).append_column(
                "term", batch["terms"].flatten()
            )
            by_term_and_doc = occurrences.group_by(
                ["term", "document", "length"], use_threads=False
            )
            term_counts = by_term_and_doc.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "count"}
            )
            by_term = term_counts.group_by("term", use_threads=False)
            batch_postings = by_term.aggregate(
                [(name, "list") for name in _POSTING_COLUMNS]
            )
            yield from batch_postings.rename_columns(
                ["term", *_POSTING_COLUMNS]
            ).to_batches()

    tokenized = documents.select(
        "document", "length", words(F.col("reviewText")).alias("terms")
    )
    schema = "term string, document array<long>, length array<int>, count array<long>"
    posting_lists = sort_by_key_hash(
        tokenized.mapInArrow(invert_batches, schema), ["term"]
    )
    return posting_lists.select(
        "term", F.inline(F.arrays_zip(*_POSTING_COLUMNS)), KEY_HASH_COLUMN
    )


def _score_documents(index_path: str, terms: DataFrame) -> DataFrame:
    spark = terms.sparkSession
    num_docs, mean_length = spark.read.parquet(join_path(index_path, "totals")).first()
    postings = look_up(
        spark.read.parquet(join_path(index_path, "postings")), terms.select("term")
    )
    postings = materialize(selective_join(postings, terms, ["term"], "left_semi"))
    idf = F.log(1 + (num_docs - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "rarity"
    )
    weighted_terms = postings.groupBy("term").agg(idf).join(terms, "term")
    term_freq = F.col("count")
    relative_length = F.col("length") / (mean_length or 1)
    length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
    term_score = (
        F.col("rarity") * (SATURATION + 1) * term_freq / (term_freq + length_norm)
    )
    hits = lookup_join(postings, weighted_terms, ["term"])
    return hits.groupBy("aspect", "document").agg(F.sum(term_score).alias("score"))
