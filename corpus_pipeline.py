"""From raw documents to packed training sequences: filter, deduplicate and pack.

Each stage takes the previous stage's output and the dataset directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.language import LanguageIdentifier
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.packing import pack_pieces
from shelfscope.llm.quality import QualityClassifier
from shelfscope.llm.queries import document_pieces, trusted_documents
from shelfscope.llm.repeated_spans import remove_repeated_spans
from shelfscope.plans.dataset import Dataset
from shelfscope.schemas import quoted
from shelfscope.session import session_builder
from shelfscope.sources.files import Location
from shelfscope.sources.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier. Keep all of them if none is labeled good."""
    return QualityClassifier.fit(docs, trusted_documents(spark, sf_dir)).keep_good(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a low-confidence language prediction."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of near duplicates, and one of repeated rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen in an earlier document, dropping documents that lose all their words."""
    passthrough = F.struct(*map(quoted, docs.drop("doc_id", "text").columns)).alias(
        "others"
    )
    deduplicated = remove_repeated_spans(docs.select("doc_id", "text", passthrough))
    return (
        deduplicated.filter(
            (F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0)
        )
        .select("doc_id", "text", "others.*")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*map(quoted, docs.columns))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per text chunk with its IDs and sequence position. Null counts as empty."""
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each as Parquet in shared scratch storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line via `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the packed pieces")
    options = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    Location.of(spark, options.out).require_absent()
    with scratch_scope(spark):
        run(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
