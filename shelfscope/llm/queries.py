"""Named queries that run the LLM operators on the full tables of a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe
from shelfscope.llm.language import LanguageIdentifier
from shelfscope.llm.near_duplicates import Similarity, near_duplicates
from shelfscope.llm.neighbors import build_index, nearest_neighbors
from shelfscope.llm.packing import split_into_pieces, pack_pieces
from shelfscope.llm.quality import MIN_QUALITY_SCORE, QualityClassifier
from shelfscope.llm.repeated_spans import remove_repeated_spans
from shelfscope.llm.tasks import sanitize_text
from shelfscope.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    sentencepiece_vocabulary,
)
from shelfscope.llm.tokenizing import tokenize
from shelfscope.llm.vocabularies import tokenizer_file
from shelfscope.llm.words import word_array
from shelfscope.plans.dataset import Dataset

END_OF_DOCUMENT_ID = 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a quality `score` per document, with 25% of documents `held_out` from training."""
    docs = _read_texts(spark, sf_dir).withColumn("held_out", _in_fold(2, of=4))
    model = QualityClassifier.fit(
        docs.filter(~F.col("held_out")), trusted_documents(spark, sf_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def bpe_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(_read_texts(spark, sf_dir), codec).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of documents `held_out` from training."""
    docs = (
        Dataset(spark, sf_dir)
        .table("documents")
        .withColumn("held_out", _in_fold(0, of=5))
    )
    predictions = LanguageIdentifier.fit(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocab = sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(
        _read_texts(spark, sf_dir), PieceAutomaton.from_pieces(vocab)
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by a similarity of 0.8 on four-word shingles."""
    return near_duplicates(
        _read_texts(spark, sf_dir), Similarity(shingle_words=4, percent=80)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their positions and checksums."""
    pieces = document_pieces(_read_texts(spark, sf_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def repeated_passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows that already appear in an earlier document.

    Returns each document's total and removed word counts and a digest of the remaining words.
    """
    digest = F.sha2(F.array_join(word_array(sanitize_text("text")), " "), 256)
    return remove_repeated_spans(_read_texts(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vec_id divisible by 20, find the top 20 other vectors by inner product."""
    vectors = Dataset(spark, sf_dir).table("embeddings").select("vec_id", "embedding")
    queries = vectors.filter(F.col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return nearest_neighbors(build_index(vectors), queries, k=20)


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the `doc_id`s labelled as high quality."""
    return (
        Dataset(spark, sf_dir)
        .table("labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Encode with byte-level BPE, append the end-of-document id and split to fit a sequence."""
    encoded = tokenize(
        docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json")
    )
    return split_into_pieces(encoded, END_OF_DOCUMENT_ID)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir).table("documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of doc_id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
