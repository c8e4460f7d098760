"""Streaming ingestion of raw review lines into the review table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.operators.cleaning import dated_reviews
from shelfscope.operators.parsing import well_formed_records
from shelfscope.schemas import RAW_REVIEW
from shelfscope.sources.partitions import append_once
from shelfscope.sources.scratch import scratch_path, scratch_scope
from shelfscope.sources.tables import REVIEW_TABLE
from shelfscope.streaming.sinks import create_checkpointed_writer


def review_ingest(lines: DataFrame, table: str) -> DataStreamWriter:
    """Deduplicate on `line` and append the parsed reviews to a standard partitioned review table.

    A line may be redelivered at any time, so there is no watermark: the state keeps a 32-byte
    digest of every line.
    """
    spark = lines.sparkSession
    hashed = _deduplicate_within_partitions(lines).withColumn(
        "digest", F.unhex(F.sha2("line", 256))
    )
    deduplicated = hashed.dropDuplicates(["digest"]).drop("digest")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution, which file sizing relies on.
        # Staging the batch as files lets the outer session, where AQE is enabled, read it back.
        with scratch_scope(spark):
            staging_path = scratch_path(spark, "batch")
            batch.write.parquet(staging_path)
            staged_df = spark.read.schema(batch.schema).parquet(staging_path)
            append_once(staged_df, table, REVIEW_TABLE, f"batch-{batch_id}")

    reviews = dated_reviews(well_formed_records(deduplicated, RAW_REVIEW))
    return create_checkpointed_writer(reviews, table).foreachBatch(append_batch)


def _deduplicate_within_partitions(lines: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to reduce skew, as all copies of a line shuffle to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"line": batch["line"].unique()})

    return lines.select("line").mapInArrow(deduplicate_batches, "line string")
