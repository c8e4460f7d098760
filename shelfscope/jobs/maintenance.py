"""Review table maintenance: merge yearly datasets and compact small files."""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.schemas import MONTH_KEY
from shelfscope.sources.files import Location
from shelfscope.sources.partitions import (
    partition_filter,
    read_for_update,
    replace_partitions,
)
from shelfscope.sources.tables import REVIEW_TABLE, UnfinishedChangeError, read_table

TARGET_FILE_BYTES = 128 * 1024**2

# The compression ratio varies with file size, so reaching the target can take several rewrites.
_MAX_REWRITES = 3
# Spark's staging directory for uncommitted output files.
_UNCOMMITTED_DIR = "_temporary"


class RowCountError(RuntimeError):
    """The row count of the rewritten files does not match that of the originals."""


class FileSizeError(OSError):
    """Compaction preserved all rows but left a file well above the target size."""


def consolidate_reviews(spark: SparkSession, parent: str, target: str) -> None:
    """Merge the review datasets in the subdirectories of `parent` into the `target` table.

    Columns are matched by name, and the sources are not modified. The merged month partitions
    overwrite those in the target, so the job is idempotent. The sources are already partitioned by
    month, so no shuffle is needed.
    """
    parent_dir = Location.of(spark, parent)
    target_path = str(Location.of(spark, target))
    if target_path == str(parent_dir):
        raise FileExistsError(
            f"{parent_dir} holds the sources; the table needs a folder of its own"
        )
    subdirs = [parent_dir / name for name in parent_dir.folders() if "=" not in name]
    sources = [
        _read_committed_dataset(spark, source)
        for source in subdirs
        if str(source) != target_path
    ]
    if not sources:
        raise FileNotFoundError(f"no review datasets under {parent_dir}")
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    check = partial(_validate_row_counts, merged)
    replace_partitions(merged, target, REVIEW_TABLE, check=check, rebalance=False)


def _read_committed_dataset(spark: SparkSession, source: Location) -> DataFrame:
    if (source / _UNCOMMITTED_DIR).exists():
        raise UnfinishedChangeError(
            f"{source} is still being written, or its job was stopped"
        )
    return read_table(spark, str(source), REVIEW_TABLE, merge_schema=True)


def compact_reviews(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite partitions with too many or oversized files into files of about `target_bytes` each.

    Returns each month's `row_count`, `files_before` and `files_after`. Raises `FileSizeError` if a
    file still exceeds twice the target size, e.g. when a single review is that large.
    """
    reviews = read_for_update(spark, table, REVIEW_TABLE)
    initial_stats = stats = _file_statistics(reviews)
    for _ in range(_MAX_REWRITES):
        plan = _plan_files(stats.to_pylist(), target_bytes)
        if not plan:
            break
        _rewrite_partitions(reviews, table, plan)
        reviews = read_for_update(spark, table, REVIEW_TABLE)
        stats = _file_statistics(reviews)
    if (
        max_file_bytes := max(stats["largest"].to_pylist(), default=0)
    ) > 2 * target_bytes:
        raise FileSizeError(
            f"{table} still has a file of {max_file_bytes} bytes, over twice the target"
        )
    summary = stats.join(
        initial_stats.select([*MONTH_KEY, "files"]),
        list(MONTH_KEY),
        left_suffix="_after",
        right_suffix="_before",
    )
    return spark.createDataFrame(summary).select(
        *MONTH_KEY, "row_count", "files_before", "files_after"
    )


def _file_statistics(reviews: DataFrame) -> pa.Table:
    """Return the row count, file count, total size and largest file size of each month partition."""
    files = reviews.select(*MONTH_KEY, "_metadata.file_path", "_metadata.file_size")
    return (
        files.groupBy(*files.columns)
        .count()
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.max("file_size").alias("largest"),
        )
        .toArrow()
    )


def _plan_files(partition_stats: list[dict], target_bytes: int) -> list[dict]:
    """Return the output file count and first file index for each partition that needs a rewrite."""
    plan, planned_files = [], 0
    for stats in partition_stats:
        num_files = math.ceil(stats["bytes"] / target_bytes)
        if stats["files"] > num_files or stats["largest"] > 2 * target_bytes:
            partition_key = {name: stats[name] for name in MONTH_KEY}
            plan.append(
                {**partition_key, "_first_file": planned_files, "_files": num_files}
            )
            planned_files += num_files
    return plan


def _rewrite_partitions(reviews: DataFrame, table: str, plan: list[dict]) -> None:
    partitions = [tuple(str(month[name]) for name in MONTH_KEY) for month in plan]
    existing = reviews.filter(partition_filter(REVIEW_TABLE, partitions))
    # Hashing file path and row index distributes duplicate rows and is deterministic on task retry.
    hashed = existing.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    file_id = (F.col("_first_file") + F.pmod("_place", "_files")).cast("int")
    # The plan has only one row per month, so it is safe to broadcast.
    files_by_month = F.broadcast(
        reviews.sparkSession.createDataFrame(pa.Table.from_pylist(plan))
    )
    repartitioned = (
        hashed.join(files_by_month, list(MONTH_KEY))
        .repartitionById(sum(month["_files"] for month in plan), file_id)
        .drop("_place", "_first_file", "_files")
    )
    check = partial(_validate_row_counts, existing)
    replace_partitions(repartitioned, table, REVIEW_TABLE, check=check, rebalance=False)


def _validate_row_counts(old: DataFrame, new: DataFrame) -> None:
    signed = old.select(*MONTH_KEY, F.lit(1).alias("sign")).union(
        new.select(*MONTH_KEY, F.lit(-1))
    )
    mismatch = (
        signed.groupBy(*MONTH_KEY)
        .agg(F.sum("sign").alias("lost"))
        .filter("lost != 0")
        .first()
    )
    if mismatch:
        raise RowCountError(
            f"the table is unchanged, as its row count would differ: {mismatch}"
        )
