"""Readers for plain or compressed JSON-lines input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.operators.parsing import well_formed_records
from shelfscope.schemas import RAW_PRODUCT, RAW_REVIEW
from shelfscope.sources.sizes import estimated_bytes


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` into a single `line` column."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if not any(name.endswith(".gz") for name in lines.inputFiles()):
        return lines.toDF("line")
    # Gzip is not splittable, so a large file causes a straggler task. Repartition so that the task
    # only decompresses it and parsing runs on all cores. These filters select whole files.
    parallelism = spark.sparkContext.defaultParallelism
    is_large = F.col("_metadata.file_size") > estimated_bytes(lines) // (
        2 * parallelism
    )
    is_large_gzip = F.col("_metadata.file_name").endswith(".gz") & is_large
    return (
        lines.filter(is_large_gzip)
        .repartition(parallelism)
        .union(lines.filter(~is_large_gzip))
        .toDF("line")
    )


def read_raw_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the declared product fields from well-formed lines, without schema inference."""
    return well_formed_records(read_lines(spark, path), RAW_PRODUCT)


def read_raw_reviews(
    spark: SparkSession, path: str, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Read the declared review fields and `extra_fields` from well-formed lines."""
    return well_formed_records(
        read_lines(spark, path), StructType([*RAW_REVIEW, *extra_fields])
    )
