"""Parquet tables with Hive-style `column=value` partitioning, which any engine can read."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfscope.schemas import PRODUCT, REVIEW, conform, extend_schema, quoted
from shelfscope.sources.files import SUCCESS_MARKER, Location
from shelfscope.sources.sizes import estimated_bytes

# Exists in a table while a multi-partition update is in progress.
PENDING_DIR = "_pending"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Partition values unusable as directory names are hashed; the original goes in a data column.
_HASH_PREFIX = "sha256-"
_FULL_VALUE_COLUMN = "_folder_value"
# Escaping can triple a value's length, and file systems limit the whole name to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 80

_SMALL_TABLE_BYTES = 16 * 1024**2
# Resumed jobs rely on the success marker, so it is written explicitly after a table's last file.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


@dataclass(frozen=True)
class TableLayout:
    """The required schema and partition columns of a table type."""

    label: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def free_text(self) -> str | None:
        """The partition column name if partitioned by a single string column, else None."""
        types = [self.schema[name].dataType for name in self.partition_by]
        return self.partition_by[0] if types == [StringType()] else None

    def folder_value(self, name: str) -> Column:
        """Return the partition value for column `name`, hashed if unusable as a directory name."""
        value = F.col(name)
        if name != self.free_text:
            return value
        is_reserved = (value == NULL_PARTITION_VALUE) | value.rlike(
            rf"^{_HASH_PREFIX}|\x00"
        )
        needs_hash = is_reserved | (F.octet_length(value) > _MAX_PARTITION_VALUE_BYTES)
        return F.when(
            needs_hash, F.concat(F.lit(_HASH_PREFIX), F.sha2(value, 256))
        ).otherwise(value)


PRODUCT_TABLE = TableLayout("product table", PRODUCT, ("main_cat",))
REVIEW_TABLE = TableLayout("review table", REVIEW, ("reviewYear", "reviewMonth"))


class UnfinishedChangeError(RuntimeError):
    """Raised when a table update is still in progress or was interrupted."""


def write_table(
    df: DataFrame,
    path: str,
    layout: TableLayout,
    *,
    replace: bool = False,
    rebalance: bool = True,
) -> None:
    """Validate the schema and write a new table as Snappy-compressed Parquet.

    Fails if the target exists. With `replace`, it is moved aside once the new table is complete.
    Disable `rebalance` if the data is already partitioned for writing.
    """
    output_df = conform(df, layout.schema, layout.label)
    if rebalance:
        output_df = rebalance_partitions(output_df, layout.partition_by)
    target = Location.of(df.sparkSession, path)
    if replace and target.exists():
        with target.parent.staging() as staging_dir:
            _write_files(output_df, staging_dir / "table", layout)
            target.set_aside()
            (staging_dir / "table").move_to(target)
    else:
        target.require_absent()
        _write_files(output_df, target, layout)


def _write_files(df: DataFrame, table: Location, layout: TableLayout) -> None:
    def create_writer(output_df: DataFrame) -> DataFrameWriter:
        partitions = {name: layout.folder_value(name) for name in layout.partition_by}
        return (
            output_df.withColumns(partitions)
            .write.partitionBy(*partitions)
            .options(**_WRITE_OPTIONS)
        )

    create_writer(df).parquet(str(table))
    if _has_hashed_partitions(table, layout):
        # Rewrite only the hashed partitions with the extra column, so no other file has it.
        value = F.col(layout.free_text)
        hashed_df = df.filter(value != layout.folder_value(layout.free_text))
        writer = create_writer(hashed_df.withColumn(_FULL_VALUE_COLUMN, value)).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(str(table))
    if not table.is_complete():
        (table / SUCCESS_MARKER).write_text("")


def _has_hashed_partitions(table: Location, layout: TableLayout) -> bool:
    names = table.folders() if layout.free_text else []
    return any(name.startswith(f"{layout.free_text}={_HASH_PREFIX}") for name in names)


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle each small partition into one task and split large ones across several."""
    # The rebalance hint would send a small table to one task, which writes its files serially.
    if partition_by and estimated_bytes(df) <= _SMALL_TABLE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.hint("rebalance", *partition_by)


def read_table(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    extra_fields: Sequence[StructField] = (),
    *,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a table with the layout's columns first, followed by any extra columns.

    A table without data files reads as empty. `extra_fields` are always included, as null for files
    that lack them. Other extra columns are inferred from one file, or from all with `merge_schema`.
    """
    table = Location.of(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no {layout.label} at {table}")
    if (table / PENDING_DIR).exists():
        raise UnfinishedChangeError(
            f"{table} is half changed; run the job that changes it again"
        )
    try:
        df = spark.read.parquet(path, mergeSchema=merge_schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.read.schema(layout.schema).parquet(path)
    # Spark infers partition column types, and would read a category "007" as the number 7.
    partition_fields = [
        layout.schema[name] for name in layout.partition_by if name in df.columns
    ]
    declared_types = {
        field.name: field.dataType for field in (*partition_fields, *extra_fields)
    }
    if _has_hashed_partitions(table, layout):
        declared_types[_FULL_VALUE_COLUMN] = StringType()
    if extend_schema(df.schema, **declared_types) != df.schema:
        df = spark.read.schema(extend_schema(df.schema, **declared_types)).parquet(path)
    if _FULL_VALUE_COLUMN in declared_types:
        df = _restore_hashed_values(df, layout.free_text)
    extra_columns = [
        quoted(name) for name in df.columns if name not in layout.schema.names
    ]
    return conform(df, layout.schema, layout.label).select(
        *layout.schema.names, *extra_columns
    )


def _restore_hashed_values(df: DataFrame, column: str) -> DataFrame:
    # A union of two branches preserves partition pruning for the unhashed partitions.
    is_hashed = F.col(column).startswith(_HASH_PREFIX).eqNullSafe(True)
    restored = df.filter(is_hashed).withColumn(column, F.col(_FULL_VALUE_COLUMN))
    return df.filter(~is_hashed).union(restored).drop(_FULL_VALUE_COLUMN)


def read_products(
    spark: SparkSession, path: str, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Read the product table. An empty category reads back as null."""
    return read_table(spark, path, PRODUCT_TABLE, extra_fields)


def read_reviews(
    spark: SparkSession, path: str, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Read the review table, or an extract of it."""
    return read_table(spark, path, REVIEW_TABLE, extra_fields)
