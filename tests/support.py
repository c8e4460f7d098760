"""Helpers for building small test inputs and comparing results."""

import gzip
import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscope.operators.cleaning import clean_products, dated_reviews
from shelfscope.operators.skew import ROWS_PER_SALT_SETTING
from shelfscope.schemas import (
    DELIVERED_LINE,
    IMAGE,
    RAW_PRODUCT,
    RAW_REVIEW,
    extend_schema,
)
from shelfscope.sources.files import Location
from shelfscope.sources.tables import PRODUCT_TABLE, REVIEW_TABLE, write_table

_STRING_ARRAY = ArrayType(StringType())
RAW_REVIEWS_SCHEMA = extend_schema(
    RAW_REVIEW, style=MapType(StringType(), StringType()), image=IMAGE.dataType
)
RAW_PRODUCTS_SCHEMA = extend_schema(
    RAW_PRODUCT,
    **dict.fromkeys(
        ["category", "description", "feature", "also_buy", "also_view"], _STRING_ARRAY
    ),
)

# Exercise large-data code paths on small inputs: disable broadcast joins and treat many keys as hot.
# The remaining settings use non-default values to verify that results do not depend on them.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SALT_SETTING: "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.caseSensitive": "true",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_raw_rows(dataset_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet within the context."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def make_arrow_table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict fields become null."""
    parsed_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(parsed_schema, records), parsed_schema
    )


def review(
    asin="A", reviewerID="R", reviewTime="01 15, 2018", overall=5.0, **fields
) -> dict:
    return dict(
        asin=asin,
        reviewerID=reviewerID,
        reviewTime=reviewTime,
        overall=overall,
        **fields,
    )


def product(asin="A", main_cat="Toys", brand="Acme", price="$10.00", **fields) -> dict:
    return dict(asin=asin, main_cat=main_cat, brand=brand, price=price, **fields)


def make_dated_reviews(spark: SparkSession, *reviews: dict) -> DataFrame:
    return dated_reviews(table(spark, RAW_REVIEW, reviews))


def catalog(spark: SparkSession, *products: dict) -> DataFrame:
    return clean_products(table(spark, RAW_PRODUCT, products))


def lines(spark: SparkSession, *entries: tuple[int, str, dict | str]) -> DataFrame:
    """Create a delivery DataFrame from (line ID, ISO timestamp, record or raw text) tuples."""
    records = [
        (line_id, datetime.fromisoformat(ts), _to_json_line(line))
        for line_id, ts, line in entries
    ]
    return table(spark, DELIVERED_LINE, records)


def write_json_lines(path: Path, *records: dict | str) -> str:
    payload = "".join(_to_json_line(record) + "\n" for record in records).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(payload) if path.suffix == ".gz" else payload)
    return str(path)


def _to_json_line(record: dict | str) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def write_test_tables(
    base_dir: Path, products: DataFrame, reviews: DataFrame
) -> tuple[str, str]:
    write_table(products, str(base_dir / "products"), PRODUCT_TABLE)
    write_table(reviews, str(base_dir / "reviews"), REVIEW_TABLE)
    return str(base_dir / "products"), str(base_dir / "reviews")


def list_data_files(table_dir: Path) -> set[str]:
    """List the Parquet files visible to readers of `table_dir`. File names are unique per write."""
    paths = (path.relative_to(table_dir) for path in table_dir.rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith("_") for part in path.parts)
    }


@contextmanager
def stop_at_move(number: int) -> Iterator[None]:
    """Simulate an interrupted job by failing rename `number` (1-based) and all later renames."""
    original_move_to = Location.move_to
    move_counter = itertools.count(1)

    def move_or_fail(source: Location, target: Location) -> None:
        if next(move_counter) >= number:
            raise OSError("stopped by the test")
        original_move_to(source, target)

    with mock.patch.object(Location, "move_to", move_or_fail):
        yield


def plan_of(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted ascending with nulls first."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list) else value)
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
