"""Parsing, validation and version resolution for delivered JSON lines.

A delivery table has the raw text in `line`, a unique `line_id` and a `delivered_at` timestamp.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.functions.reviews import review_date
from shelfscope.operators.cleaning import (
    clean_products,
    dated_reviews,
    has_brand,
    has_category,
)
from shelfscope.operators.parsing import field_types, parse_records, well_formed_records
from shelfscope.operators.ranking import top_n_per_group
from shelfscope.operators.skew import selective_join
from shelfscope.schemas import DELIVERED_LINE, RAW_PRODUCT, RAW_REVIEW, conform
from shelfscope.sources.scratch import materialize
from shelfscope.sources.steps import consolidate_changes, with_weight

# Versions are ordered by these columns; the highest is the latest. Null for rows from a dump.
VERSION_COLUMNS = ("delivered_at", "line_id")

_JSON_TYPES = {
    "string": "string",
    "double": "number",
    "bigint": "number",
    "boolean": "boolean",
}


def delivered_products(lines: DataFrame) -> DataFrame:
    """Parse the lines into cleaned products, with their version columns."""
    return clean_products(
        well_formed_records(_conform_lines(lines), RAW_PRODUCT), *VERSION_COLUMNS
    )


def delivered_reviews(lines: DataFrame) -> DataFrame:
    """Parse the lines into cleaned reviews with a valid date, keeping version columns and `line`."""
    return dated_reviews(
        parse_records(_conform_lines(lines), RAW_REVIEW).drop("well_formed")
    )


def rejected_lines(product_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Return the lines rejected at ingest, each with its `source` and first matching `reason`."""
    malformed = F.when(~F.col("well_formed"), "malformed")
    product_reason = malformed.when(~has_category(), "no_category").when(
        ~has_brand(), "no_brand"
    )
    review_reason = malformed.when(review_date(F.col("reviewTime")).isNull(), "no_date")
    return _find_rejected_lines(
        product_lines, "products", RAW_PRODUCT, product_reason
    ).unionByName(
        _find_rejected_lines(review_lines, "reviews", RAW_REVIEW, review_reason)
    )


def _find_rejected_lines(
    lines: DataFrame, source: str, schema: StructType, reason: Column
) -> DataFrame:
    return (
        parse_records(_conform_lines(lines), schema)
        .select(
            F.lit(source).alias("source"), "line_id", reason.alias("reason"), "line"
        )
        .dropna(subset="reason")
    )


def schema_drift(product_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Classify every delivered field and JSON type as `ok`, `mistyped` or `extra`."""
    return _profile_fields(product_lines, "products", RAW_PRODUCT).unionByName(
        _profile_fields(review_lines, "reviews", RAW_REVIEW)
    )


def _profile_fields(lines: DataFrame, source: str, schema: StructType) -> DataFrame:
    json_types = [_JSON_TYPES[field.dataType.simpleString()] for field in schema]
    expected_type = F.map_from_arrays(F.lit(schema.names), F.lit(json_types))[
        F.col("field")
    ]
    status = (
        F.when(expected_type.isNull(), "extra")
        .when(F.col("json_type").isin(expected_type, "null"), "ok")
        .otherwise("mistyped")
    )
    return (
        field_types(_conform_lines(lines))
        .groupBy(F.lit(source).alias("source"), "field", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.to_date(F.min("delivered_at")).alias("first_seen"),
        )
        .withColumn("status", status)
    )


def _conform_lines(lines: DataFrame) -> DataFrame:
    return conform(lines, DELIVERED_LINE, "delivered lines").select(
        *DELIVERED_LINE.names
    )


def with_version(df: DataFrame) -> DataFrame:
    """Add any missing version columns as nulls."""
    missing = [
        DELIVERED_LINE[name] for name in VERSION_COLUMNS if name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def latest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest version for each key, dropping rows with a null in any key column."""
    keyed = versions.dropna(subset=list(key))
    return top_n_per_group(
        keyed, key, [F.desc(name) for name in VERSION_COLUMNS], 1
    ).drop("place")


class ChangeSet(NamedTuple):
    """Stored rows to delete (`outdated`, counted in `weight`) and versions to insert (`winners`)."""

    outdated: DataFrame
    winners: DataFrame

    def signed(self) -> DataFrame:
        """Return a changelog with negative weights for deletes and a weight of 1 for inserts."""
        deletes = self.outdated.withColumn("weight", -F.col("weight"))
        return deletes.unionByName(with_weight(self.winners, 1).select(deletes.columns))


def resolve_versions(
    stored: DataFrame, latest: DataFrame, key: Sequence[str]
) -> ChangeSet:
    """Compute the changes that upsert a delivery's `latest_versions` into weighted `stored` rows.

    A version is applied only if it is newer than the stored one for its key, so upserts are
    idempotent and independent of batching and order. `latest` is read twice.
    """
    incoming = latest.select(*key, F.struct(*VERSION_COLUMNS).alias("offered"))
    matched = materialize(consolidate_changes(selective_join(stored, incoming, key)))
    is_outdated = F.struct(*VERSION_COLUMNS) < F.col("offered")
    return ChangeSet(
        outdated=matched.filter(is_outdated).drop("offered"),
        winners=latest.join(matched.filter(~is_outdated), list(key), "left_anti"),
    )
