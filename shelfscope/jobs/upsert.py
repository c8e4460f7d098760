"""Upsert incoming records into the stored tables, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscope.operators.deliveries import (
    VERSION_COLUMNS,
    delivered_products,
    delivered_reviews,
    latest_versions,
    resolve_versions,
    with_version,
)
from shelfscope.operators.skew import balanced_join
from shelfscope.schemas import PRODUCT_KEY, REVIEW_KEY
from shelfscope.sources.partitions import (
    partition_filter,
    collect_partitions,
    read_for_update,
    replace_partitions,
)
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.sources.steps import with_weight
from shelfscope.sources.tables import PRODUCT_TABLE, REVIEW_TABLE, TableLayout


def upsert_products(delivery_lines: DataFrame, table: str) -> None:
    """Upsert the latest version of each asin, replacing its existing rows in any category."""
    _upsert(delivered_products(delivery_lines), table, PRODUCT_TABLE, PRODUCT_KEY)


def upsert_reviews(delivery_lines: DataFrame, table: str) -> None:
    """Upsert the latest review per reviewer and product, replacing existing rows in any month."""
    _upsert(
        delivered_reviews(delivery_lines).drop("line"), table, REVIEW_TABLE, REVIEW_KEY
    )


def _upsert(
    updates: DataFrame, table: str, layout: TableLayout, key_cols: Sequence[str]
) -> None:
    """Merge `updates` into the table, rewriting only partitions with inserted or deleted rows.

    Each row is stored with its version so that later runs can detect stale updates.
    """
    spark = updates.sparkSession
    existing = with_version(read_for_update(spark, table, layout))
    with scratch_scope(spark):
        index = with_weight(
            existing.select(*key_cols, *VERSION_COLUMNS, *layout.partition_by), 1
        )
        changes = resolve_versions(
            index, materialize(latest_versions(updates, key_cols)), key_cols
        )
        affected_partitions = collect_partitions(changes.signed(), layout)
        if not affected_partitions:
            return
        partition_rows = existing.filter(partition_filter(layout, affected_partitions))
        unchanged = balanced_join(
            partition_rows, changes.outdated.select(*key_cols), key_cols, "left_anti"
        )
        merged = unchanged.unionByName(changes.winners, allowMissingColumns=True)
        replace_partitions(merged, table, layout, clear=affected_partitions)
