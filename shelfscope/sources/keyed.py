"""Parquet tables that support point lookups without a full scan.

Each file is sorted by a hash of the key. Parquet stores min/max statistics for every page, so a
filter on that hash reads about one page per key and row group. Writing needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_HASH_COLUMN = "_slot"
# With more keys than pages per row group, nearly every page is read, so fall back to a full scan.
MAX_LOOKUPS = 256


def write_keyed(df: DataFrame, key_columns: Sequence[str], path: str) -> None:
    """Write a new table, adding the hash of `key_columns` as `KEY_HASH_COLUMN`."""
    sort_by_key_hash(df, key_columns).write.parquet(path)


def sort_by_key_hash(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the key hash column and sort each partition by it, as `write_keyed` does."""
    return df.withColumn(KEY_HASH_COLUMN, F.hash(*key_columns)).sortWithinPartitions(
        KEY_HASH_COLUMN
    )


def look_up(keyed_table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching `keys`. The result may also include non-matching rows."""
    key_hashes = keys.select(F.hash(*keys.columns)).distinct().take(MAX_LOOKUPS + 1)
    if len(key_hashes) <= MAX_LOOKUPS:
        # Use OR because a long IN list is pushed down to Parquet only as a min/max range.
        keyed_table = keyed_table.filter(
            " OR ".join(f"{KEY_HASH_COLUMN} = {key_hash}" for (key_hash,) in key_hashes)
            or "false"
        )
    return keyed_table.drop(KEY_HASH_COLUMN)
