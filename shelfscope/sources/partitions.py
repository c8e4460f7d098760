"""Crash-safe partition updates that never lose or duplicate rows.

Spark's dynamic overwrite deletes a partition before its replacement is in place, and leaves stale
partitions that have no new rows. This module first stages the new files with a manifest of moves.
A single rename to `_pending` commits both, and any later job can complete the moves.
Replaced files are never deleted: they stay under `_replaced` until the table's owner clears it.
Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.files import (
    REPLACED_DIR,
    SUCCESS_MARKER,
    Location,
    join_path,
    unique_name,
)
from shelfscope.sources.tables import (
    NULL_PARTITION_VALUE,
    PENDING_DIR,
    TableLayout,
    read_table,
    write_table,
)

# Partition column values as strings, with "" for null.
Partition = tuple[str, ...]

_APPENDED_DIR = "_appended"
_MAX_CONCURRENT_MOVES = 8


def collect_partitions(df: DataFrame, layout: TableLayout) -> set[Partition]:
    """Collect the distinct partition values in `df`: at most one entry per partition directory."""
    return {
        tuple(row) for row in df.select(_partition_values(layout)).distinct().collect()
    }


def partition_filter(layout: TableLayout, partitions: Collection[Partition]) -> Column:
    """Build a partition-pruning predicate that selects only `partitions`."""
    partition_keys = sorted("/".join(partition) for partition in partitions)
    return F.concat_ws("/", *_partition_values(layout)).isin(partition_keys)


def read_for_update(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Complete any pending commit, then read the table with schema merging enabled."""
    finish_pending(Location.of(spark, path))
    return read_table(spark, path, layout, merge_schema=True)


def replace_partitions(
    df: DataFrame,
    path: str,
    layout: TableLayout,
    *,
    clear: Collection[Partition] = (),
    check: Callable[[DataFrame], None] | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in `df`, creating the table if needed.

    Partitions in `clear` are emptied even if `df` has no rows for them; a partition prefix, such
    as a year, matches all its subpartitions. `check` receives the new rows read back from staging
    and may raise to abort the write. `df` may read from the target table.
    """
    spark = df.sparkSession
    table = Location.of(spark, path)
    finish_pending(table)
    with table.staging() as staging_dir:
        new_dir = staging_dir / "change" / "new"
        write_table(df, str(new_dir), layout, rebalance=rebalance)
        if check:
            check(read_table(spark, str(new_dir), layout))
        paths_to_add = _list_partition_dirs(new_dir, layout)
        stale_partitions = {*clear, *map(_parse_partition_path, paths_to_add)}
        paths_to_archive = [
            partition_dir
            for partition_dir in _list_partition_dirs(table, layout)
            if not stale_partitions.isdisjoint(
                _partition_prefixes(_parse_partition_path(partition_dir))
            )
        ]
        _commit(
            table,
            staging_dir / "change",
            paths_to_archive,
            paths_to_add,
            join_path(REPLACED_DIR, unique_name()),
        )
    finish_pending(table)


def append_once(df: DataFrame, path: str, layout: TableLayout, load_id: str) -> None:
    """Append `df` idempotently, skipping the write if `load_id` is already committed."""
    table = Location.of(df.sparkSession, path)
    finish_pending(table)
    commit_record_path = join_path(_APPENDED_DIR, load_id)
    if (table / commit_record_path).exists():
        return
    with table.staging() as staging_dir:
        new_dir = staging_dir / "change" / "new"
        write_table(df, str(new_dir), layout)
        paths_to_add = [
            join_path(partition_dir, name)
            for partition_dir in _list_partition_dirs(new_dir, layout)
            for name in (new_dir / partition_dir).files()
        ]
        _commit(table, staging_dir / "change", [], paths_to_add, commit_record_path)
    finish_pending(table)


def finish_pending(table: Location) -> None:
    """Apply a pending commit's remaining moves. `_SUCCESS` is removed first and added last."""
    pending_dir = table / PENDING_DIR
    if not pending_dir.exists():
        return
    manifest = json.loads((pending_dir / "moves.json").read_text())
    old_dir = pending_dir / "old"
    new_dir = pending_dir / "new"

    def archive_path(path: str) -> None:
        if not (old_dir / path).exists():
            (table / path).move_to(old_dir / path)

    def add_path(path: str) -> None:
        if (new_dir / path).exists():
            (new_dir / path).move_to(table / path)

    to_archive = manifest["retire"]
    to_add = manifest["add"]
    phases = (
        (archive_path, to_archive[:1]),
        (archive_path, to_archive[1:]),
        (add_path, to_add[:-1]),
        (add_path, to_add[-1:]),
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        for move, paths in phases:
            list(pool.map(move, paths))
    pending_dir.move_to(table / manifest["receipt"])


def _commit(
    table: Location,
    change_dir: Location,
    paths_to_archive: list[str],
    paths_to_add: list[str],
    commit_record_path: str,
) -> None:
    marker = [SUCCESS_MARKER]
    manifest = {
        "retire": (
            marker + paths_to_archive if table.is_complete() else paths_to_archive
        ),
        "add": paths_to_add + marker,
        "receipt": commit_record_path,
    }
    (change_dir / "moves.json").write_text(json.dumps(manifest))
    change_dir.move_to(table / PENDING_DIR)


def _partition_values(layout: TableLayout) -> list[Column]:
    values = map(layout.folder_value, layout.partition_by)
    return [F.coalesce(value.cast("string"), F.lit("")) for value in values]


def _list_partition_dirs(table: Location, layout: TableLayout) -> list[str]:
    """List the leaf partition directories, relative to the table root."""
    partition_dirs = [""]
    for column in layout.partition_by:
        partition_dirs = [
            f"{parent}{name}/"
            for parent in partition_dirs
            for name in (table / parent).folders()
            if name.startswith(f"{column}=")
        ]
    return [partition_dir.removesuffix("/") for partition_dir in partition_dirs]


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/"))
    return tuple("" if value == NULL_PARTITION_VALUE else value for value in values)


def _partition_prefixes(partition: Partition) -> list[Partition]:
    return [partition[:length] for length in range(1, len(partition) + 1)]
