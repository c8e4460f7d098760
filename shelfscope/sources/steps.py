"""Persistent state for jobs that run in numbered steps, such as streaming micro-batches.

A step is a directory of Parquet tables, committed by one rename, so the tables stay consistent.
A table is either a snapshot, which each step rewrites in full, or a ledger: a changelog to which
each step appends rows with a signed `weight`, positive for inserts and negative for retractions.

Ledgers use tiered compaction: every 8th step compacts the last 8, every 64th the last 64, and so
on, always excluding the first step. A row is thus rewritten a logarithmic number of times, and a
read opens a logarithmic number of directories.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.files import Location
from shelfscope.sources.keyed import KEY_HASH_COLUMN, look_up, write_keyed

STEPS_PER_FOLD = 8


def with_weight(rows: DataFrame, weight: int) -> DataFrame:
    """Add the ledger `weight` column: 1 for inserts, -1 for retractions."""
    return rows.withColumn("weight", F.lit(weight).cast("bigint"))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum `weight` over otherwise identical rows and drop those that net to zero."""
    columns = [name for name in changes.columns if name != "weight"]
    net_changes = changes.groupBy(*columns).agg(F.sum("weight").alias("weight"))
    return net_changes.filter(F.col("weight") != 0)


class StepStore:
    """A state store that holds the committed steps under a path.

    Steps that neither of the last two depends on are deleted if this run wrote them, as tracked in
    `own_steps`. Those from earlier runs are moved aside for manual cleanup.
    """

    def __init__(
        self, spark: SparkSession, path: str, own_steps: set[int] | None = None
    ):
        self._spark = spark
        self._root = Location.of(spark, path)
        self._own_steps = set() if own_steps is None else own_steps

    def next_step(self) -> int:
        """Return the next step ID, or 0 for a new store."""
        return max(self._steps(), default=-1) + 1

    def snapshot(self, name: str) -> DataFrame:
        """Read a snapshot table as of the last committed step."""
        return self.read(name, [self._last_step()])

    def ledger(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the weighted changes that sum to the table as of the last committed step.

        If `keys` is given, rows with other keys may be pruned, but this is not guaranteed.
        """
        rows = self.read(name, _ledger_steps(self._last_step()))
        return rows.drop(KEY_HASH_COLUMN) if keys is None else look_up(rows, keys)

    def read(self, name: str, step_ids: Iterable[int]) -> DataFrame:
        """Read the rows that the given steps wrote to a table."""
        return self._spark.read.parquet(
            *(str(self._folder(step_id) / name) for step_id in step_ids)
        )

    @contextmanager
    def step(self) -> Iterator[Step]:
        """Stage the next step and commit it if the block exits without an error."""
        step_id = self.next_step()
        with self._root.staging() as staging_dir:
            yield Step(self, step_id, staging_dir / "step")
            (staging_dir / "step").move_to(self._folder(step_id))
        self._own_steps.add(step_id)
        for stale_id in self._steps().difference(
            _ledger_steps(step_id), _ledger_steps(step_id - 1)
        ):
            if stale_id in self._own_steps:
                self._own_steps.remove(stale_id)
                self._folder(stale_id).discard()
            else:
                self._folder(stale_id).set_aside()

    def _steps(self) -> set[int]:
        names = (name for name in self._root.folders() if name.startswith("step-"))
        return {int(name.removeprefix("step-")) for name in names}

    def _last_step(self) -> int:
        next_step_id = self.next_step()
        if next_step_id == 0:
            raise FileNotFoundError(f"nothing has been stored at {self._root}")
        return next_step_id - 1

    def _folder(self, step_id: int) -> Location:
        return self._root / f"step-{step_id:010d}"


class Step:
    """An uncommitted step. It must write every table in the store."""

    def __init__(self, store: StepStore, step_id: int, folder: Location):
        self._store, self._folder = store, folder
        self.is_first = step_id == 0
        self._folded = _ledger_steps(step_id - 1) - _ledger_steps(step_id)

    def write_snapshot(self, name: str, rows: DataFrame) -> None:
        """Write a full snapshot of a table."""
        rows.write.parquet(str(self._folder / name))

    def add_to_ledger(
        self, name: str, changes: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Append weighted changes for lookup by `key`, and return them as read from storage."""
        path = str(self._folder / (f"{name}-changes" if self._folded else name))
        write_keyed(changes, key, path)
        stored = changes.sparkSession.read.schema(changes.schema).parquet(path)
        if self._folded:
            compacted = consolidate_changes(
                self._store.read(name, self._folded)
                .drop(KEY_HASH_COLUMN)
                .unionByName(stored)
            )
            write_keyed(compacted, key, str(self._folder / name))
        return stored


def _ledger_steps(last_id: int) -> set[int]:
    """Return a ledger's step IDs: `last_id` with successive trailing base-8 digits zeroed."""
    tier_sizes = (STEPS_PER_FOLD**tier for tier in range(last_id.bit_length() + 1))
    return {last_id - last_id % size for size in tier_sizes if last_id >= 0}
