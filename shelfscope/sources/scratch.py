"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscope.sources.files import Location, join_path, unique_name

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return context.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    Results must be written or collected inside the block, as they may still read those tables.
    """
    with Location.of(spark, shared_folder(spark)).staging() as scratch_dir:
        token = _scope_folder.set(str(scratch_dir))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or else in the shared directory."""
    return join_path(
        _scope_folder.get() or shared_folder(spark), f"{prefix}-{unique_name()}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate lineage and get accurate size stats."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of `metric` aggregated over all rows."""
    materialized = materialize(df)
    return materialized, materialized.agg(metric).collect()[0][0]
