"""Stream files from a landing directory, and replay stored tables as streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.sources.files import Location
from shelfscope.sources.scratch import scratch_path, scratch_scope

# Caps batch size, and thus the rows a hot key can send to one task. The rest goes in later batches.
MAX_BYTES_PER_BATCH = 16 * 1024**3

StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in `landing_dir` or its subdirectories."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def run_streams(stream: DataFrame, *jobs: StreamJob, every: str | None = None) -> None:
    """Run the jobs until they have processed all available data, or until one of them fails.

    With `every`, such as "5 minutes", they keep polling for new data at that trigger interval.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with scratch_scope(stream.sparkSession), ExitStack() as stack:
        running = []
        for job in jobs:
            running.append(job(stream).trigger(**trigger).start())
            stack.callback(running[-1].stop)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


def replay(df: DataFrame, *jobs: StreamJob, loads: int = 3) -> None:
    """Backfill streaming jobs from a stored table, in `loads` batches with a restart after each.

    Rows are hash-partitioned across the loads, so they arrive in no particular order.
    """
    for stream in _replay_loads(df, loads):
        run_streams(stream, *jobs)


def replay_tables(
    tables: Sequence[DataFrame],
    merge: Callable[..., DataFrame],
    job: StreamJob,
    loads: int = 3,
) -> None:
    """Replay several tables into one job, using `merge` to combine their streams."""
    streams = {}
    for load_streams in zip_longest(*(_replay_loads(df, loads) for df in tables)):
        streams |= {
            i: stream for i, stream in enumerate(load_streams) if stream is not None
        }
        run_streams(merge(*streams.values()), job)


def _replay_loads(df: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Move loads into a new landing directory one at a time, yielding its stream after each."""
    spark = df.sparkSession
    replay_dir = Location.of(spark, scratch_path(spark, "replay"))
    pending_dir = replay_dir / "waiting"
    landing_dir = replay_dir / "landing"
    bucketed = df.withColumn("load", F.pmod(F.xxhash64(*df.columns), loads))
    bucketed.write.partitionBy("load").parquet(str(pending_dir))
    if not pending_dir.folders():
        df.write.parquet(str(pending_dir / "empty"))
    for i, name in enumerate(pending_dir.folders()):
        (pending_dir / name).move_to(landing_dir / f"load-{i}")
        yield read_landing_stream(spark, str(landing_dir), df.schema)
