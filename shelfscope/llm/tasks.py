"""Running numpy code in Spark tasks with bounded memory, and cleaning up after multi-step jobs."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfscope.llm.arrays import run_bounds
from shelfscope.schemas import quoted
from shelfscope.sources.files import Location, unique_name
from shelfscope.sources.scratch import scratch_path, scratch_scope, shared_folder

# Texts are worked on in chunks of about this size, whose arrays fit the processor's caches.
CHUNK_BYTES = 1 << 19
# Each batch on its way to Python exists several times outside the JVM's heap, in buffers that stay.
BATCH_BYTES = 2 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE_SUFFIX = f"-{_PACKAGE.name}.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUMS_PER_TASK = 64

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def sanitize_text(column: Column | str) -> Column:
    """The text as every operator reads it: null is empty, and broken UTF-8 is replaced."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """A hash of `doc_id` and `text`, which tells documents apart even if ids are null or reused."""
    return F.xxhash64("doc_id", sanitize_text("text"))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, unless it came as an archive."""
    context = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        name.endswith(_ARCHIVE_SUFFIX) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    target = (
        Location.of(spark, shared_folder(spark)) / f"{unique_name()}{_ARCHIVE_SUFFIX}"
    )
    target.write_bytes(content.getvalue())
    context.addPyFile(str(target))


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive slices of whole strings, each with at most `size` bytes plus its last string."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    return [
        slice(*ends)
        for ends in pairwise(run_bounds((lengths.cumsum() - lengths) // size))
    ]


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that applies `compute` to chunks of whole texts. For small results."""
    _prepare_workers(spark)

    @F.arrow_udf(result_type)
    def by_chunks(texts: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            return pa.concat_arrays(
                [compute(texts[rows]) for rows in chunk_slices(texts)]
            )

    return lambda column: by_chunks(sanitize_text(column))


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` with code from this package."""
    _prepare_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from compute(batches)

    return df.mapInArrow(run, schema)


def convert_column(
    df: DataFrame,
    name: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace a text or binary column (null: empty) by the `fields` that `compute` makes of it.

    Each chunk's results leave the task at once, so they may be large. Other columns pass through,
    but for those named like one of the `fields`.
    """
    results = DataType.fromDDL(fields)
    others = df.drop(name, *results.names).schema
    schema = StructType([*others, *results])
    is_binary = df.select(name).dtypes[0][1] == "binary"
    source = F.coalesce(name, F.lit(b"")) if is_binary else sanitize_text(name)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch.columns[-1], chunk_bytes):
                *carried, values = batch[rows].columns
                yield pa.record_batch([*carried, *compute(values)], names=schema.names)

    # Spark cannot hand over columns with dots in their names.
    columns = [*map(quoted, others.names), source]
    return map_batches(
        df.select(columns).toDF(*map(str, range(len(columns)))), convert, schema
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches whose equal `key`s are adjacent, cut anew so that no group spans two of them."""
    open_group = []
    for batch in batches:
        batch = pa.concat_batches([*open_group, batch])
        last = run_bounds(batch[key].to_numpy())[-2]
        if last:
            yield batch[:last]
        open_group = [batch[last:]]
    yield from open_group


def tree_sum(
    df: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """The sum over all batches of a vector of `size` doubles, added up in a tree of tasks."""

    def per_task(
        rows: DataFrame, vector: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"sum": [sum(map(vector, batches), np.zeros(size)).tobytes()]}
            )

        return map_batches(rows, total, "sum binary")

    def add_up(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(map(np.frombuffer, sums["sum"].to_pylist()), np.zeros(size))

    sums, tasks = per_task(df, compute), df.rdd.getNumPartitions()
    while tasks > _SUMS_PER_TASK:
        tasks = -(-tasks // _SUMS_PER_TASK)
        sums = per_task(sums.repartition(tasks), add_up)
    return add_up(sums.toArrow())


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job of many steps at once, and keep only its result, in the shared folder.

    Each step ends in a table there, so its shuffle files can go as soon as it is done.
    """

    @wraps(job)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(spark, job.__name__.strip("_"))
        with scratch_scope(spark), _shuffle_cleanup(spark):
            result = job(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def _prepare_workers(spark: SparkSession) -> None:
    """Send them this package, and bound their batches unless the session has a bound of its own.

    Results are computed only when they are read, so the setting has to stay.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Workers outlive their tasks, and Arrow and glibc would keep what they have freed."""
    yield
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
