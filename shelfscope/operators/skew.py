"""Skew-resistant joins and row expansions.

Adaptive query execution splits a skewed join only in some plan shapes, so hot keys are salted here.
Salting affects only partitioning and never changes the result.
A table is broadcast only after its size has been checked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import single_bit_mask
from shelfscope.schemas import quoted
from shelfscope.sources.scratch import materialize_with_metric
from shelfscope.sources.sizes import (
    estimated_bytes,
    fits_broadcast,
    materialize_unless_small,
)

ROWS_PER_SALT_SETTING = "spark.shelfscope.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000

# Caps the number of salted keys. An omitted key has under 1/10,000 of the rows and joins unsalted.
MAX_HOT_KEYS = 10_000

# Caps the bitmap of key hashes at 32 MB. More keys per word would give too many false positives.
BITMAP_WORDS = 2**21
_KEYS_PER_WORD = 32

_SAMPLED_ROWS_PER_SALT = 20
_PAIRED_ROWS_PER_SALT = 1_000
_NUMBERS_PER_CHUNK = 1_000
_BUSY_TASK_BYTES = 256 * 1024

# Values of these types are deterministic across task retries; sums of doubles may not be.
_HASH_STABLE_TYPES = ("string", "int", "bigint", "date")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Run `balanced_join` with a filtered or grouped `table`, whose size may be overestimated."""
    return balanced_join(facts, materialize_unless_small(table), on, how, unique)


def balanced_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    unique: bool = False,
) -> DataFrame:
    """Join `facts` with a smaller `table`: `inner`, `left`, `left_semi` or `left_anti`.

    A table within the broadcast threshold is broadcast, so the facts are never shuffled. Otherwise
    both sides are shuffled, salting the hot keys of the facts, or of both sides in an inner join.
    Hot key detection scans the facts again, so pass facts that are expensive to compute through
    `materialize_unless_small`. Detection is skipped for a table whose join key is `unique`.
    """
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), list(on), how)
    if unique or how != "inner":
        return SaltedFacts(facts, on).join(table, how)
    facts, table, salt_columns = _grid_salt(facts, table, on)
    return facts.join(table.hint("merge"), [*on, *salt_columns]).drop(*salt_columns)


def selective_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `left_semi` `balanced_join` in which most facts have no match.

    If the table is too large to broadcast, `prefilter_by_keys` prunes the facts before the shuffle.
    """
    if not fits_broadcast(table):
        facts = prefilter_by_keys(facts, table, on)
    return balanced_join(facts, table, on, how)


def prefilter_by_keys(
    facts: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter facts to the keys in `table` without a shuffle, usually with few false positives."""
    return split_by_key_bitmap(facts, table, on)[0]


def split_by_key_bitmap(
    facts: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into those that may have a match in `table` and those that cannot.

    Uses a bitmap of the table's key hashes. If it would be too dense, all facts are returned as
    possible matches.
    """
    if table.count() > BITMAP_WORDS * _KEYS_PER_WORD:
        return facts, facts.limit(0)
    fingerprint = _fingerprint(facts, on)
    word_index = F.pmod(F.shiftright(fingerprint, 6), BITMAP_WORDS)
    bit_mask = single_bit_mask(F.pmod(fingerprint, 64))
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    candidates, unmatched = (
        facts.join(F.broadcast(bitmap), is_set, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def pair_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    The work per key is the product of its row counts on each side, so the salting threshold is
    much lower.
    """
    left, right, salt_columns = _grid_salt(left, right, on, _PAIRED_ROWS_PER_SALT)
    return (
        repartition_wide(left, [*on, *salt_columns])
        .join(right.hint("merge"), [*on, *salt_columns])
        .drop(*salt_columns)
    )


def join_and_expand_copies(
    facts: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join with a deduplicated table, then repeat each row `copies` times.

    Duplicates are expanded only after the join, so they are never broadcast or shuffled.
    """
    if fits_broadcast(table):
        needs_repartition = False
    else:
        table, needs_repartition = materialize_with_metric(
            table, F.max("copies") > _NUMBERS_PER_CHUNK
        )
    joined = selective_join(facts, table, on)
    return explode_range(
        joined, F.col("copies"), "_copy", spread=needs_repartition
    ).drop("copies", "_copy")


def explode_range(
    df: DataFrame, end: Column, name: str, *, spread: bool = True
) -> DataFrame:
    """Repeat each row for the numbers from 1 through `end` (at least 1), stored in column `name`.

    The range is generated in chunks, so no row ever holds all of it in an array. `spread`
    repartitions the chunks of a row across tasks.
    """
    starts = F.sequence(F.lit(1).cast("bigint"), end, F.lit(_NUMBERS_PER_CHUNK))
    chunks = df.withColumn("_start", F.explode(starts))
    if spread:
        chunks = repartition_wide(chunks, [_row_hash(chunks)])
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + _NUMBERS_PER_CHUNK - 1, end)
    )
    return chunks.withColumn(name, F.explode(numbers)).drop("_start")


def repartition_wide(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent AQE coalescing."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(df) // _BUSY_TASK_BYTES
    )
    return df.repartition(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *by
    )


class SaltedFacts:
    """Facts whose hot keys are detected and salted once, for reuse across multiple joins.

    If the facts are expensive to compute, pass a stored `origin` to sample its keys instead.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], origin: DataFrame | None = None
    ):
        self._on = list(on)
        self._hot = HotKeys(facts if origin is None else origin, on)
        self._facts = self._hot.deal(facts, "_salt") if self._hot else facts

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts with `table`: `inner`, `left`, `left_semi` or `left_anti`."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied rows of the table")
        if not self._hot:
            return self._facts.join(table, self._on, how)
        replicated = self._hot.copy(table, "_salt")
        return self._facts.join(replicated, [*self._on, "_salt"], how).drop("_salt")


class HotKeys:
    """The keys with too many rows for one task, and the number of salts each needs.

    Row counts are estimated from a small sample of the key columns. Falsy if no key is hot.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str], rows_per_salt: int | None = None
    ):
        spark = df.sparkSession
        max_rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        self._fingerprint = _fingerprint(df, on)
        hot_keys = self._probe(
            df, min(max_rows_per_salt, rows_per_salt or max_rows_per_salt)
        ).toArrow()
        self._salts = spark.createDataFrame(hot_keys) if hot_keys.num_rows else None

    def __bool__(self) -> bool:
        return self._salts is not None

    def deal(self, df: DataFrame, name: str) -> DataFrame:
        """Assign each row one of its key's salts, stored in column `name`."""
        num_salts = F.col("_salts")
        salt = F.when(num_salts > 1, F.pmod(_row_hash(df), num_salts)).otherwise(0)
        return self._with_salts(df).withColumn(name, salt).drop("_salts")

    def copy(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each hot-key row once per salt. Rows of other keys are not replicated."""
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return self._with_salts(df).withColumn(name, exploded_salts).drop("_salts")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot-key rows and all other rows."""
        annotated = self._with_salts(df)
        is_hot = F.col("_salts") > 1
        return annotated.filter(is_hot).drop("_salts"), annotated.filter(~is_hot).drop(
            "_salts"
        )

    def _probe(self, df: DataFrame, rows_per_salt: int) -> DataFrame:
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        return (
            df.select(self._fingerprint.alias("_hot_key"))
            .sample(fraction=fraction, seed=0)
            .groupBy("_hot_key")
            .agg(
                F.ceil(F.count("*") / (fraction * rows_per_salt))
                .cast("int")
                .alias("_salts")
            )
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"), "_hot_key")
            .limit(MAX_HOT_KEYS)
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        annotated = df.join(
            F.broadcast(self._salts), self._fingerprint == F.col("_hot_key"), "left"
        )
        return annotated.drop("_hot_key").fillna(1, subset="_salts")


def _grid_salt(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys with one grid dimension per side; return both sides and the salt columns."""
    left_hot_keys = HotKeys(left, on, rows_per_salt)
    right_hot_keys = HotKeys(right, on, rows_per_salt)
    salt_columns = []
    if left_hot_keys:
        left = left_hot_keys.deal(left, "_row")
        right = left_hot_keys.copy(right, "_row")
        salt_columns.append("_row")
    if right_hot_keys:
        left = right_hot_keys.copy(left, "_column")
        right = right_hot_keys.deal(right, "_column")
        salt_columns.append("_column")
    return left, right, salt_columns


def _fingerprint(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to its types in `df` so the hash matches on both sides of a join."""
    return F.xxhash64(*(F.col(name).try_cast(df.schema[name].dataType) for name in on))


def _row_hash(df: DataFrame) -> Column:
    """Return a retry-stable row hash that includes the partition id to spread exact duplicates."""
    stable_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in _HASH_STABLE_TYPES
    ]
    return F.hash(F.spark_partition_id(), *stable_columns)
