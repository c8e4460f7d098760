"""Check that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators import skew
from shelfscope.operators.skew import (
    balanced_join,
    explode_range,
    join_and_expand_copies,
    lookup_join,
    pair_join,
    selective_join,
)
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import fits_broadcast
from tests.support import plan_of, rows, settings, table

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def sides(spark) -> tuple[DataFrame, DataFrame]:
    keys = ["hot"] * 40 + [None] * 20 + ["", "a", "b", "rare", "only left"]
    fact_rows = [(key, i % 5) for i, key in enumerate(keys)]
    dim_rows = [
        ("hot", "x"),
        ("hot", "x"),
        ("", "y"),
        ("a", None),
        (None, "z"),
        ("only right", "z"),
    ]
    dim_rows += [("rare", str(i)) for i in range(30)]
    return table(spark, "key string, n int", fact_rows), table(
        spark, "key string, s string", dim_rows
    )


def max_partition_share(df: DataFrame) -> float:
    counts = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(sides, any_size, how):
    fact_df, dim_df = sides
    expected = fact_df.join(dim_df, "key", how)
    assert rows(balanced_join(fact_df, dim_df, ["key"], how)) == rows(expected)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
@pytest.mark.parametrize("bitmap_words", [1, 2, 2**21])
def test_selective_join_matches_plain_join(
    sides, as_large_data, monkeypatch, how, bitmap_words
):
    monkeypatch.setattr(skew, "BITMAP_WORDS", bitmap_words)
    fact_df, dim_df = sides
    fact_df = fact_df.union(
        fact_df.sparkSession.range(500).selectExpr("string(id)", "0")
    )
    expected = fact_df.join(dim_df, "key", how)
    assert rows(selective_join(fact_df, dim_df, ["key"], how)) == rows(expected)


def test_selective_join_matches_int_and_bigint_keys(spark, as_large_data):
    fact_df = table(spark, "key int", [(7,)] * 30 + [(8,)])
    dim_df = table(spark, "key bigint", [(7,), (2**40,)] + [(8,)] * 30)
    assert rows(selective_join(fact_df, dim_df, ["key"])) == [(7,)] * 30 + [(8,)] * 30


def test_pair_join_matches_plain_join(sides, any_size):
    left = sides[0]
    right = sides[0].withColumnRenamed("n", "m")
    assert rows(pair_join(left, right, ["key"])) == rows(left.join(right, "key"))


def test_balanced_join_is_correct_when_hot_keys_exceed_limit(
    sides, as_large_data, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    fact_df, dim_df = sides
    expected = fact_df.join(dim_df, "key", "left")
    assert rows(balanced_join(fact_df, dim_df, ["key"], "left")) == rows(expected)


def test_balanced_join_rejects_outer_joins_unsafe_for_salting(sides, as_large_data):
    with pytest.raises(ValueError, match="full"):
        balanced_join(*sides, ["key"], "full")


def test_hot_key_is_distributed_across_partitions(spark):
    fact_df = spark.range(600_000).withColumn(
        "key", F.greatest(F.col("id") - 550_000, F.lit(0))
    )
    dim_df = spark.range(50_000).toDF("key")
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert max_partition_share(fact_df.join(dim_df, "key")) > 0.9
        assert max_partition_share(balanced_join(fact_df, dim_df, ["key"])) < 0.4
        assert max_partition_share(balanced_join(dim_df, fact_df, ["key"])) < 0.4


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates = spark.range(0, 2_000_000, 1, 32).select(F.lit(0).alias("key"))
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined = balanced_join(
            materialize(duplicates), spark.range(10).toDF("key"), ["key"]
        )
        assert max_partition_share(joined) < 0.6


def test_lookup_join_broadcasts_based_on_actual_filtered_size(spark):
    full_df = materialize(spark.range(200_000).toDF("key"))
    filtered_df = full_df.filter("key < 10")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert not fits_broadcast(filtered_df)
        assert "BroadcastHashJoin" in plan_of(
            lookup_join(full_df, filtered_df, ["key"])
        )
        assert "Broadcast" not in plan_of(lookup_join(full_df, full_df, ["key"]))


def test_expanded_copies_are_distributed_across_partitions(spark):
    fact_df = table(spark, "key string", [("a",), ("b",), ("c",)])
    copy_counts = table(spark, "key string, copies bigint", [("a", 100_001), ("b", 1)])
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined = join_and_expand_copies(fact_df, copy_counts, ["key"])
        assert rows(joined.groupBy("key").count()) == [("a", 100_001), ("b", 1)]
        assert max_partition_share(joined) < 0.4


def test_explode_range_distributes_duplicates_across_partitions(spark):
    duplicates = spark.range(0, 3_200, 1, 32).select(F.lit("same").alias("key"))
    assert max_partition_share(explode_range(duplicates, F.lit(2), "number")) < 0.4


@pytest.mark.parametrize("last", [1, 1_000, 1_001, 2_500])
def test_explode_range_emits_each_number_once(spark, last):
    numbers = rows(explode_range(spark.range(1), F.lit(last), "number"), "number")
    assert numbers == [(number,) for number in range(1, last + 1)]
