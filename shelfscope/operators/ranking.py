"""Top-N selection, ranking and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.skew import lookup_join
from shelfscope.sources.scratch import materialize

_RANGES_PER_DOUBLING = 64


def ranking_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order of `metric` descending, then `tie_breakers` ascending, all nulls last."""
    return [
        F.desc_nulls_last(metric),
        *(F.asc_nulls_last(column) for column in tie_breakers),
    ]


def top_k(df: DataFrame, sort_order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows in `sort_order`. Each task emits only its local top `k`."""
    return df.orderBy(*sort_order).limit(k)


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], sort_order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    For `n` up to 1,000, Spark limits each group to `n` rows per partition before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*sort_order)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(
    df: DataFrame, sort_order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number. Each task sorts and numbers one range partition."""
    sorted_df = materialize(
        df.orderBy(*sort_order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Only one row per partition is collected to the driver.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    numbered_df = sorted_df.withColumn(
        output_column, F.col("_serial") + F.get(F.lit(offsets), "_range")
    )
    return numbered_df.drop("_range", "_serial")


def with_rank(
    df: DataFrame, group_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Add `place`, the rank within each group by `count_column` descending, with gaps after ties.

    Only the distinct counts are ranked, and counts that add up to N have at most about
    sqrt(2N) distinct values. `df` is read twice.
    """
    tie_counts = df.groupBy(*group_columns, count_column).agg(
        F.count("*").alias("_tied")
    )
    rank_window = Window.partitionBy(*group_columns).orderBy(F.desc(count_column))
    rank = F.sum("_tied").over(rank_window) - F.col("_tied") + 1
    ranks = tie_counts.select(*group_columns, count_column, rank.alias("place"))
    return lookup_join(df, ranks, [*group_columns, count_column], "left")


def with_cumulative_weight(
    histogram: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str,
) -> DataFrame:
    """Add `below`, the group's cumulative weight at smaller values, and `total`, its total weight.

    `histogram` must have one row per group and positive value, and is read twice. Values are split
    into buckets about 1% wide that are summed separately; only bucket totals are combined per group.
    """
    bucketed = histogram.withColumn(
        "_range", F.floor(F.log2(value_column) * _RANGES_PER_DOUBLING)
    )
    group_window = Window.partitionBy(*group_columns)
    offsets = (
        bucketed.groupBy(*group_columns, "_range")
        .agg(F.sum(weight_column).alias(weight_column))
        .select(
            *group_columns,
            "_range",
            (
                F.sum(weight_column).over(group_window.orderBy("_range"))
                - F.col(weight_column)
            ).alias("below"),
            F.sum(weight_column).over(group_window).alias("total"),
        )
    )
    bucket_running_total = F.sum(weight_column).over(
        Window.partitionBy(*group_columns, "_range").orderBy(value_column)
    )
    return (
        lookup_join(bucketed, offsets, [*group_columns, "_range"])
        .withColumn(
            "below", F.col("below") + bucket_running_total - F.col(weight_column)
        )
        .drop("_range")
    )
