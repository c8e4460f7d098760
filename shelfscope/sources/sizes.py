"""Table size estimates, which Spark derives from file sizes without running a job."""

from pyspark.sql import DataFrame

from shelfscope.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes.

    The estimate ignores filters, grouping and `explode`, and overestimates joins.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Return `df` if it is small enough to broadcast, else materialize it for accurate stats."""
    return df if fits_broadcast(df) else materialize(df)
