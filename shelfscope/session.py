"""Recommended Spark session settings for the jobs. The library itself works with any session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Lets identical stages of an iterative job hit the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "shelfscope") -> SparkSession.Builder:
    """Return a session builder with the recommended settings."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
