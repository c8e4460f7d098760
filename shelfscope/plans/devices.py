"""Device products and per-family device reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import families
from shelfscope.plans.dataset import Dataset


def device_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices with their families, to expose gaps and overlaps in the title rules."""
    return families.device_products(Dataset(spark, data_dir).products)


def _device_family_reviews(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    family_devices = data.devices.filter(F.col("family") == family)
    return families.family_reviews(data.reviews, family_devices).drop("family")


def device_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of smart speakers."""
    return _device_family_reviews(spark, data_dir, "echo")


def device_fire_tv_stick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of streaming sticks."""
    return _device_family_reviews(spark, data_dir, "fire_tv_stick")


def device_fire_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of streaming devices, excluding sticks."""
    return _device_family_reviews(spark, data_dir, "fire_tv")


def device_fire_tablets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of tablets."""
    return _device_family_reviews(spark, data_dir, "fire_tablets")


def device_security_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of security cameras."""
    return _device_family_reviews(spark, data_dir, "security_cameras")


def device_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of portable speakers."""
    return _device_family_reviews(spark, data_dir, "tap")


def device_kindle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of e-readers."""
    return _device_family_reviews(spark, data_dir, "kindle")
