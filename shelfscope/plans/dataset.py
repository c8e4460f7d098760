"""Access to a dataset folder: one Parquet table per input, named `<table>.parquet`.

Tables already loaded into the `products` and `reviews` subfolders are used instead of cleaning
the raw data.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.cleaning import clean_products, dated_reviews
from shelfscope.operators.families import device_members
from shelfscope.sources.files import Location, join_path
from shelfscope.sources.tables import read_products, read_reviews


@dataclass(frozen=True)
class Dataset:
    """The tables of a dataset folder and the cleaned DataFrames derived from them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, f"{name}.parquet"))

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.table("raw_reviews")

    @cached_property
    def raw_products(self) -> DataFrame:
        return self.table("raw_products")

    @cached_property
    def review_lines(self) -> DataFrame:
        return self.table("review_lines")

    @cached_property
    def product_lines(self) -> DataFrame:
        return self.table("product_lines")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @cached_property
    def reviews(self) -> DataFrame:
        if self._has_loaded("reviews"):
            return read_reviews(self.spark, join_path(self.folder, "reviews"))
        return dated_reviews(self.raw_reviews)

    @cached_property
    def products(self) -> DataFrame:
        if self._has_loaded("products"):
            return read_products(self.spark, join_path(self.folder, "products"))
        return clean_products(self.raw_products)

    @cached_property
    def devices(self) -> DataFrame:
        return device_members(self.products)

    def _has_loaded(self, name: str) -> bool:
        return Location.of(self.spark, join_path(self.folder, name)).exists()
