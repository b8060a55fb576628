"""Typed reads of the warehouse tables stored as Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rankwise.schemas import DDL


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    A declared schema keeps types stable across files and lets Parquet prune
    columns and push filters without a schema-inference pass.
    """
    return spark.read.schema(DDL[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Lazy accessors for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def replaced(self, **tables: DataFrame) -> Warehouse:
        """The same warehouse with other contents for some tables."""
        other = Warehouse(self.spark, self.data_dir)
        vars(other).update(tables)
        return other

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def marketplaces(self) -> DataFrame:
        return self.table("marketplaces")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def best_sellers(self) -> DataFrame:
        return self.table("best_sellers")

    @cached_property
    def product_details(self) -> DataFrame:
        return self.table("product_details")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def price_history(self) -> DataFrame:
        return self.table("price_history")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def rank_history(self) -> DataFrame:
        return self.table("rank_history")

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @cached_property
    def product_pages(self) -> DataFrame:
        return self.table("product_pages")
