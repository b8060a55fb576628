"""Listing streams: pages parsed into ranked raw rows as they arrive, and
live data-quality figures of landed listing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.ordering import newest
from rankwise.operators import clean as C
from rankwise.operators import extract as X
from rankwise.streaming.changes import changes, keep_current

ROWS_SCHEMA = ("category STRING, scraped_at TIMESTAMP_NTZ, rank_position INT, asin STRING, product_name STRING, "
               "product_url STRING, loaded_at TIMESTAMP_NTZ")


class ListingPageStream:
    """Arriving pages are parsed once and their cards held per run; every run that
    received a page is ranked again. Once all pages are in, its rows are those of a batch load."""

    def __init__(self, spark: SparkSession, root: str, categories: DataFrame, marketplaces: DataFrame):
        self.spark = spark
        self.root = root
        self.categories = categories
        self.marketplaces = marketplaces

    def run(self, pages: DataFrame) -> None:
        parsed = X.read_listing_pages(pages, self.categories, self.marketplaces)
        runs = parsed.groupBy("category", "scraped_at").agg(F.collect_set(F.struct("page_no", "cards")).alias("pages"))
        keep_current(runs, self.root, self._ranked)

    @staticmethod
    def _ranked(runs: DataFrame) -> DataFrame:
        pages = runs.select("category", "scraped_at", F.inline("pages")).dropDuplicates(["category", "scraped_at", "page_no"])
        ranked = C.assign_ranks(C.filter_valid_listings(X.extract_listing_items(pages)))
        return ranked.select("category", "scraped_at", "rank_position", "asin", F.col("name").alias("product_name"),
                             F.col("url").alias("product_url"), F.localtimestamp().alias("loaded_at"))

    def result(self) -> DataFrame:
        return newest(changes(self.spark, self.root, ROWS_SCHEMA), ["category", "scraped_at"])


RUN = ["category", "scraped_at", "loaded_at"]
COUNTS_SCHEMA = ("category STRING, scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, asin STRING, "
                 "rank_position INT, n BIGINT, missing BIGINT, na BIGINT")


def quality_counts(listings: DataFrame) -> DataFrame:
    """Rows, missing names and ``N/A`` links per run load, product and rank."""
    missing = F.col("product_name").isNull() | (F.regexp_replace("product_name", r"(?U)^\s+|\s+$", "") == "")
    return listings.groupBy(*RUN, "asin", "rank_position").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("missing"),
        F.count_if(F.coalesce(F.col("product_url") == "N/A", F.lit(False))).alias("na"))


def quality_figures(counts: DataFrame) -> DataFrame:
    """Per run load: rows, missing names, ``N/A`` links, repeated products, rank gaps and lateness."""
    return counts.groupBy(*RUN).agg(
        F.sum("n").cast("long").alias("total_rows"), F.sum("missing").cast("long").alias("missing_names"),
        F.sum("na").cast("long").alias("na_urls"),
        (F.sum("n") - F.count_distinct("asin")).cast("long").alias("repeated"),
        (F.max("rank_position") - F.count_distinct("rank_position")).cast("long").alias("rank_gaps"),
    ).withColumn("late", F.to_date("scraped_at") < F.to_date("loaded_at"))


class ListingQualityStream:
    """Quality figures from counts that stay exact across micro-batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(self, listings: DataFrame) -> None:
        keep_current(quality_counts(listings), self.root)

    def result(self) -> DataFrame:
        return quality_figures(newest(changes(self.spark, self.root, COUNTS_SCHEMA), [*RUN, "asin", "rank_position"]))
