"""The deduplicated review table maintained from a stream of review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import arrival, newest
from rankwise.schemas import DDL, REVIEW_COLUMNS
from rankwise.streaming.changes import changes, keep_current

SCHEMA = f"asin STRING, review_id STRING, first STRUCT<{DDL['reviews']}>, copies BIGINT"


class ReviewStream:
    """First copy of each (asin, review_id) wins; copies with an impossible rating never do.

    The winner is the least by arrival, so the table does not depend on how rows
    are split into micro-batches or in which order files arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(self, reviews: DataFrame) -> None:
        valid = F.col("rating").isNull() | F.col("rating").between(1, 5)
        first = F.min_by(F.struct(*REVIEW_COLUMNS, "seq"), F.when(valid, arrival()))
        keep_current(reviews.groupBy("asin", "review_id").agg(first.alias("first"), F.count("*").alias("copies")), self.root)

    def result(self) -> DataFrame:
        rows = newest(changes(self.spark, self.root, SCHEMA), ["asin", "review_id"])
        return rows.where("first is not null").select("first.*").select(*REVIEW_COLUMNS)

    def counts(self) -> DataFrame:
        """Per micro-batch: rows that were new reviews, and rows skipped."""
        before = Window.partitionBy("asin", "review_id").orderBy("batch")
        known, copies = (F.lag(c).over(before) for c in (F.col("first").isNotNull(), F.col("copies")))
        new = F.col("first").isNotNull() & ~F.coalesce(known, F.lit(False))
        rows = changes(self.spark, self.root, SCHEMA).select("batch", new.cast("long").alias("new"), (F.col("copies") - F.coalesce(copies, F.lit(0))).alias("rows"))
        return rows.groupBy(F.col("batch").alias("batch_id")).agg(F.sum("new").alias("new_reviews"), (F.sum("rows") - F.sum("new")).alias("skipped_reviews"))
