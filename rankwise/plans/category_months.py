"""Category figures kept by month, so that a new month is added without reading the old ones.

Counts of distinct products don't add up over months. Each month therefore keeps bitmaps of
its products, which merge exactly. Products are numbered once, when they are first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import number_rows
from rankwise.session import scratch_path
from rankwise.sources.sinks import month_column, written

NUMBERS = "asin string, number long"
SUMMARIES = ("category string, bucket long, products binary, ranks long, rank_sum long, prices long, "
             "price_sum decimal(38,2), month date")


def _numbers(listed: DataFrame, root: str) -> DataFrame:
    """The number of each product seen so far, those of ``listed`` included; the newcomers' numbers are appended.

    Newcomers are numbered by category, so that a category's products share few bitmaps.
    """
    spark, path = listed.sparkSession, f"{root.rstrip('/')}/product_numbers"
    new = listed.where("asin is not null").groupBy("asin").agg(F.min("category").alias("category"))
    last = 0
    if written(spark, path):
        known = spark.read.schema(NUMBERS).parquet(path)
        last = known.agg(F.max("number")).first()[0] or 0
        new = new.join(known, "asin", "left_anti")
    numbered = number_rows(new, [F.col("category"), F.col("asin")], "place")
    numbered.select("asin", (F.col("place") + last).alias("number")).write.mode("append").parquet(path)
    return spark.read.schema(NUMBERS).parquet(path)


def summarise_months(history: DataFrame, root: str) -> None:
    """Summarise the months of ``history`` under ``root``, replacing earlier summaries of the same months.

    ``history`` must hold all snapshots of each month that it touches, and may leave out all other
    months. Snapshots without a time belong to no month. One writer is assumed; repeating a run changes nothing.
    """
    spark = history.sparkSession
    path = scratch_path(spark, "product-months")
    (history.where("scraped_at is not null").groupBy(month_column("scraped_at").alias("month"), "category", "asin")
     .agg(F.count("rank_position").alias("ranks"), F.sum("rank_position").alias("rank_sum"),
          F.count("price_on_date").alias("prices"), F.sum("price_on_date").alias("price_sum")).write.parquet(path))
    listed = spark.read.parquet(path)
    sums = [F.sum(c).alias(c) for c in ("ranks", "rank_sum", "prices", "price_sum")]
    (listed.join(_numbers(listed, root), "asin", "left")
     .groupBy("month", "category", F.bitmap_bucket_number("number").alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("products"), *sums)
     .withColumn("price_sum", F.col("price_sum").cast("decimal(38,2)"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(f"{root.rstrip('/')}/category_months"))


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(f"{root.rstrip('/')}/category_months")


def _means() -> list[F.Column]:
    """Mean rank and price of summed summaries; NULL where there is nothing to average."""
    return [F.try_divide(F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}s")).alias(f"avg_{c}") for c in ("rank", "price")]


def metrics_of_months(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per category: distinct products, mean rank and mean same-day price from month ``first`` to ``last`` (default: all)."""
    chosen = _summaries(spark, root)
    if first:
        chosen = chosen.where(F.col("month") >= F.trunc(F.lit(first).cast("date"), "month"))
    if last:
        chosen = chosen.where(F.col("month") <= F.trunc(F.lit(last).cast("date"), "month"))
    merged = (chosen.groupBy("category", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("products")).alias("products"),
                   *[F.sum(c).alias(c) for c in ("ranks", "rank_sum", "prices", "price_sum")]))
    return merged.groupBy("category").agg(F.sum("products").alias("products"), *_means())


def category_months(spark: SparkSession, root: str) -> DataFrame:
    """Per category and month: products listed, those never listed there before, all so far, mean rank and price."""
    months = Window.partitionBy("category", "bucket").orderBy("month")
    so_far = F.bitmap_count(F.bitmap_or_agg("products").over(months))
    counted = (_summaries(spark, root).withColumn("so_far", so_far)
               .withColumn("new", F.col("so_far") - F.lag("so_far", 1, 0).over(months)))
    return (counted.groupBy("category", "month")
            .agg(F.sum(F.bitmap_count("products")).alias("products"), F.sum("new").alias("new_products"), *_means())
            .withColumn("products_to_date", F.sum("new_products").over(Window.partitionBy("category").orderBy("month")))
            .select("category", "month", "products", "new_products", "products_to_date", "avg_rank", "avg_price"))


CATEGORY_MONTHS_SQL = """
WITH listed AS (SELECT *, date_trunc('month', scraped_at)::DATE AS month FROM rank_history WHERE scraped_at IS NOT NULL),
marked AS (SELECT *, min(month) OVER (PARTITION BY category, asin) AS first_month FROM listed),
monthly AS (SELECT category, month, COUNT(DISTINCT asin) AS products,
                   COUNT(DISTINCT CASE WHEN first_month = month THEN asin END) AS new_products,
                   AVG(rank_position)::DOUBLE AS avg_rank, AVG(price_on_date)::DOUBLE AS avg_price
            FROM marked GROUP BY category, month)
SELECT category, month, products, new_products,
       SUM(new_products) OVER (PARTITION BY category ORDER BY month)::BIGINT AS products_to_date, avg_rank, avg_price
FROM monthly
"""
