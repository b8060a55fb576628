"""Writes of the warehouse.

Rank and price history are kept by month. A load replaces only the months that it
touches: it writes them whole, with its own rows in place of the old ones, by dynamic partition overwrite.
:func:`loaded_months` reads a table back: replaced months from the loads' folder, all others
from the stored table. Dimension rows go into one folder per load, the newest winning by
key (:func:`loaded_rows`); raw rows and reports also have a folder per load.
Repeating a load replaces its own output, so it changes nothing. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from rankwise.functions.ordering import newest
from rankwise.schemas import DDL


def batch_id_of(as_of: dt.datetime | str) -> str:
    """A sortable directory name for the load at ``as_of``."""
    text = str(as_of).replace("-", "").replace(":", "").replace(" ", "T")
    return f"batch={text}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: str,
                partition_by: list[str] | None = None) -> str:
    """Write one batch of ``table`` to ``root/table/batch_id``, replacing a
    previous attempt of the same batch."""
    path = f"{root.rstrip('/')}/{table}/{batch_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def month_column(date_col: str) -> F.Column:
    return F.trunc(F.col(date_col), "month")


def append_listings(rows: DataFrame, root: str, as_of: dt.datetime | str) -> str | None:
    """Land one listing run's rows by month of ``scraped_at``; an empty
    batch removes the rows of an earlier attempt."""
    return write_batch(rows.withColumn("month", month_column("scraped_at")), root, "best_sellers",
                       batch_id_of(as_of), ["month"])


def append_details(rows: DataFrame, root: str, as_of: dt.datetime | str) -> str:
    """Land one detail run's rows (one per saved visit) by month, as :func:`append_listings`.

    Files are sorted by ``asin`` and hold a Bloom filter of it, so that :func:`details_of` reads
    only the row groups that have a wanted product.
    """
    path = f"{root.rstrip('/')}/product_details/{batch_id_of(as_of)}"
    (rows.withColumn("month", month_column("loaded_at")).sortWithinPartitions("month", "asin").write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#asin", "true").partitionBy("month").parquet(path))
    return path


def details_of(spark: SparkSession, root: str, asins: Sequence[str]) -> DataFrame:
    """The landed detail rows of a few products. Codes are looked up one by one, since
    the Parquet reader consults its Bloom filters only for equality."""
    rows = spark.read.schema(DDL["product_details"]).parquet(f"{root.rstrip('/')}/product_details/*")
    return rows.where(reduce(or_, [F.col("asin") == a for a in asins], F.lit(False)))


def write_price_history_by_month(prices: DataFrame, path: str) -> str:
    """Store the price history partitioned by month of ``price_date``."""
    prices.withColumn("month", month_column("price_date")).write.mode("overwrite") \
        .partitionBy("month").parquet(path)
    return path


def read_price_history_range(spark: SparkSession, path: str, start: dt.date | str,
                             end: dt.date | str) -> DataFrame:
    """Read back ``start <= price_date <= end``. The predicate on ``month``
    prunes partitions, so only months overlapping the range are listed and
    read; the one on ``price_date`` is pushed into the Parquet scan."""
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    df = (spark.read.schema("asin STRING, price_date DATE, price DECIMAL(10,2), source STRING, "
                            "inserted_at TIMESTAMP_NTZ, month DATE").parquet(path))
    return df.where((F.col("month") >= F.trunc(lo, "month")) & (F.col("month") <= F.trunc(hi, "month"))
                    & F.col("price_date").between(lo, hi))


def written(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def loaded_months(stored: DataFrame, root: str, table: str, date_col: str) -> DataFrame:
    """``stored`` after the loads under ``root``: the months that they replaced, and its own rows of the others."""
    path = f"{root.rstrip('/')}/{table}"
    if not written(stored.sparkSession, path):
        return stored
    replaced = stored.sparkSession.read.schema(StructType([*stored.schema, StructField("month", DateType())])).parquet(path)
    # One row per month, however large the table is.
    months = F.broadcast(replaced.select(F.col("month").alias("replaced")).distinct())
    kept = stored.join(months, month_column(date_col).eqNullSafe(F.col("replaced")), "left_anti")
    return kept.unionByName(replaced.drop("month"))


def replace_months(changes: DataFrame, stored: DataFrame, root: str, table: str, keys: list[str], date_col: str) -> str:
    """Lay ``changes`` over ``stored`` and the earlier loads under ``root``, writing only the months they fall in.

    Rows with the same ``keys`` as a changed one give way to it. ``changes`` is read several times, so it should be stored.
    """
    path = f"{root.rstrip('/')}/{table}"
    months = F.broadcast(changes.select(month_column(date_col).alias("touched")).distinct())
    new = changes.select(*[F.col(k).alias(f"new_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys])
    kept = (loaded_months(stored, root, table, date_col)
            .join(months, month_column(date_col).eqNullSafe(F.col("touched")), "left_semi").join(new, same, "left_anti"))
    (kept.unionByName(changes.select(*stored.columns)).withColumn("month", month_column(date_col))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return path


def loaded_rows(stored: DataFrame, root: str, table: str, keys: list[str], before: str | None = None) -> DataFrame:
    """``stored`` after the loads under ``root``, each key with its rows from the newest load that has it.

    ``before`` leaves out that load and later ones: what a load finds when it is repeated.
    """
    path = f"{root.rstrip('/')}/{table}"
    if not written(stored.sparkSession, path):
        return stored
    loads = stored.sparkSession.read.schema(StructType([*stored.schema, StructField("batch", StringType())])).parquet(path)
    if before:
        loads = loads.where(F.col("batch") < before.removeprefix("batch="))
    return newest(stored.withColumn("batch", F.lit("")).unionByName(loads), keys)


PRICE_HISTORY_RANGE_SQL = """
SELECT asin, price_date, price, source, inserted_at, date_trunc('month', price_date)::DATE AS month
FROM price_history WHERE price_date BETWEEN DATE '2025-12-15' AND DATE '2026-01-31'
"""
