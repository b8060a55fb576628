"""Arrival order and global numbering.

Raw rows carry ``loaded_at`` (the load batch time) and ``seq`` (position in the
batch); "first" and "last" always mean by that pair, never by physical order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import scratch_path


def arrival(loaded_at: str = "loaded_at", seq: str = "seq") -> Column:
    """Sort key of arrival order."""
    return F.struct(F.col(loaded_at).alias("l"), F.col(seq).alias("s"))


def first_arrival(columns: Sequence[str], loaded_at: str = "loaded_at", seq: str = "seq") -> Column:
    """``min_by`` over arrival order: a partial aggregate, so hot keys are
    combined map-side before the shuffle."""
    return F.min_by(F.struct(*[F.col(c) for c in columns]), arrival(loaded_at, seq))


def last_arrival(columns: Sequence[str], loaded_at: str = "loaded_at", seq: str = "seq") -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in columns]), arrival(loaded_at, seq))


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's rows from the last ``batch`` that has any; NULL keys count like any other value."""
    last = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("last_batch", last).where("batch = last_batch").drop("batch", "last_batch")


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based ``name`` numbering rows in a total ``order``.

    A global ``row_number()`` window sends every row to one task. Instead the
    rows are range-partitioned on the order, numbered inside each partition and
    written to the scratch folder. Written once, their partitions can't change
    any more, and each is shifted by the row counts of those before it. That offset
    table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data. ``order`` must be total (end it with a
    unique key) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rw_pid", F.spark_partition_id())
              .withColumn("_rw_mid", F.monotonically_increasing_id()))
    path = scratch_path(spark, "numbered")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    offsets = (ranged.groupBy("_rw_pid").agg(F.count(F.lit(1)).alias("_rw_n"))
               .withColumn("_rw_offset", F.coalesce(
                   F.sum("_rw_n").over(Window.orderBy("_rw_pid")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_rw_pid", "_rw_offset"))
    local = F.col("_rw_mid") - F.shiftleft(F.col("_rw_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_rw_pid")
            .withColumn(name, (F.col("_rw_offset") + local + 1).cast("long"))
            .drop("_rw_pid", "_rw_mid", "_rw_offset"))
