"""Exact statistics that stay distributed.

Exact quantiles are computed from a frequency table: values are first counted
per (group, value) with a partial aggregate, and the cumulative counts are then
taken over distinct values only. A group therefore never buffers its raw rows,
only its distinct values (at most 100 ranks, or the distinct prices).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import scratch_path


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, v, c, start, end, n): ``c`` copies of ``v`` at 0-based sorted
    positions ``start`` .. ``end - 1`` out of ``n`` values of the group."""
    freq = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).cast("double").alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = by_group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (freq.withColumn("end", F.sum("c").over(running))
            .withColumn("start", F.col("end") - F.col("c"))
            .withColumn("n", F.sum("c").over(by_group)))


def frequencies_at(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """:func:`value_frequencies` of only the values around the quantiles ``probs``, for groups with very many values.

    The counted values are range-partitioned and written once. The partitions' sizes, one row each,
    tell which of them hold the wanted positions; only their values are numbered, each partition by itself.
    """
    spark = df.sparkSession
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
               .repartitionByRange(*keys, "v").withColumn("part", F.spark_partition_id()))
    path = scratch_path(spark, "value-counts")
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy(*keys, "part").agg(F.sum("c").alias("size")).select(
        *keys, "part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(group).alias("n"))
    positions = [f(F.lit(p) * (F.col("n") - 1)) for p in probs for f in (F.floor, F.ceil)]
    holds = reduce(or_, [(F.col("before") <= at) & (at < F.col("before") + F.col("size")) for at in positions])
    running = Window.partitionBy(*keys, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counted.join(F.broadcast(sizes.where(holds)), [*keys, "part"])
            .withColumn("end", F.col("before") + F.sum("c").over(running)).withColumn("start", F.col("end") - F.col("c")))


def quantile_columns(probs: Mapping[str, float]) -> list[Column]:
    """Aggregates over a frequency table giving linearly interpolated
    quantiles at position p * (n - 1), as pandas and NumPy define them."""
    out = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        v_lo = F.max(F.when((F.col("start") <= lo) & (lo < F.col("end")), F.col("v")))
        v_hi = F.max(F.when((F.col("start") <= hi) & (hi < F.col("end")), F.col("v")))
        frac = F.max(pos - lo)
        out.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return out


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float], large_groups: bool = False) -> DataFrame:
    """One row per group of ``keys`` (never NULL) with ``n`` and the named quantiles.

    With ``large_groups`` no task numbers all distinct values of a group, at the price of one more write.
    """
    freq = frequencies_at(df, keys, value, list(probs.values())) if large_groups else value_frequencies(df, keys, value)
    return freq.groupBy(*keys).agg(F.max("n").alias("n"), *quantile_columns(probs))


def sturges_bins(n: Column) -> Column:
    """Bin count ceil(log2(n) + 1), NumPy's and seaborn's default rule."""
    return F.greatest(F.ceil(F.log2(n.cast("double")) + 1), F.lit(1)).cast("int")


def histogram(df: DataFrame, value: str, edge_keys: Sequence[str],
              group_keys: Sequence[str], bins: int | None = None) -> DataFrame:
    """Equal-width histogram with edges shared per ``edge_keys``.

    Rows without a value or a group are dropped first, so they shape no edges. Edges span the
    least to the greatest value of each edge group with ``bins`` bins (default: Sturges' count);
    bins are closed on the left, the last one also on the right; a single distinct value gives one
    bin [v, v]. Counting happens per ``edge_keys + group_keys``. Only bins holding values are returned.
    """
    vals = df.dropna(subset=[value, *group_keys]).withColumn("_hv", F.col(value).cast("double"))
    summary = [F.min("_hv").alias("_lo"), F.max("_hv").alias("_hi"), F.count(F.lit(1)).alias("_n")]
    counted = vals.groupBy(*edge_keys, *group_keys, "_hv").agg(F.count(F.lit(1)).alias("_c"))
    if edge_keys:
        edges = vals.groupBy(*edge_keys).agg(*summary)
        joined = counted.join(edges, list(edge_keys))
    else:
        # One set of edges for all rows: a scalar subquery, evaluated once.
        one = vals.agg(F.struct(*summary).alias("e")).scalar()
        joined = counted.select("*", one.getField("_lo").alias("_lo"), one.getField("_hi").alias("_hi"),
                                one.getField("_n").alias("_n"))
    joined = joined.withColumn("_bins", F.when(F.col("_lo") == F.col("_hi"), F.lit(1))
                               .otherwise(F.lit(bins) if bins else sturges_bins(F.col("_n"))))
    width = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    raw = F.floor((F.col("_hv") - F.col("_lo")) / width)
    idx = F.when(F.col("_lo") == F.col("_hi"), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("_bins") - 1)).cast("int")

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * width

    idx = (F.when((idx > 0) & (F.col("_hv") < edge(idx)), idx - 1)
           .when((idx < F.col("_bins") - 1) & (F.col("_hv") >= edge(idx + 1)), idx + 1)
           .otherwise(idx))
    binned = joined.withColumn("_idx", idx)
    low = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(edge(F.col("_idx")))
    high = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi")).otherwise(
        F.when(F.col("_idx") == F.col("_bins") - 1, F.col("_hi")).otherwise(edge(F.col("_idx") + 1)))
    out = (binned.groupBy(*edge_keys, *group_keys, "_idx")
           .agg(F.first(low).alias("bin_low"), F.first(high).alias("bin_high"),
                F.sum("_c").alias("count")))
    return out.select(*edge_keys, *group_keys, (F.col("_idx") + 1).alias("bin"),
                      "bin_low", "bin_high", F.col("count").cast("long").alias("count"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient, NULL when fewer than two pairs or a variance is 0."""
    both = x.isNotNull() & y.isNotNull()
    xd, yd = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count(xd)
    vx, vy = F.var_pop(xd), F.var_pop(yd)
    # corr() divides by zero for constant groups under ANSI; divide explicitly instead.
    r = F.try_divide(F.covar_pop(xd, yd), F.sqrt(vx * vy))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)
