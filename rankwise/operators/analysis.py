"""Exploratory analysis: the tables behind the notebook's summaries and charts.

Statistics are exact. Quantiles interpolate linearly between order statistics
(position p(n-1), so the median of 1..4 is 2.5), standard deviations are the
sample one for summaries and the population one for rank volatility, and
histogram bins follow Sturges' rule with equal widths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import number_rows
from rankwise.functions.stats import exact_quantiles, histogram, quantile_columns, value_frequencies
from rankwise.operators.views import DEDUPLICATED_REVIEWS_SQL, TOP_RANKED_PRODUCTS_REVIEWS_SQL, deduplicated_reviews

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def products_per_category(products: DataFrame) -> DataFrame:
    """Products in the dimension per category, numbered largest first."""
    counts = products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    return number_rows(counts, [F.col("products").desc(), F.col("category").asc()], "place")


PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, COUNT(*) AS products,
       row_number() OVER (ORDER BY COUNT(*) DESC, category) AS place
FROM products GROUP BY category
"""


def flag_share(products: DataFrame, flag: str, count_name: str) -> DataFrame:
    """Count and percentage of products with ``flag`` true; NULL for an empty table."""
    return products.agg(F.count_if(F.col(flag)).alias(count_name), F.count(F.lit(1)).alias("total")) \
        .withColumn("pct", F.try_divide(F.col(count_name) * F.lit(100.0), F.col("total")).cast("double"))


def pct_with_price_history(products: DataFrame) -> DataFrame:
    return flag_share(products, "has_price_history", "with_price")


def pct_with_details(products: DataFrame) -> DataFrame:
    return flag_share(products, "has_details", "with_details")


PCT_WITH_PRICE_HISTORY_SQL = """
SELECT COUNT(*) FILTER (WHERE has_price_history) AS with_price, COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE has_price_history) / COUNT(*) END::DOUBLE AS pct
FROM products
"""

PCT_WITH_DETAILS_SQL = """
SELECT COUNT(*) FILTER (WHERE has_details) AS with_details, COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE has_details) / COUNT(*) END::DOUBLE AS pct
FROM products
"""

MEASURES = ["rank_position", "price_on_date"]


def _measures_long(latest: DataFrame, keys: list[str]) -> DataFrame:
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    return latest.select(*keys, stack.alias("_m")).select(*keys, "_m.measure", "_m.value")


def _describe(latest: DataFrame, keys: list[str]) -> DataFrame:
    longf = _measures_long(latest, keys)
    group = keys + ["measure"]
    moments = longf.groupBy(*group).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quants = exact_quantiles(longf, group, "value", QUARTILES, large_groups=not keys).drop("n")
    out = moments.join(quants, group, "left")
    return out.select(*group, F.col("count").cast("long").alias("count"),
                      *[F.col(c).cast("double").alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]])


def describe_latest_rank(latest: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of the latest
    ranks and same-day prices (rows repeated by the detail join count each time).
    Without any rows, both measures have count 0."""
    names = latest.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return names.join(_describe(latest, []), "measure", "left").fillna(0, ["count"])


def describe_by_category(latest: DataFrame) -> DataFrame:
    """:func:`describe_latest_rank` for each category."""
    return _describe(latest, ["category"])


def price_histogram_by_brand(latest: DataFrame, bins: int | None = None) -> DataFrame:
    """Latest prices binned by brand, with bin edges per category."""
    return histogram(latest, "price_on_date", ["category"], ["brand"], bins)


def price_histogram_by_category(latest: DataFrame, bins: int | None = None) -> DataFrame:
    """Latest prices binned by category, with one set of edges for all."""
    return histogram(latest, "price_on_date", [], ["category"], bins)


def price_box_stats(latest: DataFrame) -> DataFrame:
    """Box-plot numbers of latest prices per category: quartiles, whiskers
    within 1.5 IQR and the count of values outside them."""
    freq = value_frequencies(latest, ["category"], "price_on_date")
    quart = freq.groupBy("category").agg(
        F.max("n").alias("n"), *quantile_columns({"q1": 0.25, "median": 0.5, "q3": 0.75}))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (freq.select("category", "v", "c").join(quart, "category")
                .groupBy("category")
                .agg(F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
                     F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker")))
    outliers = (freq.select("category", "v", "c").join(whiskers, "category")
                .groupBy("category")
                .agg(F.sum(F.when((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker")),
                                  F.col("c")).otherwise(0)).cast("long").alias("outliers")))
    return (quart.join(whiskers, "category").join(outliers, "category")
            .select("category", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr",
                    "lower_whisker", "upper_whisker", "outliers"))


def rank_stats(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per product over its whole history: mean, interpolated median,
    population deviation, range and number of observations; full name and the
    dimension's category."""
    rows = history.join(products.select("asin", "product_name", F.col("category").alias("dim_category")), "asin")
    moments = rows.groupBy("asin").agg(
        F.first("product_name").alias("product_name"), F.first("dim_category").alias("category"),
        F.avg("rank_position").cast("double").alias("avg_rank"),
        F.stddev_pop("rank_position").cast("double").alias("std_rank"),
        (F.max("rank_position") - F.min("rank_position")).cast("int").alias("rank_range"),
        F.count(F.lit(1)).alias("observations"))
    median = exact_quantiles(rows, ["asin"], "rank_position", {"median_rank": 0.5}).drop("n")
    return (moments.join(median, "asin")
            .select("asin", "product_name", "category", "avg_rank", "median_rank", "std_rank",
                    "rank_range", "observations"))


def most_volatile_products(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the greatest rank deviation (ties by asin).

    ``orderBy().limit(k)`` plans as a distributed top-k, so only k rows per
    partition travel; numbering k rows needs no partitioning.
    """
    top = stats.orderBy(F.col("std_rank").desc_nulls_last(), F.col("asin").asc()).limit(k)
    w = Window.orderBy(F.col("std_rank").desc_nulls_last(), F.col("asin").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "asin", "product_name",
                      "category", "std_rank", "observations")


def top_price_histogram(top: DataFrame, bins: int | None = None) -> DataFrame:
    """Newest detail prices of top-ten rows binned by category, shared edges."""
    return histogram(top, "price", [], ["category"], bins)


def top_brand_frequency(top: DataFrame, bins: int | None = None) -> DataFrame:
    """Distribution of top-ten counts by brand, shared edges."""
    return histogram(top, "times_top_10", [], ["brand"], bins)


def top_countries_counts(rows: DataFrame, k: int) -> DataFrame:
    """Counts per (country, category) for the ``k`` countries with most rows.

    Country totals are a partial aggregate; the k chosen countries form a
    table of at most k rows, so broadcasting it for the semi-join is bounded.
    """
    known = rows.where(F.col("country").isNotNull())
    totals = known.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    chosen = totals.orderBy(F.col("_n").desc(), F.col("country").asc()).limit(k).select("country")
    return (known.join(F.broadcast(chosen), "country", "left_semi")
            .groupBy("country", "category").agg(F.count(F.lit(1)).alias("reviews")))


def top_reviews_by_country(top_reviews: DataFrame, k: int = 5) -> DataFrame:
    """Reviews of top-ten products by country and category, top ``k`` countries."""
    return top_countries_counts(top_reviews, k)


def all_reviews_by_country(products: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Reviews of all products by country and the dimension's category."""
    rows = deduplicated_reviews(reviews, ["country"]).select("asin", "country").join(
        products.select("asin", "category"), "asin")
    return top_countries_counts(rows, k)


def latest_brand(details: DataFrame) -> DataFrame:
    """Each product's brand from its detail row latest by (scraped_at, loaded_at, seq)."""
    key = F.struct(F.col("scraped_at"), F.col("loaded_at"), F.col("seq"))
    return details.groupBy("asin").agg(F.max_by("brand", key).alias("brand"))


def rank_price_slice(history: DataFrame, prices: DataFrame, details: DataFrame,
                     start: dt.date | str, end: dt.date | str,
                     category: str | None = None, brand: str | None = None) -> DataFrame:
    """Dashboard feed: daily rank and price with category and latest brand.

    The date range is applied to the history scan and to the price history
    before the join, so monthly partitions outside it are never read.
    """
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    h = (history.where((F.col("scraped_at") >= lo.cast("timestamp_ntz"))
                       & (F.col("scraped_at") < F.date_add(hi, 1).cast("timestamp_ntz")))
         .select(F.to_date("scraped_at").alias("date"), "asin", "category", "rank_position"))
    if category is not None:
        h = h.where(F.col("category") == category)
    p = prices.where(F.col("price_date").between(lo, hi)).select(
        "asin", F.col("price_date").alias("date"), "price")
    out = h.join(latest_brand(details), "asin", "left").join(p, ["asin", "date"], "left")
    if brand is not None:
        out = out.where(F.col("brand") == brand)
    return out.select("date", "asin", "category", "brand", "rank_position", "price")


LATEST_BRAND_SQL = """
SELECT asin, brand FROM (
  SELECT asin, brand, row_number() OVER (PARTITION BY asin
         ORDER BY scraped_at DESC NULLS LAST, loaded_at DESC, seq DESC) AS rn
  FROM product_details) WHERE rn = 1
"""

RANK_PRICE_SLICE_SQL = f"""
SELECT CAST(h.scraped_at AS DATE) AS date, h.asin, h.category, b.brand, h.rank_position, p.price
FROM rank_history h
LEFT JOIN ({LATEST_BRAND_SQL}) b ON b.asin = h.asin
LEFT JOIN price_history p ON p.asin = h.asin AND p.price_date = CAST(h.scraped_at AS DATE)
WHERE CAST(h.scraped_at AS DATE) BETWEEN DATE '2026-02-08' AND DATE '2026-02-21'
"""

RANK_STATS_SQL = """
SELECT h.asin, p.product_name, p.category, AVG(h.rank_position)::DOUBLE AS avg_rank,
       quantile_cont(h.rank_position, 0.5)::DOUBLE AS median_rank,
       stddev_pop(h.rank_position)::DOUBLE AS std_rank,
       (MAX(h.rank_position) - MIN(h.rank_position))::INT AS rank_range, COUNT(*) AS observations
FROM rank_history h JOIN products p ON p.asin = h.asin
GROUP BY h.asin, p.product_name, p.category
"""

MOST_VOLATILE_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY std_rank DESC, asin)::INT AS place, asin, product_name, category,
       std_rank, observations
FROM ({RANK_STATS_SQL}) s ORDER BY std_rank DESC, asin LIMIT 5
"""


#: Newest rank of each known product per category, once for each of its detail rows.
NEWEST_RANKS_SQL = """
SELECT newest.* FROM (SELECT asin, category, rank_position, price_on_date FROM rank_history
                      QUALIFY rank() OVER (PARTITION BY asin, category ORDER BY scraped_at DESC) = 1) newest
JOIN product_details USING (asin) WHERE asin IN (SELECT asin FROM products)
"""


def _describe_sql(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}, measure" if keys else "GROUP BY measure"
    return f"""
WITH l AS ({NEWEST_RANKS_SQL}),
m AS (SELECT {sel}'rank_position' AS measure, rank_position::DOUBLE AS value FROM l
      UNION ALL SELECT {sel}'price_on_date' AS measure, price_on_date::DOUBLE AS value FROM l)
SELECT {sel}measure, COUNT(value) AS count, AVG(value) AS mean, stddev_samp(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM m {grp}
"""


DESCRIBE_LATEST_RANK_SQL = _describe_sql("")
DESCRIBE_BY_CATEGORY_SQL = _describe_sql("category")

PRICE_BOX_STATS_SQL = f"""
WITH l AS ({NEWEST_RANKS_SQL}),
v AS (SELECT category, price_on_date::DOUBLE AS v FROM l WHERE price_on_date IS NOT NULL),
q AS (SELECT category, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY category),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT MIN(v.v) FROM v WHERE v.category = q.category AND v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lw,
             (SELECT MAX(v.v) FROM v WHERE v.category = q.category AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS uw
      FROM q)
SELECT category, n, q1, median, q3, iqr, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT COUNT(*) FROM v WHERE v.category = w.category AND (v.v < w.lw OR v.v > w.uw)) AS outliers
FROM w
"""


def _top_countries_sql(rows: str) -> str:
    return f"""
WITH r AS ({rows}), k AS (
  SELECT country FROM r WHERE country IS NOT NULL GROUP BY country ORDER BY COUNT(*) DESC, country LIMIT 5)
SELECT r.country, r.category, COUNT(*) AS reviews FROM r JOIN k ON k.country = r.country
GROUP BY r.country, r.category
"""


TOP_REVIEWS_BY_COUNTRY_SQL = _top_countries_sql(TOP_RANKED_PRODUCTS_REVIEWS_SQL)
ALL_REVIEWS_BY_COUNTRY_SQL = _top_countries_sql(
    f"SELECT d.country, p.category FROM ({DEDUPLICATED_REVIEWS_SQL}) d JOIN products p ON p.asin = d.asin")
