"""Approximate dashboard figures for very large listing, detail and review tables.

Sketches keep these single-pass and mergeable: theta sketches for distinct
products, Greenwald-Khanna for price quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.refresh import first_listed_category

# Theta sketches keep up to two to this power of hashed values.
SKETCH_LOG_SIZE = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_products(listings: DataFrame) -> DataFrame:
    """Distinct products per (category, listing day), approximately.

    One theta sketch per group, which holds up to ``2 ** SKETCH_LOG_SIZE`` products
    exactly and estimates larger numbers with a deviation below 1%.
    """
    # Sketches skip empty strings, so each code gets a character in front.
    code = F.concat(F.lit("p"), F.col("asin"))
    return (listings.groupBy("category", F.to_date("scraped_at").alias("date"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(code, SKETCH_LOG_SIZE)).cast("long").alias("products")))


def detail_categories(details: DataFrame, products: DataFrame, listings: DataFrame) -> DataFrame:
    """Detail rows with the dimension's category, else the first listed one."""
    return (details.join(products.select("asin", F.col("category").alias("_dim")), "asin", "left")
            .join(first_listed_category(listings), "asin", "left")
            .withColumn("category", F.coalesce("_dim", "listed_category"))
            .where(F.col("category").isNotNull()))


def approx_price_quantiles(details: DataFrame, products: DataFrame, listings: DataFrame) -> DataFrame:
    """Per category: exact price count and approximate quartiles (each an
    actual price whose rank is within n / accuracy of the target)."""
    rows = detail_categories(details, products, listings).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_review_countries(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Review rows per reviewer country (repeated copies count), for countries
    holding at least ``min_share`` of rows with a country.

    Country is a low-cardinality key, so a combining aggregate already
    reduces every partition to one row per country before the shuffle; the
    counts it returns are exact, well inside the dashboard's error budget.
    """
    counts = reviews.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("reviews"))
    total = counts.agg(F.sum("reviews")).scalar()
    return counts.where(F.col("reviews") >= F.lit(min_share) * total).select("country", "reviews")
