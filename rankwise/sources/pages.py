"""The stored page archive as one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_archive(listing_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Listing and product pages in one table with an explicit shape; every
    stored row is kept, bad markup included. ``html_chars`` counts Unicode
    characters; the markup itself stays in the source tables."""
    listing = listing_pages.select(
        F.lit("listing").alias("page_kind"), "category", "page_no",
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("asin"), "scraped_at", "url",
        F.col("html").isNotNull().alias("has_html"), F.length("html").cast("int").alias("html_chars"))
    product = product_pages.select(
        F.lit("product").alias("page_kind"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("page_no"), "run_id", "seq", "asin", "scraped_at", "url",
        F.col("html").isNotNull().alias("has_html"), F.length("html").cast("int").alias("html_chars"))
    return listing.unionByName(product)


def read_saved_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Product pages saved as ``run-<run_id>/asin-<asin>/seq-<seq>.<copy>.html`` under ``folder``.

    One row per file, empty ones included, with the file's exact text; other files are
    ignored. Ids are percent-encoded in the path; a part without its dash is NULL.
    """
    # Spark's DataFrame readers skip empty files; this one streams every file of its share.
    context = spark.sparkContext
    files = context.wholeTextFiles(f"{folder}/run*/asin*/seq*.html", 4 * context.defaultParallelism)

    def part(group: int) -> Column:
        return F.regexp_extract("path", r"/run(-[^/]*)?/asin(-[^/]*)?/seq(-[^/]*)?\.\d+\.html$", group)

    def name(group: int) -> Column:
        return F.when(part(group) != "", F.url_decode(F.substr(part(group), F.lit(2))))

    return files.toDF("path string, html string").select(
        name(1).alias("run_id"), name(3).cast("long").alias("seq"), name(2).alias("asin"),
        F.col("path").alias("url"), F.lit(None).cast("timestamp_ntz").alias("scraped_at"),
        "html", F.lit(None).cast("string").alias("error_kind"), F.lit(None).cast("string").alias("error_message"))


READ_PAGE_ARCHIVE_SQL = """
SELECT 'listing' AS page_kind, category, page_no, NULL::VARCHAR AS run_id, NULL::BIGINT AS seq,
       NULL::VARCHAR AS asin, scraped_at, url, html IS NOT NULL AS has_html, length(html) AS html_chars
FROM listing_pages
UNION ALL
SELECT 'product', NULL, NULL, run_id, seq, asin, scraped_at, url, html IS NOT NULL, length(html)
FROM product_pages
"""
