"""Extraction jobs: stored pages in, record tables out.

HTML is the one input that needs Python on the executors. Each page is parsed
exactly once by a function that returns every field the downstream operators
use (cards, or product fields, star shares and reviews, as nested columns);
everything after that is JVM-side column work. Pages are independent, so the
pass scales with the scan's partitions and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.pages import read_listing_page, read_product_page
from rankwise.functions.values import byline_date_text, byline_location
from rankwise.session import ship_package

CARD_TYPE = "struct<asin:string, name:string, href:string, url:string, image_url:string>"
LISTING_FIELDS = f"title string, card_count int, next_url string, cards array<{CARD_TYPE}>"
REVIEW_TYPE = ("struct<review_id:string, stars_text:string, byline:string, title:string, body:string, "
               "verified:boolean, helpful_text:string>")
VISIT_COLUMNS = ["run_id", "seq", "asin", "url", "scraped_at", "error_kind", "error_message"]
PRODUCT_FIELDS = (
    "price_text string, page_asin string, brand string, rating_text string, review_count_text string, "
    f"histogram array<string>, reviews array<{REVIEW_TYPE}>")
PAGE_FIELDS = f"{PRODUCT_FIELDS}, has_html boolean, html_chars int"


def _page_reader(read: Callable[..., dict], fields: str) -> Callable[..., Column]:
    """``read`` as a column function that returns a struct of ``fields``.

    Without Arrow, a worker gets a hundred pages at a time instead of thousands, so its memory doesn't
    follow the size of the archive. The function counts as non-deterministic because Spark would
    otherwise read a page again for each filter on its fields.
    """
    return F.udf(read, fields, useArrow=False).asNondeterministic()


def read_listing_pages(pages: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """One row per stored listing page with its title, card count, next
    link and an array of its cards in page order.

    Each page is read with its marketplace's name class and base URL, found
    through its category (a dimension joined by key; the optimizer broadcasts
    it only while its measured size is under the broadcast threshold).
    """
    ship_package(pages.sparkSession)
    config = (categories.select("category", "marketplace")
              .join(marketplaces.select("marketplace", "base_url", "title_class"), "marketplace", "left")
              .select("category", "base_url", "title_class"))
    rows = pages.select("category", "scraped_at", "page_no", "html").join(config, "category", "left")
    page = _page_reader(read_listing_page, LISTING_FIELDS)("html", "title_class", "base_url")
    return rows.select("category", "scraped_at", "page_no", page.alias("page")).select("category", "scraped_at", "page_no", "page.*")


def parse_listing_pages(pages: DataFrame, categories: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """:func:`read_listing_pages` with pages that are stored twice counted once; copies are
    removed from the small parsed rows, so no markup is shuffled."""
    return read_listing_pages(pages, categories, marketplaces).dropDuplicates(["category", "scraped_at", "page_no"])


def extract_listing_items(parsed: DataFrame) -> DataFrame:
    """One row per product card, in page order, before any filtering."""
    return (parsed.select("category", "scraped_at", "page_no", F.posexplode("cards").alias("pos", "card"))
            .select("category", "scraped_at", "page_no", (F.col("pos") + 1).cast("int").alias("position"),
                    "card.asin", "card.name", "card.url", "card.image_url"))


def listing_page_index(parsed: DataFrame) -> DataFrame:
    """Per page: title, number of cards and next-page link (NULL on the last page)."""
    return parsed.select("category", "scraped_at", "page_no", "title", "card_count", "next_url")


def _product_fields(html: str | None) -> dict:
    return {"reviews": []} if html is None else read_product_page(html)


def _read_product_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the fields of their ``html`` in its place."""
    ship_package(pages.sparkSession)
    kept = pages.drop("html").columns
    page = _page_reader(_product_fields, PRODUCT_FIELDS)("html")
    size = F.coalesce(F.length("html"), F.lit(0))
    return (pages.select(*kept, page.alias("page"), F.col("html").isNotNull().alias("has_html"), size.alias("html_chars"))
            .select(*kept, "page.*", "has_html", "html_chars"))


def parse_product_pages(pages: DataFrame) -> DataFrame:
    """One row per stored product-page visit with every extracted field:
    price, page ASIN, brand, rating and review-count text, the five star
    shares, and the page's distinct reviews."""
    return _read_product_pages(pages.select(*VISIT_COLUMNS, "html"))


def reader_version() -> str:
    """Changes whenever the page reader's code does."""
    from rankwise.functions import html, pages

    return hashlib.sha256("".join(map(inspect.getsource, (html, pages))).encode()).hexdigest()[:16]


def parse_product_pages_once(pages: DataFrame, store: str) -> DataFrame:
    """:func:`parse_product_pages` that reads each distinct page only the first time.

    Extracted fields are kept under ``store`` by digest of the markup and version of the reader. Later
    calls, also of other jobs and for other visits, parse only pages that aren't there yet.
    """
    spark = pages.sparkSession
    path = f"{store.rstrip('/')}/reader={reader_version()}"
    schema = f"digest string, {PAGE_FIELDS}"
    visits = pages.select(*VISIT_COLUMNS, F.sha2("html", 256).alias("digest"), "html")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    known = spark.read.schema(schema).parquet(path).select("digest")
    missing = visits.select("digest").where("digest is not null").join(known, "digest", "left_anti")
    if not missing.isEmpty():
        new = visits.select("digest", "html").where("digest is not null")
        if not known.isEmpty():
            new = new.join(known, "digest", "left_anti")
        _read_product_pages(new).dropDuplicates(["digest"]).write.mode("append").parquet(path)
    # Two jobs may have read the same page at the same time.
    fields = spark.read.schema(schema).parquet(path).dropDuplicates(["digest"])
    empty = {"has_html": F.lit(False), "html_chars": F.lit(0), "reviews": F.array()}
    joined = visits.drop("html").join(fields, "digest", "left").drop("digest")
    return joined.withColumns({c: F.coalesce(c, value.cast(joined.schema[c].dataType)) for c, value in empty.items()})


def extract_product_fields(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Untyped price, page ASIN, brand, rating and review-count text per page; columns in ``keep`` pass through."""
    return parsed.where("has_html").select("run_id", "seq", "asin", "scraped_at", "price_text", "page_asin",
                                           "brand", "rating_text", "review_count_text", *keep)


STAR_KEYS = ["5_star", "4_star", "3_star", "2_star", "1_star"]


def extract_star_histogram(parsed: DataFrame) -> DataFrame:
    """Five-star to one-star shares per page, ``0%`` where missing."""
    return parsed.where("has_html").select(
        "run_id", "seq", "asin",
        *[F.coalesce(F.col("histogram")[i], F.lit("0%")).alias(f"star_{5 - i}") for i in range(5)])


def star_map(parsed: DataFrame) -> F.Column:
    """The star shares as the detail table's ``rating_distribution`` map."""
    pairs = []
    for i, key in enumerate(STAR_KEYS):
        pairs += [F.lit(key), F.coalesce(F.col("histogram")[i], F.lit("0%"))]
    return F.create_map(*pairs)


def extract_reviews(parsed: DataFrame) -> DataFrame:
    """One row per page and distinct review id, in page order."""
    return (parsed.where("has_html")
            .select("run_id", "seq", "asin", "scraped_at", F.posexplode("reviews").alias("pos", "r"))
            .select("run_id", "seq", "asin", "scraped_at", "r.review_id",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    "r.stars_text", "r.byline", "r.title", "r.body", "r.verified", "r.helpful_text"))


def split_review_bylines(reviews: DataFrame) -> DataFrame:
    """Reviewer location and date text from English and Spanish bylines."""
    loc = byline_location(F.col("byline"))
    date = byline_date_text(F.col("byline"))
    return reviews.select("run_id", "seq", "review_id",
                          F.when(loc != "", loc).alias("location"),
                          F.when(date != "", date).alias("date_text"))
