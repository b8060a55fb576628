"""Refresh lists and run reports: which products the next detail run should
visit, and how listing and detail runs went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import arrival, number_rows


def _ts(value: dt.datetime | str) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def _visit_order() -> list[F.Column]:
    return [F.col("has_details").asc(), F.col("last_details_scrape").asc_nulls_first(), F.col("asin").asc()]


def stale_products(products: DataFrame, as_of: dt.datetime | str, days: int = 1,
                   limit: int | None = None) -> DataFrame:
    """Products needing a detail visit: never detailed, never visited, or last
    visited before ``as_of - days`` (a rolling window). Never-detailed first,
    then oldest visit, ties by asin."""
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(days))
    stale = products.where(~F.col("has_details") | F.col("last_details_scrape").isNull()
                           | (F.col("last_details_scrape") < cutoff))
    if limit is not None:
        stale = stale.orderBy(*_visit_order()).limit(limit)
    ranked = number_rows(stale, _visit_order(), "priority")
    return ranked.select("asin", "product_url", "category", "priority")


STALE_PRODUCTS_SQL = """
SELECT asin, product_url, category,
       row_number() OVER (ORDER BY has_details, last_details_scrape ASC NULLS FIRST, asin) AS priority
FROM products
WHERE NOT has_details OR last_details_scrape IS NULL
   OR last_details_scrape < TIMESTAMP '2026-03-01 06:00:00' - INTERVAL 1 DAY
"""


def skip_updated_today(candidates: DataFrame, products: DataFrame, as_of: dt.datetime | str,
                       force: bool = False) -> DataFrame:
    """Drop candidates whose product was visited on ``as_of``'s calendar date,
    unless the run is forced."""
    if force:
        return candidates
    today = F.to_date(_ts(as_of))
    visited = products.where(F.to_date("last_details_scrape") == today).select("asin")
    return candidates.join(visited, "asin", "left_anti")


SKIP_UPDATED_TODAY_SQL = """
SELECT asin, product_url, category FROM products
WHERE last_details_scrape IS NULL OR CAST(last_details_scrape AS DATE) <> DATE '2026-02-28'
"""


def latest_listing_backlog(products: DataFrame, listings: DataFrame, as_of: dt.datetime | str,
                           limit: int = 100, per_category: bool = False) -> DataFrame:
    """Products of the newest listing run lacking details from ``as_of``'s day.

    The newest run is the greatest ``scraped_at`` of the whole table (a
    one-row aggregate, broadcast), or of each category with ``per_category``.
    """
    keys = ["category"] if per_category else []
    newest = listings.groupBy(*keys).agg(F.max("scraped_at").alias("scraped_at"))
    run = listings.join(F.broadcast(newest) if not per_category else newest, keys + ["scraped_at"])
    asins = run.select("asin").distinct()
    today = F.to_date(_ts(as_of))
    cands = (products.join(asins, "asin", "left_semi")
             .where(F.col("last_details_scrape").isNull() | (F.to_date("last_details_scrape") < today)))
    top = cands.orderBy(*_visit_order()).limit(limit)
    w = Window.orderBy(*_visit_order())
    return top.select("asin", "product_url", "category", F.row_number().over(w).cast("long").alias("priority"))


LATEST_LISTING_BACKLOG_SQL = """
WITH run AS (SELECT DISTINCT asin FROM best_sellers
             WHERE scraped_at = (SELECT MAX(scraped_at) FROM best_sellers)),
c AS (SELECT p.* FROM products p JOIN run r ON r.asin = p.asin
      WHERE p.last_details_scrape IS NULL OR CAST(p.last_details_scrape AS DATE) < DATE '2026-03-31')
SELECT * FROM (
  SELECT asin, product_url, category,
         row_number() OVER (ORDER BY has_details, last_details_scrape ASC NULLS FIRST, asin) AS priority
  FROM c) WHERE priority <= 100
"""


def last_listing_stats(listings: DataFrame) -> DataFrame:
    """The newest run of each category: rows, run time and rank range.

    Runs are summarised first (a partial aggregate per run), then each
    category keeps its newest run summary, so no window holds a category.
    """
    runs = (listings.groupBy("category", "scraped_at")
            .agg(F.count(F.lit(1)).alias("total_products"), F.min("rank_position").alias("min_rank"),
                 F.max("rank_position").alias("max_rank")))
    newest = runs.groupBy("category").agg(
        F.max_by(F.struct("total_products", "scraped_at", "min_rank", "max_rank"), "scraped_at").alias("r"))
    return newest.select("category", F.col("r.total_products").alias("total_products"),
                         F.col("r.scraped_at").alias("last_scrape"), F.col("r.min_rank").alias("min_rank"),
                         F.col("r.max_rank").alias("max_rank"))


LAST_LISTING_STATS_SQL = """
SELECT b.category, COUNT(*) AS total_products, MAX(b.scraped_at) AS last_scrape,
       MIN(b.rank_position) AS min_rank, MAX(b.rank_position) AS max_rank
FROM best_sellers b
WHERE b.scraped_at = (SELECT MAX(scraped_at) FROM best_sellers b2 WHERE b2.category = b.category)
GROUP BY b.category
"""


def retry_candidates(attempts: DataFrame) -> DataFrame:
    """Products whose latest visit ended in a server or network error."""
    order = F.struct("scraped_at", "run_id", "seq")
    latest = attempts.groupBy("asin").agg(F.max_by(F.struct("status", "scraped_at"), order).alias("l"))
    return (latest.where(F.col("l.status").isin("server_error", "network_error"))
            .select("asin", F.col("l.status").alias("last_status"),
                    F.col("l.scraped_at").alias("last_scraped_at")))


def detail_run_stats(attempts: DataFrame) -> DataFrame:
    """Per detail run: visits by status, total errors and the interrupted flag."""
    def n(status: str) -> F.Column:
        return F.count_if(F.col("status") == status).cast("long")

    out = attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"), n("success").alias("success"), n("skipped").alias("skipped"),
        n("no_data").alias("no_data"), n("server_error").alias("server_errors"),
        n("network_error").alias("network_errors"), n("unknown_error").alias("unknown_errors"),
        F.bool_or(F.col("status") == "interrupted").alias("interrupted"))
    return out.select("run_id", "total", "success", "skipped", "no_data", "server_errors", "network_errors",
                      "unknown_errors",
                      (F.col("server_errors") + F.col("network_errors") + F.col("unknown_errors")).alias("errors"),
                      "interrupted")


def first_listed_category(listings: DataFrame) -> DataFrame:
    """Each product's category from its first listing row by arrival."""
    return listings.groupBy("asin").agg(F.min_by("category", arrival()).alias("listed_category"))


def detail_refresh_plan(products: DataFrame, listings: DataFrame, details: DataFrame,
                        as_of: dt.datetime | str, days: int = 1) -> DataFrame:
    """Products the next detail run should visit, numbered in visiting order.

    Candidates are the dimension plus listed products it does not hold yet.
    The last visit combines the dimension's scrape time with the newest detail
    row; products never visited come first, then the oldest visits.
    """
    now = _ts(as_of)
    dim = products.select("asin", F.col("category").alias("dim_category"), "last_details_scrape")
    listed = first_listed_category(listings)
    visits = details.groupBy("asin").agg(F.max("scraped_at").alias("_last_detail"))
    cands = (dim.join(listed, "asin", "full").join(visits, "asin", "left")
             .select("asin", F.coalesce("dim_category", "listed_category").alias("category"),
                     F.greatest("last_details_scrape", "_last_detail").alias("last_visit")))
    due = cands.where(F.col("last_visit").isNull()
                      | ((F.col("last_visit") < now - F.make_dt_interval(F.lit(days)))
                         & (F.to_date("last_visit") != F.to_date(now))))
    order = [F.col("last_visit").asc_nulls_first(), F.col("asin").asc()]
    return number_rows(due, order, "priority").select("asin", "category", "last_visit", "priority")


DETAIL_REFRESH_PLAN_SQL = """
WITH listed AS (SELECT asin, arg_min(category, (loaded_at, seq)) AS listed_category
                FROM best_sellers GROUP BY asin),
visits AS (SELECT asin, MAX(scraped_at) AS last_detail FROM product_details GROUP BY asin),
cands AS (
  SELECT COALESCE(p.asin, l.asin) AS asin, COALESCE(p.category, l.listed_category) AS category,
         p.last_details_scrape
  FROM products p FULL JOIN listed l ON p.asin = l.asin),
lv AS (SELECT c.asin, c.category,
              CASE WHEN c.last_details_scrape IS NULL THEN v.last_detail
                   WHEN v.last_detail IS NULL THEN c.last_details_scrape
                   ELSE greatest(c.last_details_scrape, v.last_detail) END AS last_visit
       FROM cands c LEFT JOIN visits v ON v.asin = c.asin)
SELECT asin, category, last_visit,
       row_number() OVER (ORDER BY last_visit ASC NULLS FIRST, asin) AS priority
FROM lv
WHERE last_visit IS NULL OR (last_visit < TIMESTAMP '2026-03-31 00:00:00'
                             AND CAST(last_visit AS DATE) <> DATE '2026-04-01')
"""


def detail_refresh_queue_by_category(plan: DataFrame) -> DataFrame:
    """Per category: products queued, never visited, and the oldest visit."""
    return plan.groupBy("category").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count_if(F.col("last_visit").isNull()).cast("long").alias("never_visited"),
        F.min("last_visit").alias("oldest_visit"))


DETAIL_REFRESH_QUEUE_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS queued, COUNT(*) FILTER (WHERE last_visit IS NULL) AS never_visited,
       MIN(last_visit) AS oldest_visit
FROM ({DETAIL_REFRESH_PLAN_SQL}) GROUP BY category
"""


def listing_run_stats(parsed_pages: DataFrame) -> DataFrame:
    """Per stored listing run: distinct pages, cards found, and cards valid for
    loading; runs without cards are kept."""
    cards = F.explode_outer("cards").alias("card")
    flat = parsed_pages.select("category", "scraped_at", "page_no", cards)
    valid = (F.col("card.asin").isNotNull() & (F.col("card.asin") != "") & (F.col("card.asin") != "N/A")
             & F.col("card.name").isNotNull() & (F.col("card.name") != "") & (F.col("card.name") != "N/A"))
    return flat.groupBy("category", "scraped_at").agg(
        F.count_distinct("page_no").alias("pages_processed"),
        F.count("card").alias("products_found"),
        F.count_if(F.coalesce(valid, F.lit(False))).cast("long").alias("products_loaded"))
