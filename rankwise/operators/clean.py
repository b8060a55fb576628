"""Validation and typing: valid cards and their ranks, typed details and
reviews, attempt statuses, and constraint checks with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.values import (
    blank_to_null,
    byline_date_text,
    byline_location,
    parse_review_count,
    parse_stars,
    server_block_message,
    with_price,
    with_rating,
    with_review_date,
)


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != "N/A")


def filter_valid_listings(items: DataFrame) -> DataFrame:
    """Cards with a product code and a name, neither empty nor ``N/A``."""
    return items.where(_present("asin") & _present("name"))


def invalid_listing_cards(items: DataFrame) -> DataFrame:
    """Cards dropped by :func:`filter_valid_listings`, with the reason."""
    reason = (F.when(~F.coalesce(_present("asin"), F.lit(False)), F.lit("missing_asin"))
              .otherwise(F.lit("missing_name")))
    return items.where(~F.coalesce(_present("asin") & _present("name"), F.lit(False))) \
        .withColumn("reason", reason)


def assign_ranks(items: DataFrame) -> DataFrame:
    """1-based rank across the pages of a run (category, scraped_at), counted
    after invalid cards are removed, so later products move up. The window
    holds one run: a few hundred cards at most."""
    w = Window.partitionBy("category", "scraped_at").orderBy("page_no", "position")
    return items.withColumn("rank_position", F.row_number().over(w).cast("int"))


def normalize_details(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the extracted product fields; ``rejected`` flags a price or rating
    the detail table cannot hold (that value is then NULL). Columns in ``keep`` pass through."""
    typed = with_rating(with_price(fields, "price_text"), "rating_text")
    return typed.select(
        "run_id", "seq", "asin", "price", "avg_rating",
        parse_review_count(F.col("review_count_text")).alias("total_reviews"),
        blank_to_null(F.col("brand")).alias("brand"),
        (F.col("price_rejected") | F.col("rating_rejected")).alias("rejected"), *keep)


def normalize_reviews(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type extracted reviews: stars 1-5 (half to even), dates in three
    formats, placeholders to NULL; ``bad_date`` flags impossible dates.
    Columns in ``keep`` pass through."""
    staged = (reviews.withColumn("_loc", byline_location(F.col("byline")))
              .withColumn("_date_text", byline_date_text(F.col("byline"))))
    staged = with_review_date(staged.withColumn("_date_text", F.when(F.col("_date_text") != "", F.col("_date_text"))),
                              "_date_text")
    return staged.select(
        "run_id", "seq", "asin", "review_id", parse_stars(F.col("stars_text")).alias("rating"),
        "review_date", blank_to_null(F.when(F.col("_loc") != "", F.col("_loc"))).alias("country"),
        blank_to_null(F.col("title")).alias("title"), blank_to_null(F.col("body")).alias("review_text"),
        F.col("verified").alias("verified_purchase"),
        F.when(F.col("helpful_text") != "", F.col("helpful_text")).alias("helpful_count"),
        F.coalesce(F.col("bad_date"), F.lit(False)).alias("bad_date"), *keep)


def _content_status() -> F.Column:
    no_core = F.col("price_text").isNull() & F.col("rating_text").isNull()
    nothing = no_core & F.col("brand").isNull() & F.col("review_count_text").isNull()
    return F.when(nothing, "server_error").when(no_core, "no_data")


def _error_status() -> F.Column:
    kind = F.col("error_kind")
    return (F.when(kind.isin("timeout", "connection"), "network_error")
            .when(kind.isNotNull(), F.when(server_block_message(F.col("error_message")), "server_error")
                  .otherwise("unknown_error")))


def fetch_status(reject_overflow: bool = False) -> F.Column:
    """Status of a visit from its error and content, before the same-day skip.
    With ``reject_overflow`` a ``rejected`` column (from
    :func:`normalize_details`) turns an otherwise good visit into ``no_data``."""
    status = F.coalesce(_error_status(), _content_status())
    if reject_overflow:
        status = F.coalesce(status, F.when(F.col("rejected"), "no_data"))
    return F.coalesce(status, F.lit("success"))


VISIT_ORDER = ["scraped_at", "run_id", "seq"]


def classify_attempts(parsed: DataFrame, products: DataFrame, force: bool = False,
                      reject_overflow: bool = False) -> DataFrame:
    """Label every visit; the first matching rule wins.

    Interrupted visits first; then, unless forced, visits of a product already
    detailed that calendar day (by the dimension, or by an earlier successful
    visit in visit order) are skipped; then network and server errors; then
    pages with neither price nor rating. The earlier-success test is a window
    over one product's visits of one day.
    """
    base = parsed.withColumn("_base", fetch_status(reject_overflow))
    interrupted = F.col("error_kind") == "interrupt"
    if force:
        status = F.when(interrupted, "interrupted").otherwise(F.col("_base"))
        out = base.withColumn("status", status)
    else:
        day = F.to_date("scraped_at")
        dim = products.select("asin", F.to_date("last_details_scrape").alias("_dim_day"))
        w = (Window.partitionBy("asin", day).orderBy(*VISIT_ORDER)
             .rowsBetween(Window.unboundedPreceding, -1))
        good = (F.col("_base") == "success") & ~F.coalesce(interrupted, F.lit(False))
        earlier_success = F.coalesce(F.max(good).over(w), F.lit(False))
        skip = F.coalesce(F.col("_dim_day") == day, F.lit(False)) | earlier_success
        out = (base.join(dim, "asin", "left")
               .withColumn("status", F.when(interrupted, "interrupted").when(skip, "skipped")
                           .otherwise(F.col("_base"))))
    return out.withColumn("loads", F.col("status") == "success").drop("_base", "_dim_day")


# Constraint rules of the raw tables: (reason, predicate of a breaking row).
def _rules(table: str) -> list[tuple[str, F.Column]]:
    def longer(c: str, n: int) -> F.Column:
        return F.coalesce(F.length(F.col(c)) > n, F.lit(False))

    if table == "best_sellers":
        return [("required", F.col("product_name").isNull()),
                ("empty", F.coalesce((F.col("asin") == "") | (F.col("product_name") == ""), F.lit(False))),
                ("length", longer("asin", 20))]
    if table == "product_details":
        return [("length", longer("asin", 20))]
    if table == "reviews":
        return [("range", F.coalesce(~F.col("rating").between(1, 5), F.lit(False))),
                ("length", longer("asin", 20) | longer("review_id", 50) | longer("country", 100)),
                ("unique", F.col("_copy_no") > 1)]
    raise ValueError(f"no constraints declared for {table}")


def with_reasons(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the broken rules of each in ``reasons``, empty for a valid row.

    Uniqueness of reviews numbers the copies of a key by arrival, a window over one (asin, review_id).
    """
    if table == "reviews":
        w = Window.partitionBy("asin", "review_id").orderBy("loaded_at", "seq")
        rows = rows.withColumn("_copy_no", F.row_number().over(w))
    return rows.withColumn("reasons", F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in _rules(table)]))).drop("_copy_no")


def rejected_rows(tagged: DataFrame, table: str) -> DataFrame:
    """One row for each rule that a row of :func:`with_reasons` breaks."""
    return tagged.select(F.lit(table).alias("table_name"), "loaded_at", "seq", F.explode("reasons").alias("reason"))


def check_constraints(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, rejects as table_name, loaded_at, seq, reason).

    A row breaking two rules is reported twice; repeated identical rows each count.
    """
    tagged = with_reasons(rows, table)
    return tagged.where(F.size("reasons") == 0).drop("reasons"), rejected_rows(tagged, table)


CHECK_CONSTRAINTS_SQL = """
SELECT 'best_sellers' AS table_name, loaded_at, seq, 'required' AS reason FROM best_sellers WHERE product_name IS NULL
UNION ALL SELECT 'best_sellers', loaded_at, seq, 'empty' FROM best_sellers WHERE asin = '' OR product_name = ''
UNION ALL SELECT 'best_sellers', loaded_at, seq, 'length' FROM best_sellers WHERE length(asin) > 20
UNION ALL SELECT 'product_details', loaded_at, seq, 'length' FROM product_details WHERE length(asin) > 20
UNION ALL SELECT 'reviews', loaded_at, seq, 'range' FROM reviews WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'reviews', loaded_at, seq, 'length' FROM reviews
  WHERE length(asin) > 20 OR length(review_id) > 50 OR length(country) > 100
UNION ALL SELECT 'reviews', loaded_at, seq, 'unique' FROM (
  SELECT loaded_at, seq, row_number() OVER (PARTITION BY asin, review_id ORDER BY loaded_at, seq) AS rn FROM reviews)
  WHERE rn > 1
"""
