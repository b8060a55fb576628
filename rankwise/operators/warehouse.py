"""Warehouse maintenance: product dimension, daily rank snapshots, same-day
prices, price history, reviews and product load flags.

Each operator computes the new state of a table from the stored state and a
batch of raw rows, as a set-based job. Order-dependent rules (first listing of
a day wins, the first copy of a review wins, the last price of a day wins) are
expressed with ``min_by``/``max_by`` over the arrival key ``(loaded_at, seq)``,
which Spark evaluates as partial aggregates: a promoted product that appears
in most listing runs is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import first_arrival, last_arrival
from rankwise.schemas import PRICE_HISTORY_COLUMNS, PRODUCT_COLUMNS, RANK_HISTORY_COLUMNS, REVIEW_COLUMNS


def _ts(value: dt.datetime | str) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def valid_listing_rows(listings: DataFrame) -> DataFrame:
    """Listing rows the dimension accepts: a name that is neither NULL nor
    empty and a non-empty code. A missing scrape time means the load time."""
    return (listings
            .where(F.col("product_name").isNotNull() & (F.col("product_name") != "")
                   & F.col("asin").isNotNull() & (F.col("asin") != ""))
            .withColumn("scraped_at", F.coalesce("scraped_at", "loaded_at")))


def first_listing_per_day(listings: DataFrame) -> DataFrame:
    """One row per (asin, day): the first valid listing row of that day.

    Exact repeated deliveries share their arrival key, so they collapse here
    without a separate de-duplication shuffle.
    """
    cols = ["category", "rank_position", "product_name", "product_url", "scraped_at", "loaded_at", "seq"]
    return (valid_listing_rows(listings)
            .withColumn("day", F.to_date("scraped_at"))
            .groupBy("asin", "day")
            .agg(first_arrival(cols).alias("r"))
            .select("asin", "day", "r.*"))


def daily_rank_snapshots(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing rows that become daily rank snapshots.

    A row is kept when its day is later than the product's latest stored day
    and later than the day of every earlier valid row of the same product, in
    any category. Only the first row of a (product, day) can pass, so the rule
    runs on one row per product-day: the running maximum is a window over a
    product's days, bounded by the time span, not by its listing count.
    """
    return snapshots_from_firsts(history, first_listing_per_day(listings))


def snapshots_from_firsts(history: DataFrame, firsts: DataFrame) -> DataFrame:
    """:func:`daily_rank_snapshots` from the first listing row of each
    (asin, day), as kept by :func:`first_listing_per_day` or a stream's state."""
    stored = history.groupBy("asin").agg(F.max(F.to_date("scraped_at")).alias("_stored_day"))
    earlier = (Window.partitionBy("asin").orderBy("loaded_at", "seq")
               .rowsBetween(Window.unboundedPreceding, -1))
    kept = (firsts.withColumn("_prev_day", F.max("day").over(earlier))
            .join(stored, "asin", "left")
            .where((F.col("_stored_day").isNull() | (F.col("day") > F.col("_stored_day")))
                   & (F.col("_prev_day").isNull() | (F.col("day") > F.col("_prev_day")))))
    return kept.select("asin", "category", "rank_position", "scraped_at", "loaded_at", "seq")


def _same_day_details(details: DataFrame) -> DataFrame:
    return (details.where(F.col("scraped_at").isNotNull())
            .select("asin", F.to_date("scraped_at").alias("day"),
                    F.col("loaded_at").alias("_d_loaded"), F.col("seq").alias("_d_seq"),
                    F.col("price").alias("_d_price")))


def attach_same_day_price(snapshots: DataFrame, details: DataFrame) -> DataFrame:
    """Price of the latest same-day detail row loaded strictly before each new
    snapshot (kept even when that price is NULL), and whether one existed.

    An as-of join: equi-join on (asin, day), bound on arrival, then
    ``max_by``. The aggregate groups on a superset of the join keys, so it
    reuses the join's partitioning without another shuffle.
    """
    snaps = snapshots.withColumn("day", F.to_date("scraped_at"))
    earlier = F.col("_d_loaded") < F.col("loaded_at")
    key = F.struct(F.col("_d_loaded"), F.col("_d_seq"))
    return (snaps.join(_same_day_details(details), ["asin", "day"], "left")
            .groupBy("asin", "day", "scraped_at", "category", "rank_position", "loaded_at")
            .agg(F.max_by("_d_price", F.when(earlier, key)).alias("price_before"),
                 (F.count_if(F.coalesce(earlier, F.lit(False))) > 0).alias("had_candidate"))
            .select("asin", "scraped_at", "category", "rank_position", "loaded_at",
                    "price_before", "had_candidate"))


def with_price_flags(history: DataFrame) -> DataFrame:
    """The rank history with flags that say whether a snapshot has a price, whatever was stored."""
    return history.withColumn("has_price_this_date", F.col("price_on_date").isNotNull())


def backfill_rank_price(history: DataFrame, snapshots: DataFrame, details: DataFrame,
                        backfill_stored: bool = True) -> DataFrame:
    """The rank history after a batch, with each snapshot's final same-day price.

    New snapshots take ``coalesce(before, after)``: ``before`` as in
    :func:`attach_same_day_price`, ``after`` the first non-NULL price among
    same-day detail rows not loaded earlier. Stored snapshots keep a price once
    set; with ``backfill_stored`` an unpriced one takes the first non-NULL
    same-day price of ``details``, which must then be rows that arrived after
    the stored history (a batch's own detail rows). A listing batch applied to
    a warehouse whose detail rows are all older passes ``False``. Stored priced
    rows skip the join entirely.
    """
    stored = with_price_flags(history.select(*RANK_HISTORY_COLUMNS))
    if not backfill_stored:
        priced_new = backfill_rank_price(stored.limit(0), snapshots, details)
        return stored.unionByName(priced_new)
    priced = stored.where(F.col("price_on_date").isNotNull())
    unpriced = (stored.where(F.col("price_on_date").isNull())
                .select("asin", "category", "rank_position", "scraped_at", "loaded_at",
                        F.lit(False).alias("_new")))
    new = snapshots.select("asin", "category", "rank_position", "scraped_at", "loaded_at",
                           F.lit(True).alias("_new"))
    open_rows = unpriced.unionByName(new).withColumn("day", F.to_date("scraped_at"))
    key = F.struct(F.col("_d_loaded"), F.col("_d_seq"))
    before_cond = F.col("_new") & (F.col("_d_loaded") < F.col("loaded_at"))
    after_cond = ((~F.col("_new") | (F.col("_d_loaded") >= F.col("loaded_at")))
                  & F.col("_d_price").isNotNull())
    filled = (open_rows.join(_same_day_details(details), ["asin", "day"], "left")
              .groupBy("asin", "day", "scraped_at", "category", "rank_position", "loaded_at", "_new")
              .agg(F.max_by("_d_price", F.when(before_cond, key)).alias("_before"),
                   F.min_by("_d_price", F.when(after_cond, key)).alias("_after"))
              .withColumn("price_on_date", F.coalesce("_before", "_after"))
              .withColumn("has_price_this_date", F.col("price_on_date").isNotNull())
              .select(*RANK_HISTORY_COLUMNS))
    return priced.unionByName(filled)


def upsert_products(products: DataFrame, listings: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Apply one batch of listing rows to the product dimension.

    A new product takes its first valid row; a known one is refreshed by its
    first valid row scraped on a later day than its ``updated_at``, so the
    dimension changes at most once a day and a detail load earlier that day
    (which moves ``updated_at``) blocks the refresh. NULL links become ''.
    """
    now = _ts(as_of)
    firsts = first_listing_per_day(listings)
    known = products.select("asin", F.to_date("updated_at").alias("_upd_day"), F.lit(True).alias("_known"))
    winners = (firsts.join(known, "asin", "left")
               .where(F.col("_known").isNull() | (F.col("day") > F.col("_upd_day")))
               .groupBy("asin")
               .agg(first_arrival(["product_name", "product_url", "category"]).alias("w")))
    p = products.alias("p")
    w = winners.alias("w")
    merged = p.join(w, F.col("p.asin") == F.col("w.asin"), "full")
    has_w = F.col("w.asin").isNotNull()
    is_new = F.col("p.asin").isNull()
    return merged.select(
        F.coalesce(F.col("p.asin"), F.col("w.asin")).alias("asin"),
        F.when(has_w, F.col("w.w.product_name")).otherwise(F.col("p.product_name")).alias("product_name"),
        F.when(has_w, F.coalesce(F.col("w.w.product_url"), F.lit(""))).otherwise(F.col("p.product_url"))
        .alias("product_url"),
        F.when(has_w, F.col("w.w.category")).otherwise(F.col("p.category")).alias("category"),
        F.when(is_new, F.lit(False)).otherwise(F.col("p.has_details")).alias("has_details"),
        F.when(is_new, F.lit(False)).otherwise(F.col("p.has_price_history")).alias("has_price_history"),
        F.col("p.last_details_scrape").alias("last_details_scrape"),
        F.col("p.last_price_scrape").alias("last_price_scrape"),
        F.when(is_new, now).otherwise(F.col("p.created_at")).alias("created_at"),
        F.when(has_w, now).otherwise(F.col("p.updated_at")).alias("updated_at"),
    )


def saved_prices(details: DataFrame) -> DataFrame:
    """Detail rows whose price would be stored: neither NULL nor zero."""
    return details.where(F.col("price").isNotNull() & (F.col("price") != 0))


def upsert_price_history(prices: DataFrame, details: DataFrame) -> DataFrame:
    """One price per product per load day; the day's last price wins; NULL and
    zero prices are skipped; new rows get source 'product_page'."""
    winners = (saved_prices(details)
               .withColumn("price_date", F.to_date("loaded_at"))
               .groupBy("asin", "price_date")
               .agg(last_arrival(["price", "loaded_at"]).alias("_w")))
    stored = prices.select(*PRICE_HISTORY_COLUMNS, F.lit(True).alias("_stored"))
    merged = stored.join(winners, ["asin", "price_date"], "full")
    has_w = F.col("_w").isNotNull()
    return merged.select(
        "asin", "price_date",
        F.when(has_w, F.col("_w.price")).otherwise(F.col("price")).alias("price"),
        F.when(F.col("_stored").isNotNull(), F.col("source")).otherwise(F.lit("product_page")).alias("source"),
        F.when(has_w, F.col("_w.loaded_at")).otherwise(F.col("inserted_at")).alias("inserted_at"),
    )


def _rating_ok(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("rating").isNull() | F.col("rating").between(1, 5))


def first_review_copies(incoming: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The first copy of each (asin, review_id) among rows with a valid rating.

    ``columns`` names the fields to keep (default: all, with ``seq``). The
    first copy is one ``min_by`` over a struct of the kept fields, which the
    optimizer cannot prune afterwards, so a caller needing a few fields names
    them and the scan reads only those.
    """
    cols = ([c for c in REVIEW_COLUMNS if c not in ("asin", "review_id")] + ["seq"]
            if columns is None else list(columns))
    valid = _rating_ok(incoming)
    if not cols:
        return valid.select("asin", "review_id").distinct()
    return (valid.groupBy("asin", "review_id")
            .agg(first_arrival(cols).alias("r"))
            .select("asin", "review_id", "r.*"))


def unseen_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """First copies of the incoming (asin, review_id) pairs not in ``stored``."""
    firsts = first_review_copies(incoming)
    return firsts.join(stored.select("asin", "review_id"), ["asin", "review_id"], "left_anti").select(
        *REVIEW_COLUMNS)


def insert_new_reviews(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Add unseen (asin, review_id) pairs; the first copy wins and later
    copies, even edited ones, are skipped. Re-applying a batch changes nothing."""
    if stored is None:
        return first_review_copies(incoming).select(*REVIEW_COLUMNS)
    return stored.select(*REVIEW_COLUMNS).unionByName(unseen_reviews(stored, incoming))


def review_load_counts(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per load (``loaded_at``): rows added as new reviews and rows skipped."""
    firsts = first_review_copies(incoming).select("asin", "review_id", F.col("seq").alias("_win_seq"),
                                                  F.col("loaded_at").alias("_win_loaded"))
    if stored is not None:
        firsts = firsts.join(stored.select("asin", "review_id"), ["asin", "review_id"], "left_anti")
    tagged = (incoming.join(firsts, ["asin", "review_id"], "left")
              .withColumn("_is_new", (F.col("_win_seq") == F.col("seq"))
                          & (F.col("_win_loaded") == F.col("loaded_at"))))
    # Exact repeated deliveries share the winner's arrival key; only one of them is new.
    counted = tagged.groupBy("loaded_at", "seq", "asin", "review_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.coalesce("_is_new", F.lit(False))).alias("_is_new"))
    return (counted.groupBy("loaded_at")
            .agg(F.sum(F.when(F.col("_is_new"), 1).otherwise(0)).cast("long").alias("new_reviews"),
                 F.sum(F.col("_copies") - F.when(F.col("_is_new"), 1).otherwise(0)).cast("long")
                 .alias("skipped_reviews")))


def upsert_reviews(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Alternative merge: the latest copy of each review replaces earlier values."""
    rows = _rating_ok(incoming).select(*REVIEW_COLUMNS, "seq")
    if stored is not None:
        rows = stored.select(*REVIEW_COLUMNS, F.lit(-1).cast("long").alias("seq")).unionByName(rows)
    cols = [c for c in REVIEW_COLUMNS if c not in ("asin", "review_id")]
    return (rows.groupBy("asin", "review_id").agg(last_arrival(cols).alias("r"))
            .select("asin", "review_id", "r.*").select(*REVIEW_COLUMNS))


def _mark(products: DataFrame, loads: DataFrame, flag: str, when_col: str) -> DataFrame:
    latest = loads.groupBy("asin").agg(F.max("loaded_at").alias("_m"))
    j = products.join(latest, "asin", "left")
    hit = F.col("_m").isNotNull()
    out = []
    for c in PRODUCT_COLUMNS:
        if c == flag:
            out.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c in (when_col, "updated_at"):
            out.append(F.when(hit, F.col("_m")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def mark_price_loaded(products: DataFrame, details: DataFrame) -> DataFrame:
    """Set ``has_price_history``, ``last_price_scrape`` and ``updated_at`` for
    products whose detail loads saved a price (not NULL, not zero)."""
    return _mark(products, saved_prices(details), "has_price_history", "last_price_scrape")


def mark_details_loaded(products: DataFrame, details: DataFrame) -> DataFrame:
    """Set ``has_details``, ``last_details_scrape`` and ``updated_at`` for
    products that received detail rows."""
    return _mark(products, details, "has_details", "last_details_scrape")



# Plain SQL (DuckDB) stating each result row by row, used to test the
# set-based operators above against a direct reading of the rules.

VALID_LISTINGS_SQL = """
SELECT DISTINCT category, rank_position, asin, product_name, product_url,
       COALESCE(scraped_at, loaded_at) AS scraped_at, loaded_at, seq
FROM best_sellers WHERE product_name IS NOT NULL AND product_name <> '' AND asin <> ''
"""

DAILY_RANK_SNAPSHOTS_SQL = f"""
WITH v AS ({VALID_LISTINGS_SQL}),
r AS (SELECT *, CAST(scraped_at AS DATE) AS day,
             MAX(CAST(scraped_at AS DATE)) OVER (PARTITION BY asin ORDER BY loaded_at, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_day FROM v),
s AS (SELECT asin, MAX(CAST(scraped_at AS DATE)) AS stored_day FROM rank_history GROUP BY asin)
SELECT r.asin, r.category, r.rank_position, r.scraped_at, r.loaded_at, r.seq
FROM r LEFT JOIN s ON s.asin = r.asin
WHERE (s.stored_day IS NULL OR r.day > s.stored_day) AND (r.prev_day IS NULL OR r.day > r.prev_day)
"""

SAME_DAY_DETAILS_SQL = """
SELECT asin, CAST(scraped_at AS DATE) AS day, loaded_at, seq, price
FROM product_details WHERE scraped_at IS NOT NULL
"""

ATTACH_SAME_DAY_PRICE_SQL = f"""
WITH snaps AS ({DAILY_RANK_SNAPSHOTS_SQL}), d AS ({SAME_DAY_DETAILS_SQL})
SELECT s.asin, s.scraped_at, s.category, s.rank_position, s.loaded_at,
       (SELECT d.price FROM d WHERE d.asin = s.asin AND d.day = CAST(s.scraped_at AS DATE)
          AND d.loaded_at < s.loaded_at ORDER BY d.loaded_at DESC, d.seq DESC LIMIT 1) AS price_before,
       EXISTS (SELECT 1 FROM d WHERE d.asin = s.asin AND d.day = CAST(s.scraped_at AS DATE)
          AND d.loaded_at < s.loaded_at) AS had_candidate
FROM snaps s
"""

BACKFILL_RANK_PRICE_SQL = f"""
WITH snaps AS ({DAILY_RANK_SNAPSHOTS_SQL}), d AS ({SAME_DAY_DETAILS_SQL}),
new_rows AS (
  SELECT s.asin, s.category, s.rank_position, s.scraped_at, s.loaded_at,
         COALESCE(
           (SELECT d.price FROM d WHERE d.asin = s.asin AND d.day = CAST(s.scraped_at AS DATE)
              AND d.loaded_at < s.loaded_at ORDER BY d.loaded_at DESC, d.seq DESC LIMIT 1),
           (SELECT d.price FROM d WHERE d.asin = s.asin AND d.day = CAST(s.scraped_at AS DATE)
              AND d.loaded_at >= s.loaded_at AND d.price IS NOT NULL ORDER BY d.loaded_at, d.seq LIMIT 1))
           AS price_on_date
  FROM snaps s),
old_rows AS (
  SELECT h.asin, h.category, h.rank_position, h.scraped_at, h.loaded_at,
         COALESCE(h.price_on_date,
           (SELECT d.price FROM d WHERE d.asin = h.asin AND d.day = CAST(h.scraped_at AS DATE)
              AND d.price IS NOT NULL ORDER BY d.loaded_at, d.seq LIMIT 1)) AS price_on_date
  FROM rank_history h),
u AS (SELECT * FROM new_rows UNION ALL SELECT * FROM old_rows)
SELECT asin, category, rank_position, price_on_date IS NOT NULL AS has_price_this_date, price_on_date,
       scraped_at, loaded_at FROM u
"""

UPSERT_PRODUCTS_SQL = f"""
WITH v AS ({VALID_LISTINGS_SQL}),
cand AS (SELECT v.*, row_number() OVER (PARTITION BY v.asin ORDER BY v.loaded_at, v.seq) AS rn
         FROM v LEFT JOIN products p ON p.asin = v.asin
         WHERE p.asin IS NULL OR CAST(v.scraped_at AS DATE) > CAST(p.updated_at AS DATE)),
w AS (SELECT * FROM cand WHERE rn = 1)
SELECT COALESCE(p.asin, w.asin) AS asin,
       CASE WHEN w.asin IS NOT NULL THEN w.product_name ELSE p.product_name END AS product_name,
       CASE WHEN w.asin IS NOT NULL THEN COALESCE(w.product_url, '') ELSE p.product_url END AS product_url,
       CASE WHEN w.asin IS NOT NULL THEN w.category ELSE p.category END AS category,
       COALESCE(p.has_details, false) AS has_details, COALESCE(p.has_price_history, false) AS has_price_history,
       p.last_details_scrape, p.last_price_scrape,
       COALESCE(p.created_at, TIMESTAMP '2026-04-01 00:00:00') AS created_at,
       CASE WHEN w.asin IS NOT NULL THEN TIMESTAMP '2026-04-01 00:00:00' ELSE p.updated_at END AS updated_at
FROM products p FULL JOIN w ON p.asin = w.asin
"""

UPSERT_PRICE_HISTORY_SQL = """
WITH inc AS (SELECT asin, CAST(loaded_at AS DATE) AS price_date, price, loaded_at,
                    row_number() OVER (PARTITION BY asin, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, seq DESC) AS rn
             FROM product_details WHERE price IS NOT NULL AND price <> 0),
w AS (SELECT * FROM inc WHERE rn = 1)
SELECT COALESCE(h.asin, w.asin) AS asin, COALESCE(h.price_date, w.price_date) AS price_date,
       CASE WHEN w.asin IS NOT NULL THEN w.price ELSE h.price END AS price,
       CASE WHEN h.asin IS NOT NULL THEN h.source ELSE 'product_page' END AS source,
       CASE WHEN w.asin IS NOT NULL THEN w.loaded_at ELSE h.inserted_at END AS inserted_at
FROM price_history h FULL JOIN w ON h.asin = w.asin AND h.price_date = w.price_date
"""

INSERT_NEW_REVIEWS_SQL = """
SELECT asin, review_id, rating, review_date, country, title, review_text, verified_purchase,
       helpful_count, scraped_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY asin, review_id ORDER BY loaded_at, seq) AS rn
      FROM reviews WHERE rating IS NULL OR rating BETWEEN 1 AND 5) WHERE rn = 1
"""

UPSERT_REVIEWS_SQL = """
SELECT asin, review_id, rating, review_date, country, title, review_text, verified_purchase,
       helpful_count, scraped_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY asin, review_id ORDER BY loaded_at DESC, seq DESC) AS rn
      FROM reviews WHERE rating IS NULL OR rating BETWEEN 1 AND 5) WHERE rn = 1
"""


def _mark_sql(flag: str, when_col: str, where: str) -> str:
    other = "has_details" if flag == "has_price_history" else "has_price_history"
    other_when = "last_details_scrape" if when_col == "last_price_scrape" else "last_price_scrape"
    cols = {
        flag: f"CASE WHEN m.m IS NOT NULL THEN true ELSE p.{flag} END AS {flag}",
        other: f"p.{other}",
        when_col: f"CASE WHEN m.m IS NOT NULL THEN m.m ELSE p.{when_col} END AS {when_col}",
        other_when: f"p.{other_when}",
    }
    return f"""
SELECT p.asin, p.product_name, p.product_url, p.category, {cols['has_details']}, {cols['has_price_history']},
       {cols['last_details_scrape']}, {cols['last_price_scrape']}, p.created_at,
       CASE WHEN m.m IS NOT NULL THEN m.m ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN (SELECT asin, MAX(loaded_at) AS m FROM product_details {where} GROUP BY asin) m
  ON m.asin = p.asin
"""


MARK_PRICE_LOADED_SQL = _mark_sql("has_price_history", "last_price_scrape",
                                  "WHERE price IS NOT NULL AND price <> 0")
MARK_DETAILS_LOADED_SQL = _mark_sql("has_details", "last_details_scrape", "")
