"""Rebuild the product dimension by replaying every raw load in arrival order,
each batch at its own load time.

The refresh rule is sequential per product: a listing refreshes the product
only if its ``updated_at`` falls on an earlier day than both the listing's
scrape day and its load day, and both refreshes and detail loads move
``updated_at``. Within one load day only the first qualifying listing before
that day's first detail load can refresh, so each product's events are first
reduced, with partial aggregates, to one row per (load day, scrape day) for
listings and one row per load day for details. The sequential replay then
runs per product over those few rows, as a fold over an array of its load days,
bounded by the time span rather than by how often the product is listed. Across tables a
detail row is earlier than a listing row only when its ``loaded_at`` is
strictly smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.ordering import first_arrival
from rankwise.operators.warehouse import saved_prices, valid_listing_rows
from rankwise.schemas import PRODUCT_COLUMNS

EVENT_SCHEMA = (
    "asin STRING, kind STRING, load_day DATE, l_loaded TIMESTAMP_NTZ, l_seq BIGINT, scraped_day DATE, "
    "name STRING, url STRING, category STRING, d_first TIMESTAMP_NTZ, d_max TIMESTAMP_NTZ, p_max TIMESTAMP_NTZ, "
    "product_name STRING, product_url STRING, p_category STRING, has_details BOOLEAN, has_price_history BOOLEAN, "
    "last_details_scrape TIMESTAMP_NTZ, last_price_scrape TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ")


def _shape(df: DataFrame, present: dict[str, F.Column]) -> DataFrame:
    types = {c.split()[0]: c.split()[1] for c in EVENT_SCHEMA.split(", ")}
    return df.select(*[present.get(c, F.lit(None).cast(t)).alias(c) for c, t in types.items()])


def listing_events(listings: DataFrame) -> DataFrame:
    """One event per (asin, load day, scrape day): its first valid listing row."""
    lst = (valid_listing_rows(listings)
           .withColumn("load_day", F.to_date("loaded_at")).withColumn("scraped_day", F.to_date("scraped_at"))
           .groupBy("asin", "load_day", "scraped_day")
           .agg(first_arrival(["loaded_at", "seq", "product_name", "product_url", "category"]).alias("r")))
    return _shape(lst, {"asin": F.col("asin"), "kind": F.lit("L"), "load_day": F.col("load_day"),
                        "l_loaded": F.col("r.loaded_at"), "l_seq": F.col("r.seq"),
                        "scraped_day": F.col("scraped_day"), "name": F.col("r.product_name"),
                        "url": F.col("r.product_url"), "category": F.col("r.category")})


def detail_events(details: DataFrame) -> DataFrame:
    """One event per (asin, load day) of detail rows: first and last load
    time, and the last load time of a saved (non-NULL, non-zero) price."""
    priced = F.col("price").isNotNull() & (F.col("price") != 0)
    det = (details.withColumn("load_day", F.to_date("loaded_at")).groupBy("asin", "load_day")
           .agg(F.min("loaded_at").alias("d_first"), F.max("loaded_at").alias("d_max"),
                F.max(F.when(priced, F.col("loaded_at"))).alias("p_max")))
    return _shape(det, {"asin": F.col("asin"), "kind": F.lit("D"), "load_day": F.col("load_day"),
                        "d_first": F.col("d_first"), "d_max": F.col("d_max"), "p_max": F.col("p_max")})


def stored_events(products: DataFrame) -> DataFrame:
    """The stored dimension rows, as the starting state of each replay."""
    return _shape(products, {"asin": F.col("asin"), "kind": F.lit("P"),
                             "product_name": F.col("product_name"), "product_url": F.col("product_url"),
                             "p_category": F.col("category"), "has_details": F.col("has_details"),
                             "has_price_history": F.col("has_price_history"),
                             "last_details_scrape": F.col("last_details_scrape"),
                             "last_price_scrape": F.col("last_price_scrape"),
                             "created_at": F.col("created_at"), "updated_at": F.col("updated_at")})


def compact_events(events: DataFrame) -> DataFrame:
    """Merge event rows of the same key (as when state meets a new batch)."""
    lst = (events.where(F.col("kind") == "L").groupBy("asin", "load_day", "scraped_day")
           .agg(F.min_by(F.struct("l_loaded", "l_seq", "name", "url", "category"),
                         F.struct("l_loaded", "l_seq")).alias("r")))
    lst = _shape(lst, {"asin": F.col("asin"), "kind": F.lit("L"), "load_day": F.col("load_day"),
                       "l_loaded": F.col("r.l_loaded"), "l_seq": F.col("r.l_seq"),
                       "scraped_day": F.col("scraped_day"), "name": F.col("r.name"), "url": F.col("r.url"),
                       "category": F.col("r.category")})
    det = (events.where(F.col("kind") == "D").groupBy("asin", "load_day")
           .agg(F.min("d_first").alias("d_first"), F.max("d_max").alias("d_max"), F.max("p_max").alias("p_max")))
    det = _shape(det, {"asin": F.col("asin"), "kind": F.lit("D"), "load_day": F.col("load_day"),
                       "d_first": F.col("d_first"), "d_max": F.col("d_max"), "p_max": F.col("p_max")})
    return lst.unionByName(det)


def product_events(products: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Each product's stored row and compacted load events, in one shape."""
    return stored_events(products).unionByName(listing_events(listings)).unionByName(detail_events(details))


_STATE = [c for c in PRODUCT_COLUMNS if c != "asin"]


def _replay_day(state: Column, day: Column) -> Column:
    """A product's dimension row after one load day; NULL while the product is unknown."""
    updated = F.to_date(state["updated_at"])

    def refreshes(listing: Column) -> Column:
        in_time = day["d_first"].isNull() | (listing["l_loaded"] <= day["d_first"])
        due = updated.isNull() | ((listing["scraped_day"] > updated) & (day["load_day"] > updated))
        return state.isNull() | (in_time & due)

    def after(listing: Column) -> Column:
        known, listed = state.isNotNull(), listing.isNotNull()
        # Details loaded before a product's first listing have nothing to mark.
        counts = known | (day["d_max"] >= listing["l_loaded"])
        detailed = F.when(counts, day["d_max"])
        priced = F.when(known | (day["p_max"] >= listing["l_loaded"]), day["p_max"])

        def pick(new: Column, old: str) -> Column:
            return F.when(listed, new).otherwise(state[old])

        row = {
            "product_name": pick(listing["name"], "product_name"),
            "product_url": pick(F.coalesce(listing["url"], F.lit("")), "product_url"),
            "category": pick(listing["category"], "category"),
            "has_details": F.coalesce(state["has_details"], F.lit(False)) | detailed.isNotNull(),
            "has_price_history": F.coalesce(state["has_price_history"], F.lit(False)) | priced.isNotNull(),
            "last_details_scrape": F.greatest(state["last_details_scrape"], detailed),
            "last_price_scrape": F.greatest(state["last_price_scrape"], priced),
            "created_at": F.when(known, state["created_at"]).otherwise(listing["l_loaded"]),
            "updated_at": F.greatest(pick(listing["l_loaded"], "updated_at"), detailed)}
        return F.when(known | listed, F.struct(*[row[c].alias(c) for c in _STATE]))

    # A one-element array gives the chosen listing a name, so it is looked up once.
    chosen = F.array(F.get(F.filter(day["listings"], refreshes), F.lit(0)))
    return F.get(F.transform(chosen, after), F.lit(0))


def replay_core_history(products: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """The product dimension after replaying every raw load in arrival order."""
    return replay_events(product_events(products, listings, details))


def replay_events(events: DataFrame) -> DataFrame:
    """The dimension rows of the products present in ``events``."""
    stored = F.struct("product_name", "product_url", F.col("p_category").alias("category"),
                      *[c for c in _STATE if c not in ("product_name", "product_url", "category")])
    listing = F.struct("l_loaded", "l_seq", "scraped_day", "name", "url", "category")
    by_day = events.groupBy("asin", "load_day").agg(
        F.max(F.when(F.col("kind") == "P", stored)).alias("stored"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "L", listing))).alias("listings"),
        F.min("d_first").alias("d_first"), F.max("d_max").alias("d_max"), F.max("p_max").alias("p_max"))
    day = F.when(F.col("load_day").isNotNull(), F.struct("load_day", "listings", "d_first", "d_max", "p_max"))
    products = by_day.groupBy("asin").agg(F.max("stored").alias("stored"), F.sort_array(F.collect_list(day)).alias("days"))
    state = F.filter(F.array(F.aggregate("days", F.col("stored"), _replay_day)), lambda s: s.isNotNull())
    return products.select("asin", F.inline(state)).select(*PRODUCT_COLUMNS)
