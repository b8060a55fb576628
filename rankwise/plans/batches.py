"""Composed loads: stored pages through extraction, validation and the
warehouse merges, for all categories and runs at once.

A load computes, for each table it changes, only the rows it adds or
replaces: the touched products, the stored history rows of the touched
(product, day) pairs, the upserted (product, day) prices and the unseen
reviews. Stored tables are read only for the products of the batch (semi
joins on a batch-sized key set), so a load costs what the batch holds, not
what the warehouse holds. :mod:`rankwise.sources.sinks` writes the changes, so that a rerun
changes nothing, and :func:`loaded` gives the warehouse after the loads of a folder.
Parsed pages feed several outputs; they are
checkpointed once to the session's checkpoint folder, which also cuts the
lineage that a lost executor would otherwise recompute through Python.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.ordering import number_rows
from rankwise.operators import clean as C
from rankwise.operators import extract as X
from rankwise.operators import refresh as Q
from rankwise.operators import warehouse as W
from rankwise.schemas import DETAIL_COLUMNS, LISTING_COLUMNS, PRODUCT_COLUMNS, REVIEW_COLUMNS
from rankwise.session import checkpoint_root
from rankwise.sources import sinks
from rankwise.sources.tables import Warehouse


def _ts(value: dt.datetime | str) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def reliable(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared checkpoint folder (never executor-local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


HISTORY_KEYS = ["asin", "category", "rank_position", "scraped_at", "loaded_at"]


def listing_load(as_of: dt.datetime | str) -> str:
    return f"{sinks.batch_id_of(as_of)}-listings"


def detail_load(as_of: dt.datetime | str) -> str:
    """Sorts after the listing load of the same time."""
    return f"{sinks.batch_id_of(as_of)}-products"


def loaded(stored: Warehouse, root: str, before: str | None = None) -> Warehouse:
    """The warehouse as the loads under ``root``, or those ``before`` one of them, leave it.

    Months of rank and price history are replaced in place, so they always show the last load.
    """
    return stored.replaced(
        products=sinks.loaded_rows(stored.products, root, "products", ["asin"], before),
        rank_history=W.with_price_flags(sinks.loaded_months(stored.rank_history, root, "rank_history", "scraped_at")),
        price_history=sinks.loaded_months(stored.price_history, root, "price_history", "price_date"),
        reviews=sinks.loaded_rows(stored.reviews.select(*REVIEW_COLUMNS), root, "reviews", ["asin", "review_id"], before))


@dataclass
class ListingBatch:
    rows: DataFrame            # valid ranked cards landed as raw listing rows
    rejected_cards: DataFrame  # cards without code or name, with the reason
    constraint_rejects: DataFrame
    products: DataFrame        # dimension rows of the listed products, after the batch
    rank_history: DataFrame    # the new daily snapshots
    run_stats: DataFrame


def listing_batch(state: Warehouse, pages: DataFrame, as_of: dt.datetime | str) -> ListingBatch:
    """Compute one listing load over all stored pages of all categories.

    Ranks close up over the valid cards of each run; ``seq`` numbers the
    batch in (scraped_at, category, rank_position) order, the arrival order
    the dimension and snapshot rules depend on.
    """
    parsed = reliable(X.parse_listing_pages(pages, state.categories, state.marketplaces))
    items = X.extract_listing_items(parsed)
    ranked = C.assign_ranks(C.filter_valid_listings(items))
    rows = ranked.select("category", "scraped_at", "rank_position", "asin",
                         F.col("name").alias("product_name"), F.col("url").alias("product_url"),
                         _ts(as_of).alias("loaded_at"))
    # Numbered rows feed every output; numbering samples and offsets the rows, so
    # the result is checkpointed once rather than recomputed by each plan.
    rows = reliable(number_rows(rows, [F.col("scraped_at"), F.col("category"), F.col("rank_position")], "seq")
                    .select(*LISTING_COLUMNS))
    valid, rejects = C.check_constraints(rows, "best_sellers")
    touched = valid.select("asin").distinct()
    products = W.upsert_products(state.products.join(touched, "asin", "left_semi"), valid, as_of)
    snapshots = W.daily_rank_snapshots(state.rank_history.join(touched, "asin", "left_semi"), valid)
    # Stored snapshots are left alone by a listing load; its changes are the new snapshots.
    new_history = W.backfill_rank_price(state.rank_history.limit(0), snapshots,
                                        state.product_details.join(touched, "asin", "left_semi"))
    return ListingBatch(rows=rows, rejected_cards=C.invalid_listing_cards(items), constraint_rejects=rejects,
                        products=products, rank_history=new_history, run_stats=Q.listing_run_stats(parsed))


def write_listing_batch(batch: ListingBatch, stored: Warehouse, root: str, as_of: dt.datetime | str, strict: bool = False) -> dict[str, str]:
    """Land the batch beside the earlier loads of ``stored`` under ``root``: raw rows by month, quarantine, new dimension and history.

    With ``strict``, a row that breaks a constraint stops the load before anything is written.
    """
    if strict and not batch.constraint_rejects.isEmpty():
        raise ValueError("listing rows break the warehouse constraints; nothing was written")
    bid = listing_load(as_of)
    valid = batch.rows.join(batch.constraint_rejects.select("loaded_at", "seq"), ["loaded_at", "seq"], "left_anti")
    paths = {"best_sellers": sinks.append_listings(valid, root, as_of)}
    paths["rejected_cards"] = sinks.write_batch(batch.rejected_cards, root, "rejected_cards", bid)
    paths["constraint_rejects"] = sinks.write_batch(batch.constraint_rejects, root, "constraint_rejects", bid)
    paths["products"] = sinks.write_batch(batch.products.select(*PRODUCT_COLUMNS), root, "products", bid)
    paths["rank_history"] = sinks.replace_months(reliable(batch.rank_history), stored.rank_history, root, "rank_history", HISTORY_KEYS, "scraped_at")
    paths["listing_run_stats"] = sinks.write_batch(batch.run_stats, root, "listing_run_stats", bid)
    return paths


@dataclass
class DetailBatch:
    attempts: DataFrame
    details: DataFrame         # typed detail rows of saved visits
    price_history: DataFrame   # the upserted (product, day) prices
    reviews: DataFrame         # the unseen reviews
    review_counts: DataFrame
    products: DataFrame        # dimension rows of the loaded products, after the batch
    rank_history: DataFrame    # stored snapshots the batch could price, after backfill


def detail_batch(state: Warehouse, pages: DataFrame, as_of: dt.datetime | str,
                 force: bool = True) -> DetailBatch:
    """Compute one detail load from stored product-page visits.

    Each visit is classified (forced runs skip the same-day test); a success
    stores a typed detail row, a non-zero price for its load day, and its
    unseen reviews. Values the detail table cannot hold turn a visit into
    ``no_data``. Product flags and unpriced same-day snapshots follow.
    """
    parsed = reliable(X.parse_product_pages(pages))
    typed = reliable(C.normalize_details(X.extract_product_fields(parsed)))
    flagged = parsed.join(typed.select("run_id", "seq", "rejected"), ["run_id", "seq"], "left")
    attempts = C.classify_attempts(flagged, state.products, force=force, reject_overflow=True)
    # Numbered visits feed every output; numbering samples and offsets the rows, so
    # the result is checkpointed once rather than recomputed by each plan.
    visit_no = reliable(number_rows(attempts.select("run_id", "seq", "asin", "scraped_at", "status"),
                                    [F.col("scraped_at"), F.col("run_id"), F.col("seq")], "visit_no"))
    stars = parsed.select("run_id", "seq", X.star_map(parsed).alias("rating_distribution"))
    ok = visit_no.where(F.col("status") == "success")
    details = (ok.join(typed.drop("asin"), ["run_id", "seq"]).join(stars, ["run_id", "seq"])
               .select("asin", "brand", "price", "avg_rating", "total_reviews", "rating_distribution",
                       "scraped_at", _ts(as_of).alias("loaded_at"), F.col("visit_no").alias("seq")))
    visited = parsed.select("asin").distinct()
    stored_keys = state.reviews.join(visited, "asin", "left_semi").select("asin", "review_id").distinct()
    page_reviews = reliable(C.normalize_reviews(X.extract_reviews(parsed), keep=["position"])
                            .join(ok.select("run_id", "seq", "visit_no", "scraped_at"), ["run_id", "seq"]))
    incoming = page_reviews.select(
        "asin", "review_id", "rating", "review_date", "country", "title", "review_text", "verified_purchase",
        "helpful_count", "scraped_at", _ts(as_of).alias("loaded_at"),
        # Visits come in order, and so do the reviews of each page.
        (F.shiftleft("visit_no", 20) + F.col("position")).alias("seq"), "bad_date", "visit_no")
    first_seen = (incoming.join(stored_keys, ["asin", "review_id"], "left_anti")
                  .groupBy("asin", "review_id").agg(F.min("visit_no").alias("visit_no")))
    added = first_seen.groupBy("visit_no").agg(F.count(F.lit(1)).cast("int").alias("reviews_added"))
    savable = incoming.where(~F.col("bad_date")).select(*REVIEW_COLUMNS, "seq")
    log = (visit_no.join(added, "visit_no", "left")
           .join(typed.select("run_id", "seq", "price"), ["run_id", "seq"], "left")
           .select("run_id", "seq", "asin", "scraped_at", "status",
                   (F.col("status") == "success").alias("details_saved"),
                   ((F.col("status") == "success") & F.coalesce(F.col("price") != 0, F.lit(False)))
                   .alias("price_saved"),
                   F.when(F.col("status") == "success", F.coalesce("reviews_added", F.lit(0)))
                   .otherwise(F.lit(0)).cast("int").alias("reviews_added")))
    loaded = details.select("asin").distinct()
    products = W.mark_price_loaded(W.mark_details_loaded(state.products.join(loaded, "asin", "left_semi"),
                                                         details), details)
    # Only unpriced snapshots of a (product, day) with a detail row of the batch can change.
    days = (details.where(F.col("scraped_at").isNotNull())
            .select(F.col("asin").alias("_asin"), F.to_date("scraped_at").alias("_day")).distinct())
    same_day = (F.col("asin") == F.col("_asin")) & (F.to_date("scraped_at") == F.col("_day"))
    open_history = state.rank_history.where(F.col("price_on_date").isNull()).join(days, same_day, "left_semi")
    empty = state.rank_history.limit(0).select("asin", "category", "rank_position", "scraped_at", "loaded_at")
    price_keys = (W.saved_prices(details).select("asin", F.to_date("loaded_at").alias("price_date"))
                  .distinct())
    stored_prices = state.price_history.join(price_keys, ["asin", "price_date"], "left_semi")
    return DetailBatch(attempts=log, details=details.select(*DETAIL_COLUMNS),
                       price_history=W.upsert_price_history(stored_prices, details),
                       reviews=W.unseen_reviews(stored_keys, savable),
                       review_counts=W.review_load_counts(stored_keys, savable),
                       products=products, rank_history=W.backfill_rank_price(open_history, empty, details))


def write_detail_batch(batch: DetailBatch, stored: Warehouse, root: str, as_of: dt.datetime | str) -> dict[str, str]:
    """Land the batch beside the earlier loads of ``stored`` under ``root``."""
    bid = detail_load(as_of)
    paths = {"product_details": sinks.append_details(batch.details, root, as_of)}
    paths["price_history"] = sinks.replace_months(reliable(batch.price_history), stored.price_history, root, "price_history", ["asin", "price_date"], "price_date")
    paths["reviews"] = sinks.write_batch(batch.reviews, root, "reviews", bid)
    paths["review_counts"] = sinks.write_batch(batch.review_counts, root, "review_counts", bid)
    paths["products"] = sinks.write_batch(batch.products.select(*PRODUCT_COLUMNS), root, "products", bid)
    paths["rank_history"] = sinks.replace_months(reliable(batch.rank_history), stored.rank_history, root, "rank_history", HISTORY_KEYS, "scraped_at")
    paths["attempts"] = sinks.write_batch(batch.attempts, root, "attempts", bid)
    return paths
