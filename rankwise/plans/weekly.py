"""The weekly run: raw rows that have landed, then all stored listing pages, then all product pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from rankwise.operators import clean as C
from rankwise.operators import warehouse as W
from rankwise.plans import batches as B
from rankwise.plans.replay import replay_core_history
from rankwise.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS
from rankwise.sources import sinks
from rankwise.sources.tables import Warehouse

#: The load of the raw rows comes before the page loads of the same run.
RAW_LOAD = "batch=00000000T000000"


def weekly_refresh(stored: Warehouse, root: str, as_of: dt.datetime | str, strict: bool = False) -> DataFrame:
    """Bring the ``stored`` warehouse up to ``as_of`` and return its rank history.

    All changes go under ``root``, where :func:`rankwise.plans.batches.loaded` reads the whole warehouse back; a
    second run replaces them by the same rows. Raw rows that break a constraint are written to
    ``raw_rejects`` with the reasons. With ``strict``, one such raw or listed row stops the run before anything is written.
    """
    rejects = [C.check_constraints(stored.table(name), name)[1] for name in ("best_sellers", "product_details", "reviews")]
    rejected = B.reliable(rejects[0].unionByName(rejects[1]).unionByName(rejects[2]))
    if strict and not rejected.isEmpty():
        raise ValueError("raw rows break the warehouse constraints; nothing was written")
    snapshots = W.daily_rank_snapshots(stored.rank_history, stored.best_sellers)
    raw = stored.replaced(
        rank_history=B.reliable(W.backfill_rank_price(stored.rank_history, snapshots, stored.product_details)),
        price_history=B.reliable(W.upsert_price_history(stored.price_history, stored.product_details)),
        products=B.reliable(replay_core_history(stored.products, stored.best_sellers, stored.product_details)),
        reviews=B.reliable(W.insert_new_reviews(None, stored.reviews)))
    listed = B.listing_batch(raw, stored.listing_pages, as_of)
    if strict and not listed.constraint_rejects.isEmpty():
        raise ValueError("listing rows break the warehouse constraints; nothing was written")

    sinks.write_batch(rejected, root, "raw_rejects", RAW_LOAD)
    sinks.replace_months(raw.rank_history, stored.rank_history, root, "rank_history", B.HISTORY_KEYS, "scraped_at")
    sinks.replace_months(raw.price_history, stored.price_history, root, "price_history", ["asin", "price_date"], "price_date")
    sinks.write_batch(raw.products.select(*PRODUCT_COLUMNS), root, "products", RAW_LOAD)
    sinks.write_batch(raw.reviews.select(*REVIEW_COLUMNS), root, "reviews", RAW_LOAD)
    B.write_listing_batch(listed, stored, root, as_of)
    now = B.loaded(stored, root, before=B.detail_load(as_of))
    B.write_detail_batch(B.detail_batch(now, stored.product_pages, as_of), stored, root, as_of)
    return B.loaded(stored, root).rank_history
