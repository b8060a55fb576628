"""A small warehouse history applied batch by batch, with results worked out by hand.

Eight loads in January 2026 (scrape time equals load time except the late
listing of step 8): two listing runs on the 5th, detail loads before and after
the 6th's run, a forced visit whose NULL price hides an earlier one, and a
late row for a day that has no snapshot.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rankwise.operators import analysis as E
from rankwise.operators import refresh as Q
from rankwise.operators import warehouse as W
from rankwise.schemas import DDL


def T(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


LISTINGS = [  # step, category, rank, asin, name, scraped_at, loaded_at
    (1, "audio", 1, "P1", "Buds, black", T(5, 9), T(5, 9)),
    (1, "audio", 3, "P3", "Hub", T(5, 9), T(5, 9)),
    (1, "audio", 11, "P2", "Cable", T(5, 9), T(5, 9)),
    (2, "pc", 2, "P1", "Buds, white", T(5, 9, 10), T(5, 9, 10)),
    (7, "audio", 3, "P1", "Buds v2, black", T(6, 9), T(6, 9)),
    (7, "audio", 7, "P2", "Cable v2", T(6, 9), T(6, 9)),
    (8, "audio", 1, "P3", "Old hub", T(4, 9), T(6, 12)),
]
DETAILS = [  # step, asin, price, rating, loaded_at
    (3, "P1", Decimal("20.00"), None, T(5, 10)),
    (4, "P1", Decimal("18.00"), None, T(5, 11)),
    (5, "P2", Decimal("5.00"), None, T(6, 8)),
    (6, "P2", None, Decimal("4.10"), T(6, 8, 30)),
]
REVIEWS = [  # step, asin, review_id, rating, country, loaded_at
    (3, "P1", "A", 5, "Spain", T(5, 10)), (3, "P1", "B", 4, "Mexico", T(5, 10)),
    (4, "P1", "A", 1, "Spain", T(5, 11)),
]


def _listing_batch(spark, step):
    rows = [(c, r, a, n, f"/dp/{a}", s, l, i) for i, (st, c, r, a, n, s, l) in enumerate(LISTINGS) if st == step]
    return spark.createDataFrame(rows, DDL["best_sellers"])


def _detail_batch(spark, step):
    rows = [(a, "Acme", p, r, None, None, l, l, i) for i, (st, a, p, r, l) in enumerate(DETAILS) if st == step]
    return spark.createDataFrame(rows, DDL["product_details"])


def _review_batch(spark, step):
    rows = [(a, rid, rt, None, c, None, None, True, None, l, l, i)
            for i, (st, a, rid, rt, c, l) in enumerate(REVIEWS) if st == step]
    return spark.createDataFrame(rows, DDL["reviews"])


@pytest.fixture(scope="module")
def warehouse(spark):
    products = spark.createDataFrame([], DDL["products"])
    history = spark.createDataFrame([], DDL["rank_history"])
    prices = spark.createDataFrame([], DDL["price_history"])
    details = spark.createDataFrame([], DDL["product_details"])
    reviews = None
    for step in range(1, 9):
        lst = _listing_batch(spark, step)
        det = _detail_batch(spark, step)
        rev = _review_batch(spark, step)
        if lst.count():
            as_of = max(r[6] for r in LISTINGS if r[0] == step)
            products = W.upsert_products(products, lst, as_of)
            snaps = W.daily_rank_snapshots(history, lst)
            history = W.backfill_rank_price(history, snaps, details, backfill_stored=False)
        if det.count():
            details = details.unionByName(det)
            prices = W.upsert_price_history(prices, det)
            products = W.mark_price_loaded(W.mark_details_loaded(products, det), det)
            empty = history.limit(0).select("asin", "category", "rank_position", "scraped_at", "loaded_at")
            history = W.backfill_rank_price(history, empty, det)
        if rev.count():
            reviews = W.insert_new_reviews(reviews, rev)
        # Each load's state is the next load's input: cut the lineage as a written table would.
        products, history, prices, details = (df.checkpoint() for df in (products, history, prices, details))
        reviews = reviews.checkpoint() if reviews is not None else None
    return {"products": products, "history": history, "prices": prices, "details": details, "reviews": reviews}


def test_dimension(warehouse):
    got = {r["asin"]: (r["product_name"], r["category"], r["has_details"], r["has_price_history"])
           for r in warehouse["products"].collect()}
    assert got == {"P1": ("Buds v2, black", "audio", True, True), "P2": ("Cable", "audio", True, True),
                   "P3": ("Hub", "audio", False, False)}


def test_rank_history_and_prices(warehouse):
    got = sorted((r["asin"], r["scraped_at"].day, r["rank_position"], r["price_on_date"], r["has_price_this_date"])
                 for r in warehouse["history"].collect())
    assert got == sorted([("P1", 5, 1, Decimal("20.00"), True), ("P3", 5, 3, None, False),
                          ("P2", 5, 11, None, False), ("P1", 6, 3, None, False), ("P2", 6, 7, None, False)])


def test_price_history(warehouse):
    got = sorted((r["asin"], r["price_date"].day, r["price"], r["source"]) for r in warehouse["prices"].collect())
    assert got == [("P1", 5, Decimal("18.00"), "product_page"), ("P2", 6, Decimal("5.00"), "product_page")]


def test_reviews_first_copy_wins(warehouse, spark):
    got = sorted((r["review_id"], r["rating"]) for r in warehouse["reviews"].collect())
    assert got == [("A", 5), ("B", 4)]
    raw = _review_batch(spark, 3).unionByName(_review_batch(spark, 4))
    assert sorted((r["review_id"], r["rating"]) for r in W.upsert_reviews(None, raw).collect()) == [("A", 1), ("B", 4)]


def test_statistics_and_refresh(warehouse):
    p, h = warehouse["products"], warehouse["history"]
    assert round(E.pct_with_details(p).first()["pct"], 2) == 66.67
    assert round(E.pct_with_price_history(p).first()["pct"], 2) == 66.67
    stats = {r["asin"]: (r["avg_rank"], r["median_rank"], r["std_rank"], r["rank_range"], r["observations"])
             for r in E.rank_stats(h, p).collect()}
    assert stats == {"P1": (2.0, 2.0, 1.0, 2, 2), "P2": (9.0, 9.0, 2.0, 4, 2), "P3": (3.0, 3.0, 0.0, 0, 1)}
    stale = [r["asin"] for r in Q.stale_products(p, T(6, 12)).orderBy("priority").collect()]
    assert stale == ["P3", "P1"]


def test_replay_rebuilds_the_dimension(spark, warehouse):
    from rankwise.plans.replay import replay_core_history

    listings = None
    for step in range(1, 9):
        b = _listing_batch(spark, step)
        listings = b if listings is None else listings.unionByName(b)
    products = spark.createDataFrame([], DDL["products"])
    got = {r["asin"]: (r["product_name"], r["category"], r["has_details"], r["has_price_history"],
                       r["updated_at"], r["created_at"])
           for r in replay_core_history(products, listings, warehouse["details"]).collect()}
    want = {r["asin"]: (r["product_name"], r["category"], r["has_details"], r["has_price_history"],
                        r["updated_at"], r["created_at"])
            for r in warehouse["products"].collect()}
    assert got == want
