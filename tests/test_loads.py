"""The composed loads against plain-Python recomputation from the same pages,
and idempotence of their writes."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from conftest import sf_dir
from rankwise.operators import clean as C
from rankwise.operators import warehouse as W
from rankwise.plans import batches as B
from rankwise.plans import jobs
from rankwise.schemas import PRICE_HISTORY_COLUMNS, PRODUCT_COLUMNS, RANK_HISTORY_COLUMNS
from rankwise.sources import sinks
from rankwise.sources.tables import Warehouse

AS_OF = "2026-04-04 00:00:00"


def _same(got, want, columns, label):
    assert_same_rows(rows_of_spark(got, columns), rows_of_spark(want, columns), label)


def _valid(v):
    return v is not None and v not in ("", "N/A")


def test_listing_load_rerun_replaces_its_batch(spark):
    t = Warehouse(spark, sf_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="listing-load-")
    batch = B.listing_batch(t, t.listing_pages, AS_OF)
    first = B.write_listing_batch(batch, t, root, AS_OF)
    n = spark.read.parquet(first["best_sellers"]).count()
    second = B.write_listing_batch(batch, t, root, AS_OF)
    assert first == second
    assert spark.read.parquet(second["best_sellers"]).count() == n
    months = {r["month"] for r in spark.read.parquet(second["best_sellers"]).select("month").collect()}
    assert months and all(m.day == 1 for m in months)


def test_strict_listing_load_stops_before_writing(spark):
    t = Warehouse(spark, sf_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="listing-load-")
    batch = B.listing_batch(t, t.listing_pages, AS_OF)
    long_code = batch.rows.limit(1).withColumn("asin", F.lit("X" * 21))  # made up for the test
    batch.constraint_rejects = C.check_constraints(long_code, "best_sellers")[1]
    with pytest.raises(ValueError, match="nothing was written"):
        B.write_listing_batch(batch, t, root, AS_OF, strict=True)
    assert os.listdir(root) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_load_changes_merge_to_whole_tables(spark, folder):
    t = Warehouse(spark, sf_dir(folder))
    batch = B.listing_batch(t, t.listing_pages, AS_OF)
    root = tempfile.mkdtemp(prefix="listing-load-")
    B.write_listing_batch(batch, t, root, AS_OF)
    valid = C.check_constraints(batch.rows, "best_sellers")[0]
    products = B.loaded(t, root).products
    _same(products, W.upsert_products(t.products, valid, AS_OF), PRODUCT_COLUMNS, "products")
    history = B.loaded(t, root).rank_history
    whole = W.backfill_rank_price(t.rank_history, W.daily_rank_snapshots(t.rank_history, valid),
                                  t.product_details, backfill_stored=False)
    _same(history, whole, RANK_HISTORY_COLUMNS, "rank_history")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_load_changes_merge_to_whole_tables(spark, folder):
    t = Warehouse(spark, sf_dir(folder))
    batch = B.detail_batch(t, t.product_pages, AS_OF, force=True)
    root = tempfile.mkdtemp(prefix="detail-load-")
    B.write_detail_batch(batch, t, root, AS_OF)
    details = batch.details.persist()
    products = B.loaded(t, root).products
    _same(products, W.mark_price_loaded(W.mark_details_loaded(t.products, details), details),
          PRODUCT_COLUMNS, "products")
    prices = B.loaded(t, root).price_history
    _same(prices, W.upsert_price_history(t.price_history, details), PRICE_HISTORY_COLUMNS, "price_history")
    history = B.loaded(t, root).rank_history
    empty = t.rank_history.limit(0).select("asin", "category", "rank_position", "scraped_at", "loaded_at")
    _same(history, W.backfill_rank_price(t.rank_history, empty, details), RANK_HISTORY_COLUMNS, "rank_history")
    stored = W.insert_new_reviews(None, t.reviews).select("asin", "review_id")
    added = spark.read.parquet(f"{root}/reviews")
    assert added.join(stored, ["asin", "review_id"]).count() == 0
    assert added.groupBy("asin", "review_id").count().where("count > 1").count() == 0
    log = batch.attempts.where("reviews_added > 0").count()
    assert (added.count() > 0) == (log > 0)


def test_a_load_replaces_only_the_months_it_touches(spark):
    root = tempfile.mkdtemp(prefix="months-")
    schema = "k STRING, day DATE, v INT"
    day = lambda text: dt.date.fromisoformat(text)
    stored = spark.createDataFrame([("a", day("2026-01-05"), 1), ("b", day("2026-01-06"), 2), ("a", day("2026-02-01"), 3), (None, day("2026-02-02"), 4)], schema)
    january = spark.createDataFrame([("a", day("2026-01-05"), 10), ("c", day("2026-01-07"), 5)], schema)
    february = spark.createDataFrame([(None, day("2026-02-02"), 40)], schema)
    for _ in range(2):
        sinks.replace_months(january, stored, root, "t", ["k", "day"], "day")
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/t/month=2026-01-01/*.parquet")}
    assert [os.path.basename(f) for f in glob.glob(f"{root}/t/month=*")] == ["month=2026-01-01"]
    sinks.replace_months(february, stored, root, "t", ["k", "day"], "day")
    assert files and files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/t/month=2026-01-01/*.parquet")}
    got = sinks.loaded_months(stored, root, "t", "day").collect()
    assert sorted((r.k or "", r.v) for r in got) == [("", 40), ("a", 3), ("a", 10), ("b", 2), ("c", 5)]


def test_the_newest_load_wins_per_key(spark):
    root = tempfile.mkdtemp(prefix="rows-")
    stored = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "k STRING, v INT")
    sinks.write_batch(spark.createDataFrame([("a", 10), (None, 30)], "k STRING, v INT"), root, "t", "batch=20260401T000000")
    sinks.write_batch(spark.createDataFrame([("a", 100), ("c", 5)], "k STRING, v INT"), root, "t", "batch=20260402T000000")
    got = sorted(sinks.loaded_rows(stored, root, "t", ["k"]).collect(), key=lambda r: (r["k"] or "", r["v"]))
    assert [(r["k"], r["v"]) for r in got] == [(None, 30), ("a", 100), ("b", 2), ("b", 2), ("c", 5)]


def test_details_of_a_few_products_skip_other_row_groups(spark):
    root = tempfile.mkdtemp(prefix="details-")
    rows = spark.range(2000).select(
        F.format_string("B%05d", F.col("id") * 2).alias("asin"), F.lit(None).cast("string").alias("brand"), F.lit(1).cast("decimal(10,2)").alias("price"),
        F.lit(None).cast("decimal(3,2)").alias("avg_rating"), F.lit(None).cast("int").alias("total_reviews"),
        F.lit(None).cast("map<string,string>").alias("rating_distribution"),
        *[F.lit("2026-04-01 00:00:00").cast("timestamp_ntz").alias(c) for c in ("scraped_at", "loaded_at")], F.col("id").alias("seq"))
    sinks.append_details(rows.coalesce(1), root, AS_OF)

    def scanned(*asins):
        found = sinks.details_of(spark, root, asins)
        count = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return count, scan.metrics().apply("numOutputRows").value()

    assert scanned("B00010", "B00400")[0] == 2
    # The code lies between others of the file; only the Bloom filter can tell that it is missing.
    assert scanned("B00401") == (0, 0)
    assert scanned() == (0, 0)


def test_weekly_refresh(spark):
    data_dir = sf_dir("sf0.001")
    t = Warehouse(spark, data_dir)
    root = tempfile.mkdtemp(prefix="weekly-")
    first = jobs.weekly_refresh(spark, data_dir, root).collect()
    assert Counter(first) == Counter(jobs.weekly_refresh(spark, data_dir, root).collect())

    # Row by row: March rows, then listed cards, then prices of successful visits.
    march = W.backfill_rank_price(t.rank_history, W.daily_rank_snapshots(t.rank_history, t.best_sellers), t.product_details).collect()
    last = defaultdict(lambda: dt.date.min)
    for r in march:
        last[r.asin] = max(last[r.asin], r.scraped_at.date())
    want = {(r.asin, r.scraped_at): [r.category, r.rank_position, r.price_on_date] for r in march}
    newest = {}
    for d in sorted(t.product_details.where("scraped_at is not null").collect(), key=lambda d: (d.loaded_at, d.seq)):
        newest[d.asin, d.scraped_at.date()] = d.price
    for r in sorted(jobs.load_listing_batch(spark, data_dir).collect(), key=lambda r: (r.scraped_at, r.category, r.rank_position)):
        if r.scraped_at.date() > last[r.asin]:
            last[r.asin] = r.scraped_at.date()
            want[r.asin, r.scraped_at] = [r.category, r.rank_position, newest.get((r.asin, r.scraped_at.date()))]
    typed = {(r.run_id, r.seq): r.price for r in jobs.normalize_details(spark, data_dir).collect()}
    found = {}
    for v in sorted(jobs.load_detail_batch(spark, data_dir).where("status = 'success'").collect(), key=lambda v: (v.scraped_at, v.run_id, v.seq)):
        if typed[v.run_id, v.seq] is not None:
            found.setdefault((v.asin, v.scraped_at.date()), typed[v.run_id, v.seq])
    for (asin, at), row in want.items():
        row[2] = row[2] if row[2] is not None else found.get((asin, at.date()))
    assert {(r.asin, r.scraped_at): [r.category, r.rank_position, r.price_on_date] for r in first} == want
    assert all(r.has_price_this_date == (r.price_on_date is not None) for r in first) and len(want) == len(first)


def test_strict_weekly_refresh_stops_before_writing(spark):
    root = tempfile.mkdtemp(prefix="weekly-")
    with pytest.raises(ValueError, match="nothing was written"):
        jobs.weekly_refresh(spark, sf_dir("odd"), root, strict=True)
    assert os.listdir(root) == []
