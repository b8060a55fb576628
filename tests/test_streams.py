"""Streams end where the batch operators end: same rows however the input is
split into micro-batches, across a stop and restart, and when a micro-batch
is replayed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from conftest import sf_dir
from rankwise.functions.ordering import newest
from rankwise.operators import warehouse as W
from rankwise.plans import jobs
from rankwise.plans.replay import replay_core_history
from rankwise.sources.tables import Warehouse
from rankwise.streaming import core as SC
from rankwise.streaming import landing as LD
from rankwise.streaming import listings as SL
from rankwise.streaming import prices as SP
from rankwise.streaming import reviews as SR
from rankwise.streaming.changes import changes, write_changes

DATA = "sf0.01"


def _same(a, b, label):
    cols = [c for c in a.columns]
    assert_same_rows(rows_of_spark(a, cols), rows_of_spark(b, cols), label)


def _split_landing(spark, df, root, ts_col="loaded_at"):
    """Land the first half of the load days, return a function landing the rest."""
    days = sorted(r[0] for r in df.select(F.date_format(ts_col, "yyyy-MM-dd")).distinct().collect())
    cut = days[len(days) // 2]
    first = df.where(F.date_format(ts_col, "yyyy-MM-dd") < cut)
    rest = df.where(F.date_format(ts_col, "yyyy-MM-dd") >= cut)
    landing = f"{root}/landing"
    LD.land_by_day(first, landing, ts_col)

    def land_rest():
        day = F.coalesce(F.date_format(F.col(ts_col), "yyyy-MM-dd"), F.lit("unknown"))
        (rest.withColumn("load_day", day).repartition("load_day").write.mode("append")
         .partitionBy("load_day").parquet(landing))
    return landing, land_rest


def test_review_stream_restart_equals_batch(spark):
    t = Warehouse(spark, sf_dir(DATA))
    root = tempfile.mkdtemp(prefix="review-stream-")
    landing, land_rest = _split_landing(spark, t.reviews, root)
    proc = SR.ReviewStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "reviews", files_per_batch=3))
    land_rest()
    proc = SR.ReviewStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "reviews", files_per_batch=5))
    _same(proc.result(), W.insert_new_reviews(None, t.reviews), "reviews")
    counts = proc.counts().agg(F.sum("new_reviews")).first()[0]
    assert counts == proc.result().count()


def test_repeated_micro_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="changes-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_changes(rows, f"{root}/changes", 0)
    for _ in range(2):
        write_changes(rows.where("k = 2").withColumn("v", F.lit("c")), f"{root}/changes", 1)
        assert sorted(map(tuple, newest(changes(spark, root, "k int, v string"), ["k"]).collect())) == [(1, "a"), (2, "c")]


def test_price_stream_equals_batch(spark):
    t = Warehouse(spark, sf_dir(DATA))
    root = tempfile.mkdtemp(prefix="price-stream-")
    landing, land_rest = _split_landing(spark, t.product_details, root)
    proc = SP.PriceStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "product_details", files_per_batch=2))
    land_rest()
    proc.run(LD.read_landing_stream(spark, landing, "product_details", files_per_batch=4))
    _same(proc.result(t.price_history), W.upsert_price_history(t.price_history, t.product_details), "prices")


def test_core_stream_equals_batch(spark):
    t = Warehouse(spark, sf_dir(DATA))
    root = tempfile.mkdtemp(prefix="core-stream-")
    tagged = SC.tag_raw_rows(t.best_sellers, t.product_details)
    landing, land_rest = _split_landing(spark, tagged, root)
    proc = SC.CoreStream(spark, f"{root}/state")
    proc.seed(t.rank_history, t.products)
    proc.run(LD.read_landing_stream(spark, landing, schema=SC.TAGGED_SCHEMA, files_per_batch=4), files_per_batch=20)
    land_rest()
    proc = SC.CoreStream(spark, f"{root}/state")
    proc.seed(t.rank_history, t.products)
    proc.run(LD.read_landing_stream(spark, landing, schema=SC.TAGGED_SCHEMA, files_per_batch=7), files_per_batch=30)
    snaps = W.daily_rank_snapshots(t.rank_history, t.best_sellers)
    _same(proc.result(), W.backfill_rank_price(t.rank_history, snaps, t.product_details), "core")
    _same(proc.dimension(), replay_core_history(t.products, t.best_sellers, t.product_details), "dimension")


def test_listing_stream_equals_batch_load(spark):
    data_dir = sf_dir(DATA)
    got = jobs.stream_listing_extraction(spark, data_dir).drop("loaded_at")
    want = jobs.load_listing_batch(spark, data_dir).drop("loaded_at")
    _same(got, want, "listing stream")


def test_quality_stream_equals_batch(spark):
    t = Warehouse(spark, sf_dir(DATA))
    root = tempfile.mkdtemp(prefix="quality-stream-")
    landing, land_rest = _split_landing(spark, t.best_sellers, root)
    proc = SL.ListingQualityStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "best_sellers", files_per_batch=2))
    land_rest()
    proc.run(LD.read_landing_stream(spark, landing, "best_sellers", files_per_batch=3))
    _same(proc.result(), SL.quality_figures(SL.quality_counts(t.best_sellers)), "quality")
    assert os.path.isdir(root)
