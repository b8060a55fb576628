"""Views and reports on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rankwise.operators import analysis as E
from rankwise.plans import jobs
from rankwise.plans.adhoc import warehouse_sql
from rankwise.sources.tables import Warehouse

from conftest import sf_dir


def _day(n, hour=6):
    return dt.datetime(2026, 2, n, hour)


def _tables(spark):
    """P1 has two detail rows of one time, P2 one, P3 none; P1 ranks in two categories."""
    history = spark.createDataFrame(
        [("P1", "audio", 3, True, 9.5, _day(1)), ("P1", "audio", 12, False, None, _day(2)), ("P1", "toys", 10, False, None, _day(1)),
         ("P2", "audio", 8, False, None, _day(1)), ("P2", "audio", 9, False, None, _day(3)), ("P3", "audio", 1, False, None, _day(3))],
        "asin string, category string, rank_position int, has_price_this_date boolean, price_on_date double, scraped_at timestamp_ntz")
    products = spark.createDataFrame([("P1", "Buds, black"), ("P2", "Cable"), ("P3", "Lamp")], "asin string, product_name string")
    details = spark.createDataFrame(
        [("P1", "Acme", 9.0, 4.5, 10, None, _day(2)), ("P1", "ACME", 8.0, 4.5, 11, None, _day(2)),
         ("P2", "Plug", 5.0, 4.0, 3, None, _day(1)), ("P2", "Plug", 6.0, 4.1, 4, None, _day(2))],
        "asin string, brand string, price double, avg_rating double, total_reviews int, rating_distribution map<string,string>, "
        "scraped_at timestamp_ntz")
    return history, products, details


def test_jobs_leave_valid_rows_and_load_counts(spark, tmp_path):
    raw = Warehouse(spark, sf_dir("sf0.001"))
    rejects = jobs.check_constraints(spark, sf_dir("sf0.001"), str(tmp_path / "valid"))
    assert rejects.where("reason = 'unique'").count() > 0
    valid = spark.read.parquet(str(tmp_path / "valid" / "reviews" / "valid=true")).drop("reasons")
    checked = {r["table_name"]: (r["rows"], r["rejected"]) for r in spark.read.parquet(str(tmp_path / "valid" / "counts")).collect()}
    assert checked["reviews"] == (raw.reviews.count(), raw.reviews.count() - valid.count())
    assert checked["best_sellers"][0] == raw.best_sellers.count()
    assert valid.columns == raw.reviews.columns and valid.groupBy("asin", "review_id").count().where("count > 1").isEmpty()
    kept = jobs.insert_new_reviews(spark, sf_dir("sf0.001"), str(tmp_path / "load"))
    counts = spark.read.parquet(str(tmp_path / "load" / "counts")).groupBy().sum("new_reviews", "skipped_reviews").first()
    assert counts[0] == kept.count() and sum(counts) == raw.reviews.count()


def test_histogram_with_a_given_number_of_bins(spark):
    prices = spark.createDataFrame([("c", float(v)) for v in (0, 1, 4, 9, 10)], "category string, price double")
    got = E.top_price_histogram(prices, bins=2).collect()
    assert sorted((r["bin_low"], r["bin_high"], r["count"]) for r in got) == [(0, 5, 3), (5, 10, 2)]
