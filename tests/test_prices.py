"""Ranks around price changes on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from rankwise.operators import prices as P


def _rows(spark):
    start = dt.date(2026, 3, 10)
    prices = spark.createDataFrame([("A", start - dt.timedelta(30), 9), ("A", start, 8), ("A", start + dt.timedelta(1), None),
                                    ("A", start + dt.timedelta(4), 8), ("B", start, 5)], "asin string, price_date date, price int")
    ranks = {-8: 90, -7: 10, -1: 20, 0: 99, 1: 4, 7: 8, 8: 90}
    history = spark.createDataFrame(
        [("A", dt.datetime.combine(start + dt.timedelta(d), dt.time(23)), "home", r) for d, r in ranks.items()],
        "asin string, scraped_at timestamp_ntz, category string, rank_position int")
    return prices, history


def test_ranks_count_from_one_to_seven_days_around_a_change(spark):
    got = P.price_change_rank_response(*_rows(spark)).collect()
    assert [tuple(r) for r in got] == [("home", "cut", 1, 9.0, 1.0)]


def test_price_changes_are_not_gathered_on_one_machine(spark, tmp_path):
    stored = []
    for name, rows in zip(["prices", "history"], _rows(spark)):
        rows.write.parquet(f"{tmp_path}/{name}")  # only stored tables have a known size, small enough to be broadcast
        stored.append(spark.read.parquet(f"{tmp_path}/{name}"))
    plan = P.price_change_rank_response(*stored)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
