"""Product periods, review loads and the audit on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import sf_dir
from rankwise.operators import catalog as K
from rankwise.operators import models as M
from rankwise.plans import jobs


def _day(d: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2026, 3, d, hour)


def test_periods_of_names_and_categories(spark):
    products = spark.createDataFrame([("A", "Lamp", "home", _day(3))],
                                     "asin string, product_name string, category string, updated_at timestamp_ntz")
    listings = spark.createDataFrame([
        ("A", " Lamp\n", "home", _day(1), _day(1), 1),
        ("A", "Late copy", "home", _day(1), _day(9), 1),      # a later arrival of the same date
        ("A", "Other", "home", _day(3), _day(3), 2),          # the dimension's row holds on this date
        ("A", "Lamp XL", "home", None, _day(5), 3),
        ("A", "Lamp", "home", _day(6), _day(6), 4),
        ("A", "Lamp", None, _day(7), _day(7), 5),
        ("A", " \n ", "home", _day(8), _day(8), 6), ("", "No code", "home", _day(8), _day(8), 7),
    ], "asin string, product_name string, category string, scraped_at timestamp_ntz, loaded_at timestamp_ntz, seq long")
    rows = K.product_change_history(products, listings).orderBy("valid_from").collect()
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.product_name, r.category, r.days_seen) for r in rows]
    assert got == [(1, 4, "Lamp", "home", 2), (5, 5, "Lamp XL", "home", 1), (6, 6, "Lamp", "home", 1),
                   (7, None, "Lamp", None, 1)]


def test_review_loads_add_up(spark):
    reviews = spark.createDataFrame([
        ("A", "r1", 5, _day(1), 1), ("A", "r1", 5, _day(1), 1),   # one delivery, stored twice
        ("A", "r2", 9, _day(1), 2), ("A", "r1", 4, _day(2), 1), ("A", "r2", None, _day(2), 2),
        ("A", "R1", 3, _day(2), 3), ("B", "r1", 0, _day(2), 4),
    ], "asin string, review_id string, rating int, loaded_at timestamp_ntz, seq long")
    got = {(r.asin, r.loaded_at.day): (r.incoming, r.new_reviews, r.skipped, r.rejected)
           for r in K.review_load_report(reviews).collect()}
    assert got == {("A", 1): (2, 1, 0, 1), ("A", 2): (3, 2, 1, 0), ("B", 2): (1, 0, 0, 1)}


def test_replay_stays_in_the_jvm(spark):
    plan = jobs.replay_core_history(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan and "Python" not in plan


def test_no_feature_of_the_entry_model_is_constant(spark):
    scored = jobs.top10_entry_model(spark, sf_dir("sf0.1"))
    distinct = scored.agg(*[F.count_distinct(c).alias(c) for c in M.FEATURES]).first().asDict()
    assert min(distinct.values()) > 1, distinct
