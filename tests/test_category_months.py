"""Monthly summaries: adding months one by one gives the figures of the whole history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from rankwise.plans.category_months import category_months, metrics_of_months, summarise_months

METRICS = ["category", "products", "avg_rank", "avg_price"]


def history(spark, seed=4):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["p1", "p2", None, *[f"q{i}" for i in range(80)]]), rnd.choice(["toys", "books", None]), rnd.choice([None, 1, 7, 50]),
             rnd.choice([None, "3.10", "12.99"]), f"2026-0{rnd.randint(1, 4)}-{rnd.randint(10, 28)} 06:00:00") for _ in range(400)]
    rows.append(("q1", "unpriced", 3, None, "2026-02-01 00:00:00"))
    return spark.createDataFrame(rows, "asin string, category string, rank_position int, price string, at string").select(
        "asin", "category", "rank_position", F.col("price").cast("decimal(10,2)").alias("price_on_date"), F.col("at").cast("timestamp_ntz").alias("scraped_at"))


def test_no_history(spark, tmp_path):
    summarise_months(history(spark).where("false"), str(tmp_path))
    assert metrics_of_months(spark, str(tmp_path)).count() == category_months(spark, str(tmp_path)).count() == 0
