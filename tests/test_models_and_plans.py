"""Held-out quality of the entry model, sketch error bounds on real tables,
attempt statuses on worked cases, and checks of the physical plans."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from rankwise.operators import clean as C
from rankwise.plans import jobs
from rankwise.sources.tables import Warehouse


def test_entry_model_beats_chance_on_held_out_products(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.top10_entry_model(spark, sf_dir("sf0.1"))
    test = scored.where("split = 'test'").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.75


def test_price_quantile_sketch_within_one_percent(spark):
    data_dir = sf_dir("sf0.1")
    got = {r["category"]: r for r in jobs.approx_price_quantiles(spark, data_dir).collect()}
    t = Warehouse(spark, data_dir)
    from rankwise.operators.approx import detail_categories
    rows = detail_categories(t.product_details, t.products, t.best_sellers).where("price IS NOT NULL") \
        .select("category", F.col("price").cast("double").alias("p")).collect()
    for cat, r in got.items():
        vals = np.sort([x["p"] for x in rows if x["category"] == cat])
        n = len(vals)
        assert r["n"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            positions = np.nonzero(vals == r[name])[0]
            assert len(positions), (cat, name)
            target = p * (n - 1)
            assert min(abs(positions - target)) <= max(1, 0.01 * n), (cat, name)


def test_review_country_shares(spark):
    data_dir = sf_dir("sf0.1")
    got = {r["country"]: r["reviews"] for r in jobs.approx_review_countries(spark, data_dir).collect()}
    rev = Warehouse(spark, data_dir).reviews.where("country IS NOT NULL")
    exact = {r["country"]: r["count"] for r in rev.groupBy("country").count().collect()}
    total = sum(exact.values())
    for c, n in exact.items():
        if n > 0.02 * total:
            assert abs(got[c] - n) <= 0.005 * total
        if n < 0.005 * total:
            assert c not in got


STATUS_CASES = [  # error_kind, message, price, rating, brand, count -> status (made-up visits)
    ("timeout", "Timed out", None, None, None, None, "network_error"),
    ("connection", "reset", None, None, None, None, "network_error"),
    ("other", "HTTP 429 Too Many", None, None, None, None, "server_error"),
    ("other", "failed to generate token", None, None, None, None, "server_error"),
    ("other", "boom", None, None, None, None, "unknown_error"),
    ("interrupt", "stopped", "10", None, None, None, "interrupted"),
    (None, None, "10", None, None, None, "success"),
    (None, None, None, "4.1", None, None, "success"),
    (None, None, None, None, "Acme", None, "no_data"),
    (None, None, None, None, None, None, "server_error"),
]


def test_attempt_status_cases(spark):
    ts = dt.datetime(2026, 4, 1, 6, 0)
    rows = [("r", i, f"A{i}", ts, k, m, p, r, b, c) for i, (k, m, p, r, b, c, _) in enumerate(STATUS_CASES)]
    parsed = spark.createDataFrame(rows, "run_id string, seq bigint, asin string, scraped_at timestamp_ntz, "
                                         "error_kind string, error_message string, price_text string, "
                                         "rating_text string, brand string, review_count_text string")
    products = spark.createDataFrame([], "asin string, last_details_scrape timestamp_ntz")
    got = {r["seq"]: r["status"] for r in C.classify_attempts(parsed, products).collect()}
    assert got == {i: case[-1] for i, case in enumerate(STATUS_CASES)}


def test_same_day_skip_after_a_success(spark):
    day = dt.datetime(2026, 4, 1)
    rows = [("r", 1, "A", day.replace(hour=6), None, None, None, None, None, None),
            ("r", 2, "A", day.replace(hour=7), None, None, "10", None, None, None),
            ("r", 3, "A", day.replace(hour=8), None, None, "11", None, None, None),
            ("r", 4, "A", day.replace(hour=9), "interrupt", "x", None, None, None, None),
            ("r", 5, "B", day.replace(hour=9), None, None, "12", None, None, None)]
    parsed = spark.createDataFrame(rows, "run_id string, seq bigint, asin string, scraped_at timestamp_ntz, "
                                         "error_kind string, error_message string, price_text string, "
                                         "rating_text string, brand string, review_count_text string")
    products = spark.createDataFrame([("B", day.replace(hour=1))], "asin string, last_details_scrape timestamp_ntz")
    got = {r["seq"]: r["status"] for r in C.classify_attempts(parsed, products).collect()}
    assert got == {1: "server_error", 2: "success", 3: "skipped", 4: "interrupted", 5: "skipped"}
    forced = {r["seq"]: r["status"] for r in C.classify_attempts(parsed, products, force=True).collect()}
    assert forced[3] == "success" and forced[5] == "success"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["category_metrics", "daily_rank_snapshots", "backfill_rank_price",
                                  "upsert_products", "times_in_top", "describe_by_category",
                                  "price_histogram_by_category", "top_brand_frequency", "stale_products",
                                  "detail_refresh_plan", "approx_review_countries", "rank_stats"])
def test_table_jobs_stay_in_the_jvm_without_cartesian_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    for op in ("MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython", "ArrowEvalPython",
               "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_filters_reach_the_scans(spark):
    slice_plan = _plan(jobs.rank_price_slice(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(scraped_at), GreaterThanOrEqual(scraped_at" in slice_plan
    ranged = jobs.price_history_range(spark, sf_dir("sf0.01"))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "GreaterThanOrEqual(price_date" in plan


def _drifted(points, t):
    """The last rank, 3 % closer to the mean rank with each day."""
    mean = sum(r for _, r in points) / len(points)
    last_t, last = max(points)
    return mean + 0.97 ** (t - last_t) * (last - mean)


def test_rank_forecast_accuracy_matches_brute_force(spark):
    import datetime as dt
    import math

    from rankwise.operators.models import rank_forecast_accuracy, rank_forecast_by_horizon

    base = dt.datetime(2026, 3, 1, 6, 0)
    rows = []
    # Made-up snapshots: a trending product, a flat one, one with two training days,
    # and one seen only in the held-out week, across two categories.
    for d in range(20):
        rows.append(("A", "c1", 30 - d, base + dt.timedelta(days=d)))
        rows.append(("B", "c1", 7 + (d % 3), base + dt.timedelta(days=d)))
    rows += [("C", "c1", 12, base), ("C", "c1", 15, base + dt.timedelta(days=1)),
             ("C", "c1", 40, base + dt.timedelta(days=18))]
    rows += [("D", "c1", 3, base + dt.timedelta(days=17))]
    for d in range(10):
        rows.append(("A", "c2", 5 + d * 2, base + dt.timedelta(days=d)))
    history = spark.createDataFrame(rows, "asin string, category string, rank_position int, scraped_at timestamp_ntz")
    got = {r["category"]: r for r in rank_forecast_accuracy(history, horizon=7).collect()}

    epoch = dt.date(1970, 1, 1)
    want = {}
    for cat in ("c1", "c2"):
        cat_rows = [r for r in rows if r[1] == cat]
        cutoff = max(r[3].date() for r in cat_rows) - dt.timedelta(days=7)
        train, held = {}, []
        for asin, _, rank, ts in cat_rows:
            t = float((ts.date() - epoch).days)
            if ts.date() <= cutoff:
                train.setdefault(asin, []).append((t, rank))
            else:
                held.append((asin, t, rank))
        errs, naive = [], []
        for asin, t, rank in held:
            if asin not in train:
                continue
            pts = train[asin]
            errs.append(abs(_drifted(pts, t) - rank))
            naive.append(abs(max(pts)[1] - rank))
        want[cat] = (cutoff, len(held), len(errs), sum(errs) / len(errs),
                     math.sqrt(sum(e * e for e in errs) / len(errs)), sum(naive) / len(naive),
                     sum(1 for e in errs if e <= 5) / len(errs))
    assert set(got) == set(want)
    for cat, w in want.items():
        g = got[cat]
        assert (g["cutoff_date"], g["heldout_rows"], g["forecast_rows"]) == w[:3]
        for name, value in zip(["mae", "rmse", "naive_mae", "within_5_share"], w[3:]):
            assert abs(g[name] - value) < 1e-6, (cat, name)

    # Per days ahead: the same errors grouped by distance from the category's cutoff.
    by_day = {(r["category"], r["days_ahead"]): r for r in rank_forecast_by_horizon(history, horizon=7).collect()}
    want_day = {}
    for cat in ("c1", "c2"):
        cutoff = want[cat][0]
        for asin, c, rank, ts in rows:
            if c != cat or ts.date() <= cutoff:
                continue
            pts = [((r[3].date() - epoch).days * 1.0, r[2]) for r in rows
                   if r[0] == asin and r[1] == cat and r[3].date() <= cutoff]
            entry = want_day.setdefault((cat, (ts.date() - cutoff).days), [0, []])
            entry[0] += 1
            if pts:
                entry[1].append(abs(_drifted(pts, float((ts.date() - epoch).days)) - rank))
    assert set(by_day) == set(want_day)
    for key, (n, errs) in want_day.items():
        g = by_day[key]
        assert (g["heldout_rows"], g["forecast_rows"]) == (n, len(errs))
        if errs:
            assert abs(g["mae"] - sum(errs) / len(errs)) < 1e-6, key


def test_entry_model_evaluation_matches_brute_force(spark):
    import math

    from rankwise.operators.models import entry_model_evaluation

    # Made-up scores: ties across classes, clamped extremes, a one-class category,
    # and train rows that must be ignored.
    rows = [("a1", "c1", "test", 1, 0.9), ("a2", "c1", "test", 0, 0.9), ("a3", "c1", "test", 1, 0.4),
            ("a4", "c1", "test", 0, 0.4), ("a5", "c1", "test", 0, 0.1), ("a6", "c1", "test", 1, 1.0),
            ("a7", "c1", "test", 0, 0.0), ("a8", "c1", "train", 1, 0.0),
            ("b1", "c2", "test", 1, 0.3), ("b2", "c2", "test", 1, 0.7)]
    scored = spark.createDataFrame(rows, "asin string, category string, split string, label int, probability double")
    got = {r["category"]: r for r in entry_model_evaluation(scored, bins=10).collect()}
    for cat in ("c1", "c2"):
        test = [(y, p) for _, c, s, y, p in rows if c == cat and s == "test"]
        pos = [p for y, p in test if y == 1]
        neg = [p for y, p in test if y == 0]
        auc = (sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
               if pos and neg else None)
        clip = [(y, min(max(p, 1e-15), 1 - 1e-15)) for y, p in test]
        loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in clip) / len(test)
        bins = {}
        for y, p in test:
            bins.setdefault(min(math.floor(p * 10), 9), []).append((y, p))
        ece = sum(len(v) / len(test) * abs(sum(p for _, p in v) / len(v) - sum(y for y, _ in v) / len(v))
                  for v in bins.values())
        g = got[cat]
        assert (g["test_rows"], g["positives"]) == (len(test), len(pos))
        assert (g["auc"] is None) == (auc is None)
        if auc is not None:
            assert abs(g["auc"] - auc) < 1e-9
        assert abs(g["log_loss"] - loss) < 1e-9
        assert abs(g["brier"] - sum((p - y) ** 2 for y, p in test) / len(test)) < 1e-9
        assert abs(g["calibration_error"] - ece) < 1e-9
