"""Statistical building blocks against brute-force NumPy on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import number_rows
from rankwise.functions.stats import exact_quantiles, histogram, pearson
from rankwise.operators import approx as A
from rankwise.operators import models as M


def _rows(seed, n=400, groups=("a", "b", "c", None)):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        g = rnd.choice(groups)
        v = None if rnd.random() < 0.1 else float(rnd.choice([rnd.randint(1, 100), rnd.random() * 50, 7.0]))
        out.append((g, rnd.choice(["x", "y", None]), v))
    out.append(("solo", "x", 3.0))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, h string, v double")
    got = {r["g"]: (r["n"], r["q1"], r["q2"], r["q3"])
           for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([r[2] for r in rows if r[0] == g and r[2] is not None])
        if not len(vals):
            continue
        want = np.percentile(vals, [25, 50, 75])
        n, *qs = got[g]
        assert n == len(vals)
        assert np.allclose(qs, want)


@pytest.mark.parametrize("seed", [3, 4])
def test_histograms_match_numpy(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, h string, v double")
    shared = histogram(df, "v", [], ["g"]).collect()
    vals = np.array([r[2] for r in rows if None not in (r[0], r[2])])
    bins = math.ceil(math.log2(len(vals)) + 1)
    edges = np.histogram_bin_edges(vals, bins=bins)
    for g in {r[0] for r in rows if r[0] is not None}:
        gv = np.array([r[2] for r in rows if r[0] == g and r[2] is not None])
        counts, _ = np.histogram(gv, bins=edges)
        got = {r["bin"]: r["count"] for r in shared if r["g"] == g}
        want = {i + 1: int(c) for i, c in enumerate(counts) if c}
        assert got == want
    per_group = histogram(df, "v", ["g"], ["h"]).collect()
    assert not [r for r in per_group if r["g"] is None]
    for g in {r[0] for r in rows if r[0] is not None}:
        gv_all = np.array([r[2] for r in rows if r[0] == g and None not in r[1:]])
        if not len(gv_all):
            continue
        b = 1 if gv_all.min() == gv_all.max() else math.ceil(math.log2(len(gv_all)) + 1)
        e = np.histogram_bin_edges(gv_all, bins=b)
        for h in ("x", "y"):
            hv = np.array([r[2] for r in rows if r[0] == g and r[1] == h and r[2] is not None])
            counts, _ = np.histogram(hv, bins=e)
            got = {r["bin"]: r["count"] for r in per_group if r["g"] == g and r["h"] == h}
            assert got == {i + 1: int(c) for i, c in enumerate(counts) if c}
    solo = [r for r in per_group if r["g"] == "solo"]
    assert [(r["bin"], r["bin_low"], r["bin_high"], r["count"]) for r in solo] == [(1, 3.0, 3.0, 1)]


def test_quantiles_of_large_groups_match_numpy(spark):
    rnd = random.Random(9)
    rows = [(g, round(rnd.gauss(50, 20), rnd.choice([0, 2]))) for g in "ab" for _ in range(3000)] + [("one", 4.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "high": 0.999, "most": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, large_groups=True).collect()}
    assert set(got) == {"a", "b", "one"}
    for g, r in got.items():
        values = [v for h, v in rows if h == g and v is not None]
        assert r["n"] == len(values) and np.allclose([r[p] for p in probs], np.quantile(values, list(probs.values())))


def test_rows_without_a_group_shape_no_histogram(spark):
    rows = [("a", "x", 1.0), ("a", "x", 2.0), ("a", "y", 3.0), ("a", "y", 5.0), ("a", None, 0.0), ("a", None, 100.0), ("a", "x", None)]
    df = spark.createDataFrame(rows, "g string, h string, v double")
    want = {("x", 1, 1.0, 1 + 4 / 3, 2), ("y", 2, 1 + 4 / 3, 1 + 8 / 3, 1), ("y", 3, 1 + 8 / 3, 5.0, 1)}
    for keys in (["g"], []):
        got = {tuple(r)[-5:] for r in histogram(df, "v", keys, ["h"]).collect()}
        assert {(h, i, n) for h, i, _, _, n in got} == {(h, i, n) for h, i, _, _, n in want}
        assert np.allclose(sorted(r[2:4] for r in got), sorted(r[2:4] for r in want))


def test_pearson_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [("a", float(i), 2.0 * i + rnd.random()) for i in range(30)] + [("b", 1.0, 1.0), ("c", 1.0, 2.0),
                                                                          ("c", 1.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r["p"] for r in df.groupBy("g").agg(pearson(F.col("x"), F.col("y")).alias("p")).collect()}
    xa = [r[1] for r in rows if r[0] == "a"]
    ya = [r[2] for r in rows if r[0] == "a"]
    assert got["a"] == pytest.approx(np.corrcoef(xa, ya)[0, 1])
    assert got["b"] is None and got["c"] is None


def test_number_rows_is_a_total_numbering(spark):
    rnd = random.Random(6)
    rows = [(f"k{i:04d}", rnd.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = number_rows(df, [F.col("v").asc_nulls_first(), F.col("k")], "n").collect()
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert [r["k"] for r in sorted(got, key=lambda r: r["n"])] == [r[0] for r in want]
    assert sorted(r["n"] for r in got) == list(range(1, 501))
    w = df.select(F.row_number().over(Window.orderBy(F.col("v").asc_nulls_first(), "k")).alias("n"), "k")
    assert {r["k"]: r["n"] for r in w.collect()} == {r["k"]: r["n"] for r in got}


def test_number_rows_of_many_rows_has_no_gaps(spark):
    df = spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("k"), F.lit("x" * 20).alias("other"))
    got = number_rows(df, [F.col("k")], "n")
    seen = got.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(seen) == (400_000, 1, 400_000)
    ordered = got.orderBy("n").select("k", F.lag("k").over(Window.orderBy("n")).alias("before"))
    assert ordered.where("before >= k").count() == 0


def test_rank_trend_matches_least_squares(spark):
    import datetime as dt
    base = dt.datetime(2026, 2, 1, 6, 0)
    ranks = [40, 37, 35, 30, 31, 25, 22]
    rows = [("P1", "c", r, base + dt.timedelta(days=i * 2)) for i, r in enumerate(ranks)]
    hist = spark.createDataFrame(rows, "asin string, category string, rank_position int, scraped_at timestamp_ntz")
    fit = M.rank_trend(M.observed_ranks(hist)).first()
    days = [(base + dt.timedelta(days=i * 2) - dt.datetime(1970, 1, 1)).days for i in range(len(ranks))]
    slope, intercept = np.polyfit(days, ranks, 1)
    assert fit["slope"] == pytest.approx(slope)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-6)
    fc = M.rank_forecast(hist, horizon=3).orderBy("horizon_day").collect()
    assert [r["horizon_day"] for r in fc] == [1, 2, 3]
    assert [r["forecast_rank"] for r in fc] == pytest.approx(
        [np.mean(ranks) + 0.97 ** h * (ranks[-1] - np.mean(ranks)) for h in (1, 2, 3)])


def test_forecasts_cover_the_days_after_the_newest_snapshot(spark):
    import datetime as dt
    rows = [("P1", "c", 10, dt.datetime(2026, 2, 1)), ("P1", "c", 20, dt.datetime(2026, 2, 3)), ("P2", "c", 5, dt.datetime(2026, 2, 9))]
    hist = spark.createDataFrame(rows, "asin string, category string, rank_position int, scraped_at timestamp_ntz")
    got = {(r["asin"], r["forecast_date"].day): r["forecast_rank"] for r in M.rank_forecast(hist, horizon=2).collect()}
    assert got == pytest.approx({("P1", 10): 15 + 5 * 0.97 ** 7, ("P1", 11): 15 + 5 * 0.97 ** 8, ("P2", 10): 5, ("P2", 11): 5})


def test_sketch_figures_stay_within_their_bounds(spark):
    import datetime as dt
    rnd = random.Random(7)
    day = dt.datetime(2026, 3, 1, 6, 0)
    rows = [("big", 1, f"A{rnd.randint(0, 4999):05d}", "n", "u", day, day, i) for i in range(20000)]
    rows += [("small", 1, f"S{i % 37}", "n", "u", day, day, 20000 + i) for i in range(300)]
    listings = spark.createDataFrame(rows, "category string, rank_position int, asin string, product_name string, "
                                           "product_url string, scraped_at timestamp_ntz, loaded_at timestamp_ntz, "
                                           "seq bigint")
    got = {r["category"]: r["products"] for r in A.approx_distinct_products(listings).collect()}
    exact_big = len({r[2] for r in rows if r[0] == "big"})
    assert got["small"] == 37
    assert abs(got["big"] - exact_big) <= 0.05 * exact_big
