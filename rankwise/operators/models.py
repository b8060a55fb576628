"""Forecasting and prediction over the rank history.

Both models are fitted with distributed aggregates. A forecast starts at the
product's last rank and drifts towards its mean rank; mean and trend come from
running sums per (product, category) (a partial aggregate, so a product listed
every day costs one row per partition). The top-ten entry model is Spark ML's
logistic regression over per-product features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.operators import warehouse as W

EPOCH = "1970-01-01"
#: Share of the gap between a product's last and mean rank that closes each day.
DAILY_RETURN = 0.03


def observed_ranks(history: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Daily ranks: the stored snapshots plus those a listing batch would add."""
    rows = history.select("asin", "category", "rank_position", "scraped_at")
    if listings is not None:
        rows = rows.unionByName(W.daily_rank_snapshots(history, listings)
                                .select("asin", "category", "rank_position", "scraped_at"))
    return rows.withColumn("t", F.datediff(F.to_date("scraped_at"), F.lit(EPOCH).cast("date")).cast("double"))


def rank_trend(obs: DataFrame) -> DataFrame:
    """Per (asin, category): last and mean rank, and the least-squares line rank = a + b * day."""
    fit = obs.groupBy("asin", "category").agg(
        F.count(F.lit(1)).alias("observations"), F.sum("t").alias("st"),
        F.sum(F.col("rank_position").cast("double")).alias("sr"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("rank_position")).alias("str"), F.max("t").alias("last_t"),
        F.max_by("rank_position", "t").alias("last_rank"), F.avg("rank_position").alias("mean_rank"))
    n = F.col("observations").cast("double")
    den = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0,
                   (n * F.col("str") - F.col("st") * F.col("sr")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope)
    return fit.withColumn("intercept", (F.col("sr") - F.col("slope") * F.col("st")) / n)


def expected_rank(t: Column) -> Column:
    """Rank of a :func:`rank_trend` row on day ``t``: the last rank, drawn to the mean the longer ago it was seen."""
    left = F.pow(F.lit(1 - DAILY_RETURN), t - F.col("last_t"))
    return F.col("mean_rank") + left * (F.col("last_rank") - F.col("mean_rank"))


def rank_forecast(history: DataFrame, listings: DataFrame | None = None, horizon: int = 7) -> DataFrame:
    """Every product's daily rank for the ``horizon`` days after the newest snapshot of all."""
    seen = history.select("scraped_at")
    if listings is not None:
        seen = seen.unionByName(W.valid_listing_rows(listings).select("scraped_at"))
    newest = seen.agg(F.to_date(F.max("scraped_at"))).scalar()
    ahead = (rank_trend(observed_ranks(history, listings))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"))
             .withColumn("forecast_date", F.date_add(newest, F.col("horizon_day"))))
    t = F.datediff("forecast_date", F.lit(EPOCH).cast("date"))
    return ahead.select("asin", "category", "forecast_date", "horizon_day", expected_rank(t).alias("forecast_rank"),
                        "last_rank", "observations", "slope")


FEATURES = ["observations", "avg_rank", "best_rank", "last_rank", "std_rank", "top10_share", "slope",
            "log_price", "price_known", "days_known"]


def entry_features(history: DataFrame, products: DataFrame, details: DataFrame, prices: DataFrame,
                   cutoff: dt.date | str) -> DataFrame:
    """Per (asin, category), features known before ``cutoff``: its snapshots, its last
    price (of a detail row or the price history) and the days since it was first seen."""
    before = F.col("scraped_at") < F.lit(str(cutoff)).cast("timestamp_ntz")
    obs = observed_ranks(history.where(before))
    stats = obs.groupBy("asin", "category").agg(
        F.avg("rank_position").alias("avg_rank"), F.min("rank_position").cast("double").alias("best_rank"),
        F.stddev_pop("rank_position").alias("std_rank"),
        F.avg((F.col("rank_position") <= 10).cast("double")).alias("top10_share"))
    trend = rank_trend(obs).select("asin", "category", F.col("observations").cast("double").alias("observations"),
                                   F.col("last_rank").cast("double").alias("last_rank"), "slope")
    day = F.lit(str(cutoff)).cast("date")
    seen = (details.where(before).select("asin", "price", F.to_date("scraped_at").alias("day"))
            .unionByName(prices.select("asin", "price", F.col("price_date").alias("day")).where(F.col("day") < day)))
    last = (seen.where("price > 0").groupBy("asin").agg(F.max_by("price", F.struct("day", "price")).alias("price"))
            .select("asin", F.log(F.col("price").cast("double")).alias("log_price"), F.lit(1.0).alias("price_known")))
    age = products.groupBy("asin").agg(
        F.greatest(F.datediff(day, F.to_date(F.min("created_at"))), F.lit(0)).cast("double").alias("days_known"))
    feats = stats.join(trend, ["asin", "category"]).join(last, "asin", "left").join(age, "asin", "left")
    return feats.fillna(0.0, subset=FEATURES)


def entry_labels(listings: DataFrame, start: dt.date | str, end: dt.date | str, n: int = 10) -> DataFrame:
    """(asin, category, label): listed within the top ``n`` between the dates."""
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    rows = W.valid_listing_rows(listings).where((F.col("scraped_at") >= lo) & (F.col("scraped_at") < hi))
    return rows.groupBy("asin", "category").agg(
        F.max((F.col("rank_position") <= n).cast("double")).alias("label"))


def top10_entry_model(history: DataFrame, products: DataFrame, details: DataFrame, prices: DataFrame,
                      listings: DataFrame, cutoff: str = "2026-03-01", end: str = "2026-04-01",
                      holdout: float = 0.2) -> DataFrame:
    """Fit P(product reaches a category top ten between ``cutoff`` and
    ``end``) on features before ``cutoff``; products hashed into the holdout
    share are scored but not trained on."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = (entry_features(history, products, details, prices, cutoff)
            .join(entry_labels(listings, cutoff, end), ["asin", "category"], "left")
            .fillna(0.0, subset=["label"])
            .withColumn("split", F.when(F.pmod(F.xxhash64("asin"), F.lit(100)) < int(holdout * 100), "test")
                        .otherwise("train")))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled.where("split = 'train'"))
    scaled = scaler.transform(assembled)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01) \
        .fit(scaled.where("split = 'train'"))
    scored = model.transform(scaled)
    from pyspark.ml.functions import vector_to_array
    return scored.select("asin", "category", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"), *FEATURES)


def heldout_forecast_errors(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Each held-out snapshot with its forecast error and naive error.

    Each category's last ``horizon`` observed days are held out; the forecast of
    :func:`rank_forecast` is fitted per (product, category) on the earlier
    snapshots. ``days_ahead`` counts from the category's cutoff; ``error`` is
    NULL for a product without training snapshots. The cutoff is a
    per-category aggregate, so this is joins and partial aggregates only.
    """
    obs = observed_ranks(history).withColumn("day", F.to_date("scraped_at"))
    cutoffs = obs.groupBy("category").agg(F.date_sub(F.max("day"), horizon).alias("cutoff_date"))
    split = obs.join(cutoffs, "category")
    fit = rank_trend(split.where(F.col("day") <= F.col("cutoff_date")))
    held = split.where(F.col("day") > F.col("cutoff_date"))
    scored = held.join(fit.select("asin", "category", "last_t", "last_rank", "mean_rank"), ["asin", "category"], "left")
    return scored.select(
        "asin", "category", "cutoff_date", F.datediff("day", "cutoff_date").alias("days_ahead"),
        "rank_position", F.abs(expected_rank(F.col("t")) - F.col("rank_position")).alias("error"),
        F.abs(F.col("last_rank") - F.col("rank_position")).cast("double").alias("naive_error"))


def _error_summary() -> list:
    return [F.count(F.lit(1)).alias("heldout_rows"), F.count("error").alias("forecast_rows"),
            F.avg("error").alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
            F.avg("naive_error").alias("naive_mae"),
            F.avg((F.col("error") <= 5).cast("double")).alias("within_5_share")]


def rank_forecast_accuracy(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Held-out error of the rank forecast, per category.

    ``naive_mae`` is the error of repeating the last training rank, the
    baseline the forecast must beat.
    """
    return heldout_forecast_errors(history, horizon).groupBy("category", "cutoff_date").agg(*_error_summary())


def rank_forecast_by_horizon(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Held-out forecast error per category and days ahead (1 to ``horizon``),
    showing how fast it degrades against the naive baseline."""
    return (heldout_forecast_errors(history, horizon)
            .groupBy("category", "cutoff_date", "days_ahead").agg(*_error_summary()))


def entry_model_evaluation(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Held-out quality of :func:`top10_entry_model`, per category.

    Over the ``test`` split: AUC (the Mann-Whitney statistic, tied scores
    sharing their average rank), log loss, Brier score, mean predicted and
    observed rates, and the expected calibration error over ``bins`` equal
    probability bins. Ranks come from distributed row numbering in
    (category, probability) order; a tie group's rank is the mean of its
    first and last number, so no step holds a category's rows in one task.
    """
    from rankwise.functions.ordering import number_rows

    test = scored.where(F.col("split") == "test").select(
        "asin", "category", F.col("label").cast("double").alias("y"), F.col("probability").alias("p"))
    numbered = number_rows(test, [F.col("category"), F.col("p"), F.col("asin")], "_n")
    first = numbered.groupBy("category").agg(F.min("_n").alias("_first"))
    ties = (numbered.groupBy("category", "p")
            .agg(F.min("_n").alias("_lo"), F.max("_n").alias("_hi"), F.sum("y").alias("_pos"))
            .join(first, "category")
            .withColumn("_rank", (F.col("_lo") + F.col("_hi")) / 2.0 - F.col("_first") + 1))
    rank_sums = ties.groupBy("category").agg(F.sum(F.col("_pos") * F.col("_rank")).alias("_pos_ranks"))
    eps = 1e-15
    clipped = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("y") * F.log(clipped) + (1 - F.col("y")) * F.log(1 - clipped))
    totals = test.groupBy("category").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("y").cast("long").alias("positives"),
        F.avg(loss).alias("log_loss"), F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg("p").alias("mean_predicted"), F.avg("y").alias("observed_rate"))
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1))
    per_bin = test.groupBy("category", b.alias("_bin")).agg(
        F.count(F.lit(1)).alias("_m"), F.avg("p").alias("_pm"), F.avg("y").alias("_ym"))
    ece = (per_bin.join(totals.select("category", "test_rows"), "category")
           .groupBy("category")
           .agg(F.sum(F.col("_m") / F.col("test_rows") * F.abs(F.col("_pm") - F.col("_ym")))
                .alias("calibration_error")))
    pos = F.col("positives").cast("double")
    neg = F.col("test_rows") - F.col("positives")
    auc = F.when((pos > 0) & (neg > 0), (F.col("_pos_ranks") - pos * (pos + 1) / 2) / (pos * neg))
    return (totals.join(rank_sums, "category").join(ece, "category")
            .select("category", "test_rows", "positives", auc.alias("auc"), "log_loss", "brier",
                    "mean_predicted", "observed_rate", "calibration_error"))
