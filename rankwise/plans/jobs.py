"""One job per question: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables of ``data_dir`` (``<name>.parquet`` per table) with
their declared schemas and composes operators. Dates and parameters are the
standing defaults of each report; the operators take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import analysis as E
from rankwise.operators import approx as A
from rankwise.operators import catalog as K
from rankwise.operators import models as M
from rankwise.operators import prices as P
from rankwise.plans import adhoc as AH
from rankwise.plans import category_months as CM
from rankwise.plans import replay as RP
from rankwise.plans import weekly as WK
from rankwise.plans import batches as B
from rankwise.operators import clean as C
from rankwise.operators import extract as X
from rankwise.operators import refresh as Q
from rankwise.operators import reports as R
from rankwise.operators import views as V
from rankwise.operators import warehouse as W
from rankwise.session import checkpoint_root, scratch_path
from rankwise.sources import pages as S
from rankwise.sources import sinks as SK
from rankwise.sources.tables import Warehouse
from rankwise.streaming import core as SC
from rankwise.streaming import landing as LD
from rankwise.streaming import listings as SL
from rankwise.streaming import prices as SP
from rankwise.streaming import reviews as SR

# Standing report times of the loaded warehouse.
LISTING_BATCH_AS_OF = "2026-04-04 00:00:00"   # load time given to the stored listing pages
REFRESH_AS_OF = "2026-04-01 00:00:00"         # start of the next detail run
STALE_AS_OF = "2026-03-01 06:00:00"           # freshness check against the stored dimension
SAME_DAY_AS_OF = "2026-02-28 23:00:00"        # same-day skip check against the stored dimension
BACKLOG_AS_OF = "2026-03-31 23:59:59"         # backlog of the newest listing run
SLICE_START, SLICE_END = "2026-02-08", "2026-02-21"
# Landing files (one per load day) per micro-batch when a stream is backfilled.
STREAM_FILES_PER_BATCH = 16


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# Warehouse maintenance -----------------------------------------------------

def daily_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.daily_rank_snapshots(t.rank_history, t.best_sellers)


def attach_same_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.attach_same_day_price(W.daily_rank_snapshots(t.rank_history, t.best_sellers), t.product_details)


def backfill_rank_price(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    snaps = W.daily_rank_snapshots(t.rank_history, t.best_sellers)
    return W.backfill_rank_price(t.rank_history, snaps, t.product_details)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.upsert_products(t.products, t.best_sellers, REFRESH_AS_OF)


def upsert_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.upsert_price_history(t.price_history, t.product_details)


def insert_new_reviews(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The deduplicated reviews; new and skipped rows per load are written to ``out`` (default: a scratch folder)."""
    reviews = _wh(spark, data_dir).reviews
    W.review_load_counts(None, reviews).write.parquet(f"{out or scratch_path(spark, 'review-load')}/counts")
    return W.insert_new_reviews(None, reviews)


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.upsert_reviews(None, _wh(spark, data_dir).reviews)


def mark_price_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.mark_price_loaded(t.products, t.product_details)


def mark_details_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return W.mark_details_loaded(t.products, t.product_details)


# Views ---------------------------------------------------------------------

def product_rank_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return V.product_rank_timeseries(t.rank_history, t.products)


def product_price_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.product_price_timeseries(_wh(spark, data_dir).price_history)


def product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return V.product_snapshot(t.products, t.product_details)


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.category_metrics(_wh(spark, data_dir).rank_history)


def category_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly category figures of the stored rank history; the summaries are kept under ``root`` (default: a scratch folder)."""
    root = root or scratch_path(spark, "category-months")
    CM.summarise_months(_wh(spark, data_dir).rank_history, root)
    return CM.category_months(spark, root)


def _latest(t: Warehouse) -> DataFrame:
    return V.latest_product_rank(t.rank_history, t.products, t.product_details)


def _top(t: Warehouse) -> DataFrame:
    return V.times_in_top(t.rank_history, t.products, t.product_details)


def _top_reviews(t: Warehouse) -> DataFrame:
    """Top-ten rows with the countries of their reviews; the reviews of all other products are dropped before copies are compared."""
    listed = t.rank_history.where(F.col("rank_position") <= 10).select("asin")
    reviews = t.reviews.join(listed, "asin", "left_semi")
    return V.top_ranked_products_reviews(_top(t), V.deduplicated_reviews(reviews, ["country"]))


def latest_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(_wh(spark, data_dir))


def times_in_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(_wh(spark, data_dir))


def top_ranked_products_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_reviews(_wh(spark, data_dir))


# Analysis ------------------------------------------------------------------

def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.products_per_category(_wh(spark, data_dir).products)


def pct_with_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pct_with_price_history(_wh(spark, data_dir).products)


def pct_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pct_with_details(_wh(spark, data_dir).products)


def describe_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.describe_latest_rank(_latest(_wh(spark, data_dir)))


def describe_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.describe_by_category(_latest(_wh(spark, data_dir)))


def price_histogram_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_histogram_by_brand(_latest(_wh(spark, data_dir)))


def price_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_histogram_by_category(_latest(_wh(spark, data_dir)))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_box_stats(_latest(_wh(spark, data_dir)))


def rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return E.rank_stats(t.rank_history, t.products)


def most_volatile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return E.most_volatile_products(E.rank_stats(t.rank_history, t.products), k=5)


def top_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_price_histogram(_top(_wh(spark, data_dir)))


def top_brand_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_brand_frequency(_top(_wh(spark, data_dir)))


def top_reviews_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_reviews_by_country(_top_reviews(_wh(spark, data_dir)), k=5)


def all_reviews_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return E.all_reviews_by_country(t.products, t.reviews, k=5)


def rank_price_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return E.rank_price_slice(t.rank_history, t.price_history, t.product_details, SLICE_START, SLICE_END)


# Refresh lists -------------------------------------------------------------

def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stale_products(_wh(spark, data_dir).products, STALE_AS_OF, days=1)


def skip_updated_today(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _wh(spark, data_dir).products
    return Q.skip_updated_today(products.select("asin", "product_url", "category"), products,
                                SAME_DAY_AS_OF, force=False)


def latest_listing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return Q.latest_listing_backlog(t.products, t.best_sellers, BACKLOG_AS_OF, limit=100)


def last_listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.last_listing_stats(_wh(spark, data_dir).best_sellers)


def _plan(t: Warehouse) -> DataFrame:
    return Q.detail_refresh_plan(t.products, t.best_sellers, t.product_details, REFRESH_AS_OF, days=1)


def detail_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(_wh(spark, data_dir))


def detail_refresh_queue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.detail_refresh_queue_by_category(_plan(_wh(spark, data_dir)))


# Reports -------------------------------------------------------------------

def category_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return R.category_performance_report(t.rank_history, t.products)


def data_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return R.data_freshness_report(t.categories, t.best_sellers, _plan(t), REFRESH_AS_OF)


def review_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return R.review_rating_summary(t.reviews, t.products, t.best_sellers)


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return R.brand_performance(t.product_details, t.rank_history)


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_rank_changes(_wh(spark, data_dir).rank_history)


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.price_change_events(_wh(spark, data_dir).price_history)


def rank_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_price_correlation(_wh(spark, data_dir).rank_history)


def review_price_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return R.review_price_rank_correlation(t.product_details, t.rank_history)


def category_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_churn(_wh(spark, data_dir).best_sellers)


def top10_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top10_streaks(_wh(spark, data_dir).rank_history)


def duplicate_listing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_listing_loads(_wh(spark, data_dir).best_sellers)


def late_listing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_listing_runs(_wh(spark, data_dir).best_sellers)


# Pages and extraction -------------------------------------------------------

def read_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return S.read_page_archive(t.listing_pages, t.product_pages)


def _listing_parse(t: Warehouse) -> DataFrame:
    return X.parse_listing_pages(t.listing_pages, t.categories, t.marketplaces)


def _product_parse(t: Warehouse) -> DataFrame:
    return X.parse_product_pages_once(t.product_pages, f"{checkpoint_root(t.spark)}/rankwise/parsed-product-pages")


def extract_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_listing_items(_listing_parse(_wh(spark, data_dir)))


def listing_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.listing_page_index(_listing_parse(_wh(spark, data_dir)))


def listing_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.listing_run_stats(_listing_parse(_wh(spark, data_dir)))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_product_fields(_product_parse(_wh(spark, data_dir)))


def extract_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_star_histogram(_product_parse(_wh(spark, data_dir)))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_reviews(_product_parse(_wh(spark, data_dir))).drop("scraped_at")


def split_review_bylines(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.split_review_bylines(X.extract_reviews(_product_parse(_wh(spark, data_dir))))


def normalize_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_details(X.extract_product_fields(_product_parse(_wh(spark, data_dir))))


def import_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed details of product pages that were saved as ``.html`` files under ``folder``."""
    parsed = X.parse_product_pages(S.read_saved_product_pages(spark, folder))
    details = C.normalize_details(X.extract_product_fields(parsed, keep=["html_chars"]), keep=["html_chars"])
    return details.select("run_id", "seq", "asin", "html_chars", "price", "avg_rating", "total_reviews", "brand")


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_reviews(X.extract_reviews(_product_parse(_wh(spark, data_dir))))


def _attempts(t: Warehouse) -> DataFrame:
    return C.classify_attempts(_product_parse(t), t.products, force=False)


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attempts(_wh(spark, data_dir)).select("run_id", "seq", "asin", "scraped_at", "status", "loads")


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.retry_candidates(_attempts(_wh(spark, data_dir)))


def detail_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.detail_run_stats(_attempts(_wh(spark, data_dir)))


def check_constraints(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rejected raw rows with their reasons.

    Each raw table is read once: its rows are written under ``out`` (default: a scratch folder), the valid ones
    to ``<table>/valid=true``, and counted on the way. ``counts`` has the numbers of rows and rejected rows per table.
    """
    t, out = _wh(spark, data_dir), out or scratch_path(spark, "checked-rows")
    found, counts = [], []
    for name in ["best_sellers", "product_details", "reviews"]:
        seen = Observation(name)
        valid = F.size("reasons") == 0
        (C.with_reasons(t.table(name), name).observe(seen, F.count("*").alias("rows"), F.count_if(~valid).alias("rejected"))
         .withColumn("valid", valid).write.partitionBy("valid").parquet(f"{out}/{name}"))
        counts.append((name, seen.get["rows"], seen.get["rejected"]))
        written = spark.read.schema("loaded_at TIMESTAMP_NTZ, seq BIGINT, reasons ARRAY<STRING>, valid BOOLEAN").parquet(f"{out}/{name}")
        found.append(C.rejected_rows(written.where("not valid"), name))
    spark.createDataFrame(counts, "table_name string, rows long, rejected long").write.parquet(f"{out}/counts")
    return found[0].unionByName(found[1]).unionByName(found[2])


def price_history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the price history by month under the session's checkpoint folder
    and read back one date range, touching only the overlapping months."""
    path = scratch_path(spark, "price_history")
    SK.write_price_history_by_month(_wh(spark, data_dir).price_history, path)
    return SK.read_price_history_range(spark, path, "2025-12-15", "2026-01-31")


# Composed loads ------------------------------------------------------------

def load_listing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored listing page as one batch and land its outputs under
    the session's checkpoint folder; returns the landed listing rows."""
    t = _wh(spark, data_dir)
    batch = B.listing_batch(t, t.listing_pages, LISTING_BATCH_AS_OF)
    root = scratch_path(spark, "listing-load")
    B.write_listing_batch(batch, t, root, LISTING_BATCH_AS_OF)
    return batch.rows.drop("seq").select("category", "scraped_at", "rank_position", "asin", "product_name",
                                         "product_url", "loaded_at")


def load_detail_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored product-page visit as one forced batch; returns the
    attempt log after landing details, prices, reviews and product flags."""
    t = _wh(spark, data_dir)
    batch = B.detail_batch(t, t.product_pages, LISTING_BATCH_AS_OF, force=True)
    root = scratch_path(spark, "detail-load")
    paths = B.write_detail_batch(batch, t, root, LISTING_BATCH_AS_OF)
    return spark.read.parquet(paths["attempts"])


def weekly_refresh(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """The rank history after the weekly run: landed raw rows, then all stored listing and product pages."""
    t = _wh(spark, data_dir)
    return WK.weekly_refresh(t, root or scratch_path(spark, "weekly-refresh"), LISTING_BATCH_AS_OF, strict)


# Streams -------------------------------------------------------------------

def stream_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a review stream from the raw review rows (one landing folder
    per load day) and maintain the deduplicated table from it."""
    root = scratch_path(spark, "review-stream")
    landing = LD.land_by_day(_wh(spark, data_dir).reviews, f"{root}/landing")
    proc = SR.ReviewStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "reviews", files_per_batch=STREAM_FILES_PER_BATCH))
    return proc.result()


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    root = scratch_path(spark, "price-stream")
    landing = LD.land_by_day(t.product_details, f"{root}/landing")
    proc = SP.PriceStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "product_details", files_per_batch=STREAM_FILES_PER_BATCH))
    return proc.result(t.price_history)


def maintain_core_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    root = scratch_path(spark, "core-stream")
    landing = LD.land_by_day(SC.tag_raw_rows(t.best_sellers, t.product_details), f"{root}/landing")
    proc = SC.CoreStream(spark, f"{root}/state")
    proc.seed(t.rank_history, t.products)
    stream = LD.read_landing_stream(spark, landing, schema=SC.TAGGED_SCHEMA, files_per_batch=STREAM_FILES_PER_BATCH)
    proc.run(stream)
    return proc.result()


def stream_listing_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    root = scratch_path(spark, "listing-stream")
    landing = LD.land_by_day(t.listing_pages, f"{root}/landing", ts_col="scraped_at")
    proc = SL.ListingPageStream(spark, f"{root}/state", t.categories, t.marketplaces)
    proc.run(LD.read_landing_stream(spark, landing, "listing_pages", files_per_batch=STREAM_FILES_PER_BATCH))
    return proc.result()


def listing_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "quality-stream")
    landing = LD.land_by_day(_wh(spark, data_dir).best_sellers, f"{root}/landing")
    proc = SL.ListingQualityStream(spark, f"{root}/state")
    proc.run(LD.read_landing_stream(spark, landing, "best_sellers", files_per_batch=STREAM_FILES_PER_BATCH))
    return proc.result()


# Approximate figures, models, replay and ad hoc SQL --------------------------

def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_products(_wh(spark, data_dir).best_sellers)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return A.approx_price_quantiles(t.product_details, t.products, t.best_sellers)


def approx_review_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_review_countries(_wh(spark, data_dir).reviews)


def rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return M.rank_forecast(t.rank_history, t.best_sellers, horizon=7)


def top10_entry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return M.top10_entry_model(t.rank_history, t.products, t.product_details, t.price_history, t.best_sellers)


def rank_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the 7-day rank forecast on each category's last week."""
    return M.rank_forecast_accuracy(_wh(spark, data_dir).rank_history, horizon=7)


def rank_forecast_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the rank forecast per category and days ahead."""
    return M.rank_forecast_by_horizon(_wh(spark, data_dir).rank_history, horizon=7)


def top10_entry_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC, loss and calibration of the top-ten entry model per category."""
    return M.entry_model_evaluation(top10_entry_model(spark, data_dir))


def replay_core_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return RP.replay_core_history(t.products, t.best_sellers, t.product_details)


def top_performers_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's ten leading products by week, over all landed rows."""
    reviews = W.first_review_copies(_wh(spark, data_dir).reviews, ["rating", "review_date"])
    return R.top_performers_comparison(backfill_rank_price(spark, data_dir), upsert_products(spark, data_dir), reviews)


# Catalogue, history and price reports ---------------------------------------

def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return K.product_catalog(t.products, t.product_details, t.rank_history, t.price_history)


def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return K.product_change_history(t.products, t.best_sellers)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return K.warehouse_audit(t.products, t.rank_history, t.price_history)


def review_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.review_load_report(_wh(spark, data_dir).reviews)


def price_change_rank_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_change_rank_response(upsert_price_history(spark, data_dir), backfill_rank_price(spark, data_dir))


def seasonal_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _wh(spark, data_dir)
    return P.seasonal_price_trends(upsert_price_history(spark, data_dir), t.products, t.best_sellers)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return AH.warehouse_sql(spark, data_dir)
