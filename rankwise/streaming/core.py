"""Rank history and product dimension kept current from one stream of raw listing and detail rows.

Two streams follow each other. The first reads the raw rows and keeps the few that can still
matter: a promoted product that fills a tenth of all rows is reduced where its rows are read. The
second holds these rows by product in the state of a streaming aggregation. When a product gets a new
one, the batch operators compute its history and its dimension row afresh, and only such products are written.

The tables are therefore those of the batch operators, whatever the micro-batch boundaries, the
order of the files or the restarts. Late rows follow the rule of one snapshot a day; no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.ordering import first_arrival, newest
from rankwise.operators import warehouse as W
from rankwise.plans import replay as RP
from rankwise.schemas import DDL, PRODUCT_COLUMNS, RANK_HISTORY_COLUMNS
from rankwise.streaming.changes import changes, write_changes
from rankwise.streaming.landing import run_available

TAGGED_SCHEMA = ("tag STRING, asin STRING, category STRING, rank_position INT, product_name STRING, "
                 "product_url STRING, price DECIMAL(10,2), scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
                 "seq BIGINT")
EVENT_SCHEMA = f"{TAGGED_SCHEMA}, priced BOOLEAN, product STRUCT<{DDL['products']}>"


def _shaped(df: DataFrame, schema: str = TAGGED_SCHEMA, **given) -> DataFrame:
    """``df`` in the columns of ``schema``: those given, those it has, and NULL for the rest."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    return df.select(*[given.get(f.name, F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in fields])


def tag_raw_rows(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Listing and detail rows as one tagged table in a shared shape."""
    return _shaped(listings, tag=F.lit("listing")).unionByName(_shaped(details, tag=F.lit("detail")))


def needed_rows(rows: DataFrame) -> DataFrame:
    """The tagged raw rows that decide any result.

    Of a product's listings of one load and one day the first valid one; of its details the last one,
    the first with a price and the first with a price above zero.
    """
    row = [c.split()[0] for c in TAGGED_SCHEMA.split(", ")]
    listings = W.valid_listing_rows(rows.where("tag = 'listing'"))
    same = ["tag", "asin", "loaded_at", F.to_date("scraped_at")]
    first = listings.groupBy(*same).agg(first_arrival(row).alias("r")).select("r.*")

    def detail(best, when):
        return best(F.struct(*row), F.when(when, F.col("seq")))

    chosen = F.array(detail(F.max_by, F.lit(True)), detail(F.min_by, F.col("price").isNotNull()), detail(F.min_by, F.col("price") != 0))
    details = rows.where("tag = 'detail'").groupBy(*same).agg(chosen.alias("rows"))
    return first.unionByName(details.select(F.inline(F.array_distinct(F.array_compact("rows")))))


class CoreStream:
    """The tables under ``root`` and the two streams that keep them current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def seed(self, history: DataFrame, products: DataFrame) -> None:
        """Start from stored tables. Repeating this changes nothing: the state holds each row once."""
        stored = (_shaped(history, EVENT_SCHEMA, tag=F.lit("snapshot"), price=F.col("price_on_date"), priced=F.col("has_price_this_date"))
                  .unionByName(_shaped(products.select("asin", F.struct(*PRODUCT_COLUMNS).alias("product")), EVENT_SCHEMA, tag=F.lit("product"))))
        stored.write.mode("overwrite").parquet(f"{self.root}/needed/batch=stored")

    def run(self, raw: DataFrame, files_per_batch: int | None = None) -> None:
        """Process all raw rows that have arrived, then stop; a later call goes on from there."""
        run_available(raw, lambda rows, i: _shaped(needed_rows(rows), EVENT_SCHEMA).write.mode("overwrite").parquet(f"{self.root}/needed/batch={i}"),
                      f"{self.root}/checkpoints/needed")
        new = self.spark.readStream.schema(EVENT_SCHEMA)
        if files_per_batch:
            new = new.option("maxFilesPerTrigger", files_per_batch)
        new = new.parquet(f"{self.root}/needed")
        held = new.groupBy("asin").agg(F.collect_set(F.struct(*[c for c in new.columns if c != "asin"])).alias("rows"))
        run_available(held, self._update, f"{self.root}/checkpoints/products", mode="update")

    def _update(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("asin", F.inline("rows")).persist()
        of = {tag: rows.where(F.col("tag") == tag) for tag in ("listing", "detail", "snapshot", "product")}
        stored = of["snapshot"].withColumnsRenamed({"price": "price_on_date", "priced": "has_price_this_date"})
        snapshots = W.daily_rank_snapshots(stored, of["listing"])
        write_changes(W.backfill_rank_price(stored, snapshots, of["detail"]), f"{self.root}/rank_history/changes", batch_id)
        write_changes(RP.replay_core_history(of["product"].select("product.*"), of["listing"], of["detail"]), f"{self.root}/products/changes", batch_id)
        rows.unpersist()

    def result(self) -> DataFrame:
        return newest(changes(self.spark, f"{self.root}/rank_history", DDL["rank_history"]), ["asin"]).select(*RANK_HISTORY_COLUMNS)

    def dimension(self) -> DataFrame:
        return newest(changes(self.spark, f"{self.root}/products", DDL["products"]), ["asin"]).select(*PRODUCT_COLUMNS)
