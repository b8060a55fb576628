"""The daily price history maintained from a stream of detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.ordering import last_arrival, newest
from rankwise.operators.warehouse import saved_prices, upsert_price_history
from rankwise.streaming.changes import changes, keep_current

SCHEMA = "asin STRING, price_date DATE, last STRUCT<price: DECIMAL(10,2), loaded_at: TIMESTAMP_NTZ, seq: BIGINT>"


class PriceStream:
    """Per (asin, load day) the last price by arrival that is neither NULL nor zero."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(self, details: DataFrame) -> None:
        days = saved_prices(details).groupBy("asin", F.to_date("loaded_at").alias("price_date"))
        keep_current(days.agg(last_arrival(["price", "loaded_at", "seq"]).alias("last")), self.root)

    def result(self, stored: DataFrame) -> DataFrame:
        """The ``stored`` price history with all prices that have arrived since."""
        last = newest(changes(self.spark, self.root, SCHEMA), ["asin", "price_date"])
        return upsert_price_history(stored, last.select("asin", "last.*"))
