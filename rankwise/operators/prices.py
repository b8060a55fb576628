"""What prices do to ranks, and how they move with the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.operators.refresh import first_listed_category
from rankwise.operators.warehouse import BACKFILL_RANK_PRICE_SQL, UPSERT_PRICE_HISTORY_SQL


def price_change_rank_response(prices: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """Per category and direction, how ranks shift in the ``days`` after a price change.

    A change is a day whose price differs from the product's last known one. Changes and
    ranks meet by product and stretch of ``days`` days, each change in the three stretches
    around its day, so the join's size follows the number of changes.
    """
    last = F.lag("price").over(Window.partitionBy("asin").orderBy("price_date"))
    changes = (prices.where("price IS NOT NULL").withColumn("last", last).where("price <> last")
               .select("asin", "price_date", F.when(F.col("price") < F.col("last"), "cut").otherwise("rise").alias("direction")))
    own = F.floor(F.unix_date("price_date") / days)
    asked = changes.withColumn("stretch", F.explode(F.sequence(own - 1, own + 1)))
    ranks = (history.select("asin", F.to_date("scraped_at").alias("day"), "category", "rank_position")
             .withColumn("stretch", F.floor(F.unix_date("day") / days)))
    # Size estimates leave out the explode, so without the hint all changes could be broadcast.
    around = (asked.join(ranks.hint("merge"), ["asin", "stretch"])
              .withColumn("offset", F.date_diff("day", "price_date"))
              .where(F.abs("offset").between(1, days)))
    gain = F.col("before") - F.col("after")
    return (around.groupBy("asin", "price_date", "direction", "category")
            .agg(F.avg(F.when(F.col("offset") < 0, F.col("rank_position"))).alias("before"),
                 F.avg(F.when(F.col("offset") > 0, F.col("rank_position"))).alias("after"))
            .where("before IS NOT NULL AND after IS NOT NULL").groupBy("category", "direction")
            .agg(F.count("*").alias("events"), F.avg(gain).alias("avg_rank_gain"),
                 F.avg((gain > 0).cast("double")).alias("share_improved")))


def seasonal_price_trends(prices: DataFrame, products: DataFrame, listings: DataFrame) -> DataFrame:
    """Each category's prices by month and by weekday, relative to each product's own mean price."""
    paid = prices.where("price > 0").withColumn("price", F.col("price").cast("double"))
    usual = paid.groupBy("asin").agg(F.avg("price").alias("usual"))
    category = F.coalesce("category", "listed_category")
    named = (usual.join(products.select("asin", "category"), "asin", "left")
             .join(first_listed_category(listings), "asin", "left")
             .select("asin", "usual", category.alias("category")).where("category IS NOT NULL"))
    seasons = F.array(F.struct(F.lit("month").alias("season"), F.month("price_date").alias("period")),
                      F.struct(F.lit("weekday").alias("season"), (F.weekday("price_date") + 1).alias("period")))
    return (paid.join(named, "asin").select("asin", "category", (F.col("price") / F.col("usual")).alias("index"),
                                            F.inline(seasons))
            .groupBy("category", "season", "period")
            .agg(F.count("*").alias("prices"), F.count_distinct("asin").alias("products"),
                 F.avg("index").alias("price_index")))


PRICE_CHANGE_RANK_RESPONSE_SQL = f"""
WITH prices AS ({UPSERT_PRICE_HISTORY_SQL}), ranks AS ({BACKFILL_RANK_PRICE_SQL}),
steps AS (SELECT asin, price_date, price, lag(price) OVER (PARTITION BY asin ORDER BY price_date) AS last
               FROM prices WHERE price IS NOT NULL),
pairs AS (
    SELECT s.asin, s.price_date, r.category, CASE WHEN s.price < s.last THEN 'cut' ELSE 'rise' END AS direction,
           AVG(r.rank_position) FILTER (r.scraped_at::DATE < s.price_date) AS before,
           AVG(r.rank_position) FILTER (r.scraped_at::DATE > s.price_date) AS after
    FROM steps s JOIN ranks r ON r.asin = s.asin AND abs(r.scraped_at::DATE - s.price_date) BETWEEN 1 AND 7
    WHERE s.price <> s.last GROUP BY ALL)
SELECT category, direction, COUNT(*) AS events, AVG(before - after) AS avg_rank_gain,
       AVG((before > after)::INT) AS share_improved
FROM pairs WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY category, direction
"""

SEASONAL_PRICE_TRENDS_SQL = f"""
WITH prices AS ({UPSERT_PRICE_HISTORY_SQL}),
paid AS (SELECT asin, price_date, price / AVG(price) OVER (PARTITION BY asin) AS index FROM prices WHERE price > 0),
listed AS (SELECT asin, arg_min(category, (loaded_at, seq)) AS category FROM best_sellers GROUP BY asin),
named AS (SELECT paid.*, COALESCE(p.category, l.category) AS category
          FROM paid LEFT JOIN products p USING (asin) LEFT JOIN listed l USING (asin)),
dated AS (SELECT *, 'month' AS season, month(price_date) AS period FROM named
          UNION ALL SELECT *, 'weekday', isodow(price_date) FROM named)
SELECT category, season, period, COUNT(*) AS prices, COUNT(DISTINCT asin) AS products, AVG(index) AS price_index
FROM dated WHERE category IS NOT NULL GROUP BY category, season, period
"""
