"""The product catalogue, the history of product names and categories, and an
audit of the stored tables against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.functions.ordering import arrival
from rankwise.functions.values import short_name, strip


def product_catalog(products: DataFrame, details: DataFrame, history: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per product with its newest details, newest rank and price range.

    The newest detail row counts as it is: a value it lacks stays NULL. Each
    side is reduced to one row per product by a partial aggregate before the join.
    """
    seen = F.coalesce("scraped_at", "loaded_at")
    newest = details.groupBy("asin").agg(
        F.max_by(F.struct("brand", "price", "avg_rating", "total_reviews", seen.alias("details_at")),
                 F.struct(seen, "loaded_at", "seq")).alias("d")).select("asin", "d.*")
    ranked = history.groupBy("asin").agg(
        F.max_by(F.struct(F.col("category").alias("rank_category"), "rank_position",
                          F.col("scraped_at").alias("ranked_at")), "scraped_at").alias("h")).select("asin", "h.*")
    spread = prices.groupBy("asin").agg(F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))
    return (products.select("asin", short_name(F.col("product_name")).alias("product_name"), "category")
            .join(newest, "asin", "left").join(ranked, "asin", "left").join(spread, "asin", "left"))


def product_change_history(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Periods during which a product kept its name and category.

    A product has one entry per date: its dimension row, else the first listing
    row to arrive. Windows run over one product's dates, never over its raw rows.
    """
    name = strip(F.col("product_name")).alias("product_name")
    stored = products.select("asin", F.to_date("updated_at").alias("day"), name, "category", F.lit(0).alias("source"),
                             F.col("updated_at").alias("loaded_at"), F.lit(0).cast("long").alias("seq"))
    listed = (listings.select("asin", F.to_date(F.coalesce("scraped_at", "loaded_at")).alias("day"), name, "category",
                              F.lit(1).alias("source"), "loaded_at", "seq")
              .where("asin <> '' AND product_name <> ''"))
    entries = (stored.unionByName(listed).groupBy("asin", "day")
               .agg(F.min_by(F.struct("product_name", "category"), F.struct("source", "loaded_at", "seq")).alias("entry")))
    by_day = Window.partitionBy("asin").orderBy("day")
    starts = F.row_number().over(by_day) == 1
    changed = ~F.col("entry").eqNullSafe(F.lag("entry").over(by_day))
    periods = (entries.withColumn("starts", (starts | changed).cast("int"))
               .withColumn("period", F.sum("starts").over(by_day))
               .groupBy("asin", "period")
               .agg(F.min("day").alias("valid_from"), F.first("entry").alias("entry"), F.count("*").alias("days_seen")))
    following = F.lead("valid_from").over(Window.partitionBy("asin").orderBy("valid_from"))
    return periods.select("asin", "valid_from", F.date_sub(following, 1).alias("valid_to"), "entry.*", "days_seen")


def warehouse_audit(products: DataFrame, history: DataFrame, prices: DataFrame) -> DataFrame:
    """Contradictions between the stored tables: one row per broken rule, product and day.

    ``day`` is NULL for rules about a product. Rules: ``unknown_product``, ``price_flag``,
    ``price_time``, ``details_time``, ``rank_price``, ``second_rank`` and ``missed_price``.
    """
    def broken(rows: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
        return rows.select(F.explode(names).alias("rule"), "asin", "day")

    priced_days = (prices.where("price IS NOT NULL")
                   .select("asin", F.col("price_date").alias("day"), F.lit(True).alias("priced")).distinct())
    days = (history.groupBy("asin", F.to_date("scraped_at").alias("day"))
            .agg(F.count("*").alias("ranks"), F.bool_or(F.col("price_on_date").isNull()).alias("unpriced"),
                 F.bool_or(F.col("has_price_this_date") != F.col("price_on_date").isNotNull()).alias("disagrees"))
            .join(priced_days, ["asin", "day"], "left"))
    priced = priced_days.select("asin", "priced").distinct()
    known = (products.join(priced, "asin", "left").withColumn("day", F.lit(None).cast("date"))
             .withColumn("priced", F.coalesce("priced", F.lit(False))))
    unknown = (history.join(products, "asin", "left_anti").select("asin").distinct()
               .select(F.lit("unknown_product").alias("rule"), "asin", F.lit(None).cast("date").alias("day")))
    by_product = broken(known, {
        "price_flag": F.col("has_price_history") != F.col("priced"),
        "price_time": F.col("has_price_history") != F.col("last_price_scrape").isNotNull(),
        "details_time": F.col("has_details") != F.col("last_details_scrape").isNotNull()})
    by_day = broken(days, {"rank_price": F.col("disagrees"), "second_rank": F.col("ranks") > 1,
                           "missed_price": F.col("unpriced") & F.col("priced")})
    return unknown.unionByName(by_product.distinct()).unionByName(by_day)


def review_load_report(reviews: DataFrame) -> DataFrame:
    """Per product visit: reviews that were new, already stored or rejected when they were loaded.

    Rows load in arrival order into an empty table; a delivery repeated under the
    same arrival key counts once.
    """
    valid = F.coalesce(F.col("rating").between(1, 5), F.lit(True))
    rows = reviews.select("asin", "review_id", "loaded_at", "seq", valid.alias("valid"))
    none = F.lit(0).cast("long")
    new = (rows.where("valid").groupBy("asin", "review_id").agg(F.min(arrival()).alias("first"))
           .select("asin", F.col("first.l").alias("loaded_at"), none.alias("incoming"), none.alias("rejected"),
                   F.lit(1).cast("long").alias("new_reviews")))
    loaded = rows.dropDuplicates(["loaded_at", "seq"]).select(
        "asin", "loaded_at", F.lit(1).cast("long").alias("incoming"), (~F.col("valid")).cast("long").alias("rejected"),
        none.alias("new_reviews"))
    sums = loaded.unionByName(new).groupBy("asin", "loaded_at").agg(
        *[F.sum(c).alias(c) for c in ("incoming", "new_reviews", "rejected")])
    return sums.select("asin", "loaded_at", "incoming", "new_reviews",
                       F.expr("incoming - new_reviews - rejected").alias("skipped"), "rejected")


PRODUCT_CATALOG_SQL = """
SELECT p.asin, split_part(p.product_name, ',', 1) AS product_name, p.category, d.brand, d.price, d.avg_rating,
       d.total_reviews, COALESCE(d.scraped_at, d.loaded_at) AS details_at, h.category AS rank_category,
       h.rank_position, h.scraped_at AS ranked_at,
       (SELECT MIN(price) FROM price_history x WHERE x.asin = p.asin) AS lowest_price,
       (SELECT MAX(price) FROM price_history x WHERE x.asin = p.asin) AS highest_price
FROM products p
LEFT JOIN (SELECT * FROM product_details QUALIFY row_number() OVER (
    PARTITION BY asin ORDER BY COALESCE(scraped_at, loaded_at) DESC, loaded_at DESC, seq DESC) = 1) d ON d.asin = p.asin
LEFT JOIN (SELECT * FROM rank_history QUALIFY row_number() OVER (
    PARTITION BY asin ORDER BY scraped_at DESC) = 1) h ON h.asin = p.asin
"""

WAREHOUSE_AUDIT_SQL = """
WITH priced AS (SELECT DISTINCT asin, price_date FROM price_history WHERE price IS NOT NULL)
SELECT DISTINCT 'unknown_product' AS rule, asin, NULL::DATE AS day FROM rank_history
WHERE asin NOT IN (SELECT asin FROM products)
UNION ALL SELECT DISTINCT 'price_flag', asin, NULL::DATE FROM products
WHERE has_price_history <> (asin IN (SELECT asin FROM priced))
UNION ALL SELECT DISTINCT 'price_time', asin, NULL::DATE FROM products
WHERE has_price_history <> (last_price_scrape IS NOT NULL)
UNION ALL SELECT DISTINCT 'details_time', asin, NULL::DATE FROM products
WHERE has_details <> (last_details_scrape IS NOT NULL)
UNION ALL SELECT DISTINCT 'rank_price', asin, scraped_at::DATE FROM rank_history
WHERE has_price_this_date <> (price_on_date IS NOT NULL)
UNION ALL SELECT 'second_rank', asin, scraped_at::DATE FROM rank_history
GROUP BY asin, scraped_at::DATE HAVING COUNT(*) > 1
UNION ALL SELECT DISTINCT 'missed_price', h.asin, h.scraped_at::DATE FROM rank_history h
JOIN priced ON priced.asin = h.asin AND priced.price_date = h.scraped_at::DATE WHERE h.price_on_date IS NULL
"""

REVIEW_LOAD_REPORT_SQL = """
WITH rows AS (SELECT DISTINCT ON (loaded_at, seq) * FROM reviews),
judged AS (SELECT *, COALESCE(rating BETWEEN 1 AND 5, TRUE) AS valid FROM rows),
placed AS (SELECT *, row_number() OVER (PARTITION BY asin, review_id, valid ORDER BY loaded_at, seq) AS place FROM judged)
SELECT asin, loaded_at, COUNT(*) AS incoming, COUNT(*) FILTER (valid AND place = 1) AS new_reviews,
       COUNT(*) FILTER (valid AND place > 1) AS skipped, COUNT(*) FILTER (NOT valid) AS rejected
FROM placed GROUP BY asin, loaded_at
"""
