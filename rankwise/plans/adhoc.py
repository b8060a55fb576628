"""Ad hoc SQL over the warehouse tables and analytical views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankwise.operators import views as V
from rankwise.sources.tables import Warehouse

TABLES = ["products", "rank_history", "price_history", "best_sellers", "product_details", "reviews"]

# A standing analyst question: each category's metrics next to how many of
# its products reached the top ten, and their mean newest price.
CATEGORY_TOP_SQL = """
SELECT m.category, m.products, m.avg_rank, m.avg_price,
       COUNT(DISTINCT t.asin) AS top10_products, AVG(t.price) AS top10_avg_price
FROM category_metrics m LEFT JOIN times_in_top t ON t.category = m.category
GROUP BY m.category, m.products, m.avg_rank, m.avg_price
"""

# For another depth than the ten of the view: SELECT * FROM times_in_top(5).
TIMES_IN_TOP_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION times_in_top(n INT COMMENT 'greatest rank that counts')
RETURNS TABLE (asin STRING, product_name STRING, times_in_top BIGINT, category STRING, brand STRING, price DECIMAL(10,2))
RETURN SELECT c.asin, split_part(p.product_name, ',', 1), c.times, c.category, d.brand, d.price
FROM (SELECT category, asin, COUNT(*) AS times FROM rank_history WHERE rank_position <= times_in_top.n GROUP BY category, asin) c
JOIN products p ON p.asin = c.asin JOIN newest_details d ON d.asin = c.asin
"""


def register_warehouse(spark: SparkSession, data_dir: str) -> None:
    """Expose the six tables and seven views as temporary views by name, and ``times_in_top(n)`` as a table function."""
    t = Warehouse(spark, data_dir)
    for name in TABLES:
        t.table(name).createOrReplaceTempView(name)
    dedup = V.deduplicated_reviews(t.reviews)
    top = V.times_in_top(t.rank_history, t.products, t.product_details)
    views = {
        "product_rank_timeseries": V.product_rank_timeseries(t.rank_history, t.products),
        "product_price_timeseries": V.product_price_timeseries(t.price_history),
        "product_snapshot": V.product_snapshot(t.products, t.product_details),
        "category_metrics": V.category_metrics(t.rank_history),
        "latest_product_rank": V.latest_product_rank(t.rank_history, t.products, t.product_details),
        "times_in_top": top,
        "top_ranked_products_reviews": V.top_ranked_products_reviews(top, dedup),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    V.newest_detail_rows(t.product_details).createOrReplaceTempView("newest_details")
    spark.sql(TIMES_IN_TOP_FUNCTION_SQL)


def warehouse_sql(spark: SparkSession, data_dir: str, query: str = CATEGORY_TOP_SQL) -> DataFrame:
    """Run ``query`` with the warehouse tables and views registered."""
    register_warehouse(spark, data_dir)
    return spark.sql(query)
