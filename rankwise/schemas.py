"""Explicit schemas of every stored table (no inference on read)."""

from __future__ import annotations

from pyspark.sql import types as T

DDL = {
    "marketplaces": "marketplace STRING, base_url STRING, language STRING, currency STRING, "
                    "decimal_comma BOOLEAN, title_class STRING",
    "categories": "category STRING, marketplace STRING, display_name STRING, list_url STRING, "
                  "added_at TIMESTAMP_NTZ",
    "best_sellers": "category STRING, rank_position INT, asin STRING, product_name STRING, "
                    "product_url STRING, scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, seq BIGINT",
    "product_details": "asin STRING, brand STRING, price DECIMAL(10,2), avg_rating DECIMAL(3,2), "
                       "total_reviews INT, rating_distribution MAP<STRING,STRING>, "
                       "scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, seq BIGINT",
    "reviews": "asin STRING, review_id STRING, rating INT, review_date DATE, country STRING, "
               "title STRING, review_text STRING, verified_purchase BOOLEAN, helpful_count STRING, "
               "scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, seq BIGINT",
    "price_history": "asin STRING, price_date DATE, price DECIMAL(10,2), source STRING, "
                     "inserted_at TIMESTAMP_NTZ",
    "products": "asin STRING, product_name STRING, product_url STRING, category STRING, "
                "has_details BOOLEAN, has_price_history BOOLEAN, last_details_scrape TIMESTAMP_NTZ, "
                "last_price_scrape TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "rank_history": "asin STRING, category STRING, rank_position INT, has_price_this_date BOOLEAN, "
                    "price_on_date DECIMAL(10,2), scraped_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ",
    "listing_pages": "category STRING, scraped_at TIMESTAMP_NTZ, page_no INT, url STRING, html STRING",
    "product_pages": "run_id STRING, seq BIGINT, asin STRING, url STRING, scraped_at TIMESTAMP_NTZ, "
                     "html STRING, error_kind STRING, error_message STRING",
}

REVIEW_COLUMNS = ["asin", "review_id", "rating", "review_date", "country", "title", "review_text",
                  "verified_purchase", "helpful_count", "scraped_at", "loaded_at"]
PRODUCT_COLUMNS = ["asin", "product_name", "product_url", "category", "has_details",
                   "has_price_history", "last_details_scrape", "last_price_scrape", "created_at",
                   "updated_at"]
RANK_HISTORY_COLUMNS = ["asin", "category", "rank_position", "has_price_this_date", "price_on_date",
                        "scraped_at", "loaded_at"]
PRICE_HISTORY_COLUMNS = ["asin", "price_date", "price", "source", "inserted_at"]
LISTING_COLUMNS = ["category", "rank_position", "asin", "product_name", "product_url", "scraped_at",
                   "loaded_at", "seq"]
DETAIL_COLUMNS = ["asin", "brand", "price", "avg_rating", "total_reviews", "rating_distribution",
                  "scraped_at", "loaded_at", "seq"]
