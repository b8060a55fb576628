"""rankwise: a Spark-native warehouse for marketplace best-seller rankings.

Stored listing and product pages are parsed into typed tables; a product
dimension, daily rank history, price history and deduplicated reviews are
maintained in batch or with Structured Streaming; analytical views and reports
answer questions about categories, rank volatility, top-ten frequency, prices,
review geography and data freshness.  Every operator is a DataFrame -> DataFrame
function so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
