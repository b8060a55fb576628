"""Review sentiment, read from the texts by a model that learns from the star ratings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots that words are hashed into.
SLOTS = 1 << 16


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """Mean sentiment of each product's reviews by month of ``review_date``, from 1 to 5.

    A sparse linear model learns to read the stars of rated reviews from the words of title and text, so
    it needs no word list and works in any language. Every review, rated or not, then gets the stars that its words
    suggest; equal texts get equal sentiment. Without any rating, sentiment is neutral. Undated reviews give no row.
    """
    words = F.split(F.lower(F.concat_ws(" ", "title", "review_text")), r"[^\p{L}\p{N}]+")
    rows = reviews.select("asin", F.trunc("review_date", "month").alias("month"), F.col("rating").cast("double").alias("stars"), words.alias("words"))
    rows = HashingTF(numFeatures=SLOTS, inputCol="words", outputCol="counts").transform(rows)
    rated = rows.where(F.col("stars").isNotNull())
    spread = rated.agg(F.min("stars").alias("least"), F.max("stars").alias("most")).first()
    if spread.least == spread.most:  # nothing to tell apart
        read = rows.withColumn("read", F.lit(3.0 if spread.most is None else spread.most))
    else:
        model = LinearRegression(featuresCol="counts", labelCol="stars", predictionCol="read", regParam=0.05, elasticNetParam=1.0, solver="l-bfgs")
        read = model.fit(rated).transform(rows)
    sentiment = F.least(F.greatest("read", F.lit(1.0)), F.lit(5.0))
    return read.where("month is not null").groupBy("asin", "month").agg(F.count("*").alias("reviews"), F.avg(sentiment).alias("avg_sentiment"))
