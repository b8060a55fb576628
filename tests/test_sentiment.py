"""Sentiment learned from a few made-up reviews."""

from __future__ import annotations

import datetime as dt

from rankwise.operators.sentiment import review_sentiment

SCHEMA = "asin string, review_date date, rating int, title string, review_text string"


def test_unrated_reviews_are_read_by_what_rated_ones_say(spark):
    day = dt.date(2026, 1, 9)
    rated = [("A", day, 5 if i % 2 else 1, "sehr gut" if i % 2 else None, f"day {i} {'super' if i % 2 else 'kaputt'}") for i in range(60)]
    rows = rated + [("B", day, None, "sehr gut", "super"), ("B", dt.date(2026, 2, 1), None, None, "kaputt"), ("B", None, None, None, None),
                    ("C", day, None, None, None)]
    got = {(r["asin"], r["month"].month): (r["reviews"], r["avg_sentiment"]) for r in review_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {("A", 1), ("B", 1), ("B", 2), ("C", 1)}
    assert got["A", 1][0] == 60 and got["B", 1][1] > 4 and got["B", 2][1] < 2


def test_sentiment_without_ratings_is_neutral(spark):
    rows = [("A", dt.date(2026, 1, 9), None, "x", "y")]
    assert [r["avg_sentiment"] for r in review_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()] == [3.0]
    assert review_sentiment(spark.createDataFrame([], SCHEMA)).count() == 0
