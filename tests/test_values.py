"""Typing rules for scraped text on worked value cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankwise.functions import values as V


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


PRICES = [("$1,234.56", "1234.56"), ("1.234,56", "1234.56"), ("12,99", "12.99"), ("1,234", "1234.00"),
          ("29.", "29.00"), ("1,5", "15.00"), ("1.234", "1.23"), ("-5.00", "5.00"), ("$10 - $20", "1020.00"),
          ("1,234,56", None), ("free", None), ("0.00", "0.00"), ("N/A", None), ("", None), (None, None)]


def test_price_cases(spark):
    df = V.with_price(_one_col(spark, [p for p, _ in PRICES]), "t")
    got = {r["t"]: (str(r["price"]) if r["price"] is not None else None) for r in df.collect()}
    for text, want in PRICES:
        assert got[text] == want, text


def test_price_over_column_limit_is_rejected(spark):
    row = V.with_price(_one_col(spark, ["123456789"]), "t").first()
    assert row["price"] is None and row["price_rejected"]


def test_rating_and_count_cases(spark):
    df = V.with_rating(_one_col(spark, ["4.4 out of 5", "4,5 de 5", "none", "10"]), "t")
    got = {r["t"]: (r["avg_rating"], r["rating_rejected"]) for r in df.collect()}
    assert str(got["4.4 out of 5"][0]) == "4.40"
    assert str(got["4,5 de 5"][0]) == "4.00"
    assert got["none"] == (None, False)
    assert got["10"] == (None, True)
    counts = _one_col(spark, ["35,231", "35.231", "1.2K", "many"]).select(
        "t", V.parse_review_count(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in counts} == {"35,231": 35231, "35.231": 35231, "1.2K": 12, "many": None}


def test_star_cases(spark):
    cases = {"2.5": 2, "3.5": 4, "4.5": 4, "0": 1, "7": 5, "4,0": None, "nan": None}
    rows = _one_col(spark, list(cases)).select("t", V.parse_stars(F.col("t")).alias("s")).collect()
    assert {r["t"]: r["s"] for r in rows} == cases


DATES = {"4 de enero de 2026": (dt.date(2026, 1, 4), False), "January 4, 2026": (dt.date(2026, 1, 4), False),
         "January 4 2026": (dt.date(2026, 1, 4), False), "01/04/2026": (dt.date(2026, 1, 4), False),
         "Jan 4, 2026": (None, False), "4 January 2026": (None, False), "31/12/2026": (None, True),
         "30 de febrero de 2026": (None, True), "on May 2, 2026": (dt.date(2026, 5, 2), False)}


def test_review_date_cases(spark):
    rows = V.with_review_date(_one_col(spark, list(DATES)), "t").collect()
    assert {r["t"]: (r["review_date"], r["bad_date"]) for r in rows} == DATES


BYLINES = {
    "Reviewed in the United States on January 4, 2026": ("the United States", "January 4, 2026"),
    "Calificado en México el 9 de marzo de 2026": ("México", "9 de marzo de 2026"),
    "Reviewed in Israel on May 2, 2026": ("Israel", "on May 2, 2026"),
    "no byline here": (None, None),
}


@pytest.mark.parametrize("byline", sorted(BYLINES))
def test_byline_split(spark, byline):
    row = _one_col(spark, [byline]).select(V.byline_location(F.col("t")).alias("loc"),
                                           V.byline_date_text(F.col("t")).alias("date")).first()
    want_loc, want_date = BYLINES[byline]
    assert (row["loc"] or None) == want_loc
    assert (row["date"] or None) == want_date


def test_short_name_keeps_spaces(spark):
    rows = _one_col(spark, ["Buds, black", " Hub ", "A,B,C", ""]).select(
        V.short_name(F.col("t")).alias("s")).collect()
    assert [r["s"] for r in rows] == ["Buds", " Hub ", "A", ""]
