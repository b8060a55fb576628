"""Typing rules for scraped text, as JVM-side Column expressions.

Java regular expressions are ASCII-only by default, so every pattern carries
``(?U)`` to give ``\\d``, ``\\w`` and ``\\s`` their Unicode meaning, matching the
text rules the pages were written for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full month names recognised in review dates, in calendar order.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                  "septiembre", "octubre", "noviembre", "diciembre"]
ENGLISH_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
                  "september", "october", "november", "december"]

# Lower-cased error-message fragments that mark a visit as blocked by the server.
SERVER_BLOCK_WORDS = ["captcha", "503", "429", "rate", "blocked", "denied", "forbidden"]

PRICE_LIMIT = "99999999.99"   # largest value of DECIMAL(10,2)
RATING_LIMIT = "9.99"         # largest value of DECIMAL(3,2)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Empty text and the ``N/A`` placeholder become NULL."""
    return F.when(c.isNull() | (c == "") | (c == "N/A"), F.lit(None).cast("string")).otherwise(c)


def short_name(name: Column) -> Column:
    """Product name up to its first comma (the whole name without one)."""
    return F.split_part(name, F.lit(","), F.lit(1))


def _month_map(names: list[str]) -> Column:
    pairs = []
    for i, m in enumerate(names, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.create_map(*pairs)


def _last_index(s: Column, ch: str) -> Column:
    pos = F.instr(F.reverse(s), ch)
    return F.when(pos > 0, F.length(s) - pos + 1).otherwise(F.lit(0))


def normalized_price_text(text: Column) -> Column:
    """Price text reduced to digits and one decimal point.

    With both marks the later one is the decimal point; with commas only they
    are decimal when exactly two digits follow the last one, else grouping;
    dots alone are left as they are.
    """
    s = F.regexp_replace(blank_to_null(text), r"(?U)[^\d.,]", "")
    return _decimal_marks(s)


def _decimal_marks(s: Column) -> Column:
    has_comma = F.instr(s, ",") > 0
    has_dot = F.instr(s, ".") > 0
    comma_last = _last_index(s, ",") > _last_index(s, ".")
    return (F.when(has_comma & has_dot,
                   F.when(comma_last, F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
                   .otherwise(F.replace(s, F.lit(","), F.lit(""))))
            .when(has_comma,
                  F.when(F.length(F.substring_index(s, ",", -1)) == 2, F.replace(s, F.lit(","), F.lit(".")))
                  .otherwise(F.replace(s, F.lit(","), F.lit(""))))
            .otherwise(s))


def with_price(df: DataFrame, text: str, out: str = "price", flag: str = "price_rejected") -> DataFrame:
    """Add the typed price and its rejected flag, staging the cleaned text in
    its own projection so the regular expressions run once per row."""
    return (df.withColumn("_price_num", normalized_price_text(F.col(text)))
            .withColumn("_price_round", F.round(F.col("_price_num").try_cast("decimal(38,10)"), 2))
            .withColumn(flag, _over_limit(F.col("_price_round"), F.col("_price_num"), PRICE_LIMIT))
            .withColumn(out, F.when(~F.col(flag), F.col("_price_round").cast("decimal(10,2)")))
            .drop("_price_num", "_price_round"))


def with_rating(df: DataFrame, text: str, out: str = "avg_rating", flag: str = "rating_rejected") -> DataFrame:
    """Add the typed rating and its rejected flag (staged like :func:`with_price`)."""
    return (df.withColumn("_rating_num", rating_text_value(F.col(text)))
            .withColumn("_rating_round", F.round(F.col("_rating_num").try_cast("decimal(38,10)"), 2))
            .withColumn(flag, _over_limit(F.col("_rating_round"), F.col("_rating_num"), RATING_LIMIT))
            .withColumn(out, F.when(~F.col(flag), F.col("_rating_round").cast("decimal(3,2)")))
            .drop("_rating_num", "_rating_round"))


def _over_limit(rounded: Column, num_text: Column, limit: str) -> Column:
    numeric_shape = num_text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    too_big = (rounded > F.lit(limit).cast("decimal(38,2)")) | (rounded.isNull() & numeric_shape)
    return F.coalesce(too_big, F.lit(False))


def rating_text_value(text: Column) -> Column:
    return F.nullif(F.regexp_extract(blank_to_null(text), r"(?U)(\d+\.?\d*)", 1), F.lit(""))


def parse_review_count(text: Column) -> Column:
    """Digits only: ``35,231`` and ``35.231`` are 35231, ``1.2K`` is 12."""
    digits = F.regexp_replace(blank_to_null(text), r"(?U)[^\d]", "")
    return digits.try_cast("int")


def parse_stars(text: Column) -> Column:
    """Stars as a number rounded half to even and clamped to 1..5."""
    v = blank_to_null(text).try_cast("double")
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, F.least(F.greatest(F.bround(v, 0), F.lit(1.0)), F.lit(5.0)).cast("int"))


def with_review_date(df: DataFrame, text: str, out: str = "review_date", flag: str = "bad_date") -> DataFrame:
    """Add the parsed review date and its bad-date flag, staging the matches
    of each format in their own projection, so that each pattern runs once."""
    es = r"(?U)(\d{1,2})\s+de\s+(\w+)\s+de\s+(\d{4})"
    en = r"(?U)(\w+)\s+(\d{1,2}),?\s+(\d{4})"
    nu = r"(?U)(\d{1,2})/(\d{1,2})/(\d{4})"
    s = F.col("_rd_text")
    staged = (df.withColumn("_rd_text", F.lower(blank_to_null(F.col(text))))
)
    staged = staged.select(
        "*",
        F.regexp_extract(s, es, 1).alias("_es_d"), F.regexp_extract(s, es, 2).alias("_es_m"),
        F.regexp_extract(s, es, 3).alias("_es_y"), F.regexp_extract(s, en, 1).alias("_en_m"),
        F.regexp_extract(s, en, 2).alias("_en_d"), F.regexp_extract(s, en, 3).alias("_en_y"),
        F.regexp_extract(s, nu, 1).alias("_nu_m"), F.regexp_extract(s, nu, 2).alias("_nu_d"),
        F.regexp_extract(s, nu, 3).alias("_nu_y"))
    es_month = F.try_element_at(_month_map(SPANISH_MONTHS), F.col("_es_m"))
    en_month = F.try_element_at(_month_map(ENGLISH_MONTHS), F.col("_en_m"))
    staged = staged.select("*", ((F.col("_es_y") != "") & es_month.isNotNull()).alias("_es_ok"),
                           ((F.col("_en_y") != "") & en_month.isNotNull()).alias("_en_ok"),
                           (F.col("_nu_y") != "").alias("_nu_ok"),
                           es_month.alias("_es_mn"), en_month.alias("_en_mn"))
    es_ok, en_ok, nu_ok = F.col("_es_ok"), F.col("_en_ok"), F.col("_nu_ok")
    year = F.when(es_ok, F.col("_es_y")).when(en_ok, F.col("_en_y")).when(nu_ok, F.col("_nu_y"))
    month = (F.when(es_ok, F.col("_es_mn")).when(en_ok, F.col("_en_mn"))
             .when(nu_ok, F.col("_nu_m").try_cast("int")))
    day = F.when(es_ok, F.col("_es_d")).when(en_ok, F.col("_en_d")).when(nu_ok, F.col("_nu_d")).try_cast("int")
    matched = F.coalesce(es_ok | en_ok | nu_ok, F.lit(False))
    staged = staged.withColumn("_rd_matched", matched).withColumn(
        out, F.when(matched, F.try_to_date(F.format_string("%s-%02d-%02d", year, month, day), "yyyy-MM-dd")))
    staged = staged.withColumn(flag, F.col("_rd_matched") & F.col(out).isNull())
    return staged.drop(*[c for c in staged.columns if c.startswith("_rd_") or c.startswith("_es_")
                         or c.startswith("_en_") or c.startswith("_nu_")])


def byline_location(byline: Column) -> Column:
    """Reviewer location: text between ``Reviewed in``/``Calificado en``/``Revisado en``
    (else ``in``/``en``) and ``on``/``el``; case-insensitive, no word boundaries."""
    first = r"(?iU)(?:Calificado en|Reviewed in|Revisado en)\s+(.+?)\s+(?:el|on)"
    second = r"(?iU)(?:in|en)\s+(.+?)\s+(?:el|on)"
    a = F.regexp_extract(byline, first, 1)
    b = F.regexp_extract(byline, second, 1)
    raw = F.when(F.regexp_extract(byline, first, 0) != "", a).when(F.regexp_extract(byline, second, 0) != "", b)
    return strip(raw)


def byline_date_text(byline: Column) -> Column:
    """Date part of a byline: the rest after the first ``el``/``on`` and white
    space, else a day-month-year shape, else a month-day-year shape."""
    rest = r"(?iU)(?:el|on)\s+(.+)$"
    dmy = r"(?iU)\d{1,2}\s+(?:de\s+)?\w+\s+(?:de\s+)?\d{4}"
    mdy = r"(?iU)\w+\s+\d{1,2},?\s+\d{4}"
    raw = (F.when(F.regexp_extract(byline, rest, 0) != "", F.regexp_extract(byline, rest, 1))
           .when(F.regexp_extract(byline, dmy, 0) != "", F.regexp_extract(byline, dmy, 0))
           .when(F.regexp_extract(byline, mdy, 0) != "", F.regexp_extract(byline, mdy, 0)))
    return strip(raw)


def server_block_message(message: Column) -> Column:
    """True when the lower-cased error message names a block or rate limit."""
    low = F.lower(F.coalesce(message, F.lit("")))
    cond = F.lit(False)
    for w in SERVER_BLOCK_WORDS:
        cond = cond | (F.instr(low, w) > 0)
    return cond
