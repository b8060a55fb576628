"""Stored pages through the extraction jobs: worked pages and broken markup."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote
from rankwise.operators import clean as C
from rankwise.operators import extract as X
from rankwise.operators import refresh as Q
from rankwise.plans import jobs
from rankwise.sources.pages import read_saved_product_pages

BASE = "https://shop.example"

# Made-up listing page for the test: three cards, one without a name.
LISTING = """<html><head><title> Best sellers </title></head><body>
<div id="gridItemRoot"><div data-asin="P1"><a class="a-link-normal" href="/dp/P1">
  <img src="p1.jpg"><div class="title">Buds, black</div></a></div></div>
<div id="gridItemRoot"><div data-asin="P9"></div></div>
<div id="gridItemRoot"><div data-asin="P2"><div class="x title">Cable &amp; plug</div></div></div>
<ul><li class="a-last"><a href="/top?pg=2">Next</a></li></ul></body></html>"""

# Made-up product page for the test.
PRODUCT = """<html><body>
<span class="a-price-whole">1,299<span>.</span></span><span class="a-price-fraction">50</span>
<a id="bylineInfo">Visit the Acme Store</a>
<table><tr><th> ASIN </th><td> P1 </td></tr></table>
<span data-hook="rating-out-of-text">4.4 out of 5</span>
<span data-hook="total-review-count">2,048 global ratings</span>
<ul id="histogramTable">
  <li><div role="progressbar" aria-valuenow="70"></div></li><li><a>4 star 20%</a></li></ul>
<ul id="cm-cr-dp-review-list"><li data-hook="review" id="A">
  <i data-hook="review-star-rating"><span class="a-icon-alt">5.0 out of 5 stars</span></i>
  <a data-hook="review-title"><span>Clear sound</span></a>
  <span data-hook="review-date">Reviewed in Spain on January 4, 2026</span>
  <span data-hook="avp-badge-linkless">Verified</span>
  <span data-hook="review-body">Works<br>well</span></li></ul>
<ul id="cm-cr-global-review-list"><li data-hook="review" id="A"></li><li data-hook="review"></li></ul>
</body></html>"""


def test_listing_pages_through_spark(spark):
    ts = dt.datetime(2026, 4, 1, 6, 0)
    pages = spark.createDataFrame(
        [("audio", ts, 1, "u1", LISTING), ("audio", ts, 1, "u1", LISTING),
         ("audio", ts, 2, "u2", "<html><body>blocked</body></html>")],
        "category string, scraped_at timestamp_ntz, page_no int, url string, html string")
    cats = spark.createDataFrame([("audio", "us")], "category string, marketplace string")
    markets = spark.createDataFrame([("us", BASE, "title")], "marketplace string, base_url string, title_class string")
    parsed = X.parse_listing_pages(pages, cats, markets)
    items = X.extract_listing_items(parsed)
    assert items.count() == 3
    ranked = C.assign_ranks(C.filter_valid_listings(items)).orderBy("rank_position").collect()
    assert [(r["asin"], r["rank_position"], r["url"]) for r in ranked] == [("P1", 1, BASE + "/dp/P1"),
                                                                        ("P2", 2, "N/A")]
    index = {r["page_no"]: r for r in X.listing_page_index(parsed).collect()}
    assert index[1]["next_url"] == BASE + "/top?pg=2" and index[2]["card_count"] == 0


def test_product_pages_through_spark(spark):
    ts = dt.datetime(2026, 4, 1, 6, 0)
    pages = spark.createDataFrame(
        [("r1", 1, "P1", "u", ts, PRODUCT, None, None), ("r1", 2, "P2", "u", ts, None, "timeout", "Timed out")],
        "run_id string, seq bigint, asin string, url string, scraped_at timestamp_ntz, html string, "
        "error_kind string, error_message string")
    parsed = X.parse_product_pages(pages)
    typed = C.normalize_details(X.extract_product_fields(parsed)).collect()
    assert len(typed) == 1
    assert str(typed[0]["price"]) == "1299.50" and str(typed[0]["avg_rating"]) == "4.40"
    assert typed[0]["total_reviews"] == 2048 and typed[0]["brand"] == "Acme"
    stars = X.extract_star_histogram(parsed).first()
    assert [stars[f"star_{i}"] for i in (5, 4, 3, 2, 1)] == ["70%", "20%", "0%", "0%", "0%"]
    reviews = C.normalize_reviews(X.extract_reviews(parsed)).collect()
    assert [(r["review_id"], r["rating"], r["country"], r["review_date"], r["review_text"]) for r in reviews] == [
        ("A", 5, "Spain", dt.date(2026, 1, 4), "Works well")]


def test_each_distinct_page_is_read_once(spark, tmp_path, monkeypatch):
    other = PRODUCT.replace("Acme", "Emca")
    rows = [("r1", 1, "P1", PRODUCT), ("r1", 2, "P2", None), ("r1", 3, "P3", ""), ("r2", 1, "P1", PRODUCT), ("r2", 2, "P4", other)]
    pages = spark.createDataFrame([(run, seq, asin, "u", dt.datetime(2026, 4, 1), html, None, None) for run, seq, asin, html in rows],
                                  "run_id string, seq bigint, asin string, url string, scraped_at timestamp_ntz, html string, error_kind string, error_message string")
    first, store = pages.where("run_id = 'r1'"), str(tmp_path / "parsed")
    read, calls = X._read_product_pages, []
    monkeypatch.setattr(X, "_read_product_pages", lambda new: calls.append(sorted(r.html for r in new.collect())) or read(new))
    for part in (first, pages, pages, first):
        got = X.parse_product_pages_once(part, store)
        want = read(part.select(*X.VISIT_COLUMNS, "html"))
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert calls == [["", PRODUCT], [other]]


def test_saved_pages_keep_their_text_and_names(spark, tmp_path):
    # Made-up pages under names with characters that paths treat specially.
    pages = {("r/1 %+é", 3, "B0?#"): "<p>é\r\n</p>\n", (None, None, ""): "", ("", 4, None): "<html>", ("..", 5, "_x"): "\ufeffa\rb"}
    for (run, seq, asin), html in pages.items():
        run_dir, asin_dir = ("" if v is None else "-" + quote(v, safe="") for v in (run, asin))
        folder = tmp_path / f"run{run_dir}" / f"asin{asin_dir}"
        folder.mkdir(parents=True)
        (folder / f"seq{'' if seq is None else f'-{seq}'}.1.html").write_bytes(html.encode())
        (folder / "notes.txt").write_text("ignored")
    got = {(r["run_id"], r["seq"], r["asin"]): r["html"] for r in read_saved_product_pages(spark, str(tmp_path)).collect()}
    assert got == pages
    typed = jobs.import_saved_pages(spark, str(tmp_path)).collect()
    assert {(r["run_id"], r["seq"], r["asin"]): r["html_chars"] for r in typed} == {k: len(v) for k, v in pages.items()}


def test_workers_get_few_pages_at_a_time(spark):
    # Arrow would bring thousands of pages to a worker in one batch; a filter must not read them again.
    products = spark.createDataFrame([], "run_id string, seq bigint, asin string, url string, scraped_at timestamp_ntz, "
                                         "html string, error_kind string, error_message string")
    listings = spark.createDataFrame([], "category string, scraped_at timestamp_ntz, page_no int, html string")
    shops = spark.createDataFrame([], "category string, marketplace string, base_url string, title_class string")
    for read in (X.parse_product_pages(products).where("brand = 'Acme'"), X.read_listing_pages(listings, shops, shops).where("card_count > 0")):
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BatchEvalPython") == 1 and "Pandas" not in plan and "Arrow" not in plan


def test_run_statistics_read_few_pages_at_a_time(spark):
    ts = dt.datetime(2026, 4, 1, 6, 0)
    visits = [("r1", 1, "P1", PRODUCT, None), ("r1", 2, "P1", PRODUCT, None), ("r1", 3, "P2", "<html>", None),
              ("r1", 4, "P3", None, "interrupt"), ("r2", 1, "P4", PRODUCT, None)]
    pages = spark.createDataFrame([(run, seq, asin, "u", ts, html, kind, None) for run, seq, asin, html, kind in visits],
                                  "run_id string, seq bigint, asin string, url string, scraped_at timestamp_ntz, html string, "
                                  "error_kind string, error_message string")
    products = spark.createDataFrame([], "asin string, last_details_scrape timestamp_ntz")
    stats = Q.detail_run_stats(C.classify_attempts(X.parse_product_pages(pages), products))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "Pandas" not in plan and "Arrow" not in plan
    got = {r.run_id: (r.total, r.success, r.skipped, r.no_data, r.errors, r.interrupted) for r in stats.collect()}
    assert got == {"r1": (4, 1, 1, 0, 1, True), "r2": (1, 1, 0, 0, 0, False)}
