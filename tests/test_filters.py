"""Typed filters and computed properties on hand-built odd property values."""

from __future__ import annotations

import datetime as dt

import pytest

from lines import line, lines_df
from pyspark.sql import functions as F

from eventlens.functions import derive as dv
from eventlens.functions import filters as fl
from eventlens.sources.export_lines import analysis_events

T = dt.datetime(2025, 4, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def ev(spark):
    # Made-up events for the test: each row probes one odd value.
    rows = [
        line("E", "u1", T, "i01", price=120, browser="Chrome", fatal=True, cart=[{"Category": "Books", "Price": 150}]),
        line("E", "u2", T, "i02", price="45.5", browser="chrome", fatal="TRUE", cart=[]),
        line("E", "u3", T, "i03", price="n/a", browser=None, fatal=False,
             cart=[{"Category": "Books", "Price": 150}, {"Category": "Toys", "Price": 5}]),
        line("E", "u4", T + dt.timedelta(days=3), "i04", price=-3, fatal="no",
             cart=[{"Category": "Books", "Price": "200"}]),
        line("E", "u5", T - dt.timedelta(days=10), "i05", price=True, browser="Safari ",
             url="https://shop.example.test/p/12?ref=mail&x=1#top", when="2025-03-30T08:00:00Z"),
        line("E", "u6", T, "i06", search="USB-C hub", when=1743494400),
    ]
    return analysis_events(lines_df(spark, rows)).cache()


def ids(ev, cond):
    return sorted(r.insert_id for r in ev.where(cond).select("insert_id").collect())


def test_equals_and_negation_treat_missing_as_in_the_rules(ev):
    assert ids(ev, fl.equals("browser", "Chrome")) == ["i01"]
    assert ids(ev, fl.equals("browser", "chrome", ignore_case=True)) == ["i01", "i02"]
    # Missing (i04, i06) and JSON null (i03) pass not_equals.
    assert ids(ev, fl.not_equals("browser", "Chrome")) == ["i02", "i03", "i04", "i05", "i06"]


def test_text_tests(ev):
    assert ids(ev, fl.contains("search", "usb")) == []
    assert ids(ev, fl.contains("search", "usb", ignore_case=True)) == ["i06"]
    assert ids(ev, fl.not_contains("search", "USB")) == ["i01", "i02", "i03", "i04", "i05"]
    assert ids(ev, fl.starts_with("url", "https://shop.")) == ["i05"]
    assert ids(ev, fl.ends_with("browser", "Safari")) == []


def test_numeric_tests_coerce_numeric_text_only(ev):
    assert ids(ev, fl.greater_than("price", 40)) == ["i01", "i02"]
    assert ids(ev, fl.at_most("price", 45.5)) == ["i02", "i04"]
    assert ids(ev, fl.between("price", -3, 45.5)) == ["i02", "i04"]
    # Booleans and "n/a" are not numbers, so they fail not_between as well.
    assert ids(ev, fl.not_between("price", 0, 100)) == ["i01", "i04"]


def test_presence_and_booleans(ev):
    assert ids(ev, fl.is_set("browser")) == ["i01", "i02", "i05"]
    assert ids(ev, fl.is_not_set("browser")) == ["i03", "i04", "i06"]
    assert ids(ev, fl.is_true("fatal")) == ["i01", "i02"]
    assert ids(ev, fl.is_false("fatal")) == ["i03"]


def test_date_tests(ev):
    assert ids(ev, fl.on(fl.EVENT_TIME, "2025-04-01")) == ["i01", "i02", "i03", "i06"]
    assert ids(ev, fl.before(fl.EVENT_TIME, "2025-04-01")) == ["i05"]
    assert ids(ev, fl.date_between(fl.EVENT_TIME, "2025-04-02", "2025-04-04")) == ["i04"]
    assert ids(ev, fl.in_the_last(fl.EVENT_TIME, 2, "day", T)) == ["i01", "i02", "i03", "i06"]
    assert ids(ev, fl.in_the_next(fl.EVENT_TIME, 3, "day", T)) == ["i04"]
    assert ids(ev, fl.not_in_the_last(fl.EVENT_TIME, 2, "day", T)) == ["i04", "i05"]
    # ISO text with a Z and Unix seconds both read as times; others are missing and fail.
    assert ids(ev, fl.since("when", "2025-03-31")) == ["i06"]
    assert ids(ev, fl.not_on("when", "2025-04-01")) == ["i05"]


def test_list_items_quantifiers(ev):
    def pricey(item):
        return fl.greater_than("Price", 100, bag=item)

    assert ids(ev, fl.list_contains("cart", pricey, Category="Books")) == ["i01", "i03", "i04"]
    # An empty list fails both quantifiers; i03 has a cheap toy.
    assert ids(ev, fl.list_contains("cart", pricey, quantifier="all", Category="Books")) == ["i01", "i04"]


def test_combine_and_expression(ev):
    a, b = fl.equals("browser", "Chrome"), fl.greater_than("price", 40)
    assert ids(ev, fl.combine([a, b], "all")) == ["i01"]
    assert ids(ev, fl.combine([a, b], "any")) == ["i01", "i02"]
    assert ids(ev, fl.expression("distinct_id IN ('u1', 'u9')")) == ["i01"]


def test_derived_values(ev, spark):
    r = {x.insert_id: x for x in ev.select(
        "insert_id",
        dv.tiers(dv.to_number("price"), [0.0, 100.0], ["neg", "mid", "high"]).alias("tier"),
        dv.url_part(dv.to_text("url"), "domain").alias("domain"),
        dv.url_part(dv.to_text("url"), "query").alias("query"),
        dv.regex_extract(dv.to_text("url"), r"/P/(\d+)", 1).alias("product"),
        dv.regex_replace(dv.to_text("url"), r"([?&]\w+)=[^&#]*", "$1=x").alias("masked"),
        dv.list_sum("cart", "Price").alias("cart_total"),
        dv.divide(dv.to_number("price"), F.size(dv.list_items("cart")).cast("double")).alias("per_item"),
        dv.to_boolean("fatal").alias("fatal"),
        dv.right(dv.to_text("search"), 3).alias("tail"),
    ).collect()}
    assert [r[i].tier for i in ["i01", "i02", "i03", "i04"]] == ["high", "mid", None, "neg"]
    assert r["i05"].domain == "shop.example.test" and r["i05"].query == "ref=mail&x=1"
    assert r["i05"].product == "12" and r["i05"].masked == "https://shop.example.test/p/12?ref=x&x=x#top"
    assert r["i03"].cart_total == 155.0 and r["i04"].cart_total == 200.0 and r["i02"].cart_total == 0.0
    assert r["i02"].per_item is None and r["i01"].per_item == 120.0
    assert [r[i].fatal for i in ["i01", "i02", "i03", "i04"]] == [True, True, False, None]
    assert r["i06"].tail == "hub"


@pytest.mark.parametrize("a,b,want", [
    ("2020-01-31", "2021-03-01", {"d": 395, "m": 13, "y": 1, "ym": 1, "md": 1, "yd": 29}),
    ("2024-02-29", "2025-02-28", {"d": 365, "m": 11, "y": 0, "ym": 11, "md": 30, "yd": 365}),
    ("2025-05-10", "2025-05-10", {"d": 0, "m": 0, "y": 0, "ym": 0, "md": 0, "yd": 0}),
])
def test_datedif_units(spark, a, b, want):
    df = spark.createDataFrame([(dt.date.fromisoformat(a), dt.date.fromisoformat(b))], "a date, b date")
    got = df.select(*[dv.datedif(F.col("a"), F.col("b"), u).alias(u.lower()) for u in dv.DATEDIF_UNITS]).first()
    assert got.asDict() == want


def test_datedif_is_null_backwards(spark):
    df = spark.createDataFrame([(dt.date(2025, 5, 2), dt.date(2025, 5, 1))], "a date, b date")
    assert df.select(dv.datedif(F.col("a"), F.col("b"), "D")).first()[0] is None
