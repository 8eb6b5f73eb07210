"""Rows that reports used to lose or mix up: missing segments, late returns, masked keys, text after an object."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

import eventlens.plans as plans
import eventlens.plans.flows
import eventlens.plans.funnels
import eventlens.plans.retention
from eventlens.functions.calendar import DateRange
from eventlens.functions.props import text_prop
from eventlens.operators import funnels, insights, retention
from eventlens.sources.export_lines import analysis_events, rejected_lines
from lines import line, lines_df

T = dt.datetime(2025, 3, 3, 12, 0, 0)
RANGE = DateRange(dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def _events(spark, *rows):
    # Made-up events for the test: (name, user, days after T, properties).
    return analysis_events(lines_df(spark, [
        line(name, user, T + dt.timedelta(days=days), f"{k:032x}", **props) for k, (name, user, days, props) in enumerate(rows)]))


def test_users_without_a_segment_are_counted(spark):
    ev = _events(spark, ("Sign Up", "a", 0, {}), ("Purchase", "a", 1, {}), ("Sign Up", "b", 0, {"plan": "pro"}))
    rows = funnels.funnel_breakdown(ev, RANGE, ["Sign Up", "Purchase"], text_prop("plan")).collect()
    assert {(r.segment, r.step): r.users for r in rows} == {(None, 1): 1, (None, 2): 1, ("pro", 1): 1, ("pro", 2): 0}
    rows = retention.average_retention(ev, RANGE, "Sign Up", None, T + dt.timedelta(days=3), text_prop("plan")).collect()
    assert {(r.segment, r.bucket): r.users for r in rows if r.bucket == 0} == {(None, 0): 1, ("pro", 0): 0, ("$overall", 0): 1}


def test_a_return_after_the_last_bucket_carries_back(spark):
    ev = _events(spark, ("Sign Up", "a", 0, {}), ("Log In", "a", 15, {}), ("Log In", "a", 36, {}))
    rows = retention.unbounded_retention(ev, RANGE, "Sign Up", None, T + dt.timedelta(days=60), "week", 4).collect()
    assert {r.bucket: r.users for r in rows if r["mode"] == "carry_back"} == {0: 1, 1: 1, 2: 1, 3: 1}


def test_daily_retention_over_more_than_two_years(spark):
    ev = _events(spark, ("Sign Up", "a", 0, {}), ("Log In", "a", 900, {}))
    rows = retention.birth_retention(ev, RANGE, "Sign Up", None, T + dt.timedelta(days=950), "day", "day").collect()
    assert sum(r.users for r in rows if r.bucket == 900) == 1


def test_text_after_an_object_is_rejected(spark):
    good = line("Log In", "a", T, "a" * 32)
    df = lines_df(spark, [good, good + " trailing", good + good, "{'event': 'Log In'}"])
    assert analysis_events(df).count() == 1
    assert [r.reason for r in rejected_lines(df).orderBy("line_no").collect()] == ["not_json"] * 3


def test_only_objects_of_a_list_count_and_edges_start_a_bucket(spark):
    ev = _events(spark, ("Purchase", "a", 0, {"cart": [{"Brand": "x"}, 5, "y"], "price": 0.3}), ("Purchase", "a", 1, {"price": 0.0}),
                 ("Purchase", "b", 1, {"price": 1.0}))
    rows = insights.list_item_breakdown(ev, RANGE, "Purchase", "cart", "Brand").collect()
    assert [(r.value, r["items"]) for r in rows] == [("x", 1)]
    assert 0.3 in [r.lower for r in insights.numeric_buckets(ev, RANGE, "Purchase", "price").collect()]


def test_empty_periods_count_as_zero(spark):
    ev = _events(spark, ("Log In", "a", 0, {}))
    rows = insights.period_counts(ev, RANGE, "week").orderBy("period").collect()
    assert [r.events for r in rows] == [0, 1, 0, 0, 0, 0]


def test_members_of_a_company_finish_its_funnel_together(spark):
    root = tempfile.mkdtemp(prefix="eventlens-groups-")
    steps = [("View Item", "a"), ("Add To Cart", "b"), ("Checkout Started", "a"), ("Purchase", "c"), ("Purchase", "c")]
    lines_df(spark, [line(name, user, T + dt.timedelta(days=2 * k), f"{k:032x}", company_id="x") for k, (name, user) in enumerate(steps)]
             + [line("View Item", "d", T, "f" * 32)]).write.parquet(root + "/event_lines.parquet")
    assert [r.companies for r in plans.funnels.company_funnel(spark, root).orderBy("step").collect()] == [1, 1, 1, 1]
    kept = plans.retention.company_retention(spark, root, "Purchase", unit="day").where("companies > 0").collect()
    assert [(r.bucket, r.companies) for r in kept] == [(2, 1)]
    path = plans.flows.company_flow(spark, root).orderBy("step").collect()
    assert [(r.event, r.companies) for r in path] == [("Add To Cart", 1), ("Checkout Started", 1), ("Purchase", 1), ("Purchase", 1)]
