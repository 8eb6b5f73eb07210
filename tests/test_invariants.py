"""Invariants that tie jobs together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import insights, profiles, retention
from eventlens.plans.common import SPAN, events


def test_cumulative_retention_equals_carry_forward(spark, medium):
    a = {r.bucket: (r.users, r.rate) for r in retention.retention_cumulative(spark, medium).collect()}
    b = {r.bucket: (r.users, r.rate) for r in retention.retention_carry_forward(spark, medium).collect()}
    assert a == b


def test_cohort_and_complement_cover_all_events(spark, medium):
    inside = profiles.cohort_semi_join(spark, medium).select("insert_id")
    outside = profiles.cohort_anti_join(spark, medium).select("insert_id")
    assert inside.join(outside, "insert_id").count() == 0
    total = events(spark, medium).where(SPAN.contains("event_time")).count()
    assert inside.count() + outside.count() == total


def test_property_series_sums_match_statistics(spark, medium):
    s = {r.period.date(): r for r in insights.metric_numeric_summary(spark, medium).collect()}
    stats = {r.day: r for r in insights.property_statistics(spark, medium).collect()}
    assert set(s) == set(stats)
    for d, r in stats.items():
        assert s[d].values == r.n
        assert (s[d].mean is None and r.mean is None) or abs(s[d].mean - r.mean) < 1e-9


def test_custom_event_counts_add_up(spark, medium):
    custom = insights.custom_event(spark, medium).agg(F.sum("events")).first()[0]
    parts = insights.event_counts(spark, medium, names=("Checkout Started", "Purchase")).agg(F.sum("total")).first()[0]
    assert custom == parts
