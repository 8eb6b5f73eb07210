"""Jobs of several rounds read their events once, and properties stay small in shuffles."""

from __future__ import annotations

import datetime as dt

import pytest
from lines import line, lines_df
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange
from eventlens.operators import flows, funnels, retention
from eventlens.operators.sessions import sessions
from eventlens.plans import discovery as discovery_jobs
from eventlens.plans import filters as filter_jobs
from eventlens.plans import insights as insight_jobs
from eventlens.plans import profiles as profile_jobs
from eventlens.sources.export_lines import analysis_events

T = dt.datetime(2025, 3, 3, 12, 0, 0)
RNG = DateRange(dt.date(2025, 3, 1), dt.date(2025, 3, 31))
SCHEMA = "distinct_id string, event_name string, event_time timestamp, insert_id string"


def counted_events(spark):
    """Twelve made-up events, and a count of how often any of them was read."""
    read = spark.sparkContext.accumulator(0)
    rows = [("u1", "ABC"[k % 3], T + dt.timedelta(hours=9 * k), f"{k:032x}") for k in range(12)]

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows, SCHEMA).mapInArrow(count, SCHEMA), read


@pytest.mark.parametrize("job, expected", [
    (lambda ev: funnels.funnel_attempt_counts(ev, RNG, ["A", "B", "C"], "basic", 14), {(1, 1), (2, 1), (3, 1)}),
    (lambda ev: funnels.step_property_stats(ev, RNG, ["A", "B", "C"], F.length("insert_id").cast("double")).select("step", "users", "sum"),
     {(1, 1, 32.0), (2, 1, 32.0), (3, 1, 32.0)}),
    (lambda ev: flows.every_anchor_journeys(ev, RNG, "A", 2, 1).groupBy("step", "event").count(), {(0, "A", 4), (1, "B", 4), (2, "C", 4)}),
])
def test_events_are_read_once(spark, job, expected):
    ev, read = counted_events(spark)
    assert {tuple(r) for r in job(ev).collect()} == expected
    assert read.value == 12


def test_properties_are_shuffled_as_one_value(spark):
    ev = analysis_events(lines_df(spark, [line("Search", "u1", T, "a" * 32, q="x")]))
    plan = ev._jdf.queryExecution().executedPlan().toString()
    exchanged = plan[plan.index("Exchange hashpartitioning"):]
    assert "map_filter" in plan and "map_filter" not in exchanged


def test_properties_are_built_only_where_a_query_reads_them(spark):
    ev = analysis_events(lines_df(spark, [line("Search", "u1", T, "a" * 32, q="x")]))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "$[0].properties" in plan(ev) and "$[0].properties" not in plan(ev.select("event_name", "event_time"))


def test_an_unwanted_event_still_settles_its_id(spark):
    sent = [line("Error", "u1", T, "a" * 32), line("Purchase", "u1", T + dt.timedelta(hours=1), "a" * 32, price=1),
            line("Purchase", "u2", T, "b" * 32, price=2), line("Error", "u2", T + dt.timedelta(hours=1), "b" * 32)]
    got = analysis_events(lines_df(spark, sent), F.col("event_name") == "Purchase")
    assert [(r.insert_id, r.event_name, r.distinct_id, r.event_time, list(r.props)) for r in got.collect()] == [
        ("b" * 32, "Purchase", "u2", T, ["price"])]


@pytest.mark.parametrize("job", [
    discovery_jobs.list_properties,
    filter_jobs.derive_math,
    filter_jobs.filter_boolean,
    profile_jobs.users_lookup,
    insight_jobs.breakdown_with_total,
    insight_jobs.frequency_filter,
])
def test_only_the_events_of_a_job_are_shuffled_whole(spark, tmp_path, job):
    lines_df(spark, [line("Search", "u1", T, "a" * 32, q="x")]).write.parquet(f"{tmp_path}/event_lines.parquet")
    spark.createDataFrame([(1, "{}")], "batch int, record string").write.parquet(f"{tmp_path}/profile_records.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "THEN distinct_id" in plan[plan.index("Exchange hashpartitioning(insert_id"):]


def busy_user(spark):
    """A made-up user with an event every ten minutes of three days, and an hour's pause in each."""
    times = [T + dt.timedelta(minutes=10 * k) for k in range(432) if k % 144 not in range(60, 66)]
    return spark.createDataFrame([("u1", "A", t, f"{k:032x}") for k, t in enumerate(times)], SCHEMA), times


def test_returns_join_two_events_of_a_day(spark):
    ev, times = busy_user(spark)
    born = spark.createDataFrame([("u1", times[5])], "distinct_id string, bt timestamp")
    for unit, seconds in (("day", 86_400), ("week", 604_800)):
        got = retention.returns(ev, born, None, unit)
        assert {r.bucket for r in got.collect()} == {int((t - times[5]).total_seconds() // seconds) for t in times if t > times[5]}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "min(event_time" in plan[plan.index("Join"):]


def test_sessions_meet_in_pieces(spark):
    ev, times = busy_user(spark)
    got = sessions(ev, 1800)
    cuts = [0] + [k for k in range(1, len(times)) if times[k] - times[k - 1] > dt.timedelta(minutes=30)] + [len(times)]
    want = [(n, times[a], times[b - 1], b - a) for n, (a, b) in enumerate(zip(cuts, cuts[1:]), start=1)]
    assert sorted(tuple(r)[1:] for r in got.collect()) == want
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
