"""Metric and series jobs over the export lines of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import insights as ins
from eventlens.operators import series as ser
from eventlens.operators.insights import in_range
from eventlens.operators.percentiles import exact_percentiles_by
from eventlens.operators.sessions import sessionize as assign_sessions
from eventlens.operators.sessions import sessions
from eventlens.functions.calendar import as_date
from eventlens.functions.props import number_prop, text_prop
from eventlens.plans.common import date_range, events, now_of, with_events


def daily_event_counts(spark: SparkSession, root: str, from_date=None, to_date=None,
                       names: list[str] | None = None) -> DataFrame:
    """Event totals per day and event name, zero-filled over the range."""
    return ins.daily_event_counts(events(spark, root), date_range(from_date, to_date), names)


def unique_users_by_period(spark: SparkSession, root: str, event: str = "Purchase", unit: str = "day",
                           from_date=None, to_date=None) -> DataFrame:
    """Distinct users doing an event per day, week or month."""
    return ins.unique_users_by_period(events(spark, root), date_range(from_date, to_date), event, unit)


def active_users(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Daily, weekly (7-day) and monthly (28-day) active users per day."""
    return ins.active_users(events(spark, root), date_range(from_date, to_date))


def cumulative_unique_users(spark: SparkSession, root: str, event: str = "Sign Up",
                            from_date=None, to_date=None) -> DataFrame:
    """Running count of distinct users who did an event, per day."""
    return ins.cumulative_unique_users(events(spark, root), date_range(from_date, to_date), event)


def session_counts(spark: SparkSession, root: str, gap_minutes: int = 30,
                   from_date=None, to_date=None) -> DataFrame:
    """Sessions per day (by the day of their first event), zero-filled."""
    rng = date_range(from_date, to_date)
    s = sessions(events(spark, root), gap_minutes * 60)
    c = s.where(rng.contains("start")).groupBy(F.to_date("start").alias("day")) \
        .agg(F.count("*").alias("sessions"))
    from eventlens.functions.calendar import day_spine
    return day_spine(spark, rng).join(c, "day", "left") \
        .select("day", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def sessionize(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Every event with its session: index per user, first and last event time.

    A gap of more than ``gap_minutes`` between a user's consecutive events
    (by time, then insert_id) starts a new session; a gap of exactly that
    length stays in the same session.
    """
    ev = events(spark, root).select("insert_id", "distinct_id", "event_time")
    return assign_sessions(ev, gap_minutes * 60).select(
        "insert_id", "distinct_id", "session_index", "session_start", "session_end")


def property_statistics(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                        from_date=None, to_date=None) -> DataFrame:
    """Daily sum, mean, min, max, median and p90 of a numeric property."""
    return ins.property_statistics(events(spark, root), date_range(from_date, to_date), event, prop)


def property_percentiles(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                         from_date=None, to_date=None) -> DataFrame:
    """Exact daily percentiles (p25 to p99) of a numeric property, however many different values it has."""
    points = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    rows = in_range(events(spark, root), date_range(from_date, to_date), [event])
    return exact_percentiles_by(rows.select(F.to_date("event_time").alias("day"), number_prop(prop).alias("v")), ["day"], "v", points)


def approx_percentiles(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                       from_date=None, to_date=None) -> DataFrame:
    """Approximate daily p50 and p90 of a numeric property."""
    return ins.approx_property_percentiles(events(spark, root), date_range(from_date, to_date),
                                           event, prop)


def approx_unique_users(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Approximate distinct users per day."""
    return ins.approx_unique_users(events(spark, root), date_range(from_date, to_date))


def per_user_histogram(spark: SparkSession, root: str, event: str = "Purchase", prop: str | None = None,
                       size: float = 1.0, lo: float = 0.0, hi: float = 10.0,
                       from_date=None, to_date=None) -> DataFrame:
    """Histogram of a per-user value (events per user by default)."""
    return ins.per_user_histogram(events(spark, root), date_range(from_date, to_date), event, prop,
                                  size, lo, hi)


def most_frequent_value(spark: SparkSession, root: str, prop: str = "utm_source",
                        from_date=None, to_date=None) -> DataFrame:
    """Commonest value of a property per day."""
    return ins.most_frequent_value(events(spark, root), date_range(from_date, to_date), prop)


def first_value_per_user(spark: SparkSession, root: str, prop: str = "utm_campaign",
                         from_date=None, to_date=None) -> DataFrame:
    """Users counted by the first value of a property they sent."""
    return ins.first_value_per_user(events(spark, root), date_range(from_date, to_date), prop)


def per_user_metric(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                    from_date=None, to_date=None) -> DataFrame:
    """Per day: sum of a property per user, then users, average, min and max across users."""
    return ins.per_user_metric(events(spark, root), date_range(from_date, to_date), event, prop)


def first_event_only(spark: SparkSession, root: str, event: str = "Sign Up",
                     from_date=None, to_date=None) -> DataFrame:
    """Each user's first qualifying event in the range, counted per day."""
    return ins.first_event_only(events(spark, root), date_range(from_date, to_date), event)


def metric_formula(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Purchases (A), checkouts started (B) and purchasers (C) per day, with A / B."""
    metrics = {"A": ("count", "Purchase", None), "B": ("count", "Checkout Started", None),
               "C": ("unique", "Purchase", None)}
    return ins.metric_formula(events(spark, root), date_range(from_date, to_date), metrics,
                              lambda m: F.try_divide(m["A"].cast("double"), m["B"].cast("double")))


def breakdown_with_total(spark: SparkSession, root: str, event: str = "Page View",
                         prop: str = "$browser", from_date=None, to_date=None) -> DataFrame:
    """Events and users per day and property segment, with an all-segment total."""
    rng = date_range(from_date, to_date)
    return ins.breakdown_with_total(events(spark, root, [event], rng), rng, event, prop)


def numeric_buckets(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                    from_date=None, to_date=None) -> DataFrame:
    """Daily event counts by automatically chosen ranges of a numeric property."""
    return ins.numeric_buckets(events(spark, root), date_range(from_date, to_date), event, prop)


def list_item_breakdown(spark: SparkSession, root: str, event: str = "Purchase", list_prop: str = "cart",
                        sub_key: str = "Category", from_date=None, to_date=None) -> DataFrame:
    """Cart items counted by a sub-property, each item once."""
    return ins.list_item_breakdown(events(spark, root), date_range(from_date, to_date), event,
                                   list_prop, sub_key)


def cyclic_breakdown(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Event counts and users by hour of day and by day of week."""
    return ins.cyclic_breakdown(events(spark, root), date_range(from_date, to_date))


def cohort_breakdown(spark: SparkSession, root: str, cohort_event: str = "Purchase",
                     metric_event: str = "Page View", name: str = "purchasers",
                     from_date=None, to_date=None) -> DataFrame:
    """Daily metric split into members and non-members of a behavioral cohort."""
    rng = date_range(from_date, to_date)
    ev = events(spark, root)
    members = ins.in_range(ev, rng, [cohort_event]).select("distinct_id").distinct()
    return ins.cohort_breakdown(ev, rng, members, name, metric_event)


def frequency_breakdown(spark: SparkSession, root: str, freq_event: str = "Search",
                        metric_event: str = "Purchase", from_date=None, to_date=None) -> DataFrame:
    """Metric per segment of how often users did another event."""
    return ins.frequency_segments(events(spark, root), date_range(from_date, to_date),
                                  freq_event, metric_event)


def frequency_filter(spark: SparkSession, root: str, test_event: str = "Search", op: str = "at_least",
                     value: int = 3, keep_event: str = "Purchase",
                     from_date=None, to_date=None) -> DataFrame:
    """Purchase events of users whose Search count meets a test."""
    rng = date_range(from_date, to_date)
    return ins.frequency_filter(events(spark, root, [test_event, keep_event], rng), rng, test_event, op, value, keep_event)


def rolling_average(spark: SparkSession, root: str, event: str = "Purchase", n: int = 7,
                    from_date=None, to_date=None) -> DataFrame:
    """Moving average of daily event counts over n days."""
    s = ser.daily_counts(events(spark, root), date_range(from_date, to_date), event)
    return ser.rolling_average(s, n)


def cumulative_sum(spark: SparkSession, root: str, event: str = "Sign Up",
                   from_date=None, to_date=None) -> DataFrame:
    """Running total of daily event counts."""
    s = ser.daily_counts(events(spark, root), date_range(from_date, to_date), event)
    return ser.cumulative_sum(s)


def compare_periods(spark: SparkSession, root: str, event: str = "Purchase", shift: str = "week",
                    from_date="2025-05-01", to_date="2025-05-31") -> DataFrame:
    """Daily metric against the same days one period earlier."""
    return ser.compare_periods(events(spark, root), date_range(from_date, to_date), event, shift)


def share_of_total(spark: SparkSession, root: str, unit: str = "week",
                   from_date=None, to_date=None) -> DataFrame:
    """Each event's share of all events in its week."""
    return ins.share_of_total(events(spark, root), date_range(from_date, to_date), unit)


def activity_frequency(spark: SparkSession, root: str, event: str | None = None,
                       from_date=None, to_date=None) -> DataFrame:
    """Users active on at least N distinct days of each week, N = 1..7."""
    return ins.activity_frequency(events(spark, root), date_range(from_date, to_date), event)


def top_property_values_series(spark: SparkSession, root: str, event: str = "Sign Up",
                               prop: str = "plan", limit: int = 255,
                               from_date=None, to_date=None) -> DataFrame:
    """Daily series for the most common values of a property."""
    return ins.top_values_series(events(spark, root), date_range(from_date, to_date), event, prop, limit)


def top_events_today(spark: SparkSession, root: str, now=None, limit: int = 10) -> DataFrame:
    """Today's busiest events with fractional change from yesterday."""
    return ser.top_events_today(events(spark, root), now_of(now), limit)


def series_summary(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Average, sum, min, max and median of each event's daily series."""
    return ser.series_summary(events(spark, root), date_range(from_date, to_date))


def _property_series(spark, root, event, prop, unit, from_date, to_date, cols):
    out = ins.property_series(events(spark, root), date_range(from_date, to_date), event, prop, unit)
    return out.select(*cols)


def metric_sum(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
               from_date=None, to_date=None) -> DataFrame:
    """Daily sum of a numeric property; non-numbers add zero, empty days are 0."""
    return _property_series(spark, root, event, prop, "day", from_date, to_date, ["period", "events", "sum"])


def metric_average(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                   from_date=None, to_date=None) -> DataFrame:
    """Daily mean of a numeric property; non-numbers are skipped, NULL without values."""
    return _property_series(spark, root, event, prop, "day", from_date, to_date, ["period", "values", "mean"])


def metric_min_max(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                   from_date=None, to_date=None) -> DataFrame:
    """Daily extremes of a numeric property."""
    return _property_series(spark, root, event, prop, "day", from_date, to_date, ["period", "min", "max"])


def metric_numeric_summary(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                           from_date=None, to_date=None) -> DataFrame:
    """Daily count, mean and population variance of a numeric property."""
    return _property_series(spark, root, event, prop, "day", from_date, to_date,
                            ["period", "values", "mean", "variance"])


def segmentation_sum(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                     from_date="2025-05-25", to_date="2025-05-31") -> DataFrame:
    """Hourly sum of a numeric property over a week; non-numbers add zero."""
    return _property_series(spark, root, event, prop, "hour", from_date, to_date, ["period", "events", "sum"])


def segmentation_average(spark: SparkSession, root: str, event: str = "Purchase", prop: str = "price",
                         from_date="2025-05-25", to_date="2025-05-31") -> DataFrame:
    """Hourly mean of a numeric property over a week; non-numbers are skipped."""
    return _property_series(spark, root, event, prop, "hour", from_date, to_date, ["period", "values", "mean"])


def event_counts(spark: SparkSession, root: str, names=("Page View", "Search", "Purchase"),
                 from_date=None, to_date=None) -> DataFrame:
    """Per day and event: total events, unique users and events per user."""
    return ins.event_series(events(spark, root), date_range(from_date, to_date), list(names))


def property_counts(spark: SparkSession, root: str, event: str = "Sign Up", prop: str = "utm_source",
                    values=("direct", "search", "social", "partner", "newsletter"), limit: int = 255,
                    from_date=None, to_date=None) -> DataFrame:
    """Daily events for listed values of a property (or its ``limit`` commonest when ``values`` is None)."""
    return ins.value_series(events(spark, root), date_range(from_date, to_date), event, prop,
                            list(values) if values is not None else None, limit)


def top_segments(spark: SparkSession, root: str, event: str = "Page View", prop: str = "$browser",
                 limit: int = 5, from_date=None, to_date=None) -> DataFrame:
    """The busiest segments of a property, ranked and capped, with their share of all events."""
    return ins.top_segments(events(spark, root), date_range(from_date, to_date), event, prop, limit)


def segment_scan(spark: SparkSession, root: str, event: str = "Purchase", measure: str = "price",
                 threshold: float = 0.15, from_date=None, to_date=None) -> DataFrame:
    """Property values whose mean measure differs from the overall mean by more than 15%."""
    return ins.segment_scan(events(spark, root), date_range(from_date, to_date), event, measure, threshold)


def custom_event(spark: SparkSession, root: str, name: str = "Checkout",
                 alternatives=("Checkout Started", "Purchase"), from_date=None, to_date=None) -> DataFrame:
    """Daily events and users of a custom event made of several events."""
    return ins.custom_event_counts(events(spark, root), date_range(from_date, to_date), name, list(alternatives))


def compare_absolute(spark: SparkSession, root: str, event: str = "Purchase", from_date="2025-05-01",
                     to_date="2025-05-31", base_from="2025-04-01") -> DataFrame:
    """Daily counts beside the same offset day of an equally long fixed range starting at ``base_from``."""
    rng = date_range(from_date, to_date)
    base = date_range(base_from, as_date(base_from) + dt.timedelta(days=rng.days - 1))
    ev = events(spark, root)
    cur = ser.daily_counts(ev, rng, event).select(
        "day", F.datediff("day", F.lit(rng.from_date)).alias("offset"), "events")
    prev = ser.daily_counts(ev, base, event).select(
        F.datediff("day", F.lit(base.from_date)).alias("offset"), F.col("day").alias("base_day"),
        F.col("events").alias("base_events"))
    out = cur.join(prev, "offset")
    return out.select("day", "base_day", "events", "base_events",
                      F.try_divide(F.col("events").cast("double"), F.col("base_events")).alias("ratio"))


# Reference SQL (DuckDB) for the jobs above with their default parameters,
# used by the tests to check the Spark plans by a second, independent method.
_DAYS = ", days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-01', DATE '2025-06-01', " \
        "INTERVAL 1 DAY) t(d))\n"

DAILY_EVENT_COUNTS_SQL = with_events(_DAYS + """
, names AS (SELECT DISTINCT event_name FROM events
            WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
, counts AS (SELECT CAST(event_time AS DATE) AS day, event_name, count(*) AS n FROM events GROUP BY ALL)
SELECT d.day, n.event_name, CAST(coalesce(c.n, 0) AS BIGINT) AS events
FROM days d CROSS JOIN names n LEFT JOIN counts c ON c.day = d.day AND c.event_name = n.event_name
""")

UNIQUE_USERS_BY_PERIOD_SQL = with_events(_DAYS + """
, hits AS (SELECT CAST(event_time AS DATE) AS day, distinct_id FROM events WHERE event_name = 'Purchase')
SELECT d.day AS period, count(DISTINCT h.distinct_id) AS users
FROM days d LEFT JOIN hits h ON h.day = d.day GROUP BY d.day
""")

ACTIVE_USERS_SQL = with_events(_DAYS + """
, act AS (SELECT DISTINCT CAST(event_time AS DATE) AS day, distinct_id FROM events)
SELECT d.day,
       count(DISTINCT a.distinct_id) FILTER (WHERE a.day = d.day) AS dau,
       count(DISTINCT a.distinct_id) FILTER (WHERE a.day > d.day - 7) AS wau,
       count(DISTINCT a.distinct_id) AS mau
FROM days d LEFT JOIN act a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
""")

CUMULATIVE_UNIQUE_USERS_SQL = with_events(_DAYS + """
, firsts AS (SELECT distinct_id, min(CAST(event_time AS DATE)) AS day FROM events
             WHERE event_name = 'Sign Up'
               AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
             GROUP BY distinct_id)
SELECT d.day, (SELECT count(*) FROM firsts f WHERE f.day <= d.day) AS users FROM days d
""")

SESSIONIZE_SQL = with_events("""
, gaps AS (
  SELECT insert_id, distinct_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY distinct_id ORDER BY event_time, insert_id))
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM gaps)
SELECT insert_id, distinct_id, CAST(session_index AS BIGINT) AS session_index,
       min(event_time) OVER s AS session_start, max(event_time) OVER s AS session_end
FROM numbered WINDOW s AS (PARTITION BY distinct_id, session_index)
""")

SESSION_COUNTS_SQL = SESSIONIZE_SQL.replace(
    "SELECT insert_id, distinct_id, CAST(session_index", ", per_event AS (SELECT insert_id, distinct_id, CAST(session_index", 1
).rstrip() + ")" + _DAYS + """
, starts AS (SELECT CAST(min(session_start) AS DATE) AS day FROM per_event GROUP BY distinct_id, session_index)
SELECT d.day, count(s.day) AS sessions FROM days d LEFT JOIN starts s ON s.day = d.day GROUP BY d.day
"""

PROPERTY_STATISTICS_SQL = with_events(_DAYS + """
, vals AS (
  SELECT CAST(event_time AS DATE) AS day,
         CASE WHEN json_type(props, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(props, '$.price') AS DOUBLE)
              WHEN json_type(props, '$.price') = 'VARCHAR' THEN TRY_CAST(trim(props ->> '$.price') AS DOUBLE) END AS v
  FROM events WHERE event_name = 'Purchase')
SELECT d.day, count(v.v) AS n, coalesce(sum(v.v), 0.0) AS sum, avg(v.v) AS mean, min(v.v) AS min, max(v.v) AS max,
       quantile_cont(v.v, 0.5) AS median, quantile_cont(v.v, 0.9) AS p90
FROM days d LEFT JOIN (SELECT * FROM vals WHERE v IS NOT NULL) v ON v.day = d.day GROUP BY d.day
""")

PROPERTY_PERCENTILES_SQL = with_events("""
, vals AS (
  SELECT CAST(event_time AS DATE) AS day,
         CASE WHEN json_type(props, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(props, '$.price') AS DOUBLE)
              WHEN json_type(props, '$.price') = 'VARCHAR' THEN TRY_CAST(trim(props ->> '$.price') AS DOUBLE) END AS v
  FROM events WHERE event_name = 'Purchase' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
SELECT day, count(v) AS n, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM vals WHERE v IS NOT NULL GROUP BY day
""")

BREAKDOWN_WITH_TOTAL_SQL = with_events("""
, pv AS (SELECT CAST(event_time AS DATE) AS day, distinct_id,
                CASE WHEN json_type(props, '$."$browser"') IS NULL OR json_type(props, '$."$browser"') = 'NULL' THEN NULL
                     WHEN json_type(props, '$."$browser"') = 'VARCHAR' THEN props ->> '$."$browser"'
                     ELSE json_extract(props, '$."$browser"')::VARCHAR END AS segment
         FROM events WHERE event_name = 'Page View'
           AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
SELECT day, false AS overall, segment, count(*) AS events, count(DISTINCT distinct_id) AS users FROM pv GROUP BY ALL
UNION ALL
SELECT day, true, NULL, count(*), count(DISTINCT distinct_id) FROM pv GROUP BY day
""")

CYCLIC_BREAKDOWN_SQL = with_events("""
, ev AS (SELECT * FROM events WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
, pos AS (SELECT 'hour' AS kind, CAST(h AS BIGINT) AS position FROM range(0, 24) t(h)
          UNION ALL SELECT 'weekday', CAST(w AS BIGINT) FROM range(1, 8) t(w))
, hits AS (SELECT 'hour' AS kind, CAST(hour(event_time) AS BIGINT) AS position, distinct_id FROM ev
           UNION ALL SELECT 'weekday', CAST(isodow(event_time) AS BIGINT), distinct_id FROM ev)
SELECT p.kind, p.position, count(h.distinct_id) AS events, count(DISTINCT h.distinct_id) AS users
FROM pos p LEFT JOIN hits h ON h.kind = p.kind AND h.position = p.position GROUP BY ALL
""")

_DAILY_PURCHASES = _DAYS + """
, daily AS (SELECT d.day, count(e.insert_id) AS events FROM days d
            LEFT JOIN events e ON CAST(e.event_time AS DATE) = d.day AND e.event_name = 'Purchase' GROUP BY d.day)
"""

ROLLING_AVERAGE_SQL = with_events(_DAILY_PURCHASES + """
SELECT a.day, a.events, avg(b.events) AS rolling
FROM daily a JOIN daily b ON b.day BETWEEN a.day - 6 AND a.day
WHERE a.day >= DATE '2025-03-07' GROUP BY a.day, a.events
""")

CUMULATIVE_SUM_SQL = with_events(_DAYS + """
, daily AS (SELECT d.day, count(e.insert_id) AS events FROM days d
            LEFT JOIN events e ON CAST(e.event_time AS DATE) = d.day AND e.event_name = 'Sign Up' GROUP BY d.day)
SELECT a.day, a.events, (SELECT sum(b.events) FROM daily b WHERE b.day <= a.day)::BIGINT AS cumulative FROM daily a
""")

PER_USER_HISTOGRAM_SQL = with_events("""
, per_user AS (SELECT distinct_id, count(*) AS v FROM events
               WHERE event_name = 'Purchase'
                 AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
               GROUP BY distinct_id)
, labelled AS (
  SELECT CASE WHEN v < 0 THEN '<0' WHEN v >= 10 THEN '>=10'
              ELSE printf('%d - %d', CAST(v AS BIGINT), CAST(v AS BIGINT) + 1) END AS label,
         CASE WHEN v < 0 OR v >= 10 THEN NULL ELSE CAST(v AS DOUBLE) END AS lower
  FROM per_user)
SELECT label, lower, count(*) AS users FROM labelled GROUP BY ALL
""")

FIRST_EVENT_ONLY_SQL = with_events(_DAYS + """
, firsts AS (SELECT distinct_id, CAST(min(event_time) AS DATE) AS day FROM events
             WHERE event_name = 'Sign Up'
               AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
             GROUP BY distinct_id)
SELECT d.day, count(f.distinct_id) AS users FROM days d LEFT JOIN firsts f ON f.day = d.day GROUP BY d.day
""")

MOST_FREQUENT_VALUE_SQL = with_events("""
, vals AS (SELECT CAST(event_time AS DATE) AS day,
                  CASE WHEN json_type(props, '$.utm_source') = 'VARCHAR' THEN props ->> '$.utm_source'
                       WHEN json_type(props, '$.utm_source') IN ('NULL') THEN NULL
                       ELSE json_extract(props, '$.utm_source')::VARCHAR END AS value
           FROM events WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
, counted AS (SELECT day, value, count(*) AS events FROM vals WHERE value IS NOT NULL GROUP BY ALL)
SELECT day, value, events FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY events DESC, value COLLATE "C") AS rn FROM counted)
WHERE rn = 1
""")

SHARE_OF_TOTAL_SQL = with_events("""
, weekly AS (SELECT CAST(date_trunc('week', event_time) AS DATE) AS week, event_name, count(*) AS events FROM events
             WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31' GROUP BY ALL)
SELECT week, event_name, events, events / sum(events) OVER (PARTITION BY week) AS share FROM weekly
""")

_IN_RANGE = "CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'"


def _text_sql(key: str) -> str:
    """DuckDB text form of a property: strings as they are, other JSON as text, null as NULL."""
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type(props, {path}) IS NULL OR json_type(props, {path}) = 'NULL' THEN NULL "
            f"WHEN json_type(props, {path}) = 'VARCHAR' THEN props ->> {path} "
            f"ELSE json_extract(props, {path})::VARCHAR END")


def _number_sql(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type(props, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(props, {path}) AS DOUBLE) "
            f"WHEN json_type(props, {path}) = 'VARCHAR' THEN TRY_CAST(trim(props ->> {path}) AS DOUBLE) END")


FIRST_VALUE_PER_USER_SQL = with_events(f"""
, vals AS (SELECT distinct_id, event_time, insert_id, {_text_sql('utm_campaign')} AS value FROM events
           WHERE {_IN_RANGE})
, firsts AS (SELECT distinct_id, value FROM vals WHERE value IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
SELECT value, count(*) AS users FROM firsts GROUP BY value
""")

PER_USER_METRIC_SQL = with_events(f"""
, sums AS (SELECT CAST(event_time AS DATE) AS day, distinct_id, sum({_number_sql('price')}) AS s FROM events
           WHERE event_name = 'Purchase' AND {_IN_RANGE} GROUP BY ALL)
SELECT day, count(*) AS users, avg(s) AS average, min(s) AS min, max(s) AS max FROM sums GROUP BY day
""")

COMPARE_PERIODS_SQL = with_events("""
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-05-01', DATE '2025-06-01', INTERVAL 1 DAY) t(d))
, counts AS (SELECT CAST(event_time AS DATE) AS day, count(*) AS n FROM events WHERE event_name = 'Purchase' GROUP BY 1)
SELECT d.day, coalesce(c.n, 0) AS events, coalesce(p.n, 0) AS previous,
       CASE WHEN coalesce(p.n, 0) = 0 THEN NULL ELSE coalesce(c.n, 0) / p.n - 1 END AS change
FROM days d LEFT JOIN counts c ON c.day = d.day LEFT JOIN counts p ON p.day = d.day - 7
""")

TOP_EVENTS_TODAY_SQL = with_events("""
, t AS (SELECT event_name, count(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2025-05-31') AS today,
               count(*) FILTER (WHERE CAST(event_time AS DATE) = DATE '2025-05-30') AS yesterday
        FROM events GROUP BY event_name)
SELECT CAST(row_number() OVER (ORDER BY today DESC, event_name) AS BIGINT) AS rank, event_name, today, yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE today / yesterday - 1 END AS change
FROM t WHERE today > 0 ORDER BY today DESC, event_name LIMIT 10
""")

ACTIVITY_FREQUENCY_SQL = with_events(f"""
, weeks AS (SELECT CAST(w AS DATE) AS week FROM range(DATE '2025-02-24', DATE '2025-06-01', INTERVAL 7 DAY) t(w))
, active AS (SELECT CAST(date_trunc('week', event_time) AS DATE) AS week, distinct_id,
                    count(DISTINCT CAST(event_time AS DATE)) AS days
             FROM events WHERE {_IN_RANGE} GROUP BY ALL)
SELECT w.week, [""" + ", ".join(f"count(a.distinct_id) FILTER (WHERE a.days >= {n})" for n in range(1, 8)) + """] AS counts
FROM weeks w LEFT JOIN active a ON a.week = w.week GROUP BY w.week
""")

LIST_ITEM_BREAKDOWN_SQL = with_events(f"""
, items AS (SELECT e.insert_id, e.distinct_id,
                   CASE WHEN json_type(it, '$.Category') IS NULL OR json_type(it, '$.Category') = 'NULL' THEN NULL
                        WHEN json_type(it, '$.Category') = 'VARCHAR' THEN it ->> '$.Category'
                        ELSE json_extract(it, '$.Category')::VARCHAR END AS value
            FROM events e, unnest(CASE WHEN json_type(e.props, '$.cart') = 'ARRAY'
                                       THEN json_extract(e.props, '$.cart[*]') ELSE [] END) u(it)
            WHERE e.event_name = 'Purchase' AND {_IN_RANGE.replace('event_time', 'e.event_time')}
              AND json_type(it) = 'OBJECT')
SELECT value, count(*) AS items, count(DISTINCT insert_id) AS events, count(DISTINCT distinct_id) AS users
FROM items GROUP BY value
""")

COHORT_BREAKDOWN_SQL = with_events(_DAYS + f"""
, members AS (SELECT DISTINCT distinct_id FROM events WHERE event_name = 'Purchase' AND {_IN_RANGE})
, views AS (SELECT CAST(e.event_time AS DATE) AS day, e.distinct_id,
                   CASE WHEN m.distinct_id IS NULL THEN 'Not In purchasers' ELSE 'purchasers' END AS segment
            FROM events e LEFT JOIN members m ON m.distinct_id = e.distinct_id
            WHERE e.event_name = 'Page View' AND {_IN_RANGE.replace('event_time', 'e.event_time')})
, segs AS (SELECT unnest(['purchasers', 'Not In purchasers']) AS segment)
SELECT d.day, s.segment, count(v.distinct_id) AS events, count(DISTINCT v.distinct_id) AS users
FROM days d CROSS JOIN segs s LEFT JOIN views v ON v.day = d.day AND v.segment = s.segment
GROUP BY d.day, s.segment
""")

FREQUENCY_BREAKDOWN_SQL = with_events(f"""
, ev AS (SELECT * FROM events WHERE {_IN_RANGE} AND event_name IN ('Search', 'Purchase'))
, per AS (SELECT distinct_id, count(*) FILTER (WHERE event_name = 'Search') AS c,
                 count(*) FILTER (WHERE event_name = 'Purchase') AS m FROM ev GROUP BY distinct_id)
SELECT CASE WHEN c >= 10 THEN '10+' ELSE CAST(c AS VARCHAR) END AS segment, sum(m)::BIGINT AS events,
       count(*) FILTER (WHERE m > 0) AS users
FROM per WHERE m > 0 GROUP BY 1
""")

FREQUENCY_FILTER_SQL = with_events(f"""
, heavy AS (SELECT distinct_id FROM events WHERE event_name = 'Search' AND {_IN_RANGE}
            GROUP BY distinct_id HAVING count(*) >= 3)
SELECT e.insert_id, e.distinct_id, e.event_time FROM events e JOIN heavy h ON h.distinct_id = e.distinct_id
WHERE e.event_name = 'Purchase' AND {_IN_RANGE.replace('event_time', 'e.event_time')}
""")

TOP_PROPERTY_VALUES_SERIES_SQL = with_events(_DAYS + f"""
, vals AS (SELECT CAST(event_time AS DATE) AS day, {_text_sql('plan')} AS value FROM events
           WHERE event_name = 'Sign Up' AND {_IN_RANGE})
, chosen AS (SELECT value FROM vals WHERE value IS NOT NULL GROUP BY value
             ORDER BY count(*) DESC, value COLLATE "C" LIMIT 255)
SELECT d.day, c.value, count(v.value) AS events
FROM days d CROSS JOIN chosen c LEFT JOIN vals v ON v.day = d.day AND v.value = c.value
GROUP BY d.day, c.value
""")

SERIES_SUMMARY_SQL = with_events(_DAYS + f"""
, names AS (SELECT DISTINCT event_name FROM events WHERE {_IN_RANGE})
, daily AS (SELECT d.day, n.event_name,
                   (SELECT count(*) FROM events e WHERE e.event_name = n.event_name
                      AND CAST(e.event_time AS DATE) = d.day) AS c
            FROM days d CROSS JOIN names n)
SELECT event_name, avg(c) AS average, sum(c)::BIGINT AS sum, min(c) AS min, max(c) AS max,
       quantile_cont(c, 0.5) AS median
FROM daily GROUP BY event_name
""")

METRIC_FORMULA_SQL = with_events(_DAYS + """
, per AS (SELECT CAST(event_time AS DATE) AS day,
                 count(*) FILTER (WHERE event_name = 'Purchase') AS a,
                 count(*) FILTER (WHERE event_name = 'Checkout Started') AS b,
                 count(DISTINCT distinct_id) FILTER (WHERE event_name = 'Purchase') AS c
          FROM events GROUP BY 1)
SELECT d.day, coalesce(p.a, 0) AS a, coalesce(p.b, 0) AS b, coalesce(p.c, 0) AS c,
       CASE WHEN coalesce(p.b, 0) = 0 THEN NULL ELSE p.a / p.b END AS formula
FROM days d LEFT JOIN per p ON p.day = d.day
""")


def metric_unique_values(spark: SparkSession, root: str, prop: str = "utm_source", event: str | None = None,
                         from_date=None, to_date=None) -> DataFrame:
    """Distinct values of a property per day."""
    return ins.unique_values_series(events(spark, root), date_range(from_date, to_date), event, prop)


def time_buckets(spark: SparkSession, root: str, unit: str = "week", event: str | None = None,
                 from_date=None, to_date=None) -> DataFrame:
    """Events and users per time bucket of the chosen unit."""
    return ins.period_counts(events(spark, root), date_range(from_date, to_date), unit, event)


def result_modes(spark: SparkSession, root: str, event: str = "Purchase", from_date=None, to_date=None) -> DataFrame:
    """Unique users over the whole range (total mode) beside the sum of daily unique users."""
    ev = ins.in_range(events(spark, root), date_range(from_date, to_date), [event])
    pairs = ev.select("distinct_id", F.to_date("event_time").alias("day")).distinct()
    return pairs.agg(F.countDistinct("distinct_id").cast("bigint").alias("total_users"),
                     F.count("*").cast("bigint").alias("sum_of_daily_users"))


def breakdown_property(spark: SparkSession, root: str, event: str = "Page View", keys=("$browser", "$os"),
                       from_date=None, to_date=None) -> DataFrame:
    """Daily page views and users by browser and operating system together."""
    return ins.multi_key_breakdown(events(spark, root), date_range(from_date, to_date), event,
                                   {k.lstrip("$"): text_prop(k) for k in keys})

NUMERIC_BUCKETS_SQL = with_events(f"""
, vals AS (SELECT CAST(event_time AS DATE) AS day, {_number_sql('price')} AS v FROM events
           WHERE event_name = 'Purchase' AND {_IN_RANGE})
, span AS (SELECT max(v) - min(v) AS s FROM vals WHERE v IS NOT NULL)
, scale AS (SELECT s, s / 10.0 AS target, pow(10.0, floor(log10(s / 10.0))) AS p FROM span)
, width AS (SELECT CASE WHEN s IS NULL OR s <= 0 THEN 1.0
                        WHEN target / p <= 1.0 + 1e-12 THEN p WHEN target / p <= 2.0 + 1e-12 THEN 2 * p
                        WHEN target / p <= 5.0 + 1e-12 THEN 5 * p ELSE 10 * p END AS w FROM scale)
, b AS (SELECT day, floor(v / w) * w AS lower, floor(v / w) * w + w AS upper FROM vals, width WHERE v IS NOT NULL)
SELECT day,
       (CASE WHEN lower = floor(lower) THEN CAST(CAST(lower AS BIGINT) AS VARCHAR) ELSE CAST(lower AS VARCHAR) END)
       || ' - ' ||
       (CASE WHEN upper = floor(upper) THEN CAST(CAST(upper AS BIGINT) AS VARCHAR) ELSE CAST(upper AS VARCHAR) END)
         AS bucket,
       lower, count(*) AS events
FROM b GROUP BY ALL
""")
