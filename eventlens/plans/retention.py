"""Retention jobs over the export lines of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.props import number_prop, text_prop
from eventlens.functions.stats import safe_ratio
from eventlens.operators import retention as rt
from eventlens.plans.common import date_range, events, group_events, now_of, with_events


def retention_birth(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                    unit: str = "week", from_date=None, to_date=None, now=None) -> DataFrame:
    """Share of each weekly birth cohort returning in each week after birth."""
    return rt.birth_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                              now_of(now), unit, "week")


def company_retention(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                         unit: str = "week", from_date=None, to_date=None, now=None) -> DataFrame:
    """Share of companies with events of any member in each week after the company's first sign-up."""
    ev = group_events(spark, root).where(F.col("event_time") <= F.lit(now_of(now)))
    return rt.birth_retention(ev, date_range(from_date, to_date), born, ret, now_of(now), unit, "week",
                              from_first_birth=True).withColumnRenamed("users", "companies")


def retention_calendar(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                       from_date=None, to_date=None, now=None) -> DataFrame:
    """Retention with buckets aligned to calendar weeks."""
    return rt.calendar_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                 now_of(now), "week")


def retention_custom_buckets(spark: SparkSession, root: str, born: str = "Sign Up", ret: str = "Purchase",
                             edges=(1, 3, 7, 14), from_date=None, to_date=None) -> DataFrame:
    """Retention over uneven day buckets."""
    return rt.custom_bucket_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                      list(edges), "day")


def retention_unbounded(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                        n_buckets: int = 13, from_date=None, to_date=None, now=None) -> DataFrame:
    """Carry-back and carry-forward retention curves."""
    return rt.unbounded_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                  now_of(now), "week", n_buckets)


def retention_consecutive(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                          n_buckets: int = 14, from_date=None, to_date=None) -> DataFrame:
    """Users active in every day bucket 1..n after birth."""
    return rt.consecutive_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                    "day", n_buckets)


def retention_average(spark: SparkSession, root: str, born: str = "Sign Up", ret: str | None = None,
                      segment_prop: str = "plan", from_date=None, to_date=None, now=None) -> DataFrame:
    """One size-weighted curve per birth segment and overall."""
    return rt.average_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                now_of(now), text_prop(segment_prop), "week")


def retention_intervals(spark: SparkSession, root: str, born: str = "Sign Up", ret: str = "Log In",
                        interval_days: int = 1, count: int = 10, from_date=None, to_date=None) -> DataFrame:
    """Equal daily intervals per daily cohort."""
    return rt.interval_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                 interval_days, count)


def retention_recurring(spark: SparkSession, root: str, born: str = "App Open", ret: str | None = None,
                        from_date=None, to_date=None, now=None) -> DataFrame:
    """Recurring retention: users join every weekly cohort with a born event."""
    return rt.recurring_retention(events(spark, root), date_range(from_date, to_date), born, ret,
                                  now_of(now), "week")


# Reference SQL (DuckDB) for the default retention jobs, used by the tests.
_BIRTHS = """
, births AS (SELECT distinct_id, min(event_time) AS bt FROM events
             WHERE event_name = 'Sign Up' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
             GROUP BY distinct_id)
"""

RETENTION_BIRTH_SQL = with_events(_BIRTHS + """
, cohorts AS (SELECT CAST(date_trunc('week', bt) AS DATE) AS cohort, count(*) AS cohort_size FROM births GROUP BY 1)
, grid AS (SELECT cohort, cohort_size, CAST(k AS BIGINT) AS bucket FROM cohorts,
           range(0, CAST(floor((epoch(TIMESTAMP '2025-05-31 23:59:59') - epoch(CAST(cohort AS TIMESTAMP)))
                              / 604800) AS BIGINT) + 1) t(k))
, back AS (SELECT DISTINCT b.distinct_id, CAST(date_trunc('week', b.bt) AS DATE) AS cohort,
                  CAST(floor((epoch_us(e.event_time) - epoch_us(b.bt)) / 604800e6) AS BIGINT) AS bucket
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_time > b.bt)
SELECT g.cohort, g.bucket, g.cohort_size, count(r.distinct_id) AS users, count(r.distinct_id) / g.cohort_size AS rate
FROM grid g LEFT JOIN back r ON r.cohort = g.cohort AND r.bucket = g.bucket
GROUP BY g.cohort, g.bucket, g.cohort_size
""")

RETENTION_CONSECUTIVE_SQL = with_events(_BIRTHS + """
, back AS (SELECT DISTINCT b.distinct_id,
                  CAST(floor((epoch_us(e.event_time) - epoch_us(b.bt)) / 86400e6) AS BIGINT) AS bucket
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_time > b.bt)
, ns AS (SELECT CAST(n AS BIGINT) AS bucket FROM range(1, 15) t(n))
SELECT ns.bucket,
       (SELECT count(*) FROM births b
        WHERE (SELECT count(*) FROM back r WHERE r.distinct_id = b.distinct_id AND r.bucket BETWEEN 1 AND ns.bucket)
              = ns.bucket) AS users,
       (SELECT count(*) FROM births b
        WHERE (SELECT count(*) FROM back r WHERE r.distinct_id = b.distinct_id AND r.bucket BETWEEN 1 AND ns.bucket)
              = ns.bucket) / (SELECT count(*) FROM births) AS rate
FROM ns
""")

RETENTION_CUSTOM_BUCKETS_SQL = with_events(_BIRTHS + """
, ages AS (SELECT DISTINCT b.distinct_id,
                  CASE WHEN a < 1 THEN 0 WHEN a < 3 THEN 1 WHEN a < 7 THEN 2 WHEN a < 14 THEN 3 END AS bucket
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_time > b.bt
                                       AND e.event_name = 'Purchase',
           LATERAL (SELECT (epoch_us(e.event_time) - epoch_us(b.bt)) / 86400e6 AS a) x)
, idx AS (SELECT CAST(k AS BIGINT) AS bucket FROM range(0, 4) t(k))
SELECT i.bucket, count(a.distinct_id) AS users, count(a.distinct_id) / (SELECT count(*) FROM births) AS rate
FROM idx i LEFT JOIN ages a ON a.bucket = i.bucket GROUP BY i.bucket
""")


def _table(spark, root, born_where, return_where, segment=None, measure=None, from_date=None, to_date=None,
           now=None, unit="week"):
    ev = events(spark, root)
    return rt.retention_table(ev.where(born_where), ev.where(return_where), date_range(from_date, to_date),
                              now_of(now), unit, "week", segment, measure)


def retention_event_filters(spark: SparkSession, root: str, from_date=None, to_date=None, now=None) -> DataFrame:
    """Weekly retention where births are web sign-ups and returns are purchases with a positive price."""
    born = (F.col("event_name") == "Sign Up") & F.coalesce(text_prop("mp_lib") == "web", F.lit(False))
    ret = (F.col("event_name") == "Purchase") & F.coalesce(number_prop("price") > 0, F.lit(False))
    return _table(spark, root, born, ret, from_date=from_date, to_date=to_date, now=now) \
        .select("cohort", "bucket", "cohort_size", "users", "rate")


def retention_math(spark: SparkSession, root: str, from_date=None, to_date=None, now=None) -> DataFrame:
    """Per cohort and bucket after sign-up: returning users, purchase events, mean price and rate."""
    return _table(spark, root, F.col("event_name") == "Sign Up", F.col("event_name") == "Purchase",
                  measure=number_prop("price"), from_date=from_date, to_date=to_date, now=now) \
        .select("cohort", "bucket", "cohort_size", "users", "events", F.col("mean").alias("mean_price"), "rate")


def retention_breakdown(spark: SparkSession, root: str, prop: str = "mp_lib", from_date=None, to_date=None,
                        now=None) -> DataFrame:
    """Weekly retention matrix per value of a birth-event property, plus an overall segment."""
    return _table(spark, root, F.col("event_name") == "Sign Up", F.lit(True), segment=text_prop(prop),
                  from_date=from_date, to_date=to_date, now=now) \
        .select("segment", "cohort", "bucket", "cohort_size", "users", "rate")


def retention_trends(spark: SparkSession, root: str, bucket: int = 1, from_date=None, to_date=None,
                     now=None) -> DataFrame:
    """One retention bucket tracked across weekly birth cohorts."""
    t = rt.birth_retention(events(spark, root), date_range(from_date, to_date), "Sign Up", None, now_of(now))
    return t.where(F.col("bucket") == bucket).select("cohort", "bucket", "cohort_size", "users", "rate")


def retention_compare(spark: SparkSession, root: str, from_date="2025-04-16", to_date="2025-05-31",
                      now=None) -> DataFrame:
    """Size-weighted weekly retention curve of a range beside the same curve for the preceding equal range."""
    rng = date_range(from_date, to_date)
    prev = rng.shifted(-rng.days)
    ev = events(spark, root)

    def curve(r, end):
        t = rt.birth_retention(ev, r, "Sign Up", None, end)
        return t.groupBy("bucket").agg(safe_ratio(F.sum("users"), F.sum("cohort_size")).alias("rate"))

    cur = curve(rng, now_of(now))
    before = curve(prev, now_of(now) - dt.timedelta(days=rng.days)).withColumnRenamed("rate", "previous_rate")
    return cur.join(before, "bucket", "full").select("bucket", "rate", "previous_rate")


def retention_carry_back(spark: SparkSession, root: str, n_buckets: int = 13, from_date=None, to_date=None,
                         now=None) -> DataFrame:
    """A return also counts in every earlier bucket."""
    t = rt.unbounded_retention(events(spark, root), date_range(from_date, to_date), "Sign Up", None,
                               now_of(now), "week", n_buckets)
    return t.where(F.col("mode") == "carry_back").select("bucket", "users", "rate")


def retention_carry_forward(spark: SparkSession, root: str, n_buckets: int = 13, from_date=None, to_date=None,
                            now=None) -> DataFrame:
    """A return also counts in every later bucket that is open by now."""
    t = rt.unbounded_retention(events(spark, root), date_range(from_date, to_date), "Sign Up", None,
                               now_of(now), "week", n_buckets)
    return t.where(F.col("mode") == "carry_forward").select("bucket", "users", "rate")


def retention_cumulative(spark: SparkSession, root: str, n_buckets: int = 13, from_date=None, to_date=None,
                         now=None) -> DataFrame:
    """Users who returned at least once in buckets 0..n, per n."""
    return rt.cumulative_retention(events(spark, root), date_range(from_date, to_date), "Sign Up", None,
                                   now_of(now), "week", n_buckets)

_NOW_WEEKS = "CAST(floor((epoch(TIMESTAMP '2025-05-31 23:59:59') - epoch(CAST({c} AS TIMESTAMP))) / 604800) AS BIGINT)"

RETENTION_CALENDAR_SQL = with_events(_BIRTHS + f"""
, cohorts AS (SELECT CAST(date_trunc('week', bt) AS DATE) AS cohort, count(*) AS cohort_size FROM births GROUP BY 1)
, grid AS (SELECT cohort, cohort_size, CAST(k AS BIGINT) AS bucket FROM cohorts,
           range(0, {_NOW_WEEKS.format(c='cohort')} + 1) t(k))
, back AS (SELECT DISTINCT b.distinct_id, CAST(date_trunc('week', b.bt) AS DATE) AS cohort,
                  CAST(datediff('day', date_trunc('week', b.bt), date_trunc('week', e.event_time)) / 7 AS BIGINT) AS bucket
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_time > b.bt)
SELECT g.cohort, g.bucket, g.cohort_size, count(r.distinct_id) AS users, count(r.distinct_id) / g.cohort_size AS rate
FROM grid g LEFT JOIN back r ON r.cohort = g.cohort AND r.bucket = g.bucket
GROUP BY g.cohort, g.bucket, g.cohort_size
""")

RETENTION_AVERAGE_SQL = with_events(f"""
, births AS (SELECT distinct_id, event_time AS bt,
                    CASE WHEN json_type(props, '$.plan') IS NULL OR json_type(props, '$.plan') = 'NULL' THEN NULL
                         WHEN json_type(props, '$.plan') = 'VARCHAR' THEN props ->> '$.plan'
                         ELSE json_extract(props, '$.plan')::VARCHAR END AS segment
             FROM events
             WHERE event_name = 'Sign Up' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
             QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, tagged AS (SELECT distinct_id, bt, segment FROM births UNION ALL SELECT distinct_id, bt, '$overall' FROM births)
, sizes AS (SELECT segment, CAST(date_trunc('week', bt) AS DATE) AS cohort, count(*) AS n FROM tagged GROUP BY ALL)
, grid AS (SELECT segment, cohort, n, CAST(k AS BIGINT) AS bucket FROM sizes,
           range(0, {_NOW_WEEKS.format(c='cohort')} + 1) t(k))
, back AS (SELECT DISTINCT t.segment, CAST(date_trunc('week', t.bt) AS DATE) AS cohort, t.distinct_id,
                  CAST(floor((epoch_us(e.event_time) - epoch_us(t.bt)) / 604800e6) AS BIGINT) AS bucket
           FROM tagged t JOIN events e ON e.distinct_id = t.distinct_id AND e.event_time > t.bt)
, cells AS (SELECT g.segment, g.bucket, g.n, count(r.distinct_id) AS users FROM grid g
            LEFT JOIN back r ON r.segment IS NOT DISTINCT FROM g.segment AND r.cohort = g.cohort AND r.bucket = g.bucket
            GROUP BY g.segment, g.cohort, g.bucket, g.n)
SELECT segment, bucket, sum(users)::BIGINT AS users, sum(n)::BIGINT AS size, sum(users) / sum(n) AS rate
FROM cells GROUP BY segment, bucket
""")

RETENTION_INTERVALS_SQL = with_events(_BIRTHS + """
, days AS (SELECT CAST(d AS DATE) AS cohort FROM range(DATE '2025-03-01', DATE '2025-06-01', INTERVAL 1 DAY) t(d))
, back AS (SELECT DISTINCT b.distinct_id, CAST(b.bt AS DATE) AS cohort,
                  CAST(floor((epoch_us(e.event_time) - epoch_us(b.bt)) / 86400e6) AS BIGINT) AS i
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_name = 'Log In'
                                       AND e.event_time > b.bt)
, firsts AS (SELECT CAST(bt AS DATE) AS cohort, count(*) AS first FROM births GROUP BY 1)
, per AS (SELECT d.cohort, coalesce(f.first, 0) AS first,
                 [""" + ", ".join(f"(SELECT count(*) FROM back r WHERE r.cohort = d.cohort AND r.i = {i})"
                                  for i in range(10)) + """] AS counts
          FROM days d LEFT JOIN firsts f ON f.cohort = d.cohort)
SELECT cohort, first, counts,
       list_transform(counts, lambda x: CASE WHEN first = 0 THEN 0.0 ELSE x / first END) AS rates
FROM per
""")

RETENTION_RECURRING_SQL = with_events(f"""
, entries AS (SELECT DISTINCT distinct_id, CAST(date_trunc('week', event_time) AS DATE) AS cohort FROM events
              WHERE event_name = 'App Open' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
, active AS (SELECT DISTINCT distinct_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM events)
, sizes AS (SELECT cohort, count(*) AS size FROM entries GROUP BY cohort)
, grid AS (SELECT cohort, size, CAST(k AS BIGINT) AS bucket FROM sizes, range(0, {_NOW_WEEKS.format(c='cohort')} + 1) t(k))
SELECT g.cohort, g.bucket, g.size,
       (SELECT count(*) FROM entries n JOIN active a ON a.distinct_id = n.distinct_id
        WHERE n.cohort = g.cohort AND a.week = g.cohort + CAST(7 * g.bucket AS INTEGER)) AS users,
       (SELECT count(*) FROM entries n JOIN active a ON a.distinct_id = n.distinct_id
        WHERE n.cohort = g.cohort AND a.week = g.cohort + CAST(7 * g.bucket AS INTEGER)) / g.size AS rate
FROM grid g
""")

RETENTION_UNBOUNDED_SQL = with_events(_BIRTHS + f"""
, back AS (SELECT b.distinct_id, b.bt,
                  min(CAST(floor((epoch_us(e.event_time) - epoch_us(b.bt)) / 604800e6) AS BIGINT)) AS lo,
                  max(CAST(floor((epoch_us(e.event_time) - epoch_us(b.bt)) / 604800e6) AS BIGINT)) AS hi
           FROM births b JOIN events e ON e.distinct_id = b.distinct_id AND e.event_time > b.bt
            AND e.event_time < b.bt + INTERVAL 91 DAY
           GROUP BY b.distinct_id, b.bt)
, grid AS (SELECT m.mode, CAST(k AS BIGINT) AS bucket FROM (VALUES ('carry_back'), ('carry_forward')) m(mode),
           range(0, 13) t(k))
SELECT g.mode, g.bucket,
       count(r.distinct_id) FILTER (WHERE (g.mode = 'carry_back' AND g.bucket <= r.hi)
          OR (g.mode = 'carry_forward' AND g.bucket >= r.lo AND g.bucket <= least(12,
              CAST(floor((epoch(TIMESTAMP '2025-05-31 23:59:59') - epoch(r.bt)) / 604800) AS BIGINT)))) AS users,
       count(r.distinct_id) FILTER (WHERE (g.mode = 'carry_back' AND g.bucket <= r.hi)
          OR (g.mode = 'carry_forward' AND g.bucket >= r.lo AND g.bucket <= least(12,
              CAST(floor((epoch(TIMESTAMP '2025-05-31 23:59:59') - epoch(r.bt)) / 604800) AS BIGINT))))
         / (SELECT count(*) FROM births) AS rate
FROM grid g LEFT JOIN back r ON TRUE GROUP BY g.mode, g.bucket
""")
