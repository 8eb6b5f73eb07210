"""Saved reports: several stored definitions run over one scan of the events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from eventlens.functions.calendar import DateRange, period_date, period_spine
from eventlens.operators import funnels as fn
from eventlens.operators import insights as ins
from eventlens.operators import retention as rt
from eventlens.plans.common import NOW, SPAN, date_range, events, with_events
from eventlens.plans.funnels import PURCHASE_STEPS
from eventlens.session import scratch_path

Report = Callable[[DataFrame], DataFrame]

# Stored definitions: a name and the computation over the events.
DEFAULT_REPORTS: dict[str, Report] = {
    "daily_events": lambda ev: ins.daily_event_counts(ev, SPAN),
    "daily_purchasers": lambda ev: ins.unique_users_by_period(ev, SPAN, "Purchase", "day"),
    "purchase_funnel": lambda ev: fn.ordered_funnel(ev, SPAN, PURCHASE_STEPS),
    "signup_retention": lambda ev: rt.birth_retention(ev, SPAN, "Sign Up", None, NOW),
}


def run_reports(events_df: DataFrame, reports: dict[str, Report], out_dir: str) -> DataFrame:
    """Run every report over one cached scan and write each to ``out_dir/<name>``.

    The parsed events are kept (memory, spilling to disk) while the reports
    run, so the raw lines are read and parsed once; a lost executor's blocks
    are rebuilt from lineage.
    """
    cached = events_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        done = []
        for name, report in reports.items():
            path = out_dir.rstrip("/") + "/" + name
            report(cached).write.mode("errorifexists").parquet(path)
            done.append((name, path))
    finally:
        cached.unpersist()
    spark = events_df.sparkSession
    parts = [spark.read.parquet(p).agg(F.count("*").alias("rows")).select(F.lit(n).alias("report"), "rows",
                                                                          F.lit(p).alias("path"))
             for n, p in done]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_saved_reports(spark: SparkSession, root: str, reports: dict[str, Report] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Run the stored reports over one scan; one output table each, listed with row counts."""
    return run_reports(events(spark, root), reports or DEFAULT_REPORTS,
                       out_dir or scratch_path(spark, "saved-reports"))


@dataclass(frozen=True)
class SavedReport:
    """A report as it is stored: what it measures and the dates it was saved with.

    ``measure`` is events or users (of the first event, per ``unit``), or
    funnel (users per step of the events in order).
    """

    name: str
    measure: str
    events: tuple[str, ...]
    from_date: dt.date
    to_date: dt.date
    unit: str = "day"

    def values(self, ev: DataFrame, dates: DateRange) -> DataFrame:
        """(report, item, value) over ``dates``: item is a step, or the first day of a period."""
        if self.measure == "funnel":
            items = fn.ordered_funnel(ev, dates, list(self.events)).select(F.col("step").alias("item"), F.col("users").alias("value"))
        elif self.measure in ("events", "users"):
            count = F.count(F.lit(1)) if self.measure == "events" else F.count_distinct("distinct_id")
            found = ev.where((F.col("event_name") == self.events[0]) & dates.contains("event_time"))
            found = found.groupBy(period_date("event_time", self.unit).alias("item")).agg(count.alias("value"))
            items = period_spine(ev.sparkSession, dates, self.unit, "item").join(found, "item", "left")
        else:
            raise ValueError(f"unknown measure {self.measure!r}")
        return items.select(F.lit(self.name).alias("report"), F.col("item").cast("string").alias("item"),
                            F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


_MARCH = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
SAVED_REPORTS = (
    SavedReport("purchases", "events", ("Purchase",), *_MARCH),
    SavedReport("signups", "users", ("Sign Up",), *_MARCH, unit="week"),
    SavedReport("checkout", "funnel", tuple(PURCHASE_STEPS), *_MARCH),
)


def read_reports(spark: SparkSession, path: str) -> list[SavedReport]:
    """Report definitions kept as JSON lines, one report each, with the fields of ``SavedReport``."""
    schema = "name string, measure string, events array<string>, from_date date, to_date date, unit string"
    return [SavedReport(r.name, r.measure, tuple(r.events), r.from_date, r.to_date, r.unit or "day")
            for r in spark.read.schema(schema).json(path).collect()]


def rerun_saved_reports(spark: SparkSession, root: str, from_date="2025-04-01", to_date="2025-04-30",
                        reports: list[SavedReport] | None = None, out_dir: str | None = None) -> DataFrame:
    """Run stored reports for the given dates, each into a table of its own under ``out_dir``.

    The dates hold for this run only. A date given as None is the stored one
    of each report. All reports share one scan, which keeps no properties and
    only the events that some report names.
    """
    reports = list(reports or SAVED_REPORTS)
    out_dir = out_dir or scratch_path(spark, "saved-reports")
    names = sorted({e for r in reports for e in r.events})
    ev = events(spark, root).where(F.col("event_name").isin(names)).drop("props")

    def job(r: SavedReport) -> Report:
        dates = date_range(from_date, to_date, DateRange(r.from_date, r.to_date))
        return lambda found: r.values(found, dates)

    run_reports(ev, {r.name: job(r) for r in reports}, out_dir)
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{out_dir.rstrip('/')}/{r.name}") for r in reports])


RERUN_SAVED_REPORTS_SQL = with_events("""
, april AS (SELECT * FROM events WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30')
, days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-04-01', DATE '2025-04-30', INTERVAL 1 DAY) t(d))
, step1 AS (SELECT distinct_id, event_time AS t, insert_id AS i, event_time + INTERVAL 14 DAY AS deadline FROM april
            WHERE event_name = 'View Item' QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, step2 AS (SELECT s.distinct_id, e.event_time AS t, e.insert_id AS i, deadline FROM step1 s JOIN events e USING (distinct_id)
            WHERE event_name = 'Add To Cart' AND (e.event_time, e.insert_id) > (s.t, s.i) AND e.event_time <= deadline
            QUALIFY row_number() OVER (PARTITION BY s.distinct_id ORDER BY e.event_time, e.insert_id) = 1)
, step3 AS (SELECT s.distinct_id, e.event_time AS t, e.insert_id AS i, deadline FROM step2 s JOIN events e USING (distinct_id)
            WHERE event_name = 'Checkout Started' AND (e.event_time, e.insert_id) > (s.t, s.i) AND e.event_time <= deadline
            QUALIFY row_number() OVER (PARTITION BY s.distinct_id ORDER BY e.event_time, e.insert_id) = 1)
, step4 AS (SELECT DISTINCT s.distinct_id FROM step3 s JOIN events e USING (distinct_id)
            WHERE event_name = 'Purchase' AND (e.event_time, e.insert_id) > (s.t, s.i) AND e.event_time <= deadline)
SELECT 'purchases' AS report, CAST(day AS VARCHAR) AS item,
       (SELECT count(*) FROM april WHERE event_name = 'Purchase' AND CAST(event_time AS DATE) = day) AS value FROM days
UNION ALL
SELECT 'signups', CAST(week AS VARCHAR),
       (SELECT count(DISTINCT distinct_id) FROM april WHERE event_name = 'Sign Up' AND date_trunc('week', event_time) = week)
FROM (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week FROM days)
UNION ALL SELECT 'checkout', '1', count(*) FROM step1
UNION ALL SELECT 'checkout', '2', count(*) FROM step2
UNION ALL SELECT 'checkout', '3', count(*) FROM step3
UNION ALL SELECT 'checkout', '4', count(*) FROM step4
""")
