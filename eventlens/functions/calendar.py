"""Calendar helpers: inclusive date ranges, period starts and day spines.

All times are UTC. Weeks start on Monday. A date range ``[from_date,
to_date]`` is inclusive and becomes the half-open timestamp range
``[from_date 00:00, to_date + 1 day 00:00)`` so it can be pushed to a scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def as_datetime(t) -> dt.datetime:
    if isinstance(t, dt.datetime):
        return t
    if isinstance(t, dt.date):
        return dt.datetime(t.year, t.month, t.day)
    s = str(t).replace("T", " ").rstrip("Z")
    if len(s) == 10:
        s += " 00:00:00"
    return dt.datetime.fromisoformat(s)


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates."""

    from_date: dt.date
    to_date: dt.date

    @staticmethod
    def of(from_date, to_date) -> "DateRange":
        a, b = as_date(from_date), as_date(to_date)
        if b < a:
            raise ValueError(f"to_date {b} is before from_date {a}")
        return DateRange(a, b)

    @staticmethod
    def last(n_days: int, now) -> "DateRange":
        """The n calendar days ending on the date of ``now``."""
        if n_days < 1:
            raise ValueError("last must be at least 1")
        end = as_date(now)
        return DateRange(end - dt.timedelta(days=n_days - 1), end)

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime(self.from_date.year, self.from_date.month, self.from_date.day)

    @property
    def end_ts(self) -> dt.datetime:
        """Exclusive end: midnight after ``to_date``."""
        e = self.to_date + dt.timedelta(days=1)
        return dt.datetime(e.year, e.month, e.day)

    def contains(self, ts: str | Column) -> Column:
        c = F.col(ts) if isinstance(ts, str) else ts
        return (c >= F.lit(self.start_ts)) & (c < F.lit(self.end_ts))

    def shifted(self, days: int) -> "DateRange":
        d = dt.timedelta(days=days)
        return DateRange(self.from_date + d, self.to_date + d)

    @property
    def days(self) -> int:
        return (self.to_date - self.from_date).days + 1


def period_start(ts: str | Column, unit: str) -> Column:
    """Start of the hour, day, week (Monday), month, quarter or year of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    unit = unit.lower()
    if unit not in ("minute", "hour", "day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown time unit {unit!r}")
    return F.date_trunc(unit, c)


def period_date(ts: str | Column, unit: str) -> Column:
    return period_start(ts, unit).cast("date")


def day_spine(spark: SparkSession, rng: DateRange, name: str = "day") -> DataFrame:
    """One row per date of the range (a range-sized table, so safe to broadcast)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(rng.from_date), F.lit(rng.to_date))).alias(name))


def period_spine(spark: SparkSession, rng: DateRange, unit: str, name: str = "period") -> DataFrame:
    """Start dates of every day, week or month period overlapping the range."""
    if unit == "day":
        return day_spine(spark, rng, name)
    step = {"week": "INTERVAL 1 WEEK", "month": "INTERVAL 1 MONTH"}[unit]
    first = F.date_trunc(unit, F.lit(rng.start_ts)).cast("date")
    last = F.date_trunc(unit, F.lit(rng.end_ts - dt.timedelta(seconds=1))).cast("date")
    return spark.range(1).select(F.explode(F.sequence(first, last, F.expr(step))).alias(name))


def hour_spine(spark: SparkSession, rng: DateRange, name: str = "period") -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(rng.start_ts), F.lit(rng.end_ts - dt.timedelta(hours=1)),
        F.expr("INTERVAL 1 HOUR"))).alias(name))


def seconds_between(a: Column, b: Column) -> Column:
    """Seconds from ``a`` to ``b`` as DOUBLE, keeping microseconds."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)


def add_interval(ts: Column, n: int, unit: str) -> Column:
    unit = unit.lower().rstrip("s")
    if unit == "week":
        n, unit = n * 7, "day"
    return F.timestamp_add(unit.upper(), F.lit(n), ts)
