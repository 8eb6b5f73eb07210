"""Window operators over metric series: rolling means, running totals,
period comparison, series summaries and day-over-day changes.

Series are small (one row per period and segment), so the windows here run
over aggregated data, never over raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, day_spine
from eventlens.functions.stats import change_ratio, exact_percentile
from eventlens.operators.insights import in_range, with_day


def daily_counts(events: DataFrame, rng: DateRange, event: str | None) -> DataFrame:
    """Zero-filled daily counts of one event (or all events)."""
    c = with_day(in_range(events, rng, [event] if event else None)).groupBy("day") \
        .agg(F.count("*").alias("events"))
    return day_spine(events.sparkSession, rng).join(c, "day", "left") \
        .select("day", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def rolling_average(series: DataFrame, n: int, value: str = "events",
                    order: str = "day", by: list[str] | None = None) -> DataFrame:
    """Mean of the last n points; only points that end a full window are kept."""
    if not 1 <= n <= 365:
        raise ValueError("rolling window must be between 1 and 365")
    w = Window.partitionBy(*(by or [])).orderBy(order)
    frame = w.rowsBetween(1 - n, 0)
    out = series.select("*", F.avg(value).over(frame).alias("rolling"),
                        F.count(value).over(frame).alias("_n"))
    return out.where(F.col("_n") == n).drop("_n")


def cumulative_sum(series: DataFrame, value: str = "events", order: str = "day",
                   by: list[str] | None = None) -> DataFrame:
    w = Window.partitionBy(*(by or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return series.select("*", F.sum(value).over(w).cast("bigint").alias("cumulative"))


def shift_date(d: dt.date, unit: str, n: int = 1) -> dt.date:
    """The date n units earlier; month shifts clip to the month end."""
    if unit == "day":
        return d - dt.timedelta(days=n)
    if unit == "week":
        return d - dt.timedelta(days=7 * n)
    months = {"month": 1, "quarter": 3, "year": 12}[unit] * n
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    import calendar
    last = calendar.monthrange(y, m + 1)[1]
    return dt.date(y, m + 1, min(d.day, last))


def compare_periods(events: DataFrame, rng: DateRange, event: str, shift: str = "week") -> DataFrame:
    """Each day's count beside the count on the same day one period earlier."""
    if shift not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown shift {shift!r}")
    earliest = shift_date(rng.from_date, shift)
    wide = DateRange(min(earliest, rng.from_date), rng.to_date)
    counts = daily_counts(events, wide, event)
    spine = day_spine(events.sparkSession, rng)
    if shift in ("day", "week"):
        prev_day = F.date_sub("day", 1 if shift == "day" else 7)
    else:
        prev_day = F.add_months("day", -{"month": 1, "quarter": 3, "year": 12}[shift])
    cur = spine.join(counts, "day", "left").select("day", F.coalesce("events", F.lit(0)).alias("events"),
                                                   prev_day.alias("prev_day"))
    prev = counts.select(F.col("day").alias("prev_day"), F.col("events").alias("previous"))
    out = cur.join(prev, "prev_day", "left")
    return out.select("day", F.col("events").cast("bigint"),
                      F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"),
                      change_ratio(F.col("events"), F.coalesce("previous", F.lit(0))).alias("change"))


def series_summary(events: DataFrame, rng: DateRange) -> DataFrame:
    """Average, sum, min, max and median of each event's zero-filled daily series."""
    c = with_day(in_range(events, rng)).groupBy("event_name", "day").agg(F.count("*").alias("n"))
    names = c.select("event_name").distinct()
    grid = day_spine(events.sparkSession, rng).crossJoin(names)
    s = grid.join(c, ["event_name", "day"], "left").select("event_name", F.coalesce("n", F.lit(0)).alias("n"))
    return s.groupBy("event_name").agg(
        F.avg("n").alias("average"), F.sum("n").cast("bigint").alias("sum"),
        F.min("n").cast("bigint").alias("min"), F.max("n").cast("bigint").alias("max"),
        exact_percentile("n", 0.5).alias("median"))


def top_events_today(events: DataFrame, now, limit: int = 10) -> DataFrame:
    """Busiest events on the date of ``now`` with the fractional change from the day before."""
    today = now.date() if isinstance(now, dt.datetime) else now
    rng = DateRange(today - dt.timedelta(days=1), today)
    c = with_day(in_range(events, rng)).groupBy("event_name").agg(
        F.count_if(F.col("day") == F.lit(today)).alias("today"),
        F.count_if(F.col("day") == F.lit(today - dt.timedelta(days=1))).alias("yesterday"))
    c = c.where(F.col("today") > 0)
    top = c.orderBy(F.desc("today"), "event_name").limit(limit)
    w = Window.orderBy(F.desc("today"), "event_name")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "event_name",
                      F.col("today").cast("bigint"), F.col("yesterday").cast("bigint"),
                      change_ratio(F.col("today"), F.col("yesterday")).alias("change"))
