"""Sessions: a gap of more than ``gap`` seconds between a user's consecutive
events (ordered by time, then insert_id) starts a new session.

A plain window over each user would send a heavy user (a monitoring bot can
send a third of all events) to one task. Instead each user's events are cut
into time chunks (hours by default). Gaps are found with a window inside
each (user, chunk); the gap across a chunk boundary is read from a small
per-chunk table, and so are the session numbers carried in from earlier
chunks. The per-chunk table has one row per active user-hour, far smaller
than the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 30 * 60


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def number_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                    chunk: str = "hour") -> DataFrame:
    """Add ``session_index``: 1 for a user's first session, counting up."""
    gap = int(gap_seconds * 1_000_000)
    ev = events.withColumn("_chunk", F.date_trunc(chunk, "event_time"))
    inner = Window.partitionBy("distinct_id", "_chunk").orderBy("event_time", "insert_id")
    ev = ev.withColumn("_prev", F.lag("event_time").over(inner))
    local_start = (_micros("event_time") - _micros("_prev")) > gap
    ev = ev.withColumn("_ls", F.coalesce(local_start, F.lit(False)).cast("int"))
    ev = ev.withColumn("_pos", F.sum("_ls").over(inner.rowsBetween(Window.unboundedPreceding, 0)))

    chunks = ev.groupBy("distinct_id", "_chunk").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.sum("_ls").alias("_inner_starts"))
    cw = Window.partitionBy("distinct_id").orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(cw))
    first_starts = F.coalesce((_micros("_first") - _micros("_prev_last")) > gap, F.lit(True)).cast("int")
    chunks = chunks.withColumn("_fs", first_starts)
    chunks = chunks.withColumn(
        "_before", F.coalesce(F.sum(F.col("_fs") + F.col("_inner_starts")).over(
            cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = chunks.select("distinct_id", "_chunk", "_fs", "_before")

    ev = ev.join(chunks, ["distinct_id", "_chunk"])
    ev = ev.withColumn("session_index", (F.col("_before") + F.col("_fs") + F.col("_pos")).cast("bigint"))
    return ev.drop("_chunk", "_prev", "_ls", "_pos", "_fs", "_before")


def sessionize(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
               chunk: str = "hour") -> DataFrame:
    """Add ``session_index`` (1-based per user), ``session_start`` and ``session_end``."""
    ev = number_sessions(events, gap_seconds, chunk)
    bounds = ev.groupBy("distinct_id", "session_index").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"))
    return ev.join(bounds, ["distinct_id", "session_index"])


def sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per session: ``distinct_id, session_index, start, end, events``.

    Events become the pieces of sessions inside each (user, hour), and only
    these meet per user.
    """
    gap = int(gap_seconds * 1_000_000)
    ev = events.select("distinct_id", "event_time", F.date_trunc("hour", "event_time").alias("_chunk"))
    inner = Window.partitionBy("distinct_id", "_chunk").orderBy("event_time")
    ev = ev.withColumn("_starts", ((_micros("event_time") - F.lag(_micros("event_time")).over(inner)) > gap).cast("int"))
    ev = ev.withColumn("_piece", F.coalesce(F.sum("_starts").over(inner.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    pieces = ev.groupBy("distinct_id", "_chunk", "_piece").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("events"))
    user = Window.partitionBy("distinct_id").orderBy("start")
    starts = F.coalesce((_micros("start") - F.lag(_micros("end")).over(user)) > gap, F.lit(True))
    pieces = pieces.withColumn("_starts", starts.cast("int")).withColumn(
        "session_index", F.sum("_starts").over(user.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy("distinct_id", "session_index").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"))
