"""Funnel attempts of which every window keeps the best.

Users may enter a funnel again and again. An entry opens a window; of all
entries in it the one that gets furthest counts, the earliest among equals, and
the first entry after its deadline opens the next window. The best entry of a
window is a minimum over a range of the user's entries. Windows are cut into
spans, so a range is the rest of one span, some whole spans and the start of a
last one. No task sees more of a user than a span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange
from eventlens.operators.funnels import as_steps, follow_jumps, match_every_entry
from eventlens.operators.sequences import MAX_ID, next_after
from eventlens.session import write_table

SPANS = 10  # of a window
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400, "week": 604_800}


def best_in_window(entries: DataFrame, window_micros: int) -> DataFrame:
    """For each entry (distinct_id, nid, t1, depth), the best one from it to the end of its window: (distinct_id, nid, best).

    ``best`` is a struct of (-depth, t1, nid). The window's end is inclusive.
    """
    width = window_micros // SPANS
    rows = entries.select("distinct_id", "nid", "t1", F.struct((-F.col("depth")).alias("rank"), "t1", "nid").alias("score"),
                          F.unix_micros("t1").alias("at")).withColumn("span", F.floor(F.col("at") / width))
    here = ["distinct_id", "span"]
    backward = Window.partitionBy(*here).orderBy(F.desc("t1"), F.desc("nid")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("distinct_id").orderBy("span").rangeBetween(1, SPANS - 1)
    spans = rows.groupBy(*here).agg(F.min("score").alias("best")).select(*here, F.min("best").over(whole).alias("between"))
    opened = rows.withColumn("rest", F.min("score").over(backward)).join(spans, here)

    # The window ends in the span that lies SPANS after the entry's own.
    none = F.lit(None).cast(rows.schema["score"].dataType)
    ends = opened.select("distinct_id", (F.col("span") + SPANS).alias("span"), (F.col("at") + window_micros).alias("at"),
                         F.lit(1).alias("end"), "nid", none.alias("score"), F.least("rest", "between").alias("so_far"))
    both = ends.unionByName(rows.select(*here, "at", F.lit(0).alias("end"), "nid", "score", none.alias("so_far")))
    forward = Window.partitionBy(*here).orderBy("at", "end").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("start", F.min("score").over(forward)).where("end = 1")
    return both.select("distinct_id", "nid", F.least("so_far", "start").alias("best"))


def best_attempts(events: DataFrame, rng: DateRange, steps, window: int = 14, unit: str = "day") -> DataFrame:
    """The kept attempts: an entry each, with the time of each step that it reached (t_1, t_2, ...)."""
    if unit not in UNIT_SECONDS:
        raise ValueError(f"windows of a fixed length are needed here, not {unit!r}")
    micros = window * UNIT_SECONDS[unit] * 1_000_000
    reached = sum(F.col(f"t_{k}").isNotNull().cast("int") for k in range(1, len(as_steps(steps)) + 1))
    entries = write_table(match_every_entry(events, rng, steps, window, unit, materialize=True).withColumn("depth", reached), "funnel-entries")
    best = write_table(best_in_window(entries, micros), "funnel-best")
    after = best.select("distinct_id", F.col("nid").alias("pid"), F.timestamp_micros(F.unix_micros("best.t1") + micros).alias("pt"),
                        F.lit(MAX_ID).alias("pi"))
    targets = entries.select("distinct_id", F.col("t1").alias("tt"), F.col("nid").alias("ti"))
    jumps = next_after(after, targets, ["distinct_id"]).select(F.col("pid").alias("nid"), F.col("hit.ti").alias("j")).where("j is not null")
    opening = follow_jumps(entries, jumps)
    return entries.join(best.join(opening, "nid").select(F.col("best.nid").alias("nid")), "nid", "left_semi")


def best_attempt_counts(events: DataFrame, rng: DateRange, steps, window: int = 14, unit: str = "day") -> DataFrame:
    """Kept attempts that reach each step: (step, event, attempts)."""
    steps = as_steps(steps)
    counts = best_attempts(events, rng, steps, window, unit).agg(*[F.count(f"t_{k}").alias(f"s{k}") for k in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(k).cast("bigint").alias("step"), F.lit(s.name).alias("event"), F.col(f"s{k}").alias("attempts"))
                     for k, s in enumerate(steps, start=1)])
    return counts.select(F.inline(rows))
