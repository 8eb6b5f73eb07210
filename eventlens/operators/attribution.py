"""Sharing the credit for conversions among the touches before them.

A conversion needs to know how many touches it has, which came first and last,
and the sum of their decayed weights. A touch then adds up what the conversions
after it give to each touch. Both are aggregates over a range of the user's
rows, so touches and conversions are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.props import text_prop
from eventlens.operators.ranges import over_ranges
from eventlens.session import write_table

# Shares of the first touch, those between and the last one.
POSITION_WEIGHTS = {"u": (0.4, 0.2, 0.4), "j": (0.2, 0.2, 0.6), "inverse_j": (0.6, 0.2, 0.2)}
DAY = 86_400_000_000  # microseconds
BASE = 20_000  # days from 1970 at which a touch weighs 1; weights stay in range for a thousand half-lives around it


def attribution(events: DataFrame, conversion: str = "Purchase", touch_prop: str = "utm_source",
                lookback_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Credit for each (model, source): (model, source, credit).

    Touches are the user's events with the property in the days before a
    conversion. ``participation`` gives 1 to each touch; the other models share
    1 among them. A single touch takes all, and two share what the first and
    the last one have. Conversions without a touch give no credit.
    """
    rows = events.select("distinct_id", "insert_id", F.unix_micros("event_time").alias("at"), text_prop(touch_prop).alias("source"),
                         (F.col("event_name") == conversion).alias("converts"))
    rows = write_table(rows.where("source is not null or converts"), "touches")
    touches = rows.where("source is not null").withColumn("weight", F.pow(F.lit(2.0), (F.col("at") / DAY - BASE) / half_life_days))
    bought = rows.where("converts").select("distinct_id", F.col("insert_id").alias("cid"), "at")

    # Backward in time, the touches of a conversion follow it.
    place = F.struct("at", "insert_id", "source")
    items = touches.select("distinct_id", (-F.col("at")).alias("at"), F.lit(1).alias("n"), "weight", place.alias("first"), place.alias("last"))
    known = over_ranges(items, bought.withColumn("at", -F.col("at")), lookback_days * DAY, {"n": "sum", "weight": "sum", "first": "min", "last": "max"})
    known = write_table(known.where("n > 0"), "credited")

    n = F.col("n")
    given = known.select("distinct_id", (-F.col("at")).alias("at"), F.lit(1.0).alias("each"), (1 / n).alias("equal"), (1 / F.col("weight")).alias("decayed"),
                         F.when(n > 2, 1 / (n - 2)).otherwise(0.0).alias("inner"))
    sums = dict.fromkeys(["each", "equal", "decayed", "inner"], "sum")
    got = over_ranges(given, touches.select("distinct_id", "at", "insert_id", "source", "weight"), lookback_days * DAY, sums).where("each > 0")
    per_touch = {"first": F.lit(0.0), "last": F.lit(0.0), "participation": F.col("each"), "linear": F.col("equal"),
                 "time_decay": F.col("weight") * F.col("decayed")} | {m: w[1] * F.col("inner") for m, w in POSITION_WEIGHTS.items()}
    credit = lambda source, shares: F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(source).alias("source"), c.cast("double").alias("credit"))
                                                       for m, c in shares.items()]))

    # The ends of each row of touches, less what they have got as if they stood between.
    def end(own: int, other: int):
        share = lambda w: F.when(n == 1, 1.0 if own == 0 else 0.0).when(n == 2, w[own] / (w[own] + w[other])).otherwise(w[own] - w[1] / (n - 2))
        return {m: share(w) for m, w in POSITION_WEIGHTS.items()}

    parts = [got.select(credit("source", per_touch)), known.select(credit("first.source", {"first": F.lit(1.0)} | end(0, 2))),
             known.select(credit("last.source", {"last": F.lit(1.0)} | end(2, 0)))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("model", "source").agg(F.sum("credit").alias("credit"))
