"""Sequence primitives that stay balanced when one actor is huge.

A window over ``partitionBy(actor)`` sends all of an actor's rows to one
task. These helpers partition by ``(actor, day)`` instead and stitch the
days together through a per-(actor, day) table with one row per active
day, which is small however heavy the actor is.

* ``next_after``: for each probe, the first target strictly after it
  (an as-of lookup).
* ``first_k``: the first ``k`` rows per key in a given order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An insert id above every real one: a probe at (t, MAX_ID) comes after all
# events at time t.
MAX_ID = "￿"


def next_after(probes: DataFrame, targets: DataFrame, keys: list[str], chunk: str = "day") -> DataFrame:
    """For each probe row, the first target after it in (time, id) order.

    ``probes`` has ``keys, pid, pt, pi``: a probe id and the (time, id)
    position to search after. ``targets`` has ``keys, tt, ti`` and any extra
    columns, returned as the struct ``hit`` (NULL when none follows).
    """
    extra = [c for c in targets.columns if c not in keys + ["tt", "ti"]]
    t = targets.select(*keys, F.col("tt").alias("_t"), F.col("ti").alias("_i"), F.lit(0).alias("_k"),
                       F.lit(None).cast("string").alias("pid"),
                       F.struct("tt", "ti", *extra).alias("_hit"))
    p = probes.select(*keys, F.col("pt").alias("_t"), F.col("pi").alias("_i"), F.lit(1).alias("_k"),
                      "pid", F.lit(None).cast(t.schema["_hit"].dataType).alias("_hit"))
    u = t.unionByName(p).withColumn("_c", F.date_trunc(chunk, "_t"))
    # Walking backwards, the most recent target seen is the first one after the row.
    w = Window.partitionBy(*keys, "_c").orderBy(F.desc("_t"), F.desc("_i"), F.desc("_k")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_near", F.last("_hit", ignorenulls=True).over(w))
    # Per (key, day): the day's first target (NULL for days with probes only),
    # then the first target of the nearest later day that has one.
    days = u.groupBy(*keys, "_c").agg(F.min("_hit").alias("_first"))
    dw = Window.partitionBy(*keys).orderBy(F.desc("_c")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_c", F.last("_first", ignorenulls=True).over(dw).alias("_later"))
    found = u.where(F.col("_k") == 1).join(days, keys + ["_c"])
    return found.select(*keys, "pid", F.coalesce("_near", "_later").alias("hit"))


def first_k(df: DataFrame, keys: list[str], order: list[Column], k: int, chunk_col: Column) -> DataFrame:
    """The first ``k`` rows per key in ``order``, with their rank ``_rank`` (1-based).

    Ranks are first taken inside each (key, chunk); only the top ``k`` of each
    chunk move on to the per-key ranking, so that step sees at most
    ``k`` rows per active chunk.
    """
    d = df.withColumn("_chunk", chunk_col)
    w1 = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    d = d.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k)
    return d.drop("_chunk", "_r1")
