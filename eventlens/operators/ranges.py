"""Sums, minima and maxima over a range of each actor's rows, without pairing rows.

A range is cut into spans. What lies in it is the rest of the span where it
begins, some whole spans, and the start of the span where it ends. Each part
comes from running values, so the work grows with the rows and not with the
rows in range, and no task sees more of an actor than a span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS = 10  # of a range; its length must be a multiple of this
TOGETHER = {"sum": lambda parts: sum(F.coalesce(p, F.lit(0)) for p in parts), "min": lambda parts: F.least(*parts), "max": lambda parts: F.greatest(*parts)}


def over_ranges(items: DataFrame, probes: DataFrame, length: int, values: dict[str, str]) -> DataFrame:
    """For each probe at ``at``, aggregates of the actor's items in (at, at + length].

    ``items`` has (distinct_id, at, and a column for each of ``values``), with
    whole numbers as ``at``. ``values`` names the aggregate of each column: sum,
    min or max. ``probes`` has distinct_id, at and any other columns, and comes
    back with the aggregates added.
    """
    width, here = length // SPANS, ["distinct_id", "span"]
    own = [c for c in probes.columns if c != "distinct_id"]
    fold = {name: getattr(F, kind) for name, kind in values.items()}

    def merged(shift: int, probe_first: int) -> DataFrame:
        """Items and probes together; ``kind`` orders them where they share a place."""
        a = items.select("distinct_id", F.col("at").alias("place"), F.lit(1 - probe_first).alias("kind"), *values,
                         F.lit(None).cast(probe_type).alias("probe"))
        b = probes.select("distinct_id", (F.col("at") + shift).alias("place"), F.lit(probe_first).alias("kind"),
                          *[F.lit(None).cast(items.schema[v].dataType).alias(v) for v in values], F.struct(*own).alias("probe"))
        return a.unionByName(b).withColumn("span", F.floor(F.col("place") / width))

    def running(rows: DataFrame, *order: Column) -> DataFrame:
        w = Window.partitionBy(*here).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.select(*here, "probe", *[fold[v](v).over(w).alias(v) for v in values]).where("probe is not null")

    probe_type = probes.select(F.struct(*own).alias("p")).schema["p"].dataType
    first = merged(0, 0)
    whole = Window.partitionBy("distinct_id").orderBy("span").rangeBetween(1, SPANS - 1)
    spans = first.groupBy(*here).agg(*[fold[v](v).alias(v) for v in values]).select(*here, F.struct(*[fold[v](v).over(whole).alias(v) for v in values]).alias("between"))
    # Going backward, a probe comes before the items at its own place, which are not in range.
    rest = running(first, F.desc("place"), F.asc("kind")).join(spans, here)
    rest = rest.select("distinct_id", "probe", F.struct(*values).alias("rest"), "between")
    end = running(merged(length, 1), F.asc("place"), F.asc("kind")).select("distinct_id", "probe", F.struct(*values).alias("end"))
    both = rest.join(end, ["distinct_id", "probe"])
    return both.select("distinct_id", "probe.*", *[TOGETHER[kind]([F.col(f"{part}.{v}") for part in ("rest", "between", "end")]).alias(v)
                                                   for v, kind in values.items()])
