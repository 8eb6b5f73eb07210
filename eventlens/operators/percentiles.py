"""Exact percentiles of groups of any size.

Values are counted first, so repeats collapse before the shuffle. The distinct
values are sorted into ranges, and running totals of their counts give every
value its ranks. No task holds more than a range, whether a group has ten
distinct values or a billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.joins import left_with_nulls
from eventlens.session import write_table


def exact_percentiles_by(rows: DataFrame, keys: list[str], value: str, points: dict[str, float]) -> DataFrame:
    """Percentiles of ``value`` in each group, interpolated linearly between the closest ranks.

    ``points`` names the columns: ``{"median": 0.5, "p99": 0.99}``. Returns the
    keys, ``n`` (rows with a value) and these columns. Null values don't
    count, null keys are a group, and groups without a value are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id())
    ranged = write_table(ranged, "value-counts")

    here = [*keys, "_part"]
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*here).agg(F.sum("_n").alias("_size")).select(
        *here, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_ahead"), F.sum("_size").over(Window.partitionBy(*keys)).alias("_all"))
    so_far = Window.partitionBy(*here).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = left_with_nulls(ranged.withColumn("_upto", F.sum("_n").over(so_far)), parts, here)
    first, upto = F.col("_ahead") + F.col("_upto") - F.col("_n"), F.col("_ahead") + F.col("_upto")  # ranks of a value, from 0

    def at(rank):
        return F.max(F.when((first <= rank) & (rank < upto), F.col("_v")))

    place = {name: (F.col("_all") - 1) * F.lit(float(q)) for name, q in points.items()}
    found = ranked.groupBy(*keys).agg(F.max("_all").alias("_all"), *[
        f(x).alias(f"_{side}_{name}") for name, p in place.items() for side, f, x in (("low", at, F.floor(p)), ("high", at, F.ceil(p)))])

    def between(name):
        low, high, part = F.col(f"_low_{name}"), F.col(f"_high_{name}"), place[name] - F.floor(place[name])
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name)

    return found.select(*keys, F.col("_all").alias("n"), *[between(name) for name in points])
