"""Places of rows in ordered groups, of which one may hold most of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.session import write_table


def group_key(c: str) -> Column:
    """A text for each value of a column that is never null and sorts as the column does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of a row in its group from 0, and ``n``, the group's size.

    ``group`` is never null. Rows are sorted into ranges of (group, order), so
    a large group is spread over many tasks; only the sizes of its parts meet
    in one. Rows that tie get neighbouring places in any order.
    """
    keys = [group, *order]
    ranged = rows.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "__tie").sortWithinPartitions(
        *keys, "__tie").drop("__tie").withColumn("__at", F.monotonically_increasing_id())
    ranged = write_table(ranged, "ordered").withColumn("__part", F.shiftright("__at", 33))
    parts = ranged.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "__part", (F.coalesce(F.sum("__size").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
                         F.sum("__size").over(Window.partitionBy(group)).alias("n"))
    return ranged.join(parts, [group, "__part"]).withColumn("pos", F.col("__at") + F.col("__shift")).drop("__part", "__at", "__shift")
