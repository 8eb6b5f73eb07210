"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def left_with_nulls(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """A left join on the columns ``on`` in which a null key meets a null key."""
    renamed = right.withColumnsRenamed({c: "_right_" + c for c in on})
    same = [F.col(c).eqNullSafe(F.col("_right_" + c)) for c in on]
    return left.join(renamed, same, "left").drop(*("_right_" + c for c in on))


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it has at most ``limit`` rows.

    Larger inputs are returned unchanged, and the join falls back to a
    shuffled join chosen by the planner.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
