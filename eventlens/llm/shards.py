"""A uniform shuffle of a table into shards of exact sizes.

How many rows each partition sends to each shard follows the multivariate
hypergeometric distribution, as if all rows had been dealt from one shuffled
deck. Partitions are halved again and again, and each half draws its share of
the room in the shards, so a task finds the counts of its own partition by
itself and no task holds the whole matrix. Each partition deals its rows out in
random order by these counts, and after the exchange each shard is put in
random order again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventlens.session import write_table

PIECE_ROWS = 20_000  # rows of a shard that one task puts in order


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many good ones are among ``n`` drawn without putting back, for numbers of any size.

    The chances of neighbouring counts have a simple ratio. Counts over 12
    deviations from the mean are left out, as their chance is below 1e-30.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mean = n * good / total
    reach = 12 * (mean * bad / total * (total - n) / (total - 1)) ** 0.5 + 12
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(n - k) - np.log(k + 1) - np.log(bad - n + k + 1)
    chances = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def _draw(rng: np.random.Generator, room: list[int], n: int) -> list[int]:
    """Share ``n`` rows among shards with this much room."""
    out, rest = [], sum(room)
    for r in room:
        out.append(hypergeometric(rng, r, rest - r, n))
        n, rest = n - out[-1], rest - r
    return out


def rows_sent(starts: np.ndarray, part: int, shards: int, seed: int) -> list[int]:
    """How many rows partition ``part`` sends to each shard. ``starts`` counts the rows before each partition, and all rows at its end."""
    total, low, high = int(starts[-1]), 0, len(starts) - 1
    room = [total // shards + (s < total % shards) for s in range(shards)]
    while high - low > 1:
        middle = (low + high) // 2
        first = _draw(np.random.default_rng([seed, low, high]), room, int(starts[middle] - starts[low]))
        if part < middle:
            room, high = first, middle
        else:
            room, low = [r - f for r, f in zip(room, first)], middle
    return room


def _dealt(spark: SparkSession, sizes: dict[int, int], shards: int, seed: int):
    """A function of (partition, row in it) to the row's shard."""
    starts = np.zeros(max(sizes, default=0) + 2, np.int64)
    starts[[p + 1 for p in sizes]] = list(sizes.values())
    shared = spark.sparkContext.broadcast(np.cumsum(starts))

    @F.pandas_udf("int")
    def shard_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, dealt = -1, None
        for parts, at in batches:
            out = np.empty(len(parts), np.int32)
            for part in parts.unique():
                if part != known:
                    known = part
                    dealt = np.repeat(np.arange(shards, dtype=np.int32), rows_sent(shared.value, int(part), shards, seed))
                    np.random.default_rng([seed, int(part)]).shuffle(dealt)
                here = (parts == part).to_numpy()
                out[here] = dealt[at[here]]
            yield pd.Series(out)

    return shard_of


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards at random, and at a random ``slot`` in it.

    The shards' sizes differ by one row at most, and slots run from 0 without
    gaps. Every order of the table is equally likely; the same seed on the same
    files gives the same one. Equal rows are dealt each by itself. Columns of
    ``rows`` named ``shard`` or ``slot`` give way to the new ones, nulls are
    kept as they are, and an empty table gives no rows.

    The sizes of the partitions, one number each, pass through the driver.
    """
    taken = [c for c in rows.columns if c not in ("shard", "slot")]
    staged = write_table(rows.select(F.struct(*taken).alias("row"), F.monotonically_increasing_id().alias("id")), "staged")
    staged = staged.select("row", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(F.lit((1 << 33) - 1)).alias("at"))
    sizes = {r.part: r.n for r in staged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = max(1, -(-sum(sizes.values()) // (shards * PIECE_ROWS)))

    mixed = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), "part", "at")
    dealt = staged.withColumn("shard", _dealt(rows.sparkSession, sizes, shards, seed)("part", "at")).withColumn(
        "piece", F.pmod(mixed("piece"), F.lit(pieces)))
    keys = ["shard", "piece"]
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(mixed("order"), "part", "at"))
    return dealt.withColumn("place", place).join(ahead, keys).select(
        "row.*", "shard", (F.col("place") - 1 + F.col("ahead")).cast("long").alias("slot"))
