"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.session import write_table


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and the nodes it is paired with."""
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of each linked node, named by its smallest node.

    Returns (node, component), one row for each node that has a link to
    another one. Null ends and links of a node to itself are ignored.

    Two steps alternate until the links no longer change: every node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    In the end each component is a star around its smallest node. Each step
    is an aggregate and a join, so a node with many links is spread over
    tasks, and each round is written to the shared checkpoint folder.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs = write_table(pairs, "links")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a").toDF("a", "b"))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a > b").distinct()
        low = _smallest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = write_table(smaller.union(low).where("a > b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = now
