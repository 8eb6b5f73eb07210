"""A manifest that proves each row of a dataset, as a tree of hashes.

The hashes of a source's rows, in order, are hashed in threes, and the results
again, until one is left. The sources' hashes give the root of the dataset in
the same way. Whoever knows the root can check a single row with its path: the
hashes beside it on each level.

On each level, columns at fixed distances before and after a node supply its
siblings, as far as its place among the three and the end of the run allow, and
the first of three nodes hashes the parent. Seven levels need one shuffle of
hashes by blocks of 3^7 rows, so a large source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.llm.numbering import group_key, numbered
from eventlens.session import write_table

FAN, LEVELS = 3, 7
BLOCK = FAN**LEVELS  # leaves below the top of a block
PATH = "array<struct<before:string,after:string>>"


def row_hash(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's hash leads to along its path."""
    return F.aggregate(path, leaf, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path in one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``path``, the siblings up to the top of each block, and turn ``hash`` of a block's first row into that top."""
    blocks = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = blocks.rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))
    for level in range(LEVELS):
        step = FAN**level
        rows = rows.select("*", F.lag("hash", 2 * step).over(blocks).alias("b2"), F.lag("hash", step).over(blocks).alias("b1"),
                           F.lead("hash", step).over(blocks).alias("a1"), F.lead("hash", 2 * step).over(blocks).alias("a2"))
        slot, none = F.floor(F.col("pos") / step) % FAN, F.lit("")
        before = F.when(slot == 2, F.concat("b2", "b1")).when(slot == 1, F.col("b1")).otherwise(none)
        after = (F.when(slot == 0, F.concat(F.coalesce("a1", none), F.coalesce("a2", none)))
                 .when(slot == 1, F.coalesce("a1", none)).otherwise(none))
        several = F.col("n") > step  # nodes are left to be hashed on this level
        rows = rows.select(*(c for c in rows.columns if c not in ("b1", "b2", "a1", "a2")),
                           F.when(several & (F.col("pos") % step == 0), F.struct(before.alias("before"), after.alias("after"))).alias("beside"))
        parent = F.sha2(F.concat("hash", "beside.after"), 256)
        rows = rows.withColumn("hash", F.when(~several, F.col("hash")).when(F.col("pos") % (FAN * step) == 0, parent))
        # The latest node in the block is the one above this row.
        rows = rows.withColumn(f"level{level}", F.last("beside", ignorenulls=True).over(so_far)).drop("beside")
    levels = [f"level{k}" for k in range(LEVELS)]
    return rows.withColumn("path", F.filter(F.array(*levels), lambda x: x.isNotNull()).cast(PATH)).drop(*levels)


def _with_paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path``, ``root`` and ``subroot`` to nodes (tree, pos, n, hash); ``above`` gives those of each tree's top."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.drop("path").join(above(nodes.select("tree", "hash")), "tree")
    climbed = _climb(nodes)
    tops = write_table(climbed.where(F.col("pos") % BLOCK == 0).select(
        "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), "hash"), "tops")
    higher = _with_paths(tops, above).select("tree", F.col("pos").alias("block"), F.col("path").alias("higher"), "root", "subroot")
    return climbed.join(higher, ["tree", "block"]).withColumn("path", F.concat("path", "higher")).drop("higher", "block")


def _root(top: DataFrame) -> DataFrame:
    return top.select("tree", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"), F.col("hash").alias("subroot"))


def _over_sources(tops: DataFrame) -> DataFrame:
    """The path and root above each source's top, from a tree over all sources."""
    ordered = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("hash").alias("own"), "hash"), "tree", ["source"])
    return _with_paths(ordered, _root).select(F.col("source").alias("tree"), "path", "root", F.col("own").alias("subroot"))


def manifest(rows: DataFrame, leaf: Column, source_col: str = "source", id_col: str = "doc_id", keep: list[str] = ()) -> DataFrame:
    """The place of every row in the hash tree of its dataset.

    ``leaf`` is the hash of a row (``row_hash``). Returns a row for each one of
    ``rows``: (id_col, source_col, *keep, leaf, subroot, root, path), with the
    top of its source's tree as ``subroot``. ``fold`` leads a leaf along its
    path to the root.

    Rows of a source are ordered by id and sources by name, null first. A null
    source is a source of its own. Rows that share an id are ordered by their
    hash, so the root does not depend on how rows are stored. A dataset of one
    row has its leaf as root, and an empty one gives no rows.
    """
    own = [id_col, source_col, *keep]
    leaves = rows.select(group_key(source_col).alias("tree"), F.struct(*own).alias("own"), F.col(id_col).alias("id"), leaf.alias("leaf"))
    nodes = numbered(leaves, "tree", ["id", "leaf"]).withColumn("hash", F.col("leaf"))
    return _with_paths(nodes, _over_sources).select("own.*", "leaf", "subroot", "root", "path")
