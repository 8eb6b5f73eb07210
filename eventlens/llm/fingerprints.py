"""Document fingerprints from closed syncmers.

A window of words is an anchor if, of the shorter runs inside it, the one
with the smallest hash lies at the window's start or end. That depends on the
window alone, so texts that share a passage share its anchors wherever the
passage stands, and an edit changes only the anchors it touches. A fingerprint
has every anchor of its text, so long texts show short shared passages too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.llm.keys import row_key
from eventlens.session import write_table

WINDOW_WORDS, INNER_WORDS = 6, 2
INNER = WINDOW_WORDS - INNER_WORDS + 1  # runs inside a window


def _with_runs(rows: DataFrame, text: Column) -> DataFrame:
    """Add the words of a text and the hash of each two neighbouring ones."""
    rows = rows.withColumn("__words", F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\t-\r]+"), ""))
    rows = rows.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    return rows.withColumn("__runs", F.transform("__hashes", lambda h, i: F.xxhash64(h, F.get("__hashes", i + 1))))


def _anchor(first: Column, i: Column) -> Column:
    """The hash of the window at word ``i``, null if it is no anchor. Most windows fail at the first comparisons."""
    run = [first, *(F.get(F.col("__runs"), i + k) for k in range(1, INNER))]
    at_start = at_end = F.lit(True)
    for k in range(1, INNER):
        at_start, at_end = at_start & (run[0] <= run[k]), at_end & (run[-1] <= run[-1 - k])
    closed = (i <= F.size("__words") - WINDOW_WORDS) & (at_start | at_end)
    return F.when(closed, F.shiftright(F.xxhash64(run[0], run[INNER // 2], run[-1]), 32).cast("int"))


def _whole() -> Column:
    return F.shiftright(F.xxhash64(F.array_join("__words", " ")), 32).cast("int")


def with_anchors(rows: DataFrame, text: Column, name: str = "anchors") -> DataFrame:
    """Add an array of (anchor, at): the 32-bit hash of each anchor and its first word's place in the text.

    A text too short for an anchor has one for all of its words. Null texts
    and texts without words have none.
    """
    found = F.transform("__runs", lambda r, i: F.struct(_anchor(r, i).alias("anchor"), i.alias("at")))
    rows = _with_runs(rows, text).withColumn(name, F.filter(found, lambda a: a["anchor"].isNotNull()))
    whole = F.array(F.struct(_whole().alias("anchor"), F.lit(0).alias("at")))
    return rows.withColumn(name, F.when((F.size(name) == 0) & (F.size("__words") > 0), whole).otherwise(F.col(name))).drop(
        "__words", "__hashes", "__runs")


def as_text(anchors: Column) -> Column:
    """Sixteen hexadecimal digits for each anchor: eight of its hash and eight of its place."""
    digits = lambda n: F.lpad(F.hex(n.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.array_join(F.transform(anchors, lambda a: F.concat(digits(a["anchor"]), digits(a["at"]))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of common ones among the different anchor hashes of two texts. Two texts without words are alike."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.lit(1), every))


def next_rows(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of ``columns`` of the row before it in ``order``; the first one gets the last.

    Rows are sorted into ranges; only the last row of each range meets the others' in one task.
    """
    ranged = write_table(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    own = F.struct(*columns)
    ends = ranged.groupBy("part").agg(F.max(F.struct(F.struct(*order).alias("o"), own.alias("own"))).alias("end"))
    before = F.lag("end.own").over(Window.orderBy("part"))
    last = F.max(F.struct("part", "end")).over(Window.partitionBy())
    ends = ends.select("part", F.coalesce(before, last["end"]["own"]).alias("before"))
    inside = F.lag(own).over(Window.partitionBy("part").orderBy(*order))
    return ranged.withColumn("inside", inside).join(ends, "part").withColumn(
        "next", F.coalesce("inside", "before")).drop("part", "inside", "before")


def edited_comparison(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare each text with an edited copy whose last third gives way to the start of the next document.

    The next document is that with the next smaller id; the smallest id is
    followed by the largest. Returns (doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next) for each row.
    Null texts count as empty. Rows that repeat both id and text are one
    document in the order and all return its result; rows that share only the
    id follow one another by a hash of their text.
    """
    keys = ["text_key", "id_key"]
    rows = docs.select(*row_key(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    listed = docs.select(F.col(id_col).alias("doc_id"), *row_key(id_col, text_col),
                         F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars")).dropDuplicates(keys)
    ordered = write_table(next_rows(listed, ["doc_id", "text_key"], keys).select(
        "doc_id", *keys, "n_chars", F.col("next.text_key").alias("next_text"), F.col("next.id_key").alias("next_id")), "order")

    # Both joins below read the texts from one shuffle, as they take the same columns.
    follows = ordered.select(F.col("next_text").alias("text_key"), F.col("next_id").alias("id_key"), F.struct(*keys).alias("of"),
                             F.floor(F.col("n_chars") / 3).cast("int").alias("size"))
    ends = with_anchors(rows.join(follows, keys), F.col("text"), "next_print").select(
        "of.*", F.struct(F.substring(F.col("text"), F.lit(1), F.col("size")).alias("end"),
                  F.array_distinct("next_print.anchor").alias("next_print")).alias("next"))
    ends = ends.groupBy(*keys).agg(F.first("next").alias("next"))
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars") - F.floor(F.col("n_chars") / 3).cast("int"))
    edited = rows.join(ordered, keys).join(ends, keys).select(
        "doc_id", "n_chars", "text", F.concat(kept, "next.end").alias("edited"), "next.next_print")
    edited = with_anchors(with_anchors(edited, F.col("text"), "print"), F.col("edited"), "edited_print")
    return edited.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print.anchor"), F.col("edited_print.anchor")).alias("near_edited"),
        likeness(F.col("print.anchor"), F.col("next_print")).alias("near_next"))
