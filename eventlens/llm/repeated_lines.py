"""Deleting repeated runs of lines, however they are cut into documents.

Each document is a sequence of line ids. Prefix doubling names the runs of 1,
2, 4, ... lines from every position, and two overlapping names identify a run
of any length, so equal runs have equal names wherever they stand. These names
are the ranks of the suffix array: suffixes are sorted by the name of their
shortest run of sufficient length, then by place. Neighbours with that run as
common prefix form an interval, whose first suffix keeps the run; later copies
are deleted. Overlapping runs add up to the longest repeated ones.

The array is sorted in slices of documents, so that copies of a very common
line are spread over many tasks. Only the first suffix of each interval in a
slice then meets those of other slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.llm.keys import row_key
from eventlens.llm.spans import let

LEAST_CHARS = 20  # of a run; shorter ones recur by chance
SLICES = 1024  # of documents; at most as many suffixes with the same name meet in one task
LEVELS = 5  # a run of that size has fewer than 2^5 lines, as each has a character


def _with_runs(rows: DataFrame, lines: Column) -> DataFrame:
    """Add ``runs``: for each line, the name and length of the shortest sufficient run that starts there.

    ``lines`` is an array of (at, id, size); the name is null where the
    document ends before the run is long enough.
    """
    rows = rows.withColumn("id0", F.transform(lines, lambda x: x["id"])).withColumn("size0", F.transform(lines, lambda x: x["size"]))
    for k in range(LEVELS - 1):
        ids, sizes = F.col(f"id{k}"), F.col(f"size{k}")
        rows = rows.withColumn(f"id{k + 1}", F.transform(ids, lambda x, i: F.xxhash64(x, F.get(ids, i + (1 << k)))))
        rows = rows.withColumn(f"size{k + 1}", F.transform(sizes, lambda x, i: x + F.coalesce(F.get(sizes, i + (1 << k)), F.lit(0))))
    rows = rows.withColumn("step", F.transform("size0", lambda x: F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"))))
    for k in reversed(range(LEVELS)):  # the most lines that are still too short
        def longer(s, i):
            size = s["size"] + F.get(F.col(f"size{k}"), i + s["n"])
            return F.when(size < LEAST_CHARS, F.struct((s["n"] + (1 << k)).alias("n"), size.alias("size"))).otherwise(s)
        rows = rows.withColumn("step", F.transform("step", longer))

    def run(s, i):
        n = s["n"] + 1
        name = F.when(n == 1, F.get(F.col("id0"), i))
        for k in range(1, LEVELS):
            ids = F.col(f"id{k}")
            name = name.when(n < 1 << (k + 1), F.xxhash64(n, F.get(ids, i), F.get(ids, i + n - (1 << k))))
        return F.struct(F.when(i + n <= F.size("size0"), name).alias("name"), n.alias("n"))

    return rows.withColumn("runs", F.transform("step", run)).drop(
        "step", *(f"{c}{k}" for k in range(LEVELS) for c in ("id", "size")))


def _later_copies(suffixes: DataFrame) -> DataFrame:
    """Suffixes that share their name with one at an earlier place. Rows that share name and place count as one."""
    def neighbours(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumn("before", F.lag("place").over(Window.partitionBy(*keys).orderBy("place")))

    in_slices = neighbours(suffixes, "name", "slice")
    heads = neighbours(in_slices.where("before is null").drop("before"), "name")
    return in_slices.where("place > before").unionByName(heads.where("place > before"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text_key, id_key, lines): which lines of each document are later copies, by index from 0."""
    at_line = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(x).alias("id"), F.length(F.regexp_replace(x, r"^\s+|\s+$", "")).alias("size")))
    rows = docs.where(F.col(text_col).isNotNull()).select(
        *row_key(id_col, text_col), F.col(id_col).alias("order"), F.filter(at_line, lambda x: x["size"] > 0).alias("lines"))
    rows = _with_runs(rows, F.col("lines")).withColumnRenamed("runs", "ahead")
    rows = _with_runs(rows, F.reverse("lines")).withColumnRenamed("runs", "back")

    ahead = F.transform("ahead", lambda r, i: F.struct(r["name"].alias("name"), i.alias("at"), r["n"].alias("n")))
    back = F.transform("back", lambda r, i: F.struct(
        F.xxhash64(F.lit("back"), r["name"]).alias("name"), (F.size("lines") - i - r["n"]).alias("at"), r["n"].alias("n")))
    back = F.filter(back, lambda r: r["n"] > 1)  # a run of one line is the same either way
    wanted = F.filter(F.concat(ahead, back), lambda r: r["name"].isNotNull() & (r["at"] >= 0))
    line_at = F.transform("lines", lambda x: x["at"])
    covered = let(line_at, lambda at: F.transform(wanted, lambda r: F.struct(
        r["name"].alias("name"), F.slice(at, r["at"] + 1, r["n"]).alias("covers"))))
    suffixes = rows.select("text_key", "id_key", "order", F.explode(covered).alias("r")).select(
        F.col("r.name").alias("name"), F.pmod(F.xxhash64("text_key", "id_key"), F.lit(SLICES)).alias("slice"),
        F.struct("order", "id_key", "text_key", F.col("r.covers")[0].alias("at")).alias("place"), F.col("r.covers").alias("covers"))
    later = _later_copies(suffixes).select("place.text_key", "place.id_key", "covers")
    return later.groupBy("text_key", "id_key").agg(F.array_distinct(F.flatten(F.collect_list("covers"))).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text.

    A run counts from 20 characters on, blank space around lines aside. Its
    first copy, by id and position, stays; of every text at least one copy of
    each line remains somewhere. Shorter runs and blank lines stay as they
    are. Null and empty texts come back unchanged, other columns too. Rows
    that repeat both id and text count as one document and all come back
    alike. ``removed`` names a column for the number of deleted lines.
    """
    found = repeated_lines(docs, id_col, text_col).withColumnsRenamed({"text_key": "__text", "id_key": "__id", "lines": "__lines"})
    text_key, id_key = row_key(id_col, text_col)
    joined = docs.join(found, (text_key == F.col("__text")) & (id_key == F.col("__id")), "left")
    kept = let(F.split(text_col, "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__lines"), lambda i: F.get(lines, i)))
    out = joined.withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
    if removed:
        out = out.withColumn(removed, F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")))
    return out.drop("__text", "__id", "__lines")
