"""Repairing conversations with the fewest and cheapest edits.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing at all. Turns without text and repeated ones
have to go. Otherwise a turn is kept, deleted or given another role, and turns
without text may be added.

The edits are found by a weighted interval parse. The repair grammar is in
Chomsky normal form: a symbol (p, q) stands for turns that may follow a turn of
role p and end with role q, and its rules are (p, q) -> (p, r) (r, q). Each span
of turns has a cell with the lowest (cost, audit) of every symbol, closed under
insertions. Cells of neighbouring spans are combined bottom-up by length. As
symbols name all that a span's surroundings need to know, one split of each
span gives its best parse, so long conversations are cut into blocks that are
parsed in different tasks.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.numbering import group_key, numbered
from eventlens.session import write_table

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
COSTS = {KEEP: 0, DELETE: 4, REROLE: 3, INSERT: 3}
TRUNCATED = 3  # for a turn that stays without its end
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials of the roles that may follow
NAMES = {"u": "user", "a": "assistant"}  # roles that edits may give
BLOCK = 1024  # turns, or blocks of them, that are parsed in one piece

Cell = dict[tuple[str, str], tuple[int, str]]


def _cheapest(options) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return _cheapest(((p, q), (c + d, a + b)) for (p, r), (c, a) in left.items() for (s, q), (d, b) in right.items() if r == s)


def _insertions() -> Cell:
    """The cell of an empty span: nothing, or the turns that lead from one role to another."""
    none = {(p, p): (0, "") for p in FOLLOWS}
    one = none | {(p, q): (COSTS[INSERT], INSERT) for p in FOLLOWS for q in FOLLOWS[p] if q in NAMES}
    return combine(one, one)  # a third insertion would lead back to an earlier role


@lru_cache(maxsize=None)
def turn_cell(code: str) -> Cell:
    """The cell of one turn. The code is its role's initial, in upper case if truncated, or x if it has to go."""
    edits = [((p, p), (COSTS[DELETE], DELETE)) for p in FOLLOWS]
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        for p in FOLLOWS:
            edits += [((p, q), (COSTS[KEEP] + extra, KEEP)) for q in FOLLOWS[p] if q == code.lower()]
            edits += [((p, q), (COSTS[REROLE] + extra, REROLE)) for q in FOLLOWS[p] if q in NAMES]
    return combine(combine(_insertions(), _cheapest(edits)), _insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, by spans of doubling length."""
    while len(cells) > 1:
        cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


def symbols(cells: list[Cell], whole: tuple[str, str]) -> list[tuple[str, str]]:
    """The symbol of each part in the best parse of the whole."""
    if len(cells) == 1:
        return [whole]
    half = len(cells) // 2
    left, right = parse(cells[:half]), parse(cells[half:])
    (p, q), none = whole, (1 << 62, "")
    add = lambda r: tuple(x + y for x, y in zip(left.get((p, r), none), right.get((r, q), none)))
    r = min(FOLLOWS, key=add)
    return symbols(cells[:half], (p, r)) + symbols(cells[half:], (r, q))


def edits(codes: str, whole: tuple[str, str]) -> list[tuple[int, str, str | None]]:
    """(turn, edit, new role) for each edit of a block. An inserted turn has the number of the turn that it stands before."""
    out, at, role = [], 0, whole[0]
    for edit in parse([turn_cell(c) for c in codes])[whole][1]:
        if edit == KEEP:
            role = codes[at].lower()
        elif edit != DELETE:
            role = "a" if role == "u" else "u"
        out.append((at, edit, NAMES[role] if edit in (REROLE, INSERT) else None))
        at += edit != INSERT
    return out


CELLS = "cells array<struct<start:string,end:string,cost:long,audit:string>>"


def _listed(cell: Cell) -> list[dict]:
    return [{"start": p, "end": q, "cost": c, "audit": a} for (p, q), (c, a) in cell.items()]


def _cell(listed: list[dict]) -> Cell:
    return {(x["start"], x["end"]): (x["cost"], x["audit"]) for x in listed}


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function from one row, as a dict, to any number of rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist([out for row in batch.slice(k, 256).to_pylist() for out in function(row)], arrow)

    return df.mapInArrow(run, schema)


def _best(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cost and audit of each conversation, and the symbol of each of its blocks (talk, block, cells)."""
    whole = lambda cell: min((cell[s], s) for s in (("", ""), ("", "a")) if s in cell)
    if (blocks.agg(F.max("block")).first()[0] or 0) == 0:
        def top(row):
            (cost, audit), symbol = whole(_cell(row["cells"]))
            yield {"talk": row["talk"], "cost": cost, "audit": audit, "block": 0, "start": symbol[0], "end": symbol[1]}

        tops = _map_rows(blocks, top, "talk string, cost long, audit string, block long, start string, end string")
        return tops.select("talk", "cost", "audit"), tops.select("talk", "block", "start", "end")

    groups = write_table(blocks.groupBy("talk", F.floor(F.col("block") / BLOCK).alias("above")).agg(
        F.sort_array(F.collect_list(F.struct("block", "cells"))).alias("parts")), "spans")
    inner = lambda row: [_cell(p["cells"]) for p in row["parts"]]
    merged = _map_rows(groups, lambda row: [{"talk": row["talk"], "block": row["above"], "cells": _listed(parse(inner(row)))}],
                       "talk string, block long, " + CELLS)
    result, higher = _best(write_table(merged, "merged"))

    def down(row):
        for part, (p, q) in zip(row["parts"], symbols(inner(row), (row["start"], row["end"]))):
            yield {"talk": row["talk"], "block": part["block"], "start": p, "end": q}

    placed = groups.join(higher.withColumnRenamed("block", "above"), ["talk", "above"])
    return result, _map_rows(placed, down, "talk string, block long, start string, end string")


class Repair(NamedTuple):
    turns: DataFrame
    report: DataFrame


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the cheapest edits that make each conversation well-formed.

    Turns are taken in the order of their number, null first; turns that share
    a number are ordered by role and text. Null roles and texts count as a
    blank. Of equally cheap edits those are taken whose letters come first in
    the alphabet. Each turn counts for its first fault only: blank, duplicate
    (role and text were seen earlier) or truncated (no . ! or ? at its end).

    ``turns`` are the repaired ones: (conv_col, place, role, text, edit), in the
    order of ``place``. ``report`` has a row for each conversation: (conv_col,
    gaps in the turn numbers, blank, duplicate, truncated, illegal neighbours,
    cost, audit), the audit being the letters of all edits. Other columns are
    left out. Turns with a null conversation id are one conversation. An empty
    table gives no rows.
    """
    blank = F.lit(" ")
    text, role = F.coalesce(F.col(text_col).cast("string"), blank), F.coalesce(F.col(role_col).cast("string"), blank)
    rows = numbered(turns.select(group_key(conv_col).alias("talk"), F.col(conv_col).alias("id"), F.col(turn_col).alias("turn"),
                                 role.alias("role"), text.alias("text")), "talk", ["turn", "role", "text"])
    end = F.substring(F.regexp_replace("text", r"[\x20\t-\r]+\z", ""), -1, 1)
    seen = rows.withColumn("digest", F.sha2("text", 256)).groupBy("talk", "role", "digest").agg(F.min("pos").alias("pos"))
    facts = rows.select("talk", "id", "pos", "turn", F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), blank).alias("initial"), end.alias("last"))
    facts = facts.join(seen.select("talk", "pos", F.lit(True).alias("first")), ["talk", "pos"], "left").select(
        "talk", "id", "pos", "turn", "initial",
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").alias("fault"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "x").otherwise(known)

    count = lambda fault: F.sum(F.when(F.col("fault") == fault, 1).otherwise(0)).alias(fault)
    blocks = facts.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("talk", "block").agg(
        F.first("id").alias("id"), count("blank"), count("duplicate"), count("truncated"),
        F.sort_array(F.collect_list(F.struct("pos", "initial", code.alias("code")))).alias("turns"))
    joined = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "")
    blocks = write_table(blocks.select("talk", "block", "id", "blank", "duplicate", "truncated", joined("initial").alias("initials"),
                                       joined("code").alias("codes")), "blocks")

    cells = _map_rows(blocks.select("talk", "block", "codes"), lambda row: [
        {"talk": row["talk"], "block": row["block"], "cells": _listed(parse([turn_cell(c) for c in row["codes"]]))}],
        "talk string, block long, " + CELLS)
    best, placed = _best(write_table(cells, "cells"))

    before = F.lag(F.substring("initials", -1, 1), 1, "").over(Window.partitionBy("talk").orderBy("block"))
    pairs = blocks.withColumn("initials", F.concat(before, "initials")).withColumn(
        "illegal", F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)")))
    sums = [F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    numbers = rows.groupBy("talk", "turn").agg(F.lit(1).alias("one")).groupBy("talk").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = pairs.groupBy("talk").agg(F.first("id").alias(conv_col), *sums).join(numbers, "talk").join(best, "talk").select(
        conv_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def changes(row):
        for k, (at, edit, role) in enumerate(edits(row["codes"], (row["start"], row["end"]))):
            if edit != DELETE:
                yield {"talk": row["talk"], "id": row["id"], "at": None if edit == INSERT else at, "k": k, "block": row["block"],
                       "edit": edit, "new": role}

    kind = turns.schema[conv_col].dataType.simpleString()
    made = _map_rows(blocks.select("talk", "block", "id", "codes").join(placed, ["talk", "block"]), changes,
                     f"talk string, id {kind}, at long, k long, block long, edit string, new string").withColumn("pos", F.col("block") * BLOCK + F.col("at"))
    stay = made.where("pos is not null").join(rows.select("talk", "pos", "role", "text"), ["talk", "pos"])
    added = made.where("pos is null").withColumns({"role": F.col("new"), "text": F.lit("")})
    repaired = stay.unionByName(added).select(
        F.col("id").alias(conv_col), F.struct("block", "k").alias("place"), F.coalesce("new", "role").alias("role"), "text", "edit")
    return Repair(repaired, report)


def digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation's turns, written as ``role:text`` in lines.

    Turns stream through the hash in order, so a long conversation takes no
    more memory than a short one.
    """
    rows = repaired.select(group_key(conv_col).alias("talk"), "place", F.concat_ws(":", "role", "text").alias("line"))

    def run(batches):
        talk, digest = None, None
        for batch in batches:
            done = []
            for t, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if t != talk:
                    if digest:
                        done.append((talk, digest.hexdigest()))
                    talk, digest = t, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["talk", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([talk]), pa.array([digest.hexdigest()])], ["talk", "sha256"])

    return rows.repartition("talk").sortWithinPartitions("talk", "place").select("talk", "line").mapInArrow(run, "talk string, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The report on each of ``conversations``, with the digest of its repaired text. Those without turns need no repair."""
    mended = repair(turns, conv_col)
    found = mended.report.withColumn("talk", group_key(conv_col)).drop(conv_col)
    rows = conversations.select(conv_col).distinct().withColumn("talk", group_key(conv_col))
    rows = rows.join(found, "talk", "left").join(digests(mended.turns, conv_col), "talk", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select(conv_col, *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
