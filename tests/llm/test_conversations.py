"""Repairs of conversations against a plain search over all edits. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from eventlens.llm import conversations
from eventlens.llm.conversations import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS, NAMES = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}


def with_insertions(found):
    """Add turns to each open end as long as that makes anything cheaper. {last role: (cost, audit, lines)}"""
    changed = True
    while changed:
        changed = False
        for p, (cost, audit, lines) in list(found.items()):
            for q in FOLLOWS[p]:
                new = (cost + 3, audit + "I", [*lines, NAMES[q] + ":"]) if q in NAMES else None
                if new and (q not in found or new[:2] < found[q][:2]):
                    found[q], changed = new, True
    return found


def plain_report(turns):
    """The report on (turn, role, text) rows, turn by turn."""
    turns = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    faults, seen, found = [], set(), with_insertions({"": (0, "", [])})
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        after = {}

        def put(last, cost, letter, lines):
            if last not in after or (cost, letter) < after[last][:2]:
                after[last] = (cost, letter, lines)

        for p, (cost, audit, lines) in found.items():
            put(p, cost + 4, audit + "D", lines)
            if faults[-1] in ("", "truncated"):
                cost += 3 * (faults[-1] == "truncated")
                if role[:1] and role[0] in FOLLOWS[p]:
                    put(role[0], cost, audit + "K", [*lines, f"{role}:{text}"])
                for q in FOLLOWS[p]:
                    if q in NAMES:
                        put(q, cost + 3, audit + "R", [*lines, f"{NAMES[q]}:{text}"])
        found = with_insertions(after)
    cost, audit, lines = min(found[q] for q in ("", "a") if q in found)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def random_turns(rng, n):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "See (1).\t", None]
    return [(rng.choice([None, *range(n)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "User", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}" + rng.choice([".", ""])) for _ in range(n)]


@pytest.mark.parametrize("block", [1024, 4])  # with small blocks, long conversations are parsed in several levels
def test_reports_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    talks = {i: random_turns(rng, rng.randrange(1, 12)) for i in range(60)} | {100: random_turns(rng, 90), None: random_turns(rng, 5)}
    rows = spark.createDataFrame([(c, *t) for c, turns in talks.items() for t in turns], SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, rows).collect()}
    assert got == {c: plain_report(turns) for c, turns in talks.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hello."), (1, 4, "user", "Bye.")]
    turns = repair(spark.createDataFrame(rows, SCHEMA)).turns.orderBy("place").collect()
    assert [(r.role, r.text, r.edit) for r in turns] == [
        ("system", "Be kind.", "K"), ("user", "Hello?", "K"), ("assistant", "Hello.", "K"), ("user", "Bye.", "K"), ("assistant", "", "I")]


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    row = repair_report(none, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(none, none).collect() == [] and repair(none).turns.collect() == []


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hi!", "y")], SCHEMA + ", pos string")
    assert repair(rows.withColumnRenamed("pos", "talk")).report.first().audit == "KK"
    assert repair(rows).report.first().audit == "KK"
