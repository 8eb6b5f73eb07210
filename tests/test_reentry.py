"""Best attempts per window against a loop over each user's events."""

from __future__ import annotations

import datetime as dt
import random

from lines import events_of

from eventlens.functions.calendar import DateRange
from eventlens.operators.reentry import best_attempt_counts

STEPS, START = ["A", "B", "C"], dt.datetime(2025, 3, 1)
WINDOW = dt.timedelta(days=2)


def _loop(events) -> list[int]:
    """Attempts per step from (event, user, time, insert id) rows."""
    reached, users = [0] * len(STEPS), {}
    for name, user, at, key in events:
        users.setdefault(user, []).append((at, key, name))
    for rows in users.values():
        rows.sort()
        entries = []
        for i, (at, _, name) in enumerate(rows):
            if name == STEPS[0]:
                depth, step = 1, 1
                for later, _, other in rows[i + 1 :]:
                    if step < len(STEPS) and other == STEPS[step] and later <= at + WINDOW:
                        step, depth = step + 1, depth + 1
                entries.append((at, depth))
        while entries:
            end = entries[0][0] + WINDOW
            best = max((e for e in entries if e[0] <= end), key=lambda e: (e[1], -entries.index(e)))
            for k in range(best[1]):
                reached[k] += 1
            entries = [e for e in entries if e[0] > best[0] + WINDOW]
    return reached


def test_best_attempts_equal_a_loop(spark):
    # Made-up events; one user has most of them, and many share a time.
    rng = random.Random(12)
    users = ["busy"] * 500 + [f"u{i}" for i in range(60) for _ in range(8)]
    rows = [(rng.choice("AAAABBC"), u, START + dt.timedelta(hours=rng.randrange(24 * 25), seconds=rng.choice([0, 0, 1])), f"{i:032x}")
            for i, u in enumerate(users)]
    got = best_attempt_counts(events_of(spark, rows), DateRange(START.date(), dt.date(2025, 4, 30)), STEPS, 2).orderBy("step").collect()
    assert [(r.step, r.event, r.attempts) for r in got] == list(zip([1, 2, 3], STEPS, _loop(rows)))
