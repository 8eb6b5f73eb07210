"""Sessions, funnels, retention and flows against plain per-user Python models.

Each test builds a small random log (fixed seeds) with equal times, repeated
steps and gaps near the limits, then compares the Spark operator with a
direct loop over each user's sorted events.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from lines import events_of

from eventlens.functions.calendar import DateRange
from eventlens.operators import flows as fl
from eventlens.operators import funnels as fn
from eventlens.operators import retention as rt
from eventlens.operators.sessions import sessionize

START = dt.datetime(2025, 3, 1)
RNG = DateRange.of(dt.date(2025, 3, 1), dt.date(2025, 3, 31))
NOW = dt.datetime(2025, 3, 31, 23, 59, 59)
NAMES = ["A", "B", "C", "D"]


def random_log(seed: int, users: int = 12, per_user: int = 25):
    """Made-up events: (event, user, time, insert_id); some times repeat exactly."""
    r = random.Random(seed)
    out = []
    for u in range(users):
        t = START + dt.timedelta(hours=r.randint(0, 24 * 20))
        for k in range(per_user):
            step = r.choice([0, 0, 60, 1800, 1801, 3600, 86400, 5 * 86400])
            t = t + dt.timedelta(seconds=step)
            out.append((r.choice(NAMES), f"u{u}", t, f"{seed:02d}{u:03d}{k:03d}{r.randint(0, 9)}"))
    return out


def by_user(evs):
    d = defaultdict(list)
    for e, u, t, i in evs:
        d[u].append((t, i, e))
    for u in d:
        d[u].sort()
    return d


@pytest.mark.parametrize("seed", [1, 2])
def test_sessionize_matches_loop(spark, seed):
    evs = random_log(seed)
    got = {r.insert_id: (r.session_index, r.session_start, r.session_end)
           for r in sessionize(events_of(spark, evs)).collect()}
    want = {}
    for u, rows in by_user(evs).items():
        sessions, prev = [], None
        for t, i, _ in rows:
            if prev is None or (t - prev).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append((t, i))
            prev = t
        for n, s in enumerate(sessions, start=1):
            for t, i in s:
                want[i] = (n, s[0][0], s[-1][0])
    assert got == want


def ordered_model(evs, steps, window_days=14):
    counts = [0] * len(steps)
    for u, rows in by_user(evs).items():
        entry = next(((t, i) for t, i, e in rows if e == steps[0] and RNG.from_date <= t.date() <= RNG.to_date), None)
        if entry is None:
            continue
        counts[0] += 1
        cur, deadline = entry, entry[0] + dt.timedelta(days=window_days)
        for k, step in enumerate(steps[1:], start=1):
            nxt = next(((t, i) for t, i, e in rows if e == step and (t, i) > cur and t <= deadline), None)
            if nxt is None:
                break
            counts[k] += 1
            cur = nxt
    return counts


@pytest.mark.parametrize("seed,steps", [(3, ["A", "B", "C"]), (4, ["A", "A", "B"]), (5, ["B", "C", "B", "D"])])
def test_ordered_funnel_matches_loop(spark, seed, steps):
    evs = random_log(seed)
    rows = fn.ordered_funnel(events_of(spark, evs), RNG, steps, 14, "day").orderBy("step").collect()
    assert [r.users for r in rows] == ordered_model(evs, steps)
    # Invariants: ratio 1 at step 1, counts never rise.
    assert rows[0].step_conv_ratio == 1.0
    assert all(a.users >= b.users for a, b in zip(rows, rows[1:]))


def test_funnel_empty_entry_gives_zero_ratios(spark):
    evs = [("B", "u1", START, "i1"), ("C", "u1", START + dt.timedelta(hours=1), "i2")]
    rows = fn.ordered_funnel(events_of(spark, evs), RNG, ["A", "B"], 14, "day").orderBy("step").collect()
    assert [r.users for r in rows] == [0, 0]
    assert [r.overall_conv_ratio for r in rows] == [0.0, 0.0]


@pytest.mark.parametrize("seed", [6, 7])
def test_birth_retention_matches_loop(spark, seed):
    evs = random_log(seed, users=15)
    got = {(r.cohort, r.bucket): (r.cohort_size, r.users)
           for r in rt.birth_retention(events_of(spark, evs), RNG, "A", None, NOW, "day", "day").collect()}
    births = {}
    for u, rows in by_user(evs).items():
        b = next((t for t, i, e in rows if e == "A" and RNG.from_date <= t.date() <= RNG.to_date), None)
        if b is not None:
            births[u] = b
    sizes = Counter(b.date() for b in births.values())
    back = defaultdict(set)
    for u, b in births.items():
        for t, i, e in by_user(evs)[u]:
            if t > b:
                back[(b.date(), int((t - b).total_seconds() // 86400))].add(u)
    want = {}
    for c, n in sizes.items():
        last = int((NOW - dt.datetime(c.year, c.month, c.day)).total_seconds() // 86400)
        for k in range(0, last + 1):
            want[(c, k)] = (n, len(back.get((c, k), ())))
    assert got == want


@pytest.mark.parametrize("seed", [8, 9])
def test_flow_nodes_match_loop_and_conserve_traffic(spark, seed):
    evs = random_log(seed)
    j = fl.journeys(events_of(spark, evs), RNG, "B", forward=3, window=7)
    got = {(r.step, r.event): r.users for r in fl.nodes(j).collect()}
    want = Counter()
    for u, rows in by_user(evs).items():
        a = next(((t, i) for t, i, e in rows if e == "B" and RNG.from_date <= t.date() <= RNG.to_date), None)
        if a is None:
            continue
        want[(0, "B")] += 1
        after = [(t, i, e) for t, i, e in rows if (t, i) > a and t <= a[0] + dt.timedelta(days=7)][:3]
        for s, (_, _, e) in enumerate(after, start=1):
            want[(s, e)] += 1
    assert got == dict(want)
    per_step = Counter()
    for (s, _), n in got.items():
        per_step[s] += n
    assert all(per_step[s] >= per_step[s + 1] for s in range(0, 3))


@pytest.mark.parametrize("seed", [10, 11])
def test_total_counting_flow_matches_loop(spark, seed):
    evs = random_log(seed)
    j = fl.every_anchor_journeys(events_of(spark, evs), RNG, "B", forward=3, window=1)
    got = {(r.step, r.event): r.journeys for r in fl.journey_nodes(j).collect()}
    want = Counter()
    for u, rows in by_user(evs).items():
        for t, i, e in rows:
            if e != "B" or not (RNG.from_date <= t.date() <= RNG.to_date):
                continue
            want[(0, "B")] += 1
            after = [r for r in rows if (r[0], r[1]) > (t, i) and r[0] <= t + dt.timedelta(days=1)][:3]
            for s, (_, _, name) in enumerate(after, start=1):
                want[(s, name)] += 1
    assert got == dict(want)


def mixed_model(evs, blocks, window_days=14):
    n = sum(len(b) for b in blocks)
    counts = [0] * n
    for u, rows in by_user(evs).items():
        start = next(((t, i) for t, i, e in rows if e in blocks[0] and RNG.from_date <= t.date() <= RNG.to_date), None)
        if start is None:
            continue
        deadline = start[0] + dt.timedelta(days=window_days)
        pos, inclusive, done, steps = start, True, 0, 0
        for b in blocks:
            found = {}
            for t, i, e in rows:
                after = (t, i) >= pos if inclusive else (t, i) > pos
                if e in b and e not in found and after and t <= deadline:
                    found[e] = (t, i)
            steps = done + len(found)
            if len(found) < len(b):
                break
            pos, inclusive, done = max(found.values()), False, done + len(b)
        for k in range(steps):
            counts[k] += 1
    return counts


@pytest.mark.parametrize("seed,blocks", [(12, [["A", "B"], ["C"], ["D", "B"]]), (13, [["C"], ["A", "B", "D"]])])
def test_mixed_order_funnel_matches_loop(spark, seed, blocks):
    evs = random_log(seed)
    rows = fn.mixed_order_funnel(events_of(spark, evs), RNG, blocks, 14).orderBy("step").collect()
    assert [r.users for r in rows] == mixed_model(evs, blocks)
    assert all(a.users >= b.users for a, b in zip(rows, rows[1:]))
