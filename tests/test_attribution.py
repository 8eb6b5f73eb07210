"""Attribution against a loop over each conversion's touches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from lines import line, lines_df

from eventlens.operators.attribution import POSITION_WEIGHTS, attribution
from eventlens.sources.export_lines import analysis_events

START = dt.datetime(2025, 3, 1)


def _loop(rows) -> dict:
    """{(model, source): credit} of (event, user, time, insert id, source) rows."""
    credit = defaultdict(float)
    for name, user, at, _, _ in rows:
        if name != "Purchase":
            continue
        touches = sorted((t, i, s) for _, u, t, i, s in rows if u == user and s and at - dt.timedelta(days=30) <= t < at)
        decayed = [0.5 ** ((at - t) / dt.timedelta(days=7)) for t, _, _ in touches]
        n = len(touches)
        for k, (_, _, source) in enumerate(touches):
            shares = {"first": k == 0, "last": k == n - 1, "linear": 1 / n, "participation": 1, "time_decay": decayed[k] / sum(decayed)}
            for model, (a, b, c) in POSITION_WEIGHTS.items():
                own = a if k == 0 else c if k == n - 1 else b / (n - 2)
                shares[model] = 1 if n == 1 else own / (a + c) if n == 2 else own
            for model, share in shares.items():
                credit[model, source] += share
    return dict(credit)


def test_credit_equals_a_loop(spark):
    # Made-up events. One user has most of them; touches and purchases share times and lie exactly 30 days apart.
    rng = random.Random(6)
    users = ["busy"] * 300 + [f"u{i}" for i in range(60) for _ in range(6)]
    rows = [(rng.choice(["Purchase", "Page View", "Search"]), u, START + dt.timedelta(days=rng.randrange(90), hours=rng.choice([0, 0, 5])), f"{i:032x}",
             rng.choice([None, "ads", "mail", "search"])) for i, u in enumerate(users)]
    texts = [line(e, u, t, i, **({"utm_source": s} if s else {})) for e, u, t, i, s in rows]
    got = {(r.model, r.source): r.credit for r in attribution(analysis_events(lines_df(spark, texts))).collect()}
    assert got == pytest.approx(_loop(rows), rel=1e-9)
