"""Jobs driven by definitions: journeys within sessions, cohorts by aggregates, stored reports."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from lines import events_of, line, lines_df
from test_sequences import RNG, START, by_user, random_log

from eventlens.operators import cohorts as co
from eventlens.operators import flows as fl
from eventlens.plans import reports
from eventlens.sources.export_lines import analysis_events


def test_journeys_end_with_the_session(spark):
    # One made-up user is active every ten minutes for three days, so that their session never pauses.
    steady = [("ABCD"[k * k % 7 % 4], "steady", START + dt.timedelta(minutes=10 * k), f"s{k:04d}") for k in range(432)]
    evs = random_log(21) + steady
    sessions, users = Counter(), defaultdict(set)
    for user, rows in by_user(evs).items():
        cuts = [k for k in range(len(rows)) if k == 0 or (rows[k][0] - rows[k - 1][0]).total_seconds() > 1800]
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            first = next((k for k in range(a, b) if rows[k][2] == "C" and RNG.from_date <= rows[k][0].date() <= RNG.to_date), b)
            for step, (_, _, event) in enumerate(rows[first:min(b, first + 4)]):
                sessions[step, event] += 1
                users[step, event].add(user)
    got = fl.session_nodes(fl.session_journeys(events_of(spark, evs), RNG, "C")).collect()
    assert {(r.step, r.event): (r.sessions, r.users) for r in got} == {k: (n, len(users[k])) for k, n in sessions.items()}


# Made-up property values, some of them no numbers.
PRICES = {"u1": [10, "5", 5], "u2": [5, "5", None, True], "u3": ["x"], "u4": [100, 2.5, 3, 4], "u5": []}
AGGREGATES = {"total": sum, "average": mean, "min": min, "max": max, "median": median}


@pytest.fixture(scope="module")
def priced(spark):
    texts = [line("Buy", u, START, f"{u}-{k}", price=p) for u, prices in PRICES.items() for k, p in enumerate(prices)]
    return analysis_events(lines_df(spark, [*texts, line("Look", "u5", START, "u5")])).cache()


def _numbers(user):
    return [float(p) for p in PRICES[user] if p not in (None, "x") and p is not True]


@pytest.mark.parametrize("aggregate", AGGREGATES)
@pytest.mark.parametrize("op,test", [("at_least", lambda a, b: a >= b), ("less", lambda a, b: a < b)])
def test_aggregates_of_numbers(priced, aggregate, op, test):
    got = {r[0] for r in co.measured_members(co.Measured("Buy", aggregate, "price", op, 5), priced).collect()}
    value = {u: AGGREGATES[aggregate](_numbers(u)) if _numbers(u) or aggregate == "total" else None for u in PRICES}
    assert got == {u for u, v in value.items() if v is not None and test(v, 5)}


def test_nested_definitions_and_distinct_values(priced):
    def ids(definition):
        return {r[0] for r in co.measured_members(definition, priced).collect()}

    three = co.Measured("Buy", "unique", "price", "exactly", 3)  # 5 and "5" differ, null is no value
    big = co.Measured("Buy", "max", "price", "at_least", 50)
    assert ids(three) == {"u1", "u2"}
    assert ids(co.Measured("Buy", "unique", "price", "exactly", 0)) == {"u5"}
    assert ids(co.Any((three, big))) == {"u1", "u2", "u4"}
    assert ids(co.All((co.Not(three), co.Not(big)))) == {"u3", "u5"}
    assert ids(co.Measured("Buy", "total", "price", "at_least", 0, RNG.shifted(60))) == set(PRICES)


def test_stored_reports_keep_their_dates_unless_others_are_given(spark, small, tmp_path):
    stored = {"name": "searches", "measure": "events", "events": ["Search"], "from_date": "2025-03-03", "to_date": "2025-03-05"}
    (tmp_path / "reports.json").write_text(json.dumps(stored) + "\n")
    saved = reports.read_reports(spark, str(tmp_path / "reports.json"))
    as_stored = reports.rerun_saved_reports(spark, small, None, None, saved, str(tmp_path / "stored"))
    moved = reports.rerun_saved_reports(spark, small, "2025-04-01", "2025-04-02", saved, str(tmp_path / "moved"))
    assert sorted(r.item for r in as_stored.collect()) == ["2025-03-03", "2025-03-04", "2025-03-05"]
    assert sorted(r.item for r in moved.collect()) == ["2025-04-01", "2025-04-02"]
    assert reports.read_reports(spark, str(tmp_path / "reports.json")) == saved
    assert spark.read.parquet(str(tmp_path / "moved" / "searches")).count() == 2
