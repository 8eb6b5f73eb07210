"""Building small export-line tables for tests.

The events below are made up for the tests: user ids, times and property
values are invented, and some lines are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json

EPOCH = dt.datetime(1970, 1, 1)


def unix(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds())


def line(event, distinct_id, t: dt.datetime | None, insert_id=None, **props) -> str:
    p = {}
    if distinct_id is not None:
        p["distinct_id"] = distinct_id
    if t is not None:
        p["time"] = unix(t)
    if insert_id is not None:
        p["$insert_id"] = insert_id
    p.update(props)
    return json.dumps({"event": event, "properties": p})


def lines_df(spark, texts: list[str], file: str = "export/2025-03-01/batch-000.jsonl.gz"):
    """``file, line_no, line`` rows, one per text (1-based line numbers)."""
    rows = [(file, i + 1, s) for i, s in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def events_of(spark, evs):
    """Parsed events from ``(event, user, time, insert_id)`` tuples, one line each."""
    from eventlens.sources.export_lines import analysis_events

    return analysis_events(lines_df(spark, [line(e, u, t, i) for e, u, t, i in evs]))
