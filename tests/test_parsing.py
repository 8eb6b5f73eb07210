"""Parsing raw export lines: which lines count, and deduplication by $insert_id."""

from __future__ import annotations

import datetime as dt

from lines import line, lines_df

from eventlens.sources.export_lines import analysis_events, ingest_events, rejected_lines

T = dt.datetime(2025, 3, 3, 12, 0, 0)


def _odd_lines():
    # Made-up lines for the test, including broken and duplicated ones.
    return [
        line("Page View", "u1", T, "a" * 32),                       # 1 kept
        line("Page View", "u1", T + dt.timedelta(seconds=1), "a" * 32),  # 2 retry: later time, dropped
        '{"event":"Search","propert',                                # 3 truncated
        "",                                                          # 4 empty
        "2025-03-03 12:00:00 INFO plain log text",                   # 5 not JSON
        '{"event":"Page View","event":"Search","properties":{"distinct_id":"u2","time":1741003200}}',  # 6 repeated key
        line("Search", None, T, "b" * 32),                           # 7 no distinct_id
        line("Search", "", T, "c" * 32),                             # 8 empty distinct_id
        line("Search", "u3", None, "d" * 32),                        # 9 no time
        line("Log In", "u4", T),                                     # 10 no insert id
        line("Log In", "u4", T),                                     # 11 same content, no insert id
        '{"event":"Purchase","properties":{"distinct_id":"u5","time":null,"$insert_id":"' + "e" * 32 + '"}}',  # 12
        '{"event":5,"properties":{"distinct_id":"u6","time":1741003200}}',  # 13 event not text
        line("purchase ", "u7", T, "f" * 32, price="n/a", cart=[]),  # 14 kept as sent
    ]


def test_analysis_events_keep_valid_lines_once(spark):
    ev = analysis_events(lines_df(spark, _odd_lines())).collect()
    by_user = sorted((r.distinct_id, r.event_name, r.event_time) for r in ev)
    assert by_user == [("u1", "Page View", T), ("u4", "Log In", T), ("u4", "Log In", T),
                       ("u7", "purchase ", T)]
    u1 = [r for r in ev if r.distinct_id == "u1"][0]
    assert u1.insert_id == "a" * 32
    # Lines without an id get distinct generated ids that never look like sent ones.
    gen = sorted(r.insert_id for r in ev if r.distinct_id == "u4")
    assert gen[0] != gen[1] and all(g.startswith("gen-") for g in gen)
    # Lifted keys leave the property bag; other keys stay.
    u7 = [r for r in ev if r.distinct_id == "u7"][0]
    assert set(u7.props) == {"price", "cart"}


def test_text_after_an_object_and_reasons_of_rejected_lines(spark):
    # Made-up lines, most of them broken on purpose.
    good, other = line("Search", "u1", T, "a" * 32), line("Search", "u2", T, "b" * 32)
    repeated = '{"event":"Search","event":"Search",\t"properties":{"distinct_id":"u","time":1,"q":"} {"}}'
    lines = {good + "][" + other: "not_json", good + "]": "not_json", good + "}": "not_json", good + "," + other: "not_json", good + " " + other: "not_json",
             repeated: "duplicate_key", "[" + repeated + "]": "duplicate_key", repeated + "x": "not_json", repeated.replace('"', "'"): "not_json",
             "[" + good + "]": "bad_shape", good: None, line("Purchase", "u3", T, "c" * 32, cart=[{"a": [{}]}]): None}
    found = {r.line: r.reason for r in rejected_lines(lines_df(spark, list(lines))).collect()}
    assert found == {text: reason for text, reason in lines.items() if reason}


def test_redelivered_line_keeps_earliest_file(spark):
    a = line("Page View", "u1", T, "a" * 32)
    df = lines_df(spark, [a], "export/2025-03-05/batch-001.jsonl.gz").unionByName(
        lines_df(spark, [a], "export/2025-03-03/batch-000.jsonl.gz"))
    rows = ingest_events(df).collect()
    assert len(rows) == 1
    assert rows[0].event_date == T.date()


def test_ingest_keeps_missing_ids_and_times_flagged(spark):
    rows = ingest_events(lines_df(spark, _odd_lines())).collect()
    by_id = {r.insert_id: r for r in rows}
    assert by_id["b" * 32].distinct_id == ""
    assert by_id["d" * 32].time_missing and by_id["d" * 32].event_time == dt.datetime(1970, 1, 1)
    assert by_id["e" * 32].time_missing
    assert not by_id["a" * 32].time_missing
    assert by_id["a" * 32].event_time == T
    # Kept: 1 (2 is its retry), 7, 8, 9, 10, 11, 12, 14.
    assert len(rows) == 8


def test_rejected_lines_carry_reasons(spark):
    rej = {r.line_no: r.reason for r in rejected_lines(lines_df(spark, _odd_lines())).collect()}
    assert rej == {3: "not_json", 4: "not_json", 5: "not_json", 6: "duplicate_key", 13: "bad_shape"}
