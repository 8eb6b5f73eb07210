"""Inputs and defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, as_date, as_datetime
from eventlens.functions.props import as_string, prop
from eventlens.sources.export_lines import GENERATED, analysis_events, analysis_rows, dedupe
from eventlens.sources.tables import read_lines

# The activity span of the export and the instant queries treat as "now".
SPAN = DateRange(dt.date(2025, 3, 1), dt.date(2025, 5, 31))
NOW = dt.datetime(2025, 5, 31, 23, 59, 59)


def date_range(from_date=None, to_date=None, default: DateRange = SPAN) -> DateRange:
    return DateRange.of(as_date(from_date) if from_date else default.from_date,
                        as_date(to_date) if to_date else default.to_date)


def now_of(now=None) -> dt.datetime:
    return as_datetime(now) if now else NOW


def events(spark: SparkSession, root: str, names=None, rng: DateRange | None = None) -> DataFrame:
    """Events that queries count, parsed from the raw export lines: all, or those of some names or of a range.

    A job that says here what it needs doesn't shuffle the rest.
    """
    tests = [] if names is None else [F.col("event_name").isin(*names)]
    if rng is not None:
        tests.append(rng.contains("event_time"))
    return analysis_events(read_lines(spark, root), reduce(and_, tests) if tests else None)


def placed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events without properties, with ``place``: a user's events in the order they were sent.

    Events that share a time go by insert id; those sent without one come
    last, as their lines stand in the export.
    """
    rows = dedupe(analysis_rows(read_lines(spark, root)), ["event_name", "distinct_id", "event_time", "file", "line_no"])
    unsent = F.col("insert_id").startswith(GENERATED)
    place = F.struct("event_time", unsent.alias("unsent"), F.when(~unsent, F.col("insert_id")).alias("id"), "file", "line_no")
    return rows.select("insert_id", "event_name", "distinct_id", "event_time", place.alias("place"))


def group_events(spark: SparkSession, root: str, group_prop: str = "company_id") -> DataFrame:
    """Events with a group, such as the user's company, in the place of the user.

    Funnels, retention and flows over them follow groups: whatever any member
    does counts for the group. Events without the property are left out.
    """
    return events(spark, root).withColumn("distinct_id", as_string(prop(group_prop))).where(F.col("distinct_id") != "")


# Reference SQL (DuckDB) for the events that queries count, written as a
# window over raw lines rather than an aggregate, to check the Spark jobs.
# A line counts when it is a JSON object without repeated keys at the top or
# inside properties, with a text event, a non-empty text distinct_id and a
# numeric time; rows sharing a $insert_id keep the earliest (time, file,
# line_no); lines without one each get an id hashed from file, line_no and line.
EVENTS_SQL = """
events AS (
  SELECT insert_id, event_name, distinct_id, event_time, props, file, line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY event_time, file, line_no) AS rn
    FROM (
      SELECT file, line_no,
             line ->> '$.event' AS event_name,
             line ->> '$.properties.distinct_id' AS distinct_id,
             make_timestamp(CAST(round(CAST(json_extract(line, '$.properties.time') AS DOUBLE) * 1000000)
                                 AS BIGINT)) AS event_time,
             coalesce(line ->> '$.properties."$insert_id"',
                      'gen-' || sha256(concat_ws(chr(10), file, CAST(line_no AS VARCHAR), line))) AS insert_id,
             json_extract(line, '$.properties') AS props
      FROM event_lines
      WHERE json_valid(line) AND json_type(line) = 'OBJECT'
        AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
        AND json_type(line, '$.event') = 'VARCHAR'
        AND json_type(line, '$.properties') = 'OBJECT'
        AND len(json_keys(line, '$.properties')) = len(list_distinct(json_keys(line, '$.properties')))
        AND json_type(line, '$.properties.distinct_id') = 'VARCHAR'
        AND line ->> '$.properties.distinct_id' <> ''
        AND json_type(line, '$.properties.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    ) raw
  ) ranked
  WHERE rn = 1
)"""


def with_events(body: str) -> str:
    """A full DuckDB statement: the ``events`` CTE, then ``body``.

    ``body`` may define further CTEs by starting with ``, name AS (...)``.
    """
    return "WITH " + EVENTS_SQL.strip() + "\n" + body.strip() + "\n"
