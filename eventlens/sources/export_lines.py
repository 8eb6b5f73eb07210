"""Parsing raw event export lines into events.

An export delivers one JSON document per line:
``{"event": NAME, "properties": {"distinct_id", "time", "$insert_id", ...}}``.
Lines can be truncated, empty, plain log text, carry a repeated key, or be
redelivered in later files. This module turns a DataFrame of
``(file, line_no, line)`` into

* ``parse_lines``: every line with its parse result and a reject reason;
* ``ingest_events``: the normalized table an ingestion job publishes
  (missing ids and times kept and flagged);
* ``analysis_events``: the events that queries count (text event, non-empty
  text ``distinct_id``, numeric ``time``), one per ``$insert_id``.

Deduplication groups by ``$insert_id`` and keeps the row with the smallest
``(event_time, file, line_no)`` as a minimum, so map-side partial
aggregation collapses repeats before the shuffle and a hot id never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.props import as_string, as_text, json_type

# Keys lifted out of the property bag into their own columns.
LIFTED_KEYS = ["distinct_id", "time", "$insert_id"]

# Reject reasons for lines that ingestion does not keep.
NOT_JSON = "not_json"
DUPLICATE_KEY = "duplicate_key"
BAD_SHAPE = "bad_shape"

EVENT_COLUMNS = ["insert_id", "event_name", "distinct_id", "event_time", "props"]


def _as_value() -> Column:
    return F.concat(F.lit('{"x":'), "line", F.lit("}"))


def _shapes(lines: DataFrame) -> DataFrame:
    """Each line as JSON: ``shape`` holds the event and the lifted keys, ``bag`` all properties as one VARIANT.

    ``single`` tells whether the line is one JSON value and nothing else. The
    line is parsed as the only element of an array, so text after the object
    is an error. A line that may close that array itself is parsed as the value
    of an object too, as no line can close both.
    """
    keys = ", ".join(f"`{k}`: variant" for k in LIFTED_KEYS)
    closes = F.col("line").contains("]") & F.col("line").rlike(r"\}\s*\]")
    parsed = lines.select("file", "line_no", "line", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))).alias("v"))
    shaped = parsed.select("*", F.try_variant_get("v", "$[0]", f"struct<event: variant, properties: struct<{keys}>>").alias("shape"))
    # Only a line that is no object needs a look at the whole value.
    some = F.col("shape").isNotNull() | F.try_variant_get("v", "$[0]", "variant").isNotNull()
    return shaped.select(
        "file", "line_no", "line", "shape", F.try_variant_get("v", "$[0].properties", "variant").alias("bag"),
        (some & F.try_variant_get("v", "$[1]", "variant").isNull()
         & (~closes | F.try_parse_json(_as_value()).isNotNull())).alias("single"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once and classify it.

    Returns ``file, line_no, line, event_name, bag, lifted, reason``: ``bag``
    is the properties object as one VARIANT, ``lifted`` a struct of its
    ``LIFTED_KEYS`` and ``reason`` is NULL for kept lines, else ``not_json``,
    ``duplicate_key`` or ``bad_shape``. Strict parsing rejects repeated keys
    at any depth; a reader that allows them but nothing else tells those apart
    from text that is not JSON.
    """
    shaped = _shapes(lines).select("file", "line_no", "line", as_string(F.col("shape.event")).alias("event_name"), "bag",
                                   F.col("shape.properties").alias("lifted"), "single")
    ok = F.col("event_name").isNotNull() & F.col("lifted").isNotNull() & F.col("single")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    written = (F.from_json(_as_value(), "x string", strict)["x"].isNotNull()
               & (F.size(F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<string>", strict)) == 1))
    reason = F.when(ok, F.lit(None)).when(F.col("single"), F.lit(BAD_SHAPE)).when(written, F.lit(DUPLICATE_KEY)).otherwise(F.lit(NOT_JSON))
    return shaped.select("file", "line_no", "line", *[F.when(ok, F.col(c)).alias(c) for c in ("event_name", "bag", "lifted")],
                         reason.alias("reason"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingestion rejects, with file, line_no, raw line and reason."""
    return materialize_row(parse_lines(lines)).where(F.col("reason").isNotNull()) \
        .select("file", "line_no", "line", "reason")


GENERATED = "gen-"


def generated_id() -> F.Column:
    # Lines without $insert_id get an id from their own content. Sent ids are
    # 32 hex digits; these are longer and prefixed, so they never collide.
    return F.concat(F.lit(GENERATED), F.sha2(F.concat_ws("\n", F.col("file"),
                                                      F.col("line_no").cast("string"),
                                                      F.col("line")), 256))


def strip_lifted(bag: F.Column) -> F.Column:
    """The properties of a VARIANT object, without the lifted keys, as ``MAP<STRING, VARIANT>``."""
    return F.map_filter(F.try_variant_get(bag, "$", "map<string,variant>"), lambda k, v: ~k.isin(*LIFTED_KEYS))


def dedupe(df: DataFrame, payload: list[str]) -> DataFrame:
    """One row per insert_id, the one with the earliest (event_time, file, line_no).

    Rows of lines without a sent id carry their generated id, unique per
    line, so they all stay. The place leads the picked row, so it is kept and
    sorted once. The property bag is picked by itself, so a query that reads no
    properties doesn't shuffle them.
    """
    place = ["event_time", "file", "line_no"]
    bags = [c for c in payload if c in ("bag", "props", "properties")]
    rest = [c for c in payload if c not in bags]
    row = F.struct(*place, *[c for c in rest if c not in place])
    return (df.groupBy("insert_id").agg(F.min(row).alias("r"), *[F.min_by(c, F.struct(*place)).alias(c) for c in bags])
            .select("insert_id", *["r." + c for c in rest], *bags))


def materialize_row(df: DataFrame) -> DataFrame:
    """Evaluate every column once before later filters run.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into it, which would parse each line again for every
    predicate. Passing the row through a one-element ``inline`` keeps
    filters above the point where the parsed columns are produced.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def time_value(t: F.Column) -> F.Column:
    return F.when(json_type(t) == "number",
                  F.timestamp_seconds(F.try_variant_get(t, "$", "decimal(24,6)")))


def _analysis_rows(lines: DataFrame) -> DataFrame:
    """Events before deduplication, with ``bag``, the whole properties object as one VARIANT."""
    lifted = F.col("shape.properties")
    read = F.struct("single", as_string(F.col("shape.event")).alias("event_name"), as_string(lifted["distinct_id"]).alias("distinct_id"),
                    time_value(lifted["time"]).alias("event_time"), as_text(lifted["$insert_id"]).alias("insert_id"))
    # The properties stay outside the row that is evaluated whole, so that queries without need of them don't build them.
    ev = _shapes(lines).select("file", "line_no", "line", "bag", F.inline(F.array(read))).where(
        F.col("single") & F.col("event_name").isNotNull() & (F.col("distinct_id") != "") & F.col("event_time").isNotNull())
    return ev.withColumn("insert_id", F.coalesce(F.col("insert_id"), generated_id())).drop("line", "single")


def analysis_rows(lines: DataFrame) -> DataFrame:
    """Events counted by queries before deduplication, with ``file`` and ``line_no``.

    Works on streaming input as well; lines without ``$insert_id`` carry
    their generated id.
    """
    return _analysis_rows(lines).withColumn("props", strip_lifted(F.col("bag"))).select(*EVENT_COLUMNS, "file", "line_no")


def analysis_events(lines: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Events counted by queries: ``insert_id, event_name, distinct_id, event_time, props``.

    Kept lines with a text ``distinct_id`` that is not empty and a numeric
    ``time``; one row per ``$insert_id``. ``props`` holds the remaining keys.
    They are sorted and shuffled as one VARIANT: in a map each value would
    carry the names of all keys.

    ``wanted``, a test of ``event_name``, ``distinct_id`` and ``event_time``,
    leaves out all other events. These still decide which row of an
    ``$insert_id`` is kept, but only their ids and places are sorted and shuffled.
    """
    rows = _analysis_rows(lines)
    if wanted is not None:
        rows = rows.select("insert_id", "event_time", "file", "line_no",
                           *[F.when(wanted, F.col(c)).alias(c) for c in ("event_name", "distinct_id", "bag")])
    out = dedupe(rows, ["event_name", "distinct_id", "event_time", "bag"])
    if wanted is not None:
        out = out.where(F.col("event_name").isNotNull())
    return out.withColumn("props", strip_lifted(F.col("bag"))).select(*EVENT_COLUMNS)


def ingest_rows(lines: DataFrame) -> DataFrame:
    """Normalized rows of all kept lines before deduplication (batch or stream).

    A missing ``distinct_id`` becomes ``""``; a missing or null ``time``
    becomes the epoch with ``time_missing`` set; ``properties`` is JSON text.
    """
    return _normalized(materialize_row(parse_lines(lines)).where(F.col("reason").isNull()))


def classified_rows(lines: DataFrame) -> DataFrame:
    """Every line from one parse: normalized where it is kept, else with its text as ``line`` and the ``reason``."""
    rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    return _normalized(materialize_row(parse_lines(lines)), rejected.alias("line"), F.col("reason"))


def _normalized(parsed: DataFrame, *more: Column) -> DataFrame:
    t = time_value(F.col("lifted.time"))
    return parsed.select(
        "file", "line_no", *more, "event_name",
        F.coalesce(as_text(F.col("lifted.distinct_id")), F.lit("")).alias("distinct_id"),
        F.coalesce(t, F.timestamp_seconds(F.lit(0))).alias("event_time"), t.isNull().alias("time_missing"),
        F.coalesce(as_text(F.col("lifted")["$insert_id"]), generated_id()).alias("insert_id"),
        F.to_json(F.to_variant_object(strip_lifted(F.col("bag")))).alias("properties"))


INGEST_COLUMNS = ["insert_id", "event_name", "event_time", "event_date", "distinct_id", "properties",
                  "time_missing"]


def ingest_events(lines: DataFrame) -> DataFrame:
    """The normalized events table an ingestion job publishes.

    Columns ``insert_id, event_name, event_time, event_date, distinct_id,
    properties (JSON text), time_missing``. Rows sharing an ``$insert_id``
    keep the earliest ``(event_time, file, line_no)``.
    """
    return published(ingest_rows(lines))


def published(rows: DataFrame) -> DataFrame:
    """The events table of normalized rows: one row for each insert id."""
    out = dedupe(rows, ["event_name", "distinct_id", "event_time", "time_missing", "properties"])
    return out.withColumn("event_date", F.to_date("event_time")).select(*INGEST_COLUMNS)


def events_from_table(table: DataFrame) -> DataFrame:
    """Events counted by queries, read back from a published events table.

    A published table keeps missing times and empty ids flagged; queries leave
    those rows out. Filters on ``event_date`` reach the scan as partition
    filters.
    """
    t = table.where(~F.col("time_missing") & (F.col("distinct_id") != ""))
    return t.select("insert_id", "event_name", "distinct_id", "event_time",
                    F.try_variant_get(F.try_parse_json("properties"), "$",
                                      "map<string,variant>").alias("props"))


def props_json(col: str = "props") -> F.Column:
    """The property bag as JSON object text."""
    return F.to_json(F.to_variant_object(F.col(col)))
