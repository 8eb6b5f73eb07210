"""Path analysis around an anchor event.

A journey starts at each user's first anchor event in the range and holds
the next ``forward`` events within the conversion window, in (time,
insert_id) order (or the ``reverse`` events before it). Step 0 is the
anchor and step s the s-th event after it. All outputs are aggregates over
the journeys table ``distinct_id, step, event, t, anchor_t, prev_t``.

The next events are picked with ``first_k``, which ranks inside (user, day)
first, so a very active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, add_interval, seconds_between
from eventlens.functions.stats import exact_percentiles, safe_ratio
from eventlens.operators.sequences import first_k
from eventlens.operators.sessions import DEFAULT_GAP_SECONDS, number_sessions

PRUNED = "PRUNED"
MAX_DEPTH = 5


def collapse_repeats(events: DataFrame, chunk: str = "hour") -> DataFrame:
    """Keep only the first event of each run of equal consecutive names per user.

    The previous name is read inside each (user, chunk); at a chunk's first
    event it comes from the last event of the user's previous active chunk.
    """
    ev = events.withColumn("_c", F.date_trunc(chunk, "event_time"))
    w = Window.partitionBy("distinct_id", "_c").orderBy("event_time", "insert_id")
    ev = ev.withColumn("_prev", F.lag("event_name").over(w))
    last = ev.groupBy("distinct_id", "_c").agg(
        F.max_by("event_name", F.struct("event_time", "insert_id")).alias("_last"))
    cw = Window.partitionBy("distinct_id").orderBy("_c")
    last = last.select("distinct_id", "_c", F.lag("_last").over(cw).alias("_before"))
    ev = ev.join(last, ["distinct_id", "_c"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return ev.where(prev.isNull() | (prev != F.col("event_name"))).drop("_c", "_prev", "_before")


def journeys(events: DataFrame, rng: DateRange, anchor: str, forward: int = 3, reverse: int = 0,
             window: int = 7, unit: str = "day") -> DataFrame:
    """One row per journey event: ``distinct_id, step, event, t, anchor_t, prev_t``.

    Steps are 0 for the anchor, 1..forward after it and -1..-reverse before it.
    """
    if not (0 <= forward <= MAX_DEPTH and 0 <= reverse <= MAX_DEPTH) or forward + reverse == 0:
        raise ValueError("forward and reverse must be 0 to 5 and not both 0")
    a = events.where((F.col("event_name") == anchor) & rng.contains("event_time")) \
        .groupBy("distinct_id").agg(F.min(F.struct("event_time", "insert_id")).alias("a")) \
        .select("distinct_id", F.col("a.event_time").alias("at"), F.col("a.insert_id").alias("ai"))
    base = events.select("distinct_id", "event_name", "event_time", "insert_id")
    parts = [a.select("distinct_id", F.lit(0).cast("bigint").alias("step"), F.lit(anchor).alias("event"),
                      F.col("at").alias("t"), F.col("at").alias("anchor_t"))]
    pos = F.struct("event_time", "insert_id")
    if forward:
        after = base.join(a, "distinct_id").where(
            (pos > F.struct("at", "ai")) & (F.col("event_time") <= add_interval(F.col("at"), window, unit)))
        fk = first_k(after, ["distinct_id"], [F.col("event_time"), F.col("insert_id")], forward,
                     F.date_trunc("day", "event_time"))
        parts.append(fk.select("distinct_id", F.col("_rank").cast("bigint").alias("step"),
                               F.col("event_name").alias("event"), F.col("event_time").alias("t"),
                               F.col("at").alias("anchor_t")))
    if reverse:
        before = base.join(a, "distinct_id").where(
            (pos < F.struct("at", "ai")) & (F.col("event_time") >= add_interval(F.col("at"), -window, unit)))
        fk = first_k(before, ["distinct_id"], [F.desc("event_time"), F.desc("insert_id")], reverse,
                     F.date_trunc("day", "event_time"))
        parts.append(fk.select("distinct_id", (-F.col("_rank")).cast("bigint").alias("step"),
                               F.col("event_name").alias("event"), F.col("event_time").alias("t"),
                               F.col("at").alias("anchor_t")))
    j = parts[0]
    for p in parts[1:]:
        j = j.unionByName(p)
    w = Window.partitionBy("distinct_id").orderBy("step")
    return j.withColumn("prev_t", F.lag("t").over(w))


def nodes(j: DataFrame) -> DataFrame:
    """Users per (step, event), type, and change against the previous step's total."""
    c = j.groupBy("step", "event").agg(F.count("*").alias("users"))
    totals = c.groupBy("step").agg(F.sum("users").alias("total"))
    prev = totals.select((F.col("step") + 1).alias("step"), F.col("total").alias("prev_total"))
    out = c.join(prev, "step", "left")
    typ = F.when(F.col("step") == 0, F.lit("ANCHOR")).when(F.col("step") > 0, F.lit("FORWARD")) \
        .otherwise(F.lit("REVERSE"))
    change = F.when(F.col("step") > 0, F.try_divide(F.col("users").cast("double"), F.col("prev_total")) - 1.0)
    return out.select(F.col("step").cast("bigint"), "event", typ.alias("type"), F.col("users").cast("bigint"),
                      change.alias("conversion_rate_change"))


def edges(j: DataFrame) -> DataFrame:
    """Users per transition from step s to step s+1 (forward journeys)."""
    a = j.where(F.col("step") >= 0).select("distinct_id", "step", F.col("event").alias("source_event"))
    b = j.where(F.col("step") >= 1).select("distinct_id", (F.col("step") - 1).alias("step"),
                                           F.col("event").alias("target_event"))
    e = a.join(b, ["distinct_id", "step"])
    return e.groupBy(F.col("step").alias("source_step"), "source_event", "target_event") \
        .agg(F.count("*").cast("bigint").alias("users"))


def reverse_nodes(j: DataFrame) -> DataFrame:
    return j.where(F.col("step") < 0).groupBy(F.col("step").alias("offset"), "event") \
        .agg(F.count("*").cast("bigint").alias("users"))


def pruned_nodes(j: DataFrame, cardinality: int = 3) -> DataFrame:
    """Keep the top ``cardinality`` events per step by users (ties by name); merge the rest."""
    if not 1 <= cardinality <= 50:
        raise ValueError("cardinality must be 1 to 50")
    c = j.groupBy("step", "event").agg(F.count("*").alias("users"))
    w = Window.partitionBy("step").orderBy(F.desc("users"), "event")
    r = c.withColumn("r", F.row_number().over(w))
    lab = F.when(F.col("r") <= cardinality, F.col("event")).otherwise(F.lit(PRUNED))
    return r.groupBy(F.col("step").cast("bigint").alias("step"), lab.alias("event")) \
        .agg(F.sum("users").cast("bigint").alias("users"))


def paths(j: DataFrame) -> DataFrame:
    """Each user's forward path from the anchor as an array of names."""
    return j.where(F.col("step") >= 0).groupBy("distinct_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "event"))).alias("s")) \
        .select("distinct_id", F.transform("s", lambda x: x["event"]).alias("path"))


def top_paths(j: DataFrame, top: int = 10) -> DataFrame:
    c = paths(j).groupBy("path").agg(F.count("*").alias("users"))
    order = [F.desc("users"), "path"]
    # A distributed top-k first; only the kept paths are numbered.
    ranked = c.orderBy(*order).limit(top).select("*", F.row_number().over(Window.orderBy(*order)).alias("path_index"))
    return ranked.select(F.col("path_index").cast("bigint"), F.posexplode("path").alias("step", "event"),
                         F.col("users").cast("bigint")) \
        .select("path_index", F.col("step").cast("bigint"), "event", "users")


def tree(j: DataFrame) -> DataFrame:
    """Prefix tree: users whose path starts with each prefix, and those ending there."""
    p = paths(j).select("path", F.size("path").alias("n"))
    pref = p.select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"), "path") \
        .select(F.slice("path", 1, F.col("k")).alias("prefix"), (F.col("k") == F.col("n")).alias("ends"))
    g = pref.groupBy("prefix").agg(F.count("*").alias("total"), F.count_if("ends").alias("drop_off"))
    return g.select(F.col("prefix").alias("path"), (F.size("prefix") - 1).cast("bigint").alias("step"),
                    F.col("total").cast("bigint"), F.col("drop_off").cast("bigint"),
                    (F.col("total") - F.col("drop_off")).cast("bigint").alias("converted"))


def drop_off(j: DataFrame) -> DataFrame:
    """Per step: users with a step-s event and those without a step s+1 event."""
    f = j.where(F.col("step") >= 0)
    last = f.groupBy("distinct_id").agg(F.max("step").alias("last"))
    per = f.join(last, "distinct_id").groupBy("step").agg(
        F.count("*").alias("total"), F.count_if(F.col("step") == F.col("last")).alias("drop_off"))
    return per.select(F.col("step").cast("bigint"), F.col("total").cast("bigint"),
                      F.col("drop_off").cast("bigint"), safe_ratio(F.col("drop_off"), F.col("total")).alias("rate"))


def top_transitions(j: DataFrame, n: int = 10) -> DataFrame:
    e = edges(j)
    order = [F.desc("users"), "source_step", "source_event", "target_event"]
    # A distributed top-k first; only the kept transitions are numbered.
    return e.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                                             "source_step", "source_event", "target_event", "users")


def timing(j: DataFrame) -> DataFrame:
    f = j.where(F.col("step") >= 1).select(
        "step", "event", seconds_between(F.col("anchor_t"), F.col("t")).alias("s0"),
        seconds_between(F.col("prev_t"), F.col("t")).alias("s1"))
    g = f.groupBy("step", "event").agg(exact_percentiles("s0", [0.5, 0.9]).alias("a"),
                                       exact_percentiles("s1", [0.5, 0.9]).alias("b"))
    return g.select("step", "event", F.col("a")[0].alias("median_from_start"), F.col("a")[1].alias("p90_from_start"),
                    F.col("b")[0].alias("median_from_prev"), F.col("b")[1].alias("p90_from_prev"))


def graph_metrics(j: DataFrame) -> DataFrame:
    n = nodes(j).where(F.col("step") >= 0).select("step", "event", "users")
    e = edges(j)
    out_e = e.groupBy(F.col("source_step").alias("step"), F.col("source_event").alias("event")) \
        .agg(F.count("*").alias("out_degree"), F.max("users").alias("top"))
    in_e = e.groupBy((F.col("source_step") + 1).alias("step"), F.col("target_event").alias("event")) \
        .agg(F.count("*").alias("in_degree"))
    g = n.join(in_e, ["step", "event"], "left").join(out_e, ["step", "event"], "left")
    return g.select("step", "event", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.col("out_degree").isNull().alias("dead_end"),
                    F.try_divide(F.col("top").cast("double"), F.col("users").cast("double")).alias("top_share"))


def without_journeys_containing(j: DataFrame, excluded: list[str]) -> DataFrame:
    """Drop every journey (user) whose steps include one of the excluded events."""
    bad = j.where(F.col("event").isin(*excluded)).select("distinct_id").distinct()
    return j.join(bad, "distinct_id", "left_anti")


def anchor_segments(events: DataFrame, rng: DateRange, anchor: str, segment: Column) -> DataFrame:
    """``distinct_id, segment``: the segment read on each user's first anchor event in the range."""
    a = events.where((F.col("event_name") == anchor) & rng.contains("event_time"))
    return a.groupBy("distinct_id").agg(
        F.min_by(segment, F.struct("event_time", "insert_id")).alias("segment"))


def segmented_nodes(j: DataFrame, segments: DataFrame) -> DataFrame:
    """Users per (segment, step, event); segments hold one row per user."""
    return j.join(segments, "distinct_id").groupBy("segment", "step", "event") \
        .agg(F.count("*").cast("bigint").alias("users"))


def session_edge_paths(events_with_sessions: DataFrame, depth: int = 3) -> DataFrame:
    """Entry and exit paths of sessions: the first and the last ``depth`` events of each session.

    Rows ``kind`` (entry or exit), ``step`` (1 = first or last event) and
    ``event`` with the number of sessions. Events are ranked inside
    (user, session, day) chunks first, so a session lasting days is spread
    over several tasks.
    """
    from eventlens.operators.sequences import first_k

    ev = events_with_sessions.select("distinct_id", "session_index", "event_name", "event_time", "insert_id")
    keys = ["distinct_id", "session_index"]
    day = F.date_trunc("day", "event_time")
    entry = first_k(ev, keys, [F.col("event_time"), F.col("insert_id")], depth, day) \
        .select(F.lit("entry").alias("kind"), F.col("_rank").alias("step"), F.col("event_name").alias("event"))
    leave = first_k(ev, keys, [F.desc("event_time"), F.desc("insert_id")], depth, day) \
        .select(F.lit("exit").alias("kind"), F.col("_rank").alias("step"), F.col("event_name").alias("event"))
    return entry.unionByName(leave).groupBy("kind", "step", "event") \
        .agg(F.count("*").cast("bigint").alias("sessions")) \
        .select("kind", F.col("step").cast("bigint"), "event", "sessions")


def tree_stats(tree_rows: DataFrame, contains: str | None = None) -> DataFrame:
    """Per tree node: its subtree size (nodes below it, itself included), depth and conversion rate.

    ``rate`` is converted over total, 0.0 when total is 0. With ``contains``
    only nodes whose path holds that event are kept (a search of the tree).
    Subtree sizes come from counting, for every node, the nodes whose path
    starts with it: each node is expanded into its own prefixes, so the work
    is the tree size times its depth, never a pairing of all nodes.
    """
    prefixes = tree_rows.select(F.explode(F.sequence(F.lit(1), F.size("path"))).alias("k"), "path") \
        .select(F.slice("path", 1, F.col("k")).alias("path"))
    sizes = prefixes.groupBy("path").agg(F.count("*").alias("subtree_nodes"))
    out = tree_rows.join(sizes, "path").select(
        "path", "step", "total", "drop_off", "converted", F.col("subtree_nodes").cast("bigint"),
        F.coalesce(F.try_divide(F.col("converted").cast("double"), F.col("total")), F.lit(0.0)).alias("rate"))
    if contains is not None:
        out = out.where(F.array_contains("path", contains))
    return out


def every_anchor_journeys(events: DataFrame, rng: DateRange, anchor: str, forward: int = 3,
                          window: int = 7, unit: str = "day") -> DataFrame:
    """Journeys from every anchor event in the range (total counting), not only each user's first.

    Each event sees the ``forward`` events after it within the user's day, and
    those that are missing come from the first events of the user's next active
    days. So events are shuffled once, a user with many anchors never pairs
    every anchor with every later event, and no task holds more of a user than
    a day. Rows: ``journey`` (the anchor's insert id), ``distinct_id``,
    ``step``, ``event``.
    """
    if not 1 <= forward <= MAX_DEPTH:
        raise ValueError("forward must be 1 to 5")
    event = F.struct(F.col("event_time").alias("t"), F.col("event_name").alias("event"))
    day = Window.partitionBy("distinct_id", "day").orderBy("event_time", "insert_id")
    rows = events.select("distinct_id", "event_name", "event_time", "insert_id", F.to_date("event_time").alias("day"))
    rows = rows.where("distinct_id is not null and day is not null")
    rows = rows.select("*", F.row_number().over(day).alias("nth"), F.collect_list(event).over(day.rowsBetween(1, forward)).alias("next"))
    days = rows.where("nth = 1").select("distinct_id", "day", F.slice(F.concat(F.array(event), "next"), 1, forward).alias("first"))
    later = Window.partitionBy("distinct_id").orderBy("day").rowsBetween(1, forward)
    days = days.select("distinct_id", "day", F.flatten(F.collect_list("first").over(later)).alias("later"))
    anchors = rows.where((F.col("event_name") == anchor) & rng.contains("event_time")).join(days, ["distinct_id", "day"])
    journey = F.slice(F.concat(F.array(event), "next", "later"), 1, forward + 1)
    out = anchors.select(F.col("insert_id").alias("journey"), "distinct_id", add_interval(F.col("event_time"), window, unit).alias("deadline"),
                         F.posexplode(journey).alias("step", "e"))
    return out.where(F.col("e.t") <= F.col("deadline")).select("journey", "distinct_id", F.col("step").cast("bigint"), "e.event")


def session_journeys(events: DataFrame, rng: DateRange, anchor: str, forward: int = 3,
                     gap_seconds: int = DEFAULT_GAP_SECONDS, place: str | Column = "insert_id") -> DataFrame:
    """Each session's first anchor event in the range and the next ``forward`` events of that session.

    ``place`` orders events that share a time. Events are numbered within
    each hour of a session. One row per hour then tells how many events came
    before it and where the anchor is, so a session that never pauses is
    spread over as many tasks as it has hours. Rows: ``distinct_id``,
    ``session_index``, ``step``, ``event``.
    """
    if not 1 <= forward <= MAX_DEPTH:
        raise ValueError("forward must be 1 to 5")
    session = ["distinct_id", "session_index"]
    hour = [*session, "_hour"]
    ev = number_sessions(events, gap_seconds).withColumn("_hour", F.date_trunc("hour", "event_time"))
    ev = ev.withColumn("_n", F.row_number().over(Window.partitionBy(*hour).orderBy("event_time", place)))
    starts = (F.col("event_name") == anchor) & rng.contains("event_time")
    hours = ev.groupBy(*hour).agg(F.count("*").alias("_size"), F.min(F.when(starts, F.col("_n"))).alias("_start"))
    earlier = Window.partitionBy(*session).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    hours = hours.withColumn("_anchor", F.min(F.col("_before") + F.col("_start")).over(Window.partitionBy(*session)))
    reached = (F.col("_before") + F.col("_size") >= F.col("_anchor")) & (F.col("_before") < F.col("_anchor") + forward)
    hours = hours.where(reached).select(*hour, (F.col("_before") - F.col("_anchor")).alias("_shift"))
    return ev.join(hours, hour).withColumn("step", (F.col("_n") + F.col("_shift")).cast("bigint")) \
        .where(F.col("step").between(0, forward)).select(*session, "step", F.col("event_name").alias("event"))


def session_nodes(j: DataFrame) -> DataFrame:
    """Sessions and distinct users per (step, event) of journeys within sessions."""
    return j.groupBy("step", "event").agg(F.count("*").cast("bigint").alias("sessions"),
                                          F.countDistinct("distinct_id").cast("bigint").alias("users"))


def journey_nodes(j: DataFrame) -> DataFrame:
    """Journeys and distinct users per (step, event) of total-counting journeys."""
    return j.groupBy("step", "event").agg(F.count("*").cast("bigint").alias("journeys"),
                                          F.countDistinct("distinct_id").cast("bigint").alias("users"))
