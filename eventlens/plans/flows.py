"""Flow (path analysis) jobs over the export lines of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.props import text_prop
from eventlens.operators import flows as fl
from eventlens.operators.sessions import sessionize
from eventlens.plans.common import date_range, events, group_events, placed_events, with_events


def _journeys(spark, root, anchor="Add To Cart", forward=3, reverse=0, window=7,
              from_date=None, to_date=None):
    return fl.journeys(events(spark, root), date_range(from_date, to_date), anchor, forward, reverse, window)


def flow_nodes(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
               window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Traffic per node of a forward path analysis."""
    return fl.nodes(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


def company_flow(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
                    window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Companies per node of a forward path analysis over the events of all members."""
    return fl.nodes(fl.journeys(group_events(spark, root), date_range(from_date, to_date), anchor, forward, 0, window)) \
        .select("step", "event", F.col("users").alias("companies"))


def flow_edges(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
               window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Transitions between consecutive nodes."""
    return fl.edges(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


def flow_reverse(spark: SparkSession, root: str, anchor: str = "Purchase", reverse: int = 3,
                 window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Events leading up to the anchor."""
    return fl.reverse_nodes(_journeys(spark, root, anchor, 0, reverse, window, from_date, to_date))


def flow_pruned(spark: SparkSession, root: str, anchor: str = "Add To Cart", cardinality: int = 3,
                forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Forward nodes keeping the top events per step, the rest merged as PRUNED."""
    return fl.pruned_nodes(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date), cardinality)


def flow_collapse_hidden(spark: SparkSession, root: str, anchor: str = "Search",
                         hidden=("Page View", "Log Out"), forward: int = 3, window: int = 7,
                         from_date=None, to_date=None) -> DataFrame:
    """Forward flow after hiding events and merging consecutive repeats."""
    ev = events(spark, root).where(~F.col("event_name").isin(*hidden))
    ev = fl.collapse_repeats(ev)
    j = fl.journeys(ev, date_range(from_date, to_date), anchor, forward, 0, window)
    return j.groupBy("step", "event").agg(F.count("*").cast("bigint").alias("users"))


def flow_top_paths(spark: SparkSession, root: str, anchor: str = "Add To Cart", top: int = 10,
                   forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """The commonest whole paths after the anchor."""
    return fl.top_paths(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date), top)


def flow_tree(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
              window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Prefix tree with total, drop-off and converted users per node."""
    return fl.tree(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


def flow_drop_off(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
                  window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Per-step totals and drop-off."""
    return fl.drop_off(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


def flow_top_transitions(spark: SparkSession, root: str, anchor: str = "Add To Cart", n: int = 10,
                         forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """The heaviest transitions."""
    return fl.top_transitions(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date), n)


def flow_timing(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
                window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Time percentiles from the anchor and from the previous step per node."""
    return fl.timing(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


def flow_graph_metrics(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
                       window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Degrees, dead ends and branch shares of the flow graph."""
    return fl.graph_metrics(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date))


# Reference SQL (DuckDB) for the default forward flow from Add To Cart, used
# by the tests: the journey is read with a row number over the events after
# each user's anchor.
_JOURNEYS = """
, anchors AS (SELECT distinct_id, event_time AS at, insert_id AS ai FROM events
              WHERE event_name = 'Add To Cart' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
              QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, after AS (SELECT a.distinct_id, e.event_name AS event,
                   row_number() OVER (PARTITION BY a.distinct_id ORDER BY e.event_time, e.insert_id) AS step
            FROM anchors a JOIN events e ON e.distinct_id = a.distinct_id
             AND (e.event_time > a.at OR (e.event_time = a.at AND e.insert_id > a.ai))
             AND e.event_time <= a.at + INTERVAL 7 DAY)
, journey AS (SELECT distinct_id, 0 AS step, 'Add To Cart' AS event FROM anchors
              UNION ALL SELECT distinct_id, step, event FROM after WHERE step <= 3)
"""

FLOW_NODES_SQL = with_events(_JOURNEYS + """
, c AS (SELECT step, event, count(*) AS users FROM journey GROUP BY ALL)
, tot AS (SELECT step, sum(users) AS total FROM c GROUP BY step)
SELECT CAST(c.step AS BIGINT) AS step, c.event, CASE WHEN c.step = 0 THEN 'ANCHOR' ELSE 'FORWARD' END AS type,
       c.users, CASE WHEN c.step > 0 THEN c.users / p.total - 1 END AS conversion_rate_change
FROM c LEFT JOIN tot p ON p.step = c.step - 1
""")

FLOW_EDGES_SQL = with_events(_JOURNEYS + """
SELECT CAST(a.step AS BIGINT) AS source_step, a.event AS source_event, b.event AS target_event, count(*) AS users
FROM journey a JOIN journey b ON b.distinct_id = a.distinct_id AND b.step = a.step + 1 GROUP BY ALL
""")

FLOW_TOP_PATHS_SQL = with_events(_JOURNEYS + """
, paths AS (SELECT distinct_id, list(event ORDER BY step) AS path FROM journey GROUP BY distinct_id)
, ranked AS (SELECT path, count(*) AS users FROM paths GROUP BY path
             ORDER BY users DESC, path LIMIT 10)
, numbered AS (SELECT row_number() OVER (ORDER BY users DESC, path) AS path_index, path, users FROM ranked)
SELECT CAST(path_index AS BIGINT) AS path_index, CAST(s.k - 1 AS BIGINT) AS step, path[s.k] AS event, users
FROM numbered, range(1, 5) s(k) WHERE s.k <= len(path)
""")


def flow_exclusions(spark: SparkSession, root: str, anchor: str = "Add To Cart", excluded=("Error",),
                    forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Forward flow nodes after dropping every journey that contains an excluded event."""
    j = _journeys(spark, root, anchor, forward, 0, window, from_date, to_date)
    return fl.nodes(fl.without_journeys_containing(j, list(excluded)))


def flow_segments(spark: SparkSession, root: str, anchor: str = "Add To Cart", prop: str = "mp_lib",
                  forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Forward flow nodes split by a property of each user's anchor event (NULL when missing)."""
    rng = date_range(from_date, to_date)
    ev = events(spark, root)
    j = fl.journeys(ev, rng, anchor, forward, 0, window)
    return fl.segmented_nodes(j, fl.anchor_segments(ev, rng, anchor, text_prop(prop)))


def flow_session_anchor(spark: SparkSession, root: str, depth: int = 3, gap_minutes: int = 30,
                        from_date=None, to_date=None) -> DataFrame:
    """Entry paths (first events) and exit paths (last events) of sessions starting in the range."""
    rng = date_range(from_date, to_date)
    s = sessionize(events(spark, root), gap_minutes * 60)
    return fl.session_edge_paths(s.where(rng.contains("session_start")), depth)

FLOW_REVERSE_SQL = with_events("""
, anchors AS (SELECT distinct_id, event_time AS at, insert_id AS ai FROM events
              WHERE event_name = 'Purchase' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
              QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, before AS (SELECT a.distinct_id, e.event_name AS event,
                    row_number() OVER (PARTITION BY a.distinct_id ORDER BY e.event_time DESC, e.insert_id DESC) AS k
             FROM anchors a JOIN events e ON e.distinct_id = a.distinct_id
              AND (e.event_time < a.at OR (e.event_time = a.at AND e.insert_id < a.ai))
              AND e.event_time >= a.at - INTERVAL 7 DAY)
SELECT CAST(-k AS BIGINT) AS offset, event, count(*) AS users FROM before WHERE k <= 3 GROUP BY ALL
""")

FLOW_DROP_OFF_SQL = with_events(_JOURNEYS + """
, last AS (SELECT distinct_id, max(step) AS last FROM journey GROUP BY distinct_id)
, steps AS (SELECT CAST(k AS BIGINT) AS step FROM range(0, 4) t(k))
SELECT s.step, count(j.distinct_id) AS total, count(j.distinct_id) FILTER (WHERE l.last = j.step) AS drop_off,
       CASE WHEN count(j.distinct_id) = 0 THEN 0.0
            ELSE count(j.distinct_id) FILTER (WHERE l.last = j.step) / count(j.distinct_id) END AS rate
FROM steps s LEFT JOIN journey j ON j.step = s.step LEFT JOIN last l ON l.distinct_id = j.distinct_id
GROUP BY s.step
""")

FLOW_TREE_SQL = with_events(_JOURNEYS + """
, paths AS (SELECT distinct_id, list(event ORDER BY step) AS path FROM journey GROUP BY distinct_id)
, prefixes AS (SELECT p.path[1:k] AS prefix, k = len(p.path) AS ends FROM paths p, range(1, 5) t(k)
               WHERE k <= len(p.path))
SELECT prefix AS path, CAST(len(prefix) - 1 AS BIGINT) AS step, count(*) AS total,
       count(*) FILTER (WHERE ends) AS drop_off, count(*) FILTER (WHERE NOT ends) AS converted
FROM prefixes GROUP BY prefix
""")

FLOW_TIMING_SQL = with_events("""
, anchors AS (SELECT distinct_id, event_time AS anchor_t, insert_id AS ai FROM events
              WHERE event_name = 'Add To Cart' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
              QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, after AS (SELECT a.distinct_id, a.anchor_t, e.event_name AS event, e.event_time AS t,
                   row_number() OVER (PARTITION BY a.distinct_id ORDER BY e.event_time, e.insert_id) AS step
            FROM anchors a JOIN events e ON e.distinct_id = a.distinct_id
             AND (e.event_time > a.anchor_t OR (e.event_time = a.anchor_t AND e.insert_id > a.ai))
             AND e.event_time <= a.anchor_t + INTERVAL 7 DAY)
, timed AS (SELECT step, event, (epoch_us(t) - epoch_us(anchor_t)) / 1e6 AS from_start,
                   (epoch_us(t) - epoch_us(coalesce(lag(t) OVER (PARTITION BY distinct_id ORDER BY step), anchor_t))) / 1e6
                     AS from_prev
            FROM after WHERE step <= 3)
SELECT CAST(step AS BIGINT) AS step, event, quantile_cont(from_start, 0.5) AS median_from_start,
       quantile_cont(from_start, 0.9) AS p90_from_start, quantile_cont(from_prev, 0.5) AS median_from_prev,
       quantile_cont(from_prev, 0.9) AS p90_from_prev
FROM timed GROUP BY ALL
""")

FLOW_TOP_TRANSITIONS_SQL = with_events(_JOURNEYS + """
, e AS (SELECT CAST(a.step AS BIGINT) AS source_step, a.event AS source_event, b.event AS target_event,
               count(*) AS users
        FROM journey a JOIN journey b ON b.distinct_id = a.distinct_id AND b.step = a.step + 1 GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY users DESC, source_step, source_event, target_event) AS BIGINT) AS rank,
       source_step, source_event, target_event, users
FROM e ORDER BY users DESC, source_step, source_event, target_event LIMIT 10
""")

FLOW_PRUNED_SQL = with_events(_JOURNEYS + """
, c AS (SELECT step, event, count(*) AS users FROM journey GROUP BY ALL)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY step ORDER BY users DESC, event) AS r FROM c)
SELECT CAST(step AS BIGINT) AS step, CASE WHEN r <= 3 THEN event ELSE 'PRUNED' END AS event,
       sum(users)::BIGINT AS users
FROM ranked GROUP BY ALL
""")

FLOW_COLLAPSE_HIDDEN_SQL = with_events("""
, shown AS (SELECT * FROM events WHERE event_name NOT IN ('Page View', 'Log Out'))
, collapsed AS (SELECT * FROM shown
                QUALIFY lag(event_name) OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id)
                        IS DISTINCT FROM event_name)
, anchors AS (SELECT distinct_id, event_time AS at, insert_id AS ai FROM collapsed
              WHERE event_name = 'Search' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
              QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)
, after AS (SELECT a.distinct_id, e.event_name AS event,
                   row_number() OVER (PARTITION BY a.distinct_id ORDER BY e.event_time, e.insert_id) AS step
            FROM anchors a JOIN collapsed e ON e.distinct_id = a.distinct_id
             AND (e.event_time > a.at OR (e.event_time = a.at AND e.insert_id > a.ai))
             AND e.event_time <= a.at + INTERVAL 7 DAY)
, journey AS (SELECT distinct_id, 0 AS step, 'Search' AS event FROM anchors
              UNION ALL SELECT distinct_id, step, event FROM after WHERE step <= 3)
SELECT CAST(step AS BIGINT) AS step, event, count(*) AS users FROM journey GROUP BY ALL
""")

FLOW_GRAPH_METRICS_SQL = with_events(_JOURNEYS + """
, nodes AS (SELECT step, event, count(*) AS users FROM journey GROUP BY ALL)
, edges AS (SELECT a.step AS s, a.event AS src, b.event AS dst, count(*) AS users
            FROM journey a JOIN journey b ON b.distinct_id = a.distinct_id AND b.step = a.step + 1 GROUP BY ALL)
SELECT CAST(n.step AS BIGINT) AS step, n.event,
       (SELECT count(*) FROM edges e WHERE e.s = n.step - 1 AND e.dst = n.event) AS in_degree,
       (SELECT count(*) FROM edges e WHERE e.s = n.step AND e.src = n.event) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.s = n.step AND e.src = n.event) = 0 AS dead_end,
       (SELECT max(e.users) FROM edges e WHERE e.s = n.step AND e.src = n.event) / n.users AS top_share
FROM nodes n
""")


def flow_tree_stats(spark: SparkSession, root: str, anchor: str = "Add To Cart", contains: str | None = None,
                    forward: int = 3, window: int = 7, from_date=None, to_date=None) -> DataFrame:
    """Flow tree nodes with subtree size and conversion rate, optionally only paths holding an event."""
    return fl.tree_stats(fl.tree(_journeys(spark, root, anchor, forward, 0, window, from_date, to_date)), contains)


def flow_counting(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3,
                  window: int = 1, unit: str = "day", from_date=None, to_date=None) -> DataFrame:
    """Forward flow counting every anchor occurrence (total counting) with a one-day time limit."""
    j = fl.every_anchor_journeys(events(spark, root), date_range(from_date, to_date), anchor, forward, window, unit)
    return fl.journey_nodes(j)


def flow_multi_anchor(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Several anchors, each with its own direction and depth: forward from Search, backward from Purchase."""
    rng = date_range(from_date, to_date)
    ev = events(spark, root)
    specs = [("Search", 3, 0), ("Purchase", 0, 2)]
    parts = [fl.nodes(fl.journeys(ev, rng, a, f, r, 7)).select(F.lit(a).alias("anchor"), "*") for a, f, r in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flow_by_session(spark: SparkSession, root: str, anchor: str = "Add To Cart", forward: int = 3, gap_minutes: int = 30,
                    from_date=None, to_date=None) -> DataFrame:
    """What follows an event within the same session: sessions and users per step and event."""
    j = fl.session_journeys(placed_events(spark, root), date_range(from_date, to_date), anchor, forward, gap_minutes * 60, "place")
    return fl.session_nodes(j)


FLOW_BY_SESSION_SQL = with_events("""
, placed AS (SELECT *, row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, starts_with(insert_id, 'gen-'),
                                          CASE WHEN NOT starts_with(insert_id, 'gen-') THEN insert_id END, file, line_no) AS n
             FROM events)
, cuts AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY distinct_id ORDER BY n) > INTERVAL 30 MINUTE AS cut FROM placed)
, numbered AS (SELECT *, count(*) FILTER (cut) OVER (PARTITION BY distinct_id ORDER BY n) AS session FROM cuts)
, anchors AS (SELECT distinct_id, session, min(n) AS first FROM numbered
              WHERE event_name = 'Add To Cart' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
              GROUP BY ALL)
SELECT CAST(n - first AS BIGINT) AS step, event_name AS event, count(*) AS sessions, count(DISTINCT distinct_id) AS users
FROM numbered JOIN anchors USING (distinct_id, session)
WHERE n - first BETWEEN 0 AND 3 GROUP BY ALL
""")
