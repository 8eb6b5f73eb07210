"""Discovery, governance, monitoring and experiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import discovery as dc
from eventlens.operators import experiments as ex
from eventlens.operators import governance as gv
from eventlens.operators import monitoring as mon
from eventlens.operators.attribution import attribution as share_credit
from eventlens.plans.common import SPAN, date_range, events, with_events
from eventlens.sources.profiles import current_profiles
from eventlens.session import scratch_path, write_table
from eventlens.sources.sinks import write_report
from eventlens.sources.tables import read_lines, read_table


def list_events(spark: SparkSession, root: str, from_date=None, to_date=None, limit: int = 5000) -> DataFrame:
    """Sorted distinct event names seen in a date range."""
    return dc.list_events(events(spark, root), date_range(from_date, to_date), limit)


def list_properties(spark: SparkSession, root: str, event: str = "Purchase") -> DataFrame:
    """Sorted top-level property keys of an event."""
    return dc.list_properties(events(spark, root, [event]), event).orderBy("property")


def property_values(spark: SparkSession, root: str, prop: str = "utm_source", event: str | None = None,
                    limit: int = 100) -> DataFrame:
    """Most common values of a property as text."""
    return dc.property_values(events(spark, root), prop, event, limit)


def event_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per-event count, users, first and last seen and share."""
    return dc.event_breakdown(events(spark, root))


def column_stats(spark: SparkSession, root: str, prop: str = "price", event: str | None = None) -> DataFrame:
    """Null share, distinct values, top values and numeric moments of one property."""
    return dc.column_stats(events(spark, root), prop, event)


def summarize_table(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every top-level event property."""
    return dc.summarize_table(events(spark, root))


def classify_properties(spark: SparkSession, root: str) -> DataFrame:
    """Label each property boolean, numeric, temporal, high-cardinality or categorical."""
    return dc.classify_properties(events(spark, root))


def similar_events(spark: SparkSession, root: str, query: str = "page") -> DataFrame:
    """Event names close to a typed query."""
    return dc.similar_events(events(spark, root), query)


def tracking_metadata(spark: SparkSession, root: str, event: str = "Purchase") -> DataFrame:
    """Counts of one event by library and app version."""
    return dc.tracking_metadata(events(spark, root), event)


def type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Properties whose dominant JSON type changes from one day to the next."""
    return dc.type_drift(events(spark, root))


def infer_tracking_plan(spark: SparkSession, root: str) -> DataFrame:
    """Type and presence of each property per event."""
    return dc.tracking_plan(events(spark, root))


def infer_subproperties(spark: SparkSession, root: str, prop: str = "cart") -> DataFrame:
    """Types and samples of the sub-keys of a list-of-objects property."""
    return dc.infer_subproperties(events(spark, root), prop)


def apply_drop_filters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Events left after the active drop filters; ``out_dir/dropped`` counts the events each filter matched."""
    out = (out_dir or scratch_path(spark, "drop-filters")).rstrip("/")
    rules = read_table(spark, root, "property_rules")
    matched = write_table(gv.matching_drop_filters(events(spark, root), rules).drop("props"), "matched-events")
    gv.drop_filter_counts(matched, rules).write.parquet(out + "/dropped")
    return matched.where(F.size("dropped_by") == 0).select("insert_id", "event_name", "event_time", "distinct_id")


def apply_event_rules(spark: SparkSession, root: str) -> DataFrame:
    """Events after dropping, merging, renaming and hiding by definition."""
    out = gv.apply_event_rules(events(spark, root), read_table(spark, root, "event_rules"))
    return out.select("insert_id", "original_name", "event_name", "hidden")


def apply_property_rules(spark: SparkSession, root: str) -> DataFrame:
    """Event properties after dropping, merging and masking keys."""
    return gv.apply_property_rules(events(spark, root), read_table(spark, root, "property_rules"))


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """Counts of events the tracking plan does not know."""
    return gv.audit_events(events(spark, root), read_table(spark, root, "schema_docs"))


def audit_properties(spark: SparkSession, root: str) -> DataFrame:
    """Missing and wrongly typed properties by event, library and property."""
    return gv.audit_properties(events(spark, root), read_table(spark, root, "schema_docs"))


def enforce_schema(spark: SparkSession, root: str, action: str = "drop", out_dir: str | None = None) -> DataFrame:
    """Events kept under the plan, with their violations; dropped ones go to ``out_dir/quarantine`` with theirs."""
    out = (out_dir or scratch_path(spark, "schema")).rstrip("/")
    kept, quarantined = gv.enforce_schema(events(spark, root), read_table(spark, root, "schema_docs"), action)
    quarantined.write.parquet(out + "/quarantine")
    return kept


def deletion_preview(spark: SparkSession, root: str, event: str = "Search", prop: str | None = "search_term",
                     value: str | None = "probe", from_date=None, to_date=None) -> DataFrame:
    """Events per day that a deletion request would remove."""
    return gv.deletion_preview(events(spark, root), event, date_range(from_date, to_date), prop, value)


def delete_events(spark: SparkSession, root: str, event: str = "Search", prop: str | None = "search_term",
                  value: str | None = "probe", from_date=None, to_date=None,
                  out_dir: str | None = None) -> DataFrame:
    """Remove the events a deletion request matches and publish the rest as a new table.

    The source is only read. The remaining events go to ``out_dir/events``
    and the removed count to ``out_dir/report``; the published table is
    returned.
    """
    out = (out_dir or scratch_path(spark, "deletion")).rstrip("/")
    removed = gv.publish_deletion(events(spark, root), event, date_range(from_date, to_date), out + "/events",
                                  prop, value)
    write_report(spark, out + "/report", [{"removed": int(removed)}])
    return spark.read.parquet(out + "/events").select("insert_id", "event_name", "event_time", "distinct_id")


def volume_anomalies(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Days whose volume leaves the band of the previous 14 days."""
    return mon.volume_anomalies(events(spark, root), date_range(from_date, to_date))


def evaluate_alerts(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Alert rules that fire, per period of their frequency."""
    return mon.evaluate_alerts(events(spark, root), date_range(from_date, to_date),
                               read_table(spark, root, "alert_rules"))


def assign_variants(spark: SparkSession, root: str) -> DataFrame:
    """A variant per flag for every id in events or profiles."""
    ev = events(spark, root).select("distinct_id")
    prof = current_profiles(read_lines(spark, root, "profile_records")).select("distinct_id")
    return ex.assign_variants(ev.unionByName(prof), read_table(spark, root, "flag_variants"))


def sample_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    """Observed variant exposures against expected splits."""
    return ex.sample_ratio_check(events(spark, root), read_table(spark, root, "flag_variants"))


def experiment_lift(spark: SparkSession, root: str, experiment: str = "checkout-redesign") -> DataFrame:
    """Lift and z statistic of purchases per user against control."""
    return ex.experiment_lift(events(spark, root), experiment)


def attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchase credit across utm_source touches by model."""
    return share_credit(events(spark, root))


def launch_impact(spark: SparkSession, root: str, feature: str = "export_csv",
                  from_date=None, to_date=None) -> DataFrame:
    """Purchases per active day before and after each adopter's first use."""
    return ex.launch_impact(events(spark, root), date_range(from_date, to_date), "Feature Used", feature)


# Cumulative purchase targets at each month end of the span.
DEFAULT_GOALS = [("2025-03-31", 60), ("2025-04-30", 130), ("2025-05-31", 200)]


def goal_progress(spark: SparkSession, root: str, event: str = "Purchase", goals=None,
                  from_date=None, to_date=None) -> DataFrame:
    """Cumulative purchases against dated targets."""
    return ex.goal_progress(events(spark, root), date_range(from_date, to_date), event, goals or DEFAULT_GOALS)


# Reference SQL (DuckDB) for discovery and governance jobs with their defaults.
EVENT_BREAKDOWN_SQL = with_events("""
SELECT event_name, count(*) AS events, count(DISTINCT distinct_id) AS users, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) / sum(count(*)) OVER () AS share
FROM events GROUP BY event_name
""")

LIST_EVENTS_SQL = with_events("""
SELECT DISTINCT event_name FROM events
WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
ORDER BY event_name COLLATE "C" LIMIT 5000
""")

LIST_PROPERTIES_SQL = with_events("""
SELECT DISTINCT unnest(json_keys(props)) AS property FROM events WHERE event_name = 'Purchase'
EXCEPT SELECT unnest(['distinct_id', 'time', '$insert_id'])
""")

PROPERTY_VALUES_SQL = with_events("""
, vals AS (SELECT CASE WHEN json_type(props, '$.utm_source') = 'VARCHAR' THEN props ->> '$.utm_source'
                       WHEN json_type(props, '$.utm_source') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                       THEN json_extract(props, '$.utm_source')::VARCHAR END AS value
           FROM events)
SELECT value, count(*) AS events FROM vals WHERE value IS NOT NULL GROUP BY value
ORDER BY events DESC, value COLLATE "C" LIMIT 100
""")

DELETION_PREVIEW_SQL = with_events("""
SELECT CAST(event_time AS DATE) AS day, count(*) AS events FROM events
WHERE event_name = 'Search' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  AND (CASE WHEN json_type(props, '$.search_term') = 'VARCHAR' THEN props ->> '$.search_term'
            ELSE json_extract(props, '$.search_term')::VARCHAR END) = 'probe'
GROUP BY 1
""")

APPLY_DROP_FILTERS_SQL = with_events("""
, rules AS (SELECT event_name AS rule_event, property, operator, value FROM property_rules
            WHERE action = 'drop_filter' AND active)
, texts AS (SELECT e.insert_id, r.*,
                   CASE WHEN json_type(e.props, '$."' || r.property || '"') IS NULL
                          OR json_type(e.props, '$."' || r.property || '"') = 'NULL' THEN NULL
                        WHEN json_type(e.props, '$."' || r.property || '"') = 'VARCHAR'
                          THEN e.props ->> ('$."' || r.property || '"')
                        ELSE json_extract(e.props, '$."' || r.property || '"')::VARCHAR END AS t
            FROM events e JOIN rules r ON r.rule_event IS NULL OR r.rule_event = e.event_name)
, hit AS (SELECT DISTINCT insert_id FROM texts
          WHERE (operator = 'equals' AND t = value) OR (operator = 'contains' AND contains(t, value)))
SELECT insert_id, event_name, event_time, distinct_id FROM events WHERE insert_id NOT IN (SELECT insert_id FROM hit)
""")

APPLY_EVENT_RULES_SQL = with_events("""
SELECT e.insert_id, e.event_name AS original_name,
       coalesce(r.display_name, r.merged_into, e.event_name) AS event_name, coalesce(r.hidden, false) AS hidden
FROM events e LEFT JOIN event_rules r ON r.event_name = e.event_name
WHERE NOT coalesce(r.dropped, false)
""")
