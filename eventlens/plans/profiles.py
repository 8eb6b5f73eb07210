"""Profile, cohort, ingestion and export jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, as_datetime
from eventlens.functions.joins import small_side
from eventlens.functions.props import number_prop, prop, text_prop
from eventlens.operators import cohorts as co
from eventlens.operators import insights as ins
from eventlens.operators import profiles as pr
from eventlens.plans.common import EVENTS_SQL, date_range, events, now_of, with_events
from eventlens.sources import export_lines as el
from eventlens.sources import lookups as lk
from eventlens.sources import profiles as ps
from eventlens.sources import sinks as sk
from eventlens.sources.tables import read_lines, read_table
from eventlens.session import scratch_path, write_table


def _profiles(spark, root):
    return ps.current_profiles(read_lines(spark, root, "profile_records"))


def ingest_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish one current profile per user from the exported records.

    Writes ``out_dir/profiles`` and how many records were unusable to
    ``out_dir/report``, and returns the published table.
    """
    out = (out_dir or scratch_path(spark, "profiles")).rstrip("/")
    dropped = Observation("records")
    current = ps.current_profiles(read_lines(spark, root, "profile_records"), dropped)
    ps.profiles_table(current).write.parquet(out + "/profiles")
    sk.write_report(spark, out + "/report", [{"dropped_records": int(dropped.get["dropped"])}])
    return spark.read.parquet(out + "/profiles")


def flatten_profiles(spark: SparkSession, root: str,
                     properties=("$name", "$email", "plan", "$city", "company_id")) -> DataFrame:
    """One column per requested profile property."""
    return ps.flatten(_profiles(spark, root), list(properties))


def users_top_k(spark: SparkSession, root: str, plan: str = "pro", sort_prop: str = "ltv",
                limit: int = 100) -> DataFrame:
    """Profiles on a plan, sorted by lifetime value."""
    return pr.users_top_k(_profiles(spark, root), text_prop("plan") == plan, sort_prop, limit)


def users_search(spark: SparkSession, root: str, text: str = "port") -> DataFrame:
    """Profiles with a property value containing the text, ignoring case."""
    return pr.users_search(_profiles(spark, root), text)


def users_stats(spark: SparkSession, root: str, prop_name: str = "ltv") -> DataFrame:
    """Statistics of a numeric profile property."""
    return pr.users_stats(_profiles(spark, root), prop_name)


def users_by_behavior(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Profiles with purchases in the last 30 days and searches ever."""
    n = now_of(now)
    beh = {"purchases": ("Purchase", n - dt.timedelta(days=30), n), "searches": ("Search", None, None)}
    return pr.users_by_behavior(_profiles(spark, root), events(spark, root), beh)


def users_by_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Profile count and mean lifetime value per saved cohort."""
    prof = _profiles(spark, root)
    m = co.saved_cohorts(events(spark, root), prof)
    j = m.join(prof.select("distinct_id", F.col("props")), "distinct_id")
    from eventlens.functions.props import as_number
    return j.groupBy("cohort").agg(F.count("*").cast("bigint").alias("profiles"),
                                   F.avg(as_number(prop("ltv"))).alias("mean_ltv"))


def activity_feed(spark: SparkSession, root: str, ids=None, from_date=None, to_date=None) -> DataFrame:
    """Chronological events of chosen users (default the five smallest ids)."""
    ev = events(spark, root)
    chosen = spark.createDataFrame([(i,) for i in ids], "distinct_id string") if ids else pr.smallest_ids(ev)
    return pr.activity_feed(ev, chosen, date_range(from_date, to_date))


def export_profiles_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write profiles as CSV with a header, one text column per property key; return them read back."""
    out = (out_dir or scratch_path(spark, "export-csv")).rstrip("/")
    sk.write_csv(sk.flatten_all(_profiles(spark, root)), out)
    return sk.read_csv(spark, out)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of profile property values from the update log."""
    return ps.profile_history(read_table(spark, root, "profile_changes"))


def profiles_as_of(spark: SparkSession, root: str, instant="2025-04-15") -> DataFrame:
    """Profile property values as they stood at an instant."""
    return ps.profiles_as_of(read_table(spark, root, "profile_changes"), as_datetime(instant))


def ingest_group_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per company group with typed properties."""
    return ps.group_profiles(read_lines(spark, root, "group_profiles"))


def group_analytics(spark: SparkSession, root: str, event: str = "Purchase", from_date=None,
                    to_date=None) -> DataFrame:
    """Purchases and buyers per company, with the company's industry."""
    groups = ps.group_profiles(read_lines(spark, root, "group_profiles"), every_record=True) \
        .where(F.col("group_key") == "company_id")
    return ins.group_actor_counts(events(spark, root), date_range(from_date, to_date), event, groups)


def join_profile_properties(spark: SparkSession, root: str, event: str = "Purchase", prop_name: str = "plan",
                            from_date=None, to_date=None) -> DataFrame:
    """Daily events broken down by the user's profile plan."""
    return ins.profile_property_breakdown(events(spark, root), date_range(from_date, to_date), event,
                                          _profiles(spark, root), prop_name)


def cohort_members(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Members of (2+ purchases in 30 days AND plan 'pro') OR never logged in."""
    d = co.Any((co.All((co.Did("Purchase", "at_least", 2, within_days=30), co.Has("plan", "equals", "pro"))),
                co.Did("Log In", "exactly", 0)))
    return co.members(d, events(spark, root), _profiles(spark, root), now_of(now))


def cohort_aggregate_threshold(spark: SparkSession, root: str, threshold: float = 100.0,
                               from_date=None, to_date=None) -> DataFrame:
    """Users whose purchase total reaches a threshold."""
    return co.aggregate_threshold(events(spark, root), date_range(from_date, to_date), "Purchase", "price",
                                  threshold)


def cohort_size_trend(spark: SparkSession, root: str, event: str = "Purchase", window_days: int = 30,
                      from_date=None, to_date=None) -> DataFrame:
    """Cohort size at each day's end."""
    return co.size_trend(events(spark, root), date_range(from_date, to_date), event, window_days)


def cohort_materialize(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write saved cohort memberships and their member counts; return the written memberships.

    ``out_dir/members`` holds (cohort, distinct_id) partitioned by cohort and
    ``out_dir/counts`` the member count per cohort. ``out_dir`` defaults to
    a new folder under the shared checkpoint folder.
    """
    out = (out_dir or scratch_path(spark, "cohorts")).rstrip("/")
    counts = co.materialize(co.saved_cohorts(events(spark, root), _profiles(spark, root)), out + "/members")
    counts.coalesce(1).write.mode("errorifexists").parquet(out + "/counts")
    return spark.read.parquet(out + "/members").select("cohort", "distinct_id")


def ingest_event_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish raw export lines as the normalized, deduplicated events table.

    Writes ``out_dir/events`` partitioned by ``event_date``, the rejected
    lines with file and line_no to ``out_dir/quarantine`` and the row count
    and event_time range to ``out_dir/report``, then returns the published
    table. A table already published there is never overwritten. A run that
    stopped midway goes on with the first part it had not finished, from the
    same input, which gives the same rows, so resuming never duplicates them;
    ``out_dir/started`` tells such a run from a table of other origin.
    """
    out = (out_dir or scratch_path(spark, "ingest")).rstrip("/")
    parsed = None

    def rows() -> DataFrame:  # all lines are parsed once, for both tables
        nonlocal parsed
        parsed = parsed if parsed is not None else write_table(el.classified_rows(read_lines(spark, root)), "parsed")
        return parsed

    done = lambda part: sk.path_exists(spark, f"{out}/{part}/_SUCCESS")
    if done("events") and done("started") and not done("report"):
        stats = spark.read.parquet(out + "/events").agg(F.count("*").alias("rows"), F.min("event_time").alias("min_time"),
                                                        F.max("event_time").alias("max_time")).first()
    else:
        resume = done("started")
        if sk.path_exists(spark, out + "/events") and (not resume or done("events")):
            raise FileExistsError(f"there is a table already at {out}/events")
        if not resume:
            sk.write_report(spark, out + "/started", [{"source": root}])
        stats = sk.write_event_table(el.published(rows().where("reason is null")), out + "/events", resume)
    if not done("quarantine"):
        rejected = rows().where("reason is not null").select("file", "line_no", "line", "reason")
        sk.write_quarantine(rejected, out + "/quarantine")
    if not done("report"):
        sk.write_report(spark, out + "/report", [{"rows": int(stats["rows"]),
                                                   "min_time": str(stats["min_time"]),
                                                   "max_time": str(stats["max_time"])}])
    return spark.read.parquet(out + "/events").select(*el.INGEST_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that ingestion rejects, with the reason."""
    return el.rejected_lines(read_lines(spark, root))


def load_lookup_table(spark: SparkSession, root: str, name: str = "product_catalog",
                      out_dir: str | None = None) -> DataFrame:
    """Load the product catalog CSV, reject repeated keys, publish it as a new version; the current table.

    Repeated keys are written with their line numbers beside the version
    (``<version>-rejected``). The published table changes only when the
    whole load has been written.
    """
    out = (out_dir or scratch_path(spark, "lookup-" + name)).rstrip("/")
    catalog, rejected = lk.product_catalog(read_table(spark, root, "lookup_lines"), name)
    lk.publish_lookup(catalog, rejected, out)
    return lk.current_lookup(spark, out)


def enrich_events_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Item events with product catalog columns."""
    catalog, _ = lk.product_catalog(read_table(spark, root, "lookup_lines"))
    return lk.enrich_items(events(spark, root), catalog, ["View Item", "Add To Cart"])


def export_events_jsonl(spark: SparkSession, root: str, from_date=None, to_date=None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the normalized events of a range as JSON lines and return them read back."""
    out = (out_dir or scratch_path(spark, "export-jsonl")).rstrip("/")
    ev = events(spark, root).where(date_range(from_date, to_date).contains("event_time"))
    sk.write_jsonl(ev.select("event_name", "event_time", "distinct_id", "insert_id",
                             F.to_variant_object("props").alias("properties")), out)
    return sk.read_jsonl(spark, out)


def sample_rows(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n events."""
    ev = events(spark, root)
    return ev.orderBy(F.xxhash64(F.lit(seed), "insert_id"), "insert_id").limit(n).select("insert_id", "event_name")


# Cohort definitions used by the jobs below; ``now`` anchors "within days".
SEARCHERS = co.Did("Search", "at_least", 3, within_days=30)
PRO_PLAN = co.Has("plan", "equals", "pro")
SIGNED_UP = co.Did("Sign Up")
BUYERS = co.Did("Purchase")


def big_spenders() -> co.Did:
    """Users with a purchase priced 100 or more (built when a session is active)."""
    return co.Did("Purchase", "at_least", 1, where=F.coalesce(number_prop("price") >= 100, F.lit(False)))


EVENT_COLUMNS = ["insert_id", "event_name", "distinct_id", "event_time"]


def _cohort(spark, root, definition, now=None) -> DataFrame:
    return co.members(definition, events(spark, root), _profiles(spark, root), now_of(now))


def cohort_did_event(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users with at least 3 searches in the 30 days before now."""
    return _cohort(spark, root, SEARCHERS, now)


def cohort_aggregate(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users with a purchase of price 100 or more."""
    return _cohort(spark, root, big_spenders(), now)


def cohort_by_aggregates(spark: SparkSession, root: str, definition=None, from_date=None, to_date=None) -> DataFrame:
    """Users whose sums, means and distinct counts of event properties meet a nested definition.

    By default: big buyers who put cheap items into the cart, and everyone who viewed many items.
    """
    dates = date_range(from_date, to_date, DateRange.of("2025-05-01", "2025-05-31"))
    definition = definition or co.Any((
        co.All((co.Measured("Purchase", "total", "price", "at_least", 200, dates),
                co.Measured("Add To Cart", "average", "price", "at_most", 250, dates))),
        co.Measured("View Item", "unique", "Item ID", "at_least", 5, dates)))
    return co.measured_members(definition, events(spark, root))


COHORT_BY_AGGREGATES_SQL = with_events("""
, may AS (SELECT distinct_id, event_name, TRY_CAST(props ->> '$.price' AS DOUBLE) AS price, props -> '$."Item ID"' AS item
          FROM events WHERE CAST(event_time AS DATE) BETWEEN DATE '2025-05-01' AND DATE '2025-05-31')
, buyers AS (SELECT distinct_id FROM may WHERE event_name = 'Purchase' GROUP BY ALL HAVING sum(price) >= 200)
, thrifty AS (SELECT distinct_id FROM may WHERE event_name = 'Add To Cart' GROUP BY ALL HAVING avg(price) <= 250)
, viewers AS (SELECT distinct_id FROM may WHERE event_name = 'View Item' AND json_type(item) <> 'NULL'
              GROUP BY ALL HAVING count(DISTINCT item) >= 5)
(SELECT * FROM buyers INTERSECT SELECT * FROM thrifty) UNION SELECT * FROM viewers
""")


def cohort_did_not(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Known users (profiles or events) without a purchase in the 30 days before now."""
    return _cohort(spark, root, co.Did("Purchase", "exactly", 0, within_days=30), now)


def cohort_property(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users whose current profile has plan 'pro'."""
    return _cohort(spark, root, PRO_PLAN, now)


def cohort_intersect(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users in both cohorts: frequent searchers AND pro plan."""
    return _cohort(spark, root, co.All((SEARCHERS, PRO_PLAN)), now)


def cohort_union(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users in either cohort: frequent searchers OR big spenders."""
    return _cohort(spark, root, co.Any((SEARCHERS, big_spenders())), now)


def cohort_except(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Users who signed up but never bought: one cohort minus another."""
    return _cohort(spark, root, co.All((SIGNED_UP, co.Not(BUYERS))), now)


def cohort_semi_join(spark: SparkSession, root: str, from_date=None, to_date=None, now=None) -> DataFrame:
    """Events in range of members of the buyers cohort (a left semi join on the member ids)."""
    ev = events(spark, root).where(date_range(from_date, to_date).contains("event_time"))
    return ev.join(_cohort(spark, root, BUYERS, now), "distinct_id", "left_semi").select(*EVENT_COLUMNS)


def cohort_anti_join(spark: SparkSession, root: str, from_date=None, to_date=None, now=None) -> DataFrame:
    """Events in range of users outside the buyers cohort (a left anti join)."""
    ev = events(spark, root).where(date_range(from_date, to_date).contains("event_time"))
    return ev.join(_cohort(spark, root, BUYERS, now), "distinct_id", "left_anti").select(*EVENT_COLUMNS)


def users_in_cohort(spark: SparkSession, root: str, members_only: bool = False, now=None) -> DataFrame:
    """Profiles with a membership mark for the buyers cohort, or only the members."""
    prof = _profiles(spark, root)
    flag = _cohort(spark, root, BUYERS, now).select("distinct_id", F.lit(True).alias("_m"))
    out = prof.join(flag, "distinct_id", "left").select(
        "distinct_id", "last_seen", text_prop("plan").alias("plan"),
        F.coalesce("_m", F.lit(False)).alias("in_cohort"))
    return out.where("in_cohort") if members_only else out


def users_count(spark: SparkSession, root: str, plan: str = "pro") -> DataFrame:
    """Number of current profiles matching a property filter, beside all profiles."""
    prof = _profiles(spark, root)
    return prof.agg(F.count_if(F.coalesce(text_prop("plan") == F.lit(plan), F.lit(False))).alias("matching"),
                    F.count("*").alias("profiles"))


def users_lookup(spark: SparkSession, root: str, ids: list[str] | None = None, day: str = "2025-05-31") -> DataFrame:
    """Current profiles of the given ids, each once; by default the users who purchased on ``day``."""
    prof = ps.profiles_table(_profiles(spark, root))
    if ids is not None:
        wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "distinct_id string")
    else:
        d = date_range(day, day)
        wanted = events(spark, root, ["Purchase"], d).select("distinct_id").distinct()
    return prof.join(wanted, "distinct_id", "left_semi")


def behavior_property(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Daily page views split by a property derived from behavior: the viewer's purchases in range.

    The per-user count is one row per user, so attaching it to events never
    pairs events with events.
    """
    rng = date_range(from_date, to_date)
    ev = events(spark, root).where(rng.contains("event_time"))
    per_user = ev.groupBy("distinct_id").agg(F.count_if(F.col("event_name") == "Purchase").alias("purchases"))
    tier = F.when(F.col("purchases") == 0, "none").when(F.col("purchases") == 1, "one").otherwise("repeat")
    views = ev.where(F.col("event_name") == "Page View").join(per_user, "distinct_id")
    return views.groupBy(F.to_date("event_time").alias("day"), tier.alias("buyer_tier")) \
        .agg(F.count("*").cast("bigint").alias("events"), F.countDistinct("distinct_id").cast("bigint").alias("users"))


def join_lookup(spark: SparkSession, root: str, name: str = "campaigns", key: str = "utm_campaign") -> DataFrame:
    """Events carrying a campaign, with the campaign lookup's columns (left join on a unique key)."""
    rows, _ = lk.keyed_rows(lk.csv_rows(read_table(spark, root, "lookup_lines"), name), key)
    dim = small_side(rows.drop("line_no"))
    ev = events(spark, root).select(*EVENT_COLUMNS, text_prop(key).alias(key)).where(F.col(key).isNotNull())
    return ev.join(dim, key, "left")


def join_profiles(spark: SparkSession, root: str, event: str = "Purchase", from_date=None,
                  to_date=None) -> DataFrame:
    """Events of a range with the user's current plan and city from their profile (NULL without one)."""
    ev = events(spark, root).where((F.col("event_name") == event)
                                   & date_range(from_date, to_date).contains("event_time"))
    prof = _profiles(spark, root).select("distinct_id", text_prop("plan").alias("plan"),
                                         text_prop("$city").alias("city"))
    return ev.select(*EVENT_COLUMNS).join(prof, "distinct_id", "left")


# Reference SQL (DuckDB) for profile jobs with their defaults, used by the
# tests. Current profiles: the greatest batch per id, then the greatest
# record text, as the Spark job breaks ties.
PROFILES_SQL = """
profiles AS (
  SELECT distinct_id, props FROM (
    SELECT batch, record, record ->> '$."$distinct_id"' AS distinct_id,
           json_extract(record, '$."$properties"') AS props
    FROM profile_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT'
      AND len(json_keys(record)) = len(list_distinct(json_keys(record)))
      AND json_type(record, '$."$distinct_id"') = 'VARCHAR' AND record ->> '$."$distinct_id"' <> ''
      AND json_type(record, '$."$properties"') = 'OBJECT'
      AND len(json_keys(record, '$."$properties"')) = len(list_distinct(json_keys(record, '$."$properties"'))))
  QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY batch DESC, record DESC) = 1
)"""


def _profile_text(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type(props, {path}) IS NULL OR json_type(props, {path}) = 'NULL' THEN NULL "
            f"WHEN json_type(props, {path}) = 'VARCHAR' THEN props ->> {path} "
            f"ELSE json_extract(props, {path})::VARCHAR END")


def _profile_number(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type(props, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(props, {path}) AS DOUBLE) "
            f"WHEN json_type(props, {path}) = 'VARCHAR' THEN TRY_CAST(trim(props ->> {path}) AS DOUBLE) END")


def _with_profiles(body: str) -> str:
    return "WITH " + PROFILES_SQL.strip() + "\n" + body.strip() + "\n"


USERS_TOP_K_SQL = _with_profiles(f"""
SELECT CAST(row_number() OVER (ORDER BY ltv DESC NULLS LAST, distinct_id) AS BIGINT) AS rank, distinct_id, ltv
FROM (SELECT distinct_id, {_profile_number('ltv')} AS ltv FROM profiles WHERE {_profile_text('plan')} = 'pro')
ORDER BY ltv DESC NULLS LAST, distinct_id LIMIT 100
""")

USERS_STATS_SQL = _with_profiles(f"""
, x AS (SELECT {_profile_number('ltv')} AS v FROM profiles)
SELECT count(*) AS profiles, count(v) AS n, min(v) AS min, max(v) AS max, quantile_cont(v, 0.9) AS p90,
       avg(v) AS mean, var_pop(v) AS variance, var_pop(v) * count(v) AS sum_of_squares
FROM x
""")

USERS_SEARCH_SQL = _with_profiles("""
SELECT DISTINCT p.distinct_id FROM profiles p, unnest(json_keys(p.props)) k(key)
WHERE json_type(p.props, '$."' || key || '"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
  AND contains(lower(CASE WHEN json_type(p.props, '$."' || key || '"') = 'VARCHAR'
                          THEN p.props ->> ('$."' || key || '"')
                          ELSE json_extract(p.props, '$."' || key || '"')::VARCHAR END), 'port')
""")

FLATTEN_PROFILES_SQL = _with_profiles(f"""
SELECT distinct_id,
       coalesce(try_strptime(props ->> '$."$last_seen"', '%Y-%m-%dT%H:%M:%S'),
                try_strptime(props ->> '$."$last_seen"', '%Y-%m-%d %H:%M:%S'),
                try_strptime(props ->> '$."$last_seen"', '%Y-%m-%dT%H:%M:%SZ')) AS last_seen,
       {_profile_text('$city')} AS city, {_profile_text('company_id')} AS company_id,
       {_profile_text('$email')} AS email, {_profile_text('$name')} AS name, {_profile_text('plan')} AS plan
FROM profiles
""")

# Profile history: within each run after an $unset, the value is the last
# $set so far, else the first $set_once of the run.
PROFILE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT distinct_id, property, changed_at, op, value FROM profile_changes)
, o AS (SELECT *, row_number() OVER (PARTITION BY distinct_id, property ORDER BY changed_at, op, value) AS rn FROM c)
, runs AS (SELECT *, sum(CASE WHEN op = '$unset' THEN 1 ELSE 0 END)
                       OVER (PARTITION BY distinct_id, property ORDER BY rn ROWS UNBOUNDED PRECEDING) AS g FROM o)
, state AS (
  SELECT *, op <> '$unset' AS is_set,
         CASE WHEN op <> '$unset' THEN coalesce(
           last_value(CASE WHEN op = '$set' THEN value END IGNORE NULLS)
             OVER (PARTITION BY distinct_id, property, g ORDER BY rn ROWS UNBOUNDED PRECEDING),
           first_value(CASE WHEN op = '$set_once' THEN value END IGNORE NULLS)
             OVER (PARTITION BY distinct_id, property, g ORDER BY rn ROWS UNBOUNDED PRECEDING)) END AS val
  FROM runs)
, changes AS (
  SELECT * FROM state
  QUALIFY is_set IS DISTINCT FROM coalesce(lag(is_set) OVER (PARTITION BY distinct_id, property ORDER BY rn), false)
       OR val IS DISTINCT FROM lag(val) OVER (PARTITION BY distinct_id, property ORDER BY rn))
, timed AS (SELECT *, lead(changed_at) OVER (PARTITION BY distinct_id, property ORDER BY rn) AS valid_to FROM changes)
SELECT distinct_id, property, val AS value, changed_at AS valid_from, valid_to FROM timed WHERE is_set
"""

PROFILES_AS_OF_SQL = PROFILE_HISTORY_SQL.replace(
    "FROM profile_changes)", "FROM profile_changes WHERE changed_at <= TIMESTAMP '2025-04-15 00:00:00')", 1
).replace("SELECT distinct_id, property, val AS value, changed_at AS valid_from, valid_to FROM timed WHERE is_set",
          "SELECT distinct_id, property, val AS value FROM timed WHERE is_set AND valid_to IS NULL")

JOIN_PROFILE_PROPERTIES_SQL = "WITH " + PROFILES_SQL.strip() + """
, """ + EVENTS_SQL.strip() + f"""
SELECT CAST(e.event_time AS DATE) AS day, p.plan, count(*) AS events
FROM events e LEFT JOIN (SELECT distinct_id, {_profile_text('plan')} AS plan FROM profiles) p
  ON p.distinct_id = e.distinct_id
WHERE e.event_name = 'Purchase' AND CAST(e.event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
GROUP BY ALL
"""

GROUP_ANALYTICS_SQL = with_events("""
, buys AS (SELECT CASE WHEN json_type(props, '$.company_id') = 'VARCHAR' THEN props ->> '$.company_id'
                       WHEN json_type(props, '$.company_id') IS NULL OR json_type(props, '$.company_id') = 'NULL'
                       THEN NULL ELSE json_extract(props, '$.company_id')::VARCHAR END AS group_id, distinct_id
           FROM events
           WHERE event_name = 'Purchase' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')
, industries AS (
  SELECT group_id, CASE WHEN count(DISTINCT ind) = 1 AND count(*) = count(ind) THEN min(ind) END AS industry
  FROM (SELECT DISTINCT group_id,
               CASE WHEN json_type(properties, '$.industry') = 'VARCHAR' THEN properties ->> '$.industry'
                    WHEN json_type(properties, '$.industry') IS NULL OR json_type(properties, '$.industry') = 'NULL'
                    THEN NULL ELSE json_extract(properties, '$.industry')::VARCHAR END AS ind
        FROM group_profiles
        WHERE group_key = 'company_id' AND json_valid(properties) AND json_type(properties) = 'OBJECT')
  GROUP BY group_id)
SELECT b.group_id, count(*) AS purchases, count(DISTINCT b.distinct_id) AS buyers, i.industry
FROM buys b LEFT JOIN industries i ON i.group_id = b.group_id
WHERE b.group_id IS NOT NULL GROUP BY b.group_id, i.industry
""")
