"""Funnel jobs over the export lines of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.props import number_prop, text_prop
from eventlens.operators import funnels as fn
from eventlens.operators.reentry import best_attempt_counts
from eventlens.operators.sessions import number_sessions
from eventlens.plans.common import date_range, events, group_events, with_events

# The store's purchase path, the default funnel.
PURCHASE_STEPS = ["View Item", "Add To Cart", "Checkout Started", "Purchase"]


def funnel_ordered(spark: SparkSession, root: str, steps=None, window: int = 14, unit: str = "day",
                   from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel: users reaching each step, ratios and mean times."""
    return fn.ordered_funnel(events(spark, root), date_range(from_date, to_date),
                             steps or PURCHASE_STEPS, window, unit)


def company_funnel(spark: SparkSession, root: str, steps=None, window: int = 14, unit: str = "day",
                      from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel of companies: each step may be done by any member."""
    table = fn.ordered_funnel(group_events(spark, root), date_range(from_date, to_date), steps or PURCHASE_STEPS, window, unit)
    return table.select("step", "event", F.col("users").alias("companies"), "step_conv_ratio", "overall_conv_ratio")


def funnel_breakdown(spark: SparkSession, root: str, steps=None, prop: str = "$os", window: int = 14,
                     from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel per segment taken from the entry event."""
    return fn.funnel_breakdown(events(spark, root), date_range(from_date, to_date),
                               steps or PURCHASE_STEPS, text_prop(prop), window)


def funnel_trends(spark: SparkSession, root: str, steps=None, window: int = 14,
                  from_date=None, to_date=None) -> DataFrame:
    """Conversion of the funnel by Monday week of entry."""
    return fn.funnel_trends(events(spark, root), date_range(from_date, to_date),
                            steps or PURCHASE_STEPS, window)


def funnel_time_to_convert(spark: SparkSession, root: str, steps=None, window: int = 14,
                           from_date=None, to_date=None) -> DataFrame:
    """Distribution and median of time from the first to the last step."""
    return fn.time_to_convert(events(spark, root), date_range(from_date, to_date),
                              steps or PURCHASE_STEPS, window)


def funnel_daily_rollup(spark: SparkSession, root: str, steps=None, window: int = 14,
                        from_date=None, to_date=None) -> DataFrame:
    """Per-day funnel step counts summed over the range, ratios recomputed."""
    return fn.daily_rollup(events(spark, root), date_range(from_date, to_date),
                           steps or PURCHASE_STEPS, window)


def funnel_exclusions(spark: SparkSession, root: str, steps=None, excluded: str = "Error",
                      from_step: int = 1, to_step: int = 2, window: int = 14,
                      from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel dropping attempts with an Error between steps 2 and 3."""
    return fn.funnel_with_exclusion(events(spark, root), date_range(from_date, to_date),
                                    steps or PURCHASE_STEPS, excluded, from_step, to_step, window)


def funnel_hold_constant(spark: SparkSession, root: str, steps=None, held=("mp_lib",), window: int = 14,
                         from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel whose steps share one value of the held property."""
    return fn.funnel_hold_constant(events(spark, root), date_range(from_date, to_date),
                                   steps or PURCHASE_STEPS, [text_prop(h) for h in held], window)


def funnel_sessions(spark: SparkSession, root: str, steps=None, gap_minutes: int = 30,
                    from_date=None, to_date=None) -> DataFrame:
    """Funnel converting inside one session, counting sessions."""
    ev = number_sessions(events(spark, root), gap_minutes * 60)
    return fn.session_funnel(ev, date_range(from_date, to_date),
                             steps or ["View Item", "Add To Cart", "Purchase"])


def funnel_any_order(spark: SparkSession, root: str, steps=None, window: int = 14,
                     from_date=None, to_date=None) -> DataFrame:
    """All steps within the window in any order."""
    return fn.any_order_funnel(events(spark, root), date_range(from_date, to_date),
                               steps or ["Search", "View Item", "Add To Cart"], window)


def funnel_step_frequency(spark: SparkSession, root: str, steps=None, window: int = 14,
                          from_date=None, to_date=None) -> DataFrame:
    """How often users repeat a step before reaching the next."""
    return fn.step_repeats(events(spark, root), date_range(from_date, to_date),
                           steps or PURCHASE_STEPS, window)


def funnel_top_paths(spark: SparkSession, root: str, steps=None, top: int = 10, window: int = 14,
                     from_date=None, to_date=None) -> DataFrame:
    """Commonest event sequences between consecutive funnel steps."""
    return fn.paths_between_steps(events(spark, root), date_range(from_date, to_date),
                                  steps or PURCHASE_STEPS, top, window)


def funnel_attempts(spark: SparkSession, root: str, steps=None, mode: str = "basic", window: int = 14,
                    from_date=None, to_date=None) -> DataFrame:
    """Attempts reaching each step, with re-entry after the window expires."""
    return fn.funnel_attempt_counts(events(spark, root), date_range(from_date, to_date),
                                    steps or PURCHASE_STEPS, mode, window)


# Reference SQL (DuckDB) for the default funnels, used by the tests. Each step
# is found by a correlated lookup of the earliest later event of that step,
# a different method from the Spark join rounds.
def _chain_sql(steps: list[str], where_entry: str = "TRUE", extra_entry_cols: str = "") -> str:
    q = [f"""
, s1 AS (
  SELECT distinct_id, event_time AS t1, insert_id AS i1{extra_entry_cols}
  FROM events
  WHERE event_name = '{steps[0]}' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
    AND {where_entry}
  QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id) = 1)"""]
    for k in range(2, len(steps) + 1):
        q.append(f"""
, s{k} AS (
  SELECT p.*, e.event_time AS t{k}, e.insert_id AS i{k}
  FROM s{k - 1} p JOIN events e
    ON e.distinct_id = p.distinct_id AND e.event_name = '{steps[k - 1]}'
   AND (e.event_time > p.t{k - 1} OR (e.event_time = p.t{k - 1} AND e.insert_id > p.i{k - 1}))
   AND e.event_time <= p.t1 + INTERVAL 14 DAY
  QUALIFY row_number() OVER (PARTITION BY p.distinct_id ORDER BY e.event_time, e.insert_id) = 1)""")
    return "".join(q)


def _secs(a: str, b: str) -> str:
    return f"(epoch_us({a}) - epoch_us({b})) / 1e6"


_S = PURCHASE_STEPS
FUNNEL_ORDERED_SQL = with_events(_chain_sql(_S) + "\n, per_step AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT {k} AS step, '{_S[k - 1]}' AS event, count(*) AS users, "
    + (f"avg({_secs(f't{k}', f't{k - 1}')}) AS avg_time, avg({_secs(f't{k}', 't1')}) AS avg_time_from_start"
       if k > 1 else "CAST(NULL AS DOUBLE) AS avg_time, 0.0 AS avg_time_from_start")
    + f" FROM s{k}" for k in range(1, len(_S) + 1)) + """)
SELECT CAST(step AS BIGINT) AS step, event, users,
       CASE WHEN step = 1 THEN 1.0
            WHEN lag(users) OVER (ORDER BY step) = 0 THEN 0.0
            ELSE users / lag(users) OVER (ORDER BY step) END AS step_conv_ratio,
       CASE WHEN first_value(users) OVER (ORDER BY step) = 0 THEN 0.0
            ELSE users / first_value(users) OVER (ORDER BY step) END AS overall_conv_ratio,
       avg_time, avg_time_from_start
FROM per_step
""")

FUNNEL_PROPERTY_PERCENTILES_SQL = with_events(_chain_sql(["View Item", "Add To Cart", "Purchase"]) + """
, filled AS (SELECT 1 AS step, i1 AS insert_id FROM s1 UNION ALL SELECT 2, i2 FROM s2 UNION ALL SELECT 3, i3 FROM s3)
, vals AS (
  SELECT step, CASE WHEN json_type(props, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN CAST(json_extract(props, '$.price') AS DOUBLE)
                    WHEN json_type(props, '$.price') = 'VARCHAR' THEN TRY_CAST(trim(props ->> '$.price') AS DOUBLE) END AS v
  FROM filled JOIN events USING (insert_id))
SELECT CAST(n.step AS BIGINT) AS step, n.event, count(vals.step) AS users, count(v) AS n, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99
FROM (VALUES (1, 'View Item'), (2, 'Add To Cart'), (3, 'Purchase')) n(step, event) LEFT JOIN vals ON vals.step = n.step
GROUP BY n.step, n.event
""")

FUNNEL_TRENDS_SQL = with_events(_chain_sql(_S) + f"""
, entered AS (SELECT CAST(date_trunc('week', t1) AS DATE) AS week, count(*) AS entered FROM s1 GROUP BY 1)
, conv AS (SELECT CAST(date_trunc('week', t1) AS DATE) AS week, count(*) AS converted FROM s{len(_S)} GROUP BY 1)
SELECT e.week, e.entered, coalesce(c.converted, 0) AS converted,
       coalesce(c.converted, 0) / e.entered AS rate
FROM entered e LEFT JOIN conv c ON c.week = e.week
""")

FUNNEL_TIME_TO_CONVERT_SQL = with_events(_chain_sql(_S) + f"""
SELECT count(*) AS converted,
       quantile_cont({_secs(f't{len(_S)}', 't1')}, 0.5) AS median,
       quantile_cont({_secs(f't{len(_S)}', 't1')}, 0.25) AS p25,
       quantile_cont({_secs(f't{len(_S)}', 't1')}, 0.75) AS p75,
       avg({_secs(f't{len(_S)}', 't1')}) AS mean
FROM s{len(_S)}
""")

FUNNEL_BREAKDOWN_SQL = with_events(_chain_sql(
    _S, extra_entry_cols=""",
         CASE WHEN json_type(props, '$."$os"') IS NULL OR json_type(props, '$."$os"') = 'NULL' THEN NULL
              WHEN json_type(props, '$."$os"') = 'VARCHAR' THEN props ->> '$."$os"'
              ELSE json_extract(props, '$."$os"')::VARCHAR END AS segment""") + "\n, per_step AS (\n"
    + "\nUNION ALL\n".join(f"  SELECT segment, {k} AS step, count(*) AS users FROM s{k} GROUP BY segment"
                           for k in range(1, len(_S) + 1)) + """)
, segs AS (SELECT DISTINCT segment FROM s1)
, grid AS (SELECT segment, CAST(k AS BIGINT) AS step FROM segs, range(1, """ + str(len(_S) + 1) + """) t(k))
SELECT g.segment, g.step, coalesce(p.users, 0) AS users,
       coalesce(p.users, 0) / first_value(coalesce(p.users, 0)) OVER (PARTITION BY g.segment ORDER BY g.step)
         AS overall_conv_ratio
FROM grid g LEFT JOIN per_step p ON p.segment IS NOT DISTINCT FROM g.segment AND p.step = g.step
""")


def _every_entry_sql(steps: list[str]) -> str:
    """Per entry event in range, the chain of later steps matched from it."""
    q = [f"""
, a1 AS (
  SELECT distinct_id, insert_id AS nid, event_time AS t1, insert_id AS i1 FROM events
  WHERE event_name = '{steps[0]}' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31')"""]
    for k in range(2, len(steps) + 1):
        q.append(f"""
, a{k} AS (
  SELECT p.*, m.t{k}, m.i{k} FROM a{k - 1} p LEFT JOIN (
    SELECT p.nid, e.event_time AS t{k}, e.insert_id AS i{k}
    FROM a{k - 1} p JOIN events e
      ON e.distinct_id = p.distinct_id AND e.event_name = '{steps[k - 1]}'
     AND (e.event_time > p.t{k - 1} OR (e.event_time = p.t{k - 1} AND e.insert_id > p.i{k - 1}))
     AND e.event_time <= p.t1 + INTERVAL 14 DAY
    QUALIFY row_number() OVER (PARTITION BY p.nid ORDER BY e.event_time, e.insert_id) = 1) m ON m.nid = p.nid)""")
    return "".join(q)


# Basic re-entry: a recursive walk from each user's first entry to the first
# entry strictly after the current attempt's deadline.
FUNNEL_ATTEMPTS_SQL = with_events(_every_entry_sql(_S) + """
, nexts AS (
  SELECT c.nid, n.nid AS next_nid FROM a1 c JOIN a1 n
    ON n.distinct_id = c.distinct_id AND n.t1 > c.t1 + INTERVAL 14 DAY
  QUALIFY row_number() OVER (PARTITION BY c.nid ORDER BY n.t1, n.nid) = 1)
, chosen AS (
  WITH RECURSIVE walk(nid) AS (
    SELECT nid FROM a1 QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY t1, nid) = 1
    UNION ALL
    SELECT x.next_nid FROM walk w JOIN nexts x ON x.nid = w.nid)
  SELECT nid FROM walk)
SELECT CAST(k AS BIGINT) AS step, CASE k """ + " ".join(
    f"WHEN {k} THEN count(a.t{k})" for k in range(1, len(_S) + 1)) + f""" END AS attempts
FROM a{len(_S)} a JOIN chosen USING (nid), range(1, {len(_S) + 1}) t(k) GROUP BY k
""")


def funnel_property_math(spark: SparkSession, root: str, steps=None, prop: str = "price", window: int = 14,
                         from_date=None, to_date=None) -> DataFrame:
    """Per funnel step: statistics of a numeric property on the event that filled it."""
    return fn.step_property_stats(events(spark, root), date_range(from_date, to_date), steps or PURCHASE_STEPS,
                                  number_prop(prop), window)


def funnel_property_percentiles(spark: SparkSession, root: str, steps=None, prop: str = "price", window: int = 14,
                                from_date=None, to_date=None) -> DataFrame:
    """Per funnel step: exact percentiles of a numeric property on the event that filled it."""
    points = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    return fn.step_property_percentiles(events(spark, root), date_range(from_date, to_date),
                                        steps or ["View Item", "Add To Cart", "Purchase"], number_prop(prop), points, window)


def funnel_compare(spark: SparkSession, root: str, steps=None, window: int = 14, from_date="2025-05-01",
                   to_date="2025-05-31") -> DataFrame:
    """The ordered funnel of a range beside the same funnel over the preceding equal range."""
    rng = date_range(from_date, to_date)
    ev = events(spark, root)
    cur = fn.ordered_funnel(ev, rng, steps or PURCHASE_STEPS, window)
    prev = fn.ordered_funnel(ev, rng.shifted(-rng.days), steps or PURCHASE_STEPS, window)
    return cur.select("step", "event", "users", "overall_conv_ratio").join(
        prev.select("step", F.col("users").alias("previous_users"),
                    F.col("overall_conv_ratio").alias("previous_conv_ratio")), "step")


def funnel_step_filters(spark: SparkSession, root: str, min_price: float = 50.0, window: int = 14,
                        from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel with a filter on one step: the purchase must cost at least ``min_price``."""
    steps = [fn.Step("View Item"), fn.Step("Add To Cart"), fn.Step("Checkout Started"),
             fn.Step("Purchase", where=F.coalesce(number_prop("price") >= min_price, F.lit(False)),
                     label="Purchase (price >= %g)" % min_price)]
    return fn.ordered_funnel(events(spark, root), date_range(from_date, to_date), steps, window)


def funnel_window(spark: SparkSession, root: str, steps=None, window: int = 2, unit: str = "hour",
                  from_date=None, to_date=None) -> DataFrame:
    """Ordered funnel with a short conversion window measured from the first step."""
    return fn.ordered_funnel(events(spark, root), date_range(from_date, to_date), steps or PURCHASE_STEPS,
                             window, unit)


def funnel_totals(spark: SparkSession, root: str, steps=None, window: int = 14, from_date=None,
                  to_date=None) -> DataFrame:
    """Per step: attempts (re-entry after the window), unique users and unique conversion rate."""
    rng = date_range(from_date, to_date)
    ev, steps = fn.written_steps(events(spark, root), steps or PURCHASE_STEPS)
    att = fn.funnel_attempt_counts(ev, rng, steps, "basic", window)
    uni = fn.ordered_funnel(ev, rng, steps, window)
    return uni.select("step", "event", F.col("users").alias("unique"),
                      F.col("overall_conv_ratio").alias("conversion_rate_unique")).join(att, "step") \
        .select("step", "event", "attempts", "unique", "conversion_rate_unique")


def funnel_optimized_reentry(spark: SparkSession, root: str, steps=None, window: int = 14,
                             from_date=None, to_date=None) -> DataFrame:
    """Attempts per step when each window keeps only the user's best attempt."""
    return best_attempt_counts(events(spark, root), date_range(from_date, to_date), steps or PURCHASE_STEPS, window)


def funnel_reentry(spark: SparkSession, root: str, steps=None, mode: str = "aggressive", window: int = 14,
                   from_date=None, to_date=None) -> DataFrame:
    """Attempts per step when a user may start again right after converting as well as after the window."""
    return fn.funnel_attempt_counts(events(spark, root), date_range(from_date, to_date),
                                    steps or PURCHASE_STEPS, mode, window)


# Any-order funnel: the clock starts at the first event of any step in range;
# step k counts users with k distinct steps done by the deadline.
FUNNEL_ANY_ORDER_SQL = with_events("""
, starts AS (SELECT distinct_id, min(event_time) AS t0 FROM events
             WHERE event_name IN ('Search', 'View Item', 'Add To Cart')
               AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
             GROUP BY distinct_id)
, done AS (SELECT s.distinct_id, count(DISTINCT e.event_name) AS k FROM starts s JOIN events e
             ON e.distinct_id = s.distinct_id AND e.event_name IN ('Search', 'View Item', 'Add To Cart')
            AND e.event_time >= s.t0 AND e.event_time <= s.t0 + INTERVAL 14 DAY
           GROUP BY s.distinct_id)
, steps AS (SELECT CAST(n AS BIGINT) AS step FROM range(1, 4) t(n))
SELECT st.step, count(d.distinct_id) AS users,
       count(d.distinct_id) / (SELECT count(*) FROM done) AS overall_conv_ratio
FROM steps st LEFT JOIN done d ON d.k >= st.step GROUP BY st.step
""")


def _keyed_chain_sql(steps: list[str], key: str, source: str = "events", deadline: str = "p.t1 + INTERVAL 14 DAY",
                     entry_where: str = "TRUE", match_key: str | None = None) -> str:
    """Step chains keyed by ``distinct_id`` plus ``key`` (an entry day or a session)."""
    q = [f"""
, k1 AS (
  SELECT distinct_id, {key} AS k, event_time AS t1, insert_id AS i1 FROM {source}
  WHERE event_name = '{steps[0]}' AND CAST(event_time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
    AND {entry_where}
  QUALIFY row_number() OVER (PARTITION BY distinct_id, {key} ORDER BY event_time, insert_id) = 1)"""]
    for n in range(2, len(steps) + 1):
        same = f"AND e.{match_key} = p.k" if match_key else ""
        q.append(f"""
, k{n} AS (
  SELECT p.*, e.event_time AS t{n}, e.insert_id AS i{n}
  FROM k{n - 1} p JOIN {source} e
    ON e.distinct_id = p.distinct_id AND e.event_name = '{steps[n - 1]}' {same}
   AND (e.event_time > p.t{n - 1} OR (e.event_time = p.t{n - 1} AND e.insert_id > p.i{n - 1}))
   AND e.event_time <= {deadline}
  QUALIFY row_number() OVER (PARTITION BY p.distinct_id, p.k ORDER BY e.event_time, e.insert_id) = 1)""")
    return "".join(q)


FUNNEL_DAILY_ROLLUP_SQL = with_events(_keyed_chain_sql(_S, "CAST(event_time AS DATE)") + """
, counts AS (""" + " UNION ALL ".join(f"SELECT {n} AS step, count(*) AS c FROM k{n}" for n in range(1, 5)) + """)
SELECT CAST(step AS BIGINT) AS step, c AS count,
       CASE WHEN step = 1 THEN 1.0 WHEN lag(c) OVER (ORDER BY step) = 0 THEN 0.0
            ELSE c / lag(c) OVER (ORDER BY step) END AS step_conv_ratio,
       CASE WHEN first_value(c) OVER (ORDER BY step) = 0 THEN 0.0 ELSE c / first_value(c) OVER (ORDER BY step) END
         AS overall_conv_ratio
FROM counts
""")

_SESSION_STEPS = ["View Item", "Add To Cart", "Purchase"]
FUNNEL_SESSIONS_SQL = with_events("""
, gaps AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY distinct_id ORDER BY event_time, insert_id))
, sessioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY distinct_id ORDER BY event_time, insert_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM gaps)""" + _keyed_chain_sql(_SESSION_STEPS, "session_index", "sessioned", "TIMESTAMP '2200-01-01'",
                   match_key="session_index") + """
""" + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST({n} AS BIGINT) AS step, count(*) AS sessions FROM k{n}" for n in range(1, 4)) + ")\n")

FUNNEL_STEP_FREQUENCY_SQL = with_events(_chain_sql(_S) + "\n" + "SELECT * FROM (" + " UNION ALL ".join(f"""
  SELECT CAST({k} AS BIGINT) AS step, repeats, count(*) AS users FROM (
    SELECT s.distinct_id, (SELECT count(*) FROM events e
                           WHERE e.distinct_id = s.distinct_id AND e.event_name = '{_S[k - 1]}'
                             AND (e.event_time > s.t{k} OR (e.event_time = s.t{k} AND e.insert_id > s.i{k}))
                             AND (e.event_time < s.t{k + 1} OR (e.event_time = s.t{k + 1} AND e.insert_id < s.i{k + 1})))
                          AS repeats
    FROM s{k + 1} s) GROUP BY repeats""" for k in range(1, len(_S))) + ")\n")

FUNNEL_TOP_PATHS_SQL = with_events(_chain_sql(_S) + "\n" + "SELECT * FROM (" + " UNION ALL ".join(f"""
  (SELECT CAST({k} AS BIGINT) AS step, path, count(*) AS users FROM (
    SELECT s.distinct_id, coalesce((SELECT list(e.event_name ORDER BY e.event_time, e.insert_id) FROM events e
                           WHERE e.distinct_id = s.distinct_id
                             AND (e.event_time > s.t{k} OR (e.event_time = s.t{k} AND e.insert_id > s.i{k}))
                             AND (e.event_time < s.t{k + 1} OR (e.event_time = s.t{k + 1} AND e.insert_id < s.i{k + 1}))),
                          []::VARCHAR[]) AS path
    FROM s{k + 1} s) GROUP BY path ORDER BY users DESC, array_to_string(path, chr(1)) LIMIT 10)"""
    for k in range(1, len(_S))) + ")\n")


FUNNEL_EXCLUSIONS_SQL = with_events(_chain_sql(_S) + """
, wide AS (SELECT s1.distinct_id, s1.t1, s2.t2, s2.i2, s3.t3, s3.i3, s4.t4 FROM s1
           LEFT JOIN (SELECT distinct_id, t2, i2 FROM s2) s2 USING (distinct_id)
           LEFT JOIN (SELECT distinct_id, t3, i3 FROM s3) s3 USING (distinct_id)
           LEFT JOIN (SELECT distinct_id, t4 FROM s4) s4 USING (distinct_id))
, kept AS (SELECT * FROM wide w WHERE w.t2 IS NULL OR NOT EXISTS (
             SELECT 1 FROM events e WHERE e.distinct_id = w.distinct_id AND e.event_name = 'Error'
               AND (e.event_time > w.t2 OR (e.event_time = w.t2 AND e.insert_id > w.i2))
               AND CASE WHEN w.t3 IS NOT NULL
                        THEN e.event_time < w.t3 OR (e.event_time = w.t3 AND e.insert_id < w.i3)
                        ELSE e.event_time <= w.t1 + INTERVAL 14 DAY END))
SELECT * FROM (VALUES (1), (2), (3), (4)) v(step_no), LATERAL (
  SELECT CAST(v.step_no AS BIGINT) AS step,
         CASE v.step_no WHEN 1 THEN count(t1) WHEN 2 THEN count(t2) WHEN 3 THEN count(t3) ELSE count(t4) END AS users
  FROM kept)
""").replace("SELECT * FROM (VALUES (1), (2), (3), (4)) v(step_no), LATERAL (", "SELECT step, users FROM (VALUES (1), (2), (3), (4)) v(step_no), LATERAL (")

FUNNEL_HOLD_CONSTANT_SQL = with_events("""
, held AS (SELECT *, coalesce(CASE WHEN json_type(props, '$.mp_lib') IS NULL OR json_type(props, '$.mp_lib') = 'NULL'
                                   THEN NULL
                                   WHEN json_type(props, '$.mp_lib') = 'VARCHAR' THEN props ->> '$.mp_lib'
                                   ELSE json_extract(props, '$.mp_lib')::VARCHAR END, chr(0) || 'missing') AS h
           FROM events)""" + _keyed_chain_sql(_S, "h", "held", match_key="h") + """
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT CAST({n} AS BIGINT) AS step, count(DISTINCT distinct_id) AS users FROM k{n}" for n in range(1, 5)) + ")\n")


def funnel_mixed_order(spark: SparkSession, root: str,
                       blocks=(("Search", "View Item"), ("Add To Cart",), ("Checkout Started", "Purchase")),
                       window: int = 14, from_date=None, to_date=None) -> DataFrame:
    """Blocks of steps in order, any order inside a block: browse (search and view), cart, then check out and pay."""
    return fn.mixed_order_funnel(events(spark, root), date_range(from_date, to_date), [list(b) for b in blocks],
                                 window)
