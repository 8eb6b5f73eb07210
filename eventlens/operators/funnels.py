"""Conversion funnels.

Matching rules: events are ordered by ``(event_time, insert_id)``. An
attempt starts at the key's first entry event in the range; each next step
is the earliest later event of that step, no later than the deadline
(entry time plus the conversion window, inclusive). One event fills one
step, because each match must be strictly later than the previous one.

The matcher works in join rounds instead of one window over each user's
whole history. Round 1 takes the entry per key with a partial aggregate.
Round k joins the events of step k to the one-row-per-key state of round
k-1 and keeps the earliest qualifying event per key. A key is the actor
(``distinct_id``) plus optional columns such as a held property value, an
entry day or a session number. Each round shuffles only that step's
events; a heavy actor is split by adaptive skew-join handling and its
aggregation is combined map-side, so no task has to hold one actor's
whole history.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.joins import left_with_nulls
from eventlens.functions.calendar import DateRange, add_interval, seconds_between
from eventlens.functions.stats import exact_percentiles, safe_ratio
from eventlens.operators.percentiles import exact_percentiles_by
from eventlens.session import write_table

MAX_STEPS = 100
WINDOW_UNITS = ("second", "minute", "hour", "day", "week", "month")
FAR_FUTURE_DAYS = 365 * 100


@dataclass(frozen=True)
class Step:
    """One funnel step: an event name and an optional extra predicate."""

    event: str
    where: Column | None = field(default=None, compare=False)
    label: str | None = None

    @property
    def name(self) -> str:
        return self.label or self.event


def as_steps(steps) -> list[Step]:
    out = [s if isinstance(s, Step) else Step(str(s)) for s in steps]
    if not 2 <= len(out) <= MAX_STEPS:
        raise ValueError(f"a funnel needs 2 to {MAX_STEPS} steps")
    return out


def check_window(n: int, unit: str) -> None:
    if unit not in WINDOW_UNITS:
        raise ValueError(f"unknown conversion window unit {unit!r}")
    days = {"second": 1 / 86400, "minute": 1 / 1440, "hour": 1 / 24, "day": 1, "week": 7,
            "month": 31}[unit] * n
    if n < 1 or days > 367:
        raise ValueError("the conversion window must be positive and at most about a year")


def _step_events(events: DataFrame, step: Step) -> DataFrame:
    ev = events.where(F.col("event_name") == step.event)
    if step.where is not None:
        ev = ev.where(step.where)
    return ev


def written_steps(events: DataFrame, steps, **columns: Column) -> tuple[DataFrame, list[Step]]:
    """Write the events of all steps once and return steps that pick theirs from that table.

    ``columns`` are taken from the properties, which are not written themselves.
    Jobs that run in several rounds would otherwise parse the export anew in each.
    """
    steps = as_steps(steps)
    mine = {f"step_{k}": F.coalesce((F.col("event_name") == s.event) & (F.lit(True) if s.where is None else s.where), F.lit(False))
            for k, s in enumerate(steps, start=1)}
    found = events.select("distinct_id", "event_name", "event_time", "insert_id", *[c.alias(name) for name, c in (mine | columns).items()])
    found = write_table(found.where(F.greatest(*mine)), "funnel-step-events")
    return found, [Step(s.event, F.col(name), s.label) for s, name in zip(steps, mine)]


def match_steps(events: DataFrame, rng: DateRange, steps, window: int = 14, unit: str = "day",
                keys: list[str] | None = None, entry_extra: dict[str, Column] | None = None,
                entry_key: dict[str, Column] | None = None) -> list[DataFrame]:
    """Run the matching rounds.

    Returns one DataFrame per step, each with one row per key that reached
    it: the key columns, ``entry_extra`` columns taken from the entry event,
    ``t1`` and ``deadline``, and ``t`` / ``iid`` (this step's event) plus
    ``t_prev`` (the previous step's time; NULL at step 1).

    ``entry_key`` adds key columns computed on the entry events (such as the
    entry day); they exist only on the state side, so later steps join on
    ``keys`` alone and filter by time.
    """
    steps = as_steps(steps)
    if unit != "session":
        check_window(window, unit)
    keys = list(keys or ["distinct_id"])
    extra = dict(entry_extra or {})
    ekey = dict(entry_key or {})
    names = sorted({s.event for s in steps})
    ev = events.where(F.col("event_name").isin(*names) & (F.col("event_time") >= F.lit(rng.start_ts)))

    first = _step_events(ev, steps[0]).where(rng.contains("event_time"))
    first = first.select(*keys, *[c.alias(k) for k, c in ekey.items()],
                         F.struct("event_time", "insert_id", *[c.alias(k) for k, c in extra.items()]).alias("e"))
    group = keys + list(ekey)
    entries = first.groupBy(*group).agg(F.min_by("e", F.struct("e.event_time", "e.insert_id")).alias("e"))
    deadline = (F.timestamp_add("DAY", F.lit(FAR_FUTURE_DAYS), F.col("e.event_time")) if unit == "session"
                else add_interval(F.col("e.event_time"), window, unit))
    state = entries.select(*group, *[F.col("e." + k).alias(k) for k in extra],
                           F.col("e.event_time").alias("t1"), deadline.alias("deadline"),
                           F.col("e.event_time").alias("t"), F.col("e.insert_id").alias("iid"),
                           F.lit(None).cast("timestamp").alias("t_prev"))
    rounds = [state]
    carry = group + list(extra) + ["t1", "deadline"]
    for step in steps[1:]:
        cand = _step_events(ev, step).select(*keys, F.col("event_time").alias("ct"),
                                             F.col("insert_id").alias("ci"))
        prev = state.select(*carry, F.col("t").alias("pt"), F.col("iid").alias("pi"))
        j = cand.join(prev, keys).where(
            (F.struct("ct", "ci") > F.struct("pt", "pi")) & (F.col("ct") <= F.col("deadline")))
        state = j.groupBy(*carry, "pt").agg(F.min(F.struct("ct", "ci")).alias("m")).select(
            *carry, F.col("m.ct").alias("t"), F.col("m.ci").alias("iid"), F.col("pt").alias("t_prev"))
        rounds.append(state)
    return rounds


def wide_attempts(rounds: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row per key with ``t1..tn`` and ``i1..in`` (NULL where not reached)."""
    base = rounds[0]
    cols = [c for c in base.columns if c not in ("t", "iid", "t_prev")]
    wide = base.select(*cols, F.col("t").alias("t_1"), F.col("iid").alias("i_1"))
    for k, r in enumerate(rounds[1:], start=2):
        wide = wide.join(r.select(*keys, F.col("t").alias(f"t_{k}"), F.col("iid").alias(f"i_{k}")),
                         keys, "left")
    return wide


def step_table(rounds: list[DataFrame], steps, by: list[str] | None = None) -> DataFrame:
    """Per step (and segment): users, both conversion ratios and mean times in seconds."""
    steps = as_steps(steps)
    by = list(by or [])
    parts = []
    for k, (r, s) in enumerate(zip(rounds, steps), start=1):
        parts.append(r.groupBy(*by).agg(
            F.count("*").alias("users"),
            F.avg(seconds_between(F.col("t_prev"), F.col("t"))).alias("avg_time"),
            F.avg(seconds_between(F.col("t1"), F.col("t"))).alias("avg_time_from_start"))
            .select(*by, F.lit(k).cast("bigint").alias("step"), F.lit(s.name).alias("event"),
                    "users", "avg_time", "avg_time_from_start"))
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    return add_ratios(t, by, "users")


def add_ratios(t: DataFrame, by: list[str], value: str) -> DataFrame:
    """Step ratio over the previous step (1.0 at step 1) and overall ratio over step 1."""
    w = Window.partitionBy(*by).orderBy("step")
    prev = F.lag(value).over(w)
    first = F.first(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return t.select("*", F.when(F.col("step") == 1, F.lit(1.0)).otherwise(
        safe_ratio(F.col(value), prev)).alias("step_conv_ratio"),
        safe_ratio(F.col(value), first).alias("overall_conv_ratio"))


def zero_fill_steps(t: DataFrame, steps, by: list[str], value: str) -> DataFrame:
    """Give every segment a row for every step."""
    spark = t.sparkSession
    steps = as_steps(steps)
    spine = spark.createDataFrame([(k, s.name) for k, s in enumerate(steps, start=1)],
                                  "step bigint, event string")
    if by:
        spine = t.select(*by).distinct().crossJoin(spine)
    return left_with_nulls(spine, t.drop("event"), by + ["step"]).fillna({value: 0})


def ordered_funnel(events: DataFrame, rng: DateRange, steps, window: int = 14,
                   unit: str = "day") -> DataFrame:
    """Users reaching each step, step and overall ratios, mean times."""
    rounds = match_steps(events, rng, steps, window, unit)
    t = zero_fill_steps(step_table(rounds, steps).drop("step_conv_ratio", "overall_conv_ratio"),
                        steps, [], "users")
    t = add_ratios(t, [], "users")
    return t.select("step", "event", F.col("users").cast("bigint"), "step_conv_ratio",
                    "overall_conv_ratio", "avg_time", "avg_time_from_start")


def funnel_breakdown(events: DataFrame, rng: DateRange, steps, segment: Column,
                     window: int = 14, unit: str = "day") -> DataFrame:
    """Funnel per segment, the segment taken from each key's entry event."""
    rounds = match_steps(events, rng, steps, window, unit, entry_extra={"segment": segment})
    t = step_table(rounds, steps, ["segment"]).drop("step_conv_ratio", "overall_conv_ratio")
    t = add_ratios(zero_fill_steps(t, steps, ["segment"], "users"), ["segment"], "users")
    return t.select("segment", "step", F.col("users").cast("bigint"), "overall_conv_ratio")


def funnel_trends(events: DataFrame, rng: DateRange, steps, window: int = 14, unit: str = "day",
                  period: str = "week") -> DataFrame:
    """Entered, converted and rate by the period of entry."""
    rounds = match_steps(events, rng, steps, window, unit)
    entered = rounds[0].groupBy(F.date_trunc(period, "t1").cast("date").alias(period)) \
        .agg(F.count("*").alias("entered"))
    conv = rounds[-1].groupBy(F.date_trunc(period, "t1").cast("date").alias(period)) \
        .agg(F.count("*").alias("converted"))
    out = entered.join(conv, period, "left").fillna({"converted": 0})
    return out.select(period, F.col("entered").cast("bigint"), F.col("converted").cast("bigint"),
                      safe_ratio(F.col("converted"), F.col("entered")).alias("rate"))


def time_to_convert(events: DataFrame, rng: DateRange, steps, window: int = 14,
                    unit: str = "day") -> DataFrame:
    """Converted keys and the distribution of seconds from step 1 to the last step."""
    rounds = match_steps(events, rng, steps, window, unit)
    secs = rounds[-1].select(seconds_between(F.col("t1"), F.col("t")).alias("s"))
    g = secs.agg(F.count("*").cast("bigint").alias("converted"),
                 exact_percentiles("s", [0.5, 0.25, 0.75]).alias("q"), F.avg("s").alias("mean"))
    return g.select("converted", F.col("q")[0].alias("median"), F.col("q")[1].alias("p25"),
                    F.col("q")[2].alias("p75"), "mean")


def daily_rollup(events: DataFrame, rng: DateRange, steps, window: int = 14,
                 unit: str = "day") -> DataFrame:
    """Sum of per-entry-day funnel counts over the range, with ratios recomputed.

    Each day's funnel is run as if the range were that day alone: a user's
    entry is their first step-1 event of the day. The entry day is part of
    the key, so a user can enter once per day.
    """
    rounds = match_steps(events, rng, steps, window, unit,
                         entry_key={"entry_day": F.to_date("event_time")})
    steps = as_steps(steps)
    parts = [r.agg(F.count("*").alias("count")).select(F.lit(k).cast("bigint").alias("step"), "count")
             for k, r in enumerate(rounds, start=1)]
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    t = add_ratios(t, [], "count")
    return t.select("step", F.col("count").cast("bigint"), "step_conv_ratio", "overall_conv_ratio")


def funnel_with_exclusion(events: DataFrame, rng: DateRange, steps, excluded: str,
                          from_step: int, to_step: int, window: int = 14,
                          unit: str = "day") -> DataFrame:
    """Keys reaching each step after dropping attempts with an excluded event.

    Steps are 0-indexed here: an attempt is dropped when the excluded event
    falls after the ``from_step`` event and before the ``to_step`` event, or
    before the deadline when ``to_step`` is never reached.
    """
    steps = as_steps(steps)
    if not 0 <= from_step < to_step < len(steps):
        raise ValueError("need 0 <= from_step < to_step < number of steps")
    rounds = match_steps(events, rng, steps, window, unit)
    wide = wide_attempts(rounds, ["distinct_id"])
    a, b = from_step + 1, to_step + 1
    ex = events.where(F.col("event_name") == excluded).select(
        "distinct_id", F.col("event_time").alias("xt"), F.col("insert_id").alias("xi"))
    w = wide.where(F.col(f"t_{a}").isNotNull()).select(
        "distinct_id", "deadline", f"t_{a}", f"i_{a}", f"t_{b}", f"i_{b}")
    after = F.struct("xt", "xi") > F.struct(f"t_{a}", f"i_{a}")
    before = F.when(F.col(f"t_{b}").isNotNull(), F.struct("xt", "xi") < F.struct(f"t_{b}", f"i_{b}")) \
        .otherwise(F.col("xt") <= F.col("deadline"))
    dropped = ex.join(w, "distinct_id").where(after & before).select("distinct_id").distinct()
    kept = wide.join(dropped, "distinct_id", "left_anti")
    t = kept.agg(*[F.count(f"t_{k}").alias(f"s{k}") for k in range(1, len(steps) + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("step"),
                                         F.col(f"s{k}").cast("bigint").alias("users"))
                               for k in range(1, len(steps) + 1)]))
    return t.select(rows.alias("r")).select("r.*")


def funnel_hold_constant(events: DataFrame, rng: DateRange, steps, held: list[Column],
                         window: int = 14, unit: str = "day") -> DataFrame:
    """Users reaching each step when all steps share the values of up to three properties.

    Missing is a value of its own. Each (user, held values) pair is matched
    separately; a user reaches step k when any of their pairs does, which
    is the user's deepest attempt.
    """
    if not 1 <= len(held) <= 3:
        raise ValueError("hold one to three properties constant")
    names = [f"_h{i}" for i in range(len(held))]
    ev = events.select("*", *[F.coalesce(h, F.lit("\u0000missing")).alias(n) for h, n in zip(held, names)])
    rounds = match_steps(ev, rng, steps, window, unit, keys=["distinct_id", *names])
    parts = [r.agg(F.count_distinct("distinct_id").alias("users"))
             .select(F.lit(k).cast("bigint").alias("step"), F.col("users").cast("bigint"))
             for k, r in enumerate(rounds, start=1)]
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    return t


def session_funnel(events_with_sessions: DataFrame, rng: DateRange, steps) -> DataFrame:
    """Sessions reaching each step, all steps inside one session."""
    rounds = match_steps(events_with_sessions, rng, steps, unit="session",
                         keys=["distinct_id", "session_index"])
    parts = [r.agg(F.count("*").alias("sessions"))
             .select(F.lit(k).cast("bigint").alias("step"), F.col("sessions").cast("bigint"))
             for k, r in enumerate(rounds, start=1)]
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    return t


def any_order_funnel(events: DataFrame, rng: DateRange, steps, window: int = 14,
                     unit: str = "day") -> DataFrame:
    """Users with at least k distinct steps done by the deadline, in any order.

    The clock starts at the user's first in-range event matching any step.
    """
    steps = as_steps(steps)
    check_window(window, unit)
    names = [s.event for s in steps]
    ev = events.where(F.col("event_name").isin(*names) & (F.col("event_time") >= F.lit(rng.start_ts)))
    match = [F.col("event_name") == s.event if s.where is None else (F.col("event_name") == s.event) & s.where
             for s in steps]
    ev = ev.select("distinct_id", "event_time",
                   F.array(*[F.when(m, F.lit(i)) for i, m in enumerate(match)]).alias("hits"))
    ev = ev.where(F.exists("hits", lambda x: x.isNotNull()))
    start = ev.where(rng.contains("event_time")).groupBy("distinct_id") \
        .agg(F.min("event_time").alias("t0"))
    j = ev.join(start, "distinct_id").where(
        (F.col("event_time") >= F.col("t0")) & (F.col("event_time") <= add_interval(F.col("t0"), window, unit)))
    per = j.select("distinct_id", F.explode("hits").alias("s")).where(F.col("s").isNotNull()) \
        .groupBy("distinct_id").agg(F.count_distinct("s").alias("k"))
    t = per.agg(*[F.count_if(F.col("k") >= n).alias(f"s{n}") for n in range(1, len(steps) + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).cast("bigint").alias("step"),
                                         F.col(f"s{n}").cast("bigint").alias("users"))
                               for n in range(1, len(steps) + 1)]))
    out = t.select(rows.alias("r")).select("r.*")
    w = Window.orderBy("step")
    return out.select("step", "users",
                      safe_ratio(F.col("users"), F.first("users").over(w)).alias("overall_conv_ratio"))


def step_repeats(events: DataFrame, rng: DateRange, steps, window: int = 14,
                 unit: str = "day") -> DataFrame:
    """For users reaching step k+1: events of step k strictly between the two step events."""
    steps = as_steps(steps)
    rounds = match_steps(events, rng, steps, window, unit)
    wide = wide_attempts(rounds, ["distinct_id"])
    parts = []
    for k in range(1, len(steps)):
        reached = wide.where(F.col(f"t_{k + 1}").isNotNull()).select(
            "distinct_id", F.col(f"t_{k}").alias("a_t"), F.col(f"i_{k}").alias("a_i"),
            F.col(f"t_{k + 1}").alias("b_t"), F.col(f"i_{k + 1}").alias("b_i"))
        rep = _step_events(events, steps[k - 1]).select("distinct_id", "event_time", "insert_id")
        between = rep.join(reached.select("distinct_id", "a_t", "a_i", "b_t", "b_i"), "distinct_id").where(
            (F.struct("event_time", "insert_id") > F.struct("a_t", "a_i"))
            & (F.struct("event_time", "insert_id") < F.struct("b_t", "b_i")))
        n = between.groupBy("distinct_id").agg(F.count("*").alias("repeats"))
        per = reached.select("distinct_id").join(n, "distinct_id", "left").fillna({"repeats": 0})
        parts.append(per.groupBy("repeats").agg(F.count("*").alias("users"))
                     .select(F.lit(k).cast("bigint").alias("step"), F.col("repeats").cast("bigint"),
                             F.col("users").cast("bigint")))
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    return t


def paths_between_steps(events: DataFrame, rng: DateRange, steps, top: int = 10, window: int = 14,
                        unit: str = "day") -> DataFrame:
    """The commonest sequences of event names strictly between consecutive steps."""
    steps = as_steps(steps)
    rounds = match_steps(events, rng, steps, window, unit)
    wide = wide_attempts(rounds, ["distinct_id"])
    parts = []
    names = events.select("distinct_id", "event_time", "insert_id", "event_name")
    for k in range(1, len(steps)):
        reached = wide.where(F.col(f"t_{k + 1}").isNotNull()).select(
            "distinct_id", F.col(f"t_{k}").alias("a_t"), F.col(f"i_{k}").alias("a_i"),
            F.col(f"t_{k + 1}").alias("b_t"), F.col(f"i_{k + 1}").alias("b_i"))
        between = names.where(F.col("event_time") >= F.lit(rng.start_ts)).join(reached, "distinct_id").where(
            (F.struct("event_time", "insert_id") > F.struct("a_t", "a_i"))
            & (F.struct("event_time", "insert_id") < F.struct("b_t", "b_i")))
        seq = between.groupBy("distinct_id").agg(
            F.array_sort(F.collect_list(F.struct("event_time", "insert_id", "event_name"))).alias("s"))
        per = reached.select("distinct_id").join(seq, "distinct_id", "left").select(
            F.coalesce(F.transform("s", lambda x: x["event_name"]),
                       F.array().cast("array<string>")).alias("path"))
        c = per.groupBy("path").agg(F.count("*").alias("users"))
        order = [F.desc("users"), F.array_join("path", "\u0001")]
        # A distributed top-k first; the kept rows are few.
        parts.append(c.orderBy(*order).limit(top)
                     .select(F.lit(k).cast("bigint").alias("step"), "path", F.col("users").cast("bigint")))
    t = parts[0]
    for p in parts[1:]:
        t = t.unionByName(p)
    return t


def match_every_entry(events: DataFrame, rng: DateRange, steps, window: int = 14,
                      unit: str = "day", materialize: bool = False) -> DataFrame:
    """Match an attempt from every entry event in the range.

    One row per entry: ``distinct_id, nid`` (the entry's insert id), ``t1``,
    ``deadline`` and ``t_k`` / ``i_k`` per step. Step k is the first step-k
    event after step k-1, found by an as-of lookup, and counts when it is no
    later than the deadline. With ``materialize`` each round is written to
    the shared checkpoint folder, so the next round reads it instead of
    planning every earlier round twice (once for the probes, once for the
    table the hits join back to).
    """
    from eventlens.operators.sequences import next_after

    steps = as_steps(steps)
    check_window(window, unit)
    ev = events.where(F.col("event_time") >= F.lit(rng.start_ts))
    if materialize:
        ev, steps = written_steps(ev, steps)
    entries = _step_events(ev, steps[0]).where(rng.contains("event_time")).select(
        "distinct_id", F.col("insert_id").alias("nid"), F.col("event_time").alias("t_1"),
        F.col("insert_id").alias("i_1"),
        add_interval(F.col("event_time"), window, unit).alias("deadline"))
    wide = entries
    for k, step in enumerate(steps[1:], start=2):
        alive = wide.where(F.col(f"t_{k - 1}").isNotNull()).select(
            "distinct_id", F.col("nid").alias("pid"), F.col(f"t_{k - 1}").alias("pt"),
            F.col(f"i_{k - 1}").alias("pi"))
        targets = _step_events(ev, step).select("distinct_id", F.col("event_time").alias("tt"),
                                                F.col("insert_id").alias("ti"))
        hit = next_after(alive, targets, ["distinct_id"]).select(
            "distinct_id", F.col("pid").alias("nid"), F.col("hit.tt").alias("ht"), F.col("hit.ti").alias("hi"))
        wide = wide.join(hit, ["distinct_id", "nid"], "left")
        ok = F.col("ht").isNotNull() & (F.col("ht") <= F.col("deadline"))
        wide = wide.select("*", F.when(ok, F.col("ht")).alias(f"t_{k}"),
                           F.when(ok, F.col("hi")).alias(f"i_{k}")).drop("ht", "hi")
        if materialize:
            wide = write_table(wide, "funnel-every-entry")
    return wide.withColumnRenamed("t_1", "t1").withColumn("t_1", F.col("t1"))


def follow_jumps(entries: DataFrame, jump: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Ids (nid) of each user's first entry and of all that jumps (nid, j) lead to from there.

    The path is found by pointer doubling: after round j the known set holds
    its first 2^j entries, so the number of rounds is logarithmic in the
    longest path. Every round is written as a table in the shared checkpoint
    folder, so it is computed once and lineage stays short.
    """
    from eventlens.session import write_table

    roots = entries.groupBy("distinct_id").agg(F.min(F.struct("t1", "nid")).alias("r")) \
        .select(F.col("r.nid").alias("nid"))
    known = write_table(roots, "funnel-attempts")
    jump = write_table(jump, "funnel-jumps")
    # After round r, known holds the first 2^r attempts of every user and
    # jump leads 2^r attempts ahead; once no entry has such a successor,
    # known is complete.
    for _ in range(max_rounds):
        if jump.isEmpty():
            break
        reached = known.join(jump, "nid").select(F.col("j").alias("nid"))
        known = write_table(known.unionByName(reached).distinct(), "funnel-attempts")
        a, b = jump.alias("a"), jump.alias("b")
        jump = write_table(a.join(b, F.col("a.j") == F.col("b.nid"))
                           .select(F.col("a.nid").alias("nid"), F.col("b.j").alias("j")), "funnel-jumps")
    return known


def attempt_chain(spark, entries: DataFrame, mode: str = "basic", n_steps: int = 2) -> DataFrame:
    """Entries that start an attempt under a re-entry mode.

    ``basic``: the next attempt starts at the first entry after the deadline.
    ``aggressive``: also right after the attempt converts.
    Each entry points to the entry that would start the next attempt; the
    attempts are the path from each user's first entry.
    """
    from eventlens.operators.sequences import MAX_ID, next_after
    from eventlens.session import write_table

    if mode not in ("basic", "aggressive"):
        raise ValueError(f"unknown re-entry mode {mode!r}")
    last = f"t_{n_steps}"
    if mode == "basic":
        pos_t, pos_i = F.col("deadline"), F.lit(MAX_ID)
    else:
        conv = F.col(last).isNotNull()
        pos_t = F.when(conv, F.col(last)).otherwise(F.col("deadline"))
        pos_i = F.when(conv, F.col(f"i_{n_steps}")).otherwise(F.lit(MAX_ID))
    entries = write_table(entries, "funnel-entries")
    probes = entries.select("distinct_id", F.col("nid").alias("pid"), pos_t.alias("pt"), pos_i.alias("pi"))
    targets = entries.select("distinct_id", F.col("t1").alias("tt"), F.col("nid").alias("ti"))
    jump = next_after(probes, targets, ["distinct_id"]).select(
        F.col("pid").alias("nid"), F.col("hit.ti").alias("j")).where(F.col("j").isNotNull())
    return entries.join(follow_jumps(entries, jump), "nid", "left_semi")


def funnel_attempt_counts(events: DataFrame, rng: DateRange, steps, mode: str = "basic",
                          window: int = 14, unit: str = "day") -> DataFrame:
    """Attempts reaching each step when users may enter the funnel again."""
    steps = as_steps(steps)
    every = match_every_entry(events, rng, steps, window, unit, materialize=True)
    chosen = attempt_chain(events.sparkSession, every, mode, len(steps))
    t = chosen.agg(*[F.count(f"t_{k}").alias(f"s{k}") for k in range(1, len(steps) + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("step"),
                                         F.col(f"s{k}").cast("bigint").alias("attempts"))
                               for k in range(1, len(steps) + 1)]))
    return t.select(rows.alias("r")).select("r.*")


def step_property_stats(events: DataFrame, rng: DateRange, steps, measure: Column, window: int = 14,
                        unit: str = "day") -> DataFrame:
    """Per step: users and statistics of ``measure`` read on the event that filled the step.

    Each round holds one row per user with the matched event's insert id,
    so joining back to the events is a key lookup, not a pairing of events.
    """
    events, steps = written_steps(events, steps, v=measure)
    rounds = match_steps(events, rng, steps, window, unit)
    vals = events.select(F.col("insert_id").alias("iid"), "v")
    parts = []
    for k, (r, s) in enumerate(zip(rounds, steps), start=1):
        parts.append(r.select("iid").join(vals, "iid").agg(
            F.count("*").alias("users"), F.count("v").alias("values"), F.avg("v").alias("mean"),
            F.min("v").alias("min"), F.max("v").alias("max"), F.sum("v").alias("sum"))
            .select(F.lit(k).cast("bigint").alias("step"), F.lit(s.name).alias("event"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("step", "event", F.col("users").cast("bigint"), F.col("values").cast("bigint"),
                      "mean", "min", "max", F.coalesce("sum", F.lit(0.0)).alias("sum"))


def step_property_percentiles(events: DataFrame, rng: DateRange, steps, measure: Column, points: dict[str, float],
                              window: int = 14, unit: str = "day") -> DataFrame:
    """Per step: users, how many have a value of ``measure`` on the event that filled the step, and exact percentiles of it."""
    steps = as_steps(steps)
    reached = None
    for k, r in enumerate(match_steps(events, rng, steps, window, unit), start=1):
        part = r.select(F.lit(k).cast("bigint").alias("step"), "iid")
        reached = part if reached is None else reached.unionByName(part)
    named = F.array(*[F.struct(F.lit(k).cast("bigint").alias("step"), F.lit(s.name).alias("event")) for k, s in enumerate(steps, start=1)])
    # An event can fill steps of several attempts; its value is looked up by its id.
    values = reached.join(events.select(F.col("insert_id").alias("iid"), measure.alias("v")), "iid")
    values = write_table(values, "step-values")
    users = values.groupBy("step").agg(F.count(F.lit(1)).alias("users"))
    return (events.sparkSession.range(1).select(F.inline(named)).join(users, "step", "left")
            .join(exact_percentiles_by(values, ["step"], "v", points), "step", "left")
            .select("step", "event", F.coalesce("users", F.lit(0)).alias("users"), F.coalesce("n", F.lit(0)).alias("n"), *points))


def mixed_order_funnel(events: DataFrame, rng: DateRange, blocks: list[list[str]], window: int = 14,
                       unit: str = "day") -> DataFrame:
    """Funnel of blocks done in order, with the steps inside a block in any order.

    The clock starts at a user's first event of the first block in the
    range; everything must happen by the deadline (inclusive). Inside a
    block each step takes its earliest event from the block's start on (the
    first block starts at the clock's event itself, later blocks strictly
    after the event that completed the previous one). A block is complete
    when all its steps are found; a user reaches step k when k steps are
    done counting blocks in order. Each round joins one block's events to a
    one-row-per-user state, so no events are paired with events.
    """
    if not blocks or any(not b or len(set(b)) != len(b) for b in blocks):
        raise ValueError("blocks must be non-empty lists of distinct event names")
    check_window(window, unit)
    names = sorted({n for b in blocks for n in b})
    n_steps = sum(len(b) for b in blocks)
    if not 2 <= n_steps <= MAX_STEPS:
        raise ValueError(f"a funnel needs 2 to {MAX_STEPS} steps")
    ev = events.where(F.col("event_name").isin(*names) & (F.col("event_time") >= F.lit(rng.start_ts))) \
        .select("distinct_id", "event_name", "event_time", "insert_id")
    first = ev.where(F.col("event_name").isin(*blocks[0]) & rng.contains("event_time")) \
        .groupBy("distinct_id").agg(F.min(F.struct("event_time", "insert_id")).alias("s"))
    state = first.select("distinct_id", add_interval(F.col("s.event_time"), window, unit).alias("deadline"),
                         F.col("s.event_time").alias("pt"), F.col("s.insert_id").alias("pi"),
                         F.lit(True).alias("inclusive"), F.lit(0).cast("bigint").alias("done"))
    reached = None
    for b in blocks:
        cand = ev.where(F.col("event_name").isin(*b)).join(state, "distinct_id")
        pos, prev = F.struct("event_time", "insert_id"), F.struct("pt", "pi")
        cand = cand.where(F.when(F.col("inclusive"), pos >= prev).otherwise(pos > prev)
                          & (F.col("event_time") <= F.col("deadline")))
        per_step = cand.groupBy("distinct_id", "event_name").agg(F.min(pos).alias("m"))
        blk = per_step.groupBy("distinct_id").agg(F.count("*").alias("found"), F.max("m").alias("end"))
        step_state = state.join(blk, "distinct_id", "left").select(
            "distinct_id", "deadline", "done", F.coalesce("found", F.lit(0)).alias("found"), "end")
        total = step_state.select("distinct_id", (F.col("done") + F.col("found")).alias("steps"),
                                  (F.col("found") == len(b)).alias("complete"))
        part = total.select("distinct_id", "steps")
        reached = part if reached is None else reached.unionByName(part)
        state = step_state.where(F.col("found") == len(b)).select(
            "distinct_id", "deadline", F.col("end.event_time").alias("pt"), F.col("end.insert_id").alias("pi"),
            F.lit(False).alias("inclusive"), (F.col("done") + F.lit(len(b))).cast("bigint").alias("done"))
    best = reached.groupBy("distinct_id").agg(F.max("steps").alias("steps"))
    counts = best.agg(*[F.count_if(F.col("steps") >= k).alias(f"s{k}") for k in range(1, n_steps + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("step"), F.col(f"s{k}").alias("users"))
                               for k in range(1, n_steps + 1)]))
    t = counts.select(rows.alias("r"), F.col("s1").alias("entered")).select("r.*", "entered")
    return t.select("step", F.col("users").cast("bigint"), safe_ratio(F.col("users"), F.col("entered"))
                    .alias("overall_conv_ratio"))
