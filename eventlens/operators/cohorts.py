"""Cohorts: behavioral and profile criteria combined with AND / OR / NOT.

A definition is a small tree. All behavior criteria of a tree are counted
in one grouped pass over the events (one conditional count per criterion),
profile criteria are read from the profile row, and the tree becomes one
boolean expression over those columns. The population is every id in the
profiles or the events, so "did not" criteria count users without events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, day_spine
from eventlens.functions.props import as_number, as_text, is_present, prop
from eventlens.operators.percentiles import exact_percentiles_by

OPS = {"at_least": lambda c, n: c >= n, "at_most": lambda c, n: c <= n, "exactly": lambda c, n: c == n,
       "greater": lambda c, n: c > n, "less": lambda c, n: c < n}


@dataclass(frozen=True)
class Did:
    """Count of ``event`` in a window compared with ``n``; ``within_days`` counts back from now."""

    event: str
    op: str = "at_least"
    n: int = 1
    within_days: int | None = None
    where: Column | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Measured:
    """An aggregate of ``prop`` over a user's ``event`` events in ``dates``, compared with ``n``.

    total, average, min, max and median read numbers and numeric text;
    unique counts distinct values of any type. total and unique of nothing
    are 0, and the other aggregates of nothing fail any comparison.
    """

    event: str
    aggregate: str
    prop: str
    op: str
    n: float
    dates: DateRange | None = None

    def rows(self) -> Column:
        of_event = F.col("event_name") == self.event
        return of_event & self.dates.contains("event_time") if self.dates else of_event

    def column(self) -> Column:
        """The aggregate over a group of events; a median is computed apart."""
        v = prop(self.prop)
        if self.aggregate == "unique":  # the text "5" is not the number 5
            value = F.struct((F.schema_of_variant(v) == "STRING").alias("is_text"), as_text(v).alias("value"))
            return F.count_distinct(F.when(self.rows() & is_present(v), value))
        number = F.when(self.rows(), as_number(v))
        if self.aggregate == "total":
            return F.coalesce(F.sum(number), F.lit(0.0))
        return {"average": F.avg, "min": F.min, "max": F.max}[self.aggregate](number)


@dataclass(frozen=True)
class Has:
    """A profile property compared with a value: equals, not_equals, contains, is_set, is_not_set,
    greater, less."""

    prop: str
    op: str = "equals"
    value: object = None


@dataclass(frozen=True)
class All:
    parts: tuple


@dataclass(frozen=True)
class Any:
    parts: tuple


@dataclass(frozen=True)
class Not:
    part: object


def _leaves(node, out):
    if isinstance(node, (All, Any)):
        for p in node.parts:
            _leaves(p, out)
    elif isinstance(node, Not):
        _leaves(node.part, out)
    else:
        out.append(node)
    return out


def population(events: DataFrame, profiles: DataFrame | None) -> DataFrame:
    ids = events.select("distinct_id").distinct()
    if profiles is not None:
        ids = ids.unionByName(profiles.select("distinct_id")).distinct()
    return ids


def members(definition, events: DataFrame, profiles: DataFrame | None, now: dt.datetime) -> DataFrame:
    """Ids of the population that satisfy ``definition``."""
    leaves = _leaves(definition, [])
    did = [l for l in leaves if isinstance(l, Did)]
    names = {}
    aggs = []
    for i, d in enumerate(did):
        cond = (F.col("event_name") == d.event) & (F.col("event_time") <= F.lit(now))
        if d.within_days is not None:
            cond = cond & (F.col("event_time") > F.lit(now - dt.timedelta(days=d.within_days)))
        if d.where is not None:
            cond = cond & d.where
        names[id(d)] = f"_b{i}"
        aggs.append(F.count_if(cond).alias(f"_b{i}"))
    pop = population(events, profiles)
    if did:
        ev = events.where(F.col("event_name").isin(*sorted({d.event for d in did})))
        counts = ev.groupBy("distinct_id").agg(*aggs)
        pop = pop.join(counts, "distinct_id", "left").fillna(0, [names[id(d)] for d in did])
    if profiles is not None:
        pop = pop.join(profiles.select("distinct_id", "props"), "distinct_id", "left")

    def expr(node) -> Column:
        if isinstance(node, All):
            out = F.lit(True)
            for p in node.parts:
                out = out & expr(p)
            return out
        if isinstance(node, Any):
            out = F.lit(False)
            for p in node.parts:
                out = out | expr(p)
            return out
        if isinstance(node, Not):
            return ~expr(node.part)
        if isinstance(node, Did):
            return OPS[node.op](F.col(names[id(node)]), node.n)
        v = prop(node.prop) if profiles is not None else F.lit(None)
        t = as_text(v)
        tests = {"equals": t == F.lit(node.value), "not_equals": ~t.eqNullSafe(F.lit(node.value)),
                 "contains": t.contains(F.lit(node.value)), "is_set": t.isNotNull(), "is_not_set": t.isNull(),
                 "greater": as_number(v) > F.lit(node.value), "less": as_number(v) < F.lit(node.value)}
        return F.coalesce(tests[node.op], F.lit(False))

    return pop.where(expr(definition)).select("distinct_id")


def measured_members(definition, events: DataFrame) -> DataFrame:
    """Users with events who satisfy a tree of ``Measured`` tests.

    All tests become columns of one grouped pass, and the tree becomes one
    expression over them. Medians are the exception: each takes a pass of its
    own, as one user may have more values than fit into a task.
    """
    tests = dict.fromkeys(_leaves(definition, []))
    names = {t: f"_m{i}" for i, t in enumerate(tests)}
    grouped = [t.column().alias(names[t]) for t in tests if t.aggregate != "median"]
    users = events.groupBy("distinct_id").agg(*grouped) if grouped else events.select("distinct_id").distinct()
    for t in tests:
        if t.aggregate == "median":
            values = events.where(t.rows()).select("distinct_id", as_number(prop(t.prop)).alias("x"))
            medians = exact_percentiles_by(values, ["distinct_id"], "x", {names[t]: 0.5}).drop("n")
            users = users.join(medians, "distinct_id", "left")

    def holds(node) -> Column:
        if isinstance(node, All):
            return reduce(and_, map(holds, node.parts), F.lit(True))
        if isinstance(node, Any):
            return reduce(or_, map(holds, node.parts), F.lit(False))
        if isinstance(node, Not):
            return ~holds(node.part)
        return F.coalesce(OPS[node.op](F.col(names[node]), F.lit(node.n)), F.lit(False))

    return users.where(holds(definition)).select("distinct_id")


def aggregate_threshold(events: DataFrame, rng: DateRange, event: str, prop_name: str, threshold: float,
                        agg: str = "sum") -> DataFrame:
    fns = {"sum": F.sum, "average": F.avg, "min": F.min, "max": F.max}
    ev = events.where((F.col("event_name") == event) & rng.contains("event_time")) \
        .select("distinct_id", as_number(prop(prop_name)).alias("x"))
    t = ev.groupBy("distinct_id").agg(fns[agg]("x").alias("total"))
    return t.where(F.col("total") >= threshold)


def size_trend(events: DataFrame, rng: DateRange, event: str, window_days: int = 30) -> DataFrame:
    """Members at each day's end: users with ``event`` in the ``window_days`` days ending that day.

    Each user's event days cover the following ``window_days`` days up to
    their next event day, so stretches never overlap and counts per day are
    exact distinct counts.
    """
    hist = DateRange(rng.from_date - dt.timedelta(days=window_days - 1), rng.to_date)
    d = events.where((F.col("event_name") == event) & hist.contains("event_time")) \
        .select("distinct_id", F.to_date("event_time").alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("distinct_id").orderBy("day"))
    d = d.withColumn("nx", nxt)
    end = F.date_add("day", window_days - 1)
    end = F.when(F.col("nx").isNotNull(), F.least(end, F.date_sub("nx", 1))).otherwise(end)
    cov = d.select(F.explode(F.sequence(F.col("day"), end)).alias("day")) \
        .groupBy("day").agg(F.count("*").alias("members"))
    return day_spine(events.sparkSession, rng).join(cov, "day", "left") \
        .select("day", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))


def saved_cohorts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The saved cohorts as (cohort, distinct_id): buyers, signed_up, profiled_no_events."""
    buyers = events.where(F.col("event_name") == "Purchase").select("distinct_id").distinct() \
        .select(F.lit("buyers").alias("cohort"), "distinct_id")
    signed = events.where(F.col("event_name") == "Sign Up").select("distinct_id").distinct() \
        .select(F.lit("signed_up").alias("cohort"), "distinct_id")
    quiet = profiles.select("distinct_id").join(events.select("distinct_id").distinct(), "distinct_id", "left_anti") \
        .select(F.lit("profiled_no_events").alias("cohort"), "distinct_id")
    return buyers.unionByName(signed).unionByName(quiet)


def materialize(memberships: DataFrame, path: str) -> DataFrame:
    """Write the membership table (partitioned by cohort) and return member counts."""
    memberships.hint("rebalance", "cohort").write.mode("errorifexists").partitionBy("cohort").parquet(path)
    written = memberships.sparkSession.read.parquet(path)
    return written.groupBy("cohort").agg(F.count("*").alias("members"))
