"""Profile queries: top-k, search, statistics, behaviors and activity feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.props import as_number, as_text, json_type, prop
from eventlens.functions.stats import exact_percentile
from eventlens.sources.export_lines import props_json


def users_top_k(profiles: DataFrame, where, sort_prop: str, limit: int = 100, descending: bool = True) -> DataFrame:
    p = profiles.where(where).select("distinct_id", as_number(prop(sort_prop)).alias("v"))
    key = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    top = p.orderBy(key, "distinct_id").limit(limit)
    w = Window.orderBy(key, "distinct_id")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "distinct_id",
                      F.col("v").alias(sort_prop.lstrip("$")))


def users_search(profiles: DataFrame, text: str) -> DataFrame:
    q = text.lower()
    hit = F.exists(F.map_values("props"), lambda v: json_type(v).isin("boolean", "number", "string")
                   & F.lower(as_text(v)).contains(q))
    return profiles.where(hit).select("distinct_id")


def users_stats(profiles: DataFrame, prop_name: str, q: float = 0.9) -> DataFrame:
    x = profiles.select(as_number(prop(prop_name)).alias("x"))
    s = x.agg(F.count("*").cast("bigint").alias("profiles"), F.count("x").cast("bigint").alias("n"),
              F.min("x").alias("min"), F.max("x").alias("max"), exact_percentile("x", q).alias("p90"),
              F.avg("x").alias("mean"), F.var_pop("x").alias("variance"))
    return s.select("*", (F.col("variance") * F.col("n")).alias("sum_of_squares"))


def users_by_behavior(profiles: DataFrame, events: DataFrame, behaviors: dict) -> DataFrame:
    """Profiles with named event counts; ``behaviors`` maps a name to (event, since or None, until or None)."""
    names = sorted({b[0] for b in behaviors.values()})
    ev = events.where(F.col("event_name").isin(*names))
    aggs = []
    for n, (event, since, until) in behaviors.items():
        cond = F.col("event_name") == event
        if since is not None:
            cond = cond & (F.col("event_time") > F.lit(since))
        if until is not None:
            cond = cond & (F.col("event_time") <= F.lit(until))
        aggs.append(F.count_if(cond).alias(n))
    c = ev.groupBy("distinct_id").agg(*aggs)
    out = profiles.select("distinct_id").join(c, "distinct_id", "left").fillna(0, list(behaviors))
    return out.select("distinct_id", *[F.col(n).cast("bigint") for n in behaviors])


def activity_feed(events: DataFrame, ids: DataFrame, rng=None) -> DataFrame:
    ev = events if rng is None else events.where(rng.contains("event_time"))
    return ev.join(F.broadcast(ids.select("distinct_id").distinct()), "distinct_id", "left_semi") \
        .select("distinct_id", "event_time", "event_name", "insert_id", props_json().alias("properties")) \
        .orderBy("distinct_id", "event_time", "insert_id")


def smallest_ids(events: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest ids with events (a bounded top-n, safe to broadcast)."""
    return events.select("distinct_id").distinct().orderBy("distinct_id").limit(n)
