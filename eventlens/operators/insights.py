"""Metric series: counts, distinct users, property statistics and breakdowns.

Events carry ``insert_id, event_name, distinct_id, event_time, props``.
Every operator filters to the events and range it needs before the first
shuffle, aggregates with partial (map-side) aggregation, and joins the
result to a calendar spine so empty periods appear as zeros. Spines hold one
row per period of the range, so broadcasting them is bounded by the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, day_spine, hour_spine, period_date, period_spine
from eventlens.functions.props import as_text, json_type, number_prop, prop, text_prop
from eventlens.functions.stats import exact_percentiles, short_number, nice_width, safe_ratio


def in_range(events: DataFrame, rng: DateRange, names: list[str] | None = None) -> DataFrame:
    ev = events.where(rng.contains("event_time"))
    if names is not None:
        ev = ev.where(F.col("event_name").isin(*names))
    return ev


def with_day(events: DataFrame, col: str = "day") -> DataFrame:
    return events.withColumn(col, F.to_date("event_time"))


def daily_event_counts(events: DataFrame, rng: DateRange, names: list[str] | None = None) -> DataFrame:
    """Events per (day, event_name) for every day and every chosen name seen in range."""
    ev = with_day(in_range(events, rng, names))
    counts = ev.groupBy("day", "event_name").agg(F.count("*").alias("events"))
    seen = counts.select("event_name").distinct()
    spine = F.broadcast(day_spine(events.sparkSession, rng)).crossJoin(seen)
    return spine.join(counts, ["day", "event_name"], "left") \
        .select("day", "event_name", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def unique_users_by_period(events: DataFrame, rng: DateRange, event: str | None,
                           unit: str = "day") -> DataFrame:
    """Distinct users with the event per day, Monday week or month of the range."""
    ev = in_range(events, rng, [event] if event else None)
    counts = ev.groupBy(period_date("event_time", unit).alias("period")) \
        .agg(F.count_distinct("distinct_id").alias("users"))
    spine = period_spine(events.sparkSession, rng, unit)
    return spine.join(counts, "period", "left") \
        .select("period", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def active_users(events: DataFrame, rng: DateRange) -> DataFrame:
    """Daily, 7-day and 28-day distinct active users for each day of the range.

    Each user's active days are reduced to distinct (user, day) pairs, then
    each pair covers the days up to its window end or the user's next active
    day, whichever comes first. The covered stretches of one user never
    overlap, so plain counts per day are exact distinct counts.
    """
    hist = DateRange(rng.from_date - dt.timedelta(days=27), rng.to_date)
    ud = with_day(in_range(events, hist)).select("distinct_id", "day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("distinct_id").orderBy("day"))
    ud = ud.withColumn("next_day", nxt)

    def covered(span: int) -> F.Column:
        end = F.date_add("day", span - 1)
        end = F.when(F.col("next_day").isNotNull(),
                     F.least(end, F.date_sub("next_day", 1))).otherwise(end)
        return F.sequence(F.col("day"), end)

    mau = ud.select(F.explode(covered(28)).alias("d"))
    wau = ud.select(F.explode(covered(7)).alias("d"))
    dau = ud.select(F.col("day").alias("d"))
    tag = lambda df, k: df.where((F.col("d") >= F.lit(rng.from_date)) & (F.col("d") <= F.lit(rng.to_date))) \
        .groupBy("d").agg(F.count("*").alias(k))
    spine = day_spine(events.sparkSession, rng, "d")
    out = spine.join(tag(dau, "dau"), "d", "left").join(tag(wau, "wau"), "d", "left") \
        .join(tag(mau, "mau"), "d", "left")
    return out.select(F.col("d").alias("day"),
                      *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ("dau", "wau", "mau")])


def cumulative_unique_users(events: DataFrame, rng: DateRange, event: str) -> DataFrame:
    """Users whose first such event in the range falls on or before each day."""
    firsts = in_range(events, rng, [event]).groupBy("distinct_id") \
        .agg(F.min("event_time").alias("t")).groupBy(F.to_date("t").alias("day")) \
        .agg(F.count("*").alias("n"))
    spine = day_spine(events.sparkSession, rng)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return spine.join(firsts, "day", "left") \
        .select("day", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("bigint").alias("users"))


def first_event_only(events: DataFrame, rng: DateRange, event: str) -> DataFrame:
    """Users whose first such event in the range (by time, then insert_id) falls on each day."""
    firsts = in_range(events, rng, [event]).groupBy("distinct_id") \
        .agg(F.min(F.struct("event_time", "insert_id")).alias("f")) \
        .groupBy(F.to_date("f.event_time").alias("day")).agg(F.count("*").alias("users"))
    return day_spine(events.sparkSession, rng).join(firsts, "day", "left") \
        .select("day", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def property_statistics(events: DataFrame, rng: DateRange, event: str, prop_name: str) -> DataFrame:
    """Daily n, sum, mean, min, max, median and p90 of a numeric property."""
    ev = with_day(in_range(events, rng, [event])).select("day", number_prop(prop_name).alias("x")) \
        .where(F.col("x").isNotNull())
    agg = ev.groupBy("day").agg(
        F.count("x").alias("n"), F.sum("x").alias("sum"), F.avg("x").alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        exact_percentiles("x", [0.5, 0.9]).alias("q"))
    out = day_spine(events.sparkSession, rng).join(agg, "day", "left")
    return out.select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("sum", F.lit(0.0)).alias("sum"),
                      "mean", "min", "max", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))


def approx_property_percentiles(events: DataFrame, rng: DateRange, event: str, prop_name: str,
                                accuracy: int = 10000) -> DataFrame:
    """Daily p50 and p90 by the streaming quantile sketch (rank error about 1/accuracy)."""
    ev = with_day(in_range(events, rng, [event])).select("day", number_prop(prop_name).alias("x")) \
        .where(F.col("x").isNotNull())
    return ev.groupBy("day").agg(
        F.percentile_approx("x", [0.5, 0.9], accuracy).alias("q")) \
        .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_unique_users(events: DataFrame, rng: DateRange, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day by HyperLogLog++ (relative standard deviation ``rsd``)."""
    agg = with_day(in_range(events, rng)).groupBy("day") \
        .agg(F.approx_count_distinct("distinct_id", rsd).alias("users"))
    return day_spine(events.sparkSession, rng).join(agg, "day", "left") \
        .select("day", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def per_user_histogram(events: DataFrame, rng: DateRange, event: str, prop_name: str | None = None,
                       size: float = 1.0, lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Users per fixed-width bucket of a per-user value, with under- and overflow rows."""
    ev = in_range(events, rng, [event])
    v = F.count("*") if prop_name is None else F.sum(number_prop(prop_name))
    per_user = ev.groupBy("distinct_id").agg(v.cast("double").alias("v"))
    lower = F.lit(lo) + F.lit(size) * F.floor((F.col("v") - F.lit(lo)) / F.lit(size))
    b = per_user.select(
        F.when(F.col("v") < lo, F.lit(None).cast("double"))
        .when(F.col("v") >= hi, F.lit(None).cast("double")).otherwise(lower).alias("lower"),
        F.when(F.col("v") < lo, F.lit("<" + _fmt(lo)))
        .when(F.col("v") >= hi, F.lit(">=" + _fmt(hi)))
        .otherwise(F.concat(short_number(lower), F.lit(" - "), short_number(lower + F.lit(size))))
        .alias("label")).where(F.col("label").isNotNull())
    return b.groupBy("label", "lower").agg(F.count("*").alias("users"))


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def most_frequent_value(events: DataFrame, rng: DateRange, prop_name: str) -> DataFrame:
    """Per day, the text value with most events; ties go to the smallest text."""
    ev = with_day(in_range(events, rng)).select("day", text_prop(prop_name).alias("value")) \
        .where(F.col("value").isNotNull())
    c = ev.groupBy("day", "value").agg(F.count("*").alias("events"))
    best = c.groupBy("day").agg(F.min_by(F.struct("value", "events"),
                                         F.struct((-F.col("events")).alias("e"), F.col("value"))).alias("b"))
    return best.select("day", "b.value", "b.events")


def first_value_per_user(events: DataFrame, rng: DateRange, prop_name: str) -> DataFrame:
    """Users counted by the first non-null value (by time, then insert_id) they sent."""
    ev = in_range(events, rng).select("distinct_id", "event_time", "insert_id",
                                      text_prop(prop_name).alias("value")) \
        .where(F.col("value").isNotNull())
    firsts = ev.groupBy("distinct_id").agg(F.min_by("value", F.struct("event_time", "insert_id")).alias("value"))
    return firsts.groupBy("value").agg(F.count("*").alias("users"))


def per_user_metric(events: DataFrame, rng: DateRange, event: str, prop_name: str) -> DataFrame:
    """Per day: each user's sum of a numeric property, then users, mean, min and max across users."""
    ev = with_day(in_range(events, rng, [event])).select("day", "distinct_id",
                                                         number_prop(prop_name).alias("x"))
    per = ev.groupBy("day", "distinct_id").agg(F.sum("x").alias("s"))
    return per.groupBy("day").agg(F.count("*").alias("users"), F.avg("s").alias("average"),
                                  F.min("s").alias("min"), F.max("s").alias("max"))


def metric_formula(events: DataFrame, rng: DateRange, metrics: dict, formula) -> DataFrame:
    """Several conditional metrics from one scan, combined by a formula over their letters.

    ``metrics`` maps a letter to ``(kind, event_name, predicate or None)`` with
    kind ``count`` or ``unique``; ``formula`` maps a dict of letter columns to
    a Column. Division inside formulas should use ``try_divide`` so a zero
    denominator gives NULL.
    """
    names = sorted({m[1] for m in metrics.values()})
    ev = with_day(in_range(events, rng, names))
    aggs = []
    for letter, (kind, name, pred) in metrics.items():
        cond = F.col("event_name") == name
        if pred is not None:
            cond = cond & pred
        if kind == "count":
            aggs.append(F.count_if(cond).alias(letter.lower()))
        elif kind == "unique":
            aggs.append(F.count_distinct(F.when(cond, F.col("distinct_id"))).alias(letter.lower()))
        else:
            raise ValueError(f"unknown metric kind {kind!r}")
    per = ev.groupBy("day").agg(*aggs)
    out = day_spine(events.sparkSession, rng).join(per, "day", "left") \
        .fillna(0, [k.lower() for k in metrics])
    cols = {k: F.col(k.lower()) for k in metrics}
    return out.select("day", *[F.col(k.lower()).cast("bigint") for k in metrics],
                      formula(cols).cast("double").alias("formula"))


def breakdown_with_total(events: DataFrame, rng: DateRange, event: str, prop_name: str) -> DataFrame:
    """Events and users per (day, segment) plus an overall row per day.

    One grouping-sets aggregation computes both levels; distinct users of
    the overall row are recomputed from users, never summed from segments.
    """
    ev = with_day(in_range(events, rng, [event])).select(
        "day", "distinct_id", text_prop(prop_name).alias("segment"))
    g = ev.rollup("day", "segment").agg(
        F.count("*").alias("events"), F.count_distinct("distinct_id").alias("users"),
        F.grouping_id().alias("gid"))
    return g.where(F.col("gid") < 3).select(
        "day", (F.col("gid") == 1).alias("overall"),
        F.when(F.col("gid") == 0, F.col("segment")).alias("segment"),
        F.col("events").cast("bigint"), F.col("users").cast("bigint"))


def numeric_buckets(events: DataFrame, rng: DateRange, event: str, prop_name: str) -> DataFrame:
    """Daily event counts by automatically sized value ranges ``[k*w, (k+1)*w)``.

    The width comes from the range-wide min and max: a one-row aggregate
    joined back by broadcast, so the plan has no Cartesian product of
    event-sized inputs.
    """
    ev = with_day(in_range(events, rng, [event])).select("day", number_prop(prop_name).alias("x")) \
        .where(F.col("x").isNotNull())
    w = ev.agg((F.max("x") - F.min("x")).alias("span")).select(nice_width(F.col("span")).alias("w"))
    # Divided as decimals: 0.3 / 0.1 is just below 3 as doubles.
    exact = F.try_divide(F.expr("try_cast(x as decimal(30,12))"), F.expr("try_cast(w as decimal(30,12))"))
    b = ev.crossJoin(F.broadcast(w)).select(
        "day", "w", F.coalesce(F.floor(exact), F.floor(F.col("x") / F.col("w"))).alias("k"))
    c = b.groupBy("day", "w", "k").agg(F.count("*").alias("events"))
    lower = F.round(F.col("k") * F.col("w"), 10)
    upper = F.round((F.col("k") + 1) * F.col("w"), 10)
    return c.select("day", F.concat(short_number(lower), F.lit(" - "), short_number(upper)).alias("bucket"),
                    lower.alias("lower"), F.col("events").cast("bigint"))


def list_item_breakdown(events: DataFrame, rng: DateRange, event: str, list_prop: str,
                        sub_key: str) -> DataFrame:
    """Items of a list-of-objects property counted under a sub-key's text value."""
    ev = in_range(events, rng, [event]).select(
        "insert_id", "distinct_id",
        F.try_variant_get(prop(list_prop), "$", "array<variant>").alias("items"))
    items = ev.select("insert_id", "distinct_id", F.explode("items").alias("item")) \
        .where(F.schema_of_variant("item").startswith("OBJECT")).select("insert_id", "distinct_id",
                as_text(F.try_variant_get("item", f'$["{sub_key}"]', "variant")).alias("value"))
    return items.groupBy("value").agg(F.count("*").alias("items"),
                                      F.count_distinct("insert_id").alias("events"),
                                      F.count_distinct("distinct_id").alias("users"))


def cyclic_breakdown(events: DataFrame, rng: DateRange) -> DataFrame:
    """Events and users by UTC hour of day (0-23) and by weekday (Monday 1 to Sunday 7)."""
    ev = in_range(events, rng).select(
        "distinct_id", F.hour("event_time").cast("bigint").alias("h"),
        ((F.dayofweek("event_time") + 5) % 7 + 1).cast("bigint").alias("wd"))
    g = ev.groupingSets([["h"], ["wd"]], "h", "wd").agg(
        F.count("*").alias("events"), F.count_distinct("distinct_id").alias("users"),
        F.grouping_id().alias("gid"))
    g = g.select(F.when(F.col("gid") == 1, F.lit("hour")).otherwise(F.lit("weekday")).alias("kind"),
                 F.coalesce("h", "wd").alias("position"), "events", "users")
    spark = events.sparkSession
    spine = spark.range(0, 24).select(F.lit("hour").alias("kind"), F.col("id").alias("position")) \
        .unionByName(spark.range(1, 8).select(F.lit("weekday").alias("kind"), F.col("id").alias("position")))
    return spine.join(g, ["kind", "position"], "left").select(
        "kind", "position", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def cohort_breakdown(events: DataFrame, rng: DateRange, members: DataFrame, name: str,
                     metric_event: str) -> DataFrame:
    """Daily events and users of ``metric_event`` split into cohort members and the rest."""
    ev = with_day(in_range(events, rng, [metric_event])).select("day", "distinct_id")
    flag = members.select("distinct_id", F.lit(True).alias("m")).distinct()
    tagged = ev.join(flag, "distinct_id", "left").select(
        "day", "distinct_id",
        F.when(F.col("m"), F.lit(name)).otherwise(F.lit("Not In " + name)).alias("segment"))
    c = tagged.groupBy("day", "segment").agg(F.count("*").alias("events"),
                                             F.count_distinct("distinct_id").alias("users"))
    spark = events.sparkSession
    segs = spark.createDataFrame([(name,), ("Not In " + name,)], "segment string")
    spine = day_spine(spark, rng).crossJoin(segs)
    return spine.join(c, ["day", "segment"], "left").select(
        "day", "segment", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def frequency_segments(events: DataFrame, rng: DateRange, freq_event: str, metric_event: str,
                       size: int = 1, lo: int = 0, hi: int = 10) -> DataFrame:
    """Metric events and users per bucket of how often each user did ``freq_event``."""
    ev = in_range(events, rng, [freq_event, metric_event])
    per = ev.groupBy("distinct_id").agg(
        F.count_if(F.col("event_name") == freq_event).alias("c"),
        F.count_if(F.col("event_name") == metric_event).alias("m"))
    per = per.where(F.col("m") > 0)
    low = F.lit(lo) + F.lit(size) * F.floor((F.col("c") - F.lit(lo)) / F.lit(size))
    label = F.when(F.col("c") >= hi, F.lit(f"{hi}+")) \
        .when(F.lit(size) == 1, low.cast("bigint").cast("string")) \
        .otherwise(F.concat(low.cast("bigint").cast("string"), F.lit(" - "),
                            (low + F.lit(size)).cast("bigint").cast("string")))
    return per.groupBy(label.alias("segment")).agg(
        F.sum("m").cast("bigint").alias("events"), F.count("*").cast("bigint").alias("users"))


def group_actor_counts(events: DataFrame, rng: DateRange, event: str, groups: DataFrame,
                       group_prop: str = "company_id") -> DataFrame:
    """Counts per company instead of per user, with the company's industry."""
    ev = in_range(events, rng, [event]).select("distinct_id", text_prop(group_prop).alias("group_id")) \
        .where(F.col("group_id").isNotNull())
    c = ev.groupBy("group_id").agg(F.count("*").alias("purchases"),
                                   F.count_distinct("distinct_id").alias("buyers"))
    ind = groups.groupBy("group_id").agg(
        F.count_distinct(F.coalesce("industry", F.lit("\u0000"))).alias("k"),
        F.max("industry").alias("industry"))
    ind = ind.select("group_id", F.when(F.col("k") == 1, F.col("industry")).alias("industry"))
    return c.join(ind, "group_id", "left").select(
        "group_id", F.col("purchases").cast("bigint"), F.col("buyers").cast("bigint"), "industry")


def profile_property_breakdown(events: DataFrame, rng: DateRange, event: str, profiles: DataFrame,
                               prop_name: str) -> DataFrame:
    """Daily events broken down by a property of the user's profile (NULL without one)."""
    ev = with_day(in_range(events, rng, [event])).select("day", "distinct_id")
    p = profiles.select("distinct_id", text_prop(prop_name).alias("v"))
    return ev.join(p, "distinct_id", "left").groupBy("day", F.col("v").alias(prop_name.lstrip("$"))) \
        .agg(F.count("*").cast("bigint").alias("events"))


def top_values_series(events: DataFrame, rng: DateRange, event: str, prop_name: str,
                      limit: int = 255) -> DataFrame:
    """Daily zero-filled series for the ``limit`` values with most events (ties by value)."""
    ev = with_day(in_range(events, rng, [event])).select("day", text_prop(prop_name).alias("value")) \
        .where(F.col("value").isNotNull())
    daily = ev.groupBy("day", "value").agg(F.count("*").alias("events"))
    totals = daily.groupBy("value").agg(F.sum("events").alias("t"))
    top = totals.orderBy(F.desc("t"), "value").limit(limit).select("value")
    spine = day_spine(events.sparkSession, rng).crossJoin(F.broadcast(top))
    return spine.join(daily, ["day", "value"], "left").select(
        "day", "value", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def share_of_total(events: DataFrame, rng: DateRange, unit: str = "week") -> DataFrame:
    """Each event's share of all events in its period."""
    c = in_range(events, rng).groupBy(period_date("event_time", unit).alias(unit), "event_name") \
        .agg(F.count("*").alias("events"))
    w = Window.partitionBy(unit)
    return c.select(unit, "event_name", F.col("events").cast("bigint"),
                    (F.col("events") / F.sum("events").over(w)).alias("share"))


def activity_frequency(events: DataFrame, rng: DateRange, event: str | None = None,
                       unit: str = "week", sub: str = "day", max_n: int = 7) -> DataFrame:
    """Per period, users active on at least N distinct sub-periods, N = 1..max_n."""
    ev = in_range(events, rng, [event] if event else None)
    ud = ev.groupBy(period_date("event_time", unit).alias(unit), "distinct_id") \
        .agg(F.count_distinct(period_start_expr("event_time", sub)).alias("k"))
    hist = ud.groupBy(unit).agg(*[F.count_if(F.col("k") >= n).alias(f"n{n}") for n in range(1, max_n + 1)])
    spine = period_spine(events.sparkSession, rng, unit, unit)
    out = spine.join(hist, unit, "left").fillna(0)
    return out.select(unit, F.array(*[F.col(f"n{n}").cast("bigint") for n in range(1, max_n + 1)]).alias("counts"))


def period_start_expr(ts: str, unit: str) -> F.Column:
    return F.date_trunc(unit, F.col(ts))


def frequency_filter(events: DataFrame, rng: DateRange, test_event: str, op: str, value: int,
                     keep_event: str) -> DataFrame:
    """Events of ``keep_event`` by users whose count of ``test_event`` passes a test (missing is 0)."""
    ev = in_range(events, rng, [test_event, keep_event])
    per = ev.groupBy("distinct_id").agg(F.count_if(F.col("event_name") == test_event).alias("c"))
    tests = {"at_least": F.col("c") >= value, "at_most": F.col("c") <= value,
             "greater": F.col("c") > value, "less": F.col("c") < value, "equal": F.col("c") == value}
    if op not in tests:
        raise ValueError(f"unknown frequency operator {op!r}")
    ok = per.where(tests[op]).select("distinct_id")
    keep = ev.where(F.col("event_name") == keep_event)
    return keep.join(ok, "distinct_id", "left_semi").select("insert_id", "distinct_id", "event_time")


def property_series(events: DataFrame, rng: DateRange, event: str, prop_name: str,
                    unit: str = "day") -> DataFrame:
    """Per hour or day of the range: statistics of a numeric property of one event.

    ``events`` counts all matching events; ``values`` those with a number
    (JSON numbers and numeric text). ``sum`` adds non-numbers as zero and is
    0 for empty periods; ``mean``, ``min``, ``max`` and ``variance``
    (population) skip non-numbers and are NULL without values. Periods are
    zero-filled from a range-sized spine.
    """
    if unit not in ("hour", "day"):
        raise ValueError("unit must be hour or day")
    ev = in_range(events, rng, [event]).select(F.date_trunc(unit, "event_time").alias("period"),
                                               number_prop(prop_name).alias("v"))
    agg = ev.groupBy("period").agg(F.count("*").alias("events"), F.count("v").alias("values"),
                                   F.sum("v").alias("sum"), F.avg("v").alias("mean"), F.min("v").alias("min"),
                                   F.max("v").alias("max"), F.var_pop("v").alias("variance"))
    spark = events.sparkSession
    spine = hour_spine(spark, rng) if unit == "hour" else \
        day_spine(spark, rng, "period").select(F.col("period").cast("timestamp").alias("period"))
    out = spine.join(agg, "period", "left")
    return out.select("period", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce("values", F.lit(0)).cast("bigint").alias("values"),
                      F.coalesce("sum", F.lit(0.0)).alias("sum"), "mean", "min", "max", "variance")


def event_series(events: DataFrame, rng: DateRange, names: list[str]) -> DataFrame:
    """Per (day, event): general (events), unique (users) and average (events per user), zero-filled."""
    ev = with_day(in_range(events, rng, names))
    agg = ev.groupBy("day", "event_name").agg(F.count("*").alias("events"),
                                              F.countDistinct("distinct_id").alias("users"))
    spark = events.sparkSession
    grid = day_spine(spark, rng).crossJoin(spark.createDataFrame([(n,) for n in names], "event_name string"))
    out = grid.join(agg, ["day", "event_name"], "left")
    return out.select("day", "event_name", F.coalesce("events", F.lit(0)).cast("bigint").alias("total"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("unique"),
                      F.coalesce(F.try_divide(F.col("events"), F.col("users")), F.lit(0.0)).alias("average"))


def value_series(events: DataFrame, rng: DateRange, event: str, prop_name: str,
                 values: list[str] | None = None, limit: int = 255) -> DataFrame:
    """Daily event counts for listed values of a property, or for its ``limit`` commonest values."""
    if values is None:
        return top_values_series(events, rng, event, prop_name, limit)
    ev = with_day(in_range(events, rng, [event])).select("day", text_prop(prop_name).alias("value")) \
        .where(F.col("value").isin(*values))
    daily = ev.groupBy("day", "value").agg(F.count("*").alias("events"))
    spark = events.sparkSession
    grid = day_spine(spark, rng).crossJoin(spark.createDataFrame([(v,) for v in values], "value string"))
    return grid.join(daily, ["day", "value"], "left").select(
        "day", "value", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def top_segments(events: DataFrame, rng: DateRange, event: str, prop_name: str, limit: int = 10,
                 ascending: bool = False) -> DataFrame:
    """Segments of a property ordered by events and capped at ``limit``, with their share of all events.

    A missing value is its own NULL segment. Ties break by segment text.
    """
    ev = in_range(events, rng, [event]).select(text_prop(prop_name).alias("segment"), "distinct_id")
    seg = ev.groupBy("segment").agg(F.count("*").alias("events"), F.countDistinct("distinct_id").alias("users"))
    total = seg.agg(F.sum("events").alias("all"))
    order = [F.asc("events") if ascending else F.desc("events"), F.asc_nulls_first("segment")]
    # A distributed top-k first; only the kept rows are numbered.
    top = seg.orderBy(*order).limit(limit)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.crossJoin(total).select(F.col("rank").cast("bigint"), "segment",
                                          F.col("events").cast("bigint"), F.col("users").cast("bigint"),
                                          (F.col("events") / F.col("all")).alias("share"))


def segment_scan(events: DataFrame, rng: DateRange, event: str, measure: str, threshold: float = 0.15,
                 min_events: int = 1) -> DataFrame:
    """Property values whose mean ``measure`` differs from the overall mean by more than ``threshold``.

    Every scalar top-level property of the event is scanned as key = value
    segments in one pass: the property map is exploded once, so the work is
    one aggregation over (key, value) pairs.
    """
    ev = in_range(events, rng, [event]).select(number_prop(measure).alias("m"), "props") \
        .where(F.col("m").isNotNull())
    overall = ev.agg(F.avg("m").alias("overall"))
    kv = ev.select("m", F.explode("props").alias("key", "v")) \
        .where((F.col("key") != measure) & json_type(F.col("v")).isin("string", "number", "boolean")) \
        .select("key", as_text(F.col("v")).alias("value"), "m")
    seg = kv.groupBy("key", "value").agg(F.count("*").alias("events"), F.avg("m").alias("mean")) \
        .where(F.col("events") >= min_events)
    out = seg.crossJoin(F.broadcast(overall)).select(
        "key", "value", F.col("events").cast("bigint"), "mean", "overall",
        (F.col("mean") / F.col("overall") - 1.0).alias("difference"))
    return out.where(F.abs(F.col("difference")) > threshold)


def custom_event_counts(events: DataFrame, rng: DateRange, name: str, alternatives: list[str]) -> DataFrame:
    """Daily events and users of a custom event: any of ``alternatives`` counts as ``name``."""
    ev = with_day(in_range(events, rng, alternatives))
    agg = ev.groupBy("day").agg(F.count("*").alias("events"), F.countDistinct("distinct_id").alias("users"))
    return day_spine(events.sparkSession, rng).join(agg, "day", "left").select(
        "day", F.lit(name).alias("event_name"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def unique_values_series(events: DataFrame, rng: DateRange, event: str | None, prop_name: str) -> DataFrame:
    """Per day: how many distinct non-null text values a property takes, zero-filled."""
    ev = with_day(in_range(events, rng, [event] if event else None)).select("day", text_prop(prop_name).alias("v"))
    agg = ev.where(F.col("v").isNotNull()).groupBy("day").agg(F.countDistinct("v").alias("values"))
    return day_spine(events.sparkSession, rng).join(agg, "day", "left").select(
        "day", F.coalesce("values", F.lit(0)).cast("bigint").alias("values"))


def period_counts(events: DataFrame, rng: DateRange, unit: str, event: str | None = None) -> DataFrame:
    """Events and users per time bucket (minute, hour, day, week, month, quarter or year) of the range, empty ones too."""
    ev = in_range(events, rng, [event] if event else None)
    counts = ev.groupBy(F.date_trunc(unit, "event_time").alias("period")).agg(
        F.count("*").cast("bigint").alias("events"), F.countDistinct("distinct_id").cast("bigint").alias("users"))
    first, last = F.date_trunc(unit, F.lit(rng.start_ts)), F.lit(rng.end_ts) - F.expr("INTERVAL 1 SECOND")
    step = F.expr("INTERVAL 3 MONTH" if unit == "quarter" else f"INTERVAL 1 {unit}")
    periods = events.sparkSession.range(1).select(F.explode(F.sequence(first, last, step)).alias("period"))
    return periods.join(counts, "period", "left").fillna({"events": 0, "users": 0})


def multi_key_breakdown(events: DataFrame, rng: DateRange, event: str, keys: dict) -> DataFrame:
    """Daily events and users by several keys at once (missing values are their own NULL segment)."""
    ev = with_day(in_range(events, rng, [event])).select("day", "distinct_id", *[c.alias(k) for k, c in keys.items()])
    return ev.groupBy("day", *keys).agg(F.count("*").cast("bigint").alias("events"),
                                        F.countDistinct("distinct_id").cast("bigint").alias("users"))
