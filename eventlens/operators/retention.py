"""Retention: do users come back after a birth event?

Birth is a user's first born event in the range; a return is a return event
strictly after the birth time. Bucket n holds returns whose age since birth
is in ``[n, n+1)`` units (day = 24 hours, week = 7 days, month = whole
calendar months elapsed). A bucket is omitted when it starts after ``now``.

Births are one row per user, so joining return events to them never pairs
events with events. Returns are reduced to distinct (user, bucket) before
anything is counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, day_spine
from eventlens.functions.joins import left_with_nulls
from eventlens.functions.stats import safe_ratio

UNIT_SECONDS = {"day": 86400, "week": 7 * 86400}


def births(events: DataFrame, rng: DateRange, born: str, segment: Column | None = None) -> DataFrame:
    """``distinct_id, bt`` (birth time) and optionally ``segment`` from the birth event."""
    ev = events.where((F.col("event_name") == born) & rng.contains("event_time"))
    payload = F.struct("event_time", *([segment.alias("segment")] if segment is not None else []))
    b = ev.groupBy("distinct_id").agg(F.min_by(payload, F.struct("event_time", "insert_id")).alias("b"))
    cols = [F.col("b.event_time").alias("bt")]
    if segment is not None:
        cols.append(F.col("b.segment").alias("segment"))
    return b.select("distinct_id", *cols)


def age_bucket(bt: Column, rt: Column, unit: str) -> Column:
    if unit == "month":
        return F.timestamp_diff("MONTH", bt, rt)
    secs = (F.unix_micros(rt) - F.unix_micros(bt)) / F.lit(1e6)
    return F.floor(secs / F.lit(UNIT_SECONDS[unit])).cast("bigint")


def bucket_start(start: Column, n: Column, unit: str) -> Column:
    if unit == "month":
        return F.timestamp_add("MONTH", n, start)
    return F.timestamp_add("SECOND", n * F.lit(UNIT_SECONDS[unit]), start)


def returns(events: DataFrame, b: DataFrame, ret: str | None, unit: str) -> DataFrame:
    """Distinct (user, bucket) pairs with a return strictly after birth.

    A bucket is at least a day long, so the first and the last event of a day
    lie in all buckets that the user's events of that day lie in. Only these
    two are joined, however many events a user sends.
    """
    ev = events if ret is None else events.where(F.col("event_name") == ret)
    days = ev.groupBy("distinct_id", F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).alias("day")) \
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    j = days.join(b.select("distinct_id", "bt"), "distinct_id") \
        .select("distinct_id", "bt", F.explode(F.array("first", "last")).alias("rt")).where(F.col("rt") > F.col("bt"))
    return j.select("distinct_id", age_bucket(F.col("bt"), F.col("rt"), unit).alias("bucket")).distinct()


def _bucket_grid(cohorts: DataFrame, unit: str, now: dt.datetime, start_col: str) -> DataFrame:
    """All buckets of each cohort that start no later than ``now``."""
    if unit == "month":
        last = F.timestamp_diff("MONTH", F.col(start_col), F.lit(now))
    else:
        secs = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col(start_col))) / F.lit(1e6)
        last = F.floor(secs / F.lit(UNIT_SECONDS[unit]))
    return cohorts.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))).alias("bucket"))


def birth_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None, now: dt.datetime,
                    unit: str = "week", cohort_unit: str = "week", from_first_birth: bool = False) -> DataFrame:
    """Per birth cohort and bucket: cohort size, returning users and rate.

    Buckets are listed while they start by ``now``, counted from the start of
    the cohort's period or, with ``from_first_birth``, from its first birth.
    """
    b = births(events, rng, born).withColumn("cohort", F.date_trunc(cohort_unit, "bt").cast("date"))
    r = returns(events, b, ret, unit).join(b.select("distinct_id", "cohort"), "distinct_id")
    users = r.groupBy("cohort", "bucket").agg(F.count("*").alias("users"))
    start = F.min("bt") if from_first_birth else F.first(F.col("cohort").cast("timestamp"))
    sizes = b.groupBy("cohort").agg(F.count("*").alias("cohort_size"), start.alias("_s"))
    grid = _bucket_grid(sizes, unit, now, "_s")
    out = grid.join(users, ["cohort", "bucket"], "left").fillna({"users": 0})
    return out.select("cohort", "bucket", F.col("cohort_size").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("cohort_size")).alias("rate"))


def calendar_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None,
                       now: dt.datetime, unit: str = "week") -> DataFrame:
    """Buckets counted in calendar periods between the birth's period and the return's."""
    b = births(events, rng, born).withColumn("cohort", F.date_trunc(unit, "bt").cast("date"))
    ev = events if ret is None else events.where(F.col("event_name") == ret)
    j = ev.select("distinct_id", F.col("event_time").alias("rt")).join(b, "distinct_id") \
        .where(F.col("rt") > F.col("bt"))
    rp = F.date_trunc(unit, "rt").cast("date")
    if unit == "week":
        bucket = F.floor(F.datediff(rp, F.col("cohort")) / 7)
    elif unit == "day":
        bucket = F.datediff(rp, F.col("cohort"))
    else:
        bucket = F.months_between(rp, F.col("cohort")).cast("bigint")
    r = j.select("distinct_id", "cohort", bucket.cast("bigint").alias("bucket")).distinct()
    users = r.groupBy("cohort", "bucket").agg(F.count("*").alias("users"))
    sizes = b.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    grid = _bucket_grid(sizes.withColumn("_s", F.col("cohort").cast("timestamp")),
                        "week" if unit == "week" else unit, now, "_s")
    out = grid.join(users, ["cohort", "bucket"], "left").fillna({"users": 0})
    return out.select("cohort", "bucket", F.col("cohort_size").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("cohort_size")).alias("rate"))


def custom_bucket_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None,
                            edges: list[float], unit: str = "day") -> DataFrame:
    """Uneven buckets ``[0, e1), [e1, e2), ...``; rate over all born users."""
    if not edges or sorted(edges) != list(edges) or edges[0] <= 0:
        raise ValueError("bucket edges must be ascending positive numbers")
    b = births(events, rng, born)
    ev = events if ret is None else events.where(F.col("event_name") == ret)
    j = ev.select("distinct_id", F.col("event_time").alias("rt")).join(b, "distinct_id") \
        .where(F.col("rt") > F.col("bt"))
    age = (F.unix_micros("rt") - F.unix_micros("bt")) / F.lit(1e6 * UNIT_SECONDS[unit])
    e = F.array(*[F.lit(float(x)) for x in edges])
    idx = F.size(F.filter(e, lambda x: x <= age))
    r = j.select("distinct_id", idx.alias("bucket"), age.alias("age")) \
        .where(F.col("age") < F.lit(float(edges[-1]))).select("distinct_id", "bucket").distinct()
    users = r.groupBy("bucket").agg(F.count("*").alias("users"))
    total = b.agg(F.count("*").alias("born"))
    spark = events.sparkSession
    spine = spark.range(0, len(edges)).select(F.col("id").alias("bucket"))
    out = spine.join(users, "bucket", "left").fillna({"users": 0}).crossJoin(F.broadcast(total))
    return out.select(F.col("bucket").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("born")).alias("rate"))


def unbounded_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None, now: dt.datetime,
                        unit: str = "week", n_buckets: int = 13) -> DataFrame:
    """carry_back: a user counts in every bucket up to their last return bucket;
    carry_forward: in every bucket from their first return bucket on."""
    b = births(events, rng, born)
    per = returns(events, b, ret, unit).groupBy("distinct_id").agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")) \
        .join(b, "distinct_id")
    if unit == "month":
        open_last = F.timestamp_diff("MONTH", F.col("bt"), F.lit(now))
    else:
        open_last = F.floor((F.unix_micros(F.lit(now)) - F.unix_micros("bt")) / F.lit(1e6 * UNIT_SECONDS[unit]))
    cap = F.least(F.lit(n_buckets - 1).cast("bigint"), open_last.cast("bigint"))
    back = per.select(F.lit("carry_back").alias("mode"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.least("hi", F.lit(n_buckets - 1).cast("bigint")))).alias("bucket"))
    fwd = per.where(F.col("lo") <= cap).select(F.lit("carry_forward").alias("mode"),
                                               F.explode(F.sequence(F.col("lo"), cap)).alias("bucket"))
    users = back.unionByName(fwd).groupBy("mode", "bucket").agg(F.count("*").alias("users"))
    spark = events.sparkSession
    spine = spark.createDataFrame([(m,) for m in ("carry_back", "carry_forward")], "mode string") \
        .crossJoin(spark.range(0, n_buckets).select(F.col("id").alias("bucket")))
    total = b.agg(F.count("*").alias("born"))
    out = spine.join(users, ["mode", "bucket"], "left").fillna({"users": 0}).crossJoin(F.broadcast(total))
    return out.select("mode", F.col("bucket").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("born")).alias("rate"))


def consecutive_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None,
                          unit: str = "day", n_buckets: int = 14) -> DataFrame:
    """Users active in every bucket 1..n, for n = 1..n_buckets; rate over born users."""
    b = births(events, rng, born)
    r = returns(events, b, ret, unit).where((F.col("bucket") >= 1) & (F.col("bucket") <= n_buckets))
    w = Window.partitionBy("distinct_id").orderBy("bucket")
    run = r.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == F.col("bucket")) \
        .groupBy("distinct_id").agg(F.max("bucket").alias("streak"))
    hist = run.agg(*[F.count_if(F.col("streak") >= n).alias(f"n{n}") for n in range(1, n_buckets + 1)])
    total = b.agg(F.count("*").alias("born"))
    rows = F.explode(F.array(*[F.struct(F.lit(n).cast("bigint").alias("bucket"), F.col(f"n{n}").alias("users"))
                               for n in range(1, n_buckets + 1)]))
    out = hist.crossJoin(total).select(rows.alias("r"), "born").select("r.*", "born")
    return out.select("bucket", F.col("users").cast("bigint"), safe_ratio(F.col("users"), F.col("born")).alias("rate"))


def average_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None, now: dt.datetime,
                      segment: Column, unit: str = "week", overall: str = "$overall") -> DataFrame:
    """One curve per segment and overall: returned users over sizes of cohorts where the bucket is open."""
    b = births(events, rng, born, segment).withColumn("cohort", F.date_trunc(unit, "bt").cast("date"))
    r = returns(events, b, ret, unit).join(b.select("distinct_id", "cohort", "segment"), "distinct_id")
    both = lambda df: df.unionByName(df.withColumn("segment", F.lit(overall)))
    users = both(r).groupBy("segment", "cohort", "bucket").agg(F.count("*").alias("users"))
    sizes = both(b).groupBy("segment", "cohort").agg(F.count("*").alias("size"))
    grid = _bucket_grid(sizes.withColumn("_s", F.col("cohort").cast("timestamp")), unit, now, "_s")
    cell = left_with_nulls(grid, users, ["segment", "cohort", "bucket"]).fillna({"users": 0})
    out = cell.groupBy("segment", "bucket").agg(F.sum("users").alias("users"), F.sum("size").alias("size"))
    return out.select("segment", F.col("bucket").cast("bigint"), F.col("users").cast("bigint"),
                      F.col("size").cast("bigint"), safe_ratio(F.col("users"), F.col("size")).alias("rate"))


def interval_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None,
                       interval_days: int = 1, count: int = 10) -> DataFrame:
    """Per daily cohort: size and returning users in ``count`` equal intervals."""
    b = births(events, rng, born).withColumn("cohort", F.to_date("bt"))
    ev = events if ret is None else events.where(F.col("event_name") == ret)
    j = ev.select("distinct_id", F.col("event_time").alias("rt")).join(b, "distinct_id") \
        .where(F.col("rt") > F.col("bt"))
    idx = F.floor((F.unix_micros("rt") - F.unix_micros("bt")) / F.lit(1e6 * 86400 * interval_days))
    r = j.select("distinct_id", "cohort", idx.alias("i")).where(F.col("i") < count).distinct()
    per = r.groupBy("cohort").agg(*[F.count_if(F.col("i") == i).alias(f"c{i}") for i in range(count)])
    sizes = b.groupBy("cohort").agg(F.count("*").alias("first"))
    out = day_spine(events.sparkSession, rng, "cohort").join(sizes, "cohort", "left") \
        .join(per, "cohort", "left").fillna(0)
    counts = F.array(*[F.col(f"c{i}").cast("bigint") for i in range(count)])
    rates = F.array(*[safe_ratio(F.col(f"c{i}"), F.col("first")) for i in range(count)])
    return out.select("cohort", F.col("first").cast("bigint"), counts.alias("counts"), rates.alias("rates"))


def recurring_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None, now: dt.datetime,
                        unit: str = "week") -> DataFrame:
    """Every (user, period) with a born event is a cohort entry; bucket b counts
    entries whose user has a return event in period cohort + b."""
    bw = events.where((F.col("event_name") == born) & rng.contains("event_time")) \
        .select("distinct_id", F.date_trunc(unit, "event_time").cast("date").alias("cohort")).distinct()
    ev = events if ret is None else events.where(F.col("event_name") == ret)
    aw = ev.select("distinct_id", F.date_trunc(unit, "event_time").cast("date").alias("p")).distinct()
    j = bw.join(aw, "distinct_id").where(F.col("p") >= F.col("cohort"))
    step = 7 if unit == "week" else 1
    j = j.select("cohort", "distinct_id", (F.datediff("p", "cohort") / step).cast("bigint").alias("bucket"))
    users = j.groupBy("cohort", "bucket").agg(F.count("*").alias("users"))
    sizes = bw.groupBy("cohort").agg(F.count("*").alias("size"))
    grid = _bucket_grid(sizes.withColumn("_s", F.col("cohort").cast("timestamp")), unit, now, "_s")
    out = grid.join(users, ["cohort", "bucket"], "left").fillna({"users": 0})
    return out.select("cohort", "bucket", F.col("size").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("size")).alias("rate"))


def retention_table(born_events: DataFrame, return_events: DataFrame, rng: DateRange, now: dt.datetime,
                    unit: str = "week", cohort_unit: str = "week", segment: Column | None = None,
                    measure: Column | None = None, overall: str = "$overall") -> DataFrame:
    """Birth-cohort retention with separate birth and return filters, segments and measures.

    ``born_events`` are the (already filtered) events that can be a birth,
    ``return_events`` the ones that count as a return. Per (segment, cohort,
    bucket): cohort_size, users (returned in the bucket), events (returns in
    the bucket), mean (``measure`` over those returns) and rate. With a
    segment, taken from the birth event, an ``overall`` segment is added.
    Buckets are listed up to the last one starting by ``now``.
    """
    seg = segment if segment is not None else F.lit(overall)
    b = born_events.where(rng.contains("event_time")).select(
        "distinct_id", F.struct("event_time", seg.alias("segment")).alias("p"), "insert_id") \
        .groupBy("distinct_id").agg(F.min_by("p", F.struct("p.event_time", "insert_id")).alias("p")) \
        .select("distinct_id", F.col("p.event_time").alias("bt"), F.col("p.segment").alias("segment"))
    b = b.withColumn("cohort", F.date_trunc(cohort_unit, "bt").cast("date"))
    if segment is not None:
        b = b.unionByName(b.withColumn("segment", F.lit(overall)))
    m = measure if measure is not None else F.lit(None).cast("double")
    r = return_events.select("distinct_id", F.col("event_time").alias("rt"), m.alias("m")) \
        .join(b, "distinct_id").where(F.col("rt") > F.col("bt")) \
        .select("segment", "cohort", "distinct_id", age_bucket(F.col("bt"), F.col("rt"), unit).alias("bucket"), "m")
    per = r.groupBy("segment", "cohort", "bucket").agg(
        F.countDistinct("distinct_id").alias("users"), F.count("*").alias("events"), F.avg("m").alias("mean"))
    sizes = b.groupBy("segment", "cohort").agg(F.count("*").alias("cohort_size"))
    grid = _bucket_grid(sizes.withColumn("_s", F.col("cohort").cast("timestamp")), unit, now, "_s")
    out = left_with_nulls(grid, per, ["segment", "cohort", "bucket"]).fillna({"users": 0, "events": 0})
    return out.select("segment", "cohort", "bucket", F.col("cohort_size").cast("bigint"),
                      F.col("users").cast("bigint"), F.col("events").cast("bigint"), "mean",
                      safe_ratio(F.col("users"), F.col("cohort_size")).alias("rate"))


def cumulative_retention(events: DataFrame, rng: DateRange, born: str, ret: str | None, now: dt.datetime,
                         unit: str = "week", n_buckets: int = 13) -> DataFrame:
    """Users who returned at least once in buckets 0..n, for each n, over all born users.

    A user counts from their first return bucket through the last bucket
    open for them by ``now``. Each user adds +1 at the first bucket and -1
    after the last open one; a running sum over the buckets gives the
    curve, with no per-user expansion.
    """
    b = births(events, rng, born)
    if unit == "month":
        open_last = F.timestamp_diff("MONTH", F.col("bt"), F.lit(now))
    else:
        open_last = F.floor((F.unix_micros(F.lit(now)) - F.unix_micros("bt")) / F.lit(1e6 * UNIT_SECONDS[unit]))
    first = returns(events, b, ret, unit).groupBy("distinct_id").agg(F.min("bucket").alias("first")) \
        .join(b.select("distinct_id", open_last.cast("bigint").alias("last")), "distinct_id") \
        .where(F.col("first") <= F.col("last"))
    steps = first.select(F.explode(F.array(F.struct(F.col("first").alias("bucket"), F.lit(1).alias("d")),
                                           F.struct((F.col("last") + 1).alias("bucket"), F.lit(-1).alias("d"))))
                         .alias("s")).select("s.*").groupBy("bucket").agg(F.sum("d").alias("d"))
    spark = events.sparkSession
    buckets = spark.range(0, n_buckets).select(F.col("id").alias("bucket"))
    c = buckets.join(steps, "bucket", "left").select("bucket", F.coalesce("d", F.lit(0)).alias("d"))
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    total = b.agg(F.count("*").alias("born"))
    run = c.select("bucket", F.sum("d").over(w).alias("users")).crossJoin(total)
    return run.select(F.col("bucket").cast("bigint"), F.col("users").cast("bigint"),
                      safe_ratio(F.col("users"), F.col("born")).alias("rate"))
