"""Feature flags and experiments: assignment, exposure checks, lift and
launch impact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import DateRange, add_interval, day_spine
from eventlens.functions.joins import small_side
from eventlens.functions.props import text_prop
from eventlens.functions.stats import safe_ratio
from eventlens.operators.insights import in_range

HASH_BITS = 52


def unit_hash(*cols: Column) -> Column:
    """A stable value in [0, 1) from the given columns."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << HASH_BITS) - 1)) / F.lit(float(1 << HASH_BITS)))


def variant_ranges(flag_variants: DataFrame) -> DataFrame:
    """Consecutive [lo, hi) shares of [0, 1) per flag, variants in variant_key order."""
    v = flag_variants.select("flag_key", "variant_key", "split").distinct()
    w = Window.partitionBy("flag_key").orderBy("variant_key")
    v = v.select("*", F.sum("split").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("hi"),
                 F.row_number().over(w.orderBy(F.desc("variant_key"))).alias("from_end"))
    # The last variant also takes any rounding left at the top.
    return v.select("flag_key", "variant_key", (F.col("hi") - F.col("split")).alias("lo"),
                    F.when(F.col("from_end") == 1, F.lit(float("inf"))).otherwise(F.col("hi")).alias("hi"))


def assign_variants(population: DataFrame, flag_variants: DataFrame) -> DataFrame:
    """One variant per (flag, user) from a salted hash of (flag_key, distinct_id)."""
    ranges = small_side(variant_ranges(flag_variants))
    flags = small_side(ranges.select("flag_key").distinct())
    u = population.select("distinct_id").distinct().crossJoin(flags) \
        .withColumn("u", unit_hash(F.col("flag_key"), F.col("distinct_id")))
    j = u.join(ranges, "flag_key").where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
    return j.select("flag_key", "distinct_id", "variant_key")


def exposures(events: DataFrame) -> DataFrame:
    """Each user's first ``$experiment_started`` per experiment, with its variant."""
    e = events.where(F.col("event_name") == "$experiment_started").select(
        "distinct_id", "event_time", "insert_id", text_prop("Experiment name").alias("experiment"),
        text_prop("Variant name").alias("variant")).where(F.col("experiment").isNotNull())
    f = e.groupBy("experiment", "distinct_id").agg(
        F.min_by(F.struct("event_time", "variant"), F.struct("event_time", "insert_id")).alias("f"))
    return f.select("experiment", "distinct_id", F.col("f.event_time").alias("exposed_at"),
                    F.col("f.variant").alias("variant"))


def sample_ratio_check(events: DataFrame, flag_variants: DataFrame) -> DataFrame:
    """Observed users per variant against splits, with a chi-square statistic per experiment."""
    obs = exposures(events).groupBy("experiment", "variant").agg(F.count("*").alias("users"))
    splits = flag_variants.select(F.col("flag_key").alias("experiment"), F.col("variant_key").alias("variant"),
                                  "split").distinct()
    seen = obs.select("experiment").distinct()
    listed = splits.join(seen, "experiment", "left_semi")
    j = obs.join(listed, ["experiment", "variant"], "full_outer").fillna({"users": 0})
    w = Window.partitionBy("experiment")
    j = j.select("*", (F.sum("users").over(w) * F.coalesce("split", F.lit(0.0))).alias("expected"))
    term = F.when(F.col("expected") > 0, F.pow(F.col("users") - F.col("expected"), 2) / F.col("expected"))
    return j.select("experiment", "variant", F.col("users").cast("bigint"), "expected",
                    F.sum(term).over(w).alias("chi_square"))


def experiment_lift(events: DataFrame, experiment: str, metric_event: str = "Purchase",
                    control: str = "control") -> DataFrame:
    """Per-user metric after exposure; lift and unequal-variance z against control."""
    x = exposures(events).where(F.col("experiment") == experiment)
    m = events.where(F.col("event_name") == metric_event).select("distinct_id", "event_time")
    c = m.join(x.select("distinct_id", "exposed_at"), "distinct_id").where(F.col("event_time") > F.col("exposed_at")) \
        .groupBy("distinct_id").agg(F.count("*").alias("n"))
    per = x.join(c, "distinct_id", "left").fillna({"n": 0})
    s = per.groupBy("variant").agg(F.count("*").alias("users"), F.avg("n").alias("mean"),
                                   F.var_samp("n").alias("var"))
    ctl = s.where(F.col("variant") == control).select(F.col("mean").alias("control_mean"),
                                                      F.col("var").alias("cvar"), F.col("users").alias("cn"))
    o = s.where(F.col("variant") != control).crossJoin(ctl)
    se = F.sqrt(F.col("var") / F.col("users") + F.col("cvar") / F.col("cn"))
    return o.select("variant", F.col("users").cast("bigint"), "mean", "control_mean",
                    (F.try_divide(F.col("mean"), F.col("control_mean")) - 1.0).alias("lift"),
                    F.try_divide(F.col("mean") - F.col("control_mean"), se).alias("z"))


def launch_impact(events: DataFrame, rng: DateRange, feature_event: str, feature: str,
                  metric_event: str = "Purchase", days: int = 14) -> DataFrame:
    """Metric per active user-day in the ``days`` before and after each adopter's first use."""
    use = in_range(events, rng, [feature_event]).where(text_prop("feature") == feature) \
        .groupBy("distinct_id").agg(F.min("event_time").alias("first_use"))
    ev = events.select("distinct_id", "event_time", "event_name").join(use, "distinct_id")
    before = (F.col("event_time") >= add_interval(F.col("first_use"), -days, "day")) & (F.col("event_time") < F.col("first_use"))
    after = (F.col("event_time") > F.col("first_use")) & (F.col("event_time") <= add_interval(F.col("first_use"), days, "day"))
    tagged = ev.select("distinct_id", "event_name", F.to_date("event_time").alias("day"),
                       F.when(before, "before").when(after, "after").alias("period")).where(F.col("period").isNotNull())
    g = tagged.groupBy("period").agg(
        F.count_if(F.col("event_name") == metric_event).alias("m"),
        F.count_distinct("distinct_id", "day").alias("user_days"))
    n = use.agg(F.count("*").alias("users"))
    spark = events.sparkSession
    periods = spark.createDataFrame([("before",), ("after",)], "period string")
    out = periods.join(g, "period", "left").crossJoin(n)
    return out.select("period", F.col("users").cast("bigint"),
                      F.try_divide(F.col("m").cast("double"), F.col("user_days").cast("double")).alias("purchases_per_day"))


def goal_progress(events: DataFrame, rng: DateRange, event: str, goals: list[tuple]) -> DataFrame:
    """Cumulative count of ``event`` from the range start against dated targets."""
    spark = events.sparkSession
    g = spark.createDataFrame([(dt.date.fromisoformat(str(d)), float(t)) for d, t in goals],
                              "checkpoint date, target double")
    c = in_range(events, rng, [event]).groupBy(F.to_date("event_time").alias("day")).agg(F.count("*").alias("n"))
    s = day_spine(spark, rng).join(c, "day", "left").fillna({"n": 0})
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    s = s.select("day", F.sum("n").over(w).alias("actual"))
    out = g.join(s, F.col("checkpoint") == F.col("day"), "left")
    return out.select("checkpoint", "target", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                      safe_ratio(F.coalesce("actual", F.lit(0)), F.col("target")).alias("progress"),
                      (F.coalesce("actual", F.lit(0)) >= F.col("target")).alias("met"))
