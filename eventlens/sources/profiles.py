"""User and company profiles: exported records, update logs and group profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from eventlens.functions.props import as_number, as_string, as_text, json_type
from eventlens.sources.export_lines import materialize_row

# Accepted layouts of ISO timestamps in profile properties.
ISO_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'"]


def parse_iso(text: Column) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in ISO_FORMATS])


def parse_records(records: DataFrame) -> DataFrame:
    """Every record with ``distinct_id``, ``props`` (its ``$properties``) and ``ok``."""
    p = records.select("batch", "record", F.try_parse_json("record").alias("v"))
    p = p.select("batch", "record",
                 as_string(F.try_variant_get("v", "$['$distinct_id']", "variant")).alias("distinct_id"),
                 F.try_variant_get("v", "$['$properties']", "map<string,variant>").alias("props"))
    p = materialize_row(p)
    ok = F.col("distinct_id").isNotNull() & (F.col("distinct_id") != "") & F.col("props").isNotNull()
    return p.withColumn("ok", ok)


def current_profiles(records: DataFrame, dropped: Observation | None = None) -> DataFrame:
    """One profile per id from the record in the greatest batch.

    Columns ``distinct_id, last_seen, props`` where ``props`` is the full
    ``$properties`` bag. Among records of one batch the greatest record text
    wins, which makes reruns repeatable. ``dropped`` observes how many records
    were unusable, as ``dropped``.
    """
    p = parse_records(records)
    if dropped is not None:
        p = p.observe(dropped, F.count_if(~F.col("ok")).alias("dropped"))
    p = p.where("ok")
    best = p.groupBy("distinct_id").agg(F.max_by(F.struct("record", "props"), F.struct("batch", "record")).alias("r"))
    props = F.col("r.props")
    return best.select("distinct_id",
                       parse_iso(as_string(F.try_element_at(props, F.lit("$last_seen")))).alias("last_seen"),
                       props.alias("props"))


def profiles_table(profiles: DataFrame) -> DataFrame:
    """Publishable profiles: ``distinct_id, last_seen, properties`` (JSON without ``$last_seen``)."""
    bag = F.map_filter("props", lambda k, v: k != "$last_seen")
    return profiles.select("distinct_id", "last_seen", F.to_json(F.to_variant_object(bag)).alias("properties"))


def flatten(profiles: DataFrame, properties: list[str]) -> DataFrame:
    """One text column per requested property, named without its ``$`` prefix, in alphabetical order."""
    cols = sorted(((p.lstrip("$"), p) for p in properties), key=lambda x: x[0])
    return profiles.select("distinct_id", "last_seen",
                           *[as_text(F.try_element_at("props", F.lit(p))).alias(n) for n, p in cols])


def group_profiles(groups: DataFrame, every_record: bool = False) -> DataFrame:
    """One row per (group_key, group_id) with typed company properties, or one for every record."""
    g = groups.select("group_key", "group_id", "properties",
                      F.try_variant_get(F.try_parse_json("properties"), "$", "map<string,variant>").alias("m"))
    g = materialize_row(g).where(F.col("m").isNotNull())
    best = g if every_record else g.groupBy("group_key", "group_id").agg(F.max_by("m", "properties").alias("m"))
    m = lambda k: F.try_element_at("m", F.lit(k))
    return best.select("group_key", "group_id", as_text(m("$name")).alias("name"),
                       as_text(m("industry")).alias("industry"), as_number(m("seats")).alias("seats"),
                       as_text(m("plan")).alias("plan"), parse_iso(as_text(m("created"))).alias("created"))


def profile_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of each (user, property) value from the update log.

    ``$set`` sets, ``$set_once`` sets only when unset, ``$unset`` removes.
    A ``$set_once`` takes effect exactly when the previous update of the pair
    was an ``$unset`` or there was none, so the state after each update is
    found with window functions over the pair's updates, without a loop.
    """
    c = changes.select("distinct_id", "property", "changed_at", "op", "value").distinct()
    w = Window.partitionBy("distinct_id", "property").orderBy("changed_at", "op", "value")
    c = c.withColumn("prev_op", F.lag("op").over(w))
    effective = (F.col("op") == "$set") | ((F.col("op") == "$set_once")
                                            & (F.col("prev_op").isNull() | (F.col("prev_op") == "$unset")))
    c = c.withColumn("eff", F.when(effective, F.col("value")))
    is_set = F.col("op") != "$unset"
    val = F.when(is_set, F.last("eff", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("is_set", is_set).withColumn("val", val)
    c = c.withColumn("p_set", F.coalesce(F.lag("is_set").over(w), F.lit(False))) \
        .withColumn("p_val", F.lag("val").over(w))
    changed = (F.col("is_set") != F.col("p_set")) | ~F.col("val").eqNullSafe(F.col("p_val"))
    ch = c.where(changed)
    w2 = Window.partitionBy("distinct_id", "property").orderBy("changed_at", "op", "value")
    ch = ch.withColumn("valid_to", F.lead("changed_at").over(w2))
    return ch.where("is_set").select("distinct_id", "property", F.col("val").alias("value"),
                                     F.col("changed_at").alias("valid_from"), "valid_to")


def profiles_as_of(changes: DataFrame, instant) -> DataFrame:
    """Property values set at ``instant``."""
    h = profile_history(changes.where(F.col("changed_at") <= F.lit(instant)))
    return h.where(F.col("valid_to").isNull()).select("distinct_id", "property", "value")
