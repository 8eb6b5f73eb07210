"""Lookup tables uploaded as CSV lines: parse, check the key, publish."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.joins import small_side


def csv_rows(lookup_lines: DataFrame, name: str) -> DataFrame:
    """Data lines of one lookup parsed as CSV with the header of line 0.

    Returns ``line_no`` and one string column per header field. Fields may
    be double-quoted and hold commas; blank lines are skipped.
    """
    lines = lookup_lines.where(F.col("lookup_name") == name).select("line_no", "line").distinct()
    header = lines.where(F.col("line_no") == 0).select("line").first()
    if header is None:
        raise ValueError(f"lookup {name!r} has no header line")
    fields = [f.strip() for f in next(csv.reader([header["line"]]))]
    schema = ", ".join(f"`c{i}` STRING" for i in range(len(fields)))
    data = lines.where((F.col("line_no") > 0) & (F.trim("line") != ""))
    parsed = data.select("line_no", F.from_csv("line", schema, {"quote": '"', "escape": '"'}).alias("r"))
    return parsed.select("line_no", *[F.col(f"r.c{i}").alias(f) for i, f in enumerate(fields)])


def keyed_rows(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and the rejected (key, line_no) rows of repeated keys."""
    w = Window.partitionBy(key)
    r = rows.withColumn("_n", F.count("*").over(w))
    return r.where(F.col("_n") == 1).drop("_n"), r.where(F.col("_n") > 1).select(key, "line_no")


def product_catalog(lookup_lines: DataFrame, name: str = "product_catalog") -> tuple[DataFrame, DataFrame]:
    """Typed catalog ``item_id, title, category, brand, unit_price`` and its rejected lines."""
    rows = csv_rows(lookup_lines, name)
    good, bad = keyed_rows(rows, "Item ID")
    typed = good.select(F.col("Item ID").try_cast("bigint").alias("item_id"), "title", "category", "brand",
                        F.when(F.trim("unit_price") != "", F.col("unit_price").try_cast("double")).alias("unit_price"))
    return typed, bad


def enrich_items(events: DataFrame, catalog: DataFrame, names: list[str], key_prop: str = "Item ID") -> DataFrame:
    """Item events with catalog columns, matched by the integral item id."""
    from eventlens.functions.props import as_long, prop

    ev = events.where(F.col("event_name").isin(*names)).select(
        "insert_id", "distinct_id", "event_time", as_long(prop(key_prop)).alias("item_id"))
    cat = small_side(catalog.select("item_id", "title", "category", "unit_price"))
    return ev.join(cat, "item_id", "left").select("insert_id", "distinct_id", "event_time", "item_id",
                                                 "title", "category", "unit_price")


def publish_lookup(table: DataFrame, rejected: DataFrame, out: str) -> str:
    """Publish a loaded lookup as a new version under ``out`` and make it current.

    The rows go to a fresh ``version-<id>`` folder, the rejected duplicate
    keys with their lines to ``<version>-rejected``, and only after both
    writes succeed is the version appended to ``out/versions``. Readers
    take the latest listed version, so a failed load never replaces the
    published table and nothing is deleted.
    """
    import os
    import time

    spark = table.sparkSession
    version = f"version-{int(time.time() * 1000)}-{os.urandom(3).hex()}"
    path = out.rstrip("/") + "/" + version
    table.write.mode("errorifexists").parquet(path)
    rejected.write.mode("errorifexists").parquet(path + "-rejected")
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at")) \
        .write.mode("append").parquet(out.rstrip("/") + "/versions")
    return path


def current_lookup(spark, out: str) -> DataFrame:
    """The latest published version of a lookup table."""
    latest = spark.read.parquet(out.rstrip("/") + "/versions").orderBy(F.desc("published_at"), F.desc("version")) \
        .first()["version"]
    return spark.read.parquet(out.rstrip("/") + "/" + latest)
