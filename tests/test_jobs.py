"""Writing jobs: what they publish, what they refuse and what they report."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.plans import discovery, profiles
from eventlens.plans.common import events


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="eventlens-job-"), "out")


def test_ingestion_leaves_a_folder_of_other_origin_alone(spark, small):
    out = _fresh()
    other = os.path.join(out, "events", "event_date=2025-03-01", "part.parquet")
    os.makedirs(os.path.dirname(other))
    open(other, "wb").close()
    with pytest.raises(FileExistsError):
        profiles.ingest_event_export(spark, small, out_dir=out)
    assert os.path.exists(other)


def test_cohort_materialization_counts_match_members(spark, small):
    out = _fresh()
    members = profiles.cohort_materialize(spark, small, out_dir=out)
    counts = {r.cohort: r.members for r in spark.read.parquet(os.path.join(out, "counts")).collect()}
    assert counts == {r.cohort: r["count"] for r in members.groupBy("cohort").count().collect()}


def test_lookup_load_publishes_versions_and_reports_repeated_keys(spark, small):
    from eventlens.sources import lookups

    out = _fresh()
    first = profiles.load_lookup_table(spark, small, out_dir=out)
    second = profiles.load_lookup_table(spark, small, out_dir=out)
    assert first.count() == second.count()
    assert first.select("item_id").distinct().count() == first.count()
    versions = spark.read.parquet(os.path.join(out, "versions")).count()
    assert versions == 2
    rejected = [d for d in os.listdir(out) if d.endswith("-rejected")]
    assert len(rejected) == 2
    repeated = {r[0].strip() for r in spark.read.parquet(os.path.join(out, rejected[0])).select("Item ID").collect()}
    published = {str(r.item_id) for r in first.select("item_id").collect()}
    assert not (repeated & published)
    assert lookups.current_lookup(spark, out).count() == second.count()


def test_what_rules_and_plans_drop_is_counted_and_kept_aside(spark, small):
    every = events(spark, small).count()
    out = _fresh()
    left = discovery.apply_drop_filters(spark, small, out_dir=out).count()
    dropped = [r.dropped for r in spark.read.parquet(out + "/dropped").collect()]
    assert max(dropped) <= every - left <= sum(dropped)
    out = _fresh()
    kept = discovery.enforce_schema(spark, small, out_dir=out).count()
    quarantined = spark.read.parquet(out + "/quarantine")
    assert kept + quarantined.count() == every and quarantined.where(F.size("violations") == 0).isEmpty()
