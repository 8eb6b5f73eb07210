"""The shuffle into shards: exact sizes, every row once, and an even spread."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import shards


@pytest.mark.parametrize("rows,parts", [(1000, 7), (5, 3), (1, 1)])
def test_sizes_differ_by_one_row_at_most(spark, rows, parts):
    got = shards.shuffle_into_shards(spark.range(0, rows, 1, parts), 8).collect()
    assert sorted(r.id for r in got) == list(range(rows))
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_slots_run_on_over_pieces(spark, monkeypatch):
    monkeypatch.setattr(shards, "PIECE_ROWS", 10)
    got = shards.shuffle_into_shards(spark.range(0, 1000, 1, 4), 3).collect()
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(333 + (s == 0))) for s in range(3))


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, None, "a")] * 5 + [(1, "x", "b")] * 4, "doc_id long, text string, part string").withColumn("shard", F.lit("old"))
    got = shards.shuffle_into_shards(rows, 2)
    assert got.columns == ["doc_id", "text", "part", "shard", "slot"]
    assert sorted(r.part for r in got.collect()) == ["a"] * 5 + ["b"] * 4
    assert shards.shuffle_into_shards(rows.limit(0), 2).collect() == []


def test_places_are_even_over_many_seeds(spark):
    # The first row of the table should land in each shard and in each half of it equally often.
    starts = np.array([0, 3, 3, 50, 64])
    sent = np.array([shards.rows_sent(starts, 0, 4, seed) for seed in range(4000)])
    assert (sent.sum(1) == 3).all()
    assert np.abs(sent.mean(0) - 0.75).max() < 0.05
    share = 3 * 0.25 * 0.75 * (64 - 3) / 63  # variance of the hypergeometric distribution
    assert np.abs(sent.var(0) - share).max() < 0.05
    firsts = [shards.shuffle_into_shards(spark.range(0, 16, 1, 2), 2, seed).where("id = 0").first() for seed in range(12)]
    assert len({(r.shard, r.slot) for r in firsts}) > 5


def test_partitions_together_fill_every_shard():
    starts = np.cumsum([0, 5, 0, 100, 895, 3])
    matrix = np.array([shards.rows_sent(starts, p, 8, 3) for p in range(5)])
    assert (matrix.sum(1) == np.diff(starts)).all() and set(matrix.sum(0)) == {125, 126}


def test_drawing_without_putting_back():
    rng = np.random.default_rng(0)
    mine = [shards.hypergeometric(rng, 30, 50, 20) for _ in range(20_000)]
    theirs = rng.hypergeometric(30, 50, 20, 20_000)
    assert abs(np.mean(mine) - np.mean(theirs)) < 0.08 and abs(np.var(mine) - np.var(theirs)) < 0.2
    assert abs(shards.hypergeometric(rng, 10**11, 3 * 10**11, 10**10) - 2.5e9) < 1e6
