"""Exact percentiles from counts of distinct values."""

from __future__ import annotations

import random

import numpy as np

from eventlens.operators.percentiles import exact_percentiles_by

POINTS = {"p0": 0.0, "p25": 0.25, "median": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


def test_percentiles_equal_numpy(spark):
    rng = random.Random(3)
    groups = {None: [rng.gauss(0, 1) for _ in range(9000)], "few": [rng.choice([1.0, 2.0, 2.0, 7.5]) for _ in range(3000)], "one": [4.0], "two": [1.0, 2.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("few", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_percentiles_by(df, ["g"], "v", POINTS).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert np.allclose([got[g][p] for p in POINTS], np.quantile(values, list(POINTS.values())), rtol=1e-12, atol=1e-12)


def test_no_values(spark):
    assert exact_percentiles_by(spark.createDataFrame([], "g string, v double"), ["g"], "v", POINTS).collect() == []
