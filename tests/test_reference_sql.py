"""Each job with reference SQL must return the same rows as DuckDB running it.

The SQL states the job's definition by a different method (windows, joins
and correlated subqueries instead of Spark aggregates), over the raw tables.
"""

from __future__ import annotations

import importlib

import pytest

from compare import duckdb_rows, same_rows

MODULES = ["insights", "funnels", "retention", "flows", "discovery", "profiles", "reports"]


def _cases():
    out = []
    for mod in MODULES:
        m = importlib.import_module("eventlens.plans." + mod)
        for attr in sorted(vars(m)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(m, name, None)
                if callable(job) and job.__module__ == m.__name__:
                    out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("mod,name", _cases())
def test_matches_reference_sql(spark, medium, mod, name):
    m = importlib.import_module("eventlens.plans." + mod)
    _, ref = duckdb_rows(getattr(m, name.upper() + "_SQL"), medium)
    got = [tuple(r) for r in getattr(m, name)(spark, medium).collect()]
    problem = same_rows(got, ref)
    assert problem is None, problem
