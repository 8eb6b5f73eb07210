"""eventlens: product analytics on Spark.

Event and profile exports go in; metric series, funnels, retention curves,
user paths, cohorts, profile statistics, schema discovery and governance
reports come out. Every operator takes DataFrames and returns a lazy
DataFrame built from Spark SQL functions, so the work runs on the cluster.
"""

__version__ = "0.1.0"
