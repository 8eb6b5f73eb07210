"""Locating the input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over every core when it has fewer splits than cores.

    Parsing export lines costs far more CPU per byte than reading them, so a
    small table stored as one row group would otherwise be parsed by a
    single task. A large input already has many splits and is returned as
    it is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_lines(spark: SparkSession, root: str, name: str = "event_lines") -> DataFrame:
    """Read a table of raw JSON export lines or records, spread for parsing."""
    return spread(read_table(spark, root, name))
