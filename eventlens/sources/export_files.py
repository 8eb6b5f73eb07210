"""Reading export files: gzip (or plain) JSON lines, one event per line.

``read_export_files`` turns a folder of export files into the
``file, line_no, line`` rows the parsers take, so a raw export can be
ingested without a table in between. Each file is read whole by one task
(gzip cannot be split anyway) and cut into lines with their 1-based
position, so line numbers are exact. Export files are written in batches,
so one file always fits in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """``file, line_no, line`` for every line of every file under ``path``.

    ``file`` is the file's path, or the value of ``file_column`` when the
    folder is partitioned by it. A final line break does not make an extra
    line; empty lines inside a file are kept, so the parser can reject them.
    """
    raw = spark.read.text(path, wholetext=True)
    src = F.col(file_column) if file_column else F.input_file_name()
    body = F.regexp_replace(F.col("value"), "\n$", "")
    rows = raw.select(src.alias("file"), F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return rows.select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_export_events(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """Events counted by queries, read straight from export files; malformed lines are skipped."""
    from eventlens.sources.export_lines import analysis_events

    return analysis_events(read_export_files(spark, path, file_column))
