"""A key for rows whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def row_key(id_col: str, text_col: str) -> list[Column]:
    """(text_key, id_key): hashes that are never null. Rows share them only if both id and text are the same."""
    return [F.xxhash64(text_col).alias("text_key"), F.xxhash64(F.col(id_col).cast("string")).alias("id_key")]
