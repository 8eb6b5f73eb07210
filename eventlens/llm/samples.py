"""Labelled rows to learn from, in a bounded number."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def is_held_out(id_col: str = "doc_id"):
    """One document in five, by a checksum of its id, is kept from every learner."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents (text, label) that have a label of 0 or 1 and are not held out.

    The labels are picked first, in the order of a hash of their ids, so
    that only they are sent to the documents.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
