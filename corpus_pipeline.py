"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame: documents with
the columns they came with, and packed pieces in the end. ``root`` is the
dataset folder, whose labels table the quality classifier learns from. The
stages run in order, each on what the one before has written:

    import corpus_pipeline
    pieces = corpus_pipeline.run(spark, "/data/crawl")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import near_duplicates, packing, personal_data, quality_classifier, repeated_lines
from eventlens.llm.queries import tokenizer_text
from eventlens.session import write_table
from eventlens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the classifier, learned from labelled ones, does not reject."""
    return quality_classifier.keep_good(docs, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which nothing else was left."""
    cut = repeated_lines.drop_repeated_lines(docs, removed="__removed")
    return _measured(cut.where((F.col("__removed") == 0) | F.col("text").isNull() | F.col("text").rlike(r"\S")).drop("__removed"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles."""
    return near_duplicates.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _measured(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens with each source in its share."""
    return packing.pack(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), name)
    return docs
