"""Ready-made jobs over the tables of a dataset folder, one per operator.

Each takes (spark, root) and works on a whole table. Tokenizer files are read
where the job is started, from the folder TOKENIZER_DIR or ``tokenizer_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.llm import (fingerprints, near_duplicates, packing, pair_index_bpe, personal_data, quality_classifier,
                           quality_rules, repeated_lines, secret_scan, shards)
from eventlens.sources.tables import read_table


def tokenizer_text(name: str, tokenizer_dir: str | None = None) -> str:
    """The text of a tokenizer file, read where the job is started."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more, one document of each kept."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones."""
    return quality_classifier.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether fixed and learned rules keep it."""
    checked = quality_rules.rule_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds, and how many lines went."""
    cut = repeated_lines.drop_repeated_lines(read_table(spark, root, "documents"), removed="n_removed_lines")
    return cut.select("doc_id", "n_removed_lines", F.length("text").alias("n_chars_left"), "text")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, and how often each kind."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    counts = [F.size(F.filter(F.transform("base", lambda s: s["rank"]), lambda x: x == rank)).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Keys and tokens left in documents, with their places and the forest's vote."""
    return secret_scan.find_secrets(read_table(spark, root, "documents"), ["doc_id"], path_col="source")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next one, and how alike they are."""
    return fingerprints.edited_comparison(read_table(spark, root, "documents"))


def byte_pair_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the byte-level ids of every document and of the text decoded from them."""
    encoded = pair_index_bpe.encode(read_table(spark, root, "documents"), tokenizer_text("byte_bpe_50k.json", tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack(read_table(spark, root, "documents"), tokenizer_text("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle into eight shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return shards.shuffle_into_shards(docs, 8).withColumn("grown_shard", F.lit(None).cast("int"))
