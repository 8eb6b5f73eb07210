"""Packing documents into fixed windows with a controlled mixture of sources.

Every source is a queue of tokens: its documents end to end. In each round a
source earns credit in proportion to its target share, and whenever its
credit reaches a turn it places that many tokens; what is left is carried
into the next round. Turns follow one another without gaps, so each window is
full and holds the sources in about their target shares. The round of a turn
follows from its place in its queue alone, so prefix sums replace the loop
over queues and the credit carries across windows and partitions.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.llm import tokens
from eventlens.llm.text_arrays import chunks
from eventlens.session import write_table

WINDOW = 2048  # tokens of a packed sequence
TURN = 512  # tokens that a source places at a time
END_ID = 1  # closes each document
ROUNDS_TOGETHER = 1024


@lru_cache(maxsize=2)
def _word_cache(tokenizer_json: str) -> tokens.TokenCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[np.ndarray]:
        parts = (words[k : k + 10_000] for k in range(0, len(words), 10_000))  # an encoding takes a kilobyte
        return [np.array(e.ids, np.uint32) for p in parts for e in tokenizer.encode_batch_fast(p, add_special_tokens=False)]

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return tokens.TokenCache(tokens.plain_words, encode, special, tokens.lower_case)


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(row, doc_id, source, n_tokens, ids) with ids as deflated 16-bit integers; the closing id is included."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        cache = _word_cache(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(3).to_pylist()]
            for lo, hi in chunks(texts, 1_000_000):
                ids = [np.append(i, END_ID) for i in cache.ids(texts[lo:hi])]
                yield pa.RecordBatch.from_arrays([
                    *batch.slice(lo, hi - lo).columns[:3], pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([zlib.compress(i.astype("<u2").tobytes(), 1) for i in ids], pa.binary())],
                    ["row", "doc_id", "source", "n_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.monotonically_increasing_id(), F.col(id_col), F.coalesce(F.col(source_col).cast("string"), F.lit("")), text_col,
    ).mapInArrow(run, f"row long, doc_id {kind}, source string, n_tokens long, ids binary")


def _before(column: str, within: list[str], order: list[str]) -> Column:
    """The sum of ``column`` over the rows before this one."""
    rows = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(rows), F.lit(0))


def _queue_starts(lengths: DataFrame) -> DataFrame:
    """Where each document starts in its source's queue, and how long the queue is.

    Sums run inside each input partition, then over the partitions' totals,
    so no source is gathered in one task.
    """
    rows = lengths.withColumn("part", F.shiftright("row", 33))
    totals = rows.groupBy("source", "part").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("source", "part", _before("total", ["source"], ["part"]).alias("ahead"),
                           F.sum("total").over(Window.partitionBy("source")).alias("queue"))
    return (rows.withColumn("start", _before("n_tokens", ["source", "part"], ["row"]))
            .join(totals, ["source", "part"]).withColumn("start", F.col("start") + F.col("ahead"))
            .select("row", "source", "n_tokens", "start", "queue"))


def _turns(queued: DataFrame, shares: dict[str, float] | None) -> DataFrame:
    """The part of each document in each turn of its source, with the round of the turn."""
    turn = F.lit(TURN)
    queued = queued.withColumn("turn", F.explode(F.sequence(
        F.floor(F.col("start") / turn), F.floor((F.col("start") + F.col("n_tokens") - 1) / turn))))
    low = F.greatest("start", F.col("turn") * turn)
    high = F.least(F.col("start") + F.col("n_tokens"), (F.col("turn") + 1) * turn)
    # Queues begin with different parts of a turn as credit, else those of equal share would all come at once.
    credited = (F.col("turn") + (F.pmod(F.xxhash64("source"), F.lit(1000)) + 1) / 1000) * turn
    if shares:
        named = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        smallest = min(v for v in shares.values() if v > 0)
        credit = F.coalesce(F.nullif(named[F.col("source")], F.lit(0.0)), F.lit(smallest)) / sum(shares.values()) * WINDOW
        due = F.ceil(credited / credit)
    else:  # shares as in the corpus: every queue ends in the same round
        due = F.ceil(credited / F.col("queue") * F.col("rounds"))
    return queued.select("row", "source", "turn", due.cast("long").alias("round"), low.alias("low"),
                         (high - low).alias("length"), (low - F.col("start")).alias("from"),
                         (F.least("queue", (F.col("turn") + 1) * turn) - F.col("turn") * turn).alias("turn_length"))


def pack(docs: DataFrame, tokenizer_json: str, shares: dict[str, float] | None = None, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    ``tokenizer_json`` is the text of a tokenizer file. ``shares`` gives the
    target share of each source; sources that it leaves out get its smallest
    share, and once a queue is empty the others fill its place. Without
    ``shares`` the targets are the sources' shares of all tokens.

    Returns a row for each piece of a document: (doc_id, start, length, ids,
    doc_tokens, sequence_id, offset), ids as little-endian unsigned 32-bit
    integers. Each document ends with the id 1, so an empty or null text has
    that one token. Documents are cut where turns and windows end. Only the
    last sequence is not full. A null source is the source "". Repeated rows
    are packed each by itself, and an empty table gives no rows.
    """
    rows = write_table(tokenized(docs, tokenizer_json, id_col, text_col, source_col), "tokens")
    queued = _queue_starts(rows.select("row", "source", "n_tokens"))
    if not shares:
        total = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n")).first().n
        queued = queued.withColumn("rounds", F.lit(max(1.0, total / WINDOW)))
    parts = write_table(_turns(queued, shares), "turns")

    turns = parts.where(F.col("low") == F.col("turn") * TURN).select("source", "turn", "round", "turn_length").withColumn(
        "block", F.floor(F.col("round") / ROUNDS_TOGETHER))
    blocks = turns.groupBy("block").agg(F.sum("turn_length").alias("total"))
    blocks = blocks.withColumn("ahead", _before("total", [], ["block"])).drop("total")
    placed = (turns.withColumn("at", _before("turn_length", ["block"], ["round", "source", "turn"]))
              .join(blocks, "block").select("source", "turn", (F.col("at") + F.col("ahead")).alias("at")))

    at = F.col("at") + F.col("low") - F.col("turn") * TURN
    pieces = (parts.join(placed, ["source", "turn"]).select("row", "from", "length", at.alias("at"))
              .withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / WINDOW),
                                                              F.floor((F.col("at") + F.col("length") - 1) / WINDOW)))))
    begin = F.greatest("at", F.col("sequence_id") * WINDOW)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * WINDOW)
    pieces = pieces.select("row", F.struct(
        (F.col("from") + begin - F.col("at")).alias("start"), (end - begin).alias("length"), "sequence_id",
        (begin - F.col("sequence_id") * WINDOW).alias("offset")).alias("piece"))
    cut = pieces.groupBy("row").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(cut, "row").select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(
        _cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _cut(batches):
    for whole in batches:
        for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
            pieces = batch.column(3)
            counts, flat = pieces.value_lengths().to_numpy(), pieces.flatten()
            of = np.repeat(np.arange(batch.num_rows), counts)
            ids = [np.frombuffer(zlib.decompress(b), "<u2").astype("<u4") for b in batch.column(2).to_pylist()]
            start, length, sequence, offset = flat.flatten()
            own = [ids[i][a : a + n].tobytes() for i, a, n in zip(of.tolist(), start.to_pylist(), length.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), start, length, pa.array(own, pa.binary()),
                 batch.column(1).take(pa.array(of)), sequence, offset],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
