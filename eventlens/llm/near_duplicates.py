"""Near-duplicate documents by SetSketch registers, with every link confirmed.

A document is the set of its word shingles. A SetSketch holds, for each of
several hash functions, the smallest exponentially distributed value of the
set, kept as its step on an exponential scale. Two sets agree in a register
about as often as they share elements. Documents that agree in a whole band
of registers become candidates, a likelihood estimate from all registers
drops the clear misses, and the full sets confirm the rest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.components import components
from eventlens.session import write_table

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
STEP = 1.001  # ratio of neighbouring steps on the scale
RATE = 20.0  # rate of the exponential values
TOP = 65535
BLOCK = 128  # members of a bucket that are compared in one piece
MARKS = 1 << 25  # bits that tell which rows a join can need, at most 2**19 rows of 64

_FACTORS = ta.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: list[str], size: int = SHINGLE_WORDS):
    """For each text, the sorted distinct hashes of its shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words than a shingle has its whole sequence
    as one shingle; a text without words has none.
    """
    for lo, hi in ta.chunks(texts):
        batch = ta.Texts.of(texts[lo:hi])
        words = ta.words_of(batch, ta.lower_ascii(batch.points))
        windows = ta.word_windows(words.hashes, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            else:
                yield ta.word_windows(words.hashes[a:b], b - a) if b > a else windows[:0]


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes. Sketches merge by their larger registers."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for k in range(0, len(elements), 1024):
        np.minimum(least, (_FACTORS[:, None] * elements[None, k : k + 1024]).min(axis=1), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, TOP).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest share of common elements, from sketches and set sizes, a pair per row."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)

    def fit(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return above * np.log(p + 1e-12) + below * np.log(q + 1e-12) + same * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(24):  # the likelihood has one peak
        third = (high - low) / 3
        left = fit(low + third) < fit(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def _sketched(batches):
    for batch in batches:
        ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        sizes, keys, sketches = [], [], []
        for s in shingle_sets(texts):
            sizes.append(len(s))
            keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            sketches.append(registers(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
            ["id", "size", "set_key", "sketch"])


def _confirmed(percent: int):
    def run(batches):
        last, last_id = None, None
        for batch in batches:
            a, b, text_a, text_b = (c.to_pylist() for c in batch.columns)
            keep = []
            sets_a = shingle_sets([t or "" for t in text_a])
            for k, s in enumerate(sets_a):
                if last is None or (b[k], len(text_b[k] or "")) != last_id:
                    last, last_id = next(shingle_sets([text_b[k] or ""])), (b[k], len(text_b[k] or ""))
                common = len(np.intersect1d(s, last, assume_unique=True))
                keep.append(100 * common >= percent * (len(s) + len(last) - common) and common > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))
    return run


def _likely(cut: float):
    """Pairs whose sketches make a likeness of at least ``cut`` the likeliest."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS)
                        for c in ("sketch_a", "sketch_b"))
                sizes = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("size_a", "size_b"))
                yield batch.select(["a", "b"]).filter(pa.array(likeness(a, b, *sizes) >= cut))
    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, as products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    renumber = np.cumsum(count > 1) - 1
    owner, column = owner[shared], renumber[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.diag([float(len(s)) for s in sets])
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += np.triu(has @ has.T, 1)
    return total


def _block_links(percent: int):
    """Links that join different components among the members of a block, as few as join all of them."""
    def run(table):
        ids, comp = table["id"].to_pylist(), table["component"].to_pylist()
        sets = list(shingle_sets([t or "" for t in table["text"].to_pylist()]))
        common, size = _common(sets), np.array([len(s) for s in sets], float)
        union = size[:, None] + size[None, :] - common
        found, root = [], {c: c for c in comp}

        def top(c):
            while root[c] != c:
                c = root[c]
            return c

        for i, j in np.argwhere(np.triu((100 * common >= percent * union) & (common > 0), 1)):
            x, y = sorted((top(comp[i]), top(comp[j])))
            if x != y:
                root[y] = x
                found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def _possible(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key is not in ``wanted``; none that is in it is lost.

    Each wanted key sets one of ``MARKS`` bits. The bits have a fixed largest
    size, so every task gets all of them, and rows that the following join
    would drop are not shuffled for it. With more keys than bits the join just
    has more left to drop.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = wanted.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    marks = marks.groupBy("__word").agg(F.bit_or("bit").alias("__bits"))
    found = rows.join(F.broadcast(marks), word == F.col("__word"))
    return found.where(F.getbit("__bits", bit) == 1).drop("__word", "__bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The group of near duplicates of each document.

    Two documents are linked when their shingle sets share at least
    ``percent`` hundredths of their union. A group is all that links reach,
    named by its smallest id. Returns a row for each row of ``docs``:
    (doc_id, n_shingles, component_id, kept); kept marks the smallest id.

    Null and empty texts have no shingles and stay alone. A row without an id
    is never linked, has no component and is kept. Ids are whole numbers and
    should be unique; rows that share one are compared by each of their texts.

    Documents with equal sets are joined first, so a large group of copies
    counts once. In every bucket (a band's register values) each member is
    then tested against the smallest one only. Where members of different
    groups remain in a bucket, its members are compared in blocks, all with all,
    so that no link is lost to the shortcut. At the default 25 bands of 5
    registers a pair at 85 % is missed with a chance below one in a million.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = write_table(rows.mapInArrow(_sketched, "id long, size long, set_key binary, sketch binary"), "sketches")

    known = sketched.where("size > 0 and id is not null")
    sets = known.groupBy("set_key").agg(F.min("id").alias("id"), F.first("size").alias("size"),
                                        F.first("sketch").alias("sketch"))
    sets = write_table(sets, "sets")
    buckets = [F.xxhash64(F.substring("sketch", 1 + 2 * ROWS * k, 2 * ROWS), F.lit(k)) for k in range(BANDS)]
    banded = sets.select("id", "size", F.explode(F.array(*buckets)).alias("bucket"))
    first = banded.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("f"), F.count("*").alias("members"))
    shared = write_table(first.where("members > 1"), "shared")
    members = write_table(_possible(banded, shared, "bucket").join(shared, "bucket").select(
        "bucket", "members", "id", "size", F.col("f.id").alias("first_id"), F.col("f.size").alias("first_size")),
        "buckets")

    wanted = members.select("id").distinct()
    # Not a semi join: Spark would move that below the join with the marks, and shuffle every text.
    texts = write_table(_possible(rows, wanted, "id").join(wanted, "id"), "texts")

    near_size = F.least("size", "first_size") * 100 >= F.greatest("size", "first_size") * percent
    tested = members.where((F.col("id") != F.col("first_id")) & near_size).select(
        F.col("id").alias("a"), F.col("first_id").alias("b")).distinct()
    cut = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5  # five standard errors
    likely = (tested.join(sets.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("size").alias("size_a")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("size").alias("size_b")), "b")
              .mapInArrow(_likely(cut), "a long, b long"))
    links = confirm(write_table(likely, "candidates"), texts, percent)

    groups = components(links)
    placed = members.select("bucket", "members", "id", "size").join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), F.min("id").alias("low"),
        F.max("id").alias("high"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids")).where("x < y")
    mixed = mixed.groupBy("n", "low", "high", "ids").agg(F.min("bucket").alias("bucket"))  # equal buckets count once
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pieces = (placed.join(mixed.select("bucket"), "bucket").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
              .select("id", "component", "bucket", "low", "high"))
    pieces = write_table(pieces, "pieces")
    more = write_table(pieces.join(texts, "id").groupBy("bucket", "low", "high").applyInArrow(
        _block_links(percent), "a long, b long"), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    named = sets.select("set_key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return sketched.join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of ids whose whole texts, in rows of (id, text), share enough shingles."""
    found = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed(percent), "a long, b long"))
    return write_table(found, "links")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Of rows that repeat both id and text one stays, also where the id is null.
    """
    copies = near_duplicates(docs, id_col, text_col, percent).where("not kept").select(F.col("doc_id").alias("__copy")).distinct()
    kept = docs.join(write_table(copies, "copies"), F.col(id_col) == F.col("__copy"), "left_anti")
    return kept.withColumn("__text", F.xxhash64(text_col)).dropDuplicates([id_col, "__text"]).drop("__text")
