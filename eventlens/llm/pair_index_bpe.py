"""Byte-pair encoding by an index of pair occurrences, and decoding.

The distinct words of a partition are laid end to end as byte symbols. An
index maps each mergeable pair to all its positions. Active ranks are applied
in ascending order, each at all its positions at once; a merge changes only
the pairs beside it, whose lists are updated.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlens.llm import tokens
from eventlens.llm.text_arrays import chunks


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in seen else next(rest)) for b in range(256)]


class PairIndexBpe:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, text: str):
        data = json.loads(text)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        letters = _byte_letters()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        key = self.left << 32 | self.right
        self.by_key = np.argsort(key, kind="stable")
        self.keys = key[self.by_key]
        value = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(value[c] for c in t) for t, i in vocab.items()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes_of = np.frombuffer(b"".join(parts), np.uint8)
        self.bytes_first = np.append(0, np.cumsum([len(p) for p in parts]))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, -1 if they don't merge."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        first = np.append(0, np.cumsum([len(r) for r in raw]))
        symbol = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        after = np.arange(1, len(symbol) + 1)
        after[first[1:] - 1] = -1
        before = np.arange(-1, len(symbol) - 1)
        before[first[:-1]] = -1

        at = np.flatnonzero(after >= 0)
        rank = self._ranks(symbol[at], symbol[at + 1])
        at, rank = at[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        active, bounds = np.unique(rank, return_index=True)
        bounds = np.append(bounds, len(rank)).tolist()
        places = {r: at[a:b] for r, a, b in zip(active.tolist(), bounds, bounds[1:])}
        more: dict[int, list[int]] = defaultdict(list)
        heap = active.tolist()
        while heap:
            r = heapq.heappop(heap)
            at = places.pop(r, None)
            if added := more.pop(r, None):
                added = np.array(sorted(set(added)))
                at = added if at is None else np.union1d(at, added)
            if at is None:
                continue
            a, b = self.left[r], self.right[r]
            at = at[symbol[at] == a]
            at = at[after[at] >= 0]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping pairs every second one, from the left
                begins = np.append(True, after[at[:-1]] != at[1:])
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbol[at], symbol[gone] = self.made[r], -1
            after[at] = following
            has = following >= 0
            before[following[has]] = at[has]
            previous = before[at]
            near = np.concatenate([previous[previous >= 0], at[has]])
            ranks = self._ranks(symbol[near], symbol[after[near]])
            for p, n in zip(near[ranks >= 0].tolist(), ranks[ranks >= 0].tolist()):
                if n not in more and n not in places:
                    heapq.heappush(heap, n)
                more[n].append(p)
        kept = symbol >= 0
        counts = np.append(0, np.cumsum(kept))[first]
        return np.split(symbol[kept].astype(np.uint32), counts[1:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        first = self.bytes_first[ids]
        raw = self.bytes_of[tokens.spread(first, self.bytes_first[ids.astype(np.int64) + 1] - first)]
        return raw.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(text: str) -> tuple[PairIndexBpe, tokens.TokenCache]:
    bpe = PairIndexBpe(text)
    return bpe, tokens.TokenCache(tokens.byte_level_words, bpe.encode, bpe.special)


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
           decode: bool = True) -> DataFrame:
    """Token ids of whole texts, and the text decoded from them.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file. Returns
    (doc_id, n_tokens, ids, decoded) for each row: ids as little-endian
    unsigned 32-bit integers, decoded null unless asked for. Null texts count
    as empty and have no ids. Repeated rows are encoded each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        bpe, cache = _loaded(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for lo, hi in chunks(texts, 8_000_000):
                part, ids = batch.slice(lo, hi - lo), cache.ids(texts[lo:hi])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    pa.array([bpe.decode(i) if decode else None for i in ids], pa.string()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")
