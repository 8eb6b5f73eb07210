"""Token ids of many texts at once: each distinct word is encoded only once.

A tokenizer splits a text into words by a pattern and encodes each by itself.
The split runs over arrays of character classes here, and words are known by
their hash, so Python touches each distinct word once, not every word.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np

from eventlens.llm import text_arrays as ta

OTHER, LETTER, NUMBER, SPACE, END = range(5)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
KNOWN_WORDS = 400_000  # the words a worker remembers before it starts anew


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _class_runs(texts: ta.Texts):
    kind = _classes()[texts.points]
    kind[texts.first[1:] - 1] = END
    starts = np.flatnonzero(np.diff(kind, prepend=255) | (kind == END))
    return kind[starts], starts, np.append(starts[1:], len(kind))


def _move_contractions(points, kind, starts, ends, free) -> None:
    """Let an apostrophe take s, t, m, d, re, ve or ll from the letters that follow it."""
    at = np.flatnonzero((kind[:-1] == OTHER) & (kind[1:] == LETTER) & (ends - starts == 1)[:-1] & free[:-1])
    at = at[points[starts[at]] == 39]
    one, two = points[ends[at]], points[np.minimum(ends[at] + 1, len(points) - 1)]
    letters = np.isin(one, [ord(c) for c in "stmd"]).astype(int)
    letters[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))] = 2
    ends[at] += letters
    starts[at + 1] += letters


def byte_level_words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Contractions, then runs of letters, digits or other characters with the blank before them, then white space."""
    points = texts.points
    kind, starts, ends = _class_runs(texts)
    before_word = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != END))
    last = ends[before_word] - 1
    ends[before_word] = last
    blank = points[last] == 32
    free = np.ones(len(kind), bool)
    free[before_word[blank] + 1] = False
    _move_contractions(points, kind, starts, ends, free)
    starts[before_word[blank] + 1] = last[blank]
    alone = last[~blank]
    keep = (kind != END) & (starts < ends)
    starts, ends = np.append(starts[keep], alone), np.append(ends[keep], alone + 1)
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def plain_words(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Contractions, runs of letters, single digits, and runs of other characters; no white space."""
    kind, starts, ends = _class_runs(texts)
    _move_contractions(texts.points, kind, starts, ends, np.ones(len(kind), bool))
    keep = (kind != END) & (kind != SPACE) & (starts < ends)
    starts, ends, kind = starts[keep], ends[keep], kind[keep]
    sizes = np.where(kind == NUMBER, ends - starts, 1)
    each = spread(np.zeros(len(sizes), np.int64), sizes)
    starts, ends = np.repeat(starts, sizes) + each, np.repeat(ends, sizes)
    return starts, np.where(np.repeat(kind, sizes) == NUMBER, starts + 1, ends)


def lower_case(text: str) -> str:
    """Composed characters in lower case, each by itself (a final sigma is like any other)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes first[i], first[i] + 1, ... of ``sizes[i]`` items for each i, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class TokenCache:
    """Encodes texts by way of their distinct words.

    split: gives the starts and ends of the words of a Texts.
    encode: gives an array of ids for each of a list of words.
    special: ids of strings that a text may hold as tokens of their own.
    prepare: applied to the text between those.
    """

    def __init__(self, split, encode, special: dict[str, int], prepare=None):
        self.split, self.encode, self.special, self.prepare = split, encode, special, prepare
        self.marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.flat, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _parts(self, text: str) -> list[str]:
        return self.marks.split(text) if self.marks and "<" in text else [text]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        split = [self._parts(t) for t in texts]
        plain = [p for parts in split for p in parts[::2]]
        if self.prepare:
            plain = [self.prepare(p) for p in plain]
        done = self._plain_ids(plain)
        out = []
        for parts in split:
            own = [np.array([self.special[p]], np.uint32) if k % 2 else next(done) for k, p in enumerate(parts)]
            out.append(own[0] if len(own) == 1 else np.concatenate(own))
        return out

    def _plain_ids(self, texts: list[str]):
        placed, new = [], []
        for lo, hi in ta.chunks(texts):
            batch = ta.Texts.of(texts[lo:hi])
            joined = "\n".join(texts[lo:hi])
            starts, ends = self.split(batch)
            distinct, at, inverse = np.unique(ta.slice_hashes(batch.points, starts, ends), return_index=True, return_inverse=True)
            place = np.empty(len(distinct), np.int64)
            for k, h in enumerate(distinct.tolist()):
                p = self.place.get(h)
                if p is None:
                    p = self.place[h] = len(self.place)
                    new.append(joined[starts[at[k]] : ends[at[k]]])
                place[k] = p
            placed.append((place[inverse].astype(np.int32), np.searchsorted(starts, batch.first)))
        if new:
            tokens = self.encode(new)
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(t) for t in tokens]))
            self.flat = np.concatenate([self.flat, *tokens]).astype(np.uint32)
        for words, first in placed:
            sizes = self.first[words + 1] - self.first[words]
            ids = self.flat[spread(self.first[words], sizes)]
            bounds = np.append(0, np.cumsum(sizes))[first]
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[a:b]
