"""Whole texts as NumPy arrays of code points, words and 64-bit hashes.

Splitting and hashing run over many texts at once, which is far faster than
a Python object for each word. Texts are taken in chunks of bounded size; a
text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

U64 = np.uint64
CHUNK_CHARS = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of MurmurHash3)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def chunks(texts: list[str], limit: int = CHUNK_CHARS):
    """Index ranges (lo, hi) of texts that hold at most ``limit`` characters together."""
    lo = size = 0
    for i, t in enumerate(texts):
        if i > lo and size + len(t) > limit:
            yield lo, i
            lo, size = i, 0
        size += len(t)
    if lo < len(texts):
        yield lo, len(texts)


@dataclass
class Texts:
    """Texts joined into one array, each closed by a line feed."""

    points: np.ndarray  # code points
    first: np.ndarray  # where each text begins; one more entry for the end

    @classmethod
    def of(cls, texts: list[str]) -> Texts:
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        return cls(points, np.concatenate(([0], np.cumsum(sizes))))


def is_space(points: np.ndarray) -> np.ndarray:
    """Blank, tab, line feed, vertical tab, form feed, carriage return."""
    return (points == 32) | ((points >= 9) & (points <= 13))


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A-Z to a-z, all else as it is."""
    return points + np.uint32(32) * ((points >= 65) & (points <= 90))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of True. The last entry must be False."""
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    return turns[::2], turns[1::2]


@lru_cache(maxsize=1)
def _point_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=U64) * U64(0x9E3779B97F4A7C15))


_BASE = 0x5851F42D4C957F2D
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_CHARS * 5 // 4)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def slice_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``points``, by prefix sums of a polynomial."""
    up, down = _powers_to(len(points) + 1)
    sums = np.zeros(len(points) + 1, U64)
    np.cumsum(_point_values()[points] * up[: len(points)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


@dataclass
class Words:
    """The words of several texts: text i has those from first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words_of(texts: Texts, points: np.ndarray | None = None) -> Words:
    """Words are runs of characters other than ASCII white space."""
    points = texts.points if points is None else points
    starts, ends = runs(~is_space(points))
    return Words(starts, ends, np.searchsorted(starts, texts.first), slice_hashes(points, starts, ends))


def word_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` neighbouring word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, U64)
    for k in range(size):
        out = out * U64(0xD1342543DE82EF95) + words[k : k + n]
    return mix(out)
