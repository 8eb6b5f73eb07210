"""Quality rules learned from text statistics, as a readable Spark expression.

Sequential covering finds one rule after another: a conjunction of thresholds
is grown on two thirds of the labelled rows, pruned on the rest, and the rows
it covers are set aside. The ordered list becomes one CASE expression.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.samples import labelled_sample

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 10_000
LEAST_PRECISION = 0.8

# What rules may test: each is a ratio of counts, so that long and short texts compare.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@lru_cache(maxsize=1)
def _is_capital() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c)) == "Lu" for c in range(0x110000)), bool, 0x110000)


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at] > 1


def text_counts(texts: list[str]) -> np.ndarray:
    """A row of COUNTS for each text."""
    out = [np.zeros((0, len(COUNTS)), np.int64)]
    for lo, hi in ta.chunks(texts):
        batch = ta.Texts.of(texts[lo:hi])
        points, words = batch.points, ta.words_of(batch)
        per_text = lambda flags, first: np.diff(np.append(0, np.cumsum(flags))[first])
        word_count = np.diff(words.first)
        owner = np.repeat(np.arange(len(word_count), dtype=np.uint64), word_count)

        repeated = np.zeros(len(owner), bool)
        if len(owner) > 2:
            inside = np.flatnonzero(owner[2:] == owner[:-2])
            again = inside[_twice(ta.mix(ta.word_windows(words.hashes, 3)[inside] + owner[inside]))]
            for k in range(3):
                repeated[again + k] = True

        closes = np.flatnonzero(points == 10)
        opens = np.append(0, closes[:-1] + 1)
        full = np.searchsorted(words.starts, closes) > np.searchsorted(words.starts, opens)
        opens, closes = opens[full], closes[full]
        line_first = np.searchsorted(opens, batch.first)
        line_owner = np.repeat(np.arange(len(word_count), dtype=np.uint64), np.diff(line_first))
        _, earliest = np.unique(ta.mix(ta.slice_hashes(points, opens, closes) + line_owner), return_index=True)
        later = np.ones(len(opens), bool)
        later[earliest] = False

        out.append(np.stack([
            word_count, per_text(words.ends - words.starts, words.first),
            per_text(np.isin(points, [ord(c) for c in SYMBOLS]), batch.first), per_text(later, line_first),
            per_text(repeated, words.first), np.diff(line_first), per_text(_is_capital()[points], batch.first),
            per_text(np.isin(points, [ord(c) for c in "!?.,;:"]), batch.first)], axis=1))
    return np.concatenate(out)


def statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of each row's whole text."""
    def run(batches):
        for batch in batches:
            counts = text_counts([t or "" for t in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c) for c in counts.T)], [*keep, *COUNTS])

    kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(F.col(text_col), *keep).mapInArrow(run, ", ".join(kept + [f"{c} long" for c in COUNTS]))


@dataclass(frozen=True)
class Test:
    """One threshold: the ratio is at least (or below) a value."""

    name: str
    at_least: bool
    value: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.name] >= self.value) == self.at_least

    def column(self) -> Column:
        a, b = RATIOS[self.name]
        ratio = F.col(a) / F.greatest(F.lit(1), b)
        return ratio >= self.value if self.at_least else ratio < self.value


def _covers(rule: list[Test], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for t in rule:
        found &= t.holds(x)
    return found


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Add the threshold that gains most (as in FOIL) until no good row is covered or nothing gains."""
    rule, inside = [], np.ones(len(bad), bool)
    while (~bad[inside]).any() and len(rule) < 4:
        p0 = bad[inside].mean()
        best = (1e-9, None)
        for name, column in x.items():
            for value in np.unique(np.quantile(column[inside], np.linspace(0.02, 0.98, 49))):
                for at_least in (True, False):
                    chosen = inside & Test(name, at_least, float(value)).holds(x)
                    hit = int((chosen & bad).sum())
                    if hit and (gain := hit * (np.log(hit / chosen.sum()) - np.log(p0))) > best[0]:
                        best = (gain, Test(name, at_least, float(value)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(x)
    return rule


def learn(counts: np.ndarray, good: np.ndarray) -> list[list[Test]]:
    """Rules for rows that are not good, in the order in which they were found."""
    column = dict(zip(COUNTS, counts.T))
    x = {name: column[a] / np.maximum(1, column[b]) for name, (a, b) in RATIOS.items()}
    left, rules, turn = np.ones(len(good), bool), [], np.random.default_rng(5).permutation(len(good)) % 3
    while (left & ~good).sum() >= 5:
        pick = lambda rows: ({k: v[rows] for k, v in x.items()}, ~good[rows])
        (grow_x, grow_bad), (prune_x, prune_bad) = pick(left & (turn > 0)), pick(left & (turn == 0))
        if not grow_bad.any():
            break
        rule = _grow(grow_x, grow_bad)

        def worth(r):
            hit = _covers(r, prune_x, len(prune_bad))
            return (prune_bad[hit].sum() - (~prune_bad[hit]).sum()) / max(1, hit.sum()), -len(r)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        covered = left & _covers(rule, x, len(good))
        if not rule or (~good[covered]).sum() < LEAST_PRECISION * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def as_expression(rules: list[list[Test]]) -> Column:
    """True for a row that no rule rejects."""
    chain = None
    for rule in rules:
        test = rule[0].column()
        for t in rule[1:]:
            test = test & t.column()
        chain = F.when(test, False) if chain is None else chain.when(test, False)
    return F.lit(True) if chain is None else chain.otherwise(True)


def rule_verdicts(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, the counts, base_failed, kept) for each row of ``docs``.

    A text fails at once with fewer than 50 words, or if over half of its
    words lie in repeated three-word windows. Others are judged by rules
    learned from at most ``sample_rows`` labelled documents; without labels
    they are kept. Null and empty texts have zero counts and fail.
    """
    rows = statistics(labelled_sample(docs, labels, label, sample_rows), ["label"]).collect()
    table = np.array([r[:] for r in rows], float).reshape(-1, 1 + len(COUNTS))
    table = table[np.lexsort(table.T)]
    rules = learn(table[:, 1:], table[:, 0] > 0.5)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics(docs, ["doc_id"]).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & as_expression(rules))
