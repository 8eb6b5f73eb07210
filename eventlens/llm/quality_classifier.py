"""Quality scores by logistic regression on hashed word n-grams.

Single words and pairs of neighbouring words are hashed into a fixed number
of weights. A text's score is the sparse dot product of the weights with the
shares of its n-grams. Follow-the-regularised-leader updates learn them: each
weight has its own step size, and weights without evidence stay zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlens.llm import text_arrays as ta
from eventlens.llm.samples import is_held_out, labelled_sample

BITS = 18
SCALE = 8.0  # of the shares, so that a few n-grams can decide
SAMPLE_ROWS = 10_000
ROUNDS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
LEAST_SCORE = 0.3


def ngrams(texts: list[str]):
    """For each chunk of texts, the weight index of each n-gram and where each text begins among them."""
    for lo, hi in ta.chunks(texts):
        words = ta.words_of(ta.Texts.of(texts[lo:hi]))
        pairs = np.append(ta.word_windows(words.hashes, 2), np.zeros(min(1, len(words.hashes)), np.uint64))
        ends = words.first[1:][np.diff(words.first) > 0] - 1
        pairs[ends] = ta.mix(words.hashes[ends])  # the last word stands for the pair it lacks
        both = np.stack([words.hashes, pairs], axis=1).ravel()
        yield (both >> np.uint64(64 - BITS)).astype(np.int64), words.first * 2


def fit(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """The weights, with the intercept last."""
    docs = []
    for index, first in ngrams(texts):
        for a, b in zip(first[:-1], first[1:]):
            at, count = np.unique(index[a:b], return_counts=True)
            docs.append((np.append(at, 1 << BITS), np.append(count * (SCALE / max(1, b - a)), 1.0)))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) <= L1, 0.0, w)

    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    weight = np.where(labels > 0.5, 0.5 / share, 0.5 / (1 - share))  # both classes count alike
    order = np.random.default_rng(7)
    for _ in range(ROUNDS):
        for k in order.permutation(len(docs)):
            at, x = docs[k]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * weight[k] * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def train(sample: DataFrame) -> np.ndarray:
    """Weights learned from a bounded sample of (text, label), in one task."""
    def run(batches):
        rows = sorted((t or "", y) for b in batches for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        w = fit([t for t, _ in rows], np.array([y for _, y in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()], pa.binary())], ["weights"])

    found = sample.select("text", "label").repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def text_scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The score of each text, between 0 and 1."""
    scores = [np.zeros(0)]
    for index, first in ngrams(texts):
        sums = np.append(0, np.cumsum(weights[index], dtype=np.float64))[first]
        value = np.diff(sums) * SCALE / np.maximum(1, np.diff(first)) + weights[-1]
        scores.append(1 / (1 + np.exp(-value)))
    return np.concatenate(scores)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of each row's whole text. Null and empty texts get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            scores = text_scores([t or "" for t in batch.column(1).to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, label: str = "quality",
              sample_rows: int = SAMPLE_ROWS, text_col: str = "text") -> DataFrame:
    """Those rows of ``docs``, as they are, whose score reaches 0.3, learned from ``labels`` on ``labelled_docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(labelled_docs, labels, label, sample_rows)))

    def run(batches):
        for batch in batches:
            scores = text_scores([t or "" for t in batch[text_col].to_pylist()], shared.value)
            yield batch.filter(pa.array(scores >= LEAST_SCORE))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs``.

    The weights are learned from at most ``sample_rows`` labelled documents
    that are not held out; only their texts are inputs. Without any labelled
    row every score is 0.5. ``predicted`` is 1 from a score of 0.3 on, which
    keeps documents in doubt. Each repeated row gets its own result.
    """
    scored = score(docs, train(labelled_sample(docs, labels, label, sample_rows)))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
