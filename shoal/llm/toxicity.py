"""Toxicity: FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import arrow_column, distinct, held_out, labelled_sample, mix, \
    plain_words, read, word_hashes


def gram_ids(text: str | None) -> np.ndarray:
    """32-bit ids of words, word pairs and pairs that skip one word."""
    h = word_hashes(plain_words(text))
    turned = mix(h)
    grams = [h, turned[:-1] + h[1:], (turned[:-2] ^ np.uint64(0x5851F42D4C957F2D)) + h[2:]]
    return (mix(np.concatenate(grams)) >> np.uint64(32)).astype(np.uint32)


class Ftrl:
    """Logistic regression learned one document at a time, each weight at its own
    rate, with L1 that keeps most weights at exactly zero."""

    def __init__(self, size: int, alpha: float = 3.0, beta: float = 1.0,
                 l1: float = 4.0, l2: float = 0.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def start(self, slot: int, weight: float) -> None:
        """Give a weight its value before anything is learned."""
        self.z[slot] = -weight * (self.beta / self.alpha + self.l2) - np.sign(weight) * self.l1

    def weights(self, ids) -> np.ndarray:
        z, n = self.z[ids], self.n[ids]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, w)

    def learn(self, ids: np.ndarray, label: int) -> None:
        w = self.weights(ids)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        grown = np.sqrt(self.n[ids] + gradient ** 2) - np.sqrt(self.n[ids])
        self.z[ids] += gradient - grown / self.alpha * w
        self.n[ids] += gradient ** 2


class Scorer:
    """The non-zero weights by gram id, and a bias; small enough to send anywhere."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, bias: float):
        self.ids, self.weights, self.bias = ids, weights, bias
        # Most grams have no weight: a bit table on the low 20 bits rules them out.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[ids & 0xFFFFF] = True

    def __reduce__(self):
        return Scorer, (self.ids, self.weights, self.bias)

    def score(self, grams: np.ndarray) -> float:
        """The chance that a text with these grams is toxic; each gram counts once."""
        found = distinct(grams[self.seen[grams & 0xFFFFF]])
        total = self.weights[positions(self.ids, found)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000,
          min_documents: int = 4, epochs: int = 6, seed: int = 17) -> Scorer:
    """Learn from at most ``max_labelled`` labelled documents outside the held-out fold.

    Their gram ids, not their texts, are gathered.  Grams in fewer than
    ``min_documents`` of them are left out.  Without labels the score is 0.5.
    """
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([distinct(gram_ids(t)).tobytes() for t in texts.to_pylist()],
                        pa.binary())

    sample = labelled_sample(docs, labels, "toxic", max_labelled)
    rows = sample.select("doc_id", "label", arrow_column(docs, grams, "binary", "text")
                         .alias("grams")).toArrow().sort_by("doc_id")
    each = [np.frombuffer(g, np.uint32) for g in rows["grams"].to_pylist()]
    known, count = np.unique(np.concatenate([*each, np.zeros(0, np.uint32)]), return_counts=True)
    known = known[count >= min_documents]
    # The last slot is the bias, which every document has.
    inside = [np.append(positions(known, g), len(known)) for g in each]
    model, target = Ftrl(len(known) + 1), rows["label"].to_pylist()
    rate = (sum(target) + 1) / (len(target) + 2)
    model.start(len(known), np.log(rate / (1 - rate)))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(each)):
            model.learn(inside[i], target[i])
    weights = model.weights(np.arange(len(known) + 1))
    used = np.flatnonzero(weights[:-1])
    return Scorer(known[used], weights[used], float(weights[-1]))


def positions(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where the sorted ``grams`` stand in the sorted ``known``; others are left out."""
    at = np.searchsorted(known, grams)
    at, grams = at[at < len(known)], grams[at < len(known)]
    return at[known[at] == grams]


def toxicity_score(docs: DataFrame, labels: DataFrame, **options) -> Column:
    """A column for ``docs``: how likely ``text`` is toxic, trained on ``labels``."""
    scorer = train(docs, labels, **options)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(gram_ids(t)) for t in texts.to_pylist()],
                        pa.float64())

    return arrow_column(docs, score, "double", "text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and mark the toxic ones.

    Null and empty texts have no grams and get the base rate; repeated rows are
    scored alike.  ``held_out`` marks documents whose labels were never learned from.
    """
    docs = read(spark, folder, "documents")
    score = toxicity_score(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
