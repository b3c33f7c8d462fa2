"""Quality classifier: Bradley-Terry ranking of documents from preference pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import arrow_column, held_out, labelled_sample, read, spaced_words

PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
BOUNDARY = 0.3


def text_features(text: str | None) -> np.ndarray:
    """Shares of letters, digits and marks, and how much words and lines repeat.

    Shares enter as square roots, so that rare marks count; an empty text has
    all zeros but for the length terms.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = spaced_words(text)
    n, size = max(1, len(words)), max(1, len(raw))
    byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line]
    distinct = len(set(words)) / n
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    shares = np.concatenate([byte[PUNCTUATION], [byte[65:91].sum(), byte[48:58].sum(),
                                                 byte[128:].sum(), byte[10]]]) / size
    length = np.log1p(len(words))
    mean = size / n
    return np.concatenate([np.sqrt(shares), [
        distinct, pairs, pairs ** 4, distinct * length, length, length ** 2,
        len(set(lines)) / max(1, len(lines)), min(mean, 30.0), min(mean, 30.0) ** 2,
        float(not words)]])


class Ranker:
    """A learned linear score and the score that parts good from poor documents."""

    def __init__(self, weights, centre, spread, threshold):
        self.weights, self.centre, self.spread = weights, centre, spread
        self.threshold = threshold

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.spread, -8, 8) @ self.weights

    def score(self, texts: pa.Array) -> pa.Array:
        """Scores from 0 to 1; the learned threshold lies at ``BOUNDARY``."""
        x = np.array([text_features(t) for t in texts.to_pylist()])
        shifted = self.raw(x) - self.threshold + np.log(BOUNDARY / (1 - BOUNDARY))
        return pa.array(1 / (1 + np.exp(-np.clip(shifted, -500, 500))))


def fit_pairs(better: np.ndarray, worse: np.ndarray, ridge: float = 1e-3,
              steps: int = 30) -> np.ndarray:
    """Weights w that maximise the Bradley-Terry likelihood of ``better`` over
    ``worse``: logistic loss on w . (better - worse), by Newton steps."""
    x = better - worse
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        gradient = x.T @ p / len(x) - ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000,
          pairs_each: int = 8, seed: int = 17) -> Ranker:
    """Learn from preference pairs (a document of quality 1, one of quality 0).

    The pairs come from at most ``max_labelled`` labelled documents outside the
    held-out fold; their features, not their texts, are gathered.  Every poor
    document meets ``pairs_each`` times as many good ones as there are good
    ones per poor one, at least ``pairs_each``.  The threshold is the quantile
    of the training scores at which the share of poor documents lies below.
    With labels of one kind only nothing can be ranked and all scores are equal.
    """
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", max_labelled)
    rows = sample.select("doc_id", "label", arrow_column(docs, features, "array<double>", "text")
                         .alias("x")).orderBy("doc_id").collect()
    width = len(text_features(""))
    x = np.array([r["x"] for r in rows]).reshape(-1, width)
    good = np.array([r["label"] == 1 for r in rows], bool)
    centre, spread = np.zeros(width), np.ones(width)
    if good.all() or not good.any():
        return Ranker(np.zeros(width), centre, spread, -1.0 if good.any() else 0.0)
    centre, spread = x.mean(0), np.maximum(x.std(0), 1e-3)
    z = np.clip((x - centre) / spread, -8, 8)
    random = np.random.default_rng(seed)
    n = pairs_each * max(good.sum(), (~good).sum())
    w = fit_pairs(z[random.choice(np.flatnonzero(good), n)],
                  z[random.choice(np.flatnonzero(~good), n)])
    return Ranker(w, centre, spread, np.quantile(z @ w, (~good).mean()))


def quality_score(docs: DataFrame, labels: DataFrame, **options) -> Column:
    """A column for ``docs``: the quality of ``text`` from 0 to 1, trained on ``labels``."""
    ranker = train(docs, labels, **options)

    def score(texts: pa.Array) -> pa.Array:
        return ranker.score(texts)

    return arrow_column(docs, score, "double", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and mark those worth keeping.

    Null and empty texts get a score of their own; repeated rows are scored
    alike.  ``held_out`` marks documents whose labels were never learned from.
    """
    docs = read(spark, folder, "documents")
    score = quality_score(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= BOUNDARY).cast("int")))
