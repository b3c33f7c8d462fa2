"""Compress vectors to short codes: one codebook entry for each part of a vector."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import keep, read
from shoal.session import ship_package

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 3
# Distances to pivots are rounded, those between integers are exact.
SLACK = 1e-3


def whole_numbers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down, as (vector, part, position).

    The last parts are filled up with zeros if the length is no multiple of ``parts``,
    which changes no distance.  Components are held to what lets a squared distance
    between whole vectors fit 64 bits.
    """
    n, size = vectors.shape
    most = math.isqrt(2**62 // size) // 2
    numbers = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, -size % parts))).reshape(n, parts, -1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """For every part, entries that are far from each other, as pivots: (part, pivot, position)."""
    every = np.arange(len(entries))
    chosen = [entries[:, 0]]
    while len(chosen) < min(count, entries.shape[1]):
        total = sum(np.sqrt(squared(entries, pivot[:, None])) for pivot in chosen)
        chosen.append(entries[every, total.argmax(1)])
    return np.stack(chosen, 1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones, and its squared distance.

    By the triangle inequality an entry is at least as far from a part as their distances
    to any pivot differ.  Entries are tried in the order of that bound, and a part is done
    once the next bound is above the distance it has found.
    """
    index = np.zeros(parts.shape[:2], np.int64)
    distance = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    for p in range(parts.shape[1]):
        best, at = distance[:, p], index[:, p]
        bound = np.zeros((len(parts), entries.shape[1]))
        for k in range(pivots.shape[1]):
            of_entries = np.sqrt(squared(entries[p], pivots[p, k]))
            np.maximum(bound, np.abs(to_pivots[:, p, k, None] - of_entries), out=bound)
        order = bound.argsort(1)
        open_ = np.arange(len(parts))
        for tried in order.T:
            open_ = open_[bound[open_, tried[open_]] - SLACK <= np.sqrt(best[open_])]
            if not len(open_):
                break
            entry = tried[open_]
            found = squared(parts[open_, p], entries[p, entry])
            better = (found < best[open_]) | (found == best[open_]) & (entry < at[open_])
            best[open_[better]], at[open_[better]] = found[better], entry[better]
    return index, distance


def _measured(vectors: DataFrame, parts: int, pivots: np.ndarray) -> DataFrame:
    """(vec_id, label, numbers, to_pivots): whole numbers and distances to the pivots, as bytes."""
    def run(batches):
        for batch in filter(len, batches):
            values = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            numbers = whole_numbers(values, parts)
            away = np.sqrt(squared(numbers[:, :, None], pivots))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([n.tobytes() for n in numbers]),
                 pa.array([a.tobytes() for a in away])], ["vec_id", "label", "numbers", "to_pivots"])

    return vectors.mapInArrow(run, "vec_id long, label string, numbers binary, to_pivots binary")


def _assigned(batch: pa.RecordBatch, entries: np.ndarray, pivots: np.ndarray):
    """The parts of a batch, and their nearest entries and squared distances."""
    parts, _, width = entries.shape
    numbers = np.frombuffer(b"".join(batch["numbers"].to_pylist()), np.int64).reshape(-1, parts, width)
    away = np.frombuffer(b"".join(batch["to_pivots"].to_pylist())).reshape(len(numbers), parts, -1)
    return numbers, *nearest_entries(numbers, away, entries, pivots)


def _moved(measured: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The entries after one round: the mean, rounded down, of the parts nearest to each.

    A task sends one sum per entry and position, so what reaches the driver doesn't grow
    with the number of vectors.
    """
    def run(batches):
        total, count = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
        every = np.arange(len(entries))
        for batch in filter(len, batches):
            numbers, index, _ = _assigned(batch, entries, pivots)
            np.add.at(total, (every, index), numbers)
            np.add.at(count, (every, index), 1)
        slots = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "slot": np.repeat(slots, entries.shape[2]),
            "position": np.tile(np.arange(entries.shape[2]), len(slots)),
            "total": total.reshape(-1, entries.shape[2])[slots].ravel(),
            "n": np.repeat(count.ravel()[slots], entries.shape[2])})

    moved = entries.copy()
    flat = moved.reshape(-1, entries.shape[2])
    for slot, position, total, n in measured.mapInArrow(
            run, "slot long, position long, total long, n long").groupBy("slot", "position").agg(
            F.sum("total"), F.sum("n")).collect():
        flat[slot, position] = total // n
    return moved


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its parts.

    ``vectors`` has vec_id, vector and label; other columns are ignored.  Returns
    (vec_id, label, code, error) and the codebooks as an array (part, entry, position) of
    whole numbers, ``SCALE`` times the vectors' own.  The code has two hex digits a part;
    the error is the squared distance between a vector and what its code stands for.

    A codebook starts as the parts of the vectors with the smallest ids.  In each round
    every part goes to its nearest entry, and each entry moves to the mean of its parts.
    Distances to fixed pivots are measured once and spare most of the later comparisons.

    Vectors that are null or empty, that hold null or non-finite components, or whose
    length isn't that of the vector with the smallest id, are left out.  Rows that repeat
    count as often as they stand there.  Without vectors both results are empty.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    by_id = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    first = by_id.first()
    if first is None:
        empty = vectors.sparkSession.createDataFrame([], "vec_id long, label string, code string, error long")
        return empty, np.zeros((parts, 0, 0), np.int64)
    alike = F.size("vector") == len(first.vector)
    seeds = np.array([r.vector for r in by_id.where(alike).limit(entries).collect()])
    books = np.ascontiguousarray(whole_numbers(seeds, parts).swapaxes(0, 1))
    pivots = far_apart(books, PIVOTS)
    measured = keep(_measured(vectors.where(alike), parts, pivots), "vector-parts")
    for _ in range(rounds):
        books = _moved(measured, books, pivots)

    def run(batches):
        for batch in filter(len, batches):
            _, index, distance = _assigned(batch, books, pivots)
            codes = ["".join(f"{i:02x}" for i in row) for row in index.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes), pa.array(distance.sum(1))],
                ["vec_id", "label", "code", "error"])

    return measured.mapInArrow(run, "vec_id long, label string, code string, error long"), books


def restore(codes: list[str], codebooks: np.ndarray) -> np.ndarray:
    """The vectors, in whole numbers, that codes stand for."""
    index = np.array([list(bytes.fromhex(c)) for c in codes]).reshape(-1, len(codebooks))
    return codebooks[np.arange(len(codebooks)), index].reshape(len(index), -1)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    codes, codebooks = compress(read(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"))
    codes = keep(codes, "vector-codes")
    labels = keep(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes.label.eqNullSafe(labels.label)).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
