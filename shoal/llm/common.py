"""Shared pieces: stored intermediate tables, words of a text, labelled samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import run_dir, ship_package

WORD = r"[^\x20\x09-\x0D]+"

# Upper-case ASCII becomes lower case, ASCII punctuation becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else
               32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read, and
    the planner knows the table's size when it chooses a join.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def arrow_column(df: DataFrame, function, returns: str, *columns) -> Column:
    """A column computed by ``function(pa.Array, ...) -> pa.Array`` on the executors."""
    ship_package(df.sparkSession)
    return F.arrow_udf(function, returns)(*columns)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``function`` turns each Arrow batch of ``df`` into a dict of columns."""
    ship_package(df.sparkSession)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[n]) if not isinstance(
                    columns[n], pa.Array) else columns[n] for n in names], names)

    return df.mapInArrow(run, schema)


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space; ``lower`` folds A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, or of the whole text when shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    mixed = hashes[:n].copy()
    for k in range(1, size):
        mixed = mix(mixed) + hashes[k:k + n]
    return mix(mixed)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a xor-shift and multiply finaliser)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the
    held-out fold, chosen by a hash of their id.

    Only the ids and labels of the sample are broadcast, ``rows`` of them at most.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
