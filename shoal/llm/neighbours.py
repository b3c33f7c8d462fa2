"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shoal.llm.common import keep, map_batches, read

BLOCK = 512  # vectors of a cell, and queries, that are compared at once


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 17) -> np.ndarray:
    """``k`` centroids of ``points``, or fewer if there are fewer distinct ones."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], 1)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def cells_by_distance(first: np.ndarray, second: np.ndarray):
    """Pairs (i, j) in order of first[i] + second[j], found with a heap."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def matrix(column: pa.Array) -> np.ndarray:
    """An array column of equal lengths as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, empty and zero vectors and those with null or
    non-finite components.  Single-precision vectors stay so, as they take half the space."""
    single = vectors.schema["vector"].dataType == ArrayType(FloatType())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select("vec_id", F.col("vector").cast(
        "array<float>" if single else "array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite
        & F.exists("vector", lambda x: x != 0))


def draw(vectors: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` of the distinct ``vectors``, chosen by their hash.

    Rows beyond about ``sample`` are left out before any are sorted or sent.
    """
    order = F.xxhash64("vector")
    return vectors.where(F.pmod(order, F.lit(max(1, vectors.count()))) < sample).orderBy(order).limit(sample)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, centroids: int = 24,
            visit: float = 0.5, least: int = 2_000, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector; ``queries`` holds the vec_ids to search
    for.  Both halves of a vector are quantised on their own, with ``centroids``
    learned from at most ``sample`` vectors; a pair of centroids is a cell.  A
    query visits cells by summed distance until they hold ``visit`` of all
    distinct vectors, ``least`` at least, and all those are ranked by their
    exact Euclidean distance, ties by the smaller vec_id.

    A query isn't its own neighbour.  Equal vectors are indexed once with their
    ``k`` + 1 smallest ids, which are all that can be among the ``k`` nearest.
    Vectors that ``usable`` leaves out take no part; vectors of other lengths than
    the most common one are left out too.  Repeated rows count once.
    """
    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    width = common["d"] if common else 2
    rows = rows.where(F.size("vector") == width).distinct()
    # The smallest ids of every distinct vector; the rank limits each task's rows first.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = keep(rows.withColumn("n", order).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    drawn = draw(entries.select("vector"), sample).toArrow()["vector"]
    points = matrix(drawn.combine_chunks()) if len(drawn) else np.zeros((1, width))
    half = max(1, width // 2)
    books = [k_means(part, centroids) for part in (points[:, :half], points[:, half:])]

    def place(batch: pa.RecordBatch) -> dict:
        x = matrix(batch["vector"])
        near = [distances(part, book).argmin(1) for part, book in
                zip((x[:, :half], x[:, half:]), books)]
        return {"cell": pa.array(near[0] * len(books[1]) + near[1]), "vector": batch["vector"],
                "ids": batch["ids"]}

    kind = entries.schema["vector"].dataType.simpleString()
    index = keep(map_batches(entries, place, f"cell long, vector {kind}, ids array<long>"), "index")
    # One row per pair of centroids at most.
    held = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}
    enough = max(least, visit * sum(held.values()))

    def visited(batch: pa.RecordBatch) -> dict:
        x, cells, owner = matrix(batch["vector"]), [], []
        sums = [distances(part, book) for part, book in zip((x[:, :half], x[:, half:]), books)]
        for q in range(len(x)):
            seen = 0
            for i, j in cells_by_distance(sums[0][q], sums[1][q]):
                size = held.get(i * len(books[1]) + j, 0)
                if size:
                    cells.append(i * len(books[1]) + j)
                    owner.append(q)
                    seen += size
                if seen >= enough:
                    break
        return {"cell": pa.array(cells, pa.int64()),
                **{c: batch[c].take(pa.array(owner, pa.int64())) for c in ("asked", "vector")}}

    wanted = keep(rows.join(queries.select("vec_id").distinct(), "vec_id"), "queries")
    asked = wanted.groupBy("vector").agg(F.min("vec_id").alias("asked"))
    # Few rows, but each becomes one per visited cell, so all tasks should share them.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searches = map_batches(asked.repartition(tasks, "asked"), visited,
                           f"cell long, asked long, vector {kind}")

    def blocks(df: DataFrame, name: str, key: str) -> DataFrame:
        """Rows of a cell gathered into lists of about ``BLOCK``, however full the cell is."""
        size = df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        part = F.pmod(F.xxhash64(key), F.col("parts"))
        return df.join(F.broadcast(size), "cell").groupBy("cell", part.alias("part")).agg(
            F.collect_list(F.struct(key, "vector")).alias(name)).drop("part")

    def compare(batch: pa.RecordBatch) -> dict:
        out = []
        for found, entries in zip(batch["searches"], batch["entries"]):
            found, entries = found.values, entries.values
            x, y = matrix(found.field("vector")), matrix(entries.field("vector"))
            ids = entries.field("ids").to_pylist()
            # Fast distances leave out what is clearly too far; the slack covers their rounding.
            rough = distances(x, y)
            slack = 1e-10 * ((x * x).sum(1).max() + (y * y).sum(1).max())
            edge = np.partition(rough, k)[:, k] + slack if len(y) > k else np.full(len(x), np.inf)
            for q, asked in enumerate(found.field("asked").to_pylist()):
                close = np.flatnonzero(~(rough[q] > edge[q]))
                exact = np.sqrt(((y[close] - x[q]) ** 2).sum(1))
                near = sorted((d, i) for d, e in zip(exact, close) for i in ids[e])
                out += [(asked, i, float(d)) for d, i in near[:k + 1]]
        return {"asked": pa.array([r[0] for r in out], pa.int64()),
                "vec_id": pa.array([r[1] for r in out], pa.int64()),
                "score": pa.array([r[2] for r in out], pa.float64())}

    # The planner takes the searches to be as small as the queries they are made of, and would
    # send them all through the driver.
    pairs = blocks(searches, "searches", "asked").hint("merge").join(
        blocks(index, "entries", "ids"), "cell")
    found = map_batches(pairs, compare, "asked long, vec_id long, score double")

    def best(df: DataFrame, by: str, n: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id"))
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    top = best(found, "asked", k + 1).drop("rank")
    each = wanted.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asked")
    return best(each.join(top, "asked").where("vec_id != query_id"), "query_id", k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
