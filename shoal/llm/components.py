"""Connected components of a table of links."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.common import keep

LINKS_A_TASK = 500_000


def contract(links: DataFrame) -> DataFrame:
    """Replace the links (a, b) of every partition by links to the smallest id that is
    reachable within the partition."""
    def run(batches):
        home = {}

        def find(x: int) -> int:
            root = x
            while home.setdefault(root, root) != root:
                root = home[root]
            while home[x] != root:
                home[x], x = root, home[x]
            return root

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find(a), find(b)))
                home[high] = low
        ids = [x for x in home if find(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
            [home[x] for x in ids], pa.int64())], ["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable.

    Tasks first contract the links they hold, half a million or so each.  Unless one task
    held all, two steps then alternate until nothing changes: every id tells its larger
    neighbours, then its smaller ones, about the smallest neighbour it knows
    (large-star and small-star).  Paths shrink geometrically, so few rounds do;
    both steps are a minimum per id and a join, and no id's links are gathered.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` hold (a, b) with a > b; the result does too, and links the same ids."""
        seen = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            seen = seen.union(edges.select("b", "a"))
        least = seen.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        told = seen.where("v > u") if larger else seen.union(seen.select("u", "u"))
        return (told.join(least, "u").where("v > m")
                .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())

    tasks = max(1, math.ceil(links.count() / LINKS_A_TASK))
    edges = keep(contract(links.coalesce(tasks)), "links")
    before = None
    while tasks > 1:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = keep(star(star(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
