"""Stored photons and stored sketches: what is saved by them, with unchanged results."""

import tempfile

import numpy as np
from pyspark.sql import functions as F
from shoal.plans import overview
from shoal.sources import tables
from tests.test_plan_shape import plan


def photon_shuffles(df) -> list[str]:
    """Exchanges below which rows come straight from the photon table."""
    lines = plan(df).split("Initial Plan")[-1].splitlines()
    found, depths = [], []
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        while depths and depths[-1][0] >= depth:
            depths.pop()
        depths.append((depth, line.strip(" :+-*()0123456789")))
        if "FileScan" in line:
            above = [name for _, name in reversed(depths)]
            first = next((n for n in above if n.startswith(("Exchange", "HashAggregate", "ObjectHash", "SortAgg"))), "")
            found += [first] * first.startswith("Exchange")
    return found


def test_only_new_granules_are_sketched(spark, roots):
    products = tables.read_table(spark, roots["sf0.01"], "products")
    store = tempfile.mkdtemp(prefix="shoal-sketches-")
    some = F.crc32("granule") % 2 == 0
    first = {(r.granule, r.beam): (r.n, r.sketch) for r in overview.add_sketches(products.where(some), store).collect()}
    # Made-up change to photons that are sketched already: it must not be read.
    grown = products.withColumn("sigma_tvu", F.when(some, 9.0).otherwise(F.col("sigma_tvu")))
    again = {(r.granule, r.beam): (r.n, r.sketch) for r in overview.add_sketches(grown, store).collect()}
    assert len(again) == products.select("granule", "beam").distinct().count() > len(first)
    assert all(again[k] == v for k, v in first.items())


def test_merged_sketches_keep_to_their_rank_limits(spark, roots):
    got = overview.regional_uncertainty(spark, roots["sf0.01"]).collect()
    rows = tables.read_table(spark, roots["sf0.01"], "products").dropDuplicates(["granule", "beam", "index_ph"]) \
        .selectExpr("release", "int(substring(granule, 28, 2)) AS region", "sigma_tvu").toPandas().dropna()
    assert sum(r.n for r in got) == len(rows)
    for r in got:
        values = np.sort(rows.sigma_tvu[(rows.release == r.release) & (rows.region == r.region)].to_numpy())
        assert len(values) == r.n
        for p, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            low, high = np.searchsorted(values, np.float32(v)), np.searchsorted(values, np.float32(v), "right")
            assert low - 0.01 * r.n <= p * (r.n - 1) <= high - 1 + 0.01 * r.n + 1
