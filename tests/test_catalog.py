"""Catalog, manifest and store bookkeeping against DuckDB oracles."""

import pytest

from shoal.operators import catalog


def test_batches_cap_each_cycle_and_number_across_cycles(spark, roots):
    root = roots["sf0.01"].rsplit("/", 1)[0] + "/sf0.1"
    from shoal.sources.tables import read_table
    got = catalog.plan_batches(read_table(spark, root, "granules"),
                               read_table(spark, root, "objects"), limit=2, size=3, name="t").collect()
    by_cycle = {}
    for r in got:
        by_cycle.setdefault(r.cycle, []).append(r.granule)
    assert all(len(v) <= 2 for v in by_cycle.values())
    ordered = sorted(got, key=lambda r: (r.cycle, r.granule))
    for n, r in enumerate(ordered):
        assert r.batch == f"t_{(n // 3) * 3}" and r.pos == n % 3
    remaining = {}
    for r in catalog.plan_batches(read_table(spark, root, "granules"),
                                  read_table(spark, root, "objects")).collect():
        remaining.setdefault(r.cycle, []).append(r.granule)
    assert set(by_cycle) == set(remaining)
    for cycle, names in by_cycle.items():
        assert sorted(names) == sorted(remaining[cycle])[:2]
