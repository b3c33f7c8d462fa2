"""Ledger and delivery operators against DuckDB oracles."""

import pytest

from shoal.operators import ledger
from shoal.sources.tables import read_table


def test_ledger_snapshots_repeat_and_accumulate(spark, roots):
    import tempfile

    from shoal.operators import ledger as L
    from shoal.plans import ledger as job
    root, out = roots["sf0.01"], tempfile.mkdtemp(prefix="shoal-ledger-")
    first = job.update_ledger(spark, root, out, use_job_states=False)
    rows1 = sorted(tuple(r) for r in first.collect())
    second = job.update_ledger(spark, root, out, use_job_states=False)
    assert sorted(tuple(r) for r in second.collect()) == rows1
    assert [s[:7] for s in job._snapshots(spark, out)] == ["000001-", "000002-"]
    want = L.fold_results(read_table(spark, root, "submissions"), read_table(spark, root, "job_results"))
    assert sorted(r.granule for r in first.collect()) == sorted(r.granule for r in want.collect())


def test_active_submission_is_pending(spark, roots):
    import datetime as dt

    from shoal import schemas
    from shoal.plans import ledger as job
    # Made-up campaign rows for the test: one granule resubmitted while its
    # jobs still run, one finished without a result document.
    t = dt.datetime(2025, 1, 1)
    subs = spark.createDataFrame([
        ("s1", "run_0", 0, "ATL03_a.h5", t), ("s1", "run_0", 1, "ATL03_b.h5", t),
        ("s2", "run2_0", 0, "ATL03_a.h5", t + dt.timedelta(days=1))], schemas.SUBMISSIONS)
    results = spark.createDataFrame([
        ("run_0", 0, '{"status": true, "start": 1, "stop": 3, "output": "x"}')],
        schemas.JOB_RESULTS)
    states = spark.createDataFrame([
        ("j1", "s1", "SUCCEEDED", t), ("j2", "s2", " running", t)], schemas.JOB_STATES)
    got = {r.granule: r for r in job.ledger_with_pending(subs, results, states).collect()}
    assert got["ATL03_a.h5"].status == "pending" and not got["ATL03_a.h5"].rerun
    assert got["ATL03_b.h5"].status == "error" and got["ATL03_b.h5"].rerun
