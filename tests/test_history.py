"""The stored ledger: simultaneous and repeated updates, resubmissions, earlier states."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from shoal import schemas
from shoal.plans import history
from shoal.sources.tables import read_table


def test_any_cut_into_updates_gives_the_same_ledger(spark, roots):
    submissions = read_table(spark, roots["sf0.01"], "submissions")
    results = read_table(spark, roots["sf0.01"], "job_results")
    whole = sorted(map(tuple, history.ledger_history(spark, roots["sf0.01"]).collect()), key=str)
    out = tempfile.mkdtemp(prefix="shoal-history-")
    with ThreadPoolExecutor(3) as pool:  # results may even come before their submissions
        list(pool.map(lambda k: history.update(
            out, submissions.where(f"pos % 3 = {k}"), results.where(f"pos % 3 = {(k + 1) % 3}")), range(3)))
    assert sorted(map(tuple, history.read_history(spark, out).collect()), key=str) == whole
    history.update(out, submissions, results)
    assert sorted(map(tuple, history.read_history(spark, out).collect()), key=str) == whole
    assert spark.read.parquet(f"{out}/submissions").count() == submissions.count()


def test_resubmission_starts_afresh_and_the_past_can_be_read(spark):
    # Made-up campaign: the first run of a granule gave a product, the second has no result yet.
    day = [dt.datetime(2025, 1, d) for d in (1, 2, 3, 4)]
    submissions = spark.createDataFrame([("s1", "s1_0", 0, "ATL03_a.h5", day[0]),
                                         ("s2", "s2_0", 0, "ATL03_a.h5", day[2])], schemas.SUBMISSIONS)
    stop = day[1].replace(tzinfo=dt.timezone.utc).timestamp()
    results = spark.createDataFrame([("s1_0", 0, '{"status": true, "start": %d, "stop": %d, "output": "x"}' % (
        stop - 9, stop))], schemas.JOB_RESULTS)
    out = tempfile.mkdtemp(prefix="shoal-history-")
    history.update(out, submissions, results)
    rows = history.read_history(spark, out)
    now = rows.where("replaced_at is null").first()
    assert (now.attempt, now.status, now.output, now.duration, now.stop) == (2, "error", None, None, None)

    def at(when):
        return [(r.attempt, r.status, r.output) for r in history.ledger_at(rows, when).collect()]

    hour = dt.timedelta(hours=1)
    assert at(day[0] - hour) == [] and at(day[0] + hour) == [(1, "pending", None)]
    assert at(day[1] + hour) == [(1, "output", "x")] and at(day[3]) == [(2, "error", None)]
