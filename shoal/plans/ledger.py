"""Keep the batch-processing ledger as a new snapshot per run.

Each run folds the latest submission of every granule with its result
document and writes the whole ledger as a new numbered snapshot; earlier
snapshots are kept, so the history of the campaign can be read back.  A
granule whose latest submission still has active jobs (and no result yet) is
``pending``: submitting a granule again resets it until its new result is
read.  The fold is a pure function of the tables, so a run restarted after a
stop writes the same ledger again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.dedupe import sized_broadcast
from shoal.operators.ledger import fold_results, rollup_states
from shoal.session import path_exists, run_dir
from shoal.sources.tables import read_table

SNAPSHOT_PREFIX = "snapshot="


def _snapshots(spark: SparkSession, ledger_dir: str) -> list[str]:
    """Names of the snapshots written under ``ledger_dir``, oldest first.

    A snapshot becomes visible only when its write job commits, so the
    partition values of the folder are exactly the complete snapshots.
    """
    if not path_exists(spark, ledger_dir):
        return []
    # One row per snapshot: a handful of names.
    return sorted(r.snapshot for r in spark.read.parquet(ledger_dir).select("snapshot").distinct().collect())


def ledger_with_pending(submissions: DataFrame, job_results: DataFrame,
                        job_states: DataFrame | None = None) -> DataFrame:
    """The folded ledger; without a result, a granule whose submission still has
    active jobs is ``pending`` rather than ``error``."""
    ledger = fold_results(submissions, job_results)
    if job_states is None:
        return ledger
    active = rollup_states(job_states).where(~F.col("complete")).select(
        "submission_id", F.lit(True).alias("_active"))
    joined = ledger.join(sized_broadcast(active), "submission_id", "left")
    waiting = F.coalesce("_active", F.lit(False)) & (F.col("status") == "error")
    return joined.withColumns({
        "status": F.when(waiting, F.lit("pending")).otherwise(F.col("status")),
        "rerun": F.col("rerun") & ~waiting,
    }).drop("_active")


def write_snapshot(ledger: DataFrame, ledger_dir: str) -> str:
    """Write ``ledger`` as the next snapshot; returns its path.

    Runs at the same time may take the same number, but never the same name.
    """
    taken = _snapshots(ledger.sparkSession, ledger_dir)
    number = int(taken[-1].split("-")[0]) + 1 if taken else 1
    path = f"{ledger_dir}/{SNAPSHOT_PREFIX}{number:06d}-{uuid.uuid4().hex[:8]}"
    ledger.write.parquet(path)
    return path


def latest_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    taken = _snapshots(spark, ledger_dir)
    if not taken:
        raise ValueError(f"no ledger snapshot under {ledger_dir}")
    return spark.read.parquet(f"{ledger_dir}/{SNAPSHOT_PREFIX}{taken[-1]}")


def update_ledger(spark: SparkSession, root: str, ledger_dir: str | None = None,
                  use_job_states: bool = True) -> DataFrame:
    """Fold the campaign tables under ``root`` into a new ledger snapshot and
    return it; rows with ``rerun`` are the granules to submit again."""
    ledger_dir = ledger_dir or run_dir(spark, "ledger")
    states = read_table(spark, root, "job_states") if use_job_states else None
    ledger = ledger_with_pending(read_table(spark, root, "submissions"),
                                 read_table(spark, root, "job_results"), states)
    write_snapshot(ledger, ledger_dir)
    return latest_ledger(spark, ledger_dir)


def track_batch_jobs(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Fold results into the ledger as a new snapshot and return that ledger.

    Only submissions and result documents are read, so a granule without a
    result is ``error`` and marked for rerun.
    """
    return update_ledger(spark, root, ledger_dir, use_job_states=False).drop("build")
