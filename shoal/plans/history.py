"""Keep the granule ledger as a stored table, with every processing attempt.

The table consists of what was submitted and what came back.  An update adds the rows
that the table lacks under a name of its own and never touches those of others, so
updates can run at the same time, be repeated, or cut the campaign in any way, and lead
to the same ledger.  Statuses are read from those rows: an attempt has the result of its
own batch and position, or none, and nothing passes from one attempt to the next.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal import schemas
from shoal.operators.ledger import attempt_history
from shoal.session import path_exists, run_dir
from shoal.sources.tables import read_table

ATTEMPT = ["batch", "pos"]
PARTS = {"submissions": schemas.SUBMISSIONS, "job_results": schemas.JOB_RESULTS}


def stored(spark: SparkSession, ledger_dir: str, part: str) -> DataFrame:
    """The submissions or result documents of all finished updates."""
    path = f"{ledger_dir}/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PARTS[part])
    return spark.read.schema(PARTS[part]).parquet(path).dropDuplicates(ATTEMPT)


def update(ledger_dir: str, submissions: DataFrame, job_results: DataFrame) -> None:
    """Add submissions and result documents that the ledger doesn't have yet."""
    name = f"update={uuid.uuid4().hex}"
    for part, rows in (("submissions", submissions), ("job_results", job_results)):
        known = stored(rows.sparkSession, ledger_dir, part)
        rows.select(PARTS[part].fieldNames()).join(known, ATTEMPT, "left_anti").write.parquet(
            f"{ledger_dir}/{part}/{name}")


def read_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All attempts; those that no later one has replaced are the current ledger."""
    return attempt_history(*(stored(spark, ledger_dir, part) for part in PARTS))


def ledger_at(history: DataFrame, when: datetime) -> DataFrame:
    """The ledger as it was: each granule's attempt at that time, pending if its run
    ended later."""
    current = history.where((F.col("submitted_at") <= when) & (
        F.col("replaced_at").isNull() | (F.col("replaced_at") > when)))
    running = F.coalesce(F.col("stop") > F.unix_micros(F.lit(when)) / 1e6, F.lit(False))
    return current.select(
        "granule", "attempt", *ATTEMPT, F.when(running, "pending").otherwise(F.col("status")).alias("status"),
        *[F.when(~running, F.col(c)).alias(c) for c in ("duration", "output")])


def ledger_history(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Bring the stored ledger up to date with the campaign's tables; all attempts."""
    ledger_dir = ledger_dir or run_dir(spark, "history")
    update(ledger_dir, read_table(spark, root, "submissions"), read_table(spark, root, "job_results"))
    return read_history(spark, ledger_dir)
