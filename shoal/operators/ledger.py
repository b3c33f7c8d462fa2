"""Batch-processing ledger: submissions, result documents and job states.

A granule is submitted in a batch at a position; a run leaves a JSON result
document for that (batch, position).  Folding the latest submission of each
granule with its result gives the ledger: ``output`` with a product,
``empty`` when the run found nothing to write, ``error`` when the result is
missing or unreadable (to be rerun).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.common import is_json_object
from shoal.sources.tables import read_table

STATUSES = ["pending", "empty", "output", "error"]
JOB_STATES = ["SUBMITTED", "PENDING", "RUNNABLE", "STARTING", "RUNNING", "SUCCEEDED", "FAILED"]
ACTIVE_STATES = JOB_STATES[:5]

RESULT_SCHEMA = T.StructType([
    T.StructField("status", T.BooleanType()),
    T.StructField("build", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("stop", T.DoubleType()),
    T.StructField("messages", T.ArrayType(T.StringType())),
    T.StructField("output", T.StringType()),
])


def parse_result(body: str | F.Column = "body") -> F.Column:
    """Typed result document; fields of the wrong JSON type read as null."""
    return F.from_json(body if isinstance(body, F.Column) else F.col(body), RESULT_SCHEMA)


def judged(attempts: DataFrame, job_results: DataFrame) -> DataFrame:
    """Add what became of each attempt, from the result document of its batch and position."""
    results = (job_results.dropDuplicates(["batch", "pos"])
               .select("batch", "pos", is_json_object("body").alias("is_object"),
                       parse_result("body").alias("r")))
    joined = attempts.join(results, ["batch", "pos"], "left")
    readable = (F.coalesce(F.col("is_object"), F.lit(False)) & F.col("r.status").isNotNull()
                & F.col("r.start").isNotNull() & F.col("r.stop").isNotNull())
    status = (F.when(~readable, "error").when(~F.col("r.status"), "empty")
              .otherwise("output"))
    duration = (F.when(status == "output", F.col("r.stop") - F.col("r.start"))
                .when(status == "empty", F.lit(0.0)))
    none = F.array().cast("array<string>")
    return joined.select(
        *attempts.columns, status.alias("status"), duration.alias("duration"),
        F.when(status == "output", F.col("r.output")).alias("output"),
        F.when(readable, F.coalesce(F.col("r.messages"), none)).otherwise(none).alias("messages"),
        (status == "error").alias("rerun"), F.when(status == "output", F.col("r.build")).alias("build"),
        F.when(readable, F.col("r.stop")).alias("stop"))


def fold_results(submissions: DataFrame, job_results: DataFrame) -> DataFrame:
    """Ledger row of each submitted granule after its latest submission."""
    latest = (submissions.groupBy("granule")
              .agg(F.max_by(F.struct("submission_id", "batch", "pos"),
                            F.struct("submitted_at", "submission_id", "batch", "pos"))
                   .alias("s"))
              .select("granule", "s.submission_id", "s.batch", F.col("s.pos").cast("int").alias("pos")))
    return judged(latest, job_results).drop("stop")


def attempt_history(submissions: DataFrame, job_results: DataFrame) -> DataFrame:
    """Every attempt at every granule with its own result, and when the next one replaced it."""
    order = Window.partitionBy("granule").orderBy("submitted_at", "submission_id", "batch", "pos")
    attempts = submissions.dropDuplicates(["batch", "pos"]).withColumns({
        "attempt": F.row_number().over(order), "replaced_at": F.lead("submitted_at").over(order)})
    return judged(attempts, job_results).select(
        "granule", "attempt", "submission_id", "batch", F.col("pos").cast("int").alias("pos"),
        "submitted_at", "status", "duration", "output", "stop", "replaced_at")


_LEDGER_CTE = """
latest AS (
  SELECT granule, arg_max(submission_id, (submitted_at, submission_id, batch, pos)) AS submission_id,
         arg_max(batch, (submitted_at, submission_id, batch, pos)) AS batch,
         arg_max(pos, (submitted_at, submission_id, batch, pos)) AS pos
  FROM submissions GROUP BY granule
),
res AS (
  SELECT batch, pos, CASE WHEN json_valid(body) THEN body END AS body
  FROM (SELECT DISTINCT ON (batch, pos) batch, pos, body FROM job_results)
),
j AS (
  SELECT l.*, r.body,
         coalesce(CASE WHEN r.body IS NOT NULL THEN
                    json_type(r.body) = 'OBJECT'
                    AND json_type(r.body, '$.status') = 'BOOLEAN'
                    AND json_type(r.body, '$.start') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    AND json_type(r.body, '$.stop') IN ('UBIGINT', 'BIGINT', 'DOUBLE') END,
                  false) AS readable
  FROM latest l LEFT JOIN res r ON l.batch = r.batch AND l.pos = r.pos
),
ledger AS (
  SELECT granule, submission_id, batch, CAST(pos AS INT) AS pos,
         CASE WHEN NOT readable THEN 'error'
              WHEN NOT CAST(body->>'$.status' AS BOOLEAN) THEN 'empty' ELSE 'output' END AS status,
         CASE WHEN NOT readable THEN NULL
              WHEN NOT CAST(body->>'$.status' AS BOOLEAN) THEN 0.0
              ELSE CAST(body->>'$.stop' AS DOUBLE) - CAST(body->>'$.start' AS DOUBLE) END AS duration,
         CASE WHEN readable AND CAST(body->>'$.status' AS BOOLEAN) THEN body->>'$.output' END AS output,
         CASE WHEN readable AND json_type(body, '$.messages') = 'ARRAY'
              THEN CAST(json_extract(body, '$.messages') AS VARCHAR[]) ELSE [] END AS messages,
         NOT readable AS rerun,
         CASE WHEN readable AND CAST(body->>'$.status' AS BOOLEAN) THEN body->>'$.build' END AS build
  FROM j
)
"""

LEDGER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (batch, pos) * FROM submissions),
r AS (SELECT DISTINCT ON (batch, pos) batch, pos, CASE WHEN json_valid(body) THEN body END AS body FROM job_results),
a AS (
  SELECT s.*, row_number() OVER w AS attempt, lead(submitted_at) OVER w AS replaced_at, body,
         coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'BOOLEAN'
                  AND json_type(body, '$.start') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  AND json_type(body, '$.stop') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS readable
  FROM s LEFT JOIN r USING (batch, pos)
  WINDOW w AS (PARTITION BY granule ORDER BY submitted_at, submission_id, batch, pos)
),
t AS (SELECT *, readable AND (body->>'$.status')::BOOLEAN AS made,
             CASE WHEN readable THEN (body->>'$.stop')::DOUBLE END AS stop FROM a)
SELECT granule, attempt::INT AS attempt, submission_id, batch, pos::INT AS pos, submitted_at,
       CASE WHEN NOT readable THEN 'error' WHEN made THEN 'output' ELSE 'empty' END AS status,
       CASE WHEN made THEN stop - (body->>'$.start')::DOUBLE WHEN readable THEN 0.0 END AS duration,
       CASE WHEN made THEN body->>'$.output' END AS output, stop, replaced_at
FROM t
"""

TRACK_BATCH_JOBS_SQL = "WITH " + _LEDGER_CTE + """
SELECT granule, submission_id, batch, pos, status, duration, output, messages, rerun FROM ledger
"""


def count_statuses(ledger: DataFrame) -> DataFrame:
    """Granules per ledger status, all four statuses present."""
    spark = ledger.sparkSession
    names = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = ledger.groupBy("status").agg(F.count("*").alias("granules"))
    return F.broadcast(names).join(counts, "status", "left").select(
        "status", F.coalesce("granules", F.lit(0)).cast("long").alias("granules"))


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger granules per status (pending, empty, output, error), zeros included."""
    return count_statuses(fold_results(read_table(spark, root, "submissions"),
                                       read_table(spark, root, "job_results")))


STATUS_REPORT_SQL = "WITH " + _LEDGER_CTE + """
SELECT s.status, CAST(count(l.granule) AS BIGINT) AS granules
FROM (VALUES ('pending'), ('empty'), ('output'), ('error')) s(status)
LEFT JOIN ledger l ON l.status = s.status GROUP BY s.status
"""


def duration_stats(ledger: DataFrame) -> DataFrame:
    """Run-time statistics of successful runs per software build."""
    ok = ledger.where(F.col("status") == "output")
    return ok.groupBy("build").agg(
        F.count("*").alias("runs"), F.avg("duration").alias("mean_duration"),
        F.percentile("duration", 0.5).alias("median_duration"),
        F.max("duration").alias("max_duration"))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Run-time statistics of successful batch runs per software build."""
    return duration_stats(fold_results(read_table(spark, root, "submissions"),
                                       read_table(spark, root, "job_results")))


JOB_DURATIONS_SQL = "WITH " + _LEDGER_CTE + """
SELECT build, count(*) AS runs, avg(duration) AS mean_duration,
       quantile_cont(duration, 0.5) AS median_duration, max(duration) AS max_duration
FROM ledger WHERE status = 'output' GROUP BY build
"""


def rollup_states(job_states: DataFrame) -> DataFrame:
    """Jobs per state for each submission, from each job's latest observation."""
    latest = (job_states.groupBy("job_id")
              .agg(F.max_by(F.struct("submission_id", "state"),
                            F.struct("observed_at", "submission_id", "state")).alias("s"))
              .select("s.submission_id",
                      F.upper(F.regexp_replace("s.state", r"^\s+|\s+$", "")).alias("state")))
    counts = [F.count_if(F.col("state") == s).alias(s.lower()) for s in JOB_STATES]
    out = latest.groupBy("submission_id").agg(*counts)
    active = sum((F.col(s.lower()) for s in ACTIVE_STATES[1:]), F.col(ACTIVE_STATES[0].lower()))
    return out.withColumn("complete", active == 0)


def submission_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per state for every batch submission, and whether the submission is complete."""
    return rollup_states(read_table(spark, root, "job_states"))


SUBMISSION_ROLLUP_SQL = """
WITH latest AS (
  SELECT job_id, arg_max(submission_id, (observed_at, submission_id, state)) AS submission_id,
         upper(trim(arg_max(state, (observed_at, submission_id, state)))) AS state
  FROM job_states GROUP BY job_id
)
SELECT submission_id,
       count_if(state = 'SUBMITTED') AS submitted, count_if(state = 'PENDING') AS pending,
       count_if(state = 'RUNNABLE') AS runnable, count_if(state = 'STARTING') AS starting,
       count_if(state = 'RUNNING') AS running, count_if(state = 'SUCCEEDED') AS succeeded,
       count_if(state = 'FAILED') AS failed,
       count_if(state IN ('SUBMITTED', 'PENDING', 'RUNNABLE', 'STARTING', 'RUNNING')) = 0 AS complete
FROM latest GROUP BY submission_id
"""


def read_result_files(spark: SparkSession, run_dir: str, batch: str) -> DataFrame:
    """Result documents ``result{i}.json`` of one batch run as (batch, pos, body)."""
    docs = spark.read.text(run_dir, wholetext=True, pathGlobFilter="result*.json")
    pos = F.regexp_extract(F.col("_metadata.file_name"), r"^result([0-9]+)\.json$", 1)
    return docs.select(F.lit(batch).alias("batch"), pos.cast("int").alias("pos"),
                       F.col("value").alias("body")).where(F.col("pos").isNotNull())
