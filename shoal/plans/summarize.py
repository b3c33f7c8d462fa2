"""Summarise a product collection incrementally.

The summary table is an append-only log: every run appends the rows of the
granules it summarised, tagged with its run identifier, and the current
summary is the rows of each granule's latest run.  A run skips granules that
already have rows, so a rerun after a stop appends nothing twice; beams whose
rows break an invariant are listed in an error table and, with
``reprocess_errors``, summarised again in a later run (their newer rows then
replace the old ones in the current view).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.operators.catalog import incremental_todo
from shoal.operators.summary import HISTOGRAM_BINS, SUMMARY_COLUMNS, summarize
from shoal.session import path_exists, run_dir
from shoal.sources.sinks import append_summary_csv
from shoal.sources.tables import read_table


def summary_errors(rows: DataFrame) -> DataFrame:
    """Beams whose summary row breaks an invariant: the histogram and the two
    out-of-range counts must not exceed the bathymetry photons, and the name
    must give a region and a season."""
    hist_total = F.aggregate("histogram", F.lit(0).cast("long"), lambda acc, x: acc + x)
    bad = F.when(F.col("region").isNull() | F.col("season").isNull(), F.lit("unparsed name")) \
        .when(hist_total + F.col("bathy_above_sea_surface") + F.col("bathy_below_sensor_depth")
              > F.col("bathy_photons"), F.lit("histogram exceeds bathymetry count")) \
        .when(F.size("histogram") != HISTOGRAM_BINS, F.lit("histogram size"))
    return rows.select("granule", "beam", bad.alias("reason")).where(F.col("reason").isNotNull())


def current_summary(log: DataFrame) -> DataFrame:
    """Rows of each granule's latest run."""
    w = Window.partitionBy("granule")
    return (log.withColumn("_last", F.max("run_id").over(w))
            .where(F.col("run_id") == F.col("_last")).select(*SUMMARY_COLUMNS))


def summarize_increment(products: DataFrame, granules: DataFrame, out_dir: str,
                        reprocess_errors: bool = False, csv_dir: str | None = None) -> dict:
    """Append the summary of not yet summarised granules to ``out_dir``.

    With ``csv_dir`` the new rows are also appended there as CSV (floats to
    three decimals, the histogram space-separated).  Returns the paths of the
    summary log and the error table, and the run id.
    """
    spark = products.sparkSession
    log_path, err_path = f"{out_dir}/summary", f"{out_dir}/errors"
    todo, run = products, 0
    if path_exists(spark, log_path):
        log = spark.read.parquet(log_path)
        # A granule counts as done by its latest run; errors of that run are
        # summarised again when asked.
        run = int(log.agg(F.max("run_id")).first()[0] or 0) + 1
        latest = log.groupBy("granule").agg(F.max("run_id").alias("run_id"))
        # Errors are read from the log itself, so a run that stopped before it listed
        # them leaves none unnoticed.
        errs = summary_errors(current_summary(log)) if reprocess_errors else None
        todo = incremental_todo(products, latest, errs, reprocess_errors)
    # Numbers of equal length sort as text, so the greatest is the newest run.
    run_id = f"{run:012d}"
    rows = summarize(todo, granules).withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").parquet(log_path)
    written = spark.read.parquet(log_path).where(F.col("run_id") == run_id)
    if csv_dir:
        append_summary_csv(written.select(*SUMMARY_COLUMNS), csv_dir)
    summary_errors(current_summary(spark.read.parquet(log_path))) \
        .write.mode("overwrite").parquet(err_path)
    return {"summary": log_path, "errors": err_path, "run_id": run_id}


def summarize_collection(spark: SparkSession, root: str, out_dir: str | None = None,
                         reprocess_errors: bool = False) -> DataFrame:
    """Summarise the collection under ``root`` into ``out_dir`` and return the
    current summary: one row per product granule and beam."""
    out_dir = out_dir or run_dir(spark, "summary")
    paths = summarize_increment(read_table(spark, root, "products"),
                                read_table(spark, root, "granules"), out_dir, reprocess_errors)
    return current_summary(spark.read.parquet(paths["summary"]))
