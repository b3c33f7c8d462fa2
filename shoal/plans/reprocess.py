"""Make release 002 from release 001 products.

Blunder sea-floor photons are picked with the along-track Hampel test,
relabelled unclassified, counted per beam, and the granules renamed.  The new
release is written per granule and beam; granules already present in the
destination are skipped, so a rerun only adds what is missing, and beams
whose picks could not be applied are reported beside the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.dedupe import sized_broadcast
from shoal.operators.models import NEXT_RELEASE_COLUMNS, next_release
from shoal.session import cut_lineage, path_exists, run_dir
from shoal.sources.sinks import with_attributes, write_by_beam
from shoal.sources.tables import read_table

NEXT_RELEASE_DDL = (
    "granule string, beam string, release string, index_ph int, index_seg int, "
    "class_ph tinyint, confidence float, delta_time double, ellipse_h float, lat_ph double, "
    "lon_ph double, night_flag tinyint, ortho_h float, sigma_thu float, sigma_tvu float, "
    "surface_h float, x_atc double, y_atc float, invalid_kd tinyint, invalid_wind_speed tinyint, "
    "low_confidence_flag tinyint, sensor_depth_exceeded tinyint, relabeled bigint")


def reprocess(products: DataFrame, out_dir: str, old: str = "001", new: str = "002") -> dict:
    """Write release ``new`` of every release ``old`` granule not yet complete in ``out_dir``."""
    spark = products.sparkSession
    photons_path, report_path = f"{out_dir}/photons", f"{out_dir}/bad_picks"
    complete_path = f"{out_dir}/complete"
    base = products.where(F.col("release") == old)
    if path_exists(spark, complete_path):
        complete = spark.read.parquet(complete_path).distinct()
        base = base.join(sized_broadcast(complete), "granule", "left_anti")
    granules = cut_lineage(base.select("granule").distinct())
    out, bad = next_release(base, old, new)
    write_by_beam(with_attributes(out), photons_path, dynamic=True)
    bad.withColumn("release", F.lit(new)).write.mode("append").parquet(report_path)
    granules.write.mode("append").parquet(complete_path)
    return {"photons": photons_path, "bad_picks": report_path}


def read_release(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NEXT_RELEASE_DDL).parquet(path).select(*NEXT_RELEASE_COLUMNS)


def reprocess_release(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reprocess the release 001 products under ``root``; returns the written release 002."""
    out_dir = out_dir or run_dir(spark, "release2")
    paths = reprocess(read_table(spark, root, "products"), out_dir)
    return read_release(spark, paths["photons"])
