"""Ingest raw input photons into a clean photon table.

Photons are read with the declared schema, repeated photons are reduced to
one, and every photon is checked against the validation rules in order.  Bad
photons go to a quarantine table with the first rule they fail; good photons
are written partitioned by granule and beam.  Both tables are replaced on a
rerun, so a job restarted after a stop leaves no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal import schemas
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_photons
from shoal.session import run_dir
from shoal.sources.sinks import write_by_beam
from shoal.sources.tables import read_table

CLEAN_COLUMNS = [
    "granule", "beam", "index_ph", "spot", "index_seg", "segment_id", "time_ns", "lat_ph",
    "lon_ph", "x_atc", "y_atc", "ellipse_h", "geoid_corr_h", "quality_ph", "processing_flags",
    "ref_el", "sigma_h", "sigma_along", "sigma_across",
]

CLEAN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                      for f in schemas.PHOTONS.fields if f.name in CLEAN_COLUMNS)


def rejection_reason() -> F.Column:
    """Name of the first validation rule a photon fails, or null when it passes."""
    return (F.when(nan_to_null("geoid_corr_h").isNull(), F.lit("geoid_corr_h missing"))
            .when(nan_to_null("ellipse_h").isNull(), F.lit("ellipse_h missing"))
            .when(F.col("ref_el").isNull(), F.lit("ref_el missing"))
            .when(F.col("sigma_h").isNull(), F.lit("sigma_h missing"))
            .when(F.col("beam").isNull() | ~F.col("beam").isin(*schemas.BEAMS),
                  F.lit("unknown beam"))
            .when(F.col("spot").isNull() | ~F.col("spot").between(1, 6), F.lit("spot out of range")))


def validate(photons: DataFrame) -> DataFrame:
    """Distinct photons with a ``reason`` column (null for good photons)."""
    return distinct_photons(photons).withColumn("reason", rejection_reason())


def ingest(photons: DataFrame, out_dir: str) -> dict:
    """Write the clean table and the quarantine under ``out_dir``.

    The validated photons are written once to a staging table so the clean and
    quarantine outputs come from the same pass over the input.
    """
    spark = photons.sparkSession
    staged = f"{out_dir}/_validated"
    validate(photons).write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    write_by_beam(checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS),
                  f"{out_dir}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine")
    return {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_DDL).parquet(path).select(*CLEAN_COLUMNS)


def ingest_photons(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the photons table under ``root``; returns the clean photons read back."""
    out_dir = out_dir or run_dir(spark, "ingest")
    paths = ingest(read_table(spark, root, "photons"), out_dir)
    return read_clean(spark, paths["clean"])


INGEST_PHOTONS_SQL = """
WITH p AS (SELECT DISTINCT ON (granule, beam, index_ph) * FROM photons)
SELECT granule, beam, index_ph, spot, index_seg, segment_id, time_ns, lat_ph, lon_ph, x_atc, y_atc,
       ellipse_h, geoid_corr_h, quality_ph, processing_flags, ref_el, sigma_h, sigma_along, sigma_across
FROM p
WHERE isfinite(geoid_corr_h) AND isfinite(ellipse_h) AND ref_el IS NOT NULL AND sigma_h IS NOT NULL
  AND beam IN ('gt1l', 'gt1r', 'gt2l', 'gt2r', 'gt3l', 'gt3r') AND spot BETWEEN 1 AND 6
"""
