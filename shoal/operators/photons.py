"""Input-photon projections and reports: model inputs, product time, night flag,
repeated rows, quality counts and granule metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.functions import photons as P
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_photons
from shoal.schemas import BEAMS
from shoal.sources.tables import read_table


def features(photons: DataFrame) -> DataFrame:
    """Model inputs: GPS seconds, ellipsoid height, geoid offset, position, quality, spot."""
    return distinct_photons(photons).select(
        "granule", "beam", "index_ph", P.gps_seconds().alias("gps_seconds"),
        F.col("ellipse_h").alias("h_ph"),
        nan_to_null(F.col("ellipse_h") - F.col("geoid_corr_h")).alias("geoid"),
        "lat_ph", "lon_ph", "x_atc", "y_atc", "quality_ph", "spot")


def photon_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of every distinct input photon: GPS seconds, heights, position, quality and
    spot."""
    return features(read_table(spark, root, "photons"))


PHOTON_FEATURES_SQL = """
SELECT granule, beam, index_ph, (time_ns - 315964800000000000) / 1e9 + 18 AS gps_seconds,
       ellipse_h AS h_ph,
       CASE WHEN (NOT isfinite(ellipse_h - geoid_corr_h) AND NOT isinf(ellipse_h - geoid_corr_h)) THEN NULL ELSE ellipse_h - geoid_corr_h END AS geoid,
       lat_ph, lon_ph, x_atc, y_atc, quality_ph, spot
FROM (SELECT DISTINCT ON (granule, beam, index_ph) * FROM photons)
"""


def photon_delta_time(spark: SparkSession, root: str) -> DataFrame:
    """Product time of every distinct input photon: seconds since 2018-01-01."""
    return distinct_photons(read_table(spark, root, "photons")).select(
        "granule", "beam", "index_ph", P.delta_time().alias("delta_time"))


PHOTON_DELTA_TIME_SQL = """
SELECT DISTINCT granule, beam, index_ph, (time_ns - 1514764800000000000) / 1e9 AS delta_time
FROM photons
"""


def night_flag(spark: SparkSession, root: str, mask: int = P.NIGHT_MASK) -> DataFrame:
    """Night flag of every distinct input photon from its processing flag bits."""
    return distinct_photons(read_table(spark, root, "photons")).select(
        "granule", "beam", "index_ph", P.night_flag("processing_flags", mask).alias("night_flag"))


NIGHT_FLAG_SQL = """
SELECT DISTINCT granule, beam, index_ph,
       CAST(CASE WHEN (processing_flags & 16) <> 0 THEN 1 ELSE 0 END AS TINYINT) AS night_flag
FROM photons
"""


def repeated_rows(photons: DataFrame) -> DataFrame:
    """Repeated photon rows per beam, and photons whose repeats are not exact copies.

    One aggregation per photon key (map-side combined) counts its rows and
    tells, column by column, whether its rows disagree: the smallest and
    largest value differ, or some rows are null and others not.  The per-beam
    totals are then sums over photons, never a beam held in one task.
    """
    key = ["granule", "beam", "index_ph"]
    others = [c for c in photons.columns if c not in key]
    aggs = [F.count("*").alias("rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    per_photon = photons.groupBy(*key).agg(*aggs)
    differs = F.lit(False)
    for c in others:
        lo, hi, n = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(f"_n_{c}")
        differs = differs | F.coalesce(lo != hi, F.lit(False)) | ((n > 0) & (n < F.col("rows")))
    return per_photon.select("granule", "beam", "rows", differs.alias("_differs")) \
        .groupBy("granule", "beam").agg(
            F.sum("rows").alias("rows"), F.count("*").alias("photons"),
            (F.sum("rows") - F.count("*")).alias("repeated_rows"),
            F.count_if("_differs").alias("differing"))


def duplicate_photon_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated photon rows per input beam, and photons whose repeats differ."""
    return repeated_rows(read_table(spark, root, "photons"))


DUPLICATE_PHOTON_REPORT_SQL = """
WITH v AS (SELECT granule, beam, index_ph, count(*) AS variants
           FROM (SELECT DISTINCT * FROM photons) GROUP BY ALL),
r AS (SELECT granule, beam, index_ph, count(*) AS n FROM photons GROUP BY ALL)
SELECT r.granule, r.beam, sum(n) AS rows, count(*) AS photons, sum(n) - count(*) AS repeated_rows,
       count_if(variants > 1) AS differing
FROM r JOIN v USING (granule, beam, index_ph) GROUP BY r.granule, r.beam
"""


def quality_counts(photons: DataFrame) -> DataFrame:
    """Per granule: photons, beams present and missing, and unusable-photon counts."""
    p = distinct_photons(photons)
    bad_height = (F.col("geoid_corr_h").isNull() | F.isnan("geoid_corr_h")
                  | F.col("ellipse_h").isNull() | F.isnan("ellipse_h"))
    out = p.groupBy("granule").agg(
        F.count("*").alias("photons"),
        F.size(F.collect_set("beam")).cast("int").alias("beams"),
        F.count_if(bad_height).alias("bad_height"),
        F.count_if(F.col("ref_el").isNull()).alias("null_ref_el"),
        F.count_if(F.col("sigma_h").isNull()).alias("null_sigma_h"),
        F.count_if(F.col("quality_ph") != 0).alias("flagged_quality"),
        F.count_if(F.col("label_class").isNotNull()).alias("labelled"))
    return out.select("granule", "photons", "beams",
                      (F.lit(len(BEAMS)) - F.col("beams")).cast("int").alias("missing_beams"),
                      "bad_height", "null_ref_el", "null_sigma_h", "flagged_quality", "labelled")


def photon_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per input granule: photons, beams present and missing, and unusable rows by reason."""
    return quality_counts(read_table(spark, root, "photons"))


PHOTON_QUALITY_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (granule, beam, index_ph) * FROM photons)
SELECT granule, count(*) AS photons, CAST(count(DISTINCT beam) AS INT) AS beams,
       CAST(6 - count(DISTINCT beam) AS INT) AS missing_beams,
       count_if(geoid_corr_h IS NULL OR (NOT isfinite(geoid_corr_h) AND NOT isinf(geoid_corr_h)) OR ellipse_h IS NULL OR (NOT isfinite(ellipse_h) AND NOT isinf(ellipse_h))) AS bad_height,
       count_if(ref_el IS NULL) AS null_ref_el, count_if(sigma_h IS NULL) AS null_sigma_h,
       count_if(quality_ph <> 0) AS flagged_quality, count_if(label_class IS NOT NULL) AS labelled
FROM p GROUP BY granule
"""


def metadata(granules: DataFrame, photons: DataFrame) -> DataFrame:
    """One metadata row per granule with photons: orbit fields, time span and beams.

    Photons are reduced per granule with partial aggregates (min, max, a set of
    at most six beam names), so a large granule never sits in one task.
    """
    p = photons.select("granule", "beam", "index_ph", "time_ns").dropDuplicates(
        ["granule", "beam", "index_ph"])
    per = p.groupBy("granule").agg(
        F.min(P.delta_time()).alias("start_delta_time"),
        F.max(P.delta_time()).alias("end_delta_time"),
        F.array_sort(F.collect_set("beam")).alias("beams"),
        F.count("*").alias("photons"))
    g = granules.dropDuplicates(["granule"])
    return g.join(per, "granule").select(
        "granule", "cycle", "rgt", "region",
        names.orbit(F.col("cycle"), F.col("rgt")).cast("int").alias("orbit"),
        "sc_orient", "start_utc", "end_utc", "start_delta_time", "end_delta_time",
        "beams", "photons")


def granule_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per input granule with photons: orbit fields, time span and beams."""
    return metadata(read_table(spark, root, "granules"), read_table(spark, root, "photons"))


GRANULE_METADATA_SQL = """
WITH p AS (SELECT DISTINCT granule, beam, index_ph, time_ns FROM photons),
per AS (
  SELECT granule, min((time_ns - 1514764800000000000) / 1e9) AS start_delta_time,
         max((time_ns - 1514764800000000000) / 1e9) AS end_delta_time,
         list_sort(list(DISTINCT beam)) AS beams, count(*) AS photons
  FROM (SELECT DISTINCT ON (granule, beam, index_ph) * FROM p) GROUP BY granule
)
SELECT g.granule, g.cycle, g.rgt, g.region, (g.cycle - 1) * 1387 + g.rgt AS orbit, g.sc_orient,
       g.start_utc, g.end_utc, start_delta_time, end_delta_time, beams, photons
FROM granules g JOIN per USING (granule)
"""
