"""How well turbidity estimated from photons agrees with the satellite raster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import photons as P
from shoal.operators.dedupe import BEAM_KEY, distinct_photons, latest_release
from shoal.operators.enrich import sample_raster
from shoal.operators.summary import _LATEST
from shoal.session import cut_lineage
from shoal.sources.tables import read_tables

# Every window length is a multiple of the shortest, so photons are counted once.
WINDOW_LENGTHS = (50, 100, 200, 500, 1000)
DEPTH_LIMITS = (10, 20, 40)


def _windows() -> Column:
    base = WINDOW_LENGTHS[0]
    return F.inline(F.array(*[F.struct(F.lit(n).alias("window_length"), F.floor(
        F.col("base") / (n // base)).alias("window")) for n in WINDOW_LENGTHS]))


def setting_scores(products: DataFrame, kd_raster: DataFrame) -> DataFrame:
    """Bias, error and correlation of every window length and depth limit.

    Photons are first counted per shortest window, depth and raster value; all fifteen
    settings are then worked out from those counts.
    """
    depth = P.depth().cast("double")
    photons = sample_raster(distinct_photons(latest_release(products)), kd_raster,
                            P.utc_date(P.time_ns_of_delta("delta_time")))
    fits = (F.col("class_ph") == 0) & (depth >= 0)
    counts = cut_lineage(photons.groupBy(
        *BEAM_KEY, F.floor(F.col("x_atc") / WINDOW_LENGTHS[0]).alias("base"),
        F.when(fits, F.floor(depth)).alias("bin"), F.col("viirs_kd").cast("double").alias("raster"))
        .agg(F.count("*").alias("n"))).select(*BEAM_KEY, "bin", "raster", "n", _windows())
    window = ["window_length", *BEAM_KEY, "window"]

    bins = counts.where("bin is not null").groupBy(*window, "bin").agg(F.sum("n").alias("n"))
    fitted = []
    for limit in DEPTH_LIMITS:
        inside = F.col("bin") < limit
        slope = F.regr_slope(F.when(inside, F.log("n")), F.when(inside, F.col("bin").cast("double")))
        kd = F.when(F.count_if(inside) >= 3, F.round(F.greatest(F.lit(0.0), -slope / 2), 6))
        fitted.append(F.struct(F.lit(limit).alias("depth_limit"), kd.alias("kd")))
    fitted = bins.groupBy(*window).agg(F.array(*fitted).alias("f")).select(*window, F.inline("f"))
    raster = counts.where("raster is not null").groupBy(*window).agg(
        F.percentile("raster", 0.5, F.col("n")).alias("raster"))
    both = fitted.where("kd is not null").join(raster, window, "left")

    off = F.col("kd") - F.col("raster")
    matched = F.when(off.isNotNull(), F.col("kd"))
    varies = (F.min(matched) < F.max(matched)) & (F.min("raster") < F.max("raster"))
    spread = F.stddev_pop(matched) * F.stddev_pop("raster")
    scores = both.groupBy("window_length", "depth_limit").agg(
        F.count("*").alias("windows"), F.count(off).alias("matched"), F.avg(off).alias("bias"),
        F.sqrt(F.avg(off * off)).alias("rmse"),
        F.when(varies, F.try_divide(F.covar_pop(matched, "raster"), spread)).alias("correlation"))
    settings = products.sparkSession.createDataFrame(
        [(n, d) for n in WINDOW_LENGTHS for d in DEPTH_LIMITS], "window_length int, depth_limit int")
    return settings.join(scores, ["window_length", "depth_limit"], "left") \
        .fillna(0, ["windows", "matched"])


def kd_validation(spark: SparkSession, root: str) -> DataFrame:
    """Score each setting of the turbidity estimate against the raster over the collection, to
    choose window length and depth limit."""
    return setting_scores(*read_tables(spark, root, "products", "kd_raster"))


KD_VALIDATION_SQL = "WITH " + _LATEST + """,
settings AS (SELECT * FROM (VALUES (50), (100), (200), (500), (1000)) a(L), (VALUES (10), (20), (40)) b(D)),
dated AS (SELECT *, (TIMESTAMP '2018-01-01' + to_microseconds(floor(delta_time * 1e6)::BIGINT))::DATE AS day FROM lpd),
sampled AS (
  SELECT p.*, r.kd490::DOUBLE AS raster FROM dated p LEFT JOIN kd_raster r
  ON r.period_start = make_date(year(day), 1, 1) + ((dayofyear(day) - 1) // 8 * 8)::INT
  AND r.cell_y = floor((lat_ph + 90) * 24) AND r.cell_x = floor((lon_ph + 180) * 24)
),
bins AS (
  SELECT L, D, granule, beam, floor(x_atc / L) AS w, floor(depth) AS bin, count(*) AS n
  FROM lpd, settings WHERE class_ph = 0 AND depth >= 0 AND depth < D GROUP BY ALL
),
fits AS (
  SELECT L, D, granule, beam, w, round(greatest(0, -regr_slope(ln(n), bin) / 2), 6) AS kd
  FROM bins GROUP BY ALL HAVING count(*) >= 3
),
rasters AS (
  SELECT L, granule, beam, floor(x_atc / L) AS w, median(raster) AS raster
  FROM sampled, (SELECT DISTINCT L FROM settings) WHERE NOT isnan(raster) GROUP BY ALL
)
SELECT s.L AS window_length, s.D AS depth_limit, count(kd) AS windows, count(kd - raster) AS matched,
       avg(kd - raster) AS bias, sqrt(avg((kd - raster) ^ 2)) AS rmse,
       CASE WHEN count(DISTINCT kd) FILTER (raster IS NOT NULL) > 1 AND count(DISTINCT raster) > 1
            THEN corr(kd, raster) END AS correlation
FROM settings s LEFT JOIN fits f ON s.L = f.L AND s.D = f.D
LEFT JOIN rasters r ON r.L = f.L AND r.granule = f.granule AND r.beam = f.beam AND r.w = f.w
GROUP BY s.L, s.D
"""
