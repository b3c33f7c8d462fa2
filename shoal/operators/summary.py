"""Product summaries: depth profiles, uncertainty ranges, grids, seasonal and
day/night comparisons, class transitions and per-beam statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.functions import photons as P
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_photons, latest_release
from shoal.operators.footprint import GRANULE_FOOTPRINT_SQL, footprints
from shoal.operators.quantiles import exact_percentiles
from shoal.sources.tables import read_table

SUBSETS = {"surface", "bathymetry", "subaqueous"}
CLASS_LABELS = {41: "sea surface", 40: "bathymetry", 0: "unclassified"}
HISTOGRAM_BINS = 50
SENSOR_DEPTH_LIMIT = 50.0

_LATEST = """
rel AS (SELECT substr(granule, 1, 36) AS source, max(release) AS release FROM products GROUP BY 1),
lp AS (
  SELECT DISTINCT ON (granule, beam, index_ph) p.* FROM products p
  JOIN rel ON substr(p.granule, 1, 36) = rel.source AND p.release = rel.release
),
lpd AS (
  SELECT *, CASE WHEN NOT isfinite(surface_h - ortho_h) AND NOT isinf(surface_h - ortho_h) THEN NULL
                 ELSE CAST(surface_h - ortho_h AS DOUBLE) END AS depth
  FROM lp
)
"""

_ALL = """
lp AS (SELECT DISTINCT ON (granule, beam, index_ph) * FROM products),
lpd AS (
  SELECT *, CASE WHEN NOT isfinite(surface_h - ortho_h) AND NOT isinf(surface_h - ortho_h) THEN NULL
                 ELSE CAST(surface_h - ortho_h AS DOUBLE) END AS depth
  FROM lp
)
"""


def depth_profile(products: DataFrame, subset: str = "subaqueous",
                  beam: str | None = None) -> DataFrame:
    """Labelled along-track profile of one subset of product photons."""
    if subset not in SUBSETS:
        raise ValueError(f"subset must be one of {sorted(SUBSETS)}")
    p = products if beam is None else products.where(F.col("beam") == beam)
    p = distinct_photons(p).withColumn("depth", P.depth())
    keep = {"surface": F.col("class_ph") == 41, "bathymetry": F.col("class_ph") == 40,
            "subaqueous": F.col("class_ph").isin(0, 40) & (F.col("depth") >= 0)}[subset]
    label = F.when(F.col("class_ph") == 41, "sea surface").when(
        F.col("class_ph") == 40, "bathymetry").when(F.col("class_ph") == 0, "unclassified")
    return p.where(F.coalesce(keep, F.lit(False))).select(
        "granule", "beam", "index_ph", "class_ph", "x_atc", "ortho_h", "depth",
        label.alias("label"))


def photon_depth(spark: SparkSession, root: str, subset: str = "subaqueous",
                 beam: str | None = None) -> DataFrame:
    """Labelled along-track profile: product photons of a subset with their depth below the
    surface."""
    return depth_profile(read_table(spark, root, "products"), subset, beam)


PHOTON_DEPTH_SQL = """
WITH p AS (
  SELECT DISTINCT ON (granule, beam, index_ph) granule, beam, index_ph, class_ph, x_atc, ortho_h,
         CASE WHEN NOT isfinite(surface_h - ortho_h) AND NOT isinf(surface_h - ortho_h) THEN NULL
              ELSE surface_h - ortho_h END AS depth
  FROM products
)
SELECT *, CASE class_ph WHEN 41 THEN 'sea surface' WHEN 40 THEN 'bathymetry' WHEN 0 THEN 'unclassified' END AS label
FROM p WHERE class_ph IN (0, 40) AND depth >= 0
"""


def uncertainty_ranges(products: DataFrame) -> DataFrame:
    """Exact 1st and 99th percentiles of ``sigma_tvu`` per granule and beam."""
    p = distinct_photons(products).select("granule", "beam", "sigma_tvu")
    beams = p.select("granule", "beam").distinct()
    q = exact_percentiles(p, ["granule", "beam"], "sigma_tvu", {"p01": 0.01, "p99": 0.99})
    return beams.join(q, ["granule", "beam"], "left").select(
        "granule", "beam", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "p01", "p99")


def uncertainty_range(spark: SparkSession, root: str) -> DataFrame:
    """Exact 1st and 99th percentiles of vertical uncertainty per product granule and beam."""
    return uncertainty_ranges(read_table(spark, root, "products"))


UNCERTAINTY_RANGE_SQL = """
WITH p AS (SELECT DISTINCT ON (granule, beam, index_ph) granule, beam,
                  CASE WHEN NOT isfinite(sigma_tvu) AND NOT isinf(sigma_tvu) THEN NULL ELSE CAST(sigma_tvu AS DOUBLE) END AS v
           FROM products)
SELECT granule, beam, count(v) AS n, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.99) AS p99
FROM p GROUP BY granule, beam
"""


def _bathy_latest(products: DataFrame, rows=None) -> DataFrame:
    return distinct_photons(latest_release(products, rows)).withColumn(
        "depth", P.depth().cast("double"))


def depth_grid(products: DataFrame) -> DataFrame:
    """Sea-floor depth statistics per 1/24-degree cell, over the latest releases.

    Partial sums per (cell, source) come first, so the distinct-source count is
    a second small aggregation rather than a set per cell.
    """
    b = _bathy_latest(products, F.col("class_ph") == 40).where(F.col("depth") >= 0)
    per = b.groupBy(P.cell_y().alias("cell_y"), P.cell_x().alias("cell_x"),
                    names.product_key("granule").alias("source")).agg(
        F.count("*").alias("n"), F.sum("depth").alias("s"),
        F.min("depth").alias("lo"), F.max("depth").alias("hi"))
    return per.groupBy("cell_y", "cell_x").agg(
        F.sum("n").alias("photons"), F.count("*").alias("granules"),
        (F.sum("s") / F.sum("n")).alias("mean_depth"),
        F.min("lo").alias("min_depth"), F.max("hi").alias("max_depth"))


def bathymetry_grid(spark: SparkSession, root: str) -> DataFrame:
    """Sea-floor photon counts and depth statistics per 1/24-degree cell over the latest
    releases."""
    return depth_grid(read_table(spark, root, "products"))


BATHYMETRY_GRID_SQL = "WITH " + _LATEST + """
SELECT CAST(floor((lat_ph + 90) * 24) AS INT) AS cell_y, CAST(floor((lon_ph + 180) * 24) AS INT) AS cell_x,
       count(*) AS photons, count(DISTINCT substr(granule, 1, 36)) AS granules,
       avg(depth) AS mean_depth, min(depth) AS min_depth, max(depth) AS max_depth
FROM lpd WHERE class_ph = 40 AND depth >= 0 GROUP BY 1, 2
"""


def seasonal_depths(products: DataFrame) -> DataFrame:
    """Sea-floor counts and mean depth per region and season, via per-beam partials."""
    p = _bathy_latest(products)
    g = F.col("granule")
    bathy = F.col("class_ph") == 40
    per_beam = p.groupBy(names.region(g).alias("region"),
                         names.season(names.month(g), names.region(g)).alias("season"),
                         "granule", "beam").agg(
        F.count_if(bathy).alias("b"),
        F.sum(F.when(bathy, F.col("depth"))).alias("s"),
        F.count(F.when(bathy, F.col("depth"))).alias("k"))
    return per_beam.groupBy("region", "season").agg(
        F.count("*").alias("beams"), F.sum("b").alias("bathy_photons"),
        (F.sum("s") / F.sum("k")).alias("mean_depth"))


def seasonal_depth_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sea-floor photons and mean depth per region and season over the latest releases."""
    return seasonal_depths(read_table(spark, root, "products"))


def _digits(start: int, n: int) -> str:
    return (f"CASE WHEN regexp_full_match(substr(granule, {start}, {n}), '[0-9]{{{n}}}') "
            f"THEN CAST(substr(granule, {start}, {n}) AS INT) END")


SEASONAL_DEPTH_SUMMARY_SQL = "WITH " + _LATEST + f""",
t AS (
  SELECT *, {_digits(28, 2)} AS region,
         CASE WHEN {_digits(28, 2)} < 8 THEN ({_digits(11, 2)} - 1) // 3
              ELSE (({_digits(11, 2)} - 1) // 3 + 2) % 4 END AS season
  FROM lpd
)
SELECT region, CAST(season AS INT) AS season, count(DISTINCT (granule, beam)) AS beams,
       count_if(class_ph = 40) AS bathy_photons, avg(CASE WHEN class_ph = 40 THEN depth END) AS mean_depth
FROM t GROUP BY region, season
"""


def night_day(products: DataFrame) -> DataFrame:
    p = _bathy_latest(products)
    bathy = F.col("class_ph") == 40
    out = p.groupBy(names.region("granule").alias("region"), "night_flag").agg(
        F.count("*").alias("photons"), F.count_if(bathy).alias("bathy_photons"),
        F.avg(F.when(bathy, F.col("depth"))).alias("mean_depth"))
    return out.select("region", "night_flag", "photons", "bathy_photons",
                      (F.col("bathy_photons") / F.col("photons")).alias("bathy_share"),
                      "mean_depth")


def night_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sea-floor returns by day and by night per region over the latest releases."""
    return night_day(read_table(spark, root, "products"))


NIGHT_DAY_SUMMARY_SQL = "WITH " + _LATEST + f"""
SELECT {_digits(28, 2)} AS region, night_flag, count(*) AS photons, count_if(class_ph = 40) AS bathy_photons,
       count_if(class_ph = 40) / count(*) AS bathy_share, avg(CASE WHEN class_ph = 40 THEN depth END) AS mean_depth
FROM lpd GROUP BY 1, 2
"""


def segment_profile(products: DataFrame) -> DataFrame:
    """Median, range and mid-point of sea-floor depth per 20 m segment.

    A segment spans 20 m of track, so the exact median holds a bounded set.
    """
    b = _bathy_latest(products, F.col("class_ph") == 40).where(F.col("depth").isNotNull())
    return b.groupBy("granule", "beam", "index_seg").agg(
        F.count("*").alias("photons"), F.percentile("depth", 0.5).alias("median_depth"),
        F.min("depth").alias("min_depth"), F.max("depth").alias("max_depth"),
        F.avg("x_atc").alias("x_atc_mid"))


def segment_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Median, range and mid-point of sea-floor depth per 20 m segment of every product beam."""
    return segment_profile(read_table(spark, root, "products"))


SEGMENT_DEPTH_PROFILE_SQL = "WITH " + _LATEST + """
SELECT granule, beam, index_seg, count(*) AS photons, quantile_cont(depth, 0.5) AS median_depth,
       min(depth) AS min_depth, max(depth) AS max_depth, avg(x_atc) AS x_atc_mid
FROM lpd WHERE class_ph = 40 AND depth IS NOT NULL GROUP BY granule, beam, index_seg
"""


def transitions(products: DataFrame, old: str = "001", new: str = "002") -> DataFrame:
    """Class changes of photons matched between two releases of the same source."""
    p = distinct_photons(products.where(F.col("release").isin(old, new))).select(
        names.product_key("granule").alias("source"), "beam", "index_ph", "release", "class_ph")
    a = p.where(F.col("release") == old).select("source", "beam", "index_ph",
                                                F.col("class_ph").alias("old_class"))
    b = p.where(F.col("release") == new).select("source", "beam", "index_ph",
                                                F.col("class_ph").alias("new_class"))
    per = a.join(b, ["source", "beam", "index_ph"]).groupBy("old_class", "new_class", "source") \
        .agg(F.count("*").alias("n"))
    return per.groupBy("old_class", "new_class").agg(
        F.sum("n").alias("photons"), F.count("*").alias("granules"))


def class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How photon classes changed between release 001 and release 002 of the same granules."""
    return transitions(read_table(spark, root, "products"))


CLASS_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (granule, beam, index_ph) substr(granule, 1, 36) AS source, beam, index_ph,
                  release, class_ph FROM products WHERE release IN ('001', '002'))
SELECT a.class_ph AS old_class, b.class_ph AS new_class, count(*) AS photons,
       count(DISTINCT a.source) AS granules
FROM p a JOIN p b ON a.source = b.source AND a.beam = b.beam AND a.index_ph = b.index_ph
WHERE a.release = '001' AND b.release = '002'
GROUP BY 1, 2
"""


def beam_statistics(products: DataFrame) -> DataFrame:
    """Per-beam counts, surface spread, depth statistics and the 50-bin depth histogram.

    Everything is one partial-plus-final aggregation; the histogram is 50
    conditional counts, so no second shuffle or join is needed.
    """
    p = distinct_photons(products).withColumn("depth", P.depth().cast("double"))
    cls, d = F.col("class_ph"), F.col("depth")
    bathy = cls == 40
    bdepth = F.when(bathy, d)
    bin_ = F.when(bathy & (d >= 0) & (d <= HISTOGRAM_BINS),
                  F.least(F.floor(d), F.lit(HISTOGRAM_BINS - 1)))
    hist = F.array(*[F.count_if(bin_ == i) for i in range(HISTOGRAM_BINS)])
    return p.groupBy("granule", "beam").agg(
        F.count("*").alias("total_photons"),
        F.count_if(cls.isin(0, 40) & (d >= 0)).alias("subaqueous_photons"),
        F.count_if(cls == 41).alias("sea_surface_photons"),
        F.stddev_samp(F.when(cls == 41, nan_to_null("ortho_h").cast("double")))
        .alias("sea_surface_std"),
        F.count_if(bathy).alias("bathy_photons"),
        F.avg(bdepth).alias("bathy_mean_depth"), F.min(bdepth).alias("bathy_min_depth"),
        F.max(bdepth).alias("bathy_max_depth"), F.stddev_samp(bdepth).alias("bathy_std_depth"),
        F.count_if(bathy & (d < 0)).alias("bathy_above_sea_surface"),
        F.count_if(bathy & (d > SENSOR_DEPTH_LIMIT)).alias("bathy_below_sensor_depth"),
        hist.alias("histogram"))


SUMMARY_COLUMNS = [
    "granule", "beam", "region", "season", "total_photons", "subaqueous_photons",
    "sea_surface_photons", "sea_surface_std", "bathy_photons", "bathy_mean_depth",
    "bathy_min_depth", "bathy_max_depth", "bathy_std_depth", "bathy_above_sea_surface",
    "bathy_below_sensor_depth", "histogram", "polygon", "begin_time", "end_time",
]


def summarize(products: DataFrame, granules: DataFrame) -> DataFrame:
    """The collection summary: one row per product granule and beam."""
    stats = beam_statistics(products)
    fp = footprints(granules).select(F.col("granule").alias("source"), "polygon",
                                     "begin_time", "end_time")
    g = F.col("granule")
    out = stats.withColumn("source", names.product_source(g)).join(fp, "source", "left")
    return out.withColumns({
        "region": names.region(g),
        "season": names.season(names.month(g), names.region(g)),
    }).select(*SUMMARY_COLUMNS)


SUMMARIZE_COLLECTION_SQL = "WITH " + _ALL + ",\nfp AS (" + GRANULE_FOOTPRINT_SQL + ")" + f""",
s AS (
  SELECT granule, beam, count(*) AS total_photons,
         count_if(class_ph IN (0, 40) AND depth >= 0) AS subaqueous_photons,
         count_if(class_ph = 41) AS sea_surface_photons,
         stddev_samp(CASE WHEN class_ph = 41 AND isfinite(ortho_h) THEN CAST(ortho_h AS DOUBLE) END) AS sea_surface_std,
         count_if(class_ph = 40) AS bathy_photons,
         avg(CASE WHEN class_ph = 40 THEN depth END) AS bathy_mean_depth,
         min(CASE WHEN class_ph = 40 THEN depth END) AS bathy_min_depth,
         max(CASE WHEN class_ph = 40 THEN depth END) AS bathy_max_depth,
         stddev_samp(CASE WHEN class_ph = 40 THEN depth END) AS bathy_std_depth,
         count_if(class_ph = 40 AND depth < 0) AS bathy_above_sea_surface,
         count_if(class_ph = 40 AND depth > 50) AS bathy_below_sensor_depth,
         [""" + ", ".join(f"count_if(bin = {i})" for i in range(HISTOGRAM_BINS)) + f"""] AS histogram
  FROM (SELECT *, CASE WHEN class_ph = 40 AND depth >= 0 AND depth <= 50 THEN least(floor(depth), 49) END AS bin
        FROM lpd)
  GROUP BY granule, beam
)
SELECT granule, beam, {_digits(28, 2)} AS region,
       CASE WHEN {_digits(28, 2)} < 8 THEN ({_digits(11, 2)} - 1) // 3
            ELSE (({_digits(11, 2)} - 1) // 3 + 2) % 4 END AS season,
       total_photons, subaqueous_photons, sea_surface_photons, sea_surface_std, bathy_photons,
       bathy_mean_depth, bathy_min_depth, bathy_max_depth, bathy_std_depth, bathy_above_sea_surface,
       bathy_below_sensor_depth, histogram, polygon, begin_time, end_time
FROM (SELECT s.*, fp.polygon, fp.begin_time, fp.end_time FROM s
      LEFT JOIN fp ON replace(substr(s.granule, 1, 36), 'ATL24', 'ATL03') || '.h5' = fp.granule) s
"""


# --- depth histogram and uncertainty by depth ---------------------------------

def depth_histogram_rows(products: DataFrame) -> DataFrame:
    """50 one-metre bins of sea-floor depth per beam, one row per bin, zero-filled.

    Bin i holds depths in [i, i + 1), the last bin [49, 50]; other depths are
    dropped.  Counts are partial-aggregated per (beam, bin) before the
    shuffle; the zero rows come from the small set of beams.
    """
    p = distinct_photons(products).withColumn("depth", P.depth().cast("double"))
    d = F.col("depth")
    binned = p.where((F.col("class_ph") == 40) & (d >= 0) & (d <= HISTOGRAM_BINS)).select(
        "granule", "beam",
        F.least(F.floor(d), F.lit(HISTOGRAM_BINS - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("granule", "beam", "bin").agg(F.count("*").alias("photons"))
    beams = p.select("granule", "beam").distinct().select(
        "granule", "beam", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return beams.join(counts, ["granule", "beam", "bin"], "left").select(
        "granule", "beam", "bin", F.coalesce("photons", F.lit(0)).cast("long").alias("photons"))


def depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sea-floor depth histogram of every product beam."""
    return depth_histogram_rows(read_table(spark, root, "products"))


DEPTH_HISTOGRAM_SQL = "WITH " + _ALL + f""",
beams AS (SELECT DISTINCT granule, beam FROM lpd),
bins AS (SELECT granule, beam, CAST(b AS INT) AS bin FROM beams, range(0, {HISTOGRAM_BINS}) t(b)),
c AS (
  SELECT granule, beam, CAST(least(floor(depth), {HISTOGRAM_BINS - 1}) AS INT) AS bin, count(*) AS n
  FROM lpd WHERE class_ph = 40 AND depth >= 0 AND depth <= {HISTOGRAM_BINS} GROUP BY ALL
)
SELECT bins.granule, bins.beam, bins.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS photons
FROM bins LEFT JOIN c USING (granule, beam, bin)
"""


def uncertainty_depth_profile(products: DataFrame) -> DataFrame:
    """Uncertainty of sea-floor photons per one-metre depth bin over the collection.

    Latest release per source; class-40 photons with a depth of at least 0 and
    a vertical uncertainty (NaN left out).
    """
    b = _bathy_latest(products, F.col("class_ph") == 40).withColumns({
        "tvu": nan_to_null("sigma_tvu").cast("double"),
        "thu": nan_to_null("sigma_thu").cast("double")})
    b = b.where((F.col("depth") >= 0) & F.col("tvu").isNotNull())
    return b.groupBy(F.floor("depth").cast("int").alias("depth_bin")).agg(
        F.count("*").alias("photons"), F.avg("tvu").alias("mean_tvu"),
        F.max("tvu").alias("max_tvu"), F.avg("thu").alias("mean_thu"))


def uncertainty_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """How vertical and horizontal uncertainty grow with sea-floor depth."""
    return uncertainty_depth_profile(read_table(spark, root, "products"))


UNCERTAINTY_BY_DEPTH_SQL = "WITH " + _LATEST + """
SELECT CAST(floor(depth) AS INT) AS depth_bin, count(*) AS photons,
       avg(CAST(sigma_tvu AS DOUBLE)) AS mean_tvu, max(CAST(sigma_tvu AS DOUBLE)) AS max_tvu,
       avg(CASE WHEN isfinite(sigma_thu) THEN CAST(sigma_thu AS DOUBLE) END) AS mean_thu
FROM lpd WHERE class_ph = 40 AND depth >= 0 AND isfinite(sigma_tvu)
GROUP BY 1
"""
