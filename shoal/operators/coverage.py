"""What the collection has and hasn't mapped, and how the sea floor moves over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.functions import photons as P
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_photons, latest_release
from shoal.operators.enrich import mask_cells
from shoal.operators.footprint import GRANULE_FOOTPRINT_SQL, extents
from shoal.operators.summary import _LATEST
from shoal.sources.tables import read_tables

# Granules and water cells meet in blocks of so many cells each way (one degree).
BLOCK = 24
# Cells of the change map are a thousandth of a degree, some 100 m.
CHANGE_CELLS = 1000
DAYS_PER_YEAR = 365.25


def passes(granules: DataFrame, cells: DataFrame) -> DataFrame:
    """(cell_y, cell_x, granule) for every water cell inside the bounds of a granule.

    Bounds are cut into one-degree blocks, so the join is on equal blocks and a granule
    only meets the cells near it.  Extents that are bad or cross the antimeridian give none.
    """
    def block(c) -> F.Column:
        return F.floor(F.col(c) / BLOCK).cast("int")

    bounds = extents(granules).where("valid and not crosses_antimeridian").select(
        "granule", P.cell_y("minlat").alias("y0"), P.cell_y("maxlat").alias("y1"),
        P.cell_x("minlon").alias("x0"), P.cell_x("maxlon").alias("x1"))
    blocks = bounds.withColumn("by", F.explode(F.sequence(block("y0"), block("y1")))) \
        .withColumn("bx", F.explode(F.sequence(block("x0"), block("x1"))))
    cells = cells.withColumns({"by": block("cell_y"), "bx": block("cell_x")})
    return cells.join(blocks, ["by", "bx"]).where(
        F.col("cell_y").between(F.col("y0"), F.col("y1")) & F.col("cell_x").between(F.col("x0"), F.col("x1"))) \
        .select("cell_y", "cell_x", "granule")


def gaps(kd_raster: DataFrame, granules: DataFrame, products: DataFrame) -> DataFrame:
    """Passes, processed passes and sea-floor photons of every water cell, and its status."""
    cells = mask_cells(kd_raster)
    source = F.regexp_replace(F.regexp_replace("granule", r"\.h5$", ""), "ATL03", "ATL24")
    done = products.select(names.product_key("granule").alias("source")).distinct().withColumn(
        "done", F.lit(1))
    passed = passes(granules, cells).withColumn("source", source).join(done, "source", "left") \
        .groupBy("cell_y", "cell_x").agg(F.count("*").alias("passes"), F.count("done").alias("processed"))
    floor = distinct_photons(latest_release(products, F.col("class_ph") == 40)).groupBy(
        P.cell_y().alias("cell_y"), P.cell_x().alias("cell_x")).agg(F.count("*").alias("bathy_photons"))
    counts = ("passes", "processed", "bathy_photons")
    found = cells.join(passed, ["cell_y", "cell_x"], "left").join(floor, ["cell_y", "cell_x"], "left") \
        .select("cell_y", "cell_x", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    return found.withColumn("status", F.when(F.col("bathy_photons") > 0, "mapped")
                            .when(F.col("passes") > F.col("processed"), "unprocessed")
                            .when(F.col("passes") > 0, "no floor").otherwise("no pass"))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Water cells that granules passed over but that have no sea-floor depth yet, among all
    others, to choose what to process next."""
    return gaps(*read_tables(spark, root, "kd_raster", "granules", "products"))


COVERAGE_GAPS_SQL = "WITH " + _LATEST + ", fp AS (" + GRANULE_FOOTPRINT_SQL + """),
raw AS (
  SELECT granule, list_transform(regexp_split_to_array(trim(extent->>'$.polygon'), '\\s+'), lambda x: x::DOUBLE) AS v
  FROM granules WHERE granule IN (SELECT granule FROM fp WHERE valid AND NOT crosses_antimeridian)
),
box AS (
  SELECT granule, list_filter(v, lambda x, i: i % 2 = 1) AS lon, list_filter(v, lambda x, i: i % 2 = 0) AS lat,
         replace(replace(granule, '.h5', ''), 'ATL03', 'ATL24') IN (SELECT substr(granule, 1, 36) FROM products) AS done
  FROM raw
),
cells AS (SELECT DISTINCT cell_y, cell_x FROM kd_raster),
p AS (
  SELECT cell_y, cell_x, count(*) AS passes, count_if(done) AS processed FROM cells JOIN box
  ON cell_y BETWEEN floor((list_min(lat) + 90) * 24) AND floor((list_max(lat) + 90) * 24)
  AND cell_x BETWEEN floor((list_min(lon) + 180) * 24) AND floor((list_max(lon) + 180) * 24) GROUP BY ALL
),
f AS (
  SELECT floor((lat_ph + 90) * 24) AS cell_y, floor((lon_ph + 180) * 24) AS cell_x, count(*) AS n
  FROM lpd WHERE class_ph = 40 GROUP BY ALL
)
SELECT c.cell_y, c.cell_x, coalesce(passes, 0) AS passes, coalesce(processed, 0)::BIGINT AS processed,
       coalesce(n, 0) AS bathy_photons,
       CASE WHEN n > 0 THEN 'mapped' WHEN passes > processed THEN 'unprocessed' WHEN passes > 0 THEN 'no floor'
            ELSE 'no pass' END AS status
FROM cells c LEFT JOIN p USING (cell_y, cell_x) LEFT JOIN f USING (cell_y, cell_x)
"""


def floor_change(products: DataFrame) -> DataFrame:
    """Mean height and yearly change of the sea floor in every cell, over its passes.

    A pass is one granule over one cell.  Its median height counts once, however many
    photons it has, so that dense passes don't outweigh others.
    """
    def cell(c, origin) -> F.Column:
        return F.floor((F.col(c) + origin) * CHANGE_CELLS).cast("int")

    floor = distinct_photons(latest_release(products, F.col("class_ph") == 40)).select(
        names.product_key("granule").alias("source"), cell("lat_ph", 90).alias("cell_y"),
        cell("lon_ph", 180).alias("cell_x"), nan_to_null("ortho_h").cast("double").alias("h")) \
        .where("h is not null")
    passed = floor.groupBy("cell_y", "cell_x", "source").agg(F.percentile("h", 0.5).alias("h")) \
        .withColumn("date", F.to_date(F.substring("source", 7, 8), "yyyyMMdd"))
    slope = F.regr_slope("h", F.unix_date("date").cast("double")) * DAYS_PER_YEAR
    return passed.groupBy("cell_y", "cell_x").agg(
        F.count("*").alias("passes"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("h").alias("mean_height"), slope.alias("change_per_year"))


def seabed_change(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the sea-floor height where passes repeat, to find erosion and build-up."""
    return floor_change(*read_tables(spark, root, "products"))


SEABED_CHANGE_SQL = "WITH " + _LATEST + """,
p AS (
  SELECT floor((lat_ph + 90) * 1000)::INT AS cell_y, floor((lon_ph + 180) * 1000)::INT AS cell_x,
         strptime(granule[7:14], '%Y%m%d')::DATE AS date, median(ortho_h::DOUBLE) AS h
  FROM lpd WHERE class_ph = 40 AND NOT isnan(ortho_h) GROUP BY substr(granule, 1, 36), 1, 2, 3
)
SELECT cell_y, cell_x, count(*) AS passes, min(date) AS first_date, max(date) AS last_date, avg(h) AS mean_height,
       CASE WHEN min(date) < max(date) THEN regr_slope(h, date - DATE '2020-01-01') * 365.25 END AS change_per_year
FROM p GROUP BY cell_y, cell_x
"""
