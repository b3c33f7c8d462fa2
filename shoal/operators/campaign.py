"""How far the requested granules have come, and how beams agree over shared ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.common import strip_suffix
from shoal.operators import delivery, ledger
from shoal.operators.catalog import audit_outputs, requested_names
from shoal.operators.dedupe import distinct_photons, latest_release
from shoal.sources.tables import read_table, read_tables

CELLS_PER_DEGREE = 1000


def campaign_status(spark: SparkSession, root: str) -> DataFrame:
    """The stage of every requested granule: delivered, stored, empty, its last run's
    status, listed in the catalog only, or unknown."""
    manifests, granules, submissions, results, objects, responses = read_tables(
        spark, root, "manifest_lines", "granules", "submissions", "job_results", "objects", "responses")
    requested = requested_names(manifests, validate=True).select("granule")
    stored = audit_outputs(requested.withColumn("short_name", F.lit("ATL03")), objects).select(
        "granule", strip_suffix(F.col("product"), delivery.DATA_SUFFIX).alias("stem"),
        F.col("status").alias("stored"))
    listed = granules.select("granule", F.lit(True).alias("listed")).distinct()
    runs = ledger.fold_results(submissions, results).select("granule", F.col("status").alias("run_status"))
    answered = delivery.delivered_stems(responses).withColumn("answered", F.lit(True))
    found = (stored.join(listed, "granule", "left").join(runs, "granule", "left")
             .join(answered, "stem", "left")
             .withColumns({"in_catalog": F.coalesce("listed", F.lit(False)),
                           "delivered": F.coalesce("answered", F.lit(False))}))
    stage = (F.when(F.col("delivered"), "delivered").when(F.col("stored") == "Valid", "stored")
             .when(F.col("stored") == "Empty", "empty")
             .when(F.col("run_status").isNotNull(), F.col("run_status"))
             .when(F.col("in_catalog"), "listed").otherwise("unknown"))
    return found.select("granule", "in_catalog", "run_status", "stored", "delivered", stage.alias("stage"))


CAMPAIGN_STATUS_SQL = "WITH " + ledger._LEDGER_CTE + "," + delivery._CURRENT + """,
req AS (
  SELECT DISTINCT CASE WHEN ends_with(n, '.h5') THEN n ELSE n || '.h5' END AS granule
  FROM (SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS n FROM manifest_lines
        WHERE NOT contains(line, '#') AND length(line) > 30)
  WHERE n <> ''
),
known AS (
  SELECT granule, regexp_replace(granule[1:-4], 'ATL03', 'ATL24') || '_001_01' AS stem FROM req
),
facts AS (
  SELECT k.granule, k.granule IN (SELECT granule FROM granules) AS in_catalog, l.status AS run_status,
         CASE WHEN k.stem || '.empty' IN (SELECT name FROM cur) THEN 'Empty'
              WHEN k.stem || '.h5' IN (SELECT name FROM cur WHERE size_bytes > 0) THEN 'Valid'
              ELSE 'Missing' END AS stored,
         k.stem IN (SELECT stem FROM delivered WHERE stem IS NOT NULL) AS delivered
  FROM known k LEFT JOIN ledger l ON l.granule = k.granule
)
SELECT *, CASE WHEN delivered THEN 'delivered' WHEN stored = 'Valid' THEN 'stored'
               WHEN stored = 'Empty' THEN 'empty' WHEN run_status IS NOT NULL THEN run_status
               WHEN in_catalog THEN 'listed' ELSE 'unknown' END AS stage
FROM facts
"""


def depth_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How far each beam's sea floor lies from that of all other beams in the same cells.

    A cell is about 100 m wide, so it holds a bounded number of a beam's photons,
    and one row for each beam that passed over it.
    """
    usable = (F.col("class_ph") == 40) & F.col("ortho_h").isNotNull() & ~F.isnan("ortho_h")
    photons = distinct_photons(latest_release(read_table(spark, root, "products"), usable))
    floors = photons.groupBy(
        "granule", "beam", F.floor((F.col("lat_ph") + 90) * CELLS_PER_DEGREE).alias("y"),
        F.floor((F.col("lon_ph") + 180) * CELLS_PER_DEGREE).alias("x")).agg(
        F.percentile("ortho_h", F.lit(0.5)).alias("h"))
    cell = Window.partitionBy("y", "x")
    n = F.count("*").over(cell)
    others = F.try_divide(F.sum("h").over(cell) - F.col("h"), n - 1)
    return floors.withColumn("offset", F.col("h") - others).groupBy("granule", "beam").agg(
        F.count("*").alias("cells"), F.count("offset").alias("shared_cells"),
        F.avg("offset").alias("mean_offset"),
        F.sqrt(F.avg(F.col("offset") * F.col("offset"))).alias("rms_offset"))


DEPTH_CONSISTENCY_SQL = """
WITH newest AS (SELECT granule[1:36] AS source, max(release) AS release FROM products GROUP BY 1),
p AS (
  SELECT DISTINCT ON (granule, beam, index_ph) p.*
  FROM products p JOIN newest n ON p.granule[1:36] = n.source AND p.release = n.release
  WHERE class_ph = 40 AND NOT isnan(ortho_h)
),
floors AS (
  SELECT granule, beam, floor((lat_ph + 90) * 1000) AS y, floor((lon_ph + 180) * 1000) AS x,
         median(CAST(ortho_h AS DOUBLE)) AS h
  FROM p GROUP BY ALL
),
offsets AS (
  SELECT a.granule, a.beam, a.y, a.x, any_value(a.h) - avg(b.h) AS away
  FROM floors a LEFT JOIN floors b
    ON a.y = b.y AND a.x = b.x AND (a.granule, a.beam) <> (b.granule, b.beam)
  GROUP BY ALL
)
SELECT granule, beam, count(*) AS cells, count(away) AS shared_cells, avg(away) AS mean_offset,
       sqrt(avg(away * away)) AS rms_offset
FROM offsets GROUP BY ALL
"""
