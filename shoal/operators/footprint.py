"""Granule footprints from raw extent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.sources.tables import read_table

EXTENT_SCHEMA = T.StructType([
    T.StructField("polygon", T.StringType()),
    T.StructField("begin_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

DEFAULT_PAD = 0.01


def _parse_time(c: F.Column) -> F.Column:
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
                      F.try_to_timestamp(c))


def extents(granules: DataFrame) -> DataFrame:
    """Bounds and times of the raw extent record of every ATL03 granule.

    The record is valid when it parses with an even count of at least six
    numbers and both times.  A span wider than 180 degrees of longitude is
    flagged as crossing the antimeridian.
    """
    e = F.from_json("extent", EXTENT_SCHEMA)
    g = granules.where(F.col("short_name") == "ATL03").select(
        "granule", e.alias("e"))
    tokens = F.split(F.trim(F.col("e.polygon")), r"\s+")
    nums = F.transform(tokens, lambda t: t.try_cast("double"))
    g = g.select("granule", "e", nums.alias("nums"),
                 _parse_time(F.col("e.begin_time")).alias("b"),
                 _parse_time(F.col("e.end_time")).alias("t"))
    n = F.size("nums")
    parsed_all = F.forall("nums", lambda x: x.isNotNull())
    valid = F.coalesce(
        F.col("e.polygon").isNotNull() & parsed_all & (n >= 6) & (n % 2 == 0)
        & F.col("b").isNotNull() & F.col("t").isNotNull(), F.lit(False))
    lon = F.filter("nums", lambda x, i: i % 2 == 0)
    lat = F.filter("nums", lambda x, i: i % 2 == 1)
    wide = F.array_max(lon) - F.array_min(lon) > 180
    return g.select("granule", valid.alias("valid"), "b", "t",
                    F.when(valid, wide).otherwise(F.lit(False)).alias("crosses_antimeridian"),
                    F.array_min(lon).alias("minlon"), F.array_max(lon).alias("maxlon"),
                    F.array_min(lat).alias("minlat"), F.array_max(lat).alias("maxlat"))


def footprints(granules: DataFrame, pad: float = DEFAULT_PAD) -> DataFrame:
    """Padded bounding ring (five corners, six decimals) and time span per ATL03 granule."""
    x0, x1 = F.col("minlon") - pad, F.col("maxlon") + pad
    y0, y1 = F.col("minlat") - pad, F.col("maxlat") + pad
    ring = F.format_string("%.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f",
                           x0, y0, x1, y0, x1, y1, x0, y1, x0, y0)
    return extents(granules).select(
        "granule", F.when(F.col("valid"), ring).alias("polygon"),
        F.when(F.col("valid"), F.col("b")).alias("begin_time"),
        F.when(F.col("valid"), F.col("t")).alias("end_time"),
        "crosses_antimeridian", "valid")


def granule_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Padded bounding ring and time span of every input granule, flagging bad and
    antimeridian-crossing extents."""
    return footprints(read_table(spark, root, "granules"))


GRANULE_FOOTPRINT_SQL = """
WITH j AS (
  SELECT granule,
         CASE WHEN json_valid(extent) AND json_type(extent) = 'OBJECT' THEN extent->>'$.polygon' END AS poly,
         CASE WHEN json_valid(extent) AND json_type(extent) = 'OBJECT' THEN try_strptime(extent->>'$.begin_time', '%Y-%m-%dT%H:%M:%S.%fZ') END AS b,
         CASE WHEN json_valid(extent) AND json_type(extent) = 'OBJECT' THEN try_strptime(extent->>'$.end_time', '%Y-%m-%dT%H:%M:%S.%fZ') END AS t
  FROM granules WHERE short_name = 'ATL03'
),
n AS (SELECT *, list_transform(regexp_split_to_array(trim(poly), '\\s+'), lambda x: TRY_CAST(x AS DOUBLE)) AS nums FROM j),
v AS (
  SELECT *, coalesce(poly IS NOT NULL AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL))
         AND len(nums) >= 6 AND len(nums) % 2 = 0 AND b IS NOT NULL AND t IS NOT NULL, false) AS valid,
         list_min(list_filter(nums, lambda x, i: i % 2 = 1)) AS minlon, list_max(list_filter(nums, lambda x, i: i % 2 = 1)) AS maxlon,
         list_min(list_filter(nums, lambda x, i: i % 2 = 0)) AS minlat, list_max(list_filter(nums, lambda x, i: i % 2 = 0)) AS maxlat
  FROM n
)
SELECT granule,
       CASE WHEN valid THEN printf('%.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f %.6f',
            minlon - 0.01, minlat - 0.01, maxlon + 0.01, minlat - 0.01, maxlon + 0.01, maxlat + 0.01,
            minlon - 0.01, maxlat + 0.01, minlon - 0.01, minlat - 0.01) END AS polygon,
       CASE WHEN valid THEN b END AS begin_time, CASE WHEN valid THEN t END AS end_time,
       CASE WHEN valid THEN maxlon - minlon > 180 ELSE false END AS crosses_antimeridian, valid
FROM v
"""
