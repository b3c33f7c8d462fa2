"""Hand staged products to the archive, with checksums of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.common import base_name, strip_suffix
from shoal.operators.delivery import _CURRENT, DATA_SUFFIX, SIDECAR_SUFFIX, delivered_stems
from shoal.session import run_dir
from shoal.sources.tables import read_table


def staged_products(files: DataFrame, uri_prefix: str) -> DataFrame:
    """(stem, product, files, reason): every staged product, and why it is held back if it is.

    Checksums are computed where the files are read; the bytes are never shuffled.
    """
    name = base_name("object_key")
    is_data, is_sidecar = name.endswith(DATA_SUFFIX), name.endswith(SIDECAR_SUFFIX)
    content = F.coalesce("content", F.lit(b""))
    described = files.where(name.startswith("ATL24_") & (is_data | is_sidecar)).select(
        F.when(is_data, strip_suffix(name, DATA_SUFFIX)).otherwise(
            strip_suffix(name, SIDECAR_SUFFIX)).alias("stem"), is_data.alias("is_data"),
        F.struct("stored_at", "object_key", F.struct(
            name.alias("name"), F.when(is_data, "data").otherwise("metadata").alias("type"),
            F.concat(F.lit(uri_prefix), "object_key").alias("uri"),
            F.lit("SHA256").alias("checksum_type"), F.sha2(content, 256).alias("checksum"),
            F.octet_length(content).cast("long").alias("size")).alias("file")).alias("last"))
    both = described.groupBy("stem").agg(
        F.max(F.when(F.col("is_data"), F.col("last"))).alias("d"),
        F.max(F.when(~F.col("is_data"), F.col("last"))).alias("s"))
    reason = (F.when(F.col("d").isNull(), "no data file").when(F.col("s").isNull(), "no sidecar")
              .when(F.col("d.file.size") == 0, "empty data file")
              .when(F.col("s.file.size") == 0, "empty sidecar"))
    return both.select("stem", F.concat("stem", F.lit(DATA_SUFFIX)).alias("product"),
                       F.array("s.file", "d.file").alias("files"), reason.alias("reason"))


def archive_handover(spark: SparkSession, root: str, out_dir: str | None = None,
                     uri_prefix: str = "s3://") -> DataFrame:
    """Complete staged products not yet delivered, with name, place, size and checksum of
    their files.

    Writes a JSON notice for each under ``notices``, and the products held back
    with the reason under ``held_back``.
    """
    out_dir = out_dir or run_dir(spark, "handover")
    files = read_table(spark, root, "staged_files")
    waiting = staged_products(files, uri_prefix).join(
        delivered_stems(read_table(spark, root, "responses")), "stem", "left_anti")
    waiting.write.mode("overwrite").parquet(f"{out_dir}/products")
    waiting = spark.read.parquet(f"{out_dir}/products")
    ready = waiting.where("reason is null").drop("reason")
    ready.select(F.to_json(F.struct("product", "files"))).write.mode("overwrite") \
        .text(f"{out_dir}/notices")
    waiting.where("reason is not null").select("stem", "reason").write.mode("overwrite") \
        .parquet(f"{out_dir}/held_back")
    return ready


ARCHIVE_HANDOVER_SQL = "WITH " + _CURRENT + """,
f AS (
  SELECT DISTINCT ON (name) * FROM (
    SELECT regexp_extract(object_key, '[^/]*$') AS name, object_key, stored_at,
           coalesce(content, ''::BLOB) AS content FROM staged_files)
  WHERE starts_with(name, 'ATL24_') ORDER BY stored_at DESC, object_key DESC
),
g AS (
  SELECT name, {'name': name, 'type': CASE WHEN ends_with(name, '.h5') THEN 'data' ELSE 'metadata' END,
                'uri': 's3://' || object_key, 'checksum_type': 'SHA256', 'checksum': sha256(content),
                'size': octet_length(content)} AS file
  FROM f WHERE octet_length(content) > 0
)
SELECT d.name[1:-4] AS stem, d.name AS product, [s.file, d.file] AS files
FROM g d JOIN g s ON ends_with(d.name, '.h5') AND s.name = d.name[1:-4] || '.iso.xml'
WHERE d.name[1:-4] NOT IN (SELECT stem FROM delivered WHERE stem IS NOT NULL)
"""
