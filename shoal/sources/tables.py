"""Read the collection tables with their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the collection folder ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """Where a stream finds one table of the collection folder ``root``.

    A stream takes a plain path for a folder of files.  Written as a pattern, the path also
    finds a table that is a single file.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def photon_scan(photons: DataFrame, granules: list[str] | None = None,
                beams: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Chosen beams and columns of chosen granules of a photon table.

    The granule and beam lists become Parquet filters (pushed to the scan, and
    partition pruning when the table is partitioned by granule and beam); a
    beam a granule lacks is simply absent.  The photon key is always kept.
    """
    if granules is not None:
        photons = photons.where(F.col("granule").isin(list(granules)))
    if beams is not None:
        photons = photons.where(F.col("beam").isin(list(beams)))
    if columns:
        photons = photons.select(*dict.fromkeys(["granule", "beam", "index_ph", *columns]))
    return photons


SEGMENT = ("granule", "beam", "index_seg")


def store_by_segment(photons: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Store distinct photons bucketed by 20 m segment, and return the stored table.

    Spark knows how the table is dealt, so jobs that work by segment (classification, sea
    surface, roughness) read it without a shuffle.  Segments are many and small, so no
    bucket is much larger than others.  There should be at least as many as a session has
    shuffle partitions, the default, or Spark deals photons anew when it joins them.
    """
    buckets = buckets or int(photons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"photons_{uuid.uuid4().hex}"
    (photons.repartition(buckets, *SEGMENT).dropDuplicates([*SEGMENT, "index_ph"])
     .write.bucketBy(buckets, *SEGMENT).sortBy(*SEGMENT, "index_ph").option("path", path).saveAsTable(name))
    return photons.sparkSession.table(name)


def open_segment_store(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Open a store that an earlier session wrote with as many ``buckets``."""
    name = f"photons_{uuid.uuid4().hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PHOTONS)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(SEGMENT)}) "
              f"SORTED BY ({', '.join(SEGMENT)}, index_ph) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


# Classes read from an earlier release: unclassified, sea floor, sea surface.
PRODUCT_CLASSES = (0, 40, 41)


def product_scan(spark: SparkSession, root: str, classes=PRODUCT_CLASSES,
                 extra_columns: list[str] | None = None, release: str | None = None) -> DataFrame:
    """Product photons of the given classes (pushed to the scan) with the two
    index columns and any extra columns."""
    df = read_table(spark, root, "products").where(F.col("class_ph").isin(list(classes)))
    if release is not None:
        df = df.where(F.col("release") == release)
    keep = ["granule", "beam", "release", "index_ph", "index_seg", "class_ph", *(extra_columns or [])]
    return df.select(*dict.fromkeys(keep))
