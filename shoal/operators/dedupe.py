"""Repeated rows, release selection and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.names import product_key
from shoal.session import cut_lineage

PHOTON_KEY = ["granule", "beam", "index_ph"]
BEAM_KEY = ["granule", "beam"]

# Dimension tables up to this size are broadcast; larger ones shuffle.
BROADCAST_BYTES = 64 * 1024 * 1024


def distinct_photons(df: DataFrame) -> DataFrame:
    """One row per photon key.

    Rows equal in (granule, beam, index_ph) are copies, so any of them may be
    kept, and a filter on other columns may run before this (and reach the
    scan) without changing the result.  The shuffle is on the full photon key: high cardinality, no hot
    partition even when one granule holds much of the data.
    """
    return df.dropDuplicates(PHOTON_KEY)


def distinct_by_segment(df: DataFrame) -> DataFrame:
    """One row per photon key, hash-partitioned by 20 m segment.

    Copies share their segment, so removing repeats within segments gives the
    same rows as ``distinct_photons``; the segment partitioning then serves
    the segment aggregations and joins that follow without another shuffle.
    A segment spans 20 m of track, so no partition key is hot.
    """
    segment = ["granule", "beam", "index_seg"]
    return df.repartition(*segment).dropDuplicates(segment + ["index_ph"])


def latest_release(products: DataFrame, rows: Column | None = None) -> DataFrame:
    """Product rows of the highest release of each source granule.

    The release per source is found on the small (granule, release) set of
    all rows and applied with a semi join, so photons themselves are never
    grouped by source.  ``rows`` optionally keeps only some photon rows; it is
    applied before the join so the Parquet scan can skip the others.
    """
    releases = (products.select("granule", "release").distinct()
                .withColumn("source", product_key("granule")))
    newest = F.max("release").over(Window.partitionBy("source"))
    keep = releases.withColumn("_newest", newest) \
        .where(F.col("release") == F.col("_newest")).select("granule")
    kept = products if rows is None else products.where(rows)
    return kept.join(sized_broadcast(keep), "granule", "left_semi")


def sized_broadcast(df: DataFrame, byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when its measured size is small; otherwise leave it to shuffle.

    Use on dimension tables (catalog, cube, mask cells, per-beam tables).  The
    side is checkpointed, so it is computed once and nothing stays cached for
    later queries.  Its size is that of its rows as JSON text, which is more
    than they take in memory.
    """
    df = cut_lineage(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= byte_limit else df
