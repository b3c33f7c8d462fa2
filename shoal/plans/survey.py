"""Survey raw photons along track, from a store that keeps each stretch of track together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.classify import SEGMENT_KEY, apply_rule, segment_layers
from shoal.session import run_dir
from shoal.sources.tables import photon_scan, read_table, store_by_segment


def survey(photons: DataFrame) -> DataFrame:
    """Photons of each class and the median height of sea surface and sea floor per 20 m
    segment.

    ``photons`` hold no repeats.  Everything is worked out per segment, so photons that
    are stored by segment are read where they lie and never shuffled.
    """
    classified = apply_rule(photons, segment_layers(photons))

    def median(c: int) -> F.Column:
        return F.percentile(F.when(F.col("class_ph") == c, F.col("geoid_corr_h").cast("double")), 0.5)

    def count(c: int) -> F.Column:
        return F.count_if(F.col("class_ph") == c)

    return classified.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("photons"), count(41).alias("surface_photons"), count(40).alias("floor_photons"),
        median(41).alias("surface_h"), median(40).alias("floor_h"))


def segment_survey(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """What the raw photons show along every input beam, before any product is made."""
    stored = store_by_segment(read_table(spark, root, "photons"), store_dir or run_dir(spark, "photon-store"))
    return survey(photon_scan(stored, columns=["index_seg", "geoid_corr_h"]))
