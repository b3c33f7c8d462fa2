"""Turbidity experiment: photon-derived Kd and roughness variants beside the
raster turbidity and the atmospheric wind, for every photon in the water mask.

Chain: pair each photon granule with its atmosphere granule -> water mask ->
classification -> sea surface -> Kd and roughness variants -> raster Kd at the
photon's 8-day period -> backward as-of wind sample.  Granules without an
atmosphere partner keep their photons with null wind, and are listed by
``unpaired_granules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import photons as P
from shoal.functions.common import nan_to_null
from shoal.operators import classify as C
from shoal.operators.catalog import pair_atmosphere_granules
from shoal.operators.enrich import DEFAULT_TOLERANCE_NS, apply_mask, asof_wind, mask_cells, \
    sample_raster
from shoal.operators.models import segment_surface, surface_by_segment
from shoal.operators.variants import variants
from shoal.session import cut_lineage
from shoal.sources.tables import read_table

SEGMENT_KEY = ["granule", "beam", "index_seg"]
EXPERIMENT_COLUMNS = [
    "granule", "beam", "index_ph", "atl09_granule", "class_ph", "confidence", "surface_h",
    "kd_variants", "roughness_variants", "viirs_kd", "met_u10m", "met_v10m", "wind_speed",
]


def experiment(photons: DataFrame, granules: DataFrame, wind_series: DataFrame,
               kd_raster: DataFrame, tolerance_ns: int = DEFAULT_TOLERANCE_NS,
               rule: C.DensityRule = C.DEFAULT_RULE) -> DataFrame:
    """One row per distinct photon inside the water mask with a usable height."""
    usable = photons.where(nan_to_null("geoid_corr_h").isNotNull())
    masked = apply_mask(usable, mask_cells(kd_raster)).drop("cell_y", "cell_x") \
        .repartition(*SEGMENT_KEY).dropDuplicates(SEGMENT_KEY + ["index_ph"])
    # Checkpointed once, hash-partitioned by segment: the surface, the variants
    # and the joins below all read it without recomputing the classification.
    labelled = cut_lineage(C.apply_rule(masked, C.segment_layers(masked, rule), rule))
    medians = segment_surface(labelled, height="geoid_corr_h", dedupe=False)
    surface = cut_lineage(surface_by_segment(labelled.select(*SEGMENT_KEY).distinct(), medians))
    surfaced = labelled.join(surface, SEGMENT_KEY, "left").withColumn("ortho_h",
                                                                      F.col("geoid_corr_h"))
    with_variants = variants(surfaced)
    with_raster = sample_raster(with_variants, kd_raster, P.utc_date_of_ns())
    pairs = pair_atmosphere_granules(granules)
    with_wind = asof_wind(with_raster, pairs, wind_series, tolerance_ns)
    speed = F.sqrt(F.col("met_u10m").cast("double") ** 2 + F.col("met_v10m").cast("double") ** 2)
    return with_wind.withColumn("wind_speed", speed).select(*EXPERIMENT_COLUMNS)


def unpaired_granules(granules: DataFrame) -> DataFrame:
    """Photon granules skipped from the wind comparison: no atmosphere partner."""
    return pair_atmosphere_granules(granules).where(~F.col("paired")).select("granule", "cycle", "rgt")


def kd_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Turbidity experiment over every masked photon: Kd and roughness variants beside raster
    Kd and wind."""
    return experiment(*[read_table(spark, root, name) for name in
                        ("photons", "granules", "wind_series", "kd_raster")])
