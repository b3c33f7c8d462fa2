"""Turbidity and roughness variants over a grid of window lengths and depth limits.

Every photon gets fifteen Kd estimates (five window lengths x three depth
limits, window-major) and four roughness estimates (four window lengths).
All windows are multiples of a 10 m base cell and aligned at x_atc = 0, so
every base cell lies in exactly one window of each length.  The fits run on
bin counts and surface heights reduced per window; the per-cell arrays are
then attached to photons with one join by 20 m segment, a key far finer than a
beam, so no task holds a beam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import photons as P
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_by_segment
from shoal.operators.models import ROUGHNESS_FACTOR
from shoal.session import cut_lineage
from shoal.sources.tables import read_table

BASE_CELL_M = 10
# Window lengths (m) and depth limits (m) of the Kd grid, and window lengths of
# the roughness grid.
KD_WINDOWS = (50, 100, 200, 400, 800)
KD_DEPTH_LIMITS = (10, 20, 40)
ROUGHNESS_WINDOWS = (20, 40, 80, 160)
BEAM = ["granule", "beam"]
SEGMENT = [*BEAM, "index_seg"]


def _windows(lengths: tuple[int, ...]) -> F.Column:
    """(length, window) of every grid length for a row with a ``cell`` column."""
    return F.explode(F.array(*[
        F.struct(F.lit(n).alias("length"),
                 F.floor(F.col("cell") / (n // BASE_CELL_M)).cast("long").alias("window"))
        for n in lengths]))


def kd_fits(photons: DataFrame, height: str = "ortho_h", surface: str = "surface_h") -> DataFrame:
    """Kd per (beam, length, window) for every depth limit, from unclassified
    submerged photons: ln(count) of 1 m depth bins regressed on depth."""
    d = P.depth(surface, height).cast("double")
    p = (photons.where(F.col("class_ph") == 0).withColumn("depth", d)
         .where(F.col("depth") >= 0)
         .withColumns({"cell": F.floor(F.col("x_atc") / BASE_CELL_M).cast("long"),
                       "bin": F.floor("depth").cast("long")}))
    counts = (p.select(*BEAM, "bin", _windows(KD_WINDOWS).alias("w"))
              .groupBy(*BEAM, "w.length", "w.window", "bin").agg(F.count("*").alias("n")))
    y, x = F.log(F.col("n").cast("double")), F.col("bin").cast("double")
    aggs = []
    for limit in KD_DEPTH_LIMITS:
        inside = F.col("bin") < limit
        used = F.count_if(inside)
        slope = F.regr_slope(F.when(inside, y), F.when(inside, x))
        aggs.append(F.when(used >= 3, F.greatest(F.lit(0.0), -slope / 2)).alias(f"kd_{limit}"))
    return counts.groupBy(*BEAM, "length", "window").agg(*aggs)


def roughness_fits(photons: DataFrame, height: str = "ortho_h") -> DataFrame:
    """Four times the sample spread of sea-surface heights per (beam, length, window)."""
    s = (photons.where(F.col("class_ph") == 41)
         .withColumns({"h": nan_to_null(height).cast("double"),
                       "cell": F.floor(F.col("x_atc") / BASE_CELL_M).cast("long")})
         .where(F.col("h").isNotNull()))
    return (s.select(*BEAM, "h", _windows(ROUGHNESS_WINDOWS).alias("w"))
            .groupBy(*BEAM, "w.length", "w.window")
            .agg((F.stddev_samp("h") * ROUGHNESS_FACTOR).alias("roughness")))


def cell_variants(photons: DataFrame, height: str = "ortho_h",
                  surface: str = "surface_h") -> DataFrame:
    """Per (granule, beam, cell): the 15 Kd and 4 roughness values covering it."""
    cells = photons.select(*BEAM, F.floor(F.col("x_atc") / BASE_CELL_M).cast("long")
                           .alias("cell")).distinct()
    kd = kd_fits(photons, height, surface)
    rough = roughness_fits(photons, height)
    kd_cells = (cells.select(*BEAM, "cell", _windows(KD_WINDOWS).alias("w"))
                .select(*BEAM, "cell", "w.length", "w.window")
                .join(kd, BEAM + ["length", "window"], "left")
                .groupBy(*BEAM, "cell")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "length", *[f"kd_{lim}" for lim in KD_DEPTH_LIMITS]))).alias("k")))
    kd_cells = kd_cells.select(*BEAM, "cell", F.flatten(F.transform(
        "k", lambda s: F.array(*[s[f"kd_{lim}"] for lim in KD_DEPTH_LIMITS]))).alias("kd_variants"))
    r_cells = (cells.select(*BEAM, "cell", _windows(ROUGHNESS_WINDOWS).alias("w"))
               .select(*BEAM, "cell", "w.length", "w.window")
               .join(rough, BEAM + ["length", "window"], "left")
               .groupBy(*BEAM, "cell")
               .agg(F.array_sort(F.collect_list(F.struct("length", "roughness"))).alias("r")))
    r_cells = r_cells.select(*BEAM, "cell", F.transform("r", lambda s: s["roughness"])
                             .alias("roughness_variants"))
    return kd_cells.join(r_cells, BEAM + ["cell"])


def variants(photons: DataFrame, height: str = "ortho_h", surface: str = "surface_h") -> DataFrame:
    """Photons with ``kd_variants`` (15) and ``roughness_variants`` (4) arrays.

    The values of the few cells that a 20 m segment touches come to its photons
    together, so photons dealt by segment are not moved.
    """
    cell = F.floor(F.col("x_atc") / BASE_CELL_M).cast("long")
    values = F.struct("kd_variants", "roughness_variants")
    by_segment = (photons.select(*SEGMENT, cell.alias("cell")).where("cell is not null").distinct()
                  .join(cell_variants(photons, height, surface), BEAM + ["cell"])
                  .groupBy(*SEGMENT).agg(F.map_from_entries(F.collect_list(
                      F.struct("cell", values))).alias("by_cell")))
    own = F.try_element_at("by_cell", cell)
    return photons.join(by_segment, SEGMENT, "left").withColumns({
        "kd_variants": own["kd_variants"], "roughness_variants": own["roughness_variants"]}).drop("by_cell")


def variant_grid(spark: SparkSession) -> DataFrame:
    """The parameters behind each array position: (position, window_m, depth_limit_m)."""
    kd = [("kd", i * len(KD_DEPTH_LIMITS) + j, w, lim)
          for i, w in enumerate(KD_WINDOWS) for j, lim in enumerate(KD_DEPTH_LIMITS)]
    rough = [("roughness", i, w, None) for i, w in enumerate(ROUGHNESS_WINDOWS)]
    return spark.createDataFrame(kd + rough, "estimate string, position int, window_m int, "
                                             "depth_limit_m int")


def kd_variants(spark: SparkSession, root: str) -> DataFrame:
    """Kd and roughness variants of every distinct product photon."""
    # Read four times below (cells, two fits, the join back): checkpointed once.
    p = cut_lineage(distinct_by_segment(read_table(spark, root, "products").select(
        *SEGMENT, "index_ph", "class_ph", "x_atc", "ortho_h", "surface_h")))
    return variants(p).select(*BEAM, "index_ph", "class_ph", "kd_variants", "roughness_variants")
