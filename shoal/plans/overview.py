"""Quick overviews of vertical uncertainty from stored sketches.

Each beam's uncertainties are summed up once in a quantile sketch of a few kilobytes.
A grown collection only adds the sketches of its new granules, and the sketches of any
beams can be merged, so overviews by region or release never touch photons.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import BEAM_KEY, distinct_photons, sized_broadcast
from shoal.session import path_exists, run_dir
from shoal.sources.tables import read_table

# Ranks are then off by about 0.2 % of the photons at most.
SKETCH_SIZE = 2048
SKETCHES = "granule string, beam string, release string, n long, sketch binary"


def add_sketches(products: DataFrame, store_dir: str) -> DataFrame:
    """Sketch the granules that the store lacks; returns all sketches, one per beam.

    The new granules are chosen by a join on their names, which prunes the folders of a
    product that is stored by granule.
    """
    spark, path = products.sparkSession, f"{store_dir}/sketches"
    todo = products.select("granule").distinct()
    if path_exists(spark, path):
        todo = todo.join(spark.read.schema(SKETCHES).parquet(path), "granule", "left_anti")
    new = products.join(sized_broadcast(todo), "granule", "left_semi")
    value = nan_to_null("sigma_tvu").cast("float")
    distinct_photons(new).groupBy(*BEAM_KEY).agg(
        F.first("release").alias("release"), F.count(value).alias("n"),
        F.kll_sketch_agg_float(value, SKETCH_SIZE).alias("sketch")) \
        .write.parquet(f"{path}/update={uuid.uuid4().hex}")
    # Updates at the same time may sketch a granule twice, with the same photons.
    return spark.read.schema(SKETCHES).parquet(path).dropDuplicates(BEAM_KEY)


def quantile(sketch: str, rank: float) -> Column:
    value = F.kll_sketch_get_quantile_float(sketch, F.lit(rank)).cast("double")
    return F.when(F.col("n") > 0, value)


def uncertainty_range_approx(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Approximate 1st and 99th percentiles of vertical uncertainty per product granule and
    beam; ``n`` is exact."""
    sketches = add_sketches(read_table(spark, root, "products"), store_dir or run_dir(spark, "overview"))
    return sketches.select(*BEAM_KEY, "n", quantile("sketch", 0.01).alias("p01"),
                           quantile("sketch", 0.99).alias("p99"))


def merged_ranges(sketches: DataFrame, **groups: Column) -> DataFrame:
    """Percentiles over all beams of each group, from their sketches alone."""
    merged = sketches.where("n > 0").groupBy(*[c.alias(name) for name, c in groups.items()]).agg(
        F.count("*").alias("beams"), F.sum("n").alias("n"), F.kll_merge_agg_float("sketch").alias("sketch"))
    return merged.select(*groups, "beams", "n", *[
        quantile("sketch", p / 100).alias(f"p{p:02d}") for p in (1, 50, 99)])


def regional_uncertainty(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Spread of vertical uncertainty per release and region, to compare releases at a glance."""
    sketches = add_sketches(read_table(spark, root, "products"), store_dir or run_dir(spark, "overview"))
    return merged_ranges(sketches, release=F.col("release"), region=names.region("granule"))
