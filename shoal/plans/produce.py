"""Produce a release for the whole catalog with the trained classifier.

The classifier learns from hand-labelled beams and is saved; production loads it, so a
later run can use the same model again.  Each granule's photons are classified on their
own, so its product doesn't depend on what else is in the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.dedupe import PHOTON_KEY, distinct_photons
from shoal.plans.generate import generate, read_product
from shoal.plans.train import labelled_features, save_model
from shoal.session import run_dir
from shoal.sources.tables import read_table


def granule_report(catalog: DataFrame, product: DataFrame, labelled: DataFrame,
                   version: str = "_003_01") -> DataFrame:
    """A row per input granule of the ``catalog``: what its product holds, and how often
    its classes agree with other hand labels."""
    truth = distinct_photons(labelled.where("label_class is not null").select(*PHOTON_KEY, "label_class"))
    counts = {"unclassified": 0, "bathymetry": 40, "sea_surface": 41}
    per = product.groupBy("granule").agg(
        F.count_distinct("beam").cast("int").alias("beams"), F.count("*").alias("photons"),
        *[F.count_if(F.col("class_ph") == c).alias(name) for name, c in counts.items()])
    agreed = product.select(*PHOTON_KEY, "class_ph").join(truth, PHOTON_KEY).groupBy("granule").agg(
        F.count("*").alias("labelled"), F.count_if(F.col("class_ph") == F.col("label_class")).alias("agreeing"))
    name = F.regexp_replace(F.regexp_replace("granule", "^(.*?)ATL03", "$1ATL24"), r"\.h5$", f"{version}.h5")
    return (catalog.where("short_name = 'ATL03'").select("granule").join(per, "granule", "left")
            .join(agreed, "granule", "left").select(
                "granule", name.alias("product"),
                F.when(F.col("photons") > 0, "output").otherwise("empty").alias("status"),
                *[F.coalesce(c, F.lit(0)).alias(c)
                  for c in ("beams", "photons", *counts, "labelled", "agreeing")]))


def produce_release(spark: SparkSession, root: str, out_dir: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Train the classifier (or take the one saved at ``model_path``), produce release 3
    with it, and report per granule."""
    out_dir = out_dir or run_dir(spark, "produced")
    model_path = model_path or save_model(
        labelled_features(read_table(spark, root, "labelled_photons")), f"{out_dir}/model")
    paths = generate(spark, root, out_dir, model_path)
    granule_report(read_table(spark, root, "granules"), read_product(spark, paths["photons"]),
                   read_table(spark, root, "photons")).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
