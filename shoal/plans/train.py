"""Train the photon classifier on hand-labelled beams, and measure it on unseen ones.

Beams are dealt into folds.  The photons of a fold are scored by a forest trained
on the other folds, so the scores show what to expect on new beams.  The final
model learns from all beams and is saved; load it with
``pyspark.ml.PipelineModel.load`` and apply it with ``operators.learned.predict``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.operators.classify import agreement
from shoal.operators.learned import fit_forest, model_features, score
from shoal.session import cut_lineage, run_dir
from shoal.sources.tables import read_table

SEGMENT_M = 20.0
FOLDS = 3


def labelled_features(photons: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Distinct labelled photons with model features and the ``fold`` of their beam."""
    keyed = photons.dropDuplicates(["photon_id"]).withColumns({
        "index_ph": F.col("photon_id"), "index_seg": F.floor(F.col("x_atc") / SEGMENT_M)})
    # One row per hand-labelled beam; dealing them in turn fills every fold.
    turn = F.row_number().over(Window.orderBy(F.xxhash64("granule", "beam"), "granule", "beam"))
    beams = photons.select("granule", "beam").distinct().withColumn(
        "fold", (turn % folds).cast("int"))
    return model_features(keyed).join(beams, ["granule", "beam"])


def save_model(rows: DataFrame, path: str) -> str:
    """Fit the classifier on all labelled features and save it."""
    fit_forest(rows).write().overwrite().save(path)
    return path


def train_and_score(photons: DataFrame, out_dir: str, folds: int = FOLDS) -> dict:
    """Write the final model, the scored photons and each fold's agreement and recall."""
    rows = cut_lineage(labelled_features(photons, folds))
    paths = {name: f"{out_dir}/{name}" for name in ("model", "scored", "folds")}
    for fold in range(folds):
        # The first fold replaces what an earlier run has left.
        mode = "append" if fold else "overwrite"
        model = fit_forest(rows.where(F.col("fold") != fold))
        score(model, rows.where(F.col("fold") == fold)).select(
            "photon_id", "granule", "beam", "fold", "label_class", "class_ph", "confidence") \
            .write.mode(mode).parquet(paths["scored"])
        scored = photons.sparkSession.read.parquet(paths["scored"]).where(F.col("fold") == fold)
        agreement(scored).withColumn("fold", F.lit(fold)).write.mode(mode).parquet(paths["folds"])
    save_model(rows, paths["model"])
    return paths


def train_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every hand-labelled photon with the class and sea-floor probability that a model
    gives it which never saw its beam."""
    photons = read_table(spark, root, "labelled_photons")
    paths = train_and_score(photons, out_dir or run_dir(spark, "classifier"))
    return spark.read.parquet(paths["scored"])
