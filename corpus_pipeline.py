"""From raw documents to a training mix: filter, de-duplicate, decontaminate,
sanitise, mix.  Every stage is written and read back before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import free_name, keep, read
from shoal.llm.decontaminate import halves, leaked_items
from shoal.llm.mixture import mix
from shoal.llm.near_duplicates import without_near_duplicates
from shoal.llm.quality import BOUNDARY, quality_score
from shoal.llm.sanitise import sanitise


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    return docs.where(quality_score(docs, read(spark, sf_dir, "labels")) >= BOUNDARY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word runs."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = halves(read(spark, sf_dir, "benchmark"))
    return docs.where(F.size(leaked_items(docs, items)) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced."""
    clean = sanitise(docs)
    text = F.when(F.col("text").isNotNull(), F.col("clean.text"))
    return clean.withColumns({"text": text, "n_chars": F.length(text).cast("long")}) \
        .select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for every time that it takes a document, with the
    number of words ``taken`` that time.  Documents it leaves out go."""
    mix_of = mix(docs).where("taken > 0")
    before = free_name(mix_of, "before")
    times = F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.col("size")))
    return (mix_of.withColumn(before, times)
            .withColumn("taken", F.least("size", F.col("taken") - F.col(before))).drop(before))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
