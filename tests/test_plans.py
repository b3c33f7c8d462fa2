"""End-to-end jobs: summaries, release 002, product writers and photon ingest."""

import hashlib
import json
import os
import struct
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoal.operators.summary import SUMMARIZE_COLLECTION_SQL
from shoal.plans import ingest, reprocess, summarize
from shoal.sources.tables import read_table
from tests.conftest import assert_same, duck

KEY = ["granule", "beam", "index_ph"]


def fresh() -> str:
    return tempfile.mkdtemp(prefix="shoal-test-")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_oracle_and_rerun_adds_nothing(spark, roots, scale):
    root, out = roots[scale], fresh()
    first = summarize.summarize_collection(spark, root, out)
    assert_same(first, SUMMARIZE_COLLECTION_SQL, root, ["granule", "beam"], rel=1e-9, abs_=1e-9)
    n_log = spark.read.parquet(f"{out}/summary").count()
    again = summarize.summarize_collection(spark, root, out)
    assert spark.read.parquet(f"{out}/summary").count() == n_log
    assert again.count() == first.count()


def test_summary_skips_summarised_granules(spark, roots):
    root, out = roots["sf0.01"], fresh()
    products = read_table(spark, root, "products")
    granules = read_table(spark, root, "granules")
    names = sorted(r.granule for r in products.select("granule").distinct().collect())
    summarize.summarize_increment(products.where(F.col("granule") == names[0]), granules, out)
    summarize.summarize_increment(products, granules, out)
    log = spark.read.parquet(f"{out}/summary")
    runs = log.groupBy("granule").agg(F.countDistinct("run_id").alias("runs")).collect()
    assert all(r.runs == 1 for r in runs)
    assert {r.granule for r in runs} == set(names)


def test_reprocess_skips_written_granules(spark, roots):
    root, out = roots["sf0.01"], fresh()
    products = read_table(spark, root, "products")
    reprocess.reprocess(products, out)
    before = {f for _, _, fs in os.walk(f"{out}/photons") for f in fs if f.endswith(".parquet")}
    reprocess.reprocess(products, out)
    after = {f for _, _, fs in os.walk(f"{out}/photons") for f in fs if f.endswith(".parquet")}
    assert before == after
    assert reprocess.read_release(spark, f"{out}/photons").count() == \
        reprocess.reprocess_release(spark, root, fresh()).count()


def test_only_committed_geoparquet_files_are_listed(tmp_path):
    from shoal.sources.geoparquet import GeoParquetWriter
    # Made-up photons of two granules; the first task runs twice, and one attempt is never committed.
    rows = pa.RecordBatch.from_pydict({"granule": ["a.h5"] * 2 + ["b.h5"], "lon_ph": [1.0, 2.0, 3.0],
                                       "lat_ph": [4.0, 6.0, 5.0]})
    writer = GeoParquetWriter(str(tmp_path))
    first, _, lost = (writer.write(iter([rows[:1], rows[1:]])) for _ in range(3))
    writer.commit([first, None])
    writer.abort([lost])
    listed = pq.read_table(tmp_path / "_files").to_pylist()
    assert [(f["granule"], f["photons"], f["path"]) for f in listed] == [
        ("a.h5", 2, f"{tmp_path}/a.parquet"), ("b.h5", 1, f"{tmp_path}/b.parquet")]
    for f in listed:
        with open(f["path"], "rb") as file:
            assert hashlib.sha256(file.read()).hexdigest() == f["checksum"]
    assert sorted(p.name for p in tmp_path.glob("*.parquet")) == ["a.parquet", "b.parquet"]


def test_geoparquet_refuses_empty(spark, roots):
    from shoal.sources.geoparquet import geoparquet_sink
    empty = read_table(spark, roots["sf0.01"], "products").where("false")
    with pytest.raises(ValueError):
        geoparquet_sink(empty, fresh())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_clean_and_quarantine_cover_every_photon(spark, roots, scale):
    root, out = roots[scale], fresh()
    clean = ingest.ingest_photons(spark, root, out)
    assert_same(clean, ingest.INGEST_PHOTONS_SQL, root, KEY)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct = duck(root).execute(
        "SELECT count(*) FROM (SELECT DISTINCT granule, beam, index_ph FROM photons)").fetchone()[0]
    n_clean = clean.count()
    assert n_clean + quarantine.count() == distinct
    assert quarantine.where("reason IS NULL").count() == 0
    again = ingest.ingest_photons(spark, root, out)
    assert again.count() == n_clean


def test_summary_csv_rows(spark, roots):
    root, out = roots["sf0.01"], fresh()
    summarize.summarize_increment(read_table(spark, root, "products"),
                                  read_table(spark, root, "granules"), out, csv_dir=f"{out}/csv")
    rows = spark.read.option("header", True).csv(f"{out}/csv").collect()
    assert len(rows) == spark.read.parquet(f"{out}/summary").count()
    r = rows[0]
    assert len(r.histogram.split(" ")) == 50
    if r.bathy_mean_depth is not None:
        assert len(r.bathy_mean_depth.split(".")[1]) == 3


def test_errors_are_summarised_again_only_when_asked(spark, roots):
    root, out = roots["sf0.01"], fresh()
    products = read_table(spark, root, "products")
    granules = read_table(spark, root, "granules")
    summarize.summarize_increment(products, granules, out)
    g = products.select("granule").orderBy("granule").first().granule
    # A made-up summary row for the test: its region couldn't be read.
    spark.read.parquet(f"{out}/summary").where(F.col("granule") == g).limit(1).withColumns(
        {"region": F.lit(None).cast("int"), "beam": F.lit("made up")}) \
        .write.mode("append").parquet(f"{out}/summary")
    summarize.summarize_increment(products, granules, out)
    log = spark.read.parquet(f"{out}/summary")
    assert log.select("run_id").distinct().count() == 1
    summarize.summarize_increment(products, granules, out, reprocess_errors=True)
    log = spark.read.parquet(f"{out}/summary")
    runs = {r.granule: r.n for r in log.groupBy("granule").agg(
        F.countDistinct("run_id").alias("n")).collect()}
    assert runs[g] == 2 and all(n == 1 for k, n in runs.items() if k != g)
    current = summarize.current_summary(spark.read.parquet(f"{out}/summary"))
    assert current.count() == spark.read.parquet(f"{out}/summary").where(
        f"granule <> '{g}'").select("granule", "beam").distinct().count() + \
        current.where(f"granule = '{g}'").count()
