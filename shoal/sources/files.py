"""Stored files: checksums and metadata sidecars."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.common import base_name, strip_suffix
from shoal.operators.dedupe import sized_broadcast
from shoal.session import local_path, run_dir, ship_package
from shoal.sources.tables import read_table

DATA_SUFFIX, SIDECAR_SUFFIX = ".h5", ".iso.xml"
OLD_SIDECAR = "_001_01.iso.xml"

CHECKSUM_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
])


def list_files(spark: SparkSession, directory: str, glob: str = "*") -> DataFrame:
    """Paths and sizes under ``directory`` (recursive); file contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(directory)
            .select("path", F.col("length").alias("size_bytes")))


def _hash_files(batches):
    for batch in batches:
        paths = batch.column(0).to_pylist()
        sizes, digests = [], []
        for p in paths:
            fs, rel = pafs.FileSystem.from_uri(p) if "://" in p else \
                (pafs.LocalFileSystem(), local_path(p))
            h, size = hashlib.sha256(), 0
            with fs.open_input_stream(rel) as f:
                while True:
                    block = f.read(8 << 20)
                    if not block:
                        break
                    size += len(block)
                    h.update(block)
            sizes.append(size)
            digests.append(h.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.string())], schema=pa.schema([
                ("path", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string())]))


def checksums(files: DataFrame) -> DataFrame:
    """SHA-256 and size of each listed file, hashed in 8 MB chunks inside tasks.

    Files are spread over tasks by path; no file is ever loaded whole.
    """
    ship_package(files.sparkSession)
    return files.select("path").repartition("path").mapInArrow(_hash_files, CHECKSUM_SCHEMA)


def read_sidecars(spark: SparkSession, directory: str) -> DataFrame:
    """Metadata sidecars (``*.iso.xml``) anywhere under ``directory`` as (path, name, text)."""
    docs = spark.read.text(directory, wholetext=True, recursiveFileLookup=True,
                           pathGlobFilter="*.iso.xml")
    return docs.select(F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_name").alias("name"), F.col("value").alias("text"))


def rewrite_sidecars(docs: DataFrame, stored: DataFrame, release: str = "002",
                     version: str = "01") -> DataFrame:
    """Release 001 sidecars (name, text) with their ``new_name`` in the next release, and
    the names of the data file and the release replaced in their text.

    Sidecars whose new name is among the ``stored`` names are left out.  Other columns
    of ``docs`` stay.
    """
    stem = strip_suffix(F.col("name"), OLD_SIDECAR)
    new_stem = F.concat(stem, F.lit(f"_{release}_{version}"))
    text = F.replace(F.col("text"), F.concat(stem, F.lit("_001_01.h5")),
                     F.concat(new_stem, F.lit(".h5")))
    text = F.replace(text, F.lit("<gco:CharacterString>001</gco:CharacterString>"),
                     F.lit(f"<gco:CharacterString>{release}</gco:CharacterString>"))
    return (docs.where(F.col("name").endswith(OLD_SIDECAR))
            .withColumns({"new_name": F.concat(new_stem, F.lit(SIDECAR_SUFFIX)), "text": text})
            .join(stored.select(F.col("name").alias("new_name")), "new_name", "left_anti"))


def write_sidecars(rewritten: DataFrame, directory: str) -> DataFrame:
    """Write each rewritten sidecar to ``directory/new_name``; returns the names written."""
    schema = T.StructType([T.StructField("new_name", T.StringType()),
                           T.StructField("size_bytes", T.LongType())])

    def write(batches):
        for batch in batches:
            names = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            sizes = []
            for n, t in zip(names, texts):
                fs, root = pafs.FileSystem.from_uri(directory) if "://" in directory else \
                    (pafs.LocalFileSystem(), local_path(directory))
                fs.create_dir(root, recursive=True)
                data = t.encode("utf-8")
                with fs.open_output_stream(f"{root}/{n}") as f:
                    f.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()),
                                              pa.array(sizes, pa.int64())],
                                             schema=pa.schema([("new_name", pa.string()),
                                                               ("size_bytes", pa.int64())]))
    ship_package(rewritten.sparkSession)
    return rewritten.select("new_name", "text").mapInArrow(write, schema)


def file_checksum(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 digest and size of every staged product file and sidecar.

    Files are hashed where they are read; no content is moved.
    """
    name, content = base_name("object_key"), F.coalesce("content", F.lit(b""))
    return read_table(spark, root, "staged_files").where(
        name.startswith("ATL24_") & (name.endswith(DATA_SUFFIX) | name.endswith(SIDECAR_SUFFIX))).select(
        "object_key", F.octet_length(content).cast("long").alias("size"),
        F.sha2(content, 256).alias("checksum"))


FILE_CHECKSUM_SQL = """
SELECT object_key, octet_length(coalesce(content, ''::BLOB)) AS size,
       sha256(coalesce(content, ''::BLOB)) AS checksum
FROM staged_files WHERE regexp_matches(object_key, '(^|/)ATL24_[^/]*(\\.h5|\\.iso\\.xml)$')
"""


def iso_xml_rewrite(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Staged release 001 sidecars, renamed and rewritten for release 002.

    Of copies in several folders the one staged last counts.  Each text is written
    under its new name in ``files`` of ``out_dir``.  Sidecars that are not UTF-8 are
    listed under ``not_utf8`` instead; those that have a release 002 version already are
    left out.  Copies are chosen by key, so only the chosen contents are read on.
    """
    out_dir = out_dir or run_dir(spark, "sidecars")
    files = read_table(spark, root, "staged_files").withColumn("name", base_name("object_key"))
    old = files.where(F.col("name").startswith("ATL24_") & F.col("name").endswith(OLD_SIDECAR))
    last = old.groupBy("name").agg(F.max(F.struct("stored_at", "object_key")).alias("last"))
    content = F.coalesce("content", F.lit(b"")).cast("string")
    docs = old.join(sized_broadcast(last.select(F.col("last.object_key"))), "object_key", "left_semi") \
        .select("name", F.col("object_key").alias("source_key"), content.alias("text"))
    rewritten = rewrite_sidecars(docs, files)
    readable = F.is_valid_utf8("text")
    rewritten.where(~readable).select("source_key").write.mode("overwrite").parquet(f"{out_dir}/not_utf8")
    rewritten.where(readable).select("new_name", "source_key", "text") \
        .write.mode("overwrite").parquet(f"{out_dir}/rewritten")
    rewritten = spark.read.parquet(f"{out_dir}/rewritten")
    write_sidecars(rewritten, f"{out_dir}/files").write.mode("overwrite").parquet(f"{out_dir}/written")
    return rewritten.withColumnRenamed("new_name", "name")


ISO_XML_REWRITE_SQL = """
WITH f AS (SELECT *, regexp_extract(object_key, '[^/]*$') AS base FROM staged_files),
old AS (
  SELECT DISTINCT ON (base) base[1:-16] AS stem, object_key, TRY(decode(coalesce(content, ''::BLOB))) AS text
  FROM f WHERE starts_with(base, 'ATL24_') AND ends_with(base, '_001_01.iso.xml')
  ORDER BY stored_at DESC, object_key DESC
)
SELECT stem || '_002_01.iso.xml' AS name, object_key AS source_key,
       replace(replace(text, stem || '_001_01.h5', stem || '_002_01.h5'),
               '<gco:CharacterString>001</gco:CharacterString>',
               '<gco:CharacterString>002</gco:CharacterString>') AS text
FROM old WHERE text IS NOT NULL AND stem || '_002_01.iso.xml' NOT IN (SELECT base FROM f)
"""
