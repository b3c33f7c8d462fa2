"""Find documents with exactly the same text, by ever finer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import keep, read

HEAD_CHARS = 256
# Keys that several documents share are broadcast as numbers below this, so the
# broadcast has at most as many rows, however large the corpus is.
BUCKETS = 1 << 20


def shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the text, with keep_id, group_size and kept.

    Of the documents with one text the one with the largest doc_id stays (kept);
    keep_id is its id and group_size their number.  A null text counts as an empty one.
    A row that repeats both id and text is marked like the row it repeats.  Documents
    without an id stay if no copy has one.  Columns of ``docs`` that have the new names
    are replaced.  No documents, no rows.

    Documents are told apart by length first and then by their first ``HEAD_CHARS``
    characters.  Only texts that share both with another are hashed in full.  They are
    looked up in a broadcast of bounded size, so texts are never shuffled; a chance match
    there costs one more hash and changes nothing.
    """
    carried = [F.col(f"`{c}`") for c in docs.columns
               if c not in ("text", "keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*carried).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"length": F.octet_length("text"),
                             "head": F.xxhash64(F.substring("text", 1, HEAD_CHARS))})
    bucket = F.pmod(F.xxhash64("length", "head"), F.lit(BUCKETS)).cast("int").alias("bucket")

    heads = keep(rows.select("length", "head"), "heads")
    lengths = keep(shared(heads, "length"), "lengths")
    alike = shared(heads.join(lengths, "length", "left_semi"), "length", "head")
    buckets = alike.select(bucket).distinct().withColumn("alike", F.lit(True))

    digest = F.when(F.col("alike"), F.sha2("text", 256)).alias("digest")
    rows = keep(rows.withColumn("bucket", bucket).join(F.broadcast(buckets), "bucket", "left")
                .select("doc", digest), "digests")
    groups = keep(rows.where("digest is not null").groupBy("digest").agg(
        F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"), "copies")
    stays = F.when(F.col("group_size").isNull(), F.col("doc.doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "digest", "left").select(
        "doc.*", stays.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        stays.eqNullSafe(F.col("doc.doc_id")).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and the digest of every text."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
WITH d AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
