"""Delivery notices from the product store listing, as a stream.

The listing streams into one row per product that a batch lists: the stored data
file, the stored sidecar and when each was first listed.  A run adds what is new to
the open products, those that the archive has not taken yet, so files that arrive in
different batches or runs still pair.  Products leave as soon as their delivery is
confirmed; neither the stream nor a run reads or keeps what is behind them.

Notices then go out for the complete products that rank within the limit by
(completed_at, stem), if they have had none.  Every run writes its open products,
notices, ledger rows and, last, its tally under its number.  A run that stopped
before the tally is done again in place, so nothing is sent twice; only sent notices
enter the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoal import schemas
from shoal.functions.common import base_name, strip_suffix
from shoal.operators.delivery import DATA_SUFFIX, SIDECAR_SUFFIX, delivered_stems, notice_json, \
    notices
from shoal.session import path_exists, run_dir
from shoal.sources.tables import read_table, stream_path


def listed_products(listing: DataFrame) -> DataFrame:
    """Per product stem its data file and sidecar, either of which may be missing still.

    Of a file stored in several folders the greatest key counts, with the size
    of its latest listing.
    """
    name = base_name("object_key")
    latest = F.struct("object_key", "listed_at", "last_modified", "size_bytes")
    is_data, is_sidecar = name.endswith(DATA_SUFFIX), name.endswith(SIDECAR_SUFFIX)
    stem = F.when(is_data, strip_suffix(name, DATA_SUFFIX)).otherwise(
        strip_suffix(name, SIDECAR_SUFFIX))
    return listing.where(is_data | is_sidecar).groupBy(stem.alias("stem")).agg(
        F.max(F.when(is_data, latest)).alias("d"), F.max(F.when(is_sidecar, latest)).alias("s"),
        F.min(F.when(is_data, F.col("listed_at"))).alias("d_first"),
        F.min(F.when(is_sidecar, F.col("listed_at"))).alias("s_first"))


def complete_pairs(products: DataFrame) -> DataFrame:
    """Products that have both files.  ``completed_at`` is when both had first been
    listed; listing them again doesn't move it."""
    return products.where("d is not null and s is not null").select(
        "stem", F.col("d.object_key").alias("data_key"), F.col("s.object_key").alias("sidecar_key"),
        F.concat("stem", F.lit(DATA_SUFFIX)).alias("data_name"),
        F.concat("stem", F.lit(SIDECAR_SUFFIX)).alias("sidecar_name"),
        F.col("d.size_bytes").alias("data_size"), F.col("s.size_bytes").alias("sidecar_size"),
        F.greatest("d_first", "s_first").alias("completed_at"), "sent")


def last_run(spark: SparkSession, state_dir: str) -> Row | None:
    """The tally of the last run that ended."""
    if not path_exists(spark, f"{state_dir}/tally"):
        return None
    return spark.read.parquet(f"{state_dir}/tally").orderBy(F.desc("run")).first()


def open_products(spark: SparkSession, state_dir: str, run: int) -> DataFrame:
    """The open products as a run left them, and whether each has been sent a notice."""
    sent = spark.read.parquet(f"{state_dir}/ledger/run={run}").select("stem", F.lit(True).alias("now"))
    return spark.read.parquet(f"{state_dir}/open/run={run}").join(sent, "stem", "left") \
        .withColumn("sent", F.col("sent") | F.col("now").isNotNull()).drop("now")


def update_open(spark: SparkSession, state_dir: str, responses: DataFrame, last: Row | None,
                run: int) -> tuple[DataFrame, int]:
    """Write the open products of a run: those of the last run and the batches listed
    since, without the delivered ones.  Returns them and the last batch they include."""
    batches = spark.read.parquet(f"{state_dir}/listed")
    upto = batches.agg(F.max("batch_id")).first()[0]
    # The batch number is the folder, so batches of earlier runs aren't read.
    products = batches.where(F.col("batch_id") > (last["batch_id"] if last else -1)) \
        .drop("batch_id").withColumn("sent", F.lit(False))
    if last:
        products = products.unionByName(open_products(spark, state_dir, last["run"]))
    merged = products.groupBy("stem").agg(
        F.max("d").alias("d"), F.max("s").alias("s"), F.min("d_first").alias("d_first"),
        F.min("s_first").alias("s_first"), F.max("sent").alias("sent"))
    path = f"{state_dir}/open/run={run}"
    merged.join(delivered_stems(responses), "stem", "left_anti").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), last["batch_id"] if upto is None else upto


def send_notices(spark: SparkSession, responses: DataFrame, state_dir: str, limit: int,
                 collection: str = "ATL24", version: str = "001") -> None:
    """Write the notices that are due to the outbox, the ledger and the tally."""
    last = last_run(spark, state_dir)
    run = last["run"] + 1 if last else 0
    products, batch_id = update_open(spark, state_dir, responses, last, run)
    # The delivery limit is the feature here.
    due = complete_pairs(products).orderBy("completed_at", "stem").limit(limit) \
        .where(~F.col("sent")).drop("sent")
    notes = notices(due, collection, version)
    notes = notes.withColumn("notice", notice_json(notes))
    ok = F.col("notice").isNotNull() & F.col("identifier").isNotNull()
    notes.where(ok).write.mode("overwrite").parquet(f"{state_dir}/outbox/run={run}")
    sent = spark.read.parquet(f"{state_dir}/outbox/run={run}")
    sent.select("stem", "identifier", F.col("submission_time").alias("completed_at")) \
        .write.mode("overwrite").parquet(f"{state_dir}/ledger/run={run}")
    spark.createDataFrame([(sent.count(), notes.where(~ok).count(), batch_id)],
                          "sent_count long, failed_count long, batch_id long") \
        .write.mode("overwrite").parquet(f"{state_dir}/tally/run={run}")


def run_delivery_stream(spark: SparkSession, source_dir: str, responses: DataFrame,
                        state_dir: str, limit: int = 0, glob: str = "*.parquet",
                        files_per_batch: int | None = None) -> dict:
    """Read every listing file available now in ``source_dir``, send what is due and stop."""
    reader = spark.readStream.schema(schemas.OBJECTS).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def store(listing: DataFrame, batch_id: int) -> None:
        listed_products(listing).write.mode("overwrite") \
            .parquet(f"{state_dir}/listed/batch_id={batch_id}")

    query = (reader.parquet(source_dir).writeStream.foreachBatch(store)
             .option("checkpointLocation", f"{state_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    send_notices(spark, responses, state_dir, limit)
    return {name: f"{state_dir}/{name}" for name in ("open", "outbox", "ledger", "tally")}


def delivery_result(spark: SparkSession, state_dir: str, responses: DataFrame) -> DataFrame:
    """Every complete product that isn't delivered, with whether its notice was sent."""
    products = open_products(spark, state_dir, last_run(spark, state_dir)["run"])
    return complete_pairs(products).join(delivered_stems(responses), "stem", "left_anti").select(
        "stem", "completed_at", "data_size", "sidecar_size", "sent")


def delivery_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                    limit: int = 0) -> DataFrame:
    """Stream the objects listing of ``root``; a dry run by default (limit 0)."""
    state_dir = state_dir or run_dir(spark, "delivery")
    responses = read_table(spark, root, "responses")
    run_delivery_stream(spark, stream_path(root, "objects"), responses, state_dir, limit, glob="*")
    return delivery_result(spark, state_dir, responses)


# The dry-run result (limit 0): every candidate, none sent.
DELIVERY_STREAM_SQL = """
WITH cur AS (
  SELECT object_key, regexp_extract(object_key, '[^/]*$') AS name,
         arg_max(size_bytes, (listed_at, last_modified, size_bytes)) AS size_bytes,
         min(listed_at) AS listed_at
  FROM objects GROUP BY object_key
),
d AS (SELECT name[1:-4] AS stem, object_key, size_bytes, listed_at FROM cur WHERE ends_with(name, '.h5')),
s AS (SELECT name[1:-9] AS stem, object_key, size_bytes, listed_at FROM cur WHERE ends_with(name, '.iso.xml')),
dd AS (SELECT stem, arg_max(size_bytes, object_key) AS size_bytes, min(listed_at) AS listed_at FROM d GROUP BY stem),
ss AS (SELECT stem, arg_max(size_bytes, object_key) AS size_bytes, min(listed_at) AS listed_at FROM s GROUP BY stem),
delivered AS (
  SELECT DISTINCT CASE WHEN ends_with(g, '.h5') THEN g[1:-4] ELSE g END AS stem
  FROM (SELECT TRY(decode(data)) AS text FROM responses) r,
       LATERAL (SELECT text->>'$.granule' AS g, text->'$.response'->>'status' AS st)
  WHERE coalesce(json_valid(text) AND json_type(text) = 'OBJECT', false) AND st = 'SUCCESS'
)
SELECT dd.stem, greatest(dd.listed_at, ss.listed_at) AS completed_at, dd.size_bytes AS data_size,
       ss.size_bytes AS sidecar_size, false AS sent
FROM dd JOIN ss USING (stem)
WHERE dd.stem NOT IN (SELECT stem FROM delivered WHERE stem IS NOT NULL)
"""
