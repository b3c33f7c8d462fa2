"""Decode archive response records from a stream into an append-only table.

The file sink with a checkpoint gives exactly-once output: a restarted query
resumes after the last committed batch, so no record is written twice and
none is skipped.  A record that the archive sends again is dropped, too, if it is
read within ``REPEATS`` of the first time.  That counts from when records are read, not
from when they arrived, so late records are never taken for old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal import schemas
from shoal.operators.delivery import decode_responses
from shoal.session import run_dir
from shoal.sources.tables import stream_path

REPEATS = "30 days"


def response_source(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Response records arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schemas.RESPONSES).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_response_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        glob: str = "*.parquet", files_per_batch: int | None = None) -> str:
    """Decode every response available now into ``out_dir/responses`` and stop.

    Returns the path of the output table.  Calling again with the same
    ``out_dir`` continues from the checkpoint.
    """
    out = f"{out_dir}/responses"
    records = response_source(spark, source_dir, glob, files_per_batch)
    once = (records.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", REPEATS)
            .dropDuplicatesWithinWatermark(["shard", "seq"]))
    query = (decode_responses(once)
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .option("path", out).trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def response_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the responses table of ``root`` through the decoder; returns the output table."""
    out_dir = out_dir or run_dir(spark, "responses")
    out = run_response_stream(spark, stream_path(root, "responses"), out_dir, glob="*")
    return spark.read.parquet(out).select(
        "shard", "seq", "arrival", "text", "valid", "status", "granule", "error_code")
