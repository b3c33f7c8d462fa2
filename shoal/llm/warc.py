"""Dictionary-compressed WARC archives: one Zstandard frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.common import keep, map_batches, read
from shoal.session import local_path, run_dir

SKIPPABLE = 0x184D2A5D  # magic number of the frame that holds the dictionary
REVISIT_BYTES = 1000    # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def store(url: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URL, and the path in it."""
    if "://" in url:
        return pafs.FileSystem.from_uri(url)
    return pafs.LocalFileSystem(), local_path(url)


def dictionary(pages: DataFrame, size: int = 32_768, records: int = 500) -> bytes:
    """A dictionary trained on at most ``records`` payloads, chosen by a hash of their id.

    Only the first 16 KB of those go in.  Too few or too small samples give an
    empty dictionary, and archives without one.
    """
    # The ids are drawn first, so that tasks send no payloads that don't go in.
    drawn = pages.where(F.length("payload") > 0).select("record_id").distinct() \
        .orderBy(F.xxhash64("record_id"), "record_id").limit(records)
    sample = pages.join(F.broadcast(drawn), "record_id").select(
        F.substring("payload", 1, 16_384).alias("p")).limit(records)
    texts = sorted(r["p"].encode() for r in sample.collect())
    try:
        return zstandard.train_dictionary(size, texts).as_bytes() if len(texts) > 7 else b""
    except zstandard.ZstdError:
        return b""


def record(record_id: str, uri: str | None, payload: bytes | None, size: int, sha1: str,
           refers_to: str | None) -> bytes:
    """A response record, or without a payload a revisit of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           f"Content-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <urn:record:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if uri:
        head.append(f"WARC-Target-URI: {''.join(uri.split())}")
    if refers_to:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (record_id, uri, payload) as WARC records and return the archives' paths.

    Of the records with one payload of at least ``REVISIT_BYTES``, the one with
    the largest record_id (as a number) is stored and the others refer to it.
    Every task writes one archive under a name of its own, and only those of
    tasks that ended are listed, so a repeated task leaves no record twice.

    A null payload is empty; rows without record_id are stored as responses;
    an empty table gives no archives.
    """
    pages = pages.select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload"))
    marked = pages.select("*", F.sha1(F.encode("payload", "utf-8")).alias("sha1"),
                          F.octet_length("payload").alias("size"))
    first = keep(marked.where(F.col("size") >= REVISIT_BYTES).groupBy("sha1").agg(
        F.max("record_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads")
    again = F.col("record_id") < F.col("stored")
    rows = marked.join(first, "sha1", "left").select(
        "record_id", "uri", "size", "sha1", F.when(again, F.col("stored")).alias("refers_to"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"))
    words = dictionary(pages)

    def function(batches):
        fs, path = store(f"{folder}/{uuid.uuid4().hex}.warc.zst")
        out, records = None, 0
        given = zstandard.ZstdCompressionDict(words) if words else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=given, write_content_size=True)
        for batch in batches:
            if out is None and batch.num_rows:
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = fs.open_output_stream(path)
                out.write(struct.pack("<II", SKIPPABLE, len(words)) + words)
            for row in batch.to_pylist():
                payload = None if row["payload"] is None else row["payload"].encode()
                name, seen = ("" if row[k] is None else str(row[k]) for k in ("record_id", "refers_to"))
                out.write(packer.compress(record(name, row["uri"], payload, row["size"],
                                                 row["sha1"], seen)))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{path.rsplit('/', 1)[1]}"],
                                              "records": [records]})

    return keep(rows.mapInArrow(function, "archive string, records long"), "archives").select(
        F.concat(F.lit(f"{folder}/"), "archive").alias("archive"), "records")


def read_stream(source):
    """The records of a decompressed archive: (headers, block)."""
    while line := source.readline():
        head = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        yield head, source.read(int(head["Content-Length"]))
        source.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """(record_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    A stored payload is digested again and must match its header; a revisit
    has the length and digest of the payload it refers to.
    """
    def function(batch: pa.RecordBatch) -> dict:
        rows = []
        for url in batch["archive"].to_pylist():
            fs, path = store(url)
            with fs.open_input_stream(path) as file:
                magic, size = struct.unpack("<II", file.read(8))
                if magic != SKIPPABLE:
                    raise ValueError(f"{url} does not start with a dictionary frame")
                words = file.read(size)
                given = zstandard.ZstdCompressionDict(words) if words else None
                opener = zstandard.ZstdDecompressor(dict_data=given)
                frames = io.BufferedReader(opener.stream_reader(file, read_across_frames=True))
                for head, block in read_stream(frames):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                    stored = head["WARC-Type"] == "response"
                    if stored and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, length):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {url}")
                    name, seen = (head.get(k, "<urn:record:>")[12:-1] or None
                                  for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((name, length, digest, head["WARC-Type"], seen))
        columns = ("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        return {c: pa.array([r[i] for r in rows], pa.int64() if i == 1 else pa.string())
                for i, c in enumerate(columns)}

    spread = archives.repartition(max(1, archives.count()))
    return map_batches(spread, function, "record_id string, payload_bytes long, "
                       "payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page's HTML, then list what the archives hold."""
    pages = read(spark, folder, "pages").select(
        F.col("page_id").cast("long").alias("record_id"), F.col("url").alias("uri"),
        F.col("html").alias("payload"))
    archives = write_archives(pages, run_dir(spark, "warc"))
    return read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
