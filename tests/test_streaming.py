"""Streaming jobs: decoded responses and delivery notices, with restarts."""

import datetime as dt
import json
import tempfile

import pytest

from shoal import schemas
from shoal.streaming import delivery, responses
from shoal.sources.tables import read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="shoal-stream-")


def t(minute: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 12, minute)


def test_response_stream_reads_a_table_stored_as_a_folder(spark):
    # Made-up response records for the test.
    root = fresh()
    rows = [("s1", i, t(i), b"{}") for i in range(4)]
    spark.createDataFrame(rows, schemas.RESPONSES).repartition(2).write.parquet(f"{root}/responses.parquet")
    got = responses.response_stream(spark, root, fresh()).select("shard", "seq").collect()
    assert sorted(map(tuple, got)) == [r[:2] for r in rows]


def test_response_stream_restart_has_no_gaps_or_repeats(spark):
    # Made-up response records for the test, one of them not valid UTF-8.
    rows = [("s1", i, t(i), json.dumps({"granule": f"ATL24_{i}.h5",
                                          "response": {"status": "SUCCESS"}}).encode())
            for i in range(6)] + [("s2", 1, t(7), b"\xff\xfe not text")]
    src, out = fresh(), fresh()
    spark.createDataFrame(rows[:3], schemas.RESPONSES).write.parquet(f"{src}/a")
    responses.run_response_stream(spark, f"{src}/a", out)
    spark.createDataFrame(rows[3:], schemas.RESPONSES).coalesce(1).write.mode("append") \
        .parquet(f"{src}/a")
    responses.run_response_stream(spark, f"{src}/a", out)
    got = spark.read.parquet(f"{out}/responses")
    keys = [(r.shard, r.seq) for r in got.collect()]
    assert sorted(keys) == sorted((r[0], r[1]) for r in rows)
    bad = got.where("shard = 's2'").collect()[0]
    assert bad.text is None and bad.valid is False


def test_response_sent_twice_gives_one_row(spark):
    # Made-up records: one comes again in a later file, and one arrived long before others.
    src, out = fresh(), fresh()
    for rows in ([("s1", 1, t(0)), ("s1", 2, t(1))], [("s1", 2, t(5)), ("s1", 3, t(0).replace(year=2020))],
                 [("s1", 1, t(9)), ("s2", 1, t(9))]):
        spark.createDataFrame([(*r, b"{}") for r in rows], schemas.RESPONSES).coalesce(1) \
            .write.mode("append").parquet(src)
        responses.run_response_stream(spark, src, out, files_per_batch=1)
    got = spark.read.parquet(f"{out}/responses").select("shard", "seq").collect()
    assert sorted(map(tuple, got)) == [("s1", 1), ("s1", 2), ("s1", 3), ("s2", 1)]


def _listing(spark, rows, path):
    spark.createDataFrame(rows, schemas.OBJECTS).coalesce(1).write.mode("append").parquet(path)


def test_delivery_stream_pairs_across_batches_and_restarts(spark, roots):
    # Made-up store listing for the test: pairs whose files arrive in different
    # batches, a lone data file, a key listed twice and an unrelated file.
    stems = [f"ATL24_2025030{i}_00010203_006_01_001_01" for i in range(1, 5)]
    first = [
        (f"p/{stems[0]}.h5", 10, t(0), t(1)), (f"p/{stems[0]}.iso.xml", 1, t(0), t(2)),
        (f"p/{stems[1]}.h5", 20, t(0), t(3)), (f"p/{stems[3]}.h5", 40, t(0), t(4)),
        ("p/summary.csv", 5, t(0), t(4)),
    ]
    second = [
        (f"p/{stems[1]}.iso.xml", 2, t(0), t(10)), (f"p/{stems[2]}.h5", 30, t(0), t(11)),
        (f"p/{stems[2]}.iso.xml", 3, t(0), t(12)), (f"p/{stems[0]}.h5", 11, t(0), t(13)),
    ]
    no_responses = read_table(spark, roots["sf0.01"], "responses").where("false")
    src, state = fresh(), fresh()
    _listing(spark, first, f"{src}/objects")
    delivery.run_delivery_stream(spark, f"{src}/objects", no_responses, state, limit=2)
    _listing(spark, second, f"{src}/objects")
    delivery.run_delivery_stream(spark, f"{src}/objects", no_responses, state, limit=2)
    # A restart with nothing new sends nothing more.
    delivery.run_delivery_stream(spark, f"{src}/objects", no_responses, state, limit=2)

    result = {r.stem: r for r in delivery.delivery_result(spark, state, no_responses).collect()}
    assert set(result) == {stems[0], stems[1], stems[2]}
    assert result[stems[0]].data_size == 11
    # Notices go out in order of completion as the listing arrives: stems[0]
    # completes in the first batch, stems[1] before stems[2] in the second.  The
    # later re-listing of stems[0] cannot take its notice back.
    assert {s for s, r in result.items() if r.sent} == {stems[0], stems[1]}
    ledger = spark.read.parquet(f"{state}/ledger").collect()
    assert sorted(r.stem for r in ledger) == sorted([stems[0], stems[1]])
    outbox = spark.read.parquet(f"{state}/outbox").collect()
    assert len(outbox) == 2
    notice = json.loads(outbox[0].notice)
    assert notice["version"] == "1.3"
    assert [f["type"] for f in notice["product"]["files"]] == ["metadata", "data"]
    tally = spark.read.parquet(f"{state}/tally").collect()
    assert sum(r.sent_count for r in tally) == 2 and sum(r.failed_count for r in tally) == 0


def test_delivery_stream_reads_a_listing_stored_as_a_folder(spark):
    # Made-up store listing for the test: the files of a product are listed in different files.
    root, stem = fresh(), "ATL24_20250301_00010203_006_01_001_01"
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{root}/responses.parquet")
    _listing(spark, [(f"p/{stem}.h5", 10, t(0), t(1))], f"{root}/objects.parquet")
    _listing(spark, [(f"p/{stem}.iso.xml", 1, t(0), t(2))], f"{root}/objects.parquet")
    row, = delivery.delivery_stream(spark, root, fresh()).collect()
    assert tuple(row) == (stem, t(2), 10, 1, False)


def test_backlog_is_sent_when_the_limit_allows(spark, roots):
    # Made-up store listing for the test: two complete pairs at once, then an
    # unrelated file; a second run with a larger limit sends the backlog.
    stems = [f"ATL24_2025030{i}_00010203_006_01_001_01" for i in range(1, 3)]
    first = [(f"p/{s}{ext}", 5, t(0), t(1)) for s in stems for ext in (".h5", ".iso.xml")]
    second = [("p/other.csv", 1, t(0), t(5))]
    no_responses = read_table(spark, roots["sf0.01"], "responses").where("false")
    src, state = fresh(), fresh()
    _listing(spark, first, f"{src}/objects")
    delivery.run_delivery_stream(spark, f"{src}/objects", no_responses, state, limit=1)
    assert [r.stem for r in spark.read.parquet(f"{state}/ledger").collect()] == [stems[0]]
    _listing(spark, second, f"{src}/objects")
    delivery.run_delivery_stream(spark, f"{src}/objects", no_responses, state, limit=2)
    sent = sorted(r.stem for r in spark.read.parquet(f"{state}/ledger").collect())
    assert sent == stems
    result = {r.stem: r.sent for r in delivery.delivery_result(spark, state, no_responses).collect()}
    assert result == {stems[0]: True, stems[1]: True}


def test_dry_run_then_limit_and_products_delivered_meanwhile(spark, roots):
    # Made-up store listing and response for the test: three complete pairs, the
    # first listed again later, the second delivered after the dry run.
    stems = [f"ATL24_2025030{i}_00010203_006_01_001_01" for i in range(1, 4)]
    rows = [(f"p/{s}{ext}", 5, t(0), t(i)) for i, s in enumerate(stems) for ext in (".h5", ".iso.xml")]
    none = read_table(spark, roots["sf0.01"], "responses").where("false")
    answer = {"granule": f"{stems[1]}.h5", "response": {"status": "SUCCESS"}}
    delivered = spark.createDataFrame([("s", 1, t(9), json.dumps(answer).encode())], schemas.RESPONSES)
    src, state = fresh(), fresh()
    _listing(spark, rows, f"{src}/objects")
    _listing(spark, [(f"p/{stems[0]}.h5", 6, t(0), t(30))], f"{src}/objects")
    delivery.run_delivery_stream(spark, f"{src}/objects", none, state, files_per_batch=1)
    assert not any(r.sent for r in delivery.delivery_result(spark, state, none).collect())
    sent = []
    for limit in (1, 3):
        delivery.run_delivery_stream(spark, f"{src}/objects", delivered, state, limit=limit)
        sent.append(sorted(r.stem for r in spark.read.parquet(f"{state}/outbox").collect()))
    assert sent == [stems[:1], [stems[0], stems[2]]]
    result = {r.stem: r for r in delivery.delivery_result(spark, state, delivered).collect()}
    assert set(result) == {stems[0], stems[2]}
    assert result[stems[0]].completed_at == t(0) and result[stems[0]].data_size == 6


def test_delivered_products_leave_and_old_batches_are_not_read_again(spark, roots):
    # Made-up store listing and responses for the test: one product is delivered after
    # the first run and listed again later; the sidecar of another comes two runs late.
    stems = [f"ATL24_2025030{i}_00010203_006_01_001_01" for i in range(1, 3)]
    none = read_table(spark, roots["sf0.01"], "responses").where("false")
    answer = {"granule": f"{stems[0]}.h5", "response": {"status": "SUCCESS"}}
    delivered = spark.createDataFrame([("s", 1, t(9), json.dumps(answer).encode())], schemas.RESPONSES)
    src, state = fresh(), fresh()

    def run(rows, responses):
        if rows:
            _listing(spark, rows, f"{src}/objects")
        delivery.run_delivery_stream(spark, f"{src}/objects", responses, state, limit=5)
        last = delivery.last_run(spark, state)["run"]
        return {r.stem: r.sent for r in delivery.open_products(spark, state, last).collect()}

    first = [(f"p/{stems[0]}.h5", 5, t(0), t(1)), (f"p/{stems[0]}.iso.xml", 1, t(0), t(2)),
             (f"p/{stems[1]}.h5", 7, t(0), t(3))]
    assert run(first, none) == {stems[0]: True, stems[1]: False}
    assert run([], delivered) == {stems[1]: False}
    # What the first run listed is no longer needed: emptied, it changes nothing.
    listed = spark.read.parquet(f"{state}/listed/batch_id=0")
    spark.createDataFrame([], listed.schema).write.mode("overwrite").parquet(f"{state}/listed/batch_id=0")
    late = [(f"p/{stems[0]}.h5", 5, t(0), t(20)), (f"p/{stems[1]}.iso.xml", 2, t(0), t(21))]
    assert run(late, delivered) == {stems[1]: True}
    row, = delivery.delivery_result(spark, state, delivered).collect()
    assert (row.stem, row.completed_at, row.data_size, row.sidecar_size) == (stems[1], t(21), 7, 2)
