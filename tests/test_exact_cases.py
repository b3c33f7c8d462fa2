"""Hand-written rows with known results, for cases that generated tables lack."""

import datetime as dt

import pytest

from shoal.functions.common import is_json_object
from shoal.functions.names import rename_release
from shoal.schemas import TABLES
from shoal.sources.files import FILE_CHECKSUM_SQL, ISO_XML_REWRITE_SQL, file_checksum, iso_xml_rewrite
from tests.conftest import assert_same


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1}', True), (' {} ', True), ('{"a": 1} trailing', False), ('{"a": 1} {"b": 2}', False),
    ('{"a": 1}] {}', False), ('{"a": 1}} {', False), ('{"a": ', False), ("[1]", False), (None, False)])
def test_only_a_lone_object_is_json(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object("t")).first()
    assert row[0] is expected


def test_only_first_versions_are_renamed(spark):
    df = spark.createDataFrame([("a_001_01.h5",), ("a_001_02.h5",)], "p string")
    assert [r[0] for r in df.select(rename_release("p", "001", "002")).collect()] \
        == ["a_002_01.h5", "a_001_02.h5"]


def test_checksums_of_staged_files(spark, roots):
    assert_same(file_checksum(spark, roots["sf0.01"]), FILE_CHECKSUM_SQL, roots["sf0.01"], ["object_key"])


def test_sidecars_are_rewritten_and_written(spark, roots, tmp_path):
    out = iso_xml_rewrite(spark, roots["sf0.01"], str(tmp_path))
    assert_same(out, ISO_XML_REWRITE_SQL, roots["sf0.01"], ["name"])
    written = {f.name: f.read_bytes().decode() for f in (tmp_path / "files").iterdir()}
    assert written == {r.name: r.text for r in out.collect()} != {}


def test_only_the_last_copy_of_a_sidecar_counts(spark, tmp_path):
    # Made-up files for the test: a sidecar staged in two folders, one that is not UTF-8,
    # and one whose next release exists.
    def at(day):
        return dt.datetime(2025, 1, day)

    rows = [("a/ATL24_1_001_01.iso.xml", b"old", at(1)),
            ("b/ATL24_1_001_01.iso.xml", b"ATL24_1_001_01.h5 001\r\n", at(2)),
            ("a/ATL24_2_001_01.iso.xml", b"\xff", at(1)), ("a/ATL24_3_001_01.iso.xml", b"", at(1)),
            ("c/ATL24_3_002_01.iso.xml", b"", at(1)), ("a/other_001_01.iso.xml", b"", at(1))]
    spark.createDataFrame(rows, TABLES["staged_files"]).write.parquet(f"{tmp_path}/staged_files.parquet")
    out = iso_xml_rewrite(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in out] == [
        ("ATL24_1_002_01.iso.xml", "b/ATL24_1_001_01.iso.xml", "ATL24_1_002_01.h5 001\r\n")]
    assert [r.source_key for r in spark.read.parquet(f"{tmp_path}/out/not_utf8").collect()] == [rows[2][0]]
