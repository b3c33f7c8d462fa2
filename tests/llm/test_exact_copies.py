"""Exact copies against SQL and on texts made up for the test."""

import duckdb

from shoal.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, exact_copies


def test_copies_match_sql(spark, roots):
    for root in roots.values():
        duckdb.sql(f"CREATE OR REPLACE VIEW documents AS FROM '{root}/documents.parquet'")
        want = duckdb.sql(DOCUMENT_COPIES_SQL)
        got = document_copies(spark, root)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_texts_that_differ_late_and_odd_rows(spark):
    long = "é" * 100_000
    texts = [(1, long + "a"), (2, long + "b"), (3, long + "a"), (4, None), (5, ""), (6, "ab"), (7, "ba"),
             (None, "ab"), (None, "zz"), (8, "A"), (8, "A"), (9, "a ")]
    docs = spark.createDataFrame([(i, t, 0, "d") for i, t in texts],
                                 "doc_id long, text string, group_size int, doc string")
    got = exact_copies(docs)
    assert got.columns == ["doc_id", "doc", "keep_id", "group_size", "kept"]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()), key=str) == [
        (1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True),
        (6, 6, 2, True), (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True), (9, 9, 1, True),
        (None, 6, 2, False), (None, None, 1, True)]
    assert exact_copies(docs.limit(0)).isEmpty()
