"""Readers of uploaded tables.  Uploads and SQL texts are made up for the test."""

import datetime as dt

from tablebridge.plans import upload_log


def t(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


def test_reads_count_for_the_upload_that_stands(spark):
    good, bad = [("id", "bigint")], [("id", "Int64")]
    uploads = spark.createDataFrame(
        [(1, "S", "T", good, t(1)), (2, "s", "t", bad, t(2)), (3, "s", "t", good, t(5)), (4, "s", "t", good, t(9)), (5, "default", "u", good, t(1))],
        "upload_id long, db_name string, table_name string, columns array<struct<name string, type string>>, uploaded_at timestamp_ntz")
    texts = [("a", 0, "SELECT * FROM s.t"), ("a", 3, "SELECT * FROM s.T; SELECT * FROM u, s.t"), ("b", 4, "WITH u AS (SELECT 1) SELECT * FROM u"),
             ("b", 5, "SELECT * FROM S.t -- an upload of the same minute comes first"), (None, 6, None),
             ("c", 7, "CREATE OR REPLACE TABLE s.t AS SELECT * FROM s.t"), ("d", 8, "SELECT * FROM s.t"), ("d", 10, "DROP TABLE IF EXISTS u; SELECT * FROM u")]
    sql = spark.createDataFrame([(i, u, t(m), s) for i, (u, m, s) in enumerate(texts)],
                                "query_id long, user_name string, submitted_at timestamp_ntz, sql_text string")
    got = {tuple(r) for r in upload_log.readers(uploads, sql).collect()}
    assert got == {(1, "S", "T", t(5), 1, 1, t(3)), (3, "s", "t", t(7), 2, 2, t(7)), (4, "s", "t", None, 0, 0, None),
                   (5, "default", "u", t(10), 1, 1, t(3))}
