"""Streaming hourly counts: late rows, re-delivered rows and restarts between slices."""

import datetime as dt

from pyspark.sql import types as T

from tablebridge.streaming import request_counts

PUSH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("target", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("reply", T.StringType()),
])

SQL_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("user_name", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("sql_text", T.StringType()),
])


def t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m)


def test_push_counts_set_late_rows_aside_and_count_repeats_once(spark, scratch):
    rows = [
        (1, "file", t(10, 5), t(10, 6), "ok"),
        (1, "file", t(10, 5), t(10, 6), "ok"),            # re-delivered copy
        (2, "file", t(10, 30), t(11, 59), "error: disk"),
        (3, "file", t(10, 40), t(12, 0), "ok"),           # exactly one hour after the window
        (4, "file", t(10, 50), t(12, 1), "ok"),           # late
        (5, "table", t(11, 0), t(11, 0), None),
        (6, "table", t(13, 0), t(13, 30), "error:"),
        (6, "table", t(13, 0), t(13, 30), "error:"),      # re-delivered copy
    ]
    pushes = spark.createDataFrame(rows, PUSH_SCHEMA)
    got = request_counts.stream_pushes(spark, pushes, scratch, slices=3)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("file", t(10), 3, 1), ("table", t(11), 1, 0), ("table", t(13), 1, 1)]
    late = request_counts.late_pushes(spark, scratch).select("request_id").collect()
    assert [r[0] for r in late] == [4]


def test_sql_activity_counts_blank_text(spark, scratch):
    rows = [
        (1, "ana", t(9, 1), "select 1"),
        (2, "ana", t(9, 59), "  \n\t"),
        (3, "ana", t(10, 0), None),
        (4, "bo", t(9, 30), ""),
        (5, "bo", t(23, 0), "select 2; select 3"),
    ]
    requests = spark.createDataFrame(rows, SQL_SCHEMA)
    got = request_counts.stream_activity(spark, requests, scratch, slices=2)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("ana", t(9), 2, 1), ("ana", t(10), 1, 1), ("bo", t(9), 1, 1), ("bo", t(23), 1, 0)]
