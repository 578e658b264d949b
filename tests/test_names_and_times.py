"""Names, types, SQL literals and time differences at the edges.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tablebridge.catalog.tables import SAFE_NAME
from tablebridge.plans import push_log
from tablebridge.plans.catalog_log import valid_type


def test_safe_name_refuses_a_trailing_line_break(spark):
    assert SAFE_NAME.match("sales") and not SAFE_NAME.match("sales\n")
    rows = spark.createDataFrame([("sales",), ("sales\n",)], "n string")
    assert [r[0] for r in rows.select(F.col("n").rlike(SAFE_NAME.pattern)).collect()] == [True, False]


def test_huge_decimal_precision_is_invalid_not_an_error(spark):
    rows = spark.createDataFrame([("decimal(99999999999,0)",), ("decimal(10,2)",), ("int\n",)], "t string")
    assert [r[0] for r in rows.select(valid_type(F.col("t"))).collect()] == [False, True, False]


def test_seconds_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(dt.datetime(2026, 3, 29, 1, 59), dt.datetime(2026, 3, 29, 3, 1))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz").select(push_log._seconds("b", "a")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 3720.0


def test_tables_without_a_name_share_nothing(spark):
    actions = spark.createDataFrame([], "action string, db_name string, table_name string, location string")
    pushes = spark.createDataFrame(
        [("table", "finance", None, "/p"), ("table", None, "kpi", "/p"), ("table", "finance", "fx", "/p")],
        "target string, db_name string, table_name string, path string")
    assert {r["table"] for r in push_log.sharing_groups(actions, pushes).collect()} == {"default.kpi", "finance.fx"}
    assert push_log.collisions(pushes).isEmpty()
