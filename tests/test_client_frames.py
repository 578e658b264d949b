"""pandas frames as Spark frames and as tables.  All values are made up for the tests."""

import datetime as dt
import decimal

import numpy as np
import pandas as pd
import pytest

from tablebridge import UnstorableColumn, drop_table, from_pandas, publish_table
from tablebridge.catalog.tables import fresh_database


@pytest.fixture(scope="module")
def frame():
    times = ["1969-12-31 23:59:59.123456", None, "2026-01-01"]
    return pd.DataFrame({
        "big": pd.array([2 ** 63 - 1, None, -5], "Int64"), "plain": [1, 2, 3], "unsigned": np.array([2 ** 64 - 1, 0, 1], "uint64"),
        "price": [1.5, np.nan, np.inf], "ok": pd.array([True, None, False], "boolean"),
        "seen": pd.to_datetime(times, format="ISO8601"), "zoned": pd.to_datetime(times, format="ISO8601", utc=True).tz_convert("Asia/Tokyo"),
        "text": ["NA", None, float("nan")], "tags": [["a,b", 'q"é'], [], None], "code": pd.Categorical([7, None, 9]),
        "PLAIN": ["x", 2, dt.date(2026, 1, 2)]}, index=[5, 5, 6])


WANT = [(2 ** 63 - 1, 1, decimal.Decimal(2 ** 64 - 1), 1.5, True, dt.datetime(1969, 12, 31, 23, 59, 59, 123456), "NA", '["a,b","q\\"é"]', 7, "x"),
        (None, 2, decimal.Decimal(0), None, None, None, None, "[]", None, "2"),
        (-5, 3, decimal.Decimal(1), float("inf"), False, dt.datetime(2026, 1, 1), None, None, 9, "2026-01-02")]
TYPES = ("struct<big:bigint,plain:bigint,unsigned:decimal(20,0),price:double,ok:boolean,seen:timestamp_ntz,zoned:timestamp,"
         "text:string,tags:string,code:bigint,PLAIN.1:string>")


def test_types_follow_dtypes_not_values(spark, frame):
    df = from_pandas(spark, frame)
    assert df.schema.simpleString() == TYPES == from_pandas(spark, frame.iloc[:0]).schema.simpleString()
    assert [tuple(r) for r in df.drop("zoned").collect()] == WANT
    assert df.where("zoned = timestamp'1969-12-31 23:59:59.123456Z'").count() == 1
    assert from_pandas(spark, frame.iloc[1:2]).schema == df.schema
    with pytest.raises(UnstorableColumn):
        from_pandas(spark, pd.DataFrame({"b": [b"\x00"]}))


def test_published_frame_reads_back_through_sql(spark, scratch, frame):
    db = fresh_database(spark, scratch)
    name = publish_table(spark, frame, "frame", root=scratch, db=db)
    assert spark.table(name).schema.simpleString() == TYPES
    got = spark.sql(f"SELECT * EXCEPT (zoned) FROM {name} ORDER BY plain").collect()
    assert [tuple(r) for r in got] == WANT
    publish_table(spark, frame.iloc[:1], "frame", root=scratch, db=db)
    assert spark.table(name).count() == 1
    assert drop_table(spark, "frame", db=db)
