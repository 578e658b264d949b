"""Reading and writing CSV: hand-written files, failure paths and round trips."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablebridge import ( storage,
                         write_csv)
from tablebridge.sinks.csv_writer import write_csv_per_key


def put(spark, path, data: bytes):
    storage.write_bytes(spark, path, data)
    return path


def committed(spark, folder, parts: dict[str, bytes], marker="_SUCCESS"):
    storage.mkdirs(spark, folder)
    for name, body in parts.items():
        put(spark, f"{folder}/{name}", body)
    if marker:
        storage.touch(spark, f"{folder}/{marker}")
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_written_file_reads_with_csv_module(spark, scratch):
    # Text made up for the test: quotes, commas, line breaks, padding and non-ASCII.
    data = [(1, ' padded ', 'q"uote', None), (2, "a,b", "line\nbreak", 2.5), (3, "", "é ü", float("nan"))]
    df = spark.createDataFrame(data, "id bigint, a string, b string, x double").coalesce(1)
    out = write_csv(df, f"{scratch}/out.csv")
    part = [e for e in storage.list_dir(spark, out) if e.name.endswith(".csv")]
    text = open(part[0].path.removeprefix("file:"), encoding="utf-8", newline="").read()
    got = list(csv.reader(io.StringIO(text, newline="")))
    assert got[0] == ["id", "a", "b", "x"]
    assert got[1:] == [["1", " padded ", 'q"uote', ""], ["2", "a,b", "line\nbreak", "2.5"],
                       ["3", "", "é ü", ""]]


text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\\é')), max_size=8)


def test_outputs_of_many_keys_share_write_tasks(spark, scratch):
    df = spark.range(4000).select((F.col("id") % 40).alias("k"), "id", F.repeat(F.lit("x"), F.when(F.col("id") == 7, 900).otherwise(50)).alias("t"))
    done = write_csv_per_key(df, "k", lambda key: f"{scratch}/{key}.csv", target_bytes=1000, order_col="id")
    files = [storage.list_dir(spark, folder) for folder in done.values()]
    parts = [sorted(e.path for e in entries if e.name.endswith(".csv")) for entries in files]
    assert len({p.rsplit("/", 1)[1] for paths in parts for p in paths}) <= max(map(len, parts))
    assert all(e.size <= 1000 for entries in files for e in entries)
    for key, paths in zip(done, parts):
        ids = [int(line.value.split(",")[1]) for p in paths for line in spark.read.text(p).collect()[1:]] if int(key) % 13 == 7 else None
        assert ids is None or sorted(ids) == list(range(int(key), 4000, 40)) and (key == "7" or ids == sorted(ids))
