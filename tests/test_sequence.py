"""Skew-safe sequence operators against plain per-key windows and a Python loop."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablebridge.operators.sequence import neighbours, running_max


def hot_key_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of all rows; NULL keys and NULL values included.
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        out.append((key, rnd.randrange(10_000), i, rnd.choice([None, rnd.randrange(1000)])))
    return out


def brute(rows):
    by = {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        by.setdefault(k, []).append((t, i, v))
    prev, run = {}, {}
    for k, seq in by.items():
        best = None
        for j, (t, i, v) in enumerate(seq):
            prev[i] = seq[j - 1][2] if j else None
            if v is not None:
                best = v if best is None else max(best, v)
            run[i] = best
    return prev, run


def test_neighbours_and_running_max_match(spark):
    rows = hot_key_rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    prev, run = brute(rows)
    got = neighbours(df, ["k"], ["t", "i"], prev=["v"], next_=["i"], partitions=16).collect()
    assert len(got) == len(rows)
    assert {r["i"]: r["prev_v"] for r in got} == prev
    w = Window.partitionBy("k").orderBy("t", "i")
    plain = {r["i"]: r["n"] for r in df.select("i", F.lead("i").over(w).alias("n")).collect()}
    assert {r["i"]: r["next_i"] for r in got} == plain
    got_max = running_max(df, ["k"], ["t", "i"], "v", "run", partitions=16).collect()
    assert {r["i"]: r["run"] for r in got_max} == run


def test_hot_key_is_split_over_tasks(spark):
    df = spark.createDataFrame(hot_key_rows(), "k string, t long, i long, v long")
    out = neighbours(df, ["k"], ["t", "i"], prev=["v"], partitions=16)
    per_task = out.where(F.col("k") == "hot").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1


def test_running_sum_matches_a_loop(spark):
    from tablebridge.operators.sequence import running_sum
    rows = hot_key_rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    want, totals = {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        if v is not None:
            totals[k] = totals.get(k, 0) + v
        want[i] = totals.get(k)
    got = running_sum(df, ["k"], ["t", "i"], "v", "run", partitions=16).collect()
    assert len(got) == len(rows)
    assert {r["i"]: r["run"] for r in got} == want


def test_two_running_sums_in_one_pass(spark):
    from tablebridge.operators.sequence import running_sum
    rows = hot_key_rows(seed=11)
    df = (spark.createDataFrame(rows, "k string, t long, i long, v long")
          .withColumn("one", F.lit(1).cast("long")))
    want_v, want_n, tot_v, tot_n = {}, {}, {}, {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        if v is not None:
            tot_v[k] = tot_v.get(k, 0) + v
        tot_n[k] = tot_n.get(k, 0) + 1
        want_v[i], want_n[i] = tot_v.get(k), tot_n[k]
    got = running_sum(df, ["k"], ["t", "i"], ["v", "one"], ["run_v", "run_n"], partitions=24).collect()
    assert len(got) == len(rows)
    assert {r["i"]: r["run_v"] for r in got} == want_v
    assert {r["i"]: r["run_n"] for r in got} == want_n
