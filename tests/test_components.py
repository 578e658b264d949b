"""Connected components against a union-find in Python."""

import random

import pytest

from tablebridge.operators.components import components, connected


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, p in edges:
        a, b = find(("t", t)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for t, _ in edges:
        groups.setdefault(find(("t", t)), set()).add(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


def test_chains_and_a_hot_path(spark):
    rnd = random.Random(3)
    edges = [(f"t{i:03d}", f"p{i}") for i in range(40)] + [(f"t{i + 1:03d}", f"p{i}") for i in range(0, 39, 2)]
    # One path shared by a third of the tables; repeated edges on purpose.
    edges += [(f"u{i:03d}", "hot") for i in range(30)] + [("u000", "hot")] * 5
    edges += [(f"v{rnd.randrange(20):03d}", f"q{rnd.randrange(15)}") for _ in range(60)]
    got = components(spark.createDataFrame(edges, "table string, path string"), "table", "path")
    assert {r["node"]: (r["group_id"], r["group_size"]) for r in got.collect()} == union_find(edges)


@pytest.fixture(params=[10, 10_000])
def edges_per_batch(request, spark):
    """Small batches leave the work to the rounds over all edges, large ones settle a small graph at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_long_chain_settles(spark, edges_per_batch):
    n = 300
    edges = [(f"t{i:03d}", f"p{i}") for i in range(n)] + [(f"t{i + 1:03d}", f"p{i}") for i in range(n - 1)]
    got = components(spark.createDataFrame(edges, "table string, path string"), "table", "path").collect()
    assert {(r["group_id"], r["group_size"]) for r in got} == {("t000", n)} and len(got) == n


def test_loops_nulls_and_no_edges(spark):
    rows = [(3, 3), (5, 4), (None, 1), (7, None), (4, 5), (9, 4)]
    got = connected(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    assert sorted(map(tuple, got.collect())) == [(3, 3), (4, 4), (5, 4), (9, 4)]
    assert connected(spark.createDataFrame([], "a long, b long"), "a", "b").isEmpty()
