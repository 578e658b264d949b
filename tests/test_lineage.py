"""Table lineage from CREATE TABLE ... AS statements of the SQL log.

The logged SQL texts are made up for the test.
"""

import datetime as dt
import os
from collections import deque

from tablebridge import workspace
from tablebridge.plans import lineage

TEXTS = [
    "CREATE TABLE sales.a AS SELECT * FROM sales.b JOIN c ON b.k = c.k",
    "create table SALES.B as select * from `default`.`d`",
    "CREATE TABLE sales.b AS SELECT * FROM sales.b",             # a refresh: b from itself
    "CREATE OR REPLACE TEMP TABLE IF NOT EXISTS e AS WITH w AS (SELECT * FROM f) SELECT * FROM w",
    "CREATE TABLE x AS SELECT 'FROM z' AS s FROM y; CREATE TABLE y AS SELECT * FROM x",
    "-- CREATE TABLE q AS SELECT * FROM r\nSELECT * FROM sales.a",
    "/* CREATE TABLE q AS SELECT * FROM r */ CREATE TABLE g AS (SELECT * FROM e UNION SELECT * FROM d)",
    "CREATE TABLE h (id INT)",                                    # no query, no lineage
    "INSERT INTO a SELECT * FROM h",
    None,
    "CREATE TABLE sales.a AS SELECT * FROM sales.b JOIN c ON b.k = c.k",  # repeated
]
EDGES = {
    ("sales", "a"): {("sales", "b"), ("default", "c")},
    ("sales", "b"): {("default", "d"), ("sales", "b")},
    ("default", "e"): {("default", "f")},
    ("default", "x"): {("default", "y")},
    ("default", "y"): {("default", "x")},
    ("default", "g"): {("default", "e"), ("default", "d")},
}


def brute_force(edges):
    out = {}
    for t in edges:
        seen, queue = {}, deque((s, 1) for s in edges[t])
        while queue:
            s, d = queue.popleft()
            if s in seen:
                continue
            seen[s] = d
            queue.extend((n, d + 1) for n in edges.get(s, ()))
        for s, d in seen.items():
            out[(t, s)] = d
    return out


def test_lineage_closure_matches_a_search(spark):
    rows = [(i, "u", dt.datetime(2026, 1, 1), t) for i, t in enumerate(TEXTS)]
    sql = spark.createDataFrame(rows, "query_id long, user_name string, submitted_at timestamp, sql_text string")
    edges = {(r.db_name, r.table_name, r.source_db, r.source_table)
             for r in lineage.lineage_edges(sql).collect()}
    assert edges == {(*t, *s) for t, ss in EDGES.items() for s in ss}
    got = {((r.db_name, r.table_name), (r.depends_on_db, r.depends_on_table)): r.depth
           for r in lineage.closure(lineage.lineage_edges(sql)).collect()}
    assert got == brute_force(EDGES)


def _stored_bytes(spark):
    folder = workspace.root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(base, f)) for base, _, files in os.walk(folder) for f in files)


def test_closure_does_not_store_pairs_again_in_every_round(spark):
    # Each of 200 tables reads the next 20, in a ring: every table depends on every table.
    edges = spark.range(200).selectExpr("'default' AS db_name", "concat('t', id) AS table_name", "'default' AS source_db",
                                        "explode(transform(sequence(1, 20), k -> concat('t', (id + k) % 200))) AS source_table")
    before = _stored_bytes(spark)
    found = lineage.closure(edges)
    assert _stored_bytes(spark) - before < 200 * 200 * 50
    assert found.count() == 200 * 200


def test_depth_is_the_shortest_way_over_many_tables(spark):
    # Steps of one table or of twenty, and two tables at the end that read each other.
    sources = {i: {i + 1, min(i + 20, 71)} for i in range(70)} | {70: {71}, 71: {70}}
    edges = spark.createDataFrame([("d", f"t{t}", "d", f"t{s}") for t, ss in sources.items() for s in ss],
                                  "db_name string, table_name string, source_db string, source_table string")
    got = {(r.table_name, r.depends_on_table): r.depth for r in lineage.closure(edges).collect()}
    assert got == {(f"t{t}", f"t{s}"): d for (t, s), d in brute_force(sources).items()}
