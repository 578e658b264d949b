"""Table names in SQL statements.  The statements are made up for the test."""

import pytest

from tablebridge.functions.table_names import created_from_query, tables_read

D = "default"


@pytest.mark.parametrize("text, want", [
    ("SELECT * FROM a, b", {(D, "a"), (D, "b")}),
    ("SELECT x, y FROM c, sales, HR.`People` p, `odd name` WHERE x IN (1, 2), z", {(D, "c"), (D, "sales"), ("hr", "people"), (D, "odd name")}),
    ("SELECT * FROM a x JOIN b AS y ON f(x.k, 2) = y.k, c", {(D, "a"), (D, "b"), (D, "c")}),
    ("SELECT (SELECT max(v) FROM m), k FROM (SELECT * FROM n, o) s, p LEFT JOIN (q JOIN r USING (k, l)) ON true",
     {(D, t) for t in "mnopqr"}),
    ("WITH c AS (SELECT * FROM a), d (x, y) AS (SELECT * FROM c) SELECT * FROM c, d, s.c", {(D, "a"), ("s", "c")}),
    ("SELECT extract(day FROM t), trim(both FROM u) FROM v WHERE v.a IS DISTINCT FROM w", {(D, "v")}),
    ("SELECT * FROM range(10), explode(x) e, a LATERAL VIEW explode(m) AS b", {(D, "a")}),
    ("SELECT * FROM a UNION SELECT x, y FROM b ORDER BY x, y", {(D, "a"), (D, "b")}),
    ("SELECT 1", set()), ("", set()), ("FROM", set()), (")) , ( FROM a", {(D, "a")}),
])
def test_tables_read(text, want):
    assert tables_read(text) == want


@pytest.mark.parametrize("text, want", [
    ("CREATE OR REPLACE TABLE Sales.`A b` AS SELECT 1", ("sales", "a b")), ("create table if not exists t using csv as (with x as (select 1) select 2)", (D, "t")),
    ("CREATE TABLE t (id INT)", None), ("CREATE VIEW t AS SELECT 1", None), ("SELECT 1", None)])
def test_created_from_query(text, want):
    assert created_from_query(text) == want
