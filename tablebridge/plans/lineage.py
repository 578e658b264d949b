"""Table lineage: which tables each table was built from, directly and transitively.

A ``CREATE TABLE ... AS`` request builds its target from the tables its query
reads.  Every such statement in the SQL log gives edges target -> source; the
closure adds every table reachable over those edges, with the fewest hops it
takes.  A table built, even indirectly, from itself (a refresh such as
``CREATE TABLE t AS SELECT * FROM t``) depends on itself.

Statements are found as in the other SQL log jobs: comments dropped, literals
masked, text split at semicolons.  Names are lower-cased and an unqualified
name is in ``default``.  Names a statement defines as common table expressions
are not tables.

The ancestors of a table are kept as bits, 64 numbered tables to a row, since there may be nearly as many pairs as
the square of the number of tables.  Each round hands the ancestors found in the round before to the tables built from
them, and keeps those not seen yet.  Every round is stored, so the plan does not grow with the rounds, and the loop stops
when a round finds nothing new; it ends because there are finitely many pairs.  Pairs are only spelled out in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from ..functions.table_names import table_names
from ..operators.joins import join_summary, materialize
from .catalog_log import read
from .sql_log import statements

def lineage_edges(sql: DataFrame) -> DataFrame:
    """Distinct (db_name, table_name, source_db, source_table) of every CTAS statement."""
    workspace.ship_package(sql.sparkSession)
    # The log repeats the same statements many times.
    texts = sql.select(F.explode(statements(F.col("sql_text"))).alias("statement")).where(F.col("statement").rlike(r"(?i)^\s*create\b")).distinct()
    names = texts.select(table_names(F.col("statement")).alias("n")).where("n.created IS NOT NULL")
    return (names.select("n.created", F.explode("n.read").alias("s"))
            .select(F.col("created.db").alias("db_name"), F.col("created.tbl").alias("table_name"),
                    F.col("s.db").alias("source_db"), F.col("s.tbl").alias("source_table")).distinct())


def closure(edges: DataFrame) -> DataFrame:
    """Every (table, ancestor) pair reachable over ``edges``, with the fewest hops."""
    spark = edges.sparkSession
    e = materialize(edges.select(F.struct("db_name", "table_name").alias("t"),
                                 F.struct(F.col("source_db").alias("db_name"), F.col("source_table").alias("table_name")).alias("s")).distinct())
    # Numbers are dense within each partition.
    tables = materialize(e.select("t").union(e.select("s")).distinct().select(F.col("t").alias("name"), F.monotonically_increasing_id().alias("id")))
    numbered = join_summary(join_summary(e, tables.select(F.col("name").alias("t"), F.col("id").alias("tbl")), "t"),
                            tables.select(F.col("name").alias("s"), F.col("id").alias("via")), "s")
    e = materialize(numbered.select("tbl", "via"))
    # ``seen`` has the ancestors within ``depth`` hops, ``fresh`` those that take exactly as many.
    first = e.groupBy("tbl", F.shiftright("via", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(via & 63 AS INT))")).alias("seen")).withColumn("fresh", F.col("seen"))
    rounds, depth = workspace.new_dir(spark, "lineage"), 1
    first.write.parquet(f"{rounds}/depth=1")
    while True:
        state = spark.read.schema(first.schema).parquet(f"{rounds}/depth={depth}")
        fresh = state.where("fresh != 0")
        if fresh.isEmpty():
            break
        handed = e.join(fresh.select(F.col("tbl").alias("via"), "word", "fresh"), "via").select("tbl", "word", F.lit(0).cast("long").alias("seen"), "fresh")
        depth += 1
        (state.select("tbl", "word", "seen", F.lit(0).cast("long").alias("fresh")).unionByName(handed)
         .groupBy("tbl", "word").agg(F.bit_or("seen").alias("before"), F.bit_or("fresh").alias("now"))
         .select("tbl", "word", F.expr("before | now").alias("seen"), F.expr("now & ~before").alias("fresh"))
         .write.parquet(f"{rounds}/depth={depth}"))
    found = spark.read.schema(T.StructType([*first.schema.fields, T.StructField("depth", T.IntegerType())])).parquet(rounds)
    pairs = (found.where("fresh != 0").withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
             .where("getbit(fresh, bit) = 1").select("tbl", (F.shiftleft("word", 6) + F.col("bit")).alias("via"), "depth"))
    named = join_summary(join_summary(pairs, tables.select(F.col("id").alias("tbl"), F.col("name").alias("t")), "tbl"),
                         tables.select(F.col("id").alias("via"), F.col("name").alias("s")), "via")
    return named.select("t.db_name", "t.table_name", F.col("s.db_name").alias("depends_on_db"),
                        F.col("s.table_name").alias("depends_on_table"), "depth")


def table_lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table each table was built from, transitively, from the SQL log."""
    return closure(lineage_edges(read(spark, source_dir, "sql_requests")))


# Reference statement (DuckDB dialect): the same edges found with RE2 patterns,
# and the closure by a recursive walk bounded by the number of edges, keeping
# the fewest hops per pair.
LINEAGE_CLOSURE_SQL = r"""
WITH RECURSIVE
masked AS (
  SELECT regexp_replace(coalesce(sql_text, ''),
           '''(?:[^'']|'''')*(?:''|$)|--[^\n]*|/\*[\s\S]*?(?:\*/|$)', ' ', 'g') AS text
  FROM sql_requests
),
stmts AS (SELECT unnest(string_split(text, ';')) AS stmt FROM masked),
ctas AS (
  SELECT stmt,
         regexp_extract(stmt, '^\s*create\s+(?:or\s+replace\s+)?(?:temp(?:orary)?\s+)?table\s+(?:if\s+not\s+exists\s+)?`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', 1, 'i') AS a,
         regexp_extract(stmt, '^\s*create\s+(?:or\s+replace\s+)?(?:temp(?:orary)?\s+)?table\s+(?:if\s+not\s+exists\s+)?`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', 2, 'i') AS b,
         regexp_replace(stmt, '^\s*create\s+[\s\S]*?\btable\s+(?:if\s+not\s+exists\s+)?`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', '', 'i') AS body
  FROM stmts
  WHERE regexp_matches(stmt, '^\s*create\s+(?:or\s+replace\s+)?(?:temp(?:orary)?\s+)?table\s+(?:if\s+not\s+exists\s+)?`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?[\s\S]*?\bas\s*(?:\(\s*)?(?:select|with)\b', 'i')
),
refs AS (
  SELECT lower(CASE WHEN b = '' THEN 'default' ELSE a END) AS db_name,
         lower(CASE WHEN b = '' THEN a ELSE b END) AS table_name,
         list_transform(regexp_extract_all(body, '(?:\bwith|,)\s*(?:recursive\s+)?`?([A-Za-z_][A-Za-z0-9_]*)`?\s*(?:\([^)]*\)\s*)?as\s*\(', 1, 'i'), lambda x: lower(x)) AS ctes,
         unnest(regexp_extract_all(body, '\b(?:from|join)\s+`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', 0, 'i')) AS ref
  FROM ctas
),
parts AS (
  SELECT db_name, table_name, ctes,
         regexp_extract(ref, '\b(?:from|join)\s+`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', 1, 'i') AS r1,
         regexp_extract(ref, '\b(?:from|join)\s+`?([A-Za-z_][A-Za-z0-9_]*)`?(?:\s*\.\s*`?([A-Za-z_][A-Za-z0-9_]*)`?)?', 2, 'i') AS r2
  FROM refs
),
edges AS (
  SELECT DISTINCT db_name, table_name,
         lower(CASE WHEN r2 = '' THEN 'default' ELSE r1 END) AS source_db,
         lower(CASE WHEN r2 = '' THEN r1 ELSE r2 END) AS source_table
  FROM parts
  WHERE NOT (r2 = '' AND list_contains(ctes, lower(r1)))
),
walk(db_name, table_name, source_db, source_table, depth) AS (
  SELECT db_name, table_name, source_db, source_table, 1 FROM edges
  UNION
  SELECT w.db_name, w.table_name, e.source_db, e.source_table, w.depth + 1
  FROM walk w JOIN edges e ON e.db_name = w.source_db AND e.table_name = w.source_table
  WHERE w.depth < (SELECT count(*) FROM edges)
)
SELECT db_name, table_name, source_db AS depends_on_db, source_table AS depends_on_table,
       CAST(min(depth) AS INTEGER) AS depth
FROM walk
GROUP BY 1, 2, 3, 4
"""
