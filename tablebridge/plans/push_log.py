"""Jobs over the push request log.

Retried deliveries repeat a request in full, so each job first keeps one row
per ``request_id``; that de-duplication is a partial aggregate, so copies of one
request collapse before any shuffle.  Paths and names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.replay import micros
from ..operators.components import components
from ..operators.sequence import neighbours
from .catalog_log import read


def requests(pushes: DataFrame) -> DataFrame:
    return pushes.dropDuplicates(["request_id"])


def _seconds(later: str, earlier: str):
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def collisions(pushes: DataFrame) -> DataFrame:
    """Paths targeted by two or more distinct (db, table) pairs."""
    t = (pushes.where(F.col("target") == "table")
         .select("path", F.concat("db_name", F.lit("."), "table_name").alias("t"))
         .where(F.col("t").isNotNull()).distinct())
    return (t.groupBy("path").agg(F.array_sort(F.collect_set("t")).alias("tables"),
                                  F.count(F.lit(1)).alias("n_tables"))
            .where(F.col("n_tables") >= 2))


def location_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return collisions(read(spark, source_dir, "push_requests"))


def late_deliveries(pushes: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    r = requests(pushes).withColumn("lag", _seconds("logged_at", "requested_at"))
    return (r.groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("lag") > late_after_s, 1)).alias("n_late"),
                 F.max("lag").alias("max_lag_seconds"))
            .withColumn("late_share", F.col("n_late") / F.col("n_requests")))


def late_push_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_deliveries(read(spark, source_dir, "push_requests"))


def outcomes(pushes: DataFrame) -> DataFrame:
    r = requests(pushes)
    return (r.groupBy("user_name", F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("reply") == "ok", 1)).alias("n_ok"),
                 F.count(F.when(F.col("reply").startswith("error:"), 1)).alias("n_errors"),
                 F.count(F.when(F.col("reply").isNull(), 1)).alias("n_unanswered")))


def push_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes(read(spark, source_dir, "push_requests"))


def latency_percentiles(pushes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of logging delay per target, each a real value."""
    r = requests(pushes).withColumn("latency", _seconds("logged_at", "requested_at"))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("target").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("target", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def push_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency_percentiles(read(spark, source_dir, "push_requests"))


def overwrites(pushes: DataFrame) -> DataFrame:
    """Pushes per path, distinct frames, first/last time and the longest quiet gap."""
    r = requests(pushes).select("path", "request_id", "frame_id", "requested_at")
    seq = neighbours(r, ["path"], ["requested_at", "request_id"], prev=["requested_at"])
    gaps = seq.withColumn("gap", F.when(F.col("has_prev"), _seconds("requested_at", "prev_requested_at")))
    return (gaps.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_pushes"), F.count_distinct("frame_id").alias("n_frames"),
                 F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
                 F.max("gap").alias("max_gap_s")))


def overwrites_per_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return overwrites(read(spark, source_dir, "push_requests"))


def contents(pushes: DataFrame) -> DataFrame:
    """What each path holds now: the latest successful push wins."""
    r = requests(pushes)
    ok = F.when(F.col("reply") == "ok", F.struct("requested_at", "request_id", "frame_id"))
    agg = r.groupBy("path").agg(F.count(F.lit(1)).alias("n_pushes"), F.max(ok).alias("cur"))
    return agg.select("path", "n_pushes", F.col("cur.request_id").alias("request_id"),
                      F.col("cur.frame_id").alias("frame_id"),
                      F.col("cur.requested_at").alias("requested_at"))


def path_contents_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return contents(read(spark, source_dir, "push_requests"))


def frame_schemas(columns: DataFrame) -> DataFrame:
    """Per frame, a map name -> dtype; a repeated name keeps its first position's dtype."""
    c = columns.dropDuplicates(["frame_id", "position", "column_name", "dtype"])
    first = c.groupBy("frame_id", "column_name").agg(
        F.min_by("dtype", F.struct("position", "dtype")).alias("dtype"))
    return first.groupBy("frame_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "dtype"))).alias("schema"))


def schema_changes(pushes: DataFrame, columns: DataFrame) -> DataFrame:
    """Pushes whose frame's columns differ from the previous push to the same path."""
    r = requests(pushes).select("path", "request_id", "frame_id", "requested_at")
    seq = neighbours(r, ["path"], ["requested_at", "request_id"], prev=["request_id", "frame_id"])
    seq = seq.where(F.col("has_prev"))
    schemas = frame_schemas(columns)
    new = schemas.select(F.col("frame_id").alias("frame_id"), F.col("schema").alias("new"))
    old = schemas.select(F.col("frame_id").alias("prev_frame_id"), F.col("schema").alias("old"))
    j = seq.join(new, "frame_id", "left").join(old, "prev_frame_id", "left")
    empty = F.create_map().cast("map<string,string>")
    nm, om = F.coalesce("new", empty), F.coalesce("old", empty)
    added = F.array_sort(F.array_except(F.map_keys(nm), F.map_keys(om)))
    removed = F.array_sort(F.array_except(F.map_keys(om), F.map_keys(nm)))
    both = F.array_intersect(F.map_keys(nm), F.map_keys(om))
    retyped = F.array_sort(F.filter(both, lambda k: ~F.element_at(nm, k).eqNullSafe(F.element_at(om, k))))
    out = j.select("path", "request_id", F.col("prev_request_id").alias("previous_id"),
                   added.alias("added"), removed.alias("removed"), retyped.alias("retyped"))
    return out.where((F.size("added") > 0) | (F.size("removed") > 0) | (F.size("retyped") > 0))


def frame_schema_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_changes(read(spark, source_dir, "push_requests"),
                          read(spark, source_dir, "frame_columns"))


def _table_node(db: str, table: str):
    """``db.table`` in lower case; null for a row that names no table."""
    return F.concat(F.lower(F.trim(F.coalesce(F.col(db), F.lit("default")))), F.lit("."), F.lower(F.trim(F.col(table))))


def sharing_groups(actions: DataFrame, pushes: DataFrame) -> DataFrame:
    """Tables that ever shared backing storage, directly or through a chain of paths."""
    created = (actions.where(F.col("action") == "CREATE")
               .select(_table_node("db_name", "table_name").alias("table"),
                       F.col("location").alias("path")))
    pushed = (pushes.where(F.col("target") == "table")
              .select(_table_node("db_name", "table_name").alias("table"), "path"))
    groups = components(created.unionByName(pushed), "table", "path")
    return groups.select(F.col("node").alias("table"), "group_id", "group_size")


def storage_sharing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return sharing_groups(read(spark, source_dir, "catalog_actions"),
                          read(spark, source_dir, "push_requests"))


# Components by reachability over table pairs that share a path.
SHARING_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT lower(trim(coalesce(db_name, 'default'))) || '.' || lower(trim(table_name)) AS t, location AS p
  FROM catalog_actions WHERE action = 'CREATE' AND table_name IS NOT NULL AND location IS NOT NULL
  UNION
  SELECT lower(trim(coalesce(db_name, 'default'))) || '.' || lower(trim(table_name)), path
  FROM push_requests WHERE target = 'table' AND table_name IS NOT NULL AND path IS NOT NULL
), tt AS (SELECT DISTINCT a.t AS a, b.t AS b FROM e a JOIN e b USING (p)),
reach(t, r) AS (SELECT a, b FROM tt UNION SELECT reach.t, tt.b FROM reach JOIN tt ON reach.r = tt.a)
SELECT t AS "table", min(r) AS group_id, CAST(count(DISTINCT r) AS BIGINT) AS group_size
FROM reach GROUP BY t
"""
