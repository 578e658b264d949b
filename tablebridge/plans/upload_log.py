"""Who read an uploaded table before the upload was overwritten or dropped.

Uploads and statements form one timeline per table.  A running maximum over it carries the last upload, or the drop that
followed it, to every statement that reads the table, so no read is compared with more than one upload, and a
table with most of the reads is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..functions.table_names import table_names
from ..operators.joins import materialize
from ..operators.sequence import neighbours, running_max
from .catalog_log import ddl_problems, read
from .sql_log import statements

#: An event's place in time: uploads come before requests of the same time; a statement reads before it replaces.
ORDER = ["at", "step", "id", "statement", "part"]
EVENT = ["db", "tbl", *ORDER, "upload_id", "user_name"]


def timeline(uploads: DataFrame, sql: DataFrame) -> DataFrame:
    """One event per upload (``part`` 0), read (1) and end (2) of a table."""
    creates = uploads.select(F.col("upload_id").alias("action_id"), F.lit("CREATE").alias("action"), "db_name", "table_name", "columns")
    valid = uploads.join(ddl_problems(creates).select(F.col("action_id").alias("upload_id")), "upload_id", "left_anti")
    starts = valid.select(F.lower("db_name").alias("db"), F.lower("table_name").alias("tbl"), F.col("uploaded_at").alias("at"),
                          F.lit(0).alias("step"), F.col("upload_id").alias("id"), F.lit(0).alias("statement"), F.lit(0).alias("part"),
                          "upload_id", F.lit(None).cast("string").alias("user_name"))
    workspace.ship_package(sql.sparkSession)
    each = sql.select("query_id", "user_name", "submitted_at", F.posexplode(statements(F.col("sql_text"))).alias("statement", "text"))
    names = each.withColumn("n", table_names(F.col("text")))
    part = F.transform("n.read", lambda t: F.struct(t.alias("t"), F.lit(1).alias("part")))
    end = F.array(F.struct(F.col("n.ended").alias("t"), F.lit(2).alias("part")))
    events = names.select("query_id", "user_name", "submitted_at", "statement", F.inline(F.concat(part, end))).where("t IS NOT NULL")
    return starts.unionByName(events.select(
        F.col("t.db").alias("db"), F.col("t.tbl").alias("tbl"), F.col("submitted_at").alias("at"), F.lit(1).alias("step"),
        F.col("query_id").alias("id"), "statement", "part", F.lit(None).cast("long").alias("upload_id"), "user_name"))


def readers(uploads: DataFrame, sql: DataFrame) -> DataFrame:
    """One row per valid upload: when it ended, and the requests and users that read it until then."""
    events = materialize(timeline(uploads, sql).select(*EVENT))
    spans = (neighbours(events.where("part != 1"), ["db", "tbl"], ORDER, next_=["at"]).where("part = 0")
             .select("upload_id", F.col("next_at").alias("ended_at")))
    last = events.withColumn("state", F.when(F.col("part") != 1, F.struct(*ORDER, "upload_id")))
    reads = running_max(last, ["db", "tbl"], ORDER, "state", "standing").where("part = 1 AND standing.upload_id IS NOT NULL")
    counts = reads.groupBy(F.col("standing.upload_id").alias("upload_id")).agg(
        F.count_distinct("id").alias("n_requests"), F.count_distinct("user_name").alias("n_users"), F.max("at").alias("last_read_at"))
    zero = F.lit(0).cast("long")
    return (uploads.select("upload_id", "db_name", "table_name").join(spans, "upload_id").join(counts, "upload_id", "left")
            .select("upload_id", "db_name", "table_name", "ended_at", F.coalesce("n_requests", zero).alias("n_requests"),
                    F.coalesce("n_users", zero).alias("n_users"), "last_read_at"))


def upload_readers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readers of every table upload in the log."""
    return readers(read(spark, source_dir, "table_uploads"), read(spark, source_dir, "sql_requests"))
