"""Hourly counts over the request logs, computed by Structured Streaming.

Both jobs read a log as a stream, drop re-delivered rows with a watermarked
deduplication (state is evicted once the watermark passes), and keep a running
aggregate per key and one-hour window in update mode.  Each micro-batch writes
the groups it changed under a folder named for the batch; a batch that Spark
replays after a failure overwrites its own folder, and the checkpoint holds the
aggregation state, so a stopped query resumes without counting a row twice.
The report takes, per group, the row of the last batch that changed it.

SQL activity
    Event time is ``submitted_at``; a request counts once per ``query_id``, and
    it is empty when its text is NULL or only white space.  The watermark on
    ``submitted_at`` evicts both the deduplication and the window state.

Push counts
    Event time is ``requested_at``.  A row is late when it was logged more than
    an hour after its window ended; that is decided per row from its own two
    times, so the split does not depend on how rows fall into batches.  Late
    rows go to a side table written by a second query over the same stream.
    A retried delivery repeats its row in full, ``logged_at`` included, so the
    deduplication key is (``request_id``, ``logged_at``) with the watermark on
    ``logged_at``.  Window state is one row per target and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from ..plans.catalog_log import read
from .replay import as_instant, as_wall_clock, replay_all

HOUR = "1 hour"


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def latest_per_group(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The last written row of every group across the batch folders of ``out``."""
    rows = spark.read.schema(schema.add("batch", T.LongType())).parquet(out)
    last = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (rows.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
            .drop("_n", "batch"))


def is_blank(text: Column) -> Column:
    """NULL text, or text of white space only."""
    return text.isNull() | text.rlike(r"^\s*$")


# SQL activity ---------------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_queries", T.LongType()), T.StructField("n_empty", T.LongType()),
])


def activity_counts(requests: DataFrame, delay: str = HOUR) -> DataFrame:
    """Running per-user hourly counts of a stream of SQL requests."""
    once = (requests.withColumn("_at", as_instant("submitted_at"))
            .withWatermark("_at", delay).dropDuplicates(["query_id", "_at"]))
    return (once.groupBy("user_name", F.window("_at", HOUR).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.count(F.when(is_blank(F.col("sql_text")), 1)).alias("n_empty"))
            .select("user_name", as_wall_clock(F.col("w.start")).alias("window_start"),
                    "n_queries", "n_empty"))


def start_activity(spark: SparkSession, landing: str, schema: T.StructType, root: str):
    source = spark.readStream.schema(schema).parquet(landing)
    return (activity_counts(source).writeStream.outputMode("update")
            .foreachBatch(_batch_writer(f"{root}/counts"))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_group(spark, f"{root}/counts", ["user_name", "window_start"], ACTIVITY_SCHEMA)


def stream_activity(spark: SparkSession, requests: DataFrame, root: str, *, slices: int = 8) -> DataFrame:
    """Replay ``requests`` by ``submitted_at`` through the stream; the final counts."""
    landing = f"{root}/landing"
    replay_all(requests, "submitted_at", landing,
               lambda: start_activity(spark, landing, requests.schema, root).awaitTermination(),
               slices=slices)
    return activity_report(spark, root)


def stream_sql_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly SQL request counts per user from the request log read as a stream."""
    return stream_activity(spark, read(spark, source_dir, "sql_requests"),
                           workspace.new_dir(spark, "sql-activity"))


# Push counts ----------------------------------------------------------------

PUSH_COUNT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_requests", T.LongType()), T.StructField("n_errors", T.LongType()),
])


def with_lateness(pushes: DataFrame) -> DataFrame:
    """Adds ``window_start`` (hour of ``requested_at``) and ``late``."""
    ws = F.window(as_instant("requested_at"), HOUR).start
    late = as_instant("logged_at") > ws + F.expr("INTERVAL 2 HOURS")
    return pushes.withColumn("window_start", as_wall_clock(ws)).withColumn("late", F.coalesce(late, F.lit(False)))


def push_counts(pushes: DataFrame, delay: str = HOUR) -> DataFrame:
    """Running hourly counts per target of the on-time rows of a push-log stream."""
    on_time = (with_lateness(pushes).where(~F.col("late"))
               .withColumn("_at", as_instant("logged_at"))
               .withWatermark("_at", delay).dropDuplicates(["request_id", "_at"]))
    return (on_time.groupBy("target", "window_start")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("reply").startswith("error:"), 1)).alias("n_errors")))


def start_push_counts(spark: SparkSession, landing: str, schema: T.StructType, root: str):
    source = spark.readStream.schema(schema).parquet(landing)
    counts = (push_counts(source).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(f"{root}/counts"))
              .option("checkpointLocation", f"{root}/checkpoint/counts")
              .trigger(availableNow=True).start())
    late = (with_lateness(source).where(F.col("late")).drop("late").writeStream
            .format("parquet").option("path", f"{root}/late")
            .option("checkpointLocation", f"{root}/checkpoint/late")
            .trigger(availableNow=True).start())
    return counts, late


def push_report(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_group(spark, f"{root}/counts", ["target", "window_start"], PUSH_COUNT_SCHEMA)


def late_pushes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/late")


def stream_pushes(spark: SparkSession, pushes: DataFrame, root: str, *, slices: int = 8) -> DataFrame:
    """Replay ``pushes`` by ``logged_at`` through the stream; the final counts."""
    landing = f"{root}/landing"

    def run():
        for q in start_push_counts(spark, landing, pushes.schema, root):
            q.awaitTermination()

    replay_all(pushes, "logged_at", landing, run, slices=slices)
    return push_report(spark, root)


def stream_push_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly push request and error counts per target, late deliveries set aside."""
    return stream_pushes(spark, read(spark, source_dir, "push_requests"),
                         workspace.new_dir(spark, "push-counts"))


# Reference statements (DuckDB dialect) for the final counts of both streams.

SQL_ACTIVITY_SQL = """
SELECT user_name, date_trunc('hour', submitted_at) AS window_start,
       COUNT(DISTINCT query_id) AS n_queries,
       COUNT(DISTINCT CASE WHEN sql_text IS NULL OR regexp_full_match(sql_text, '\\s*')
                           THEN query_id END) AS n_empty
FROM sql_requests
GROUP BY 1, 2
"""

PUSH_COUNTS_SQL = """
SELECT target, date_trunc('hour', requested_at) AS window_start,
       COUNT(DISTINCT request_id) AS n_requests,
       COUNT(DISTINCT CASE WHEN starts_with(reply, 'error:') THEN request_id END) AS n_errors
FROM push_requests
WHERE logged_at <= date_trunc('hour', requested_at) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""
