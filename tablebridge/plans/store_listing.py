"""Jobs over the file-store listing alone (no file contents).

An export folder is a folder entry whose name ends in ``.csv``; its parts are
the non-folder entries directly inside whose name ends in lower-case ``.csv``.
It is committed when it directly holds a non-folder entry named exactly
``_SUCCESS`` and at least one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..streaming.replay import micros
from .catalog_log import read

MARKER = "_SUCCESS"
ROOT_PREFIX = "/FileStore/df/"


def folder_status(listing: DataFrame) -> DataFrame:
    """Commit status and part counts of every export folder."""
    folders = listing.where(F.col("is_dir") & F.col("name").endswith(".csv")).select(
        F.col("path").alias("folder"))
    kids = listing.select(F.col("parent").alias("folder"), "name", "is_dir", "size_bytes",
                          "modified_at")
    k = folders.join(kids, "folder", "left")
    is_part = ~F.col("is_dir") & F.col("name").endswith(".csv")
    is_marker = ~F.col("is_dir") & (F.col("name") == MARKER)
    ignored = (F.col("name").isNotNull() & ~is_part & ~is_marker &
               ~F.col("name").startswith("_started_") & ~F.col("name").startswith("_committed_"))
    agg = k.groupBy("folder").agg(
        F.count(F.when(is_part, 1)).alias("n_parts"),
        F.count(F.when(is_part & (F.col("name").startswith("_") | F.col("name").startswith(".")), 1))
        .alias("n_hidden"),
        F.count(F.when(ignored, 1)).alias("n_ignored"),
        F.max(F.when(is_marker, F.col("modified_at"))).alias("marker_at"),
        F.count(F.when(is_marker, 1)).alias("_markers"),
        F.coalesce(F.sum(F.when(is_part, F.col("size_bytes"))), F.lit(0)).cast("long").alias("part_bytes"),
        F.collect_list(F.when(is_part, F.col("modified_at"))).alias("_part_times"))
    late = F.size(F.filter("_part_times", lambda t: t > F.col("marker_at")))
    status = (F.when((F.col("_markers") > 0) & (F.col("n_parts") > 0), F.lit("committed"))
              .when(F.col("_markers") > 0, F.lit("empty")).otherwise(F.lit("incomplete")))
    return agg.select("folder", status.alias("status"), "n_parts", "n_hidden", "n_ignored",
                      "marker_at", F.when(F.col("marker_at").isNull(), F.lit(0))
                      .otherwise(late).cast("long").alias("n_late"), "part_bytes")


def folder_commit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return folder_status(read(spark, source_dir, "store_files"))


def usage_by_owner(listing: DataFrame) -> DataFrame:
    inside = listing.where(F.col("path").startswith(ROOT_PREFIX))
    owner = F.split(F.substring(F.col("path"), len(ROOT_PREFIX) + 1, 1 << 30), "/").getItem(0)
    e = inside.withColumn("owner", owner)
    files = e.where(~F.col("is_dir")).groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("long").alias("total_bytes"))
    status = folder_status(listing).select(F.col("folder").alias("path"), "status")
    exports = (e.where(F.col("is_dir") & F.col("name").endswith(".csv") &
                       (F.col("parent") == F.concat(F.lit(ROOT_PREFIX), F.col("owner"))))
               .join(status, "path", "left")
               .groupBy("owner").agg(F.count(F.lit(1)).alias("n_exports"),
                                     F.count(F.when(F.col("status") == "committed", 1)).alias("n_committed")))
    owners = e.select("owner").distinct()
    return (owners.join(files, "owner", "left").join(exports, "owner", "left")
            .select("owner", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                    F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
                    F.coalesce("n_exports", F.lit(0)).alias("n_exports"),
                    F.coalesce("n_committed", F.lit(0)).alias("n_committed")))


def store_usage_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return usage_by_owner(read(spark, source_dir, "store_files"))


def growth_daily(listing: DataFrame) -> DataFrame:
    days = (listing.where(~F.col("is_dir")).groupBy(F.to_date("modified_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("files_added"),
                 F.sum("size_bytes").cast("long").alias("bytes_added")))
    # One row per calendar day: a single-partition running sum over days is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cumulative_bytes", F.sum("bytes_added").over(w).cast("long"))


def store_growth_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return growth_daily(read(spark, source_dir, "store_files"))


def largest_files(listing: DataFrame, k: int = 20) -> DataFrame:
    top = (listing.where(~F.col("is_dir")).select("path", "size_bytes", "modified_at")
           .orderBy(F.col("size_bytes").desc(), F.col("path").asc()).limit(k))
    w = Window.orderBy(F.col("size_bytes").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "size_bytes",
                      "modified_at")


def largest_files_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return largest_files(read(spark, source_dir, "store_files"))


def stale_folders(listing: DataFrame, idle_hours: int = 24) -> DataFrame:
    status = folder_status(listing).where(F.col("status") == "incomplete").select("folder", "n_parts")
    own = listing.select(F.col("path").alias("folder"), "modified_at")
    kids = listing.select(F.col("parent").alias("folder"), "modified_at")
    last = own.unionByName(kids).groupBy("folder").agg(F.max("modified_at").alias("last_modified"))
    now = listing.agg(F.max("modified_at").alias("now"))
    idle = micros("now") - micros("last_modified")
    return (status.join(last, "folder").crossJoin(F.broadcast(now))
            .where(idle > idle_hours * 3_600_000_000)
            .select("folder", "last_modified", "n_parts",
                    F.floor(idle / F.lit(3_600_000_000)).cast("long").alias("idle_hours")))


def stale_uncommitted_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_folders(read(spark, source_dir, "store_files"))
