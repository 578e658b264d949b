"""Jobs over the catalog change log and the store listing.

The log records CREATE, DROP and DELETE_FILE actions; deliveries may repeat
(same ``action_id``) and clocks are skewed, so every job first takes one row per
``action_id`` and orders by ``acted_at`` with ``action_id`` breaking ties.
Table names are normalised the way the catalog resolves them: trimmed and
lower-cased, a NULL database meaning ``default``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog.tables import SAFE_NAME
from ..operators.sequence import neighbours


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def table_actions(actions: DataFrame) -> DataFrame:
    """Distinct CREATE and DROP actions with normalised names ``db`` and ``tbl``."""
    return (actions.dropDuplicates(["action_id"])
            .where(F.col("action").isin("CREATE", "DROP"))
            .withColumn("db", F.lower(F.trim(F.coalesce(F.col("db_name"), F.lit("default")))))
            .withColumn("tbl", F.lower(F.trim(F.col("table_name")))))


def snapshot(actions: DataFrame) -> DataFrame:
    """Current catalog tables: the latest action per name decides."""
    acts = table_actions(actions)
    latest = F.max_by(F.struct("action", "location", "columns", "acted_at"),
                      F.struct("acted_at", "action_id"))
    per = acts.groupBy("db", "tbl").agg(latest.alias("last"), F.count(F.lit(1)).alias("n_actions"))
    return (per.where(F.col("last.action") == "CREATE")
            .select(F.col("db").alias("db_name"), F.col("tbl").alias("table_name"),
                    F.col("last.location").alias("location"), F.col("last.columns").alias("columns"),
                    F.col("last.acted_at").alias("created_at"), "n_actions"))


def catalog_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot(read(spark, source_dir, "catalog_actions"))


def history(actions: DataFrame) -> DataFrame:
    """One row per CREATE, valid until the next action on the same name."""
    acts = table_actions(actions)
    seq = neighbours(acts, ["db", "tbl"], ["acted_at", "action_id"], next_=["acted_at"])
    return (seq.where(F.col("action") == "CREATE")
            .select("action_id", F.col("db").alias("db_name"), F.col("tbl").alias("table_name"),
                    "location", "columns", F.col("acted_at").alias("valid_from"),
                    F.col("next_acted_at").alias("valid_to"),
                    (~F.col("has_next")).alias("is_current")))


def catalog_table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history(read(spark, source_dir, "catalog_actions"))


def _deletes(actions: DataFrame) -> DataFrame:
    return (actions.dropDuplicates(["action_id"]).where(F.col("action") == "DELETE_FILE")
            .select("location", "acted_at"))


def dangling(actions: DataFrame, files: DataFrame) -> DataFrame:
    """Current tables whose location was deleted after creation, or never existed."""
    tables = snapshot(actions)
    deleted = (tables.alias("t").join(_deletes(actions).alias("d"), "location")
               .where(F.col("d.acted_at") > F.col("t.created_at"))
               .select("db_name", "table_name").distinct().withColumn("_deleted", F.lit(True)))
    present = files.select(F.col("path").alias("location")).distinct().withColumn("_present", F.lit(True))
    j = tables.join(deleted, ["db_name", "table_name"], "left").join(present, "location", "left")
    reason = (F.when(F.col("_deleted"), F.lit("deleted"))
              .when(F.col("_present").isNull(), F.lit("missing")))
    return (j.select("db_name", "table_name", "location", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dangling_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return dangling(read(spark, source_dir, "catalog_actions"),
                    read(spark, source_dir, "store_files"))


def orphans(files: DataFrame, actions: DataFrame) -> DataFrame:
    """Pushed-table files that no current table uses, with the last table that named them."""
    cands = files.where(~F.col("is_dir") & (F.col("parent") == "/FileStore/df/pushed_tables")) \
        .select("path", "size_bytes", "modified_at")
    used = snapshot(actions).select(F.col("location").alias("path")).distinct()
    acts = table_actions(actions)
    last = (acts.groupBy(F.col("location").alias("path"))
            .agg(F.max_by(F.concat_ws(".", "db", "tbl"), F.struct("acted_at", "action_id"))
                 .alias("last_table")))
    return cands.join(used, "path", "left_anti").join(last, "path", "left")


def orphan_table_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphans(read(spark, source_dir, "store_files"), read(spark, source_dir, "catalog_actions"))


def file_deletes(actions: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply DELETE_FILE actions: the report, and the listing with those entries gone."""
    dels = _deletes(actions).groupBy("location").agg(F.max("acted_at").alias("last_delete"))
    entries = files.select(F.col("path").alias("location"), "size_bytes", "is_dir")
    tables = snapshot(actions).select("location", "created_at")
    stranded = (tables.join(dels, "location")
                .where(F.col("created_at") < F.col("last_delete"))
                .groupBy("location").agg(F.count(F.lit(1)).alias("n_stranded")))
    report = (dels.join(entries, "location", "left").join(stranded, "location", "left")
              .select("location", F.col("is_dir").isNotNull().alias("existed"),
                      F.coalesce("size_bytes", F.lit(0)).cast("long").alias("bytes_freed"),
                      "is_dir", F.coalesce("n_stranded", F.lit(0)).cast("long").alias("n_stranded")))
    remaining = files.join(dels.select(F.col("location").alias("path")), "path", "left_anti")
    return report, remaining


def apply_file_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    report, _ = file_deletes(read(spark, source_dir, "catalog_actions"),
                             read(spark, source_dir, "store_files"))
    return report


VALID_TYPE = (r"(?i)^(string|int|integer|bigint|smallint|tinyint|float|double|boolean|date|"
              r"timestamp|timestamp_ntz|binary)(?![\s\S])")
DECIMAL_TYPE = r"(?i)^decimal\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)(?![\s\S])"


def valid_type(t: Column) -> Column:
    p = F.regexp_extract(t, DECIMAL_TYPE, 1)
    s = F.regexp_extract(t, DECIMAL_TYPE, 2)
    dec = t.rlike(DECIMAL_TYPE) & (p.try_cast("int").between(1, 38)) & (s.try_cast("int") >= 0) & \
        (s.try_cast("int") <= p.try_cast("int"))
    return F.coalesce(t.rlike(VALID_TYPE) | dec, F.lit(False))


def ddl_problems(actions: DataFrame) -> DataFrame:
    """CREATE actions whose column list would not make valid table DDL."""
    creates = actions.dropDuplicates(["action_id"]).where(F.col("action") == "CREATE")
    cols = F.coalesce(F.col("columns"), F.array())
    bad = F.array_sort(F.array_distinct(F.filter(
        F.transform(cols, lambda c: c["type"]), lambda t: ~valid_type(t) | t.isNull())))
    empty = F.size(F.filter(cols, lambda c: F.coalesce(c["name"], F.lit("")).rlike(r"^\s*(?![\s\S])"))).cast("int")
    lowered = F.transform(F.filter(cols, lambda c: c["name"].isNotNull()), lambda c: F.lower(c["name"]))
    repeated = F.array_sort(F.array_distinct(F.filter(
        lowered, lambda n: F.size(F.filter(lowered, lambda m: m == n)) > 1)))
    out = creates.select("action_id", "db_name", "table_name", F.filter(bad, lambda t: t.isNotNull())
                         .alias("bad_types"), empty.alias("empty_names"),
                         repeated.alias("repeated_names"))
    return out.where((F.size("bad_types") > 0) | (F.col("empty_names") > 0) |
                     (F.size("repeated_names") > 0))


def invalid_table_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    return ddl_problems(read(spark, source_dir, "catalog_actions"))


def _safe(c: Column) -> Column:
    return F.coalesce(c.rlike(SAFE_NAME.pattern), F.lit(False))


def unsafe_names(pushes: DataFrame, actions: DataFrame) -> DataFrame:
    """Database and table names that are not plain identifiers, per source."""
    p = pushes.where(F.col("target") == "table").select(
        F.lit("push").alias("source"), "db_name", "table_name")
    c = actions.where(F.col("table_name").isNotNull()).select(
        F.lit("catalog").alias("source"), "db_name", "table_name")
    both = p.unionByName(c)
    db = F.coalesce(F.col("db_name"), F.lit("default"))
    return (both.where(~_safe(db) | ~_safe(F.col("table_name")))
            .groupBy("source", "db_name", "table_name").agg(F.count(F.lit(1)).alias("n_rows")))


def unsafe_table_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return unsafe_names(read(spark, source_dir, "push_requests"),
                        read(spark, source_dir, "catalog_actions"))
