"""Jobs that read the CSV files held in the store listing.

Loading an export folder follows the committed-folder rules: an exact
``_SUCCESS`` marker, only direct entries ending in lower-case ``.csv``, no hidden
parts, every part parsing; columns are the union of part headers by exact name
(absent columns NULL), types are judged once over all parts, and ``row_id``
numbers records 0..n-1 by part path and position.  Results are long: one row per
folder, record and column, so folders with different columns share one frame.

The plan is built from one per-file facts table (one row per part), which is stored
once.  Only a part's folder and offset are broadcast to the file bodies, and a folder's
columns and types once per folder, so tasks hold little however many parts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.inference import type_from_aggregates
from ..operators.joins import join_summary, materialize
from ..sources import store
from .catalog_log import read
from .store_listing import MARKER


def parse_files(listing: DataFrame) -> DataFrame:
    """Header names and fields of every CSV file that parses (long format)."""
    return store.field_rows(store.csv_entries(listing))


def parse_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_files(read(spark, source_dir, "store_files"))


def parse_failures(listing: DataFrame) -> DataFrame:
    return store.failures(store.file_facts(store.csv_entries(listing)))


def file_checks(listing: DataFrame) -> DataFrame:
    entries = store.csv_entries(listing)
    facts = store.file_facts(entries)
    sizes = entries.select("path", "size_bytes")
    raw = F.col("raw_header")
    lowered = F.transform(raw, lambda n: F.lower(n))
    bad_header = F.coalesce(
        F.exists(raw, lambda n: n.rlike(r"^\s*$")) |
        (F.size(F.array_distinct(lowered)) != F.size(lowered)), F.lit(False))
    ok = ~(F.col("empty_file") | F.col("bad_utf8") | F.col("unterminated") |
           F.coalesce(F.col("n_long") > 0, F.lit(False)) | bad_header)
    return (join_summary(sizes, facts, "path")
            .select("path", "size_bytes", "empty_file", "has_bom", "bad_utf8", "crlf",
                    "unterminated", "n_records", "n_short", "n_long",
                    bad_header.alias("bad_header"), ok.alias("ok")))


def csv_file_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_checks(read(spark, source_dir, "store_files"))


def export_parts(listing: DataFrame) -> DataFrame:
    """Parts of every export folder (folder name ends in ``.csv``), with ``folder``."""
    folders = (listing.where(F.col("is_dir") & F.col("name").endswith(".csv"))
               .select(F.col("path").alias("parent")))
    return store.csv_entries(listing).join(folders, "parent").withColumn("folder", F.col("parent"))


def drift(listing: DataFrame) -> DataFrame:
    parts = export_parts(listing).where(F.col("size_bytes") > 0)
    facts = store.file_facts(parts).select("path", "columns").where(F.col("columns").isNotNull())
    j = join_summary(parts.select("path", "folder"), facts, "path")
    per = j.groupBy("folder", "columns").agg(F.count(F.lit(1)).alias("n_parts"),
                                             F.min("path").alias("first_part"))
    n = per.groupBy("folder").agg(F.count(F.lit(1)).alias("n_headers"))
    return per.join(n, "folder")


def header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return drift(read(spark, source_dir, "store_files"))


def token_census(listing: DataFrame) -> DataFrame:
    from ..dialect import NULL_TOKENS
    fields = parse_files(listing).where(F.col("value").isNotNull())
    hit = fields.where((F.col("value") == "") | F.col("value").isin(*NULL_TOKENS))
    return hit.groupBy(F.col("value").alias("token")).agg(
        F.count(F.lit(1)).alias("n_fields"), F.count_distinct("path").alias("n_files"))


def null_token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_census(read(spark, source_dir, "store_files"))


def standalone_files(listing: DataFrame) -> DataFrame:
    """CSV files whose parent is not a folder entry of the listing."""
    folders = listing.where(F.col("is_dir")).select(F.col("path").alias("parent")).distinct()
    return join_summary(store.csv_entries(listing), folders, "parent", "left_anti")


def load_files(listing: DataFrame) -> DataFrame:
    """Each standalone CSV file typed on its own: one row per record and column."""
    return store.typed_rows(standalone_files(listing))


def load_csv_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_files(read(spark, source_dir, "store_files"))


def load_failures(listing: DataFrame) -> DataFrame:
    return store.failures(store.file_facts(standalone_files(listing)))


def _stat_aggs(prefix: str = "t_") -> list:
    s = "z.col_stats"
    return [F.sum(f"{s}.present").alias(prefix + "present"),
            F.bool_and(f"{s}.int").alias(prefix + "int"), F.bool_and(f"{s}.fits").alias(prefix + "fits"),
            F.bool_and(f"{s}.wide").alias(prefix + "wide"), F.bool_and(f"{s}.num").alias(prefix + "num"),
            F.bool_and(f"{s}.bool").alias(prefix + "bool")]


def committed_parts(listing: DataFrame) -> DataFrame:
    """CSV parts (with ``folder`` and ``body``) directly in folders holding a ``_SUCCESS`` marker."""
    folders = listing.where(F.col("is_dir")).select(F.col("path").alias("folder"))
    marker = (listing.where(~F.col("is_dir") & (F.col("name") == MARKER))
              .select(F.col("parent").alias("folder")).distinct())
    return join_summary(store.csv_entries(listing).withColumnRenamed("parent", "folder"), folders.join(marker, "folder"), "folder")


def committed_part_facts(listing: DataFrame) -> DataFrame:
    """Parse facts of every part of every committed folder (one row per part)."""
    parts = committed_parts(listing)
    return materialize(join_summary(store.file_facts(parts), parts.select("folder", "path", "name"), "path"))


def folder_plan(listing: DataFrame, part_facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(part plan, folder columns, folder facts, failed folders) for every committed folder.

    ``part_facts`` are the :func:`committed_part_facts`, if the caller has them.

    The part plan has one row per part of a loadable folder: ``folder``, ``path`` and
    ``offset`` (row_id of its first record).  The folder columns have one row per loadable
    folder: ``folder``, ``folder_columns`` and ``folder_types``.  Types are merged from
    per-part column statistics, so no pass over the records is needed to type a folder.
    """
    part_facts = committed_part_facts(listing) if part_facts is None else part_facts
    bad = F.col("name").startswith("_") | F.col("name").startswith(".")
    failed_part = F.col("unterminated") | F.coalesce(F.col("n_long") > 0, F.lit(False))
    # Parts with the same header add no columns after the first of them, so only distinct headers are gathered.
    per_header = part_facts.groupBy("folder", F.coalesce("columns", F.array()).alias("c")).agg(
        F.min("path").alias("path"), F.count(F.lit(1)).alias("n_parts"), F.count(F.when(bad, 1)).alias("n_hidden"),
        F.count(F.when(failed_part, 1)).alias("n_failed"), F.sum("n_records").alias("t_rows"))
    per_folder = per_header.groupBy("folder").agg(
        *[F.sum(c).alias(c) for c in ("n_parts", "n_hidden", "n_failed")],
        F.coalesce(F.sum("t_rows"), F.lit(0)).alias("t_rows"),
        F.array_distinct(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("path", "c"))), lambda x: x["c"]))).alias("folder_columns"))
    reason = (F.when(F.col("n_hidden") > 0, F.lit("hidden part"))
              .when(F.col("n_failed") > 0, F.lit("part does not parse")))
    folder_facts = per_folder.withColumn("reason", reason)
    failed = folder_facts.where(F.col("reason").isNotNull()).select("folder", "reason")
    good = folder_facts.where(F.col("reason").isNull())
    z = part_facts.join(good.select("folder"), "folder").select(
        "folder", F.explode(F.arrays_zip("columns", "col_stats")).alias("z"))
    col_facts = (z.groupBy("folder", F.col("z.columns").alias("column_name")).agg(*_stat_aggs())
                 .join(good.select("folder", "t_rows"), "folder"))
    types = (col_facts.groupBy("folder").agg(F.map_from_entries(F.collect_list(F.struct(
        "column_name", type_from_aggregates("t_")))).alias("m")))
    columns = (good.join(types, "folder", "left")
               .select("folder", "folder_columns",
                       F.transform("folder_columns", lambda c: F.coalesce(
                           F.element_at(F.col("m"), c), F.lit("string"))).alias("folder_types")))
    # Offsets: a running sum of record counts over the parts of a folder, by path.
    # This window runs over part metadata (one row per file), not over records.
    w = Window.partitionBy("folder").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part_facts.join(good.select("folder"), "folder")
               .select("folder", "path",
                       F.coalesce(F.sum(F.coalesce("n_records", F.lit(0))).over(w), F.lit(0))
                       .cast("long").alias("offset")))
    return offsets, columns, folder_facts, failed


def part_rows(listing: DataFrame, plan: DataFrame, columns: DataFrame) -> DataFrame:
    """Long rows of the parts in ``plan``, under their folders' ``columns`` (see :func:`folder_plan`)."""
    bodies = listing.where(~F.col("is_dir")).select("path", "body")
    return store.planned_rows(join_summary(join_summary(bodies, plan, "path"), columns, "folder"))


def load_folders(listing: DataFrame) -> DataFrame:
    """Long rows of every loadable committed folder."""
    plan, columns, _, _ = folder_plan(listing)
    rows = part_rows(listing, plan, columns)
    return rows.select("folder", "row_id", "column_name", "col_type", "value")


def load_part_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_folders(read(spark, source_dir, "store_files"))


def failed_folders(listing: DataFrame) -> DataFrame:
    *_, failed = folder_plan(listing)
    return failed


def profile(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("folder", "column_name").agg(
        F.first("col_type").alias("col_type"), F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(load_part_folder(spark, source_dir))


def approx_profile(loaded: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    return loaded.groupBy("folder", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        F.percentile_approx(F.length("value"), 0.5, accuracy).cast("int").alias("median_len"))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_profile(load_part_folder(spark, source_dir))


def duplicates(loaded: DataFrame) -> DataFrame:
    """Groups of equal records per folder: the smallest row_id and the group size."""
    records = loaded.groupBy("folder", "row_id").agg(
        F.array_sort(F.collect_list(F.struct("column_name", "value"))).alias("record"))
    return (records.groupBy("folder", "record")
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1).select("folder", "first_row_id", "n_copies"))


def duplicate_records_per_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicates(load_part_folder(spark, source_dir))


def conflicts(listing: DataFrame) -> DataFrame:
    """Columns typed differently part by part than once per folder."""
    part_facts = committed_part_facts(listing)
    plan, columns, _, _ = folder_plan(listing, part_facts)
    parts = part_facts.where(F.col("n_records") > 0).join(plan.select("folder", "path"), ["folder", "path"])
    z = parts.select("folder", "path", "n_records",
                     F.explode(F.arrays_zip("columns", "col_stats")).alias("z"))
    part_types = z.select("folder", F.col("z.columns").alias("column_name"),
                          F.col("n_records").alias("t_rows"),
                          *[F.col(f"z.col_stats.{k}").alias(f"t_{k}")
                            for k in ("present", "int", "fits", "wide", "num", "bool")]) \
        .withColumn("t", type_from_aggregates("t_"))
    per = part_types.groupBy("folder", "column_name").agg(
        F.array_sort(F.collect_set("t")).alias("part_types"), F.count(F.lit(1)).alias("n_parts"))
    types = columns.select("folder", F.arrays_zip("folder_columns", "folder_types").alias("ft"))
    folder_type = F.filter("ft", lambda x: x["folder_columns"] == F.col("column_name"))[0]["folder_types"]
    return (per.where(F.size("part_types") > 1).join(types, "folder")
            .select("folder", "column_name", "part_types", "n_parts", folder_type.alias("folder_type")))


def type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicts(read(spark, source_dir, "store_files"))


def sample_records(loaded: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of records: a hash of (folder, row_id, seed)."""
    recs = loaded.select("folder", "row_id").distinct()
    u = (F.abs(F.xxhash64("folder", "row_id", F.lit(seed))) % F.lit(1 << 53)) / F.lit(float(1 << 53))
    return recs.where(u < fraction)


def sample_rows_per_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_records(load_part_folder(spark, source_dir))
