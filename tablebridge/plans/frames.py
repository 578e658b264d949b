"""Jobs over analysts' frames waiting to be pushed: declared columns and rows.

Frames are checked before they become CSV files or tables: which dtypes map to
which table types, which column names would break pasted DDL, which values a
CSV round trip or the narrow type map would change, and how the rows merge into
a keyed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog.tables import SAFE_NAME
from ..dialect import NULL_TOKENS
from .catalog_log import read

# The historical table-upload map from frame dtype to DDL type; other dtypes
# were pasted into the DDL unchanged.
DDL_TYPE = {"object": "string", "int64": "int", "float64": "float", "bool": "boolean"}

# Frame dtype to the Spark type that stores it without loss.
STORABLE_TYPE = {
    "object": "string", "string": "string",
    "int64": "bigint", "Int64": "bigint", "int32": "int", "int8": "tinyint",
    "uint8": "smallint", "uint64": "decimal(20,0)",
    "float64": "double", "Float64": "double", "float32": "float",
    "bool": "boolean", "boolean": "boolean",
    "datetime64[ns]": "timestamp_ntz", "datetime64[ns, UTC]": "timestamp",
    "timedelta64[ns]": "interval day to second",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.element_at(m, key)


def declared_columns(columns: DataFrame) -> DataFrame:
    return columns.dropDuplicates(["frame_id", "position"])


def dtype_map(columns: DataFrame) -> DataFrame:
    c = declared_columns(columns)
    ddl = F.coalesce(_lookup(DDL_TYPE, F.col("dtype")), F.col("dtype"))
    return c.select("frame_id", "position", "column_name", "dtype", ddl.alias("ddl_type"),
                    ddl.isin("string", "int", "float", "boolean").alias("ddl_valid"),
                    _lookup(STORABLE_TYPE, F.col("dtype")).alias("storable_type"))


def map_frame_dtypes(spark: SparkSession, source_dir: str) -> DataFrame:
    return dtype_map(read(spark, source_dir, "frame_columns"))


def unsafe_columns(columns: DataFrame) -> DataFrame:
    c = declared_columns(columns).withColumn("_l", F.lower("column_name"))
    first = c.groupBy("frame_id", "_l").agg(F.min("position").alias("_first"))
    j = c.join(first, ["frame_id", "_l"])
    reason = (F.when(F.col("column_name").rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("position") > F.col("_first"), F.lit("repeated"))
              .when(~F.col("column_name").rlike(SAFE_NAME.pattern), F.lit("not_identifier")))
    return (j.select("frame_id", "position", "column_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unsafe_frame_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return unsafe_columns(read(spark, source_dir, "frame_columns"))


def schema_groups(columns: DataFrame) -> DataFrame:
    c = declared_columns(columns)
    sig = (c.groupBy("frame_id")
           .agg(F.array_sort(F.collect_list(F.struct(
               "position", F.concat(F.col("column_name"), F.lit(":"), F.col("dtype")).alias("s"))))
                .alias("cols"))
           .select("frame_id", F.transform("cols", lambda x: x["s"]).alias("signature")))
    return sig.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n_frames"), F.min("frame_id").alias("min_frame_id"),
        F.max("frame_id").alias("max_frame_id"),
        F.first(F.size("signature")).cast("int").alias("n_columns"))


def frames_by_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_groups(read(spark, source_dir, "frame_columns"))


def precheck(rows: DataFrame) -> DataFrame:
    """Per frame, the values a CSV push or the narrow type map would change."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    repeats = copies.groupBy("frame_id").agg(F.sum(F.col("_c") - 1).alias("n_repeats"))

    def any_text(pred) -> Column:
        return F.coalesce(pred(F.col("label")), F.lit(False)) | F.coalesce(pred(F.col("note")), F.lit(False))

    price = F.col("price")
    per = rows.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.isnan(price), 1)).alias("n_nan"),
        F.count(F.when(price.isin(float("inf"), float("-inf")), 1)).alias("n_inf"),
        F.count(F.when((F.col("qty") < -(2 ** 31)) | (F.col("qty") > 2 ** 31 - 1), 1)).alias("n_wide_qty"),
        F.count(F.when(any_text(lambda c: c == ""), 1)).alias("n_blank_text"),
        F.count(F.when(any_text(lambda c: c.isin(*NULL_TOKENS)), 1)).alias("n_token_text"))
    return per.join(repeats, "frame_id").select(
        "frame_id", "n_rows", F.col("n_repeats").cast("long"), "n_nan", "n_inf", "n_wide_qty",
        "n_blank_text", "n_token_text")


def push_precheck(spark: SparkSession, source_dir: str) -> DataFrame:
    return precheck(read(spark, source_dir, "frame_rows"))


def distinct_labels(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return rows.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("label", rsd).alias("approx_labels"))


def approx_distinct_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_labels(read(spark, source_dir, "frame_rows"))


def export_sizing(rows: DataFrame, block_chars: int = 50_000) -> DataFrame:
    """The historical upload plan per frame: rows per block from the first row's width.

    The first row (smallest ``row_no``) is rendered as a headerless CSV line; its
    base64 length sets ``max(1, block_chars // width)`` rows per block.
    """
    from ..sinks.csv_writer import csv_width
    from ..functions.storable import to_storable
    sized = to_storable(rows).withColumn("_width", csv_width(rows.columns))
    first = sized.groupBy("frame_id").agg(F.min_by("_width", "row_no").alias("width"), F.count(F.lit(1)).alias("n_rows"))
    width = F.ceil(F.col("width") / 3) * 4
    per_block = F.greatest(F.lit(1), F.floor(F.lit(block_chars) / width)).cast("long")
    return first.select("frame_id", "n_rows",
                        width.cast("long").alias("first_row_b64_chars"),
                        per_block.alias("rows_per_block"),
                        F.ceil(F.col("n_rows") / per_block).cast("long").alias("n_blocks"))


def frame_export_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_sizing(read(spark, source_dir, "frame_rows"))
