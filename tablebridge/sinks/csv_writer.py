"""CSV outputs: whole-frame writes, size-bounded part files and one output per key.

Every output is a committed part folder (``_SUCCESS`` marker).  It is first
written to a hidden sibling folder and only then switched into place, so a frame
may overwrite the very output it reads, and a failed job leaves the old output
readable.

For size-bounded parts the JVM measures each row's CSV line, and running sums of the widths give every row the
number of its file.  Rows wider than half a file go to files of their own; all others fill files in row
order.  A file with several rows so stays within ``target_bytes``, and on average files are at least half as large.
Each file is written by one task, straight into its output's folder.  A task writes files of many outputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage, workspace
from ..dialect import writer_options
from ..functions.storable import col, to_storable
from ..operators.joins import join_summary, materialize
from ..operators.sequence import running_sum

#: Size of part files where the caller names none.
PART_BYTES = 128 * 2 ** 20
#: Folders that are moved, or tables that are declared, at the same time.
CALLS = 8


def _one_column_fix(df: DataFrame) -> DataFrame:
    # A NULL in a one-column frame would be an empty line, which readers skip;
    # the quoted empty string keeps the row and still reads back as NULL.
    if len(df.columns) != 1:
        return df
    name = df.columns[0]
    return df.select(F.coalesce(col(name).cast("string"), F.lit("")).alias(name))


def csv_field(text: str) -> str:
    """One field in this dialect: quoted only when it must be."""
    if text == "" or any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def header_line(names: list[str]) -> str:
    return ",".join(csv_field(n) if n != "" else "" for n in names)


def replace_output(spark: SparkSession, staging: str, target: str) -> str:
    """Switch a finished staging folder into ``target``; retire the old one."""
    owned_before = storage.exists(spark, target) and workspace.owns(spark, target)
    aside = None
    if storage.exists(spark, target):
        aside = f"{target.rstrip('/')}.old-{uuid.uuid4().hex[:8]}"
        storage.rename(spark, target, aside)
    parent = target.rstrip("/").rsplit("/", 1)[0]
    if parent and not storage.exists(spark, parent):
        storage.mkdirs(spark, parent)
    storage.rename(spark, staging, target)
    workspace.claim(spark, target)
    spark.catalog.refreshByPath(target)
    if aside is not None:
        if owned_before:
            storage.delete(spark, aside, recursive=True)
        else:
            storage.rename(spark, aside, f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:8]}")
    return target


def _staging_for(target: str) -> str:
    t = target.rstrip("/")
    parent, _, name = t.rpartition("/")
    return f"{parent}/.{name}.writing-{uuid.uuid4().hex[:12]}"


def csv_width(names: list[str], null_value: str = "") -> Column:
    """Bytes of the CSV line of these columns, line break included."""
    opts = {k: v for k, v in writer_options(header=False, null_value=null_value).items() if k not in ("header", "lineSep")}
    return F.octet_length(F.to_csv(F.struct(*[col(n) for n in names]), opts)) + 1


def _with_sums(rows: DataFrame, largest: int) -> DataFrame:
    """Add ``_end`` and ``_wides``: bytes in short rows, and number of wide rows, up to this row of its key."""
    if largest > PART_BYTES:
        return running_sum(rows, ["_key"], ["_at"], ["_short", "_wide"], ["_end", "_wides"])
    # Every key fits one task, so its rows need not be cut into ranges and stored on the way.
    so_far = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({"_end": F.sum("_short").over(so_far), "_wides": F.sum("_wide").over(so_far)})


def _spread(df: DataFrame, *, target_bytes: int, header_bytes: int, width: Column, order: Column | None) -> DataFrame:
    """Deal rows with a ``_key`` to the tasks that write their files, in order, at most one file of a key to each task."""
    room = max(1, target_bytes - header_bytes)
    wide = F.col("_width") > room // 2
    rows = df.withColumns({"_at": F.monotonically_increasing_id() if order is None else order, "_width": width.cast("long")})
    rows = rows.withColumns({"_short": F.when(wide, 0).otherwise(F.col("_width")), "_wide": wide.cast("long")})
    # A file of short rows takes those that begin within a step; the last one begun still fits.
    keys = rows.groupBy("_key").agg(F.greatest(room - F.max("_short"), F.lit(1)).alias("_step"), F.sum("_short").alias("_bytes"),
                                    F.sum("_wide").alias("_own"), F.sum("_width").alias("_total"))
    keys = keys.withColumn("_files", F.ceil(F.col("_bytes") / F.col("_step")))
    keys = keys.withColumn("_n", F.col("_files") + F.col("_own"))
    earlier = Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    keys = materialize(keys.withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    files, fewest, most, total, largest = keys.agg(F.sum("_n"), F.min("_n"), F.max("_n"), F.sum("_total"), F.max("_total")).first()
    if not files:
        return df
    # Files of different keys share tasks, so that many small outputs take few tasks.
    tasks = max(most, min(files, max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))))
    start = F.col("_first") % (tasks - F.col("_n") + 1)
    placed = join_summary(rows, keys.select("_key", "_step", "_files", "_n", start.alias("_start")), "_key", "left")
    kept = [col(c) for c in df.columns]
    parts = []
    if fewest == 1:
        parts.append(placed.where(F.coalesce("_n", F.lit(1)) == 1).select(*kept, "_at", F.coalesce("_start", F.lit(0)).alias("_task")))
    if most > 1:
        number = F.when(F.col("_wide") == 1, F.col("_files") + F.col("_wides") - 1).otherwise(
            F.floor((F.col("_end") - F.col("_short")) / F.col("_step")))
        parts.append(_with_sums(placed.where("_n > 1"), largest).select(*kept, "_at", (F.col("_start") + number).alias("_task")))
    return (reduce(DataFrame.unionAll, parts).repartitionById(tasks, F.col("_task").cast("int"))
            .sortWithinPartitions("_key", "_at").select(*kept))


def write_csv(df: DataFrame, path: str, *, header: bool = True, null_value: str = "",
              target_bytes: int | None = None) -> str:
    """Write ``df`` as a committed CSV part folder at ``path``, replacing it.

    With ``target_bytes`` the rows are spread over part files of about that
    size; otherwise each task writes one part.
    """
    spark = df.sparkSession
    prepared = _one_column_fix(to_storable(df))
    staging = _staging_for(path)
    if target_bytes is not None:
        names = prepared.columns
        head = len(header_line(names).encode()) + 1 if header else 0
        prepared = _spread(prepared.withColumn("_key", F.lit("all")), target_bytes=target_bytes, header_bytes=head,
                           width=csv_width(names, null_value), order=None).drop("_key")
    prepared.write.mode("errorifexists").options(**writer_options(header=header, null_value=null_value)).csv(staging)
    workspace.claim(spark, staging)
    return replace_output(spark, staging, path)


def write_csv_per_key(df: DataFrame, key_col: str, target: Callable[[str], str] | None = None, *,
                      header: bool = True, null_value: str = "", target_bytes: int = PART_BYTES,
                      order_col: str | None = None, keep_key: bool = True, compression: str = "none") -> dict[str, str]:
    """Write one CSV folder per value of ``key_col`` in one job; returns key (as text) -> folder.

    ``target`` names each key's output, which the new folder replaces as a committed one; without it the folders
    stay in a new shared folder.  The key column, which must not be null, stays in the data unless ``keep_key`` is false.
    With ``compression`` (such as ``gzip``) files take less room than ``target_bytes``, which counts their text.
    """
    spark = df.sparkSession
    names = [c for c in df.columns if keep_key or c != key_col]
    prepared = to_storable(df)
    if len(names) == 1:
        # Same reason as _one_column_fix: keep NULL rows of a one-column output.
        prepared = prepared.withColumn(names[0], F.coalesce(col(names[0]).cast("string"), F.lit("")))
    # The key is never null.  Saying so spares the writer a sort of its own, which could mix up rows of a key.
    keyed = prepared.select(F.coalesce(col(key_col).cast("string"), F.lit("")).alias("_key"), *[col(c) for c in prepared.columns])
    head = len(header_line(names).encode()) + 1 if header else 0
    placed = _spread(keyed, target_bytes=target_bytes, header_bytes=head, width=csv_width(names, null_value),
                     order=None if order_col is None else col(order_col))
    run = workspace.new_dir(spark, "per-key")
    (placed.select("_key", *[col(n) for n in names]).write.partitionBy("_key")
     .options(**writer_options(header=header, null_value=null_value), compression=compression).csv(run))
    workspace.claim(spark, run)
    folders = {unquote(e.name.removeprefix("_key=")): e.path for e in storage.list_dir(spark, run) if e.is_dir}
    if target is None:
        return folders

    def place(key: str) -> str:
        storage.touch(spark, f"{folders[key]}/_SUCCESS")
        return replace_output(spark, folders[key], target(key))

    with ThreadPoolExecutor(CALLS) as calls:
        return dict(zip(folders, calls.map(place, folders)))
