"""Scan a file-store listing whose rows carry each file's bytes.

The listing has one row per entry (``path``, ``parent``, ``name``, ``is_dir``,
``size_bytes``, ``modified_at``, ``body``).  Two scans turn CSV bodies into data:

* :func:`file_facts` -- one row per file: byte-order mark, invalid UTF-8, CR LF
  line ends, an unterminated quote, record counts, short and long records, the
  raw and renamed header.  Small: one row per file.
* :func:`field_rows` -- one row per data record and column (long format).  With
  a per-file plan (folder, row offset, the folder's column list) it also fills
  absent columns with NULL and numbers rows across the parts of a folder.

Both run the tokenizer of :mod:`tablebridge.functions.csvtext` inside Arrow
batches (``mapInPandas``); a file is parsed by one task and a listing by all of them.
Bodies travel to the tokenizer in pieces, since a batch has a fixed number of rows: it
stays small however large the files are, and a worker holds one whole file at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import workspace
from ..dialect import NULL_TOKENS
from ..functions import csvtext
from ..functions.inference import ColumnStats, present_text, type_name

FACTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("empty_file", T.BooleanType()),
    T.StructField("has_bom", T.BooleanType()),
    T.StructField("bad_utf8", T.BooleanType()),
    T.StructField("crlf", T.BooleanType()),
    T.StructField("unterminated", T.BooleanType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_short", T.LongType()),
    T.StructField("n_long", T.LongType()),
    T.StructField("raw_header", T.ArrayType(T.StringType())),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("long_records", T.ArrayType(T.StructType([
        T.StructField("record", T.LongType()), T.StructField("n_fields", T.IntegerType())]))),
    T.StructField("col_stats", T.ArrayType(T.StructType([
        T.StructField("present", T.LongType()), T.StructField("int", T.BooleanType()),
        T.StructField("fits", T.BooleanType()), T.StructField("wide", T.BooleanType()),
        T.StructField("num", T.BooleanType()), T.StructField("bool", T.BooleanType())]))),
])

TYPED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("col_type", T.StringType()),
    T.StructField("value", T.StringType()),
])

FIELDS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

PLANNED_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("col_type", T.StringType()),
    T.StructField("value", T.StringType()),
])

_TOKENS = frozenset(NULL_TOKENS)
#: Bytes of a body that travel in one row; a full batch of 10,000 rows then has 10 MB.
PIECE = 1024


def csv_entries(listing: DataFrame) -> DataFrame:
    """Non-folder entries whose name ends in lower-case ``.csv``."""
    return listing.where(~F.col("is_dir") & F.col("name").endswith(".csv"))


def _in_pieces(files: DataFrame) -> DataFrame:
    """Cut each ``body``, the last column, into rows of ``PIECE`` bytes; the first has the other columns too."""
    last = F.floor(F.greatest(F.octet_length("body") - 1, F.lit(0)) / PIECE).cast("int")
    cut = files.withColumn("_piece", F.explode(F.sequence(F.lit(0), last)))
    return cut.select("_piece", *[F.when(F.col("_piece") == 0, F.col(c)).alias(c) for c in files.columns[:-1]],
                      F.substring("body", F.col("_piece") * PIECE + 1, F.lit(PIECE)).alias("body"))


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The rows that :func:`_in_pieces` cut, whole again; a NULL body is empty."""
    row, pieces = None, []
    for pdf in batches:
        for piece, *others, body in zip(*(pdf[c] for c in pdf.columns)):
            if piece == 0:
                if row is not None:
                    yield *row, b"".join(pieces)
                row, pieces = others, []
            pieces.append(body or b"")
    if row is not None:
        yield *row, b"".join(pieces)


def _facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    files = _whole(batches)
    while some := [*islice(files, 100)]:
        out = []
        for path, body in some:
            p = csvtext.parse(body)
            hdr = p.header
            rec = None
            stats = None
            if not p.empty_file and not p.unterminated:
                data = p.data
                width = len(hdr) if hdr is not None else 0
                rec = len(data)
                longs = [{"record": i, "n_fields": len(r)} for i, r in enumerate(data) if len(r) > width]
                short = sum(1 for r in data if len(r) < width)
                stats = _stats(data, width)
            else:
                longs, short = [], None
            out.append({
                "path": path, "empty_file": p.empty_file, "has_bom": p.has_bom,
                "bad_utf8": p.bad_utf8, "crlf": p.crlf, "unterminated": p.unterminated,
                "n_records": rec, "n_short": short, "n_long": None if rec is None else len(longs),
                "raw_header": hdr, "columns": csvtext.header_names(hdr) if hdr is not None else None,
                "long_records": longs, "col_stats": stats,
            })
        yield pd.DataFrame(out, columns=[f.name for f in FACTS_SCHEMA.fields])


def _stats(data: list[list[str]], width: int) -> list[dict]:
    """Type facts per header column over the records that fit the header."""
    cols = [ColumnStats() for _ in range(width)]
    for r in data:
        if len(r) > width:
            continue
        for j, v in enumerate(r):
            cols[j].add(present_text(v))
    return [c.as_dict() for c in cols]


def file_facts(entries: DataFrame) -> DataFrame:
    """One row of parse facts per file of ``entries`` (needs ``path`` and ``body``)."""
    workspace.ship_package(entries.sparkSession)
    return entries.select("path", "body").transform(_in_pieces).mapInPandas(_facts, FACTS_SCHEMA)


def parse_ok(facts: DataFrame) -> DataFrame:
    """Files that parse: not unterminated and no record longer than the header."""
    return facts.where(~F.col("unterminated") & (F.coalesce(F.col("n_long"), F.lit(0)) == 0))


def failures(facts: DataFrame) -> DataFrame:
    """Files that do not parse, with the reason."""
    reason = (F.when(F.col("unterminated"), F.lit("unterminated quote"))
              .when(F.col("n_long") > 0, F.lit("too many fields")))
    return facts.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def _fields(keep_long: bool, chunk: int = 50_000):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = {"path": [], "record": [], "position": [], "column_name": [], "value": []}

        def flush():
            df = pd.DataFrame(cols)
            for v in cols.values():
                v.clear()
            return df

        for path, body in _whole(batches):
            p = csvtext.parse(body)
            if p.empty_file or p.unterminated or p.header is None:
                continue
            names = csvtext.header_names(p.header)
            width = len(names)
            data = p.data
            if not keep_long and any(len(r) > width for r in data):
                continue
            for i, r in enumerate(data):
                if len(r) > width:
                    continue
                n = len(r)
                for j in range(width):
                    cols["path"].append(path)
                    cols["record"].append(i)
                    cols["position"].append(j)
                    cols["column_name"].append(names[j])
                    cols["value"].append(r[j] if j < n else None)
                if len(cols["path"]) >= chunk:
                    yield flush()
        if cols["path"]:
            yield flush()
    return run


def field_rows(entries: DataFrame, *, keep_long_files: bool = False) -> DataFrame:
    """One row per data record and header column of every file that parses.

    ``value`` is the field text; NULL only where a record is short.  With
    ``keep_long_files`` a file with over-long records still yields its other
    records (the long ones are left to the quarantine).
    """
    workspace.ship_package(entries.sparkSession)
    return entries.select("path", "body").transform(_in_pieces).mapInPandas(_fields(keep_long_files), FIELDS_SCHEMA)


def _typed(chunk: int = 50_000):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = {"path": [], "record": [], "column_name": [], "col_type": [], "value": []}

        def flush():
            df = pd.DataFrame(cols)
            for v in cols.values():
                v.clear()
            return df

        for path, body in _whole(batches):
            p = csvtext.parse(body)
            if p.empty_file or p.unterminated or p.header is None:
                continue
            names = csvtext.header_names(p.header)
            width = len(names)
            data = p.data
            if any(len(r) > width for r in data):
                continue
            stats = _stats(data, width)
            types = [type_name(len(data), st["present"], st) for st in stats]
            for i, r in enumerate(data):
                n = len(r)
                for j in range(width):
                    cols["path"].append(path)
                    cols["record"].append(i)
                    cols["column_name"].append(names[j])
                    cols["col_type"].append(types[j])
                    cols["value"].append(present_text(r[j]) if j < n else None)
                if len(cols["path"]) >= chunk:
                    yield flush()
        if cols["path"]:
            yield flush()
    return run


def typed_rows(entries: DataFrame) -> DataFrame:
    """Long rows of each file typed on its own; null tokens become NULL."""
    workspace.ship_package(entries.sparkSession)
    return entries.select("path", "body").transform(_in_pieces).mapInPandas(_typed(), TYPED_SCHEMA)


def _planned(chunk: int = 50_000):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = {"folder": [], "path": [], "row_id": [], "column_name": [], "col_type": [], "value": []}

        def flush():
            df = pd.DataFrame(cols)
            for v in cols.values():
                v.clear()
            return df

        for folder, path, offset, folder_cols, folder_types, body in _whole(batches):
            p = csvtext.parse(body)
            if p.empty_file or p.unterminated or p.header is None:
                continue
            names = csvtext.header_names(p.header)
            index = {n: j for j, n in enumerate(names)}
            fcols = list(folder_cols)
            ftypes = list(folder_types)
            where = [index.get(c) for c in fcols]
            for i, r in enumerate(p.data):
                n = len(r)
                rid = int(offset) + i
                for c, t, j in zip(fcols, ftypes, where):
                    v = r[j] if j is not None and j < n else None
                    if v is not None and (v == "" or v in _TOKENS):
                        v = None
                    cols["folder"].append(folder)
                    cols["path"].append(path)
                    cols["row_id"].append(rid)
                    cols["column_name"].append(c)
                    cols["col_type"].append(t)
                    cols["value"].append(v)
                if len(cols["folder"]) >= chunk:
                    yield flush()
        if cols["folder"]:
            yield flush()
    return run


def planned_rows(plan: DataFrame) -> DataFrame:
    """Long rows of folder parts, given a per-part plan.

    ``plan`` has ``folder``, ``path``, ``body``, ``offset`` (row_id of the part's
    first record), ``folder_columns`` (the folder's column list) and
    ``folder_types`` (their types).  Null tokens and empty fields become NULL; a
    folder column absent from the part is NULL.
    """
    workspace.ship_package(plan.sparkSession)
    return plan.select("folder", "path", "offset", "folder_columns", "folder_types", "body").transform(_in_pieces).mapInPandas(
        _planned(), PLANNED_SCHEMA)


def _records(columns: list[str] | None, chunk: int = 50_000):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fixed = [f"_f{i}" for i in range(len(columns))] if columns is not None else ["header", "fields"]
        names_out = ["path", "record", "n_fields", "n_header", "file_ok", "unterminated"] + fixed
        rows: list[list] = []
        for path, body in _whole(batches):
            p = csvtext.parse(body)
            if p.unterminated:
                rows.append([path, None, None, None, False, True] + [None] * len(fixed))
                continue
            if p.empty_file or p.header is None:
                continue
            names = csvtext.header_names(p.header)
            width = len(names)
            data = p.data
            ok = all(len(r) <= width for r in data)
            if columns is None:
                for i, r in enumerate(data):
                    rows.append([path, i, len(r), width, ok, False, names, list(r)])
                    if len(rows) >= chunk:
                        yield pd.DataFrame(rows, columns=names_out)
                        rows = []
                continue
            where = [names.index(c) if c in names else None for c in columns]
            for i, r in enumerate(data):
                n = len(r)
                rows.append([path, i, n, width, ok, False] +
                            [r[j] if j is not None and j < n else None for j in where])
                if len(rows) >= chunk:
                    yield pd.DataFrame(rows, columns=names_out)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names_out)
    return run


_RECORD_FIELDS = [
    T.StructField("path", T.StringType()), T.StructField("record", T.LongType()),
    T.StructField("n_fields", T.IntegerType()), T.StructField("n_header", T.IntegerType()),
    T.StructField("file_ok", T.BooleanType()), T.StructField("unterminated", T.BooleanType())]


def records(entries: DataFrame, columns: list[str]) -> DataFrame:
    """One row per data record of every file, fields picked by header name.

    ``columns`` are matched by exact (renamed) header name: each becomes a text
    column, NULL where the file lacks it or the record is short.  ``n_fields``
    and ``n_header`` let callers set aside records longer than their header;
    ``file_ok`` is false on every record of a file holding such a record.  A file
    cut off inside a quote gives one row with ``unterminated`` set and no record.
    Files are parsed whole by one task each, so the result needs no shuffle.
    """
    workspace.ship_package(entries.sparkSession)
    schema = T.StructType(_RECORD_FIELDS + [
        T.StructField(f"_f{i}", T.StringType()) for i in range(len(columns))])
    out = entries.select("path", "body").transform(_in_pieces).mapInPandas(_records(list(columns)), schema)
    return out.select(*[f.name for f in _RECORD_FIELDS],
                      *[F.col(f"_f{i}").alias(c) for i, c in enumerate(columns)])


def record_fields(entries: DataFrame) -> DataFrame:
    """Like :func:`records`, but with each file's own ``header`` names and all ``fields``."""
    workspace.ship_package(entries.sparkSession)
    schema = T.StructType(_RECORD_FIELDS + [
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType()))])
    return entries.select("path", "body").transform(_in_pieces).mapInPandas(_records(None), schema)
