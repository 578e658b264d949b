"""CSV-backed catalog tables: register, publish, retire, query.

* :func:`register_table` declares an external CSV table over existing headerless
  files, with the given names and types bound by position; nothing is copied.
* :func:`publish_table` writes a Spark or pandas frame as headerless CSV into a fresh version
  folder ``<root>/<db>/<table>/v-<id>/``, switches the catalog entry to it, and
  only then retires the previous version.  A failed write leaves the old table
  readable, and a table can be republished from a query on itself.
* :func:`drop_table` removes the entry and the table's own data, also in another session than the one that
  published it; files registered from elsewhere are left in place.
* :func:`query` runs SQL text and returns a lazy DataFrame.

Names are checked before anything is written: a database or table name must be
an ASCII letter or underscore followed by letters, digits or underscores.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import storage, workspace
from ..dialect import reader_options
from ..functions.client_frames import from_pandas
from ..functions.storable import quote_name, to_storable
from ..sinks.csv_writer import write_csv

# The end is written as "nothing follows", because "$" also accepts a trailing line break.
SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(?![\s\S])")

# SQL type names a table column may be declared with.
_SIMPLE_TYPES = {"string", "int", "integer", "bigint", "smallint", "tinyint", "float",
                 "double", "boolean", "date", "timestamp", "timestamp_ntz", "binary"}
#: Table property that is true if the table's files are its own.
OWN_DATA = "tablebridge.owns_data"
_DECIMAL = re.compile(r"^decimal\((\d+),(\d+)\)$")


class UnsafeName(ValueError):
    pass


def check_name(name: str, what: str = "name") -> str:
    if name is None or not SAFE_NAME.match(name):
        raise UnsafeName(f"{what} {name!r} is not a plain identifier")
    return name


def valid_sql_type(type_name: str | None) -> bool:
    """Whether a declared column type is one a CSV table can carry."""
    if type_name is None:
        return False
    t = type_name.strip().lower()
    if t in _SIMPLE_TYPES:
        return True
    m = _DECIMAL.match(t.replace(" ", ""))
    return bool(m) and 1 <= int(m.group(1)) <= 38 and 0 <= int(m.group(2)) <= int(m.group(1))


def _qualified(db: str, table: str) -> str:
    return f"`{check_name(db, 'database')}`.`{check_name(table, 'table')}`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, path: str, table: str, schema: T.StructType | str, *,
                   db: str = "default", header: bool = False, own: bool = False) -> str:
    """Replace ``db.table`` with an external CSV table over ``path``.

    ``own`` says that the data belongs to the table, which the catalog remembers for :func:`drop_table`.
    """
    name = _qualified(db, table)
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist")
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    options = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in reader_options(header=header).items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) LOCATION {_text(storage.qualify(spark, path))} "
              f"TBLPROPERTIES ({_text(OWN_DATA)} = '{str(own).lower()}')")
    return f"{db}.{table}"


def _location(spark: SparkSession, db: str, table: str) -> tuple[str, bool]:
    """Where the table's data is, and whether it belongs to the table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(db, table)}").collect()
    # The table's own facts follow its columns, one of which may also be called Location.
    names = [r["col_name"] for r in rows]
    details = {r["col_name"]: r["data_type"] for r in rows[names.index("# Detailed Table Information"):]}
    return details["Location"], f"{OWN_DATA}=true" in details.get("Table Properties", "")


def table_locations(spark: SparkSession, db: str) -> dict[str, str]:
    """Where the data of every table of ``db`` is, by table name, from one call to the catalog."""
    tables = spark.sql(f"SHOW TABLE EXTENDED IN `{check_name(db, 'database')}` LIKE '*'").where("NOT isTemporary")
    where = F.regexp_extract("information", r"(?m)^Location: (.*)$", 1)
    return {name: unquote(location) for name, location in tables.select("tableName", where).collect()}


def publish_table(spark: SparkSession, data: DataFrame | pd.DataFrame, table: str, *, root: str,
                  db: str = "default", narrow: bool = False) -> str:
    """Create or replace ``db.table`` with the rows of ``data`` as CSV files.

    A pandas frame's columns get the types of its dtypes (:mod:`tablebridge.functions.client_frames`).
    """
    name = _qualified(db, table)
    if not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist")
    if isinstance(data, pd.DataFrame):
        data = from_pandas(spark, data)
    frame = to_storable(data, narrow=narrow)
    schema = frame.schema
    version = f"{root.rstrip('/')}/{db}/{table}/v-{uuid.uuid4().hex[:12]}"
    write_csv(frame, version, header=False)
    old, own = _location(spark, db, table) if spark.catalog.tableExists(f"{db}.{table}") else (None, False)
    if own and spark.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(storage.qualify(spark, version))}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        register_table(spark, version, table, schema, db=db, own=True)
    if own:
        _remove(spark, old)
    return f"{db}.{table}"


def _remove(spark: SparkSession, folder: str) -> None:
    if workspace.owns(spark, folder) and storage.exists(spark, folder):
        storage.delete(spark, folder, recursive=True)


def fresh_database(spark: SparkSession, root: str) -> str:
    """Create a database of a new, unique name whose tables live under ``root``."""
    db = f"tb_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root.rstrip('/')}/_catalog'")
    return db


def drop_table(spark: SparkSession, table: str, *, db: str = "default") -> bool:
    """Drop ``db.table`` from any session; files registered from elsewhere stay.

    The data of a published table is deleted if the running application wrote it.  Older data is never touched: what an
    earlier application wrote stays in its folder for the store's owner.
    """
    if not spark.catalog.tableExists(f"{db}.{table}"):
        return False
    location, own = _location(spark, db, table)
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(db, table)}")
    if own:
        _remove(spark, location)
    return True


def query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over the session catalog; the result is lazy."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)
