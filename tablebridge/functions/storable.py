"""Column mappings that make a frame storable as CSV text and as a SQL table.

The default map keeps every value a CSV reader of the same dialect can bring
back: NaN becomes NULL (CSV has no NaN apart from NULL), nested values become
compact JSON text, and binary is refused.  The narrow map is the one a table
upload historically intended: 32-bit integers, 32-bit floats and dates; it fails
the job instead of wrapping integers that do not fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnstorableColumn(TypeError):
    pass


def quote_name(name: str) -> str:
    """A column name as a backticked SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote_name(name))


def _storable(c: Column, dt: T.DataType, name: str) -> tuple[Column, T.DataType]:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dt)), dt
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c), T.StringType()
    if isinstance(dt, T.BinaryType):
        raise UnstorableColumn(f"column {name!r} is binary; CSV cannot hold bytes")
    if isinstance(dt, T.StringType):
        return c, dt
    return c, dt


def _narrow(c: Column, dt: T.DataType, name: str) -> tuple[Column, T.DataType]:
    if isinstance(dt, (T.LongType, T.DecimalType)) and (
            not isinstance(dt, T.DecimalType) or dt.scale == 0):
        lo, hi = -(2 ** 31), 2 ** 31 - 1
        checked = F.when(
            c.isNull() | c.between(lo, hi), c.cast("int")
        ).otherwise(F.raise_error(F.concat(
            F.lit(f"value of {name} does not fit a 32-bit integer: "),
            c.cast("string"))).cast("int"))
        return checked, T.IntegerType()
    if isinstance(dt, T.DoubleType):
        return F.nanvl(c, F.lit(None).cast("double")).cast("float"), T.FloatType()
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c), T.DateType()
    return _storable(c, dt, name)


def to_storable(df: DataFrame, *, narrow: bool = False) -> DataFrame:
    """Map every column of ``df`` to a storable type, keeping names and order."""
    mapper = _narrow if narrow else _storable
    cols = []
    for f in df.schema.fields:
        c, _ = mapper(col(f.name), f.dataType, f.name)
        cols.append(c.alias(f.name))
    return df.select(*cols)
