"""Turn pandas frames into Spark frames whose types follow the frame's own dtypes.

Integers keep 64 bits (unsigned ones get the next wider type), floats and booleans keep their type, times
keep their microseconds and their zone.  Nullable and plain dtypes give the same type, and a categorical column
gets the type of its categories.  Everything else is text: strings as they are, lists, tuples, arrays and
mappings as compact JSON, other objects as they print.  ``None``, ``NaN``, ``NaT`` and ``NA`` become NULL.

The schema never depends on the values, so an empty frame, a column of gaps, and all pieces of
a large frame have the same types.  The index is left out.  Column names are those a CSV header of
the same names would give: blank and repeated ones are renamed.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .csvtext import header_names
from .storable import UnstorableColumn

#: Arrow and Spark type of each dtype, by its lower-case name.
TYPES: dict[str, tuple[pa.DataType, T.DataType]] = {
    "int8": (pa.int8(), T.ByteType()), "int16": (pa.int16(), T.ShortType()),
    "int32": (pa.int32(), T.IntegerType()), "int64": (pa.int64(), T.LongType()),
    "uint8": (pa.int16(), T.ShortType()), "uint16": (pa.int32(), T.IntegerType()),
    "uint32": (pa.int64(), T.LongType()), "uint64": (pa.decimal128(20, 0), T.DecimalType(20, 0)),
    "float16": (pa.float32(), T.FloatType()), "float32": (pa.float32(), T.FloatType()),
    "float64": (pa.float64(), T.DoubleType()),
    "bool": (pa.bool_(), T.BooleanType()), "boolean": (pa.bool_(), T.BooleanType()),
}
TEXT = (pa.string(), T.StringType())


def _types(dtype) -> tuple[pa.DataType, T.DataType]:
    if isinstance(dtype, pd.CategoricalDtype):
        return _types(dtype.categories.dtype)
    if isinstance(dtype, pd.DatetimeTZDtype):
        return pa.timestamp("us", tz="UTC"), T.TimestampType()
    if isinstance(dtype, np.dtype) and dtype.kind == "M":
        return pa.timestamp("us"), T.TimestampNTZType()
    if isinstance(dtype, np.dtype) and dtype.kind == "m":
        return pa.duration("us"), T.DayTimeIntervalType()
    return TYPES.get(str(dtype).lower(), TEXT)


def frame_schema(frame: pd.DataFrame) -> T.StructType:
    """The Spark schema of a pandas frame, by its dtypes alone."""
    names = header_names([str(c) for c in frame.columns])
    return T.StructType([T.StructField(n, _types(d)[1]) for n, d in zip(names, frame.dtypes)])


def _plain(value):
    if isinstance(value, np.ndarray):
        return value.tolist()
    if isinstance(value, np.generic):
        return value.item()
    return str(value)


def _text(value, name: str) -> str | None:
    if isinstance(value, str):
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        raise UnstorableColumn(f"column {name!r} holds bytes; CSV cannot hold them")
    if isinstance(value, (list, tuple, dict, np.ndarray)):
        return json.dumps(value, default=_plain, ensure_ascii=False, separators=(",", ":"))
    return None if pd.isna(value) else str(value)


def _array(column: pd.Series, name: str) -> pa.Array:
    if isinstance(column.dtype, pd.CategoricalDtype):
        codes = column.cat.codes.to_numpy()
        return _array(pd.Series(column.cat.categories), name).take(pa.array(codes, mask=codes < 0))
    kind = _types(column.dtype)[0]
    if pa.types.is_string(kind):
        return pa.array([_text(v, name) for v in column], kind)
    if pa.types.is_decimal(kind):
        return pa.array([None if pd.isna(v) else int(v) for v in column], pa.decimal128(38, 0)).cast(kind)
    # Nanoseconds below a microsecond are cut off; NaN counts as missing.
    return pa.Array.from_pandas(column, type=kind, safe=False)


def arrow_table(frame: pd.DataFrame) -> pa.Table:
    """The frame as an Arrow table with the types of :func:`frame_schema`."""
    names = header_names([str(c) for c in frame.columns])
    return pa.table([_array(frame.iloc[:, i], n) for i, n in enumerate(names)], names=names)


def from_pandas(spark: SparkSession, frame: pd.DataFrame) -> DataFrame:
    """A Spark frame with the rows of a pandas frame."""
    return spark.createDataFrame(arrow_table(frame), frame_schema(frame))
