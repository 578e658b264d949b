"""Null tokens and column typing of CSV text, as column expressions.

A field is missing when it is NULL, empty, or exactly one of the null tokens.
Over a column's present fields the type is the first that fits:

* ``bigint``: every field is optionally signed digits that fit 64 bits;
* ``decimal(38,0)``: such digits, at most 38 of them, some beyond 64 bits;
* ``double``: every field is a decimal or exponent number or an infinity
  (``inf``, ``infinity``, any case, optional sign), or no field is present;
* ``boolean``: every field is ``true`` or ``false`` in any case;
* ``string`` otherwise, and for a column with no records at all.

Everything here is a JVM expression, so typing a column is one aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..dialect import NULL_TOKENS

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)\z"


def present(value: Column) -> Column:
    """The field text, or NULL for an empty field or a null token."""
    return F.when(value.isNull() | (value == F.lit("")) | value.isin(*NULL_TOKENS),
                  F.lit(None).cast("string")).otherwise(value)


def type_flags(v: Column) -> dict[str, Column]:
    """Per-field facts whose conjunction over a column decides its type.

    ``v`` must already have missing fields turned into NULL; every flag is
    true for a NULL so that ``bool_and`` skips missing fields.
    """
    is_int = v.rlike(INTEGER_PATTERN)
    digits = F.length(F.regexp_replace(v, r"^[+-]", ""))
    return {
        "int": F.coalesce(is_int, F.lit(True)),
        "fits": F.coalesce(~is_int | v.try_cast("bigint").isNotNull(), F.lit(True)),
        "wide": F.coalesce(~is_int | (digits <= 38), F.lit(True)),
        "num": F.coalesce(v.rlike(NUMBER_PATTERN) | v.rlike(INFINITY_PATTERN), F.lit(True)),
        "bool": F.coalesce(F.lower(v).isin("true", "false"), F.lit(True)),
    }


def type_aggregates(v: Column, prefix: str = "") -> list[Column]:
    """Aggregates for one column: counts and the ``bool_and`` of every flag."""
    flags = type_flags(v)
    aggs = [F.count(v).alias(prefix + "present"), F.count(F.lit(1)).alias(prefix + "rows")]
    aggs += [F.bool_and(c).alias(prefix + name) for name, c in flags.items()]
    return aggs


def type_from_aggregates(prefix: str = "") -> Column:
    """The col_type name from the output of :func:`type_aggregates`."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (F.when(c("rows") == 0, F.lit("string"))
            .when(c("present") == 0, F.lit("double"))
            .when(c("int") & c("fits"), F.lit("bigint"))
            .when(c("int") & c("wide"), F.lit("decimal(38,0)"))
            .when(c("num"), F.lit("double"))
            .when(c("bool"), F.lit("boolean"))
            .otherwise(F.lit("string")))


def type_name(rows: int, present_n: int, flags: dict[str, bool]) -> str:
    """The same decision as :func:`type_from_aggregates`, on collected values."""
    if rows == 0:
        return "string"
    if present_n == 0:
        return "double"
    if flags["int"] and flags["fits"]:
        return "bigint"
    if flags["int"] and flags["wide"]:
        return "decimal(38,0)"
    if flags["num"]:
        return "double"
    if flags["bool"]:
        return "boolean"
    return "string"


def convert(v: Column, col_type: str) -> Column:
    """Turn present field text into a value of ``col_type``."""
    if col_type == "boolean":
        return F.lower(v) == F.lit("true")
    if col_type == "string":
        return v
    return v.cast(col_type)


# The same rules for field text inside Python tasks (store scans).
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INF = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)
_TOKENS = frozenset(NULL_TOKENS)
_LO, _HI = -(2 ** 63), 2 ** 63 - 1


def present_text(v: str | None) -> str | None:
    return None if v is None or v == "" or v in _TOKENS else v


class ColumnStats:
    """Running type facts of one column, mergeable across files."""

    __slots__ = ("present", "int", "fits", "wide", "num", "bool")

    def __init__(self):
        self.present = 0
        self.int = self.fits = self.wide = self.num = self.bool = True

    def add(self, v: str | None) -> None:
        if v is None:
            return
        self.present += 1
        is_int = _INT.fullmatch(v) is not None
        if is_int:
            digits = v.lstrip("+-").lstrip("0")
            # Longer numbers never fit, and very long ones can't be converted at all.
            if self.fits and (len(digits) > 19 or not (_LO <= int(v[:1].strip("+0123456789") + (digits or "0")) <= _HI)):
                self.fits = False
            if self.wide and len(v.lstrip("+-")) > 38:
                self.wide = False
        else:
            self.int = False
        if self.num and not is_int and _NUM.fullmatch(v) is None and _INF.fullmatch(v) is None:
            self.num = False
        if self.bool and v.lower() not in ("true", "false"):
            self.bool = False

    def as_dict(self) -> dict:
        return {k: getattr(self, k) for k in self.__slots__}
