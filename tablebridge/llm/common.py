"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..workspace import stored

__all__ = ["SPACES", "WORD", "free_name", "numbered", "python_ready", "stored", "table", "text_or_empty"]

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]++"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def python_ready(df: DataFrame) -> DataFrame:
    """Make this package importable by the Python workers that will run on ``df``."""
    workspace.ship_package(df.sparkSession)
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows of ``docs`` with a number each, and that column's name.

    The numbers are stored with the rows, because a second reading could number them otherwise.
    """
    name = free_name(docs, "_row")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name
