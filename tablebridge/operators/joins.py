"""Joins against a small summary table whose size is checked first.

Many jobs aggregate the data to one row per file, folder or column and then
bring those facts back to every row.  A summary like that is usually tiny, but
it grows with the number of files.  :func:`join_summary` materialises the summary
once in the shared checkpoint folder, counts it, broadcasts it when it is below
``max_rows`` and otherwise falls back to a shuffle join, where adaptive execution
splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import workspace

BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared folder."""
    workspace.root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_summary(big: DataFrame, summary: DataFrame, on, how: str = "inner", *,
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    small = materialize(summary)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
