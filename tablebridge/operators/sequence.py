"""Per-key sequence operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here
the rows are range-partitioned on (key, order) instead, so a hot key is split
over several tasks.  Each task works on its slice with a window over
(task, key); the only cross-task facts needed are the first and last row of each
range partition, a table with one row per partition.  That table is joined back
by broadcast: its size is bounded by the partition count, not by the data.

The range partitioner picks its bounds from a sample, and a recomputed input may
arrive in another order and so be cut elsewhere.  Every operator reads the
partition ids from several branches, so the arranged rows are checkpointed once
and all branches read that one copy.

* :func:`neighbours` adds the previous / next row's values within a key.
* :func:`running_max` adds a running maximum within a key (inclusive).
* :func:`running_sum` adds a running sum within a key (inclusive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import materialize

def _arranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()))


def _key_equal(a: str, b: str, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}"))
    return cond


def _edges(arranged: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per non-empty partition: its first and last rows, and its neighbours'."""
    fields = list(dict.fromkeys(keys + order + cols))
    row = F.struct(*[F.col(c) for c in fields])
    rank = F.struct(*[F.col(c) for c in keys + order])
    per = arranged.groupBy("_pid").agg(F.min_by(row, rank).alias("first"),
                                       F.max_by(row, rank).alias("last"))
    w = Window.orderBy("_pid")
    return per.select("_pid", "first", "last",
                      F.lag("last").over(w).alias("before"),
                      F.lead("first").over(w).alias("after"))


def neighbours(df: DataFrame, keys: list[str], order: list[str], *,
               prev: list[str] = (), next_: list[str] = (), partitions: int | None = None,
               prefix_prev: str = "prev_", prefix_next: str = "next_") -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: values of the adjacent rows of the same key.

    Rows are ordered by ``order`` within ``keys``; the first row of a key has
    NULL ``prev_*`` and the last has NULL ``next_*``.  ``has_prev`` and
    ``has_next`` say whether the neighbour exists.
    """
    prev, next_ = list(prev), list(next_)
    arranged = _arranged(df, keys, order, partitions)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = arranged.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in prev],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in next_],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )
    edges = _edges(arranged, keys, order, list(dict.fromkeys(prev + next_)))
    j = local.alias("r").join(F.broadcast(edges.alias("e")), "_pid", "left")
    continues_from = F.col("r._first") & F.col("e.before").isNotNull() & _key_equal("r", "e.before", keys)
    continues_to = F.col("r._last") & F.col("e.after").isNotNull() & _key_equal("r", "e.after", keys)
    base = [F.col(f"r.`{c}`") for c in df.columns]
    out = base
    out += [F.when(continues_from, F.col(f"e.before.`{c}`")).otherwise(F.col(f"r._lp_{c}"))
            .alias(prefix_prev + c) for c in prev]
    out += [F.when(continues_to, F.col(f"e.after.`{c}`")).otherwise(F.col(f"r._ln_{c}"))
            .alias(prefix_next + c) for c in next_]
    out += [(~F.col("r._first") | continues_from).alias("has_prev"),
            (~F.col("r._last") | continues_to).alias("has_next")]
    return j.select(*out)


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, name: str, *,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over this and all earlier rows of the key."""
    arranged = _arranged(df, keys, order, partitions)
    w = (Window.partitionBy("_pid", *keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = arranged.withColumn("_run", F.max(value).over(w))
    # Carry-in: the maximum over earlier partitions' rows of the same key.  Only
    # a partition's first key can continue from earlier partitions, and the
    # partitions holding one key are contiguous, so the carry is a running
    # maximum over the per-partition table of last-key maxima.
    rank = F.struct(*[F.col(c) for c in keys + order])
    last_key = F.max_by(F.struct(*[F.col(c) for c in keys]), rank)
    per = arranged.groupBy("_pid").agg(
        F.min_by(F.struct(*[F.col(c) for c in keys]), rank).alias("first_key"),
        last_key.alias("last_key"))
    seg = (arranged.alias("a").join(F.broadcast(per.alias("p")), "_pid")
           .where(_key_equal("a", "p.last_key", keys))
           .groupBy("_pid").agg(F.max(F.col(f"a.{value}")).alias("last_max")))
    table = per.join(seg, "_pid", "left")
    wk = Window.partitionBy("last_key").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn("_through", F.max("last_max").over(wk))
    # The partition just before p continues p's first key exactly when its last
    # key is that key; it then carries its own maximum and everything before it.
    wp = Window.orderBy("_pid")
    carry = table.select(
        "_pid",
        F.when(F.lag("last_key").over(wp) == F.col("first_key"),
               F.greatest(F.lag("last_max").over(wp), F.lag("_through").over(wp)))
        .alias("_carry"))
    j = local.alias("r").join(F.broadcast(carry.alias("c")), "_pid", "left")
    per_first = per.select("_pid", "first_key")
    j = j.join(F.broadcast(per_first.alias("f")), "_pid", "left")
    is_first_key = _key_equal("r", "f.first_key", keys)
    runv = F.when(is_first_key & F.col("c._carry").isNotNull(),
                  F.greatest(F.col("r._run"), F.col("c._carry"))).otherwise(F.col("r._run"))
    return j.select(*[F.col(f"r.`{c}`") for c in df.columns], runv.alias(name))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str | list[str],
                name: str | list[str], *, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows of the key.

    ``value`` and ``name`` may be lists of equal length, to add several running
    sums in one pass.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    arranged = _arranged(df, keys, order, partitions)
    w = (Window.partitionBy("_pid", *keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = arranged.select("*", *[F.sum(v).over(w).alias(f"_run{i}") for i, v in enumerate(values)])
    # Carry-in: the sum over earlier partitions' rows of the same key.  A key
    # that spans partitions is the last key of the first and the first key of
    # the rest, so totals of each partition's first and last key suffice: at
    # most two rows per partition.
    rank = F.struct(*[F.col(c) for c in keys + order])
    key = F.struct(*[F.col(c) for c in keys])
    per = arranged.groupBy("_pid").agg(F.min_by(key, rank).alias("first_key"),
                                       F.max_by(key, rank).alias("last_key"))
    edge = (arranged.alias("a").join(F.broadcast(per.alias("p")), "_pid")
            .where(_key_equal("a", "p.first_key", keys) | _key_equal("a", "p.last_key", keys))
            .groupBy("_pid", key.alias("k"), F.col("p.first_key").alias("first_key"))
            .agg(*[F.sum(F.col(f"a.{v}")).alias(f"_total{i}") for i, v in enumerate(values)]))
    wk = Window.partitionBy("k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (edge.select("_pid", "k", "first_key",
                         *[F.sum(f"_total{i}").over(wk).alias(f"_carry{i}") for i in range(len(values))])
             .where(F.col("k").eqNullSafe(F.col("first_key")))
             .select("_pid", *[f"_carry{i}" for i in range(len(values))]))
    j = local.alias("r").join(F.broadcast(per.select("_pid", "first_key").alias("f")), "_pid", "left") \
        .join(F.broadcast(carry.alias("c")), "_pid", "left")
    is_first_key = _key_equal("r", "f.first_key", keys)
    runs = [F.when(is_first_key & F.col(f"c._carry{i}").isNotNull(),
                   F.coalesce(F.col(f"r._run{i}"), F.lit(0)) + F.col(f"c._carry{i}"))
            .otherwise(F.col(f"r._run{i}")).alias(n) for i, n in enumerate(names)]
    return j.select(*[F.col(f"r.`{c}`") for c in df.columns], *runs)
