"""Mix sources to target weights by word count, repeating small sources up to a limit.

Each source gets a share of all words by its weight.  A source can give at most
``max_epochs`` times its own size; what it cannot give goes to the others by weight
(:func:`source_targets`).  Documents of a source are put in the order of a hash of
their id, and the mix takes whole passes over the source and then the part of the
order up to the exact budget.

The order is never materialised by one task.  The hash is cut into key ranges of a
few hundred documents; sizes are summed per range, the sums are accumulated over
ranges level by level (at most 1024 siblings to a window), and a running sum inside a range
completes the prefix sum.  A source that holds most documents just has more ranges.

Odd input: a null text has size 0 and is taken 0 times, a null source is a source of its
own and comes last, repeated rows are documents of their own, and an empty table gives an
empty result.  Ties of the hash are broken by ``doc_id`` and size, so reruns agree.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, free_name, stored, table, text_or_empty

RANGE_ROWS = 200
DIGIT = 10


def cycle_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for positions 0, 1, 2, ..."""
    return position % 3 + 1


def source_targets(sizes: DataFrame, max_epochs: int = 3, weight=cycle_weight) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources are visited from the one that reaches its
    limit first; those that do are given their limit, and the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, whole = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    s = (sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1).cast("double"))
         .withColumn("limit", F.col("source_size") * float(max_epochs))
         .withColumn("ratio", F.col("limit") / F.col("weight"))
         .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                     / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
         .withColumn("full", F.col("ratio") <= F.col("level")))
    shared = F.min(F.when(~F.col("full"), F.struct("ratio", "level"))).over(whole)["level"]
    return s.select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(shared * F.col("weight")).alias("target"))


def _range_starts(ranges: DataFrame, levels: int) -> DataFrame:
    """Words before each key range of its source: ``source``, ``range``, ``range_start``.

    A range's start is the sum, over the levels of its number, of the words of earlier siblings.
    """
    out = ranges.select("source", "range", F.lit(0).cast("long").alias("range_start"))
    for level in range(levels):
        siblings = (Window.partitionBy("source", F.shiftright("node", DIGIT)).orderBy("node")
                    .rowsBetween(Window.unboundedPreceding, -1))
        nodes = (ranges.groupBy("source", F.shiftright("range", DIGIT * level).alias("node"))
                 .agg(F.sum("words").alias("words"))
                 .select(F.col("source").alias("s"), "node", F.coalesce(F.sum("words").over(siblings), F.lit(0)).alias("w")))
        out = (out.join(nodes, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("range", DIGIT * level) == F.col("node")))
               .select("source", "range", (F.col("range_start") + F.col("w")).alias("range_start")))
    return out


def mix(docs: DataFrame, *, max_epochs: int = 3, seed: int = 0, weight=cycle_weight) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: ``doc_id``, ``size`` (words), ``source``, ``source_size``,
    ``target`` (words wanted from the source), ``times`` and ``taken`` (``times * size``).
    A source misses its target by half a document at most.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = stored(docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
                               key.alias("key")), "sizes")
    bits = max(0, ceil(log2(max(1, sized.count()) / RANGE_ROWS)))
    # The top bits of the hash, counted from 0, number the key range.
    ranged = sized.withColumn("range", F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long"))
    ranges = stored(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), max_epochs, weight)
    starts = _range_starts(ranges, max(1, ceil(bits / DIGIT)))
    plan = starts.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("s"), F.col("r.range").alias("r"), "range_start", "source_size", "target")
    earlier = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (ranged.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - passes * F.col("source_size")
    extra = (F.col("range_start") + F.col("within") + F.col("size") / 2 < rest).cast("long")
    times = F.when(F.col("size") > 0, F.least(passes + extra, F.lit(max_epochs))).otherwise(0)
    return placed.select("doc_id", "size", "source", "source_size", "target", times.cast("int").alias("times"),
                         (times * F.col("size")).cast("long").alias("taken"))


def take(docs: DataFrame, **mixing) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix` takes it.

    ``doc_id`` must name one document; rows that share an id are taken as often as the one taken most.
    """
    name = free_name(docs, "times")
    times = mix(docs, **mixing).where("times > 0").groupBy("doc_id").agg(F.max("times").alias(name)).alias("t")
    repeated = docs.alias("d").join(times, F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))).select("d.*", name)
    return repeated.select("*", F.explode(F.sequence(F.lit(1), name)).alias(free_name(repeated, "epoch"))).select(
        *[F.col(c) for c in docs.columns])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, weights 1, 2, 3 in turn, at most three passes over a source."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")
