"""Near-duplicate embeddings by spherical-cap filters.

Two vectors are linked when they have the same label and a cosine of at least ``cosine``.
Candidates come from filters, each the cap of all vectors that exceed a threshold along one
direction.  The directions form a structured random product code: a randomly rotated vector is
cut into blocks, every block has a small codebook, and a direction is any combination of block
codewords.  So millions of directions are list-decoded block by block, and a vector enters
exactly the caps it reaches: those of all directions whose product with it is at least ``reach``
times the largest one.  That is a few dozen caps, and close vectors share most of theirs.

Equal vectors are merged first and counted.  A cap with many members is cut into blocks of
``block`` vectors, and each pair of blocks is compared by one matrix product, so no task
receives a whole hot cap.  Tasks return link counts and a spanning forest, never pairs.  A pair that
shares several caps is counted in the first of them only.

Odd input: vectors that are null, empty, zero, or hold a null or non-finite component, and those
with a null label, link with nothing.  Vectors of different lengths never link.  Repeated rows are
equal vectors, an empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected
from .common import python_ready, stored, table

BLOCKS = 4


@lru_cache(maxsize=8)
def _code(dim: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation (padded to whole blocks) and the codebook of each block."""
    rng = np.random.default_rng(dim)
    width = -(-dim // BLOCKS)
    rotation = np.linalg.qr(rng.standard_normal((width * BLOCKS, width * BLOCKS)))[0][:dim]
    book = rng.standard_normal((BLOCKS, words, width))
    return rotation, book / np.linalg.norm(book, axis=2, keepdims=True) / np.sqrt(BLOCKS)


def list_decode(unit: np.ndarray, words: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and direction numbers of all caps that the rows of ``unit`` lie in."""
    rotation, book = _code(unit.shape[1], words)
    parts = (unit @ rotation).reshape(len(unit), BLOCKS, -1)
    scores = np.einsum("nbw,bkw->bnk", parts, book)
    rest = np.cumsum(scores.max(axis=2)[::-1], axis=0)[::-1]  # the most that the blocks from b on can add
    threshold = reach * rest[0]
    row, direction, total = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
    for b in range(BLOCKS):
        longer = total[:, None] + scores[b][row]
        need = threshold[row] - (rest[b + 1][row] if b + 1 < BLOCKS else 0)
        at, word = np.nonzero(longer >= need[:, None])
        row, direction, total = row[at], direction[at] * words + word, longer[at, word]
    return row, direction


def _caps(classes: DataFrame, reach: float) -> DataFrame:
    # Some eight directions for each vector, so that unrelated vectors seldom meet in a cap.
    words = max(8, 2 ** int(np.ceil(np.log2(8 * classes.count() + 1) / BLOCKS)))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch.embedding.str.len()):
                for a in range(0, len(rows), 512):
                    some = rows.iloc[a:a + 512]
                    unit = _units(some.embedding)
                    row, direction = list_decode(unit, words, reach)
                    yield pd.DataFrame({"cls": some.cls.to_numpy()[row], "label": some.label.to_numpy()[row],
                                        "dim": dim, "direction": direction})

    return python_ready(classes).select("cls", F.col("label").cast("string"), "embedding").mapInPandas(
        decode, "cls long, label string, dim int, direction long")


def _units(embeddings: pd.Series) -> np.ndarray:
    v = np.stack([np.asarray(e, np.float64) for e in embeddings])
    v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps the squares in range
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _compare(cosine: float):
    cell = ["label", "direction", "left", "right"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links inside each cell of ``rows``; all vectors have the same length."""
        rows = rows.sort_values([*cell, "cls"], ignore_index=True)
        unit, cls, weight = _units(rows.embedding), rows.cls.to_numpy(), rows.copies.to_numpy(np.float64)
        direction, directions, block = rows.direction.to_numpy(), rows.directions.to_numpy(), rows.block.to_numpy()
        crossing = (rows["left"] != rows["right"]).to_numpy()
        starts = np.flatnonzero(np.diff(rows.groupby(cell, sort=False).ngroup().to_numpy(), prepend=-1))
        out = []
        for at in map(slice, starts, np.append(starts[1:], len(rows))):
            near = unit[at] @ unit[at].T >= cosine
            np.fill_diagonal(near, False)
            if crossing[at.start]:
                near &= block[at, None] != block[None, at]
            if not near.any():
                continue
            near &= ~_met_before(directions[at], direction[at.start])
            root = np.arange(len(near))
            while True:
                low = np.minimum(root, np.where(near, root[None, :], len(root)).min(axis=1))
                if (low == root).all():
                    break
                root = low
            linked = near.any(axis=1)
            out.append(pd.DataFrame({"cls": cls[at], "links": (near @ weight[at]).astype(np.int64), "root": cls[at][root]})[linked])
        return pd.concat(out) if out else pd.DataFrame({"cls": [], "links": [], "root": []})

    return compare


def _met_before(directions: np.ndarray, here: int) -> np.ndarray:
    """Which pairs also share a direction before ``here``, where they are counted."""
    earlier = [d[d < here] for d in directions]
    _, column, count = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    member = np.zeros((len(directions), int(column.max()) + 1 if len(column) else 0), np.float32)
    member[np.repeat(np.arange(len(directions)), [len(d) for d in earlier])[shared], column] = 1
    return (member @ member.T) > 0


def link_vectors(vectors: DataFrame, *, cosine: float = 0.98, reach: float = 0.92, block: int = 128) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    e = F.col("embedding")
    bad = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "label", e.cast("array<double>").alias("embedding")).withColumn("usable", usable), "vectors")
    classes = stored(rows.where("usable").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("cls"), F.count(F.lit(1)).alias("copies")), "classes")
    caps_of = stored(_caps(classes, reach), "caps")
    cap = ["label", "dim", "direction"]
    crowded = stored(caps_of.groupBy(*cap).agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "crowded")
    shared = stored(caps_of.join(crowded, cap), "shared-caps")
    mine = shared.groupBy("cls").agg(F.collect_list("direction").alias("directions"))  # a few dozen numbers
    blocks = F.ceil(F.col("members") / block).cast("int")
    member = (shared.join(mine, "cls").join(classes.select("cls", "copies", "embedding"), "cls")
              .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    # Small caps are dealt out many to a group, because each group costs a call; every cell of a crowded cap is its own.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    deal = F.when(F.col("blocks") > 1, F.xxhash64(*cap, "left", "right")).otherwise(F.pmod(F.xxhash64(*cap), F.lit(groups)))
    found = stored(member.withColumn("deal", deal).groupBy("dim", "deal").applyInPandas(
        _compare(cosine), "cls long, links long, root long"), "links")
    degree = found.groupBy("cls").agg(F.sum("links").alias("links"))
    component = connected(found, "cls", "root").withColumnRenamed("node", "cls")
    known = stored(classes.join(degree, "cls", "left").join(component, "cls", "left").select(
        F.col("label").alias("l"), F.col("embedding").alias("e"), "cls", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "cls").alias("component")), "class-links")
    out = rows.join(known, F.col("usable") & (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    component_id = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
                      (F.col("vec_id") == component_id).alias("kept"))


def links_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of equal label whose cosine is 0.98 or more."""
    return link_vectors(table(spark, folder, "embeddings"))
