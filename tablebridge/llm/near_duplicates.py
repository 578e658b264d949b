"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its five-word shingles; two texts are linked when their sets have a Jaccard
similarity of at least ``similarity``.  Equal sets are merged first.  Then:

1. *Branching.*  In each of ``TREES`` independent trees a set walks down a path: the path so far picks
   which minwise token to look at, and its value picks the child.  Similar sets stay together with the
   probability of their similarity at each step, unrelated ones part at once.  Nodes that are still
   large after ``DEPTH`` steps branch on for up to ``LEVELS`` steps.  What stays large then holds sets that are
   very similar, and random parts of it suffice to group them.
2. *Comparing.*  Sets that meet in a node are compared by their signatures.  What looks at least half
   similar is joined to candidate groups; a node passes on a spanning forest, not its pairs.
3. *Confirming.*  The full sets of a candidate group meet, and every pair is measured exactly.  Large groups are
   cut into blocks.  Two random blockings connect most of the group; each set that is still outside
   the group's core is then compared with all blocks, so no link that matters is missed.

Odd input: texts without words (null, empty, white space) have the empty set and link with nothing; with fewer
than five words the whole text is one shingle; repeated rows have equal sets; a row without ``doc_id`` gets
the component of its set but never names one; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected
from .common import numbered, python_ready, stored, table

WIDTH = 5
TOKENS = 64
TREES = 24
DEPTH = 4
NODE = 256
LEVELS = 2
BLOCK = 192
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1, 2 ** 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Words(dict):
    """Remembers the 64-bit hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_WORDS = _Words()


def shingles(text: str | None) -> np.ndarray:
    """The set of hashed shingles of a text, ascending.  Only A-Z are lower-cased; ASCII white space parts words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(WIDTH, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * _STEP + h[i:i + len(out)]
    return np.unique(_scramble(out))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signature(members: np.ndarray) -> np.ndarray:
    """16 bits of the minwise token of a set under each of ``TOKENS`` hash functions."""
    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(members), 4096):
        low = np.minimum(low, (members[None, a:a + 4096] * _SEEDS[:, None]).min(axis=1))
    return (_scramble(low) >> np.uint64(48)).astype("<u2")


def descend(path: np.ndarray, tokens: np.ndarray, turn: int) -> np.ndarray:
    """The child of each node in ``path`` for the sets with these signatures (one row each)."""
    at = (_scramble(path + np.uint64(turn)) % np.uint64(TOKENS)).astype(np.int64)
    return _scramble(path * _STEP + tokens[np.arange(len(path)), at] + np.uint64(turn + 1))


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures = [], [], []
            for text in batch.column(1):
                members = shingles(text.as_py())
                counts.append(len(members))
                digests.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
                signatures.append(signature(members).tobytes() if len(members) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])

    return python_ready(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _walk(sets: DataFrame, first: bool) -> DataFrame:
    """Nodes of each set: the first ``DEPTH`` steps of every tree, or one more step from ``node``."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _tokens(batch.column(1))
            if first:
                paths = []
                for tree in range(TREES):
                    path = np.full(len(tokens), 1000 * tree + 1, np.uint64)
                    for _ in range(DEPTH):
                        path = descend(path, tokens, 0)
                    paths.append(path)
            else:
                node = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
                paths = [descend(node, tokens, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(batch.column(0).to_numpy(zero_copy_only=False), len(paths))),
                 pa.array(np.concatenate(paths).view(np.int64) if len(tokens) else [], pa.int64())], names=["cls", "node"])

    return sets.select("cls", "signature", *([] if first else ["node"])).mapInArrow(walk, "cls long, node long")


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, TOKENS)


def _nodes(sets: DataFrame) -> DataFrame:
    """``cls`` and ``node`` of all sets that meet others; large nodes have branched on."""
    small, walked = [], _walk(sets, first=True)
    for level in range(LEVELS + 1):
        walked = stored(walked, "paths")
        sizes = stored(walked.groupBy(F.col("node").alias("n")).agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "nodes")
        met = walked.join(sizes, F.col("node") == F.col("n"))
        last = level == LEVELS or sizes.where(F.col("size") > NODE).isEmpty()
        part = F.pmod(F.xxhash64("cls", "node"), F.ceil(F.col("size") / NODE)) if last else F.lit(0)
        small.append((met if last else met.where(F.col("size") <= NODE)).select("cls", F.xxhash64("node", part).alias("node")))
        if last:
            break
        walked = _walk(met.where(F.col("size") > NODE).join(sets, "cls"), first=False)
    out = small[0]
    for more in small[1:]:
        out = out.union(more)
    return out


def _forest(near: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric boolean matrix."""
    root = np.arange(len(near))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(root)).min(axis=1))
        if (low == root).all():
            return root
        root = low


def _candidates(nodes: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Pairs that connect all sets which meet in a node and look similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches):
            table_ = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if table_ is None or not len(table_):
                continue
            node = table_.column(0).to_numpy()
            cut = len(node) if batch is None else int(np.searchsorted(node, node[-1]))
            rest, done = table_.slice(cut), table_.slice(0, cut)
            cls, tokens, node = done.column(1).to_numpy(), _tokens(done.column(2)), node[:cut]
            starts = np.flatnonzero(np.diff(node, prepend=node[0] - 1 if cut else 0))
            sizes = np.diff(np.append(starts, cut))
            ends = np.repeat(starts + sizes, sizes)
            a = np.flatnonzero(np.repeat(sizes, sizes) <= 8)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for step in range(1, 8):
                a = a[a + step < ends[a]]
                close = a[(tokens[a] == tokens[a + step]).mean(axis=1) >= at_least]
                found.append((cls[close], cls[close + step]))
            for s, n in zip(starts[sizes > 8], sizes[sizes > 8]):
                t = tokens[s:s + n]
                root = _forest(np.stack([(t == row).mean(axis=1) >= at_least for row in t]))
                moved = np.flatnonzero(root != np.arange(n))
                found.append((cls[s + moved], cls[s + root[moved]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    dealt = nodes.join(sets, "cls").select("node", "cls", "signature").repartition("node").sortWithinPartitions("node", "cls")
    return dealt.mapInArrow(compare, "a long, b long").where("a != b").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _confirm(similarity: float):
    percent = round(similarity * 100)

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        """Link all pairs of a cell that reach the similarity: each set with the smallest set of its part."""
        out = []
        for _, cell in rows.groupby("cell"):
            cell = cell.sort_values("cls", ignore_index=True).drop_duplicates("cls", ignore_index=True)
            sets = [np.frombuffer(s, "<u8") for s in cell["members"]]
            size = np.array([len(s) for s in sets])
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
            _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
            keep = count[column] > 1
            column, owner = np.unique(column[keep], return_inverse=True)[1], owner[keep]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                lo, hi = np.searchsorted(column, [a, a + 4096])
                has = np.zeros((len(sets), 4096), np.float32)
                has[owner[lo:hi], column[lo:hi] - a] = 1
                common += has @ has.T
            near = 100 * common.astype(np.int64) >= percent * (size[:, None] + size[None, :] - common.astype(np.int64))
            root = _forest(near)
            out.append(pd.DataFrame({"a": cell.cls, "b": cell.cls.to_numpy()[root]})[root != np.arange(len(root))])
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    return confirm


def _links(members: DataFrame, similarity: float) -> DataFrame:
    """Exact links inside the candidate groups; ``members`` has ``cls``, ``grp``, ``blocks`` and the set ``members``."""
    pair = "a long, b long"
    deal = F.pmod(F.xxhash64("cell"), F.lit(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8))

    def cells(rows: DataFrame) -> DataFrame:
        return rows.withColumn("deal", F.when(F.col("blocks") > 1, F.xxhash64("cell")).otherwise(deal)).groupBy("deal").applyInPandas(
            _confirm(similarity), pair)

    blocked = members.withColumn("turn", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    block = F.pmod(F.xxhash64("cls", "turn"), F.col("blocks"))
    first = stored(cells(blocked.select("cls", "members", "blocks", F.xxhash64("grp", "turn", block).alias("cell"))), "links")
    large = members.where("blocks > 1")
    if large.select("cls").isEmpty():
        return first
    # In a large group, compare what is not yet in its core with every block.
    part = stored(connected(first, "a", "b"), "parts")
    placed = stored(large.select("cls", "grp", "blocks").join(part.withColumnRenamed("node", "cls"), "cls", "left")
                    .withColumn("component", F.coalesce("component", "cls")), "placed")
    cores = (placed.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("grp").agg(F.max_by("component", "n").alias("core")))
    outside = stored(placed.join(cores, "grp").where("component != core").select("cls", "grp"), "outside")
    chunks = outside.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"))
    block = F.pmod(F.xxhash64("cls", F.lit(0)), F.col("blocks")).cast("int")
    chunk = F.pmod(F.xxhash64("cls", F.lit(2)), F.col("chunks")).cast("int")
    known = large.join(chunks, "grp")
    targets = known.withColumn("block", block).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    queries = (known.join(outside.select("cls"), "cls", "left_semi").withColumn("chunk", chunk)
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))))
    both = targets.select("cls", "members", "blocks", "grp", "block", "chunk").unionByName(
        queries.select("cls", "members", "blocks", "grp", "block", "chunk"))
    rest = cells(both.select("cls", "members", "blocks", F.xxhash64("grp", "block", "chunk", F.lit("rest")).alias("cell")))
    return part.toDF("a", "b").union(stored(rest, "links"))  # the parts connect the same sets as the links they come from


def find_near_copies(docs: DataFrame, *, similarity: float = 0.75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``."""
    sketches = stored(_sketches(docs), "sketches")
    sets = stored(sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
                  .agg(F.min("doc_id").alias("cls"), F.first("signature").alias("signature")), "sets")
    signed = sets.select("cls", "signature")
    pairs = stored(_candidates(_nodes(signed), signed, similarity - 0.25), "candidates")
    group = stored(connected(pairs, "a", "b"), "groups")
    sizes = group.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    wanted = stored(group.join(sizes, "component").select(F.col("node").alias("cls"), F.col("component").alias("grp"), "blocks"), "wanted")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_ = pa.array([shingles(t.as_py()).tobytes() for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets_], names=["cls", "grp", "blocks", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("cls"), "text").join(wanted, "cls")
    members = stored(texts.select("cls", "grp", "blocks", "text").mapInArrow(full, "cls long, grp long, blocks long, members binary"), "members")
    merged = connected(_links(members, similarity), "a", "b")
    names = stored(sets.join(merged, F.col("cls") == F.col("node"), "left").select(
        F.col("digest").alias("d"), F.coalesce("component", "cls").alias("component")), "components")
    component = F.coalesce("component", "doc_id")
    return sketches.join(names, F.col("digest") == F.col("d"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each component; ``doc_id`` may be null or repeated."""
    rows, row = numbered(docs)
    judged = find_near_copies(rows.select(F.col(row).alias("doc_id"), "text"), **settings)
    gone = judged.where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return rows.join(gone, row, "left_anti").select(*[F.col(c) for c in docs.columns])


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word shingles."""
    return find_near_copies(table(spark, folder, "documents"))
