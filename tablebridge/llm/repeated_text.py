"""Remove text that repeats anywhere in the corpus, byte by byte.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in the same
document or another.  The strings of a document are taken in runs: all strings whose smallest
hashed ``CORE`` bytes are at the same position belong to one run, so equal strings always
belong to runs with equal cores, and copied text has equal runs.

1. Each task names the runs of its slice of the corpus and sorts the sequence of names with a suffix array
   (:mod:`.suffix_array`).  Runs that the slice repeats are neighbours there: they are settled at once, and one
   of each goes on.
2. Runs are counted over the corpus by their core and by their whole text.  A run whose core is unique
   holds no repeated string; a run whose text repeats holds nothing else.
3. Left are runs that differ near the edge of a copied passage.  Their strings are compared by 64-bit
   fingerprints, one run of each text, in the exchange that :mod:`.exact_dedup` uses: sorted coded values to owners,
   bitmaps back.

All counting is by hashed values with partial aggregation or one message per task, so a passage that a third
of all documents share is no larger anywhere than a rare one.

Odd input: a null text is empty, texts shorter than ``LENGTH`` bytes keep all bytes, repeated rows are documents of
their own and so remove each other's text, an empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, stored, table
from .exact_dedup import answer_senders
from .golomb import encode_sorted
from .suffix_array import repeated_symbols

LENGTH = 400
CORE = 200
SEGMENT = 2 ** 19
BLOCK_BYTES = 12 * 2 ** 20
OWNER_BYTES = 64 * 2 ** 20
REPEATED, ASK, SEND = 1, 2, 4
_LOW = np.uint64(2 ** 20 - 1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    table_ = np.random.default_rng(1).integers(0, 2 ** 64, 256, dtype=np.uint64)
    up, down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(SEGMENT, b, np.uint64)))
                for b in (base, pow(base, -1, 2 ** 64)))
    return table_, up, down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Runs:
    """The runs of strings of one text: first and last start, core hash and text hash."""

    def __init__(self, data: bytes) -> None:
        self._sums: list[tuple[int, np.ndarray]] = []
        found = []
        raw = np.frombuffer(data, np.uint8)
        table_, up, down = _powers()
        for at in range(0, max(0, len(raw) - LENGTH + 1), SEGMENT - LENGTH + 1):
            part = raw[at:at + SEGMENT]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(table_[part] * up[:len(part)], out=sums[1:])
            core = _mix((sums[CORE:] - sums[:-CORE]) * down[:len(part) - CORE + 1])
            place = np.arange(len(core), dtype=np.uint64)
            least = _sliding_minimum((core & ~_LOW) | place, LENGTH - CORE + 1)
            anchor = (least & _LOW).astype(np.int64)
            first = np.flatnonzero(np.diff(anchor, prepend=-1))
            last = np.append(first[1:], len(anchor)) - 1
            anchor = anchor[first]
            text = _mix((sums[last + LENGTH] - sums[first]) * down[first])
            text = _mix(text + (last - first).astype(np.uint64) * np.uint64(1009) + (anchor - first).astype(np.uint64))
            found.append((first + at, last + at, core[anchor], text))
            self._sums.append((at, sums))
        self.first, self.last, self.core, self.text = (
            np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)]

    def fingerprints(self, run: int) -> np.ndarray:
        """One value for each string of a run."""
        at, sums = self._sums[int(self.first[run]) // (SEGMENT - LENGTH + 1)]
        a, b = int(self.first[run]) - at, int(self.last[run]) - at + 1
        return _mix((sums[a + LENGTH:b + LENGTH] - sums[a:b]) * _powers()[2][a:b])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima over blocks."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    rows = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _data(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _named_runs(docs: DataFrame) -> DataFrame:
    """One row per run: ``key``, ``run``, ``core``, ``text``, and ``n``, the runs of the slice that it stands for."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Only the names are kept: the hash sums of a text take eight times its size.
            runs = [(r.core, r.text) for t in batch.column(1) for r in [Runs(_data(t.as_py()))]]
            count = np.array([len(core) for core, _ in runs], np.int64)
            if not count.sum():
                continue
            core, text = (np.concatenate(c) for c in zip(*runs))
            _, name_, times = np.unique(text, return_inverse=True, return_counts=True)
            n = np.ones(len(text), np.int32)
            # Names used once can't repeat anything; they are left out of the sorted sequence.
            several = np.flatnonzero(times[name_] > 1)
            for same in repeated_symbols(name_[several]):
                n[several[same]] = 0
                n[several[same.min()]] = len(same)
            key = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count)
            run = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(run.astype(np.int32)), pa.array(core.view(np.int64)),
                                              pa.array(text.view(np.int64)), pa.array(n)], names=["key", "run", "core", "text", "n"])

    return python_ready(docs).select("key", "text").mapInArrow(name, "key long, run int, core long, text long, n int")


def _marks(runs: DataFrame) -> DataFrame:
    """``key``, ``run`` and ``mark`` of every run that repeats, must be asked about, or answers for its text."""
    texts = stored(runs.where("n > 0").groupBy("core", "text").agg(F.sum("n").alias("times"), F.min(F.struct("key", "run")).alias("speaker")), "run-texts")
    cores = stored(texts.groupBy("core").agg(F.sum("times").alias("all"), (F.min("times") == 1).alias("open")).where(F.col("all") > 1), "run-cores")
    known = stored(texts.join(cores, "core").select(F.col("core").alias("c"), F.col("text").alias("t"), "times", "open", "speaker"), "run-states")
    mark = (F.when(F.col("times") > 1, REPEATED).otherwise(ASK)
            + F.when(F.col("open") & (F.struct("key", "run") == F.col("speaker")), SEND).otherwise(0))
    met = runs.where("n > 0").join(known, (F.col("core") == F.col("c")) & (F.col("text") == F.col("t"))).select("key", "run", mark.alias("mark"))
    return met.union(runs.where("n = 0").select("key", "run", F.lit(REPEATED)))


def _spoken(docs: pd.DataFrame, marks: pd.DataFrame) -> Iterator[tuple[int, Runs, np.ndarray, np.ndarray]]:
    """Row, runs, run numbers and marks of each document with marks."""
    marks = marks.sort_values(["key", "run"])
    keys, run, mark = marks["key"].to_numpy(), marks["run"].to_numpy(np.int64), marks["mark"].to_numpy(np.int64)
    for row, (key, text) in enumerate(zip(docs["key"], docs["text"])):
        a, b = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
        if a < b:
            yield row, Runs(_data(text)), run[a:b], mark[a:b]


def _sent(docs: pd.DataFrame, marks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints that a block sends, ascending, and how often the block has them."""
    found = [r.fingerprints(i) for _, r, run, mark in _spoken(docs, marks[marks["mark"] >= SEND]) for i in run]
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _owner_bounds(values: np.ndarray, owners: int) -> np.ndarray:
    width = 2 ** 64 // owners + 1
    return np.concatenate([[0], np.searchsorted(values, np.array([o * width for o in range(1, owners)], np.uint64)), [len(values)]]).astype(np.int64)


def remove_repeats(docs: DataFrame, *, return_bytes: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    ``kept`` holds the bytes left, or null without ``return_bytes``.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, owners = int(size // BLOCK_BYTES) + 1, int(size // OWNER_BYTES) + 1
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")
    marks = stored(_marks(stored(_named_runs(keyed), "runs")).select(block, "key", "run", "mark"), "run-marks")
    texts = keyed.select(block, "doc_id", "key", "text")

    def send(docs_: pd.DataFrame, marks_: pd.DataFrame) -> pd.DataFrame:
        values, times = _sent(docs_, marks_)
        at = _owner_bounds(values, owners)
        rows = [(int(docs_["block"].iloc[0]), o, encode_sorted(values[a:b]), np.packbits(times[a:b] > 1).tobytes())
                for o, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        return pd.DataFrame(rows, columns=["sender", "owner", "coded", "repeats"])

    def finish(docs_: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        marks_, replies = back[back["duplicate"].isna()], back[back["duplicate"].notna()]
        values, _ = _sent(docs_, marks_)
        at = _owner_bounds(values, owners)
        again = np.zeros(len(values), bool)
        for owner, bits in zip(replies["run"].astype(int), replies["duplicate"]):
            n = at[owner + 1] - at[owner]
            again[at[owner]:at[owner + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        data = [_data(t) for t in docs_["text"]]
        gone = {}
        for row, runs, run, mark in _spoken(docs_, marks_):
            change = np.zeros(len(data[row]) + 1, np.int32)
            whole = run[mark & REPEATED > 0]
            np.add.at(change, runs.first[whole], 1)
            np.add.at(change, runs.last[whole] + LENGTH, -1)
            for i in run[mark & ASK > 0]:
                hit = runs.first[i] + np.flatnonzero(again[np.searchsorted(values, runs.fingerprints(i))])
                change[hit] += 1
                change[hit + LENGTH] -= 1
            gone[row] = np.cumsum(change[:-1]) > 0
        out = []
        for row, (doc_id, d) in enumerate(zip(docs_["doc_id"], data)):
            g = gone.get(row)
            kept = d if g is None else np.frombuffer(d, np.uint8)[~g].tobytes()
            spans = 0 if g is None else int(g[0]) + int((g[1:] & ~g[:-1]).sum())
            out.append((doc_id, len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if return_bytes else None))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    python_ready(texts)
    messages = texts.groupBy("block").cogroup(marks.where(F.col("mark") >= SEND).groupBy("block")).applyInPandas(
        send, "sender int, owner int, coded binary, repeats binary")
    replies = stored(answer_senders(messages), "replies")
    back = marks.select("block", "key", "run", "mark", F.lit(None).cast("binary").alias("duplicate")).union(
        replies.select("to", F.lit(0).cast("long"), "by", F.lit(0), "duplicate"))
    return texts.groupBy("block").cogroup(back.groupBy("block")).applyInPandas(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that the corpus repeats."""
    return remove_repeats(table(spark, folder, "documents"), return_bytes=False).drop("kept")
