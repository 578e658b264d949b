"""Exact deduplication by an exchange of compressed fingerprints.

Two texts are equal when they are identical after white space is deleted.  The texts
themselves are shuffled only where a copy is suspected:

1. One pass over the texts writes each document's facts: 64-bit fingerprint, SHA-256
   and length.
2. Every task reads a slice of the facts and sends each owner (a range of fingerprint
   values) its distinct fingerprints, sorted and Golomb-coded, with a bit for those that
   the slice itself repeats.
3. Owners answer each sender with a bitmap of the fingerprints that occur elsewhere too.
   A fingerprint shared by a third of all documents is one value in each message.
4. The senders' documents under a set bit are the suspects.  Only their texts are grouped
   by their bytes, which confirms the copies.

Of equal texts the row with the most characters in the original text stays; ties go to the
smallest ``doc_id``, then to the row read first.  Odd input: a null text counts as empty (all
empty texts are equal), a null ``doc_id`` loses ties, repeated rows are copies of each other,
an empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, numbered, python_ready, stored, table, text_or_empty
from .golomb import decode_sorted, encode_sorted

FINGERPRINTS_PER_OWNER = 1_000_000


def _facts(docs: DataFrame, row_id: Column) -> DataFrame:
    body = F.regexp_replace(text_or_empty(), SPACES, "")
    return docs.select("doc_id", text_or_empty().alias("text"), body.alias("body"), row_id.alias("row_id")).select(
        "doc_id", F.xxhash64("body").alias("fingerprint"), F.sha2("body", 256).alias("text_sha256"),
        F.char_length("text").alias("n_chars"), "row_id")


def _messages(facts: DataFrame, owners: int) -> DataFrame:
    """One row per slice and owner: coded fingerprints, repeat bits, and the documents behind them."""
    width = 2 ** 64 // owners + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1)) for b in batches]
        if not slices:
            return
        prints = np.concatenate([s[0] for s in slices]).view(np.uint64)
        ids = pa.chunked_array([s[1] for s in slices]).combine_chunks()
        order = np.argsort(prints, kind="stable")
        prints, ids = prints[order], ids.take(pa.array(order))
        values, first, count = np.unique(prints, return_index=True, return_counts=True)
        ends = np.append(first, len(prints))
        cuts = np.searchsorted(values, np.array([o * width for o in range(1, owners)], dtype=np.uint64))
        bounds = [0, *cuts.tolist(), len(values)]
        sender = TaskContext.get().partitionId()
        for owner, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                rows = ids.slice(int(ends[a]), int(ends[b] - ends[a]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([sender], pa.int32()), pa.array([owner], pa.int32()),
                    pa.array([encode_sorted(values[a:b])], pa.binary()),
                    pa.array([np.packbits(count[a:b] > 1).tobytes()], pa.binary()),
                    pa.array([count[a:b].astype("<u4").tobytes()], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
                    names=["sender", "owner", "coded", "repeats", "counts", "doc_ids"])

    return python_ready(facts).select("fingerprint", F.col("doc_id").cast("long")).mapInArrow(
        send, "sender int, owner int, coded binary, repeats binary, counts binary, doc_ids array<long>")


def answer_senders(messages: DataFrame) -> DataFrame:
    """One row per message: a bit for each fingerprint that occurs more than once anywhere."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [decode_sorted(c) for c in rows.coded]
        again = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(s)).astype(bool)
                 for r, s in zip(rows.repeats, sent)]
        values, count = np.unique(np.concatenate(sent), return_counts=True)
        bits = [np.packbits(a | (count[np.searchsorted(values, s)] > 1)).tobytes() for s, a in zip(sent, again)]
        return pd.DataFrame({"to": rows.sender, "by": rows.owner, "duplicate": bits})

    return (messages.select("sender", "owner", "coded", "repeats").groupBy("owner")
            .applyInPandas(answer, "to int, by int, duplicate binary"))


def _suspects(messages: DataFrame, replies: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.frombuffer(batch.column(0)[row].as_py(), "<u4")
                bits = np.unpackbits(np.frombuffer(batch.column(1)[row].as_py(), np.uint8), count=len(counts))
                ids = batch.column(2)[row].values
                yield pa.RecordBatch.from_arrays(
                    [ids.filter(pa.array(np.repeat(bits, counts).astype(bool)))], names=["suspect"])

    back = messages.join(replies, (F.col("sender") == F.col("to")) & (F.col("owner") == F.col("by")))
    return back.select("counts", "duplicate", "doc_ids").mapInArrow(unpack, "suspect long")


def _judged(docs: DataFrame, row_id: Column) -> DataFrame:
    """The result of :func:`find_copies` with the ``row_id`` of each row."""
    facts = stored(_facts(docs, row_id), "text-facts")
    owners = facts.count() // FINGERPRINTS_PER_OWNER + 1
    messages = stored(_messages(facts, owners), "fingerprints")
    suspects = stored(_suspects(messages, answer_senders(messages)), "suspects")
    # Only the suspects' texts are compared; grouping by the text compares its bytes.
    confirmed = (docs.select("doc_id", "text").join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
                 .select(F.regexp_replace(text_or_empty(), SPACES, "").alias("body"))
                 .groupBy("body").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                 .select(F.sha2("body", 256).alias("sha")))
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    groups = stored(facts.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1).join(confirmed, F.col("text_sha256") == F.col("sha"), "left_semi"), "copies")
    g = groups.select(F.col("text_sha256").alias("sha"), "n", "best")
    alone = F.col("sha").isNull()
    return facts.join(g, F.col("text_sha256") == F.col("sha"), "left").select(
        "row_id", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("best.row_id"))).alias("kept"), "text_sha256")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    return _judged(docs, F.monotonically_increasing_id()).drop("row_id")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; ``doc_id`` may be null or repeated."""
    rows, row = numbered(docs)
    gone = _judged(rows, F.col(row)).where(~F.col("kept")).select(F.col("row_id").alias(row))
    return rows.join(gone, row, "left_anti").select(*[F.col(c) for c in docs.columns])


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find all exact copies among the documents, white space aside."""
    return find_copies(table(spark, folder, "documents"))
