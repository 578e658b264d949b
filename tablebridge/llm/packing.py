"""Pack tokenized documents into fixed-length training sequences by vector best fit.

Documents longer than a sequence are cut into full pieces and a rest; shorter ones are never
cut.  Full pieces are sequences of their own.  The others are dealt by hash into groups of a
few thousand, and each group is packed by :func:`best_fit`: pieces in descending length go to
the open sequence whose remaining capacities (tokens, documents, attention cost) are smallest
after taking them, among those with room under every constraint.  A group wastes about one
sequence in a thousand, and no group grows with the data or with a hot source.

Odd input: a null or empty text still has its end token, a null ``doc_id`` is carried along,
repeated rows are packed as documents of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, stored, table
from .token_ids import chunks, encoder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 6000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold: tokens, documents, and the sum of squared piece lengths."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], float)


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """One row per piece of each document's ids, with the checksum of the piece's ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, leading_space=False).encode
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                rows = []
                for doc_id, tokens in zip(ids[a:b], encode(texts[a:b])):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, i, s, len(p := tokens[s:s + length]), zlib.crc32(p.tobytes()))
                             for i, s in enumerate(range(0, len(tokens), length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return python_ready(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece, for one group of pieces."""
    full = capacity.vector()
    left = np.zeros((len(lengths), 3))
    bins = np.zeros(len(lengths), np.int64)
    live = np.zeros(0, np.int64)
    used = 0
    smallest = lengths.min() if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        after = left[live] - need
        fits = (after >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, np.square(after / full) @ np.array([1.0, 1e-6, 1e-6]), np.inf)
            at = live[int(norm.argmin())]
        else:
            at, used = used, used + 1
            left[at] = full
            live = np.append(live, at)
        left[at] -= need
        bins[i] = at
        if left[at, 0] < smallest:
            live = live[live != at]
    return bins


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece."""
    short = F.col("length") < capacity.tokens
    groups = max(1, -(-pieces.where(short).count() // group_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        rows["sequence_id"] = best_fit(rows["length"].to_numpy(), capacity) * groups + rows["group"]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="group")

    packed = (pieces.where(short).withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
              .groupBy("group").applyInPandas(place, PIECE + ", sequence_id long, offset long"))
    # A full piece is a sequence of its own; negative numbers keep these apart from the packed ones.
    alone = pieces.where(~short).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int = 1, capacity: Capacity = Capacity()) -> DataFrame:
    return pack(stored(cut_documents(docs, tokenizer, capacity.tokens, end_id), "pieces"), capacity)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
