"""Token ids of all documents as raw binary shards with a keyed index.

:func:`write_shards` encodes every document, appends the end id, and writes the ids in
ascending ``doc_id`` order.  A shard is one row of a Parquet dataset (so it lies in any store
that Spark writes) and holds a few thousand documents:

* ``payload``: the ids back to back, little-endian, 2 bytes each if the vocabulary allows it,
  else 4; ``id_bytes`` says which.
* ``keys``: the documents' keys in payload order.
* ``displacement``, ``fingerprints``, ``places``: a minimal perfect hash from a key to its place
  in the payload, with a fingerprint that refuses unknown keys (see :mod:`.key_index`).
* ``part``, ``number``, ``part_start``: the position of the shard, and the ids before it in its part.

:func:`read_documents` reads shards back through the index.  :func:`fetch` gets single documents:
the shards' key ranges prune the scan, and the index finds the place in constant time.

Odd input: a null or empty text is a document holding only the end id.  Repeated ids are kept, in
order of their text; each has a key of its own, and :func:`fetch` returns the first.  A null
``doc_id`` comes first.  An empty table gives no shards.  Further columns are not written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import workspace
from .common import python_ready, table
from .key_index import build, find, fingerprint
from .token_ids import chunks, encoder

SHARD = ("part int, number int, part_start long, id_bytes int, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
         "keys binary, displacement binary, fingerprints binary, places binary, payload binary")
PART_BYTES = 24 * 2 ** 20
SHARD_DOCS = 4096


def document_key(doc_id: int | None, repeat: int = 0) -> int:
    """The 64-bit key of a document: its id, unless the id is null or has been used before."""
    if doc_id is not None and not repeat:
        return doc_id % 2 ** 64
    return int.from_bytes(zlib.crc32(f"{doc_id}".encode()).to_bytes(4, "little")
                          + zlib.crc32(f"{repeat}/{doc_id}".encode()).to_bytes(4, "little"), "little") ^ (repeat << 40)


def _index(keys: np.ndarray, lengths: np.ndarray) -> dict[str, bytes]:
    displacement, slots = build(keys)
    prints, places = np.zeros(len(keys), "<u4"), np.zeros((len(keys), 2), "<i8")
    prints[slots] = fingerprint(keys)
    places[slots, 0] = np.cumsum(lengths) - lengths
    places[slots, 1] = lengths
    return {"keys": keys.astype("<u8").tobytes(), "displacement": displacement.astype("<u4").tobytes(),
            "fingerprints": prints.tobytes(), "places": places.tobytes()}


def locate(keys: np.ndarray, shard: dict) -> np.ndarray:
    """Start and length in the payload for each key, -1 for keys that the shard lacks."""
    prints = np.frombuffer(shard["fingerprints"], "<u4")
    slots = find(keys, np.frombuffer(shard["displacement"], "<u4"), len(prints))
    found = np.frombuffer(shard["places"], "<i8").reshape(-1, 2)[slots]
    return np.where((prints[slots] == fingerprint(keys))[:, None], found, -1)


def write_shards(docs: DataFrame, tokenizer: str, path: str, *, end_id: int, id_bytes: int = 2) -> None:
    """Encode ``docs`` and write the shards to the new folder ``path``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, leading_space=True).encode
        part, number, written, last, repeat = TaskContext.get().partitionId(), 0, 0, "", 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                for a in range(a, b, SHARD_DOCS):
                    some = ids[a:min(b, a + SHARD_DOCS)]
                    tokens = [np.append(t, end_id).astype(f"<u{id_bytes}") for t in encode(texts[a:a + len(some)])]
                    keys = []
                    for doc_id in some:
                        repeat = repeat + 1 if doc_id == last else 0
                        last = doc_id
                        keys.append(document_key(doc_id, repeat))
                    lengths = np.array([len(t) for t in tokens], np.int64)
                    known = [i for i in some if i is not None] or [None]
                    row = {"part": part, "number": number, "part_start": written, "id_bytes": id_bytes,
                           "n_tokens": int(lengths.sum()), "first_id": known[0], "last_id": known[-1], "doc_ids": some,
                           **_index(np.array(keys, np.uint64), lengths), "payload": b"".join(t.tobytes() for t in tokens)}
                    yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)
                    number, written = number + 1, written + row["n_tokens"]

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (python_ready(rows).repartitionByRange(int(size // PART_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SHARD).write.parquet(path))


_SCHEMA = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("part_start", pa.int64()), ("id_bytes", pa.int32()),
                     ("n_tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("keys", pa.binary()), ("displacement", pa.binary()),
                     ("fingerprints", pa.binary()), ("places", pa.binary()), ("payload", pa.binary())])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    unsigned 32-bit little-endian integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.to_dict("records"):
                places = locate(np.frombuffer(shard["keys"], "<u8"), shard)
                ids = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
                sums = [zlib.crc32(ids[s:s + n].astype("<u4").tobytes()) for s, n in places]
                yield pd.DataFrame({"part": shard["part"], "doc_id": pd.array(shard["doc_ids"], "Int64"),
                                    "within": places[:, 0] + shard["part_start"], "n_tokens": places[:, 1], "ids_crc32": sums})

    # One row per part, so the window and the broadcast are bounded by the number of parts.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    documents = python_ready(shards).mapInPandas(read, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def fetch(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key; documents that the shards lack are left out."""
    near = F.lit(False)
    for i in doc_ids:
        near = near | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
    keys = np.array([document_key(i) for i in doc_ids], np.uint64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.to_dict("records"):
                for doc_id, (start, n) in zip(doc_ids, locate(keys, shard)):
                    if start >= 0:
                        ids = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")[start:start + n]
                        yield pd.DataFrame({"doc_id": [doc_id], "ids": [ids.astype(np.int64)]})

    shards = python_ready(spark.read.schema(SHARD).parquet(path).where(near))
    return {r.doc_id: np.array(r.ids) for r in shards.mapInPandas(read, "doc_id long, ids array<long>").collect()}


def ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as shards, then read each document back through the index."""
    path = workspace.new_dir(spark, "token-shards")
    write_shards(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    return read_documents(spark, path)
