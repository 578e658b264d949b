"""Toxicity scores from hashed word n-grams and a sparse logistic regression (FTRL-proximal).

A text's features are the sets of its words, word pairs and pairs with one word skipped,
hashed to ``2**BITS`` weights.  The weights are learned online with a rate of its own for each
coordinate and an L1 penalty that leaves most of them at exactly zero, so the model that every
task receives is a short list of numbers (at most ``2**BITS``).

The model is fitted in one task on at most ``sample_rows`` labelled documents, those with the smallest
hash of their id.  Scoring is one narrow pass over whole texts: no shuffle.

Odd input: a null or empty text has no features and gets the base rate, conflicting labels of one
document count as toxic, null labels are skipped, without any labelled text every score is 0, and further
columns, among them ``lang`` and ``source``, are never read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import free_name, python_ready, stored, table

BITS = 20
THRESHOLD = 0.3
_WORDS = re.compile(r"\w+")


class _Hashes(dict):
    """Remembers the hash of each word."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return h


_HASHES = _Hashes()


def features(text: str | None) -> np.ndarray:
    """The distinct weight numbers of a text, in ascending order."""
    words = _WORDS.findall((text or "").lower())
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) - h[2:]
    mixed = np.concatenate([h, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(64 - BITS)).astype(np.int32))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, *, epochs: int = 6, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 10.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression over sets of features, by FTRL-proximal updates."""
    z, n = np.zeros(2 ** BITS + 1), np.zeros(2 ** BITS + 1)
    bias = 2 ** BITS
    order = np.random.default_rng(0)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        penalty = np.where(i == bias, 0.0, l1)
        w = -(zi - np.sign(zi) * penalty) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) <= penalty, 0.0, w)

    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i = np.append(rows[r], bias)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[r]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w, kept = np.zeros(2 ** BITS), np.flatnonzero(np.abs(z[:bias]) > l1)
    w[kept] = weights(kept)
    return w, float(weights(np.array([bias]))[0])


def _few(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds few texts at a time."""
    try:
        for b in batches:
            yield from (b.slice(at, rows) for at in range(0, b.num_rows, rows))
    finally:
        # The worker process lives on and may need the room for other work.
        _HASHES.clear()


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in _few(batches):
        sets = pa.array([features(t) for t in b.column(0).to_pylist()], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([sets, b.column(1)], names=["features", "toxic"])


def fit(labelled: DataFrame, **settings) -> tuple[np.ndarray, np.ndarray, float]:
    """Non-zero weight numbers, their weights and the bias, from rows with ``text`` and ``toxic``."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for b in batches:
            if b.num_rows:
                # The sets stay in the batch's own memory.
                sets = b.column(0)
                rows += np.split(sets.flatten().to_numpy(), np.cumsum(sets.value_lengths().to_numpy())[:-1])
                labels += b.column(1).to_pylist()
        if rows:
            w, bias = fit_ftrl(rows, np.array(labels, float), **settings)
            i = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(i, -1)), pa.array(np.append(w[i], bias))], names=["i", "w"])

    # Many tasks pick out the rows and their features; one task trains and never holds a text.
    chosen = python_ready(labelled).select(F.col("text").cast("string"), F.col("toxic").cast("double"))
    rows = stored(chosen.mapInArrow(_feature_rows, "features array<int>, toxic double"), "training-rows")
    model = rows.coalesce(1).mapInArrow(train, "i long, w double").toPandas()
    i, w = model.i.to_numpy(), model.w.to_numpy()
    return i[i >= 0], w[i >= 0], float(w[i < 0].sum()) if len(i) else -np.inf


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``name``, the probability that ``text`` is toxic."""
    numbers, values, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(2 ** BITS)
        dense[numbers] = values
        for batch in _few(batches):
            margin = np.array([dense[features(t)].sum() + bias for t in batch.column(0).to_pylist()], float)
            scores = pa.array(1 / (1 + np.exp(-np.clip(margin, -700, 700))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names=[*keep, name])

    columns = docs.select(*[F.col(c) for c in keep])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    return python_ready(docs).select(F.col("text").cast("string").alias("_scored"), *keep).mapInArrow(
        run, f"{schema}, {name} double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000) -> DataFrame:
    """Texts and labels outside the held-out quarter; at most ``sample_rows`` of them."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "label-sample")), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a model fitted on the labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    scored = score(docs, fit(training_rows(docs, table(spark, folder, "labels"))), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``."""
    model, name = fit(training_rows(docs, labels)), free_name(docs, "score")
    return score(docs, model, docs.columns, name).where(F.col(name) < threshold).drop(name)
