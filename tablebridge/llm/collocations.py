"""Find the phrases of two or three words that hold together most strongly, per language.

Every text is lower-cased (A-Z), split into pieces at punctuation and line ends, and the pieces into words.
All contiguous pairs and triples of words are counted exactly:

1. Each task writes its texts in blocks of word numbers; every block numbers its own words (:func:`number_blocks`).
2. Words that are frequent enough to be in a phrase get numbers for the whole corpus.
3. Each block counts the n-grams of such words and writes them into counting quotient filters
   (:mod:`.ngram_filter`), which are merged per quotient.  A filter holds about as many counters at every size of the corpus.

A phrase's score compares its count ``a`` with those of its two parts, ``l`` and ``r``, at the weakest cut:
``floor(10**6 * a * a / (l * r))``, in exact decimals.  A pair that mostly occurs inside one longer phrase is left out.

Odd input: a null text has no words, a null language counts as ``und``, repeated rows and ids count every time, a
text of any length is counted whole, and an empty table gives an empty result.  Further columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import ngram_filter
from .common import python_ready, stored, table

#: Ends a piece.  The byte occurs in no UTF-8 text.
END = b"\xff"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
#: A block has at most this many bytes, so fewer than 2**21 different words.
BLOCK_BYTES = 2 ** 21
LOCAL_BITS = 21
FILTER_ENTRIES = 2 ** 20
#: Shares of a language's phrases that are ranked apart before the final ranking.
SHARES = 64

BLOCK = "block long, lang string, words array<string>, counts array<long>, known int, numbers binary"


def _words(data: bytes, size: int) -> Iterator[tuple[list[bytes], int]]:
    """Words and piece ends of ``data`` in blocks, each with the last two of the block before; says how many these are."""
    begin, before = 0, []
    while begin < len(data):
        end = data.find(b" ", begin + size)
        end = len(data) if end < 0 else end
        words = before + data[begin:end].split()
        yield words, len(before)
        begin, before = end, words[-2:]


def _packed(numbers: np.ndarray) -> bytes:
    """All low bytes, then all second bytes and so on: the high ones are mostly zero and compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(numbers: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(numbers, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.uint64)


def grams(numbers: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs and triples of numbers above 0 that end behind the first ``known``, packed, with their counts."""
    a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
    bits = np.uint64(LOCAL_BITS)
    pairs, ends = numbers[:-1] << np.uint64(2 * LOCAL_BITS) | numbers[1:] << bits, numbers[1:] * numbers[:-1] > 0
    triples = a << np.uint64(2 * LOCAL_BITS) | b << bits | c
    ends[:max(0, known - 1)] = False
    whole = (a > 0) & (b > 0) & (c > 0)
    whole[:max(0, known - 2)] = False
    return np.unique(np.concatenate([pairs[ends], triples[whole]]), return_counts=True)


def number_blocks(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """The texts as blocks of word numbers: 0 ends a piece, others are places in the block's ``words``, from 1.

    The first ``known`` numbers repeat the end of the block before and are not in ``counts``.
    """

    def blocks(texts: dict[str, list[bytes]], rows: Iterator[int]) -> Iterator[pa.RecordBatch]:
        for lang, some in texts.items():
            data = END.join(some).translate(PLAIN).replace(END, b" " + END + b" ")
            some.clear()
            for words, known in _words(data, size):
                number = defaultdict(count(1).__next__, {END: 0})
                numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                counts = np.bincount(numbers[known:], minlength=len(number))[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId() << 32 | next(rows)]), pa.array([lang]),
                     pa.array([list(number)[1:]], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                     pa.array([counts], pa.list_(pa.int64())),
                     pa.array([known], pa.int32()), pa.array([_packed(numbers)])],
                    names=["block", "lang", "words", "counts", "known", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, texts, rows = 0, defaultdict(list), count()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                texts[lang].append(text.as_py())
                waiting += len(texts[lang][-1])
                if waiting >= 2 * size:
                    yield from blocks(texts, rows)
                    waiting = 0
                    texts.clear()
        yield from blocks(texts, rows)

    return (python_ready(docs).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
            .toDF("lang", "text").where("text is not null").mapInArrow(run, BLOCK))


def _numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """Give the words dense numbers from 1; also returns how many there are."""
    placed = stored(words.withColumn("place", F.monotonically_increasing_id()), "words")
    part = F.shiftright("place", 33)
    # One row per partition.
    parts = placed.groupBy(part.alias("part")).count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = placed.withColumn("part", part).join(F.broadcast(parts), "part").select(
        "lang", "word", "times", (F.col("before") + F.col("place").bitwiseAND(2 ** 33 - 1) + 1).alias("id"))
    return numbered, placed.count()


def _filters(blocks: DataFrame, bits: int, quotient: int) -> DataFrame:
    """One row per block and quotient: the sorted remainders of the block's n-grams, and their counts."""

    width = -(-(3 * bits - quotient) // 8)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64(2 ** LOCAL_BITS - 1)
        for batch in batches:
            for size, places, known, numbers in zip(*batch.columns):
                ids = np.zeros(size.as_py() + 1, np.uint64)
                ids[places.values.field("pos").to_numpy() + 1] = places.values.field("id").to_numpy()
                numbers = unpacked(numbers.as_py())
                found, times = grams(numbers * (ids[numbers] > 0), known.as_py())
                local = found >> np.uint64(2 * LOCAL_BITS), found >> np.uint64(LOCAL_BITS) & mask, found & mask
                q, r = ngram_filter.split([ids[n] for n in local], bits, quotient)
                order = np.lexsort((r, q))
                q, r, n = q[order], r[order], times[order].astype(np.uint32)
                first = np.flatnonzero(np.append(True, q[1:] != q[:-1])) if len(q) else np.zeros(0, np.int64)
                ends = np.append(first, len(q))
                cut = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * w).astype(np.int32)), pa.py_buffer(v)])
                       for w, v in ((width, ngram_filter.narrow(r, width)), (4, n))]
                yield pa.RecordBatch.from_arrays([pa.array(q[first].astype(np.int64)), *cut], names=["quotient", "remainders", "counts"])

    return blocks.select(F.size("words"), "ids", "known", "numbers").mapInArrow(write, "quotient long, remainders binary, counts binary")


def count_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All words and all pairs and triples of words that occur ``min_count`` times.

    Returns the words (``lang, word, times, id``), the phrases (``a, b, c, times``: numbers of words, ``c`` is 0 in a
    pair) and each language's number of words (``lang, n``).
    """
    blocks = stored(number_blocks(docs), "phrase-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "block", "lang", "pos", F.col("col.words").alias("word"), F.col("col.counts").alias("times"))
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    words, number = _numbered(entries.groupBy("lang", "word").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count))
    words = stored(words, "word-numbers")

    # A word begins two n-grams at most.
    size = 2 * (blocks.agg(F.sum(F.length("numbers") / 4)).first()[0] or 0)
    bits = max(1, number.bit_length())
    quotient = ngram_filter.quotient_bits(bits, int(size), FILTER_ENTRIES)
    # At most one entry per different word of a block.
    ids = (entries.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block")
           .agg(F.collect_list(F.struct("pos", "id")).alias("ids")))

    def merged(filters: pd.DataFrame) -> pd.DataFrame:
        r, n = ngram_filter.merge(ngram_filter.widen(b"".join(filters["remainders"]), -(-(3 * bits - quotient) // 8)),
                                  np.frombuffer(b"".join(filters["counts"]), np.uint32).astype(np.int64))
        r, n = r[n >= min_count], n[n >= min_count]
        q = np.full(len(r), filters["quotient"].iloc[0], np.uint64)
        a, b, c = (w.astype(np.int64) for w in ngram_filter.join(q, r, bits, quotient))
        return pd.DataFrame({"a": a, "b": b, "c": c, "times": n})

    filters = _filters(blocks.join(ids, "block"), bits, quotient)
    phrases = stored(filters.groupBy("quotient").applyInPandas(merged, "a long, b long, c long, times long"), "phrases")
    return words, phrases, totals


def _score(a: str, left: str, right: str) -> Column:
    """``floor(10**6 * a * a / (left * right))`` for counts of up to 15 digits."""
    d = "cast({} as decimal(15, 0))".format
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * {d(a)} * {d(a)}) div ({d(left)} * {d(right)})")


def collocations(docs: DataFrame, *, min_count: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A pair is dropped if a triple around it has ``inside`` percent of its occurrences.  Equal scores are ordered by
    count, then by the phrase's bytes.
    """
    words, phrases, totals = count_phrases(docs, min_count)
    pairs = phrases.where("c = 0").select("a", "b", F.col("times").alias("times"))
    triples = phrases.where("c > 0")
    around = (triples.select("a", "b", "times").union(triples.select("b", "c", "times")).groupBy("a", "b")
              .agg(F.max("times").alias("longer")))
    pairs = (pairs.join(around, ["a", "b"], "left").where(F.expr(f"longer is null or 100 * longer < {inside} * times"))
             .select("a", "b", F.lit(0).cast("long").alias("c"), "times", F.lit(None).cast("long").alias("ab"),
                     F.lit(None).cast("long").alias("bc")))
    known = phrases.where("c = 0")
    triples = (triples.join(known.select("a", "b", F.col("times").alias("ab")), ["a", "b"])
               .join(known.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("times").alias("bc")), ["b", "c"])
               .select("a", "b", "c", "times", "ab", "bc"))
    found = pairs.unionByName(triples)
    for w in "abc":
        found = found.join(words.select(F.col("id").alias(w), F.col("word").alias(f"word_{w}"), F.col("times").alias(f"n_{w}"),
                                        *["lang"] * (w == "a")), w, "left" if w == "c" else "inner")
    pair = F.col("c") == 0
    first = F.when(pair, _score("times", "n_a", "n_b")).otherwise(_score("times", "n_a", "bc"))
    found = found.withColumn("first", first).withColumn("second", F.when(~pair, _score("times", "ab", "n_c")))
    late = F.coalesce(F.col("second") < F.col("first"), F.lit(False))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    found = (found.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("times").alias("a"),
                          F.when(late, F.col("ab")).otherwise(F.col("n_a")).alias("l"),
                          F.when(late, F.col("n_c")).when(pair, F.col("n_b")).otherwise(F.col("bc")).alias("r"),
                          F.least("first", "second").alias("score")))
    # The best of a language are among the best of its shares, so no task sorts all phrases of a language.
    found = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return (found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
