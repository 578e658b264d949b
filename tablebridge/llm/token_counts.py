"""Count the tokens of whole texts, very long ones in overlapping chunks.

Ordinary texts are counted by :class:`.token_ids.TextEncoder`, which remembers the pieces it has
seen.  Texts that hold one of the tokenizer's special strings (counted as one token, as the library
does by default) and texts longer than ``CHUNK`` characters go to the library itself, chunk by chunk,
so that the memory of a task does not grow with the longest text.

A chunk starts before the last one ends.  The two encodings are spliced at a place where both start a
new word: a word's tokens depend on nothing before the word, so from there on the later chunk is
right.  Places near a cut, or where normalization may join characters, prove nothing and are not
used.  If the overlap has no such place, as inside a very long word, it is widened, at last to the
whole earlier chunk, which then grows.

Odd input: a null or empty text has no bytes and no tokens; rows with repeated or null ids are counted
one by one; an empty table gives an empty result.  Further columns are left out.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import python_ready, table
from .token_ids import chunks, encoder

CHUNK = 50_000
OVERLAP = 400
#: Characters before a cut that may change once the text behind the cut is known.
UNSURE = 32


class _Chunk:
    """The encoding of ``text[begin:end]`` and the token number of every word start in it."""

    def __init__(self, tokenizer: Tokenizer, text: str, begin: int, end: int) -> None:
        self.begin, self.end = begin, min(end, len(text))
        encoding = tokenizer.encode(text[begin:self.end], add_special_tokens=False)
        self.tokens = len(encoding)
        self.starts: dict[int, int] = {begin: 0}
        word, behind = None, 0
        for i, ((a, b), w) in enumerate(zip(encoding.offsets, encoding.word_ids)):
            if w != word and a >= behind:
                self.starts.setdefault(begin + a, i)
            word, behind = w, max(behind, b)


def _splice(text: str, earlier: _Chunk, later: _Chunk) -> int | None:
    """The first place that both chunks prove to be the start of a word."""
    for p in later.starts:
        if (later.begin < p < earlier.end - UNSURE and p in earlier.starts
                and unicodedata.is_normalized("NFC", text[p - 1:p + 1])):
            return p
    return None


def count_long(text: str, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoded in overlapping chunks."""
    here, since, total = _Chunk(tokenizer, text, 0, chunk), 0, 0
    while here.end < len(text):
        width, place = overlap, None
        while place is None and width < here.end - since:
            after = _Chunk(tokenizer, text, here.end - width, here.end - width + max(chunk, 2 * width))
            place = _splice(text, here, after)
            width *= 2
        if place is None or place <= since:
            here = _Chunk(tokenizer, text, here.begin, here.begin + 2 * (here.end - here.begin))
            continue
        total += here.starts[place] - here.starts[since]
        here, since = after, place
    return total + here.tokens - here.starts[since]


@lru_cache
def _library(path: str) -> tuple[Tokenizer, list[str]]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def count_texts(texts: list[str], path: str) -> list[int]:
    """The number of tokens of each text, without tokens that the library would add around it."""
    tokenizer, special = _library(path)
    apart = [len(t) > CHUNK or any(s in t for s in special) for t in texts]
    short = iter(encoder(path, leading_space=False).encode([t for t, a in zip(texts, apart) if not a]))
    return [count_long(t, tokenizer) if a else len(next(short)) for t, a in zip(texts, apart)]


def count_tokens(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``path`` names a tokenizer file of lower-case words, whose tokens never hold the space before a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [n for a, b in chunks(texts) for n in count_texts(texts[a:b], path)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = python_ready(docs).select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and mark those that a context of 2048 tokens cannot hold."""
    return count_tokens(table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=2048)
