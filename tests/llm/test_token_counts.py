"""Token counts against the tokenizer library itself, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tablebridge.llm import token_counts

PARTS = ["a", "b", "'s", " ", "  ", "\n", "é", "é", "́", "한", "ᄒ", "ᅡ", "1", "23", "<|endoftext|>", "<|", "|>", "İ", "ß",
         "中文", "!", "...", "'", "\\", " ", "\x02", "the", "World", "don't", "_"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_chunks_are_spliced_without_a_seam(path):
    tokenizer, rnd = Tokenizer.from_file(path), random.Random(3)
    for _ in range(600):
        parts = rnd.sample(PARTS, rnd.randrange(1, 9))
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(100, 900)))
        assert token_counts.count_long(text, tokenizer, chunk=150, overlap=40) == expected(tokenizer, text), text


def test_a_word_longer_than_a_chunk_widens_it(path):
    tokenizer = Tokenizer.from_file(path)
    text = "start " + "ab" * 3000 + " end. " + "word " * 200
    assert token_counts.count_long(text, tokenizer, chunk=150, overlap=40) == expected(tokenizer, text)


def test_rows_of_every_kind(spark, path):
    rnd = random.Random(4)
    texts = [None, "", " \n", "one", "<|endoftext|> two", "İ!", "word " * 30_000, "x" * 60_000, "one", "it's" * 2040]
    texts += ["".join(rnd.choice(PARTS) for _ in range(60)) for _ in range(200)]
    rows = [(None if i == 3 else i // 2, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes int")
    got = sorted(map(tuple, token_counts.count_tokens(docs, path, 2048).collect()), key=str)
    tokenizer = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), n := expected(tokenizer, t), n > 2048) for i, t, *_ in rows]
    assert got == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), path, 2048).count() == 0
