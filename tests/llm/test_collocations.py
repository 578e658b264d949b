"""Collocations against a count in plain Python, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablebridge.llm import collocations, ngram_filter


def expected(rows, min_count, top):
    grams, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            grams[lang].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in grams.items():
        found, inside = [], Counter()
        for g, a in f.items():
            if len(g) == 3 and a >= min_count:
                for part in (g[:2], g[1:]):
                    inside[part] = max(inside[part], a)
        for g, a in f.items():
            if len(g) > 1 and a >= min_count and not (inside[g] and 100 * inside[g] >= 50 * a):
                score, k = min((10 ** 6 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                found.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "中", "a\x00b", "x" * 50, "\x1c", " "] + [f"w{i}" for i in range(30)]
    rows = [(None, None), ("en", ""), ("en", "..."), ("und", "one two"), (None, "one\ttwo " * 12)]
    for _ in range(400):
        words = [rnd.choice(vocabulary[:rnd.choice([6, 42])]) + rnd.choice(["", "", "", ",", ".", "\n", "\r\n"]) for _ in range(rnd.randrange(60))]
        rows.append((rnd.choice(["en", "en", "de", None]), rnd.choice([" ", "  ", "\t"]).join(words)))
    return rows


@pytest.mark.parametrize("top", [15, 2000])
def test_same_as_plain_count(spark, rows, top):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, times int, block int")
    got = collocations.collocations(docs, top=top)
    assert {tuple(r) for r in got.collect()} == expected(rows, 10, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_cut_texts_lose_and_repeat_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    totals = []
    for size in (7, 100, 10 ** 6):
        found = Counter()
        for r in collocations.number_blocks(docs, size).collect():
            names = ["", *r.words]
            for g, n in zip(*map(np.ndarray.tolist, collocations.grams(collocations.unpacked(r.numbers), r.known))):
                found[r.lang, names[g >> 42], names[g >> 21 & 2 ** 21 - 1], names[g & 2 ** 21 - 1]] += n
            for w, n in zip(r.words, r.counts):
                found[r.lang, w] += n
        totals.append(+found)
    assert totals[0] == totals[1] == totals[2]


@pytest.mark.parametrize("bits", [1, 5, 21, 22, 27, 32])
def test_filter_gives_the_words_back(bits):
    rng = np.random.default_rng(bits)
    words = [rng.integers(0, 2 ** bits, 2000, dtype=np.uint64) for _ in range(3)]
    for entries in (0, 10 ** 6, 10 ** 13):
        quotient = ngram_filter.quotient_bits(bits, entries, 2 ** 20)
        q, r = ngram_filter.split(words, bits, quotient)
        assert all((x == y).all() for x, y in zip(words, ngram_filter.join(q, r, bits, quotient)))
        width = -(-(3 * bits - quotient) // 8)
        assert (ngram_filter.widen(ngram_filter.narrow(r, width), width) == r).all()
        assert len(set(zip(q.tolist(), r.tolist()))) == len(set(zip(*(w.tolist() for w in words))))
