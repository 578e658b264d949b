"""Fast encoding of whole texts with a tokenizer file of the ``tokenizers`` library.

Both supported kinds of tokenizer never join text across a single space between two words,
so a text may be cut there and each distinct piece encoded once by the library.  Pieces are
remembered across texts, which makes this several times faster than encoding every text in
full, with the same ids.  A text whose cuts touch other white space is encoded whole.

The tokenizer's special strings, such as ``<|endoftext|>``, are ordinary text here.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

MAX_PIECES = 500_000
MAX_PIECE_CHARS = 200
LINE = "\x02"
#: Characters that both kinds of tokenizer keep apart from the letters before them.
MARKS = "!#$%&()*+,-./:;<=>?@[]^_`{|}~\""


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Numbers new pieces as they are looked up and lists them in ``new``."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, piece) -> int:
        self[piece] = n = len(self)
        self.new.append(piece)
        return n


class TextEncoder:
    """Encodes texts to ids; ``leading_space`` says that the space before a word belongs to its tokens."""

    def __init__(self, path: str, leading_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._space = " " if leading_space else ""
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._letters = _byte_letters()
        self._marks: dict[str, list[int]] = {"": []}
        self._pieces = _Pieces()
        self._ids = np.zeros(0, np.uint32)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._joined = np.zeros(0, bool)

    def _cut(self, text: str) -> list[str]:
        """Pieces between single spaces; a single line break also starts a piece, marked by ``LINE``."""
        if not self._space:
            return text.replace("\n", " ").split(" ")
        if "\n\n" in text:
            return text.split(" ")
        return text.replace("\n", " " + LINE).split(" ")

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, text: str) -> list[int] | None:
        """Ids of Latin letters, which may follow a space and end in punctuation; None for any other text.

        \u0130 is left out: in lower case it ends in a mark, which joins the punctuation behind it.
        """
        space = text[:1] == " "
        stem = text[space:].rstrip(MARKS)
        if not stem.isalpha() or max(stem) >= "\u0250" or "\u0130" in stem:
            return None
        marks = text[space + len(stem):]
        if marks not in self._marks:
            self._marks[marks] = self._tokenizer.encode(marks, add_special_tokens=False).ids
        if marks and (space or not self._space) and (known := self._pieces.get(stem, len(self._start))) < len(self._start):
            return self._ids[self._start[known]:self._start[known] + self._length[known]].tolist() + self._marks[marks]
        if self._normalizer is not None and not (stem := self._normalizer.normalize_str(stem)).isalpha():
            return None
        letters = (" " * space + stem).encode().decode("latin-1").translate(self._letters)
        return [t.id for t in self._model.tokenize(letters)] + self._marks[marks]

    def _learn(self) -> list:
        new, self._pieces.new = self._pieces.new, []
        if not new:
            return new
        # A text's first piece is kept as a 1-tuple: it has no space before it.
        texts = [p[0] if isinstance(p, tuple) else
                 "\n" + p[1:] if p[:1] == LINE else self._space + p for p in new]
        bare = [p[0] if isinstance(p, tuple) else p.removeprefix(LINE) for p in new]
        ids = [self._word(t) for t in texts]
        others = [i for i, known in enumerate(ids) if known is None]
        for i, e in zip(others, self._tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            ids[i] = e.ids
        length = np.array([len(i) for i in ids], np.int64)
        joined = [not b or b[0].isspace() or b[-1].isspace() for b in bare] if self._space else [False] * len(new)
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(length) - length])
        self._length = np.concatenate([self._length, length])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(length.sum()))])
        self._joined = np.concatenate([self._joined, np.array(joined, bool)])
        return new

    def _unlearn(self, new: list) -> None:
        """Forget the latest pieces again: the memory stays bounded and keeps the frequent ones."""
        for piece in new:
            del self._pieces[piece]
        kept = len(self._pieces)
        self._ids = self._ids[:self._start[kept]]
        self._start, self._length, self._joined = self._start[:kept], self._length[:kept], self._joined[:kept]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        look = self._pieces.__getitem__
        numbers: list[np.ndarray | None] = []
        for text in texts:
            words = self._cut(text)
            if len(words) * MAX_PIECE_CHARS < len(text) or LINE in text:
                numbers.append(None)
                continue
            words[0] = (words[0],)
            numbers.append(np.fromiter(map(look, words), np.int64, len(words)))
        new = self._learn()
        whole = [i for i, n in enumerate(numbers) if n is None or self._joined[n].any()]
        out = [np.zeros(0, np.uint32) if n is None else self._gather(n) for n in numbers]
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            out[i] = ids
        if len(self._pieces) > MAX_PIECES:
            self._unlearn(new)
        return out

    def _gather(self, n: np.ndarray) -> np.ndarray:
        length = self._length[n]
        ends = np.cumsum(length)
        shift = np.repeat(self._start[n] - ends + length, length)
        return self._ids[shift + np.arange(len(shift))]


_LOADED: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, leading_space: bool) -> TextEncoder:
    """The encoder of this worker process for ``path``, loaded on first use."""
    key = (path, leading_space)
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(path, leading_space)
    return _LOADED[key]


def chunks(texts: list[str], max_chars: int = 2_000_000):
    """Consecutive slices ``(start, stop)`` of ``texts`` with about ``max_chars`` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
