"""Split the text of one CSV file into records and fields.

This is the per-file helper behind the store scans.  The dialect:

* bytes decode as UTF-8, each invalid byte becoming U+FFFD; a leading
  byte-order mark is dropped;
* records end at LF or CR LF outside double quotes; a lone CR is text;
* fields split at commas; a field that starts with a double quote runs to the
  next unpaired quote, ``""`` inside it is one quote, and it may hold commas
  and line breaks; text after the closing quote is appended as is;
* spaces, backslashes and ``#`` are ordinary characters; blank lines are
  skipped;
* the first record is the header.  A blank name at position i becomes
  ``Unnamed: i``; a name equal, ignoring case, to k earlier names gets the
  suffix ``.k``.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass, field


def _one_per_byte(err: UnicodeDecodeError):
    return "�", err.start + 1


codecs.register_error("tablebridge.one_per_byte", _one_per_byte)

_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"')
_PLAIN = re.compile(r'(?:[^,\r\n]|\r(?!\n))*')


@dataclass
class ParsedFile:
    """Everything one pass over a file learns."""
    records: list[list[str]] = field(default_factory=list)  # header first
    empty_file: bool = False
    has_bom: bool = False
    bad_utf8: bool = False
    crlf: bool = False
    unterminated: bool = False

    @property
    def header(self) -> list[str] | None:
        return self.records[0] if self.records else None

    @property
    def data(self) -> list[list[str]]:
        return self.records[1:]


def decode(body: bytes) -> tuple[str, bool, bool]:
    """Text of the file, whether it had a byte-order mark and invalid bytes."""
    has_bom = body.startswith(b"\xef\xbb\xbf")
    try:
        text = body.decode("utf-8")
        bad = False
    except UnicodeDecodeError:
        text = body.decode("utf-8", errors="tablebridge.one_per_byte")
        bad = True
    if text.startswith("﻿"):
        text = text[1:]
    return text, has_bom, bad


def split_records(text: str, out: ParsedFile, limit: int | None = None) -> None:
    """Append the records of ``text`` to ``out`` (at most ``limit`` of them)."""
    n = len(text)
    pos = 0
    recs = out.records
    if '"' not in text:
        # No quoting: records are lines.
        for line in text.split("\n"):
            if line.endswith("\r"):
                line = line[:-1]
                out.crlf = True
            if line == "":
                continue
            recs.append(line.split(","))
            if limit is not None and len(recs) >= limit:
                return
        return
    while pos < n:
        ch = text[pos]
        if ch == "\n":
            pos += 1
            continue
        if ch == "\r" and text.startswith("\r\n", pos):
            out.crlf = True
            pos += 2
            continue
        fields: list[str] = []
        while True:
            if pos < n and text[pos] == '"':
                m = _QUOTED.match(text, pos)
                if m is None:
                    out.unterminated = True
                    return
                value = m.group(1).replace('""', '"')
                pos = m.end()
                tail = _PLAIN.match(text, pos)
                value += tail.group(0)
                pos = tail.end()
            else:
                m = _PLAIN.match(text, pos)
                value = m.group(0)
                pos = m.end()
            fields.append(value)
            if pos >= n:
                break
            ch = text[pos]
            if ch == ",":
                pos += 1
                continue
            if ch == "\n":
                pos += 1
                break
            # CR LF: the plain pattern stops at CR only when LF follows.
            out.crlf = True
            pos += 2
            break
        recs.append(fields)
        if limit is not None and len(recs) >= limit:
            return


def parse(body: bytes | None, limit: int | None = None) -> ParsedFile:
    out = ParsedFile()
    if body is None or len(body) == 0:
        out.empty_file = True
        return out
    text, out.has_bom, out.bad_utf8 = decode(bytes(body))
    split_records(text, out, limit)
    return out


def header_names(raw: list[str]) -> list[str]:
    """Column names from a header record, blanks and repeats renamed."""
    names = []
    seen: dict[str, int] = {}
    for i, name in enumerate(raw):
        if name.strip() == "":
            names.append(f"Unnamed: {i}")
            continue
        key = name.lower()
        k = seen.get(key, 0)
        seen[key] = k + 1
        names.append(name if k == 0 else f"{name}.{k}")
    return names


def bad_header(raw: list[str]) -> bool:
    """Two names equal ignoring case, or a blank one."""
    lowered = [n.lower() for n in raw]
    return any(n.strip() == "" for n in raw) or len(set(lowered)) != len(lowered)
