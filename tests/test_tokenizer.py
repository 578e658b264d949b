"""The per-file tokenizer against Python's csv module on hand-written bytes."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tablebridge.functions import csvtext


def reference_split(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text, newline=""), doublequote=True) if r]


def test_quotes_commas_and_line_breaks():
    body = b'id,text\n1,"say ""hi"", ok"\n2,"two\nlines"\n3,plain\n'
    p = csvtext.parse(body)
    assert p.header == ["id", "text"]
    assert p.data == [["1", 'say "hi", ok'], ["2", "two\nlines"], ["3", "plain"]]
    assert not p.unterminated and not p.has_bom and not p.crlf


def test_bom_crlf_and_blank_lines():
    body = "﻿a,b\r\n1,2\r\n\r\n3,4\r\n".encode("utf-8")
    p = csvtext.parse(body)
    assert p.has_bom and p.crlf
    assert p.header == ["a", "b"]
    assert p.data == [["1", "2"], ["3", "4"]]


def test_unterminated_quote_and_bad_bytes():
    assert csvtext.parse(b'a,b\n1,"open\n').unterminated
    p = csvtext.parse(b"a,b\n1,\xff\xfe\n")
    assert p.bad_utf8


def test_empty_and_header_only_files():
    assert csvtext.parse(b"").empty_file
    p = csvtext.parse(b"a,b\n")
    assert p.header == ["a", "b"] and p.data == []


def test_header_names_are_made_unique():
    assert csvtext.header_names(["a", "a", "", "b", "a"]) == ["a", "a.1", "Unnamed: 2", "b", "a.2"]


field = st.text(alphabet=st.sampled_from(list('ab,"\n é\\x')), max_size=6)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(field, min_size=2, max_size=2), min_size=1, max_size=5))
def test_tokenizer_agrees_with_csv_module(rows):
    buf = io.StringIO(newline="")
    csv.writer(buf, lineterminator="\n").writerows([["h1", "h2"]] + rows)
    text = buf.getvalue()
    p = csvtext.parse(text.encode("utf-8"))
    assert [p.header] + p.data == reference_split(text)
