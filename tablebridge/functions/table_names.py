"""Which tables a SQL statement reads, and which table it creates from a query.

Tables are read after FROM or JOIN, in comma lists, in parentheses and in subqueries at any depth.  Names that a WITH
clause defines are not tables, and neither are table functions, nor what follows the FROM of ``extract(day FROM x)``
or ``IS DISTINCT FROM``.  Names lose their back quotes and are lower-cased; without a database they belong to ``default``.

Statements come without comments and with their literals blanked, as :func:`tablebridge.plans.sql_log.statements` leaves them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NAME = r"(?:`[^`]+`|[^\W\d]\w*)"
PATH = rf"{NAME}(?:\s*\.\s*{NAME})*"
TOKEN = re.compile(rf"{PATH}|\d[\w.]*|\S")
DEFINED = re.compile(rf"(?:\bwith|,)\s*(?:recursive\s+)?({NAME})\s*(?:\([^()]*\)\s*)?as\s*\(", re.I)
CREATED = re.compile(rf"\s*create\s+(?:or\s+replace\s+)?(?:temp(?:orary)?\s+)?table\s+(?:if\s+not\s+exists\s+)?({PATH})"
                     r"(?:.*?\bas\b)?[\s(]*(?=\b(?:select|with|from|table|values)\b)(.*)", re.I | re.S)
ENDED = re.compile(r"\s*(?:drop\s+table\s+(?:if\s+exists\s+)?|create\s+or\s+replace\s+(?:temp(?:orary)?\s+)?table\s+(?:if\s+not\s+exists\s+)?)"
                   rf"({PATH})", re.I)
#: Functions whose arguments may hold the word FROM.
FROM_INSIDE = {"extract", "trim", "substring", "substr", "overlay"}
#: Words that end a list of tables.
ENDS = {"select", "where", "group", "order", "having", "limit", "offset", "union", "except", "minus", "intersect", "window", "qualify",
        "cluster", "distribute", "sort", "set", "values", "with"}


def qualified(name: str) -> tuple[str, str]:
    parts = [p.strip("`").lower() for p in re.findall(NAME, name)]
    return (parts[-2] if len(parts) > 1 else "default"), parts[-1]


def _read(statement: str) -> Iterator[str]:
    tokens = [*TOKEN.findall(statement), "", ""]
    # For each open parenthesis: whether a table may come next, comes after another, or cannot come.
    levels, before = ["none"], ""
    for token, following in zip(tokens, tokens[1:]):
        word = token.lower()
        if token == "(":
            levels.append("call" if before in FROM_INSIDE else "next" if levels[-1] == "next" else "none")
        elif token == ")" and len(levels) > 1:
            levels.pop()
            levels[-1] = "after" if levels[-1] == "next" else levels[-1]
        elif word == "join" or word == "from" and before != "distinct" and levels[-1] != "call":
            levels[-1] = "next"
        elif token == "," and levels[-1] == "after":
            levels[-1] = "next"
        elif word in ENDS:
            levels[-1] = "none"
        elif levels[-1] == "next" and word not in ("lateral", "only", "table") and re.match(NAME, token):
            levels[-1] = "after"
            if following != "(":
                yield token
        before = word


def tables_read(statement: str) -> set[tuple[str, str]]:
    """(database, table) of every table that the statement reads."""
    defined = {n.strip("`").lower() for n in DEFINED.findall(statement)}
    return {qualified(n) for n in _read(statement) if "." in n or n.strip("`").lower() not in defined}


def created_from_query(statement: str) -> tuple[str, str] | None:
    """(database, table) that the statement creates from a query, if it does."""
    found = CREATED.match(statement)
    return qualified(found[1]) if found else None


def dropped_or_replaced(statement: str) -> tuple[str, str] | None:
    """(database, table) whose content the statement ends, if it does."""
    found = ENDED.match(statement)
    return qualified(found[1]) if found else None


def _pair(name: tuple[str, str] | None) -> dict[str, str] | None:
    return name and {"db": name[0], "tbl": name[1]}


def table_names(statement: Column) -> Column:
    """A struct of tables, each with ``db`` and ``tbl``.

    ``created`` is the one created from a query and ``ended`` the one dropped or replaced, or NULL; ``read`` has those read.
    """
    @F.pandas_udf("created struct<db string, tbl string>, ended struct<db string, tbl string>, read array<struct<db string, tbl string>>")
    def names(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            body = CREATED.match(text)
            read = tables_read(body[2] if body else text)
            rows.append((_pair(created_from_query(text)), _pair(dropped_or_replaced(text)), [*map(_pair, sorted(read))]))
        return pd.DataFrame(rows, columns=["created", "ended", "read"])

    return names(statement)
