"""The one CSV dialect shared by the reader, the writer and catalog tables.

Fields are comma separated, a double quote opens a quoted field, ``""`` inside
quotes is one quote, a backslash is an ordinary character, and quoted fields may
span lines.  Spark's CSV defaults differ on several of these points (backslash
escapes, trimming on write, millisecond timestamps), so every option is spelled
out here.
"""

from __future__ import annotations

# Text that a reader of this dialect turns into NULL, exactly as written
# (case and padding count).  These are the missing-value markers of the
# pandas CSV reader's defaults.
NULL_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

# Options common to reading and writing.
_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def writer_options(*, header: bool, null_value: str = "") -> dict[str, str]:
    """Options for ``DataFrameWriter.csv`` in this dialect."""
    return {
        **_COMMON,
        "header": str(header).lower(),
        "nullValue": null_value,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "quoteAll": "false",
        "escapeQuotes": "true",
        "lineSep": "\n",
    }


def reader_options(*, header: bool, multi_line: bool = True,
                   null_value: str = "") -> dict[str, str]:
    """Options for ``DataFrameReader.csv`` and for CSV-backed tables."""
    return {
        **_COMMON,
        "header": str(header).lower(),
        "multiLine": str(multi_line).lower(),
        "nullValue": null_value,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "positiveInf": "inf",
        "negativeInf": "-inf",
        "mode": "PERMISSIVE",
    }
