"""Text column helpers with Java-like or whitespace-token semantics, as built-in expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.timefns import col_of

# Characters at or below U+0020: what Java's String.trim() removes from both ends.
_JAVA_TRIM_CLASS = r"[\x{0000}-\x{0020}]"


def java_trim(c: str | Column) -> Column:
    """Strip leading and trailing characters at or below U+0020 (spaces, tabs, control chars)."""
    return F.regexp_replace(col_of(c), rf"^{_JAVA_TRIM_CLASS}+|(?<!{_JAVA_TRIM_CLASS}){_JAVA_TRIM_CLASS}++\z", "")


def trim_spaces_tabs(c: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs only."""
    return F.regexp_replace(col_of(c), r"^[ \t]+|(?<![ \t])[ \t]++\z", "")


def ws_tokens(c: str | Column) -> Column:
    """Tokens of a line: maximal runs of characters other than space and tab, in order.

    Empty or blank lines give an empty array (never ``[""]``).
    """
    stripped = trim_spaces_tabs(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"[ \t]+", -1))


def split_drop_trailing(c: str | Column, delimiter: str) -> Column:
    """Split at a delimiter character like Java's ``String.split``: trailing empty pieces are removed.

    ``"a,b,"`` gives ``[a, b]``, ``""`` gives ``[]`` and a line of only delimiters gives ``[]``.
    """
    kept = F.rtrim(col_of(c), F.lit(delimiter))
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, re.escape(delimiter), -1))
