"""String utilities for cleaning names and free text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
)

# Unicode whitespace, including line breaks and non-breaking spaces.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots, accents and backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Return whether a string column contains any of `substrings`.

    Unlike a filter on a parsed value, this predicate can be pushed down to the scan.
    """
    return reduce(
        or_, (col(quoted(column)).contains(text) for text in substrings), lit(False)
    )


def clean_name(column: str) -> Column:
    """Trim and uppercase a name, preserving accents; return null if the result is empty."""
    return expr(f"nullif(upper(trim({quoted(column)})), '')")


def tidy(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def stripped(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"^{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields.

    Commas inside double quotes are not delimiters, even if the quotes open mid-field.
    """
    fields = regexp_extract_all(
        concat(lit(","), line), lit(',((?:[^,"]++|"[^"]*+"?)*+)'), 1
    )

    def unquote_field(field: Column) -> Column:
        content = regexp_replace(field, '"((?:[^"]++|"")*+)"?', "$1")
        return replace(content, lit('""'), lit('"'))

    return transform(fields, unquote_field)


def safe_file_name(text: Column) -> Column:
    """Sanitize text into a portable file name of letters, digits, spaces, '-' and '_'."""
    return trim(regexp_replace(text, r"[^\p{L}\p{N} _-]", ""))
