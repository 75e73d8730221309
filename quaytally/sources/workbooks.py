"""Reader for the Excel workbooks (.xlsx) sent by the agents and the customs office.

Python tasks only unzip each workbook and extract its raw cells, shared strings and styles. Shared
string lookup, date parsing and header matching are then done with DataFrame operations.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    convert_timezone,
    count,
    expr,
    lit,
    regexp_replace,
    rint,
    size,
    when,
)

from quaytally.functions.python import flat_map_rows
from quaytally.operators.frames import broadcast_if_small, union_all
from quaytally.session import materialize

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = [*range(14, 23), *range(45, 48)]
# In Unix seconds: the epochs of Excel's 1900 and 1904 date systems, and the range of years 1-9999.
_ZERO_1900 = -2_209_161_600
_ZERO_1904 = -2_082_844_800
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
# Exceptions raised when reading an archive that is corrupt or is not a workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)
_ITEM_SCHEMA = """path string, kind string, number bigint, col_no bigint, type string, style string,
    value string"""


def parse_sheet_rows(
    files: DataFrame, columns: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the data rows of each workbook's first sheet into a `cells` array of strings.

    `files` has the schema of Spark's binary file source. `columns` selects cells by header name.
    Dates are formatted as 'yyyy-MM-dd HH:mm:ss' and empty cells are null. Each row includes its
    file's `path` and `file_time` in UTC. Each workbook also gets a summary row with null `cells`,
    holding its `row_count`, or a `problem` if it is corrupt or lacks a column not in `optional`.
    """
    items = materialize(extract_workbook_items(files))
    cells = materialize(_decode_cells(items))
    header_rows = broadcast_if_small(
        cells.groupBy("path").agg(F.min("number").alias("number"))
    )
    header_name = regexp_replace(
        "text", r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""
    ).alias("name")
    headers = cells.join(header_rows, ["path", "number"]).groupBy("path", header_name)
    headers = broadcast_if_small(headers.agg(F.min("col_no").alias("col_no")))
    cell_exprs = [F.max(when(col("name") == header, col("text"))) for header in columns]
    rows = materialize(
        cells.join(header_rows, ["path", "number"], "left_anti")
        .join(headers, ["path", "col_no"], "left")
        .groupBy("path", "number")
        .agg(array(*cell_exprs).alias("cells"))
    )
    summaries = _summarize_workbooks(
        items, cells, headers, rows, [c for c in columns if c not in optional]
    )
    local_time = col("modificationTime").cast("timestamp_ntz")
    file_time = convert_timezone(None, lit("UTC"), local_time).cast("string")
    file_times = broadcast_if_small(files.select("path", file_time.alias("file_time")))
    result = union_all([rows, summaries]).join(file_times, "path")
    return result.select("path", "file_time", "cells", "row_count", "problem")


def extract_workbook_items(files: DataFrame) -> DataFrame:
    """Flatten workbooks (`path`, `content`) into one row per item, with its `kind` and raw `value`.

    A `cell` item comes from the first sheet and has a row `number`, `col_no`, `type` and `style`.
    Shared `string`, `style` and `format` items are identified by `number`. `date1904` is the date
    system flag. If a workbook can't be parsed, its last item is a `problem`.
    """
    return flat_map_rows(
        files.select("path", "content"), _iter_workbook_items, _ITEM_SCHEMA
    )


def _select_by_kind(items: DataFrame, kind: str, *columns: str) -> DataFrame:
    return items.filter(col("kind") == kind).selectExpr("path", *columns)


def _decode_cells(items: DataFrame) -> DataFrame:
    """Decode each cell that has a value into `text`, setting `problem` if decoding fails."""
    cells = _select_by_kind(
        items, "cell", "number", "col_no", "type", "style", "value"
    ).filter(
        "type != 'e' AND value IS NOT NULL AND (value != '' OR type = 'inlineStr')"
    )
    shared_strings = _select_by_kind(
        items, "string", "number AS string_no", "value AS text"
    )
    shared_cells = cells.filter("type = 's'").withColumn(
        "string_no", col("value").try_cast("long")
    )
    shared_cells = shared_cells.join(shared_strings, ["path", "string_no"], "left")

    epoch_seconds = rint(col("value").try_cast("double") * 86400) + col("day_zero")
    timestamp = expr(
        "string(TIMESTAMP_NTZ '1970-01-01' + bigint(seconds) * INTERVAL '1' SECOND)"
    )
    is_non_date = (col("type") != "n") | col("day_zero").isNull()
    text = when(is_non_date, col("value")).when(
        col("seconds").between(*_EPOCH_SECONDS_RANGE), timestamp
    )
    inline_cells = cells.filter("type != 's'").join(
        _find_date_styles(items), ["path", "style"], "left"
    )
    inline_cells = inline_cells.withColumn("seconds", epoch_seconds).withColumn(
        "text", text
    )

    error_expr = """CASE WHEN text IS NOT NULL THEN NULL
        WHEN type = 's' THEN 'IndexError: no shared string ' || value
        ELSE 'ValueError: not a date ' || value END AS problem"""
    return union_all([shared_cells, inline_cells]).selectExpr(
        "path", "number", "col_no", "text", error_expr
    )


def _find_date_styles(items: DataFrame) -> DataFrame:
    """Return date styles and their epoch (`day_zero`). Only style distinguishes dates from numbers."""
    styles = _select_by_kind(
        items, "style", "string(number) AS style", "try_cast(value AS long) AS id"
    )
    formats = _select_by_kind(items, "format", "number AS id", "value AS code")
    date_systems = _select_by_kind(
        items, "date1904", "value IN ('1', 'true') AS since_1904"
    )
    is_date_format = regexp_replace("code", r'"[^"]*"|\[.*?]|\\.', "").rlike(
        "(?i)[ydhs]"
    )
    epoch = when(col("since_1904"), _ZERO_1904).otherwise(_ZERO_1900)
    return broadcast_if_small(
        styles.join(formats, ["path", "id"], "left")
        .filter(col("id").isin(_DATE_FORMAT_IDS) | is_date_format)
        .join(date_systems.filter("since_1904"), "path", "left")
        .select("path", "style", epoch.alias("day_zero"))
        .distinct()
    )


def _summarize_workbooks(
    items: DataFrame,
    cells: DataFrame,
    headers: DataFrame,
    rows: DataFrame,
    required: list[str],
) -> DataFrame:
    """Return one row per workbook with its `row_count`, or its `problem` if it is invalid."""
    summary_inputs = [
        items.selectExpr("path", "IF(kind = 'problem', value, NULL) AS damage"),
        cells.select("path", "problem").dropna(),
        headers.select("path", "name"),
        rows.select("path", "number"),
    ]
    missing_cols = array_except(
        lit(required).cast("array<string>"), collect_set("name")
    )
    schema_error = concat(lit("LookupError: no columns "), missing_cols.cast("string"))
    error = coalesce(
        F.min("damage"), F.min("problem"), when(size(missing_cols) > 0, schema_error)
    )
    summaries = union_all(summary_inputs).groupBy("path")
    summaries = summaries.agg(
        count("number").alias("row_count"), error.alias("problem")
    )
    return summaries.withColumn(
        "row_count", expr("IF(problem IS NULL, row_count, NULL)")
    )


def _iter_workbook_items(path: str, content: bytes) -> Iterator[tuple]:
    def make_item(kind: str, number: int | None, value: str | None) -> tuple:
        return path, kind, number, None, None, None, value

    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        options = _find_elements(workbook, "workbook.xml", "{*}workbookPr[@date1904]")
        for value in [option.get("date1904") for option in options] or [None]:
            yield make_item("date1904", None, value)
        for index, string in enumerate(
            _find_elements(workbook, "sharedStrings.xml", "{*}si")
        ):
            yield make_item("string", index, _decode_rich_text(string))
        for num_format in _find_elements(workbook, "styles.xml", "{*}numFmts/*"):
            yield make_item(
                "format",
                int(num_format.attrib["numFmtId"]),
                num_format.attrib["formatCode"],
            )
        for index, style in enumerate(
            _find_elements(workbook, "styles.xml", "{*}cellXfs/*")
        ):
            yield make_item("style", index, str(int(style.get("numFmtId", 0))))
        for cell in _iter_first_sheet_cells(workbook):
            yield path, "cell", *cell
    except _CORRUPT_WORKBOOK_ERRORS as error:
        yield make_item("problem", None, f"{type(error).__name__}: {error}")


def _iter_first_sheet_cells(workbook: zipfile.ZipFile) -> Iterator[tuple]:
    """Yield (row, column, type, style, value) for each cell in the first sheet."""
    first_sheet = _find_elements(workbook, "workbook.xml", "{*}sheets/*")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    target = _find_elements(workbook, "_rels/workbook.xml.rels", f"*[@Id='{rel_id}']")[
        0
    ].attrib["Target"]
    with workbook.open(posixpath.join("/xl", target).lstrip("/")) as sheet:
        rows = (
            node
            for _, node in ElementTree.iterparse(sheet)
            if node.tag.endswith("}row")
        )
        for row_no, row in enumerate(rows):
            col_no = 0
            for cell in row:
                col_no = _column_number(cell.get("r", "").rstrip(digits)) or col_no + 1
                cell_type = cell.get("t", "n")
                is_inline = cell_type == "inlineStr" and len(cell)
                value = (
                    _decode_rich_text(cell[-1])
                    if is_inline
                    else cell.findtext(cell.tag[:-1] + "v")
                )
                yield row_no, col_no, cell_type, cell.get("s", "0"), value
            row.clear()


def _find_elements(workbook: zipfile.ZipFile, part: str, path: str) -> list[Element]:
    if f"xl/{part}" not in workbook.namelist():
        return []
    return ElementTree.fromstring(workbook.read(f"xl/{part}")).findall(path)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _decode_rich_text(element: Element) -> str:
    """Concatenate a string's text runs and decode escapes such as _x000D_."""
    text = "".join(run.text or "" for run in element.iter(element.tag[:-2] + "t"))
    if "_x" not in text:
        return text
    return re.sub(
        "_x([0-9A-CEFa-cef][0-9A-Fa-f]{3})_", lambda match: chr(int(match[1], 16)), text
    )
