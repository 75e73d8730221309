"""Extract tables from the text and ruling lines on document pages.

Each mark has a `doc_id`, a `page_no`, a bounding box (`left`, `right`, `bottom`, `top`, in points,
y-axis up) and a `text`, which is null for a line. Marks are partitioned by page, never by document.

Rows are delimited by a page's horizontal lines or, if it has fewer than three, by its text lines.
Columns are delimited by the vertical lines that cross a row or, on a page without any, by the
whitespace gutters shared by all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    expr,
    inline_outer,
    lag,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quaytally.operators.frames import repartition_for_parallelism

_PAGE_KEY = ["doc_id", "page_no"]

# Tolerance in points for merging nearby lines and for treating a line as horizontal or vertical.
SNAP_TOLERANCE = 3.0
# Gap thresholds for word spaces and column gutters, as fractions of the text height.
WORD_GAP = 0.15
GUTTER = 0.6


def extract_table_rows(marks: DataFrame) -> DataFrame:
    """Extract each page's table rows, top to bottom, as `doc_id`, `page_no`, `row_no` and `cells`.

    Text outside tables is dropped. Lines within a cell are joined with newlines, and empty cells
    are null.
    """
    cells = _cell_texts(_with_column_numbers(_texts_by_row(_page_layouts(marks))))
    text_map = map_from_entries(
        collect_list(expr("IF(text = '', NULL, struct(col_no, text))"))
    )
    row_no = row_number().over(Window.partitionBy(*_PAGE_KEY).orderBy("band_no")) - 1
    ordered_cells = expr(
        "transform(sequence(1, columns), at -> try_element_at(texts, at))"
    )
    return (
        cells.groupBy(*_PAGE_KEY, "band_no")
        .agg(text_map.alias("texts"), F.max("columns").alias("columns"))
        .filter("columns > 0")
        .select(*_PAGE_KEY, row_no.alias("row_no"), ordered_cells.alias("cells"))
    )


def _page_layouts(marks: DataFrame) -> DataFrame:
    """Aggregate marks to one row per page, with `texts`, `verticals` and candidate row `bands`."""
    is_line = col("text").isNull()
    width = expr("right - left")
    height = expr("top - bottom")
    is_horizontal = is_line & (height <= SNAP_TOLERANCE) & (width > SNAP_TOLERANCE)
    is_vertical = is_line & (width <= SNAP_TOLERANCE) & (height > SNAP_TOLERANCE)
    fragment = expr(
        "struct((top + bottom) / 2 AS middle, top - bottom AS size, left, right, text)"
    )
    pages = (
        repartition_for_parallelism(marks, _PAGE_KEY)
        .groupBy(*_PAGE_KEY)
        .agg(
            sort_array(collect_set(when(is_horizontal, col("top")))).alias("rules"),
            collect_set(when(is_vertical, struct("left", "bottom", "top"))).alias(
                "verticals"
            ),
            sort_array(collect_list(when(~is_line, fragment))).alias("texts"),
        )
        .withColumn("lines", array_distinct("texts.middle"))
        .withColumns(
            {"rules": _snap_coordinates("rules"), "lines": _snap_coordinates("lines")}
        )
    )
    has_grid = (size("rules") >= 2) & (size("verticals") >= 2)
    is_ruled = has_grid | (size("rules") >= 3)
    row_bounds = when(is_ruled, col("rules")).otherwise(
        array_append("lines", float("inf"))
    )
    bands_sql = """reverse(transform(slice(limits, 2, size(limits)),
                                 (top, at) -> struct(limits[at] AS bottom, top)))"""
    layouts = pages.withColumns(
        {"has_grid": has_grid, "is_ruled": is_ruled, "limits": row_bounds}
    )
    return layouts.withColumn("bands", expr(bands_sql))


def _texts_by_row(pages: DataFrame) -> DataFrame:
    """Explode table rows into text fragments with column `edges`; an empty row gets a null text."""
    content_sql = """transform(bands, band -> struct(
        filter(texts, text -> text.middle >= band.bottom AND text.middle < band.top) AS texts,
        sort_array(filter(verticals, line ->
            (band.bottom + band.top) / 2 BETWEEN line.bottom AND line.top).left) AS edges))"""
    page_cols = [*_PAGE_KEY, "has_grid", "is_ruled"]
    bands = (
        pages.selectExpr(*page_cols, f"posexplode({content_sql}) AS (band_no, band)")
        .select(*page_cols, "band_no", "band.*")
        .withColumn("edges", _snap_coordinates("edges"))
    )
    # Without ruling lines, the table spans the first to the last text line that has a gutter.
    has_gutter = f"""exists(texts, text -> text.left > array_min(texts.left) AND NOT exists(texts,
        other -> other.left < text.left AND other.right + {GUTTER} * text.size > text.left))"""
    gutter_band = expr(f"IF(NOT is_ruled AND {has_gutter}, band_no, NULL)")
    first_band, last_band = (
        agg(gutter_band).over(Window.partitionBy(*_PAGE_KEY)) for agg in (F.min, F.max)
    )
    in_table = (
        when(col("has_grid"), size("edges") >= 2)
        .when(col("is_ruled"), True)
        .otherwise(col("band_no").between(first_band, last_band))
    )
    table_rows = bands.withColumn("in_table", in_table).filter("in_table")
    return table_rows.select(
        *_PAGE_KEY, "has_grid", "band_no", "edges", inline_outer("texts")
    )


def _with_column_numbers(fragments: DataFrame) -> DataFrame:
    """Add each text fragment's 1-based `col_no` and the number of `columns` in its row."""
    page_window = Window.partitionBy(*_PAGE_KEY)
    left_to_right = page_window.orderBy("left")
    prev_max_right = F.max("right").over(
        left_to_right.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("left") - coalesce(prev_max_right, lit(float("-inf")))
    gutter_count = count_if("after_gutter")
    grid_col_no = expr(
        "size(filter(edges, x -> x < least(left + size, (left + right) / 2)))"
    )
    has_grid = col("has_grid")
    return fragments.withColumn("after_gutter", gap > GUTTER * col("size")).withColumns(
        {
            "col_no": when(has_grid, grid_col_no).otherwise(
                gutter_count.over(left_to_right)
            ),
            "columns": when(has_grid, size("edges") - 1).otherwise(
                gutter_count.over(page_window)
            ),
        }
    )


def _cell_texts(fragments: DataFrame) -> DataFrame:
    """Concatenate each cell's text fragments in reading order."""
    cell_key = [*_PAGE_KEY, "band_no", "col_no"]
    top_to_bottom = Window.partitionBy(*cell_key).orderBy(desc("middle"))
    is_new_line = lag("middle").over(top_to_bottom) - col("middle") > SNAP_TOLERANCE
    numbered_df = fragments.withColumn("new_line", is_new_line).withColumn(
        "line_no", count_if("new_line").over(top_to_bottom)
    )
    reading_order = Window.partitionBy(*cell_key).orderBy("line_no", "left")
    separator = (
        when(col("line_no") > lag("line_no").over(reading_order), "\n")
        .when(
            col("left") - lag("right").over(reading_order) > WORD_GAP * col("size"), " "
        )
        .otherwise("")
    )
    sorted_fragments = sort_array(collect_list(struct("line_no", "left", "text")))
    return (
        numbered_df.withColumn("text", concat(separator, "text"))
        .groupBy(*cell_key)
        .agg(
            array_join(sorted_fragments["text"], "").alias("text"),
            F.max("columns").alias("columns"),
        )
    )


def _snap_coordinates(coords_col: str) -> Column:
    """Drop coordinates within `SNAP_TOLERANCE` of their predecessor in an ascending array."""
    return expr(
        f"filter({coords_col}, (place, at) -> at = 0 OR place - get({coords_col}, at - 1) > {SNAP_TOLERANCE})"
    )
