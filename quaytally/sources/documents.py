"""Table rows extracted from port authority PDFs: statistics reports and berth line-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, upper, when

from quaytally.functions.numbers import local_number
from quaytally.operators.cell_tables import (
    cell_under,
    one_line_cells,
    tidy_cells,
    under_header,
)
from quaytally.operators.frames import broadcast_if_small, with_pushdown_barrier

ROWS_TABLE = "report_rows"

# Maps each report kind to the file name keyword that identifies it. The first match is used.
REPORT_KINDS = {
    "operator": "OPERADORES",
    "importer": "IMPORTADOR",
    "product": "PRODUTO",
}

# Source column headers in the statistics reports.
FIGURE_HEADERS = {
    "ships": "NAVIOS",
    "tonnes": "TONELADAS",
    "berth_days": "DIAS ATRACADO",
}
SHARE_HEADER = "PARTICIPAÇÃO"

_ROW_KEYS = ["doc_id", "page_no", "row_no"]


def extract_statistics_rows(rows_df: DataFrame, kind: str | None = None) -> DataFrame:
    """Return statistics data rows with `report_kind` and normalized `header` and `cells`.

    Filters to `kind` if given. Rows are deduplicated, and headers on later pages are dropped.
    """
    file_name = upper("file_name")
    kind_exprs = [
        when(file_name.contains(keyword), label)
        for label, keyword in REPORT_KINDS.items()
    ]
    statistics_df = (
        rows_df.filter(
            file_name.endswith(".PDF") & expr("NOT (page_no > 0 AND row_no = 0)")
        )
        .select(
            *_ROW_KEYS,
            coalesce(*kind_exprs).alias("report_kind"),
            "port",
            "report_month",
            "cells",
        )
        .filter(col("report_kind").isin([kind] if kind else list(REPORT_KINDS)))
    )
    return with_pushdown_barrier(
        under_header(statistics_df.distinct(), ["doc_id"], tidy_cells), "cells"
    )


def explode_statistics_cells(statistics_df: DataFrame) -> DataFrame:
    """Explode the output of `extract_statistics_rows` into one row per cell.

    Cells after the first column are also parsed as locale-formatted numbers.
    """
    cells_df = statistics_df.selectExpr("*", "posexplode(cells) AS (col_no, cell_text)")
    return cells_df.select(
        *_ROW_KEYS,
        "col_no",
        "report_kind",
        expr("header[col_no] AS column_name"),
        "cell_text",
        when(col("col_no") > 0, local_number("cell_text")).alias("cell_number"),
    )


def build_statistics_table(statistics_df: DataFrame) -> DataFrame:
    """Convert the output of `extract_statistics_rows` to a table with one column per metric.

    Unlabeled rows and total rows are dropped.
    """
    # The first column always holds the row labels, regardless of its header.
    metric_columns = [
        when(get("header", 0) != header, cell_under(header)).alias(metric)
        for metric, header in FIGURE_HEADERS.items()
    ]
    raw_df = statistics_df.select(
        *_ROW_KEYS,
        "report_kind",
        "port",
        "report_month",
        get("cells", 0).alias("row_label"),
        *metric_columns,
        cell_under(SHARE_HEADER).alias("share_text"),
    )
    labeled_df = raw_df.filter("upper(row_label) NOT IN ('', 'TOTAL')")
    return labeled_df.withColumns(
        {metric: local_number(metric) for metric in FIGURE_HEADERS}
    )


def join_links_to_rows(links_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Join links to document data rows on `pdf_url`, returning each row's `header` and `cells`.

    Cells are not trimmed. Blank rows and headers on later pages are retained as data rows.
    """
    documents_df = filter_linked_documents(links_df, rows_df)
    joined_df = links_df.join(
        under_header(documents_df, ["pdf_url", "doc_id"], one_line_cells), "pdf_url"
    )
    return joined_df.select(
        "page_id", "target", *_ROW_KEYS, "safe_name", "header", "cells"
    )


def filter_linked_documents(
    links_df: DataFrame, rows_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return distinct document rows matching a link's `pdf_url`, with `cells` and `extra_columns`."""
    documents_df = rows_df.select(
        col("url").alias("pdf_url"), *_ROW_KEYS, "cells", *extra_columns
    )
    urls_df = broadcast_if_small(links_df.select("pdf_url").distinct())
    return documents_df.join(urls_df, "pdf_url", "left_semi").distinct()
