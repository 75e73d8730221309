"""Jobs that ingest workbooks, text files and extracted PDF text into the raw tables.

Each run directory stores its tables as `<name>.parquet`, so any job can use it as `data_dir`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    to_timestamp_ntz,
    xxhash64,
)
from pyspark.sql.types import StructType

from quaytally.files import exists
from quaytally.functions.markup import decode_utf8
from quaytally.functions.text import quoted
from quaytally.operators.frames import broadcast_if_small, literal_frame, union_all
from quaytally.operators.page_layout import extract_table_rows
from quaytally.session import materialize, resolve_output_folder
from quaytally.settings import AGENTS, Agent
from quaytally.sinks.outputs import Output, set_aside
from quaytally.sources.documents import ROWS_TABLE
from quaytally.sources.lineups import agent_schema
from quaytally.sources.official import OFFICIAL_TABLE
from quaytally.sources.tables import SCHEMAS, read_table
from quaytally.sources.workbooks import parse_sheet_rows

log = logging.getLogger(__name__)

MARKS_TABLE = "pdf_marks"
MARKS_SCHEMA = """path string, page_no int, left double, right double, bottom double, top double,
    text string, problem string"""
_WORKBOOK_SUMMARY_SCHEMA = (
    "table_name string, path string, row_count bigint, problem string"
)


def workbook_folder_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Ingest `<data_dir>/<table name>/*.xlsx` workbooks into the official and line-up tables."""
    workbooks = {}
    for table in _workbook_schemas(agents):
        if exists(spark, f"{data_dir}/{table}"):
            workbooks[table] = _read_binary_files(
                spark, f"{data_dir}/{table}", "*.[xX][lL][sS][xX]"
            )
        else:
            log.warning("There is no folder of workbooks for %s.", table)
    return ingest_workbooks(spark, workbooks, output_dir, agents)


def pdf_folder_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the table rows among the words and ruling lines in `<data_dir>/pdf_marks.parquet`.

    A mark has its file's `path`, which ends in `<port>/<name>.pdf`, its `page_no` from 0 and its
    box in points, upwards; a line has no `text`. A file that wasn't extracted in full has a row
    with its `problem`. A month like 2026-05 in a file's name is its report month.
    """
    marks_df = read_table(spark, data_dir, MARKS_TABLE, MARKS_SCHEMA)
    marks_df = marks_df.withColumn("doc_id", xxhash64("path"))
    files_df = marks_df.select("doc_id", "path").distinct()
    report_month = regexp_extract("path", r"(\d{4}-\d\d)[^/]*$", 1)
    documents_df = files_df.select(
        "doc_id",
        substring_index("path", "/", -1).alias("file_name"),
        col("path").alias("url"),
        expr("split_part(path, '/', -2) AS port"),
        report_month.try_cast("date").alias("report_month"),
    )
    return extract_pdf_tables(documents_df, marks_df.drop("path"), output_dir)


def market_folder_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest downloaded text and CSV files, such as the price sheet, as numbered lines."""
    text = regexp_replace(decode_utf8("content"), r"^\ufeff|\r?\n\z", "")
    lines_df = (
        _read_binary_files(spark, data_dir, "*.{txt,csv}")
        .select("path", posexplode(split(text, r"\r?\n")).alias("at", "line_text"))
        .selectExpr(
            "substring_index(path, '/', -1) AS file_name",
            "at + 1 AS line_no",
            "line_text",
        )
    )
    return _publish_raw_table(
        lines_df,
        f"{resolve_output_folder(spark, output_dir)}/text_tables",
        "market_lines",
    )


def ingest_workbooks(
    spark: SparkSession,
    workbooks: Mapping[str, DataFrame],
    output_dir: str | None = None,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Write workbook rows to raw tables and return each workbook's `row_count`.

    `workbooks` maps table names to DataFrames from Spark's `binaryFile` source. Columns are matched
    by header, and a missing `received_at` defaults to the file timestamp. A workbook that is
    corrupt or missing a required column is quarantined in full; the others are still ingested.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    schemas = _workbook_schemas(agents)
    status_dfs = [literal_frame(spark, [], _WORKBOOK_SUMMARY_SCHEMA)]
    with Output(spark, f"{output_dir}/workbook_tables").new_run() as run:
        for table, files_df in workbooks.items():
            rows_df = materialize(
                parse_sheet_rows(
                    files_df, schemas[table].names, optional=["received_at"]
                )
            )
            status_df = materialize(
                rows_df.filter("cells IS NULL").select("path", "row_count", "problem")
            )
            status_dfs.append(status_df.withColumn("table_name", lit(table)))
            rejected_df = status_df.filter("problem IS NOT NULL")
            if not rejected_df.isEmpty():
                rows_df = rows_df.join(
                    broadcast_if_small(rejected_df), "path", "left_anti"
                )
            _cast_cells(rows_df, schemas[table]).write.parquet(
                f"{run.folder}/{table}.parquet"
            )
    summary_df = union_all(status_dfs)
    all_rejected_df = summary_df.filter("problem IS NOT NULL").select("path", "problem")
    set_aside(
        all_rejected_df, f"{output_dir}/rejected_workbooks", "unreadable workbooks"
    )
    return summary_df.filter("problem IS NULL").drop("problem")


def extract_pdf_tables(
    documents_df: DataFrame, marks_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Extract ruled and unruled PDF tables and write them to the raw report rows table.

    `documents_df` has each file's `doc_id`, `file_name`, `url`, `port` and `report_month`. A file
    is quarantined in full if its marks have a `problem` or contain no text (e.g. a scanned PDF).
    """
    output_dir = resolve_output_folder(marks_df.sparkSession, output_dir)
    reject_reason = expr(
        "coalesce(max(problem), IF(count(text) = 0, 'no text', NULL)) AS problem"
    )
    status_df = (
        union_all([marks_df, documents_df.select("doc_id")])
        .groupBy("doc_id")
        .agg(reject_reason)
    )
    rejected_df = broadcast_if_small(status_df.filter("problem IS NOT NULL"))
    set_aside(
        documents_df.join(rejected_df, "doc_id"),
        f"{output_dir}/rejected_pdfs",
        "unreadable PDFs",
    )
    rows_df = extract_table_rows(
        marks_df.join(rejected_df, "doc_id", "left_anti")
    ).join(documents_df, "doc_id")
    return _publish_raw_table(rows_df, f"{output_dir}/pdf_tables", ROWS_TABLE)


def _workbook_schemas(agents: Sequence[Agent]) -> dict[str, StructType]:
    ddl_schemas = {agent.table: agent_schema(agent) for agent in agents}
    ddl_schemas[OFFICIAL_TABLE] = SCHEMAS[OFFICIAL_TABLE]
    return {table: StructType.fromDDL(schema) for table, schema in ddl_schemas.items()}


def _read_binary_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(input_dir, pathGlobFilter=pattern, recursiveFileLookup=True)


def _cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    cells = col("cells")
    columns = {
        field.name: cells[i].try_cast(field.dataType) for i, field in enumerate(schema)
    }
    columns["received_at"] = coalesce(
        columns["received_at"], to_timestamp_ntz("file_time")
    )
    return (
        df.filter(cells.isNotNull()).withColumns(columns).select(*map(quoted, columns))
    )


def _publish_raw_table(df: DataFrame, path: str, table: str) -> DataFrame:
    with Output(df.sparkSession, path).new_run() as run:
        df.write.parquet(f"{run.folder}/{table}.parquet")
    return read_table(df.sparkSession, run.folder, table)
