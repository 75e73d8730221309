"""Jobs that store tables from the PDFs and web pages published by port authorities and pilots."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from quaytally.session import materialize, resolve_output_folder
from quaytally.sinks.outputs import (
    publish_table,
    list_published_partitions,
    read_published,
    set_aside,
)
from quaytally.sources import documents, pages
from quaytally.sources.tables import read_table

log = logging.getLogger(__name__)

LINEUP_DOCUMENTS = "lineup_documents"
_NUM_NAME_BUCKETS = 16


def port_statistics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cells of the port statistics reports, partitioned by report kind."""
    path = f"{resolve_output_folder(spark, output_dir)}/port_statistics"
    rows_df = documents.extract_statistics_rows(
        read_table(spark, data_dir, documents.ROWS_TABLE)
    )
    cells_df = publish_table(
        documents.explode_statistics_cells(rows_df), path, "report_kind"
    )
    published_kinds = list_published_partitions(spark, path, "report_kind")
    for kind, keyword in documents.REPORT_KINDS.items():
        if kind not in published_kinds:
            log.warning(
                "No PDF file with %s in its name has rows; no %s table.", keyword, kind
            )
    return cells_df


def port_lineup_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each notice page's latest line-up links to their document rows and publish the result.

    Links whose document has no data rows are quarantined. Read one with `find_lineup_document`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    links_df = materialize(
        pages.harvest_links(read_table(spark, data_dir, pages.PAGES_TABLE))
    )
    rows_df = documents.join_links_to_rows(
        links_df, read_table(spark, data_dir, documents.ROWS_TABLE)
    )
    # Names are free text with unbounded cardinality, so partition by hash bucket instead of name.
    bucketed_df = rows_df.withColumn("bucket", _name_bucket(col("safe_name"))).hint(
        "rebalance", "bucket"
    )
    path = f"{output_dir}/{LINEUP_DOCUMENTS}"
    published_df = publish_table(bucketed_df, path, "bucket", sort_by=["safe_name"])
    matched_links_df = published_df.select("page_id", "target").distinct()
    unmatched_links_df = links_df.join(
        matched_links_df, ["page_id", "target"], "left_anti"
    )
    set_aside(
        unmatched_links_df,
        f"{output_dir}/links_without_rows",
        "links whose document has no table rows",
    )
    return published_df.drop("bucket")


def find_lineup_document(
    spark: SparkSession, output_dir: str, safe_name: str
) -> DataFrame:
    """Read the published line-up rows for `safe_name`, scanning only its bucket partition."""
    rows_df = read_published(spark, f"{output_dir}/{LINEUP_DOCUMENTS}")
    name = lit(safe_name)
    matches_df = rows_df.filter(
        (col("bucket") == _name_bucket(name)) & (col("safe_name") == name)
    )
    return matches_df.drop("bucket")


def pilot_manoeuvres_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cells of each pilotage page's planned manoeuvres table as a new numbered run.

    Earlier runs are left unchanged. Pages without the table are quarantined.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tables_df = materialize(
        pages.pilotage_tables(read_table(spark, data_dir, pages.PAGES_TABLE))
    )
    rejected_pages_df = tables_df.filter("header IS NULL").select(
        "page_id", "url", "fetched_at"
    )
    set_aside(
        rejected_pages_df,
        f"{output_dir}/pages_without_moves",
        "pilotage pages without a table of moves",
    )
    return publish_table(pages.filled_cells(tables_df), f"{output_dir}/manoeuvres")


def _name_bucket(safe_name: Column) -> Column:
    return pmod(F.hash(safe_name), lit(_NUM_NAME_BUCKETS))
