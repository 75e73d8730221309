"""Port authority publications: line-up links and monthly statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, lit, trunc

from quaytally.functions.text import clean_name
from quaytally.operators.cell_tables import audit_documents
from quaytally.operators.frames import drop_incomplete, require_clean_names, totals
from quaytally.operators.reconcile import comparison_columns, compare_volumes
from quaytally.session import materialize
from quaytally.sources.documents import (
    ROWS_TABLE,
    extract_statistics_rows,
    build_statistics_table,
)
from quaytally.sources.official import read_lots
from quaytally.sources.pages import LINEUP_TARGETS, PAGES_TABLE, harvest_links
from quaytally.sources.tables import read_table


def report_link_harvest(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = LINEUP_TARGETS
) -> DataFrame:
    """Extract the latest link to each line-up from every notice page, with its URL and file name.

    Pages list documents newest first, so this is the first link whose text contains the target.
    """
    return harvest_links(read_table(spark, data_dir, PAGES_TABLE), targets)


def port_statistics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse port statistics into one typed row per operator, importer or product.

    Columns are matched by header, since documents order them differently and omit some.
    """
    return build_statistics_table(
        extract_statistics_rows(read_table(spark, data_dir, ROWS_TABLE))
    )


def report_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each extracted document for pages without a table, malformed rows and duplicates."""
    return audit_documents(read_table(spark, data_dir, ROWS_TABLE))


def port_statistics_vs_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile port-published tonnes per product with official tonnes, using normalized names.

    Only ports and months with published product statistics are compared, and only those months
    are read from the official dataset.
    """
    product_rows = extract_statistics_rows(
        read_table(spark, data_dir, ROWS_TABLE), kind="product"
    )
    published = build_statistics_table(product_rows).select(
        clean_name("port").alias("port"),
        trunc("report_month", "month").alias("month_start"),
        clean_name("row_label").alias("product"),
        "tonnes",
    )
    keys = ["port", "month_start", "product"]
    published = materialize(
        drop_incomplete(published, *keys).groupBy(*keys).agg(*totals("tonnes"))
    )
    months = [
        month for (month,) in published.select("month_start").distinct().collect()
    ]
    lots = read_lots(spark, data_dir, sorted(months)).filter(lit(bool(months)))
    comparison_df = compare_volumes(
        published, require_clean_names(lots, "port", "product"), keys
    )
    has_publication = bool_or("is_announced").over(
        Window.partitionBy("port", "month_start")
    )
    covered_df = comparison_df.withColumn("covered", has_publication).filter("covered")
    return covered_df.select(*keys, *comparison_columns()).withColumnsRenamed(
        {"volume_lineup": "tonnes_port", "volume_official": "tonnes_official"}
    )
