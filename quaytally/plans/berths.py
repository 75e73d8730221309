"""Reconcile port authority berth line-ups with agent line-ups for the same port and week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    explode_outer,
    expr,
    lit,
    size,
    split,
    struct,
    upper,
    when,
    zeroifnull,
)

from quaytally.functions.dates import day_first_date
from quaytally.functions.numbers import local_number, ratio
from quaytally.functions.text import clean_name, tidy
from quaytally.operators.cell_tables import cell_under, tidy_cells, with_header
from quaytally.operators.frames import (
    drop_incomplete,
    latest_per_key,
    require_clean_names,
    totals,
)
from quaytally.operators.reconcile import discrepancy, compare_volumes
from quaytally.session import materialize
from quaytally.settings import AGENTS, Agent
from quaytally.sources.documents import ROWS_TABLE, filter_linked_documents
from quaytally.sources.lineups import build_position_calendar, read_lineups
from quaytally.sources.pages import BULK_IMPORTS, PAGES_TABLE, harvest_links
from quaytally.sources.tables import read_table

# Column headers for the arrival date, products and tonnage in a berth line-up.
ARRIVAL_HEADER = "CHEGADA PREVISTA"
PRODUCTS_HEADER = "MERCADORIA"
TONNES_HEADER = "TONELADAS"

_DOCUMENT_KEYS = ["pdf_url", "doc_id"]
_WEEK_KEYS = ["port", "position_date"]


def berth_lineup_vs_schedule(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Compare each port's weekly bulk-import line-up with each agent's for that week, by product.

    The port's line-up is the document linked from the last notice page fetched that week. An
    agent's cargoes are included if they berth at that port within the document's date range.
    """
    pages = read_table(spark, data_dir, PAGES_TABLE)
    links = materialize(harvest_links(pages, [BULK_IMPORTS], keep=["fetched_at"]))
    document_rows = materialize(
        filter_linked_documents(links, read_table(spark, data_dir, ROWS_TABLE), "port")
    )
    cargoes = _split_tonnes_by_product(document_rows)
    date_ranges = cargoes.groupBy(*_DOCUMENT_KEYS).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    weekly_documents = materialize(
        _get_latest_weekly_documents(links, document_rows).join(
            date_ranges, _DOCUMENT_KEYS
        )
    )

    position_dates = sorted(
        day for (day,) in weekly_documents.select("position_date").distinct().collect()
    )
    lineups = read_lineups(spark, data_dir, agents, position_dates).filter(
        lit(bool(position_dates))
    )
    agent_volumes = (
        require_clean_names(lineups, "port", "product")
        .groupBy("agent", *_WEEK_KEYS, "product", "etb")
        .agg(*totals("tonnes"))
        .join(weekly_documents, _WEEK_KEYS)
        .filter("etb BETWEEN first AND last")
    )
    port_volumes = (
        cargoes.filter("product IS NOT NULL")
        .groupBy(*_DOCUMENT_KEYS, "product")
        .agg(*totals("tonnes"))
        .join(weekly_documents, _DOCUMENT_KEYS)
        .join(
            broadcast(build_position_calendar(spark, data_dir, agents)), "position_date"
        )
    )
    keys = [*_WEEK_KEYS, "agent", "product", "doc_id"]
    port_tonnes = col("volume_official")
    fallback_pct_disc = expr("IF(volume_lineup > 0, 1D, 0D)")
    return compare_volumes(agent_volumes, port_volumes, keys).select(
        *keys,
        "volume_lineup",
        port_tonnes.alias("volume_port"),
        discrepancy().alias("discrepancy"),
        when(port_tonnes > 0, ratio(discrepancy(), port_tonnes))
        .otherwise(fallback_pct_disc)
        .alias("pct_disc"),
    )


def _get_latest_weekly_documents(
    links: DataFrame, document_rows: DataFrame
) -> DataFrame:
    """Return the latest linked document per normalized port and week, keyed by its Thursday."""
    first_row = F.min(struct("page_no", "row_no", clean_name("port").alias("port")))
    document_ports = (
        document_rows.groupBy(*_DOCUMENT_KEYS)
        .agg(first_row["port"].alias("port"))
        .filter("port IS NOT NULL")
    )
    position_date = expr(
        "date_add(trunc(date(fetched_at), 'week'), 3) AS position_date"
    )
    latest_fetches = links.groupBy("pdf_url", position_date).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return latest_per_key(
        latest_fetches.join(document_ports, "pdf_url"),
        _WEEK_KEYS,
        ["fetched_at", "doc_id"],
    )


def _split_tonnes_by_product(document_rows: DataFrame) -> DataFrame:
    """Explode dated rows by product, splitting tonnage evenly; `product` is null if absent."""
    product_lines = tidy_cells(split(cell_under(PRODUCTS_HEADER), "\n"))
    extracted = (
        with_header(document_rows, _DOCUMENT_KEYS, tidy_cells)
        .filter("NOT is_header")
        .select(
            *_DOCUMENT_KEYS,
            tidy(cell_under(ARRIVAL_HEADER)).substr(1, len("dd/MM/yyyy")).alias("day"),
            array_remove(product_lines, "").alias("products"),
            tidy(cell_under(TONNES_HEADER)).alias("tonnes"),
        )
    )
    valid_rows = drop_incomplete(
        extracted.withColumn("day", day_first_date("day")), "day"
    )
    return valid_rows.withColumn("product", explode_outer("products")).select(
        *_DOCUMENT_KEYS,
        "day",
        upper("product").alias("product"),
        ratio(zeroifnull(local_number("tonnes")), size("products")).alias("tonnes"),
    )
