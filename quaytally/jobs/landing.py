"""Landing jobs that parse the two large raw feeds into typed tables once, for downstream use.

Any other query or job can use the output directory as its data directory (see `sources.landed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quaytally.functions.dates import month_label, readable_date
from quaytally.functions.numbers import number, number_or_zero
from quaytally.operators.frames import drop_incomplete
from quaytally.operators.nutrients import CONTENT_COLUMNS
from quaytally.session import resolve_output_folder
from quaytally.settings import AGENTS, Agent
from quaytally.sinks.outputs import publish_table, set_aside
from quaytally.sources.landed import LANDED_LINEUPS, LANDED_OFFICIAL, record_origin
from quaytally.sources.lineups import read_raw_lineups, parse_lineups
from quaytally.sources.official import OFFICIAL_TABLE
from quaytally.sources.tables import read_table


def official_imports_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the official imports with typed date and numeric columns, partitioned by month.

    Non-numeric values default to 0, and `volume_defaulted` flags defaulted volumes. Rows with an
    unparseable date are written unchanged to a quarantine table.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    raw_df = read_table(spark, data_dir, OFFICIAL_TABLE)
    parsed_date = readable_date("period_date")
    valid_df = drop_incomplete(
        raw_df.withColumn("period_date", parsed_date), "period_date"
    )
    typed_df = valid_df.withColumn("volume", number("volume")).select(
        "period_date",
        month_label(col("period_date")).alias("ym"),
        "port",
        "product",
        "importer_id",
        expr("coalesce(volume, 0D) AS volume"),
        *(number_or_zero(column).alias(column) for column in CONTENT_COLUMNS.values()),
        expr("volume IS NULL AS volume_defaulted"),
    )
    set_aside(
        raw_df.filter(parsed_date.isNull()),
        f"{output_dir}/official_quarantine",
        "undated official rows",
    )
    record_origin(spark, output_dir, data_dir)
    return publish_table(
        typed_df.hint("rebalance", "ym"), f"{output_dir}/{LANDED_OFFICIAL}", "ym"
    )


def lineups_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Write all agents' line-ups as one typed table, partitioned by agent and position date.

    No rows are dropped.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    partition_cols = ["agent", "position_date"]
    typed_df = parse_lineups(read_raw_lineups(spark, data_dir, agents)).hint(
        "rebalance", *partition_cols
    )
    record_origin(spark, output_dir, data_dir)
    return publish_table(typed_df, f"{output_dir}/{LANDED_LINEUPS}", *partition_cols)
