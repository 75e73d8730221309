"""Agent line-ups: snapshots of all cargoes reported by an agent on each position date."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, lit, trunc, year

from quaytally.functions.dates import mixed_date, readable_date
from quaytally.functions.numbers import number_or_zero
from quaytally.functions.text import quoted
from quaytally.operators.frames import drop_incomplete
from quaytally.settings import AGENTS, Agent, get_agent_names
from quaytally.sources.landed import LANDED_LINEUPS, read_landed_table
from quaytally.sources.tables import read_table, stream_table

# The standard line-up columns and their raw data types.
LINEUP_COLUMNS = {
    "position_date": "string",
    "etb": "string",
    "eta": "string",
    "port": "string",
    "product": "string",
    "quantity": "string",
    "vessel_id": "bigint",
    "vessel": "string",
    "call_id": "bigint",
    "importer_id": "bigint",
    "stage": "string",
    "origin": "string",
    "berth": "string",
    "remarks": "string",
    "received_at": "timestamp_ntz",
}


def agent_schema(agent: Agent) -> str:
    """Return the DDL schema of an agent's table, using its source column names."""
    return ", ".join(
        f"{quoted(source)} {LINEUP_COLUMNS[name]}"
        for name, source in agent.columns.items()
    )


def read_raw_lineups(
    spark: SparkSession,
    data_dir: str,
    agents: Sequence[Agent] = AGENTS,
    reader: Callable[..., DataFrame] = read_table,
    mentions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Union the agents' unparsed rows, standardizing column names and adding an `agent` column.

    `mentions` holds substring filters as in `read_table`, keyed by standard column name.
    """

    def read_agent_table(agent: Agent) -> DataFrame:
        source_columns = {
            name: quoted(column) for name, column in agent.columns.items()
        }
        cast_exprs = [
            f"CAST({source_columns.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in LINEUP_COLUMNS.items()
        ]
        filters = {
            agent.columns[name]: substrings
            for name, substrings in (mentions or {}).items()
        }
        read_fn = partial(reader, mentions=filters) if filters else reader
        agent_df = read_fn(spark, data_dir, agent.table, agent_schema(agent))
        return agent_df.selectExpr(*cast_exprs).select(
            lit(agent.name).alias("agent"), "*"
        )

    return reduce(DataFrame.union, map(read_agent_table, agents))


def parse_lineups(raw_df: DataFrame) -> DataFrame:
    """Parse raw line-up dates (null if invalid) and convert `quantity` to numeric `tonnes`."""
    parsed_columns = {
        "position_date": readable_date("position_date"),
        "etb": mixed_date("etb"),
        "eta": mixed_date("eta"),
        "quantity": number_or_zero("quantity"),
    }
    return raw_df.withColumns(parsed_columns).withColumnRenamed("quantity", "tonnes")


def read_lineups(
    spark: SparkSession,
    data_dir: str,
    agents: Sequence[Agent] = AGENTS,
    positions: Sequence[date] = (),
    etb_years: Sequence[int] = (),
) -> DataFrame:
    """Read typed line-ups from raw or landed tables, with the ETB month as `month_start`.

    `positions` and `etb_years` are optional filters. On raw tables they are applied to the unparsed
    strings, so the scan skips row groups without a match and only matching rows are parsed.
    """
    if landed_df := _read_landed_lineups(spark, data_dir, agents):
        if positions:
            landed_df = landed_df.filter(col("position_date").isin(*positions))
        if etb_years:
            landed_df = landed_df.filter(year("etb").isin(*etb_years))
        return _with_arrival_month(landed_df)
    filters = {
        "position_date": list(map(str, positions)),
        "etb": [f"{y:04d}" for y in etb_years],
    }
    # A substring match is sufficient: a matching value parses to that date or year, or to null.
    mentions = {
        column: substrings for column, substrings in filters.items() if substrings
    }
    parsed_df = parse_lineups(
        read_raw_lineups(spark, data_dir, agents, mentions=mentions)
    )
    return _with_arrival_month(
        drop_incomplete(parsed_df, *mentions) if mentions else parsed_df
    )


def stream_lineups(
    spark: SparkSession,
    data_dir: str,
    agents: Sequence[Agent] = AGENTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same rows as `read_lineups`, using one streaming source per agent."""
    reader = partial(stream_table, files_per_batch=files_per_batch)
    return _with_arrival_month(
        parse_lineups(read_raw_lineups(spark, data_dir, agents, reader))
    )


def build_position_calendar(
    spark: SparkSession, data_dir: str, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Return each agent's valid position dates with `previous_position` and `next_position`.

    The result has at most one row per agent and day regardless of input size, so it is safe to
    broadcast. Only one column is scanned, and each distinct value is parsed once.
    """
    if landed_df := _read_landed_lineups(spark, data_dir, agents):
        positions_df = landed_df.select("agent", "position_date")
    else:
        raw_df = (
            read_raw_lineups(spark, data_dir, agents)
            .select("agent", "position_date")
            .distinct()
        )
        positions_df = raw_df.withColumn(
            "position_date", readable_date("position_date")
        )
    agent_window = Window.partitionBy("agent").orderBy("position_date")
    return (
        drop_incomplete(positions_df, "position_date")
        .distinct()
        .withColumns(
            {
                "previous_position": lag("position_date").over(agent_window),
                "next_position": lead("position_date").over(agent_window),
            }
        )
    )


def _read_landed_lineups(
    spark: SparkSession, data_dir: str, agents: Sequence[Agent]
) -> DataFrame | None:
    agent_names = tuple(get_agent_names(agents))
    landed_df = read_landed_table(
        spark, data_dir, LANDED_LINEUPS, agents[0].table, agent_names
    )
    return landed_df and landed_df.filter(col("agent").isin(*agent_names))


def _with_arrival_month(lineups_df: DataFrame) -> DataFrame:
    return lineups_df.withColumn("month_start", trunc("etb", "month"))
