"""Test helpers for building raw tables and comparing results."""

import json
import math
import uuid
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaytally.definitions import load_sql_definition
from quaytally.settings import AGENTS
from quaytally.sources.lineups import agent_schema
from quaytally.sources.tables import SCHEMAS

RAW_SCHEMAS = SCHEMAS | {agent.table: agent_schema(agent) for agent in AGENTS}
RECEIVED_AT = datetime(2026, 6, 11, 12)


def write_raw_tables(data_dir, **rows_by_table):
    """Append each table's rows (dicts) as one Parquet file and return the data directory."""
    for table, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
        path = Path(data_dir, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def make_lot(product="MOP", volume=100, day="2026-05-10", port="A", **overrides):
    """Build a raw `official_imports` row."""
    fields = {
        "product": product,
        "period_date": day,
        "port": port,
        "received_at": RECEIVED_AT,
    }
    return fields | {"volume": None if volume is None else str(volume)} | overrides


def make_lineup_row(
    product="MOP",
    tonnes=100,
    etb="2026-05-10",
    position="2026-06-11",
    port="A",
    **overrides,
):
    """Build a raw line-up row compatible with every agent's schema."""
    fields = {"product": product, "etb": etb, "position_date": position, "port": port}
    quantities = {
        agent.quantity: None if tonnes is None else str(tonnes) for agent in AGENTS
    }
    return fields | quantities | {"received_at": RECEIVED_AT} | overrides


def make_monthly_lots(tonnes, product="MOP", port="A", first_year=2020):
    """Build one official lot per month, starting in January of `first_year`; None skips a month."""
    return [
        make_lot(
            product,
            amount,
            f"{first_year + offset // 12}-{offset % 12 + 1:02d}-15",
            port,
        )
        for offset, amount in enumerate(tonnes)
        if amount is not None
    ]


def make_rain_response(
    response_id,
    readings,
    station="S",
    fetched_day=1,
    start=date(2026, 1, 1),
    **overrides,
):
    """Build a weather API response from (day, hour, rain) readings."""
    records = [
        dict(zip(("DT_MEDICAO", "HR_MEDICAO", "CHUVA"), reading))
        for reading in readings
    ]
    return {
        "response_id": response_id,
        "station": station,
        "port": "A",
        "start_day": start,
        "end_day": start.replace(day=31),
        "fetched_at": datetime(2026, 6, fetched_day),
        "http_status": 200,
        "payload": json.dumps(records),
    } | overrides


def make_page(
    page_id, kind, html, url="https://port.example/ops/notices", fetched_day=1
):
    """Build a fetched page row, encoded as cp1252 for pilotage pages and UTF-8 otherwise."""
    return {
        "page_id": page_id,
        "url": url,
        "page_kind": kind,
        "fetched_at": datetime(2026, 6, fetched_day),
        "html_bytes": html and html.encode("cp1252" if kind == "pilotage" else "utf-8"),
    }


def make_report_rows(doc_id, *rows, file_name="lineup.pdf", port="A", **overrides):
    """Build the `report_rows` records for a single-page document."""
    doc_fields = {
        "doc_id": doc_id,
        "file_name": file_name,
        "url": f"https://port.example/{file_name}",
    }
    return [
        doc_fields
        | {"page_no": 0, "row_no": row_no, "cells": list(cells), "port": port}
        | overrides
        for row_no, cells in enumerate(rows)
    ]


def make_fx_response(*rates):
    """Build an exchange-rate API response from (day, rate) records."""
    payload = json.dumps([{"data": day, "valor": str(rate)} for day, rate in rates])
    return {
        "response_id": 1,
        "fetched_at": RECEIVED_AT,
        "http_status": 200,
        "payload": payload,
    }


def make_price_sheet(header, *lines):
    """Build the `market_lines` records for a price sheet with the given header and data lines."""
    return make_market_lines("prices.csv", "", "", "", "", header, "", *lines)


def make_market_lines(file_name, *lines):
    """Build the `market_lines` records for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    """Sort rows with nulls first, comparing doubles last since they may differ slightly."""

    def sort_key(row):
        null_safe = [(1, value) if value is not None else (0,) for value in row]
        return [
            (1,) if isinstance(value, float) else key
            for value, key in zip(row, null_safe)
        ], null_safe

    return sorted(rows, key=sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the raw tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_sql_definition(data_dir, name, columns="*", where="true"):
    """Run one of the library's SQL definitions and return its rows as sorted tuples."""
    result = run_sql(
        data_dir, f"SELECT {columns} FROM ({load_sql_definition(name)}) WHERE {where}"
    )
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def assert_matches_definition(result, data_dir, name):
    """Assert that an Arrow table has the same columns and rows as the named SQL definition."""
    expected = run_sql(data_dir, load_sql_definition(name))
    assert result.column_names == expected.column_names
    assert_same_rows(
        zip(*result.to_pydict().values()), zip(*expected.to_pydict().values())
    )
