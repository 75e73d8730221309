"""Tests for link and table extraction from fetched pages. The malformed HTML is synthetic."""

import logging
import re
from datetime import date
from html.parser import HTMLParser
from pathlib import Path
from quaytally.jobs.publications import (
    pilot_manoeuvres_job,
    port_lineup_reports_job,
    port_statistics_job,
)
from quaytally.plans.berths import berth_lineup_vs_schedule
from quaytally.plans.publications import report_link_harvest
from quaytally.sinks.outputs import Output, read_published, read_run
from tests.support import sort_rows, make_page, collect_rows, run_sql

BANNER = "<table><tr><td>Praticagem</td></tr></table>"


class PageReader(HTMLParser):
    """Extract links and tables from well-formed HTML using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.links, self.tables, self.text = [], [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("a", "td", "th"):
            self.text, self.href = [], dict(attrs).get("href")

    def handle_data(self, data):
        self.text.append(data)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.tables[-1][-1].append(" ".join("".join(self.text).split()) or None)
        elif tag == "a" and self.href is not None:
            self.links.append(("".join(self.text).strip().upper(), self.href))


def read_pages(data_dir, page_kind, encoding):
    query = f"SELECT * FROM port_pages WHERE page_kind = '{page_kind}' AND html_bytes IS NOT NULL"
    for row in run_sql(data_dir, query).to_pylist():
        yield row, PageReader(row["html_bytes"].decode(encoding))


def sql_rows(data_dir, query):
    return sort_rows(
        zip(*(column.to_pylist() for column in run_sql(data_dir, query).columns))
    )


def make_document_rows(doc_id, url, *rows, file_name="lineup.pdf"):
    metadata = {"doc_id": doc_id, "url": url, "file_name": file_name}
    return [metadata | dict(zip(("page_no", "row_no", "cells"), row)) for row in rows]


def test_statistics_job_partitions_by_report_kind_and_warns_on_missing_kinds(
    spark, tables, out, caplog
):
    rows = make_document_rows(
        1, "u", (0, 0, ["PRODUTO"]), (0, 1, ["MOP"]), file_name="por produto.pdf"
    )
    port_statistics_job(spark, tables(report_rows=rows), out)
    assert [path.name for path in Path(out).rglob("report_kind=*")] == [
        "report_kind=product"
    ]
    assert re.findall(r"no (\w+) table", caplog.text) == ["operator", "importer"]


def test_manoeuvres_match_reference_parser(spark, sample_dir):
    expected = [
        (row["page_id"], row_no, col_no, name, cells[col_no])
        for row, parsed in read_pages(sample_dir, "pilotage", "cp1252")
        for header, *moves in parsed.tables[1:2]
        for row_no, cells in enumerate(moves, start=1)
        for col_no, name in enumerate(header)
        if any(cells) and any(move[col_no] for move in moves)
    ]
    assert collect_rows(pilot_manoeuvres_job(spark, sample_dir)) == sort_rows(expected)


def test_manoeuvres_job_parses_malformed_html(spark, tables, out):
    moves_html = """<!-- <table></table> --><TABLE><thead><TR><TH>Navio<TH>Vazia<th title="a>b"> </thead>
        <tr><td>&nbsp;<td><td></td><td>surplus</td>
        <tr><td colspan=2> <b>“A”</b>&amp;lt;&nbsp;\n B</td> stray <td></td>
            <td><table><tr><td>1 <td>< 2</table>!
        <tr><td>short</TABLE><table><tr><td>footer"""
    pages = [
        make_page(1, "pilotage", BANNER + moves_html),
        make_page(2, "pilotage", BANNER),
        make_page(3, "pilotage", None),
    ]
    assert collect_rows(pilot_manoeuvres_job(spark, tables(port_pages=pages), out)) == [
        (1, 2, 0, "Navio", "“A”&lt; B"),
        (1, 2, 2, None, "1 < 2!"),
        (1, 3, 0, "Navio", "short"),
        (1, 3, 2, None, None),
    ]
    assert collect_rows(
        read_published(spark, f"{out}/pages_without_moves"), "page_id"
    ) == [(2,), (3,)]


def test_rerun_preserves_previous_runs(spark, tables, out, caplog):
    caplog.set_level(logging.INFO, "quaytally")
    for vessel in ("FIRST", "SECOND"):
        html = f"{BANNER}<table><tr><th>Navio<tr><td>{vessel}</table>"
        pilot_manoeuvres_job(
            spark, tables(port_pages=[make_page(1, "pilotage", html)]), out
        )
    runs = Output(spark, f"{out}/manoeuvres").finished_runs()
    assert [read_run(spark, run).first().cell_text for run in runs] == [
        "SECOND",
        "FIRST",
    ]
    assert caplog.text.count("Wrote 1 rows") == 2
