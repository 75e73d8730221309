"""Tests for workbook and PDF ingestion. All inputs, including the corrupt ones, are synthetic."""

import os
import zipfile
from datetime import date, datetime

from quaytally.jobs.ingest import (
    MARKS_SCHEMA,
    market_folder_job,
    pdf_folder_job,
    workbook_folder_job,
)
from quaytally.operators.frames import literal_frame
from quaytally.plans.publications import port_statistics_wide
from quaytally.plans.reconciliation import lineup_reconciliation
from quaytally.settings import Agent
from quaytally.sinks.outputs import Output, read_published
from quaytally.sources.workbooks import parse_sheet_rows, extract_workbook_items
from tests.support import collect_rows

AGENT = Agent("NEW", "lineup_new", quantity="Qtd. (t)")
XML_NAMESPACES = 'xmlns="urn:sheet" xmlns:r="urn:links"'


def write_workbook(path, *rows):
    parts = {
        "workbook.xml": f'<w {XML_NAMESPACES}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></w>',
        "_rels/workbook.xml.rels": '<r><l Id="a" Target="x.xml"/><l Id="b" Target="s.xml"/></r>',
        "sharedStrings.xml": f"<s {XML_NAMESPACES}><si><r><t>São</t></r><r><t>_x000D_ B</t></r></si></s>",
        "styles.xml": f"""<styleSheet {XML_NAMESPACES}>
            <numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
                     <numFmt numFmtId="165" formatCode="[Red]0.0&quot; tons&quot;"/></numFmts>
            <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
        "s.xml": f"<worksheet {XML_NAMESPACES}>{''.join(f'<row>{row}</row>' for row in rows)}</worksheet>",
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    os.utime(path, (86_400, 86_400))


def make_text_cells(*values):
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


def write_marks(spark, data_dir, pages_by_path, errors_by_path):
    rows = [
        (path, page_no, *map(float, bbox), text, None)
        for path, pages in pages_by_path.items()
        for page_no, marks in enumerate(pages)
        for *bbox, text in marks
    ]
    rows += [(path, *[None] * 6, error) for path, error in errors_by_path.items()]
    literal_frame(spark, rows, MARKS_SCHEMA).write.parquet(
        f"{data_dir}/pdf_marks.parquet"
    )


def make_text_marks(*fragments):
    return [(x, x + 5 * len(text), y, y + 10, text) for x, y, text in fragments]


def make_border_marks(left, right, bottom, top):
    horizontal_lines = [(left, right, y, y, None) for y in (bottom, top)]
    return horizontal_lines + [(x, x, bottom, top, None) for x in (left, right)]


def test_ingests_workbooks_into_raw_tables(spark, tmp_path, out):
    agent_dir = tmp_path / "in" / AGENT.table
    header = make_text_cells(
        "product", "unused", " Qtd. (t) ", "port", "etb", "position_date"
    )
    typed_cells = """<c r="C3" s="3"><v>12.5</v></c><c t="s"><v>0</v></c>
               <c s="1"><v>46152</v></c><c s="2"><v>46184.5</v></c>"""
    error_row = '<c t="e"><v>#N/A</v></c>' + make_text_cells("x")
    write_workbook(
        agent_dir / "good.XLSX",
        header,
        "",
        make_text_cells("MOP") + typed_cells,
        error_row,
    )
    write_workbook(
        agent_dir / "short.xlsx", make_text_cells("product"), make_text_cells("LOST")
    )
    write_workbook(
        agent_dir / "cut.xlsx", header, *[make_text_cells("LOST")] * 2000, "<c>"
    )
    (agent_dir / "text.xlsx").write_text("not a workbook")
    write_workbook(
        tmp_path / "in" / "official_imports" / "may.xlsx",
        make_text_cells(
            *"period_date product volume port n p2o5 k2o importer_id origin".split()
        ),
        make_text_cells("2026-05-20", "MOP", "10"),
    )

    ingested_df = workbook_folder_job(spark, str(tmp_path / "in"), out, agents=[AGENT])
    actual = collect_rows(ingested_df, "table_name", "row_count")
    assert actual == [(AGENT.table, 2), ("official_imports", 1)]
    rejected = collect_rows(read_published(spark, f"{out}/rejected_workbooks"))
    actual = [error.split(":")[0] for _, error in rejected]
    assert actual == ["ParseError", "LookupError", "BadZipFile"]

    data_dir = Output(spark, f"{out}/workbook_tables").current().folder
    assert collect_rows(spark.read.parquet(f"{data_dir}/{AGENT.table}.parquet")) == [
        (None, None, None, None, None, datetime(1970, 1, 2)),
        (
            "São\r B",
            "2026-06-11 12:00:00",
            "2026-05-10 00:00:00",
            "MOP",
            "12.5",
            datetime(1970, 1, 2),
        ),
    ]
    reconciled_df = lineup_reconciliation(spark, data_dir, agents=[AGENT])
    assert collect_rows(reconciled_df)[0] == (
        "NEW",
        "MOP",
        False,
        12.5,
        10.0,
        2.5,
        0.25,
    )


def test_cells_are_extracted_raw_then_decoded(spark, tmp_path):
    header = make_text_cells("port", "etb")
    string_cell = '<c t="s"><v>{}</v></c>'
    date_cell = '<c s="1"><v>{}</v></c>'
    write_workbook(
        tmp_path / "a.xlsx", header, string_cell.format(0) + date_cell.format(45200)
    )
    write_workbook(tmp_path / "b.xlsx", header, string_cell.format(7))
    write_workbook(tmp_path / "c.xlsx", header, date_cell.format("1e300"))
    write_workbook(tmp_path / "d.xlsx")
    write_workbook(tmp_path / "e.xlsx", header)
    files_df = spark.read.format("binaryFile").load(str(tmp_path))
    raw_cells_df = extract_workbook_items(files_df).filter(
        "path LIKE '%/a.xlsx' AND kind = 'cell' AND number = 1"
    )
    assert collect_rows(raw_cells_df, "col_no", "type", "value") == [
        (1, "s", "0"),
        (2, "n", "45200"),
    ]
    rows = sorted(
        parse_sheet_rows(files_df, ["etb", "port"]).collect(), key=lambda row: row.path
    )
    assert next(row.cells for row in rows if row.cells) == [
        "2023-10-01 00:00:00",
        "São\r B",
    ]
    assert [(row.row_count, row.problem) for row in rows if row.cells is None] == [
        (1, None),
        (None, "IndexError: no shared string 7"),
        (None, "ValueError: not a date 1e300"),
        (None, "LookupError: no columns [etb, port]"),
        (0, None),
    ]


def test_extracts_grid_ruled_and_borderless_pdf_tables(spark, tmp_path, out):
    cell_borders = [
        make_border_marks(x, x + 100, y, y + 30)
        for x in (0, 100)
        for y in (200, 170, 140, 50)
    ]
    grid_page = (
        sum(cell_borders, [])
        + make_text_marks(
            (0, 260, "Title"),
            (5, 210, "NAVIO"),
            (105, 210, "CARGA"),
            (5, 110, "between"),
        )
        + make_text_marks((5, 186, "two"), (5, 174, "lines (é)"))
        + make_text_marks((105, 60, "Ç"), (109.8, 60, "A"), (118.8, 60, "B"))
    )
    ruled_page = (
        [(0, 300, y, y, None) for y in (100, 70, 50)]
        + make_text_marks(
            (0, 120, "Title"),
            (0, 86, "PRODUTO"),
            (150, 86, "DIAS"),
            (150, 74, "ATRACADO"),
        )
        + make_text_marks((0, 55, "MOP"), (175, 55, "1,5"))
    )
    borderless_page = make_text_marks(
        (0, 90, "A title that spans both columns"), (0, 70, "A"), (100, 70, "B")
    )
    borderless_page += make_text_marks(
        (100, 55, "2"), (0, 40, "x"), (8, 40, "y"), (100, 40, "3"), (0, 9, "page 3")
    )
    files = {
        "in/PORTO SUL/lineup.pdf": [grid_page, [], borderless_page],
        "in/PORTO SUL/por produto 2026-05.PDF": [ruled_page],
    }
    write_marks(spark, tmp_path / "in", files, {"in/PORTO SUL/cut.pdf": "cut short"})

    report_df = pdf_folder_job(spark, str(tmp_path / "in"), out)
    assert collect_rows(
        report_df.filter("file_name = 'lineup.pdf'"), "page_no", "row_no", "cells"
    ) == [
        (0, 0, ["NAVIO", "CARGA"]),
        (0, 1, ["two\nlines (é)", None]),
        (0, 2, [None, None]),
        (0, 3, [None, "ÇA B"]),
        (2, 0, ["A", "B"]),
        (2, 1, [None, "2"]),
        (2, 2, ["x y", "3"]),
    ]
    assert collect_rows(read_published(spark, f"{out}/rejected_pdfs"), "file_name") == [
        ("cut.pdf",)
    ]
    statistics_df = port_statistics_wide(
        spark, Output(spark, f"{out}/pdf_tables").current().folder
    )
    assert collect_rows(
        statistics_df, "port", "report_month", "row_label", "berth_days"
    ) == [("PORTO SUL", date(2026, 5, 1), "MOP", 1.5)]


def test_rejects_pdfs_that_cannot_be_fully_parsed(spark, tmp_path, out):
    table = make_text_marks((0, 70, "A"), (100, 70, "B"), (0, 50, "1"), (100, 50, "2"))
    files = {
        "SUL/form.pdf": [table],
        "SUL/logo.pdf": [table],
        "SUL/scan.pdf": [make_border_marks(0, 9, 0, 9)],
    }
    write_marks(
        spark, tmp_path / "in", files, {"SUL/form.pdf": "a form object was skipped"}
    )
    report_df = pdf_folder_job(spark, f"{tmp_path}/in", out)
    assert set(collect_rows(report_df, "file_name")) == {("logo.pdf",)}
    rejected = collect_rows(read_published(spark, f"{out}/rejected_pdfs"), "file_name")
    assert rejected == [("form.pdf",), ("scan.pdf",)]


def test_ingests_text_files_as_numbered_lines(spark, tmp_path, out):
    (tmp_path / "prices.csv").write_bytes("a,é\r\n\r\nb\r\n".encode("utf-8-sig"))
    assert collect_rows(market_folder_job(spark, str(tmp_path), out)) == [
        ("prices.csv", 1, "a,é"),
        ("prices.csv", 2, ""),
        ("prices.csv", 3, "b"),
    ]
