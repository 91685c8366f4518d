"""Tests for ingesting XLSX exports. All workbooks, valid and corrupt, are synthetic test data."""

from __future__ import annotations

import io
import json
from dataclasses import replace
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pytest

from alertworth import TrailingWindow
from alertworth.plans import intake, precision
from alertworth.settings import DEFAULTS
from alertworth.sources.workbooks import EXPECTED_HEADERS, KEY_COLUMNS
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_sorted_rows,
    sql_over,
    parse_utc,
)

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
HEADERS = dict(enumerate(EXPECTED_HEADERS))

# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format with the literal "days".
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_workbook(
    rows: dict[int, dict], links: dict[str, str] | None = None, properties: str = ""
) -> bytes:
    """Build a workbook with `rows` on its second (active) sheet. Cells are shared strings or (attributes, content)."""
    shared_strings, links = [], links or {}

    def render_cell(column: int, row_no: int, value: str | tuple[str, str]) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = ('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        return f'<c r="{"A" * (column // 26)}{chr(65 + column % 26)}{row_no}" {value[0]}>{value[1]}</c>'

    def render_part(tag: str, content: str) -> str:
        return f'<{tag} xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{content}</{tag}>'

    def render_relationships(*targets: tuple[str, str], mode: str = "Internal") -> str:
        elements = [
            f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{kind}" Target={quoteattr(target)} TargetMode="{mode}"/>'
            for index, (kind, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    rows_xml = ""
    for row_no, values in sorted(rows.items()):
        cells = [
            render_cell(column, row_no, value)
            for column, value in sorted(values.items())
            if value is not None
        ]
        rows_xml += f'<row r="{row_no}">{"".join(cells)}</row>'
    hyperlinks_xml = "".join(
        f'<hyperlink ref="{cell_range}" r:id="r{index}"/>'
        for index, cell_range in enumerate(links)
    )
    sheets_xml = '<bookViews><workbookView activeTab="1"/></bookViews><sheets><sheet r:id="r0"/><sheet r:id="r1"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": render_part(
            "workbook", f"<workbookPr {properties}/>{sheets_xml}"
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "about.xml"),
            ("worksheet", "/xl/queue.xml"),
            ("styles", "styles.xml"),
            (
                "sharedStrings",
                "s.xml",
            ),
        ),
        "xl/about.xml": render_part("worksheet", "<sheetData/>"),
        "xl/queue.xml": render_part(
            "worksheet",
            f"<sheetData>{rows_xml}</sheetData><hyperlinks>{hyperlinks_xml}</hyperlinks>",
        ),
        "xl/_rels/queue.xml.rels": render_relationships(
            *[("hyperlink", url) for url in links.values()], mode="External"
        ),
        "xl/styles.xml": render_part("styleSheet", STYLES_XML),
        "xl/s.xml": render_part("sst", "".join(shared_strings)),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_numeric_cell(value: object, style: int = 0) -> tuple[str, str]:
    return f's="{style}"', f"<v>{value}</v>"


@pytest.fixture
def export_folder(tmp_path) -> str:
    rich_text_cell = (
        't="inlineStr"',
        "<is><r><rPr><b/></rPr><t>Bad </t></r><r><t>Payment</t></r><rPh><t>x</t></rPh></is>",
    )
    mixed_type_rows = {
        1: HEADERS,
        2: {
            0: make_numeric_cell("1.2E3"),
            7: "A",
            8: make_numeric_cell(45321.4271006944, 1),
            11: rich_text_cell,
            15: make_numeric_cell(45321.75, 2),
        },
        5: {
            0: " 007 ",
            8: "2024-01-30T10:00+01:00",
            10: ('t="b"', "<v>1</v>"),
            15: make_numeric_cell(3.0, 3),
        },
        6: {
            0: ('t="str"', "<f>A1</f><v>9</v>"),
            7: "B_x000D_",
            8: "2024-01-30",
            15: " later ",
        },
        7: {0: "no date style", 8: make_numeric_cell(45321)},
    }
    exports = {
        "cells.xlsx": make_workbook(
            mixed_type_rows,
            {
                "H2": "https://q.test/?a=1&b=2",
                "G5:I6": "https://q.test/2",
                "A2": "other",
            },
        ),
        "mac.XLSX": make_workbook(
            {1: HEADERS, 2: {0: "4", 8: make_numeric_cell(43859.5, 1)}},
            properties='date1904="1"',
        ),
        "drift.xlsx": make_workbook(
            {1: HEADERS | {1: "amount", 7: "", 10: None, 26: "Extra"}}
        ),
        "empty.xlsx": make_workbook({}),
        "cut.xlsx": make_workbook(mixed_type_rows)[:400],
        "torn.xlsx": make_workbook({**mixed_type_rows, 9: {0: ("", "<v>")}}),
        "notes.txt": b"not an export",
    }
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, content in exports.items():
        (export_dir / name).write_bytes(content)
    return str(export_dir)


def test_ingests_export_folder_into_review_queue(
    spark, export_folder, tmp_path, caplog
):
    queue_df = intake.workbook_ingest(
        spark, "unused", str(tmp_path), workbook_dir=export_folder
    )
    added_at = parse_utc("2024-01-30 10:15:01.500")
    alert_url = "https://q.test/?a=1&b=2"
    assert collect_sorted_rows(queue_df) == [
        (
            "cells.xlsx",
            2,
            "1200",
            "A",
            added_at,
            "",
            "Bad Payment",
            "2024-01-30 18:00:00",
            alert_url,
        ),
        (
            "cells.xlsx",
            5,
            "007",
            "",
            parse_utc("2024-01-30 09:00"),
            "TRUE",
            "",
            "3",
            "https://q.test/2",
        ),
        (
            "cells.xlsx",
            6,
            "9",
            "B",
            parse_utc("2024-01-30"),
            "",
            "",
            " later ",
            "https://q.test/2",
        ),
        ("mac.XLSX", 2, "4", "", parse_utc("2024-01-30 12:00"), "", "", None, None),
    ]
    lines = [
        line
        for part_file in Path(tmp_path, "unreadable_files").glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    reasons = {
        entry["source_file"]: entry["reason"].split(":")[0]
        for entry in map(json.loads, lines)
    }
    assert reasons == {"cut.xlsx": "BadZipFile", "torn.xlsx": "ParseError"}
    assert "drift.xlsx: header 1 is renamed" in caplog.text


def test_header_drift_is_reported_by_position(spark, export_folder):
    audit_df = intake.header_audit(spark, "unused", workbook_dir=export_folder)
    assert collect_sorted_rows(audit_df.where("source_file <> 'empty.xlsx'")) == [
        ("cut.xlsx", -1, "unreadable", None, None, False),
        ("drift.xlsx", 1, "renamed", "Amount", "amount", False),
        ("drift.xlsx", 7, "missing", "Alerts", None, True),
        ("drift.xlsx", 10, "missing", "Reviewed", None, True),
        ("drift.xlsx", 26, "extra", None, "Extra", False),
        ("torn.xlsx", -1, "unreadable", None, None, False),
    ]
    assert collect_sorted_rows(
        audit_df.where("source_file = 'empty.xlsx'"), "position issue"
    ) == [(position, "missing") for position in range(16)]


def test_reads_all_rows_of_multi_chunk_sheet(spark, make_tables):
    rows = {
        row_no: {0: f"p{row_no}", 7: "A, B", 8: "2024-01-30"}
        for row_no in range(2, 25_002)
    }
    content = make_workbook({1: HEADERS, **rows}, {"H25001": "https://q.test/last"})
    queue_df = intake.workbook_ingest(
        spark,
        make_tables(review_workbooks=[{"source_file": "big", "content": content}]),
    )
    assert collect_sorted_rows(queue_df, "row_no payment_id") == [
        (row_no, cells[0]) for row_no, cells in rows.items()
    ]
    assert collect_sorted_rows(queue_df.dropna(subset="alert_url"), "row_no") == [
        (25_001,)
    ]


def test_workbook_round_trip_preserves_review_queue_and_precision(
    spark, awkward_dir, make_tables
):
    rows = read_input_rows(awkward_dir, "review_sheet")
    exports = []
    for source_file in {row["source_file"] for row in rows}:
        rows_by_number = {
            row["row_no"]: row for row in rows if row["source_file"] == source_file
        }
        cells = {
            row_no: {position: row[column] for column, position in KEY_COLUMNS.items()}
            for row_no, row in rows_by_number.items()
        }
        links = {
            f"H{row_no}": row["alert_url"]
            for row_no, row in rows_by_number.items()
            if row["alert_url"]
        }
        exports.append(
            {
                "source_file": source_file,
                "content": make_workbook({1: HEADERS, **cells}, links),
            }
        )
    tables = make_tables(
        review_workbooks=exports,
        payment_labels=read_input_rows(awkward_dir, "payment_labels"),
    )

    queue_with_links_sql = "SELECT review_queue.*, alert_url FROM review_queue JOIN review_sheet USING (source_file, row_no)"
    assert_same_rows(
        intake.workbook_ingest(spark, tables),
        sql_over(awkward_dir).query(queue_with_links_sql, uses="review_queue"),
    )

    quarter_settings = replace(
        DEFAULTS, scope_days=90, windows=(*DEFAULTS.windows, TrailingWindow("3m", 90))
    )
    workbook_precision_df = precision.workbook_precision_quarter(spark, tables)
    assert_same_rows(
        workbook_precision_df,
        precision.precision_report(spark, awkward_dir, settings=quarter_settings),
    )
    assert_same_rows(
        workbook_precision_df.where("time_window <> '3m'"),
        sql_over(awkward_dir).table("precision_report"),
    )


def test_all_header_mismatches_are_written_and_counted(
    spark, empty_dir, tmp_path, caplog
):
    (tmp_path / "exports").mkdir()
    drifted_workbook = make_workbook({1: HEADERS | dict.fromkeys(range(10), "Moved")})
    for index in range(15):
        (tmp_path / "exports" / f"{index}.xlsx").write_bytes(drifted_workbook)
    intake.workbook_ingest(
        spark, empty_dir, str(tmp_path), workbook_dir=str(tmp_path / "exports")
    )
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in tmp_path.glob("header_drift/*.json")
        )
        == 150
    )
    assert "150 in all" in caplog.text
