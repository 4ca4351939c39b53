"""Tests for reading and writing Excel workbooks."""

import io
import zipfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from polyloom.sources.blobs import get_valid_records, get_rejected_records
from polyloom.sources.files import read_objects
from polyloom.sources.workbooks import build_workbook, read_sheets, write_workbooks
from tests.jobs.plain_python.files import sheet_rows
from tests.support.compare import assert_same_rows, utc
from tests.support.shops import EDGE_CASE_STRINGS


def make_workbook_with_rows(rows_xml):
    """Build a workbook whose Sales sheet contains the given row XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(build_workbook("Sales", []))
    ) as template, zipfile.ZipFile(buffer, "w") as output:
        for name in template.namelist():
            output.writestr(
                name,
                template.read(name).replace(
                    b"<sheetData>", b"<sheetData>" + rows_xml.encode()
                ),
            )
    return buffer.getvalue()


def test_round_trip_preserves_values(spark, frame, tmp_path):
    schema = "id long, text string, amount decimal(10,2), flag boolean, day date, at timestamp"
    texts = [*EDGE_CASE_STRINGS, "<&>", "\x00\x1f", "_x0041_", None]
    temporal_values = date(2024, 2, 29), utc("2025-01-01T00:00:00.000001")
    rows = [
        (row_id, text, Decimal("-1.05"), row_id % 2 == 0, *temporal_values)
        for row_id, text in enumerate(texts)
    ]
    write_workbooks(frame(schema, *rows), str(tmp_path), ["id"])
    assert_same_rows(
        get_valid_records(read_sheets(read_objects(spark, str(tmp_path)), schema)), rows
    )


def test_converts_excel_serial_numbers_to_dates_and_timestamps(files):
    workbook = build_workbook(
        "Sales", [["day", "at"], [45658, 45658.75], [1e18, "soon"]]
    )
    valid_df = get_valid_records(
        read_sheets(files({"a": workbook}), "day date, at timestamp")
    )
    assert_same_rows(
        valid_df, [(date(2025, 1, 1), utc("2025-01-01T18:00")), (None, None)]
    )


def test_splits_large_report_into_workbooks_named_in_row_order(spark, tmp_path):
    write_workbooks(spark.range(25), str(tmp_path), [F.desc("id")], sheet_rows=4)
    sheets = [
        sheet_rows(path.read_bytes(), "Report")[1:]
        for path in sorted(tmp_path.iterdir())
    ]
    assert max(map(len, sheets)) == 4
    assert [cells["A"] for sheet in sheets for cells in sheet] == list(
        reversed(range(25))
    )


def test_similar_group_values_get_distinct_safe_filenames(frame, tmp_path):
    groups = [("a",), ("A",), (None,), ("None",), ("../a",), ("",)]
    write_workbooks(frame("region string", *groups), str(tmp_path), [], by="region")
    assert len({path.name.lower() for path in tmp_path.glob("*.xlsx")}) == len(groups)


def test_handles_missing_and_mistyped_cells(files):
    rows_xml = """
        <row><c t="inlineStr"><is><t>header</t></is></c></row>
        <row><c r="B2"><v>2.0</v></c><c><v>1.0049999999999999E1</v></c><c r="AA2"><v>1</v></c></row>
        <row r="7"><c r="A7" s="3"/></row>
        <row><c t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is></c>
             <c t="str"><v>3</v></c></row>
    """
    workbooks_df = files(
        {
            "a": make_workbook_with_rows(rows_xml),
            "other sheet": build_workbook("Notes", []),
            "not a zip": b"x",
        }
    )
    parsed_df = read_sheets(
        workbooks_df,
        "name string, quantity int, amount decimal(10,2)",
        "Sales",
        ["object_key"],
    )
    assert_same_rows(
        get_valid_records(parsed_df),
        [("a", None, 2, Decimal("10.05")), ("a", "rich", None, None)],
    )
    assert get_rejected_records(parsed_df).count() == 2
