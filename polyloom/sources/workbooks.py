"""Read many Excel workbooks (.xlsx) into one DataFrame, and write reports directly from the executors."""

from __future__ import annotations

import hashlib
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from itertools import chain, groupby, islice
from typing import Any
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampType,
)

from polyloom.functions.columns import ColumnOrName
from polyloom.functions.temporal import utc_date
from polyloom.plans.workspace import materialize
from polyloom.sources.blobs import as_damage, decode_files
from polyloom.sources.filesystem import Folder, save_from_task
from polyloom.sources.records import Schema, to_struct_type

# A sheet holds 1,048,576 rows, one of which is the header.
MAX_SHEET_ROWS = 1_048_575
# Excel serial dates for 1970-01-01 and for the end of the year 9999.
_UNIX_EPOCH_SERIAL_DATE = 25_569
_SERIAL_DATE_LIMIT = 2_958_466

# Static XML parts of a single-sheet workbook (ECMA-376).
_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_CONTENT_TYPES_XML = (
    f'<Types xmlns="{_SCHEMAS_BASE_URL}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
)
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMAS_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_WORKBOOK_TEMPLATE = (
    f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}">'
    '<sheets><sheet name={name} sheetId="1" r:id="rId1"/></sheets></workbook>'
)
# Characters that XML cannot preserve are escaped as _xHHHH_, as is an underscore that would look like such an escape.
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_sheets(
    files: DataFrame,
    schema: Schema,
    sheet_name: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read one sheet, by default the first, from every workbook in `files`, skipping the header row.

    Sheet columns map to `schema` by position. A numeric column is null unless its cell is a number. Workbooks
    that are corrupt or lack the sheet produce a row with the error in `problem`.
    """
    schema = to_struct_type(schema)
    num_columns = len(schema)
    numeric_indices = {
        index
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    }

    def read_rows(content: bytes) -> Iterator[dict]:
        # A referenced part, sheet or shared string may be missing, or an index may not be numeric.
        with as_damage(LookupError, RuntimeError, ValueError):
            yield from _iter_sheet_rows(content, sheet_name)

    def decode_workbook(_: str, content: bytes) -> Iterator[tuple]:
        for cells in read_rows(content):
            valid_cells = {
                index: text
                for index, (text, is_number) in cells.items()
                if is_number or index not in numeric_indices
            }
            yield ([valid_cells.get(index) for index in range(num_columns)],)

    decoded_df = decode_files(files, decode_workbook, "fields array<string>", keep)
    columns = (
        _cast_cell(F.get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return decoded_df.select(*keep, *columns, "problem")


def write_workbooks(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    by: str | None = None,
    sheet_name: str = "Report",
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write sorted rows to workbooks in a new folder, partitioned by the `by` column, and return the file names.

    A report that exceeds one sheet or spans several tasks is split into workbooks whose names sort in row order.
    """
    folder_uri = Folder(df.sparkSession, path).create_empty()
    header = df.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for group_key, group in groupby(records, key=lambda record: record.get(by)):
            stem = _make_safe_file_stem(by, group_key) if by else "report"
            for file_index, first_record in enumerate(group):
                rows = (
                    record.values()
                    for record in chain([first_record], islice(group, sheet_rows - 1))
                )
                file_name = f"{stem}-{TaskContext.get().partitionId():05d}-{file_index:03d}.xlsx"
                save_from_task(
                    folder_uri,
                    file_name,
                    build_workbook(sheet_name, chain([header], rows)),
                )
                yield pa.record_batch({"file_name": [file_name]})

    return materialize(
        df.orderBy(*([by] if by else []), *order_by).mapInArrow(
            write_partition, "file_name string"
        )
    )


def build_workbook(sheet_name: str, rows: Iterable[Iterable[Any]]) -> bytes:
    """Build a single-sheet workbook. Numbers and booleans keep their type; everything else is written as text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("[Content_Types].xml", _CONTENT_TYPES_XML)
        package.writestr(
            "_rels/.rels",
            _RELATIONSHIP_TEMPLATE.format(
                kind="officeDocument", target="xl/workbook.xml"
            ),
        )
        package.writestr(
            "xl/workbook.xml", _WORKBOOK_TEMPLATE.format(name=quoteattr(sheet_name))
        )
        sheet_relationship = _RELATIONSHIP_TEMPLATE.format(
            kind="worksheet", target="worksheets/sheet1.xml"
        )
        package.writestr("xl/_rels/workbook.xml.rels", sheet_relationship)
        with io.TextIOWrapper(
            package.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet_file:
            sheet_file.write(f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>')
            for row_number, row in enumerate(rows, 1):
                cells = (
                    _build_cell_xml(
                        f"{_column_index_to_letters(index)}{row_number}", value
                    )
                    for index, value in enumerate(row)
                )
                sheet_file.write(f'<row r="{row_number}">{"".join(cells)}</row>')
            sheet_file.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast a cell's text to `data_type`. Dates and timestamps may be Excel serial dates or ISO strings."""
    number = text.try_cast("decimal(30,10)")
    if isinstance(data_type, IntegralType):
        return F.round(number).try_cast(data_type)
    if isinstance(data_type, DateType | TimestampType):
        epoch_days = F.when(
            number.between(0, _SERIAL_DATE_LIMIT), number - _UNIX_EPOCH_SERIAL_DATE
        )
        timestamp = F.timestamp_millis(F.round(epoch_days * 86_400_000).cast("long"))
        converted = (
            utc_date(timestamp) if isinstance(data_type, DateType) else timestamp
        )
        return F.when(number.isNull(), text.try_cast(data_type)).otherwise(converted)
    return text.try_cast(data_type)


def _build_cell_xml(address: str, value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int | float | Decimal) and math.isfinite(value):
        return f'<c r="{address}"><v>{value}</v></c>'
    if isinstance(value, datetime):
        value = (value.astimezone(UTC) if value.tzinfo else value).isoformat()
    text = escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _make_safe_file_stem(column: str, value: Any) -> str:
    """Build a safe file stem. The hash avoids collisions for null and for values differing only in case or punctuation."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", f"{column} {value}")[:60]
    return f"{slug}-{hashlib.sha256(repr(value).encode()).hexdigest()[:10]}"


def _column_index_to_letters(index: int) -> str:
    return (_column_index_to_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _parse_column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _parse_rich_text(element: ElementTree.Element) -> str:
    runs = chain(element.iterfind("{*}t"), element.iterfind("{*}r/{*}t"))
    return _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _iter_sheet_rows(
    content: bytes, sheet_name: str | None
) -> Iterator[dict[int, tuple[str, bool]]]:
    """Yield a mapping of column index to (text, is_number) for each non-empty row after the header."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:

        def open_part(target: str):
            return package.open(
                posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            )

        relationships = list(
            ElementTree.parse(open_part("_rels/workbook.xml.rels")).getroot()
        )
        sheets = ElementTree.parse(open_part("workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        sheet = next(
            (entry for entry in sheets if sheet_name in (None, entry.get("name"))), None
        )
        if sheet is None:
            raise LookupError(f"no sheet named {sheet_name}")
        string_paths = (
            rel.attrib["Target"]
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
        )
        shared_strings = [
            _parse_rich_text(entry)
            for path in string_paths
            for entry in ElementTree.parse(open_part(path)).getroot()
        ]
        targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}

        row_number = 0
        for _, row in ElementTree.iterparse(
            open_part(targets[sheet.get(f"{{{_RELATIONSHIP_NAMESPACE}}}id")])
        ):
            if row.tag.rpartition("}")[2] == "row":
                row_number = int(row.get("r", row_number + 1))
                if row_number > 1 and (cells := dict(_cells(row, shared_strings))):
                    yield cells
                row.clear()


def _cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, tuple[str, bool]]]:
    column_index = -1
    for cell in row:
        column_index = (
            _parse_column_index(cell.get("r")) if cell.get("r") else column_index + 1
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        inline_string = cell.find("{*}is")
        if inline_string is not None:
            yield column_index, (_parse_rich_text(inline_string), False)
        elif value:
            yield column_index, (
                shared_strings[int(value)] if cell_type == "s" else value,
                cell_type == "n",
            )
