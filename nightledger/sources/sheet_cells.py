"""Extract cell text from a workbook's first sheet. Runs on executors and imports nothing from this package."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import cache
from itertools import islice
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

import pyarrow as pa

ROWS_PER_BATCH = 5_000
_BYTES_PER_READ = 16_384

# Each cell is encoded as a type prefix followed by its text. Error and boolean cells are invalid in every column.
NUMBER_MARK = "n"
TEXT_MARK = "t"
UNUSABLE_MARK = "u"

# Exceptions that a corrupt ZIP archive, or malformed XML inside a valid one, can raise.
_DAMAGE = (
    *(zipfile.BadZipFile, zlib.error, EOFError, RuntimeError),
    *(ParseError, LookupError, ValueError, TypeError, ArithmeticError),
)

_Row = tuple[int | None, dict[int, str | None]]

# The XLSX escape sequence for characters that XML cannot represent.
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def decode_workbooks(
    files: Iterator[pa.RecordBatch], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode (file_name, content) rows into (file_name, from_1904, problem, row_no, one cell per header) rows.

    Each file ends with a status row whose ``row_no`` is null. Its ``problem`` is set if the file was not fully read.
    """
    for batch in files:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            problem = None
            try:
                yield from _decode_workbook(file_name, content.as_py(), headers)
            except _DAMAGE as error:
                problem = repr(error)
            yield _build_record_batch(
                file_name, False, problem, [(None, {})], dict.fromkeys(headers)
            )


def _decode_workbook(
    file_name: str, content: bytes, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        rows = _iter_sheet_rows(archive, workbook)
        header_cells = next((cells for _, cells in rows if cells), {})
        header_positions = {
            cell[1:]: position for position, cell in header_cells.items() if cell
        }
        selected_positions = {header: header_positions[header] for header in headers}
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield _build_record_batch(
                file_name, from_1904, None, chunk, selected_positions
            )


def _build_record_batch(
    file_name: str,
    from_1904: bool,
    problem: str | None,
    rows: list[_Row],
    positions: dict[str, int],
) -> pa.RecordBatch:
    constants = {
        "file_name": file_name,
        "from_1904": from_1904,
        "problem": pa.scalar(problem, pa.string()),
    }
    columns = {
        column: pa.repeat(value, len(rows)) for column, value in constants.items()
    }
    columns["row_no"] = pa.array([row_no for row_no, _ in rows], pa.int64())
    for header, position in positions.items():
        columns[header] = pa.array(
            [cells.get(position) for _, cells in rows], pa.string()
        )
    return pa.record_batch(columns)


def _iter_sheet_rows(archive: zipfile.ZipFile, workbook: Element) -> Iterator[_Row]:
    """Yield the row number and cells, keyed by column number, for each row of the first sheet."""
    namespace = workbook.tag.removesuffix("workbook")
    sheet_id = next(
        value
        for key, value in workbook.find(f"{namespace}sheets")[0].items()
        if key.endswith("}id")
    )
    relationships = fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target") for rel in relationships}[sheet_id]
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _rich_text(item, namespace)
            for item in _iter_children(
                archive, "xl/sharedStrings.xml", f"{namespace}sst"
            )
        ]

    cached_column_number = cache(_column_number)
    row_no = 0
    for row in _iter_children(
        archive,
        target[1:] if target.startswith("/") else f"xl/{target}",
        f"*/{namespace}sheetData",
    ):
        cells, column_no = {}, 0
        for cell in row:
            column_no = (
                cached_column_number(cell.get("r", "").rstrip("0123456789"))
                or column_no + 1
            )
            cells[column_no] = _cell_text(cell, shared_strings, namespace)
        row_no = int(row.get("r", row_no + 1))
        yield row_no, cells


def _iter_children(
    archive: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one XML element to avoid loading an entire sheet into memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    parent = None
    with archive.open(member) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            parser.feed(chunk)
            if parent is not None or (parent := document.find(parent_path)) is not None:
                # The last child may be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )


def _cell_text(cell: Element, shared: list[str], namespace: str) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return TEXT_MARK + _rich_text(cell[-1], namespace) if len(cell) else None
    text = cell.findtext(namespace + "v")
    if not text:
        return None
    if cell_type in ("e", "b"):
        return UNUSABLE_MARK + text
    if cell_type != "n":
        return TEXT_MARK + (shared[int(text)] if cell_type == "s" else text)
    # Normalize numbers so that 4.2E+3 and 7.0 produce the same keys as the strings 4200 and 7.
    return NUMBER_MARK + (
        text if text.isdigit() else format(Decimal(text).normalize(), "f")
    )


def _rich_text(item: Element, namespace: str) -> str:
    text = item.findtext(namespace + "t")
    if text is None:
        text = "".join(
            run.findtext(namespace + "t", "") for run in item.findall(namespace + "r")
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
