"""Decoding spreadsheet workbooks (.xlsx) into all-text tables.

``decode_workbooks`` takes one row per workbook, a unique ``workbook_id`` and
either its bytes (``content``) or its location (``path``), and decodes the
wanted sheets on the executors. Every cell arrives as the text or number that
the file stores, a formula as its stored result, true and false as 1 and 0.
Texts that mean "missing" are NULL.

A workbook that cannot be read gives one row with ``error`` set and no other
rows: its decoded rows are held back, packed, until its last sheet has been
read. The file format allows 2^20 rows a sheet, so what is held is bounded.

``folder_workbooks`` lists a folder. Only paths are ranked and shuffled there;
the decoder opens the files, so their bytes never cross a shuffle.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import urllib.parse
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators.ordering import dense_index
from bestknown.session import ship_package

DECODED_SCHEMA = "workbook_id long, sheet string, sheet_row int, cells array<string>, error string"
_ARROW_SCHEMA = pa.schema(
    [("workbook_id", pa.int64()), ("sheet", pa.string()), ("sheet_row", pa.int32()), ("cells", pa.list_(pa.string())), ("error", pa.string())]
)

# Row numbers of the file format end at 2^20, so they fit below a workbook's number.
ROW_BITS = 21
MAX_SHEET_ROW = 1 << 20
BLOCK_ROWS = 10_000

# What reading damaged bytes raises. The bytes are in memory by then, so a
# failing disk or network is not among these and fails the task as usual.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, ParseError, EOFError, OSError,
    LookupError, ValueError, NotImplementedError, RuntimeError,
)
_CELL_REF = re.compile(r"([A-Z]+)\d+")


def _name(elem: Element) -> str:
    """Tag without its namespace, which differs between writers."""
    return elem.tag.rpartition("}")[2]


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Every element of one name, emptied once the caller is done with it."""
    with archive.open(part) as fh:
        for _event, elem in iterparse(fh):
            if _name(elem) == name:
                yield elem
                elem.clear()


def _plain_text(elem: Element) -> str:
    """Text of a string item: plain or in formatted runs, without phonetic hints."""
    runs = [run for run in elem if _name(run) == "r"]
    return "".join(t.text or "" for holder in (elem, *runs) for t in holder if _name(t) == "t")


def _sheet_parts(archive: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> worksheet part inside the package."""
    targets = {
        rel.attrib["Id"]: posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/")
        for rel in _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
    }
    parts = {}
    for sheet in _elements(archive, "xl/workbook.xml", "sheet"):
        relation = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
        parts[sheet.attrib["name"]] = targets[relation]
    return parts


def _column_of(cell: Element, following: int) -> int:
    """0-based column of a cell; one without a reference follows the cell before."""
    ref = cell.get("r")
    if not ref:
        return following
    match = _CELL_REF.fullmatch(ref)
    if not match:
        raise ValueError(f"cell reference {ref!r}")
    number = 0
    for letter in match.group(1):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _cell_text(cell: Element, shared: Sequence[str]) -> str | None:
    stored = None
    for part in cell:
        if _name(part) == "is":
            return _plain_text(part)
        if _name(part) == "v":
            stored = part.text
    kind = cell.get("t")
    if stored is not None and kind == "s":
        return shared[int(stored)]
    if stored is not None and kind == "b":
        return "1" if stored.strip().lower() in ("1", "true") else "0"
    return stored


def sheet_rows(archive: zipfile.ZipFile, part: str, shared: Sequence[str], missing: Collection[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column: text}) for every stored row, blank ones included."""
    number = 0
    for row in _elements(archive, part, "row"):
        before, number = number, int(row.get("r") or number + 1)
        if not before < number <= MAX_SHEET_ROW:
            raise ValueError(f"row {number} after row {before}")
        cells, column = {}, -1
        for cell in row:
            if _name(cell) == "c":
                column = _column_of(cell, column + 1)
                text = _cell_text(cell, shared)
                if text and text not in missing:
                    cells[column] = text
        yield number, cells


def decode_content(content: bytes, sheets: Mapping[str, Sequence[str]], missing: Collection[str]) -> Iterator[tuple[str, list[int], list[list]]]:
    """Blocks of (sheet, row numbers, rows) of one workbook.

    A row lists the cells under the sheet's wanted headers, None for absent
    ones. The first row holds the headers; of equal ones the first counts.
    Blank rows are left out but counted.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = _sheet_parts(archive)
        has_shared = "xl/sharedStrings.xml" in archive.namelist()
        shared = [_plain_text(item) for item in _elements(archive, "xl/sharedStrings.xml", "si")] if has_shared else []
        for sheet, headers in sheets.items():
            if sheet not in parts:
                continue
            rows = sheet_rows(archive, parts[sheet], shared, missing)
            columns: dict[str, int] = {}
            for column, header in sorted(next(rows, (1, {}))[1].items()):
                columns.setdefault(header, column)
            wanted = [columns.get(header) for header in headers]
            numbers, values = [], []
            for number, cells in rows:
                if cells:
                    numbers.append(number)
                    values.append([cells.get(column) for column in wanted])
                if len(numbers) == BLOCK_ROWS:
                    yield sheet, numbers, values
                    numbers, values = [], []
            yield sheet, numbers, values


def _content_at(path: str) -> bytes:
    fs, inner = pafs.FileSystem.from_uri(urllib.parse.quote(path, safe="/:"))
    with fs.open_input_file(inner) as fh:
        return fh.read()


def decode_workbooks(
    workbooks: DataFrame, sheets: Mapping[str, Sequence[str]], missing: Collection[str] = presets.MISSING_CELLS
) -> DataFrame:
    """Rows of the wanted ``sheets`` (name -> headers) of every workbook.

    Columns: workbook_id, sheet, sheet_row (header row 1, blank rows counted),
    cells (text under each wanted header) and error, which is set on the one
    row of an unreadable workbook and NULL elsewhere. A sheet that a workbook
    lacks gives no rows. NULL content counts as unreadable.
    """
    ship_package(workbooks.sparkSession)
    source = "content" if "content" in workbooks.columns else "path"
    sheets, missing = {name: list(headers) for name, headers in sheets.items()}, frozenset(missing)

    def packed(workbook_id: int, sheet: str | None, numbers: list, values: list, error: str | None = None) -> pa.RecordBatch:
        n = len(numbers)
        columns = ([workbook_id] * n, [sheet] * n, numbers, values, [error] * n)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook_id, value in zip(batch.column(0), batch.column(1)):
                workbook_id, content = workbook_id.as_py(), value.as_py()
                if source == "path":
                    content = _content_at(content)
                try:
                    blocks = [packed(workbook_id, *block) for block in decode_content(content or b"", sheets, missing)]
                except UNREADABLE as problem:
                    blocks = [packed(workbook_id, None, [None], [None], f"{type(problem).__name__}: {problem}")]
                yield from blocks

    return workbooks.select("workbook_id", source).mapInArrow(decode, DECODED_SCHEMA)


def folder_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbooks of a folder and its subfolders: workbook_id (0, 1, ... by path) and path."""
    paths = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder).select("path")
    )
    return dense_index(paths, "path", "workbook_id")


def sheet_table(decoded: DataFrame, sheet: str, headers: Mapping[str, str]) -> DataFrame:
    """One sheet of ``decode_workbooks`` output as a raw sheet table.

    ``headers`` are the sheet's wanted headers, in the order they were decoded
    in, with their column names. ``row_id`` orders rows by workbook, then row.
    """
    row_id = F.shiftleft("workbook_id", ROW_BITS) + F.col("sheet_row")
    cells = [F.col("cells")[place].alias(column) for place, column in enumerate(headers.values())]
    return decoded.where(F.col("sheet") == sheet).select(row_id.alias("row_id"), "workbook_id", "sheet_row", *cells)


def place_of(row_id: str) -> tuple[Column, Column]:
    """The workbook_id and sheet_row that a ``sheet_table`` row id stands for."""
    return (
        F.shiftright(row_id, ROW_BITS).alias("workbook_id"),
        F.col(row_id).bitwiseAND(F.lit((1 << ROW_BITS) - 1)).cast("int").alias("sheet_row"),
    )


def unreadable(decoded: DataFrame) -> DataFrame:
    """The workbooks that could not be read: workbook_id and error."""
    return decoded.where(F.col("error").isNotNull()).select("workbook_id", "error")
