"""Decoding workbooks: shared and inline strings, numbers, booleans, sparse cells."""

from __future__ import annotations

import os
import zipfile

from bestknown.plans import workbook_jobs
from bestknown.sources import publish, workbook

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_book(path, sheet_xml: str, shared: list[str]):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                    '<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="Quantum Algorithms" sheetId="2" r:id="rId2"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Type="{_REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                    "</Relationships>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData/></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')


# Made-up sheet: a repeated header, a blank row, cells and rows without references.
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Flag</t></is></c><c t="s"><v>1</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>1991</v></c><c r="C2" t="b"><v>1</v></c><c><v>1700</v></c></row>'
    "<row/>"
    '<row><c r="B4" t="str"><f>1+1</f><v>2</v></c><c t="e"><v>#N/A</v></c></row>'
    '<row r="7"><c r="A7" t="s"><v>3</v></c><c r="C7" t="inlineStr"><is><t xml:space="preserve"> padded </t></is></c></row>'
)
WANTED = {"Quantum Algorithms": ["Family Name", "Year", "Flag", "Missing"], "No such sheet": ["Year"]}
DECODED = [
    (2, ["Sorting", "1991", "1", None]),
    (4, [None, "2", None, None]),
    (7, ["rich text", None, " padded ", None]),
]


def _book(folder: str, name: str, sheet: str = SHEET) -> bytes:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    _write_book(path, sheet, ["Family Name", "Year", "Sorting"])
    with open(path, "rb") as fh:
        return fh.read()


def test_unreadable_workbooks_are_listed_and_add_no_rows(spark, scratch):
    good = _book(scratch, "good.xlsx")
    # Made-up damage: cut off, not a workbook, a reference to a text that does not exist, and nothing at all.
    late = _book(scratch, "late.xlsx", SHEET + '<row r="8"><c t="s"><v>99</v></c></row>')
    files = [(1, good), (2, good[: len(good) // 2]), (3, b"plain text"), (4, late), (5, None), (6, good)]
    decoded = workbook.decode_workbooks(spark.createDataFrame(files, "workbook_id long, content binary"), WANTED).collect()
    assert sorted(r.workbook_id for r in decoded if r.error) == [2, 3, 4, 5]
    rows = sorted((r.workbook_id, r.sheet_row, r.cells) for r in decoded if not r.error)
    assert rows == [(i, n, cells) for i in (1, 6) for n, cells in DECODED]


def test_folder_keeps_order_and_tells_equal_names_apart(spark, scratch):
    for name in ("b/same name.xlsx", "a/same name.xlsx"):
        _book(scratch, name)
    decoded = workbook.decode_workbooks(workbook.folder_workbooks(spark, scratch), WANTED)
    headers = {h: h.lower().replace(" ", "_") for h in WANTED["Quantum Algorithms"]}
    table = workbook.sheet_table(decoded, "Quantum Algorithms", headers).orderBy("row_id").collect()
    assert [(r.workbook_id, r.sheet_row, r.year) for r in table] == [(i, n, cells[1]) for i in (0, 1) for n, cells in DECODED]
    assert len({r.row_id for r in table}) == 6


def test_row_ids_lead_back_to_the_sheet(spark):
    rows = spark.createDataFrame([((5 << workbook.ROW_BITS) + 1048576,)], "row_id long")
    assert rows.select(*workbook.place_of("row_id")).collect() == [(5, 1048576)]


def test_catalogue_is_decoded_once(spark, small_dir, scratch, monkeypatch):
    first = workbook_jobs.catalogue_from_workbooks(spark, small_dir, root=scratch).collect()
    monkeypatch.setattr(workbook_jobs, "decoded_uploads", None)
    again = workbook_jobs.catalogue_from_workbooks(spark, small_dir, root=scratch).collect()
    assert first and sorted(map(repr, first)) == sorted(map(repr, again))
    assert publish.read_published(spark, scratch, "v1", "unreadable").columns == ["workbook_id", "error"]


def test_comparison_of_workbooks_covers_every_year(spark, small_dir):
    rows = workbook_jobs.comparison_from_workbooks(spark, small_dir).collect()
    assert len({(r.report, r.category, r.item) for r in rows}) == len(rows)
    assert sum(r.report == "cumulative" for r in rows) == 3 * 87
    assert all(r.value is not None for r in rows)
