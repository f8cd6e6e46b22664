"""The workbook file decoder reads shared and inline strings, numbers, dates and booleans."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from salesmart.schemas import SOURCE_HEADERS
from salesmart.sources.workbook import load_workbooks
from salesmart.sources.xlsx import WorkbookFileError, decode_files, decode_workbook, read_workbook_cells, whole_sheets

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _made_up_workbook() -> bytes:
    """A small hand-written workbook: two sheets, rich text, a custom date format, a boolean."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                           '<sheet name="Region_Orders" sheetId="1" r:id="rId1"/>'
                           '<sheet name="Summary" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/a.xml"/>'
                                      f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/b.xml"/>'
                                      '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Row ID</t></si><si><r><t>Smith, </t></r><r><t>"Ann"</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                         '<numFmt numFmtId="165" formatCode="&quot;d&quot;0.00"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/a.xml": f'<worksheet xmlns="{MAIN}"><sheetData>'
                               '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>Notes</t></is></c></row>'
                               '<row r="2"><c r="A2"><v>12.5</v></c><c r="B2" s="1"><v>42370</v></c>'
                               '<c r="C2" t="s"><v>1</v></c><c r="D2" s="2"><v>3</v></c><c r="E2"/></row>'
                               '</sheetData></worksheet>',
        "xl/worksheets/b.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="b"><v>1</v></c></row>'
                               '</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


def test_decode_workbook():
    cells = decode_workbook("w.xlsx", _made_up_workbook())
    assert sorted(cells, key=repr) == sorted([
        ("w.xlsx", "Region_Orders", 1, 1, "text", "Row ID", None),
        ("w.xlsx", "Region_Orders", 1, 28, "text", "Notes", None),
        ("w.xlsx", "Region_Orders", 2, 1, "number", None, 12.5),
        ("w.xlsx", "Region_Orders", 2, 2, "date", None, 42370.0),
        ("w.xlsx", "Region_Orders", 2, 3, "text", 'Smith, "Ann"', None),
        ("w.xlsx", "Region_Orders", 2, 4, "number", None, 3.0),
        ("w.xlsx", "Summary", 1, 1, "number", None, 1.0),
    ], key=repr)


def test_unreadable_file_is_an_error():
    with pytest.raises(WorkbookFileError):
        decode_workbook("broken.xlsx", b"not a zip")


def test_read_workbook_cells_on_spark(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    for i in range(3):
        with open(os.path.join(scratch, "in", f"w{i}.xlsx"), "wb") as fh:
            fh.write(_made_up_workbook())
    df = read_workbook_cells(spark, os.path.join(scratch, "in"))
    assert df.count() == 21
    assert df.filter("kind = 'date'").count() == 3


def test_workbooks_that_cannot_be_opened_give_no_cells(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/workbook_files.parquet")
    names = lambda rows: {r["file_name"] for r in rows.select("file_name").distinct().collect()}
    readable = {r["file_name"] for r in files.collect() if zipfile.is_zipfile(io.BytesIO(r["content"]))}
    assert names(whole_sheets(decode_files(files))) == readable != names(files)


def damaged(data: bytes, part: str, change) -> bytes:
    """The workbook with one part changed, or left out where `change` gives None."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            content = change(old.read(name)) if name == part else old.read(name)
            if content is not None:
                new.writestr(name, content)
    return out.getvalue()


def order_workbook(rows: int = 2) -> bytes:
    """A made-up workbook with all headers and some rows, and a second sheet with a text of its own."""
    texts = [*SOURCE_HEADERS, "elsewhere"]
    cells = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(SOURCE_HEADERS)))
    body = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="C{r}" s="1"><v>42370</v></c></row>' for r in range(2, rows + 2))
    data = damaged(_made_up_workbook(), "xl/sharedStrings.xml", lambda _: f'<sst xmlns="{MAIN}">{"".join(f"<si><t>{t}</t></si>" for t in texts)}</sst>')
    data = damaged(data, "xl/worksheets/b.xml", lambda _: f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="s"><v>21</v></c></row></sheetData></worksheet>')
    return damaged(data, "xl/worksheets/a.xml", lambda _: f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{cells}</row>{body}</sheetData></worksheet>')


def test_each_workbook_is_reported_by_itself(spark, caplog):
    good = order_workbook()
    half = lambda content: content[:len(content) // 2]
    wrong_byte = bytearray(good)
    wrong_byte[good.index(b"Profit")] ^= 1  # the text's checksum no longer fits
    files = {
        "good": (good, "OK", 2), "long": (order_workbook(30_000), "OK", 30_000),
        "cut": (good[:len(good) // 2], "UNREADABLE", 0), "empty": (b"", "UNREADABLE", 0),
        "sheet": (damaged(good, "xl/worksheets/a.xml", half), "UNREADABLE", 0),
        "no part": (damaged(good, "xl/worksheets/a.xml", lambda _: None), "UNREADABLE", 0),
        "number": (damaged(good, "xl/worksheets/a.xml", lambda c: c.replace(b"<v>42370</v>", b"<v>4237O</v>")), "UNREADABLE", 0),
        "texts": (damaged(good, "xl/sharedStrings.xml", half), "UNREADABLE", 0),
        "checksum": (bytes(wrong_byte), "UNREADABLE", 0),
        "formats": (damaged(good, "xl/styles.xml", half), "UNREADABLE", 0),
        "other sheet": (damaged(good, "xl/worksheets/b.xml", half), "OK", 2),
        "other text": (damaged(good, "xl/sharedStrings.xml", lambda c: c[:c.index(b"elsewhere")]), "OK", 2),
        "header": (damaged(good, "xl/sharedStrings.xml", lambda c: c.replace(b"Profit", b"profit")), "MISSING", 0),
        "no sheet": (damaged(good, "xl/workbook.xml", lambda c: c.replace(b"Region_Orders", b"Orders")), "NO SHEET", 0),
    }
    rows, report = load_workbooks(spark.createDataFrame([(name, data) for name, (data, _, _) in files.items()], "file_name string, content binary"))
    found = {r["file_name"]: r for r in report.collect()}
    assert {name: (r["Status"], r["StagedRows"]) for name, r in found.items()} == {name: (status, n) for name, (_, status, n) in files.items()}
    assert {name for name, r in found.items() if r["Fault"]} == {name for name, r in found.items() if r["Status"] == "UNREADABLE"}
    assert found["header"]["Missing"] == ["Profit"] and not any(r["Missing"] for name, r in found.items() if name != "header")
    assert {(r["RowID"], r["OrderDate"]) for r in rows.where("file_name = 'good'").collect()} == {("2", "2016-01-01"), ("3", "2016-01-01")}
    named = {r.args[0] for r in caplog.records if "not ingested" in r.msg}
    assert named == {name for name, r in found.items() if r["Status"] != "OK"}
