"""Decode delivered workbook files (.xlsx: zipped SpreadsheetML) into cells, on the executors.

Workbooks spread over tasks, and each task decodes whole files with the standard library (`zipfile`,
`xml.etree`), row by row, passing cells on in small batches. One workbook cannot be split, so parallelism
comes from the number of files. The output is the cell form that `workbook.conform_columns` and
`workbook.workbook_ingest` read: one row per non-empty cell with its sheet, 1-based row and column, kind
(`text`, `number` or `date`) and value. Damage is reported per sheet and never stops the other workbooks.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize

# The decoder runs in executor Python workers, which may not have this package installed;
# ship this module's code with the task instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = ("file_name string, sheet_name string, row_no int, col_no int, kind string, "
                "text string, number double")

_ARROW = pa.schema([("file_name", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int32()), ("col_no", pa.int32()),
                    ("kind", pa.string()), ("text", pa.string()), ("number", pa.float64()), ("fault", pa.string())])
# Cells that a task passes on together.
BATCH_CELLS = 20_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, EOFError, NotImplementedError, RuntimeError)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


class WorkbookFileError(ValueError):
    """A file is not a readable workbook."""


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_code(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", bare, re.IGNORECASE))


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def tag(name: str) -> str:
    return f"{{{_NS['m']}}}{name}"


def elements(z: zipfile.ZipFile, part: str, within: str, name: str) -> Iterator[ET.Element]:
    """The `name` elements directly below the `within` element of a part, each forgotten after its turn."""
    with z.open(part) as fh:
        parent = None
        for event, el in ET.iterparse(fh, ["start", "end"]):
            if event == "start" and el.tag == tag(within):
                parent = el
            elif event == "end" and el.tag == tag(name) and parent is not None:
                yield el
                parent.clear()


def shared_texts(z: zipfile.ZipFile) -> list[str]:
    """The texts that cells refer to by number, as far as they can be read."""
    texts: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        try:
            texts.extend(map(_text_of, elements(z, "xl/sharedStrings.xml", "sst", "si")))
        except zipfile.BadZipFile:
            texts.clear()  # the checksum is wrong, so any of them may be
        except _DAMAGE:
            pass
    return texts


def date_formats(z: zipfile.ZipFile) -> set[int] | None:
    """The numbers of the cell formats that show dates; None if the formats can't be read."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    try:
        styles = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(tag("numFmt"))}
        formats = [int(xf.get("numFmtId", "0")) for xf in styles.iterfind("m:cellXfs/m:xf", _NS)]
    except _DAMAGE:
        return None
    return {i for i, f in enumerate(formats) if f in _DATE_FORMAT_IDS or (f in custom and _is_date_code(custom[f]))}


def sheet_cells(z: zipfile.ZipFile, part: str, shared: list[str], dates: set[int] | None) -> Iterator[tuple]:
    """(row, column, kind, text, number) of the non-empty cells of one sheet."""
    for row in elements(z, part, "sheetData", "row"):
        for el in row.iterfind("m:c", _NS):
            place = _CELL_REF.fullmatch(el.get("r", ""))
            if not place:
                continue
            at = int(place[2]), _col_number(place[1])
            kind, value = el.get("t", "n"), el.findtext("m:v", None, _NS)
            if kind == "inlineStr":
                inline = el.find("m:is", _NS)
                if inline is not None:
                    yield *at, "text", _text_of(inline), None
            elif value is None or value == "":
                continue
            elif kind == "s":
                if not 0 <= int(value) < len(shared):
                    raise ValueError(f"text {value} of cell {place[0]} can't be read")
                yield *at, "text", shared[int(value)], None
            elif kind in ("str", "e"):
                yield *at, "text", value, None
            elif kind == "b":
                yield *at, "number", None, float(value)
            else:
                style = int(el.get("s", "0"))
                if style and dates is None:
                    raise ValueError(f"the format of cell {place[0]} can't be read")
                yield *at, "date" if dates and style in dates else "number", None, float(value)


def decode(name: str, data: bytes) -> Iterator[tuple]:
    """All non-empty cells of one workbook, and a row with a fault for each sheet that can't be read to its end.

    Rows are (file_name, sheet, row, col, kind, text, number, fault). A file that can't be opened has one fault without a sheet.
    """
    fault = lambda sheet, error: (name, sheet, None, None, None, None, None, f"{type(error).__name__}: {error}")
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        sheets = [(s.get("name"), s.get(f"{{{_NS['r']}}}id")) for s in ET.fromstring(z.read("xl/workbook.xml")).iter(tag("sheet"))]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    except _DAMAGE as error:
        yield fault(None, error)
        return
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    shared, dates = shared_texts(z), date_formats(z)
    for sheet, target in sheets:
        try:
            part = targets[target]
            part = part.lstrip("/") if part.startswith("/") else "xl/" + part
            for cell in sheet_cells(z, part, shared, dates):
                yield name, sheet, *cell, None
        except _DAMAGE as error:
            yield fault(sheet, error)


def decode_workbook(name: str, data: bytes) -> list[tuple]:
    """All non-empty cells of one workbook as (file_name, sheet, row, col, kind, text, number); damage is an error."""
    return list(undamaged(decode(name, data)))


def undamaged(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *cell, fault in rows:
        if fault:
            raise WorkbookFileError(f"{cell[0]}: not a readable workbook ({fault})")
        yield tuple(cell)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while found := list(itertools.islice(rows, BATCH_CELLS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*found), schema)], schema=schema)


def files_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(*batch.columns):
            yield name.as_py(), content.as_py()


def read_workbook_cells(spark: SparkSession, path: str, strip_prefix: str = "") -> DataFrame:
    """Cells of every .xlsx file under `path`; file names lose `strip_prefix` when they start with it.

    A file that is not a readable workbook fails the job with an error naming it.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    schema = pa.schema(list(_ARROW)[:-1])
    # A task reads at most spark.sql.files.maxPartitionBytes of files, which bounds its memory.
    return files.mapInArrow(
        lambda batches: in_batches((cell for name, content in files_of(batches)
                                    for cell in undamaged(decode(name.removeprefix(strip_prefix), content))), schema), CELLS_SCHEMA)


def decode_files(files: DataFrame) -> DataFrame:
    """Cells and faults of the workbooks in `files` (file_name, content), decoded once and written.

    A row is either a cell, with a null `fault`, or says what is damaged in a sheet, or in the file if the sheet is null.
    """
    return materialize(files.select("file_name", "content").mapInArrow(
        lambda batches: in_batches((row for name, content in files_of(batches) for row in decode(name, content)), _ARROW),
        f"{CELLS_SCHEMA}, fault string"), "workbook_cells")


def whole_sheets(decoded: DataFrame) -> DataFrame:
    """The cells of those sheets that were read to their end."""
    faults = decoded.where("fault IS NOT NULL").select("file_name", "sheet_name")
    return decoded.where("fault IS NULL").drop("fault").join(faults, ["file_name", "sheet_name"], "left_anti").select(*decoded.columns[:-1])
