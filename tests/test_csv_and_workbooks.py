"""CSV lines and workbook cells become staging rows exactly as a brute-force reader says."""

from __future__ import annotations

import datetime
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from salesmart.schemas import EXTRACT_COLUMNS, HEADER_TO_COLUMN, SOURCE_HEADERS
from salesmart.sources.deliveries import current_staging
from salesmart.sources.workbook import conform_columns, workbook_ingest


def split_line(line: str):
    """Brute-force reader of one line: fields split at commas outside quotes; None when unreadable."""
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    if quoted or len(fields) != 21:
        return None
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def brute_force_csv(rows):
    out = []
    for r in rows:
        if r["line_no"] == 1 or r["line"] == "":
            continue
        fields = split_line(r["line"])
        if fields is not None:
            out.append((r["file_name"], r["line_no"], *fields))
    return sorted(out, key=repr)


def _number_text(x: float | None) -> str | None:
    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_workbook_ingest_matches_brute_force(spark, data_root, folder):
    cells = spark.read.parquet(os.path.join(data_root, folder, "sheet_cells.parquet"))
    all_cells = [r.asDict() for r in cells.collect()]
    status = {r["file_name"]: r for r in conform_columns(cells).collect()}
    expected = []
    by_file: dict = {}
    for c in all_cells:
        if c["sheet_name"] == "Region_Orders":
            by_file.setdefault(c["file_name"], []).append(c)
    for f, cs in by_file.items():
        if status[f]["Status"] != "OK":
            continue
        header = {}
        for c in sorted(cs, key=lambda c: c["col_no"]):
            if c["row_no"] == 1 and c["kind"] == "text" and c["text"] in HEADER_TO_COLUMN:
                header.setdefault(c["col_no"], c["text"])
        rows: dict = {}
        for c in cs:
            if c["row_no"] > 1 and c["col_no"] in header:
                if c["kind"] == "text":
                    v = c["text"]
                elif c["kind"] == "date" and c["number"] is not None:
                    v = (datetime.date(1899, 12, 30) + datetime.timedelta(days=int(c["number"] // 1))).isoformat()
                elif c["kind"] == "number":
                    v = _number_text(c["number"])
                else:
                    v = None
                rows.setdefault(c["row_no"], {})[HEADER_TO_COLUMN[header[c["col_no"]]]] = v
        for rn, vals in rows.items():
            expected.append((f, rn, *[vals.get(col) for col in EXTRACT_COLUMNS]))
    got = [tuple(r) for r in workbook_ingest(cells).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_conform_columns_statuses(spark):
    # Made-up workbooks: one complete with an extra column, one missing two headers, one without the sheet.
    cells = []
    for i, h in enumerate(SOURCE_HEADERS + ["Notes"], start=1):
        cells.append(("ok.xlsx", "Region_Orders", 1, i, "text", h, None))
    for i, h in enumerate([h for h in SOURCE_HEADERS if h not in ("City", "Profit")], start=1):
        cells.append(("missing.xlsx", "Region_Orders", 1, i, "text", h, None))
    cells.append(("nosheet.xlsx", "Sheet1", 1, 1, "text", "Row ID", None))
    df = spark.createDataFrame(cells, "file_name string, sheet_name string, row_no int, col_no int, kind string, "
                                      "text string, number double")
    got = {r["file_name"]: (r["Status"], list(r["Missing"]), list(r["Extra"])) for r in conform_columns(df).collect()}
    assert got == {"ok.xlsx": ("OK", [], ["Notes"]), "missing.xlsx": ("MISSING", ["City", "Profit"], []),
                   "nosheet.xlsx": ("NO SHEET", [], [])}
