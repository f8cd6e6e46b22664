"""Workbook deliveries, as cells, checked against the required headers and read into staging.

Cells are (file_name, sheet_name, row_no, col_no, kind, text, number). Row 1 of the order
sheet names the columns; a workbook may order them freely and add columns of its own. The
pivot from cells to rows is one aggregation keyed by (file_name, row_no), so workbooks and
their rows spread over all tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import EXTRACT_COLUMNS, HEADER_TO_COLUMN, SOURCE_HEADERS
from salesmart.session import materialize
from salesmart.sources.xlsx import decode_files, whole_sheets

log = logging.getLogger(__name__)

ORDER_SHEET = "Region_Orders"
# Day serials count from this date (the spreadsheet epoch).
SERIAL_EPOCH = "1899-12-30"


class WorkbookError(ValueError):
    """A workbook cannot be ingested: no order sheet or missing required headers."""


def conform_columns(cells: DataFrame, sheet: str = ORDER_SHEET) -> DataFrame:
    """Per workbook: status, missing required headers (standard order), extra headers (column order)."""
    files = cells.select("file_name").distinct()
    header = cells.filter((F.col("sheet_name") == sheet) & (F.col("row_no") == 1) & (F.col("kind") == "text")
                          & F.col("text").isNotNull())
    required = F.array(*[F.lit(h) for h in SOURCE_HEADERS])
    per_file = header.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("col_no", "text"))).alias("cells"))
    has_sheet = cells.filter(F.col("sheet_name") == sheet).select("file_name").distinct().withColumn("has", F.lit(True))
    texts = F.transform(F.coalesce(F.col("cells"), F.array().cast("array<struct<col_no:int,text:string>>")),
                        lambda c: c["text"])
    missing = F.filter(required, lambda h: ~F.array_contains(texts, h))
    extra = F.filter(texts, lambda t: ~F.array_contains(required, t))
    j = files.join(has_sheet, "file_name", "left").join(per_file, "file_name", "left")
    no_sheet = F.col("has").isNull()
    empty = F.array().cast("array<string>")
    return j.select(
        "file_name",
        F.when(no_sheet, "NO SHEET").when(F.size(missing) > 0, "MISSING").otherwise("OK").alias("Status"),
        F.when(no_sheet, empty).otherwise(missing).alias("Missing"),
        F.when(no_sheet, empty).otherwise(extra).alias("Extra"),
    ).orderBy("file_name")


def require_conforming(status: DataFrame) -> None:
    """Raise naming every missing header of every workbook that is not OK."""
    bad = status.filter(F.col("Status") != "OK").collect()
    if bad:
        parts = [f"{r['file_name']}: {r['Status']}" + (f" ({', '.join(r['Missing'])})" if r["Missing"] else "")
                 for r in bad]
        raise WorkbookError("workbooks not ingestible: " + "; ".join(parts))


def _number_text(x: Column) -> Column:
    """Decimal text of a number rounded to 4 places: no exponent, trailing zeros or point.

    A number too large for that keeps its exponent, so that type validation rejects it by name.
    """
    s = F.coalesce(x.try_cast("decimal(38,4)").cast("string"), x.cast("string"))
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(s == "-0", "0").otherwise(s)


def cell_text(kind: Column, text: Column, number: Column) -> Column:
    """A cell's value as staging text."""
    as_date = F.date_format(F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(number).cast("int")), "yyyy-MM-dd")
    return (F.when(kind == "text", text)
             .when(kind == "date", as_date)
             .when(kind == "number", _number_text(number)))


def workbook_ingest(cells: DataFrame, status: DataFrame | None = None, sheet: str = ORDER_SHEET) -> DataFrame:
    """Staging rows of every conforming workbook's order sheet; the others are logged."""
    status = status if status is not None else conform_columns(cells, sheet)
    log_unloaded(status)
    return workbook_rows(cells, status, sheet)


def workbook_rows(cells: DataFrame, status: DataFrame, sheet: str = ORDER_SHEET) -> DataFrame:
    """The order sheet's rows of the workbooks whose `status` is OK, columns found by header name."""
    ok = status.filter(F.col("Status") == "OK").select("file_name")
    sheet_cells = cells.filter(F.col("sheet_name") == sheet).join(ok, "file_name", "left_semi")
    header = (sheet_cells.filter((F.col("row_no") == 1) & (F.col("kind") == "text")
                                 & F.col("text").isin(SOURCE_HEADERS))
              .groupBy("file_name", "text").agg(F.min("col_no").alias("col_no"))
              .select("file_name", "col_no", F.col("text").alias("header")))
    body = sheet_cells.filter(F.col("row_no") > 1).join(header, ["file_name", "col_no"], "inner").select(
        "file_name", "row_no", "header", cell_text(F.col("kind"), F.col("text"), F.col("number")).alias("value"))
    aggs = [F.max(F.when(F.col("header") == h, F.col("value"))).alias(HEADER_TO_COLUMN[h]) for h in SOURCE_HEADERS]
    rows = body.groupBy("file_name", "row_no").agg(*aggs)
    return rows.select("file_name", F.col("row_no").cast("int"), *EXTRACT_COLUMNS)


def load_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staging rows of all workbooks in `files` (file_name, content) that can be loaded, and a report on each file.

    The report has file_name, Status, Missing, StagedRows and Fault. A workbook is UNREADABLE if it can't be opened, or if its order
    sheet can't be read to the end; Fault then says what is damaged. Otherwise Status and Missing are those of `conform_columns`.
    Every file that doesn't load is logged by name.
    """
    decoded = decode_files(files)
    cells = whole_sheets(decoded)
    status = conform_columns(cells)
    rows = materialize(workbook_rows(cells, status), "workbook_rows")
    faults = decoded.where(F.col("fault").isNotNull() & (F.col("sheet_name").isNull() | (F.col("sheet_name") == ORDER_SHEET))).groupBy(
        "file_name").agg(F.min("fault").alias("Fault"))
    staged = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("StagedRows"))
    broken = F.col("Fault").isNotNull()
    report = files.select("file_name").join(status, "file_name", "left").join(faults, "file_name", "left").join(staged, "file_name", "left").select(
        "file_name", F.when(broken, "UNREADABLE").otherwise(F.coalesce("Status", F.lit("NO SHEET"))).alias("Status"),
        F.when(F.col("Missing").isNotNull() & ~broken, F.col("Missing")).otherwise(F.array().cast("array<string>")).alias("Missing"),
        F.coalesce("StagedRows", F.lit(0)).cast("bigint").alias("StagedRows"), "Fault")
    report = materialize(report, "workbook_report")
    log_unloaded(report)
    return rows, report


def log_unloaded(report: DataFrame) -> None:
    """Name every workbook that isn't loaded, and why."""
    for r in report.where("Status != 'OK'").toLocalIterator():
        why = f": missing {', '.join(r['Missing'])}" if r["Missing"] else f": {r['Fault']}" if "Fault" in r and r["Fault"] else ""
        log.error("workbook %s not ingested (%s)%s", r["file_name"], r["Status"], why)
