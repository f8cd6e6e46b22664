"""Faults that a load must survive, with expected values written out. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.operators.profile import exact_quartiles
from salesmart.plans.warehouse import lay_out_fact, warehouse_for
from salesmart.schemas import CURRENT_STAGING
from salesmart.sources.workbook import cell_text
from salesmart.streaming.extract_load import read_landing, run_to_end

LINE = {"OrderID": "SO-1", "OrderDate": "2015-03-01", "ShipDate": "2015-03-02", "CustomerID": "C1", "CustomerName": "Ann",
        "ProductID": "P1", "ProductName": "Pen", "Quantity": "1", "Sales": "2.5", "Discount": "0", "Profit": "1"}


def deliver(spark, path, day, *row_ids, **values):
    rows = [{**{f.name: None for f in CURRENT_STAGING}, **LINE, **values, "RowID": i, "source_file": f"d{day}",
             "extracted_at": dt.datetime(2016, 1, day)} for i in row_ids]
    spark.createDataFrame([tuple(r[f.name] for f in CURRENT_STAGING) for r in rows], CURRENT_STAGING).coalesce(1).write.mode("append").parquet(path)


def test_a_stream_goes_on_after_an_invalid_row_id(spark, scratch):
    landing, root, checkpoint = (os.path.join(scratch, x) for x in ("landing", "root", "checkpoint"))
    deliver(spark, landing, 1, "1", " 1", "2")
    run_to_end(read_landing(spark, landing), root, checkpoint)
    deliver(spark, landing, 2, "x1")
    deliver(spark, landing, 2, "2", Sales="9")
    sink = run_to_end(read_landing(spark, landing), root, checkpoint)
    found = sorted((r["RowID"], float(r["Sales"])) for r in sink.current(spark).collect())
    assert found == [(1, 2.5), (1, 2.5), (2, 9.0)]


def test_fact_files_are_in_date_order(spark, small_dir, scratch):
    wh = warehouse_for(spark, small_dir)
    lay_out_fact(wh.fact_table(), 3).write.partitionBy("OrderYear").parquet(os.path.join(scratch, "fact"))
    files = glob.glob(os.path.join(scratch, "fact", "*", "*.parquet"))
    assert files
    for file in files:
        keys = pq.ParquetFile(file).read(["OrderDateKey"])["OrderDateKey"].to_pylist()
        assert keys == sorted(keys)


def test_a_huge_number_cell_stays_visible(spark):
    cells = spark.createDataFrame([("number", None, 1e40), ("number", None, 2.50)], "kind string, text string, number double")
    assert [r[0] for r in cells.select(cell_text(F.col("kind"), F.col("text"), F.col("number"))).collect()] == ["1.0E40", "2.5"]


def test_new_deliveries_in_a_folder_are_noticed(spark, scratch):
    deliver(spark, os.path.join(scratch, "order_lines.parquet"), 1, "1")
    assert warehouse_for(spark, scratch).fact.count() == 1
    deliver(spark, os.path.join(scratch, "order_lines.parquet"), 2, "2")
    assert warehouse_for(spark, scratch).fact.count() == 2


def test_quartiles_of_a_few_values(spark):
    rows = [(q, None, 0, p) for q, p in zip([1, 1, 1, 1, 2, 10], [5, 4, 3, 2, 1, None])]
    clean = spark.createDataFrame(rows, "Quantity int, Sales int, Discount int, Profit int")
    found = {r["Field"]: (r["P25"], r["Median"], r["P75"]) for r in exact_quartiles(clean).collect()}
    assert found == {"Quantity": (1.0, 1.0, 1.75), "Sales": (None, None, None), "Discount": (0.0, 0.0, 0.0), "Profit": (2.0, 3.0, 4.0)}
