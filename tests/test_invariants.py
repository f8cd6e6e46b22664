"""Invariants over the delivered tables: nothing is lost or doubled, breakdowns add up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_staged_row_is_clean_or_rejected(spark, data_dir):
    staged = jobs.current_staging(spark, data_dir)
    rejected = jobs.rejected_rows(spark, data_dir)
    assert jobs.clean_rows(spark, data_dir).count() + rejected.count() == staged.count()
    assert rejected.select("RowID").distinct().count() == rejected.count()
    assert staged.select("RowID").distinct().count() == staged.count()


def test_fact_has_one_row_per_clean_row(spark, data_dir):
    fact = jobs.fact_sales(spark, data_dir)
    assert fact.count() == jobs.clean_rows(spark, data_dir).count()
    keys = fact.agg(F.min("SalesKey"), F.max("SalesKey"), F.count_distinct("SalesKey")).first()
    assert (keys[0], keys[1], keys[2]) == (1, fact.count(), fact.count())


@pytest.mark.parametrize("name,column", [
    ("category_performance", "Total_Sales"), ("state_performance", "Total_Sales"),
    ("segment_performance", "Total_Sales"), ("ship_mode_performance", "Total_Sales"),
    ("sales_by_year", "Total_Sales"), ("monthly_trend", "Total_Sales"), ("sales_by_quarter", "Total_Sales"),
    ("discount_bands", "Total_Sales"), ("subcategory_profit", "Total_Sales"), ("sales_performance", "TotalSales"),
    ("category_year_sales", "Total_Sales"),
])
def test_breakdowns_sum_to_the_total(spark, data_dir, name, column):
    total = jobs.total_sales(spark, data_dir).first()[0]
    parts = getattr(jobs, name)(spark, data_dir).agg(F.sum(column)).first()[0]
    assert parts == total


def test_line_counts_add_up(spark, data_dir):
    n = jobs.fact_sales(spark, data_dir).count()
    assert jobs.discount_bands(spark, data_dir).agg(F.sum("Line_Items")).first()[0] == n
    mix = jobs.category_profit_mix(spark, data_dir).agg(
        F.sum("Total_Lines"), F.sum(F.col("Loss_Making_Lines") + F.col("Low_Profit_Lines") + F.col("High_Profit_Lines"))).first()
    assert mix[0] == mix[1] == n


def test_fact_layout_keeps_every_row_by_year(spark, data_dir):
    layout = jobs.fact_layout(spark, data_dir).collect()
    assert sum(r["Rows"] for r in layout) == jobs.fact_sales(spark, data_dir).count()
    for r in layout:
        assert r["MinOrderDateKey"] // 10000 == r["OrderYear"] == r["MaxOrderDateKey"] // 10000
