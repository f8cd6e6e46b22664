"""Planning reports against rows worked out by hand and the rules they keep. All order lines are made up for these tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.warehouse import build_warehouse
from tests.helpers import order_line, order_lines_df


def rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def built(spark, lines):
    """A warehouse of (date, changes) lines."""
    return build_warehouse(order_lines_df(spark, [
        order_line(str(i), OrderDate=date, ShipDate=date, **changes) for i, (date, changes) in enumerate(lines)]))


def test_sales_cube_levels(spark, small_dir):
    cube = jobs.sales_cube(spark, small_dir).cache()
    assert spark.table("dw.sales_cube").count() == cube.count()
    sums = cube.groupBy("Grouped_By").agg(F.sum("Total_Quantity"), F.sum("Total_Sales"), F.sum("Total_Profit")).collect()
    assert len(sums) == 32 and len({tuple(r)[1:] for r in sums}) == 1
    by_state = cube.where("Grouped_By = 'State'").select("State", "Total_Sales", "Total_Profit")
    assert rows(by_state) == rows(jobs.state_performance(spark, small_dir).select("State", "Total_Sales", "Total_Profit"))


def test_forecast_beats_last_years_sales(spark, small_dir):
    """On the delivered tables, the forecast errs less than taking each month's sales of the year before."""
    last_year = {(r.Category, r.SubCategory, r.YearNumber + 1, r.MonthNumber): float(r.S) for r in jobs.sales_performance(spark, small_dir).select(
        "Category", "SubCategory", F.col("SalesYear").alias("YearNumber"), F.col("SalesMonth").alias("MonthNumber"), F.col("TotalSales").alias("S")).collect()}
    tested = [r for r in jobs.sales_forecast(spark, small_dir).collect() if r.Basis == "BACKTEST"]
    naive = sum(abs(float(r.Actual_Sales) - last_year.get((r.Category, r.SubCategory, r.YearNumber, r.MonthNumber), 0)) for r in tested)
    assert sum(abs(float(r.Actual_Sales) - r.Forecast_Sales) for r in tested) < naive
