"""Buying patterns and restated months against rows worked out by hand. All order lines are made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import patterns
from salesmart.plans.restatements import sales_restatements
from salesmart.plans.warehouse import build_warehouse
from tests.helpers import order_line, order_lines_df


def rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def built(spark):
    line = lambda i, order, product, customer, date, sales, discount, profit: order_line(
        str(i), OrderID=order, ProductID=product, CustomerID=customer, OrderDate=date, ShipDate=date, Sales=sales, Discount=discount, Profit=profit)
    return build_warehouse(order_lines_df(spark, [
        line(1, "A", "p", "x", "2014-12-31", "100", "0", "20"), line(2, "A", "q", "x", "2014-12-31", "50", "0.1", "5"),
        line(3, "A", "p", "x", "2014-12-31", "100", "0.2", "10"),  # the same product again in one order
        line(4, "B", "p", "y", "2014-10-01", "10", "0.4", "0"), line(5, "B", "q", "y", "2014-10-01", "10", "0.1", "1"),
        line(6, "C", "q", "x", "2015-07-01", "10", "0.1", "1"), line(7, "D", "r", "y", "2015-03-01", "0", "0.5", "-1")]))


def test_bought_together(built):
    # Four orders; p is in A and B, q in A, B and C: 2 * 4 / (2 * 3).
    assert rows(patterns.bought_together(built)) == [("p", "q", 2, 2, 3, 1.3333)]


def test_discount_effect(built):
    # Only p has several discounts: 0, 20 and 40 % with margins of 20, 10 and 0 %.
    assert rows(patterns.discount_effect(built)) == [("Devices", "Cables", 1, 3, -0.5)]


def test_customer_retention(built):
    # Both customers start in the last quarter of 2014; y is back after one quarter and x after three.
    assert rows(patterns.customer_retention(built)) == [
        (2014, 4, 0, 2, 100.0, 270.0), (2014, 4, 1, 1, 50.0, 0.0), (2014, 4, 3, 1, 50.0, 10.0)]


def test_sales_restatements(spark):
    lines = order_lines_df(spark, [
        order_line("1", "2015-03-02 06:00:00"), order_line("1", "2015-03-31 23:59:59", Sales="12"),  # only the second is ever reported
        order_line("1", "2015-04-01 00:00:00", Sales="15"), order_line("1", "2015-04-01 00:00:00", Sales="15"),  # a correction, repeated
        order_line("2", "2015-03-05 06:00:00", Sales="7"), order_line("2", "2015-05-05 06:00:00", Sales="7", OrderDate="2015-02-28"),  # moves
        order_line("3", "2015-04-05 06:00:00", Sales="1", Profit="0"), order_line("3", "2016-01-05 06:00:00", Sales="n/a"),  # is withdrawn
        order_line("4", "2015-06-05 06:00:00", Sales="n/a"), order_line("2", "2015-05-07 06:00:00", Sales="7", OrderDate="2015-02-28", City="B")])
    assert rows(sales_restatements(lines)) == sorted([
        (2015, 3, 2015, 3, 2, 19.0, 5.0), (2015, 4, 2015, 3, 1, 4.0, 0.0), (2015, 5, 2015, 2, 1, 7.0, 2.5),
        (2015, 5, 2015, 3, -1, -7.0, -2.5), (2016, 1, 2015, 3, -1, -1.0, 0.0)], key=str)


def test_restatements_add_up_to_the_monthly_trend(spark, small_dir):
    total = jobs.sales_restatements(spark, small_dir).groupBy("YearNumber", "MonthNumber").agg(F.sum("Sales_Change"), F.sum("Profit_Change"))
    assert rows(total) == rows(jobs.monthly_trend(spark, small_dir).select("YearNumber", "MonthNumber", "Total_Sales", "Total_Profit"))
