"""Edge cases of the reports: ties, means, bands, empty years, guards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import advanced, reports, view
from salesmart.plans.view import UnknownMemberError
from salesmart.plans.warehouse import build_warehouse
from tests.helpers import order_line, order_lines_df


@pytest.fixture(scope="module")
def edge_wh(spark):
    # Made-up lines built to sit exactly on boundaries.
    rows = [
        order_line("1", ProductID="P-1", ProductName="A", Profit="100", Sales="100", Discount="0"),
        order_line("2", ProductID="P-2", ProductName="B", Profit="60", Sales="100", Discount="0.0001"),
        order_line("3", ProductID="P-3", ProductName="C", Profit="50", Sales="100", Discount="0.2"),
        order_line("4", ProductID="P-4", ProductName="D", Profit="50", Sales="100", Discount="0.2001"),
        order_line("5", ProductID="P-5", ProductName="E", Profit="49.9999", Sales="100", Discount="0.4"),
        order_line("6", ProductID="P-6", ProductName="F", Profit="-0.0001", Sales="100", Discount="0.4001",
                   OrderDate="2013-05-01", ShipDate="2013-05-03"),
        order_line("7", ProductID="P-1", ProductName="A2", Profit="0", Sales="100", Discount="-0.1",
                   OrderDate="2016-12-30", ShipDate="2017-01-05"),
        order_line("8", CustomerID="C-2", Profit="19.9999", Sales="100"),
        order_line("9", CustomerID="C-3", CustomerName="Other", Profit="20", Sales="100"),
    ]
    return build_warehouse(order_lines_df(spark, rows))


def test_rank_ties_at_the_cut_are_kept(edge_wh):
    rows = advanced.product_profit_ranking(edge_wh).filter(F.col("Category") == "Devices").collect()
    ranks = [(r["ProductName"], r["Profit_Rank_In_Category"], r["Profit_Classification"]) for r in rows]
    assert ranks[:2] == [("A", 1, "High Profit"), ("B", 2, "High Profit")]
    assert {n for n, k, _ in ranks if k == 3} == {"C", "D"}


def test_discount_bands_edges(edge_wh):
    got = {r["Discount_Band"]: r["Line_Items"] for r in advanced.discount_bands(edge_wh).collect()}
    assert got == {"No Discount": 3, "Low Discount (0-20%)": 2, "Medium Discount (20-40%)": 2, "High Discount (>40%)": 2}


def test_profit_mix_edges(edge_wh):
    r = advanced.category_profit_mix(edge_wh).first()
    assert (r["Loss_Making_Lines"], r["Low_Profit_Lines"], r["High_Profit_Lines"], r["Total_Lines"]) == (1, 2, 6, 9)


def test_high_value_customers_are_strictly_above_the_mean(edge_wh):
    # Every customer member sells 100 per line; C-1 has 7 lines, the mean member total is (700+100+100)/3 = 300.
    got = [r["CustomerID"] for r in advanced.high_value_customers(edge_wh).collect()]
    assert got == ["C-1"]


def test_year_guards(edge_wh):
    empty = view.year_summary(edge_wh, 2017).first()
    assert empty["Order_Count"] == 0 and empty["Total_Sales"] is None
    with pytest.raises(UnknownMemberError):
        view.year_summary(edge_wh, 2018)


def test_parameter_guards(edge_wh):
    with pytest.raises(ValueError):
        view.top_n_products(edge_wh, 0)
    assert view.top_n_products(edge_wh, 5, "No Such Category").count() == 0
    with pytest.raises(UnknownMemberError):
        view.customer_summary(edge_wh, "nobody")


def test_yoy_skips_missing_years(edge_wh):
    rows = reports.yoy_growth(edge_wh).collect()
    assert [r["YearNumber"] for r in rows] == [2013, 2015, 2016]
    assert rows[1]["Prior_Year_Sales"] == rows[0]["Total_Sales"]
