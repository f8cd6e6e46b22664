"""The reporting view at month by sub-category grain, and the parameterized reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import key_month, month_name
from salesmart.functions.measures import mean_rounded, money_sum, pct
from salesmart.plans.star import P, Q, S, per_member, resum, sales_profit, top_k
from salesmart.plans.warehouse import Warehouse


class UnknownMemberError(ValueError):
    """A report parameter names a year, category or customer the warehouse does not know."""


def _fact_for_year(wh: Warehouse, year: int | None) -> DataFrame:
    """The fact, restricted to one order year through its partition column when given."""
    return wh.fact if year is None else wh.fact.filter(F.col("OrderYear") == F.lit(int(year)))


def sales_performance(wh: Warehouse, year: int | None = None) -> DataFrame:
    """Month by (Category, SubCategory) figures with distinct orders, weighted discount and margin."""
    fact = _fact_for_year(wh, year)
    k = F.col("OrderDateKey")
    measures = {"S": F.col("Sales"), "P": F.col("Profit"), "Q": F.col("Quantity"),
                "DS": F.col("Discount") * F.col("Sales")}
    keyed = per_member(fact, wh.product, measures,
                       extra_keys=["OrderYear", key_month(k).alias("SalesMonth"), "OrderID"])
    g = keyed.groupBy("OrderYear", "SalesMonth", "Category", "SubCategory").agg(
        F.count_distinct("OrderID").cast("bigint").alias("Orders"),
        F.sum("Q").cast("bigint").alias("TotalQuantity"),
        F.sum("S").alias("S"), F.sum("DS").alias("DS"), F.sum("P").alias("P"))
    return g.select(
        F.col("OrderYear").cast("smallint").alias("SalesYear"),
        F.col("SalesMonth").cast("tinyint"),
        month_name(F.col("SalesMonth")).alias("SalesMonthName"),
        F.call_function("div", F.col("SalesMonth").cast("int") + 2, F.lit(3)).cast("tinyint").alias("SalesQuarter"),
        "Category", "SubCategory", "Orders", "TotalQuantity",
        F.col("S").cast("decimal(22,4)").alias("TotalSales"),
        mean_rounded(F.col("DS"), F.col("S")).alias("WeightedAvgDiscount"),
        F.col("P").cast("decimal(22,4)").alias("TotalProfit"),
        pct(F.col("P"), F.col("S")).alias("ProfitMarginPct"),
    )


def recent_performance(wh: Warehouse, n: int = 20) -> DataFrame:
    """The first n view rows: latest months first, biggest sub-categories first within a month."""
    if n <= 0:
        raise ValueError("n must be positive")
    return sales_performance(wh).orderBy(
        F.col("SalesYear").desc(), F.col("SalesMonth").desc(), F.col("TotalSales").desc(),
        F.col("Category").asc_nulls_first(), F.col("SubCategory").asc_nulls_first()).limit(n)


def category_for_year(wh: Warehouse, year: int = 2016) -> DataFrame:
    """The view rolled up to category for one order year; only that year's files are read."""
    v = sales_performance(wh, year)
    return v.groupBy("Category").agg(resum("TotalSales", "TotalSales"), resum("TotalProfit", "TotalProfit")).orderBy(
        F.col("TotalSales").desc(), F.col("Category").asc_nulls_first())


def year_summary(wh: Warehouse, year: int = 2016) -> DataFrame:
    """One order year's totals; a year missing from the calendar is an error."""
    if wh.calendar.filter(F.col("YearNumber") == F.lit(int(year))).isEmpty():
        raise UnknownMemberError(f"year {year} is not in the calendar")
    fact = _fact_for_year(wh, year)
    agg = fact.agg(S(), P(), Q(), F.count_distinct("OrderID").alias("orders"))
    return agg.select(
        F.lit(int(year)).cast("int").alias("ReportYear"),
        F.col("S").cast("decimal(22,4)").alias("Total_Sales"),
        F.col("P").cast("decimal(22,4)").alias("Total_Profit"),
        F.col("Q").cast("bigint").alias("Total_Quantity"),
        F.col("orders").cast("bigint").alias("Order_Count"),
        pct(F.col("P"), F.col("S")).alias("Profit_Margin_Pct"),
    )


def top_n_products(wh: Warehouse, top_n: int = 10, category: str | None = "Devices") -> DataFrame:
    """The top_n product groups by profit, optionally within one category (exact match)."""
    if top_n <= 0:
        raise ValueError("top_n must be positive")
    group = ["ProductName", "Category", "SubCategory"]
    keyed = wh.fact.groupBy(wh.product.key).agg(S(), P())
    dim = wh.product.table
    if category is not None:
        dim = dim.filter(F.col("Category") == F.lit(category))
    g = keyed.join(dim, wh.product.key, "inner").groupBy(*group).agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))
    return top_k(g, "Total_Profit", group, top_n)


def customer_summary(wh: Warehouse, customer_id: str = "KA-00001") -> DataFrame:
    """One customer id's orders, units, sales and profit per name and segment it carries."""
    members = wh.customer.table.filter(F.col("CustomerID") == F.lit(customer_id))
    if members.isEmpty():
        raise UnknownMemberError(f"customer {customer_id!r} is not in the customer dimension")
    # One id's members are a handful of rows: the join ships them to every task.
    rows = wh.fact.join(F.broadcast(members), wh.customer.key, "inner")
    return rows.groupBy("CustomerName", "Segment").agg(
        F.count_distinct("OrderID").cast("bigint").alias("Total_Orders"),
        F.sum("Quantity").cast("bigint").alias("Total_Quantity"),
        money_sum("Sales").alias("Total_Sales"),
        money_sum("Profit").alias("Total_Profit"),
    ).orderBy("CustomerName", "Segment")


def category_year_sales(wh: Warehouse) -> DataFrame:
    """Sales and profit per category and order year: the star query used for timing."""
    keyed = per_member(wh.fact, wh.product, sales_profit(), extra_keys=["OrderYear"])
    return keyed.groupBy("Category", F.col("OrderYear").cast("smallint").alias("YearNumber")).agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit")).orderBy(
        "YearNumber", F.col("Category").asc_nulls_first())
