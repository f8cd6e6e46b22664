"""Figures of the written sales report: dashboard row, shares, concentration, growth, seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import mean_rounded, pct
from salesmart.plans.reports import RATE6, monthly_sums, top_customers_by_sales, yoy_growth
from salesmart.plans.star import P, Q, S, money, per_member
from salesmart.plans.warehouse import Warehouse


def _distinct_attr(wh: Warehouse, dim, attr: str, alias: str) -> DataFrame:
    """Distinct values of a member attribute over the fact, counted from distinct keys first."""
    keys = wh.fact.select(dim.key).distinct().join(dim.table, dim.key, "inner")
    return keys.agg(F.count_distinct(attr).cast("bigint").alias(alias))


def kpi_dashboard(wh: Warehouse) -> DataFrame:
    """The dashboard row: sales, profit, margin, units, orders, customers, products, mean discount."""
    base = wh.fact.agg(S(), P(), Q(), F.sum("Discount").alias("D"), F.count(F.lit(1)).alias("N"),
                       F.count_distinct("OrderID").alias("Total_Orders"))
    customers = _distinct_attr(wh, wh.customer, "CustomerID", "Customers")
    products = _distinct_attr(wh, wh.product, "ProductID", "Products")
    row = base.crossJoin(customers).crossJoin(products)
    return row.select(
        F.col("S").cast("decimal(22,4)").alias("Total_Sales"),
        F.col("P").cast("decimal(22,4)").alias("Total_Profit"),
        pct(F.col("P"), F.col("S")).alias("Profit_Margin_Pct"),
        F.col("Q").cast("bigint").alias("Total_Quantity"),
        F.col("Total_Orders").cast("bigint"),
        "Customers", "Products",
        mean_rounded(F.col("D"), F.col("N"), 6, RATE6).alias("Avg_Discount"),
    )


def _grand_total(wh: Warehouse) -> DataFrame:
    return wh.fact.agg(F.sum("Sales").alias("_T"))


def sales_share(wh: Warehouse) -> DataFrame:
    """Each segment's and each state's share of all sales."""
    seg = per_member(wh.fact, wh.customer, {"S": F.col("Sales")}).groupBy(F.col("Segment").alias("Member")).agg(
        F.sum("S").alias("S")).withColumn("Dimension", F.lit("Segment"))
    state = per_member(wh.fact, wh.location, {"S": F.col("Sales")}).groupBy(F.col("State").alias("Member")).agg(
        F.sum("S").alias("S")).withColumn("Dimension", F.lit("State"))
    both = seg.unionByName(state).crossJoin(F.broadcast(_grand_total(wh)))
    return both.select(
        "Dimension", "Member", money("S", "Total_Sales"), pct(F.col("S"), F.col("_T")).alias("Share_Pct"),
    ).orderBy("Dimension", F.col("Total_Sales").desc(), F.col("Member").asc_nulls_first())


def customer_concentration(wh: Warehouse, n: int = 10) -> DataFrame:
    """Share of all sales held by the top n (CustomerName, Segment) groups."""
    top = top_customers_by_sales(wh, n).agg(F.sum("Total_Sales").alias("top"))
    row = top.crossJoin(_grand_total(wh))
    return row.select(
        F.lit(int(n)).cast("int").alias("Top_N"),
        F.coalesce(F.col("top"), F.lit(0)).cast("decimal(22,4)").alias("Top_Sales"),
        F.col("_T").cast("decimal(22,4)").alias("Total_Sales"),
        pct(F.coalesce(F.col("top"), F.lit(0)), F.col("_T")).alias("Share_Pct"),
    )


def period_growth(wh: Warehouse) -> DataFrame:
    """First-to-last year growth and the year with the largest year-over-year jump."""
    yoy = yoy_growth(wh)
    ends = yoy.agg(
        F.min_by("YearNumber", "YearNumber").alias("First_Year"),
        F.min_by("Total_Sales", "YearNumber").alias("First_Year_Sales"),
        F.max_by("YearNumber", "YearNumber").alias("Last_Year"),
        F.max_by("Total_Sales", "YearNumber").alias("Last_Year_Sales"),
        # Largest growth; on ties the earliest year (largest negated year).
        F.max(F.when(F.col("YoY_Growth_Pct").isNotNull(),
                     F.struct(F.col("YoY_Growth_Pct"), (-F.col("YearNumber").cast("int")).alias("ny")))).alias("best"),
    )
    return ends.select(
        F.col("First_Year").cast("smallint"), F.col("Last_Year").cast("smallint"),
        "First_Year_Sales", "Last_Year_Sales",
        pct(F.col("Last_Year_Sales") - F.col("First_Year_Sales"), F.col("First_Year_Sales")).alias("Growth_Pct"),
        (-F.col("best.ny")).cast("smallint").alias("Best_Year"),
        F.col("best.YoY_Growth_Pct").alias("Best_Growth_Pct"),
    )


def seasonality(wh: Warehouse) -> DataFrame:
    """Per order year: the best and worst sales month (earlier month on ties) and loss months."""
    m = monthly_sums(wh.fact).select(F.col("OrderYear").cast("smallint").alias("YearNumber"), "MonthNumber", "S", "P")
    month = F.col("MonthNumber").cast("int")
    g = m.groupBy("YearNumber").agg(
        F.max(F.struct(F.col("S"), (-month).alias("nm"))).alias("peak"),
        F.min(F.struct(F.col("S"), month.alias("m"))).alias("trough"),
        F.count_if(F.col("P") < 0).cast("int").alias("Loss_Months"),
    )
    return g.select(
        "YearNumber",
        (-F.col("peak.nm")).cast("tinyint").alias("Peak_Month"),
        F.col("trough.m").cast("tinyint").alias("Trough_Month"),
        "Loss_Months",
    ).orderBy("YearNumber")


def loss_exposure(wh: Warehouse) -> DataFrame:
    """How many products, sub-categories and states lose money overall, and how much."""
    def level(name: str, groups: DataFrame) -> DataFrame:
        p = F.col("P")
        return groups.agg(
            F.lit(name).alias("Level"),
            F.count(F.lit(1)).cast("bigint").alias("Members"),
            F.count_if(p < 0).cast("bigint").alias("Loss_Making"),
            F.coalesce(F.sum(F.when(p < 0, p)), F.lit(0)).cast("decimal(22,4)").alias("Total_Loss"),
        )
    products = wh.fact.groupBy(wh.product.key).agg(P())
    subcats = per_member(wh.fact, wh.product, {"P": F.col("Profit")}).groupBy("Category", "SubCategory").agg(F.sum("P").alias("P"))
    states = per_member(wh.fact, wh.location, {"P": F.col("Profit")}).groupBy("State").agg(F.sum("P").alias("P"))
    return level("Product", products).unionByName(level("SubCategory", subcats)).unionByName(level("State", states))


def approx_kpi_counts(wh: Warehouse, log_nominal_entries: int = 14) -> DataFrame:
    """Theta-sketch estimates of distinct orders, customers and products, plus exact sales.

    A sketch keeps up to 2^14 hashes. Fewer distinct values are counted exactly; beyond that the
    standard error is below 1 %. Members are sketched once per key, not once per line.
    """
    def count(rows: DataFrame, column: str, alias: str) -> DataFrame:
        sketch = F.theta_sketch_agg(column, log_nominal_entries)
        return rows.agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(alias))

    members = lambda dim: wh.fact.select(dim.key).distinct().join(dim.table, dim.key, "inner")
    return (count(wh.fact, "OrderID", "Approx_Orders")
            .crossJoin(count(members(wh.customer), "CustomerID", "Approx_Customers"))
            .crossJoin(count(members(wh.product), "ProductID", "Approx_Products"))
            .crossJoin(wh.fact.agg(F.sum("Sales").cast("decimal(22,4)").alias("Total_Sales"))))
