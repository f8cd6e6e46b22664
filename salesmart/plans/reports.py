"""The analytical reports: totals, trends, products, customers, geography and shipping.

Every function takes the built warehouse and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import key_date, key_month, key_quarter, month_name
from salesmart.functions.measures import mean_rounded, money_sum, pct, round_div
from salesmart.plans.star import P, Q, S, money, per_member, resum, sales_profit, top_k
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import PCT

# Mean discount, rounded to 6 places.
RATE6 = DecimalType(9, 6)


def _year():
    return F.col("OrderYear").cast("smallint").alias("YearNumber")


def total_sales(wh: Warehouse) -> DataFrame:
    """Sum of sales over the fact."""
    return wh.fact.agg(money_sum("Sales").alias("Total_Sales"))


def total_profit(wh: Warehouse) -> DataFrame:
    """Sum of profit over the fact, losses included."""
    return wh.fact.agg(money_sum("Profit").alias("Total_Profit"))


def total_quantity(wh: Warehouse) -> DataFrame:
    """Sum of units over the fact."""
    return wh.fact.agg(F.sum("Quantity").cast("bigint").alias("Total_Quantity"))


def average_discount(wh: Warehouse) -> DataFrame:
    """Unweighted mean discount per line, exact to 6 places."""
    agg = wh.fact.agg(F.sum("Discount").alias("d"), F.count("Discount").alias("n"))
    return agg.select(mean_rounded(F.col("d"), F.col("n"), 6, RATE6).alias("Average_Discount"))


def headline_kpis(wh: Warehouse) -> DataFrame:
    """Distinct orders, sales, profit and the blended margin (a ratio of sums)."""
    agg = wh.fact.agg(F.count_distinct("OrderID").alias("Total_Orders"), S(), P())
    return agg.select(
        F.col("Total_Orders").cast("bigint"),
        F.col("S").cast("decimal(22,4)").alias("Total_Sales"),
        F.col("P").cast("decimal(22,4)").alias("Total_Profit"),
        pct(F.col("P"), F.col("S")).alias("Profit_Margin_Pct"),
    )


def _yearly(wh: Warehouse) -> DataFrame:
    return wh.fact.groupBy("OrderYear").agg(S(), P(), Q())


def sales_by_year(wh: Warehouse) -> DataFrame:
    """Sales, profit and units per order year."""
    return _yearly(wh).select(
        _year(), money("S", "Total_Sales"), money("P", "Total_Profit"),
        F.col("Q").cast("bigint").alias("Total_Quantity"),
    ).orderBy("YearNumber")


def monthly_sums(fact: DataFrame) -> DataFrame:
    """Sales and profit sums per (OrderYear, MonthNumber) of the order date."""
    k = F.col("OrderDateKey")
    return fact.groupBy("OrderYear", key_month(k).alias("MonthNumber")).agg(S(), P())


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Sales and profit per calendar month, in chronological order."""
    return monthly_rows(monthly_sums(wh.fact))


def monthly_rows(monthly: DataFrame) -> DataFrame:
    """Shape per-month sums (OrderYear, MonthNumber, S, P) as the monthly trend report."""
    return monthly.select(
        _year(), F.col("MonthNumber").cast("tinyint"), month_name(F.col("MonthNumber")).alias("MonthName"),
        money("S", "Total_Sales"), money("P", "Total_Profit"),
    ).orderBy("YearNumber", "MonthNumber")


def sales_by_quarter(wh: Warehouse) -> DataFrame:
    """Sales and profit per order year and quarter."""
    k = F.col("OrderDateKey")
    return (
        wh.fact.groupBy("OrderYear", key_quarter(k).alias("QuarterNumber")).agg(S(), P())
        .select(_year(), F.col("QuarterNumber").cast("tinyint"),
                money("S", "Total_Sales"), money("P", "Total_Profit"))
        .orderBy("YearNumber", "QuarterNumber")
    )


def yoy_growth(wh: Warehouse) -> DataFrame:
    """Growth against the nearest earlier year present; the window runs over one row per year."""
    yearly = _yearly(wh).select(_year(), money("S", "Total_Sales"))
    w = Window.orderBy("YearNumber")
    prior = F.lag("Total_Sales").over(w)
    return (
        yearly.withColumn("Prior_Year_Sales", prior)
        .withColumn("YoY_Growth_Pct", pct(F.col("Total_Sales") - F.col("Prior_Year_Sales"), F.col("Prior_Year_Sales")))
        .orderBy("YearNumber")
    )


def avg_order_value(wh: Warehouse) -> DataFrame:
    """Sales per distinct order, per order year."""
    agg = wh.fact.groupBy("OrderYear").agg(S(), F.count_distinct("OrderID").alias("orders"))
    return agg.select(_year(), round_div(F.col("S"), F.col("orders"), 2, PCT).alias("Avg_Order_Value")).orderBy("YearNumber")


PRODUCT_GROUP = ["ProductName", "Category", "SubCategory"]
CUSTOMER_GROUP = ["CustomerName", "Segment"]


def _product_groups(wh: Warehouse) -> DataFrame:
    return per_member(wh.fact, wh.product, sales_profit()).groupBy(*PRODUCT_GROUP).agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))


def top_products_by_sales(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (name, category, sub-category) groups with the most sales."""
    g = _product_groups(wh).select(*PRODUCT_GROUP, "Total_Sales")
    return top_k(g, "Total_Sales", PRODUCT_GROUP, n)


def top_products_by_profit(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (name, category, sub-category) groups with the most profit."""
    g = _product_groups(wh).select(*PRODUCT_GROUP, "Total_Profit")
    return top_k(g, "Total_Profit", PRODUCT_GROUP, n)


def loss_making_products(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n product groups losing the most money."""
    g = _product_groups(wh).filter(F.col("Total_Profit") < 0)
    return top_k(g, "Total_Profit", PRODUCT_GROUP, n, descending=False)


def category_performance(wh: Warehouse) -> DataFrame:
    """Sales, profit and margin per product category."""
    g = per_member(wh.fact, wh.product, sales_profit()).groupBy("Category").agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))
    return g.withColumn("Profit_Margin_Pct", pct(F.col("Total_Profit"), F.col("Total_Sales"))).orderBy(
        F.col("Total_Sales").desc(), F.col("Category").asc_nulls_first())


def subcategory_profit(wh: Warehouse) -> DataFrame:
    """Sales and profit per sub-category, weakest profit first."""
    g = per_member(wh.fact, wh.product, sales_profit()).groupBy("Category", "SubCategory").agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))
    return g.orderBy(F.col("Total_Profit").asc(), "Category", "SubCategory")


def _customer_groups(wh: Warehouse) -> DataFrame:
    return per_member(wh.fact, wh.customer, sales_profit()).groupBy(*CUSTOMER_GROUP).agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))


def top_customers_by_sales(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (name, segment) customer groups with the most sales; namesakes merge."""
    return top_k(_customer_groups(wh).select(*CUSTOMER_GROUP, "Total_Sales"), "Total_Sales", CUSTOMER_GROUP, n)


def top_customers_by_profit(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (name, segment) customer groups with the most profit; namesakes merge."""
    return top_k(_customer_groups(wh).select(*CUSTOMER_GROUP, "Total_Profit"), "Total_Profit", CUSTOMER_GROUP, n)


def _orders_by(wh: Warehouse, dim, attr: str) -> DataFrame:
    """Distinct orders, sales and profit per attribute, combined per (member, order) first."""
    g = per_member(wh.fact, dim, sales_profit(), extra_keys=["OrderID"]).groupBy(attr).agg(
        F.count_distinct("OrderID").cast("bigint").alias("Orders"),
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))
    return g.orderBy(F.col("Total_Sales").desc(), F.col(attr).asc_nulls_first())


def segment_performance(wh: Warehouse) -> DataFrame:
    """Distinct orders, sales and profit per customer segment."""
    return _orders_by(wh, wh.customer, "Segment")


def ship_mode_performance(wh: Warehouse) -> DataFrame:
    """Distinct orders, sales and profit per ship mode."""
    return _orders_by(wh, wh.ship_mode, "ShipMode")


def state_performance(wh: Warehouse) -> DataFrame:
    """Sales and profit per ship-to state."""
    g = per_member(wh.fact, wh.location, sales_profit()).groupBy("State").agg(
        resum("S", "Total_Sales"), resum("P", "Total_Profit"))
    return g.orderBy(F.col("Total_Sales").desc(), F.col("State").asc_nulls_first())


def top_cities(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n (city, state) pairs with the most sales."""
    g = per_member(wh.fact, wh.location, {"S": F.col("Sales")}).groupBy("City", "State").agg(resum("S", "Total_Sales"))
    return top_k(g, "Total_Sales", ["City", "State"], n)


def shipping_duration(wh: Warehouse) -> DataFrame:
    """Mean of ship date minus order date over lines, per ship mode, exact to 6 places."""
    days = F.datediff(key_date(F.col("ShipDateKey")), key_date(F.col("OrderDateKey")))
    g = per_member(wh.fact, wh.ship_mode, {"days": days, "N": F.lit(1)}).groupBy("ShipMode").agg(
        F.sum("days").alias("days"), F.sum("N").alias("n"))
    return g.select("ShipMode", mean_rounded(F.col("days"), F.col("n")).alias("Avg_Shipping_Days")).orderBy(
        "Avg_Shipping_Days", F.col("ShipMode").asc_nulls_first())

