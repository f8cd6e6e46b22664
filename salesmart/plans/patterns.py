"""Buying patterns in the fact: products bought together, the effect of discounts, and customers who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import key_month, key_year
from salesmart.functions.measures import pct, round_div
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import MONEY_SUM
from salesmart.session import materialize


def bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of products with the orders that have both, and how much more often that is than by chance (Lift).

    A product counts once per order. Orders are joined with themselves rather than gathered, so that an order with
    very many products is split over tasks like any other large join.
    """
    lines = wh.fact.select("OrderID", wh.product.key).distinct().join(wh.product.table, wh.product.key)
    baskets = materialize(lines.select("OrderID", "ProductID").dropna().distinct(), "baskets")
    orders = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("OrderID")).first()[0]
    pairs = baskets.withColumnRenamed("ProductID", "ProductID_A").join(
        baskets.withColumnRenamed("ProductID", "ProductID_B"), "OrderID").where("ProductID_A < ProductID_B")
    found = (pairs.groupBy("ProductID_A", "ProductID_B").agg(F.count(F.lit(1)).alias("Orders_Together"))
             .join(orders.toDF("ProductID_A", "Orders_A"), "ProductID_A").join(orders.toDF("ProductID_B", "Orders_B"), "ProductID_B"))
    exact = lambda c: c.cast("decimal(18,0)")
    lift = round_div(exact(F.col("Orders_Together")) * exact(F.lit(total)), exact(F.col("Orders_A")) * exact(F.col("Orders_B")), 4, DecimalType(24, 4))
    return found.select("ProductID_A", "ProductID_B", "Orders_Together", "Orders_A", "Orders_B", lift.alias("Lift"))


def discount_effect(wh: Warehouse) -> DataFrame:
    """Per sub-category, how much the profit margin changes with the discount on the same product.

    The slope is that of least squares within products, so it doesn't matter which products are discounted.
    A product with a single discount says nothing about it and is left out.
    """
    margin = (F.col("Profit") / F.col("Sales")).cast("double")
    discount = F.col("Discount").cast("double")
    n = F.count(F.lit(1))
    members = wh.fact.where("Sales > 0").groupBy(wh.product.key).agg(
        n.alias("n"), (F.covar_pop(discount, margin) * n).alias("both"), (F.var_pop(discount) * n).alias("own"),
        (F.min("Discount") < F.max("Discount")).alias("varies")).where("varies")
    return members.join(wh.product.table, wh.product.key).groupBy("Category", "SubCategory").agg(
        F.count(F.lit(1)).alias("Products"), F.sum("n").alias("Lines"), F.round(F.sum("both") / F.sum("own"), 6).alias("Margin_Slope"))


def customer_retention(wh: Warehouse) -> DataFrame:
    """Per quarter of customers' first orders, how many of them order again in each later quarter, and for how much."""
    quarter = key_year(F.col("OrderDateKey")).cast("int") * 4 + F.floor((key_month(F.col("OrderDateKey")) - 1) / 3).cast("int")
    keyed = wh.fact.groupBy(wh.customer.key, quarter.alias("quarter")).agg(F.sum("Sales").alias("S"))
    # One row per customer and quarter, so a customer's rows are as few as the quarters.
    customers = keyed.join(wh.customer.table.where("CustomerID IS NOT NULL"), wh.customer.key).groupBy("CustomerID", "quarter").agg(F.sum("S").alias("S"))
    since = customers.withColumn("cohort", F.min("quarter").over(Window.partitionBy("CustomerID")))
    rows = since.groupBy("cohort", (F.col("quarter") - F.col("cohort")).alias("Quarters_Later")).agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("S").cast(MONEY_SUM).alias("Total_Sales"))
    everyone = F.max(F.when(F.col("Quarters_Later") == 0, F.col("Customers"))).over(Window.partitionBy("cohort"))
    return rows.select(
        F.floor(F.col("cohort") / 4).cast("smallint").alias("CohortYear"), (F.col("cohort") % 4 + 1).cast("tinyint").alias("CohortQuarter"),
        "Quarters_Later", "Customers", pct(F.col("Customers"), everyone).alias("Retention_Pct"), "Total_Sales")
