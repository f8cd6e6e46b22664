"""Advanced analyses: above-average members, per-category ranking, discount and profit bands.

Thresholds that are means are never rounded before comparison: a total t is above the mean
of n totals summing to T exactly when t * n > T, which decimal arithmetic decides exactly.
The one-row threshold tables are joined by broadcast; their size is one row by construction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.measures import mean_rounded, round_div
from salesmart.plans.star import N, P, S, money, per_member, sales_profit
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import CUSTOMER_ATTRS, PCT, PRODUCT_ATTRS

# Profit class cuts of a product member, and line profit cut of the category mix.
LOSS_BELOW = Decimal("0")
LOW_PROFIT_BELOW = Decimal("50")
LINE_HIGH_PROFIT_FROM = Decimal("20")
# Discount band upper edges: none at 0, low up to 0.2, medium up to 0.4, high beyond.
LOW_DISCOUNT_UPTO = Decimal("0.2")
MEDIUM_DISCOUNT_UPTO = Decimal("0.4")


def _times(total: Column, count: Column) -> Column:
    """total * count computed exactly (both fit decimal(38,4) for any realistic load)."""
    return total.cast(DecimalType(22, 4)) * count.cast(DecimalType(15, 0))


def _with_threshold(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Attach T (sum of member totals) and M (member count) as one broadcast row."""
    stats = members.agg(F.sum("S").alias("_T"), F.count(F.lit(1)).alias("_M"))
    return rows.crossJoin(F.broadcast(stats))


def high_value_customers(wh: Warehouse) -> DataFrame:
    """Customer members whose total sales exceed the mean total of all members with sales."""
    members = per_member(wh.fact, wh.customer, sales_profit()).groupBy(*CUSTOMER_ATTRS).agg(
        F.sum("S").alias("S"), F.sum("P").alias("P"))
    t = _with_threshold(members, members)
    return (
        t.filter(_times(F.col("S"), F.col("_M")) > F.col("_T").cast(DecimalType(38, 4)))
        .select(*CUSTOMER_ATTRS, money("S", "Total_Sales"), money("P", "Total_Profit"),
                mean_rounded(F.col("_T"), F.col("_M")).alias("Avg_Customer_Sales"))
        .orderBy(F.col("Total_Sales").desc(), *CUSTOMER_ATTRS)
    )


def _profit_class(p: Column, low_profit_below: Decimal = LOW_PROFIT_BELOW) -> Column:
    return (F.when(p < F.lit(LOSS_BELOW), "Loss")
             .when(p < F.lit(Decimal(low_profit_below)), "Low Profit")
             .otherwise("High Profit"))


def product_profit_ranking(wh: Warehouse, top: int = 3, low_profit_below: Decimal = LOW_PROFIT_BELOW) -> DataFrame:
    """Top product members by profit in each category, ties at the cut kept.

    The filter on rank lets Spark keep only the leading ranks of each category in every
    task before the shuffle, so no category's whole member list meets in one task.
    """
    members = per_member(wh.fact, wh.product, sales_profit()).groupBy(*PRODUCT_ATTRS).agg(
        F.sum("S").alias("S"), F.sum("P").alias("P"))
    w = Window.partitionBy("Category").orderBy(F.col("P").desc())
    ranked = members.withColumn("Profit_Rank_In_Category", F.rank().over(w)).filter(
        F.col("Profit_Rank_In_Category") <= top)
    return ranked.select(
        "Category", "SubCategory", "ProductName", "ProductID",
        money("S", "Total_Sales"), money("P", "Total_Profit"),
        _profit_class(F.col("P"), low_profit_below).alias("Profit_Classification"),
        F.col("Profit_Rank_In_Category").cast("int"),
    ).orderBy(F.col("Category").asc_nulls_first(), "Profit_Rank_In_Category", "ProductID", "ProductName", "SubCategory")


def _groups_above_member_mean(wh: Warehouse, dim, group_cols: list[str]) -> DataFrame:
    rows = per_member(wh.fact, dim, {"S": F.col("Sales")})
    members = rows.groupBy(dim.key).agg(F.sum("S").alias("S"))
    groups = rows.groupBy(*group_cols).agg(F.sum("S").alias("S"))
    t = _with_threshold(groups, members)
    return (
        t.filter(_times(F.col("S"), F.col("_M")) > F.col("_T").cast(DecimalType(38, 4)))
        .select(*group_cols, money("S", "Total_Sales"))
        .orderBy(F.col("Total_Sales").desc(), *group_cols)
    )


def products_above_avg_sales(wh: Warehouse) -> DataFrame:
    """(ProductName, Category) groups above the mean sales of a product member."""
    return _groups_above_member_mean(wh, wh.product, ["ProductName", "Category"])


def customers_above_avg_sales(wh: Warehouse) -> DataFrame:
    """(CustomerName, Segment) groups above the mean sales of a customer member."""
    return _groups_above_member_mean(wh, wh.customer, ["CustomerName", "Segment"])


def products_below_avg_profit(wh: Warehouse) -> DataFrame:
    """Product groups whose total profit is below the mean profit of one order line."""
    group = ["ProductName", "Category", "SubCategory"]
    line_stats = wh.fact.agg(F.sum("Profit").alias("_T"), F.count(F.lit(1)).alias("_M"))
    groups = per_member(wh.fact, wh.product, {"P": F.col("Profit")}).groupBy(*group).agg(F.sum("P").alias("P"))
    t = groups.crossJoin(F.broadcast(line_stats))
    return (
        t.filter(_times(F.col("P"), F.col("_M")) < F.col("_T").cast(DecimalType(38, 4)))
        .select(*group, money("P", "Total_Profit"))
        .orderBy(F.col("Total_Profit").asc(), *group)
    )


def discount_band(d: Column, low_upto: Decimal = LOW_DISCOUNT_UPTO, medium_upto: Decimal = MEDIUM_DISCOUNT_UPTO) -> Column:
    """The band of a discount: none, low (to 20 %), medium (to 40 %) or high."""
    lo, mid = F.lit(Decimal(low_upto)), F.lit(Decimal(medium_upto))
    return (F.when(d == 0, "No Discount")
             .when((d > 0) & (d <= lo), "Low Discount (0-20%)")
             .when((d > lo) & (d <= mid), "Medium Discount (20-40%)")
             .otherwise("High Discount (>40%)"))


def discount_bands(wh: Warehouse, low_upto: Decimal = LOW_DISCOUNT_UPTO,
                   medium_upto: Decimal = MEDIUM_DISCOUNT_UPTO) -> DataFrame:
    """Lines, sales, profit and mean line profit per discount band."""
    band = discount_band(F.col("Discount"), low_upto, medium_upto)
    g = wh.fact.groupBy(band.alias("Discount_Band")).agg(N(), S(), P())
    return g.select(
        "Discount_Band", F.col("N").cast("bigint").alias("Line_Items"),
        money("S", "Total_Sales"), money("P", "Total_Profit"),
        round_div(F.col("P"), F.col("N"), 2, PCT).alias("Avg_Profit_Per_Line"),
    ).orderBy(F.col("Total_Profit").desc(), "Discount_Band")


def category_profit_mix(wh: Warehouse, high_profit_from: Decimal = LINE_HIGH_PROFIT_FROM) -> DataFrame:
    """Per category, lines that lose money, earn under 20 and earn 20 or more."""
    p = F.col("Profit")
    cut = F.lit(Decimal(high_profit_from))
    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    measures = {
        "loss": flag(p < 0),
        "low": flag((p >= 0) & (p < cut)),
        "high": flag(p >= cut),
        "N": F.lit(1),
    }
    g = per_member(wh.fact, wh.product, measures).groupBy("Category").agg(
        F.sum("loss").cast("bigint").alias("Loss_Making_Lines"),
        F.sum("low").cast("bigint").alias("Low_Profit_Lines"),
        F.sum("high").cast("bigint").alias("High_Profit_Lines"),
        F.sum("N").cast("bigint").alias("Total_Lines"))
    return g.orderBy(F.col("Loss_Making_Lines").desc(), F.col("Category").asc_nulls_first())
