"""How each month's deliveries changed what had been reported for every order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parse import TYPED_COLUMNS
from salesmart.operators.cleanse import clean_rows
from salesmart.schemas import MONEY_SUM
from salesmart.sources.deliveries import current_staging


def sales_restatements(order_lines: DataFrame) -> DataFrame:
    """The change in lines, sales and profit of each order month between the ends of successive delivery months.

    Of a row's versions, only the last of each month is ever reported. It counts from its own month on, until a
    later month brings another one, even one that fails validation. So no month's state is built in full.
    """
    lines = order_lines.select(*[c for c, _ in TYPED_COLUMNS], "extracted_at")
    month = F.year("extracted_at") * 12 + F.month("extracted_at") - 1
    last = current_staging(lines.withColumn("Delivered", month), per=["Delivered"])
    replaced = F.lead("Delivered").over(Window.partitionBy("RowID").orderBy("Delivered"))
    valid = clean_rows(last.withColumn("Replaced", replaced), "Delivered", "Replaced")
    effects = F.array(F.struct(F.col("Delivered").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("Replaced").alias("at"), F.lit(-1).alias("sign")))
    changes = valid.select("OrderDate", "Sales", "Profit", F.explode(effects).alias("effect")).where("effect.at IS NOT NULL")
    sign = F.col("effect.sign")
    return changes.groupBy(F.col("effect.at").alias("at"), F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m")).agg(
        F.sum(sign).alias("Lines_Change"), F.sum(sign * F.col("Sales")).cast(MONEY_SUM).alias("Sales_Change"),
        F.sum(sign * F.col("Profit")).cast(MONEY_SUM).alias("Profit_Change")).where(
        "Lines_Change != 0 OR Sales_Change != 0 OR Profit_Change != 0").select(
        F.floor(F.col("at") / 12).cast("smallint").alias("DeliveryYear"), (F.col("at") % 12 + 1).cast("tinyint").alias("DeliveryMonth"),
        F.col("y").cast("smallint").alias("YearNumber"), F.col("m").cast("tinyint").alias("MonthNumber"), "Lines_Change", "Sales_Change", "Profit_Change")
