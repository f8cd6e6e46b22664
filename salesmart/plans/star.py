"""Star-join helpers shared by the reports.

Reports group the fact by member attributes. Sums and counts are first combined per
surrogate key (map-side partial aggregation, so only one row per key and task crosses the
network), and only those per-key rows meet the dimension. The join therefore never sees
fact-sized input, whatever the dimension's size, and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.model import Dimension
from salesmart.schemas import MONEY_SUM


def S() -> Column:
    return F.sum("Sales").alias("S")


def P() -> Column:
    return F.sum("Profit").alias("P")


def Q() -> Column:
    return F.sum("Quantity").alias("Q")


def N() -> Column:
    return F.count(F.lit(1)).alias("N")


def resum(c: str, alias: str | None = None) -> Column:
    """Sum of per-key partial money sums, typed as the reports state."""
    return F.sum(c).cast(MONEY_SUM).alias(alias or c)


def money(c: str, alias: str | None = None) -> Column:
    """A per-group money sum, typed as the reports state."""
    return F.col(c).cast(MONEY_SUM).alias(alias or c)


def per_member(fact: DataFrame, dim: Dimension, measures: dict[str, Column],
               extra_keys: list[str | Column] | None = None) -> DataFrame:
    """Fact measures next to their member's attributes, ready to be summed per attribute group.

    `measures` maps names to row-level numbers; the result holds, per name, values whose sum
    over any grouping of members equals the sum of the expression over the fact rows. The fact is
    first summed per member key (map-side partial aggregation), so one row per key and task is
    shuffled and the join sees per-member rows, never fact rows. Spark picks the join by size.
    """
    keys = [dim.key, *(extra_keys or [])]
    keyed = fact.groupBy(*keys).agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    return keyed.join(dim.table, dim.key, "inner")


def sales_profit() -> dict[str, Column]:
    return {"S": F.col("Sales"), "P": F.col("Profit")}


def top_k(df: DataFrame, measure: str, group_cols: list[str], k: int, descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) measure, ties broken by the groups ascending."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(m, *[F.col(c).asc_nulls_first() for c in group_cols]).limit(k)
