"""The star schema: four attribute dimensions, the calendar and the sales fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key, day_name, month_name
from salesmart.operators.keys import KEY, Ranked, rank_rows
from salesmart.session import materialize
from salesmart.schemas import (
    CUSTOMER_ATTRS,
    LOCATION_ATTRS,
    PRODUCT_ATTRS,
    SHIP_MODE_ATTRS,
)


@dataclass
class Dimension:
    """A built dimension: its table (key first) and its member count."""

    name: str
    key: str
    attrs: list[str]
    table: DataFrame
    members: int


def _dimension(clean: DataFrame, name: str, key: str, attrs: list[str], partitions: int | None) -> Dimension:
    members = clean.select(*attrs).distinct()
    ranked: Ranked = rank_rows(members, attrs, name, partitions)
    table = materialize(ranked.keyed().select(F.col(KEY).cast("int").alias(key), *attrs), f"{name}_keyed")
    return Dimension(name, key, attrs, table, ranked.rows)


def dim_customer(clean: DataFrame, partitions: int | None = None) -> Dimension:
    """One member per distinct (CustomerID, CustomerName, Segment), keyed in that order."""
    return _dimension(clean, "DimCustomer", "CustomerKey", CUSTOMER_ATTRS, partitions)


def dim_product(clean: DataFrame, partitions: int | None = None) -> Dimension:
    """One member per distinct (ProductID, ProductName, Category, SubCategory)."""
    return _dimension(clean, "DimProduct", "ProductKey", PRODUCT_ATTRS, partitions)


def dim_location(clean: DataFrame, partitions: int | None = None) -> Dimension:
    """One member per distinct (Country, City, State, PostalCode, Region)."""
    return _dimension(clean, "DimLocation", "LocationKey", LOCATION_ATTRS, partitions)


def dim_ship_mode(clean: DataFrame, partitions: int | None = None) -> Dimension:
    """One member per distinct ShipMode, a null ship mode included."""
    return _dimension(clean, "DimShipMode", "ShipModeKey", SHIP_MODE_ATTRS, partitions or 1)


def date_bounds(clean: DataFrame) -> DataFrame:
    """Earliest and latest of all order and ship dates of the valid rows."""
    return clean.agg(
        F.least(F.min("OrderDate"), F.min("ShipDate")).alias("MinDate"),
        F.greatest(F.max("OrderDate"), F.max("ShipDate")).alias("MaxDate"),
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day between the bounds, both included, with its calendar parts.

    The calendar grows with the time span, not with the data: a century is 36,525 rows.
    """
    days = bounds.filter(F.col("MinDate").isNotNull() & F.col("MaxDate").isNotNull()).select(
        F.explode(F.sequence("MinDate", "MaxDate", F.expr("interval 1 day"))).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.dayofmonth(d).cast("tinyint").alias("DayNumber"),
        day_name(d).alias("DayName"),
        F.month(d).cast("tinyint").alias("MonthNumber"),
        month_name(F.month(d)).alias("MonthName"),
        F.quarter(d).cast("tinyint").alias("QuarterNumber"),
        F.year(d).cast("smallint").alias("YearNumber"),
        F.weekofyear(d).cast("tinyint").alias("WeekNumber"),
        (F.weekday(d) >= 5).alias("IsWeekend"),
    )


def resolve_keys(rows: DataFrame, dims: list[Dimension]) -> DataFrame:
    """Attach each dimension's key by null-safe equality on all of its natural attributes."""
    out = rows
    for dim in dims:
        right = dim.table
        cond = None
        for a in dim.attrs:
            term = out[a].eqNullSafe(right[a])
            cond = term if cond is None else cond & term
        out = out.join(right, cond, "inner").drop(*[right[a] for a in dim.attrs])
    return out
