"""Calendar parts derived from dates and yyyyMMdd date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The yyyyMMdd integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(k: Column) -> Column:
    return F.call_function("div", k, F.lit(10000)).cast("smallint")


def key_month(k: Column) -> Column:
    return (F.call_function("div", k, F.lit(100)) % 100).cast("tinyint")


def key_quarter(k: Column) -> Column:
    return F.call_function("div", key_month(k).cast("int") + 2, F.lit(3)).cast("tinyint")


def key_date(k: Column) -> Column:
    """The date a yyyyMMdd key stands for."""
    return F.make_date(F.call_function("div", k, F.lit(10000)),
                       F.call_function("div", k, F.lit(100)) % 100, k % 100)


def month_name(month: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month.cast("int"), F.lit(1)), "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(d, "EEEE")
