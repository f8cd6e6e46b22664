"""Parsing of the all-text staging columns into typed values.

Every function returns a Column that is the typed value when the text is valid and null
otherwise, so one expression serves both the clean rows and the rejected rows. All of it
is built-in Spark SQL, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY, RATE

# Characters that count as surrounding white space in a staged value.
WHITESPACE = " \t\r\n"

_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_UNSIGNED_DIGITS = r"^[0-9]+$"
_SIGNED_INT = r"^[+-]?[0-9]+$"
_SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def stripped(c: Column | str) -> Column:
    """The value without leading and trailing spaces, tabs, carriage returns and line feeds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def parse_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-MM-dd or M/d/yyyy, else null.

    The pattern fixes the shape; the cast, which is much faster than a parser with a format, then rejects impossible
    days (Feb 30). Year 0 is not a calendar year.
    """
    s = stripped(c)
    d = (F.when(s.rlike(_ISO_DATE), s.try_cast("date"))
          .when(s.rlike(_US_DATE), F.regexp_replace(s, _US_DATE, "$3-$1-$2").try_cast("date")))
    return F.when(F.year(d) >= 1, d)


def parse_row_id(c: Column | str) -> Column:
    """Decimal digits within bigint range, else null."""
    s = stripped(c)
    return F.when(s.rlike(_UNSIGNED_DIGITS), s.try_cast("bigint"))


def parse_quantity(c: Column | str) -> Column:
    """An optionally signed integer within int range, else null."""
    s = stripped(c)
    return F.when(s.rlike(_SIGNED_INT), s.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Plain signed decimal text that fits decimal(12,4) after rounding half up, else null."""
    s = stripped(c)
    return F.when(s.rlike(_SIGNED_DECIMAL), s.try_cast(MONEY))


def parse_rate(c: Column | str) -> Column:
    """Plain signed decimal text that fits decimal(5,4) after rounding half up, else null."""
    s = stripped(c)
    return F.when(s.rlike(_SIGNED_DECIMAL), s.try_cast(RATE))


# Typed columns of the extract with their parsers, in the order failures are reported.
TYPED_COLUMNS = [
    ("RowID", parse_row_id),
    ("OrderDate", parse_date),
    ("ShipDate", parse_date),
    ("Sales", parse_money),
    ("Quantity", parse_quantity),
    ("Discount", parse_rate),
    ("Profit", parse_money),
]
