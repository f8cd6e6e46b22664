"""Exact decimal arithmetic for reported ratios, means and percentages.

Spark rounds a decimal quotient at its result scale, and rounding that value again to the
reported scale can round twice. These helpers truncate the quotient one digit beyond the
reported scale with integral division and then round half up once, which equals rounding
the exact quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.schemas import MEAN6, MONEY_SUM, PCT

# Working type: eight decimals hold every product of two four-place measures exactly.
_WORK = DecimalType(38, 8)


def round_div(num: Column, den: Column, scale: int, out: DecimalType) -> Column:
    """num / den rounded half up (away from zero) to `scale` places; null when den is 0 or null."""
    guard = scale + 1
    shifted = (num.cast(_WORK) * F.lit(Decimal(10) ** guard)).cast(_WORK)
    den_w = den.cast(_WORK)
    whole = F.when(den_w != 0, F.call_function("div", shifted, den_w))
    exact = whole.cast(DecimalType(38, 0)) * F.lit(Decimal(1).scaleb(-guard))
    return F.round(exact, scale).cast(out)


def pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole rounded half up to 2 places, null when whole is 0."""
    return round_div(part * F.lit(100), whole, 2, PCT)


def mean_rounded(total: Column, n: Column, scale: int = 6, out: DecimalType = MEAN6) -> Column:
    """total / n rounded half up to `scale` places, null when n is 0."""
    return round_div(total, n, scale, out)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, typed as the warehouse reports it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM)
