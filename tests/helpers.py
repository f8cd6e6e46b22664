"""Test helpers: canonical row comparison and hand-built order lines."""

from __future__ import annotations

import datetime
import decimal
import math

from salesmart.schemas import CURRENT_STAGING


def canon(value):
    """A comparable form of a value: numbers by value, dates as ISO text."""
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, decimal.Decimal):
        return ("n", str(value.normalize()))
    if isinstance(value, float):
        return ("n", "nan" if math.isnan(value) else "%.9g" % value)
    if isinstance(value, int):
        return ("n", str(decimal.Decimal(value).normalize()))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return ("d", value.isoformat())
    return ("s", value)


def rows_of(rows) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in rows]


def same_rows(a, b) -> bool:
    return sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


_BASE = {
    "OrderID": "SO-1", "OrderDate": "2015-03-01", "ShipDate": "2015-03-04", "ShipMode": "Ground",
    "CustomerID": "C-1", "CustomerName": "Ann Example", "Segment": "Household",
    "Country": "Testland", "City": "Alpha", "State": "North", "PostalCode": "00100", "Region": "East",
    "ProductID": "P-1", "Category": "Devices", "SubCategory": "Cables", "ProductName": "Cable, 2 m",
    "Sales": "10.00", "Quantity": "1", "Discount": "0", "Profit": "2.5",
    "source_file": "landing/test_001.csv",
}


def order_line(row_id: str, extracted_at: str = "2015-03-02 06:00:00", **changes) -> tuple:
    """One made-up delivered order line in the landed schema; keyword arguments override fields."""
    values = dict(_BASE, RowID=row_id, **changes)
    values["extracted_at"] = datetime.datetime.fromisoformat(extracted_at)
    return tuple(values.get(f.name) for f in CURRENT_STAGING.fields)


def order_lines_df(spark, rows):
    return spark.createDataFrame(rows, CURRENT_STAGING)
