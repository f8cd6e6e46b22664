"""Type validation of staged text: what parses, what is rejected and why."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from salesmart.operators.cleanse import EmptyStagingError, clean_rows, judged_rows, rejected_rows, rule_warnings, staging_gate
from tests.helpers import order_line, order_lines_df


def _one(spark, **changes):
    df = order_lines_df(spark, [order_line("1", **changes)])
    return clean_rows(df).collect(), rejected_rows(df).collect()


@pytest.mark.parametrize("text,expected", [
    ("2015-03-01", datetime.date(2015, 3, 1)),
    (" 2015-03-01 ", datetime.date(2015, 3, 1)),
    ("\t2015-03-01\r\n", datetime.date(2015, 3, 1)),
    ("3/1/2015", datetime.date(2015, 3, 1)),
    ("03/01/2015", datetime.date(2015, 3, 1)),
    ("2016-02-29", datetime.date(2016, 2, 29)),
    ("2015-02-30", None),
    ("2015-2-3", None),
    ("31.12.2015", None),
    ("TBD", None),
    ("", None),
    ("2015-03-01 junk", None),
    ("2015", None),
    ("0000-01-01", None),
])
def test_dates(spark, text, expected):
    clean, rejected = _one(spark, OrderDate=text)
    if expected is None:
        assert not clean and rejected[0]["Reasons"] == "OrderDate"
    else:
        assert clean[0]["OrderDate"] == expected and not rejected


@pytest.mark.parametrize("text,expected", [
    ("12.5", Decimal("12.5000")),
    ("-12.40", Decimal("-12.4000")),
    ("+3", Decimal("3.0000")),
    ("1.23455", Decimal("1.2346")),
    ("-1.23455", Decimal("-1.2346")),
    ("99999999.9999", Decimal("99999999.9999")),
    ("99999999.99995", None),
    ("0012.5", Decimal("12.5000")),
    ("1,204.50", None), ("$18.99", None), ("(12.40)", None), ("#VALUE!", None), ("NaN", None),
    ("n/a", None), ("1e5", None), ("12.", None), (".5", None), ("", None), (None, None),
])
def test_money(spark, text, expected):
    clean, rejected = _one(spark, Sales=text)
    if expected is None:
        assert not clean and rejected[0]["Reasons"] == "Sales"
    else:
        assert clean[0]["Sales"] == expected


@pytest.mark.parametrize("text,expected", [
    ("0.2", Decimal("0.2000")), ("9.9999", Decimal("9.9999")), ("9.99996", None), ("10", None),
    ("1.5", Decimal("1.5000")), ("-0.1", Decimal("-0.1000")),
])
def test_discount(spark, text, expected):
    clean, _ = _one(spark, Discount=text)
    assert (clean[0]["Discount"] if clean else None) == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), ("-1", -1), ("+2", 2), (" 7 ", 7), ("3.0", None), ("two", None), ("2147483648", None),
])
def test_quantity(spark, text, expected):
    clean, _ = _one(spark, Quantity=text)
    assert (clean[0]["Quantity"] if clean else None) == expected


def test_row_id_and_reason_order(spark):
    # Made-up damaged row: every typed column fails.
    df = order_lines_df(spark, [order_line("x1", OrderDate="TBD", ShipDate="2015-02-30", Sales="n/a",
                                           Quantity="two", Discount="10", Profit=None)])
    r = rejected_rows(df).collect()[0]
    assert r["RowID"] == "x1"
    assert r["Reasons"] == "RowID, OrderDate, ShipDate, Sales, Quantity, Discount, Profit"
    assert clean_rows(df).count() == 0


def test_text_is_not_checked_and_postal_code_trimmed(spark):
    clean, _ = _one(spark, PostalCode=" 0100 \t", CustomerName=" Ann ", City=None)
    row = clean[0]
    assert row["PostalCode"] == "0100" and row["CustomerName"] == " Ann " and row["City"] is None


def test_gate_and_rule_warnings(spark):
    df = order_lines_df(spark, [order_line("1"), order_line("2", Quantity="0"), order_line("3", Discount="1.5"),
                                order_line("4", Sales="n/a")])
    gate = staging_gate(df).collect()[0]
    assert (gate["TotalStaged"], gate["BadRows"], gate["Status"]) == (4, 1, "WARNING")
    warnings = {r["Rule"]: r["Rows"] for r in rule_warnings(clean_rows(df)).collect()}
    assert warnings == {"Non-positive Quantity": 1, "Discount outside [0,1]": 1}
    with pytest.raises(EmptyStagingError):
        staging_gate(df.limit(0))


def test_valid_and_rejected_rows_are_judged_in_one_pass(spark):
    df = order_lines_df(spark, [order_line("1", PostalCode=" 123 "), order_line("2", Sales="n/a", ShipDate="TBD"), order_line("3", OrderDate="2/30/2015")])
    judged = judged_rows(df, "source_file")
    assert str(judged._jdf.queryExecution().optimizedPlan()).count("LogicalRDD") == 1
    assert judged.where("RowID IS NOT NULL").drop("Reasons").collect() == clean_rows(df, "source_file").collect()
    bad = judged.where("Reasons IS NOT NULL")
    assert bad.select("OrderID", "Reasons").collect() == rejected_rows(df).select("OrderID", "Reasons").collect() and bad.where("Sales IS NOT NULL").count() == 0
