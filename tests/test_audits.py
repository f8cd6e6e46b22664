"""Audits find planted damage: orphans, drifted totals, broken constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import audit, profile
from salesmart.plans.warehouse import build_warehouse, warehouse_for
from tests.helpers import order_line, order_lines_df


def test_orphans_are_counted_per_key(spark, small_dir):
    wh = warehouse_for(spark, small_dir)
    # Damage made up for the test: drop every dimension member whose key is divisible by 3.
    dims = {d.key: d.table.filter(F.col(d.key) % 3 != 0) for d in wh.dimensions}
    calendar = wh.calendar.filter(F.col("DateKey") % 3 != 0)
    got = {r["Check_"]: r["Violations"] for r in audit.orphan_keys(wh.fact, dims, calendar).collect()}
    fact = wh.fact
    want = {f"Orphan {k}": fact.filter(F.col(k) % 3 == 0).count()
            for k in ["CustomerKey", "ProductKey", "LocationKey", "ShipModeKey", "OrderDateKey", "ShipDateKey"]}
    assert got == want and sum(got.values()) > 0


def test_reconciliation_statuses(spark, small_dir):
    wh = warehouse_for(spark, small_dir)
    expected = profile.profile_baseline(wh.clean)
    # Drift made up for the test: sales off by half a cent, profit by one, products undercounted.
    drift = {"Total Sales": Decimal("0.005"), "Total Profit": Decimal("1"),
             "Distinct Products (natural ProductID count)": Decimal("-1")}
    drift_col = F.lit(Decimal(0))
    for metric, delta in drift.items():
        drift_col = F.when(F.col("Metric") == metric, F.lit(delta)).otherwise(drift_col)
    drifted = expected.withColumn("Value", (F.col("Value") + drift_col).cast("decimal(24,6)"))
    actual = audit.warehouse_metrics(wh.fact, wh.customer.table, wh.product.table)
    got = {r["Metric"]: r["Status"] for r in audit.metric_reconciliation(drifted, actual).collect()}
    assert got["Total Sales"] == "PASS (rounding)"
    assert got["Total Profit"] == "FAIL"
    assert got["Row Count (FactSales)"] == "PASS"
    assert got["Distinct Products (natural ProductID count)"] == "PASS (see note)"


def test_constraints_find_key_conflicts_and_rule_breakers(spark):
    # Made-up lines: one customer id with two names, a null city, a zero quantity, an 11-character postal code.
    rows = [order_line("1"), order_line("2", CustomerName="Ann Example Jr"), order_line("3", City=None),
            order_line("4", Quantity="0", PostalCode="12345678901")]
    wh = build_warehouse(order_lines_df(spark, rows))
    got = {(r["TableName"], r["ConstraintName"]): r["Violations"]
           for r in audit.constraint_checks(wh.tables()).collect()}
    assert got[("DimCustomer", "UNIQUE CustomerID")] == 2
    assert got[("DimLocation", "NOT NULL City")] == 1
    assert got[("DimLocation", "MAX LENGTH PostalCode 10")] == 1
    assert got[("FactSales", "CHECK Quantity > 0")] == 1
    assert got[("FactSales", "PRIMARY KEY SalesKey")] == 0
    assert sum(v for (t, _), v in got.items() if t == "DimDate") == 0
    offenders = audit.constraint_offenders(wh.tables()).collect()
    assert [(r["TableName"], r["KeyValue"], r["Rows"]) for r in offenders] == [("DimCustomer", "C-1", 2)]
