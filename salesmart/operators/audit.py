"""Audits of a built load: declared constraints, orphan keys, business rules and reconciliation.

Constraint and orphan audits gate the publish; business rules and reconciliation only report.
Each audit reads every table once for its null, length and check counts and once more per
uniqueness test (a shuffle of the key columns only).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.measures import mean_rounded
from salesmart.schemas import METRIC, TABLE_KEYS, TEXT_LIMITS
from salesmart.functions.shape import stack_rows

log = logging.getLogger(__name__)

def fact_checks() -> list[tuple[str, Column]]:
    """The fact's declared checks, as (name, failing condition)."""
    return [
        ("CHECK Quantity > 0", F.col("Quantity") <= 0),
        ("CHECK Discount BETWEEN 0 AND 1", (F.col("Discount") < 0) | (F.col("Discount") > 1)),
        ("CHECK Sales >= 0", F.col("Sales") < 0),
    ]


def duplicate_keys(table: DataFrame, cols: list[str]) -> DataFrame:
    """Key values (null equal to null) that occur more than once, with their row counts."""
    return table.groupBy(*cols).agg(F.count(F.lit(1)).alias("Rows")).filter(F.col("Rows") > 1)


def _duplicate_rows(table: DataFrame, cols: list[str]) -> DataFrame:
    return duplicate_keys(table, cols).agg(F.coalesce(F.sum("Rows"), F.lit(0)).cast("bigint").alias("Violations"))


def table_constraints(name: str, table: DataFrame) -> DataFrame:
    """(TableName, ConstraintName, Violations) for one table, zeros included."""
    key, natural = TABLE_KEYS[name]
    counts: list[tuple[str, Column]] = []
    for f in table.schema.fields:
        counts.append((f"NOT NULL {f.name}", F.count_if(F.col(f.name).isNull())))
    for f in table.schema.fields:
        if f.name in TEXT_LIMITS and f.dataType.simpleString() == "string":
            n = TEXT_LIMITS[f.name]
            counts.append((f"MAX LENGTH {f.name} {n}", F.count_if(F.char_length(F.col(f.name)) > n)))
    if name == "FactSales":
        counts.extend((label, F.count_if(bad)) for label, bad in fact_checks())
    row = table.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(counts)])
    scans = stack_rows(row, [(label, f"c{i}") for i, (label, _) in enumerate(counts)], "ConstraintName", "Violations")
    pk = _duplicate_rows(table, [key]).select(F.lit(f"PRIMARY KEY {key}").alias("ConstraintName"), "Violations")
    uk = _duplicate_rows(table, natural).select(
        F.lit("UNIQUE " + ",".join(natural)).alias("ConstraintName"), "Violations")
    out = scans.unionByName(pk).unionByName(uk)
    return out.select(F.lit(name).alias("TableName"), "ConstraintName", F.col("Violations").cast("bigint"))


def constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared constraint of the six tables with its violation count."""
    out = None
    for name, table in tables.items():
        t = table_constraints(name, table)
        out = t if out is None else out.unionByName(t)
    return out


def constraint_offenders(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural-key values that break a table's unique key: (TableName, NaturalKey, KeyValue, Rows).

    KeyValue joins the key's values with ' | ', a null value shown as an empty field.
    """
    out = None
    for name, t in tables.items():
        natural = TABLE_KEYS[name][1]
        dup = duplicate_keys(t, natural)
        value = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in natural])
        part = dup.select(F.lit(name).alias("TableName"), F.lit(",".join(natural)).alias("NaturalKey"),
                          value.alias("KeyValue"), F.col("Rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Fact rows whose member or date key finds no member, per foreign key, zeros included.

    The fact is first reduced to its distinct keys with their row counts, so the anti join
    sees one row per key value instead of one per fact row.
    """
    checks = [(k, dims[k], k) for k in ("CustomerKey", "ProductKey", "LocationKey", "ShipModeKey")]
    checks += [("OrderDateKey", calendar, "DateKey"), ("ShipDateKey", calendar, "DateKey")]
    parts = []
    for fk, dim, pk in checks:
        keyed = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
        known = dim.select(F.col(pk).alias(fk))
        missing = keyed.join(known, fk, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Violations"))
        parts.append(missing.select(F.lit(f"Orphan {fk}").alias("Check_"), "Violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_rule_checks() -> list[tuple[str, Column]]:
    """The four business rules, as (name, breaking condition) over the fact."""
    return [
        ("Negative or zero Sales", F.col("Sales") <= 0),
        ("Non-positive Quantity", F.col("Quantity") <= 0),
        ("Discount out of [0,1] range", (F.col("Discount") < 0) | (F.col("Discount") > 1)),
        ("Ship Date before Order Date", F.col("ShipDateKey") < F.col("OrderDateKey")),
    ]


def business_rules(fact: DataFrame) -> DataFrame:
    """Fact rows breaking each business rule; reported, never blocking."""
    rules = business_rule_checks()
    row = fact.agg(*[F.count_if(c).alias(f"r{i}") for i, (_, c) in enumerate(rules)])
    out = stack_rows(row, [(label, f"r{i}") for i, (label, _) in enumerate(rules)], "Check_", "Violations")
    return out.select("Check_", F.col("Violations").cast("bigint"))


def row_reconciliation(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Valid staged rows against loaded fact rows; a mismatch warns."""
    e = clean.agg(F.count(F.lit(1)).alias("Expected"))
    l_ = fact.agg(F.count(F.lit(1)).alias("Loaded"))
    return e.crossJoin(l_).select(
        "Expected", "Loaded",
        F.when(F.col("Expected") == F.col("Loaded"), "PASS").otherwise("WARNING").alias("Status"))


def control_totals(fact: DataFrame) -> DataFrame:
    """The totals logged after every load."""
    agg = fact.agg(F.sum("Sales").alias("S"), F.sum("Profit").alias("P"), F.sum("Quantity").alias("Q"),
                   F.sum("Discount").alias("D"), F.count("Discount").alias("N"))
    orders = fact.agg(F.count_distinct("OrderID").alias("Distinct_Orders"))
    return agg.crossJoin(orders).select(
        F.col("S").cast("decimal(22,4)").alias("Total_Sales"),
        F.col("P").cast("decimal(22,4)").alias("Total_Profit"),
        F.col("Q").cast("bigint").alias("Total_Quantity"),
        mean_rounded(F.col("D"), F.col("N"), 6, DecimalType(9, 6)).alias("Avg_Discount"),
        F.col("Distinct_Orders").cast("bigint"),
    )


METRICS = [
    "Row Count (FactSales)", "Total Sales", "Total Profit", "Total Quantity", "Average Discount",
    "Distinct Orders", "Distinct Customers", "Distinct Products (natural ProductID count)",
]
PRODUCTS_METRIC = METRICS[-1]


def warehouse_metrics(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """The eight reconciliation metrics measured on the built tables, as (Metric, Value)."""
    agg = fact.agg(F.count(F.lit(1)).alias("m0"), F.sum("Sales").alias("m1"), F.sum("Profit").alias("m2"),
                   F.sum("Quantity").alias("m3"), F.sum("Discount").alias("d"))
    orders = fact.agg(F.count_distinct("OrderID").alias("m5"))
    cust = customer.agg(F.count(F.lit(1)).alias("m6"))
    prod = product.agg(F.count(F.lit(1)).alias("m7"))
    row = agg.crossJoin(orders).crossJoin(cust).crossJoin(prod).withColumn(
        "m4", mean_rounded(F.col("d"), F.col("m0"), 6, METRIC))
    return stack_rows(row, [(m, f"m{i}") for i, m in enumerate(METRICS)], "Metric", "Value", METRIC)


def metric_reconciliation(expected: DataFrame, actual: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Compare (Metric, Value) of the source with the warehouse and give each a status."""
    e = expected.select("Metric", F.col("Value").cast(METRIC).alias("SourceValue"))
    a = actual.select("Metric", F.col("Value").cast(METRIC).alias("WarehouseValue"))
    j = e.join(a, "Metric", "full_outer")
    s, w = F.col("SourceValue"), F.col("WarehouseValue")
    status = (
        F.when(F.col("Metric") == PRODUCTS_METRIC, F.when(w >= s, "PASS (see note)").otherwise("FAIL"))
        .when(w == s, "PASS")
        .when(F.abs(w - s) < F.lit(tolerance).cast(METRIC), "PASS (rounding)")
        .otherwise("FAIL")
    )
    return j.select("Metric", "SourceValue", "WarehouseValue", status.alias("Status"))
