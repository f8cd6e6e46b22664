"""Type validation of current staging: clean rows, rejected rows, the load gate and rule warnings."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import TYPED_COLUMNS, stripped
from salesmart.schemas import CLEAN_COLUMNS, TEXT_LIMITS
from salesmart.session import materialize

log = logging.getLogger(__name__)


class EmptyStagingError(RuntimeError):
    """Raised when there is nothing to load."""


def _typed(staging: DataFrame) -> DataFrame:
    """Staging with one typed twin `_t_<col>` per typed column (null when unparseable)."""
    return staging.withColumns({f"_t_{c}": parse(F.col(c)) for c, parse in TYPED_COLUMNS})


def _valid(df: DataFrame):
    cond = F.lit(True)
    for c, _ in TYPED_COLUMNS:
        cond = cond & F.col(f"_t_{c}").isNotNull()
    return cond


def _failed() -> Column:
    """The typed columns that don't parse, joined by commas; empty if all do."""
    return F.concat_ws(", ", *[F.when(F.col(f"_t_{c}").isNull(), F.lit(c)) for c, _ in TYPED_COLUMNS])


def clean_rows(staging: DataFrame, *more: str) -> DataFrame:
    """Rows whose seven typed columns all parse, typed; PostalCode trimmed; other text unchanged.

    `more` names further columns of `staging` to keep. Text columns that `staging` lacks are left out.
    """
    t = _typed(staging)
    typed = {c for c, _ in TYPED_COLUMNS}
    cols = []
    for c in (c for c in CLEAN_COLUMNS if c in typed or c in staging.columns):
        if c in typed:
            cols.append(F.col(f"_t_{c}").alias(c))
        elif c == "PostalCode":
            cols.append(stripped(c).alias(c))
        else:
            cols.append(F.col(c))
    return t.filter(_valid(t)).select(*cols, *more)


def rejected_rows(staging: DataFrame, *more: str) -> DataFrame:
    """Every row that fails type validation, with the failing columns in a fixed order, and the columns `more`."""
    t = _typed(staging)
    return t.filter(~_valid(t)).select("RowID", "OrderID", _failed().alias("Reasons"), *more)


def judged_rows(staging: DataFrame, *more: str) -> DataFrame:
    """Every row, parsed once: typed as in `clean_rows`, or with OrderID and the failing columns (Reasons) only.

    `more` names further columns of `staging` to keep. Reasons are null for valid rows.
    """
    t = _typed(staging).withColumn("_failed", _failed())
    typed = {c for c, _ in TYPED_COLUMNS}
    value = lambda c: F.col(f"_t_{c}") if c in typed else stripped(c) if c == "PostalCode" else F.col(c)
    valid = F.col("_failed") == ""
    return t.select(*[F.col(c) if c == "OrderID" else F.when(valid, value(c)).alias(c) for c in CLEAN_COLUMNS], *more,
                    F.when(~valid, F.col("_failed")).alias("Reasons"))


def barred_rows(staging: DataFrame) -> DataFrame:
    """`staging` with Reasons, what keeps each row out of a warehouse that must pass every constraint; empty if nothing does.

    Reasons are joined by commas in this order: TYPE (a typed column doesn't parse; nothing else is then looked at),
    NULL (a text is missing), LENGTH (a text is too long), CHECK (quantity, discount or sales out of range) and
    DUPLICATE (another valid row has the same RowID as a number, such as 7 and 007).
    """
    t = _typed(staging)
    texts = [c for c in CLEAN_COLUMNS if c not in {name for name, _ in TYPED_COLUMNS}]
    value = lambda c: stripped(c) if c == "PostalCode" else F.col(c)
    any_of = lambda conditions: reduce(lambda a, b: a | b, conditions)
    checks = [
        ("NULL", any_of([F.col(c).isNull() for c in texts])),
        ("LENGTH", any_of([F.coalesce(F.length(value(c)) > TEXT_LIMITS[c], F.lit(False)) for c in texts])),
        ("CHECK", (F.col("_t_Quantity") < 1) | ~F.col("_t_Discount").between(0, 1) | (F.col("_t_Sales") < 0)),
        ("DUPLICATE", F.coalesce(F.col("_same") > 1, F.lit(False))),
    ]
    # Written first: few numbers are repeated, and once Spark knows that, it doesn't shuffle all rows to find them.
    repeated = materialize(t.where(_valid(t)).groupBy("_t_RowID").agg(F.count(F.lit(1)).alias("_same")).where(F.col("_same") > 1), "repeated")
    reasons = F.when(_valid(t), F.concat_ws(",", *[F.when(cond, name) for name, cond in checks])).otherwise("TYPE")
    return t.join(repeated, "_t_RowID", "left").select(*staging.columns, reasons.alias("Reasons"))


def staging_gate(staging: DataFrame) -> DataFrame:
    """One row of staged and unparseable row counts with a status; empty staging is an error."""
    t = _typed(staging)
    row = t.agg(F.count(F.lit(1)).alias("TotalStaged"),
                F.count_if(~_valid(t)).alias("BadRows")).first()
    total, bad = int(row["TotalStaged"]), int(row["BadRows"])
    if total == 0:
        raise EmptyStagingError("staging is empty: nothing to load")
    status = "WARNING" if bad > 0 else "PASS"
    if bad:
        log.warning("%d of %d staged rows cannot be typed", bad, total)
    spark = staging.sparkSession
    return spark.createDataFrame([(total, bad, status)],
                                 "TotalStaged bigint, BadRows bigint, Status string")


def _rules() -> list[tuple[str, Column]]:
    """The quantity and discount rules checked before loading, as (name, breaking condition)."""
    return [
        ("Non-positive Quantity", F.col("Quantity") <= 0),
        ("Discount outside [0,1]", (F.col("Discount") < 0) | (F.col("Discount") > 1)),
    ]


def rule_warnings(clean: DataFrame) -> DataFrame:
    """Counts of valid rows breaking the quantity and discount rules; the rows are kept."""
    rules = _rules()
    counts = clean.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    out = counts.selectExpr(f"stack({len(rules)}, {stack}) as (Rule, Rows)")
    return out.select("Rule", F.col("Rows").cast("bigint"))


def log_rule_warnings(clean: DataFrame) -> list[tuple[str, int]]:
    """Log a warning for every rule with a non-zero count and return the counts."""
    rows = [(r["Rule"], int(r["Rows"])) for r in rule_warnings(clean).collect()]
    for rule, n in rows:
        if n:
            log.warning("%s: %d valid rows break the rule and are kept", rule, n)
    return rows
