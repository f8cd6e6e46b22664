"""Profiles of the landed deliveries, current staging and the valid rows.

Frequencies unpivot the columns into (Column, Value) rows and aggregate once. Columns with any
number of values are counted one by one, so that a task holds the values of one column only. Exact quantiles are found by ranking
the values with the distributed numbering of `keys`, never by gathering a column in one task.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import mean_rounded, pct, round_div
from salesmart.functions.shape import stack_rows
from salesmart.operators.keys import rank_rows
from salesmart.operators.audit import METRICS
from salesmart.schemas import METRIC, PCT

MEASURES = ["Sales", "Quantity", "Discount", "Profit"]
FREQUENCY_COLUMNS = ["ShipMode", "Segment", "Country", "Region", "State", "Category", "SubCategory"]
QUARTILES = [0.25, 0.5, 0.75]


def profile_structure(df: DataFrame) -> DataFrame:
    """Rows, columns, fully repeated rows, repeated RowIDs and missing cells."""
    cols = df.columns
    base = df.agg(
        F.count(F.lit(1)).alias("Rows"),
        sum(F.count_if(F.col(c).isNull()) for c in cols).alias("MissingCells"),
    )
    # Whole rows are compared by a digest of their cells, which is all that is shuffled.
    cells = F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
    distinct_rows = df.select(F.unhex(F.md5(cells)).alias("row")).distinct().agg(F.count(F.lit(1)).alias("dr"))
    distinct_ids = df.select("RowID").distinct().agg(F.count(F.lit(1)).alias("di"))
    return base.crossJoin(distinct_rows).crossJoin(distinct_ids).select(
        F.col("Rows").cast("bigint"),
        F.lit(len(cols)).cast("int").alias("Columns"),
        (F.col("Rows") - F.col("dr")).cast("bigint").alias("DuplicateRows"),
        (F.col("Rows") - F.col("di")).cast("bigint").alias("DuplicateIds"),
        F.col("MissingCells").cast("bigint"),
    )


def _cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """(Column, Value) rows, values as text, one per cell of the given columns."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as (Column, Value)")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, null cells and distinct non-null values."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counted = [df.groupBy(F.col(c).cast("string").alias("Value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(c).alias("Column"), F.sum(F.when(F.col("Value").isNull(), F.col("n"))).alias("Nulls"), F.count("Value").alias("Distinct"))
        for c in df.columns]
    per_col = reduce(DataFrame.unionAll, counted)
    type_rows = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(df.columns)], "Column string, Type string, ord int")
    return F.broadcast(type_rows).join(per_col, "Column", "left").select(
        "Column", "Type", F.coalesce("Nulls", F.lit(0)).cast("bigint").alias("Nulls"),
        F.coalesce("Distinct", F.lit(0)).cast("bigint").alias("Distinct"), "ord").orderBy("ord").drop("ord")


def profile_keys(staging: DataFrame) -> DataFrame:
    """Distinct values, duplicates and rows per key for the candidate keys of staging."""
    rows = staging.agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for label, cols in [("RowID", ["RowID"]), ("OrderID", ["OrderID"]), ("OrderID, ProductID", ["OrderID", "ProductID"])]:
        d = staging.select(*cols).distinct().agg(F.count(F.lit(1)).alias("d"))
        parts.append(d.select(F.lit(label).alias("Key"), "d"))
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return keys.crossJoin(rows).select(
        "Key", F.col("d").cast("bigint").alias("Distinct"),
        (F.col("rows") - F.col("d")).cast("bigint").alias("Duplicates"),
        round_div(F.col("rows"), F.col("d"), 2, PCT).alias("RowsPerKey"),
    )


DEPENDENCIES = [("CustomerID -> CustomerName", "CustomerID", "CustomerName"),
                ("ProductID -> ProductName", "ProductID", "ProductName")]


def profile_dependencies(staging: DataFrame) -> DataFrame:
    """Identifiers carrying more than one distinct description."""
    out = None
    for label, lhs, rhs in DEPENDENCIES:
        pairs = staging.select(lhs, rhs).filter(F.col(lhs).isNotNull() & F.col(rhs).isNotNull()).distinct()
        multi = pairs.groupBy(lhs).agg(F.count(F.lit(1)).alias("Variants")).filter(F.col("Variants") > 1)
        part = multi.select(F.lit(label).alias("Dependency"), F.col(lhs).alias("Key"), F.col("Variants").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("Dependency", "Key")


def profile_dates(clean: DataFrame) -> DataFrame:
    """Date ranges, combined span, early shipments and shipping days of the valid rows."""
    diff = F.datediff(F.col("ShipDate"), F.col("OrderDate"))
    agg = clean.agg(
        F.min("OrderDate").alias("MinOrderDate"), F.max("OrderDate").alias("MaxOrderDate"),
        F.min("ShipDate").alias("MinShipDate"), F.max("ShipDate").alias("MaxShipDate"),
        F.count_if(F.col("ShipDate") < F.col("OrderDate")).cast("bigint").alias("ShipBeforeOrder"),
        F.sum(diff).alias("days"), F.count(F.lit(1)).alias("n"),
        F.min(diff).cast("int").alias("MinShipDays"), F.max(diff).cast("int").alias("MaxShipDays"),
    )
    lo = F.least("MinOrderDate", "MinShipDate")
    hi = F.greatest("MaxOrderDate", "MaxShipDate")
    return agg.select(
        "MinOrderDate", "MaxOrderDate", "MinShipDate", "MaxShipDate",
        (F.datediff(hi, lo) + 1).cast("int").alias("SpanDays"),
        "ShipBeforeOrder",
        round_div(F.col("days"), F.col("n"), 2, PCT).alias("AvgShipDays"),
        "MinShipDays", "MaxShipDays",
    )


def profile_frequencies(staging: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Value counts and row shares of low-cardinality columns; null is a value of its own."""
    cols = cols or FREQUENCY_COLUMNS
    counts = _cells(staging, cols).groupBy("Column", "Value").agg(F.count(F.lit(1)).alias("Rows"))
    total = staging.agg(F.count(F.lit(1)).alias("_T"))
    return counts.crossJoin(F.broadcast(total)).select(
        "Column", "Value", F.col("Rows").cast("bigint"), pct(F.col("Rows"), F.col("_T")).alias("SharePct"),
    ).orderBy("Column", F.col("Rows").desc(), F.col("Value").asc_nulls_first())


def _moments(clean: DataFrame) -> DataFrame:
    """Exact min, max, mean and sample deviation of the measures, one row per field."""
    aggs = []
    for m in MEASURES:
        aggs += [F.min(m).cast("double").alias(f"{m}_min"), F.max(m).cast("double").alias(f"{m}_max"),
                 (F.sum(m).cast("double") / F.count(m)).alias(f"{m}_mean"),
                 F.stddev_samp(F.col(m).cast("double")).alias(f"{m}_sd")]
    row = clean.agg(*aggs)
    parts = []
    for m in MEASURES:
        parts.append(row.select(F.lit(m).alias("Field"), F.col(f"{m}_min").alias("Min"), F.col(f"{m}_max").alias("Max"),
                                F.col(f"{m}_mean").alias("Mean"), F.col(f"{m}_sd").alias("StdDev")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _values(clean: DataFrame) -> DataFrame:
    """(Field, Value) rows of the four measures, values exact as decimal(38,4)."""
    pairs = ", ".join(f"'{m}', cast(`{m}` as decimal(38,4))" for m in MEASURES)
    return clean.selectExpr(f"stack({len(MEASURES)}, {pairs}) as (Field, Value)")


def exact_quartiles(clean: DataFrame) -> DataFrame:
    """Linear-interpolation quartiles at position q * (n - 1), found by running counts.

    Rows are first counted per value, so a value that most rows have is one row of what is ranked.
    """
    spark = clean.sparkSession
    counted = _values(clean).where("Value is not null").groupBy("Field", "Value").agg(F.count("*").alias("n"))
    ranked = rank_rows(counted, ["Field", "Value"], "measure_values").table.withColumn("part", F.shiftright("_pos", 33))
    # Rows per range and field: what comes before each range. One number each reaches the driver.
    sums = ranked.groupBy("Field", "part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before, totals = [], dict.fromkeys(MEASURES, 0)
    for r in sums:
        before.append((r["Field"], r["part"], totals[r["Field"]]))
        totals[r["Field"]] += r["n"]
    starts = spark.createDataFrame(before, "Field string, part bigint, before bigint")
    wanted = [(m, q, int(q * (totals[m] - 1)), q * (totals[m] - 1) % 1) for m in MEASURES for q in QUARTILES if totals[m]]
    places = spark.createDataFrame(wanted, "Field string, q double, place bigint, share double")
    here = Window.partitionBy("Field", "part").orderBy("_pos")
    ends = ranked.join(starts, ["Field", "part"]).withColumn("end", F.col("before") + F.sum("n").over(here))
    at = lambda place: F.max(F.when((place >= F.col("end") - F.col("n")) & (place < F.col("end")), F.col("Value")))
    low, high = at(F.col("place")), at(F.col("place") + (F.col("share") > 0).cast("int"))
    found = ends.join(F.broadcast(places), "Field").groupBy("Field", "q", "share").agg(low.alias("low"), high.alias("high")).collect()
    values = {(r["Field"], r["q"]): float(r["low"] + (r["high"] - r["low"]) * Decimal(repr(r["share"]))) for r in found}
    data = [(m, *(values.get((m, q)) for q in QUARTILES)) for m in MEASURES]
    return spark.createDataFrame(data, "Field string, P25 double, Median double, P75 double")


def _assemble(moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    order = {m: i for i, m in enumerate(MEASURES)}
    j = moments.join(F.broadcast(quartiles), "Field", "left")
    ord_col = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])[F.col("Field")]
    return j.select("Field", "Min", "P25", "Median", "P75", "Max", "Mean", "StdDev").orderBy(ord_col)


def profile_numeric(clean: DataFrame) -> DataFrame:
    """Minimum, exact quartiles, maximum, mean and sample deviation of the four measures."""
    return _assemble(_moments(clean), exact_quartiles(clean))


def profile_numeric_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As profile_numeric, with quartiles of rank error at most n / accuracy (a sketch)."""
    aggs = [F.percentile_approx(F.col(m).cast("double"), QUARTILES, accuracy).alias(m) for m in MEASURES]
    row = clean.agg(*aggs)
    parts = [row.select(F.lit(m).alias("Field"), F.col(m)[0].alias("P25"), F.col(m)[1].alias("Median"),
                        F.col(m)[2].alias("P75")) for m in MEASURES]
    q = parts[0]
    for p in parts[1:]:
        q = q.unionByName(p)
    return _assemble(_moments(clean), q)


def profile_baseline(clean: DataFrame) -> DataFrame:
    """The eight control metrics recomputed from the valid source rows, as (Metric, Value)."""
    agg = clean.agg(F.count(F.lit(1)).alias("m0"), F.sum("Sales").alias("m1"), F.sum("Profit").alias("m2"),
                    F.sum("Quantity").alias("m3"), F.sum("Discount").alias("d"))
    distinct = [clean.agg(F.count_distinct(c).alias(f"m{i}")) for i, c in
                [(5, "OrderID"), (6, "CustomerID"), (7, "ProductID")]]
    row = agg
    for d in distinct:
        row = row.crossJoin(d)
    row = row.withColumn("m4", mean_rounded(F.col("d"), F.col("m0"), 6, METRIC))
    return stack_rows(row, [(m, f"m{i}") for i, m in enumerate(METRICS)], "Metric", "Value", METRIC)
