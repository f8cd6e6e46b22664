"""The published warehouse under its catalog names, for SQL users.

Every published version is a partition of six stored tables in `dw_versions`. The names in `dw` are lasting views
that show one version, the one that the view `dw.current_version` names. Replacing that view is the only step
that readers see, so all six tables change together: Spark looks the view up once per query, and a query that
joins several tables gets all of them from the same version. It also reads that version's files only.

The reporting view and the parameterized reports are stored next to the tables. Spark finds table functions in
the current database only, so start with `USE dw`:

    SELECT * FROM dw.sales_performance WHERE SalesYear = 2016;
    SELECT * FROM year_summary(2016);
    SELECT * FROM top_n_products(10, 'Devices');
    SELECT * FROM customer_summary('KA-00001');
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

from salesmart.schemas import CURRENT_STAGING, FACT_COLUMNS, TABLE_ORDER, WAREHOUSE_SCHEMAS

log = logging.getLogger(__name__)

# Versions that stay in the catalog, so that queries planned before a publish can end. Files are never deleted.
KEPT_VERSIONS = 2

# Half-up rounding of exact quotients, as in `salesmart.functions.measures`.
_RATIOS = """
CREATE OR REPLACE FUNCTION dw.percent(part DECIMAL(38, 8), whole DECIMAL(38, 8)) RETURNS DECIMAL(18, 2)
RETURN CASE WHEN whole <> 0 THEN round(CAST((part * 100000) div whole AS DECIMAL(38, 0)) * 0.001BD, 2) END;

CREATE OR REPLACE FUNCTION dw.mean(total DECIMAL(38, 8), whole DECIMAL(38, 8)) RETURNS DECIMAL(18, 6)
RETURN CASE WHEN whole <> 0 THEN round(CAST((total * 10000000) div whole AS DECIMAL(38, 0)) * 0.0000001BD, 6) END
"""

_PERFORMANCE = """
WITH keyed AS (
    SELECT OrderYear, OrderDateKey div 100 % 100 AS SalesMonth, ProductKey, OrderID,
           sum(Quantity) AS Q, sum(Sales) AS S, sum(Discount * Sales) AS DS, sum(Profit) AS P
    FROM dw.fact_by_year GROUP BY ALL),
grouped AS (
    SELECT OrderYear, SalesMonth, Category, SubCategory, count(DISTINCT OrderID) AS Orders,
           sum(Q) AS Q, sum(S) AS S, sum(DS) AS DS, sum(P) AS P
    FROM keyed JOIN dw.DimProduct USING (ProductKey) GROUP BY OrderYear, SalesMonth, Category, SubCategory)
SELECT CAST(OrderYear AS SMALLINT) AS SalesYear, CAST(SalesMonth AS TINYINT) AS SalesMonth,
       date_format(make_date(2000, CAST(SalesMonth AS INT), 1), 'MMMM') AS SalesMonthName,
       CAST((SalesMonth + 2) div 3 AS TINYINT) AS SalesQuarter, Category, SubCategory, Orders, Q AS TotalQuantity,
       CAST(S AS DECIMAL(22, 4)) AS TotalSales, dw.mean(DS, S) AS WeightedAvgDiscount,
       CAST(P AS DECIMAL(22, 4)) AS TotalProfit, dw.percent(P, S) AS ProfitMarginPct
FROM grouped
"""

_REPORTS = """
CREATE OR REPLACE FUNCTION dw.year_summary(report_year INT)
RETURNS TABLE (ReportYear INT, Total_Sales DECIMAL(22, 4), Total_Profit DECIMAL(22, 4), Total_Quantity BIGINT,
               Order_Count BIGINT, Profit_Margin_Pct DECIMAL(18, 2))
RETURN
WITH known AS (SELECT count(*) AS Days FROM dw.DimDate WHERE YearNumber = report_year),
sums AS (
    SELECT sum(Sales) AS S, sum(Profit) AS P, sum(Quantity) AS Q, count(DISTINCT OrderID) AS Orders
    FROM dw.fact_by_year WHERE OrderYear = report_year)
SELECT CASE WHEN Days > 0 THEN report_year ELSE CAST(raise_error('this year is not in the calendar') AS INT) END,
       CAST(S AS DECIMAL(22, 4)), CAST(P AS DECIMAL(22, 4)), Q, Orders, dw.percent(P, S)
FROM known CROSS JOIN sums;

CREATE OR REPLACE FUNCTION dw.top_n_products(top_n INT DEFAULT 10, in_category STRING DEFAULT NULL)
RETURNS TABLE (ProductName STRING, Category STRING, SubCategory STRING, Total_Sales DECIMAL(22, 4), Total_Profit DECIMAL(22, 4))
RETURN
WITH keyed AS (SELECT ProductKey, sum(Sales) AS S, sum(Profit) AS P FROM dw.FactSales GROUP BY ProductKey),
grouped AS (
    SELECT ProductName, Category, SubCategory, CAST(sum(S) AS DECIMAL(22, 4)) AS S, CAST(sum(P) AS DECIMAL(22, 4)) AS P
    FROM keyed JOIN dw.DimProduct USING (ProductKey)
    WHERE in_category IS NULL OR Category = in_category
    GROUP BY ProductName, Category, SubCategory),
placed AS (SELECT *, row_number() OVER (ORDER BY P DESC, ProductName, Category, SubCategory) AS Place FROM grouped)
SELECT ProductName, Category, SubCategory, S, P FROM placed
WHERE Place <= CASE WHEN top_n > 0 THEN top_n ELSE CAST(raise_error('top_n must be positive') AS INT) END;

CREATE OR REPLACE FUNCTION dw.customer_summary(customer STRING)
RETURNS TABLE (CustomerName STRING, Segment STRING, Total_Orders BIGINT, Total_Quantity BIGINT,
               Total_Sales DECIMAL(22, 4), Total_Profit DECIMAL(22, 4))
RETURN
WITH members AS (SELECT CustomerKey, CustomerName, Segment FROM dw.DimCustomer WHERE CustomerID = customer),
known AS (SELECT count(*) AS Members FROM members),
sums AS (
    SELECT CustomerName, Segment, count(DISTINCT OrderID) AS Orders, sum(Quantity) AS Q, sum(Sales) AS S, sum(Profit) AS P
    FROM dw.FactSales JOIN members USING (CustomerKey) GROUP BY CustomerName, Segment)
SELECT CustomerName, Segment, Orders, Q, CAST(S AS DECIMAL(22, 4)), CAST(P AS DECIMAL(22, 4))
FROM known LEFT JOIN sums ON true
WHERE CASE WHEN Members > 0 THEN Orders IS NOT NULL ELSE CAST(raise_error('this customer is not in the customer dimension') AS BOOLEAN) END
"""


def show_version(spark: SparkSession, root: str, version: str) -> None:
    """Let all names in `dw` show the `version` published under `root`."""
    if not spark.catalog.tableExists("dw.current_version"):
        create_objects(spark, root)
    base = os.path.join(root, "versions", version)
    for table in TABLE_ORDER:
        parts = [("", "")]
        if table == "FactSales":
            # One folder per order year; the time span bounds their number.
            fact = spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(os.path.join(base, table))
            parts = [(f", OrderYear={y}", f"OrderYear={y}") for y, in fact.select("OrderYear").distinct().collect()]
        added = " ".join(f"PARTITION (Version='{version}'{key}) LOCATION {quoted(os.path.join(base, table, folder))}" for key, folder in parts)
        if added:
            spark.sql(f"ALTER TABLE dw_versions.{table} ADD IF NOT EXISTS {added}")
    switch(spark, version)
    forget_old_versions(spark)


def switch(spark: SparkSession, version: str) -> None:
    """Make a version that the catalog has the one that readers get from now on."""
    define_view(spark, "dw.current_version", f"SELECT '{version}' AS Version")


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a lasting view, or change it in one step that readers can't fall into."""
    # CREATE OR REPLACE would drop the old view first.
    spark.sql(f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}")


def forget_old_versions(spark: SparkSession) -> None:
    """Take all but the newest versions out of the catalog; their files stay."""
    versions = sorted({part_of(row[0], "Version") for row in spark.sql("SHOW PARTITIONS dw_versions.DimDate").collect()})
    current = spark.table("dw.current_version").first()[0]
    old = {v for v in versions[:-KEPT_VERSIONS] if v != current}
    for table in TABLE_ORDER if old else []:
        gone = [row[0] for row in spark.sql(f"SHOW PARTITIONS dw_versions.{table}").collect() if part_of(row[0], "Version") in old]
        if gone:
            spark.sql(f"ALTER TABLE dw_versions.{table} DROP IF EXISTS " + ", ".join(
                "PARTITION (" + ", ".join(f"{k}='{v}'" for k, v in (p.split("=") for p in part.split("/"))) + ")" for part in gone))


def part_of(partition: str, key: str) -> str:
    return dict(p.split("=") for p in partition.split("/"))[key]


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_objects(spark: SparkSession, root: str) -> None:
    """Create the stored tables, the views over them and the reports. What else has their names is renamed."""
    for database in ("dw", "dw_versions", "stg"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in TABLE_ORDER:
        parts = "Version, OrderYear" if table == "FactSales" else "Version"
        columns = WAREHOUSE_SCHEMAS[table].replace(", OrderYear int", "")
        year = ", OrderYear int" if table == "FactSales" else ""
        # Versions bring their own locations; this one stays empty.
        location = quoted(os.path.join(root, "versions", "none", table))
        spark.sql(f"CREATE TABLE IF NOT EXISTS dw_versions.{table} ({columns}, Version string{year}) "
                  f"USING parquet PARTITIONED BY ({parts}) LOCATION {location}")
    if not spark.catalog.tableExists("dw.current_version"):
        switch(spark, "none")
    columns = {table: [column.split()[0] for column in WAREHOUSE_SCHEMAS[table].split(", ")] for table in TABLE_ORDER}
    shown = [(table, table, columns[table]) for table in TABLE_ORDER if table != "FactSales"]
    shown += [("FactSales", "FactSales", FACT_COLUMNS), ("fact_by_year", "FactSales", columns["FactSales"])]
    for name, table, names in shown:
        set_aside(spark, f"dw.{name}")
        define_view(spark, f"dw.{name}", f"SELECT {', '.join(names)} FROM dw_versions.{table} "
                                         "WHERE Version = (SELECT Version FROM dw.current_version)")
    for statement in _RATIOS.split(";"):
        spark.sql(statement)
    set_aside(spark, "dw.sales_performance")
    define_view(spark, "dw.sales_performance", _PERFORMANCE)
    for statement in _REPORTS.split(";"):
        spark.sql(statement)


def set_aside(spark: SparkSession, name: str) -> None:
    """Rename a table that has the name of a view, as dropping it could delete its files."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        kept = f"{name}_before_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {kept}")
        log.warning("table %s was in the way and is now %s", name, kept)


def staging_table(spark: SparkSession, location: str) -> None:
    """Let the catalog table stg.staging show the staging rows at `location`."""
    spark.sql("CREATE DATABASE IF NOT EXISTS stg")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURRENT_STAGING.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS stg.staging ({columns}) USING parquet LOCATION {quoted(location)}")
    spark.sql(f"ALTER TABLE stg.staging SET LOCATION {quoted(location)}")
    spark.catalog.refreshTable("stg.staging")
