"""Publishing a load: the full refresh as one atomic version, and the fact's storage layout.

A warehouse root holds `versions/<id>/<Table>` folders and a `manifest` table. A version is
complete once its six tables are written; it becomes current only when a manifest row naming
it is appended, which is one small file written in one job commit. Readers resolve the
manifest once and read that version's tables, so they never see a mix of versions, and a
failed or blocked load leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesmart.operators import audit, cleanse
from salesmart.operators.keys import Ranked, range_partitions
from salesmart.operators.model import Dimension
from salesmart.plans.catalog import show_version, staging_table
from salesmart.plans.warehouse import Warehouse, build_from_staging, lay_out_fact
from salesmart.schemas import (
    CURRENT_STAGING,
    CUSTOMER_ATTRS,
    LOCATION_ATTRS,
    PRODUCT_ATTRS,
    SHIP_MODE_ATTRS,
    TABLE_ORDER,
    WAREHOUSE_SCHEMAS,
)
from salesmart.sources.deliveries import current_staging

log = logging.getLogger(__name__)

MANIFEST = "manifest"


def _manifest_path(root: str) -> str:
    return os.path.join(root, MANIFEST)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The id of the current published version, or None before the first publish."""
    try:
        m = spark.read.parquet(_manifest_path(root))
    except AnalysisException:
        return None
    row = m.agg(F.max_by("version", F.struct("published_at", "version")).alias("v")).first()
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of the current version."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return {t: spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(os.path.join(root, "versions", v, t))
            for t in TABLE_ORDER}


def publish_version(wh: Warehouse, root: str) -> str:
    """Write the six tables as a new version and make it current by appending a manifest row."""
    fact = lay_out_fact(wh.fact_table(), range_partitions(wh.fact.sparkSession, wh.sales_keys.rows))
    return publish_tables(wh.tables() | {"FactSales": fact}, root)


def publish_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write tables with the published schemas as a new version and make it current."""
    spark = tables["FactSales"].sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    for name, table in tables.items():
        writer = table.write.mode("errorifexists")
        if name == "FactSales":
            writer = writer.partitionBy("OrderYear")
        writer.parquet(os.path.join(root, "versions", version, name))
    stamp = spark.range(1).select(F.lit(version).alias("version"),
                                  F.current_timestamp().alias("published_at"))
    stamp.coalesce(1).write.mode("append").parquet(_manifest_path(root))
    return version


def published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The current version as a Warehouse, for reports over published tables."""
    t = read_published(spark, root)
    dims = []
    for name, key, attrs in [("DimCustomer", "CustomerKey", CUSTOMER_ATTRS), ("DimProduct", "ProductKey", PRODUCT_ATTRS),
                             ("DimLocation", "LocationKey", LOCATION_ATTRS), ("DimShipMode", "ShipModeKey", SHIP_MODE_ATTRS)]:
        dims.append(Dimension(name, key, attrs, t[name], t[name].count()))
    empty = spark.createDataFrame([], CURRENT_STAGING)
    fact = t["FactSales"]
    keys = Ranked(fact.select(F.col("SourceRowID").alias("RowID"), F.col("SalesKey").alias("_pos")), [], 0)
    return Warehouse(empty, empty, keys, *dims, t["DimDate"], fact)


def register_catalog(spark: SparkSession, root: str) -> None:
    """Show the current version under the tables' catalog names."""
    show_version(spark, root, current_version(spark, root))


def _violations(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.sum("Violations"), F.lit(0))).first()[0])


def full_refresh_load(order_lines: DataFrame, root: str) -> DataFrame:
    """Load the newest version of every delivered row; see `load_staging`.

    Returns (TableName, Rows, Published) for the six tables.
    """
    return load_staging(current_staging(order_lines), root).select("TableName", "Rows", "Published")


def load_staging(rows: DataFrame, root: str, append: bool = False) -> DataFrame:
    """Build the warehouse from staging rows and publish it as one version if the audits find no violation.

    The rows replace what the table stg.staging holds, or with `append` are added to it. Every valid row
    becomes a fact row. A RowID that is staged twice therefore blocks the publish, and the previous version
    stays current. Rejected rows are written to the root's quarantine folder with their reasons. Without
    any rows the load stops with an error before it writes a warehouse table.

    Returns (TableName, Rows, Violations, Published) for the six tables.
    """
    return load_staged(rows.sparkSession, stage(rows, root), root, append)


def stage(rows: DataFrame, root: str) -> str:
    """Write staging rows to a new folder under `root`, and return its path."""
    path = os.path.join(root, "staging", uuid.uuid4().hex[:12])
    rows.write.mode("errorifexists").parquet(path)
    return path


def staged_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_STAGING).parquet(path)


def load_staged(spark: SparkSession, staged_path: str, root: str, append: bool = False) -> DataFrame:
    """`load_staging` for rows that `stage` has written."""
    staging = staged_rows(spark, staged_path)
    gate = cleanse.staging_gate(staging).first()
    log.info("staged %d rows, %d unparseable (%s)", gate["TotalStaged"], gate["BadRows"], gate["Status"])
    rejected = cleanse.rejected_rows(staging)
    quarantine_path = os.path.join(root, "quarantine", os.path.basename(staged_path))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    log.info("rejected rows and their reasons are in %s", quarantine_path)
    if append and spark.catalog.tableExists("stg.staging"):
        staging.write.insertInto("stg.staging")
    else:
        staging_table(spark, staged_path)
    wh = build_from_staging(staging)
    cleanse.log_rule_warnings(wh.clean)
    tables = wh.tables()
    # A few rows per table. Each run of these checks shuffles the fact's keys.
    checks = audit.constraint_checks(tables).collect()
    orphans = audit.orphan_keys(wh.fact, {d.key: d.table for d in wh.dimensions}, wh.calendar)
    bad_constraints, bad_orphans = sum(r["Violations"] for r in checks), _violations(orphans)
    published = bad_constraints == 0 and bad_orphans == 0
    reconciliation = audit.row_reconciliation(wh.clean, wh.fact).first()
    if reconciliation["Status"] != "PASS":
        log.warning("%d valid rows gave %d fact rows", reconciliation["Expected"], reconciliation["Loaded"])
    totals = audit.control_totals(wh.fact).first()
    log.info("control totals: sales %s, profit %s, quantity %s, mean discount %s, orders %s",
             totals["Total_Sales"], totals["Total_Profit"], totals["Total_Quantity"], totals["Avg_Discount"],
             totals["Distinct_Orders"])
    if published:
        version = publish_version(wh, root)
        register_catalog(spark, root)
        log.info("published version %s", version)
    else:
        failing = [r for r in checks if r["Violations"] > 0]
        log.warning("publish blocked: %d constraint and %d orphan violations: %s", bad_constraints, bad_orphans,
                    ", ".join(f"{r['TableName']} {r['ConstraintName']}={r['Violations']}" for r in failing))
        offenders_path = os.path.join(root, "offenders", os.path.basename(staged_path))
        audit.constraint_offenders(tables).write.mode("errorifexists").parquet(offenders_path)
        log.warning("%d offending keys are in %s", spark.read.parquet(offenders_path).count(), offenders_path)
    violations = {name: sum(r["Violations"] for r in checks if r["TableName"] == name) for name in TABLE_ORDER}
    violations["FactSales"] += bad_orphans
    found = []
    sizes = {"DimCustomer": wh.customer.members, "DimProduct": wh.product.members,
             "DimLocation": wh.location.members, "DimShipMode": wh.ship_mode.members,
             "DimDate": tables["DimDate"].count(), "FactSales": tables["FactSales"].count()}
    for name in TABLE_ORDER:
        log.info("%s: %d rows", name, sizes[name])
        found.append((name, sizes[name], violations[name], published))
    return spark.createDataFrame(found, "TableName string, Rows bigint, Violations bigint, Published boolean")


def fact_layout(wh: Warehouse, path: str, table_name: str | None = None) -> DataFrame:
    """Store the fact partitioned by OrderYear and sorted by OrderDateKey, with statistics.

    Returns one row per OrderYear with its rows and order-date key range, read back from the
    written table.
    """
    spark = wh.fact.sparkSession
    laid = lay_out_fact(wh.fact_table(), range_partitions(spark, wh.sales_keys.rows))
    laid.write.mode("errorifexists").partitionBy("OrderYear").parquet(path)
    name = table_name or f"fact_sales_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE `{name}` COMPUTE STATISTICS FOR ALL COLUMNS")
    back = spark.table(name)
    return back.groupBy("OrderYear").agg(
        F.count(F.lit(1)).cast("bigint").alias("Rows"),
        F.min("OrderDateKey").cast("int").alias("MinOrderDateKey"),
        F.max("OrderDateKey").cast("int").alias("MaxOrderDateKey"),
    ).select(F.col("OrderYear").cast("int"), "Rows", "MinOrderDateKey", "MaxOrderDateKey").orderBy("OrderYear")
