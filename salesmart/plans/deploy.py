"""Create the warehouse anew: empty tables under their catalog names, with every report working on them."""

from __future__ import annotations

import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import advanced, insights, patterns, reports, view
from salesmart.plans.catalog import create_objects, show_version, staging_table
from salesmart.plans.publish import publish_tables, published_warehouse
from salesmart.plans.quarantine import quarantine_load
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import CURRENT_STAGING, TABLE_ORDER, WAREHOUSE_SCHEMAS

log = logging.getLogger(__name__)

REPORTS = (
    reports.total_sales, reports.total_profit, reports.total_quantity, reports.average_discount, reports.headline_kpis,
    reports.sales_by_year, reports.monthly_trend, reports.sales_by_quarter, reports.yoy_growth, reports.avg_order_value,
    reports.top_products_by_sales, reports.top_products_by_profit, reports.loss_making_products, reports.category_performance,
    reports.subcategory_profit, reports.top_customers_by_sales, reports.top_customers_by_profit, reports.segment_performance,
    reports.state_performance, reports.top_cities, reports.ship_mode_performance, reports.shipping_duration,
    advanced.high_value_customers, advanced.product_profit_ranking, advanced.products_above_avg_sales,
    advanced.customers_above_avg_sales, advanced.products_below_avg_profit, advanced.discount_bands, advanced.category_profit_mix,
    view.sales_performance, view.recent_performance, view.category_for_year, view.top_n_products, view.category_year_sales,
    insights.kpi_dashboard, insights.sales_share, insights.customer_concentration, insights.period_growth, insights.seasonality,
    insights.loss_exposure, insights.approx_kpi_counts,
    patterns.bought_together, patterns.discount_effect, patterns.customer_retention,
)
# These must refuse a year or a customer that the warehouse doesn't know.
GUARDED = (view.year_summary, view.customer_summary)


def deploy(spark: SparkSession, root: str) -> None:
    """Publish an empty warehouse under `root` and the catalog names, whatever they showed before.

    Deploying again gives the same empty warehouse. Files of earlier versions stay where they are. Every report is run
    once, so that one that fails without data stops the deployment.
    """
    create_objects(spark, root)
    staging = os.path.join(root, "staging", uuid.uuid4().hex[:12])
    spark.createDataFrame([], CURRENT_STAGING).write.parquet(staging)
    staging_table(spark, staging)
    version = publish_tables({table: spark.createDataFrame([], WAREHOUSE_SCHEMAS[table]) for table in TABLE_ORDER}, root)
    show_version(spark, root, version)
    run_reports(published_warehouse(spark, root))
    log.info("deployed an empty warehouse as version %s", version)


def run_reports(wh: Warehouse) -> None:
    """Run every report on an empty warehouse."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        for _ in pool.map(lambda report: report(wh).write.format("noop").mode("overwrite").save(), REPORTS):
            pass
    for report in GUARDED:
        try:
            report(wh)
        except view.UnknownMemberError:
            continue
        raise RuntimeError(f"{report.__name__} answers for a member that an empty warehouse can't have")
    wh.fact.sparkSession.table("dw.sales_performance").write.format("noop").mode("overwrite").save()


def warehouse_bootstrap(order_lines: DataFrame, root: str) -> DataFrame:
    """Deploy the warehouse, then load the deliveries as `quarantine_load` does.

    Returns TableName, DeployedRows and LoadedRows for the six tables, read by their catalog names.
    """
    spark = order_lines.sparkSession
    deploy(spark, root)
    deployed = table_rows(spark)
    quarantine_load(order_lines, root)
    loaded = table_rows(spark)
    return spark.createDataFrame([(table, deployed[table], loaded[table]) for table in TABLE_ORDER],
                                 "TableName string, DeployedRows bigint, LoadedRows bigint")


def table_rows(spark: SparkSession) -> dict[str, int]:
    """The rows of the six tables, all of one version."""
    counts = None
    for table in TABLE_ORDER:
        one = spark.table(f"dw.{table}").agg(F.lit(table).alias("TableName"), F.count(F.lit(1)).alias("n"))
        counts = one if counts is None else counts.union(one)
    return {row["TableName"]: row["n"] for row in counts.collect()}
