"""Runnable jobs: one function per report or load step, each taking (spark, data_dir).

`data_dir` is a folder holding the delivered tables as Parquet (`order_lines.parquet`,
`csv_exports.parquet`, `sheet_cells.parquet`). Jobs over the warehouse share one build per
session and folder; see `salesmart.plans.warehouse.warehouse_for`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import audit, cleanse, profile
from salesmart.operators.keys import KEY
from salesmart.operators.model import date_bounds as _date_bounds
from salesmart.plans import advanced, deploy, incremental, insights, patterns, planning, publish, quarantine, reports, restatements, view
from salesmart.plans.warehouse import staging_for, warehouse_for
from salesmart.session import scratch_path
from salesmart.sources import csv_export, csv_lines, workbook, xlsx
from salesmart.sources.deliveries import read_order_lines, staging_of_files, table_path


def _wh(spark: SparkSession, data_dir: str):
    return warehouse_for(spark, data_dir)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staging, without building the tables behind it."""
    return staging_for(spark, data_dir)


# Staging and cleansing -------------------------------------------------------------

def current_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivered version of every source row (the staging extract)."""
    return _staging(spark, data_dir)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staging rows whose typed columns all parse, typed; the input of everything downstream."""
    return _wh(spark, data_dir).clean


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staging rows that fail type validation, with the failing columns."""
    return cleanse.rejected_rows(_staging(spark, data_dir))


def staging_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged and unparseable row counts with a PASS/WARNING status; empty staging is an error."""
    return cleanse.staging_gate(_staging(spark, data_dir))


def rule_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows breaking the quantity and discount rules (kept, only warned about)."""
    return cleanse.rule_warnings(_wh(spark, data_dir).clean)


# Star schema -----------------------------------------------------------------------

def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row's fact surrogate key: its position in RowID order, from 1, gap-free."""
    r = _wh(spark, data_dir).sales_keys
    return r.keyed().select(F.col("RowID").alias("SourceRowID"), F.col(KEY).alias("SalesKey"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension with reproducible keys."""
    return _wh(spark, data_dir).customer.table


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with reproducible keys."""
    return _wh(spark, data_dir).product.table


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension with reproducible keys."""
    return _wh(spark, data_dir).location.table


def dim_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ship-mode dimension, keyed in name order."""
    return _wh(spark, data_dir).ship_mode.table


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order or ship date of the valid rows."""
    return _date_bounds(_wh(spark, data_dir).clean)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free calendar over the date bounds."""
    return _wh(spark, data_dir).calendar


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: one row per valid line with member keys and date keys."""
    return _wh(spark, data_dir).fact_table()


# Audits ----------------------------------------------------------------------------

def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared constraint of the six tables (zeros included)."""
    return audit.constraint_checks(_wh(spark, data_dir).tables())


def constraint_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The natural keys behind unique-key violations, as listed when a publish is blocked."""
    return audit.constraint_offenders(_wh(spark, data_dir).tables())


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows against loaded fact rows, with a status."""
    wh = _wh(spark, data_dir)
    return audit.row_reconciliation(wh.clean, wh.fact)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals logged after a load: sales, profit, units, mean discount, orders."""
    return audit.control_totals(_wh(spark, data_dir).fact)


def metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight warehouse metrics against the same metrics of the source rows, with statuses."""
    wh = _wh(spark, data_dir)
    expected = profile.profile_baseline(wh.clean)
    actual = audit.warehouse_metrics(wh.fact, wh.customer.table, wh.product.table)
    return audit.metric_reconciliation(expected, actual)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose member or date keys find no member, per foreign key."""
    wh = _wh(spark, data_dir)
    dims = {d.key: d.table for d in wh.dimensions}
    return audit.orphan_keys(wh.fact, dims, wh.calendar)


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows breaking the four business rules (reported, never blocking)."""
    return audit.business_rules(_wh(spark, data_dir).fact)


# Profiles --------------------------------------------------------------------------

def profile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight control metrics recomputed from the valid source rows."""
    return profile.profile_baseline(_wh(spark, data_dir).clean)


def profile_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, repeated rows, repeated ids and missing cells of the deliveries."""
    return profile.profile_structure(read_order_lines(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null cells and distinct values of every delivered column."""
    return profile.profile_columns(read_order_lines(spark, data_dir))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate keys of current staging: distinct values, duplicates, rows per key."""
    return profile.profile_keys(_staging(spark, data_dir))


def profile_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers carrying more than one description."""
    return profile.profile_dependencies(_staging(spark, data_dir))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges, span, early shipments and shipping days of the valid rows."""
    return profile.profile_dates(_wh(spark, data_dir).clean)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts and row shares of the low-cardinality staging columns."""
    return profile.profile_frequencies(_staging(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, exact quartiles, max, mean and sample deviation of the four measures."""
    return profile.profile_numeric(_wh(spark, data_dir).clean)


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measure profile with sketched quartiles, for very large loads."""
    return profile.profile_numeric_approx(_wh(spark, data_dir).clean)


# Reports ---------------------------------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_wh(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


total_sales = _report(reports.total_sales)
total_profit = _report(reports.total_profit)
total_quantity = _report(reports.total_quantity)
average_discount = _report(reports.average_discount)
headline_kpis = _report(reports.headline_kpis)
sales_by_year = _report(reports.sales_by_year)
monthly_trend = _report(reports.monthly_trend)
sales_by_quarter = _report(reports.sales_by_quarter)
yoy_growth = _report(reports.yoy_growth)
avg_order_value = _report(reports.avg_order_value)
top_products_by_sales = _report(reports.top_products_by_sales)
top_products_by_profit = _report(reports.top_products_by_profit)
loss_making_products = _report(reports.loss_making_products)
category_performance = _report(reports.category_performance)
subcategory_profit = _report(reports.subcategory_profit)
top_customers_by_sales = _report(reports.top_customers_by_sales)
top_customers_by_profit = _report(reports.top_customers_by_profit)
segment_performance = _report(reports.segment_performance)
state_performance = _report(reports.state_performance)
top_cities = _report(reports.top_cities)
ship_mode_performance = _report(reports.ship_mode_performance)
shipping_duration = _report(reports.shipping_duration)

high_value_customers = _report(advanced.high_value_customers)
product_profit_ranking = _report(advanced.product_profit_ranking)
products_above_avg_sales = _report(advanced.products_above_avg_sales)
customers_above_avg_sales = _report(advanced.customers_above_avg_sales)
products_below_avg_profit = _report(advanced.products_below_avg_profit)
discount_bands = _report(advanced.discount_bands)
category_profit_mix = _report(advanced.category_profit_mix)

sales_performance = _report(view.sales_performance)
recent_performance = _report(view.recent_performance)
category_for_year = _report(view.category_for_year)
year_summary = _report(view.year_summary)
top_n_products = _report(view.top_n_products)
customer_summary = _report(view.customer_summary)
category_year_sales = _report(view.category_year_sales)

kpi_dashboard = _report(insights.kpi_dashboard)
sales_share = _report(insights.sales_share)
customer_concentration = _report(insights.customer_concentration)
period_growth = _report(insights.period_growth)
seasonality = _report(insights.seasonality)
loss_exposure = _report(insights.loss_exposure)
approx_kpi_counts = _report(insights.approx_kpi_counts)

bought_together = _report(patterns.bought_together)
discount_effect = _report(patterns.discount_effect)
customer_retention = _report(patterns.customer_retention)

growth_drivers = _report(planning.growth_drivers)
price_outliers = _report(planning.price_outliers)
sales_forecast = _report(planning.sales_forecast)
silent_customers = _report(planning.silent_customers)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals at every level of year, category, segment, state and ship mode, stored for dashboards."""
    return planning.sales_cube(_wh(spark, data_dir), scratch_path(spark, "sales_cube"))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's deliveries changed the sales and profit of every order month."""
    return restatements.sales_restatements(read_order_lines(spark, data_dir))


# Sources ---------------------------------------------------------------------------

def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def csv_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows parsed from exported CSV lines by column position."""
    return csv_lines.csv_staging_load(_table(spark, data_dir, "csv_exports"))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported CSV file: data lines staged and data lines that could not be read."""
    return csv_lines.csv_load_report(_table(spark, data_dir, "csv_exports"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: OK, MISSING or NO SHEET, with missing and extra headers."""
    return workbook.conform_columns(_table(spark, data_dir, "sheet_cells"))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows read from the order sheet of every conforming workbook."""
    return workbook.workbook_ingest(_table(spark, data_dir, "sheet_cells"))


def xlsx_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all sheets in delivered workbook files that can be read to their end."""
    return xlsx.whole_sheets(xlsx.decode_files(_table(spark, data_dir, "workbook_files")))


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivered workbook file loads, how many rows it gives, and what is wrong if it doesn't."""
    return workbook.load_workbooks(_table(spark, data_dir, "workbook_files"))[1]


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staging written as CSV and read back by the CSV loader."""
    staging = _staging(spark, data_dir)
    return csv_export.csv_roundtrip(staging, scratch_path(spark, "csv_export"))


# Publishing ------------------------------------------------------------------------

def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load, published as one version when the audits pass; rows per table."""
    return publish.full_refresh_load(read_order_lines(spark, data_dir), scratch_path(spark, "warehouse"))


def csv_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported CSV files loaded and published as one version if the audits pass; rows and violations per table."""
    lines = _table(spark, data_dir, "csv_exports")
    csv_lines.log_load_report(lines)
    return publish.load_staging(staging_of_files(csv_lines.csv_staging_load(lines)), scratch_path(spark, "warehouse"))


def workbook_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered workbook files loaded and published as one version if the audits pass; rows and violations per table."""
    rows, _ = workbook.load_workbooks(_table(spark, data_dir, "workbook_files"))
    return publish.load_staging(staging_of_files(rows), scratch_path(spark, "warehouse"), append=True)


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries published without the rows that break a constraint; every staged row with what bars it."""
    return quarantine.quarantine_load(read_order_lines(spark, data_dir), scratch_path(spark, "warehouse"))


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty warehouse deployed over what was there, then loaded; rows per table after each step."""
    return deploy.warehouse_bootstrap(read_order_lines(spark, data_dir), scratch_path(spark, "warehouse"))


def fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact stored by order year, sorted by order date, with statistics; rows per year."""
    return publish.fact_layout(_wh(spark, data_dir), scratch_path(spark, "fact_layout"))


# Incremental loads -----------------------------------------------------------------

def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries applied as upserts in batches; the valid current rows."""
    root = scratch_path(spark, "incremental")
    state = incremental.apply_deliveries(read_order_lines(spark, data_dir), root, batches=4)
    return incremental.incremental_result(spark, state)


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply part of the deliveries, stop, then resume to completion from the commit log."""
    root = scratch_path(spark, "restart")
    lines = read_order_lines(spark, data_dir)
    incremental.apply_deliveries(lines, root, batches=4, max_batches=2)
    state = incremental.apply_deliveries(lines, root, batches=4)
    return incremental.incremental_result(spark, state)
