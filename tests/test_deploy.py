"""Deploying the warehouse, what SQL users see, and loading dirty deliveries. All order lines are made up for these tests."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from salesmart.operators import audit
from salesmart.plans import catalog, publish, view
from salesmart.plans.deploy import deploy, table_rows, warehouse_bootstrap
from salesmart.plans.quarantine import quarantine_load
from salesmart.schemas import TABLE_ORDER
from salesmart.sources.deliveries import read_order_lines
from tests.helpers import order_line, order_lines_df, rows_of

EMPTY = {table: 0 for table in TABLE_ORDER}


@pytest.fixture(scope="module")
def dirty(spark):
    """One row for each reason, two that have several, and conflicting descriptions."""
    rows = [
        order_line("1"), order_line("2", "2015-03-09 06:00:00", CustomerName="Ann Example Jr", Country="Zedland"),
        order_line("3", "2015-03-09 06:00:00", CustomerName="Ann Example", Segment="Enterprise", PostalCode="00100 "),
        order_line("4", Sales="n/a", City=None), order_line("5", ShipMode=None), order_line("6", Category="x" * 31),
        order_line("7", Quantity="0"), order_line("8", "2015-03-10 06:00:00", Discount="1.5", Region="r" * 31, State=None, CustomerName="Late"),
        order_line("9"), order_line("009"), order_line(" 10", CustomerID="C-2", CustomerName="Ünal", City="Beta"), order_line("11", Sales="-1"),
        order_line("12", PostalCode="0123456789  "),
    ]
    return order_lines_df(spark, rows)


def test_quarantine_load(spark, scratch, dirty):
    found = {r["RowID"]: tuple(r)[1:] for r in quarantine_load(dirty, scratch).collect()}
    # Rows 2 and 3 are equally new, so the greater texts decide for customer C-1 and for the place; row 8 is newer, but barred.
    loaded = ("", "Ann Example Jr", "Household", "Zedland")
    out = lambda reasons: (reasons, None, None, None)
    assert found == {
        "1": loaded, "2": loaded, "3": loaded, "4": out("TYPE"), "5": out("NULL"), "6": out("LENGTH"), "7": out("CHECK"),
        "8": out("NULL,LENGTH,CHECK"), "9": out("DUPLICATE"), "009": out("DUPLICATE"), " 10": ("", "Ünal", "Household", "Testland"),
        "11": out("CHECK"), "12": ("", "Ann Example Jr", "Household", "Testland")}
    tables = publish.read_published(spark, scratch)
    assert audit.constraint_checks(tables | {"FactSales": tables["FactSales"].drop("OrderYear")}).where("Violations > 0").collect() == []
    assert table_rows(spark) == {"DimCustomer": 2, "DimProduct": 1, "DimLocation": 3, "DimShipMode": 1, "DimDate": 4, "FactSales": 5}


def test_whole_rows_are_written_as_judged_and_as_staged_only(spark, scratch, dirty):
    found = quarantine_load(dirty, scratch)
    staged = set(spark.table("stg.staging").inputFiles())
    assert staged and staged <= set(found.inputFiles())


def test_bootstrap_replaces_what_was_there(spark, scratch, dirty, small_dir):
    lines = read_order_lines(spark, small_dir)
    first = warehouse_bootstrap(dirty, os.path.join(scratch, "a")).collect()
    assert {r["TableName"]: r["DeployedRows"] for r in first} == EMPTY
    loaded = warehouse_bootstrap(lines, os.path.join(scratch, "b")).collect()
    assert {r["TableName"]: r["DeployedRows"] for r in loaded} == EMPTY
    shown = {table: rows_of(spark.table(f"dw.{table}").collect()) for table in TABLE_ORDER}
    # Deploying twice over a loaded warehouse, and loading again.
    deploy(spark, os.path.join(scratch, "b"))
    assert table_rows(spark) == EMPTY and spark.table("stg.staging").count() == 0
    assert warehouse_bootstrap(lines, os.path.join(scratch, "b")).collect() == loaded
    assert {table: sorted(rows_of(spark.table(f"dw.{table}").collect())) for table in TABLE_ORDER} == {t: sorted(r) for t, r in shown.items()}
    check_sql_reports(spark, os.path.join(scratch, "b"))


def check_sql_reports(spark, root):
    """The stored view and table functions give what the functions over DataFrames give."""
    wh = publish.published_warehouse(spark, root)
    customer = wh.customer.table.agg(F.max("CustomerID")).first()[0]
    spark.sql("USE dw")
    try:
        for query, report in [
            ("TABLE sales_performance", view.sales_performance(wh)),
            ("SELECT * FROM year_summary(2015)", view.year_summary(wh, 2015)),
            ("SELECT * FROM top_n_products(7, 'Devices')", view.top_n_products(wh, 7, "Devices")),
            ("SELECT * FROM top_n_products()", view.top_n_products(wh, 10, None)),
            ("SELECT * FROM top_n_products(5, 'nothing')", view.top_n_products(wh, 5, "nothing")),
            (f"SELECT * FROM customer_summary('{customer}')", view.customer_summary(wh, customer)),
        ]:
            found = spark.sql(query)
            assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in report.schema], query
            assert sorted(rows_of(found.collect()), key=repr) == sorted(rows_of(report.collect()), key=repr), query
        for query, words in [("year_summary(1066)", "not in the calendar"), ("customer_summary('nobody')", "not in the customer"),
                             ("top_n_products(0)", "must be positive")]:
            with pytest.raises(Exception, match=words):
                spark.sql(f"SELECT * FROM {query}").collect()
    finally:
        spark.sql("USE default")


def test_readers_get_all_tables_from_one_version(spark, scratch):
    versions = []
    for name in ("first", "second"):
        lines = [order_line(str(i), ProductName=name, CustomerName=name) for i in range(1, 4 if name == "first" else 6)]
        publish.full_refresh_load(order_lines_df(spark, lines), scratch)
        versions.append(publish.current_version(spark, scratch))
    done = threading.Event()

    def keep_switching():
        while not done.is_set():
            for version in versions:
                catalog.switch(spark, version)

    switching = threading.Thread(target=keep_switching)
    switching.start()
    try:
        seen = {tuple(spark.sql(
            "SELECT ProductName, CustomerName, count(*) FROM dw.FactSales JOIN dw.DimProduct USING (ProductKey) "
            "JOIN dw.DimCustomer USING (CustomerKey) GROUP BY ALL").first()) for _ in range(25)}
    finally:
        done.set()
        switching.join()
    assert seen == {("first", "first", 3), ("second", "second", 5)}


def test_catalog_keeps_few_versions_and_reads_one(spark, scratch):
    lines = order_lines_df(spark, [order_line("1")])
    for _ in range(catalog.KEPT_VERSIONS + 2):
        publish.full_refresh_load(lines, scratch)
    shown = {row[0] for row in spark.sql("SHOW PARTITIONS dw_versions.DimDate").collect()}
    assert len(shown) == catalog.KEPT_VERSIONS
    assert len(os.listdir(os.path.join(scratch, "versions"))) >= catalog.KEPT_VERSIONS + 2
    assert {os.path.basename(os.path.dirname(os.path.dirname(os.path.dirname(f)))) for f in spark.table("dw.FactSales").inputFiles()} == {
        publish.current_version(spark, scratch)}


def test_a_table_with_the_name_of_a_view_is_kept(spark, scratch):
    spark.sql("DROP VIEW IF EXISTS dw.DimDate")
    spark.sql("CREATE DATABASE IF NOT EXISTS dw")
    spark.range(3).write.saveAsTable("dw.DimDate")
    deploy(spark, scratch)
    assert spark.table("dw.DimDate").count() == 0
    kept = [t.name for t in spark.catalog.listTables("dw") if t.name.startswith("dimdate_before_")]
    assert [spark.table(f"dw.{name}").count() for name in kept] == [3]
