"""Every query with reference SQL returns exactly the rows the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import duckdb
import pytest

from salesmart import jobs
from salesmart.oracle.reference_sql import QUERIES
from tests.helpers import rows_of

TABLES = ["order_lines", "csv_exports", "sheet_cells"]


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, _duck(d)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, folder, name):
    data_dir, con = folder
    got = rows_of(getattr(jobs, name)(spark, data_dir).collect())
    want = rows_of(con.execute(QUERIES[name]).fetchall())
    assert sorted(got, key=repr) == sorted(want, key=repr)


REPORTS_BY_MEMBER = [
    "category_performance", "top_products_by_sales", "top_customers_by_profit", "segment_performance",
    "ship_mode_performance", "top_cities", "shipping_duration", "high_value_customers", "product_profit_ranking",
    "products_above_avg_sales", "customers_above_avg_sales", "category_profit_mix", "sales_performance",
    "category_year_sales", "sales_share", "loss_exposure", "kpi_dashboard",
]


@pytest.mark.parametrize("name", REPORTS_BY_MEMBER)
def test_reports_without_broadcast_match_reference(spark, data_root, name):
    """Results do not change where Spark joins dimensions by shuffle."""
    data_dir = os.path.join(data_root, "sf0.001")
    got = rows_of(getattr(jobs, name)(spark, data_dir).collect())
    want = rows_of(_duck(data_dir).execute(QUERIES[name]).fetchall())
    assert sorted(got, key=repr) == sorted(want, key=repr)
