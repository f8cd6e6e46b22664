"""Physical plans: built-in expressions only, partition and column pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart import jobs

REPORTS = [
    "total_sales", "headline_kpis", "monthly_trend", "yoy_growth", "top_products_by_sales", "category_performance",
    "segment_performance", "top_cities", "shipping_duration", "high_value_customers", "product_profit_ranking",
    "products_above_avg_sales", "discount_bands", "category_profit_mix", "sales_performance", "recent_performance",
    "category_for_year", "year_summary", "top_n_products", "category_year_sales", "kpi_dashboard", "sales_share",
    "period_growth", "seasonality", "loss_exposure", "constraint_checks", "orphan_keys", "business_rules",
    "clean_rows", "rejected_rows", "csv_staging_load", "workbook_ingest", "conform_columns",
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["year_summary", "category_for_year"])
def test_year_reports_prune_partitions(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "PartitionFilters: [isnotnull(OrderYear" in plan and "(OrderYear" in plan and "= 2016)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.total_sales(spark, small_dir))
    assert "ReadSchema: struct<Sales:decimal(12,4)>" in plan
    plan = plan_of(jobs.category_performance(spark, small_dir))
    assert "ReadSchema: struct<ProductKey:int,Sales:decimal(12,4),Profit:decimal(12,4)>" in plan


def test_small_dimensions_join_map_side(spark, small_dir):
    plan = plan_of(jobs.category_performance(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_dimensions_meet_per_member_aggregates(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.category_performance(spark, small_dir), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The fact is summed per ProductKey before the join, so the join sees per-member rows.
    join_at = plan.index("SortMergeJoin")
    assert "BroadcastHashJoin" not in plan
    assert "HashAggregate" in plan[join_at:] and "keys=[ProductKey" in plan[join_at:]
