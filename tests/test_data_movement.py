"""What is shuffled: whole order lines move only where a result needs them. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from salesmart.operators.keys import rank_rows
from salesmart.operators.profile import profile_columns, profile_structure
from salesmart.plans.quarantine import CUSTOMER, described
from salesmart.plans.restatements import sales_restatements
from salesmart.plans.warehouse import warehouse_for
from salesmart.sources.deliveries import current_staging, delivered_again, read_order_lines
from tests.helpers import order_line, order_lines_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbering_rows_shuffles_them_once(spark):
    ranked = rank_rows(spark.range(100).selectExpr("id AS v"), ["v"], "moved", 3)
    assert "hashpartitioning" not in plan(ranked.keyed())
    assert [(r["v"], r["_key"]) for r in ranked.keyed().orderBy("v").collect()] == [(i, i + 1) for i in range(100)]


def test_fact_rows_are_sorted_without_member_texts(spark, small_dir):
    assert not {"ProductName", "CustomerName", "City"} & set(warehouse_for(spark, small_dir).sales_keys.table.columns)


def test_the_fact_is_read_as_it_was_numbered(spark, small_dir):
    fact = warehouse_for(spark, small_dir).fact
    assert "Exchange" not in plan(fact) and all("/OrderYear=" in f for f in fact.inputFiles())
    assert set(fact.inputFiles()) == set(warehouse_for(spark, small_dir).sales_keys.table.inputFiles())


def test_only_rows_delivered_again_are_compared(spark):
    lines = order_lines_df(spark, [order_line(str(i)) for i in range(300)] + [order_line("7", "2015-04-01 06:00:00", Sales="99")])
    once, again = delivered_again(lines)
    assert once.count() == 299 and [r["RowID"] for r in again.collect()] == ["7", "7"]
    staged = current_staging(lines)
    assert staged.count() == 300 and [r["Sales"] for r in staged.where("RowID = 7").collect()] == ["99"]


@pytest.mark.parametrize("profile", [profile_structure, profile_columns])
def test_profiles_shuffle_one_value_at_a_time(spark, small_dir, profile):
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan(profile(read_order_lines(spark, small_dir))))
    assert keys and all(k.count("#") == 1 for k in keys)


def test_restatements_leave_unused_texts_behind(spark, small_dir):
    assert "ProductName" not in plan(sales_restatements(read_order_lines(spark, small_dir)))


def test_only_conflicting_descriptions_are_replaced(spark):
    day = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [("a", "Old", "Home", day), ("a", "New", "Home", day + dt.timedelta(1)), ("b", "Same", "Office", day)],
        "CustomerID string, CustomerName string, Segment string, extracted_at timestamp_ntz")
    out = described(rows, *CUSTOMER)
    assert "SortMergeJoin" not in plan(out)
    assert sorted((r["CustomerID"], r["CustomerName"]) for r in out.collect()) == [("a", "New"), ("a", "New"), ("b", "Same")]
