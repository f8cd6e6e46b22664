"""Surrogate keys are gap-free and independent of partitioning; ratios round exactly once."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.measures import pct, round_div
from salesmart.operators.keys import rank_rows


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_keys_do_not_depend_on_partitioning(spark, partitions):
    # Made-up keys with nulls, case and accents; a repeated layout must give the same keys.
    values = [("b",), ("a",), (None,), ("B",), ("é",), ("aa",), ("Z",)]
    df = spark.createDataFrame(values, "name string").repartition(partitions)
    ranked = rank_rows(df, ["name"], "keys_test", partitions)
    got = {r["name"]: r["_key"] for r in ranked.keyed().select("name", "_key").collect()}
    expected_order = [None, "B", "Z", "a", "aa", "b", "é"]
    assert [got[v] for v in expected_order] == list(range(1, 8))
    assert ranked.rows == 7


def test_keys_on_empty_input(spark):
    ranked = rank_rows(spark.createDataFrame([], "name string"), ["name"], "empty_keys", 4)
    assert ranked.rows == 0 and ranked.keyed().count() == 0


def test_keys_over_many_partitions(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("v"))
    ranked = rank_rows(df, ["v"], "many_parts", 6)
    got = {r["v"]: r["_key"] for r in ranked.keyed().collect()}
    assert got == {v: v + 1 for v in range(100)}


@pytest.mark.parametrize("num,den,scale,expected", [
    ("1", "8", 2, "0.13"),           # 0.125: a half rounds away from zero
    ("-1", "8", 2, "-0.13"),
    ("1", "3", 2, "0.33"),
    ("2", "3", 2, "0.67"),
    ("0.37036949", "3", 6, "0.123456"),  # 0.1234564966...: rounding a scale-8 quotient again gives 0.123457
    ("0.24959250", "1", 6, "0.249593"),
    ("1", "0", 2, None),
    ("0", "5", 2, "0.00"),
])
def test_round_div(spark, num, den, scale, expected):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(20,8), d decimal(20,8)")
    got = df.select(round_div(F.col("n"), F.col("d"), scale, "decimal(18,6)").alias("v")).first()["v"]
    assert got == (None if expected is None else Decimal(expected))


def test_pct(spark):
    df = spark.createDataFrame([(Decimal("1.0000"), Decimal("8.0000"))], "p decimal(22,4), s decimal(22,4)")
    assert df.select(pct(F.col("p"), F.col("s")).alias("v")).first()["v"] == Decimal("12.50")
