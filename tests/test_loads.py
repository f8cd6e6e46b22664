"""Full-refresh publishing, incremental merges, restarts and streaming all end at clean rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleanse import clean_rows
from salesmart.plans import buckets, incremental, publish
from salesmart.sources.deliveries import current_staging
from salesmart.streaming import extract_load
from salesmart.streaming.extract_load import read_landing, run_to_end, streaming_monthly_result, updated_months
from salesmart.plans.reports import monthly_rows
from tests.helpers import order_line, order_lines_df, same_rows


def _deliveries(spark):
    # Made-up deliveries: a correction, an exact repeat, a late older version, and an invalidation.
    rows = [
        order_line("1", "2015-03-02 06:00:00", source_file="d1"),
        order_line("2", "2015-03-02 06:00:00", source_file="d1", CustomerName="Bo O'Neil", Sales="5"),
        order_line("3", "2015-03-02 06:00:00", source_file="d1", ProductID="P-2", ProductName='Desk, "Pro"'),
        order_line("1", "2015-03-05 06:00:00", source_file="d2", Sales="12.00"),
        order_line("1", "2015-03-05 06:00:00", source_file="d2", Sales="12.00"),
        order_line("2", "2015-03-06 06:00:00", source_file="d3", Sales="n/a"),
        order_line("3", "2015-03-01 06:00:00", source_file="d4", Sales="99"),
        order_line("4", "2016-01-01 06:00:00", source_file="d4", OrderDate="2013-12-30", ShipDate="2014-01-02"),
    ]
    return order_lines_df(spark, rows)


def _expected(lines):
    return clean_rows(current_staging(lines))


@pytest.mark.parametrize("per_batch", [1, 2, 10])
def test_incremental_equals_full_load(spark, scratch, per_batch):
    lines = _deliveries(spark)
    state = incremental.apply_deliveries(lines, scratch, per_batch=per_batch)
    got = incremental.incremental_result(spark, state)
    assert same_rows(got.collect(), _expected(lines).collect())
    by_id = {r["RowID"]: r for r in got.collect()}
    assert str(by_id[1]["Sales"]) == "12.0000" and 2 not in by_id and str(by_id[3]["Sales"]) == "10.0000"


def test_replay_changes_nothing(spark, scratch):
    lines = _deliveries(spark)
    first = incremental.apply_deliveries(lines, scratch, per_batch=2)
    again = incremental.apply_deliveries(lines, scratch, per_batch=2)
    assert again.seq == first.seq
    assert same_rows(incremental.incremental_result(spark, again).collect(), _expected(lines).collect())


def test_new_members_keep_old_keys(spark, scratch):
    lines = _deliveries(spark)
    state1 = incremental.apply_deliveries(lines.filter(F.col("source_file") == "d1"), scratch)
    before = {tuple(r[1:]): r[0] for r in state1.dimension(spark, "DimProduct").collect()}
    state2 = incremental.apply_deliveries(lines, scratch)
    after = {tuple(r[1:]): r[0] for r in state2.dimension(spark, "DimProduct").collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))


def test_restart_after_a_crash_mid_batch(spark, scratch, monkeypatch):
    lines = _deliveries(spark)
    real = incremental._audit
    calls = {"n": 0}

    def crash_on_second(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped mid-batch")  # made-up interruption after the state write
        return real(*args, **kwargs)

    monkeypatch.setattr(incremental, "_audit", crash_on_second)
    with pytest.raises(RuntimeError):
        incremental.apply_deliveries(lines, scratch, per_batch=1)
    assert incremental.last_commit(spark, scratch).seq == 1
    monkeypatch.setattr(incremental, "_audit", real)
    state = incremental.apply_deliveries(lines, scratch, per_batch=1)
    assert state.seq == 4
    commits = spark.read.parquet(os.path.join(scratch, "commits"))
    assert commits.groupBy("source_file").count().filter("count > 1").count() == 0
    assert same_rows(incremental.incremental_result(spark, state).collect(), _expected(lines).collect())


def test_full_refresh_publishes_atomically(spark, scratch):
    good = order_lines_df(spark, [order_line("1"), order_line("2", CustomerID="C-2")])
    out = {r["TableName"]: (r["Rows"], r["Published"]) for r in publish.full_refresh_load(good, scratch).collect()}
    assert out["FactSales"] == (2, True) and out["DimCustomer"] == (2, True)
    first = publish.current_version(spark, scratch)
    # Made-up key conflict: one customer id with two names blocks the next publish.
    bad = order_lines_df(spark, [order_line("1"), order_line("2", CustomerName="Ann Example Jr")])
    out = {r["TableName"]: r["Published"] for r in publish.full_refresh_load(bad, scratch).collect()}
    assert set(out.values()) == {False}
    assert publish.current_version(spark, scratch) == first
    assert publish.read_published(spark, scratch)["FactSales"].count() == 2


def test_a_correction_rewrites_one_bucket_and_the_fact_keeps_its_keys(spark, scratch):
    """Of 40 rows in 8 buckets. The later batches correct a row, repeat it, and bring one with a new product."""
    first = order_lines_df(spark, [order_line(str(i), source_file="d1") for i in range(40)])
    before = incremental.apply_deliveries(first, scratch, buckets=8)
    assert len(before.fact.folders) == 8
    correction = order_lines_df(spark, [order_line("7", "2015-04-01 06:00:00", source_file="d2", Sales="99")])
    after = incremental.apply_deliveries(correction, scratch)
    changed = {b for b, folder in after.fact.folders.items() if before.fact.folders[b] != folder}
    assert len(changed) == 1 and after.fact.buckets == 8
    assert {name for name in after.tables if after.tables[name] != before.tables[name]} == {"DimDate"}
    assert [str(r["Sales"]) for r in after.fact.read(spark).where("SourceRowID = 7").collect()] == ["99.0000"]
    again = incremental.apply_deliveries(order_lines_df(spark, [order_line("7", "2015-04-01 06:00:00", source_file="d3", Sales="99")]), scratch)
    assert again.fact.folders == after.fact.folders and again.seq == 3
    lines = [order_line("50", "2015-05-01 06:00:00", source_file="d4", ProductID="P-9", Quantity="0")]
    last = incremental.apply_deliveries(order_lines_df(spark, lines), scratch)
    assert {r["ProductKey"] for r in last.fact.read(spark).where("SourceRowID != 50").collect()} == {1}
    audits = spark.read.parquet(os.path.dirname(last.tables["DimProduct"]) + "/audits").collect()
    assert [tuple(r) for r in audits] == [("FactSales", "CHECK Quantity > 0", 1)]


def _land(spark, lines, landing):
    for i, f in enumerate(["d1", "d2", "d3", "d4"]):
        lines.filter(F.col("source_file") == f).coalesce(1).write.parquet(os.path.join(landing, f"s{i}"))


def test_streaming_current_fact_and_monthly_sales(spark, scratch):
    lines = _deliveries(spark)
    landing = os.path.join(scratch, "landing")
    _land(spark, lines, landing)
    stream = read_landing(spark, os.path.join(landing, "*"), files_per_trigger=1)
    sink = run_to_end(stream, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), monthly=True)
    assert same_rows(sink.current(spark).collect(), _expected(lines).collect())
    want = _expected(lines).groupBy(F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("MonthNumber")).agg(
        F.sum("Sales").alias("S"), F.sum("Profit").alias("P"))
    assert same_rows(streaming_monthly_result(sink, spark).collect(), monthly_rows(want).collect())
    last = {(r["OrderYear"], r["MonthNumber"]): r["N"] for r in updated_months(sink, spark).collect()}
    assert last == {(2015, 3): 2, (2013, 12): 1}
    quarantined = sink.quarantine(spark).collect()
    assert [(r["RowID"], r["Reasons"]) for r in quarantined] == [("2", "Sales")]
    # A restart over the same checkpoint finds nothing new and changes nothing.
    again = run_to_end(read_landing(spark, os.path.join(landing, "*"), files_per_trigger=1),
                       os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), monthly=True)
    assert same_rows(again.current(spark).collect(), _expected(lines).collect())


def test_a_micro_batch_stores_only_its_own_rows_until_parts_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(extract_load, "MOST_PARTS", 2)
    sink = extract_load.CurrentFactSink(os.path.join(scratch, "sink"))
    lines, stored = _deliveries(spark), []
    for epoch, name in enumerate(["d1", "d2", "d3", "d4"]):
        sink(lines.where(F.col("source_file") == name), epoch)
        parts = sink.parts(spark, sink.last_commit(spark)[1])
        stored.append([spark.read.parquet(os.path.join(p, "rows")).count() for p in parts])
    assert stored == [[3], [3, 1], [3, 1], [3, 1]]
    assert same_rows(sink.current(spark).collect(), _expected(lines).collect())


def test_a_commit_of_the_incremental_load_writes_no_stored_rows_until_parts_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "MOST_PARTS", 3)
    written = []
    for day in range(1, 6):
        # Made-up corrections of the row 7.
        lines = [order_line(str(i), f"2015-04-0{day} 06:00:00", source_file=f"d{day}", Sales=str(day)) for i in (range(40) if day == 1 else [7])]
        state = incremental.apply_deliveries(order_lines_df(spark, lines), scratch, buckets=1)
        written.append([state.fact.added(spark, part).count() for part in state.fact.folders[0]])
        assert state.fact.read(spark).count() == 40
        assert [float(r["Sales"]) for r in state.fact.read(spark).where("SourceRowID = 7").collect()] == [day]
    assert written == [[40], [40, 1], [40, 1, 1], [40, 1], [40, 1, 1]]
