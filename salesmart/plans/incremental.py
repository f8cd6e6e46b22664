"""Incremental loads: apply deliveries as upserts on RowID, resumable after any interruption.

The stored fact has one row per source row seen so far: its keys and measures, and when its version was extracted. A
newer version replaces it; one that fails validation leaves a row without a fact, so that an older version arriving
later cannot bring it back. The rule ignores input order, so applying deliveries one by one, in batches, or
all at once gives the same fact, and replaying an applied delivery changes nothing.

Layout under the load's root:

    state/<seq>-<id>/fact            the rows that commit <seq> added to the fact's buckets, and the versions they replace
    state/<seq>-<id>/<Dimension>     dimensions to which it added members, and the calendar
    state/<seq>-<id>/buckets, tables where all current buckets and dimensions are
    state/<seq>-<id>/audits          violations among the rows it changed
    commits/                         one file per commit: (seq, source_file, state_path)

A batch becomes visible only when its commit file is appended, after its state is written.
On start, committed deliveries are skipped; state folders without a commit are ignored, and
the batch they belonged to is applied again from the start.
"""

from __future__ import annotations

import logging
import math
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesmart.functions.calendar import date_key, key_date
from salesmart.operators.audit import constraint_checks, orphan_keys
from salesmart.operators.cleanse import judged_rows
from salesmart.operators.keys import KEY, rank_rows
from salesmart.operators.model import Dimension, date_bounds, dim_date, resolve_keys
from salesmart.plans.buckets import BUCKET_ROWS, LEAST_BUCKETS, BucketTable
from salesmart.schemas import CLEAN_COLUMNS, CUSTOMER_ATTRS, FACT_COLUMNS, LOCATION_ATTRS, PRODUCT_ATTRS, SHIP_MODE_ATTRS, WAREHOUSE_SCHEMAS
from salesmart.session import materialize
from salesmart.sources.deliveries import current_staging

log = logging.getLogger(__name__)

DIMENSIONS = [
    ("DimCustomer", "CustomerKey", CUSTOMER_ATTRS),
    ("DimProduct", "ProductKey", PRODUCT_ATTRS),
    ("DimLocation", "LocationKey", LOCATION_ATTRS),
    ("DimShipMode", "ShipModeKey", SHIP_MODE_ATTRS),
]


# Rows replace each other by the RowID as delivered: it may be no number, or differ in spaces only.
STAGED_ID = "StagedRowID"
VERSION = [STAGED_ID, "extracted_at"]
STORED = f"{STAGED_ID} string, extracted_at timestamp_ntz, " + WAREHOUSE_SCHEMAS["FactSales"].replace(", OrderYear int", "")


@dataclass
class LoadState:
    """The newest commit, the stored fact, and the folders of the dimensions and the calendar."""

    seq: int = 0
    fact: BucketTable = field(default_factory=lambda: BucketTable(STORED, *VERSION))
    tables: dict[str, str] = field(default_factory=dict)

    def dimension(self, spark: SparkSession, name: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[name]
        return spark.read.schema(schema).parquet(self.tables[name]) if name in self.tables else spark.createDataFrame([], schema)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(root, "commits"))
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, root: str, buckets: int = LEAST_BUCKETS) -> LoadState:
    """The newest committed state, or an empty state with so many buckets before the first commit."""
    state = LoadState(fact=BucketTable(STORED, *VERSION, buckets))
    c = _commits(spark, root)
    row = c.agg(F.max_by("state_path", "seq").alias("p"), F.max("seq").alias("s")).first() if c is not None else None
    if row is None or row["s"] is None:
        return state
    tables = spark.read.parquet(os.path.join(row["p"], "tables")).collect()
    return LoadState(int(row["s"]), state.fact.load(spark, os.path.join(row["p"], "buckets")), {r["name"]: r["folder"] for r in tables})


def newer_versions(state: LoadState, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest delivered version of each row, where it is newer than the stored one, and the stored versions that this replaces.

    Only the buckets with delivered rows are read, and only ids and times are compared. Rows that are delivered again are
    written down first, so that Spark knows how few they are before it takes them out of the others.
    """
    newest = materialize(current_staging(delivered).withColumn(STAGED_ID, F.col("RowID")), "delivered")
    stored = state.fact.read(delivered.sparkSession, state.fact.touched(newest)).select(STAGED_ID, F.col("extracted_at").alias("had"))
    newer = F.col("had").isNull() | F.coalesce(F.col("had") < F.col("extracted_at"), F.lit(False))
    again = materialize(newest.select(STAGED_ID, "extracted_at").join(stored, STAGED_ID).select(STAGED_ID, "had", newer.alias("newer")), "again")
    return newest.join(again.where("NOT newer"), STAGED_ID, "left_anti"), again.where("newer").select(STAGED_ID, F.col("had").alias("extracted_at"))


def new_members(existing: DataFrame, clean: DataFrame, key: str, attrs: list[str], name: str) -> DataFrame | None:
    """`existing` and the members new in `clean`, which get the next keys in attribute order; None if there are none."""
    members = clean.select(*attrs).distinct()
    cond = None
    for a in attrs:
        t = members[a].eqNullSafe(existing[a])
        cond = t if cond is None else cond & t
    added = members.join(existing, cond, "left_anti")
    if added.isEmpty():
        return None
    ranked = rank_rows(added, attrs, f"new_{name}")
    base = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return existing.unionByName(ranked.keyed().select((F.col(KEY) + F.lit(int(base))).cast("int").alias(key), *attrs))


def pending_batches(order_lines: DataFrame, applied: DataFrame | None, per_batch: int | None,
                    batches: int) -> tuple[DataFrame, int]:
    """Deliveries not applied yet, numbered into batches in order of their newest extract."""
    deliveries = order_lines.groupBy("source_file").agg(F.max("extracted_at").alias("newest"))
    if applied is not None:
        deliveries = deliveries.join(applied.select("source_file").distinct(), "source_file", "left_anti")
    ranked = rank_rows(deliveries, ["newest", "source_file"], "deliveries")
    total = ranked.rows
    if total == 0:
        return ranked.table.select("source_file", F.lit(0).alias("batch")), 0
    size = per_batch or max(1, math.ceil(total / max(1, batches)))
    numbered = ranked.keyed().select(
        "source_file", F.call_function("div", F.col(KEY) - 1, F.lit(size)).cast("int").alias("batch"))
    return materialize(numbered, "batches"), math.ceil(total / size)


def apply_deliveries(order_lines: DataFrame, root: str, per_batch: int | None = None, batches: int = 8,
                     max_batches: int | None = None, buckets: int | None = None) -> LoadState:
    """Apply every pending delivery in order, committing after each batch; returns the last state.

    `max_batches` stops the run after that many commits; the next run resumes where it stopped. `buckets` holds from the
    first commit on; without it, there are enough for ten times the rows that are there then.
    """
    spark = order_lines.sparkSession
    state = last_commit(spark, root, buckets or LEAST_BUCKETS)
    if not state.seq and not buckets:
        state.fact = replace(state.fact, buckets=max(LEAST_BUCKETS, 10 * order_lines.count() // BUCKET_ROWS))
    numbered, n = pending_batches(order_lines, _commits(spark, root), per_batch, batches)
    for b in range(n if max_batches is None else min(n, max_batches)):
        files = numbered.filter(F.col("batch") == b).select("source_file")
        path = os.path.join(root, "state", f"{state.seq + 1:06d}-{uuid.uuid4().hex[:8]}")
        state = apply_batch(state, order_lines.join(files, "source_file", "left_semi"), path)
        commit = files.select(F.lit(state.seq).alias("seq"), "source_file", F.lit(path).alias("state_path"))
        commit.coalesce(1).write.mode("append").parquet(os.path.join(root, "commits"))
    return state


def apply_batch(state: LoadState, delivered: DataFrame, path: str) -> LoadState:
    """Write what the delivered rows change to `path`, and return the state after it."""
    spark = delivered.sparkSession
    newer, replaced = newer_versions(state, delivered)
    judged = materialize(judged_rows(newer, *VERSION).drop("Reasons"), "judged_rows")
    clean = judged.where("RowID IS NOT NULL")
    tables = dict(state.tables)

    def grow(spec):
        name, key, attrs = spec
        grown = new_members(state.dimension(spark, name), clean, key, attrs, name)
        if grown is not None:
            tables[name] = os.path.join(path, name)
            grown.write.mode("errorifexists").parquet(tables[name])

    # The four dimensions are independent: grow them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(grow, DIMENSIONS))
    days = state.dimension(spark, "DimDate").select(F.col("FullDate").alias("OrderDate"), F.col("FullDate").alias("ShipDate"))
    tables["DimDate"] = os.path.join(path, "DimDate")
    dim_date(date_bounds(days.union(clean.select("OrderDate", "ShipDate")))).coalesce(1).write.mode("errorifexists").parquet(tables["DimDate"])
    after = LoadState(state.seq + 1, state.fact, tables)

    # A row's key in the fact is its source's own number, which no later delivery changes.
    keyed = clean.select(
        STAGED_ID, "extracted_at", F.col("RowID").alias("SalesKey"), F.col("RowID").alias("SourceRowID"), "OrderID", date_key(F.col("OrderDate")).alias("OrderDateKey"),
        date_key(F.col("ShipDate")).alias("ShipDateKey"), *[a for _, _, attrs in DIMENSIONS for a in attrs], "Quantity", "Sales", "Discount", "Profit")
    dims = [Dimension(name, key, attrs, after.dimension(spark, name), 0) for name, key, attrs in reversed(DIMENSIONS)]
    facts = resolve_keys(keyed, dims).select(*VERSION, *FACT_COLUMNS)
    invalid = judged.where("RowID IS NULL").select(VERSION)
    after.fact = state.fact.add(facts.unionByName(invalid, allowMissingColumns=True), replaced, os.path.join(path, "fact"))
    _audit(after, state.fact.added(spark, os.path.join(path, "fact")).where("SalesKey IS NOT NULL"), path)
    after.fact.save(spark, os.path.join(path, "buckets"))
    spark.createDataFrame(list(tables.items()), "name string, folder string").coalesce(1).write.parquet(os.path.join(path, "tables"))
    return after


def _audit(state: LoadState, fact: DataFrame, path: str) -> None:
    """Constraint and orphan audits of the fact rows and dimensions that a batch changed, logged and written.

    Violations never block: the fact must equal that of a full load, whatever was delivered.
    """
    spark = fact.sparkSession
    dims = {name: state.dimension(spark, name) for name in [*(name for name, _, _ in DIMENSIONS), "DimDate"]}
    changed = {name: dim for name, dim in dims.items() if state.tables[name] == os.path.join(path, name)}
    checks = constraint_checks(changed | {"FactSales": fact.select(*FACT_COLUMNS)})
    orphans = orphan_keys(fact, {key: dims[name] for name, key, _ in DIMENSIONS}, dims["DimDate"])
    found = checks.union(orphans.select(F.lit("FactSales"), "Check_", "Violations")).where("Violations > 0")
    found.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "audits"))
    for r in spark.read.schema(checks.schema).parquet(os.path.join(path, "audits")).collect():
        log.warning("%s, %s: %d after %s", r["TableName"], r["ConstraintName"], r["Violations"], path)


def incremental_result(spark: SparkSession, state: LoadState) -> DataFrame:
    """The fact of a state with its members' attributes, in the form of clean rows."""
    if not state.seq:
        raise FileNotFoundError("no delivery has been applied yet")
    rows = state.fact.read(spark).where("SalesKey IS NOT NULL")
    for name, key, _ in DIMENSIONS:
        rows = rows.join(state.dimension(spark, name), key)
    return rows.withColumns({"RowID": F.col("SourceRowID"), "OrderDate": key_date(F.col("OrderDateKey")),
                             "ShipDate": key_date(F.col("ShipDateKey"))}).select(*CLEAN_COLUMNS)
