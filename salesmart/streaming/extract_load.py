"""Continuous loads from a stream of delivered order lines.

A `foreachBatch` sink applies each micro-batch to the rows stored so far. Per RowID it keeps the newest version by
extracted_at (the current-staging rule). It waits for no watermark, so lines for long-closed months are never dropped as late:

* the current fact: one row per RowID whose newest version is valid, in clean-rows form;
  invalid newest versions are kept without a fact and quarantined with their reasons;
* optionally monthly sales: the old version's contribution is withdrawn and the new one's
  added, so corrections and very late lines update their month.

An epoch writes its own new rows and the ids of stored rows that they replace, so what it writes doesn't grow with the
fact. Once there are many such parts, they are written together. Every epoch has a version folder and then appends one commit row.
A replayed epoch (after a restart, Spark re-delivers the last uncommitted one) finds its commit and does
nothing, and the streaming checkpoint makes the stream resume where it stopped.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from salesmart.functions.calendar import date_key, key_month
from salesmart.operators.cleanse import judged_rows
from salesmart.operators.marks import marks, split
from salesmart.plans.reports import monthly_rows
from salesmart.schemas import CLEAN, CURRENT_STAGING
from salesmart.session import materialize
from salesmart.sources.deliveries import current_staging

log = logging.getLogger(__name__)

STAGED_ID = "StagedRowID"
VERSION = [STAGED_ID, "extracted_at"]
# A version that fails validation has no RowID, but reasons.
STORED = StructType([*CLEAN, StructField(STAGED_ID, StringType()), StructField("extracted_at", TimestampNTZType()), StructField("Reasons", StringType())])
# So many parts are read together before they are written as one.
MOST_PARTS = 32
QUARANTINE = "RowID string, OrderID string, Reasons string, epoch int, path string"
MONTHLY_SCHEMA = "OrderYear int, MonthNumber int, S decimal(38,4), P decimal(38,4), N bigint"


def read_landing(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of order-line files (Parquet, the landed-deliveries schema) arriving in `path`."""
    r = spark.readStream.schema(CURRENT_STAGING)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


class CurrentFactSink:
    """foreachBatch sink keeping the current fact (and optionally monthly sales) under `root`."""

    def __init__(self, root: str, monthly: bool = False) -> None:
        self.root = root
        self.monthly = monthly

    # Commit log ---------------------------------------------------------------------

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(os.path.join(self.root, "commits"))
        except AnalysisException:
            return None

    def last_commit(self, spark: SparkSession) -> tuple[int | None, str | None]:
        """(epoch, version folder) of the newest commit, or (None, None) before the first."""
        c = self._commits(spark)
        if c is None:
            return None, None
        row = c.agg(F.max("epoch").alias("e"), F.max_by("path", "epoch").alias("p")).first()
        return row["e"], row["p"]

    def parts(self, spark: SparkSession, path: str | None) -> list[str]:
        """The folders with the rows stored up to the commit with the version folder `path`."""
        return [r["folder"] for r in spark.read.parquet(os.path.join(path, "parts")).collect()] if path else []

    def stored(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        """The newest version of every row in these parts, whether or not it is valid."""
        if not parts:
            return spark.createDataFrame([], STORED)
        read = lambda name, schema: spark.read.schema(schema).parquet(*[os.path.join(p, name) for p in parts])
        rows, replaced = read("rows", STORED), read("replaced", f"{STAGED_ID} string, extracted_at timestamp_ntz")
        kept, doubtful = split(rows, STAGED_ID, marks(replaced.select(F.xxhash64(STAGED_ID).alias("hash"))))
        return kept.union(doubtful.join(replaced, VERSION, "left_anti").select(*rows.columns))

    def current(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        """The current fact rows in clean-rows form (empty before the first commit)."""
        rows = self.stored(spark, self.parts(spark, path or self.last_commit(spark)[1]))
        return rows.where("RowID IS NOT NULL").select(CLEAN.fieldNames())

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Invalid versions with their reasons, from committed epochs only."""
        c = self._commits(spark)
        if c is None:
            return spark.createDataFrame([], QUARANTINE).drop("path")
        return spark.read.schema(QUARANTINE).parquet(os.path.join(self.root, "quarantine")).join(c.select("path"), "path", "left_semi").drop("path")

    def monthly_sums(self, spark: SparkSession, path: str | None = None) -> DataFrame:
        p = path or self.last_commit(spark)[1]
        if p is None:
            return spark.createDataFrame([], MONTHLY_SCHEMA)
        return spark.read.parquet(os.path.join(p, "monthly"))

    # Applying a micro-batch ---------------------------------------------------------

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        last_epoch, last_path = self.last_commit(spark)
        if last_epoch is not None and epoch <= last_epoch:
            log.info("epoch %d already applied", epoch)
            return
        path = os.path.join(self.root, "versions", f"{epoch:09d}-{uuid.uuid4().hex[:8]}")
        parts = self.parts(spark, last_path)
        if len(parts) >= MOST_PARTS:
            merged = os.path.join(path, "merged")
            self.stored(spark, parts).write.mode("errorifexists").parquet(os.path.join(merged, "rows"))
            spark.createDataFrame([], STORED).select(VERSION).write.mode("errorifexists").parquet(os.path.join(merged, "replaced"))
            parts = [merged]
        # Versions replace each other by the RowID as delivered: it may be no number, or differ in spaces only.
        newest = current_staging(batch).withColumn(STAGED_ID, F.col("RowID"))
        again = materialize(self._delivered_before(spark, parts, newest), "again")
        fresh = newest.join(again.where("NOT newer"), STAGED_ID, "left_anti")
        judged_rows(fresh, *VERSION).write.mode("errorifexists").parquet(os.path.join(path, "rows"))
        again.where("newer").select(VERSION).write.mode("errorifexists").parquet(os.path.join(path, "replaced"))
        spark.createDataFrame([(p,) for p in [*parts, path]], "folder string").coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "parts"))
        written = spark.read.schema(STORED).parquet(os.path.join(path, "rows"))
        written.where("RowID IS NULL").select(F.col(STAGED_ID).alias("RowID"), "OrderID", "Reasons", F.lit(epoch).alias("epoch"), F.lit(path).alias("path")) \
            .write.mode("append").parquet(os.path.join(self.root, "quarantine"))
        if self.monthly:
            # Months of rows that were only repeated count as changed by nothing.
            old = again.where("OrderDate IS NOT NULL")
            deltas = _contributions(written.where("RowID IS NOT NULL"), 1).unionByName(_contributions(old.where("newer"), -1)).unionByName(
                _contributions(old.where("NOT newer"), 0))
            merged = self.monthly_sums(spark, last_path).unionByName(deltas).groupBy("OrderYear", "MonthNumber").agg(
                F.sum("S").cast("decimal(38,4)").alias("S"), F.sum("P").cast("decimal(38,4)").alias("P"),
                F.sum("N").cast("bigint").alias("N"))
            merged.filter(F.col("N") > 0).write.mode("errorifexists").parquet(os.path.join(path, "monthly"))
            # The months this epoch changed, with their new totals (a month emptied shows N = 0).
            touched = deltas.select("OrderYear", "MonthNumber").distinct()
            monthly_now = spark.read.parquet(os.path.join(path, "monthly"))
            updated = touched.join(monthly_now, ["OrderYear", "MonthNumber"], "left").select(
                "OrderYear", "MonthNumber", F.coalesce("S", F.lit(0)).cast("decimal(38,4)").alias("S"),
                F.coalesce("P", F.lit(0)).cast("decimal(38,4)").alias("P"), F.coalesce("N", F.lit(0)).alias("N"))
            updated.write.mode("errorifexists").parquet(os.path.join(path, "updated_months"))
        spark.range(1).select(F.lit(epoch).cast("long").alias("epoch"), F.lit(path).alias("path")).coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.root, "commits"))

    def _delivered_before(self, spark: SparkSession, parts: list[str], newest: DataFrame) -> DataFrame:
        """The stored versions of rows that are delivered again, and whether the delivered one is newer."""
        arrived = newest.select(STAGED_ID, F.col("extracted_at").alias("arrived"))
        stored = self.stored(spark, parts).select(*VERSION, "OrderDate", "Sales", "Profit")
        if parts:
            stored = split(stored, STAGED_ID, marks(arrived.select(F.xxhash64(STAGED_ID).alias("hash"))))[1]
        newer = F.coalesce(F.col("arrived") > F.col("extracted_at"), F.lit(False))
        return stored.join(arrived, STAGED_ID).withColumn("newer", newer).drop("arrived")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    k = date_key(F.col("OrderDate"))
    s = F.lit(sign)
    return rows.groupBy(F.call_function("div", k, F.lit(10000)).cast("int").alias("OrderYear"),
                        key_month(k).cast("int").alias("MonthNumber")).agg(
        (F.sum("Sales") * s).cast("decimal(38,4)").alias("S"),
        (F.sum("Profit") * s).cast("decimal(38,4)").alias("P"),
        (F.count(F.lit(1)) * s).cast("bigint").alias("N"))


def start_load(lines: DataFrame, root: str, checkpoint: str, monthly: bool = False,
               query_name: str | None = None) -> tuple[StreamingQuery, CurrentFactSink]:
    """Start the continuous load of a stream of order lines; returns the query and its sink."""
    sink = CurrentFactSink(root, monthly)
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        w = w.queryName(query_name)
    return w.start(), sink


def run_to_end(lines: DataFrame, root: str, checkpoint: str, monthly: bool = False) -> CurrentFactSink:
    """Process everything available in the stream, then stop; returns the sink."""
    q, sink = start_load(lines, root, checkpoint, monthly=monthly)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return sink


def updated_months(sink: CurrentFactSink, spark: SparkSession) -> DataFrame:
    """Months changed by the latest committed epoch, with their totals after it."""
    p = sink.last_commit(spark)[1]
    if p is None:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(os.path.join(p, "updated_months"))


def streaming_monthly_result(sink: CurrentFactSink, spark: SparkSession) -> DataFrame:
    """Monthly sales and profit over the current versions, shaped as the monthly trend."""
    return monthly_rows(sink.monthly_sums(spark))
