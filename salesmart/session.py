"""Session helpers: where intermediate tables live, and how they are written.

Intermediate results are written as Parquet under the folder the cluster names in
`spark.checkpoint.dir`, a shared location every executor can read. Writing a table cuts
the lineage, so a lost executor never forces a recomputation from the raw deliveries, and
the written columns are read back with pruning and predicate pushdown.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_counter = itertools.count()
_session_roots: dict[int, str] = {}


def build_session(app: str = "salesmart", master: str | None = None) -> SparkSession:
    """A session configured for the warehouse jobs.

    Adaptive execution with skew-join splitting, UTC, and the RocksDB state store for the
    streaming loads: their per-row state grows with every source row ever seen, so it lives on
    local disk with changelog checkpoints instead of in executor memory.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    spark = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Dimensions up to this size are sent to every task; larger ones meet the fact by shuffle.
        .config("spark.sql.autoBroadcastJoinThreshold", "64m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in `spark.checkpoint.dir`. Only a local-mode session without the
    setting (a laptop or a test) gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="salesmart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession) -> str:
    """A folder of this session's own under the checkpoint root, made once per session."""
    key = id(spark.sparkContext._jsc)
    if key not in _session_roots:
        _session_roots[key] = os.path.join(
            checkpoint_root(spark), "salesmart", f"run-{uuid.uuid4().hex[:12]}")
    return _session_roots[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for an intermediate table of this session."""
    return os.path.join(run_folder(spark), f"{name}-{next(_counter):04d}")


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None, rows_at_once: int | None = None) -> DataFrame:
    """Write `df` as Parquet in the shared checkpoint folder and return it read back.

    Rows of many megabytes need `rows_at_once`: tasks then write and read only so many of them together.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    w = df.write.mode("errorifexists")
    if rows_at_once:
        w = w.option("parquet.block.row.count.limit", rows_at_once)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # Read with the written schema: an empty result has no files to infer it from.
    return spark.read.schema(df.schema).parquet(path)
