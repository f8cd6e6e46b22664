"""A stored table that changes in small parts: rows lie in buckets, and a commit adds a part to those it changes.

A bucket has the rows whose key has the same hash, in one or more folders of Parquet files. A commit writes its new rows
and the versions that they replace, so what it writes doesn't grow with the table. A bucket with many parts is written anew.
A layout, written next to a commit's part, says where each bucket's current rows are. So readers of an older layout
still find all of its rows, and a write that was interrupted is never seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.marks import marks, split

# A bucket is written by one task. The driver holds a few paths per bucket, so tens of thousands of them are fine.
BUCKET_ROWS = 10_000_000
LEAST_BUCKETS = 8
# So many parts of a bucket are read together before they are written as one.
MOST_PARTS = 16


@dataclass(frozen=True)
class BucketTable:
    """A table with the columns `schema`, its number of buckets by the column `key`, and the parts of each bucket, the oldest first.

    `key` and `version` together identify a row.
    """

    schema: str
    key: str
    version: str
    buckets: int = LEAST_BUCKETS
    folders: dict[int, tuple[str, ...]] = field(default_factory=dict)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that `rows` belong to."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, spark: SparkSession, only: Iterable[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        found = [self.folders[b] for b in (self.folders if only is None else only) if b in self.folders]
        if not found:
            return spark.createDataFrame([], self.schema)
        rows = self._parts(spark, [part for parts in found for part in parts])
        current = rows.where("NOT replaced").drop("replaced", "bucket")
        later = [part for parts in found for part in parts[1:]]
        if not later:
            return current
        version = [self.key, self.version]
        replaced = self._parts(spark, later).where("replaced").select(version)
        kept, doubtful = split(current, self.key, marks(replaced.select(F.xxhash64(self.key).alias("hash"))))
        return kept.union(doubtful.join(replaced, version, "left_anti").select(current.columns))

    def _parts(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(f"{self.schema}, replaced boolean").parquet(*folders)

    def add(self, rows: DataFrame, replaced: DataFrame, folder: str) -> BucketTable:
        """The table with `rows` and without the versions `replaced`. What changes is written to `folder`."""
        full = [b for b, parts in self.folders.items() if len(parts) >= MOST_PARTS]
        before = self
        if full:
            merged = self._write(self.read(rows.sparkSession, full).withColumn("replaced", F.lit(False)), f"{folder}-merged")
            before = replace(self, folders={b: parts for b, parts in self.folders.items() if b not in full} | {b: (part,) for b, part in merged.items()})
        changes = rows.withColumn("replaced", F.lit(False)).unionByName(replaced.withColumn("replaced", F.lit(True)), allowMissingColumns=True)
        added = self._write(changes, folder)
        return replace(before, folders=before.folders | {b: (*before.folders.get(b, ()), part) for b, part in added.items()})

    def added(self, spark: SparkSession, folder: str) -> DataFrame:
        """The rows that `add` wrote to `folder`."""
        return self._parts(spark, [folder]).where("NOT replaced").drop("replaced", "bucket")

    def _write(self, rows: DataFrame, folder: str) -> dict[int, str]:
        """The folder of each bucket that has some of the rows."""
        rows.withColumn("bucket", self.bucket()).repartition(self.buckets, "bucket").write.mode(
            "errorifexists").partitionBy("bucket").parquet(folder)
        filled = rows.sparkSession.read.schema(f"`{self.key}` string, bucket int").parquet(folder).select("bucket").distinct().collect()
        return {r[0]: os.path.join(folder, f"bucket={r[0]}") for r in filled}

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(self.buckets, b, list(parts)) for b, parts in self.folders.items()] or [(self.buckets, None, None)]
        spark.createDataFrame(rows, "buckets int, bucket int, parts array<string>").coalesce(1).write.mode("errorifexists").parquet(path)

    def load(self, spark: SparkSession, path: str) -> BucketTable:
        """The same table as it was saved at `path`."""
        rows = spark.read.parquet(path).collect()
        return replace(self, buckets=rows[0]["buckets"], folders={r["bucket"]: tuple(r["parts"]) for r in rows if r["parts"]})
