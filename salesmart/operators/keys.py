"""Reproducible, gap-free surrogate keys computed without a single-partition sort.

A key is a row's 1-based position in ascending order of its natural attributes (text by
code point, nulls first). The rows are range-partitioned on those attributes and sorted
within each partition, each row records its partition and its position there, and the
result is written once, so every later read sees the same partitions. A prefix sum over
the per-partition counts (one number per partition, collected to the driver) turns the
local position into the global one. No step moves all rows through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

# monotonically_increasing_id() puts the partition index above bit 33.
_SHIFT = 33
_POS = "_pos"
KEY = "_key"
# Rows per range partition when the partition count follows the data size.
ROWS_PER_RANGE_PARTITION = 1_000_000


def range_partitions(spark, rows: int) -> int:
    """Range partitions for `rows` rows: one per million rows, and at least one per core.

    Adaptive execution never resizes an explicit range repartition, so the count follows the
    data rather than the shuffle width.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(1, cores, -(-rows // ROWS_PER_RANGE_PARTITION))


@dataclass
class Ranked:
    """A written, range-partitioned table and the offsets that turn positions into keys."""

    table: DataFrame
    offsets: list[int]
    rows: int

    def keyed(self) -> DataFrame:
        """`table` with column `_key`: each row's 1-based global position."""
        pos = F.col(_POS)
        part = F.shiftright(pos, _SHIFT).cast("int")
        local = pos.bitwiseAND(F.lit((1 << _SHIFT) - 1))
        # One number per partition. As a constant it costs nothing where the key isn't used.
        start = F.get(F.lit(self.offsets or [0]), part).cast("bigint")
        return self.table.withColumn(KEY, start + local + 1)


def rank_rows(df: DataFrame, order_cols: list[str], name: str, partitions: int | None = None, stored_by: list[str] | None = None) -> Ranked:
    """Range-partition `df` on `order_cols`, number rows within partitions and write it.

    With `stored_by`, the table has a folder for each value of its first column, and files are sorted by the others.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (
        df.repartitionByRange(max(1, n), *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    if stored_by:
        ranged = ranged.sortWithinPartitions(*stored_by)
    table = materialize(ranged, name, partition_by=stored_by and stored_by[:1])
    counts = (
        table.groupBy(F.shiftright(F.col(_POS), _SHIFT).cast("int").alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    by_part = {int(r["p"]): int(r["n"]) for r in counts}
    width = (max(by_part) + 1) if by_part else 0
    offsets, acc = [], 0
    for p in range(width):
        offsets.append(acc)
        acc += by_part.get(p, 0)
    return Ranked(table=table, offsets=offsets, rows=acc)
