"""Keep what is most frequent, with an even share for each group."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def even_share(sizes: Iterable[int], total: int) -> int:
    """The most that each group may have so that all have about `total` together; small groups leave theirs to others."""
    ordered, left, most = sorted(sizes), total, 0
    for i, size in enumerate(ordered):
        most = left // (len(ordered) - i)
        if size > most:
            break
        left -= size
    return max(1, most)


def most_frequent(counts: DataFrame, size: int, group: str) -> DataFrame:
    """About `size` rows of `counts` (word, n, `group`): those with the largest n of each group.

    Where only some of the rows with equal n fit, a hash of the word chooses. So nothing is sorted, and only
    the number of rows with each n comes to the driver.
    """
    by = defaultdict(list)
    for name, n, rows in counts.groupBy(group, "n").agg(F.count("*")).collect():
        by[name].append((n, rows))
    most = even_share([sum(rows for _, rows in found) for found in by.values()], size)
    limits = []
    for name, found in by.items():
        left = most
        for n, rows in sorted(found, reverse=True):
            share = min(1.0, left / rows)
            left -= rows
            if left <= 0:
                break
        limits.append((name, n, share))
    kind = counts.schema[group].dataType.simpleString()
    limits = counts.sparkSession.createDataFrame(limits, f"{group} {kind}, least bigint, share double")
    chance = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) / F.lit(1 << 40)
    return (counts.join(F.broadcast(limits), group)
            .where((F.col("n") > F.col("least")) | (F.col("n") == F.col("least")) & (chance < F.col("share"))).select(*counts.columns))
