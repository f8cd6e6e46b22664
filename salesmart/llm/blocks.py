"""Blocks of documents with neighbouring ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(docs: DataFrame) -> int:
    """The size of all texts in UTF-8."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_of(docs: DataFrame, blocks: int) -> Column:
    """The number of the id range that a document is in; the ranges have about as many documents each.

    doc_id must be a number. Documents without it are in the last range.
    """
    shares = [i / blocks for i in range(1, blocks)]
    bounds = docs.select(F.percentile_approx("doc_id", shares, 100 * blocks)).first()[0] if shares else None
    if not bounds:
        return F.lit(0)
    bounds = sorted(set(bounds))
    # Find how many bounds are below the id by halving steps, so that many blocks take hardly longer than few.
    limits = F.array(*map(F.lit, bounds))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda n, step: F.when(
        F.get(limits, n + step - 1) < F.col("doc_id"), n + step).otherwise(n))
    return F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(below)
