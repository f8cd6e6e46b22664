"""Find the few rows that share an id with others without shuffling all rows.

The hashes of ids are marked in a bitmap of at most 8 MB, which every task gets. An unmarked row has none of the ids. A
marked one may have one of them, or only share its bit, so it still has to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

# With more ids than bits, nearly all rows are compared.
BITS = 1 << 26


def _place(hashed: Column) -> tuple[Column, Column]:
    bit = F.pmod(hashed, F.lit(BITS))
    return F.shiftright(bit, 6), bit.bitwiseAND(F.lit(63)).cast("int")


def marks(hashes: DataFrame) -> DataFrame:
    """The bitmap of the ids whose xxhash64 is in the only column of `hashes`, written."""
    word, bit = _place(F.col(hashes.columns[0]))
    words = hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_marks"))
    return materialize(words, "marks")


def split(rows: DataFrame, column: str, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose id in `column` isn't marked, and the others."""
    word, bit = _place(F.xxhash64(column))
    found = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marked), "_word", "left")
    hit = F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))
    return found.where(~hit).select(*rows.columns), found.where(hit).select(*rows.columns)
