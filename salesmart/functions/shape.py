"""Small shaping helpers: turning one wide aggregate row into labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def stack_rows(row: DataFrame, items: list[tuple[str, str]], label: str, value: str,
               value_type: DataType | None = None) -> DataFrame:
    """Unpivot columns of `row` into (label, value) rows, in the given order."""
    cast = (lambda c: F.col(c).cast(value_type)) if value_type is not None else F.col
    tmp = row.select(*[cast(c).alias(f"_v{i}") for i, (_, c) in enumerate(items)])
    pairs = ", ".join(f"'{_quote(lbl)}', _v{i}" for i, (lbl, _) in enumerate(items))
    return tmp.selectExpr(f"stack({len(items)}, {pairs}) as (`{label}`, `{value}`)")


def _quote(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
