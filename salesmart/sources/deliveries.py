"""Landed order-line deliveries and the current staging extract derived from them."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.marks import marks, split
from salesmart.schemas import EXTRACT_COLUMNS, LANDING_COLUMNS

log = logging.getLogger(__name__)

ORDER_LINES = "order_lines"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed deliveries: 21 text extract columns plus source_file and extracted_at."""
    df = spark.read.parquet(table_path(data_dir, ORDER_LINES))
    return df.select(*EXTRACT_COLUMNS, *LANDING_COLUMNS)


def current_staging(order_lines: DataFrame, per: list[str] | None = None) -> DataFrame:
    """The newest delivered version of every source row.

    One row per distinct RowID text: the delivery with the greatest extracted_at. Rows equal
    in RowID and extracted_at are copies, so the choice among them does not matter; the
    remaining columns only make it deterministic. `per` names further columns, for each value of which
    there is a newest version. Columns of the extract that `order_lines` lacks are left out.

    Only rows that were delivered again are shuffled and compared. They are shuffled on RowID first: comparing whole
    rows means sorting them, and tasks that read large files would have to sort more than fits in their memory.
    """
    per = per or []
    others = [c for c in [*EXTRACT_COLUMNS, "source_file"] if c != "RowID" and c in order_lines.columns]
    columns = ["RowID", *others, "extracted_at", *per]
    once, again = delivered_again(order_lines.select(*columns))
    newest = F.max(F.struct(F.col("extracted_at"), *[F.col(c) for c in others])).alias("v")
    compared = again.repartition("RowID").groupBy("RowID", *per).agg(newest)
    return once.union(compared.select("RowID", *[F.col(f"v.{c}").alias(c) for c in [*others, "extracted_at"]], *per))


def delivered_again(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose RowID was delivered once, and the others, among which may be a few delivered once."""
    counts = lines.groupBy(F.xxhash64("RowID").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    return split(lines, "RowID", marks(counts.where("n > 1").select("hash")))


def staging_of_files(rows: DataFrame) -> DataFrame:
    """Rows read from CSV files or workbooks in the staging form. Files don't say when they were extracted."""
    return rows.select(*EXTRACT_COLUMNS, F.col("file_name").alias("source_file"),
                       F.lit(None).cast("timestamp_ntz").alias("extracted_at"))
