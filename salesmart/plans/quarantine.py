"""Publish a warehouse from dirty deliveries: bad rows are set aside, and conflicting descriptions settled."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parse import stripped
from salesmart.operators.cleanse import barred_rows
from salesmart.plans.publish import load_staged, stage, staged_rows
from salesmart.session import materialize
from salesmart.sources.deliveries import current_staging

log = logging.getLogger(__name__)

# What identifies a customer and a place, and the descriptions that each may have only one of.
CUSTOMER = (["CustomerID"], ["CustomerName", "Segment"])
PLACE = (["City", "State", "PostalCode", "Region"], ["Country"])


class BlockedLoadError(RuntimeError):
    """The audits found violations although bad rows were set aside."""


def quarantine_load(order_lines: DataFrame, root: str) -> DataFrame:
    """Load the newest version of every delivered row that no constraint bars, and publish the result under `root`.

    A barred row enters no table. It is written with its reasons to the root's `barred` folder. Customers and places
    get the description of their newest loaded row, so that each has one member in its dimension.

    Returns one row per staged row: RowID, Reasons (see `barred_rows`; empty if the row is loaded), and CustomerName,
    Segment and Country as loaded. Without any row to load, the load stops with an error.
    """
    spark = order_lines.sparkSession
    judged = materialize(barred_rows(current_staging(order_lines)), "judged")
    path = os.path.join(root, "barred", uuid.uuid4().hex[:12])
    judged.where("Reasons != ''").write.mode("errorifexists").parquet(path)
    log.info("barred rows and their reasons are in %s", path)
    loaded = judged.where("Reasons = ''").drop("Reasons").withColumn("PostalCode", stripped("PostalCode"))
    staged = stage(described(described(loaded, *CUSTOMER), *PLACE), root)
    tables = load_staged(spark, staged, root)
    if not tables.first()["Published"]:
        raise BlockedLoadError(f"the rows that no constraint bars still break one: {tables.where('Violations > 0').collect()}")
    names = ["CustomerName", "Segment", "Country"]
    barred = judged.where("Reasons != ''").select("RowID", "Reasons", *[F.lit(None).cast("string").alias(c) for c in names])
    return staged_rows(spark, staged).select("RowID", F.lit("").alias("Reasons"), *names).union(barred)


def described(rows: DataFrame, key: list[str], description: list[str]) -> DataFrame:
    """`rows` with one `description` for all rows of a `key`: that of the newest row, and the greatest of equally new ones.

    Descriptions are combined before they are shuffled, so a customer with very many rows costs one row per task.
    Only keys with different descriptions meet the rows again; they are written first, so that Spark knows how few they are.
    """
    own = F.struct(*description)
    settled = materialize(rows.groupBy(*key).agg(
        F.max(F.struct("extracted_at", *description)).alias("_newest"), F.min(own).alias("_least"), F.max(own).alias("_most"))
        .where("_least != _most").select(*key, "_newest"), "settled")
    one = {c: F.when(F.col("_newest").isNull(), F.col(c)).otherwise(F.col(f"_newest.{c}")) for c in description}
    return rows.join(settled, key, "left").withColumns(one).select(*rows.columns)
