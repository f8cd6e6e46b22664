"""Turn a folder of documents into packed training sequences, in five stages.

`run(spark, data_dir)` applies the stages to the folder's `documents`. Every stage's result is written
to the shared checkpoint storage, and the next stage reads it from there.

Documents have doc_id, text and source; a stage carries all other columns along, whatever their names. Null and empty
texts pass every stage: they are no near-duplicates of each other, have no secrets, and are first left out by the mix, which takes
words. Repeated rows are near-duplicates. An empty table gives an empty table.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import quality_model
from salesmart.llm.mixing import mix_sources, mixed
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.packing import pack
from salesmart.llm.secret_scan import scan_secrets
from salesmart.session import materialize

# Below this probability of being good, a document is dropped. A doubtful one stays.
LEAST_QUALITY = 0.3
# The columns that stages read.
READ = ("doc_id", "text", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_others(stage: Stage) -> Stage:
    """The stage with all columns that it doesn't read in a single one, so that none has a name that the stage itself uses."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read = [c for c in READ if c in docs.columns]
        others = [c for c in docs.columns if c not in READ]
        packed = docs.select(*read, F.struct(*[F.col(f"`{c}`") for c in others]).alias("carried")) if others else docs
        found = stage(spark, packed, data_dir)
        return found.select(*[F.col(c) if c in READ else F.col("carried")[c].alias(c) for c in docs.columns])
    return run_stage


def counting_characters(stage: Stage) -> Stage:
    """The stage with n_chars brought in line with the texts that it changes, if documents have that column."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        found = stage(spark, docs, data_dir)
        return found.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else found
    return run_stage


@carrying_others
def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject; it learns from the folder's `labels`."""
    model = quality_model.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


@carrying_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id can be missing or stand for several rows.
    """
    rows = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(groups.join(first, "row", "left_anti"), "row", "left_anti").select(*docs.columns)


@counting_characters
@carrying_others
def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with <secret> in place of passwords, tokens and keys."""
    return scan_secrets(docs).withColumn("text", F.col("redacted")).select(*docs.columns)


@counting_characters
@carrying_others
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their place in sequences of 4096 tokens."""
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
