"""The operators applied to a folder's `documents` table, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language_model, languages, personal_data, quality_model
from salesmart.llm.collocations import collocations
from salesmart.llm.fingerprints import edited_by_next, fingerprint, likeness, text_of
from salesmart.llm.host_rules import host_verdicts
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.packing import pack
from salesmart.llm.personal_data import find_personal_data
from salesmart.llm.ranked_search import search
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.secret_scan import BASE_KINDS, scan_secrets


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(parts: int) -> Column:
    """A fixed share of one in `parts` documents, never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents that aren't held out."""
    docs = documents(spark, data_dir)
    model = language_model.train(docs.where(~held_out(7)))
    return language_model.score(docs, model).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates by word pairs, and whether it stays."""
    return near_duplicates(documents(spark, data_dir), shingle_words=2)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 and more words that an earlier document has."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, data_dir), tokenizer, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "source")


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line figures of every document, and whether it and its source are good enough."""
    return host_verdicts(documents(spark, data_dir), host="source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its text with the second half replaced, and how alike they are."""
    found = edited_by_next(documents(spark, data_dir)).withColumn("edited_print", fingerprint("edited"))
    return found.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        text_of("text_print").alias("fingerprint"), text_of("edited_print").alias("edited_fingerprint"),
        likeness("text_print", "edited_print").alias("near_edited"), likeness("text_print", "next_print").alias("near_next"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = documents(spark, data_dir)
    model = languages.train(docs.where(~held_out(4)))
    return languages.predict(docs, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind, and where."""
    return span_digests(scan_secrets(documents(spark, data_dir).select("doc_id", "text")), BASE_KINDS)


def span_digests(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """The number of spans of each base kind, a checksum of where these are, and a list of all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base_kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of those that aren't held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(4))
    return quality_model.score(docs.select("doc_id", "text"), quality_model.train(docs, labels)).select(
        "doc_id", held_out(4).alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language of the documents."""
    return collocations(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: how many spans of the main kinds, and where all of them are."""
    return span_digests(find_personal_data(documents(spark, data_dir).select("doc_id", "text")), personal_data.BASE_KINDS)
