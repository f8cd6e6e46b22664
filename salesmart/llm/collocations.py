"""Find phrases of two to four words that occur together more often than their parts would suggest.

Counts are kept as stripes: every phrase has a counter of the words that follow it. Tasks build the
stripes of their own texts, and the counters of one phrase are added up word by word. The merged stripes give the
counts of the phrases one word longer, the totals that these are compared with, and the longest phrases that
cover shorter ones. Phrases grow by one word at a time, and only from parts that are frequent themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import hash_words, mix, text_slices
from salesmart.session import materialize

LEAST_COUNT = 30
# A phrase is part of a longer one that occurs this often for every 100 occurrences of its own.
COVERED_PERCENT = 80
# Words that a task counts before it passes the counts on.
HELD_WORDS = 1_000_000
SLICE_BYTES = 8 << 20
# Rows that a task passes on together.
SENT_ROWS = 50_000
# Phrases with more than this share of all words have their stripes cut into sections; there are at most 5,000 of them.
LONG_STRIPE = 1 / 5_000
SECTION_BITS = 6
# Tasks know frequent phrases by one bit each, in a map of at most 2 ** 30 bits. More phrases only make it less selective.
MOST_MAP_BITS = 30

_BREAKS = "[.,;:!?\n\x0b\x0c\r]"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, top: int = 2_000, least_count: int = LEAST_COUNT, longest: int = 4) -> DataFrame:
    """The `top` phrases of each language of `docs` (text, lang), the most strongly bound first.

    Phrases don't reach over `.,;:!?` or line ends; A-Z count as a-z. A phrase that occurs a times, at least
    `least_count`, is cut in two where its parts, which occur l and r times, bind it least: score = 2000000 * a // (l + r).
    A phrase that mostly occurs inside a longer one is left out. Equal scores are ranked by a, then by the phrase.

    Returns lang, rank from 1, phrase, a, l, r, n (all words of the language) and score. A null lang is `und`. Null
    and empty texts have no phrases. Repeated texts count each time. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    vocabulary = materialize(
        docs.mapInArrow(count_words, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = vocabulary.where(F.col("n") >= least_count).mapInArrow(with_ids, "lang string, phrase string, n bigint, id bigint")
    levels = [materialize(frequent, "phrases-1")]
    occurrences = vocabulary.agg(F.sum("n")).first()[0] or 0
    for size in range(1, longest):
        levels.append(materialize(longer(docs, size, levels[-1], levels[0], least_count, occurrences), f"phrases-{size + 1}"))
    return ranked(levels, totals, top)


def longer(docs: DataFrame, size: int, phrases: DataFrame, words: DataFrame, least_count: int, occurrences: int) -> DataFrame:
    """The frequent phrases one word longer than `phrases`, which have `size` words: lang, phrase, n and id."""
    context = docs.sparkSession.sparkContext
    known = context.broadcast(bit_map(phrases))
    long = context.broadcast(np.sort(np.array(
        [r["id"] for r in phrases.where(F.col("n") > occurrences * LONG_STRIPE).select("id").collect()], np.int64).view(np.uint64)))
    stripes = docs.mapInArrow(lambda batches: count_followers(batches, size, known.value, long.value),
                              "prefix bigint, section int, words array<bigint>, counts array<int>")
    merged = (stripes.repartition("prefix", "section")
              .select("prefix", "section", F.explode(F.arrays_zip("words", "counts")).alias("follower"))
              .groupBy("prefix", "section", F.col("follower.words").alias("word")).agg(F.sum("follower.counts").alias("n"))
              .where(F.col("n") >= least_count))
    found = (merged.join(phrases.select(F.col("id").alias("prefix"), "lang", "phrase"), "prefix")
             .join(words.select(F.col("id").alias("word"), F.col("phrase").alias("last")), "word"))
    return found.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n", "prefix", "word").mapInArrow(
        extended, "lang string, phrase string, n bigint, id bigint")


def ranked(levels: list[DataFrame], totals: DataFrame, top: int) -> DataFrame:
    """The best phrases of all `levels` but the first, by how their parts bind them."""
    counts = levels[0]
    for level in levels[1:-1]:
        counts = counts.union(level)
    counts = counts.select("lang", "phrase", "n")
    found = levels[1]
    for level in levels[2:]:
        found = found.union(level)
    found = found.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    inner = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
    covers = found.where(size > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = found.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    bound = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
             .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")))
    weakest = bound.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest")).select("lang", "phrase", "weakest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def bit_map(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for the ids of `phrases`, and for few others."""
    bits = min(MOST_MAP_BITS, max(16, math.ceil(math.log2(16 * phrases.count() + 1))))
    place = F.col("id").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    pages = phrases.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in pages.collect():
        page = np.frombuffer(row["bits"], np.uint8)
        start = (row["page"] - 1) * 4096
        out[start:start + len(page)] = page[:len(out) - start]
    return out


def in_map(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    places = ids & np.uint64(8 * len(bits) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def pieces(part: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """The stretches of text that phrases stay within, and the row that each is from."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part.column("text"), "")), _BREAKS)
    return split.flatten(), pc.list_parent_indices(split)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each word."""
    for part in text_slices(batches, SLICE_BYTES):
        found, rows = pieces(part)
        split = pc.ascii_split_whitespace(found)
        langs = part.column("lang").dictionary_encode()
        lang = langs.indices.take(rows.take(pc.list_parent_indices(split)))
        counts = pa.table({"lang": lang, "phrase": split.flatten()}).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
        counts = counts.filter(pc.not_equal(counts["phrase"], "")).combine_chunks()
        for found in counts.to_batches():
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(found["lang"]), found["phrase"], found["count_all"]], names=["lang", "phrase", "n"])


def language_keys(langs: pa.Array) -> np.ndarray:
    """A number for the language of each row."""
    coded = langs.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the ids that `word_ids` gives them."""
    for batch in batches:
        ids = mix(hash_words(batch.column("phrase"))[0] ^ language_keys(batch.column("lang")))
        yield batch.append_column("id", pa.array(ids.view(np.int64)))


def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, word = (batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64) for name in ("prefix", "word"))
        yield batch.select(["lang", "phrase", "n"]).append_column("id", pa.array(extend(prefix, word).view(np.int64)))


def extend(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of phrases with one more word."""
    return mix(phrases * _BASE + words)


def count_followers(batches: Iterator[pa.RecordBatch], size: int, known: np.ndarray, long: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stripes of known phrases of `size` words, where the phrase that ends with the next word is known, too."""
    held, waiting = [], 0
    for part in text_slices(batches, SLICE_BYTES):
        found, rows = pieces(part)
        words, offsets = hash_words(found)
        piece = np.repeat(np.arange(len(found)), np.diff(offsets))
        words = mix(words ^ language_keys(part.column("lang"))[rows.to_numpy(zero_copy_only=False)][piece])
        phrases = words
        for more in range(1, size):
            phrases = extend(phrases[:-1], words[more:])
        frequent = in_map(phrases, known)
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:-size] == piece[size:])) if len(words) > size else np.empty(0, np.int64)
        held.append((phrases[at], words[at + size]))
        waiting += len(at)
        if waiting >= HELD_WORDS:
            yield from stripes(held, long)
            held, waiting = [], 0
    if waiting:
        yield from stripes(held, long)


def stripes(held: list[tuple[np.ndarray, np.ndarray]], long: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per phrase, or per section of a long stripe, with the words that follow and how often."""
    prefix, word = (np.concatenate(part) for part in zip(*held))
    order = np.lexsort((word, prefix))
    prefix, word = prefix[order], word[order]
    first = np.flatnonzero((np.diff(prefix, prepend=~prefix[:1]) != 0) | (np.diff(word, prepend=word[:1]) != 0))
    counts = np.diff(first, append=len(word))
    prefix, word = prefix[first], word[first]
    section = np.zeros(len(prefix), np.int32)
    if len(long):
        cut = long[np.minimum(np.searchsorted(long, prefix), len(long) - 1)] == prefix
        section[cut] = word[cut] >> np.uint64(64 - SECTION_BITS)
    starts = np.flatnonzero((np.diff(prefix, prepend=~prefix[:1]) != 0) | (np.diff(section, prepend=0) != 0))
    ends = pa.array(np.append(starts, len(prefix)).astype(np.int32))
    found = pa.RecordBatch.from_arrays(
        [pa.array(prefix[starts].view(np.int64)), pa.array(section[starts]), pa.ListArray.from_arrays(ends, pa.array(word.view(np.int64))),
         pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], names=["prefix", "section", "words", "counts"])
    for start in range(0, len(found), SENT_ROWS):
        yield found.slice(start, SENT_ROWS)
