"""Fingerprints of texts that can be updated paragraph by paragraph.

A paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors
modulo powers of two. So it doesn't depend on their order, and a paragraph is inserted or deleted by
adding or subtracting its vector. The first part of the vector tells whether texts are equal. The
second part counts the bits of hashed phrases, and its angle tells how much two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.blocks import block_of, text_bytes

# The first part: so many sums of so many bits.
WHOLE, WHOLE_BITS = 6, 48
# The second part: so many numbers with two counters of 31 bits each, and the number of phrases.
COUNTERS, COUNTER_BITS = 32, 31
# Letters of scripts without spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD = rf"[^\s{_UNSPACED}]+"
# A phrase starts at every word and has the next word of the line, too. Without spaces it starts at every letter and has four.
_PHRASES = rf"(?=([{_UNSPACED}]{{1,4}}|{_WORD}(?:[ \t]+{_WORD})?))(?:[{_UNSPACED}]|{_WORD})"
# Text per group of neighbouring documents.
GROUP_BYTES = 4 << 20


def low(x: Column, bits: int) -> Column:
    return x.bitwiseAND(F.lit((1 << bits) - 1))


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column, as an array of numbers; null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    zeros = lambda n: F.array_repeat(F.lit(0).cast("bigint"), n)
    whole = F.aggregate(
        F.filter(F.split(text, "\n"), lambda p: p != ""), zeros(WHOLE),
        lambda sums, p: F.transform(sums, lambda x, i: low(x + low(F.xxhash64(i, p), WHOLE_BITS), WHOLE_BITS)))
    phrases = F.transform(F.regexp_extract_all(text, F.lit(_PHRASES), F.lit(1)), lambda p: F.xxhash64(p))
    count = lambda hashes, bit: F.aggregate(
        hashes, F.lit(0).cast("bigint"),
        lambda sum_, h: sum_ + F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(1 << COUNTER_BITS | 1)))
    # As the variable of a function, the phrases are hashed once and not for each counter.
    counters = F.transform(F.array(phrases), lambda hashes: F.array(
        *(count(hashes, bit) for bit in range(COUNTERS)), F.size(hashes).cast("bigint")))
    return F.concat(whole, F.get(counters, F.lit(0)))


def combined(a: str, b: str, sign: int = 1) -> Column:
    """The fingerprint of a text with another one's paragraphs inserted, or deleted if `sign` is -1."""
    return F.zip_with(
        F.transform(a, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), F.col(b),
        lambda x, y: F.when(x["i"] < WHOLE, low(x["x"] + sign * y, WHOLE_BITS)).otherwise(x["x"] + sign * y))


def text_of(prints: str) -> Column:
    """A fingerprint as a string."""
    return F.array_join(F.transform(prints, lambda x: F.lower(F.hex(x))), "-")


def likeness(a: str, b: str) -> Column:
    """From 0 to 1: 1 for equal paragraphs, else the cosine between the counters, which estimates the share in common."""
    def counters(x: str) -> Column:
        n = F.element_at(x, -1)
        both = F.slice(x, WHOLE + 1, COUNTERS)
        return F.concat(F.transform(both, lambda v: (2 * low(v, COUNTER_BITS) - n).cast("double")),
                        F.transform(both, lambda v: (2 * F.shiftrightunsigned(v, COUNTER_BITS) - n).cast("double")))

    total = lambda x: F.aggregate(x, F.lit(0.0), lambda sum_, v: sum_ + v)
    product = lambda x, y: total(F.zip_with(counters(x), counters(y), lambda v, w: v * w))
    size = F.sqrt(product(a, a)) * F.sqrt(product(b, b))
    angle = F.when(size > 0, product(a, b) / size).otherwise(0.0)
    return F.when(F.slice(a, 1, WHOLE) == F.slice(b, 1, WHOLE), 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(0.999), angle)))


def edited_by_next(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, text, edited, text_print and next_print.

    The next document is the one with the next smaller doc_id, and after the last one the first. `edited`
    is the text with its second half replaced by as many characters from the start of the next one.
    Null texts are empty. Rows without doc_id come last; rows with equal ids in order of their texts.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("block", block_of(rows.select(F.col("place").alias("doc_id")), text_bytes(docs) // GROUP_BYTES))
    # Each block also gets the first document of the block below it, which follows its own last one.
    tops = rows.groupBy("block").agg(F.max("place").alias("top"))
    above = F.coalesce(F.lead("block").over(Window.orderBy("block")), F.min("block").over(Window.partitionBy()))
    guests = (rows.drop("block").join(tops.select("top", above.alias("block")), F.col("place") == F.col("top"))
              .select("place", "doc_id", "text", "block", F.lit(True).alias("guest")))
    order = Window.partitionBy("block").orderBy("guest", F.desc("place"), "text")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("text_print", fingerprint("text"))
    found = both.withColumn("next", F.lead("text").over(order)).withColumn("next_print", F.lead("text_print").over(order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    return found.where("not guest").select("doc_id", "text", edited.alias("edited"), "text_print", "next_print")
