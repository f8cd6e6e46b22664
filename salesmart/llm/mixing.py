"""Mix documents of several sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) times. The rest of its target
comes from a sample without repeats: each document gets a random number u, fixed by its id, and is
ranked by the odds of u divided by the odds of being included. Documents are taken in that order until
the words are used up; of the last one, only the words that are still missing are taken.

The place where a source's sample ends is found from sums over ranges of ranks. Only the range in which
it lies is sorted, so a source with a large share of all documents needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from salesmart.operators.keys import KEY, rank_rows
from salesmart.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
RANGES = 4096
NEW = ("size", "source_size", "target", "copies", "part")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """`docs` with size, source_size, target, copies and part.

    The mix takes a document `copies` times, and the first `part` words of it once more. Sizes are words; a
    null text has none and is never taken. Sources have the weights in turn, by code point, with null
    as the last source. They share the size of all documents by weight, but none gets more than `most`
    times its own size; what is above goes to the others. Rows with equal doc_id are taken alike.
    Columns of `docs` with the names of new ones are replaced.
    """
    docs = docs.drop(*NEW)
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    targets = source_targets(sized, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(
        targets.withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    place = pareto_place(F.col("wanted") / F.greatest("source_size", F.lit(1)), seed)
    ranked = materialize(
        with_source(sized, targets).where("wanted >= 1 and size > 0").withColumn("place", place)
        .select("doc_id", "source", "size", "wanted", "place", F.floor(F.col("place") * RANGES).alias("range")), "places")
    # The range of places in which a source's words are used up, and the words before it.
    up_to = Window.partitionBy("source").orderBy("range")
    ranges = (ranked.groupBy("source", "range", "wanted").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
              .where("before <= wanted and before + words > wanted").select("source", F.col("range").alias("last"), "before"))
    # In it, the first document that no longer fits, and how many words are missing before it.
    within = Window.partitionBy("source").orderBy("place", "doc_id")
    missing = F.col("wanted") - F.col("sum") + F.col("size")
    ends = materialize(
        with_source(ranked, ranges).where("range = last").withColumn("sum", F.col("before") + F.sum("size").over(within))
        .where("sum > wanted").groupBy("source").agg(F.min(F.struct("place", "doc_id", missing.alias("missing"))).alias("end")), "ends")
    plan = materialize(with_source(targets, ends), "mix")
    here, end = F.struct(place.alias("place"), "doc_id"), F.struct("end.place", "end.doc_id")
    sampled = (F.col("wanted") >= 1) & (F.col("end").isNull() | (here < end))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("bigint")).otherwise(0)
    part = F.when((F.col("size") > 0) & (here == end), F.floor("end.missing")).otherwise(0)
    return with_source(docs.withColumn("size", word_count()), plan).select(
        *docs.columns, "size", "source_size", "target", copies.cast("bigint").alias("copies"), part.cast("bigint").alias("part"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken; a part has its words joined by single spaces."""
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda word: word != "")
    columns = [c for c in docs.columns if c not in NEW]
    texts = F.concat(F.array_repeat("text", F.col("copies").cast("int")),
                     F.when(F.col("part") > 0, F.array(F.array_join(F.slice(words, 1, F.col("part").cast("int")), " ")))
                     .otherwise(F.array().cast("array<string>")))
    return docs.select(*[c for c in columns if c != "text"], F.explode(texts).alias("text")).select(*columns)


def with_source(rows: DataFrame, more: DataFrame) -> DataFrame:
    """`rows` with the columns that `more` has for their source; null is a source as well."""
    return rows.join(more.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def pareto_place(share: Column, seed: int) -> Column:
    """odds(u) / odds(share) as a number from 0 to 1, for the random number u of the row's doc_id."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    share = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    return u * (1 - share) / (u * (1 - share) + (1 - u) * share)


def source_targets(sized: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """(source, source_size, target), with what exceeds a source's limit shared out by weight again."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("none", F.col("source").isNull())
    turn = (F.col(KEY) - 1) % len(weights) + 1
    ranked = rank_rows(sources, ["none", "source"], "sources").keyed().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    limit, weight = most * F.col("source_size"), F.col("weight")
    total, shares = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    each, full = (total or 0) / (shares or 1), 0
    # Every round finds more sources at their limit, until none is above.
    while True:
        above = limit < each * weight
        taken, shares, now = ranked.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, weight)), F.count_if(above)).first()
        if now == full or not shares:
            break
        each, full = (total - taken) / shares, now
    return ranked.select("source", "source_size", F.least(limit.cast("double"), each * F.col("weight")).alias("target"))
