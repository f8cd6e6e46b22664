"""Judge documents by their own figures and by how often documents of their host fail.

A host with few documents says little, so its failure rate is drawn towards that of all hosts: the
beta prior's mean and weight come from how much the rates of the hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

FEWEST_WORDS = 50
MOST_REPEATED = 0.5
MOST_FAILING = 0.5
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def host_verdicts(docs: DataFrame, host: str, most_failing: float = MOST_FAILING) -> DataFrame:
    """Per row of `docs`: doc_id, host, the text's figures, base_failed, host_rate and kept.

    A text fails with fewer than 50 words, or if more than half of its words are in 3-word sequences
    that it has twice or more. host_rate is the host's share of failing documents, drawn towards
    the mean. A document is kept if it doesn't fail and its host's rate is at most `most_failing`.
    A null text has no words. Documents whose host is null are judged as one host.
    """
    figures = materialize(text_figures(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text"), "figures")
    hosts = figures.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("host").alias("of"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    return figures.join(rates, F.col("host").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "host", *_FIGURES, "host_rate", (~F.col("base_failed") & (F.col("host_rate") <= most_failing)).alias("kept"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's two parameters, by the moments of the hosts' rates."""
    row = hosts.agg(F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("failed") * F.col("failed") / F.col("n")),
                    F.sum(F.col("n").cast("double") * F.col("n"))).first()
    if not row[1]:
        return 1.0, 1.0
    count, n, failed, squares, sizes = map(float, row)
    mean = min(max(failed / n, 0.5 / n), 1 - 0.5 / n)
    within = mean * (1 - mean)
    # What the rates vary by beyond what hosts of their sizes would by chance.
    between = (squares - n * mean * mean - (count - 1) * within) / max(n - sizes / n, 1.0)
    weight = min(max(within / between - 1, 1.0), 1e4) if between > 0 else 1e4
    return mean * weight, (1 - mean) * weight


def text_figures(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    removed = lambda characters: F.length(F.translate(text, characters, ""))
    found = (docs.withColumn("words", words).withColumn("lines", lines)
             .withColumn("word_chars", removed(_SPACE).cast("bigint"))
             .withColumn("n_symbols", (F.length(text) - removed(SYMBOLS)).cast("bigint"))
             .withColumn("n_words", F.size("words").cast("bigint"))
             .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")))
    triples = F.transform("words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    found = found.withColumn("triples", F.sort_array(F.slice(triples, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    same = lambda x, i: F.coalesce(x["hash"] == F.get("triples", i)["hash"], F.lit(False))
    repeated = F.filter("triples", lambda x, i: same(x, i - 1) | same(x, i + 1))
    found = found.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    # Each repeated triple covers its words up to the start of the next one.
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(3), F.get("repeated", i + 1) - at))
    found = found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda a, x: a + x).cast("bigint"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).drop("words", "lines", "triples", "repeated")
