"""Tell a text's language by its words, and by parts of words where they are unknown.

A known word counts by the logarithm of its frequency in each language. An unknown word counts by the
longest of its character n-grams that the known words have.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frequent import even_share, most_frequent
from salesmart.llm.words import text_slices
from salesmart.session import materialize

LONGEST = 5
# Unknown words that a task remembers.
REMEMBERED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Rows of `scores` belong to the words, then to the n-grams; columns to the languages."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def train(docs: DataFrame, sample: int = 20_000, vocabulary: int = 50_000) -> LanguageModel:
    """Learn from about `sample` rows of `docs` with a lang and a text, chosen by a hash of doc_id.

    About `vocabulary` words are kept, the most frequent ones of each language, with their frequency in all.
    Rows and words are shared evenly among the languages, so a rare language is learned however many
    rows the others have.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").agg(F.count("*")).collect())
    most = even_share(sizes.values(), sample)
    shares = docs.sparkSession.createDataFrame([(lang, min(1.0, most / n)) for lang, n in sizes.items()], "lang string, share double")
    chosen = labelled.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40)) < F.col("share") * (1 << 40))
    words = materialize(chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("word", "lang").agg(F.count("*").alias("n")), "words")
    kept = most_frequent(words, vocabulary, "lang").select("word")
    rows = sorted(words.join(kept, "word", "left_semi").groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("by")).collect(),
                  key=lambda row: row["word"])
    languages = sorted({lang for r in rows for lang, _ in r["by"]})
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(rows), len(languages)))
    parts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for i, row in enumerate(rows):
        for lang, n in row["by"]:
            counts[i, column[lang]] = n
        # Unknown words are like rare ones: a word counts little more for being frequent.
        weight = np.log1p(counts[i])
        for gram in grams_of(row["word"]):
            parts[gram] += weight
    tables = [counts]
    for size in range(1, LONGEST + 1):
        rows_of_size = [v for k, v in parts.items() if len(k) == size]
        tables.append(np.array(rows_of_size).reshape(len(rows_of_size), len(languages)))
    names = [k for size in range(1, LONGEST + 1) for k in parts if len(k) == size]
    return LanguageModel(languages, {r["word"]: i for i, r in enumerate(rows)},
                         {k: len(rows) + i for i, k in enumerate(names)}, np.concatenate([*map(log_shares, tables)]))


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log frequencies within each language, less their mean over the languages."""
    shares = np.log((counts + 0.1) / (counts.sum(0) + 0.1 * len(counts) + 1e-9))
    return shares - shares.mean(1, keepdims=True) if counts.size else shares


def grams_of(word: str) -> Iterator[str]:
    """All n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    for size in range(1, LONGEST + 1):
        for i in range(len(marked) - size + 1):
            yield marked[i:i + size]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred and score, the probability of that language.

    A text that is null or has no letter gets `und` and 0. Only `text` is looked at.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: predict_batches(batches, model), f"doc_id {key}, lang_pred string, score double")


def predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    known, scores = dict(model.words), model.scores
    for part in text_slices(batches, 2 << 20):
        if len(known) > len(model.words) + REMEMBERED_WORDS:
            known, scores = dict(model.words), model.scores
        texts = [_WORD.findall((text or "").lower()) for text in part.column("text").to_pylist()]
        new = list(set().union(*texts) - known.keys())
        if new:
            known.update(zip(new, range(len(scores), len(scores) + len(new))))
            scores = np.concatenate([scores, backed_off(new, model)])
        languages, chances = [], []
        for words in texts:
            if not model.languages or not any(c.isalpha() for word in words for c in word):
                languages.append("und")
                chances.append(0.0)
                continue
            total = scores[[known[word] for word in words]].sum(0)
            best = int(total.argmax())
            languages.append(model.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                                         names=["doc_id", "lang_pred", "score"])


def backed_off(words: list[str], model: LanguageModel) -> np.ndarray:
    """Scores of unknown words: the mean of their longest known n-grams."""
    rows, sizes = [], []
    for word in words:
        marked, found = f"<{word}>", []
        for size in range(LONGEST, 0, -1):
            found = [model.grams[g] for i in range(len(marked) - size + 1) if (g := marked[i:i + size]) in model.grams]
            if found:
                break
        rows += found
        sizes.append(len(found))
    sums = np.concatenate([np.zeros((1, len(model.languages))), model.scores[rows].cumsum(0)]) if rows else np.zeros((1, len(model.languages)))
    ends = np.cumsum(sizes)
    return (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)[:, None]
