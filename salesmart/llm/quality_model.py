"""Score text quality by which of two dictionaries compresses a text better.

One zstandard dictionary is built from good and one from bad labelled texts. A text is compressed with
each. The difference of the two sizes, over the square root of the text's length, and how well the
text compresses at all, become a probability by logistic regression on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.words import text_slices

DICTIONARY_BYTES = 112 << 10
LEVEL = 3
CHUNK_CHARS = 2_000


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, chunks: int = 20_000) -> QualityModel:
    """Learn from at most `sample` rows of `labels` (doc_id, quality 0 or 1), chosen by a hash of doc_id.

    Half of them make the dictionaries: their whole texts are cut into chunks, of which a hash chooses at most
    `chunks`. The whole texts of the others set the weights. Without texts of both kinds the model scores everything alike.
    """
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality", (order % 2 == 0).alias("fits")
                                                                           ).orderBy(order).limit(sample)
    # The sample has a fixed number of rows, so it can go to every worker.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(CHUNK_CHARS))
    cut = texts.where("not fits").select("quality", "doc_id", "text", F.explode(starts).alias("start")).select(
        "quality", F.substring("text", F.col("start"), F.lit(CHUNK_CHARS)).alias("text"), F.xxhash64("doc_id", "start").alias("place"))
    made = cut.orderBy("place", "text").limit(chunks).collect()
    good, bad = (dictionary([r["text"].encode() for r in made if r["quality"] == q]) for q in (1, 0))
    rows = texts.where("fits").select("quality", "text").mapInArrow(
        lambda batches: measured(batches, good, bad), "quality int, gain double, ratio double").collect()
    known = np.array([tuple(r) for r in rows], float).reshape(-1, 3)
    return QualityModel(good, bad, logistic(known[:, 1:], known[:, 0]))


def score(docs: DataFrame, model: QualityModel, at_least: float = 0.7) -> DataFrame:
    """`docs` with score, the probability that the text is good, and predicted, 1 from `at_least` on, else 0.

    A null text is scored as an empty one. Columns of `docs` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    schema = StructType([*docs.schema, StructField("score", DoubleType())])
    scored = docs.mapInArrow(lambda batches: score_batches(batches, model), schema)
    return scored.withColumn("predicted", (F.col("score") >= at_least).cast("int"))


def dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few chunks to choose from: take them as they are
        return b"".join(texts)[-DICTIONARY_BYTES:]


def sizes(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """gain and ratio of each text."""
    def packer(data: bytes) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data) if data else None,
                                        write_content_size=False, write_dict_id=False)

    by_good, by_bad = packer(good), packer(bad)
    found = np.empty((len(texts), 2))
    for i, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        a, b, n = len(by_good.compress(data)), len(by_bad.compress(data)), max(1, len(data))
        found[i] = (b - a) / n ** 0.5, np.log(min(a, b) / n)
    return found


def measured(batches: Iterator[pa.RecordBatch], good: bytes, bad: bytes) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        found = sizes(part.column("text"), good, bad)
        yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                         names=["quality", "gain", "ratio"])


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method with a light penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1])
    for _ in range(rounds if len(set(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    if len(set(y)) == 1:
        w[0] = 3.0 if y[0] else -3.0
    return w


def score_batches(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        x = sizes(part.column("text"), model.good, model.bad) @ model.weights[1:] + model.weights[0]
        yield part.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))))
