"""Rank all documents for each of a set of queries by their words.

The index has one row per block of documents: for every term, the documents that hold it and how often. A query
goes through its terms one at a time, the rarest first, and adds up scores in accumulators. Once the terms that are
left can't lift a new document to the k best, no more accumulators are made, and those there are go on exactly.
Blocks are searched where they lie, and only the best documents of each task are compared across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesmart.llm.blocks import text_bytes
from salesmart.llm.words import hash_words, text_slices
from salesmart.session import materialize

# A term is a run of ASCII letters and digits and of any other characters outside ASCII.
BETWEEN_TERMS = [c for c in range(128) if not chr(c).isalnum()]
BLOCK_BYTES = 16 << 20
# Queries are searched together up to this much text, so that a task can hold all of them.
QUERY_BYTES = 4 << 20

_POSTINGS = "lengths array<bigint>, terms array<bigint>, starts array<bigint>, places array<int>, counts array<int>"


@dataclass
class Queries:
    """Queries as positions in the sorted `terms` that they have in common, those of one query from `starts` on."""

    ids: pa.Array
    terms: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents of `docs` (doc_id, text) with the highest score above 0 for each of `queries` (item_id, text).

    Returns item_id, rank from 1, doc_id and score. With N documents that have terms, L terms in all of them and n in
    the document, a term that df documents have and this one has tf times gives w * (10**9 * tf // (1000 * tf + 8 * m)),
    where w = floor(1000 * ln((2N + 2) / (2 df + 1))) and m = 25 + 75 * n * N // L. Terms count as often as the query
    has them. Only A-Z are lower-cased. Equal scores are ranked by doc_id, a missing one last. Texts that are null or
    have no terms are never found. Repeated documents are found each; rows of `queries` with the same item_id are one query,
    in which equal rows count once. Other columns are ignored.
    """
    blocks = index(docs)
    parts = math.ceil(text_bytes(queries) / QUERY_BYTES) or 1
    asked = queries.select("item_id", "text").distinct().groupBy("item_id").agg(
        F.concat_ws(" ", F.array_sort(F.collect_list("text"))).alias("text"))
    found = [search_blocks(blocks, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k) for part in range(parts)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def index(docs: DataFrame) -> DataFrame:
    """One row per block of documents that have terms, in the order of their ids."""
    schema = StructType.fromDDL(f"ids array<{docs.schema['doc_id'].dataType.simpleString()}>, {_POSTINGS}")
    return materialize(docs.select("doc_id", "text").mapInArrow(index_batches, schema), "search-index", rows_at_once=1)


def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, BLOCK_BYTES):
        part = part.take(pc.sort_indices(part.column("doc_id")))
        words, offsets = hash_words(part.column("text"), lower=True, between=BETWEEN_TERMS)
        lengths = np.diff(offsets)
        some = np.flatnonzero(lengths)
        lengths = lengths[some]
        if not len(some):
            continue
        places = np.repeat(np.arange(len(some), dtype=np.int32), lengths)
        order = np.argsort(words, kind="stable")
        words, places = words[order], places[order]
        new_term = np.diff(words, prepend=~words[:1]) != 0
        first = np.flatnonzero(new_term | (np.diff(places, prepend=-1) != 0))
        starts = np.flatnonzero(new_term[first])
        columns = [part.column("doc_id").take(pa.array(some)), pa.array(lengths), pa.array(words[first][starts].view(np.int64)),
                   pa.array(np.append(starts, len(first))), pa.array(places[first]), pa.array(np.diff(first, append=len(words)).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
            names=["ids", "lengths", "terms", "starts", "places", "counts"])


def search_blocks(blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score) of the documents that are among the k best of their task."""
    asked = prepared(queries.toArrow())
    documents, terms = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    context = blocks.sparkSession.sparkContext
    known = context.broadcast(asked.terms)
    seen = (blocks.select("terms", "starts").mapInArrow(lambda batches: document_counts(batches, known.value), "place int, n bigint")
            .groupBy("place").agg(F.sum("n")).collect())
    weights = np.zeros(len(asked.terms), np.int64)
    for place, n in seen:
        weights[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    shared = context.broadcast((asked, weights))
    schema = StructType([queries.schema["item_id"], StructField("doc_id", blocks.schema["ids"].dataType.elementType), *StructType.fromDDL("score bigint")])
    return blocks.mapInArrow(lambda batches: search_batches(batches, *shared.value, documents, terms, k), schema)


def prepared(queries: pa.Table) -> Queries:
    words, offsets = hash_words(queries["text"], lower=True, between=BETWEEN_TERMS)
    terms, places = np.unique(words.view(np.int64), return_inverse=True)
    each = [np.unique(places[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]
    starts = np.cumsum([0, *(len(found) for found, _ in each)])
    empty = [np.empty(0, np.int64)]
    return Queries(queries["item_id"].combine_chunks(), terms, starts, np.concatenate(empty + [found for found, _ in each]),
                   np.concatenate(empty + [counts for _, counts in each]))


def located(block_terms: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted `terms` the block has, and where."""
    # A block's terms are in the order of their unsigned values.
    at = np.searchsorted(block_terms.view(np.uint64), terms.view(np.uint64))
    found = np.flatnonzero(block_terms[np.minimum(at, len(block_terms) - 1)] == terms)
    return found, at[found]


def document_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents of each task have each of the `terms`."""
    counts = np.zeros(len(terms), np.int64)
    for batch in batches:
        for row in range(len(batch)):
            found, at = located(numbers(batch, "terms", row), terms)
            counts[found] += np.diff(numbers(batch, "starts", row))[at]
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["place", "n"])


def numbers(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def search_batches(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, terms: int,
                   k: int) -> Iterator[pa.RecordBatch]:
    best = np.zeros((len(queries.ids), k), np.int64)  # of each query in the blocks so far, the lowest first
    for batch in batches:
        for row in range(len(batch)):
            lengths, starts, places, counts = (numbers(batch, name, row) for name in ("lengths", "starts", "places", "counts"))
            damping = 8 * (25 + 75 * lengths * documents // terms)
            found, at = located(numbers(batch, "terms", row), queries.terms)
            gains = {}
            for term, a, b in zip(found.tolist(), starts[at].tolist(), starts[at + 1].tolist()):
                gain = weights[term] * (1_000_000_000 * counts[a:b].astype(np.int64) // (1000 * counts[a:b].astype(np.int64) + damping[places[a:b]]))
                gains[term] = places[a:b], gain, int(gain.max())
            items, rows, scores = [], [], []
            for item, (a, b) in enumerate(zip(queries.starts, queries.starts[1:])):
                asked = [(*gains[term], times) for term, times in zip(queries.places[a:b].tolist(), queries.counts[a:b].tolist()) if term in gains]
                top, sums = accumulate(asked, len(lengths), best[item])
                best[item] = np.sort(np.concatenate([best[item], sums]))[-k:]
                items.append(np.full(len(top), item))
                rows.append(top)
                scores.append(sums)
            if items:
                ids = batch.column("ids")[row].values
                yield pa.RecordBatch.from_arrays(
                    [queries.ids.take(pa.array(np.concatenate(items))), ids.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(scores))],
                    names=["item_id", "doc_id", "score"])


def accumulate(terms: list[tuple[np.ndarray, np.ndarray, int, int]], size: int, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that may be among the best of a query, at most as many as `best` has, and their scores.

    `terms` has each term's documents, what it adds to them, the most that it adds, and how often the query has it.
    `best` has the highest scores known from other blocks, in order.
    """
    k = len(best)
    terms = sorted(terms, key=lambda term: len(term[0]))
    left = sum(most * times for _, _, most, times in terms)
    scores = np.zeros(size, np.int64)
    creating = True
    for places, gain, most, times in terms:
        if creating:
            least = best[0] if size < k else max(best[0], np.partition(scores, size - k)[size - k])
            creating = left >= least
        if creating:
            scores[places] += times * gain
        else:
            there = scores[places] > 0
            scores[places[there]] += times * gain[there]
        left -= most * times
    found = np.flatnonzero(scores >= max(1, best[0]))
    found = found[np.lexsort((found, -scores[found]))][:k]
    return found, scores[found]
