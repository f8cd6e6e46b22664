"""Remove passages that already occur in an earlier document, by parsing documents into copied factors.

In the manner of relative Lempel-Ziv parsing, documents are read as a sequence of factors: runs of
words that also stand in some reference. References are blocks of documents in the order of their ids.

1. Each block is indexed by the hashes of its phrases (13 consecutive words).
2. The phrases of all blocks meet by hash. Each block learns which of its phrases an earlier block
   has, and the first such block. A phrase counts once per block, however often it is repeated.
3. Each block is parsed against that index and its own earlier documents. A factor starts at a phrase
   that is known and goes on while the next phrases are known from the same reference. Where it ends,
   parsing looks at the phrases that cross the boundary: they may be known from another reference.

A factor has at least one phrase, so shorter matches stay in the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import block_of, text_bytes
from salesmart.llm.words import hash_phrases, hash_words

PHRASE_WORDS = 13
# Text per block, and text whose phrases meet in one task: what a small worker can hold many times over.
BLOCK_BYTES, MEETING_BYTES = 8 << 20, 16 << 20


def remove_repeated_passages(docs: DataFrame, phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_removed, factors and text, the words that stay.

    A word is removed if it belongs to `phrase_words` consecutive words that also start in a document
    with a smaller doc_id. All documents are compared as they came in. The remaining words are joined by
    single spaces. `factors` are the removed runs as (start, words, reference), where the reference is
    the number of the block that had them first. A null text has no words. Rows without doc_id count
    as one last document; rows that share a doc_id are not compared with each other.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    size = text_bytes(docs)
    blocked = docs.select(block_of(docs, size // block_bytes).alias("block"), "doc_id", "text")
    bits = max(0, math.ceil(math.log2(max(1, size / MEETING_BYTES))))
    shared = (blocked.groupBy("block")
              .applyInArrow(lambda table: index_block(table, phrase_words, bits), "part int, block int, phrases binary")
              .groupBy("part").applyInArrow(meet, "block int, phrases binary, origins binary"))
    return blocked.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        lambda own, known: parse_block(own, known, phrase_words),
        f"doc_id {key}, n_words bigint, n_removed bigint, "
        "factors array<struct<start:bigint,words:bigint,reference:int>>, text string")


def index_block(table: pa.Table, length: int, bits: int) -> pa.Table:
    """The phrases of one block, without repeats, dealt by their first bits."""
    phrases = np.unique(hash_phrases(*hash_words(table["text"]), length)[0])
    bounds = np.searchsorted(phrases >> np.uint64(63 - bits) >> np.uint64(1), np.arange((1 << bits) + 1))
    parts = [(i, phrases[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.table({"part": pa.array([i for i, _ in parts], pa.int32()),
                     "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()),
                     "phrases": pa.array([x for _, x in parts], pa.binary())})


def meet(table: pa.Table) -> pa.Table:
    """For each block, its phrases that an earlier block has, and the first block that has them."""
    table = table.sort_by("block")
    lists = table["phrases"].to_pylist()
    phrases = np.frombuffer(b"".join(lists), np.uint64)
    blocks = np.repeat(table["block"].to_numpy().astype(np.int32), [len(x) // 8 for x in lists])
    order = np.argsort(phrases, kind="stable")
    phrases, blocks = phrases[order], blocks[order]
    new = np.concatenate([[True], phrases[1:] != phrases[:-1]])
    firsts = np.flatnonzero(new)
    origins = np.repeat(blocks[firsts], np.diff(firsts, append=len(phrases)))
    phrases, blocks, origins = phrases[~new], blocks[~new], origins[~new]
    order = np.argsort(blocks, kind="stable")
    phrases, blocks, origins = phrases[order], blocks[order], origins[order]
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    cuts = list(zip(starts, [*starts[1:], len(blocks)]))
    return pa.table({"block": pa.array(blocks[starts], pa.int32()),
                     "phrases": pa.array([phrases[a:b].tobytes() for a, b in cuts], pa.binary()),
                     "origins": pa.array([origins[a:b].tobytes() for a, b in cuts], pa.binary())})


def parse_block(own: pa.Table, known: pa.Table, length: int) -> pa.Table:
    own = own.sort_by("doc_id")
    words, offsets = hash_words(own["text"])
    phrases, starts = hash_phrases(words, offsets, length)
    origin = np.full(len(phrases), -1, np.int32)
    # What an earlier document of this block has; equal ids aren't earlier.
    ids = own["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    _, first, same = np.unique(phrases, return_index=True, return_inverse=True)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    if len(phrases):
        origin[ids[rows] > ids[rows[first]][same]] = own["block"][0].as_py()
    if len(known) and len(phrases):
        index = np.frombuffer(b"".join(known["phrases"].to_pylist()), np.uint64)
        blocks = np.frombuffer(b"".join(known["origins"].to_pylist()), np.int32)
        order = np.argsort(index)
        at = np.minimum(np.searchsorted(index[order], phrases), len(index) - 1)
        hit = index[order][at] == phrases
        origin[hit] = blocks[order][at[hit]]
    # Factors: as long as the phrases go on, one after the other, with the same reference.
    found = np.flatnonzero(origin >= 0)
    where, reference = starts[found], origin[found]
    begins = np.ones(len(found), bool)
    begins[1:] = (np.diff(where) != 1) | (np.diff(reference) != 0) | (np.diff(rows[found]) != 0)
    begins = np.flatnonzero(begins)
    ends = np.append(begins[1:], len(found))[:len(begins)] - 1
    in_row = rows[found][begins]
    factors = pa.StructArray.from_arrays(
        [pa.array(where[begins] - offsets[in_row]), pa.array(where[ends] - where[begins] + length), pa.array(reference[begins])],
        names=["start", "words", "reference"])
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, where[begins], 1)
    np.add.at(depth, where[ends] + length, -1)
    stays = np.cumsum(depth)[:-1] == 0
    removed = np.concatenate([[0], np.cumsum(~stays)])
    return pa.table({
        "doc_id": own["doc_id"], "n_words": np.diff(offsets), "n_removed": np.diff(removed[offsets]),
        "factors": pa.ListArray.from_arrays(pa.array(np.searchsorted(in_row, np.arange(len(own) + 1)), pa.int32()), factors),
        "text": pa.array(list(remaining(own["text"], offsets, stays)), pa.binary()).cast(pa.string())})


def remaining(texts: pa.ChunkedArray, offsets: np.ndarray, stays: np.ndarray) -> Iterator[bytes]:
    for text, a, b in zip(texts, offsets, offsets[1:]):
        words = (text.as_py() or "").encode().split()
        yield b" ".join(words if stays[a:b].all() else compress(words, stays[a:b].tolist()))
