"""Groups of near-duplicate documents: MinHash signatures joined by Hamming distance, links checked exactly.

1. Each document becomes its set of word shingles and a signature of 48 MinHash symbols. Documents
   with equal sets go on as one.
2. Two signatures that differ in at most 23 symbols have, among 12 chunks of 4 symbols, one with at
   most one difference. So each signature is filed under every chunk with every one of its symbols
   left out, and all such pairs meet. Sets with a Jaccard similarity of 0.8 differ in 9.6 symbols on
   average and in over 23 about three times in a million.
3. Signatures that meet and are close form clusters. The shingle sets of a cluster are compared
   exactly. A cluster too large for one task is cut into blocks, and each pair of blocks is a task.
4. Linked documents are grouped into components.

Nothing is emitted per pair: tasks return the links that join their documents into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.words import hash_phrases, hash_words, mix, text_slices
from salesmart.session import materialize

CHUNKS, SYMBOLS = 12, 4
FARTHEST = 2 * CHUNKS - 1
# Buckets with more signatures are taken as one cluster without looking at distances.
COMPARED = 2_000
# Shingles that one task compares, unless two documents alone have more.
BLOCK_SHINGLES = 1_000_000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of `shingle_words` consecutive words (A-Z as a-z) have at least
    `percent` of their union in common. component_id is the smallest doc_id that links lead to, and the
    document with that id is kept. A text with fewer words than a shingle has is one shingle; one
    without words, or null, is linked with nothing. Rows without doc_id are kept and have no component.
    `percent` must be 80 or more, which the signature is made for.
    """
    if percent < 80:
        raise ValueError("the signature finds pairs with a similarity of 80 percent or more")
    key = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        lambda batches: sign(batches, shingle_words),
        f"doc_id {key}, n_shingles bigint, set_a bigint, set_b bigint, signature binary"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    sets = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                       .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "sets")
    filed = sets.select("first_id", "signature").mapInArrow(file_signatures, f"key bigint, id {key}, signature binary")
    close = filed.repartition("key").sortWithinPartitions("key").mapInArrow(close_links, f"a {key}, b {key}")
    clusters = components(close)
    links = exact_links(docs, clusters, shingle_words, percent, block_shingles, key)
    groups = components(links).withColumnRenamed("node", "first_id")
    found = sets.drop("signature").join(groups, "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component"))
    out = signed.drop("signature").join(found, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 48-bit hashes, and where each text's shingles start."""
    words, offsets = hash_words(texts, lower=True)
    hashes, starts = hash_phrases(words, offsets, length)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = counts[short].astype(np.uint64)
    for i in range(length - 1):
        more = counts[short] > i
        whole[more] = mix(whole[more] + words[offsets[short[more]] + i])
    both = np.concatenate([rows, short]).astype(np.uint64) << np.uint64(48)
    both = np.unique(both | np.concatenate([hashes, whole]) >> np.uint64(16))
    return both & np.uint64((1 << 48) - 1), np.searchsorted(both >> np.uint64(48), np.arange(len(texts) + 1))


def sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
    for part in text_slices(batches):
        found, starts = shingles(part.column("text"), length)
        sizes, values = np.diff(starts), mix(found + np.uint64(1))
        filled = np.flatnonzero(sizes)
        signature = np.zeros((len(part), len(factors)), np.uint16)
        totals = np.zeros((2, len(part)), np.uint64)
        if len(filled):
            at = starts[:-1][filled]
            for k, factor in enumerate(factors):
                signature[filled, k] = mix(np.minimum.reduceat(values * factor, at)) >> np.uint64(48)
            totals[0, filled] = np.add.reduceat(values, at)
            totals[1, filled] = np.add.reduceat(mix(values + np.uint64(1)), at)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in totals),
             pa.array([x.tobytes() for x in signature], pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def file_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature under the hash of every chunk less one of its symbols."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            signature = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(len(part), -1)
            # For distances the low half of each symbol is enough: unequal symbols rarely share it.
            short = pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary())
            for chunk in range(CHUNKS):
                for left_out in range(SYMBOLS):
                    key = np.full(len(part), chunk * SYMBOLS + left_out + 1, np.uint64)
                    for i in range(SYMBOLS):
                        if i != left_out:
                            key = mix(key << np.uint64(16) | signature[:, chunk * SYMBOLS + i])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), part.column(0), short], names=["key", "id", "signature"])


def close_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all signatures of a key which are close to each other; rows come in order of the key.

    All signatures of a key with more than COMPARED are linked, as the exact comparison follows anyway.
    """
    kept, long = None, False
    for batch in batches:
        table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        keys = table["key"].to_numpy()
        if long:
            # These rows still belong to the long key whose first row was kept.
            end = int(np.argmax(keys != keys[0])) if keys[-1] != keys[0] else len(keys)
            yield star(table["id"], np.zeros(end, np.int64), np.arange(end))
            if end == len(keys):
                kept = table.slice(0, 1)
                continue
            table, keys, long = table.slice(end), keys[end:], False
        last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if last:
            yield from links_of(table.slice(0, last))
        elif len(table) > COMPARED:
            # The key may go on: link what has come to its first row, and keep that row for the others.
            yield star(table["id"], np.zeros(len(table), np.int64), np.arange(len(table)))
            kept, long = table.slice(0, 1), True
            continue
        kept = table.slice(last)
    if kept is not None and not long:
        yield from links_of(kept)


def star(ids: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    ids = ids.combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])


def links_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
    keys = table["key"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(starts, append=len(keys))
    first = np.repeat(starts, sizes)
    shared = np.flatnonzero(np.repeat(sizes > 1, sizes))
    if not len(shared):
        return
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(keys), -1)
    near = np.zeros(len(keys), bool)
    near[shared] = (signature[shared] != signature[first[shared]]).sum(1) <= FARTHEST
    near |= np.repeat(sizes > COMPARED, sizes)
    a, b = [first[near]], [np.flatnonzero(near)]
    # Where some are far from the first signature, look for others that they are close to.
    apart = np.add.reduceat(~near & (np.repeat(sizes, sizes) > 2), starts)
    for start, size in zip(starts[apart > 0], sizes[apart > 0]):
        rows = np.arange(start, start + size)
        waiting, ready = rows[~near[rows]], list(rows[near[rows]])
        while len(waiting):
            at = ready.pop() if ready else waiting[0]
            close = (signature[waiting] != signature[at]).sum(1) <= FARTHEST
            reached = waiting[close]
            a.append(np.full(len(reached), at))
            b.append(reached)
            ready.extend(reached[reached != at])
            waiting = waiting[~close]
    a, b = np.concatenate(a), np.concatenate(b)
    yield star(table["id"], a[a != b], b[a != b])


def exact_links(docs: DataFrame, clusters: DataFrame, length: int, percent: int, block_shingles: int, key: str) -> DataFrame:
    """Links between documents of one cluster whose shingle sets are similar enough."""
    members = docs.select("doc_id", "text").join(clusters.hint("shuffle_hash"), F.col("doc_id") == F.col("node"))
    sets = materialize(members.select("doc_id", "text", "component").mapInArrow(
        lambda batches: shingle_sets(batches, length), f"doc_id {key}, cluster {key}, n bigint, shingles binary"), "shingles")
    blocks = sets.groupBy("cluster").agg(F.ceil(F.sum("n") * 2 / F.lit(block_shingles)).cast("int").alias("blocks"))
    # A document of block i goes to the tasks (i, j) and (j, i) of each block j, in the order smaller, larger.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (sets.join(blocks, "cluster")
             .withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles"))
    return dealt.groupBy("cluster", "i", "j").applyInArrow(lambda table: similar(table, percent), f"a {key}, b {key}")


def shingle_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        found, starts = shingles(part.column("text"), length)
        sets = pa.array([found[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("component"), pa.array(np.diff(starts)), sets],
                                         names=["doc_id", "cluster", "n", "shingles"])


def similar(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all documents of the table which are similar to each other."""
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    group, a, b = np.arange(len(sets)), [], []
    for i, start in enumerate(starts):
        others = group != group[i]
        if not others.any():
            continue
        mine = np.zeros(len(names), np.int32)
        mine[numbers[start:start + sizes[i]]] = 1
        common = np.add.reduceat(mine[numbers], starts)
        for j in np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[i] - common))):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                a.append(i)
                b.append(j)
    ids = table["doc_id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})
