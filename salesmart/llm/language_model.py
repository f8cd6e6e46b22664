"""An interpolated modified Kneser-Ney bigram model: counted on the cluster, memory-mapped for scoring.

Counting is split by the hash of the context word. Each task adds up its own bigrams before the
shuffle, so a very frequent word sends each of its followers once per task. The model is stored as
sorted hash arrays, a few files per shard, in the shared checkpoint storage. Workers map the files
instead of loading them: the model takes page cache, not heap, and a text is scored where it lies.

Bigrams are keyed by hashes (the shard and 28 bits of the context, 36 bits of the next word), so two
rare bigrams may share an entry; counts of single words use whole 64-bit hashes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import text_bytes
from salesmart.llm.words import hash_words, text_slices
from salesmart.session import materialize, scratch_path

# What stands before a text's first word and after its last one.
START, END = 0x2C9277B5F2E5A4D3, 0xB5AD4ECEDA1CE2A9
NEXT_BITS = 36
# Text per shard: a shard's arrays, and what is merged into them, fit a small worker.
SHARD_BYTES = 16 << 20
# A task passes its counts on when it has seen this many tokens since the last time.
HELD_TOKENS = 6_000_000

_COUNTED = "shard int, words binary, word_counts binary, pairs binary, pair_counts binary"
_MERGED = "shard int, words binary, word_counts binary, file string, stats array<bigint>"


@dataclass
class Model:
    """Where the shards lie, and the figures that hold for all of them."""

    bits: int
    files: dict[int, str]
    before_files: dict[int, str]
    tokens: int
    types: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float


def train(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Model:
    """Count all words and bigrams of `docs.text`, with A-Z as a-z, and store the model.

    Each text counts as its words and one end, a null text as the end alone. A table without rows
    gives a model that knows no word.
    """
    size = text_bytes(docs)
    bits = max(1, math.ceil(math.log2(max(2, size / shard_bytes))))
    folder = scratch_path(docs.sparkSession, "language-model")
    merged = materialize(
        docs.select("text").mapInArrow(lambda batches: count(batches, bits), _COUNTED)
        .groupBy("shard").applyInArrow(lambda table: merge_shard(table, bits, folder), _MERGED), "lm-shards")
    # One row per shard reaches the driver: where its file is, and its sums.
    shards = merged.where("file is not null").select("shard", "file", "stats").collect()
    before = merged.where("file is null").groupBy("shard").applyInArrow(
        lambda table: merge_before(table, folder), "shard int, file string, stats array<bigint>").collect()
    tokens, types, pair_types, *pairs_seen = sums(shards, 7)
    words_after = sums(before, 4)
    discounts = discounts_of(words_after)
    times = np.array([words_after[0], words_after[1], types - words_after[0] - words_after[1]])
    return Model(bits, {r["shard"]: r["file"] for r in shards}, {r["shard"]: r["file"] for r in before},
                 tokens, types, pair_types, discounts_of(pairs_seen), discounts,
                 float(discounts @ times) / pair_types if pair_types else 1.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known (tokens the model has counted), base_score and score.

    Both scores are log10 probabilities of the whole text and its end: `score` by the Kneser-Ney
    model, `base_score` by add-one smoothed word counts. A null text is empty.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: score_batches(batches, model),
        f"doc_id {key}, n_tokens bigint, n_known bigint, base_score double, score double")


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each token, that of the token before it, and where each text's tokens start."""
    words, offsets = hash_words(texts, lower=True)
    return (np.insert(words, offsets[1:], np.uint64(END)), np.insert(words, offsets[:-1], np.uint64(START)),
            offsets[:-1] + np.arange(len(texts)))


def pair_keys(before: np.ndarray, words: np.ndarray, bits: int) -> np.ndarray:
    rest = context_keys(before, bits) << np.uint64(NEXT_BITS)
    return rest | next_keys(words)


def context_keys(words: np.ndarray, bits: int) -> np.ndarray:
    """The 28 bits that follow the shard's."""
    return (words << np.uint64(bits)) >> np.uint64(NEXT_BITS)


def next_keys(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(64 - NEXT_BITS)


def by_shard(hashes: np.ndarray, bits: int, width: int = 64) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that the hashes fall in, with their positions."""
    shard = (hashes >> np.uint64(width - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    firsts = np.flatnonzero(np.diff(shard[order].astype(np.int64), prepend=-1))
    for a, b in zip(firsts, [*firsts[1:], len(order)]):
        yield int(shard[order[a]]), order[a:b]


def count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """What one task has seen, added up per shard."""
    held, size = [], 0
    for part in text_slices(batches):
        held.append(bigrams(part.column("text"))[:2])
        size += len(held[-1][0])
        if size > HELD_TOKENS:
            yield from counted(held, bits)
            held, size = [], 0
    if held:
        yield from counted(held, bits)


def counted(held: list[tuple[np.ndarray, np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    words, before = (np.concatenate(x) for x in zip(*held))
    rows: dict[int, list[bytes]] = {}
    for shard, at in by_shard(words, bits):
        rows.setdefault(shard, [b""] * 4)[:2] = packed(*np.unique(words[at], return_counts=True))
    for shard, at in by_shard(before, bits):
        keys = np.unique(pair_keys(before[at], words[at], bits), return_counts=True)
        rows.setdefault(shard, [b""] * 4)[2:] = packed(*keys)
    for shard, row in rows.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), *(pa.array([x], pa.binary()) for x in row)],
            names=["shard", "words", "word_counts", "pairs", "pair_counts"])


def packed(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [keys.tobytes(), counts.astype(np.uint32).tobytes()]


def add_up(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys without repeats, and the sums of their counts."""
    k = np.frombuffer(b"".join(keys.to_pylist()), np.uint64)
    c = np.frombuffer(b"".join(counts.to_pylist()), np.uint32)
    order = np.argsort(k)
    k = k[order]
    firsts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])[:len(k)])
    return k[firsts], np.add.reduceat(c[order], firsts, dtype=np.int64) if len(k) else np.empty(0, np.int64)


def merge_shard(table: pa.Table, bits: int, folder: str) -> pa.Table:
    """Write one shard's arrays; pass on how many contexts each next word has here."""
    shard = table["shard"][0].as_py()
    words, word_counts = add_up(table["words"], table["word_counts"])
    pairs, counts = add_up(table["pairs"], table["pair_counts"])
    contexts = pairs >> np.uint64(NEXT_BITS)
    firsts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])[:len(pairs)])
    each = lambda x: np.add.reduceat(x, firsts, dtype=np.int64) if len(pairs) else np.empty(0, np.int64)
    file = write_arrays(folder, {
        "words": words, "word_counts": word_counts, "pairs": pairs, "pair_counts": counts.astype(np.uint32),
        "contexts": contexts[firsts], "totals": each(counts), "once": each(counts == 1), "twice": each(counts == 2),
        "more": each(counts > 2)})
    stats = [int(word_counts.sum()), len(words), len(pairs), *((counts == n).sum().item() for n in (1, 2, 3, 4))]
    rows = [{"shard": shard, "file": file, "stats": stats}]
    after, times = np.unique(pairs & np.uint64((1 << NEXT_BITS) - 1), return_counts=True)
    for other, at in by_shard(after, bits, NEXT_BITS):
        keys, numbers = packed(after[at], times[at])
        rows.append({"shard": other, "words": keys, "word_counts": numbers})
    return pa.Table.from_pylist(rows, pa.schema([
        ("shard", pa.int32()), ("words", pa.binary()), ("word_counts", pa.binary()), ("file", pa.string()),
        ("stats", pa.list_(pa.int64()))]))


def merge_before(table: pa.Table, folder: str) -> pa.Table:
    """Write in how many different contexts each word of a shard was seen."""
    after, times = add_up(table["words"], table["word_counts"])
    file = write_arrays(folder, {"after": after, "times": times})
    return pa.table({"shard": table["shard"][:1], "file": [file],
                     "stats": pa.array([[(times == n).sum().item() for n in (1, 2, 3, 4)]], pa.list_(pa.int64()))})


def sums(rows: list, width: int) -> list[int]:
    return np.array([r["stats"] for r in rows], np.int64).reshape(-1, width).sum(0).tolist()


def discounts_of(seen: list[int]) -> np.ndarray:
    """The discounts of counts 1, 2 and over 2, from how many entries were seen 1, 2, 3 and 4 times."""
    y = seen[0] / max(1, seen[0] + 2 * seen[1])
    found = [n - (n + 1) * y * seen[n] / max(1, seen[n - 1]) for n in (1, 2, 3)]
    return np.clip(found, 0.1, [0.9, 1.9, 2.9])


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder in shared storage; a mounted one maps files into memory."""
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True), path) if isinstance(system, fs.LocalFileSystem) else (system, path)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays as a file of one-row lists; the name is new, so a repeated task harms nothing."""
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_arrays(
        [pa.LargeListArray.from_arrays(pa.array([0, len(x)], pa.int64()), pa.array(x)) for x in arrays.values()],
        names=list(arrays))
    with system.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return f"{folder}/{name}"


def read_arrays(file: str | None, empty: tuple[str, ...]) -> dict[str, np.ndarray]:
    """The arrays of a file, without copying them where it can be mapped."""
    if file is None:
        return {name: np.empty(0, np.uint64) for name in empty}
    system, path = storage(file)
    batch = pa.ipc.open_file(system.open_input_file(path)).get_batch(0)
    return {name: batch.column(name).values.to_numpy(zero_copy_only=True) for name in batch.schema.names}


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys are, and which of them exist."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    shards: dict[int, dict[str, np.ndarray]] = {}

    def arrays(shard: int) -> dict[str, np.ndarray]:
        if shard not in shards:
            shards[shard] = read_arrays(model.files.get(shard), (
                "words", "word_counts", "pairs", "pair_counts", "contexts", "totals", "once", "twice", "more"))
            shards[shard] |= read_arrays(model.before_files.get(shard), ("after", "times"))
        return shards[shard]

    for part in text_slices(batches):
        words, before, starts = bigrams(part.column("text"))
        known, chance = np.zeros(len(words), np.int64), np.zeros(len(words))
        for shard, at in by_shard(words, model.bits):
            x = arrays(shard)
            where, found = find(x["words"], words[at])
            known[at[found]] = x["word_counts"][where[found]]
            where, found = find(x["after"], next_keys(words[at]))
            chance[at[found]] = discounted(x["times"][where[found]], model.word_discounts) / model.pair_types
        chance += model.unseen / (model.types + 1)
        for shard, at in by_shard(before, model.bits):
            x = arrays(shard)
            where, found = find(x["contexts"], context_keys(before[at], model.bits))
            where, at = where[found], at[found]
            left = sum(d * x[k][where] for d, k in zip(model.pair_discounts, ("once", "twice", "more")))
            total = x["totals"][where]
            chance[at] *= left / total
            place, found = find(x["pairs"], pair_keys(before[at], words[at], model.bits))
            chance[at[found]] += discounted(x["pair_counts"][place[found]], model.pair_discounts) / total[found]
        base = np.log10((known + 1) / (model.tokens + model.types + 1))
        each = lambda values: np.add.reduceat(values, starts)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(starts, append=len(words))), pa.array(each((known > 0).astype(np.int64))),
             pa.array(each(base)), pa.array(each(np.log10(chance)))],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3).astype(np.int64) - 1]
