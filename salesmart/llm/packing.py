"""Pack tokenized documents into training sequences of fixed length, by the sum-of-squares rule.

Each task packs the documents it reads, one after the other. A document goes to the fill level where
it leaves the smallest sum of squared numbers of equally filled windows, which keeps windows of all
levels in stock. Only open windows are held; full ones are passed on. At the end of a task, documents
of its emptiest windows are cut to fill up the others, so that a task pads one sequence at most.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesmart.llm.words import text_slices

# Encoded words that a worker process remembers, at about 200 bytes each.
REMEMBERED_WORDS = 1_500_000


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """Per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    A document is its text's token ids and then `end_id`; a null text has none but that. Documents longer
    than a sequence are cut into full sequences and a rest. `ids` are little-endian unsigned 32-bit
    numbers. Pieces of one sequence follow each other without gaps from offset 0. `tokenizer_file` is
    read where this function is called; its tokenizer must treat white space as a word's end, because
    texts are encoded word by word. If its vocabulary marks word ends, it must also take the punctuation
    after a word's letters as tokens of their own.
    """
    # A worker process keeps its copy of a broadcast value, so its later tasks find the words of the earlier ones.
    shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(tokenizer_file), {}))
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: pack_batches(batches, WordEncoder(*shared.value), end_id, length),
        f"doc_id {key}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


class WordEncoder:
    """Encodes texts by their words, each of which is encoded once as long as `known` remembers it.

    A tokenizer spends most of its time on starting a text, so words of letters are encoded together, a
    thousand in one text. They are told apart by the tokens that end a word, which the vocabulary marks. All
    other words are encoded one by one, as all are for a tokenizer without such marks.
    """

    TOGETHER = 1000
    # A single comma or full stop at the end of a word.
    COMMA, STOP = re.compile(rb",(?<=[A-Za-z0-9],)(?=\s)"), re.compile(rb"\.(?<=[A-Za-z0-9]\.)(?=\s)")

    def __init__(self, tokenizer: Tokenizer, known: dict[str, bytes]):
        self.tokenizer = tokenizer
        self.known = known
        words = tokenizer.get_vocab()
        self.ends = np.zeros(max(words.values()) + 1, bool)
        self.marked = getattr(tokenizer.model, "end_of_word_suffix", None)
        if self.marked:
            self.ends[[i for word, i in words.items() if word.endswith(self.marked)]] = True
        self.special = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]
        letters = string.ascii_uppercase
        self.lowers = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str(letters) == letters.lower()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each of the UTF-8 texts."""
        words = pc.ascii_split_whitespace(pa.array(map(self.plain, texts), pa.large_string()))
        found = words.flatten().dictionary_encode()
        different, places = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.learn([word for word in different if word not in self.known])
        codes = [self.known[word] for word in different]
        # Every word of the texts takes its run of ids from those of the different words.
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        runs = np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], counts)
        ids = np.frombuffer(b"".join(codes), "<u4")[runs + np.arange(len(runs))]
        bounds = ends[words.offsets.to_numpy()]
        return [ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def plain(self, text: bytes) -> bytes:
        """A text with the same tokens and fewer different words.

        A comma or full stop after a word becomes a word of its own, and capitals become small letters if the
        tokenizer makes them so. A text with the name of a special token stays as it is.
        """
        small = text.lower()
        if not self.marked or any(name in small for name in self.special):
            return text
        return self.STOP.sub(b" .", self.COMMA.sub(b" ,", small if self.lowers else text))

    def learn(self, words: list[str]) -> None:
        """Encode new words, none of which has white space."""
        letters = [self.marked is not None and word.isalpha() for word in words]
        self.one_by_one([*compress(words, map(not_, letters))])
        words = [*compress(words, letters)]
        for i in range(0, len(words), self.TOGETHER):
            self.together(words[i:i + self.TOGETHER])

    def one_by_one(self, words: list[str]) -> None:
        codes = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((word, np.array(code.ids, "<u4").tobytes()) for word, code in zip(words, codes))

    def together(self, words: list[str]) -> None:
        [code] = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(code.ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(ends) == len(words):
            self.known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        else:  # some letter became several words, as a dotted capital I does in lower case
            self.one_by_one(words)


def encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[object, bytes]]:
    """Each document's id and token ids."""
    for part in text_slices(batches, 4 << 20):
        texts = part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
        yield from zip(part.column("doc_id").to_pylist(), encoder.encode(texts))


class Windows:
    """The partly filled windows of a task, by fill level."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece where the sum of squares grows least; the window's pieces if that fills it."""
        if size == self.length:
            return [piece]
        before, after = self.counts[1:self.length - size + 1], self.counts[size + 1:]
        growth = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        growth[-1] -= before[-1] > 0  # a full window isn't counted any more
        level = int(np.argmin(growth)) + 1
        if growth[level - 1] > 2 * self.counts[size] + 1:
            level, window = 0, []
        else:
            window = self.take(level)
        window.append(piece)
        if level + size == self.length:
            return window
        self.put(level + size, window)

    def take(self, level: int) -> list:
        self.counts[level] -= 1
        return self.open[level].pop()

    def put(self, level: int, window: list) -> None:
        self.counts[level] += 1
        self.open.setdefault(level, []).append(window)

    def rest(self) -> Iterator[list]:
        """All windows at the end, the fuller ones filled up with what the emptiest hold."""
        windows = [w for level in sorted(self.open) for w in self.open[level]]
        spare: list = []
        while windows or spare:
            window = windows.pop() if windows else []
            room = self.length - sum(len(p[3]) // 4 for p in window)
            while room and (spare or windows):
                if not spare:
                    spare = windows.pop(0)
                doc_id, start, total, ids = spare.pop()
                window.append((doc_id, start, total, ids[:4 * room]))
                if len(ids) > 4 * room:
                    spare.append((doc_id, start + room, total, ids[4 * room:]))
                room -= min(room, len(ids) // 4)
            yield window


def pack_batches(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
    windows = Windows(length)
    first = TaskContext.get().partitionId() << 33
    made, rows, size = 0, [], 0
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def add(window: list) -> None:
        nonlocal made, size
        offset = 0
        for doc_id, start, total, ids in window:
            rows.append((doc_id, start, len(ids) // 4, total, first + made, offset, ids))
            offset += len(ids) // 4
        made, size = made + 1, size + offset

    def batch() -> pa.RecordBatch:
        nonlocal size
        columns = [pa.array(x) for x in zip(*rows)]
        columns[0] = columns[0].cast(kind)
        rows.clear()
        size = 0
        return pa.RecordBatch.from_arrays(columns, names=names)

    kind = None

    def typed() -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for b in batches:
            kind = b.column("doc_id").type
            yield b

    for doc_id, ids in encoded(typed(), encoder):
        ids += end
        total = len(ids) // 4
        for start in range(0, total, length):
            piece = ids[4 * start:4 * (start + length)]
            if full := windows.place((doc_id, start, total, piece), len(piece) // 4):
                add(full)
        if size > 1 << 20:
            yield batch()
    for window in windows.rest():
        add(window)
    if rows:
        yield batch()
