"""The words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters. Hashing works on
the UTF-8 bytes of a whole column slice, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in parts of about this many bytes, which keeps the work arrays in cache.
_PART_BYTES = 1 << 21


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about `size` bytes of `text`; a longer text is a slice of its own."""
    for batch in batches:
        yield from cut(batch, size)


def cut(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The slices of one batch."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    lengths = lengths + 256  # so that a slice of empty texts has an end, too
    group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(lengths)]):
        yield batch.slice(start, end - start)


def hash_words(texts: pa.Array, lower: bool = False, between: Iterable[int] = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry than texts).

    With `lower`, the letters A-Z count as a-z. Words end at the ASCII characters `between`. A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    # White space becomes 0; a zero byte gets a value that UTF-8 never uses.
    values = np.arange(256, dtype=np.uint8)
    values[0] = 255
    values[list(between)] = 0
    if lower:
        values[65:91] += 32
    part = (offsets[:-1] - offsets[0]) // _PART_BYTES
    firsts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]
    longest = max(offsets[b] - offsets[a] for a, b in zip(firsts, firsts[1:]))
    up, down = powers(_BASE, longest), powers(_INVERSE, longest)
    hashes, counts = [], []
    for a, b in zip(firsts, firsts[1:]):
        inner = offsets[a:b + 1] - offsets[a]
        letters = values[data[offsets[a]:offsets[b]]]
        inside = letters != 0
        edge = np.zeros(len(letters) + 1, bool)
        edge[inner] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * up[:len(letters)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        counts.append(np.diff(np.searchsorted(starts, inner)))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def hash_phrases(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `length` consecutive words of one text, and the index of each phrase's first word."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    hashes = mix((sums[length:] - sums[:-length]) * powers(_INVERSE, len(words))[:len(words) - length + 1])
    whole = np.ones(len(words) + length, bool)
    for back in range(1, length):
        whole[np.maximum(offsets[1:] - back, 0)] = False
    # A text shorter than the phrase also spoils positions of the text before it, which end in it anyway.
    starts = np.flatnonzero(whole[:len(hashes)])
    return hashes[starts], starts


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
