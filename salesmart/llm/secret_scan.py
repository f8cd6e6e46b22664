"""Find passwords, tokens and keys in texts.

Fixed patterns find assignments, access keys and long hexadecimal strings. Where a text introduces some
other credential, the value is judged by how many guesses it would take: the cheapest way to put
it together from common words, dates, repeats, keyboard walks and single characters. The common
words are those of passwords and those that most of the documents have, so ordinary prose takes few guesses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.frequent import most_frequent
from salesmart.llm.words import text_slices
from salesmart.session import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "guess")
# Values that take fewer guesses (as a power of ten) are words, not secrets.
LEAST_GUESSES = 8.0
# Words of the documents that the dictionary has, and the letters of its longest word.
DICTIONARY_WORDS = 100_000
LONGEST_WORD = 64
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
# Other words for a credential with a value after them, and the password in an address.
_CONTEXT = re.compile(rb"""(?:password|passwd|passphrase|pwd|secret|token|credentials?|auth|api[_-]?key|private[_-]?key)["']?"""
                      rb"""\x20*(?:[:=]|\x20is\x20)\x20*["']?([^\s"'<>]{8,})|://[^\s/:@]+:([^\s/@]{8,})@""", re.I)

# Common parts of passwords, roughly by how often they are used.
_COMMON = """password admin love welcome monkey dragon master hello login letmein secret princess sunshine football
baseball shadow michael jordan superman batman hunter soccer summer winter spring autumn access flower killer angel
charlie daniel thomas jessica robert ginger pepper cookie banana orange purple silver golden computer internet
samsung google apple windows server root test guest user default changeme example sample token api key pass word
the and you for new old my home house blue green black white red dog cat star money power magic freedom""".split()
_RANK = {word: rank for rank, word in enumerate(_COMMON, 1)}
# Letters of any script with their marks: no white space, ASCII signs or digits, or common punctuation.
_WORD = re.compile(r"[^\s\x00-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f\uff00-\uff20]{3,}")
_PLAIN = str.maketrans("@4831!05$7", "aabeiiosst")
# Years, months and days in both orders.
_DATES = tuple(map(re.compile, (
    r"(?:19|20)\d\d", r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])", r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])",
    r"(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")))
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_PLACE = {key: (row, column) for row, keys in enumerate(_ROWS) for column, key in enumerate(keys)}


def scan_secrets(docs: DataFrame, least_guesses: float = LEAST_GUESSES) -> DataFrame:
    """`docs` with spans, an array of (kind, start, end), and redacted, the text with <secret> in their place.

    Places count code points from 0, the end exclusive. Spans come in order of their start, then of their
    kind as listed in KINDS. A null text has no spans and stays null. Columns of `docs` with
    the names of new ones are replaced.
    """
    docs = docs.drop("spans", "redacted")
    ranks = docs.sparkSession.sparkContext.broadcast(dictionary(docs))
    new = StructType.fromDDL("spans array<struct<kind:string,start:bigint,end:bigint>>, redacted string")
    return docs.mapInArrow(lambda batches: scan_batches(batches, least_guesses, ranks.value), StructType([*docs.schema, *new]))


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """Ranks of common words: parts of passwords, and about `size` words that most of the documents have."""
    counts = docs.select("text").mapInArrow(count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts.withColumn("part", F.lit(0)), "words")
    rows = sorted(most_frequent(counts, size, "part").collect(), key=lambda row: (-row["n"], row["word"]))
    found = {row["word"]: rank for rank, row in enumerate(rows, 1)}
    return found | {word: min(rank, found.get(word, rank)) for word, rank in _RANK.items()}


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is. Values of credentials don't count: a secret with many copies is no word."""
    counts: Counter[str] = Counter()
    for part in text_slices(batches):
        for text in part.column("text").to_pylist():
            prose = _CONTEXT.sub(without_value, (text or "").encode()).decode()
            counts.update(set(_WORD.findall(lower(prose))))
            if len(counts) > COUNTED_WORDS:
                yield counted(counts)
                counts.clear()
    yield counted(counts)


def without_value(m: re.Match[bytes]) -> bytes:
    return m[0][:m.start(1 if m[1] else 2) - m.start()] + b" "


def counted(counts: Counter[str]) -> pa.RecordBatch:
    words = [word for word in counts if len(word) <= LONGEST_WORD]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])


def lower(text: str) -> str:
    """Lower case with as many characters as `text`."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower()[0] for c in text)


def scan_batches(batches: Iterator[pa.RecordBatch], least_guesses: float, ranks: dict[str, int]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for part in text_slices(batches):
        spans, texts = [], []
        for text in part.column("text").to_pylist():
            data = (text or "").encode()
            found = find(data, least_guesses, ranks)
            texts.append(redact(data, found).decode() if found else text)
            spans.append(in_characters(data, found))
        yield part.append_column("spans", pa.array(spans, kind)).append_column("redacted", pa.array(texts, pa.string()))


def find(data: bytes, least_guesses: float = LEAST_GUESSES, ranks: dict[str, int] = _RANK) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all secrets, in bytes and in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(data) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(data)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(data)]
    for m in _CONTEXT.finditer(data):
        group = 1 if m[1] else 2
        value = m[group].decode().rstrip(".,;:!?)")
        if guesses(value, ranks) >= least_guesses:
            found.append((m.start(group), 3, m.start(group) + len(value.encode())))
    return sorted(found)


def in_characters(data: bytes, found: list[tuple[int, int, int]]) -> list[dict]:
    places, at, characters = {}, 0, 0
    for place in sorted({p for start, _, end in found for p in (start, end)}):
        characters += len(data[at:place].decode())
        places[place], at = characters, place
    return [{"kind": KINDS[kind], "start": places[start], "end": places[end]} for start, kind, end in found]


def redact(data: bytes, found: list[tuple[int, int, int]]) -> bytes:
    """The text with each group of overlapping spans replaced."""
    out, at = [], 0
    for start, _, end in found:
        if start >= at:
            out += [data[at:start], b"<secret>"]
        at = max(at, end)
    return b"".join(out) + data[at:]


def guesses(value: str, ranks: dict[str, int] = _RANK) -> float:
    """The power of ten of the guesses that the cheapest way to build `value` takes, with words of `ranks`."""
    plain = lower(value)
    letters = plain.translate(_PLAIN)
    best = [0.0] + [math.inf] * len(value)
    # How far value goes on as a copy of itself, so many characters later.
    copied = {size: copy_lengths(value, size) for size in range(1, 9)}
    for i, character in enumerate(value):
        options = [(i + 1, math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33))]
        options += [(m.end(), math.log10(365 * 100)) for pattern in _DATES if (m := pattern.match(value, i))]
        for size, lengths in copied.items():
            times = lengths[i] // size + 1
            # Ending a repeat early only helps a part that reaches beyond it.
            for n in range(max(2, times - LONGEST_WORD // size), times + 1):
                options.append((i + n * size, size * math.log10(60) + math.log10(n)))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            if rank := ranks.get(letters[i:end]):
                changed = letters[i:end] != value[i:end]
                options.append((end, math.log10(rank + 1) + 0.6 * changed))
        options += [(end, math.log10(47 * (end - i) * 8)) for end in range(i + 4, walk_end(plain, i) + 1)]
        for end, cost in options:
            # Every part but a single character also costs the guess of where it begins.
            best[end] = min(best[end], best[i] + cost + (0.3 if end > i + 1 else 0))
    return best[-1]


def copy_lengths(value: str, size: int) -> list[int]:
    """For each place, how many characters from there on equal those `size` later."""
    lengths = [0] * (len(value) + 1)
    for i in range(len(value) - size - 1, -1, -1):
        if value[i] == value[i + size]:
            lengths[i] = lengths[i + 1] + 1
    return lengths


def walk_end(keys: str, start: int) -> int:
    """Where a walk over neighbouring keys ends."""
    end = start + 1
    while end < len(keys) and end - start < 40 and keys[end - 1] in _PLACE and keys[end] in _PLACE:
        (a, b), (c, d) = _PLACE[keys[end - 1]], _PLACE[keys[end]]
        if abs(a - c) > 1 or abs(b - d) > 1:
            break
        end += 1
    return end
