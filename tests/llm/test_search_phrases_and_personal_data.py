"""Ranked search, phrases and personal data against brute force. All texts, names, numbers and addresses are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from salesmart.llm import ranked_search
from salesmart.llm.collocations import collocations
from salesmart.llm.personal_data import BASE_KINDS, KINDS, find, find_personal_data, luhn
from salesmart.llm.ranked_search import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def small(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(seed: int, words: int, common: int = 40) -> str:
    """Words of which a few are very frequent."""
    r = random.Random(seed)
    return " ".join(f"w{int(common * r.random() ** 3)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 80)
    return [shared, shared, shared, f"{prose(2, 60)} Straße É-x_y", None, "", " .,! ", "w1", "W1 w1", prose(3, 8000, 900),
            *(prose(seed, 30 + seed) for seed in range(10, 60)), "é", "zz\x00zz"]


def ranking(rows, queries, k=10):
    docs = [(i, Counter(re.findall(TERM, small(text or "")))) for i, text in rows]
    docs = [(i, terms) for i, terms in docs if terms]
    n, total = len(docs), sum(sum(terms.values()) for _, terms in docs)
    holders = Counter(term for _, terms in docs for term in terms)
    out = []
    for item, query in queries:
        found = []
        for i, terms in docs:
            m = 25 + 75 * sum(terms.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in re.findall(TERM, small(query or "")) if terms[t])
            found.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(f for f in found if f[0])[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block, query_bytes", [(16 << 20, 4 << 20), (3_000, 60)])
def test_search_finds_the_best_documents(spark, texts, monkeypatch, block, query_bytes):
    """With small blocks and query groups, too, and with tied copies."""
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rows = [(7 * i % 67, text) for i, text in enumerate(texts)]
    queries = [(1, "w0 w1 w1 w30 nowhere"), (2, texts[0]), (3, "STRASSE Straße é"), (4, ""), (5, None), (6, "zz"), (7, prose(5, 40, 900)), (8, "w0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame([(*q, 0) for q in queries + queries[:1]], "item_id bigint, text string, score int")
    assert sorted(map(tuple, search(docs, asked).collect()), key=str) == ranking(rows, queries)


def test_search_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), ("x", "a"), ("x", "a"), ("y", None)], "doc_id string, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in search(docs, asked).orderBy("rank").collect()] == [(1, "x"), (2, "x"), (3, None)]
    assert search(docs.where("false"), asked).collect() == []
    assert search(docs, asked.where("false")).collect() == []


def phrases_of(rows, top, least, longest=4):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", small(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for phrase, a in frequent.items():
            inside = lambda q: any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, least", [(2000, 4), (15, 2), (2000, 30)])
def test_collocations(spark, texts, top, least):
    more = ["Red hot chili pepper. red hot\tchili pepper, and red hot\nchili pepper" for _ in range(20)] + ["x x x x x x; é è é è é è"] * 9
    rows = [(("en", "de", None, "und")[i % 4], text) for i, text in enumerate(texts + more)]
    docs = spark.createDataFrame([(*row, "s", 1, 2) for row in rows], "lang string, text string, phrase string, n int, id int").repartition(3)
    assert sorted(map(tuple, collocations(docs, top, least).collect())) == phrases_of(rows, top, least)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([("en", None), ("en", ""), (None, "one")], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(docs.where("false")).collect() == []


PLAIN = {  # the four main kinds, each as one pattern and a check of what it finds
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15),
}


def test_personal_data_patterns():
    """Random strings of the characters that the patterns are about."""
    r = random.Random(3)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "a@b.co", "x.y+z@m-n.org_q@r.s.t", "@", "@@a.b",
              "+49 (30) 123-4567", "+1", ".", "-", " ", "+", "é", "0", "12", "00001.2.3.0004", "\n", "a", "A1"]
    for _ in range(3000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 12)))
        want = sorted((m.start(), k, m.end()) for k, (pattern, good) in enumerate(PLAIN.values())
                      for m in re.finditer(pattern, text) if good(m[0]))
        assert [s[:3] for s in find(text) if s[1] < 4] == want, text


@pytest.mark.parametrize("text, kinds", [
    ("Please pay to DE89 3704 0044 0532 0130 00 TODAY", ["iban"]),
    ("Please pay to DE88 3704 0044 0532 0130 00", []),
    ("her social security number is 219-09-9999.", ["identity"]),
    ("part number 219-09-9999", []),
    ("call me: (030) 1234567", ["local_phone"]),
    ("the sum was 030 1234567 in all", []),
    ("she was born 1987-04-12 in a small town", ["birth"]),
    ("released 1987-04-12", []),
    ("mail ann@example.org from 10.0.0.1", ["email", "ip"]),
])
def test_context_and_check_digits_decide(text, kinds):
    assert [s[1] for s in find(text)] == [[k.name for k in KINDS].index(kind) for kind in kinds]


def test_personal_data_of_odd_rows(spark):
    long = "a" * 300_000 + " " + "1" * 300_000 + " @" * 100_000 + " é ann@example.org"
    rows = [(1, None, "x"), (2, "", "x"), (None, "ann@example.org", "x"), (4, long, "x"), (4, "no data", "x"), (4, "no data", "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans string")).collect()
    assert [(r["doc_id"], r["redacted"] and r["redacted"][-10:], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in found] == [
        (1, None, []), (2, "", []), (None, "<email>", [("email", 0, 15)]), (4, " é <email>", [("email", len(long) - 15, len(long))]),
        (4, "no data", []), (4, "no data", [])]
    assert set(BASE_KINDS) == set(PLAIN)


def test_search_index_is_read_block_by_block(spark, monkeypatch):
    """A task with many blocks never holds more than one of them in its reader."""
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2_000)
    docs = spark.createDataFrame([(i, prose(i, 100)) for i in range(40)], "doc_id long, text string").coalesce(1)
    blocks = ranked_search.index(docs)
    files = [pq.ParquetFile(unquote(urlparse(path).path)).metadata for path in blocks.inputFiles()]
    assert blocks.count() > 5
    assert all(file.row_group(i).num_rows == 1 for file in files for i in range(file.num_row_groups))
