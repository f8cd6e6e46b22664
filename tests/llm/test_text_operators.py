"""The text operators against brute force, on small tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from salesmart.llm import language_model, languages, quality_model
from salesmart.llm.components import components
from salesmart.llm.fingerprints import combined, edited_by_next, fingerprint, likeness
from salesmart.llm.host_rules import host_verdicts
from salesmart.llm.mixing import mix_sources, mixed
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.packing import WordEncoder, pack
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.secret_scan import guesses, scan_secrets

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, size string, spans int"
WORD = r"[^\x20\x09-\x0D]+"


def text(seed: int, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null and empty texts, other white space, a long text, clashing names."""
    base, shared = text(1, 120), text(2, 30)
    edited = base.split()
    edited[60] = "changed"
    texts = [base, base, " ".join(edited), f"{text(3, 50)} {shared} {text(4, 20)}", f"{shared}\n{text(5, 60)}", None, "", " \t\n",
             "one", "One", "a b a b a b a b", f"{text(6, 40)}\n{text(6, 40)}\n\x00é {text(7, 5)}", text(8, 9000), base.upper(), "x y z"]
    rows = [(i * 3 + 1, t, ("en", "de", None)[i % 3], ("s1", "s2", None, "s0")[i % 4], 0.5, "big", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("words, block", [(2, 1_000_000), (5, 100)])
def test_near_duplicate_groups(docs, texts, words, block):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates(docs, words, block_shingles=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b, c, d = (text(i, 60) for i in range(20, 24))
    rows = [(5, a), (5, a), (None, b), (None, b), (3, c), (7, c), (7, d), (None, None)]
    found = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, found)) == Counter([(5, a), (None, b), (3, c), (7, d), (None, None)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


@pytest.mark.parametrize("block_bytes", [8 << 20, 2_000])
def test_repeated_passages(docs, texts, block_bytes):
    first, want = {}, {}
    for i in sorted(texts):
        w = re.findall(WORD, texts[i])
        phrases, stays = [tuple(w[k:k + 13]) for k in range(len(w) - 12)], [True] * len(w)
        for k, p in enumerate(phrases):
            if first.get(p, i) < i:
                stays[k:k + 13] = [False] * 13
        for p in phrases:
            first.setdefault(p, i)
        want[i] = (len(w), len(w) - sum(stays), " ".join(x for x, s in zip(w, stays) if s))
    found = remove_repeated_passages(docs, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == want
    assert all(sum(f["words"] for f in r["factors"]) >= r["n_removed"] for r in found)


def test_host_verdicts(docs, texts):
    for r in host_verdicts(docs, "source").collect():
        w = re.findall(WORD, texts[r["doc_id"]])
        triples = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        repeated = {k + j for k, t in enumerate(triples) if Counter(triples)[t] > 1 for j in range(3)} if len(w) < 500 else set()
        lines = [x for x in texts[r["doc_id"]].split("\n") if re.search(WORD, x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert len(w) >= 500 or r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(w) < 50 or 2 * r["n_repeat_words"] > len(w))
        assert not (r["kept"] and r["base_failed"])


def test_a_failing_host_takes_its_documents_along(spark):
    good = text(9, 80)
    rows = [(i, good if i % 20 == 0 or i >= 200 else "short", "bad" if i < 200 else "good") for i in range(400)]
    found = host_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "source")
    assert {(r["host"], r["kept"]) for r in found.where("not base_failed").collect()} == {("bad", False), ("good", True)}


def test_edited_texts_and_fingerprints(docs, texts):
    order = sorted(texts, reverse=True)
    found = edited_by_next(docs).withColumn("edited_print", fingerprint("edited")).withColumn(
        "near", likeness("text_print", "edited_print")).collect()
    prints = {}
    for r in found:
        mine, after = texts[r["doc_id"]], texts[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        half = len(mine) // 2
        assert r["edited"] == mine[:len(mine) - half] + after[:half]
        assert prints.setdefault(mine, r["text_print"]) == r["text_print"] and 0 <= r["near"] <= 1
    assert len({tuple(p) for t, p in prints.items() if t.strip()}) == len([t for t in prints if t.strip()])


@pytest.mark.parametrize("letters, space", [("abcdefgh", " "), ("мнопрсту", " "), ("".join(map(chr, range(0x4E00, 0x4F00))), "")])
def test_half_edited_texts_are_half_alike_in_every_script(spark, letters, space):
    rows = [(i, text(i, 900, letters).replace(" ", space)) for i in range(30, 38)]
    found = edited_by_next(spark.createDataFrame(rows, "doc_id bigint, text string")).withColumn("edited_print", fingerprint("edited"))
    near = found.agg(F.avg(likeness("text_print", "edited_print")), F.avg(likeness("text_print", "next_print"))).first()
    assert 0.5 < near[0] < 0.9 and near[1] < 0.4


def test_fingerprints_follow_insertions_and_deletions(spark):
    rows = spark.createDataFrame([("a b\nc d\ne", "c d", "e\na b")], "whole string, part string, other string")
    p = rows.select(*(fingerprint(c).alias(c) for c in rows.columns)).select(
        "whole", combined("other", "part").alias("added"), "other", combined("whole", "part", -1).alias("less")).first()
    assert p["whole"] == p["added"] and p["other"] == p["less"]


def test_packing_is_a_round_trip(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    sequences, pieces = {}, {i: b"" for i in texts}
    for r in sorted(pack(docs, file, end_id=2, length=512).collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert 4 * r["start"] == len(pieces[r["doc_id"]]) and 4 * r["length"] == len(r["ids"]) > 0
        pieces[r["doc_id"]] += r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        assert pieces[i] == b"".join(x.to_bytes(4, "little") for x in ids)
    for parts in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), [*sorted(parts)[1:], (sum(n for _, n in parts), 0)]))
        assert sum(n for _, n in parts) <= 512
    assert sum(sum(n for _, n in p) < 512 for p in sequences.values()) <= 3  # one for each task


def test_mix_meets_its_targets(spark):
    rows = [(i, text(i, 5 + i % 40), ("a", "b", "c", None)[(i % 16 + 11) // 12 * (i % 3 + 1) % 4]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(docs)
    by = {r["source"]: r for r in found.groupBy("source").agg(
        F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum(F.col("copies") * F.col("size") + F.col("part")).alias("taken")).collect()}
    assert sum(r["target"] for r in by.values()) == pytest.approx(sum(r["size"] for r in by.values()))
    for r in by.values():
        assert r["target"] <= 3 * r["size"] + 1e-6 and abs(r["taken"] - r["target"]) <= 1
    assert found.where("copies + int(part > 0) > 3").count() == 0
    words = mixed(found).agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == sum(r["taken"] for r in by.values())
    assert found.exceptAll(mix_sources(docs)).count() == 0


def test_secrets(spark):
    rows = [(1, "é Password: hunter22x AKIA" + "A1" * 9 + " " + "0f" * 12), (2, None), (3, "token=abc password is 12345678"),
            (4, "pwd = kX9#vQ2!zL7w."), (5, "nothing here"), (6, "AKIASHORT deadbeef")]
    found = {r["doc_id"]: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    spans = {i: [(s["kind"], r["text"][s["start"]:s["end"]]) for s in r["spans"]] for i, r in found.items()}
    assert [s for s in spans[1] if s[0] != "guess"] == [("assign", "Password: hunter22x"), ("access", "AKIA" + "A1" * 9), ("hex", "0f" * 12)]
    assert spans[4] == [("guess", "kX9#vQ2!zL7w")] and found[4]["redacted"] == "pwd = <secret>."
    assert not any(spans[i] for i in (2, 3, 5, 6)) and found[2]["redacted"] is None and found[5]["redacted"] == "nothing here"
    assert guesses("password1987") < guesses("qwertyuiop12") + 4 and guesses("aaaaaaaaaaaa") < 4 < 12 < guesses("kX9#vQ2!zL7w")


def test_ordinary_words_are_no_secrets(spark):
    # Made up for this test, the credentials too.
    prose = ["The password is incorrect.", "They say the secret is preparation, and the token is Неправильный!"]
    secret = "my password is qzvkwxjhtbn"
    other = ["An incorrect answer takes preparation.", "Это неправильный ответ."]
    rows = [(i, t) for i, t in enumerate([*prose, *other, *[secret] * 20])]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["redacted"] for r in found] == [*prose, *other, *["my password is <secret>"] * 20]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "äöüß"}
    rows = [(i, text(i, 40, letters[lang]), lang) for i in range(300) for lang in [("aa", "bb", "cc")[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = languages.train(docs.where("doc_id < 200"), vocabulary=300)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ _ !")], "doc_id bigint, text string")
    assert {(r["lang_pred"], r["score"]) for r in languages.predict(odd, model).collect()} == {("und", 0.0)}
    found = languages.predict(docs.where("doc_id >= 200"), model).join(docs, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)


def test_a_rare_language_is_learned(spark):
    rows = [(i, text(i, 40, "äöüß" if i % 400 == 0 else "abcde"), "cc" if i % 400 == 0 else "aa") for i in range(3200)]
    model = languages.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample=60, vocabulary=60)
    new = spark.createDataFrame([(1, text(5000, 40, "äöüß")), (2, text(5001, 40, "abcde"))], "doc_id bigint, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in languages.predict(new, model).collect()} == {1: "cc", 2: "aa"}


def test_quality_of_held_out_texts(spark):
    rows = [(i, text(i, 60) if i % 4 else " ".join(w.upper() + "!!" for w in text(i, 60).split()), int(i % 4 > 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id bigint, text string, quality int")
    model = quality_model.train(docs.drop("quality"), docs.where("doc_id < 500").drop("text"))
    found = quality_model.score(docs, model).collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if 500 <= r["doc_id"] < 800]
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.97 * len(held)


def test_language_model_follows_its_formula(docs, texts):
    model = language_model.train(docs, shard_bytes=5_000)
    words = {i: [w.lower() for w in re.findall(WORD, t)] for i, t in texts.items()}
    pairs = Counter(p for w in words.values() for p in zip(["<start>", *w], [*w, "<end>"]))
    counts, total, seen, before = Counter(), Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        counts[b] += n
        total[a] += n
        seen[a, min(n, 3)] += 1
        before[b] += 1
    assert (model.tokens, model.types, model.pair_types) == (counts.total(), len(counts), len(pairs))

    def chance(a: str, b: str) -> float:
        less = lambda n, discounts: n - discounts[min(n, 3) - 1] if n else 0
        lower = less(before[b], model.word_discounts) / len(pairs) + model.unseen / (len(counts) + 1)
        left = sum(model.pair_discounts[n - 1] * seen[a, n] for n in (1, 2, 3))
        return less(pairs[a, b], model.pair_discounts) / total[a] + left / total[a] * lower

    assert sum(chance("a", b) for b in [*counts, "<unknown>"]) == pytest.approx(1)
    for r in language_model.score(docs, model).collect():
        w = words[r["doc_id"]]
        assert r["n_tokens"] == r["n_known"] == len(w) + 1
        assert r["score"] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *w], [*w, "<end>"])))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[b] + 1) / (counts.total() + len(counts) + 1)) for b in [*w, "<end>"]))


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == host_verdicts(none, "source").count() == 0
    assert edited_by_next(none).count() == mix_sources(none).count() == scan_secrets(none).count() == 0
    assert pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2).count() == 0
    assert languages.predict(docs, languages.train(none)).where("lang_pred = 'und'").count() == docs.count()
    assert quality_model.score(docs, quality_model.train(docs, docs.select("doc_id", F.lit(1).alias("quality")).where("false"))).count() == docs.count()
    assert language_model.score(docs, language_model.train(none)).where("n_known = 0").count() == docs.count()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together_equal_words_encoded_alone(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    words = ["plain", "Plain", "end.", "end...", "don't", "x's", "(a)", "a).", "a\u00bb.", "***", "\u0130stanbul", "e\u0301.", "e\u0301",
             "a1", "12.5", "\u4e2d\u6587", "<|endoftext|>", "ab<|endoftext|>", "\u00a0", "a\u00a0b", "\0", "\u1e9e!", "\u2168."]
    words += [w + end for w in text(9, 3000).split() for end in ("", ",")]
    texts = ["", *words]
    if file == "word_bpe_49k.json":  # the other vocabulary has tokens for white space
        texts += [*(f" {a} {b},\n{a}. " for a, b in zip(words, words[1:])), " ".join(words)]
    for t, found in zip(texts, WordEncoder(tokenizer, {}).encode([t.encode() for t in texts])):
        ids = tokenizer.encode(t, add_special_tokens=False).ids
        assert found == b"".join(i.to_bytes(4, "little") for i in ids), t
