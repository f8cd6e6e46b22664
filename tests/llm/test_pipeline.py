"""The corpus pipeline on tables with clashing column names and odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from salesmart.llm.near_duplicates import close_links
from salesmart.llm.secret_scan import guesses

CLASHING = ["row", "spans", "redacted", "size", "score", "part", "predicted", "carried", "copies", "place", "a.b", "n_chars"]


def prose(seed: int, words: int = 80) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(1), prose(1), prose(2) + " password: hunter22x", None, "", *(prose(i) for i in range(10, 30))]
    rows = [(i, t, "s1" if i % 3 else None, *[f"{c}{i}" for c in CLASHING[:-1]], len(t or "")) for i, t in enumerate(texts)] + [
        (None, prose(5), "s2", *[None] * len(CLASHING))]
    columns = ", ".join(f"`{c}` string" for c in CLASHING[:-1])
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, {columns}, n_chars bigint")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("false").write.parquet(f"{path}/none/documents.parquet")
    labels = spark.createDataFrame([(i, 1) for i in range(25)], "doc_id bigint, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    labels.where("false").write.parquet(f"{path}/none/labels.parquet")
    return path


def test_stages_carry_all_columns_along(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.names == given.schema.names, name
        for r in docs.collect():
            assert r["doc_id"] is None or [r[c] for c in CLASHING[:-1]] == [f"{c}{r['doc_id']}" for c in CLASHING[:-1]], name
    ids = {r["doc_id"] for r in docs.collect()}
    assert 1 not in ids and {0, 2, None} <= ids
    assert {r["text"][-8:] for r in docs.where("doc_id = 2").collect()} == {"<secret>"}
    assert docs.where("n_chars != length(text)").count() == 0


def test_whole_pipeline(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0 and pieces.where("length <= 0 OR offset + length > 4096").count() == 0
    assert corpus_pipeline.run(spark, f"{folder}/none").collect() == []


def test_guesses_find_the_cheapest_parts():
    # A date behind two other digits, a repeat that ends where a date begins, and a part of a keyboard walk.
    assert guesses("2019870412") <= guesses("19870412") + 2.01
    assert guesses("abcabcabc19870412") <= guesses("abcabcabc") + guesses("19870412") + 0.01
    assert guesses("ababab" * 50 + "x") < 8 and guesses("a" * 50_000) < 8
    assert guesses("zxcvbn19870412") <= guesses("zxcvbn") + guesses("19870412") + 0.01


@pytest.mark.parametrize("cuts", [[5000], [2500, 5000], [1500, 3500, 4999, 5000], [4990, 5010]])
def test_close_signatures_of_a_frequent_key_are_linked_across_batches(cuts):
    signatures = np.random.default_rng(1).integers(0, 256, (5010, 48), np.uint8)
    signatures[4995] = signatures[3000]
    signatures[4995, :4] += 1
    keys = np.where(np.arange(5010) < 5000, 7, 8)
    table = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.arange(5010)), pa.array([s.tobytes() for s in signatures], pa.binary())],
                                       names=["key", "id", "signature"])
    edges = sorted({0, *cuts, 5010})
    group = list(range(5010))
    for batch in close_links(table.slice(a, b - a) for a, b in zip(edges, edges[1:])):
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            old, new = group[b], group[a]
            if old != new:
                group = [new if g == old else g for g in group]
    assert group[4995] == group[3000] and group[5005] != group[0]
