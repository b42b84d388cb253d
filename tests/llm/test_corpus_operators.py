"""Operators that compare all texts with each other, against brute force on small made-up rows."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience.llm import language_model, near_duplicates, repeated_passages
from audience.llm.membership_bits import key_bits, may_hold
from audience.llm.components import components
from audience.llm.frequent import looked_up
from audience.llm.suffixes import suffix_array


def documents(spark, texts):
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, key int").repartition(3)


def prose(rng, n):
    return ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n)]


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.a: r.b for r in got} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_looked_up_is_a_join_whatever_the_frequency(spark):
    rows = spark.createDataFrame([(i % 7 if i < 50 else 100 + i,) for i in range(3000)] + [(None,)], "k long")
    table = rows.where("k != 3").groupBy("k").agg(F.count("*").alias("n"))
    got = looked_up(rows, table, "k", "n", 3001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(table, "k").collect()))


@pytest.fixture(scope="module")
def copies():
    rng = np.random.default_rng(3)
    texts = [None, "", "", "two words", "two words", "other words"]
    for _ in range(12):
        base = prose(rng, int(rng.integers(30, 200)))
        texts += [" ".join(base)] * int(rng.integers(1, 4))
        for _ in range(int(rng.integers(0, 5))):
            changed = list(base)
            for _ in range(int(rng.integers(1, 4))):
                changed[rng.integers(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("block", [4096, 8])
def test_near_duplicates_match_all_pairs(spark, copies, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in copies]
    root, links = list(range(len(copies))), Counter()
    for a, b in combinations(range(len(copies)), 2):
        union = len(sets[a] | sets[b])
        if (union and len(sets[a] & sets[b]) / union >= 0.8) or (copies[a] or "") == (copies[b] or ""):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(documents(spark, copies)).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == {i: (root[i], links[i]) for i in range(len(copies))}


def test_one_document_of_each_class_stays(spark, copies):
    rows = documents(spark, copies)
    rows = rows.union(rows.where("doc_id IN (0, 3)")).union(rows.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    classes = near_duplicates.near_duplicates(rows).select("class_code").distinct().count()
    kept = near_duplicates.one_of_each(rows)
    assert kept.columns == rows.columns and kept.count() == classes
    assert near_duplicates.one_of_each(rows.limit(0)).count() == 0


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for _ in range(500):
        symbols = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_key_bits_hold_every_key(spark):
    keys = [0, 1, 63, 64, -1, -(2**63), 2**63 - 1, 2**40 + 5, 5 << 22]
    rows = spark.createDataFrame([(k,) for k in keys * 2], "key long")
    words = key_bits(rows, "key").value
    assert may_hold(words, np.array(keys)).all()
    assert not may_hold(words, np.array([2, 62, 65, -3, 6 << 22])).any()
    assert not key_bits(rows.limit(0), "key").value.any()


def test_cutting_passages_takes_one_python_worker_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BROADCAST_RANGES", -1)
    rows = repeated_passages.remove_repeated(documents(spark, ["abc" * 200, "other"]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Texts are picked for the join before a shuffle; the others are picked where they are cut.
    cuts = plan.split("MapInArrow")[1:]
    assert len(cuts) == 2 and all("ArrowEvalPython" not in below.partition("Exchange")[0] for below in cuts)


@pytest.mark.parametrize(("anchor_bytes", "broadcast"), [(4_000_000, 1_000), (0, 1_000), (4_000_000, -1)])
def test_repeated_passages_match_a_count_of_all_windows(spark, anchor_bytes, broadcast, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(repeated_passages, "BROADCAST_RANGES", broadcast)
    rng = np.random.default_rng(4)
    shared = " ".join(prose(rng, 80))
    texts = [" ".join(prose(rng, 30)) + shared[a : a + n] + " ".join(prose(rng, 30)) for a, n in ((0, 300), (40, 260), (90, 210), (5, 199), (0, 400))]
    texts += [shared, shared, None, "", "short", "short", "abc" * 200, "é中" * 90, "x" * 250, shared[:200], shared[100:299]]
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = repeated_passages.remove_repeated(documents(spark, texts))
    assert rows.columns[:4] == ["doc_id", "text", "node", "key"]
    got = {r.doc_id: r.passages for r in rows.collect()}
    for i, d in enumerate(data):
        gone = {j for k in range(len(d) - 199) if times[d[k : k + 200]] > 1 for j in range(k, k + 200)}
        left = bytes(b for j, b in enumerate(d) if j not in gone)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(d), len(gone), left)
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()
        assert len(got[i].removed) == sum(j - 1 not in gone for j in gone)
    assert repeated_passages.remove_repeated(documents(spark, [])).count() == 0


@pytest.mark.parametrize("table", [1 << 20, 3])
def test_language_model_counts_and_held_out_gain(spark, table, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["red green blue", "one two three", "up down"], 12)) for _ in range(60)]
    texts += [None, "", "Rare wörd", "red unseen"]
    rows = documents(spark, texts)
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 4 for w in ws)
    total = sum(counts.values())
    model = language_model.fit(rows.where("doc_id % 4 != 0"))
    assert np.allclose((10.0 ** model.log10).sum(axis=1), 1, atol=1e-3)
    got = {r.doc_id: r for r in language_model.score_texts(rows, model).collect()}
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base)
    held_out = range(0, 60, 4)
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_language_model_of_nothing(spark):
    rows = documents(spark, ["a b"])
    model = language_model.fit(rows.where("doc_id < 0"))
    found = language_model.score_texts(rows, model).collect()[0]
    assert (found.n_tokens, found.n_known, found.base_score) == (3, 0, 0)
