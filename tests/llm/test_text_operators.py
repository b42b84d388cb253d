"""Operators on single texts, compared with plain Python over small made-up rows."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from audience.llm import decontamination, packing, quality, queries, secrets, sharding, token_counts, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b c d\n" * 40, "é中🙂 " * 30, "x" * 70_000, "w " * 40_000]


def documents(spark, texts):
    """Rows with an extra column whose name clashes with the operators' own."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# -- token counts and packing


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(tokenizer("word_bpe_49k.json"), chunk=40, overlap=3)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab c\n'sΣé́.<|endoftext|>12🙂中", max_size=300))
def test_chunks_give_the_tokens_of_the_whole_text(counter, text):
    assert counter.count([text]) == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids)]


def test_count_tokens_of_odd_rows(spark):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    got = token_counts.count_tokens(documents(spark, ODD), path, output="found").collect()
    assert len(got) == len(ODD)
    for row in got:
        text = ODD[row.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (row.found.n_bytes, row.found.n_tokens, row.found.over_limit) == (len(text.encode()), n, n > 2048)
    assert token_counts.count_tokens(documents(spark, []), path).count() == 0


def test_pieces_restore_each_document(spark):
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = [*ODD, "before <|endoftext|> after", "one"]
    pieces = packing.pack(documents(spark, texts), path, longest=64, keep=["doc_id"]).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    by_doc = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece.start):
        assert p.piece.length == len(p.piece.ids) <= 64 and p.piece.length & (p.piece.length - 1) == 0
        assert p.piece.ids_crc32 == zlib.crc32(np.array(p.piece.ids, "<u4").tobytes())
        assert p.piece.start == len(by_doc[p.doc_id])
        by_doc[p.doc_id] += p.piece.ids
    assert by_doc == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    with pytest.raises(ValueError):
        packing.pack(documents(spark, []), path, longest=100)


# -- shards


def test_shards_are_even_gapless_and_complete(spark):
    texts = [f"text {i % 7}" for i in range(500)] + [None, ""]
    rows = documents(spark, texts).union(documents(spark, texts[:20]))
    got = sharding.shuffled_shards(rows, 7, bucket_bytes=2_000).collect()
    assert Counter(tuple(r.record) for r in got) == Counter(map(tuple, rows.collect()))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.record.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)


def test_shards_of_nothing_and_of_one_row(spark):
    assert sharding.shuffled_shards(documents(spark, []), 4).count() == 0
    assert sharding.shuffled_shards(documents(spark, ["a"]), 4).select("slot").collect()[0].slot == 0


def test_equal_rows_scatter_over_all_buckets(spark):
    rows = spark.range(1000).selectExpr("7 AS doc_id", "'same' AS text")
    sizes = [r["count"] for r in sharding.scattered(rows, 10).groupBy("bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    with_map = rows.selectExpr("*", "map('a', 1) AS extra")
    assert sharding.shuffled_shards(with_map, 3, bucket_bytes=2_000).groupBy("shard").count().count() == 3


# -- quality


def plain_measures(text):
    words = WORDS.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\t#é\x0b", max_size=60), min_size=1, max_size=5))
def test_measures_match_plain_counts(texts):
    got = quality.measure(pa.array(texts), np.zeros(quality.BUCKETS))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(texts))] == [plain_measures(t) for t in texts]


def test_trusted_wording_scores_higher(spark):
    texts = ["calm clear prose about rivers"] * 30 + ["buy $$$ now %%% click"] * 30 + [None, ""]
    rows = documents(spark, texts)
    trusted = spark.createDataFrame([(i,) for i in range(10)], "key long")
    got = quality.score_quality(rows, quality.log_ratios(rows, trusted)).select("doc_id", "quality.log_ratio").collect()
    score = {r.doc_id: r.log_ratio for r in got}
    assert score[20] > 0 > quality.THRESHOLD > score[40]
    assert score[60] == score[61] == 0
    nothing = quality.log_ratios(rows, trusted.where("key < 0"))
    assert not nothing.any()


def test_every_trusted_document_counts(spark, tmp_path):
    ids = spark.range(50_100).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "concat('w', doc_id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    # Where all documents are trusted, no wording tells them from the rest.
    assert queries.document_quality(spark, str(tmp_path)).where("abs(log_ratio) > 1e-9").count() == 0


# -- toxicity: the insults below are made up for the test


def test_toxicity_on_documents_it_has_not_seen(spark):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(400)]
    texts, labels = [], []
    for i in range(900):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            words[5:5] = rng.choice(["zgrubbik", "vwoxxer", "quazzhead"], 3)
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit(texts[:600], labels[:600])
    got = toxicity.score_toxicity(documents(spark, texts[600:] + ODD), model).select("doc_id", "toxicity.score").collect()
    predicted = {r.doc_id: r.score >= 0.7 for r in got}
    assert np.mean([predicted[i] == bool(labels[600 + i]) for i in range(300)]) > 0.9
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 300 + len(ODD)


def test_toxicity_without_toxic_examples():
    assert toxicity.fit(["a b", "c d", "e f"], [0, 0, 0]).score(["a b", ""]).max() < 0.5


# -- benchmark passages


def plain_hits(texts, items, window=13):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def lower(t):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    patterns = defaultdict(set)
    for item, text in items:
        found = lower(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1) if size else ():
            patterns[tuple(found[i : i + size])].add(str(item))
    out = []
    for text in texts:
        found, hit, names = lower(text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in patterns:
                    hit |= set(range(i, i + size))
                    names |= patterns[tuple(found[i : i + size])]
        out.append((len(found), len(hit), sorted(names)))
    return out


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_benchmark_passages_match_a_plain_search(spark, pass_bytes):
    rng = np.random.default_rng(2)
    long = " ".join(rng.choice(list("abcde"), 40))
    items = [(1, long), (2, "Three short-WORDS"), (3, None), (4, "..."), (1, long), (None, "z"), (5, "solo"), (6, "é中 a")]
    texts = [" ".join(rng.choice(list("abcde"), 60)) + ", " + long[10:50].upper() for _ in range(20)]
    texts += [*ODD[:6], "x three SHORT words solo", long + "." + long, "solo", "three short"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_benchmark(documents(spark, texts), benchmark, output="found", pass_bytes=pass_bytes)
    got = {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows.collect()}
    assert [got[i] for i in range(len(texts))] == plain_hits(texts, [i for i in items if i[0] is not None])
    empty = decontamination.find_benchmark(documents(spark, texts), benchmark.where("item_id < 0"))
    assert {r.n_hit for r in empty.select("benchmark.n_hit").collect()} == {0}


# -- secrets: all credentials below are made up for the test


def test_secrets_and_linked_parts(spark):
    key = "AKIA" + "ABCD1234" * 2
    opaque = "Zx9kQ2mP7rT4vW1yB8nL"
    texts = [
        f'password = "hunter22" and {key}',
        f"login: maria {opaque} https://db.example.org/x",
        f"just {opaque} alone",
        f"login: maria\n\n{opaque}",
        "token=abc " + "0123456789abcdef" * 2,
        "paſſword=hunter22",
        *ODD,
    ]
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(documents(spark, texts)).collect()}
    kinds = {i: [s.kind for s in r.spans] for i, r in got.items()}
    assert kinds[0] == ["assign", "access"] and got[0].masked == '[secret]" and [secret]'
    assert kinds[1] == ["identifier", "opaque", "endpoint"] and len(got[1].credentials[0]) == 3
    assert got[1].masked == "[secret] [secret] https://db.example.org/x"
    assert kinds[2] == kinds[3] == kinds[5] == [] and got[2].masked is None
    assert kinds[4] == ["hex"]
    assert all(not got[i].spans for i in range(6, len(texts)))


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("postgres://admin:S3cretPassw0rdXyz@host/db", "postgres://[secret]:[secret]@host/db"),
        ("see mongodb+srv://app:hunter@db.example.org.", "see mongodb+srv://[secret]:[secret]@db.example.org."),
        ("rediss://:hunter@cache", "rediss://:[secret]@cache"),
        ("https://Zx9kQ2mP7rT4vW1yB8nL@git.example.org/a", "https://[secret]@git.example.org/a"),
        ("https://a.example.org/?user=maria&token=abcdef1", "https://a.example.org/?[secret]&[secret]"),
        ("ssh://git@example.org/a and https://example.org:80/@b", None),
        ("login: maria" + " word" * 900 + " Zx9kQ2mP7rT4vW1yB8nL", "[secret]" + " word" * 900 + " [secret]"),
        ("login: maria, login: peter, Zx9kQ2mP7rT4vW1yB8nL, login: ada", "[secret], [secret], [secret], [secret]"),
        ("login: maria\n\nlogin: peter Zx9kQ2mP7rT4vW1yB8nL", "login: maria\n\n[secret] [secret]"),
    ],
)
def test_all_parts_of_a_credential_are_masked(text, masked):
    spans, credentials = secrets.scan(text)
    assert bool(credentials) == (masked is not None)
    assert secrets.mask(text, spans) == (masked or text)


def test_long_white_space_is_packed_like_any_text(spark):
    path = tokenizer("byte_bpe_50k.json")
    texts = [" " * 1_000_000 + "a", "\n" * 20_000 + "b c", " " * 9_999 + "x"]
    whole = Tokenizer.from_file(path)
    got = packing.pack(documents(spark, texts), path, keep=["doc_id"]).orderBy("doc_id", "piece.start").collect()
    for i, text in enumerate(texts):
        ids = [x for r in got if r.doc_id == i for x in r.piece.ids]
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("most", [4_000_000, 3])
def test_log_ratios_count_exactly_the_trusted_documents(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "PASS_KEYS", most)
    texts = ["calm river", "calm", "loud noise", None, "calm noise"] * 4
    rows = documents(spark, texts).union(documents(spark, ["no key"]).selectExpr("NULL", "text", "found"))
    trusted = spark.createDataFrame([(i,) for i in (0, 1, 1, 3, 5, 6, 10, None, 999)], "key int")
    got = quality.log_ratios(rows, trusted)
    counts = np.zeros((2, quality.BUCKETS))
    for i, text in enumerate([*texts, "no key"]):
        data, offsets = quality.utf8(pa.array([text]))
        starts, ends, first = quality.spans(data, offsets)
        codes, _ = quality.grams(quality.hashes(data, starts, ends), first)
        np.add.at(counts[0], codes, 1)
        np.add.at(counts[1], codes, i in (0, 1, 3, 5, 6, 10))
    raw, good = counts / counts.sum(axis=1, keepdims=True)
    want = np.log((1 - quality.RAW_SHARE) * np.divide(good, raw, out=np.ones_like(raw), where=raw > 0) + quality.RAW_SHARE)
    np.testing.assert_allclose(got, want)


# Made-up stretches that look like credentials, or almost.
STRETCHES = ["password", "Token", "api_key", "apikey", "'", '"', " ", ":", "=", ":=", "\n", "abc123", "Zz9+/_.=-", "AKIA", "ABCD1234EFGH5678",
             "AKIAIOSF", "0123456789abcdef", "deadbeef", "é", "secret", "x"]


def test_plain_secrets_are_those_of_the_patterns(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(STRETCHES, rng.integers(1, 14))) for _ in range(3000)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets.spans if s.kind in secrets.BASE_KINDS]
           for r in secrets.find_secrets(documents(spark, texts), keep=["doc_id"]).collect()}
    for i, text in enumerate(texts):
        want = [(kind, m.start(), m.end()) for kind, p, group, least in kinds for m in p.finditer(text) if len(m.group(group)) >= least]
        assert sorted(got[i]) == sorted(want)
