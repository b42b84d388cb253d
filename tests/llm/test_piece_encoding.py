"""SentencePiece ids word by word against the library's for whole texts."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from audience.llm import piece_encoding


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    bits = ["a", "the", "é", " ", " ", "  ", "\n", "▁", "🤷🏽", "<s>", "\x00", "ﬁ", "12", ".", "\t", "⁇", "́"]
    odd = [None, "", " ", "  ", " a", "a ", "▁", "a▁▁ b", "</s> <unk> <0x0A>", "x" * 5000, " " * 5000]
    return odd + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(400)] * 2


@pytest.mark.parametrize("part, most, split", [(1 << 20, 1000, True), (64, 20, True), (1 << 20, 1000, False)])
def test_ids_and_text_equal_the_library(spark, path, texts, monkeypatch, part, most, split):
    monkeypatch.setattr(piece_encoding, "PART_BYTES", part)
    monkeypatch.setattr(piece_encoding, "splits_at_marks", lambda model: split)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    table = piece_encoding.word_table(rows, path, most=most)
    assert 0 < len(table) <= 2 * most
    got = piece_encoding.PieceEncoder(path, table)(pa.array(texts))
    model = SentencePieceProcessor(model_file=path)
    want = [model.encode(t or "") for t in texts]
    assert got["ids"].to_pylist() == want
    assert got["decoded"].to_pylist() == [model.decode(ids) for ids in want]


def test_every_row_is_returned(spark, path, texts):
    rows = spark.createDataFrame([(t, "kept") for t in texts[:20]] * 2, "text string, pieces string")
    model = SentencePieceProcessor(model_file=path)
    got = piece_encoding.encode_pieces(rows, path).collect()
    assert sorted((r.text or "", r.pieces.ids) for r in got) == sorted((t or "", model.encode(t or "")) for t in texts[:20] * 2)
    assert piece_encoding.encode_pieces(rows.limit(0), path, output="found").collect() == []
