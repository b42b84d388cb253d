"""Packing token sequences without mixing documents.

Each document's tokens are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one for each binary digit of the
rest. Pieces of equal length form a bucket, and batches drawn from one bucket
need no padding. A sequence is one piece, so none crosses documents.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from audience.llm.batches import column, map_texts

#: How byte-level vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that tiktoken can't cut it.
BLANK = re.compile(r"\s{10000}")

PIECE = StructType(
    [
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
        StructField("doc_tokens", LongType()),
        StructField("ids", ArrayType(IntegerType())),
    ]
)


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Token ids of a byte-level vocabulary, special strings in a text included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = byte_symbols()
        ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.path = path

    def ids(self, text: str) -> list[int]:
        if len(text) >= 10_000 and BLANK.search(text):
            plain = Tokenizer.from_file(self.path)
            plain.no_truncation()
            plain.no_padding()
            return plain.encode(text, add_special_tokens=False).ids
        if any(s in text for s in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


def binary_pieces(length: int, longest: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece, longest first; ``longest`` is a power of two."""
    start = 0
    while length - start >= longest:
        yield start, longest
        start += longest
    while start < length:
        size = 1 << ((length - start).bit_length() - 1)
        yield start, size
        start += size


def pack(
    rows: DataFrame,
    tokenizer: str,
    text: str = "text",
    longest: int = 2048,
    end_id: int = 1,
    with_ids: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row for each piece of each document, with the columns in ``keep`` beside it.

    A document is its token ids and then ``end_id``, so that a null or empty
    text is one piece of one token. ``piece`` holds where the piece starts in
    its document, its length (also the name of its bucket), a checksum of its
    ids, the document's tokens, and, if ``with_ids``, the ids. ``sequence_id``
    numbers the sequences; each has one piece at ``offset`` 0. Repeated rows
    are documents of their own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")

    def start():
        encoder = ByteEncoder(tokenizer)

        def work(texts: pa.Array) -> dict:
            out = []
            for value in texts:
                ids = np.array([*encoder.ids(value.as_py() or ""), end_id], dtype="<u4")
                out.append(
                    [
                        {
                            "start": a,
                            "length": n,
                            "ids_crc32": zlib.crc32(ids[a : a + n].tobytes()),
                            "doc_tokens": len(ids),
                            "ids": ids[a : a + n] if with_ids else None,
                        }
                        for a, n in binary_pieces(len(ids), longest)
                    ]
                )
            return {"pieces": out}

        return work

    fields = StructType([StructField("pieces", ArrayType(PIECE))])
    cut = map_texts(rows, text, "packed", fields, start, keep)
    kept = [c for c in cut.columns if c.lower() not in {"packed", "piece", "sequence_id", "offset"}]
    return (
        cut.select(*[column(c) for c in kept], F.explode("packed.pieces").alias("piece"))
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
