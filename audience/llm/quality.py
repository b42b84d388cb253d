"""Keeping text that reads more like a trusted corpus than like the raw one.

Words and word pairs are hashed into a fixed number of buckets. Their counts
over trusted documents and over all documents give two multinomial models. A
document's score is the mean log ratio of the two over its words and pairs, so
length does not matter, and everything below a fixed threshold goes. Plain
rules for documents that are too short or repeat themselves come first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from audience.llm.batches import blocks, column, map_texts, utf8
from audience.llm.words import SPACED, hashes, mix, spans, windows, word_bytes

BUCKETS = 1 << 16
#: The part of the raw model in the trusted one, so that no single word decides.
RAW_SHARE = 0.1
THRESHOLD = -0.2
#: Trusted keys that tasks look up in one pass over the texts (32 MB); more take further passes.
PASS_KEYS = 4_000_000
REPEAT_WORDS = 5
LINES = word_bytes(b"\n")
SYMBOLS = ~word_bytes(b"#*$%&|<>")

FIELDS = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("log_ratio", DoubleType())]
)


def grams(word_hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the index of each one's first word."""
    pairs, at = windows(word_hashes, first, 2)
    codes = np.concatenate([word_hashes, pairs]) % np.uint64(BUCKETS)
    return codes.astype(np.int64), np.concatenate([np.arange(len(word_hashes)), at])


def count_grams(rows: DataFrame, text: str, key: Column, trusted: np.ndarray) -> DataFrame:
    """How often each bucket occurs in all rows, and in those whose ``key`` is in the sorted array ``trusted``."""
    shared = rows.sparkSession.sparkContext.broadcast(trusted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.append(shared.value, 0)
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for block in blocks(batch, 0):
                data, offsets = utf8(block.column(0))
                starts, ends, first = spans(data, offsets)
                codes, at = grams(hashes(data, starts, ends), first)
                own = pc.fill_null(block.column(1), 0).to_numpy()
                found = (keys[np.searchsorted(keys[:-1], own)] == own) & block.column(1).is_valid().to_numpy(zero_copy_only=False)
                flags = np.repeat(found, np.diff(first))
                counts[0] += np.bincount(codes, minlength=BUCKETS)
                counts[1] += np.bincount(codes[flags[at]], minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "raw", "trusted"])

    parts = rows.select(column(text).cast("string"), key).mapInArrow(run, "bucket long, raw long, trusted long")
    return parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(rows: DataFrame, trusted_keys: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """For each bucket the log ratio of its trusted to its raw probability.

    Counts cover all of ``rows``, and all of them whose key is in the column
    ``key`` of ``trusted_keys``. The keys go to the texts as 64-bit hashes, so no
    text is moved. Without trusted text all ratios are 0.
    """
    kind = rows.schema[key].dataType

    def code(keys: Column) -> Column:
        return F.when(keys.isNotNull(), F.xxhash64(keys.cast(kind)))

    codes = trusted_keys.select(code(F.col("key")).alias("code")).where("code IS NOT NULL").distinct()
    passes = -(-codes.count() // PASS_KEYS)
    counts = np.zeros((2, BUCKETS))
    for i in range(passes):
        own = codes.where(F.pmod("code", F.lit(passes)) == i).toArrow().column("code").to_numpy()
        for row in count_grams(rows, text, code(column(key)), np.sort(own)).collect():  # one for each bucket at most
            counts[0, row.bucket] = row.raw
            counts[1, row.bucket] += row.trusted
    if not counts[1].any():
        return np.zeros(BUCKETS)
    raw, trusted = counts / counts.sum(axis=1, keepdims=True)
    return np.log((1 - RAW_SHARE) * np.divide(trusted, raw, out=np.ones(BUCKETS), where=raw > 0) + RAW_SHARE)


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _twins(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more in one text, and which of them follow an equal one."""
    codes = mix(codes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(codes, kind="stable")
    equal = codes[order[1:]] == codes[order[:-1]]
    any_twin, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    any_twin[order[1:][equal]] = any_twin[order[:-1][equal]] = later[order[1:][equal]] = True
    return any_twin, later


def measure(texts: pa.Array, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """All measures of each text."""
    data, offsets = utf8(texts)
    starts, ends, first = spans(data, offsets)
    n_words = np.diff(first)
    codes = hashes(data, starts, ends)

    runs, at = windows(codes, first, REPEAT_WORDS)
    twin, _ = _twins(runs, np.searchsorted(first, at, side="right"))
    edges = np.zeros(len(codes) + REPEAT_WORDS + 1, np.int64)
    edges[at[twin]] += 1
    edges[at[twin] + REPEAT_WORDS] -= 1
    repeated = np.cumsum(edges)[: len(codes)] > 0

    line_starts, line_ends, first_line = spans(data, offsets, LINES)
    in_words = np.concatenate([[0], np.cumsum(SPACED[data])])
    _, later = _twins(hashes(data, line_starts, line_ends), np.repeat(np.arange(len(texts)), np.diff(first_line)))
    later &= in_words[line_ends] > in_words[line_starts]

    buckets, gram_at = grams(codes, first)
    totals = np.bincount(gram_at, ratios[buckets], len(codes)) if len(codes) else np.empty(0)
    sums = np.diff(np.concatenate([[0], np.cumsum(totals)])[first])
    return {
        "n_words": n_words,
        "word_chars": _per_text(SPACED[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_text(SYMBOLS[data], offsets),
        "n_dup_lines": _per_text(later, first_line),
        "n_repeat_words": _per_text(repeated, first),
        "log_ratio": sums / np.maximum(1, 2 * n_words - 1),
    }


def score_quality(
    rows: DataFrame, ratios: np.ndarray, text: str = "text", output: str = "quality", keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with a struct of each text's measures and its mean ``log_ratio``.

    ``ratios`` come from :func:`log_ratios`. Words are runs of anything but
    ASCII white space. Null and empty texts have zeros everywhere. Every row is
    returned, repeated ones as often as they occur.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ratios)

    def start():
        values = shared.value
        return lambda texts: measure(texts, values)

    return map_texts(rows, text, output, FIELDS, start, keep)


def rule_failed(quality: str = "quality", least_words: int = 10, most_repeated: int = 20) -> Column:
    """Whether a text has too few words, or too large a percentage of repeated ones."""
    words, repeated = F.col(f"{quality}.n_words"), F.col(f"{quality}.n_repeat_words")
    return (words < least_words) | (repeated * 100 > words * most_repeated)
