"""Log-probabilities of whole texts under a log-bilinear neural language model.

The model predicts a token from the one before it: the context's vector is
mapped to the expected vector of the next token and compared with all of them.
It is trained by noise-contrastive estimation, on the counts of neighbouring
tokens in the whole training corpus, with the expectation over the noise
computed instead of sampled. One matrix product then gives the scores of every
token after every context, which are normalised exactly.

The model knows the most frequent words. All others share classes, by their
last letters, and within its class a word has its share of the smoothed counts.
Those counts cover every word of the training corpus. Most lookups use a table
of bounded size that each worker holds; what is not in it is joined by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from audience.llm.batches import blocks, column, map_texts, utf8
from audience.llm.decontamination import LOWER
from audience.llm.scratch import saved
from audience.llm.words import hashes, spans

#: Words with a vector of their own (the end of a text is one), and classes for the others.
WORDS, CLASSES = 768, 256
SYMBOLS = WORDS + CLASSES
#: Words whose counts every worker holds (16 MB).
TABLE_WORDS = 1 << 20
END = 0
VECTOR, NOISE, STEPS = 32, 16, 400

RARE = StructType([StructField("code", LongType()), StructField("times", LongType())])
FIELDS = StructType(
    [StructField("n_tokens", LongType()), StructField("n_known", LongType())]
    + [StructField("counts", DoubleType()), StructField("model", DoubleType()), StructField("rare", ArrayType(RARE))]
)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word, each text's followed by ``END``, and where each text begins.

    The lowest byte of a code is the word's class.
    """
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = spans(data, offsets)
    codes = hashes(data, starts, ends)
    classes = hashes(data, np.maximum(starts, ends - 3), ends) % np.uint64(CLASSES)
    codes = (codes & ~np.uint64(CLASSES - 1) | classes).view(np.int64)
    first = first + np.arange(len(first))
    out = np.full(first[-1], END, np.int64)
    is_word = np.ones(len(out), bool)
    is_word[first[1:] - 1] = False
    out[is_word] = codes
    return out, first


def _summed(columns: list[str], gather) -> object:
    """A task that adds up ``gather``'s codes, and passes on counts whenever many have come together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            codes, times = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, at = np.unique(codes, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, times, len(found)).astype(np.int64))], columns)

        for batch in batches:
            for block in blocks(batch, 0):
                parts.append(np.unique(gather(block.column(0)), return_counts=True))
                held += len(parts[-1][0])
                if held > 4_000_000:
                    yield flush()
                    parts, held = [], 0
        if parts:
            yield flush()

    return run


def count_words(rows: DataFrame, text: str = "text") -> DataFrame:
    """How often each token code occurs in all texts."""
    parts = rows.select(column(text).cast("string")).mapInArrow(_summed(["code", "n"], lambda t: tokens(t)[0]), "code long, n long")
    return parts.groupBy("code").agg(F.sum("n").alias("n"))


def symbols(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The model's symbol for each code; ``words`` has the sorted codes with a vector of their own."""
    at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
    return np.where(words[at] == codes, at, WORDS + (codes & (CLASSES - 1)))


def pair_counts(rows: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """How often each symbol follows each other one; a text begins after an end."""
    shared = rows.sparkSession.sparkContext.broadcast(words)

    def gather(texts: pa.Array) -> np.ndarray:
        found = symbols(tokens(texts)[0], shared.value)
        end = int(symbols(np.array([END]), shared.value)[0])
        return np.concatenate([[end], found[:-1]]) * SYMBOLS + found

    parts = rows.select(column(text).cast("string")).mapInArrow(_summed(["pair", "n"], gather), "pair long, n long")
    found = parts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # a million rows at most
    counts = np.zeros(SYMBOLS * SYMBOLS)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS)


def train(counts: np.ndarray, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Fit the model to pair counts; the log10 probability of each symbol after each context."""
    n = len(counts)
    rng = np.random.default_rng(seed)
    total = max(1.0, counts.sum())
    data = (counts / total).astype(np.float32)
    context = data.sum(axis=1, keepdims=True)
    noise = ((counts.sum(axis=0) + 1) / (total + n)).astype(np.float32)
    offset = np.log(NOISE * noise)
    params = {
        "context": rng.normal(0, 0.1, (n, VECTOR)),
        "map": np.eye(VECTOR),
        "target": rng.normal(0, 0.1, (n, VECTOR)),
        "bias": np.log(noise),
    }
    params = {k: v.astype(np.float32) for k, v in params.items()}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1):
        expected = params["context"] @ params["map"]
        scores = expected @ params["target"].T + params["bias"]
        real = 1 / (1 + np.exp(np.clip(offset - scores, -30, 30)))
        slope = data * (1 - real) - NOISE * context * noise * real
        back = slope @ params["target"]
        slopes = {
            "context": back @ params["map"].T,
            "map": params["context"].T @ back,
            "target": slope.T @ expected,
            "bias": slope.sum(axis=0),
        }
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            params[k] += rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-9)
    scores = params["context"] @ params["map"] @ params["target"].T + params["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / math.log(10)).astype(np.float32)


@dataclass
class LanguageModel:
    """What scoring needs: all counts as a table, and the bounded parts that workers hold."""

    counts: DataFrame
    train_tokens: int
    train_words: int
    words: np.ndarray
    log10: np.ndarray
    #: log10 of what each class's smoothed counts add up to.
    class_totals: np.ndarray
    table_codes: np.ndarray
    table_counts: np.ndarray


def fit(rows: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from all texts of ``rows``; every null or empty one is an end of text alone."""
    counts = saved(count_words(rows, text), "word-counts")
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    # Words of one frequency go into the table together or not at all.
    kept, least = 0, 1 << 62
    frequencies = counts.groupBy("n").agg(F.count("*").alias("words"))
    running = frequencies.orderBy(F.desc("n")).limit(TABLE_WORDS).toLocalIterator()
    for row in running:
        if kept + row.words > TABLE_WORDS:
            break
        kept, least = kept + row.words, row.n
    table = counts.where(F.col("n") >= least).toArrow()
    codes, times = table["code"].to_numpy(), table["n"].to_numpy()
    by_code = np.argsort(codes)
    codes, times = codes[by_code], times[by_code]
    top = codes[np.lexsort((codes, -times))]
    words = np.sort(np.concatenate([[END], top[top != END][: WORDS - 1]]))
    log10 = train(pair_counts(rows, words, text))

    share = np.ones(CLASSES)
    for row in counts.groupBy(F.col("code").bitwiseAND(CLASSES - 1).alias("c")).agg((F.sum("n") + F.count("*")).alias("n")).collect():
        share[row.c] += row.n
    own = np.isin(codes, words)
    np.subtract.at(share, codes[own] & (CLASSES - 1), times[own] + 1)
    return LanguageModel(counts, total or 0, distinct, words, log10, np.log10(share), codes, times)


def score_texts(rows: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each row's ``key`` with its tokens, those known from training, and two log10 probabilities.

    ``base_score`` comes from smoothed word counts alone, ``score`` from the
    model. A null or empty text is an end of text alone. Repeated rows are
    scored each; keys may be null.
    """
    held = (model.words, model.log10, model.class_totals, model.table_codes, np.append(model.table_counts, 0))
    shared = rows.sparkSession.sparkContext.broadcast(held)

    def start():
        words, log10, class_totals, codes, times = shared.value
        logs = np.log10(times + 1.0)
        end = int(symbols(np.array([END]), words)[0])

        def work(texts: pa.Array) -> dict:
            found, first = tokens(texts)
            if len(codes):
                at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                at[codes[at] != found] = len(codes)
            else:
                at = np.zeros(len(found), np.int64)
            known = at < len(codes)
            symbol = symbols(found, words)
            score = log10[np.concatenate([[end], symbol[:-1]]), symbol].astype(np.float64)
            shares = symbol >= WORDS
            score[shares] += logs[at[shares]] - class_totals[symbol[shares] - WORDS]
            rare = []
            unknown = np.flatnonzero(~known)
            edges = np.searchsorted(unknown, first)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                code, n = np.unique(found[unknown[a:b]], return_counts=True)
                rare.append([{"code": c, "times": t} for c, t in zip(code.tolist(), n.tolist(), strict=True)])
            begin = first[:-1]
            return {
                "n_tokens": np.diff(first),
                "n_known": np.add.reduceat(known.astype(np.int64), begin),
                "counts": np.add.reduceat(logs[at], begin),
                "model": np.add.reduceat(score, begin),
                "rare": rare,
            }

        return work

    scored = map_texts(rows.select(column(key).alias("key"), column(text).alias("text")), "text", "found", FIELDS, start, ["key"])
    scored = saved(scored.select(F.monotonically_increasing_id().alias("row"), "key", "found.*"), "scored-texts")
    rare = scored.select("row", F.inline("rare")).join(model.counts, "code")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1) * F.col("times")).alias("rare_counts"), F.sum("times").alias("rare_known"))
    scored = scored.drop("rare").join(rare, "row", "left").fillna(0, ["rare_counts", "rare_known"])

    def total(name: str) -> Column:
        return F.col(name) + F.col("rare_counts")

    return scored.select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (total("counts") - F.col("n_tokens") * math.log10(model.train_tokens + model.train_words + 1)).alias("base_score"),
        total("model").alias("score"),
    )
