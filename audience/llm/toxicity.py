"""Recognising toxic text by how well two zstandard dictionaries compress it.

One dictionary is trained on what toxic documents say and ordinary ones do
not, the other on ordinary text. Each word is a window that is compressed with
both. The difference of the two lengths tells which text the window resembles,
and counts of windows beyond several thresholds, calibrated on labelled
documents that the dictionaries have not seen, give a document's probability.

Short windows leave a compressor little to save. Every byte is therefore
written as four bytes that have no pattern of their own, which makes a
dictionary match worth four times as much against the cost of encoding it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from audience.llm.batches import column, map_texts
from audience.llm.sampling import labelled_sample

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_DOCS = 24_000
TOXIC_BYTES, ORDINARY_BYTES = 32_768, 65_536
WINDOW_CHARS = 48
THRESHOLDS = np.array([2, 3, 4, 5, 6, 7, 8, 10, 12])
MEMO_WINDOWS = 500_000
CODES = np.random.default_rng(7).integers(0, 256, (256, 4), dtype=np.uint8)
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>"

FIELDS = StructType([StructField("score", DoubleType())])


def spread(window: str) -> bytes:
    """The window's bytes and a closing space, four bytes for each."""
    return CODES[np.frombuffer((window + " ").encode(), np.uint8)].tobytes()


def train_dictionary(windows: Iterable[str], size: int) -> bytes:
    """A zstandard dictionary; for samples too few to train on, their plain content."""
    samples = [spread(w) for w in windows]
    try:
        return zstandard.train_dictionary(size, samples, k=48, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def windows_of(text: str) -> list[str]:
    return text.lower().split()


@dataclass
class Distance:
    """How many bytes less a window takes with the toxic dictionary than with the ordinary one."""

    toxic: bytes
    ordinary: bytes

    def __post_init__(self):
        self.pair = [self._compressor(d) for d in (self.ordinary, self.toxic)]
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return Distance, (self.toxic, self.ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        options = zstandard.ZstdCompressionParameters.from_level(
            6,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
            write_dict_id=False,
            min_match=4,
            strategy=zstandard.STRATEGY_BTOPT,
            search_log=6,
            target_length=64,
        )
        trained = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
        return zstandard.ZstdCompressor(dict_data=trained, compression_params=options)

    def _measure(self, window: str) -> int:
        word = window.strip(PUNCTUATION)
        if word != window:
            return self[word]
        parts = [spread(word[i : i + WINDOW_CHARS]) for i in range(0, max(1, len(word)), WINDOW_CHARS)]
        ordinary, toxic = self.pair
        return max(len(ordinary.compress(p)) - len(toxic.compress(p)) for p in parts)

    def __getitem__(self, window: str) -> int:
        found = self.known.get(window)
        if found is None:
            if len(self.known) > MEMO_WINDOWS:
                self.known.clear()
            found = self.known[window] = self._measure(window)
        return found

    def features(self, text: str) -> np.ndarray:
        """Windows beyond each threshold, the three largest differences, and the length."""
        found = np.array([self[w] for w in windows_of(text)] or [0])
        counts = len(found) - np.searchsorted(np.sort(found), THRESHOLDS)
        top = np.sort(found)[::-1][:3]
        top = np.clip(np.pad(top, (0, 3 - len(top))), -3, 24) / 5
        return np.concatenate([np.log1p(counts), top, [1.0, math.log1p(len(found)) / 5]])


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the thresholds."""

    distance: Distance
    weights: np.ndarray

    def score(self, texts: Sequence[str]) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(np.array([self.distance.features(t) for t in texts]) @ self.weights, -40, 40)))


def _telling(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> list[str]:
    """Windows that toxic documents have twenty times as often as ordinary ones, frequent ones repeated."""
    out = []
    for window, n in sorted(toxic.items(), key=lambda x: (-x[1], x[0])):
        ratio = (n + 0.1) / n_toxic / ((ordinary[window] + 0.5) / max(1, n_ordinary))
        if n >= 4 and ratio > 20:
            out += [window] * min(n, 20)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(slope, x.T @ (y - p) - penalty * weights)
    return weights


def fit(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Train the dictionaries on two thirds of each class and calibrate on the rest.

    Without any toxic document nothing looks toxic.
    """
    bags: tuple[Counter, Counter] = Counter(), Counter()
    seen = [0, 0]
    held: list[tuple[str, int]] = []
    for text, label in zip(texts, toxic, strict=True):
        seen[label] += 1
        if seen[label] % 3 == 0:
            held.append((text, label))
        else:
            bags[label].update({w.strip(PUNCTUATION) for w in windows_of(text)})
    common = [w for w, _ in sorted(bags[0].items(), key=lambda x: (-x[1], x[0]))[:60_000]]
    telling = _telling(bags[1], bags[0], max(1, seen[1]), seen[0])
    distance = Distance(train_dictionary(telling, TOXIC_BYTES), train_dictionary(common, ORDINARY_BYTES))
    features = np.array([distance.features(t) for t, _ in held]).reshape(-1, len(THRESHOLDS) + 5)
    return ToxicityModel(distance, _logistic(features, np.array([label for _, label in held], float)))


def fit_on(rows: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model on up to ``most`` labelled documents, read to the driver."""
    sample = F.broadcast(labelled_sample(rows, labels, key, label, most))
    found = rows.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text")).join(sample, "key")
    found = sorted(found.select(F.xxhash64("key").alias("at"), "text", "label").toPandas().itertuples(index=False))
    return fit([r.text for r in found], [int(r.label > 0) for r in found])


def score_toxicity(
    rows: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity", keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with a struct holding each text's ``score``, the probability that it is toxic.

    Windows are words; one longer than 48 characters is cut. Null and empty
    texts have no windows and get the score of such a document. Every row is
    returned, repeated ones as often as they occur.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def start():
        # A worker keeps what was broadcast; what a task remembers of its windows must go with it.
        given = shared.value
        fitted = ToxicityModel(Distance(given.distance.toxic, given.distance.ordinary), given.weights)
        return lambda texts: {"score": fitted.score([t.as_py() or "" for t in texts])}

    return map_texts(rows, text, output, FIELDS, start, keep)
