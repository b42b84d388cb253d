"""Finding benchmark passages in documents with the Wu-Manber search.

Every run of 13 consecutive words of a benchmark item is a pattern; an item
with fewer words is one pattern of its own. The search looks at the last two
words of a window. A shift table tells how far the window can move before
those words could be the end of a pattern, so most positions are never looked
at. Where it says zero, a hash of the two words selects the patterns that end
so, and comparing all words and their bytes confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from audience.llm.batches import column, free_name, map_texts, utf8
from audience.llm.words import hashes, mix, spans, word_bytes

WINDOW_WORDS = 13
LANE_WORDS = 256
#: Benchmark text that one pass over the documents searches for.
PASS_BYTES = 32 << 20

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

RANGE = StructType([StructField("first", LongType()), StructField("last", LongType())])
FIELDS = StructType(
    [StructField("n_words", LongType()), StructField("ranges", ArrayType(RANGE)), StructField("items", ArrayType(StringType()))]
)


class Words:
    """The lower-case words of many texts, as hashes and as bytes without what lies between."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        data = LOWER[data]
        starts, ends, self.first = spans(data, offsets, ALPHANUMERIC)
        self.hashes = hashes(data, starts, ends)
        self.letters = data[ALPHANUMERIC[data]].tobytes()
        self.at = np.concatenate([[0], np.cumsum(ends - starts)])

    def bytes(self, first: int, size: int) -> bytes:
        return self.letters[self.at[first] : self.at[first + size]]


class Patterns:
    """Search tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[int, ...], tuple[bytes, set[str]]]):
        self.words = np.array(list(patterns), np.uint64)
        self.bytes, self.items = zip(*patterns.values(), strict=True)
        self.size = self.words.shape[1]
        self.block = min(2, self.size)
        self.mask = np.uint64((1 << max(16, (4 * self.words.size).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, self.size - self.block + 1, np.int64)
        for at in range(self.size - self.block + 1):
            np.minimum.at(self.shift, self._key(self.words[:, at:]) & self.mask, self.size - self.block - at)
        ends = self._key(self.words[:, self.size - self.block :])
        self.order = np.argsort(ends, kind="stable")
        self.ends = ends[self.order]

    def _key(self, words: np.ndarray) -> np.ndarray:
        return words[:, 0] if self.block == 1 else mix(words[:, 0] * np.uint64(3) + words[:, 1])

    def _keys_at(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        return words[at] if self.block == 1 else mix(words[at] * np.uint64(3) + words[at + 1])

    def search(self, text: Words) -> list[tuple[int, int]]:
        """First word and pattern of each occurrence; they may overlap."""
        words, lead = text.hashes, self.size - self.block
        stop = len(words) - self.block + 1
        at = np.arange(lead, stop, LANE_WORDS)
        until = np.minimum(at + LANE_WORDS, stop)
        hits = []
        while len(at):
            step = self.shift[self._keys_at(words, at) & self.mask]
            hits.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < until
            at, until = at[going], until[going]
        at = np.concatenate(hits) if hits else np.empty(0, np.int64)
        first = at - lead
        of = np.searchsorted(text.first, first, side="right")
        inside = text.first[np.minimum(of, len(text.first) - 1)] >= first + self.size
        at, first = at[inside], first[inside]
        keys = self._keys_at(words, at)
        low, high = np.searchsorted(self.ends, keys, "left"), np.searchsorted(self.ends, keys, "right")
        found = []
        while len(first):
            some = low < high
            first, low, high = first[some], low[some], high[some]
            candidate = self.order[low]
            same = np.ones(len(first), bool)
            for i in range(self.size):
                same[same] = words[first[same] + i] == self.words[candidate[same], i]
            found += [
                (a, p)
                for a, p in zip(first[same].tolist(), candidate[same].tolist(), strict=True)
                if text.bytes(a, self.size) == self.bytes[p]
            ]
            low = low + 1
        return found


def build_patterns(items: Sequence[tuple[str, str]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables, one for each length, from pairs of item id and text."""
    text = Words(pa.array([t for _, t in items], pa.string()))
    by_size: dict[int, dict] = defaultdict(dict)
    for i, (item, _) in enumerate(items):
        begin, end = int(text.first[i]), int(text.first[i + 1])
        size = min(window, end - begin)
        for at in range(begin, end - size + 1) if size else ():
            pattern = tuple(text.hashes[at : at + size].tolist())
            by_size[size].setdefault(pattern, (text.bytes(at, size), set()))[1].add(item)
    return [Patterns(patterns) for patterns in by_size.values()]


def hit_ranges(text: Words, tables: Sequence[Patterns]) -> dict[str, list]:
    """For each text its words, the runs of words inside occurrences, and the items found."""
    n = len(text.first) - 1
    edges = np.zeros(len(text.hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(n)]
    for table in tables:
        found = table.search(text)
        if found:
            first = np.array([a for a, _ in found])
            np.add.at(edges, first, 1)
            np.add.at(edges, first + table.size, -1)
            for of, (_, p) in zip(np.searchsorted(text.first, first, side="right") - 1, found, strict=True):
                items[of] |= table.items[p]
    ranges: list[list] = [[] for _ in range(n)]
    hit = np.cumsum(edges)[:-1] > 0
    for i in {i for i in range(n) if items[i]}:
        own = np.flatnonzero(np.diff(hit[text.first[i] : text.first[i + 1]].astype(np.int8), prepend=0, append=0)).tolist()
        ranges[i] = [{"first": a, "last": b - 1} for a, b in zip(own[::2], own[1::2], strict=True)]
    return {"n_words": np.diff(text.first), "ranges": ranges, "items": [sorted(x) for x in items]}


def find_benchmark(
    rows: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    output: str = "benchmark",
    keep: Sequence[str] | None = None,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``rows`` with a struct of ``n_words``, ``n_hit`` and the sorted ids of the ``items`` found.

    ``n_hit`` counts the words that lie inside any occurrence. The benchmark is
    searched for in parts of bounded size, each in a pass of its own, so its
    size is not limited. Null texts have no words, and items without words are
    never found. Repeated items count once, repeated rows each.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != output.lower()]
    benchmark = benchmark.select(column(item).cast("string").alias("item"), column(item_text).alias("text"))
    benchmark = benchmark.where("item IS NOT NULL AND text IS NOT NULL").distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // pass_bytes))
    source = free_name(kept, "searched")
    rows = rows.select(*map(column, kept), column(text).alias(source))
    found = []
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        rows = _search_pass(rows, source, items, window, name := free_name(rows.columns, "found"))
        found.append(name)
    ranges = F.array_sort(F.flatten(F.array(*[F.col(f"{name}.ranges") for name in found])))
    covered = F.aggregate(
        ranges,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last")),
        lambda a, r: F.struct(
            (a.n + F.greatest(F.lit(0), r["last"] - F.greatest(a["last"], r["first"] - 1))).alias("n"),
            F.greatest(a["last"], r["last"]).alias("last"),
        ),
        lambda a: a.n,
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{name}.items") for name in found]))))
    result = F.struct(F.col(f"{found[0]}.n_words").alias("n_words"), covered.alias("n_hit"), items.alias("items"))
    return rows.select(*map(column, kept), result.alias(output))


def _search_pass(rows: DataFrame, text: str, items: Sequence, window: int, output: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast([tuple(x) for x in items])

    def start():
        tables = build_patterns(shared.value, window)
        return lambda texts: hit_ranges(Words(texts), tables)

    return map_texts(rows, text, output, FIELDS, start)


def contaminated(found: str = "benchmark") -> Column:
    """Whether a twentieth of a document's words or more repeat benchmark passages."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") * 20 >= F.col(f"{found}.n_words"))
