"""Joining documents that share most of their five-word sequences.

Each different text gets a MinHash signature, cut into several labels. A label
read byte by byte is a path in a prefix trie, and the tries together are an LSH
forest. Texts that share a whole label are compared first; the matched prefix
is then shortened level by level, down to the depth at which the forest finds
the wanted share of all pairs at the threshold. Similar signatures put texts
into one candidate group, and within a group the sets themselves decide.

Equal texts are one node throughout. Groups are compared in blocks of bounded
size, and only counts and spanning trees leave a block, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from audience.llm.batches import column, free_name, map_texts, utf8
from audience.llm.components import components
from audience.llm.frequent import looked_up
from audience.llm.scratch import saved
from audience.llm.words import hashes, spans, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TREES, LEVELS = 12, 8
#: Signatures, and five-word sequences, that a task compares at a time.
BLOCK_TEXTS = 4_096
BLOCK_SHINGLES = 1_000_000
#: Candidate texts whose numbers are broadcast (24 MB); more are joined by a shuffle.
BROADCAST_TEXTS = 3_000_000

_RNG = np.random.default_rng(11)
_FLIPS = _RNG.integers(0, 1 << 32, TREES * LEVELS, dtype=np.uint32)
_FACTORS = _RNG.integers(0, 1 << 31, TREES * LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def depth(similarity: float, recall: float) -> int:
    """The longest prefix at which the forest still finds ``recall`` of the pairs at ``similarity``."""
    return max([d for d in range(1, LEVELS + 1) if 1 - (1 - similarity**d) ** TREES >= recall], default=1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's five-word sequences, and where each text's begin.

    A text of fewer words is one sequence; a text without words has none.
    """
    data, offsets = utf8(texts)
    starts, ends, first = spans(data, offsets)
    codes = hashes(data, starts, ends)
    found, at = windows(codes, first, SHINGLE_WORDS)
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    if len(short):
        whole = np.array([int(np.bitwise_xor.reduce(codes[first[i] : first[i + 1]] * np.arange(3, 3 + 2 * n_words[i], 2, dtype=np.uint64))) for i in short], np.uint64)
        place = np.searchsorted(at, first[short])
        found, at = np.insert(found, place, whole), np.insert(at, place, first[short])
    return found, np.searchsorted(at, first)


def signatures(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of label bytes for each text that has sequences."""
    begin = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begin), TREES * LEVELS), np.uint8)
    codes = (found >> np.uint64(32)).astype(np.uint32)
    for k in range(TREES * LEVELS):
        least = np.minimum.reduceat((codes ^ _FLIPS[k]) * _FACTORS[k], begin)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def _sign() -> object:
    def work(texts: pa.Array) -> dict:
        found, first = shingles(texts)
        some = np.diff(first) > 0
        rows = iter(signatures(found, first)) if some.any() else iter(())
        return {"signature": [next(rows).tobytes() if x else None for x in some]}

    return work


def _sets() -> object:
    def work(texts: pa.Array) -> dict:
        found, first = shingles(texts)
        return {"shingles": [np.unique(found[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]}

    return work


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first ``keys`` columns."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], axis=1)
        cuts = (np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1).tolist()
        if parts and any(parts[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield pa.Table.from_batches(parts)
            parts = []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def alike(labels: np.ndarray, least: int, level: int, shallow: int, tree: int) -> np.ndarray:
    """For each signature the first one of its group, linked by ``least`` equal bytes or more.

    Prefixes in ``tree`` are matched from ``level`` bytes down to ``shallow``.
    """
    group = np.arange(len(labels))
    own = labels[:, tree * LEVELS : (tree + 1) * LEVELS]
    for size in range(level, shallow - 1, -1):
        _, run = np.unique(own[:, :size], axis=0, return_inverse=True)
        run = run.ravel()
        for r in np.flatnonzero(np.bincount(run) > 1):
            rest = np.flatnonzero(run == r)
            if (group[rest] == group[rest[0]]).all():
                continue
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    at = queue.pop()
                    near = (group[rest] == group[at]) | ((labels[rest] == labels[at]).sum(axis=1) >= least)
                    for g in np.unique(group[rest[near]]):
                        low, high = sorted((int(g), int(group[at])))
                        group[group == high] = low
                    queue += rest[near].tolist()
                    rest = rest[~near]
    return group


def _blocked(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Copies of each row so that any two of a ``key`` meet in one pair of blocks."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    rows = rows.withColumn("blocks", blocks.cast("long"))
    rows = rows.withColumn("own", own).withColumn("pair", F.explode(pairs)).withColumn("i", F.col("pair.i")).withColumn("j", F.col("pair.j"))
    return rows.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j", "node")


def candidate_edges(signed: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges between texts whose signatures are alike and share a prefix in some tree."""
    shallow = depth(similarity, recall)
    # Four standard deviations below the expected number of equal bytes.
    n = TREES * LEVELS
    least = int(n * similarity - 4 * (n * similarity * (1 - similarity)) ** 0.5)
    prefix = [F.concat(F.lit(bytes([t])), F.substring("signature", t * LEVELS + 1, shallow)) for t in range(TREES)]
    trees = signed.select("node", F.explode(F.array(*[F.conv(F.hex(p), 16, 10).cast("decimal(20,0)").cast("long") for p in prefix])).alias("prefix"))
    shared = trees.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    members = looked_up(trees, shared, "prefix", "n", TREES * signed.count()).join(signed.select("node", "signature"), "node")
    members = _blocked(members, "prefix", F.ceil(F.col("n") / BLOCK_TEXTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, 3):
            if group.num_rows > 1:
                nodes = group.column("node").to_numpy()
                labels = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
                if len(nodes) == 2:
                    if (labels[0] == labels[1]).sum() >= least:
                        a.append(nodes[1:]), b.append(nodes[:1])
                    continue
                tree = int(group.column("prefix")[0].as_py()) >> (8 * shallow)
                first = alike(labels, least, LEVELS, shallow, tree)
                moved = first != np.arange(len(nodes))
                a.append(nodes[moved]), b.append(nodes[first[moved]])
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return members.select("prefix", "i", "j", "node", "signature").mapInArrow(run, "a long, b long")


def common_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = times[codes] > 1
    rows, codes = rows[often], np.cumsum(times > 1)[codes[often]] - 1
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (16 << 20) // len(sets) // 4)
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        part = np.zeros((len(sets), min(width, int(codes[b - 1]) + 1 - low)), np.float32)
        part[rows[a:b], codes[a:b] - low] = 1
        total += part @ part.T
    return total


def verified(sets: DataFrame, similarity: float) -> DataFrame:
    """For each text of a candidate group a ``root`` it is linked to and its number of ``links``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            i, j = (group.column(c)[0].as_py() for c in ("i", "j"))
            nodes, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "own"))
            found = [np.asarray(s.values) for s in group.column("shingles")]
            sizes = np.array([len(s) for s in found], np.float32)
            common = common_counts(found)
            linked = common >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - common) - 1e-3
            np.fill_diagonal(linked, False)
            if i != j:
                linked &= own[:, None] != own[None, :]
            roots = np.arange(len(nodes))
            while True:
                low = np.minimum(roots, np.where(linked, roots[None, :], len(nodes)).min(axis=1))
                low = low[low]
                if (low == roots).all():
                    break
                roots = low
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[roots]), pa.array(linked @ copies)], ["node", "root", "links"])

    return sets.select("part", "i", "j", "node", "copies", "own", "shingles").mapInArrow(run, "node long, root long, links long")


def _text_code(text: str) -> Column:
    return F.xxhash64(F.coalesce(column(text).cast("string"), F.lit("")))


def near_duplicates(
    rows: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Each row's ``key`` with the ``class_id`` of its near duplicates and its number of ``links``.

    Two documents are linked if the Jaccard similarity of their five-word
    sequences is at least ``similarity``; the forest finds ``recall`` of such
    pairs at the threshold and more above it. Classes are the connected groups
    of links, named by their smallest key. Equal texts are always linked, which
    goes for null and empty ones too. Repeated rows count as documents of their
    own; a class of rows without a key has a null name. ``text_code`` and
    ``class_code`` tell texts and classes apart whatever their keys.
    """
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = rows.select(column(key).alias("key"), content.alias("text"), _text_code(text).alias("node"))
    signed = map_texts(rows, "text", "found", StructType([StructField("signature", BinaryType())]), _sign, ["key", "node"])
    texts = signed.groupBy("node").agg(
        F.min("key").alias("least_key"), F.count("*").alias("copies"), F.max("found.signature").alias("signature")
    )
    texts = saved(texts, "signatures")
    groups = components(candidate_edges(texts.where("signature IS NOT NULL"), similarity, recall))
    members = groups.select(F.col("a").alias("node"), F.col("b").alias("part"))
    members = members.union(groups.select("b", "b").distinct()).join(texts.select("node", "copies", "least_key"), "node")
    members = saved(members, "candidates")

    few = members.count() <= BROADCAST_TEXTS
    members = members.withColumnRenamed("node", "member")
    # One copy of each text is enough.
    one = (F.col("node") == F.col("member")) & F.col("key").eqNullSafe(F.col("least_key"))
    chosen = rows.join(F.broadcast(members) if few else members, one)
    sets = map_texts(chosen, "text", "found", StructType([StructField("shingles", ArrayType(LongType()))]), _sets, ["node", "part", "copies"])
    sets = saved(sets.select("node", "part", "copies", "found.shingles").dropDuplicates(["node"]), "shingles")
    sizes = sets.groupBy("part").agg(F.sum(F.size("shingles")).alias("total"), F.count("*").alias("n"))
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("n") / (BLOCK_TEXTS // 4)))
    found = saved(verified(_blocked(looked_up(sets, sizes, "part", "n", sets.count()), "part", blocks), similarity), "links")

    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnsRenamed({"a": "node", "b": "root"})
    links = found.groupBy("node").agg(F.sum("links").alias("others"))
    texts = texts.drop("signature").join(roots, "node", "left").join(links, "node", "left")
    texts = saved(texts.withColumn("root", F.coalesce("root", "node")), "classes")
    names = texts.groupBy("root").agg(F.min("least_key").alias("class_id"), F.count("*").alias("texts"))
    named = looked_up(texts, names, "root", "texts", texts.count()).select(
        "node", "root", "class_id", "copies", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")
    )
    named = saved(named, "named-classes")
    rows = looked_up(rows.select("key", "node"), named, "node", "copies", rows.count())
    return rows.select(F.col("key").alias(key), "class_id", "links", F.col("node").alias("text_code"), F.col("root").alias("class_code"))


def one_of_each(rows: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``rows`` without all but one document of each class of near duplicates.

    The document with the smallest key stays, a null one first. If that very
    row is repeated, one of its copies stays.
    """
    found = near_duplicates(rows, text, key, similarity).select(column(key).alias("lost_key"), "text_code", "class_code")
    found = saved(found, "duplicate-classes")
    this = F.struct("lost_key", "text_code")
    best = found.groupBy("class_code").agg(F.min(this).alias("best"), F.count("*").alias("members"))
    judged = looked_up(found, best, "class_code", "members", found.count()).withColumn("stays", this.eqNullSafe(F.col("best")))
    lost = saved(judged.where("NOT stays").select("lost_key", "text_code").distinct(), "duplicates")
    repeated = judged.where("stays").groupBy("class_code").count().where("count > 1")
    if lost.count() <= BROADCAST_TEXTS:
        lost = F.broadcast(lost)
    kept = rows.join(lost, (_text_code(text) == lost.text_code) & column(key).eqNullSafe(lost.lost_key), "left_anti")
    if repeated.isEmpty():
        return kept
    code = free_name(rows.columns, "code")
    return kept.withColumn(code, _text_code(text)).dropDuplicates([key, code]).drop(code)
