"""Removing every passage of 200 bytes or more that occurs more than once.

Each 200-byte window is assigned to an anchor, the 40 bytes in it whose hash is
smallest, so equal windows always have equal anchors. Neighbouring windows of
one anchor form a section. One whose anchor is unique has no repeated window
and is left out at once, and one that occurs twice is repeated as a whole. Only
sections that share an anchor but differ are left, which are those at the edges
of repetitions.
They meet at their anchor's task, where a difference-cover suffix array sorts
all their suffixes and comparing neighbours finds the windows they share.
Anchors with too many sections for one task are split by the windows' hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from audience.llm.batches import column, free_name, map_texts, utf8
from audience.llm.frequent import looked_up
from audience.llm.membership_bits import key_bits, may_be_in, may_hold
from audience.llm.near_duplicates import sorted_groups
from audience.llm.scratch import saved
from audience.llm.suffixes import suffix_array
from audience.llm.words import hashes

PASSAGE_BYTES = 200
ANCHOR = 40
#: Bytes of texts that are cut, and of sections that are sorted, together: what a core's cache holds.
CUT_BYTES = 1 << 16
SORT_BYTES = 1 << 16
#: Bytes of one anchor's sections beyond which they are not sorted in one task.
ANCHOR_BYTES = 4_000_000
#: Ranges that are broadcast to the texts (about 50 MB); more are joined by a shuffle.
BROADCAST_RANGES = 3_000_000


def _longs(*names: str) -> list[StructField]:
    return [StructField(n, LongType()) for n in names]


SECTIONS = ArrayType(StructType(_longs("start", "windows", "anchor", "section")))
RANGE = StructType(_longs("start", "end"))
FIELDS = StructType([*_longs("n_bytes", "n_removed"), StructField("removed", ArrayType(RANGE)), StructField("kept", BinaryType()), StructField("kept_sha256", StringType())])


def sections(data: np.ndarray, offsets: np.ndarray, window: int = PASSAGE_BYTES, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content of each section, and its text's index."""
    n = len(data) - anchor + 1
    empty = np.empty(0, np.int64)
    if len(data) < window:
        return empty, empty, empty, empty, empty
    at = np.arange(n)
    codes = hashes(data, at, at + anchor)
    # The hash and then the position decide, so that of equal ones the first counts.
    least = codes & ~np.uint64(0xFFFFFFFF) | at.astype(np.uint64)
    width, reach = window - anchor + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    whole = np.arange(len(place)) + window <= offsets[1:][text]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(begins)
    windows = np.diff(np.concatenate([[0], np.cumsum(whole)])[np.append(start, len(whole))])
    content = hashes(data, start, start + windows + window - 1)
    return start - offsets[text[start]], windows, codes[place[start]].view(np.int64), content.view(np.int64), text[start]


def shared_windows(parts: Sequence[bytes], window: int = PASSAGE_BYTES) -> list[np.ndarray]:
    """For each byte string a flag for each window, true if another place has an equal one."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + window <= ends[np.searchsorted(ends, order, side="right")]]
    prefixes = hashes(data, order, order + window)
    equal = prefixes[1:] == prefixes[:-1]
    flags = np.zeros(len(data), bool)
    flags[order[1:][equal]] = flags[order[:-1][equal]] = True
    return [flags[end - size : end - window + 1] for end, size in zip(ends, sizes, strict=True)]


def runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """Where each run of true flags starts and ends."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()
    return edges[::2], edges[1::2]


def _code(text: str) -> Column:
    return F.xxhash64(F.coalesce(column(text).cast("string"), F.lit("")))


def _repeated_anchors(rows: DataFrame, window: int) -> Broadcast:
    """The set of anchors that more than one section has."""

    def start():
        def work(texts: pa.Array) -> dict:
            _, _, anchor, _, text = sections(*utf8(texts), window)
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            return {"anchors": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(anchor))}

        return work

    found = map_texts(rows, "text", "found", StructType([StructField("anchors", ArrayType(LongType()))]), start, [], block_bytes=CUT_BYTES)
    times = found.select(F.explode("found.anchors").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("times"))
    return key_bits(times.where("times > 1"), "anchor")


def _find_sections(rows: DataFrame, window: int) -> DataFrame:
    """The sections of all texts, but for most of those whose anchor no other section has."""
    repeated = _repeated_anchors(rows, window)

    def start():
        def work(texts: pa.Array) -> dict:
            *found, text = sections(*utf8(texts), window)
            shared = may_hold(repeated.value, found[2])
            edges = np.searchsorted(text[shared], np.arange(len(texts) + 1))
            parts = pa.StructArray.from_arrays([pa.array(x[shared]) for x in found], ["start", "windows", "anchor", "section"])
            return {"sections": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), parts)}

        return work

    found = map_texts(rows, "text", "found", StructType([StructField("sections", SECTIONS)]), start, ["code"], block_bytes=CUT_BYTES)
    return found.select("code", F.inline("found.sections"))


def _compare(contents: DataFrame, window: int) -> DataFrame:
    """The ranges of windows that each section shares with another one of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        parts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            out: tuple[list, list, list] = [], [], []
            for name, flags in zip(ids, shared_windows(parts, window), strict=True):
                for a, b in zip(*runs(flags), strict=True):
                    for values, value in zip(out, (name, a, b), strict=True):
                        values.append(value)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["section", "first", "last"])

        held = 0
        for group in sorted_groups(batches, 1):
            ids += group.column("section").to_pylist()
            parts += group.column("content").to_pylist()
            held += sum(map(len, parts[-group.num_rows :]))
            if held >= SORT_BYTES:
                yield flush()
                ids, parts, held = [], [], 0
        if parts:
            yield flush()

    contents = contents.repartition("anchor").sortWithinPartitions("anchor")
    return contents.select("anchor", "section", "content").mapInArrow(run, "section long, first long, last long")


def _beside_texts(texts: DataFrame, small: DataFrame, code: str, entries: str) -> tuple[DataFrame, Broadcast | None]:
    """The texts that ``small`` has a row for, joined with its arrays, and maybe some of the others.

    ``small`` is a written table. It is broadcast if its arrays are short enough
    together, and all texts are returned. If not, only texts that it may have a
    row for are shuffled; the bits returned tell them from those left out.
    """
    if (small.agg(F.sum(F.size(entries))).first()[0] or 0) <= BROADCAST_RANGES:
        return texts.join(F.broadcast(small), code, "left"), None
    bits = key_bits(small, code)
    return texts.where(may_be_in(column(code), bits)).join(small, code, "left"), bits


def _compare_hashes(contents: DataFrame, window: int) -> DataFrame:
    """The same ranges for any number of sections of an anchor: equal windows meet by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for name, content in zip(batch.column("section").to_pylist(), batch.column("content").to_pylist(), strict=True):
                at = np.arange(len(content) - window + 1)
                out.append((np.full(len(at), name), at, hashes(np.frombuffer(content, np.uint8), at, at + window).view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["section", "place", "code"])

    places = saved(contents.select("section", "content").mapInArrow(run, "section long, place long, code long"), "windows")
    often = places.groupBy("code").agg(F.count("*").alias("times")).where("times > 1")
    places = looked_up(places, often, "code", "times", places.count())
    # Neighbouring places of a section, which has few, differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("section").orderBy("place"))
    runs = places.select("section", "place", (F.col("place") - rank).alias("run")).groupBy("section", "run")
    return runs.agg(F.min("place").alias("first"), (F.max("place") + 1).alias("last")).drop("run")


def repeated_ranges(rows: DataFrame, window: int = PASSAGE_BYTES) -> DataFrame:
    """For the ``code`` of each text of ``rows (code, text)`` the ``ranges`` of bytes that occur elsewhere too."""
    found = saved(_find_sections(rows, window), "sections")
    total = found.count()
    one = F.min(F.struct("code", "start", "windows")).alias("at")
    different = found.groupBy("anchor", "section").agg(F.count("*").alias("times"), one)
    anchors = different.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum(F.col("at.windows") + window - 1).alias("size"))
    shared = saved(looked_up(different, anchors, "anchor", "variants", total).where("times > 1 OR variants > 1"), "shared-sections")

    large = F.col("size") > ANCHOR_BYTES
    wanted = shared.where("variants > 1").select("at.*", "anchor", "section", large.alias("large"))
    wanted = wanted.groupBy("code").agg(F.collect_list(F.struct("start", "windows", "anchor", "section", "large")).alias("wanted"))
    texts, _ = _beside_texts(rows, saved(wanted, "wanted-sections"), "code", "wanted")
    pieces = texts.select(F.encode("text", "UTF-8").alias("bytes"), F.explode("wanted").alias("w")).select(
        "w.anchor", "w.section", "w.large", F.expr(f"substring(bytes, int(w.start) + 1, int(w.windows) + {window - 1})").alias("content")
    )
    edges = _compare(pieces.where("NOT large").dropDuplicates(["anchor", "section"]), window)
    if not shared.where(large).isEmpty():
        edges = edges.union(_compare_hashes(pieces.where("large").dropDuplicates(["anchor", "section"]), window))

    whole = shared.where("times > 1").select("section", F.lit(0).cast("long").alias("first"), F.col("at.windows").alias("last"), "times")
    parts = whole.union(edges.withColumn("times", F.lit(1).cast("long"))).groupBy("section")
    parts = parts.agg(F.collect_list(F.struct("first", "last")).alias("parts"), F.max("times").alias("times"))
    ranges = looked_up(found, saved(parts, "repeated-sections"), "section", "times", total).select("code", "start", F.inline("parts")).select(
        "code", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window - 1).alias("end")).alias("range")
    )
    return ranges.groupBy("code").agg(F.collect_set("range").alias("ranges"))


def remove_repeated(
    rows: DataFrame, text: str = "text", window: int = PASSAGE_BYTES, output: str = "passages", keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with a struct of what is left of each text without its repeated passages.

    A byte goes if any ``window`` bytes around it also start at another place,
    in the same text or another one; all places count as they were before any
    removal. The struct holds the text's bytes, how many went, the maximal
    ``removed`` ranges, the bytes ``kept`` and their SHA-256. What is kept need
    not be valid UTF-8. Null texts are empty; of repeated rows all passages go.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != output.lower()]
    source, code = free_name(kept, "source"), free_name(kept, "code")
    named = rows.select(*map(column, kept), F.coalesce(column(text).cast("string"), F.lit("")).alias(source), _code(text).alias(code))
    texts = named.select(F.col(code).alias("code"), F.col(source).alias("text"))
    found = saved(repeated_ranges(texts, window), "repeated-ranges").withColumnRenamed("code", code)
    ranges = free_name([*kept, source, code], "ranges")
    touched, joined = _beside_texts(named, found.withColumnRenamed("ranges", ranges), code, ranges)

    def cut(rows: DataFrame, left_out: Broadcast | None = None) -> DataFrame:
        def start():
            def work(texts: pa.Array, codes: pa.Array, ranges: pa.Array) -> dict:
                out: dict[str, list] = {f.name: [] for f in FIELDS}
                skipped = np.zeros(len(texts), bool) if left_out is None else may_hold(left_out.value, codes.to_numpy())
                for value, spans, skip in zip(texts, ranges, skipped, strict=True):
                    if skip:
                        for values in out.values():
                            values.append(None)
                        continue
                    data = value.as_buffer()
                    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
                    edges = np.zeros(len(data) + 1, np.int64)
                    if spans.is_valid:
                        np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                        np.add.at(edges, spans.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    left = data[~gone].tobytes()
                    out["n_bytes"].append(len(data))
                    out["n_removed"].append(int(gone.sum()))
                    out["removed"].append([{"start": a, "end": b} for a, b in zip(*runs(gone), strict=True)])
                    out["kept"].append(left)
                    out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
                return out

            return work

        return map_texts(rows, source, output, FIELDS, start, kept, [code, ranges])

    if joined is None:
        return cut(touched)
    # The same Python worker that cuts the other texts picks them: a filter before it would
    # need a second worker in each task, with the bits in its memory once more.
    others = cut(named.withColumn(ranges, F.lit(None).cast(ArrayType(RANGE))), joined)
    return cut(touched).unionByName(others.where(column(output)["n_bytes"].isNotNull()))
