"""SentencePiece ids and their text, segmenting each different word only once.

SentencePiece marks white space and lets most vocabularies' pieces hold such
marks only at their start. A text then falls into marked words that don't
influence each other. Spark gathers the words that several parts of the corpus
share, and each of them is segmented once, for all texts. Tasks look the words
of their texts up in that table and put the ids back in order. A word that
occurs in one part only, or is too long for the table, is segmented there.

If a vocabulary has pieces across words, or the model changes texts before it
splits them, each text counts as one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from audience.llm.batches import blocks, column, map_texts, utf8
from audience.llm.scratch import saved
from audience.llm.words import hashes

MARK = "▁"
#: Words in the shared table, at most, and the bytes of the longest: 128 MB of text.
TABLE_WORDS = 1_000_000
WORD_BYTES = 128
#: Words that a task remembers having reported.
SEEN_WORDS = 1_000_000
#: Bytes of text whose words are looked up at a time.
PART_BYTES = 1 << 20

FIELDS = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])


def splits_at_marks(model: SentencePieceProcessor) -> bool:
    """Whether marked words can be segmented one by one."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    plain = spec.normalizer_spec
    unchanged = not plain.precompiled_charsmap and plain.add_dummy_prefix and not plain.remove_extra_whitespaces
    crossing = re.compile(f"[^{MARK}]{MARK}")
    return unchanged and not spec.trainer_spec.treat_whitespace_as_suffix and not any(crossing.search(p.piece) for p in spec.pieces)


def marked_words(texts: pa.Array, split: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each word starts and ends in them, and each text's first word.

    The space that marks a word is left out, as encoding a word adds it again.
    """
    data, offsets = utf8(pc.replace_substring(texts, MARK, " ") if split else texts)
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh = np.zeros(len(data), bool)
    if split and len(data):
        fresh[1:] = (data[1:] == 32) & (data[:-1] != 32)
    marks = fresh.copy()
    marks[edges] = False
    fresh[edges] = True
    starts = np.flatnonzero(fresh)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return data, starts + marks[starts], ends, np.searchsorted(starts, offsets)


def parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Slices of the words with about ``PART_BYTES`` of text each.

    A slice is the hashes of its different words, these words, and which of
    them stands at each place.
    """
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(data), PART_BYTES), side="right"), len(starts)))
    for a, b in zip(np.append(0, cuts), cuts):
        if a < b:
            own = data[starts[a] : ends[b - 1]]
            begin, end = starts[a:b] - starts[a], ends[a:b] - starts[a]
            codes, first, which = np.unique(hashes(own, begin, end), return_index=True, return_inverse=True)
            # Words at even places, and at odd ones what lies between them.
            edges = np.column_stack([begin, end]).astype(np.int32)
            words = pa.StringArray.from_buffers(2 * (b - a) - 1, pa.py_buffer(edges), pa.py_buffer(own))
            yield codes, words.take(pa.array(2 * first)), which


def shared_words(rows: DataFrame, text: str, split: bool) -> DataFrame:
    """Each short word's ``code``, the ``word``, and in how many tasks' texts it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(batch, 0):
                data, starts, ends, _ = marked_words(pc.fill_null(block.column(0), ""), split)
                for codes, words, _ in parts(data, starts, ends):
                    short = pc.less_equal(pc.binary_length(words), WORD_BYTES).to_pylist()
                    codes = codes.view(np.int64)
                    new = [i for i, (code, fits) in enumerate(zip(codes.tolist(), short, strict=True)) if fits and code not in seen]
                    seen = set() if len(seen) > SEEN_WORDS else seen
                    seen.update(codes[new].tolist())
                    yield pa.RecordBatch.from_arrays([pa.array(codes[new]), words.take(pa.array(new, pa.int64()))], ["code", "word"])

    found = rows.select(column(text).cast("string")).mapInArrow(run, "code long, word string")
    return found.groupBy("code").agg(F.min("word").alias("word"), F.count("*").alias("tasks"))


class PieceEncoder:
    """Ids and decoded text of words, by their hashes."""

    def __init__(self, path: str, table: pa.Table | None = None):
        self.model = SentencePieceProcessor(model_file=path)
        self.split = splits_at_marks(self.model)
        self.alone = [self.model.piece_to_id(MARK)]
        table = table if table is not None else pa.table([[], [], []], pa.schema([("code", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
        table = table.combine_chunks()
        codes = table.column("code").to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.codes, table = codes[order], table.take(pa.array(order))
        self.ids, self.decoded = (pa.concat_arrays(table.column(c).chunks or [pa.array([], table.schema.field(c).type)]) for c in ("ids", "decoded"))

    def segment(self, words: Sequence[str]) -> tuple[list[list[int]], list[str]]:
        """Ids of each word and what they decode to; an empty word is a mark alone."""
        ids = [found or (self.alone if self.split else []) for found in self.model.encode(list(words), num_threads=1)]
        return ids, ["" if not word else text for word, text in zip(words, self.model.decode(ids, num_threads=1) if ids else [], strict=True)]

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, starts, ends, first = marked_words(pc.fill_null(texts, ""), self.split)
        ids, decoded = [], []
        for codes, words, which in parts(data, starts, ends):
            place = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
            known = self.codes[place] == codes if len(self.codes) else np.zeros(len(codes), bool)
            own = self.segment(words.filter(pa.array(~known)).to_pylist())
            order = np.empty(len(codes), np.int64)
            order[known], order[~known] = np.arange(known.sum()), known.sum() + np.arange((~known).sum())
            take = pa.array(order[which])
            for out, table, new in ((ids, self.ids, own[0]), (decoded, self.decoded, own[1])):
                out.append(pa.concat_arrays([table.take(pa.array(place[known])), pa.array(new, table.type)]).take(take))
        ids = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))
        decoded = pa.concat_arrays(decoded) if decoded else pa.array([], pa.string())
        edges = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))[first]
        return {
            "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), ids.flatten()),
            "decoded": pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), decoded), " "),
        }


def word_table(rows: DataFrame, model: str, text: str = "text", most: int = TABLE_WORDS) -> pa.Table:
    """The segmentation of the words that most tasks share, about ``most`` of them at the utmost."""
    words = saved(shared_words(rows, text, PieceEncoder(model).split).where("tasks > 1"), "words")
    # By powers of two, so that only a few numbers reach the driver.
    power, chosen, room = F.floor(F.log2("tasks")), F.lit(False), most
    for size in words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        share = int(1024 * min(1, room / size["count"]))
        chosen, room = chosen | (power == size.power) & (F.pmod("code", F.lit(1024)) < share), max(0, room - size["count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            ids, decoded = encoder.segment(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["code", "ids", "decoded"])

    return words.where(chosen).mapInArrow(run, "code long, ids array<int>, decoded string").toArrow()


def encode_pieces(rows: DataFrame, model: str, text: str = "text", output: str = "pieces", keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with a struct of each text's ``ids`` and what they are ``decoded`` to.

    Both equal what the library gives for the whole text, without ids for its
    begin and end. ``model`` is the path of a SentencePiece model, present on
    the driver and every worker. Null and empty texts have no ids. Every row is
    returned, repeated ones as often as they occur.
    """
    shared = rows.sparkSession.sparkContext.broadcast(word_table(rows, model, text))
    return map_texts(rows, text, output, FIELDS, lambda: PieceEncoder(model, shared.value), keep)
