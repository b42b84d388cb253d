"""Passing text columns through Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

BLOCK_BYTES = 1 << 20


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added until none of ``columns`` has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def blocks(batch: pa.RecordBatch, text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def map_texts(
    rows: DataFrame,
    text: str,
    output: str,
    fields: StructType,
    start: Callable[[], Callable[..., dict[str, Iterable]]],
    keep: Sequence[str] | None = None,
    beside: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``rows`` with a struct column ``output`` computed from the texts.

    ``start`` runs once in each task and returns the function that turns a
    string array into one sequence for each field; it also gets the arrays of
    the columns named ``beside``. ``keep`` names the columns to return (all by
    default); one called like ``output`` gives way to it. The function gets texts
    of about ``block_bytes`` at a time, one text at least.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != output.lower()]
    source = free_name(kept, "text_in")
    # A text that is returned anyway is not sent a second time.
    sent = text in kept and isinstance(rows.schema[text].dataType, StringType)
    at = kept.index(text) if sent else len(kept)
    schema = StructType([*rows.select([column(c) for c in kept]).schema.fields, StructField(output, fields)])
    types = [(f.name, to_arrow_type(f.dataType)) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for block in blocks(batch, at, block_bytes):
                found = work(block.column(at), *block.columns[len(kept) + (not sent) :])
                made = pa.StructArray.from_arrays(
                    [pa.array(found[name], type=kind) for name, kind in types], [name for name, _ in types]
                )
                yield pa.RecordBatch.from_arrays([*block.columns[: len(kept)], made], [*kept, output])

    given = [column(c).alias(f"{source}_{i}") for i, c in enumerate(beside)]
    if not sent:
        given.insert(0, column(text).cast("string").alias(source))
    return rows.select(*[column(c) for c in kept], *given).mapInArrow(run, schema)
