"""Sets of hashed keys as bit arrays of a fixed size, to leave out rows before a join.

A set of any size takes 32 MB. It never misses a key; the fuller it is, the
more other keys seem to be in it. Rows are only kept back from a shuffle by it,
and an exact join follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a set, a power of two.
BITS = 1 << 28
#: Words of 64 bits that one task puts together.
PART_WORDS = 1 << 16


def key_bits(keys: DataFrame, key: str) -> Broadcast:
    """The evenly hashed 64-bit numbers in column ``key``, as broadcast words of 64 bits."""
    bit = keys.select(F.col(key).bitwiseAND(F.lit(BITS - 1)).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))

    def pack(part: pa.Table) -> pa.Table:
        at = part.column("word").to_numpy()
        bits = np.zeros(PART_WORDS, np.int64)
        bits[at % PART_WORDS] = part.column("bits").to_numpy()
        return pa.table({"part": [int(at[0]) // PART_WORDS], "bits": pa.array([bits.tobytes()], pa.binary())})

    parts = words.withColumn("part", F.expr(f"word div {PART_WORDS}")).groupBy("part").applyInArrow(pack, "part long, bits binary")
    found = np.zeros((BITS // 64 // PART_WORDS, PART_WORDS), np.int64)
    for row in parts.toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.int64)
    return keys.sparkSession.sparkContext.broadcast(found.ravel())


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit number false if it is surely not in the set."""
    bit = keys & (BITS - 1)
    return (words[bit >> 6] >> (bit & 63) & 1).astype(bool)


def may_be_in(key: Column, bits: Broadcast) -> Column:
    """``may_hold`` for a column without nulls."""

    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, keys.to_numpy()))

    return held(key)
