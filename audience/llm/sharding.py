"""Shuffling a data set too large for memory into shards of equal row counts.

The first pass scatters the records by a seeded hash of their content and
number into buckets small enough for one task's memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Read in bucket order the records are
then in random order, and every shard is one stretch of that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType, VariantType

from audience.llm.batches import column
from audience.llm.scratch import saved

BUCKET_BYTES = 8 << 20
#: Buckets whose offsets are broadcast (24 MB); more are joined by a shuffle.
BROADCAST_BUCKETS = 1_000_000


def _row_bytes(rows: DataFrame) -> Column:
    """About how much memory a record takes."""
    size = F.lit(8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(column(field.name)), F.lit(0))
    return size


def _by_code(a: Column, b: Column) -> Column:
    return F.when(a.code < b.code, -1).when(a.code > b.code, 1).otherwise(0)


def scattered(rows: DataFrame, buckets: int, seed: int = 0) -> DataFrame:
    """Each record as the struct ``record``, with a random ``code`` and the ``bucket`` it gives.

    Equal records get codes of their own, so that they scatter like others.
    They are numbered in sorted partitions: a repeated task can swap the
    numbers of equal records only, which changes nothing.
    """
    hashed = [column(f.name) for f in rows.schema if not isinstance(f.dataType, MapType | VariantType)]
    if len(hashed) < len(rows.columns):
        # Records may differ in what has no hash; reading them from files fixes their order.
        rows = saved(rows, "unshuffled")
    content = rows.select(F.xxhash64(F.lit(seed), *hashed).alias("content"), F.struct(*map(column, rows.columns)).alias("record"))
    numbered = content.sortWithinPartitions("content").withColumn("number", F.monotonically_increasing_id())
    coded = numbered.select(F.xxhash64("content", "number").alias("code"), "record")
    return coded.select(F.pmod("code", F.lit(buckets)).alias("bucket"), "code", "record")


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each record as the struct ``record``, with its ``shard`` and its ``slot`` there.

    Shards differ by one record at most, and slots count from 0 without gaps.
    Nulls, empty texts and repeated records are records like any others. The
    order depends on the seed, the records and the partitions of the session.
    An empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    total = rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    # A fixed order before the shuffle makes a repeated task give the same result.
    mixed = (
        scattered(rows, buckets, seed)
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list(F.struct("code", "record")), _by_code).alias("records"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "entry"))
        .select("bucket", "at", "entry.record")
    )
    written = saved(mixed, "shuffled-buckets")
    # One row for each bucket: a few thousand for a terabyte.
    earlier = Window.orderBy("bucket")
    offsets = (
        written.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "bucket",
            (F.sum("n").over(earlier) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy()).alias("total"),
        )
    )
    if buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    place = F.col("before") + F.col("at")
    return (
        written.join(offsets, "bucket")
        .select("record", place.alias("place"), "total")
        .withColumn("shard", F.expr(f"int((place * {shards}) div total)"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards} - 1) div {shards}"))
        .select("record", "shard", "slot")
    )


def write_shards(shuffled: DataFrame, folder: str) -> None:
    """Write one folder for each shard; a file holds one bucket's part of it."""
    shuffled.select("shard", "slot", "record.*").write.partitionBy("shard").parquet(folder)
