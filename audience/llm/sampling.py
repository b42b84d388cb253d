"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.llm.batches import column


def labelled_sample(rows: DataFrame, labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """The ``key`` and ``label`` of up to ``most`` labelled keys, picked by a hash of the key.

    Keys or labels that are null don't count; a key labelled twice has its
    highest label.
    """
    known = labels.select(column(key).alias("key"), column(label).cast("int").alias("label")).dropna()
    known = known.groupBy("key").agg(F.max("label").alias("label"))
    return known.join(rows.select(column(key).alias("key")), "key", "left_semi").orderBy(F.xxhash64("key"), "key").limit(most)
