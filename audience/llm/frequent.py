"""Joining on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than this part of all rows, so fewer keys than this are.
PARTS = 1_000


def looked_up(rows: DataFrame, table: DataFrame, key: str, times: str, total: int) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key`` at most.

    The ``times`` column of ``table`` counts a key's rows, and ``total`` is at
    least their sum. Frequent keys, fewer than a thousand by that bound, are
    broadcast, so that their rows stay where they are; only the others move.
    """
    frequent = table.where(F.col(times) * PARTS > total)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(table, key))
