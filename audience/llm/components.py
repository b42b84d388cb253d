"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience.llm.frequent import looked_up
from audience.llm.scratch import saved


def _with_lowest(edges: DataFrame, total: int) -> DataFrame:
    """The edges with the smallest neighbour ``low`` of their node ``a``."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("times"))
    return looked_up(edges, saved(lowest, "lowest"), "a", "times", total)


def _two_edges(a: str, b: str, c: str, d: str) -> Column:
    return F.inline(F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(c).alias("a"), F.col(d).alias("b"))))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest one."""
    both = edges.select(_two_edges("a", "b", "b", "a"))
    return _with_lowest(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_lowest(edges, total).select(_two_edges("a", "low", "b", "low")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each node ``a`` of the edges ``(a, b)`` with the smallest node of its component as ``b``.

    The smallest nodes themselves are not listed. The number of rounds grows
    with the logarithm of the longest path; each is written to the shared
    folder. No node's edges have to fit into one task.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        edges, before = saved(_small_star(saved(_large_star(edges, state[0]), "large-star"), state[0]), "edges"), state
