"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

The centred vectors become the rows of a matrix that Spark holds in blocks.
Its transpose times itself gives their scatter, which is small enough for an
eigendecomposition on one machine. Multiplying the blocks by the eigenvectors,
each divided by its standard deviation, then projects all rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.llm.batches import column, free_name
from audience.llm.scratch import saved
from audience.llm.vectors import usable

BLOCK_ROWS = 4_096
#: Blocks of rows whose products one task adds up.
TASK_BLOCKS = 8
#: The part of the whole variance below which a component is only rounding error.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitened:
    """The whitened ``rows``, and what was learned from all ``count`` of them.

    ``sums`` has each dimension's sum, ``explained`` each component's share of
    the variance, and ``identity_error`` tells how far the components' covariance
    is from the identity matrix, by its worst entry.
    """

    rows: DataFrame
    count: int
    sums: list
    explained: list[float]
    identity_error: float


def _numbered(rows: DataFrame, index: str) -> DataFrame:
    """``rows`` written to shared storage, with a gapless ``index`` from 0."""
    part, number = free_name(rows.columns, "part"), free_name(rows.columns, "number")
    rows = saved(rows.withColumn(part, F.spark_partition_id()).withColumn(number, F.monotonically_increasing_id()), "vectors")
    # One row for each partition; numbers have no gaps within one.
    parts = sorted(rows.groupBy(part).agg(F.count("*").alias("n"), F.min(number).alias("first")).collect())
    before = itertools.accumulate((r.n for r in parts), initial=0)
    shifts = rows.sparkSession.createDataFrame([(r[part], b - r.first) for r, b in zip(parts, before)], f"{part} int, shift long")
    return rows.join(F.broadcast(shifts), part).withColumn(index, F.col(number) + F.col("shift")).drop(part, number, "shift")


def _centred_blocks(rows: DataFrame, index: str, vector: str, sums: list, count: int) -> BlockMatrix:
    # The mean's whole part goes first, so that large values lose no digits.
    whole = [s // count for s in sums]
    rest = [(s - w * count) / count for s, w in zip(sums, whole, strict=True)]
    whole, rest = F.array(*[F.lit(float(w)) for w in whole]), F.array(*[F.lit(float(r)) for r in rest])
    centred = F.transform(column(vector), lambda x, i: (x.cast("double") - F.get(whole, i)) - F.get(rest, i))
    found = MLUtils.convertVectorColumnsFromML(rows.select(column(index).alias("index"), array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(found, count, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums))


def _scatter(rows: BlockMatrix, columns: int) -> np.ndarray:
    """The transpose of a matrix times the matrix."""
    # PySpark's own multiply would add all blocks up in one task; this argument splits the sum.
    splits = math.ceil(rows.numRows() / BLOCK_ROWS / TASK_BLOCKS)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, columns, columns).toLocalMatrix().toArray()


def whiten(rows: DataFrame, components: int = 32, vector: str = "embedding", output: str = "whitened", keep: Sequence[str] | None = None) -> Whitened:
    """``rows`` with an array of the strongest components of each vector.

    A component's value is the vector's distance from the mean along a unit
    eigenvector of the covariance, over the standard deviation there. There are
    fewer than ``components`` if the vectors vary in fewer directions, and none
    if all are equal. Rows whose vector is null, empty or has a null or
    non-finite entry are left out, as are vectors of another length than most;
    repeated rows count as often as they occur. ``keep`` names the columns to
    return (all by default); one called like ``output`` gives way to it.
    """
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() != output.lower()]
    source, index = free_name(kept, "vector"), free_name(kept, "index")
    rows = rows.where(usable(vector)).select(*map(column, kept), column(vector).alias(source))
    length = rows.groupBy(F.size(source).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not length:
        empty = F.array().cast("array<double>").alias(output)
        return Whitened(rows.select(*map(column, kept), empty), 0, [], [], 0.0)
    size = length["size"]
    rows = _numbered(rows.where(F.size(source) == size), index)
    count, *sums = rows.agg(F.count("*"), *[F.sum(F.get(source, F.lit(i))) for i in range(size)]).first()

    centred = _centred_blocks(rows, index, source, sums, count)
    variances, vectors = np.linalg.eigh(_scatter(centred, size) / count)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    number = min(components, int((variances > LEAST_SHARE * variances.sum()).sum()))
    if not number:
        return Whitened(rows.select(*map(column, kept), F.array().cast("array<double>").alias(output)), count, sums, [], 0.0)
    scaled = vectors[:, :number] / np.sqrt(variances[:number])
    block = ((0, 0), Matrices.dense(size, number, scaled.ravel(order="F")))
    projected = centred.multiply(BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), size, number))
    # The centred rows add up to nothing, and so do their projections.
    error = np.abs(_scatter(projected, number) / count - np.eye(number)).max()

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias(index), vector_to_array("vector").alias(output))
    whitened = rows.join(found, index).select(*map(column, kept), column(output))
    return Whitened(whitened, count, sums, (variances[:number] / variances.sum()).tolist(), float(error))
