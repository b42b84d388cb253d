"""Telling which vectors of a column can be computed with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from audience.llm.batches import column


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector has entries, all of them numbers, and ``size`` of them if that is given.

    Null vectors and those with a null, NaN or infinite entry are not usable.
    """
    values = column(vector)
    right = F.size(values) > 0 if size is None else F.size(values) == size
    numbers = F.forall(values, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(right & numbers, F.lit(False))
