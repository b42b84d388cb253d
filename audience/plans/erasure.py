"""Forgetting supporters for good.

Their rows leave the profiles and both membership copies. Their gifts and
activities stay, without the supporter's id, so that totals do not change. The
segment caches are told to remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import SEG, is_true
from audience.operators import feeds
from audience.operators.delivery import CACHE_BACKOFF
from audience.plans import store
from audience.plans.sync import OUTBOX_SCHEMA, send_pending
from audience.sources.tables import SCHEMAS, Tables

REMOVED = ("supporters", "membership", "membership_read")
ANONYMISED = ("gifts", "activities")
IDS_SCHEMA = T.StructType([T.StructField("supporter_id", T.LongType())])
COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), *[
    T.StructField(name, T.LongType()) for name in ("nonprofit_id", "removed_rows", "anonymised_rows")]])


def deleted_supporters(supporters: DataFrame) -> DataFrame:
    """The ids that any profile row marks as deleted."""
    return supporters.where(is_true("deleted")).select("supporter_id")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` but for those of the given supporters; rows without an id stay."""
    return rows.join(ids, "supporter_id", "left_anti").select(*rows.columns)


def anonymised(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All ``rows``, without an id where it is one of the given supporters'."""
    marked = rows.join(ids.withColumn("_erased", F.lit(True)), "supporter_id", "left")
    kept = F.when(F.col("_erased").isNull(), F.col("supporter_id")).alias("supporter_id")
    return marked.select(*[kept if c == "supporter_id" else c for c in rows.columns])


def erasure_counts(tables: Tables, ids: DataFrame) -> DataFrame:
    """Per table and tenant, the rows that an erasure removes or makes anonymous."""
    def count(name: str) -> DataFrame:
        rows = tables[name].join(ids, "supporter_id", "left_semi").groupBy("nonprofit_id").agg(F.count(F.lit(1)).alias("n"))
        removed = F.lit(name in REMOVED)
        return rows.select(F.lit(name).alias("table_name"), "nonprofit_id",
                           F.when(removed, F.col("n")).otherwise(0).alias("removed_rows"),
                           F.when(removed, 0).otherwise(F.col("n")).alias("anonymised_rows"))

    return reduce(DataFrame.unionByName, [count(name) for name in (*REMOVED, *ANONYMISED)])


def erase(tables: Tables, folder: str, run_id: str, sender, ids: DataFrame | None = None,
          host: str = "segments.example.org", batch_size: int = feeds.CACHE_BATCH,
          backoff=CACHE_BACKOFF) -> tuple[DataFrame, Tables]:
    """Write the five tables anew under ``folder`` and send the removals.

    Returns the counts of :func:`erasure_counts` and the tables as they are
    afterwards. ``ids`` holds a ``supporter_id`` column; by default all deleted
    supporters go. The ids are written first. An erasure that stopped goes on
    from there when it is called again with the same folder, and sends only
    what has no successful receipt.
    """
    spark = tables.spark

    def step(name: str, rows, schema) -> DataFrame:
        path = store.join_path(folder, name)
        if not store.published(spark, path):
            store.publish(rows(), path)
        return store.read_published(spark, path, schema)

    wanted = deleted_supporters(tables["supporters"]) if ids is None else ids.select("supporter_id")
    chosen = step("erased_ids", lambda: wanted.dropna().distinct(), IDS_SCHEMA)
    counts = step("counts", lambda: erasure_counts(tables, chosen), COUNTS_SCHEMA)
    gone = tables["membership_read"].join(chosen, "supporter_id", "left_semi").select(*SEG, "supporter_id").distinct()
    box = step("outbox_erasure", lambda: feeds.cache_outbox(feeds.cut(gone, batch_size), run_id, host, feeds.REMOVE_FEED),
               OUTBOX_SCHEMA)
    after = {name: step(name, lambda name=name: without(tables[name], chosen), SCHEMAS[name]) for name in REMOVED}
    after |= {name: step(name, lambda name=name: anonymised(tables[name], chosen), SCHEMAS[name]) for name in ANONYMISED}
    send_pending(spark, store.join_path(folder, "receipts_erasure"), box, "remove", sender, backoff)
    return counts, tables.with_frames(**after)
