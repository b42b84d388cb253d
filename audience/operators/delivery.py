"""Delivering outbox batches from the executors through a caller's sender.

A *sender* is a picklable callable ``sender(message) -> (ok, error)`` where
``message`` is a dict with ``run_id``, ``feed``, ``nonprofit_id``,
``segment_id``, ``batch_idx``, ``attempt``, ``route`` and ``payload``; the
first five fields form an idempotency key, because a retried task or a
repeated action sends a batch again (delivery is at least once). An
exception raised by the sender counts as a failed attempt.

Policies follow the job being replaced:

* cache feeds: up to three attempts after back-offs of 0, 30 and 60 seconds,
  stopping at the first success. Every batch is tried once before the failed
  ones are tried again, so no task waits; a batch that fails every attempt is
  recorded;
* journey feed: one attempt per batch, in (segment, batch) order within a
  tenant; the tenant's first failure stops its remaining journey batches,
  which get no receipt.

Sending happens inside the job that writes the receipts, so every attempted
batch has its receipt written by the same task that sent it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The send loops run in Python workers; shipping this module by value means
# executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = ("run_id string, feed string, nonprofit_id bigint, segment_id bigint, "
                  "batch_idx bigint, batch_size bigint, ok boolean, attempts bigint, error string")
RECEIPT_COLUMNS = ("run_id", "feed", "nonprofit_id", "segment_id", "batch_idx", "batch_size",
                   "ok", "attempts", "error")
BATCH_KEY = ("run_id", "feed", "nonprofit_id", "segment_id", "batch_idx")

CACHE_BACKOFF = (0.0, 30.0, 60.0)


def dry_run_sender(message: dict) -> tuple[bool, None]:
    """A sender that delivers nothing and reports success (for staging runs)."""
    return True, None


def _attempt(sender, message: dict) -> tuple[bool, str | None]:
    try:
        result = sender(message)
    except Exception as e:  # the sender's failure is this attempt's outcome
        return False, f"{type(e).__name__}: {e}"
    if isinstance(result, tuple):
        ok, error = bool(result[0]), (result[1] if len(result) > 1 else None)
    else:
        ok, error = bool(result), None
    if ok:
        return True, None
    return False, str(error) if error else "delivery failed"


def _message(row, attempt: int) -> dict:
    return {"run_id": row.run_id, "feed": row.feed, "nonprofit_id": int(row.nonprofit_id),
            "segment_id": int(row.segment_id), "batch_idx": int(row.batch_idx),
            "attempt": attempt, "route": row.route, "payload": row.payload}


def _cache_sender(sender, attempt: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                ok, error = _attempt(sender, _message(row, attempt))
                out.append((row.run_id, row.feed, row.nonprofit_id, row.segment_id, row.batch_idx,
                            row.batch_size, ok, attempt, error))
            yield pd.DataFrame(out, columns=list(RECEIPT_COLUMNS))
    return send


def _journey_sender(sender) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped: set[int] = set()
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.nonprofit_id in stopped:
                    continue
                ok, error = _attempt(sender, _message(row, 1))
                if not ok:
                    stopped.add(row.nonprofit_id)
                out.append((row.run_id, row.feed, row.nonprofit_id, row.segment_id, row.batch_idx,
                            row.batch_size, ok, 1, None if ok else error))
            yield pd.DataFrame(out, columns=list(RECEIPT_COLUMNS))
    return send


def deliver_cache(outbox: DataFrame, sender, attempt: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Receipts of one attempt at each cache batch; batches are spread over all tasks."""
    n = partitions or int(outbox.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (outbox.repartition(n, "nonprofit_id", "segment_id", "batch_idx")
              .sortWithinPartitions("nonprofit_id", "segment_id", "batch_idx"))
    return spread.mapInPandas(_cache_sender(sender, attempt), RECEIPT_SCHEMA)


def deliver_journeys(outbox: DataFrame, sender, partitions: int | None = None) -> DataFrame:
    """Receipts of journey batches: one attempt each, a tenant stops at its first failure.

    A tenant's batches go in (segment, batch) order from one task, which the
    stop-at-first-failure rule requires; different tenants run in parallel.
    """
    n = partitions or int(outbox.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (outbox.repartition(n, "nonprofit_id")
               .sortWithinPartitions("nonprofit_id", "segment_id", "batch_idx"))
    return ordered.mapInPandas(_journey_sender(sender), RECEIPT_SCHEMA)


def delivery_totals(receipts: DataFrame) -> DataFrame:
    """Batches and supporters delivered per tenant and feed, successes only."""
    return (receipts.where(F.col("ok")).groupBy("nonprofit_id", "feed")
            .agg(F.count(F.lit(1)).cast("bigint").alias("batches"),
                 F.sum("batch_size").cast("bigint").alias("supporters")))


def undelivered(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outbox batches with no successful receipt (what a replay must send)."""
    done = receipts.where(F.col("ok")).select(*BATCH_KEY).distinct()
    return outbox.join(done, list(BATCH_KEY), "left_anti")


def feed_sync_totals(outbox: DataFrame, receipts: DataFrame, with_failed: bool = False) -> DataFrame:
    """Per tenant: batches and ids planned, and those delivered successfully."""
    planned = outbox.groupBy("nonprofit_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("batch_size").cast("bigint").alias("ids"))
    sent = receipts.groupBy("nonprofit_id").agg(
        F.count(F.when(F.col("ok"), F.lit(1))).cast("bigint").alias("sent_batches"),
        F.sum(F.when(F.col("ok"), F.col("batch_size")).otherwise(0)).cast("bigint").alias("sent_ids"),
        F.max((~F.col("ok")).cast("int")).alias("_failed"))
    out = planned.join(sent, "nonprofit_id", "left").select(
        "nonprofit_id", "batches", "ids",
        F.coalesce("sent_batches", F.lit(0)).cast("bigint").alias("sent_batches"),
        F.coalesce("sent_ids", F.lit(0)).cast("bigint").alias("sent_ids"),
        (F.coalesce("_failed", F.lit(0)) == 1).alias("failed"))
    return out if with_failed else out.drop("failed")
