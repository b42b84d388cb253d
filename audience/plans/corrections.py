"""Putting caches and membership right after something went wrong.

Both jobs first write which members change, so that one that stopped goes on
from there when it is called again with the same folder, and sends only what
has no successful receipt. Neither starts a journey.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import KEY, SEG, is_live
from audience.operators import feeds
from audience.operators.delivery import BATCH_KEY
from audience.plans import store
from audience.plans.layers import COPIES
from audience.plans.sync import OUTBOX_SCHEMA, RunSettings, send_pending
from audience.sources.tables import SCHEMAS, Tables

CHANGES_SCHEMA = T.StructType([*SCHEMAS["membership"].fields[:3], T.StructField("change", T.StringType())])


def implied_cache(start: DataFrame, deliveries: Iterable[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The members that the segment cache holds by what it has confirmed.

    It held ``start``. ``deliveries`` are the outbox and the receipts of each
    run since, oldest first; only batches with a successful receipt count.
    """
    events = [start.select(*KEY, F.lit(0).alias("run"), F.lit(True).alias("held"))]
    for run, (outbox, receipts) in enumerate(deliveries, start=1):
        ids = F.from_json("payload", "supporterIds array<string>")["supporterIds"].cast("array<bigint>")
        events.append(outbox.where(F.col("feed").isin(feeds.INSERT_FEED, feeds.REMOVE_FEED))
                      .join(receipts.where("ok"), list(BATCH_KEY), "left_semi")
                      .select(*SEG, F.explode(ids).alias("supporter_id"), F.lit(run).alias("run"),
                              (F.col("feed") == feeds.INSERT_FEED).alias("held")))
    last = reduce(DataFrame.unionByName, events).groupBy(*KEY).agg(F.max_by("held", "run").alias("held"))
    return last.where("held").select(*KEY)


def member_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every member of either list once, as ``added``, ``removed`` or ``retained``."""
    both = before.select(*KEY, F.lit(True).alias("was"), F.lit(False).alias("is")).unionByName(
        after.select(*KEY, F.lit(False).alias("was"), F.lit(True).alias("is")))
    change = F.when(~F.bool_or("was"), "added").when(~F.bool_or("is"), "removed").otherwise("retained")
    return both.where("supporter_id IS NOT NULL").groupBy(*KEY).agg(change.alias("change"))


def _written(rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    if not store.published(rows.sparkSession, path):
        store.publish(rows, path)
    return store.read_published(rows.sparkSession, path, schema)


def send_changes(changes: DataFrame, folder: str, run_id: str, s: RunSettings) -> None:
    """Tell the segment cache who was added and who was removed."""
    for feed, name in (("insert", feeds.INSERT_FEED), ("remove", feeds.REMOVE_FEED)):
        batches = feeds.id_batches(changes, feed, s.cache_batch)
        box = _written(feeds.cache_outbox(batches, run_id, s.host, name), store.join_path(folder, f"outbox_{feed}"), OUTBOX_SCHEMA)
        send_pending(changes.sparkSession, store.join_path(folder, f"receipts_{feed}"), box, feed, s.sender, s.cache_backoff)


def repair_cache(cached: DataFrame, live: DataFrame, folder: str, run_id: str, s: RunSettings) -> DataFrame:
    """Send the cache what it lacks and take out what it wrongly holds; returns those corrections."""
    changes = _written(member_changes(cached, live).where("change != 'retained'"), store.join_path(folder, "changes"), CHANGES_SCHEMA)
    send_changes(changes, folder, run_id, s)
    return changes.select(*KEY, F.when(F.col("change") == "added", "insert").otherwise("remove").alias("correction"))


def restore_membership(now: Tables, then: Tables, tenants: DataFrame, folder: str, run_id: str,
                       s: RunSettings) -> tuple[DataFrame, Tables]:
    """Put both membership copies of ``tenants`` back to what they were ``then``.

    Every row comes back as it was; other tenants keep theirs. The cache gets
    the difference. Returns, for each segment with rows at either time, how many
    live members came back, left and stayed, and the tables afterwards.
    """
    tenants = tenants.select("nonprofit_id")

    def own(t: Tables) -> DataFrame:
        return t["membership_read"].join(tenants, "nonprofit_id", "left_semi")

    changes = _written(member_changes(own(now).where(is_live("deleted")), own(then).where(is_live("deleted"))),
                       store.join_path(folder, "changes"), CHANGES_SCHEMA)
    after = {}
    for name in COPIES:
        kept = now[name].join(tenants, "nonprofit_id", "left_anti")
        rows = then[name].join(tenants, "nonprofit_id", "left_semi").unionByName(kept)
        after[name] = _written(rows.select(*SCHEMAS[name].names), store.join_path(folder, name), SCHEMAS[name])
    send_changes(changes, folder, run_id, s)
    # Segments whose rows are all soft-deleted have no live member to count.
    segments = own(now).select(*SEG).unionByName(own(then).select(*SEG)).withColumn("change", F.lit(None).cast("string"))
    counts = changes.select(*SEG, "change").unionByName(segments).groupBy(*SEG).agg(*[
        F.count_if(F.col("change") == change).alias(name)
        for name, change in (("reinserted", "added"), ("withdrawn", "removed"), ("kept", "retained"))])
    return counts, now.with_frames(**after)
