"""Keep activity-based segments fresh as engagement events arrive.

Activities arrive as a Structured Streaming source. Every micro-batch:

1. appends the batch's new events to an *accepted events* table, as a folder
   named by the batch id. Repeated deliveries (same ``activity_id``) never
   reach it: the stream is de-duplicated by Structured Streaming's
   ``dropDuplicates``, whose seen-id state lives in the query's checkpoint;
2. re-evaluates the due refresh segments whose filter reads ``activities``
   over the accepted events (the other tables as given) and publishes the
   resulting diff as the current snapshot.

A batch folder is committed only after it is complete, and a batch whose
folder is already committed is not appended again, so a query restarted from
its checkpoint (which may replay the last batch) never counts an event twice.
No watermark drops late events: an event is accepted whenever it arrives.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from audience.operators import diff as diffs
from audience.plans import store
from audience.plans.refresh import DIFF_SCHEMA, SegmentRefresh
from audience.sources.tables import SCHEMAS, Tables

_READS_ACTIVITIES = re.compile(r"\bactivities\b", re.IGNORECASE)


def reads_activities(sql: str | None) -> bool:
    return bool(sql) and bool(_READS_ACTIVITIES.search(sql))


class ActivityRefresh:
    """State and batch logic of the streaming refresh, kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, tables: Tables, state_dir: str, tenant_ids=None):
        self.spark = spark
        self.tables = tables
        self.state_dir = state_dir
        base = SegmentRefresh(spark, tables, tenant_ids)
        self.keys = {(r["nonprofit_id"], r["segment_id"]) for r in base.due_rows
                     if r["mode"] == "refresh" and reads_activities(r["filter_generated_sql"])}
        self.base = base

    def events_dir(self) -> str:
        return store.join_path(self.state_dir, "events")

    def accepted(self) -> DataFrame:
        parts = [store.published(self.spark, p)
                 for p in store.list_folders(self.spark, self.events_dir())]
        parts = [p for p in parts if p]
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS["activities"])
        return self.spark.read.schema(SCHEMAS["activities"]).parquet(*parts)

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        folder = store.join_path(self.events_dir(), f"batch-{batch_id:012d}")
        if store.is_committed(self.spark, folder):
            return
        store.publish(batch.select(*SCHEMAS["activities"].names), folder)

    def refresh(self, batch_id: int) -> None:
        run = _restricted(self.spark, self.tables.with_frames(activities=self.accepted()),
                          self.base, self.keys)
        store.publish(run.diff.select(*DIFF_SCHEMA.names),
                      store.join_path(self.state_dir, "snapshot"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.accept(batch, batch_id)
        self.refresh(batch_id)

    def current(self) -> DataFrame:
        """The latest published diff of the activity-based segments."""
        path = store.join_path(self.state_dir, "snapshot")
        if store.published(self.spark, path) is None:
            return diffs.member_changes(self.spark.createDataFrame([], DIFF_SCHEMA))
        return diffs.member_changes(store.read_published(self.spark, path, DIFF_SCHEMA))


def _restricted(spark: SparkSession, tables: Tables, base: SegmentRefresh, keys) -> SegmentRefresh:
    run = SegmentRefresh.__new__(SegmentRefresh)
    run.spark, run.tables, run.group_size = spark, tables, base.group_size
    run.run_tenants = base.run_tenants
    run.due_rows = [r for r in base.due_rows if (r["nonprofit_id"], r["segment_id"]) in keys]
    run.due = spark.createDataFrame([tuple(r) for r in run.due_rows], base.due.schema)
    return run


def streaming_refresh(spark: SparkSession, tables: Tables, activity_stream: DataFrame,
                      state_dir: str, checkpoint_location: str, available_now: bool = True,
                      tenant_ids=None) -> tuple[ActivityRefresh, object]:
    """Start the streaming refresh; returns its state and the streaming query.

    With ``available_now`` the query processes everything available in
    micro-batches and stops; otherwise it keeps running.
    """
    state = ActivityRefresh(spark, tables, state_dir, tenant_ids)
    # No watermark: seen ids are kept, so a late repeat is still recognised and
    # no event is dropped for arriving late.
    deduplicated = activity_stream.dropDuplicates(["activity_id"])
    writer = (deduplicated.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return state, writer.start()
