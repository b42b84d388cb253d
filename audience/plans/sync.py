"""The whole run: refresh, replace membership, set statuses, publish feeds.

Membership is stored whole by a first run, and as layers of changes by the runs
after it (see :mod:`audience.plans.layers`).

Every output is written under ``<output_root>/<run_id>/<step>`` and marked
committed when complete; the run folder itself is marked committed last, so a
reader either sees a whole run or none of it. Inputs are never written.

A run that stopped part-way is resumed by running again with the same
``run_id`` and ``run_ts`` and ``resume=True``: finished steps are reused,
unfinished ones are derived from the diff and the outcomes that the run wrote
first (so no filter runs again and all outputs agree, whatever has changed in
the tables meanwhile), and
batches that already have a successful receipt are not sent again.
"""

from __future__ import annotations

import datetime as _dt
import math
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import SEG
from audience.operators import delivery, diff as diffs, feeds, filters, membership, status
from audience.operators.catalog import tenant_frame
from audience.operators.delivery import BATCH_KEY, RECEIPT_COLUMNS
from audience.plans import claims, layers, store
from audience.plans.refresh import DIFF_SCHEMA, OUTCOME_SCHEMA, OrderedRefresh, SegmentRefresh, failed_status
from audience.sources.tables import SCHEMAS, Tables


# Batches sent between two commits of receipts.
WAVE_BATCHES = 10_000


@dataclass
class RunSettings:
    """Parameters of one run."""

    run_ts: _dt.datetime
    run_id: str | None = None
    created_by: str = "audience-refresh"
    host: str = "segments.example.org"
    journey_function: str = "journey-trigger"
    cache_batch: int = feeds.CACHE_BATCH
    journey_batch: int = feeds.JOURNEY_BATCH
    cache_backoff: tuple = delivery.CACHE_BACKOFF
    output_root: str | None = None
    # Sends one message; a whole run needs one.
    sender: Callable | None = None
    # Load one membership row per filter output row (repeats kept) instead of
    # one per member; the diff and the feeds are the same either way.
    keep_repeats: bool = False
    # Refresh every segment after those that its filter reads.
    ordered: bool = False
    # Hold back refreshed segments that would lose more than this share of their
    # members, except those in ``approved``; None holds none.
    max_loss: float | None = None
    approved: frozenset[tuple[int, int]] = frozenset()
    # Folder in which runs claim the segments they refresh, and how long a claim
    # of a crashed run lasts. Segments claimed by other runs are left out.
    claims: str | None = None
    claim_hours: float = 24

    def __post_init__(self):
        if self.run_ts.tzinfo is None:
            self.run_ts = self.run_ts.replace(tzinfo=_dt.timezone.utc)
        if self.run_id is None:
            self.run_id = "run-" + self.run_ts.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


# Step names of a run, in order, as passed to the ``on_step`` hook.
STEPS = ("segments_claimed", "candidates", "removals", "membership", "membership_read",
         "segments", "outbox_insert", "outbox_remove", "outbox_journey", "receipts_insert",
         "receipts_remove", "receipts_journey", "tenant_control", "summary")


class SyncRun:
    """One full run over the given tables, for all active tenants or the given ones."""

    def __init__(self, spark: SparkSession, tables: Tables, settings: RunSettings,
                 tenant_ids=None, resume: bool = False,
                 on_step: Callable[[str], None] | None = None, due: DataFrame | None = None):
        if settings.sender is None:
            raise ValueError("a run needs a sender; dry_run_sender sends nothing")
        self.spark = spark
        self.tables = tables
        self.settings = settings
        self.tenant_ids = None if tenant_ids is None else [int(t) for t in tenant_ids]
        self.resume = resume
        self.on_step = on_step or (lambda name: None)
        root = settings.output_root or store.runs_root(spark)
        self.folder = store.join_path(root, settings.run_id)
        if not resume and store.exists(spark, self.folder):
            raise FileExistsError(
                f"run folder {self.folder} exists; resume it or use a new run_id")
        if settings.ordered:
            self.refresh = OrderedRefresh(spark, tables, settings.run_ts, settings.created_by, self.tenant_ids)
        else:
            self.refresh = SegmentRefresh(spark, tables, self.tenant_ids, due=due)
        if settings.claims:
            keys = [(r["nonprofit_id"], r["segment_id"]) for r in self.refresh.due_rows]
            self.claimed = claims.take(spark, settings.claims, keys, settings.run_id, settings.claim_hours)
            self.refresh.keep_only(self.claimed)
        # Store who joined and left instead of whole membership copies?
        self.layer = layers.wants_layer(tables.parts, self.tenant_ids, settings.keep_repeats)

    # -- helpers ------------------------------------------------------------
    def path(self, step: str) -> str:
        return store.join_path(self.folder, step)

    def _write(self, step: str, df: DataFrame, partition_by=()) -> DataFrame:
        path = self.path(step)
        if not (self.resume and store.published(self.spark, path)):
            store.publish(df, path, partition_by)
        self.on_step(step)
        return store.read_published(self.spark, path, df.schema)

    def _write_all(self, steps) -> dict[str, DataFrame]:
        """Write independent steps as concurrent Spark jobs; returns them read back.

        A step's frame may be given as a function, so that planning it (which
        can run a job of its own) also happens in its thread. The first
        failure is raised once every started step has finished.
        """
        def one(step, df, partition_by):
            frame = df() if callable(df) else df
            if self.resume and store.published(self.spark, self.path(step)):
                self.on_step(step)
                return step, self.read(step, frame.schema)
            return step, self._write(step, frame, partition_by)

        with ThreadPoolExecutor(max(1, len(steps))) as pool:
            futures = [pool.submit(one, *st) for st in steps]
        return dict(f.result() for f in futures)

    def read(self, step: str, schema) -> DataFrame:
        """A written step, read with its schema (partition columns keep their type)."""
        return store.read_published(self.spark, self.path(step), schema)

    def _pin_evaluation(self) -> DataFrame | None:
        """Write what the filters returned, or take it from the run that is resumed.

        Returns how often each filter returned a member, if the run keeps repeats.
        """
        r, base = self.refresh, self.path("evaluation")
        parts = {"outcomes": OUTCOME_SCHEMA, "diff": DIFF_SCHEMA}
        if self.settings.keep_repeats:
            parts["repeats"] = REPEATS_SCHEMA
        if self.settings.max_loss is not None:
            parts["losses"] = LOSSES_SCHEMA
        if not (self.resume and store.is_committed(self.spark, base)):
            if self.settings.max_loss is not None:
                store.publish(self._hold_back(), store.join_path(base, "losses"))
            store.publish(r.outcomes, store.join_path(base, "outcomes"))
            store.publish(r.diff, store.join_path(base, "diff"))
            if self.settings.keep_repeats:
                store.publish(filters.repeat_counts(r.evaluation), store.join_path(base, "repeats"))
            store.mark_committed(self.spark, base)
        pinned = {name: store.read_published(self.spark, store.join_path(base, name), schema)
                  for name, schema in parts.items()}
        r.outcome_rows = [tuple(row) for row in pinned["outcomes"].collect()]
        r.outcomes, r.diff = pinned["outcomes"], pinned["diff"]
        self.losses = pinned.get("losses")
        return pinned.get("repeats")

    def _hold_back(self) -> DataFrame:
        """Treat segments that would lose too many members as failed.

        Returns each refreshed segment's counts and loss, and whether it is held.
        """
        r, s = self.refresh, self.settings
        refreshed = {(o[0], o[1]) for o in r.outcome_rows if o[2] == "refresh" and o[4]}
        losses = {}
        for c in diffs.change_counts(r.diff).collect():  # one row for each segment
            key, before = (c.nonprofit_id, c.segment_id), c.retained + c.removed
            if key in refreshed:
                loss = c.removed / before if before else 0.0
                held = loss > s.max_loss and key not in s.approved
                losses[key] = (*key, loss, held, c.added, c.retained, c.removed, c.journeys)
        for key in refreshed - losses.keys():
            losses[key] = (*key, 0.0, False, 0, 0, 0, 0)
        held = {k for k, row in losses.items() if row[3]}
        r.outcome_rows = [
            (*o[:4], False, failed_status(o[3]), f"held back: it would lose {losses[o[0], o[1]][2]:.1%} of its members")
            if (o[0], o[1]) in held else o for o in r.outcome_rows]
        r.outcomes = self.spark.createDataFrame(r.outcome_rows, OUTCOME_SCHEMA)
        if held:
            keys = self.spark.createDataFrame(sorted(held), "nonprofit_id bigint, segment_id bigint")
            r.diff = r.diff.join(store.sized(keys, "held"), list(SEG), "left_anti")
        return self.spark.createDataFrame(list(losses.values()), LOSSES_SCHEMA)

    # -- steps --------------------------------------------------------------
    def run(self) -> DataFrame:
        s, r, t = self.settings, self.refresh, self.tables
        repeats = self._pin_evaluation()
        self._write("segments_claimed", status.status_claimed(t["segments"], r.outcomes, s.run_ts))

        diff = r.diff
        staged = diff.select(*SEG, "supporter_id", "change", "journey")
        ok_keys = r.succeeded_keys()
        succeeded = self.spark.createDataFrame(ok_keys, "nonprofit_id bigint, segment_id bigint")
        fresh = membership.new_member_rows(diff, s.run_ts, s.created_by, repeats)
        # The change tables, the membership and the final catalog depend only on
        # the diff, so they are written side by side.
        steps = [
            ("candidates", staged.where(F.col("change").isin("added", "retained")).select(
                *SEG, "supporter_id", (F.col("change") == "added").alias("is_new_supporter"),
                F.col("journey").alias("journey_triggered")), ("nonprofit_id",)),
            ("removals", staged.where(F.col("change") == "removed")
             .select(*SEG, "supporter_id"), ("nonprofit_id",)),
            ("member_changes", layers.changes(diff), ()),
            ("stamps", layers.stamps(succeeded, s.run_ts, s.created_by, s.keep_repeats), ()),
            ("segments", status.status_after(t["segments"], r.outcomes, s.run_ts), ()),
        ]
        if not self.layer:
            steps += [(name, membership.replace_segments(self._own(t[name]), succeeded, fresh), ("nonprofit_id",))
                      for name in layers.COPIES]
        self._write_all(steps)

        boxes = self._write_all([
            ("outbox_insert", lambda: feeds.cache_outbox(
                feeds.id_batches(diff, "insert", s.cache_batch), s.run_id, s.host,
                feeds.INSERT_FEED), ()),
            ("outbox_remove", lambda: feeds.cache_outbox(
                feeds.id_batches(diff, "remove", s.cache_batch), s.run_id, s.host,
                feeds.REMOVE_FEED), ()),
            ("outbox_journey", lambda: feeds.journey_outbox(
                feeds.id_batches(diff, "journey", s.journey_batch), s.run_id,
                s.journey_function), ()),
        ])
        written = {f: boxes[f"outbox_{f}"] for f in ("insert", "remove", "journey")}
        # Cache feeds go first, journeys only after both cache feeds are out.
        receipts = {}
        for f in ("insert", "remove", "journey"):
            receipts[f] = self._deliver(f, written[f])

        failed = {row["nonprofit_id"] for row in
                  receipts["journey"].where(~F.col("ok")).select("nonprofit_id").distinct().collect()}
        run_ids = ([int(x["nonprofit_id"]) for x in r.run_tenants.collect()]
                   if self.tenant_ids is None else self.tenant_ids)
        finished = tenant_frame(self.spark, [i for i in run_ids if i not in failed])
        self._write("tenant_control", status.tenant_control_after(
            t["tenant_control"], finished, s.run_ts))
        summary = self._write("summary", r.summary)
        layers.publish_parts(self.spark, self.folder, self.parts())
        store.mark_committed(self.spark, self.folder)
        if s.claims:
            claims.release(self.spark, s.claims, self.claimed)
        self.journey_failed = failed
        return summary.select(*r.summary.columns)

    def _own(self, table: DataFrame) -> DataFrame:
        """The rows that this run rewrites: its tenants', or all in a run of every tenant."""
        if self.tenant_ids is None:
            return table
        return table.where(F.col("nonprofit_id").isin(self.tenant_ids))

    def parts(self) -> list[layers.Part]:
        """Which runs hold the current membership once this one is done."""
        return layers.parts_after(self.tables.parts, self.folder, self.tenant_ids, self.layer)

    def _deliver(self, feed: str, outbox: DataFrame) -> DataFrame:
        """Send what has no successful receipt yet."""
        base = self.path(f"receipts_{feed}")
        if not (self.resume and store.is_committed(self.spark, base)):
            send_pending(self.spark, base, outbox, feed, self.settings.sender,
                         self.settings.cache_backoff)
            store.mark_committed(self.spark, base)
        self.on_step(f"receipts_{feed}")
        return latest_receipts(_receipts(self.spark, base))

    def receipts(self) -> DataFrame:
        """One receipt per attempted batch of the run, over all feeds."""
        out = None
        for f in ("insert", "remove", "journey"):
            r = latest_receipts(_receipts(self.spark, self.path(f"receipts_{f}")))
            out = r if out is None else out.unionByName(r)
        return out

    def outbox(self, feed: str) -> DataFrame:
        return store.read_published(self.spark, self.path(f"outbox_{feed}"), OUTBOX_SCHEMA)


def tables_after(tables: Tables, run_folder: str) -> Tables:
    """``tables`` as a finished run left them: the input of the run after it.

    ``tables`` are those that the first run started from. Membership of tenants
    that no run has covered since is still read from there.
    """
    if not store.is_committed(tables.spark, run_folder):
        raise ValueError(f"the run in {run_folder} has not finished; resume it first")
    parts = layers.read_parts(tables.spark, run_folder)
    frames = {name: store.read_published(tables.spark, store.join_path(run_folder, name), SCHEMAS[name])
              for name in ("segments", "tenant_control")}
    out = tables.with_frames(**frames, **layers.current(tables, parts))
    out.parts = parts
    return out


OUTBOX_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("nonprofit_id", T.LongType()), T.StructField("segment_id", T.LongType()),
    T.StructField("batch_idx", T.LongType()), T.StructField("batch_size", T.LongType()),
    T.StructField("route", T.StringType()), T.StructField("payload", T.StringType())])

LOSSES_SCHEMA = T.StructType([
    T.StructField("nonprofit_id", T.LongType()), T.StructField("segment_id", T.LongType()),
    T.StructField("loss", T.DoubleType()), T.StructField("held", T.BooleanType()),
    *[T.StructField(name, T.LongType()) for name in ("added", "retained", "removed", "journeys")]])

REPEATS_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in
                               ("nonprofit_id", "segment_id", "supporter_id", "repeats")])

RECEIPT_STRUCT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("nonprofit_id", T.LongType()), T.StructField("segment_id", T.LongType()),
    T.StructField("batch_idx", T.LongType()), T.StructField("batch_size", T.LongType()),
    T.StructField("ok", T.BooleanType()), T.StructField("attempts", T.LongType()),
    T.StructField("error", T.StringType())])


def _receipts(spark: SparkSession, base: str) -> DataFrame:
    """Receipts of every committed wave under ``base``, one per attempt at a batch."""
    waves = [store.join_path(p, "receipts") for p in store.list_folders(spark, base)
             if store.is_committed(spark, p)]
    if not waves:
        return spark.createDataFrame([], RECEIPT_STRUCT)
    return spark.read.schema(RECEIPT_STRUCT).parquet(*waves).select(*RECEIPT_COLUMNS)


def send_pending(spark: SparkSession, base: str, outbox: DataFrame, feed: str, sender,
                 backoff=delivery.CACHE_BACKOFF, wave_batches: int = WAVE_BATCHES) -> DataFrame:
    """Send the outbox batches without a successful receipt; returns those batches.

    Batches go in waves of about ``wave_batches``. Each wave commits its
    receipts before the next one starts, so a job that dies part-way sends at
    most one wave a second time. The batches are written by wave, so that a wave
    reads no others; another attempt writes only those that failed before.
    """
    base_path = store.join_path(base, f"pending-{uuid.uuid4().hex}")
    journeys = feed == "journey"
    # A tenant's journeys stay in one wave, as its first failure stops the rest.
    keys = ("nonprofit_id",) if journeys else ("nonprofit_id", "segment_id", "batch_idx")
    todo = left = outbox
    for attempt, wait in enumerate((0,) if journeys else backoff, start=1):
        left = delivery.undelivered(left, _receipts(spark, base))
        waves = max(1, math.ceil((outbox if attempt == 1 else left).count() / wave_batches))
        path = store.join_path(base_path, f"attempt-{attempt}")
        (left.withColumn("wave", F.pmod(F.xxhash64(*keys), F.lit(waves))).hint("rebalance", "wave")
         .write.mode("errorifexists").partitionBy("wave").parquet(path))
        left = spark.read.schema(OUTBOX_SCHEMA).parquet(path).select(*OUTBOX_SCHEMA.names)
        todo = left if attempt == 1 else todo
        parts = store.list_folders(spark, path)
        if parts:
            time.sleep(wait)
        for part in parts:
            wave = spark.read.schema(OUTBOX_SCHEMA).parquet(part)
            sent = (delivery.deliver_journeys(wave, sender) if journeys
                    else delivery.deliver_cache(wave, sender, attempt))
            folder = store.join_path(base, f"wave-{uuid.uuid4().hex}")
            sent.write.mode("errorifexists").parquet(store.join_path(folder, "receipts"))
            store.mark_committed(spark, folder)
        if not parts:
            break
    return todo


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per batch: a successful one if any, else the last attempt's."""
    from pyspark.sql import Window

    w = Window.partitionBy(*BATCH_KEY).orderBy(F.col("ok").desc(), F.col("attempts").desc())
    return (receipts.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n"))


def replay_undelivered(spark: SparkSession, run_folder: str, sender,
                       backoff=delivery.CACHE_BACKOFF) -> DataFrame:
    """Re-send the batches of a past run that never got a successful receipt.

    Returns the replayed outbox rows, unchanged. Their receipts are kept with
    the run's, so replaying again lists only what is still undelivered.
    """
    out = None
    for feed in ("insert", "remove", "journey"):
        outbox = store.read_published(spark, store.join_path(run_folder, f"outbox_{feed}"),
                                      OUTBOX_SCHEMA)
        todo = send_pending(spark, store.join_path(run_folder, f"receipts_{feed}"), outbox, feed,
                            sender, backoff)
        out = todo if out is None else out.unionByName(todo)
    return out
