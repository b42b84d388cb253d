"""Ready-to-run jobs, each a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Every job reads the
tables it needs with their declared schemas and returns a DataFrame; jobs
whose purpose is to write (membership copies, statuses, outboxes, receipts)
write under a run folder first and return what they wrote. Optional
keyword parameters carry the run's settings (run id and time, batch sizes,
host names, a sender for delivery).
"""

from __future__ import annotations

import datetime as _dt
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.columns import SEG, parse_id_list, ts_literal
from audience.operators import catalog, diff as diffs, feeds, filters, membership, reports, status
from audience.operators.delivery import CACHE_BACKOFF
from audience.plans import chained, corrections, erasure, layers, store
from audience.plans.refresh import SegmentRefresh
from audience.plans.sync import OUTBOX_SCHEMA, RunSettings, SyncRun, send_pending, tables_after
from audience.sources import intake
from audience.sources.tables import SCHEMAS, Tables


def run_clock(run_ts: _dt.datetime | None = None) -> _dt.datetime:
    """The run's timestamp: the given one, else now (UTC, whole seconds)."""
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    elif run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
    return run_ts


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _run_tenants(spark: SparkSession, t: Tables, tenant_ids=None) -> DataFrame:
    if tenant_ids is None:
        return catalog.active_tenants(t["tenants"])
    return catalog.tenant_frame(spark, tenant_ids)


# -- catalog ------------------------------------------------------------------

def active_tenants(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Tenants a full run covers (``is_active`` true), optionally limited to ``ids``."""
    return catalog.active_tenants(_tables(spark, folder)["tenants"], ids)


def due_segments(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Due definitions of the run's tenants with mode, fetched status and order."""
    t = _tables(spark, folder)
    return catalog.due_segments(t["segments"], _run_tenants(spark, t, tenant_ids))


def segment_modes(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Each catalog segment of the run's tenants as purge, refresh or skip."""
    t = _tables(spark, folder)
    return catalog.segment_modes(t["segments"], _run_tenants(spark, t, tenant_ids))


def skipped_segments(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Why each not-due catalog segment of the run's tenants is left out."""
    t = _tables(spark, folder)
    return catalog.skipped_segments(t["segments"], _run_tenants(spark, t, tenant_ids))


def stranded_segments(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None,
                      age_hours: int = 24) -> DataFrame:
    """Segments stuck in processing for longer than ``age_hours`` before ``as_of``."""
    return catalog.stranded_segments(_tables(spark, folder)["segments"], run_clock(as_of), age_hours)


def stranded_segments_at(spark: SparkSession, folder: str, age_hours: int = 24) -> DataFrame:
    """Segments stuck in processing as of the catalog's latest status change."""
    return catalog.stranded_in_catalog(_tables(spark, folder)["segments"], age_hours)


def dependent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments whose filter reads membership, and the segments they read."""
    return catalog.dependent_segments(_tables(spark, folder)["segments"])


# -- filters ------------------------------------------------------------------

def segment_matches(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Distinct ids each due refresh filter returns, stamped with its segment."""
    return SegmentRefresh(spark, _tables(spark, folder), tenant_ids).evaluation.matches()


def invalid_ids(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Due filters that return NULL or non-numeric ids, which fails their segment."""
    return filters.invalid_ids(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).evaluation)


def filter_duplicates(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Succeeded filters that return the same supporter more than once."""
    return filters.filter_duplicates(
        SegmentRefresh(spark, _tables(spark, folder), tenant_ids).evaluation)


def filter_check(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Analyse each due refresh filter without running it."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return filters.filter_check(spark, r.tables, r.refresh_definitions)


def filter_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run every catalog filter (due or not) and count what it returns."""
    t = _tables(spark, folder)
    rows = (catalog.catalog_segments(t["segments"])
            .where(F.col("filter_generated_sql").isNotNull())
            .select(*SEG, "filter_generated_sql").collect())
    ev = filters.evaluate(spark, t, filters.definitions_from(rows), validate=False)
    return filters.filter_preview(ev, t["supporters"])


def unscoped_filters(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Due filters whose matches include other tenants' supporters."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return filters.unscoped_filters(r.evaluation.matches(), r.tables["supporters"])


# Filters that suit every tenant; each takes the tenant as its parameter.
SHARED_DEFINITIONS = {
    "everyone": "SELECT supporter_id FROM supporters WHERE nonprofit_id = :nonprofit_id AND deleted IS NOT TRUE",
    "givers": "SELECT supporter_id FROM gifts WHERE nonprofit_id = :nonprofit_id AND supporter_id IS NOT NULL",
    "engaged": "SELECT supporter_id FROM activities WHERE nonprofit_id = :nonprofit_id AND supporter_id IS NOT NULL",
}


def shared_definitions(spark: SparkSession, folder: str, definitions: dict[str, str] | None = None,
                       tenant_ids=None) -> DataFrame:
    """Members of the same named filters for every tenant."""
    t = _tables(spark, folder)
    named = list((SHARED_DEFINITIONS if definitions is None else definitions).items())
    tenants = [r["nonprofit_id"] for r in _run_tenants(spark, t, tenant_ids).collect()]
    found = filters.evaluate(spark, t, [filters.Definition(tenant, i, sql) for tenant in tenants
                                        for i, (_, sql) in enumerate(named)]).matches()
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(named)],
                                  "segment_id bigint, definition string")
    return found.join(names, "segment_id").select("definition", "nonprofit_id", "supporter_id")


# -- diff -----------------------------------------------------------------------

def live_prior_membership(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Distinct live prior members of every due segment (the diff's baseline)."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return diffs.live_prior(r.tables["membership_read"], r.due)


def purged_members(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Everyone to remove from due purge segments (the filter is never run)."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    purge = r.due.where(F.col("mode") == "purge")
    return diffs.purged_members(r.tables["membership_read"], purge)


def membership_diff(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Who joined, stayed and left every due segment, and which joiners start a journey."""
    return diffs.member_changes(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff)


def flagged_candidates(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Current matches with their new-member and journey flags."""
    return diffs.flagged_candidates(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff)


def removed_members(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Live prior members of refreshed segments that no longer match."""
    return diffs.removed_members(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff)


def change_summary(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Per due segment: mode, outcome and added/retained/removed/journey counts."""
    return SegmentRefresh(spark, _tables(spark, folder), tenant_ids).summary


def segment_outcomes(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """One outcome per due segment; a failing filter never affects the others."""
    return diffs.segment_outcomes(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).outcomes)


def journey_suppression(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """New members of first-load segments, who start no journey."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return diffs.journey_suppression(r.outcomes, r.diff)


def soft_deleted_rejoins(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Soft-deleted members who match again and so count as new."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return diffs.soft_deleted_rejoins(r.diff)


def top_changed_segments(spark: SparkSession, folder: str, k: int = 10, tenant_ids=None) -> DataFrame:
    """Per tenant, the ``k`` segments with the most membership changes."""
    return diffs.top_changed_segments(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).summary, k)


def supporter_change_log(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                         tenant_ids=None) -> DataFrame:
    """Per supporter, each segment joined or left in this run."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return diffs.supporter_change_log(r.diff, r.segment_names(), run_clock(run_ts))


def tenant_run_summary(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """One line per tenant of the run: due, ok, failed, purged, skipped and changes."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    skipped = catalog.skipped_segments(r.tables["segments"], r.run_tenants)
    return diffs.tenant_run_summary(r.run_tenants, r.summary, skipped)



# -- membership reports -----------------------------------------------------------

def copy_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, every difference between the write copy and the read copy."""
    t = _tables(spark, folder)
    return membership.copy_drift(t["membership"], t["membership_read"])


def orphan_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Stored segments that no longer exist in the catalog for their tenant."""
    t = _tables(spark, folder)
    return membership.orphan_memberships(t["membership_read"], t["segments"])


def duplicate_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Members stored more than once in a segment of the read copy."""
    return membership.duplicate_memberships(_tables(spark, folder)["membership_read"])


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, members and live members of every segment in the read copy."""
    return membership.segment_sizes(_tables(spark, folder)["membership_read"])


def approx_segment_sizes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct live members per segment, in one pass."""
    return membership.approx_segment_sizes(_tables(spark, folder)["membership_read"], rsd)


def supporter_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many live segments each supporter is in, per tenant."""
    return membership.supporter_segment_counts(_tables(spark, folder)["membership_read"])


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared live members of each pair of segments of a tenant."""
    return membership.segment_overlap(_tables(spark, folder)["membership_read"])


# -- intake ---------------------------------------------------------------------

def _quarantine(spark: SparkSession, df: DataFrame, name: str, output_root: str | None) -> DataFrame:
    path = store.join_path(output_root or store.runs_root(spark), f"quarantine-{uuid.uuid4().hex}", name)
    store.publish(df, path)
    return store.read_published(spark, path, df.schema)


def catalog_intake(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Catalog rows the run cannot use, with a reason, written to a quarantine table."""
    return _quarantine(spark, intake.catalog_quarantine(_tables(spark, folder)["segments"]),
                       "segments", output_root)


def membership_intake(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Read-copy rows that cannot be trusted as prior state, written to a quarantine table."""
    t = _tables(spark, folder)
    return _quarantine(spark, intake.membership_quarantine(t["membership_read"], t["segments"]),
                       "membership_read", output_root)


# -- statuses ---------------------------------------------------------------------

def status_claimed(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                   tenant_ids=None) -> DataFrame:
    """The catalog with every due segment marked processing at run start."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return status.status_claimed(r.tables["segments"], r.due, run_clock(run_ts))


def status_after(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                 tenant_ids=None) -> DataFrame:
    """The catalog after a run: successes updated, failures in an error state."""
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    return status.status_after(r.tables["segments"], r.outcomes, run_clock(run_ts))


def segment_status_counts(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                          tenant_ids=None) -> DataFrame:
    """Segments per tenant and status after the run."""
    return status.segment_status_counts(status_after(spark, folder, run_ts, tenant_ids))


def tenant_control_after(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                         finished_ids=None) -> DataFrame:
    """Tenant control rows with finished tenants (default: active ones) closed."""
    t = _tables(spark, folder)
    finished = (catalog.active_tenants(t["tenants"]) if finished_ids is None
                else catalog.tenant_frame(spark, finished_ids))
    return status.tenant_control_after(t["tenant_control"], finished, run_clock(run_ts))


# -- membership after a run -------------------------------------------------------

def _settings(run_ts=None, run_id=None, **kw) -> RunSettings:
    """Run settings; a generated run id gets a random suffix so runs never share a folder.

    Pass ``run_id`` explicitly to resume or replay a run.
    """
    ts = run_clock(run_ts)
    if run_id is None:
        run_id = f"run-{ts.strftime('%Y%m%dT%H%M%SZ')}-{uuid.uuid4().hex[:8]}"
    return RunSettings(run_ts=ts, run_id=run_id, **kw)


def _replaced(spark: SparkSession, folder: str, table: str, run_ts, created_by, run_id,
              output_root, tenant_ids) -> DataFrame:
    t = _tables(spark, folder)
    s = _settings(run_ts, run_id, created_by=created_by, output_root=output_root)
    r = SegmentRefresh(spark, t, tenant_ids)
    ok = r.succeeded_keys()
    df = membership.replace_segments(
        t[table], spark.createDataFrame(ok, "nonprofit_id bigint, segment_id bigint"),
        membership.new_member_rows(r.diff, s.run_ts, s.created_by))
    path = store.join_path(s.output_root or store.runs_root(spark), s.run_id, table)
    store.publish(df, path, ("nonprofit_id",))
    return store.read_published(spark, path, SCHEMAS["membership"])


def membership_after(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                     created_by: str = "audience-refresh", run_id: str | None = None,
                     output_root: str | None = None, tenant_ids=None) -> DataFrame:
    """The write copy after a run: succeeded segments replaced, all else kept."""
    return _replaced(spark, folder, "membership", run_ts, created_by, run_id, output_root,
                     tenant_ids)


def read_copy_after(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                    created_by: str = "audience-refresh", run_id: str | None = None,
                    output_root: str | None = None, tenant_ids=None) -> DataFrame:
    """The read copy after a run, replaced with the same rows as the write copy."""
    return _replaced(spark, folder, "membership_read", run_ts, created_by, run_id, output_root,
                     tenant_ids)


def staged_changes(spark: SparkSession, folder: str, run_id: str | None = None,
                   run_ts: _dt.datetime | None = None, output_root: str | None = None,
                   tenant_ids=None) -> DataFrame:
    """The run's candidate and removal tables, written under the run's folder."""
    s = _settings(run_ts, run_id, output_root=output_root)
    r = SegmentRefresh(spark, _tables(spark, folder), tenant_ids)
    base = store.join_path(s.output_root or store.runs_root(spark), s.run_id)
    cand = diffs.flagged_candidates(r.diff)
    rem = r.diff.where(F.col("change") == "removed").select(*SEG, "supporter_id")
    for name, df in (("candidates", cand), ("removals", rem)):
        store.publish(df, store.join_path(base, name), ("nonprofit_id",))
    cand = store.read_published(spark, store.join_path(base, "candidates"), cand.schema)
    rem = store.read_published(spark, store.join_path(base, "removals"), rem.schema)
    cols = ["nonprofit_id", "segment_id", "supporter_id"]
    return (cand.select(F.lit(s.run_id).alias("run_id"), F.lit("candidate").alias("kind"), *cols,
                        "is_new_supporter", "journey_triggered")
            .unionByName(rem.select(F.lit(s.run_id).alias("run_id"), F.lit("removal").alias("kind"),
                                    *cols, F.lit(None).cast("boolean").alias("is_new_supporter"),
                                    F.lit(None).cast("boolean").alias("journey_triggered"))))


# -- feeds ------------------------------------------------------------------------

def added_groups(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Per segment, the ascending ids of newly added members."""
    return feeds.id_groups(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff, "insert")


def journey_groups(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Per segment, the ascending ids of added members who start a journey."""
    return feeds.id_groups(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff, "journey")


def removed_groups(spark: SparkSession, folder: str, tenant_ids=None) -> DataFrame:
    """Per segment, the ascending ids of removed and purged members."""
    return feeds.id_groups(SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff, "remove")


def normalised_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog id list parsed to a de-duplicated BIGINT array (first occurrences kept)."""
    seg = _tables(spark, folder)["segments"].select(*SEG, "list").distinct()
    ids = parse_id_list("list")
    return seg.select(*SEG, "list", ids.alias("ids"),
                      F.when(ids.isNotNull(), F.size(ids)).cast("bigint").alias("n_ids"))


def id_batches(spark: SparkSession, folder: str, feed: str = "insert",
               batch_size: int | None = None, tenant_ids=None) -> DataFrame:
    """Numbered fixed-size id batches of one feed ('insert', 'remove' or 'journey')."""
    diff = SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff
    return feeds.id_batches(diff, feed, batch_size)


def _outbox(spark, folder, feed, run_id, run_ts, host, function_name, batch_size, output_root,
            tenant_ids) -> DataFrame:
    s = _settings(run_ts, run_id, output_root=output_root, host=host,
                  journey_function=function_name)
    diff = SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff
    batches = feeds.id_batches(diff, feed, batch_size)
    if feed == "journey":
        box = feeds.journey_outbox(batches, s.run_id, s.journey_function)
    else:
        box = feeds.cache_outbox(batches, s.run_id, s.host, feeds.OUTBOX_FEED[feed])
    path = store.join_path(s.output_root or store.runs_root(spark), s.run_id, f"outbox_{feed}")
    store.publish(box, path)
    return store.read_published(spark, path, box.schema)


def cache_insert_outbox(spark: SparkSession, folder: str, run_id: str | None = None,
                        host: str = "segments.example.org", batch_size: int = feeds.CACHE_BATCH,
                        run_ts=None, output_root=None, tenant_ids=None) -> DataFrame:
    """Cache insert messages, one JSON body per batch of added ids, written to the outbox."""
    return _outbox(spark, folder, "insert", run_id, run_ts, host, "journey-trigger", batch_size,
                   output_root, tenant_ids)


def cache_remove_outbox(spark: SparkSession, folder: str, run_id: str | None = None,
                        host: str = "segments.example.org", batch_size: int = feeds.CACHE_BATCH,
                        run_ts=None, output_root=None, tenant_ids=None) -> DataFrame:
    """Cache remove messages for removed and purged members, written to the outbox."""
    return _outbox(spark, folder, "remove", run_id, run_ts, host, "journey-trigger", batch_size,
                   output_root, tenant_ids)


def journey_outbox(spark: SparkSession, folder: str, run_id: str | None = None,
                   function_name: str = "journey-trigger", batch_size: int = feeds.JOURNEY_BATCH,
                   run_ts=None, output_root=None, tenant_ids=None) -> DataFrame:
    """Journey trigger calls for added members of loaded segments, written to the outbox."""
    return _outbox(spark, folder, "journey", run_id, run_ts, "segments.example.org",
                   function_name, batch_size, output_root, tenant_ids)


def feed_routes(spark: SparkSession, folder: str, operation: str = "insert-segment",
                host: str = "segments.example.org") -> DataFrame:
    """The per-tenant route of a cache operation; an unknown operation gives no rows."""
    return feeds.feed_routes(catalog.active_tenants(_tables(spark, folder)["tenants"]),
                             operation, host)


def feed_batch_plan(spark: SparkSession, folder: str, cache_batch: int = feeds.CACHE_BATCH,
                    journey_batch: int = feeds.JOURNEY_BATCH, tenant_ids=None) -> DataFrame:
    """Batches and ids each tenant will send per feed, before delivery."""
    diff = SegmentRefresh(spark, _tables(spark, folder), tenant_ids).diff
    return feeds.batch_plan(diff, {"insert": cache_batch, "remove": cache_batch, "journey": journey_batch})


# -- whole runs -----------------------------------------------------------------

def full_sync(spark: SparkSession, folder: str, sender, run_id: str | None = None,
              run_ts: _dt.datetime | None = None, created_by: str = "audience-refresh",
              host: str = "segments.example.org", function_name: str = "journey-trigger",
              output_root: str | None = None, resume: bool = False,
              on_step=None, previous_run: str | None = None) -> DataFrame:
    """The whole run for every active tenant; returns the change summary.

    With ``previous_run``, the folder of a finished run, this run starts from
    the membership and statuses that one left.
    """
    s = _settings(run_ts, run_id, created_by=created_by, host=host,
                  journey_function=function_name, output_root=output_root,
                  sender=sender)
    t = _tables(spark, folder)
    t = tables_after(t, previous_run) if previous_run else t
    return SyncRun(spark, t, s, resume=resume, on_step=on_step).run()


def tenant_sync(spark: SparkSession, folder: str, nonprofit_id, sender, run_id: str | None = None,
                run_ts: _dt.datetime | None = None, created_by: str = "audience-refresh",
                host: str = "segments.example.org", function_name: str = "journey-trigger",
                output_root: str | None = None, previous_run: str | None = None) -> DataFrame:
    """The whole run for one tenant (even an inactive one); other tenants are left as they were."""
    t = _tables(spark, folder)
    t = tables_after(t, previous_run) if previous_run else t
    tenant = validate_tenant_id(nonprofit_id)
    s = _settings(run_ts, run_id, created_by=created_by, host=host,
                  journey_function=function_name, output_root=output_root,
                  sender=sender)
    return SyncRun(spark, t, s, tenant_ids=[tenant]).run()


def _runs_as_data_arrives(given: Tables, start: Tables, sender, run_times, **settings):
    """Whole runs at ascending times; yields each one's number and the finished run.

    A run sees the supporters, gifts and activities that arrived before its
    time; the last one sees all. Each starts from what the one before left.
    """
    arrival = {"supporters": "created_at", "gifts": "loaded_at", "activities": "received_at"}
    current = start
    for number, at in enumerate(run_times, start=1):
        s = _settings(at, sender=sender, **settings)
        seen = {} if number == len(run_times) else {
            name: given[name].where(F.col(column) < ts_literal(s.run_ts)) for name, column in arrival.items()}
        run = SyncRun(given.spark, current.with_frames(**seen), s)
        run.run()
        yield number, run
        current = tables_after(start, run.folder)


def successive_runs(spark: SparkSession, folder: str, sender, run_times, **settings) -> DataFrame:
    """Whole runs at ascending ``run_times``, each starting from what the one before left.

    A run sees the supporters, gifts and activities that arrived before its
    time; the last one sees all. ``settings`` are those of ``RunSettings``.
    """
    given, out = _tables(spark, folder), None
    for number, run in _runs_as_data_arrives(given, given, sender, run_times, **settings):
        summary = run.read("summary", run.refresh.summary.schema).join(run.refresh.due.select(*SEG, "status"), list(SEG))
        rows = summary.select(F.lit(number).cast("bigint").alias("run"), *SEG, "status", "mode", "outcome",
                              "added", "retained", "removed", "journeys")
        out = rows if out is None else out.unionByName(rows)
    return out


def membership_history(spark: SparkSession, folder: str, sender, run_times, **settings) -> DataFrame:
    """When each supporter joined and left each segment, over runs that start without members.

    Uses only what changed at each run, and writes the history beside the last one.
    """
    given = _tables(spark, folder)
    start = given.with_frames(**{name: spark.createDataFrame([], SCHEMAS[name]) for name in layers.COPIES})
    events = None
    for number, run in _runs_as_data_arrives(given, start, sender, run_times, **settings):
        rows = run.read("member_changes", layers.CHANGES_SCHEMA).withColumn("run", F.lit(number))
        events = rows if events is None else events.unionByName(rows)
    history = membership.membership_history(events, [run_clock(t) for t in run_times])
    store.publish(history, run.path("history"))
    return store.read_published(spark, run.path("history"), history.schema)


def audience_churn(spark: SparkSession, folder: str, sender, run_times, **settings) -> DataFrame:
    """Members that each segment kept, gained and lost between any two of several runs.

    Each run leaves a sketch of limited size for each segment. The answer comes
    from the sketches alone; state 0 is the membership before the first run.
    """
    given = _tables(spark, folder)
    root = store.join_path(settings.get("output_root") or store.runs_root(spark), f"sketches-{uuid.uuid4().hex}")
    after, states = given["membership_read"], 0
    out = None
    for run in itertools.chain([None], (run for _, run in _runs_as_data_arrives(given, given, sender, run_times, **settings))):
        if run is not None:
            after = tables_after(given, run.folder)["membership_read"]
        path = store.join_path(root, str(states))
        sketches = reports.member_sketches(after)
        store.publish(sketches, path)
        rows = store.read_published(spark, path, sketches.schema).withColumn("state", F.lit(states))
        out, states = rows if out is None else out.unionByName(rows), states + 1
    return reports.audience_churn(out, states)


def cache_repair(spark: SparkSession, folder: str, sender, run_times, **settings) -> DataFrame:
    """Corrects the segment cache after several runs of which some batches never arrived.

    Compares what the cache holds by the runs' receipts with the live members,
    sends only the differences and returns them.
    """
    given = _tables(spark, folder)
    runs = [run for _, run in _runs_as_data_arrives(given, given, sender, run_times, **settings)]
    cached = corrections.implied_cache(reports.live_members(given["membership_read"]), [
        (run.outbox("insert").unionByName(run.outbox("remove")), run.receipts()) for run in runs])
    live = reports.live_members(tables_after(given, runs[-1].folder)["membership_read"])
    s = runs[-1].settings
    return corrections.repair_cache(cached, live, runs[-1].path("repair"), f"{s.run_id}-repair", s)


def membership_restore(spark: SparkSession, folder: str, sender, run_times, run: int = 1, tenant_ids=None,
                       **settings) -> DataFrame:
    """Puts membership back to what an earlier one of several runs left, and corrects the cache.

    ``run`` counts from 1; 0 stands for the tables before the first run. Returns
    how many live members of each segment came back, left and stayed.
    """
    given = _tables(spark, folder)
    runs = [r for _, r in _runs_as_data_arrives(given, given, sender, run_times, **settings)]
    states = [given, *(tables_after(given, r.folder) for r in runs)]
    s = runs[-1].settings
    return corrections.restore_membership(states[-1], states[run], _run_tenants(spark, given, tenant_ids),
                                          runs[-1].path("restore"), f"{s.run_id}-restore", s)[0]


def guarded_sync(spark: SparkSession, folder: str, sender, max_loss: float = 0.5, approved=(), **settings) -> DataFrame:
    """The whole run, but segments that would lose over ``max_loss`` of their members are held back.

    A held segment keeps its members, sends nothing and gets an error status that
    says why; its row shows the changes it would have had. ``approved`` lists the
    ``(nonprofit_id, segment_id)`` that are never held. Purges are never held either.
    """
    s = _settings(sender=sender, max_loss=max_loss, approved=frozenset(map(tuple, approved)), **settings)
    run = SyncRun(spark, _tables(spark, folder), s)
    counts = ("added", "retained", "removed", "journeys")
    summary = run.run()
    rows = summary.join(run.losses.withColumnsRenamed({c: f"_{c}" for c in counts}), list(SEG), "left")
    held = F.coalesce("held", F.lit(False))
    return rows.select(*SEG, "mode", F.when(held, "held").otherwise(F.col("outcome")).alias("outcome"), "loss",
                         *[F.when(held, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in counts])


def ordered_sync(spark: SparkSession, folder: str, sender, **settings) -> DataFrame:
    """The whole run, with each segment refreshed after the segments that its filter reads.

    ``layer`` tells when a segment ran; ``cyclic`` ones read themselves, directly
    or through others, and see such segments as they were before the run.
    """
    run = SyncRun(spark, _tables(spark, folder), _settings(sender=sender, ordered=True, **settings))
    order = spark.createDataFrame([(*key, *place) for key, place in run.refresh.order.items()],
                                  "nonprofit_id bigint, segment_id bigint, layer bigint, cyclic boolean")
    return order.join(run.run(), list(SEG))


def stranded_recovery(spark: SparkSession, folder: str, sender, age_hours: int = 24, **settings) -> DataFrame:
    """Refreshes the active tenants' segments that a crashed run left in ``processing``.

    No other segment changes or is sent. Runs claim the segments they take, so
    that two recoveries at once share them; a crashed one's claims expire.
    """
    t = _tables(spark, folder)
    due = catalog.stranded_due(t["segments"], catalog.active_tenants(t["tenants"]), t["membership_read"], age_hours)
    due = store.sized(due, "stranded")
    tenants = [r.nonprofit_id for r in due.select("nonprofit_id").distinct().collect()]
    s = _settings(sender=sender, **settings)
    s.claims = s.claims or store.join_path(s.output_root or store.runs_root(spark), "claims")
    run = SyncRun(spark, t, s, tenant_ids=tenants, due=due)
    summary = run.run()
    outcomes = run.refresh.outcomes.select(*SEG, "status", "new_status")
    return summary.join(outcomes, list(SEG)).select(*SEG, "status", "new_status", "mode", "outcome", "added", "retained",
                                                    "removed", "journeys")


def tenant_snapshots(spark: SparkSession, folder: str, nonprofit_id, sender, **settings) -> DataFrame:
    """Stores both membership copies by tenant, then runs one tenant, which replaces only its own part.

    Returns the rows and live members of each tenant's part of each copy.
    """
    given, tenant = _tables(spark, folder), validate_tenant_id(nonprofit_id)
    s = _settings(sender=sender, **settings)
    stored = store.join_path(s.output_root or store.runs_root(spark), f"{s.run_id}-given")
    layers.import_membership(given, stored)
    before = tables_after(given, stored)
    run = SyncRun(spark, before, s, tenant_ids=[tenant])
    run.run()
    after, out = tables_after(given, run.folder), None
    for copy, name in (("write", "membership"), ("read", "membership_read")):
        tenants = before[name].select("nonprofit_id").union(spark.createDataFrame([(tenant,)], "nonprofit_id bigint")).distinct()
        rows = tenants.join(membership.tenant_sizes(after[name]), "nonprofit_id", "full_outer").select(
            F.lit(copy).alias("copy"), "nonprofit_id", (F.col("nonprofit_id") == tenant).alias("rewritten"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "live_members")])
        out = rows if out is None else out.unionByName(rows)
    return out


def cache_reload(spark: SparkSession, folder: str, sender, run_id: str | None = None,
                 host: str = "segments.example.org", batch_size: int = feeds.CACHE_BATCH,
                 backoff=CACHE_BACKOFF, output_root: str | None = None) -> DataFrame:
    """Sends every live member of the active tenants' segments, to refill a lost cache.

    Returns the messages, delivered or not; running again with the same
    ``run_id`` sends what has no successful receipt yet.
    """
    t = _tables(spark, folder)
    s = _settings(run_id=run_id, output_root=output_root)
    base = store.join_path(s.output_root or store.runs_root(spark), s.run_id)
    box = store.join_path(base, "outbox_reload")
    if not store.published(spark, box):
        members = reports.live_members(t["membership_read"]).join(
            catalog.active_tenants(t["tenants"]), "nonprofit_id", "left_semi")
        store.publish(feeds.cache_outbox(feeds.cut(members, batch_size), s.run_id, host, feeds.INSERT_FEED), box)
    messages = store.read_published(spark, box, OUTBOX_SCHEMA)
    send_pending(spark, store.join_path(base, "receipts_reload"), messages, "insert", sender, backoff)
    return messages


def supporter_erasure(spark: SparkSession, folder: str, sender, supporter_ids=None, run_id: str | None = None,
                      host: str = "segments.example.org", batch_size: int = feeds.CACHE_BATCH,
                      backoff=CACHE_BACKOFF, output_root: str | None = None) -> DataFrame:
    """Forgets supporters for good: those given, or all that are marked as deleted.

    Returns how many rows of each table and tenant were removed or made
    anonymous. The tables without them are written under the run's folder.
    """
    s = _settings(run_id=run_id, output_root=output_root)
    base = store.join_path(s.output_root or store.runs_root(spark), s.run_id, "erasure")
    ids = None
    if supporter_ids is not None:
        ids = spark.createDataFrame([(int(i),) for i in supporter_ids], erasure.IDS_SCHEMA)
    return erasure.erase(_tables(spark, folder), base, s.run_id, sender, ids, host, batch_size, backoff)[0]


def validate_tenant_id(value) -> int:
    """A tenant id must be a whole number (given as int or digit text)."""
    if isinstance(value, bool):
        raise ValueError(f"invalid tenant id: {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if text.lstrip("-").isdigit():
        return int(text)
    raise ValueError(f"invalid tenant id: {value!r}")


def chained_refresh(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                    max_rounds: int = 20, tenant_ids=None) -> DataFrame:
    """Refresh rounds until segments built on other segments stop changing."""
    return chained.chained_refresh(spark, _tables(spark, folder), run_clock(run_ts),
                                   max_rounds=max_rounds, tenant_ids=tenant_ids)


# -- audience reports -------------------------------------------------------------

def segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored segment: live members, members with an e-mail, and who can be e-mailed."""
    t = _tables(spark, folder)
    return reports.segment_reach(t["membership_read"], t["supporters"])


def segment_giving(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored segment and currency: donors, gifts and amount given to the tenant."""
    t = _tables(spark, folder)
    return reports.segment_giving(t["membership_read"], t["gifts"])
