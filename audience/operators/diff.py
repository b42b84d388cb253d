"""The membership diff and everything projected from it.

The central relation is ``diff(nonprofit_id, segment_id, supporter_id, change,
journey, mode, rejoined)``: one row per segment member that joined (``added``),
stayed (``retained``) or left (``removed``); ``rejoined`` marks those added whose
every prior row was soft-deleted. It comes from a single full outer join
of the current matches with the distinct prior members on the member
key, so a segment with a third of all rows is spread over every task by the
hash of the whole key rather than landing in one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience.functions.columns import FIRST_LOAD_STATUSES, KEY, SEG, is_live, ts_literal
from audience.plans.store import sized

def live_prior(membership_read: DataFrame, segs: DataFrame) -> DataFrame:
    """Distinct live prior members of ``segs`` with their number of live rows."""
    return (membership_read.where(is_live("deleted"))
            .join(sized(segs.select(*SEG), "segments"), list(SEG), "left_semi")
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("live_rows")))


def purged_members(membership_read: DataFrame, purge_segs: DataFrame) -> DataFrame:
    """Every supporter with any prior row in a purged segment, soft-deleted ones included."""
    return (membership_read.select(*KEY)
            .join(sized(purge_segs.select(*SEG), "segments"), list(SEG), "left_semi")
            .distinct())


def membership_diff(matches: DataFrame, membership_read: DataFrame,
                    refresh_segs: DataFrame, purge_segs: DataFrame) -> DataFrame:
    """Added, retained and removed members of refreshed and purged segments.

    ``matches`` holds distinct keys of segments whose filter succeeded.
    ``refresh_segs`` lists those segments with a boolean ``fires`` (new
    members start a journey); ``purge_segs`` the purged segments.

    The read copy is scanned once: its rows for any of these segments are
    reduced to one row per member key (is any row live, which mode the
    segment runs in), and the refresh and purge branches both read that one
    aggregate, so its shuffle is shared. The aggregate is hashed on the
    member key, which is also the key of the full outer join that follows.
    """
    segs = (refresh_segs.select(*SEG, "fires", F.lit("refresh").alias("_mode"))
            .unionByName(purge_segs.select(*SEG, F.lit(False).alias("fires"), F.lit("purge").alias("_mode"))))
    segs = sized(segs, "segments")
    prior = (membership_read.select(*KEY, is_live("deleted").cast("int").alias("_live"))
             .join(segs.drop("fires"), list(SEG))
             .groupBy(*KEY)
             # Numbers, unlike text, are aggregated by hash, without sorting all members.
             .agg(F.max("_live").alias("_live"), F.max((F.col("_mode") == "refresh").cast("int")).alias("_refresh")))
    before = (prior.where("_refresh = 1")
              .select(*KEY, (F.col("_live") == 1).alias("_prior")))
    current = matches.withColumn("_match", F.lit(True))
    joined = (current.join(before, list(KEY), "full_outer")
              .where(F.col("_match") | F.col("_prior")))
    change = (F.when(F.col("_match") & F.col("_prior"), "retained")
              .when(F.col("_match"), "added")
              .otherwise("removed"))
    rejoined = F.coalesce(F.col("_match") & ~F.col("_prior"), F.lit(False))
    refreshed = (joined.select(*KEY, change.alias("change"), rejoined.alias("rejoined"))
                 .join(segs.where("_mode = 'refresh'").select(*SEG, "fires"), list(SEG))
                 .select(*KEY, "change",
                         ((F.col("change") == "added") & F.col("fires")).alias("journey"),
                         F.lit("refresh").alias("mode"), "rejoined"))
    # Referencing ``_live`` here too keeps both branches on the identical
    # aggregate (column pruning would otherwise narrow this one), so the
    # scan and shuffle of the read copy are shared rather than repeated.
    purged = (prior.where((F.col("_refresh") == 0) & F.col("_live").isNotNull())
              .select(*KEY, F.lit("removed").alias("change"), F.lit(False).alias("journey"),
                      F.lit("purge").alias("mode"), F.lit(False).alias("rejoined")))
    return refreshed.unionByName(purged)


def member_changes(diff: DataFrame) -> DataFrame:
    """The diff as published: member key, change and journey flag."""
    return diff.select(*KEY, "change", "journey")


def flagged_candidates(diff: DataFrame) -> DataFrame:
    """Every current match with its new-member and journey flags (the candidate table)."""
    return (diff.where(F.col("change").isin("added", "retained"))
            .select(*KEY, (F.col("change") == "added").alias("is_new_supporter"),
                    F.col("journey").alias("journey_triggered")))


def removed_members(diff: DataFrame) -> DataFrame:
    """Live prior members of refreshed segments their filter no longer returns."""
    return diff.where((F.col("change") == "removed") & (F.col("mode") == "refresh")).select(*KEY)


def change_counts(diff: DataFrame) -> DataFrame:
    """Per segment: added, retained, removed and journey counts (partial aggregation)."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")
    return diff.groupBy(*SEG).agg(
        n(F.col("change") == "added").alias("added"),
        n(F.col("change") == "retained").alias("retained"),
        n(F.col("change") == "removed").alias("removed"),
        n(F.col("journey")).alias("journeys"))


def change_summary(outcomes: DataFrame, diff: DataFrame) -> DataFrame:
    """One row per due segment with mode, outcome and its change counts."""
    counts = change_counts(diff)
    zero = F.lit(0).cast("bigint")
    return (outcomes.join(counts, list(SEG), "left")
            .select(*SEG, "mode",
                    F.when(F.col("ok"), "ok").otherwise("failed").alias("outcome"),
                    *[F.when(F.col("ok"), F.coalesce(F.col(c), zero)).otherwise(zero).alias(c)
                      for c in ("added", "retained", "removed", "journeys")]))


def segment_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*SEG, "ok", "new_status", "error_details")


def journey_suppression(outcomes: DataFrame, diff: DataFrame) -> DataFrame:
    """Added members of first-load segments, who start no journey."""
    first = outcomes.where(F.col("status").isin(*FIRST_LOAD_STATUSES)).select(*SEG, "status")
    counts = (diff.where(F.col("change") == "added").groupBy(*SEG)
              .agg(F.count(F.lit(1)).cast("bigint").alias("added"),
                   F.count(F.when(~F.col("journey"), F.lit(1))).cast("bigint").alias("suppressed")))
    return first.join(counts, list(SEG)).select(*SEG, "status", "added", "suppressed")


def soft_deleted_rejoins(diff: DataFrame) -> DataFrame:
    """Added members whose every prior row in the segment was soft-deleted."""
    return diff.where("rejoined").select(*KEY, "journey")


def top_changed_segments(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` succeeded segments with most churn (added + removed)."""
    w = Window.partitionBy("nonprofit_id").orderBy(F.col("churn").desc(), F.col("segment_id").asc())
    return (summary.where((F.col("outcome") == "ok"))
            .withColumn("churn", F.col("added") + F.col("removed"))
            .where(F.col("churn") > 0)
            .withColumn("place", F.row_number().over(w).cast("bigint"))
            .where(F.col("place") <= int(k))
            .select("nonprofit_id", "place", "segment_id", "churn", "added", "removed"))


def supporter_change_log(diff: DataFrame, segment_names: DataFrame,
                         run_ts: _dt.datetime) -> DataFrame:
    """Per supporter, each segment joined or left in this run, with the segment's name."""
    return (diff.where(F.col("change").isin("added", "removed"))
            .join(segment_names, list(SEG), "left")
            .select("supporter_id", "nonprofit_id", "segment_id", "segment_name",
                    F.when(F.col("change") == "added", "joined").otherwise("left").alias("event"),
                    ts_literal(run_ts).alias("at")))


def tenant_run_summary(run_tenants: DataFrame, summary: DataFrame, skipped: DataFrame) -> DataFrame:
    """One line per tenant of the run: segments due, ok, failed, purged, skipped and changes."""
    per = summary.groupBy("nonprofit_id").agg(
        F.count(F.lit(1)).alias("due"),
        F.count(F.when(F.col("outcome") == "ok", F.lit(1))).alias("ok"),
        F.count(F.when(F.col("outcome") == "failed", F.lit(1))).alias("failed"),
        F.count(F.when(F.col("mode") == "purge", F.lit(1))).alias("purges"),
        *[F.sum(c).alias(c) for c in ("added", "retained", "removed", "journeys")])
    skip = skipped.groupBy("nonprofit_id").agg(F.count(F.lit(1)).alias("skipped"))
    cols = ("due", "ok", "failed", "purges", "skipped", "added", "retained", "removed", "journeys")
    return (run_tenants.select("nonprofit_id").distinct()
            .join(per, "nonprofit_id", "left").join(skip, "nonprofit_id", "left")
            .select("nonprofit_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in cols]))
