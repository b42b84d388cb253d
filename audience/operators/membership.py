"""Membership tables: replacement after a run, and reports over the stored copies.

Reports aggregate in two steps, first per member key and then per segment or
tenant, each with partial aggregation before its shuffle. Distinct counts
therefore never gather a segment's ids in one task, even for a segment that
holds a large share of all rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience.functions.columns import KEY, SEG, is_live, ts_literal
from audience.plans.store import sized

MEMBERSHIP_COLUMNS = ("nonprofit_id", "segment_id", "supporter_id", "created_at", "created_by",
                      "deleted")


def new_member_rows(diff: DataFrame, run_ts: _dt.datetime, created_by: str,
                    repeats: DataFrame | None = None) -> DataFrame:
    """Fresh rows for the added and retained members, stamped with the run.

    By default each member gets one row. Given ``repeats`` (member key and the
    number of filter rows that returned it), a member gets one row per filter
    row instead, as a load that copies the filter output verbatim would give.
    """
    members = diff.where(F.col("change").isin("added", "retained")).select(*KEY)
    if repeats is not None:
        members = (members.join(repeats, list(KEY), "left")
                   .select(*KEY, F.explode(F.sequence(
                       F.lit(1), F.coalesce(F.col("repeats"), F.lit(1)).cast("int"))).alias("_copy"))
                   .drop("_copy"))
    return member_rows(members, run_ts, created_by)


def member_rows(members: DataFrame, run_ts: _dt.datetime, created_by: str) -> DataFrame:
    """A membership row for each of the member keys, stamped with the run."""
    return members.select(*KEY, ts_literal(run_ts).alias("created_at"),
                          F.lit(created_by).alias("created_by"), F.lit(False).alias("deleted"))


def replace_segments(table: DataFrame, succeeded: DataFrame, fresh: DataFrame) -> DataFrame:
    """``table`` with every row of a succeeded segment replaced by ``fresh``.

    Rows of any other segment are kept exactly, repeats and soft-deleted rows
    included. A succeeded segment without fresh rows (a purge) ends empty.
    """
    kept = table.join(sized(succeeded.select(*SEG), "succeeded"), list(SEG), "left_anti")
    return kept.select(*MEMBERSHIP_COLUMNS).unionByName(fresh.select(*MEMBERSHIP_COLUMNS))


def _per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(is_live("deleted").cast("int")).alias("live"),
        F.max("created_at").alias("last_created_at"))


def segment_sizes(membership: DataFrame) -> DataFrame:
    """Rows, distinct members and distinct live members of every stored segment."""
    return (_per_key(membership).groupBy(*SEG)
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("members"),
                 F.sum("live").cast("bigint").alias("live_members"),
                 F.max("last_created_at").alias("last_created_at")))


def approx_segment_sizes(membership: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct live members per segment (HyperLogLog++, one pass)."""
    live_id = F.when(is_live("deleted"), F.col("supporter_id"))
    return (membership.groupBy(*SEG)
            .agg(F.approx_count_distinct(live_id, rsd).cast("bigint").alias("approx_members")))


def orphan_memberships(membership: DataFrame, segments: DataFrame) -> DataFrame:
    """Stored segments whose (tenant, segment) pair is missing from the catalog."""
    known = segments.select(*SEG).distinct()
    return (_per_key(membership).groupBy(*SEG)
            .agg(F.sum("rows").cast("bigint").alias("member_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("members"),
                 F.sum("live").cast("bigint").alias("live_members"))
            .join(known, list(SEG), "left_anti"))


def duplicate_memberships(membership: DataFrame) -> DataFrame:
    """Members stored more than once in a segment, and whether the copies are identical."""
    same = [((F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))))
            for c in ("created_at", "created_by", "deleted")]
    identical = same[0] & same[1] & same[2]
    return (membership.groupBy(*KEY)
            .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                 identical.alias("identical"),
                 F.count(F.when(is_live("deleted"), F.lit(1))).cast("bigint").alias("live_copies"))
            .where(F.col("copies") >= 2))


def supporter_segment_counts(membership: DataFrame) -> DataFrame:
    """How many live segments each supporter belongs to, per tenant stamped on the row."""
    return (membership.where(is_live("deleted")).select(*KEY).distinct()
            .groupBy("nonprofit_id", "supporter_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("segments")))


def tenant_sizes(membership: DataFrame) -> DataFrame:
    """Rows and distinct live members of each tenant."""
    return (_per_key(membership).groupBy("nonprofit_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("live").cast("bigint").alias("live_members")))


def membership_history(events: DataFrame, run_times: list[_dt.datetime]) -> DataFrame:
    """Unbroken stretches of runs at which each supporter was in a segment.

    ``events`` has who joined and left at each run: the member key, ``run``
    (counted from 1) and ``joined``. Nobody may be a member before the first run.
    """
    following = Window.partitionBy(*KEY).orderBy("run")
    times = F.array(*[ts_literal(t) for t in run_times])
    rows = events.select(*KEY, "run", "joined", F.lead("run").over(following).alias("_left")).where("joined")
    return rows.select(*KEY, F.get(times, F.col("run") - 1).alias("joined_at"), F.get(times, F.col("_left") - 1).alias("left_at"),
                       (F.coalesce("_left", F.lit(len(run_times) + 1)) - F.col("run")).cast("bigint").alias("runs"))


def copy_drift(write_copy: DataFrame, read_copy: DataFrame) -> DataFrame:
    """Member keys whose row count or liveness differs between the two copies."""
    w = _per_key(write_copy).select(*KEY, F.col("rows").alias("write_rows"),
                                    (F.col("live") == 1).alias("write_live"))
    r = _per_key(read_copy).select(*KEY, F.col("rows").alias("read_rows"),
                                   (F.col("live") == 1).alias("read_live"))
    j = w.join(r, list(KEY), "full_outer").select(
        *KEY,
        F.coalesce("write_rows", F.lit(0)).cast("bigint").alias("write_rows"),
        F.coalesce("read_rows", F.lit(0)).cast("bigint").alias("read_rows"),
        F.coalesce("write_live", F.lit(False)).alias("write_live"),
        F.coalesce("read_live", F.lit(False)).alias("read_live"))
    return j.where((F.col("write_rows") != F.col("read_rows"))
                   | (F.col("write_live") != F.col("read_live")))


def segment_overlap(membership: DataFrame) -> DataFrame:
    """Shared live members of every pair of segments of a tenant, with Jaccard index.

    Each supporter's set of live segments is reduced to a *pattern*; patterns
    are counted first, and segment pairs are expanded only from the distinct
    patterns with their counts. The pair expansion therefore scales with the
    number of distinct membership combinations, not with the number of
    supporters.
    """
    live = membership.where(is_live("deleted")).select(*KEY).distinct()
    patterns = (live.groupBy("nonprofit_id", "supporter_id")
                .agg(F.sort_array(F.collect_list("segment_id")).alias("segs"))
                .where(F.size("segs") >= 2)
                .groupBy("nonprofit_id", "segs").agg(F.count(F.lit(1)).alias("supporters")))
    later = F.slice("segs", F.col("_at") + 2, F.size("segs"))
    shared = (patterns.select("*", F.posexplode("segs").alias("_at", "segment_a"))
              .select("nonprofit_id", "supporters", "segment_a", F.explode(later).alias("segment_b"))
              .groupBy("nonprofit_id", "segment_a", "segment_b")
              .agg(F.sum("supporters").cast("bigint").alias("shared")))
    sizes = live.groupBy(*SEG).agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    a = sizes.select("nonprofit_id", F.col("segment_id").alias("segment_a"), F.col("size").alias("size_a"))
    b = sizes.select("nonprofit_id", F.col("segment_id").alias("segment_b"), F.col("size").alias("size_b"))
    return (shared.join(a, ["nonprofit_id", "segment_a"]).join(b, ["nonprofit_id", "segment_b"])
            .select("nonprofit_id", "segment_a", "segment_b", "shared", "size_a", "size_b",
                    (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
                    .cast("double").alias("jaccard")))


# -- reference SQL (DuckDB) ---------------------------------------------------------
# Plain SQL stating what the membership reports return, used by the tests.

SEGMENT_SIZES_SQL = """
SELECT nonprofit_id, segment_id, count(*) AS "rows", count(DISTINCT supporter_id) AS members,
       count(DISTINCT CASE WHEN COALESCE(deleted, false) = false THEN supporter_id END)
         AS live_members,
       CAST(max(created_at) AS TIMESTAMP) AS last_created_at
FROM membership_read GROUP BY 1, 2
"""

ORPHAN_MEMBERSHIPS_SQL = """
SELECT nonprofit_id, segment_id, count(*) AS member_rows, count(DISTINCT supporter_id) AS members,
       count(DISTINCT CASE WHEN COALESCE(deleted, false) = false THEN supporter_id END)
         AS live_members
FROM membership_read m
WHERE NOT EXISTS (SELECT 1 FROM segments s
                  WHERE s.nonprofit_id = m.nonprofit_id AND s.segment_id = m.segment_id)
GROUP BY 1, 2
"""

DUPLICATE_MEMBERSHIPS_SQL = """
SELECT nonprofit_id, segment_id, supporter_id, count(*) AS copies,
       (count(created_at) = 0 OR (count(created_at) = count(*)
                                  AND min(created_at) = max(created_at)))
       AND (count(created_by) = 0 OR (count(created_by) = count(*)
                                      AND min(created_by) = max(created_by)))
       AND (count(deleted) = 0 OR (count(deleted) = count(*)
                                   AND min(deleted) = max(deleted))) AS identical,
       count(*) FILTER (WHERE COALESCE(deleted, false) = false) AS live_copies
FROM membership_read GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

SUPPORTER_SEGMENT_COUNTS_SQL = """
SELECT nonprofit_id, supporter_id, count(DISTINCT segment_id) AS segments
FROM membership_read WHERE COALESCE(deleted, false) = false GROUP BY 1, 2
"""

COPY_DRIFT_SQL = """
WITH w AS (SELECT nonprofit_id, segment_id, supporter_id, count(*) AS n,
                  bool_or(COALESCE(deleted, false) = false) AS live
           FROM membership GROUP BY 1, 2, 3),
     r AS (SELECT nonprofit_id, segment_id, supporter_id, count(*) AS n,
                  bool_or(COALESCE(deleted, false) = false) AS live
           FROM membership_read GROUP BY 1, 2, 3)
SELECT COALESCE(w.nonprofit_id, r.nonprofit_id) AS nonprofit_id,
       COALESCE(w.segment_id, r.segment_id) AS segment_id,
       COALESCE(w.supporter_id, r.supporter_id) AS supporter_id,
       COALESCE(w.n, 0) AS write_rows, COALESCE(r.n, 0) AS read_rows,
       COALESCE(w.live, false) AS write_live, COALESCE(r.live, false) AS read_live
FROM w FULL OUTER JOIN r
  ON w.nonprofit_id = r.nonprofit_id AND w.segment_id = r.segment_id
 AND w.supporter_id = r.supporter_id
WHERE COALESCE(w.n, 0) <> COALESCE(r.n, 0) OR COALESCE(w.live, false) <> COALESCE(r.live, false)
"""

SEGMENT_OVERLAP_SQL = """
WITH live AS (SELECT DISTINCT nonprofit_id, segment_id, supporter_id FROM membership_read
              WHERE COALESCE(deleted, false) = false),
     sizes AS (SELECT nonprofit_id, segment_id, count(*) AS size FROM live GROUP BY 1, 2),
     pairs AS (SELECT a.nonprofit_id, a.segment_id AS segment_a, b.segment_id AS segment_b,
                      count(*) AS shared
               FROM live a JOIN live b
                 ON a.nonprofit_id = b.nonprofit_id AND a.supporter_id = b.supporter_id
                AND a.segment_id < b.segment_id
               GROUP BY 1, 2, 3)
SELECT p.nonprofit_id, p.segment_a, p.segment_b, p.shared, sa.size AS size_a, sb.size AS size_b,
       CAST(p.shared AS DOUBLE) / (sa.size + sb.size - p.shared) AS jaccard
FROM pairs p
JOIN sizes sa ON sa.nonprofit_id = p.nonprofit_id AND sa.segment_id = p.segment_a
JOIN sizes sb ON sb.nonprofit_id = p.nonprofit_id AND sb.segment_id = p.segment_b
"""
