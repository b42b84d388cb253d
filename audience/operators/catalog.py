"""Segment catalog: which tenants run, which segments are due, and why not.

The catalog is metadata (a few definitions per tenant), so these operators are
narrow projections and filters; the only shuffles are the de-duplication of
repeated catalog rows and the per-tenant ranking window.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience.functions.columns import (
    DUE_STATUSES, SEG, SUPER_ADMIN, is_true, list_is_empty, ts_literal,
)


def active_tenants(tenants: DataFrame, ids: Iterable[int] | None = None) -> DataFrame:
    """Tenants a full run covers: ``is_active`` true, optionally within ``ids``."""
    df = tenants.where(is_true("is_active"))
    if ids is not None:
        df = df.where(F.col("nonprofit_id").isin([int(i) for i in ids]))
    return df.select(F.col("nonprofit_id").cast("bigint")).distinct()


def tenant_frame(spark, ids: Iterable[int]) -> DataFrame:
    """A one-column frame of explicit tenant ids (run even if inactive)."""
    rows = [(int(i),) for i in dict.fromkeys(ids)]
    return spark.createDataFrame(rows, "nonprofit_id bigint")


def catalog_segments(segments: DataFrame) -> DataFrame:
    """One catalog row per segment ``(nonprofit_id, segment_id)``.

    Identical repeated rows collapse. Should two differing rows share a key,
    the most recently updated one is kept so the choice is deterministic.
    """
    w = Window.partitionBy(*SEG).orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("status_at").desc_nulls_last(),
        F.col("status").asc_nulls_last(), F.col("filter_generated_sql").asc_nulls_last(),
        F.col("list").asc_nulls_last())
    return (segments.dropDuplicates()
            .withColumn("_pick", F.row_number().over(w))
            .where("_pick = 1").drop("_pick"))


def _due_predicate() -> F.Column:
    has_filter = F.col("filter_generated_sql").isNotNull()
    return (~is_true("deleted")
            & (F.col("segment_added_by").isNull() | (F.col("segment_added_by") != SUPER_ADMIN))
            & (has_filter | list_is_empty("list"))
            & F.coalesce(F.col("status").isin(*DUE_STATUSES), F.lit(False)))


def _in_tenants(catalog: DataFrame, run_tenants: DataFrame) -> DataFrame:
    return catalog.join(run_tenants.select("nonprofit_id").distinct(), "nonprofit_id", "left_semi")


def segment_modes(segments: DataFrame, run_tenants: DataFrame) -> DataFrame:
    """Every catalog segment of the run's tenants as ``purge``, ``refresh`` or ``skip``."""
    cat = _in_tenants(catalog_segments(segments), run_tenants)
    empty = list_is_empty("list")
    return cat.select(
        "nonprofit_id", "segment_id",
        F.when(~_due_predicate(), "skip").when(empty, "purge").otherwise("refresh").alias("mode"),
        F.col("filter_generated_sql").isNotNull().alias("has_filter"),
        empty.alias("list_empty"))


def due_segments(segments: DataFrame, run_tenants: DataFrame) -> DataFrame:
    """Due definitions with their mode, fetched status and processing order.

    ``rank`` numbers a tenant's due segments from 1, most recently updated
    first (NULLs last), ties broken by ascending ``segment_id``.
    """
    cat = _in_tenants(catalog_segments(segments), run_tenants).where(_due_predicate())
    order = Window.partitionBy("nonprofit_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("segment_id").asc())
    return cat.select(
        "nonprofit_id", "segment_id",
        F.when(list_is_empty("list"), "purge").otherwise("refresh").alias("mode"),
        "status",
        F.row_number().over(order).cast("bigint").alias("rank"),
        "filter_generated_sql")


def skipped_segments(segments: DataFrame, run_tenants: DataFrame) -> DataFrame:
    """Catalog segments of the run's tenants that are not due, with the first reason."""
    cat = _in_tenants(catalog_segments(segments), run_tenants).where(~_due_predicate())
    reason = (F.when(is_true("deleted"), "deleted")
              .when(F.col("segment_added_by") == SUPER_ADMIN, "super_admin")
              .when(F.col("filter_generated_sql").isNull() & ~list_is_empty("list"),
                    "list_without_filter")
              .otherwise("status"))
    return cat.select("nonprofit_id", "segment_id", reason.alias("reason"), "status")


def stranded_segments(segments: DataFrame, as_of: _dt.datetime, age_hours: int = 24) -> DataFrame:
    """Segments left in ``processing`` by a crashed run and older than ``age_hours``.

    Every tenant is included, active or not, because no run will pick these up.
    """
    as_of_col = ts_literal(as_of)
    cutoff = as_of_col - F.make_interval(hours=F.lit(int(age_hours)))
    cat = catalog_segments(segments)
    age = F.floor((F.unix_micros(as_of_col) - F.unix_micros("status_at")) / F.lit(3_600_000_000))
    return (cat.where((F.col("status") == "processing") & ~is_true("deleted")
                      & (F.col("status_at").isNull() | (F.col("status_at") < cutoff)))
            .select("nonprofit_id", "segment_id", "status_at", age.cast("bigint").alias("age_hours")))


def stranded_in_catalog(segments: DataFrame, age_hours: int = 24) -> DataFrame:
    """Segments in ``processing`` for over ``age_hours`` before the catalog's latest status change.

    Repeated catalog rows are judged one by one, and the latest stranded one counts.
    """
    latest = segments.agg(F.max("status_at")).scalar()
    age = F.unix_micros(latest) - F.unix_micros("status_at")
    hour = 3_600_000_000
    return (segments.where((F.col("status") == "processing") & ~is_true("deleted"))
            .select(*SEG, "status_at", age.alias("_age"))
            .where(F.col("status_at").isNull() | (F.col("_age") > age_hours * hour))
            .groupBy(*SEG)
            .agg(F.max("status_at").alias("status_at"),
                 F.floor(F.min("_age") / hour).cast("bigint").alias("age_hours")))


def stranded_due(segments: DataFrame, run_tenants: DataFrame, membership_read: DataFrame,
                 age_hours: int = 24) -> DataFrame:
    """Stranded segments that would be due if a crashed run had not left them in ``processing``.

    Their status before the crash is lost. One without any stored member counts
    as ``pending``, so that its first load starts no journeys, any other as ``updated``.
    """
    stranded = stranded_in_catalog(segments, age_hours).select(*SEG)
    loaded = (membership_read.join(stranded, list(SEG), "left_semi").select(*SEG).distinct()
              .withColumn("_loaded", F.lit(True)))
    status = F.when(F.col("_loaded"), "updated").otherwise("pending")
    rows = catalog_segments(segments).join(stranded, list(SEG), "left_semi").join(loaded, list(SEG), "left")
    return due_segments(rows.withColumn("status", status).select(*segments.columns), run_tenants)


_MEMBERSHIP_REF = r"(?i)\bmembership(_read)?\b"
# The comparisons that name segments: one id on either side, or a list of them.
_SEGMENT_REFS = (r"(?i)segment_id\s*=\s*'?([0-9]+)", r"(?i)([0-9]+)'?\s*=\s*(?:\w+\.)?segment_id\b",
                 r"(?i)segment_id\s+in\s*\(([0-9',\s]*)\)")


def dependent_segments(segments: DataFrame) -> DataFrame:
    """Segments whose filter reads membership, and the segments each one reads.

    A filter reads membership when it names ``membership_read`` (or
    ``membership``); the segments it depends on are those its text compares
    ``segment_id`` with. A dependency is ``resolved`` when that segment exists
    under the same tenant. Running sources before dependents gives dependents
    fresh input (see :mod:`audience.plans.chained`).
    """
    cat = catalog_segments(segments).where(F.col("filter_generated_sql").rlike(_MEMBERSHIP_REF))
    deps = cat.select(
        "nonprofit_id", "segment_id",
        F.explode_outer(F.array_distinct(F.regexp_extract_all(
            F.array_join(F.concat(*[F.regexp_extract_all("filter_generated_sql", F.lit(p), 1)
                                    for p in _SEGMENT_REFS]), " "), F.lit("[0-9]+"), 0))).alias("dep"))
    deps = deps.select("nonprofit_id", "segment_id",
                       F.col("dep").cast("bigint").alias("depends_on_segment_id"))
    known = catalog_segments(segments).select(
        "nonprofit_id", F.col("segment_id").alias("depends_on_segment_id"),
        F.lit(True).alias("resolved"))
    return (deps.join(known, ["nonprofit_id", "depends_on_segment_id"], "left")
            .select("nonprofit_id", "segment_id", "depends_on_segment_id",
                    F.coalesce("resolved", F.lit(False)).alias("resolved")))


# -- reference SQL (DuckDB) ---------------------------------------------------------
# Plain SQL over the same tables stating what the catalog jobs return, used by
# the tests as an independent statement of the rules above.

_CATALOG_SQL = r"""
WITH catalog AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nonprofit_id, segment_id
      ORDER BY updated_at DESC NULLS LAST, status_at DESC NULLS LAST, status ASC NULLS LAST,
               filter_generated_sql ASC NULLS LAST, list ASC NULLS LAST) AS pick
    FROM (SELECT DISTINCT * FROM segments) d) x
  WHERE pick = 1),
run_tenants AS (SELECT DISTINCT nonprofit_id FROM tenants WHERE is_active),
flags AS (
  SELECT c.*,
    (list IS NULL OR regexp_matches(list, '^\s*\[\s*\]\s*$')) AS list_empty,
    (COALESCE(deleted, false) = false
     AND (segment_added_by IS NULL OR segment_added_by <> 'superAdmin')
     AND (filter_generated_sql IS NOT NULL OR list IS NULL
          OR regexp_matches(list, '^\s*\[\s*\]\s*$'))
     AND COALESCE(status IN ('pending', 'pending_error', 'updated', 'error'), false)) AS due
  FROM catalog c
  WHERE nonprofit_id IN (SELECT nonprofit_id FROM run_tenants))
"""

STRANDED_IN_CATALOG_SQL = """
SELECT nonprofit_id, segment_id, CAST(max(status_at) AS TIMESTAMP) AS status_at,
       CAST(floor(min(epoch_us(latest) - epoch_us(status_at)) / 3600000000) AS BIGINT) AS age_hours
FROM segments, (SELECT max(status_at) AS latest FROM segments)
WHERE status = 'processing' AND COALESCE(deleted, false) = false
  AND (status_at IS NULL OR epoch_us(latest) - epoch_us(status_at) > 86400000000)
GROUP BY 1, 2
"""

ACTIVE_TENANTS_SQL = "SELECT DISTINCT nonprofit_id FROM tenants WHERE is_active"

DUE_SEGMENTS_SQL = _CATALOG_SQL + """
SELECT nonprofit_id, segment_id,
       CASE WHEN list_empty THEN 'purge' ELSE 'refresh' END AS mode, status,
       row_number() OVER (PARTITION BY nonprofit_id
                          ORDER BY updated_at DESC NULLS LAST, segment_id) AS rank,
       filter_generated_sql
FROM flags WHERE due
"""

SEGMENT_MODES_SQL = _CATALOG_SQL + """
SELECT nonprofit_id, segment_id,
       CASE WHEN NOT due THEN 'skip' WHEN list_empty THEN 'purge' ELSE 'refresh' END AS mode,
       filter_generated_sql IS NOT NULL AS has_filter, list_empty
FROM flags
"""

SKIPPED_SEGMENTS_SQL = _CATALOG_SQL + """
SELECT nonprofit_id, segment_id,
       CASE WHEN COALESCE(deleted, false) THEN 'deleted'
            WHEN segment_added_by = 'superAdmin' THEN 'super_admin'
            WHEN filter_generated_sql IS NULL AND NOT list_empty THEN 'list_without_filter'
            ELSE 'status' END AS reason,
       status
FROM flags WHERE NOT due
"""

LIVE_PRIOR_MEMBERSHIP_SQL = _CATALOG_SQL + """
SELECT m.nonprofit_id, m.segment_id, m.supporter_id, count(*) AS live_rows
FROM membership_read m
JOIN (SELECT nonprofit_id, segment_id FROM flags WHERE due) d
  ON d.nonprofit_id = m.nonprofit_id AND d.segment_id = m.segment_id
WHERE COALESCE(m.deleted, false) = false
GROUP BY 1, 2, 3
"""

PURGED_MEMBERS_SQL = _CATALOG_SQL + """
SELECT DISTINCT m.nonprofit_id, m.segment_id, m.supporter_id
FROM membership_read m
JOIN (SELECT nonprofit_id, segment_id FROM flags WHERE due AND list_empty) d
  ON d.nonprofit_id = m.nonprofit_id AND d.segment_id = m.segment_id
"""
