"""Catalog and tenant-control updates, expressed as functions of the old table.

Parquet tables take no ``UPDATE``, so each update is a left join of the table
with the (small) set of rows to change and a ``CASE`` per column; every input
row yields exactly one output row, repeated rows included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.functions.columns import SEG, ts_literal
from audience.plans.store import sized

SEGMENT_COLUMNS = ("nonprofit_id", "segment_id", "segment_name", "filter_generated_sql", "list",
                   "status", "deleted", "segment_added_by", "updated_at", "status_at",
                   "error_details")


def status_claimed(segments: DataFrame, due: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Due segments marked ``processing`` at run start, old error text cleared."""
    hit = sized(due.select(*SEG).distinct().withColumn("_hit", F.lit(True)), "due")
    j = segments.join(hit, list(SEG), "left")
    on = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[
        F.when(on, F.lit("processing")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(on, ts_literal(run_ts)).otherwise(F.col("status_at")).alias("status_at")
        if c == "status_at"
        else F.when(on, F.lit(None).cast("string")).otherwise(F.col("error_details")).alias(c)
        if c == "error_details"
        else F.col(c) for c in SEGMENT_COLUMNS])


def status_after(segments: DataFrame, outcomes: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The catalog after a run: ``updated`` for successes, an error state for failures."""
    o = sized(outcomes.select(*SEG, F.col("new_status").alias("_new"),
                              F.col("error_details").alias("_err"), F.lit(True).alias("_hit")),
              "outcomes")
    j = segments.join(o, list(SEG), "left")
    on = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in SEGMENT_COLUMNS:
        if c == "status":
            out.append(F.when(on, F.col("_new")).otherwise(F.col("status")).alias(c))
        elif c == "status_at":
            out.append(F.when(on, ts_literal(run_ts)).otherwise(F.col("status_at")).alias(c))
        elif c == "error_details":
            out.append(F.when(on, F.col("_err")).otherwise(F.col("error_details")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def tenant_control_after(tenant_control: DataFrame, finished: DataFrame,
                         run_ts: _dt.datetime) -> DataFrame:
    """Close the run of every finished tenant: ``stopped`` and the run time; no rows added."""
    done = finished.select("nonprofit_id").distinct().withColumn("_done", F.lit(True))
    j = tenant_control.join(done, "nonprofit_id", "left")
    on = F.coalesce(F.col("_done"), F.lit(False))
    return j.select("nonprofit_id",
                    F.when(on, F.lit("stopped")).otherwise(F.col("status")).alias("status"),
                    F.when(on, ts_literal(run_ts)).otherwise(F.col("last_running_at"))
                    .alias("last_running_at"))


def segment_status_counts(catalog_after: DataFrame) -> DataFrame:
    """Segments per tenant and stored status (case kept, NULL its own group)."""
    return (catalog_after.select("nonprofit_id", "segment_id", "status").distinct()
            .groupBy("nonprofit_id", "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("segments")))
