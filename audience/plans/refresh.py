"""One refresh of every due segment of a set of tenants.

:class:`SegmentRefresh` collects the due definitions (catalog metadata only),
evaluates each refresh filter exactly once, and materialises the membership
diff once; all reports, membership copies, statuses and feeds are projections
of that one diff. Filters read the tables as given before the run, so every
segment sees the same snapshot whatever order it is processed in.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import FIRST_LOAD_STATUSES, SEG
from audience.operators import catalog, dependencies, diff as diffs, membership
from audience.operators.filters import DEFAULT_GROUP_SIZE, Definition, Evaluation, evaluate
from audience.plans.store import scratch_path
from audience.sources.tables import Tables

DUE_SCHEMA = T.StructType([
    T.StructField("nonprofit_id", T.LongType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("filter_generated_sql", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("nonprofit_id", T.LongType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("error_details", T.StringType()),
])

DIFF_SCHEMA = T.StructType([
    T.StructField("nonprofit_id", T.LongType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("supporter_id", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("journey", T.BooleanType()),
    T.StructField("mode", T.StringType()),
    T.StructField("rejoined", T.BooleanType()),
])


def failed_status(fetched: str | None) -> str:
    """Status after a failure: a first load fails to ``pending_error``, all else to ``error``."""
    return "pending_error" if fetched == "pending" else "error"


class SegmentRefresh:
    """Evaluate and diff every due segment of the run's tenants, or those given as ``due``, once."""

    def __init__(self, spark: SparkSession, tables: Tables, tenant_ids=None,
                 group_size: int = DEFAULT_GROUP_SIZE, due: DataFrame | None = None):
        self.spark = spark
        self.tables = tables
        self.group_size = group_size
        if tenant_ids is None:
            self.run_tenants = catalog.active_tenants(tables["tenants"])
        else:
            self.run_tenants = catalog.tenant_frame(spark, tenant_ids)
        # Due definitions are catalog metadata, bounded by the number of segments.
        self.due_rows = (catalog.due_segments(tables["segments"], self.run_tenants) if due is None else due).collect()

    @cached_property
    def due(self) -> DataFrame:
        return self.spark.createDataFrame([tuple(r) for r in self.due_rows], DUE_SCHEMA)

    def keep_only(self, keys: set[tuple[int, int]]) -> None:
        """Leave all other due segments to a later run."""
        self.due_rows = [r for r in self.due_rows if (r["nonprofit_id"], r["segment_id"]) in keys]

    # -- evaluation -------------------------------------------------------
    @cached_property
    def refresh_definitions(self) -> list[Definition]:
        return [Definition(r["nonprofit_id"], r["segment_id"], r["filter_generated_sql"])
                for r in self.due_rows if r["mode"] == "refresh"]

    @cached_property
    def evaluation(self) -> Evaluation:
        return evaluate(self.spark, self.tables, self.refresh_definitions, self.group_size)

    @cached_property
    def outcome_rows(self) -> list[tuple]:
        failures = self.evaluation.failures
        rows = []
        for r in self.due_rows:
            key = (r["nonprofit_id"], r["segment_id"])
            f = failures.get(key) if r["mode"] == "refresh" else None
            if f is None:
                rows.append((*key, r["mode"], r["status"], True, "updated", None))
            else:
                rows.append((*key, r["mode"], r["status"], False, failed_status(r["status"]),
                             f"{f.problem}: {f.message}"))
        return rows

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.spark.createDataFrame(self.outcome_rows, OUTCOME_SCHEMA)

    def succeeded_keys(self) -> list[tuple[int, int]]:
        return [(r[0], r[1]) for r in self.outcome_rows if r[4]]

    def failed_tenants(self) -> set[int]:
        return {r[0] for r in self.outcome_rows if not r[4]}

    # -- diff -------------------------------------------------------------
    @cached_property
    def diff(self) -> DataFrame:
        """The materialised diff (written once, read by every projection)."""
        ok_refresh = [(r[0], r[1], r[3] not in FIRST_LOAD_STATUSES)
                      for r in self.outcome_rows if r[2] == "refresh" and r[4]]
        purges = [(r[0], r[1]) for r in self.outcome_rows if r[2] == "purge"]
        refresh_segs = self.spark.createDataFrame(
            ok_refresh, "nonprofit_id bigint, segment_id bigint, fires boolean")
        purge_segs = self.spark.createDataFrame(purges, "nonprofit_id bigint, segment_id bigint")
        df = diffs.membership_diff(self.evaluation.matches(), self.tables["membership_read"],
                                   refresh_segs, purge_segs)
        path = scratch_path(self.spark, "diff")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(DIFF_SCHEMA).parquet(path)

    @cached_property
    def summary(self) -> DataFrame:
        return diffs.change_summary(self.outcomes, self.diff)

    def segment_names(self) -> DataFrame:
        return (catalog.catalog_segments(self.tables["segments"])
                .select(*SEG, F.regexp_replace("segment_name", r"^\s+|\s+$", "").alias("segment_name")))


class OrderedRefresh(SegmentRefresh):
    """A refresh in which filters see the segments they read as this run leaves them.

    Segments run in layers, each after all that it reads. Those that read each
    other in a circle see one another as before the run.
    """

    def __init__(self, spark: SparkSession, tables: Tables, run_ts: _dt.datetime, created_by: str, tenant_ids=None):
        super().__init__(spark, tables, tenant_ids)
        self.run_ts, self.created_by = run_ts, created_by

    @cached_property
    def order(self) -> dict[tuple[int, int], tuple[int, bool]]:
        """Each due segment's layer, and whether it is in a circle."""
        keys = [(r["nonprofit_id"], r["segment_id"]) for r in self.due_rows]
        reads = dependencies.segments_read(self.spark, self.tables, self.refresh_definitions, keys)
        return dependencies.running_order(keys, reads)

    @cached_property
    def evaluation(self) -> Evaluation:
        done: list[Evaluation] = []
        purged = [(r["nonprofit_id"], r["segment_id"]) for r in self.due_rows if r["mode"] == "purge"]
        current = self.tables["membership_read"]
        for layer in sorted({place for place, _ in self.order.values()}):
            own = [d for d in self.refresh_definitions if self.order[d.key][0] == layer]
            found = evaluate(self.spark, self.tables.with_frames(membership_read=current), own, self.group_size)
            done.append(found)
            fresh = membership.member_rows(found.matches(), self.run_ts, self.created_by)
            replaced = found.ok_keys() + (purged if layer == 1 else [])
            keys = self.spark.createDataFrame(replaced, "nonprofit_id bigint, segment_id bigint")
            current = membership.replace_segments(current, keys, fresh)
        if not done:
            return evaluate(self.spark, self.tables, [], self.group_size)
        return Evaluation(self.spark, reduce(DataFrame.unionByName, [e.profile for e in done]),
                          {k: f for e in done for k, f in e.failures.items()}, [d for e in done for d in e.evaluated])
