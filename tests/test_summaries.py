"""Per-tenant summaries, top churn and the supporter change log on hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from audience.operators import catalog, diff as diffs
from audience.plans.refresh import SegmentRefresh

from builders import T0, ids_sql, make_tables, member_row, segment_row, supporter_row


def build(spark):
    segments = [segment_row(1, 10, ids_sql(1, 2, 3), name="  Ten  "),
                segment_row(1, 10, ids_sql(1, 2, 3), name="  Ten  "),
                segment_row(1, 11, ids_sql(4), name="Eleven"),
                segment_row(1, 12, ids_sql(5, 6), name="Twelve"),
                segment_row(1, 13, ids_sql(7), name="Thirteen"),
                segment_row(1, 14, ids_sql(8), status="processing"),
                segment_row(1, 15, "SELEC 1", status="pending")]
    members = [member_row(1, 10, 9), member_row(1, 11, 4), member_row(1, 13, 6)]
    tenants = [(1, "one", True, T0), (2, "two", True, T0), (3, "three", False, T0)]
    return make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 10)],
                       tenants=tenants)


def test_tenant_run_summary_includes_tenants_without_segments(spark):
    t = build(spark)
    r = SegmentRefresh(spark, t)
    skipped = catalog.skipped_segments(t["segments"], r.run_tenants)
    got = {x["nonprofit_id"]: tuple(x)[1:] for x in
           diffs.tenant_run_summary(r.run_tenants, r.summary, skipped).collect()}
    # due, ok, failed, purges, skipped, added, retained, removed, journeys
    assert got[1] == (5, 4, 1, 0, 1, 6, 1, 2, 6)
    assert got[2] == (0,) * 9
    assert 3 not in got


def test_top_changed_segments_orders_by_churn_then_segment(spark):
    r = SegmentRefresh(spark, build(spark))
    rows = [tuple(x) for x in diffs.top_changed_segments(r.summary, k=2).collect()]
    # churn: segment 10 = 3 added + 1 removed, 12 = 2, 13 = 1 + 1; 11 has none
    assert rows == [(1, 1, 10, 4, 3, 1), (1, 2, 12, 2, 2, 0)]
    everything = diffs.top_changed_segments(r.summary, k=10).collect()
    assert [x["segment_id"] for x in everything] == [10, 12, 13]


def test_change_log_has_one_trimmed_name_per_segment(spark):
    r = SegmentRefresh(spark, build(spark))
    at = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    log = diffs.supporter_change_log(r.diff, r.segment_names(), at)
    ten = log.where(F.col("segment_id") == 10).collect()
    assert sorted((x["supporter_id"], x["event"]) for x in ten) == [
        (1, "joined"), (2, "joined"), (3, "joined"), (9, "left")]
    assert {x["segment_name"] for x in ten} == {"Ten"}
    assert log.where(F.col("segment_id") == 11).count() == 0
