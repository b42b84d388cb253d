"""A second run over the first run's outputs changes nothing for segments that succeeded."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from audience.operators.delivery import dry_run_sender
from audience.plans.refresh import SegmentRefresh
from audience.plans.sync import RunSettings, SyncRun, tables_after
from audience.sources.tables import SCHEMAS

from builders import ids_sql, make_tables, member_row, segment_row, supporter_row


def test_second_run_has_empty_feeds(spark):
    segments = [segment_row(1, 1, ids_sql(1, 2, 3)), segment_row(1, 2, ids_sql(4), status="pending"),
                segment_row(1, 3, ids_sql(5), lst="[]"), segment_row(1, 4, "SELEC 1")]
    members = [member_row(1, 1, 1), member_row(1, 1, 9), member_row(1, 1, 2, True),
               member_row(1, 3, 5), member_row(1, 4, 7)]
    tables = make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 10)])
    settings = RunSettings(run_ts=dt.datetime(2026, 12, 1), run_id="first", sender=dry_run_sender,
                           output_root=tempfile.mkdtemp(prefix="audience-runs-"))
    run = SyncRun(spark, tables, settings, tenant_ids=[1])
    first = {r["segment_id"]: r for r in run.run().collect()}
    assert first[1]["added"] == 2 and first[1]["removed"] == 1 and first[4]["outcome"] == "failed"

    read_copy = run.read("membership_read", SCHEMAS["membership"])
    assert read_copy.where(F.col("segment_id") == 4).count() == 1       # failed: kept
    assert read_copy.where(F.col("segment_id") == 3).count() == 0       # purged: emptied
    catalog = run.read("segments", SCHEMAS["segments"])
    status = {r["segment_id"]: r["status"] for r in catalog.collect()}
    assert status == {1: "updated", 2: "updated", 3: "updated", 4: "error"}

    again = SegmentRefresh(spark, tables.with_frames(membership_read=read_copy,
                                                     segments=catalog), tenant_ids=[1])
    summary = {r["segment_id"]: r for r in again.summary.collect()}
    for seg in (1, 2):
        assert summary[seg]["added"] == 0 and summary[seg]["removed"] == 0
    assert again.diff.where(F.col("change") != "retained").where(
        F.col("segment_id").isin(1, 2)).count() == 0


def test_keep_repeats_loads_one_row_per_filter_row(spark):
    segments = [segment_row(1, 1, "SELECT 6 AS supporter_id UNION ALL SELECT 6 UNION ALL SELECT 7")]
    tables = make_tables(spark, segments, [], [supporter_row(i, 1) for i in range(1, 10)])
    for keep, expected in ((False, [6, 7]), (True, [6, 6, 7])):
        settings = RunSettings(run_ts=dt.datetime(2026, 12, 1), run_id=f"rep-{keep}",
                               sender=dry_run_sender, keep_repeats=keep,
                               output_root=tempfile.mkdtemp(prefix="audience-runs-"))
        run = SyncRun(spark, tables, settings, tenant_ids=[1])
        summary = run.run().first()
        assert (summary["added"], summary["retained"]) == (2, 0)
        rows = run.read("membership", SCHEMAS["membership"]).collect()
        assert sorted(r["supporter_id"] for r in rows) == expected


def test_preview_query_is_lazy_and_wrapped(spark):
    from audience.operators.filters import preview_query

    tables = make_tables(spark, [], [], [supporter_row(i, 1) for i in range(1, 4)])
    df = preview_query(spark, tables, "SELECT supporter_id FROM supporters -- draft")
    assert sorted(r[0] for r in df.collect()) == [1, 2, 3]
    import pytest
    from pyspark.errors import ParseException
    with pytest.raises(ParseException):
        preview_query(spark, tables, "DROP TABLE supporters")


def test_tenant_run_leaves_other_tenants_untouched(spark):
    from builders import T0

    segments = [segment_row(1, 7, ids_sql(1, 2)), segment_row(2, 7, ids_sql(3)),
                segment_row(3, 9, None, lst='["rule"]')]
    members = [member_row(1, 7, 1), member_row(2, 7, 4), member_row(2, 7, 4, True),
               member_row(3, 9, 8)]
    control = [(1, "running", None), (2, "running", T0), (3, "running", None), (3, None, None)]
    tenants = [(1, "one", False, T0), (2, "two", True, T0), (3, "three", True, T0)]
    tables = make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 9)],
                         tenants=tenants, control=control)
    for tenant, due in ((1, True), (3, False)):
        settings = RunSettings(run_ts=dt.datetime(2026, 12, 1), run_id=f"one-tenant-{tenant}",
                               sender=dry_run_sender,
                               output_root=tempfile.mkdtemp(prefix="audience-runs-"))
        run = SyncRun(spark, tables, settings, tenant_ids=[tenant])
        summary = run.run().collect()
        assert {r["nonprofit_id"] for r in summary} == ({tenant} if due else set())
        current = tables_after(tables, run.folder)
        for table in ("membership", "membership_read", "segments", "tenant_control"):
            out = current[table]
            before = tables[table].where(F.col("nonprofit_id") != tenant)
            after = out.where(F.col("nonprofit_id") != tenant)
            assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
        written = run.read("membership_read", SCHEMAS["membership"])
        assert written.where(F.col("nonprofit_id") != tenant).isEmpty()
        closed = run.read("tenant_control", SCHEMAS["tenant_control"]).where(
            F.col("nonprofit_id") == tenant).collect()
        assert closed and all(r["status"] == "stopped" for r in closed)
        if due:
            # the inactive tenant 1 was run: its segment 7 now holds exactly the new members
            mine = run.read("membership_read", SCHEMAS["membership"]).where(
                "nonprofit_id = 1 AND segment_id = 7").collect()
            assert sorted(r["supporter_id"] for r in mine) == [1, 2]
            assert all(r["created_by"] == "audience-refresh" and r["deleted"] is False
                       for r in mine)


def test_runs_of_single_tenants_follow_each_other(spark):
    segments = [segment_row(1, 7, ids_sql(1, 2)), segment_row(2, 7, ids_sql(3))]
    members = [member_row(1, 7, 9), member_row(2, 7, 4), member_row(3, 7, 5), (None, 7, 6, None, None, None)]
    first = make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 9)])
    root, current, members = tempfile.mkdtemp(prefix="audience-runs-"), first, []
    for number, tenants in enumerate(([1], [2], None)):
        settings = RunSettings(run_ts=dt.datetime(2026, 12, 1), run_id=str(number), sender=dry_run_sender,
                               output_root=root)
        run = SyncRun(spark, current, settings, tenant_ids=tenants)
        run.run()
        current = tables_after(first, run.folder)
        rows = current["membership_read"].collect()
        members.append(sorted((r.nonprofit_id or 0, r.supporter_id) for r in rows))
    assert members[0] == [(0, 6), (1, 1), (1, 2), (2, 4), (3, 5)]
    assert members[1:] == [[(0, 6), (1, 1), (1, 2), (2, 3), (3, 5)]] * 2
