"""What the jobs return for one small catalog with every kind of filter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audience import jobs
from audience.operators.delivery import dry_run_sender

from builders import ids_sql, make_tables, member_row, segment_row, supporter_row

SEGMENTS = [
    segment_row(1, 10, ids_sql(1, 2, 3)),
    segment_row(1, 11, "SELECT 6 AS supporter_id UNION ALL SELECT 6 UNION ALL SELECT 8", status="pending"),
    segment_row(1, 12, ids_sql(5), lst="[]"),
    segment_row(1, 13, "SELECT 1 AS supporter_id UNION ALL SELECT NULL"),
    segment_row(1, 14, "SELECT 'x' AS supporter_id UNION ALL SELECT '2'"),
    segment_row(1, 15, "SELEC 1"),
    segment_row(1, 16, "SELECT nothing FROM supporters"),
    segment_row(1, 17, "SELECT email FROM supporters"),
    segment_row(1, 18, ids_sql(1), status="processing"),
    segment_row(1, 19, "SELECT supporter_id FROM membership_read WHERE segment_id = 10"),
]
MEMBERS = [member_row(1, 10, 1), member_row(1, 10, 4), member_row(1, 10, 2, True), member_row(1, 12, 5)]
SUPPORTERS = [supporter_row(i, 1) for i in range(1, 6)] + [supporter_row(8, 2)]

# Rows of each job, without the tenant, which is always 1.
EXPECTED = {
    "segment_matches": [(10, 1), (10, 2), (10, 3), (11, 6), (11, 8), (19, 1), (19, 2), (19, 4)],
    # NULL ids, ids that are no numbers
    "invalid_ids": [(13, 1, 0), (14, 0, 1)],
    # rows, distinct ids, repeated ids
    "filter_duplicates": [(11, 3, 2, 1)],
    "filter_check": [(10, None), (11, None), (13, None), (14, None), (15, "parse"), (16, "analysis"),
                     (17, "no_supporter_id"), (19, None)],
    # runs, rows, distinct ids, NULL ids, ids of other tenants
    "filter_preview": [(10, True, 3, 3, 0, 0), (11, True, 3, 2, 0, 1), (12, True, 1, 1, 0, 0),
                       (13, True, 2, 1, 1, 0), (14, True, 2, 2, 0, 0), (15, False, *[None] * 4),
                       (16, False, *[None] * 4), (17, False, *[None] * 4), (18, True, 1, 1, 0, 0),
                       (19, True, 3, 3, 0, 0)],
    # ids of other tenants, unknown ids, all ids
    "unscoped_filters": [(11, 1, 1, 2)],
    "journey_suppression": [(11, "pending", 2, 2)],
    "soft_deleted_rejoins": [(10, 2, True)],
    "segment_status_counts": [("error", 5), ("processing", 1), ("updated", 4)],
    "added_groups": [(10, [2, 3]), (11, [6, 8]), (19, [1, 2, 4])],
    "journey_groups": [(10, [2, 3]), (19, [1, 2, 4])],
    "removed_groups": [(10, [4]), (12, [5])],
    # segments, batches, ids, largest batch
    "feed_batch_plan": [("insert-segment", 3, 3, 7, 3), ("journey", 2, 2, 5, 3), ("remove-segment", 2, 2, 2, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, table in make_tables(spark, SEGMENTS, MEMBERS, SUPPORTERS).items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    rows = getattr(jobs, name)(spark, folder).collect()
    assert {r.nonprofit_id for r in rows} == {1}
    assert sorted((tuple(r)[1:] for r in rows), key=repr) == sorted(EXPECTED[name], key=repr)


def test_staged_changes(spark, folder):
    rows = jobs.staged_changes(spark, folder).drop("run_id", "nonprofit_id").collect()
    members = {10: [(1, False, False), (2, True, True), (3, True, True)], 11: [(6, True, False), (8, True, False)],
               19: [(i, True, True) for i in (1, 2, 4)]}
    wanted = [("candidate", segment, *row) for segment, found in members.items() for row in found]
    wanted += [("removal", 10, 4, None, None), ("removal", 12, 5, None, None)]
    assert sorted(map(tuple, rows), key=repr) == sorted(wanted, key=repr)


def test_claimed_segments(spark, folder):
    rows = jobs.status_claimed(spark, folder, dt.datetime(2026, 12, 1))
    got = {tuple(r) for r in rows.select("segment_id", "status", F.col("status_at").cast("string")).collect()}
    assert got == {(i, "processing", None if i == 18 else "2026-12-01 00:00:00") for i in range(10, 20)}


def test_dependencies(spark, folder):
    rows = jobs.dependent_segments(spark, folder).collect()
    assert [(r.segment_id, r.depends_on_segment_id) for r in rows] == [(19, 10)]


def test_shared_definitions(spark, folder):
    named = {"all": "SELECT supporter_id FROM supporters WHERE nonprofit_id = :nonprofit_id",
             "first": "SELECT 1 AS supporter_id", "wrong": "SELECT 'x' AS supporter_id"}
    rows = jobs.shared_definitions(spark, folder, named).collect()
    assert sorted(map(tuple, rows)) == [*[("all", 1, i) for i in range(1, 6)], ("all", 2, 8),
                                        ("first", 1, 1), ("first", 2, 1)]


def test_cache_reload_sends_every_live_member(spark, folder, tmp_path):
    rows = jobs.cache_reload(spark, folder, dry_run_sender, batch_size=1, output_root=str(tmp_path)).collect()
    assert sorted((r.segment_id, r.batch_idx, r.payload) for r in rows) == [
        (10, 1, '{"segmentId":"10","supporterIds":["1"]}'), (10, 2, '{"segmentId":"10","supporterIds":["4"]}'),
        (12, 1, '{"segmentId":"12","supporterIds":["5"]}')]


def test_runs_follow_each_other_as_data_arrives(spark, folder, tmp_path):
    # All supporters were created on 1 January 2026.
    times = [dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)]
    rows = jobs.successive_runs(spark, folder, dry_run_sender, times, output_root=str(tmp_path)).collect()
    got = {(r.run, r.segment_id): (r.status, r.outcome, r.added, r.retained, r.removed) for r in rows}
    assert got[1, 10] == ("updated", "ok", 0, 0, 2) and got[2, 10] == ("updated", "ok", 3, 0, 0)
    assert got[1, 11] == ("pending", "ok", 2, 0, 0) and got[2, 11] == ("updated", "ok", 0, 2, 0)
    assert got[2, 15][:2] == ("error", "failed")
