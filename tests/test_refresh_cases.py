"""Diff, journey and status rules on a hand-built catalog of edge cases."""

import pytest
from pyspark.sql import functions as F

from audience.operators import diff as diffs
from audience.plans.refresh import SegmentRefresh

from builders import ids_sql, make_tables, member_row, segment_row, supporter_row

SUPPORTERS = [supporter_row(i, 1) for i in range(1, 10)]


def catalog():
    return [
        segment_row(1, 10, ids_sql(2, 3, 4)),
        segment_row(1, 11, ids_sql(1, 2), status="pending"),
        segment_row(1, 12, ids_sql(1, 2), status="pending_error"),
        segment_row(1, 13, ids_sql(1, 2), status="error"),
        segment_row(1, 14, ids_sql(1), lst="[ \n ]"),
        segment_row(1, 15, None, lst=None),
        segment_row(1, 16, None),
        segment_row(1, 17, ids_sql(2), status="processing"),
        segment_row(1, 18, ids_sql(2), deleted=True),
        segment_row(1, 19, ids_sql(2), added_by="superAdmin"),
        segment_row(1, 20, "SELECT supporter_id FROM supporters WHERE 1 = 0"),
        segment_row(1, 21, "SELECT 6 AS supporter_id UNION ALL SELECT 6"),
        segment_row(1, 22, "SELEC supporter_id FROM supporters", status="pending"),
        segment_row(1, 23, "SELECT 1 AS supporter_id UNION ALL SELECT NULL", status="pending_error"),
        segment_row(1, 24, "SELECT CAST('x' AS BIGINT) AS supporter_id FROM supporters"),
        segment_row(1, 25, "SELECT CAST(supporter_id AS STRING) AS SUPPORTER_ID FROM supporters -- note",
                    lst='["rule"]'),
        segment_row(2, 10, ids_sql(9)),
    ]


def members():
    rows = [member_row(1, 10, 1), member_row(1, 10, 2, None), member_row(1, 10, 3, True),
            member_row(1, 10, 5, True),
            member_row(1, 12, 2), member_row(1, 12, 3), member_row(1, 13, 2),
            member_row(1, 14, 1), member_row(1, 14, 2, True), member_row(1, 15, 7),
            member_row(1, 16, 1), member_row(1, 17, 1), member_row(1, 18, 1), member_row(1, 19, 1),
            member_row(1, 20, 1), member_row(1, 20, 2, True), member_row(1, 22, 1),
            member_row(1, 23, 2), member_row(1, 24, 1), member_row(2, 10, 9)]
    return rows


@pytest.fixture(scope="module")
def refresh(spark):
    tables = make_tables(spark, catalog(), members(), SUPPORTERS)
    return SegmentRefresh(spark, tables, tenant_ids=[1])


def changes(refresh, seg, change):
    return sorted(r["supporter_id"] for r in refresh.diff.where(
        (F.col("segment_id") == seg) & (F.col("change") == change)).collect())


def journeys(refresh, seg):
    return sorted(r["supporter_id"] for r in refresh.diff.where(
        (F.col("segment_id") == seg) & F.col("journey")).collect())


def test_due_set_and_modes(refresh):
    due = {r["segment_id"]: r["mode"] for r in refresh.due_rows}
    assert set(due) == {10, 11, 12, 13, 14, 15, 20, 21, 22, 23, 24, 25}
    assert due[14] == "purge" and due[15] == "purge" and due[10] == "refresh"


def test_refresh_soft_deleted_members_rejoin(refresh):
    assert changes(refresh, 10, "added") == [3, 4]
    assert changes(refresh, 10, "retained") == [2]
    assert changes(refresh, 10, "removed") == [1]
    assert journeys(refresh, 10) == [3, 4]


def test_first_load_suppresses_journeys(refresh):
    assert changes(refresh, 11, "added") == [1, 2] and journeys(refresh, 11) == []
    assert changes(refresh, 12, "added") == [1] and changes(refresh, 12, "removed") == [3]
    assert journeys(refresh, 12) == []
    assert journeys(refresh, 13) == [1]


def test_purge_removes_every_prior_row_even_with_a_filter(refresh):
    assert changes(refresh, 14, "removed") == [1, 2]
    assert changes(refresh, 15, "removed") == [7]


def test_empty_result_removes_only_live_members(refresh):
    assert changes(refresh, 20, "removed") == [1]


def test_repeated_ids_count_once_and_text_ids_are_read(refresh):
    assert changes(refresh, 21, "added") == [6]
    assert changes(refresh, 25, "added") == list(range(1, 10))


def test_failures_are_isolated(refresh):
    out = {r["segment_id"]: r for r in refresh.outcomes.collect()}
    assert (out[22]["ok"], out[22]["new_status"]) == (False, "pending_error")
    assert (out[23]["ok"], out[23]["new_status"]) == (False, "error")
    assert (out[24]["ok"], out[24]["new_status"]) == (False, "error")
    assert all(out[s]["ok"] for s in (10, 11, 12, 13, 14, 15, 20, 21, 25))
    assert all(out[s]["error_details"] for s in (22, 23, 24))
    assert refresh.diff.where(F.col("segment_id").isin(22, 23, 24)).count() == 0


def test_other_tenant_untouched(refresh):
    assert refresh.diff.where(F.col("nonprofit_id") == 2).count() == 0


def test_summary_properties(refresh):
    summary = {r["segment_id"]: r for r in refresh.summary.collect()}
    assert summary[10]["added"] == 2 and summary[10]["journeys"] == 2
    assert summary[22]["outcome"] == "failed" and summary[22]["added"] == 0
    d = refresh.diff
    added = d.where(F.col("change") == "added").select("segment_id", "supporter_id")
    removed = d.where(F.col("change") == "removed").select("segment_id", "supporter_id")
    assert added.intersect(removed).count() == 0
    assert d.where(F.col("journey") & (F.col("change") != "added")).count() == 0
    candidates = diffs.flagged_candidates(d)
    assert candidates.where(F.col("is_new_supporter").isNull()).count() == 0
