"""Physical plans: no cartesian products, no Python outside delivery, pruned scans."""

import contextlib
import io

import pytest

from audience import jobs
from audience.operators.diff import membership_diff
from audience.operators.filters import Definition, analyse_all, filter_views
from audience.sources.tables import SCHEMAS

from builders import make_tables, supporter_row

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = ["membership_diff", "change_summary", "flagged_candidates", "segment_matches",
        "live_prior_membership", "copy_drift", "segment_overlap", "segment_sizes",
        "supporter_segment_counts", "feed_batch_plan", "segment_giving", "segment_reach",
        "status_after", "duplicate_memberships", "orphan_memberships"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_or_python(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/odd"))
    for op in FORBIDDEN + PYTHON:
        assert op not in text, f"{name} plan contains {op}"


def test_membership_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.supporter_segment_counts(spark, f"{data_dir}/odd"))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("created_by" not in s and "created_at" not in s for s in schema)


def test_filters_read_only_their_tenants_partition(spark, tmp_path):
    path = str(tmp_path / "supporters")
    rows = spark.createDataFrame([supporter_row(i, i % 3) for i in range(9)], SCHEMAS["supporters"])
    rows.write.partitionBy("nonprofit_id").parquet(path)
    tables = make_tables(spark, [], [], []).with_frames(
        supporters=spark.read.schema(SCHEMAS["supporters"]).parquet(path))
    sql = "SELECT supporter_id FROM supporters WHERE nonprofit_id = :nonprofit_id"
    with filter_views(tables) as views:
        (found,), _ = analyse_all(spark, views, [Definition(2, 1, sql)])
    pruned = [line for line in plan_text(found.frame).splitlines() if line.startswith("PartitionFilters")]
    assert len(pruned) == 1 and "= 2)" in pruned[0]


def test_scans_grow_with_templates_not_with_segments(spark, tmp_path):
    path = str(tmp_path / "gifts")
    spark.createDataFrame([], SCHEMAS["gifts"]).write.parquet(path)
    tables = make_tables(spark, [], [], []).with_frames(gifts=spark.read.schema(SCHEMAS["gifts"]).parquet(path))
    plain = "SELECT supporter_id FROM gifts WHERE nonprofit_id = {0} AND amount >= {1}"
    total = "SELECT supporter_id FROM gifts WHERE nonprofit_id = {0} GROUP BY supporter_id HAVING sum(amount) > {1}"
    with filter_views(tables) as views:
        for text in (plain, total):
            found, _ = analyse_all(spark, views, [Definition(i, i, text.format(i, 10 * i)) for i in range(20)])
            assert len(found) == 1 and plan_text(found[0].frame).count("Scan parquet") == 2  # in the tree and in the list


def test_prior_members_are_aggregated_without_sorting(spark):
    tables = make_tables(spark, [], [], [])
    keys = spark.createDataFrame([(1, 1, True)], "nonprofit_id long, segment_id long, fires boolean")
    matches = tables["membership_read"].select("nonprofit_id", "segment_id", "supporter_id")
    found = membership_diff(matches, tables["membership_read"], keys, keys.drop("fires"))
    assert "SortAggregate" not in plan_text(found)
