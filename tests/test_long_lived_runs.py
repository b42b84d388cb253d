"""Runs that recover, guard or remember membership."""

import datetime as dt
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor


from audience import jobs
from audience.operators import membership
from audience.operators.delivery import dry_run_sender
from audience.plans import claims, layers

from builders import T0, ids_sql, make_tables, member_row, save_tables, segment_row, supporter_row

OLD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def stretches(member_at, times):
    """Every unbroken stretch of membership, from the member lists of all runs."""
    out = []
    for member in set().union(*member_at):
        inside = [member in members for members in member_at] + [False]
        start = None
        for run, here in enumerate(inside):
            if here and start is None:
                start = run
            if not here and start is not None:
                out.append((*member, times[start], times[run] if run < len(times) else None, run - start))
                start = None
    return sorted(out, key=str)


def test_history_equals_the_lists_of_all_runs(spark):
    rng = random.Random(4)
    times = [dt.datetime(2025, 1 + m, 1) for m in range(6)]
    member_at = [{(1, s, i) for s in (1, 2) for i in range(12) if rng.random() < 0.5} for _ in times]
    events, before = [], set()
    for run, members in enumerate(member_at, start=1):
        events += [(*m, m in members, run) for m in members ^ before]
        before = members
    rows = spark.createDataFrame(events, "nonprofit_id long, segment_id long, supporter_id long, joined boolean, run int")
    got = membership.membership_history(rows.repartition(5), times).collect()
    assert sorted(map(tuple, got), key=str) == stretches(member_at, times)


def test_history_of_runs_as_data_arrives(spark, tmp_path):
    people = [(*supporter_row(i, 1)[:9], dt.datetime(2026, i, 15), *supporter_row(i, 1)[10:]) for i in (1, 2, 3)]
    segments = [segment_row(1, 1, "SELECT supporter_id FROM supporters"),
                segment_row(1, 2, "SELECT max(supporter_id) AS supporter_id FROM supporters HAVING count(*) > 0")]
    folder = save_tables(make_tables(spark, segments, [member_row(1, 1, 99)], people), tmp_path / "tables")
    times = [dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)]
    rows = jobs.membership_history(spark, folder, dry_run_sender, times).collect()
    a, b, c = times
    assert sorted((tuple(r)[1:] for r in rows), key=str) == [
        (1, 1, a, None, 3), (1, 2, b, None, 2), (1, 3, c, None, 1), (2, 1, a, b, 1), (2, 2, b, c, 1), (2, 3, c, None, 1)]


def test_competing_runs_share_segments_and_crashed_claims_expire(spark, tmp_path):
    keys, root = [(1, i) for i in range(30)], str(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        won = list(pool.map(lambda owner: claims.take(spark, root, keys, owner), "abcd"))
    assert set().union(*won) == set(keys) and sum(map(len, won)) == len(keys)
    now = dt.datetime.now().timestamp()
    assert claims.take(spark, root, won[0], "a") == won[0]  # a resumed run keeps its claims
    assert not claims.take(spark, root, keys, "late", hours=24, now=now + 23 * 3600)
    assert claims.take(spark, root, keys[:5], "late", hours=24, now=now + 25 * 3600) == set(keys[:5])
    claims.release(spark, root, keys[:5])
    assert claims.take(spark, root, keys[:5], "next") == set(keys[:5])


def test_recovery_finishes_only_stranded_segments(spark, tmp_path):
    def segment(tenant, number, status, at, sql=ids_sql(1, 2)):
        return (*segment_row(tenant, number, sql, status=status)[:9], at, None)

    segments = [segment(1, 1, "processing", OLD), segment(1, 2, "processing", None), segment(1, 3, "processing", T0 + dt.timedelta(days=30)),
                segment(1, 4, "updated", T0), segment(3, 5, "processing", OLD), segment(1, 6, "processing", OLD, "SELECT 1 AS x")]
    given = make_tables(spark, segments, [member_row(1, 1, 2, True), member_row(1, 4, 9)], [supporter_row(i, 1) for i in (1, 2)],
                        tenants=[(1, "one", True, T0), (3, "three", False, T0)])
    folder = save_tables(given, tmp_path / "tables")
    root = str(tmp_path / "runs")
    held = claims.take(spark, f"{root}/claims", [(1, 6)], "another run")
    rows = jobs.stranded_recovery(spark, folder, dry_run_sender, run_id="one", output_root=root).collect()
    assert held and sorted(map(tuple, rows)) == [(1, 1, "updated", "updated", "refresh", "ok", 2, 0, 0, 2),
                                                 (1, 2, "pending", "updated", "refresh", "ok", 2, 0, 0, 0)]
    claims.release(spark, f"{root}/claims", held)
    rows = jobs.stranded_recovery(spark, folder, dry_run_sender, run_id="two", output_root=root).collect()
    assert {(r.segment_id, r.outcome) for r in rows} == {(1, "ok"), (2, "ok"), (6, "failed")}
    after = jobs.tables_after(jobs.Tables(spark, folder), f"{root}/two")
    assert {r.segment_id: r.status for r in after["segments"].collect()} == {
        1: "updated", 2: "updated", 3: "processing", 4: "updated", 5: "processing", 6: "pending_error"}


def test_segments_that_would_lose_most_members_are_held(spark, tmp_path):
    segments = [segment_row(1, i, ids_sql(*range(i, 5))) for i in (1, 3, 4)] + [segment_row(1, 9, None, lst="[]")]
    members = [member_row(1, s, i) for s in (1, 3, 4, 9) for i in range(1, 5)]
    folder = save_tables(make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 5)]), tmp_path / "tables")
    root = str(tmp_path / "runs")
    rows = jobs.guarded_sync(spark, folder, dry_run_sender, run_id="guarded", output_root=root).collect()
    assert {r.segment_id: (r.outcome, r.loss, r.removed) for r in rows} == {
        1: ("ok", 0.0, 0), 3: ("ok", 0.5, 2), 4: ("held", 0.75, 3), 9: ("ok", None, 4)}
    after = jobs.tables_after(jobs.Tables(spark, folder), f"{root}/guarded")
    assert after["membership"].where("segment_id = 4").count() == 4 and after["membership"].where("segment_id = 3").count() == 2
    held = after["segments"].where("segment_id = 4").first()
    assert held.status == "error" and "75.0%" in held.error_details
    rows = jobs.guarded_sync(spark, folder, dry_run_sender, approved=[(1, 4)], run_id="approved", output_root=root).collect()
    assert {r.outcome for r in rows} == {"ok"}


def test_one_tenants_run_replaces_only_its_snapshots(spark, tmp_path):
    segments = [segment_row(t, t, f"SELECT supporter_id FROM supporters WHERE nonprofit_id = {t}") for t in (1, 2)]
    members = [member_row(2, 2, 7), member_row(2, 2, 7), member_row(2, 2, 8, True), member_row(1, 1, 5)]
    given = make_tables(spark, segments, members, [supporter_row(i, 1) for i in (1, 2)], write_copy=members[:1])
    folder = save_tables(given, tmp_path / "tables")
    rows = jobs.tenant_snapshots(spark, folder, 1, dry_run_sender, run_id="run", output_root=str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("read", 1, True, 2, 2), ("read", 2, False, 3, 1), ("write", 1, True, 2, 2), ("write", 2, False, 1, 1)]
    parts = layers.read_parts(spark, f"{tmp_path}/run")
    assert [p.nonprofit_id for p in parts] == [None, 1]
    written = spark.read.parquet(f"{tmp_path}/run/membership/attempt-*")
    assert {r.nonprofit_id for r in written.select("nonprofit_id").distinct().collect()} == {1}


def test_segments_run_after_those_they_read(spark, tmp_path):
    live = "SELECT supporter_id FROM membership_read m WHERE {} AND coalesce(deleted, false) = false"
    segments = [
        segment_row(1, 1, live.format("nonprofit_id = 1 AND 2 = m.segment_id")),
        segment_row(1, 2, live.format("nonprofit_id = 1 AND segment_id IN (3, 77)")),
        segment_row(1, 3, ids_sql(1, 2, 3)),
        segment_row(1, 4, live.format("segment_id = 5") + " UNION " + ids_sql(1)),
        segment_row(1, 5, live.format("segment_id + 0 = 4 AND nonprofit_id < 2")),
        segment_row(1, 6, "SELECT supporter_id FROM supporters WHERE supporter_id IN (" + live.format("segment_id BETWEEN 5 AND 5") + ")"),
        segment_row(1, 7, live.format("no_such_column = 1")),
        segment_row(2, 3, live.format("nonprofit_id = 2 AND segment_id = 8")),
        segment_row(2, 8, None, lst="[]"),
    ]
    members = [member_row(1, 3, 9), member_row(1, 2, 9), member_row(1, 5, 2), member_row(2, 8, 4)]
    folder = save_tables(make_tables(spark, segments, members, [supporter_row(i, 1) for i in range(1, 5)]), tmp_path / "tables")
    rows = jobs.ordered_sync(spark, folder, dry_run_sender, run_id="run", output_root=str(tmp_path)).collect()
    assert {(r.nonprofit_id, r.segment_id): (r.layer, r.cyclic) for r in rows} == {
        (1, 1): (3, False), (1, 2): (2, False), (1, 3): (1, False), (1, 4): (1, True), (1, 5): (1, True), (1, 6): (2, False),
        (1, 7): (1, False), (2, 3): (2, False), (2, 8): (1, False)}
    after = jobs.tables_after(jobs.Tables(spark, folder), f"{tmp_path}/run")["membership_read"]
    found: dict = {}
    for r in after.collect():
        found.setdefault((r.nonprofit_id, r.segment_id), set()).add(r.supporter_id)
    assert found == {(1, 1): {1, 2, 3}, (1, 2): {1, 2, 3}, (1, 3): {1, 2, 3}, (1, 4): {1, 2}}
