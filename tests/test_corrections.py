"""Repairing caches and restoring membership (all rows are made up for the tests)."""

import datetime as dt
import json
from collections import Counter

from audience import jobs
from audience.operators.delivery import dry_run_sender
from audience.plans import corrections, store
from audience.plans.sync import OUTBOX_SCHEMA, RunSettings

from builders import ids_sql, make_tables, member_row, save_tables, segment_row, supporter_row


def settings(sender=dry_run_sender):
    return RunSettings(run_ts=dt.datetime(2026, 2, 1), sender=sender, cache_batch=2, cache_backoff=(0,))


def sent(spark, folder):
    return {(feed, m.nonprofit_id, m.segment_id, int(i)) for feed in ("insert", "remove")
            for m in store.read_published(spark, f"{folder}/outbox_{feed}", OUTBOX_SCHEMA).collect()
            for i in json.loads(m.payload)["supporterIds"]}


def test_cache_gets_only_what_it_lacks_or_wrongly_holds(spark, tmp_path):
    people = [supporter_row(i, 1) for i in range(1, 6)]
    segments = [segment_row(1, 1, ids_sql(1, 2, 3)), segment_row(1, 2, ids_sql(1, 2, 3))]
    members = [member_row(1, s, i) for s in (1, 2) for i in (3, 4, 5)]
    folder = save_tables(make_tables(spark, segments, members, people), tmp_path / "tables")

    def sender(message):
        return not (message["run_id"].startswith("run-20260201") and message["segment_id"] == 2), "lost"

    times = [dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)]
    rows = jobs.cache_repair(spark, folder, sender, times, cache_backoff=(0,), output_root=str(tmp_path / "runs"))
    assert sorted(map(tuple, rows.collect())) == [
        (1, 2, 1, "insert"), (1, 2, 2, "insert"), (1, 2, 4, "remove"), (1, 2, 5, "remove")]


def test_a_second_repair_finds_nothing(spark, tmp_path):
    keys = "nonprofit_id long, segment_id long, supporter_id long"
    cached = spark.createDataFrame([(1, 1, i) for i in (1, 2, 3)], keys)
    live = spark.createDataFrame([(1, 1, i) for i in (3, 4, 5, 6)] + [(2, 1, 1)], keys)
    s, first = settings(), str(tmp_path / "first")
    assert corrections.repair_cache(cached, live, first, "r", s).count() == 6
    box = store.read_published(spark, f"{first}/outbox_insert", OUTBOX_SCHEMA).unionByName(
        store.read_published(spark, f"{first}/outbox_remove", OUTBOX_SCHEMA))
    now = corrections.implied_cache(cached, [(box, box.selectExpr("*", "true AS ok"))])
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, live.collect()))
    assert corrections.repair_cache(now, live, str(tmp_path / "second"), "r2", s).isEmpty()


def test_restored_membership_equals_the_earlier_one(spark, tmp_path):
    old = [member_row(1, 1, 1), member_row(1, 1, 1), member_row(1, 1, 2, True), member_row(1, 2, 9, True), member_row(2, 1, 7)]
    new = [member_row(1, 1, 2), member_row(1, 1, 3), member_row(1, 3, 4), member_row(2, 1, 8), member_row(1, 1, 1, None)]
    then, now = make_tables(spark, [], old, []), make_tables(spark, [], new, [], write_copy=new[1:])
    tenant, s = spark.createDataFrame([(1,)], "nonprofit_id long"), settings()
    counts, after = corrections.restore_membership(now, then, tenant, str(tmp_path / "a"), "r", s)
    assert sorted(map(tuple, counts.collect())) == [(1, 1, 0, 2, 1), (1, 2, 0, 0, 0), (1, 3, 0, 1, 0)]
    assert sent(spark, tmp_path / "a") == {("remove", 1, 1, 2), ("remove", 1, 1, 3), ("remove", 1, 3, 4)}
    want = Counter([tuple(r) for r in then["membership"].collect() if r.nonprofit_id == 1]
                   + [tuple(r) for r in now["membership"].collect() if r.nonprofit_id == 2])
    for name in ("membership", "membership_read"):
        assert Counter(map(tuple, after[name].collect())) == want
    counts, again = corrections.restore_membership(after, then, tenant, str(tmp_path / "b"), "r", s)
    assert all(r.reinserted == r.withdrawn == 0 for r in counts.collect()) and not sent(spark, tmp_path / "b")
    assert Counter(map(tuple, again["membership"].collect())) == want
