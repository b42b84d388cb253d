"""Erasing supporters (all rows are made up for the tests)."""

import json
from collections import Counter

from audience.plans import erasure, store
from audience.plans.sync import OUTBOX_SCHEMA
from audience.sources.tables import SCHEMAS

from builders import T0, make_tables, member_row, supporter_row


def row(name, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[name].fields)


def sample(spark):
    people = [row("supporters", supporter_id=i, nonprofit_id=n, deleted=d)
              for i, n, d in ((1, 1, True), (1, 1, False), (2, 1, None), (3, 2, True), (None, 1, True), (4, 2, False))]
    members = [member_row(1, 1, 1), member_row(1, 1, 1), member_row(1, 1, 2), member_row(2, 5, 1, True), member_row(2, 5, 4)]
    gifts = [row("gifts", supporter_id=i, nonprofit_id=1) for i in (1, 1, 2, None, 3)]
    acts = [row("activities", supporter_id=i, nonprofit_id=n, occurred_at=T0) for i, n in ((3, 2), (3, None), (None, 1), (4, 2))]
    return make_tables(spark, [], members, people, write_copy=members[:3]).with_frames(
        gifts=spark.createDataFrame(gifts, SCHEMAS["gifts"]), activities=spark.createDataFrame(acts, SCHEMAS["activities"]))


def plainly(name, rows, ids):
    at = SCHEMAS[name].names.index("supporter_id")
    if name in erasure.REMOVED:
        return Counter(r for r in rows if r[at] not in ids)
    return Counter((*r[:at], None, *r[at + 1:]) if r[at] in ids else r for r in rows)


def test_erased_supporters_leave_every_table(spark, tmp_path):
    tables, sent = sample(spark), str(tmp_path / "first")
    erasure.erase(tables, sent, "r", lambda message: (False, "down"), backoff=(0,))
    counts, after = erasure.erase(tables, sent, "r", lambda message: (True, None), backoff=(0,))
    assert sorted(map(tuple, counts.collect()), key=str) == sorted([
        ("supporters", 1, 2, 0), ("supporters", 2, 1, 0), ("membership", 1, 2, 0), ("membership_read", 1, 2, 0),
        ("membership_read", 2, 1, 0), ("gifts", 1, 0, 3), ("activities", 2, 0, 1), ("activities", None, 0, 1)], key=str)
    for name in (*erasure.REMOVED, *erasure.ANONYMISED):
        assert Counter(map(tuple, after[name].collect())) == plainly(name, map(tuple, tables[name].collect()), {1, 3}), name
    box = store.read_published(spark, f"{sent}/outbox_erasure", OUTBOX_SCHEMA).collect()
    assert {(m.nonprofit_id, *json.loads(m.payload)["supporterIds"]) for m in box} == {(1, "1"), (2, "1")}
    assert {m.feed for m in box} == {"remove-segment"}

    counts, _ = erasure.erase(after, str(tmp_path / "second"), "s", lambda message: (False, "down"), backoff=(0,))
    assert counts.isEmpty()
    assert store.read_published(spark, f"{tmp_path}/second/outbox_erasure", OUTBOX_SCHEMA).isEmpty()


def test_only_the_given_supporters_are_erased(spark, tmp_path):
    tables = sample(spark)
    ids = spark.createDataFrame([(4,), (4,), (None,), (77,)], "supporter_id long")
    _, after = erasure.erase(tables, str(tmp_path), "r", lambda message: (True, None), ids, backoff=(0,))
    for name in (*erasure.REMOVED, *erasure.ANONYMISED):
        assert Counter(map(tuple, after[name].collect())) == plainly(name, map(tuple, tables[name].collect()), {4}), name
