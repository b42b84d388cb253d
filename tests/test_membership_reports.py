"""Membership reports checked against brute-force Python over small tables."""

from collections import defaultdict
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience.operators import membership as m
from audience.operators import reports
from audience.sources.tables import SCHEMAS

from builders import T0, member_row


def test_overlap_matches_pairwise_brute_force(spark):
    rows = [member_row(1, s, i, (i % 11 == 0) or None) for s in (1, 2, 3, 4)
            for i in range(s, 60, s)]
    rows += [member_row(1, 1, 2), member_row(2, 1, 2), member_row(2, 9, 2, True)]
    df = spark.createDataFrame(rows, SCHEMAS["membership"])
    live = defaultdict(set)
    for np, seg, sid, _, _, deleted in rows:
        if not deleted:
            live[(np, seg)].add(sid)
    want = {}
    for (a, b) in combinations(sorted(live), 2):
        if a[0] == b[0] and live[a] & live[b]:
            shared = len(live[a] & live[b])
            want[(a[0], a[1], b[1])] = (shared, len(live[a]), len(live[b]))
    got = {(r["nonprofit_id"], r["segment_a"], r["segment_b"]): (r["shared"], r["size_a"], r["size_b"])
           for r in m.segment_overlap(df).collect()}
    assert got == want


def test_duplicates_and_sizes(spark):
    rows = [member_row(1, 1, 5), member_row(1, 1, 5), member_row(1, 1, 6, True),
            member_row(1, 1, 6, None), (1, 1, 7, T0, "x", False), (1, 1, 7, T0, "y", False)]
    df = spark.createDataFrame(rows, SCHEMAS["membership"])
    dup = {r["supporter_id"]: r for r in m.duplicate_memberships(df).collect()}
    assert dup[5]["identical"] and dup[5]["copies"] == 2 and dup[5]["live_copies"] == 2
    assert not dup[6]["identical"] and dup[6]["live_copies"] == 1
    assert not dup[7]["identical"]
    size = m.segment_sizes(df).first()
    assert (size["rows"], size["members"], size["live_members"]) == (6, 3, 3)


def test_copy_drift(spark):
    w = spark.createDataFrame([member_row(1, 1, 1), member_row(1, 1, 2), member_row(1, 1, 3, True)],
                              SCHEMAS["membership"])
    r = spark.createDataFrame([member_row(1, 1, 1), member_row(1, 1, 3), member_row(1, 1, 4)],
                              SCHEMAS["membership"])
    got = {x["supporter_id"]: tuple(x)[3:] for x in m.copy_drift(w, r).collect()}
    assert got == {2: (1, 0, True, False), 3: (1, 1, False, True), 4: (0, 1, False, True)}


def test_churn_from_sketches(spark):
    def state(number, *parts):
        rows = [spark.range(a, b).selectExpr("1L AS nonprofit_id", f"{s}L AS segment_id", "id AS supporter_id", f"{d} AS deleted")
                for s, a, b, d in parts]
        return reports.member_sketches(reduce(DataFrame.union, rows)).withColumn("state", F.lit(number))

    sketches = state(0, (1, 0, 100, "false"), (1, 0, 50, "NULL"), (2, 0, 90_000, "false"), (3, 0, 5, "true"))
    sketches = sketches.union(state(1, (1, 90, 110, "false"), (2, 30_000, 120_000, "false")))
    sketches = sketches.union(state(2, (1, 90, 110, "false"), (2, 30_000, 120_000, "false"), (3, 0, 5, "false")))
    got = {(r.segment_id, r.from_run, r.to_run): (r.stayed, r.joined, r.departed) for r in reports.audience_churn(sketches, 3).collect()}
    assert len(got) == 3 + 3 + 2
    assert got[1, 0, 1] == (10, 10, 90) and got[1, 1, 2] == (20, 0, 0) and got[3, 0, 2] == got[3, 1, 2] == (0, 5, 0)
    assert got[2, 1, 2][1:] == (0, 0)
    assert all(abs(x - y) < 0.05 * 120_000 for x, y in zip(got[2, 0, 2], (60_000, 30_000, 30_000)))
