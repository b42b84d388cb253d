"""Property tests: id-list parsing, diff set algebra and batch cutting."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audience.functions.columns import parse_id_list
from audience.operators import diff as diffs
from audience.operators import feeds

INT64 = (-(2 ** 63), 2 ** 63 - 1)
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def reference_parse(text):
    """What the feeds expect: NULL -> [], JSON array of whole BIGINTs -> de-duplicated, else None."""
    if text is None:
        return []
    if not re.fullmatch(r"\s*\[\s*(-?(0|[1-9][0-9]*)\s*(,\s*-?(0|[1-9][0-9]*)\s*)*)?\]\s*", text):
        return None
    values = json.loads(text)
    if any(not (INT64[0] <= v <= INT64[1]) for v in values):
        return None
    return list(dict.fromkeys(values))


id_lists = st.one_of(
    st.none(),
    st.lists(st.integers(-(2 ** 64), 2 ** 64), max_size=6).map(
        lambda xs: "[" + ", ".join(map(str, xs)) + "]"),
    st.lists(st.integers(0, 5), max_size=5).map(lambda xs: " [ " + " ,".join(map(str, xs)) + " ] "),
    st.text(alphabet="[]{}0123456789,.- \"ax", max_size=10))


@SLOW
@given(st.lists(id_lists, min_size=1, max_size=20))
def test_parse_id_list_matches_reference(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, l string")
    got = {r["i"]: r["ids"] for r in df.select("i", parse_id_list("l").alias("ids")).collect()}
    assert got == {i: reference_parse(t) for i, t in enumerate(texts)}


ids = st.sets(st.integers(1, 40), max_size=25)


@SLOW
@given(prior_live=ids, prior_dead=ids, matches=ids, fires=st.booleans())
def test_diff_set_algebra(spark, prior_live, prior_dead, matches, fires):
    rows = [(1, 1, s, None, None, False) for s in prior_live]
    rows += [(1, 1, s, None, None, True) for s in prior_dead]
    mr = spark.createDataFrame(rows, "nonprofit_id bigint, segment_id bigint, supporter_id bigint, "
                                     "created_at timestamp, created_by string, deleted boolean")
    m = spark.createDataFrame([(1, 1, s) for s in matches],
                              "nonprofit_id bigint, segment_id bigint, supporter_id bigint")
    segs = spark.createDataFrame([(1, 1, fires)], "nonprofit_id bigint, segment_id bigint, fires boolean")
    none = spark.createDataFrame([], "nonprofit_id bigint, segment_id bigint")
    d = diffs.membership_diff(m, mr, segs, none).collect()
    by = {c: {r["supporter_id"] for r in d if r["change"] == c} for c in ("added", "retained", "removed")}
    assert by["added"] == matches - prior_live
    assert by["retained"] == matches & prior_live
    assert by["removed"] == prior_live - matches
    assert (prior_live - by["removed"]) | by["added"] == matches
    assert not (by["added"] & by["removed"])
    assert {r["supporter_id"] for r in d if r["journey"]} == (by["added"] if fires else set())


@SLOW
@given(sizes=st.lists(st.integers(0, 40), min_size=1, max_size=4), n=st.integers(1, 9))
def test_batches_partition_each_group(spark, sizes, n):
    rows = [(1, seg, 1000 * seg + k * 3, "added", True, "refresh")
            for seg, size in enumerate(sizes) for k in range(size)]
    d = spark.createDataFrame(rows, "nonprofit_id bigint, segment_id bigint, supporter_id bigint, "
                                    "change string, journey boolean, mode string")
    batches = feeds.id_batches(d, "insert", n).orderBy("segment_id", "batch_idx").collect()
    for seg, size in enumerate(sizes):
        mine = [b for b in batches if b["segment_id"] == seg]
        assert [b["batch_idx"] for b in mine] == list(range(1, len(mine) + 1))
        assert [i for b in mine for i in b["supporter_ids"]] == [1000 * seg + k * 3 for k in range(size)]
        assert all(b["batch_size"] == n for b in mine[:-1])
        assert all(0 < b["batch_size"] <= n and b["batch_size"] == len(b["supporter_ids"]) for b in mine)
    assert d.where(F.col("change") == "added").count() == sum(b["batch_size"] for b in batches)
