"""Batching, ranking, payloads and id-list parsing."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audience.functions.columns import parse_id_list
from audience.operators import feeds


def diff_of(spark, rows):
    return spark.createDataFrame(
        rows, "nonprofit_id bigint, segment_id bigint, supporter_id bigint, change string, "
              "journey boolean, mode string")


def added(n, seg=1, start=1):
    return [(1, seg, start + i, "added", True, "refresh") for i in range(n)]


@pytest.mark.parametrize("n,sizes", [(1, [1]), (5000, [5000]), (5001, [5000, 1])])
def test_cache_batch_sizes(spark, n, sizes):
    b = feeds.id_batches(diff_of(spark, added(n)), "insert").orderBy("batch_idx").collect()
    assert [r["batch_size"] for r in b] == sizes
    assert [r["batch_idx"] for r in b] == list(range(1, len(sizes) + 1))
    joined = [i for r in b for i in r["supporter_ids"]]
    assert joined == list(range(1, n + 1))


def test_no_batch_for_empty_group(spark):
    rows = [(1, 1, 5, "retained", False, "refresh")]
    assert feeds.id_batches(diff_of(spark, rows), "insert").count() == 0


def test_journey_batches_of_8000(spark):
    b = feeds.id_batches(diff_of(spark, added(8001)), "journey").orderBy("batch_idx").collect()
    assert [(r["batch_idx"], r["batch_size"]) for r in b] == [(1, 8000), (2, 1)]


def test_positions_match_row_number_with_a_hot_segment(spark):
    # one segment holds most rows; ids are scattered so range partitions split it
    rows = [(1, 7, (i * 7919) % 100003, "added", False, "refresh") for i in range(30000)]
    rows += [(1, s, 100 + i * s, "added", False, "refresh") for s in (1, 2, 3) for i in range(50)]
    rows += [(2, 7, 5, "added", False, "refresh")]
    members = feeds.feed_members(diff_of(spark, rows), "insert")
    got = feeds.positions(members, partitions=16)
    w = Window.partitionBy("nonprofit_id", "segment_id").orderBy("supporter_id")
    want = members.withColumn("position", F.row_number().over(w).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_payload_formats(spark):
    rows = [(1, 10, 3, "added", True, "refresh"), (1, 10, 4, "added", True, "refresh"),
            (1, 10, 1, "removed", False, "refresh")]
    d = diff_of(spark, rows)
    ins = feeds.cache_outbox(feeds.id_batches(d, "insert"), "r1", "h.example", feeds.INSERT_FEED)
    rem = feeds.cache_outbox(feeds.id_batches(d, "remove"), "r1", "h.example", feeds.REMOVE_FEED)
    jour = feeds.journey_outbox(feeds.id_batches(d, "journey"), "r1", "fn")
    assert ins.first()["payload"] == '{"segmentId":"10","supporterIds":["3","4"]}'
    assert ins.first()["route"] == "https://h.example/nonprofit/1/segments/cache-sync/insert-segment"
    assert rem.first()["payload"] == '{"segmentId":"10","supporterIds":["1"]}'
    assert jour.first()["payload"] == '{"nonprofitId":1,"segmentId":10,"supporterIds":[3,4]}'
    assert json.loads(jour.first()["payload"])["supporterIds"] == [3, 4]


def test_operation_routing(spark):
    tenants = spark.createDataFrame([(1,), (2,)], "nonprofit_id bigint")
    ok = feeds.feed_routes(tenants, " Insert-Segment ", "h")
    assert {r["feed"] for r in ok.collect()} == {"insert-segment"} and ok.count() == 2
    assert feeds.feed_routes(tenants, "upsert", "h").count() == 0


@pytest.mark.parametrize("text,expected", [
    ("[3,1,3]", [3, 1]), ("[ 5 , 5, 2 ]", [5, 2]), (None, []), ("[]", []), ("[ ]", []),
    ("[1,x", None), ('[{"a":1}]', None), ('["12"]', None), ("[1.5]", None),
    ("[99999999999999999999]", None), ("{}", None)])
def test_parse_id_list(spark, text, expected):
    df = spark.createDataFrame([(text,)], "l string")
    assert df.select(parse_id_list("l").alias("ids")).first()["ids"] == expected
