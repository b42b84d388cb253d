"""Delivery policies with in-process fake senders and no back-off."""

import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from audience.operators import delivery
from audience.plans import store, sync

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def outbox(spark, rows):
    return spark.createDataFrame(
        [("run", feed, np, seg, idx, size, "route", "{}") for feed, np, seg, idx, size in rows],
        "run_id string, feed string, nonprofit_id bigint, segment_id bigint, batch_idx bigint, "
        "batch_size bigint, route string, payload string")


def fails_twice(message):
    return (message["attempt"] >= 3, "HTTP 500 body=try later")


def batch_two_always_fails(message):
    if message["batch_idx"] == 2:
        raise ConnectionError("refused")
    return True, None


def journey_fails_on_segment_2(message):
    return message["segment_id"] != 2, "client error"


def sent(spark, box, sender, feed="insert", **settings):
    """What was pending, and the latest receipt of each batch."""
    base = settings.pop("base", None) or tempfile.mkdtemp(prefix="audience-receipts-")
    todo = sync.send_pending(spark, base, box, feed, sender, backoff=(0, 0, 0), **settings)
    return todo, sync.latest_receipts(sync._receipts(spark, base))


def test_cache_retries_until_success(spark):
    box = outbox(spark, [("insert-segment", 1, 1, 1, 10)])
    receipts = sent(spark, box, fails_twice)[1]
    r = receipts.first()
    assert (r["ok"], r["attempts"], r["error"]) == (True, 3, None)
    totals = delivery.delivery_totals(receipts).first()
    assert (totals["batches"], totals["supporters"]) == (1, 10)


def test_cache_failure_is_recorded_and_later_batches_go(spark):
    box = outbox(spark, [("insert-segment", 1, 1, i, 5) for i in (1, 2, 3)])
    got = {r["batch_idx"]: r for r in sent(spark, box, batch_two_always_fails)[1].collect()}
    assert got[2]["ok"] is False and got[2]["attempts"] == 3 and "refused" in got[2]["error"]
    assert got[1]["ok"] and got[3]["ok"]
    assert delivery.undelivered(box, spark.createDataFrame(list(got.values()))).count() == 1


@pytest.mark.parametrize("feed", ["insert", "journey"])
def test_a_job_killed_between_waves_sends_only_the_rest(spark, monkeypatch, feed):
    box = outbox(spark, [(feed, i, 1, 1, 5) for i in range(12)])
    base = tempfile.mkdtemp(prefix="audience-receipts-")
    commit, commits = store.mark_committed, []

    def killed(spark, path):
        if len(commits) == 2:
            raise InterruptedError(path)
        commits.append(path)
        commit(spark, path)

    monkeypatch.setattr(store, "mark_committed", killed)
    with pytest.raises(InterruptedError):
        sent(spark, box, delivery.dry_run_sender, feed, base=base, wave_batches=3)
    monkeypatch.undo()
    done = sync._receipts(spark, base).count()
    todo, receipts = sent(spark, box, delivery.dry_run_sender, feed, base=base)
    assert 0 < done < 12 and todo.count() == 12 - done
    assert receipts.count() == sync._receipts(spark, base).count() == 12


def test_journey_stops_tenant_at_first_failure(spark):
    box = outbox(spark, [("journey", 1, 1, 1, 8000), ("journey", 1, 2, 1, 8000),
                         ("journey", 1, 3, 1, 5), ("journey", 2, 2, 1, 4), ("journey", 3, 1, 1, 1)])
    got = {(r["nonprofit_id"], r["segment_id"]): r
           for r in delivery.deliver_journeys(box, journey_fails_on_segment_2).collect()}
    assert got[(1, 1)]["ok"] and not got[(1, 2)]["ok"] and (1, 3) not in got
    assert not got[(2, 2)]["ok"] and got[(3, 1)]["ok"]
    assert all(r["attempts"] == 1 for r in got.values())


def test_sync_totals(spark):
    box = outbox(spark, [("journey", 1, 1, 1, 7), ("journey", 1, 2, 1, 3)])
    receipts = delivery.deliver_journeys(box, journey_fails_on_segment_2)
    t = delivery.feed_sync_totals(box, receipts, with_failed=True).first()
    assert (t["batches"], t["ids"], t["sent_batches"], t["sent_ids"], t["failed"]) == (2, 10, 1, 7, True)
    assert receipts.where(F.col("ok")).count() == 1
