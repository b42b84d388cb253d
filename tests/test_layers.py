"""Membership stored as layers of changes reads back as whole copies would."""

import datetime as dt
import random
import tempfile

from audience.operators.delivery import dry_run_sender
from audience.plans import layers
from audience.plans.sync import RunSettings, SyncRun, tables_after
from audience.sources.tables import SCHEMAS

from builders import make_tables, member_row, segment_row, supporter_row


def given_tables(spark):
    everyone = "SELECT supporter_id FROM supporters WHERE nonprofit_id = {} AND country = '{}'"
    segments = [segment_row(t, 10 * t + i, everyone.format(t, c)) for t in (1, 2) for i, c in enumerate("ABC")]
    segments += [segment_row(1, 90, "SELECT supporter_id FROM supporters", lst="[]"),
                 # Fails until someone lives in a country that is a number.
                 segment_row(1, 91, "SELECT supporter_id FROM supporters WHERE CAST(country AS INT) > 0 OR country = 'X'"),
                 segment_row(1, 92, "SELECT supporter_id FROM supporters", status="processing")]
    members = [member_row(t, s, i, deleted) for t, s in ((1, 10), (1, 90), (1, 91), (1, 92), (2, 20))
               for i, deleted in ((1, False), (1, False), (2, True), (3, None), (900, False))]
    return make_tables(spark, segments, members, [], write_copy=members[3:] + [member_row(1, 91, 77)])


def people(spark, seed, numbers=False):
    rng = random.Random(seed)
    return spark.createDataFrame([supporter_row(i, 1 + i % 2, str(1 + i) if numbers else rng.choice("ABC")) for i in range(40)],
                                 SCHEMAS["supporters"])


# Each run's tenants (None: all), and whether the countries are numbers in it.
RUNS = [(None, False), (None, False), ([2], False), (None, True)]


def successive(spark, root):
    """The tables that each of the runs leaves, and the runs."""
    given, out = given_tables(spark), []
    current = given
    for n, (tenants, numbers) in enumerate(RUNS):
        settings = RunSettings(run_ts=dt.datetime(2026, 12, 1 + n), run_id=f"run-{n}", sender=dry_run_sender, output_root=root)
        run = SyncRun(spark, current.with_frames(supporters=people(spark, n, numbers)), settings, tenant_ids=tenants)
        run.run()
        current = tables_after(given, run.folder)
        out.append((run, current))
    return out


def test_layers_equal_whole_copies(spark, monkeypatch):
    layered = successive(spark, tempfile.mkdtemp(prefix="audience-layers-"))
    monkeypatch.setattr(layers, "MOST_LAYERS", 0)
    whole = successive(spark, tempfile.mkdtemp(prefix="audience-whole-"))
    assert [run.layer for run, _ in layered] == [False, True, False, True]
    assert not any(run.layer for run, _ in whole)
    for n, ((_, a), (_, b)) in enumerate(zip(layered, whole)):
        for name in ("membership", "membership_read", "segments"):
            assert sorted(map(str, a[name].collect())) == sorted(map(str, b[name].collect())), (n, name)


def test_a_layer_holds_only_changes(spark):
    segments = [segment_row(1, 1, "SELECT supporter_id FROM supporters")]
    given = make_tables(spark, segments, [], [])
    root, current = tempfile.mkdtemp(prefix="audience-small-"), given
    for n, last in enumerate([1000, 1010]):
        rows = spark.range(10 * n, last).selectExpr("id AS supporter_id", "1L AS nonprofit_id")
        settings = RunSettings(run_ts=dt.datetime(2026, 12, 1 + n), run_id=f"run-{n}", sender=dry_run_sender, output_root=root)
        run = SyncRun(spark, current.with_frames(supporters=rows), settings)
        run.run()
        current = tables_after(given, run.folder)
    assert run.layer and run.read("member_changes", layers.CHANGES_SCHEMA).count() == 20
    stamps = {r.created_at for r in current["membership"].collect()}
    assert current["membership"].count() == 1000 and len(stamps) == 1
