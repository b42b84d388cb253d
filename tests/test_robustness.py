"""Long inputs, faults of storage, runs side by side and runs that follow each other."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from audience import jobs
from audience.functions.columns import parse_id_list
from audience.operators import catalog, delivery, filters
from audience.operators.delivery import dry_run_sender
from audience.plans import store
from audience.plans.sync import RunSettings, SyncRun, tables_after
from audience.sources.tables import SCHEMAS

from builders import ids_sql, make_tables, member_row, segment_row, supporter_row


def run_settings(run_id, root, sender=dry_run_sender):
    return RunSettings(run_ts=dt.datetime(2026, 12, 1), run_id=run_id, sender=sender, output_root=root,
                       cache_backoff=(0,))


def test_long_id_list_is_parsed(spark):
    text = "[" + ", ".join(map(str, range(200_000))) + "]"
    texts = [text, "[1,,2]", "[1-2]", "[01]", "[3, 3]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, ids string")
    got = [r.n for r in rows.select("i", F.size(parse_id_list("ids")).alias("n")).orderBy("i").collect()]
    assert got[0] == 200_000 and got[4] == 1 and all(n is None or n < 0 for n in got[1:4])


def test_long_errors_are_kept_whole():
    # A made-up sender error.
    assert delivery._attempt(lambda m: (False, "x" * 50_000), {}) == (False, "x" * 50_000)


def test_only_the_filter_fails_a_segment(spark, monkeypatch):
    tables = make_tables(spark, [], [], [supporter_row(1, 1)])
    wrong = filters.Definition(1, 2, "SELECT CAST(concat('x', supporter_id) AS INT) AS supporter_id FROM supporters")
    given = filters.Definition(1, 1, "SELECT supporter_id FROM supporters WHERE nonprofit_id = :nonprofit_id")
    found = filters.evaluate(spark, tables, [given, wrong])
    assert set(found.failures) == {(1, 2)} and found.failures[1, 2].problem == "runtime"
    assert found.matches().count() == 1
    monkeypatch.setattr(filters, "scratch_path", lambda *a: "/proc/no-such-folder")
    with pytest.raises(Exception, match="no-such-folder"):
        filters.evaluate(spark, tables, [given])


# Filters that are wrong only once Spark runs them.
FAULTY = {
    "open group": "SELECT supporter_id FROM supporters WHERE country RLIKE '('",
    "pattern from data": "SELECT supporter_id FROM supporters WHERE country RLIKE concat('(', country)",
    "deep pattern": "SELECT supporter_id FROM supporters WHERE repeat('ab', 20000) RLIKE '^(a|b)*$'",
    "long array": "SELECT supporter_id FROM supporters WHERE size(sequence(1L, 10000000000L + supporter_id)) > 0",
    "raised": "SELECT supporter_id FROM supporters WHERE raise_error('java.io.IOException') IS NULL",
    "value from data": "SELECT supporter_id FROM supporters WHERE CAST(country AS INT) > 0",
    "parse": "SELECT supporter_id\nFORM supporters",
    "column": "SELECT supporter_id\nFROM supporters\nWHERE no_such_column = 1",
}


def test_faulty_filters_fail_only_their_segment(spark):
    people = [supporter_row(i, 1, country) for i, country in enumerate(["US", "FR", "AU", "DE"])]
    sound = [filters.Definition(1, 100 + i, f"SELECT supporter_id FROM supporters WHERE supporter_id >= {i}") for i in range(4)]
    faulty = [filters.Definition(1, i, sql) for i, sql in enumerate(FAULTY.values())]
    texts = []
    for _ in range(2):
        found = filters.evaluate(spark, make_tables(spark, [], [], people).with_frames(
            supporters=spark.createDataFrame(people, SCHEMAS["supporters"]).repartition(4)), sound + faulty)
        assert set(found.failures) == {d.key for d in faulty}
        assert found.matches().count() == 4 + 3 + 2 + 1
        texts.append({list(FAULTY)[k[1]]: f.message for k, f in found.failures.items()})
    assert texts[0] == texts[1]
    assert texts[0]["value from data"] == "CAST_INVALID_INPUT in: SELECT supporter_id FROM supporters WHERE CAST(country AS INT) > 0"
    assert texts[0]["open group"] == "java.util.regex.PatternSyntaxException"
    assert texts[0]["column"].endswith("in: WHERE no_such_column = 1") and "`no_such_column`" in texts[0]["column"]
    assert texts[0]["parse"].endswith("in: FORM supporters")


def test_unreadable_tables_stop_the_run(spark, tmp_path):
    path = str(tmp_path / "supporters")
    spark.createDataFrame([supporter_row(1, 1)], SCHEMAS["supporters"]).write.parquet(path)
    rows = spark.read.schema(SCHEMAS["supporters"]).parquet(path)
    for name in os.listdir(path):
        if name.startswith("part"):
            (tmp_path / "supporters" / name).write_bytes(b"broken")
    with pytest.raises(Exception, match="KD001"):
        filters.evaluate(spark, make_tables(spark, [], [], []).with_frames(supporters=rows),
                         [filters.Definition(1, 1, "SELECT supporter_id FROM supporters")])


def test_evaluations_side_by_side_read_their_own_tables(spark):
    spark.range(1).createOrReplaceTempView("supporters")
    every = [filters.Definition(1, 1, "SELECT supporter_id FROM supporters")]
    tables = [make_tables(spark, [], [], [supporter_row(i, 1) for i in range(n)]) for n in (3, 5, 7)]
    with ThreadPoolExecutor(3) as pool:
        counts = list(pool.map(lambda t: filters.evaluate(spark, t, every).matches().count(), tables))
    assert counts == [3, 5, 7]
    spark.catalog.dropTempView("supporters")


def test_resumed_run_keeps_its_evaluation_and_the_next_one_starts_from_it(spark):
    segments = [segment_row(1, 1, "SELECT supporter_id FROM supporters")]
    before = make_tables(spark, segments, [member_row(1, 1, 9)], [supporter_row(i, 1) for i in (1, 2, 3)])
    after = before.with_frames(supporters=spark.createDataFrame(
        [supporter_row(i, 1) for i in range(1, 7)], SCHEMAS["supporters"]))
    root = tempfile.mkdtemp(prefix="audience-runs-")

    def stop(step):
        if step == "membership":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        SyncRun(spark, before, run_settings("stopped", root), tenant_ids=[1], on_step=stop).run()
    run = SyncRun(spark, after, run_settings("stopped", root), tenant_ids=[1], resume=True)
    assert run.run().collect()[0]["added"] == 3
    for copy in ("membership", "membership_read"):
        assert {r.supporter_id for r in run.read(copy, SCHEMAS[copy]).collect()} == {1, 2, 3}
    assert run.outbox("insert").agg(F.sum("batch_size")).first()[0] == 3

    again = SyncRun(spark, tables_after(before, run.folder), run_settings("next", root), tenant_ids=[1])
    again.run()
    assert all(again.outbox(feed).isEmpty() for feed in ("insert", "remove", "journey"))


def test_a_run_needs_a_sender(spark):
    with pytest.raises(ValueError, match="sender"):
        SyncRun(spark, make_tables(spark, [], [], []), run_settings("none", "/unused", None))
    with pytest.raises(TypeError):
        jobs.tenant_sync(spark, "/unused")


def test_dependencies_in_all_spellings(spark):
    texts = ["segment_id = 11", "m.segment_id = '12'", "13 = m.segment_id", "segment_id IN (14, '15')", "true"]
    rows = [segment_row(1, i, f"SELECT supporter_id FROM membership_read m WHERE {t}") for i, t in enumerate(texts)]
    found = catalog.dependent_segments(spark.createDataFrame(rows, SCHEMAS["segments"])).collect()
    got = sorted((r.segment_id, r.depends_on_segment_id) for r in found if r.depends_on_segment_id)
    assert got == [(0, 11), (1, 12), (2, 13), (3, 14), (3, 15)]


def test_partitioned_tables_have_few_files(spark):
    rows = spark.range(5_000, numPartitions=16).select((F.col("id") % 50).alias("tenant"), "id")
    folder = store.publish(rows, tempfile.mkdtemp(prefix="audience-files-"), ("tenant",))
    files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert len(files) <= 60
