"""Approximate sizes against exact counts, and stranded segments against brute force."""

import datetime as dt

from audience import jobs
from audience.operators import catalog
from audience.sources.tables import SCHEMAS


def test_approx_sizes_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact = {(r["nonprofit_id"], r["segment_id"]): r["live_members"]
             for r in jobs.segment_sizes(spark, folder).collect()}
    approx = {(r["nonprofit_id"], r["segment_id"]): r["approx_members"]
              for r in jobs.approx_segment_sizes(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k] == 0 for k, v in exact.items() if v == 0)
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * max(v, 1))
    assert close >= 0.95 * len(exact)


def test_stranded_segments_match_brute_force(spark):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, "a", None, "[]", "processing", None, None, None, t0 - dt.timedelta(hours=30), None),
        (1, 2, "b", None, "[]", "processing", True, None, None, t0 - dt.timedelta(hours=30), None),
        (1, 3, "c", None, "[]", "processing", None, None, None, t0 - dt.timedelta(hours=5), None),
        (1, 4, "d", None, "[]", "processing", False, None, None, None, None),
        (2, 4, "e", None, "[]", "Processing", None, None, None, t0 - dt.timedelta(days=9), None),
        (2, 5, "f", None, "[]", "processing", None, None, None,
         t0 - dt.timedelta(hours=24, minutes=1), None),
        (2, 5, "f", None, "[]", "processing", None, None, None,
         t0 - dt.timedelta(hours=24, minutes=1), None),
    ]
    segments = spark.createDataFrame(rows, SCHEMAS["segments"])
    got = {(r["nonprofit_id"], r["segment_id"]): r["age_hours"]
           for r in catalog.stranded_segments(segments, t0, 24).collect()}
    assert got == {(1, 1): 30, (1, 4): None, (2, 5): 24}
