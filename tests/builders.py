"""Small hand-built tables for the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from audience.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def segment_row(np, seg, sql, lst='["rule"]', status="updated", deleted=None, added_by=None,
                updated_at=None, name="segment"):
    return (np, seg, name, sql, lst, status, deleted, added_by, updated_at, None, None)


def member_row(np, seg, sid, deleted=False):
    return (np, seg, sid, T0, "loader", deleted)


def supporter_row(sid, np, country="US"):
    return (sid, np, None, None, None, country, None, None, None, T0, None, None, None)


def make_tables(spark, segments, members, supporters, tenants=None, control=None,
                write_copy=None) -> Tables:
    tenants = tenants or [(1, "one", True, T0), (2, "two", True, T0)]
    frames = {
        "segments": spark.createDataFrame(segments, SCHEMAS["segments"]),
        "membership_read": spark.createDataFrame(members, SCHEMAS["membership"]),
        "membership": spark.createDataFrame(write_copy if write_copy is not None else members,
                                            SCHEMAS["membership"]),
        "supporters": spark.createDataFrame(supporters, SCHEMAS["supporters"]),
        "gifts": spark.createDataFrame([], SCHEMAS["gifts"]),
        "activities": spark.createDataFrame([], SCHEMAS["activities"]),
        "tenants": spark.createDataFrame(tenants, SCHEMAS["tenants"]),
        "tenant_control": spark.createDataFrame(control or [(1, "running", None)],
                                                SCHEMAS["tenant_control"]),
    }
    return Tables(spark, None, frames)


def ids_sql(*ids) -> str:
    """A filter returning exactly the given supporter ids of tenant 1."""
    return ("SELECT supporter_id FROM supporters WHERE supporter_id IN ("
            + ", ".join(str(i) for i in ids) + ")")


def save_tables(tables: Tables, folder: str) -> str:
    """The tables as files, for jobs that read a folder."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
