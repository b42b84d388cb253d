"""Stored membership: a whole copy, and the changes of the runs since.

Every run renews ``created_at`` of all members of the segments it refreshed, so
that rewriting them would write most of the table however little has changed.
A run over all tenants therefore stores a *layer* on top of what earlier runs
stored: who joined and left, and one stamp for each refreshed segment. Readers
put the table together from the newest whole copy and the layers above it. Both
membership copies share the layers, as a run gives them the same members.

After :data:`MOST_LAYERS` layers a run writes whole copies again. Runs of single
tenants always do so, for their tenants alone.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import KEY, SEG, is_live, ts_literal
from audience.operators.membership import MEMBERSHIP_COLUMNS
from audience.plans import store
from audience.sources.tables import SCHEMAS, Tables

COPIES = ("membership", "membership_read")
MOST_LAYERS = 20


class Part(NamedTuple):
    """What one run stored: a layer, or whole copies of one tenant or of all (None)."""

    nonprofit_id: int | None
    folder: str
    layer: bool = False


PARTS_SCHEMA = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("nonprofit_id", T.LongType()),
                             T.StructField("folder", T.StringType()), T.StructField("layer", T.BooleanType())])
CHANGES_SCHEMA = T.StructType([*SCHEMAS["membership"].fields[:3], T.StructField("joined", T.BooleanType())])
STAMPS_SCHEMA = T.StructType([*SCHEMAS["membership"].fields[:2], T.StructField("created_at", T.TimestampType()),
                              T.StructField("created_by", T.StringType()), T.StructField("single", T.BooleanType())])


def wants_layer(parts: list[Part], tenant_ids, keep_repeats: bool) -> bool:
    """Whether a run stores a layer; it needs one row per member and a whole copy of all tenants below."""
    return (tenant_ids is None and not keep_repeats and sum(p.layer for p in parts) < MOST_LAYERS
            and any(p.nonprofit_id is None and not p.layer for p in parts))


def parts_after(parts: list[Part], folder: str, tenant_ids, layer: bool) -> list[Part]:
    """The parts that make up the membership after a run, oldest first."""
    if layer:
        return [*parts, Part(None, folder, True)]
    if tenant_ids is None:
        return [Part(None, folder)]
    return [p for p in parts if p.nonprofit_id not in tenant_ids] + [Part(i, folder) for i in tenant_ids]


def stamps(succeeded: DataFrame, run_ts: _dt.datetime, created_by: str, keep_repeats: bool) -> DataFrame:
    """For each refreshed segment what all of its member rows say."""
    return succeeded.select(*SEG, ts_literal(run_ts).alias("created_at"), F.lit(created_by).alias("created_by"),
                            F.lit(not keep_repeats).alias("single"))


def changes(diff: DataFrame) -> DataFrame:
    """Who joined and who left."""
    return diff.where("change != 'retained'").select(*KEY, (F.col("change") == "added").alias("joined"))


def _in(ids: list[int]) -> F.Column:
    return F.coalesce(F.col("nonprofit_id").isin(ids), F.lit(False))


def _whole(given: Tables, parts: list[Part], name: str, schema: T.StructType) -> DataFrame:
    """A table of the newest whole copies, without any layer."""
    spark = given.spark
    rows = given[name] if name in COPIES else spark.createDataFrame([], schema)
    for p in parts:
        if p.nonprofit_id is None and not p.layer:
            rows = store.read_published(spark, store.join_path(p.folder, name), schema)
    single: dict[str, list[int]] = {}
    for p in parts:
        if p.nonprofit_id is not None:
            single.setdefault(p.folder, []).append(p.nonprofit_id)
    rows = rows.where(~_in([i for ids in single.values() for i in ids]))
    for folder, ids in single.items():
        rows = rows.unionByName(store.read_published(spark, store.join_path(folder, name), schema).where(_in(ids)))
    return rows


def _layered(spark: SparkSession, parts: list[Part], name: str, schema: T.StructType) -> DataFrame:
    """A table of all layers with each row's ``place``, without tenants that were stored whole since."""
    rows = [store.read_published(spark, store.join_path(p.folder, name), schema)
            .where(~_in([q.nonprofit_id for q in parts[i:] if q.nonprofit_id is not None]))
            .withColumn("place", F.lit(i)) for i, p in enumerate(parts) if p.layer]
    return reduce(DataFrame.unionByName, rows)


def current(given: Tables, parts: list[Part]) -> dict[str, DataFrame]:
    """Both membership copies as the parts have them; ``given`` has the tenants that no part covers.

    Rows of segments that no layer refreshed come from the whole copies as they
    are. In all others each member has one row with the newest stamp.
    """
    copies = {name: _whole(given, parts, name, SCHEMAS[name]) for name in COPIES}
    if not any(p.layer for p in parts):
        return copies
    spark = given.spark
    newest = store.sized(_layered(spark, parts, "stamps", STAMPS_SCHEMA).groupBy(*SEG)
                         .agg(F.max_by(F.struct("created_at", "created_by"), "place").alias("stamp")), "stamps")
    last = (_layered(spark, parts, "member_changes", CHANGES_SCHEMA).groupBy(*KEY)
            .agg(F.max_by("joined", "place").alias("joined")))
    # Segments that the run below refreshed have one row per member already.
    tidy = store.sized(_whole(given, parts, "stamps", STAMPS_SCHEMA).where("single").select(*SEG)
                       .join(newest, list(SEG), "left_semi"), "tidy-segments")
    untidy = store.sized(newest.join(tidy, list(SEG), "left_anti").select(*SEG), "untidy-segments")
    live = copies["membership_read"].where(is_live("deleted")).select(*KEY)
    below = live.join(tidy, list(SEG), "left_semi").unionByName(live.join(untidy, list(SEG), "left_semi").distinct())
    members = below.join(last, list(KEY), "left_anti").unionByName(last.where("joined").select(*KEY))
    fresh = members.join(newest, list(SEG)).select(*KEY, "stamp.*", F.lit(False).alias("deleted"))
    return {name: rows.join(newest, list(SEG), "left_anti").select(*MEMBERSHIP_COLUMNS).unionByName(fresh)
            for name, rows in copies.items()}


def publish_parts(spark: SparkSession, run_folder: str, parts: list[Part]) -> None:
    rows = [(i, *p) for i, p in enumerate(parts)]
    store.publish(spark.createDataFrame(rows, PARTS_SCHEMA), store.join_path(run_folder, "snapshots"))


def read_parts(spark: SparkSession, run_folder: str) -> list[Part]:
    rows = store.read_published(spark, store.join_path(run_folder, "snapshots"), PARTS_SCHEMA).orderBy("place")
    return [Part(r.nonprofit_id, r.folder, r.layer) for r in rows.collect()]


def import_membership(given: Tables, run_folder: str) -> None:
    """Store both copies unchanged, split by tenant, as a finished run would leave them."""
    spark = given.spark
    for name in COPIES:
        store.publish(given[name].select(*MEMBERSHIP_COLUMNS), store.join_path(run_folder, name), ("nonprofit_id",))
    store.publish(spark.createDataFrame([], STAMPS_SCHEMA), store.join_path(run_folder, "stamps"))
    for name in ("segments", "tenant_control"):
        store.publish(given[name], store.join_path(run_folder, name))
    publish_parts(spark, run_folder, [Part(None, run_folder)])
    store.mark_committed(spark, run_folder)
