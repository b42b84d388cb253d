"""Declared schemas of the segmentation tables and readers that enforce them.

Every table is read with its declared ``StructType`` rather than an inferred
one, so a file whose columns drift fails at read time instead of producing a
silently different plan. Parquet column pruning and filter pushdown still
apply: the schema only fixes names and types, it does not force a full read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ID = T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "tenants": T.StructType([
        T.StructField("nonprofit_id", ID),
        T.StructField("nonprofit_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "tenant_control": T.StructType([
        T.StructField("nonprofit_id", ID),
        T.StructField("status", T.StringType()),
        T.StructField("last_running_at", T.TimestampType()),
    ]),
    "segments": T.StructType([
        T.StructField("nonprofit_id", ID),
        T.StructField("segment_id", ID),
        T.StructField("segment_name", T.StringType()),
        T.StructField("filter_generated_sql", T.StringType()),
        T.StructField("list", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("segment_added_by", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status_at", T.TimestampType()),
        T.StructField("error_details", T.StringType()),
    ]),
    "membership": T.StructType([
        T.StructField("nonprofit_id", ID),
        T.StructField("segment_id", ID),
        T.StructField("supporter_id", ID),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
    ]),
    "supporters": T.StructType([
        T.StructField("supporter_id", ID),
        T.StructField("nonprofit_id", ID),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("email_opt_in", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("custom_fields", T.StringType()),
    ]),
    "gifts": T.StructType([
        T.StructField("gift_id", ID),
        T.StructField("nonprofit_id", ID),
        T.StructField("supporter_id", ID),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_recurring", T.BooleanType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("gifted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "activities": T.StructType([
        T.StructField("activity_id", ID),
        T.StructField("nonprofit_id", ID),
        T.StructField("supporter_id", ID),
        T.StructField("activity_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("properties", T.StringType()),
    ]),
}
SCHEMAS["membership_read"] = SCHEMAS["membership"]

# Tables a stored segment filter may read, under the names it uses for them.
FILTER_TABLES = ("supporters", "gifts", "activities", "membership_read")

ALL_TABLES = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str,
                names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """Read several tables; the result maps table name to DataFrame."""
    return {name: read_table(spark, folder, name) for name in names}


class Tables(dict):
    """Lazy name -> DataFrame map over one folder of tables.

    A table is opened the first time it is asked for, so a job only lists the
    files it actually reads.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        super().__init__(frames or {})
        self.spark = spark
        self.folder = folder
        # What runs have stored of the current membership (see audience.plans.layers).
        self.parts: list = []

    def __missing__(self, name: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(name)
        df = read_table(self.spark, self.folder, name)
        self[name] = df
        return df

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some tables are replaced by the given frames."""
        out = Tables(self.spark, self.folder, dict(self))
        out.update(frames)
        out.parts = list(self.parts)
        return out
