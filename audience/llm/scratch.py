"""Intermediate tables on storage that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error says so when there is none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that a lost executor costs no recomputation."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
