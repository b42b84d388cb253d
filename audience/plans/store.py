"""Where a run keeps its intermediate and final tables.

Intermediate results (filter profiles, the materialised diff) go under the
session's ``spark.checkpoint.dir``, which on a cluster names shared storage;
a fresh sub-folder is taken for every evaluation so concurrent jobs never
share files. Final outputs go under a caller-chosen run folder and become
visible only when a ``_COMMITTED`` marker is written after the data, so a
reader never sees half of a run.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example "
            "an object-store or HDFS folder) before running segment jobs")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/audience/{name}-{uuid.uuid4().hex}"


def sized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to scratch and read back.

    The planner then knows its size in bytes, and broadcasts it or not by
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs_root(spark: SparkSession) -> str:
    """Default parent folder of run outputs when the caller names none."""
    return f"{checkpoint_root(spark)}/audience/runs"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")


def mark_committed(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_path(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
    fs.create(p, True).close()


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new attempt under ``path`` and make it the published one.

    The data goes to a fresh ``attempt-<id>`` folder (nothing is overwritten
    or deleted); the ``_COMMITTED`` marker written afterwards names it. A
    reader therefore sees the previous attempt or the new one, never half.
    """
    spark = df.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex}"
    if partition_by:
        # Else every task writes a file for each value; large values are still split.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(join_path(path, attempt))
    _write_text(spark, join_path(path, COMMIT_MARKER), attempt)
    return join_path(path, attempt)


def published(spark: SparkSession, path: str) -> str | None:
    """The published attempt folder under ``path``, or None if nothing is committed."""
    marker = join_path(path, COMMIT_MARKER)
    if not exists(spark, marker):
        return None
    name = read_text(spark, marker).strip()
    return join_path(path, name) if name else None


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the published attempt under ``path`` with ``schema`` (partition columns typed)."""
    found = published(spark, path)
    if found is None:
        raise FileNotFoundError(f"nothing committed under {path}")
    return spark.read.schema(schema).parquet(found).select(*schema.names)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with this text unless it exists; of several callers at once, one succeeds."""
    fs, p = hadoop_path(spark, path)
    fs.mkdirs(p.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's own client first looks and then writes on local disks.
        try:
            with open(p.toUri().getPath(), "x", encoding="utf-8") as file:
                file.write(text)
            return True
        except FileExistsError:
            return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())



def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])

