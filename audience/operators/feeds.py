"""Change feeds: id groups, fixed-size batches and outbox messages.

Batches are cut from *rows*, not from per-segment arrays: every changed
member gets its position in its segment's ascending id order, and batch
``k`` holds positions ``(k-1)*n+1 .. k*n``. Positions are computed without
sorting a whole segment in one task (see :func:`positions`), so a segment
holding a third of all changes is numbered by every task in parallel, and no
array ever holds more than one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience.functions.columns import SEG

# Feed names as they appear in outboxes, receipts and routes.
INSERT_FEED = "insert-segment"
REMOVE_FEED = "remove-segment"
JOURNEY_FEED = "journey"

# Default batch sizes: cache messages carry 5000 ids, journey calls 8000.
CACHE_BATCH = 5000
JOURNEY_BATCH = 8000

ROUTE_TEMPLATE = "https://{host}/nonprofit/{nonprofit_id}/segments/cache-sync/{feed}"

FEED_ROWS = {
    "insert": lambda: F.col("change") == "added",
    "remove": lambda: F.col("change") == "removed",
    "journey": lambda: F.col("journey"),
}
OUTBOX_FEED = {"insert": INSERT_FEED, "remove": REMOVE_FEED, "journey": JOURNEY_FEED}
DEFAULT_BATCH = {"insert": CACHE_BATCH, "remove": CACHE_BATCH, "journey": JOURNEY_BATCH}


def feed_members(diff: DataFrame, feed: str) -> DataFrame:
    """The members of one feed; the diff holds each only once."""
    if feed not in FEED_ROWS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(FEED_ROWS)}")
    return diff.where(FEED_ROWS[feed]()).select(*SEG, "supporter_id")


def id_groups(diff: DataFrame, feed: str) -> DataFrame:
    """Per segment, the ascending distinct ids of one feed (a report, not a feed input).

    One task holds all ids of a segment, and a row can't exceed 2 GB: about 264
    million ids, or fewer if the task's memory ends first. :func:`id_batches`
    gives the same ids of segments of any size, in slices that all tasks compute.
    """
    return (feed_members(diff, feed).groupBy(*SEG)
            .agg(F.sort_array(F.collect_list("supporter_id")).alias("supporter_ids")))


def positions(members: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``position``: 1-based rank of ``supporter_id`` within its segment.

    The rows are range-partitioned on (segment, id), sorted, numbered within
    their partition and checkpointed, so each partition holds a contiguous,
    stable slice of ids. A running sum over the rows per partition and segment
    tells how far each slice's numbers lie from its positions. The rows are
    shuffled once, and no task ever sorts more than one range partition.
    """
    spark = members.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (members.repartitionByRange(n, *SEG, "supporter_id")
              .sortWithinPartitions(*SEG, "supporter_id")
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_number"))
              .checkpoint(eager=True))
    slices = ranged.groupBy("_part", *SEG).agg(F.count(F.lit(1)).alias("_rows"),
                                               F.min("_number").alias("_first"))
    before = Window.partitionBy(*SEG).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    shifts = slices.select("_part", *SEG, (earlier + 1 - F.col("_first")).alias("_shift"))
    return (ranged.join(shifts, ["_part", *SEG])
            .select(*members.columns, (F.col("_number") + F.col("_shift")).alias("position")))


def id_batches(diff: DataFrame, feed: str, batch_size: int | None = None) -> DataFrame:
    """Numbered slices of at most ``batch_size`` ascending ids per segment."""
    n = int(batch_size or DEFAULT_BATCH[feed])
    if n <= 0:
        raise ValueError("batch size must be positive")
    return cut(feed_members(diff, feed), n).select(F.lit(feed).alias("feed"), "*")


def cut(members: DataFrame, n: int) -> DataFrame:
    """Each segment's members in numbered slices of at most ``n`` ascending ids."""
    ranked = positions(members)
    return (ranked.withColumn("batch_idx", F.floor((F.col("position") - 1) / n).cast("bigint") + 1)
            .groupBy(*SEG, "batch_idx")
            .agg(F.count(F.lit(1)).cast("bigint").alias("batch_size"),
                 F.sort_array(F.collect_list("supporter_id")).alias("supporter_ids")))


def route(host: str, feed_name: str) -> F.Column:
    """Per-tenant cache route for a feed."""
    return F.format_string(
        ROUTE_TEMPLATE.format(host=host.replace("%", "%%"), nonprofit_id="%d", feed=feed_name),
        F.col("nonprofit_id"))


def cache_payload() -> F.Column:
    """``{"segmentId":"<id>","supporterIds":["<id>",...]}``: ids as strings, no tenant."""
    return F.to_json(F.struct(
        F.col("segment_id").cast("string").alias("segmentId"),
        F.transform("supporter_ids", lambda x: x.cast("string")).alias("supporterIds")))


def journey_payload() -> F.Column:
    """``{"nonprofitId":n,"segmentId":n,"supporterIds":[n,...]}``: ids as numbers."""
    return F.to_json(F.struct(
        F.col("nonprofit_id").alias("nonprofitId"),
        F.col("segment_id").alias("segmentId"),
        F.col("supporter_ids").alias("supporterIds")))


def cache_outbox(batches: DataFrame, run_id: str, host: str, feed_name: str) -> DataFrame:
    """One cache message per batch, with its per-tenant route."""
    return batches.select(F.lit(run_id).alias("run_id"), F.lit(feed_name).alias("feed"),
                          *SEG, "batch_idx", "batch_size", route(host, feed_name).alias("route"),
                          cache_payload().alias("payload"))


def journey_outbox(batches: DataFrame, run_id: str, function_name: str) -> DataFrame:
    """One journey call per batch; the route is the function to invoke."""
    return batches.select(F.lit(run_id).alias("run_id"), F.lit(JOURNEY_FEED).alias("feed"),
                          *SEG, "batch_idx", "batch_size", F.lit(function_name).alias("route"),
                          journey_payload().alias("payload"))


def normalise_operation(operation: str | None) -> str | None:
    """Trimmed, lower-cased feed operation, or None when it is not a cache feed."""
    op = (operation or "").strip().lower()
    return op if op in (INSERT_FEED, REMOVE_FEED) else None


def feed_routes(run_tenants: DataFrame, operation: str, host: str) -> DataFrame:
    """The route of an accepted cache operation for every tenant; nothing otherwise."""
    feed = normalise_operation(operation)
    df = run_tenants.select("nonprofit_id")
    if feed is None:
        df = df.where(F.lit(False))
        feed = ""
    return df.select("nonprofit_id", F.lit(feed).alias("feed"), route(host, feed).alias("route"))


def batch_plan(diff: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Per tenant and feed: segments, batches, ids and the largest batch, from counts alone."""
    n, size = F.col("n"), F.col("size")
    feeds = F.array(*[F.when(FEED_ROWS[f](), F.struct(F.lit(OUTBOX_FEED[f]).alias("feed"), F.lit(k).alias("size")))
                      for f, k in sizes.items()])
    counts = (diff.select(*SEG, F.explode(F.array_compact(feeds)).alias("in")).select(*SEG, "in.*")
              .groupBy(*SEG, "feed", "size").agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("nonprofit_id", "feed")
            .agg(F.count(F.lit(1)).cast("bigint").alias("segments"),
                 F.sum(F.ceil(n / size)).cast("bigint").alias("batches"),
                 F.sum(n).cast("bigint").alias("ids"),
                 F.max(F.least(n, size)).cast("bigint").alias("largest_batch")))


# Reference SQL (DuckDB) for the routes of the default cache insert feed.
DEFAULT_INSERT_ROUTES_SQL = """
SELECT DISTINCT nonprofit_id, 'insert-segment' AS feed,
       'https://segments.example.org/nonprofit/' || CAST(nonprofit_id AS VARCHAR)
       || '/segments/cache-sync/insert-segment' AS route
FROM tenants WHERE is_active
"""
