"""Evaluating stored segment filters.

A segment's filter is Spark SQL text that reads ``supporters``, ``gifts``,
``activities`` and ``membership_read`` and returns a ``supporter_id`` column.
Evaluation has three phases:

1. **Analysis** (driver, metadata only). Filters that differ only in their
   literals are joined into one query (see :mod:`audience.operators.templates`),
   so scans of the tables grow with the different templates, not with the
   segments. Any other text is wrapped as a derived table of its own. Parse
   errors, unknown names and a missing or unusable ``supporter_id`` column are
   recorded per segment without running anything.
2. **Execution in bounded groups.** The healthy queries are stamped with
   their tenant and segment, unioned a group at a time, and reduced to a
   *profile*: one row per (segment, id) with the number of output rows that
   carried it (partial aggregation runs before the shuffle). Each group is
   written once. A group that fails at run time is split in halves until the
   failing filters are isolated, so one bad filter costs ``O(log group)``
   extra jobs and never fails the others. Only faults of storage or of the
   cluster stop the run; any other error belongs to the filter that raised it.
3. **Validation.** A filter that returned a NULL id or one that cannot be read
   as BIGINT fails its segment (the change tables declare ids NOT NULL).

Every filter runs exactly once; the profile answers the match, duplicate,
invalid-id and preview questions without re-running it.
"""

from __future__ import annotations

import itertools
import logging
import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience.functions.columns import KEY, SEG
from audience.operators import templates
from audience.plans.store import scratch_path, sized
from audience.sources.tables import FILTER_TABLES

# Kinds of profile rows.
OK, NULL_ID, BAD_ID = 0, 1, 2

PROFILE_SCHEMA = T.StructType([
    T.StructField("nonprofit_id", T.LongType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("supporter_id", T.LongType()),
    T.StructField("raw_id", T.StringType()),
    T.StructField("n", T.LongType()),
])

# Queries run together in one Spark job. Small groups keep the cost of
# isolating a run-time failure low; several groups run at once so the
# cluster stays busy while the driver plans the next ones.
DEFAULT_GROUP_SIZE = 3
DEFAULT_CONCURRENCY = 16
# Filters of one template in one query, at most.
MOST_JOINED = 1_000


@dataclass(frozen=True)
class Definition:
    nonprofit_id: int
    segment_id: int
    sql: str

    @property
    def key(self) -> tuple[int, int]:
        return (self.nonprofit_id, self.segment_id)


@dataclass
class Failure:
    problem: str          # parse | analysis | no_supporter_id | runtime | invalid_ids
    message: str


@dataclass
class Evaluation:
    """Result of running a set of filters once."""

    spark: SparkSession
    profile: DataFrame                       # PROFILE_SCHEMA rows of the healthy runs
    failures: dict[tuple[int, int], Failure] = field(default_factory=dict)
    evaluated: list[Definition] = field(default_factory=list)

    def ok_keys(self) -> list[tuple[int, int]]:
        return [d.key for d in self.evaluated if d.key not in self.failures]

    def failures_frame(self) -> DataFrame:
        rows = [(k[0], k[1], f.problem, f.message) for k, f in self.failures.items()]
        return self.spark.createDataFrame(
            rows, "nonprofit_id bigint, segment_id bigint, problem string, error_details string")

    def ok_frame(self) -> DataFrame:
        """Succeeded segment keys."""
        return sized(segment_frame(self.spark, self.ok_keys()), "succeeded")

    def matches(self) -> DataFrame:
        """Distinct ``(nonprofit_id, segment_id, supporter_id)`` of segments that succeeded."""
        return (self.profile.where(F.col("kind") == OK)
                .join(self.ok_frame(), list(SEG), "left_semi")
                .select(*KEY))


@contextmanager
def filter_views(tables):
    """Views of the tables that filters read, by table, under names no other run uses.

    They are needed only while filters are analysed.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in FILTER_TABLES}
    try:
        for name, view in views.items():
            tables[name].createOrReplaceTempView(view)
        yield views
    finally:
        for view in views.values():
            tables.spark.catalog.dropTempView(view)


def _over(views: dict[str, str], query: str) -> str:
    """The query, in which the names of the filters' tables stand for the given views."""
    named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
    return f"WITH {named} {query}"


def wrap(sql: str, views: dict[str, str]) -> str:
    """The filter as a derived table; its own lines keep trailing comments harmless.

    Wrapping also means only a query can be run: a statement such as
    ``DROP TABLE`` does not parse inside ``FROM (...)``.
    """
    return _over(views, f"SELECT * FROM (\n{sql}\n) AS segment_filter")


def _id_expression(dtype: T.DataType, c: F.Column) -> F.Column | None:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("bigint")
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return c.try_cast("bigint")
    if isinstance(dtype, T.StringType):
        return c.try_cast("bigint")
    return None


@dataclass
class Analysed:
    definitions: list[Definition]            # one, or several of one template
    frame: DataFrame | None = None           # stamped (nonprofit_id, segment_id, raw, sid)
    failure: Failure | None = None


# Errors that files, the network or the cluster raise, as against those of expressions.
_OUTAGE_CLASS = re.compile(r"java\.(io|net|nio)\.|org\.apache\.hadoop\.|java\.util\.concurrent\.")
_OUTAGE_TEXT = re.compile(r"SQLSTATE: ?(KD|08)\w*\s*$|unrelated to the running tasks|FetchFailed"
                          r"|(SparkContext|Job \d+|Stage \d+) (was|has been|is being)? ?(shut down|stopped|cancelled)")


def _causes(e: Exception) -> list[tuple[str, str]]:
    """Class and message of an error and of those behind it, as Spark's JVM has them."""
    cause = getattr(e, "_origin", None) or getattr(e, "java_exception", None)
    found = []
    while cause is not None and len(found) < 20:
        found.append((cause.getClass().getName(), str(cause.getMessage() or "")))
        cause = cause.getCause()
    return found


def is_filter_fault(e: Exception) -> bool:
    """Whether the filter's own text caused the error, not storage or the cluster."""
    if isinstance(e, (ParseException, AnalysisException)):
        return True
    causes = _causes(e)
    return bool(causes) and not any(_OUTAGE_CLASS.match(name) or _OUTAGE_TEXT.search(text) for name, text in causes)


def fault_text(e: Exception, sql: str) -> str:
    """What is wrong with a filter: the kind of error and the filter's line, if Spark tells it.

    The text is the same whenever the filter fails in the same way. It therefore
    leaves out values from the data, which depend on the row that failed first.
    """
    said = str(e)
    if isinstance(e, (ParseException, AnalysisException)):
        text = re.sub(r"\b(\w+)_[0-9a-f]{32}\b", r"\1", said.partition("SQLSTATE")[0]).strip()
    else:
        name, message = _causes(e)[-1]
        condition = re.match(r"\[([A-Z0-9_.]+)\]", message)
        text = condition[1] if condition else name
    line = re.search(r"\bline (\d+),? pos", said)
    # The first line of the query is not the filter's.
    own = sql.splitlines()[int(line[1]) - 2:int(line[1]) - 1] if line and int(line[1]) > 1 else []
    return f"{text} in: {own[0].strip()}" if own else text


def _stamped(df: DataFrame, nonprofit_id: F.Column, segment_id: F.Column) -> DataFrame | Failure:
    """The ids that a filter returns, with their segment; or why it has none."""
    fields = [f for f in df.schema.fields if f.name.lower() == "supporter_id"]
    if not fields:
        return Failure("no_supporter_id", "the filter returns no supporter_id column")
    if len(fields) > 1:
        return Failure("analysis", "the filter returns more than one supporter_id column")
    raw = df[fields[0].name]
    sid = _id_expression(fields[0].dataType, raw)
    if sid is None:
        return Failure("no_supporter_id",
                       f"supporter_id has type {fields[0].dataType.simpleString()}, not an integer or text")
    return df.select(nonprofit_id.cast("bigint").alias("nonprofit_id"), segment_id.cast("bigint").alias("segment_id"),
                     raw.cast("string").alias("raw_id"), sid.alias("supporter_id"))


def analyse(spark: SparkSession, definition: Definition, views: dict[str, str]) -> Analysed:
    """Analyse one filter without running it; it may use the parameter ``:nonprofit_id``."""
    if definition.sql is None or not definition.sql.strip():
        return Analysed([definition], failure=Failure("parse", "the filter text is empty"))
    # Given parameters, Spark no longer tells where a text fails to parse.
    args = {"nonprofit_id": definition.nonprofit_id} if ":nonprofit_id" in definition.sql.lower() else None
    try:
        df = spark.sql(wrap(definition.sql, views), args=args)
    except Exception as e:
        if not is_filter_fault(e):
            raise
        problem = "parse" if isinstance(e, ParseException) else "analysis"
        return Analysed([definition], failure=Failure(problem, fault_text(e, definition.sql)))
    found = _stamped(df, F.lit(definition.nonprofit_id), F.lit(definition.segment_id))
    if isinstance(found, Failure):
        return Analysed([definition], failure=found)
    return Analysed([definition], frame=found)


def _analyse_unit(spark: SparkSession, unit: list[Definition], views: dict[str, str]) -> list[Analysed]:
    """Analyse filters of one template as one query, or each alone if Spark can't join them."""
    if len(unit) > 1:
        query = templates.joined([(d.nonprofit_id, d.segment_id, d.sql) for d in unit])
        try:
            df = spark.sql(_over(views, query))
            found = _stamped(df, F.col("filter_tenant"), F.col("filter_segment"))
        except Exception as e:
            if not is_filter_fault(e):
                raise
        else:
            if not isinstance(found, Failure):
                return [Analysed(unit, frame=found)]
    return [analyse(spark, d, views) for d in unit]


def _units(definitions: list[Definition]) -> list[list[Definition]]:
    """The definitions by template; those that must run alone are units of their own."""
    by_template: dict[object, list[Definition]] = defaultdict(list)
    for d in definitions:
        found = templates.split(d.sql) if d.sql else None
        by_template[found[0] if found else d].append(d)
    return [same[i:i + MOST_JOINED] for same in by_template.values() for i in range(0, len(same), MOST_JOINED)]


def _profile_of(frames: list[DataFrame]) -> DataFrame:
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    kind = (F.when(F.col("raw_id").isNull(), F.lit(NULL_ID))
            .when(F.col("supporter_id").isNull(), F.lit(BAD_ID))
            .otherwise(F.lit(OK)))
    return (union.select("nonprofit_id", "segment_id", kind.alias("kind"), "supporter_id",
                         F.when(kind == BAD_ID, F.col("raw_id")).alias("raw_id"))
            .groupBy("nonprofit_id", "segment_id", "kind", "supporter_id", "raw_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _run_groups(spark: SparkSession, items: list[Analysed], base: str, views: dict[str, str],
                failures: dict, counter) -> list[str]:
    """Write the profile of ``items``; bisect on run-time failure. Returns written paths."""
    if not items:
        return []
    path = f"{base}/group-{next(counter)}"
    try:
        _profile_of([a.frame for a in items]).write.mode("errorifexists").parquet(path)
        return [path]
    except Exception as e:
        if not is_filter_fault(e):
            raise
        if len(items) > 1:
            halves = items[:len(items) // 2], items[len(items) // 2:]
        elif len(own := items[0].definitions) > 1:
            halves = [_analyse_unit(spark, part, views) for part in (own[:len(own) // 2], own[len(own) // 2:])]
        else:
            failures[own[0].key] = Failure("runtime", fault_text(e, own[0].sql))
            return []
        return [p for half in halves for p in _run_groups(spark, half, base, views, failures, counter)]


@contextmanager
def quiet_query_errors():
    """Silence PySpark's error log for failures that are expected and recorded."""
    log = logging.getLogger("SQLQueryContextLogger")
    level = log.level
    log.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        log.setLevel(level)


def analyse_all(spark: SparkSession, views: dict[str, str], definitions: list[Definition],
                concurrency: int = DEFAULT_CONCURRENCY):
    """Analyse every definition; returns (healthy analyses, failures by key)."""
    failures: dict[tuple[int, int], Failure] = {}
    healthy: list[Analysed] = []
    with ThreadPoolExecutor(max(1, concurrency)) as pool:
        for found in pool.map(lambda unit: _analyse_unit(spark, unit, views), _units(definitions)):
            for a in found:
                if a.failure is not None:
                    failures[a.definitions[0].key] = a.failure
                else:
                    healthy.append(a)
    return healthy, failures


def evaluate(spark: SparkSession, tables, definitions: list[Definition],
             group_size: int = DEFAULT_GROUP_SIZE, validate: bool = True,
             concurrency: int = DEFAULT_CONCURRENCY) -> Evaluation:
    """Run every definition once and return its profile and failures."""
    base = scratch_path(spark, "filter-profile")
    counter = itertools.count()
    with filter_views(tables) as views, quiet_query_errors():
        healthy, failures = analyse_all(spark, views, definitions, concurrency)
        groups = [healthy[i:i + group_size] for i in range(0, len(healthy), group_size)]
        with ThreadPoolExecutor(max(1, concurrency)) as pool:
            written = list(pool.map(
                lambda g: _run_groups(spark, g, base, views, failures, counter), groups))
    paths = [p for group_paths in written for p in group_paths]
    if paths:
        profile = spark.read.schema(PROFILE_SCHEMA).parquet(*paths)
    else:
        profile = spark.createDataFrame([], PROFILE_SCHEMA)
    ev = Evaluation(spark, profile, failures, list(definitions))
    if validate:
        bad = (profile.where(F.col("kind") != OK)
               .groupBy(*SEG)
               .agg(F.sum(F.when(F.col("kind") == NULL_ID, F.col("n")).otherwise(0)).alias("nulls"),
                    F.sum(F.when(F.col("kind") == BAD_ID, F.col("n")).otherwise(0)).alias("bads"))
               .collect())
        for r in bad:
            failures[(r["nonprofit_id"], r["segment_id"])] = Failure(
                "invalid_ids",
                f"the filter returned {r['nulls']} NULL and {r['bads']} non-numeric supporter ids")
    return ev


def segment_frame(spark: SparkSession, keys, **columns) -> DataFrame:
    """A small frame of segment keys, with optional per-key literal columns."""
    names = list(columns)
    rows = [tuple(k) + tuple(columns[n][i] for n in names) for i, k in enumerate(keys)]
    schema = "nonprofit_id bigint, segment_id bigint"
    for n in names:
        sample = next((v for v in columns[n] if v is not None), "")
        schema += f", {n} {'boolean' if isinstance(sample, bool) else 'string'}"
    return spark.createDataFrame(rows, schema)


def definitions_from(rows) -> list[Definition]:
    return [Definition(int(r["nonprofit_id"]), int(r["segment_id"]), r["filter_generated_sql"])
            for r in rows]


# -- reports over an evaluation ---------------------------------------------

def invalid_ids(ev: Evaluation) -> DataFrame:
    """Segments whose filter ran but returned NULL or non-numeric ids, with counts."""
    return (ev.profile.where(F.col("kind") != OK).groupBy(*SEG)
            .agg(F.sum(F.when(F.col("kind") == NULL_ID, F.col("n")).otherwise(0)).cast("bigint")
                 .alias("null_ids"),
                 F.sum(F.when(F.col("kind") == BAD_ID, F.col("n")).otherwise(0)).cast("bigint")
                 .alias("bad_ids")))


def filter_duplicates(ev: Evaluation) -> DataFrame:
    """Succeeded filters that return some supporter more than once."""
    return (ev.profile.where(F.col("kind") == OK)
            .join(ev.ok_frame(), list(SEG), "left_semi")
            .groupBy(*SEG)
            .agg(F.sum("n").cast("bigint").alias("output_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
                 F.count(F.when(F.col("n") > 1, F.lit(1))).cast("bigint").alias("repeated_ids"))
            .where(F.col("repeated_ids") > 0))


def filter_check(spark: SparkSession, tables, definitions: list[Definition]) -> DataFrame:
    """Analyse each filter without running it; ``problem`` is NULL when it is usable."""
    with filter_views(tables) as views, quiet_query_errors():
        _, failures = analyse_all(spark, views, definitions)
    rows = [(d.nonprofit_id, d.segment_id,
             failures[d.key].problem if d.key in failures else None) for d in definitions]
    return spark.createDataFrame(rows, "nonprofit_id bigint, segment_id bigint, problem string")


def filter_preview(ev: Evaluation, supporters: DataFrame) -> DataFrame:
    """Row and id counts of every evaluated filter; NULL counts when it does not run."""
    run_failed = {k for k, f in ev.failures.items() if f.problem != "invalid_ids"}
    runs = [(d.nonprofit_id, d.segment_id, d.key not in run_failed) for d in ev.evaluated]
    seg = ev.spark.createDataFrame(runs, "nonprofit_id bigint, segment_id bigint, runs boolean")
    p = ev.profile
    counts = p.groupBy(*SEG).agg(
        F.sum("n").cast("bigint").alias("output_rows"),
        F.count(F.when(F.col("kind") != NULL_ID, F.lit(1))).cast("bigint").alias("distinct_ids"),
        F.sum(F.when(F.col("kind") == NULL_ID, F.col("n")).otherwise(0)).cast("bigint")
        .alias("null_ids"))
    owners = supporters.select("supporter_id", F.col("nonprofit_id").alias("_owner"))
    foreign = (p.where(F.col("kind") == OK).select(*SEG, "supporter_id")
               .join(owners, "supporter_id")
               .where(F.col("_owner") != F.col("nonprofit_id"))
               .groupBy(*SEG).agg(F.count(F.lit(1)).cast("bigint").alias("other_tenant_ids")))
    zero = F.lit(0).cast("bigint")
    return (seg.join(counts, list(SEG), "left").join(foreign, list(SEG), "left")
            .select(*SEG, "runs",
                    *[F.when(F.col("runs"), F.coalesce(F.col(c), zero)).alias(c)
                      for c in ("output_rows", "distinct_ids", "null_ids", "other_tenant_ids")]))


def unscoped_filters(matches: DataFrame, supporters: DataFrame) -> DataFrame:
    """Segments whose matches include supporters of other tenants (or unknown ids)."""
    owners = supporters.select("supporter_id", F.col("nonprofit_id").alias("_owner"))
    per = (matches.join(owners, "supporter_id", "left")
           .groupBy(*SEG)
           .agg(F.count(F.when(F.col("_owner").isNotNull()
                               & (F.col("_owner") != F.col("nonprofit_id")), F.lit(1)))
                .cast("bigint").alias("foreign_ids"),
                F.count(F.when(F.col("_owner").isNull(), F.lit(1))).cast("bigint").alias("unknown_ids"),
                F.count(F.lit(1)).cast("bigint").alias("total_ids")))
    return per.where(F.col("foreign_ids") > 0)


def preview_query(spark: SparkSession, tables, sql: str) -> DataFrame:
    """Any filter-style SQL over the segmentation tables, returned lazily.

    Useful to look at what a draft filter returns before it is stored; like
    stored filters, the text is wrapped as a derived table, so only a query
    can run.
    """
    with filter_views(tables) as views:
        return spark.sql(wrap(sql, views))


def repeat_counts(ev: Evaluation) -> DataFrame:
    """Per matched member, how many output rows of its filter carried it."""
    return (ev.profile.where(F.col("kind") == OK)
            .join(ev.ok_frame(), list(SEG), "left_semi")
            .select(*KEY, F.col("n").alias("repeats")))
