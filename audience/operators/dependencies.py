"""Which segments a filter reads, and the order in which segments must run.

A filter over ``membership_read`` reads the segments that its constant
conditions on ``nonprofit_id`` and ``segment_id`` admit. Spark's optimizer moves
these conditions down to the table, where they are read off the plan, however
the filter's author wrote them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience.functions.columns import SEG
from audience.operators.filters import Definition, analyse, filter_views, quiet_query_errors
from audience.plans.store import sized
from audience.sources.tables import SCHEMAS, Tables

Key = tuple[int, int]


def _nodes(plan, above=None) -> Iterator[tuple]:
    """Each node of a plan, subqueries included, with the one above it."""
    yield plan, above
    for below in (plan.children(), plan.subqueries()):
        for i in range(below.size()):
            yield from _nodes(below.apply(i), plan)


def _key_conditions(condition) -> list[str]:
    """The parts of a condition that only concern a segment's key."""
    if condition.getClass().getSimpleName() == "And":
        return _key_conditions(condition.left()) + _key_conditions(condition.right())
    names = condition.references().toSeq()
    names = {names.apply(i).name().lower() for i in range(names.size())}
    # The table's name in the filter means nothing outside of it.
    text = re.sub(r"(?:[\w`]+\.)+`?(nonprofit_id|segment_id)\b`?", r"\1", condition.sql(), flags=re.IGNORECASE)
    return [text] if names and names <= set(SEG) else []


def _admitted(frame: DataFrame) -> list[str]:
    """A condition on segment keys for each place where a filter reads membership."""
    found = []
    for node, above in _nodes(frame._jdf.queryExecution().optimizedPlan()):
        output = node.output()
        names = {output.apply(i).name().lower() for i in range(output.size())}
        if not node.children().size() and "segment_id" in names:
            filtered = above is not None and above.getClass().getSimpleName() == "Filter"
            found.append(" AND ".join((_key_conditions(above.condition()) if filtered else []) or ["true"]))
    return found


def segments_read(spark: SparkSession, tables: Tables, definitions: list[Definition], keys: list[Key]) -> dict[Key, set[Key]]:
    """Those of the segments ``keys`` that each filter reads; filters that don't analyse read none."""
    known = spark.createDataFrame(keys, "nonprofit_id bigint, segment_id bigint")
    # A small stand-in, as the plan of the real table may have filters of its own.
    stand_in = known.select(*SEG, *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["membership"].fields[2:]])
    asked = []
    with filter_views(tables.with_frames(membership_read=sized(stand_in, "segment-keys"))) as views, quiet_query_errors():
        for d in definitions:
            if d.sql and "membership_read" in d.sql.lower():
                found = analyse(spark, d, views)
                if found.frame is not None:
                    asked += [known.where(text).select(F.lit(d.nonprofit_id).alias("reader_tenant"), F.lit(d.segment_id).alias("reader"), *SEG)
                              for text in _admitted(found.frame)]
    reads: dict[Key, set[Key]] = {}
    if asked:
        for r in reduce(DataFrame.union, asked).distinct().collect():  # catalog keys only
            reads.setdefault((r.reader_tenant, r.reader), set()).add((r.nonprofit_id, r.segment_id))
    return reads


def running_order(keys: list[Key], reads: dict[Key, set[Key]]) -> dict[Key, tuple[int, bool]]:
    """Each segment's layer, counted from 1, and whether it reads itself, directly or through others.

    Segments that read each other in a circle share a layer. Any other segment
    comes after all that it reads.
    """
    after: list[Key] = []
    seen: set[Key] = set()
    for root in keys:
        path = [] if root in seen else [(root, iter(sorted(reads.get(root, ()))))]
        seen.add(root)
        while path:
            following = next((k for k in path[-1][1] if k not in seen), None)
            if following is None:
                after.append(path.pop()[0])
            else:
                seen.add(following)
                path.append((following, iter(sorted(reads.get(following, ())))))
    readers: dict[Key, set[Key]] = {}
    for reader, sources in reads.items():
        for source in sources:
            readers.setdefault(source, set()).add(reader)
    circle: dict[Key, Key] = {}
    members: dict[Key, list[Key]] = {}
    for root in reversed(after):
        queue = [root]
        while queue:
            key = queue.pop()
            if key not in circle:
                circle[key] = root
                members.setdefault(root, []).append(key)
                queue += readers.get(key, ())
    layer: dict[Key, int] = {}
    for root in reversed(list(members)):
        below = {circle[s] for k in members[root] for s in reads.get(k, ())} - {root}
        layer[root] = 1 + max((layer[b] for b in below), default=0)
    return {k: (layer[circle[k]], len(members[circle[k]]) > 1 or k in reads.get(k, ())) for k in keys}
