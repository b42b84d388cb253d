"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of a segment and of one member of it.
SEG = ("nonprofit_id", "segment_id")
KEY = ("nonprofit_id", "segment_id", "supporter_id")

# Statuses with which a segment is picked up by a run.
DUE_STATUSES = ("pending", "pending_error", "updated", "error")
# Statuses for which new members start no journey (a first load).
FIRST_LOAD_STATUSES = ("pending", "pending_error")
# Statuses a catalog row may legitimately carry.
KNOWN_STATUSES = ("pending", "pending_error", "updated", "error", "processing")
# Author whose segments are never run (compared case-sensitively).
SUPER_ADMIN = "superAdmin"

_EMPTY_JSON_ARRAY = r"^\s*\[\s*\]\s*$"
# Only a first sieve: a pattern with nested repetition overflows the stack on long lists.
_INT_ARRAY_TEXT = r"^\s*\[[\s0-9,-]*\]\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(deleted: str | Column = "deleted") -> Column:
    """A membership or catalog row counts when ``deleted`` is false or NULL."""
    return ~F.coalesce(col(deleted), F.lit(False))


def is_true(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(False))


def list_is_empty(list_col: str | Column = "list") -> Column:
    """NULL or an empty JSON array (white space inside allowed).

    Text that is not a JSON array counts as non-empty.
    """
    c = col(list_col)
    return c.isNull() | c.rlike(_EMPTY_JSON_ARRAY)


def parse_id_list(text: str | Column) -> Column:
    """Id-list JSON text to ``array<bigint>``, first occurrences kept in order.

    NULL text gives an empty array, a JSON array of whole numbers gives those
    numbers, and anything else (objects, strings, malformed text, numbers out
    of BIGINT range) gives NULL.
    """
    c = col(text)
    parsed = F.from_json(c, "array<bigint>")
    well_formed = c.rlike(_INT_ARRAY_TEXT) & parsed.isNotNull() & (
        F.size(F.filter(parsed, lambda x: x.isNull())) == 0)
    return (F.when(c.isNull(), F.array().cast("array<bigint>"))
            .when(well_formed, F.array_distinct(parsed)))


def ts_literal(ts) -> Column:
    """A timestamp literal for a run time given as an aware or UTC datetime."""
    import datetime as _dt

    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


# Reference SQL (DuckDB) for the catalog's id lists parsed as above: NULL gives
# an empty array, a JSON array of whole BIGINTs gives them with first
# occurrences kept in order, anything else gives NULL.
NORMALISED_IDS_SQL = r"""
WITH s AS (SELECT DISTINCT nonprofit_id, segment_id, list FROM segments),
p AS (
  SELECT *, CASE
    WHEN list IS NULL THEN []::BIGINT[]
    WHEN regexp_full_match(list, '\s*\[\s*\]\s*') THEN []::BIGINT[]
    WHEN regexp_full_match(list, '\s*\[\s*-?(0|[1-9][0-9]*)\s*(,\s*-?(0|[1-9][0-9]*)\s*)*\]\s*')
      THEN list_transform(string_split(regexp_replace(list, '[\[\]\s]', '', 'g'), ','),
                          lambda x: TRY_CAST(x AS BIGINT))
  END AS raw FROM s),
q AS (
  SELECT nonprofit_id, segment_id, list,
    CASE WHEN raw IS NULL OR list_contains(list_transform(raw, lambda x: x IS NULL), true)
         THEN NULL
         ELSE list_filter(raw, lambda x, i: list_position(raw, x) = i) END AS ids
  FROM p)
SELECT nonprofit_id, segment_id, list, ids,
       CASE WHEN ids IS NOT NULL THEN CAST(len(ids) AS BIGINT) END AS n_ids
FROM q
"""
