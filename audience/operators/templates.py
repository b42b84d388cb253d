"""Joining filters that differ only in their literals into one query.

Segment builders write the same few filters again and again, with another
tenant, date or amount. Such filters share a *template*. Its query runs once
over a table of the differing literals, as a lateral join, so that Spark scans
the tables once for all of these segments.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_TOKEN = re.compile(r"""
    (?P<gap>\s+|--[^\n]*|/\*.*?\*/)
  | (?P<date>(?:timestamp|date)\s*'[^'\\]*')
  | (?P<name>`[^`]*`|[rx]'[^']*'|[rx]"[^"]*"|:?[^\W\d]\w*)
  | (?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
  | (?P<number>\d+(?:\.\d+)?(?![\w.]))
  | (?P<other>\w+|.)""", re.VERBOSE | re.IGNORECASE | re.DOTALL)

# Words that end a list of grouping or sorting columns, where numbers are positions.
_AFTER_BY = {"having", "order", "limit", "union", "intersect", "except", "select", "where", "rows", "range", ")"}
# What chooses among all rows of a filter, by order or by chance, keeps the filter on its own.
_CHOOSING = {"limit", "offset", "tablesample", "rand", "random", "randn", "uuid", "shuffle", "randstr", "uniform"}

_COLUMN = re.compile(r"`[^`]*`|[^\W\d]\w*")

PARAMETERS = "segment_parameters"


def split(sql: str) -> tuple[tuple[str, ...], list[tuple[int, str]]] | None:
    """The filter's tokens with a placeholder for each literal, and the literals by their place.

    Filters with equal tokens have one template. None if the filter must run alone.
    """
    tokens: list[str] = []
    literals: list[tuple[int, str]] = []
    positions = False
    for m in _TOKEN.finditer(sql):
        kind, text = m.lastgroup, m.group()
        if kind == "gap":
            continue
        word = text.lower()
        if word in _CHOOSING:
            return None
        if word == "by" or word in _AFTER_BY:
            positions = word == "by"
        if kind in ("date", "text", "number") and not positions:
            literals.append((len(tokens), text))
            tokens.append(f"<{kind}>")
        else:
            tokens.append(text if text[0] in "`'\"" or kind == "date" else word)
    return tuple(tokens), literals


def joined(filters: Sequence[tuple[int, int, str]]) -> str:
    """One query for filters ``(nonprofit_id, segment_id, sql)`` of one template.

    It returns what each filter selects, with its segment's key in the columns
    ``filter_tenant`` and ``filter_segment``.
    """
    found = [split(sql) for _, _, sql in filters]
    tokens, own = list(found[0][0]), dict(found[0][1])
    values = [dict(literals) for _, literals in found]
    differing = [at for at in own if len({v[at] for v in values}) > 1]
    for at, text in own.items():
        tokens[at] = f"{PARAMETERS}.p{differing.index(at)}" if at in differing else text
    for at in reversed([i for i, t in enumerate(tokens) if i in differing or t == ":nonprofit_id"]):
        _keep_in_filter(tokens, at)
    tokens = [f"{PARAMETERS}.filter_tenant" if t == ":nonprofit_id" else t for t in tokens]
    rows = ",\n".join(f"({', '.join([f'{tenant}L', f'{segment}L', *(v[at] for at in differing)])})"
                      for (tenant, segment, _), v in zip(filters, values, strict=True))
    names = ", ".join(["filter_tenant", "filter_segment", *(f"p{i}" for i in range(len(differing)))])
    return (f"SELECT {PARAMETERS}.filter_tenant, {PARAMETERS}.filter_segment, segment_filter.*\n"
            f"FROM VALUES {rows} AS {PARAMETERS}({names}),\nLATERAL (\n{_text(tokens)}\n) AS segment_filter")


def _keep_in_filter(tokens: list[str], at: int) -> None:
    """Put the column in ``column = <value at this place>`` into a ``coalesce`` of its own.

    Spark takes an equation of a plain column with a parameter out of a query that
    groups its rows, and applies it afterwards. Other conditions, such as those on
    dates, stay, so that each row of a table would meet the dates of all tenants.
    """
    first = at - 2
    if first < 0 or tokens[at - 1] != "=" or not _COLUMN.fullmatch(tokens[first]) or tokens[first] == "end":
        return
    while first >= 2 and tokens[first - 1] == "." and _COLUMN.fullmatch(tokens[first - 2]):
        first -= 2
    tokens[first:at - 1] = ["coalesce", "(", *tokens[first:at - 1], ")"]


def _text(tokens: list[str]) -> str:
    """Tokens as SQL; those of two characters, such as ``>=``, stay together."""
    out = ""
    for token in tokens:
        symbols = out[-1:] + token[:1]
        tight = symbols in ("<=", ">=", "<>", "!=", "==", "||", "::", "=>", "->", "&&") or "." in symbols
        out += token if tight or not out else f" {token}"
    return out
