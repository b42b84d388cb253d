"""Finding credentials, also those that only their neighbours give away.

Three patterns are secrets by themselves: assignments to a telling name,
access key ids and long hexadecimal strings. Credentials often come in parts,
though: an identifier, a secret without a telling name, and the endpoint that
both open. Those weaker parts are reported only where one scope holds a secret
and something that it goes with. The scopes of a text are its paragraphs,
divided by empty lines; one sweep over the sorted spans links the parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from audience.llm.batches import map_texts

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: URLs of common services, and those of any scheme that hold a login.
ENDPOINT = re.compile(
    r"(?:\b(?:https?|s3|ftp|sftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)"
    r"|(?<![A-Za-z0-9+.-])(?:jdbc:)?[A-Za-z][A-Za-z0-9+.-]*(?=://[^\s\"'<>|/?#]*@))"
    r"://[^\s\"'<>|]+"
)
#: The user and the password in a URL.
LOGIN = re.compile(r"://([^/?#:@]*)(?::([^/?#]*))?@")
IDENTIFIER = re.compile(
    r"\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)[\"']?\x20*[:=]\x20*[\"']?[\w.@+-]{3,}",
    re.IGNORECASE | re.ASCII,
)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

#: The kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")
BASE_KINDS = KINDS[:3]
#: The part that each kind can play in a credential.
ROLE = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

Span = tuple[int, int, str]

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())])
FIELDS = StructType(
    [StructField("spans", ArrayType(SPAN)), StructField("credentials", ArrayType(ArrayType(SPAN))), StructField("masked", StringType())]
)


def base_spans(text: str) -> list[Span]:
    """Spans that are secrets by themselves, non-overlapping within each kind."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        lower = text.lower()
        if any(name in lower for name in NAMES):
            found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def mixed(part: str) -> bool:
    """Whether small and capital letters and digits all occur, as in generated secrets."""
    return all(re.search(some, part) for some in ("[a-z]", "[A-Z]", "[0-9]"))


def login_spans(text: str, url: Span) -> list[Span]:
    """The users and passwords in a URL; a generated key in place of a user is a secret."""
    found: list[Span] = []
    for m in LOGIN.finditer(text, url[0], url[1]):
        if m[1]:
            key = not m[2] and OPAQUE.fullmatch(m[1]) and mixed(m[1])
            found.append((*m.span(1), "opaque" if key else "identifier"))
        if m[2]:
            found.append((*m.span(2), "opaque"))
    return found


def apart(spans: Sequence[Span], taken: Sequence[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken)
    starts = [s[0] for s in taken]
    reached = [0, *accumulate((s[1] for s in taken), max)]
    return [s for s in spans if reached[bisect_left(starts, s[1])] <= s[0]]


def weak_spans(text: str, base: Sequence[Span]) -> list[Span]:
    """Spans that may be part of a credential.

    Logins in URLs are parts of their own; the rest of a URL is an address and
    holds no secrets but those with a telling name or form.
    """
    urls: list[Span] = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)] if "://" in text else []
    named = [part for url in urls for part in login_spans(text, url)]
    if ":" in text or "=" in text:
        named += apart([(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)], [*base, *named])
    if not urls and not named and not base:
        return []
    opaque = [(*m.span(), "opaque") for m in OPAQUE.finditer(text) if mixed(m[0])]
    return [*urls, *named, *apart(opaque, [*base, *urls, *named])]


def linked(text: str, spans: Sequence[Span]) -> list[list[Span]]:
    """Credentials: all parts in one scope, if a secret and an identifier or endpoint are among them.

    Which of several logins a secret belongs to can't be told from the text,
    so they stay together. An identifier with an endpoint opens nothing.
    """
    ends = [m.start() for m in SCOPE_END.finditer(text)]
    scopes = [list(parts) for _, parts in groupby(sorted(spans), lambda s: bisect_right(ends, s[0]))]
    roles = [{ROLE[s[2]] for s in parts} for parts in scopes]
    return [parts for parts, found in zip(scopes, roles) if "secret" in found and len(found) > 1]


def scan(text: str) -> tuple[list[Span], list[list[Span]]]:
    """All reported spans, by start and kind, and the credentials they form."""
    base = base_spans(text)
    weak = weak_spans(text, base)
    credentials = linked(text, [*base, *weak]) if weak or len(base) > 1 else []
    spans = {*base, *(part for parts in credentials for part in parts)}
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])), credentials


def mask(text: str, spans: Sequence[Span], by: str = "[secret]") -> str:
    """The text with every span but endpoints replaced; overlapping ones become one."""
    out, done = [], 0
    for start, end, _ in sorted(s for s in spans if s[2] != "endpoint"):
        if start >= done:
            out += [text[done:start], by]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_secrets(
    rows: DataFrame, text: str = "text", output: str = "secrets", keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with a struct of the ``spans``, the linked ``credentials`` and the ``masked`` text.

    Positions count code points and ends are exclusive. ``masked`` is null
    where nothing is to be masked. Null and empty texts have no spans. Every
    row is returned, repeated ones as often as they occur.
    """

    def start():
        def work(texts: pa.Array) -> dict:
            out: dict[str, list] = {"spans": [], "credentials": [], "masked": []}
            for value in texts:
                value = value.as_py() or ""
                spans, credentials = scan(value)
                named = lambda parts: [{"start": a, "end": b, "kind": kind} for a, b, kind in parts]
                out["spans"].append(named(spans))
                out["credentials"].append([named(parts) for parts in credentials])
                out["masked"].append(mask(value, spans) if any(s[2] != "endpoint" for s in spans) else None)
            return out

        return work

    return map_texts(rows, text, output, FIELDS, start, keep)
