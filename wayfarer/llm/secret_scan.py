"""Secrets in texts: those that tell themselves, and parts that only together make a credential."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import id_and_text

# Reported wherever they stand: a pattern, the group that is measured, and its least length.
CERTAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Weak candidates, reported only as part of a credential.
GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
WEAK = re.compile(
    rf"""(?<![A-Za-z0-9_])(?:
    (?P<identifier>(?i:user(?:_?name)?|login|client_?id|account_?id|access_?key(?:_?id)?){GIVEN}[A-Za-z0-9@._+-]{{3,}})
    |(?P<key>(?i:pass|pwd|key|private_?key|auth){GIVEN}[A-Za-z0-9+/_.=-]{{6,}}|(?P<random>[A-Za-z0-9+/]{{40}}(?![A-Za-z0-9+/=_-])))
    |(?P<endpoint>(?:https?|ftps?|s3|amqps?|rediss?|mysql|postgres(?:ql)?|mongodb(?:\+srv)?)://[^\s"'<>]+
        |(?i:host|server|endpoint){GIVEN}[A-Za-z0-9.-]{{3,}}))""",
    re.ASCII | re.VERBOSE,
)
# Lower-case letters that a match must hold. Looking for them first is faster than the patterns.
ASSIGNED, IDENTIFYING = ("passw", "secret", "token", "api"), ("user", "login", "client", "account", "access", "akia")
KINDS = [*CERTAIN, "identifier", "key", "endpoint"]
IDENTIFIERS, SECRETS = {"access", "identifier"}, {"assign", "hex", "key"}
_certain = {kind: (re.compile(pattern, re.ASCII), group, least) for kind, (pattern, group, least) in CERTAIN.items()}

Span = tuple[int, int, str]  # start, end, kind


def certain_spans(text: str, lower: str) -> list[Span]:
    """Secrets that need no other part, kind by kind, each leftmost first and without overlaps within a kind."""
    return [
        (*m.span(), kind)
        for kind, (pattern, group, least) in _certain.items()
        if kind != "assign" or any(word in lower for word in ASSIGNED)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]


def weak_spans(text: str, certain: list[Span]) -> list[Span]:
    """Candidates outside the certain spans. A long random string must mix upper case, lower case and digits."""
    certain = sorted(certain)
    starts, reached = [s[0] for s in certain], list(accumulate((s[1] for s in certain), max))
    found = []
    for m in WEAK.finditer(text):
        start, end = m.span()
        before = bisect_left(starts, end)
        if before and reached[before - 1] > start:
            continue
        if m["random"] and not all(re.search(p, m["random"]) for p in ("[a-z]", "[A-Z]", "[0-9]")):
            continue
        found.append((start, end, m.lastgroup))
    return found


def nearest(text: str, part: Span, others: list[Span], starts: list[int], reach: int) -> Span | None:
    """The closest of ``others`` (in order) in the same scope: at most ``reach`` characters off, with no blank line between."""
    at, best = bisect_left(starts, part[0]), None
    for left, right in [(x, part) for x in others[max(0, at - 1) : at]] + [(part, x) for x in others[at : at + 1]]:
        gap = max(0, right[0] - left[1])
        if gap <= reach and (best is None or gap < best[0]) and not re.search(r"\n[^\S\n]*\n", text[left[1] : right[0]]):
            best = gap, left if right is part else right
    return best and best[1]


def link_parts(text: str, reach: int = 300) -> tuple[list[Span], list[tuple[Span, Span, Span | None]]]:
    """All reported spans of a text in order, and its credentials as (secret, identifier, endpoint or None).

    Each secret joins the nearest identifier in its scope, and the pair the
    nearest endpoint. Weak candidates in no credential are not reported.
    """
    lower = text.lower()
    certain = certain_spans(text, lower)
    possible = any(word in lower for word in IDENTIFYING)
    parts = sorted(certain + weak_spans(text, certain)) if possible else []
    identifiers = [p for p in parts if p[2] in IDENTIFIERS]
    credentials = []
    if identifiers:
        endpoints = [p for p in parts if p[2] == "endpoint"]
        id_starts, end_starts = [p[0] for p in identifiers], [p[0] for p in endpoints]
        for secret in parts:
            if secret[2] in SECRETS and (identifier := nearest(text, secret, identifiers, id_starts, reach)):
                credentials.append((secret, identifier, nearest(text, secret, endpoints, end_starts, reach)))
    linked = {part for credential in credentials for part in credential if part}
    return sorted(linked.union(certain), key=lambda s: (s[0], KINDS.index(s[2]), s[1])), credentials


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
CREDENTIAL = pa.struct([("secret", SPAN), ("identifier", SPAN), ("endpoint", SPAN)])


def find_secrets(docs: DataFrame, reach: int = 300, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its secrets and the credentials they belong to.

    Returns ``doc_id``, ``spans`` (``kind``, ``start``, ``end`` in code points,
    end exclusive, in order) and ``credentials`` (structs of the spans
    ``secret``, ``identifier`` and ``endpoint``, the last null if none is near).
    Kinds ``assign``, ``access`` and ``hex`` are always reported; ``identifier``,
    ``key`` and ``endpoint`` only where an identifier and a secret stand within
    ``reach`` characters and no blank line parts them. Null and empty texts have
    empty lists; ids may be null or repeat; other columns are ignored.
    """

    def run(batches):
        record = lambda s: s and {"kind": s[2], "start": s[0], "end": s[1]}
        for batch in batches:
            found = [link_parts(text.as_py(), reach) for text in batch.column("text")]
            spans = pa.array([[record(s) for s in spans] for spans, _ in found], pa.list_(SPAN))
            linked = [[dict(zip(("secret", "identifier", "endpoint"), map(record, c))) for c in credentials] for _, credentials in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), spans, pa.array(linked, pa.list_(CREDENTIAL))], ["doc_id", "spans", "credentials"]
            )

    span = "struct<kind: string, start: long, end: long>"
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run,
        f"doc_id long, spans array<{span}>, credentials array<struct<secret: {span}, identifier: {span}, endpoint: {span}>>",
    )


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the certain kinds, a digest of their places, and every place as ``kind:start:end``."""
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        F.size("credentials").cast("long").alias("n_credentials"),
    )
