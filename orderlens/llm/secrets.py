"""Scan for credentials in text.

An Aho-Corasick automaton finds the keywords of all kinds in one pass. Regular expressions
are tried only where a keyword starts. Tokens that carry a checksum are reported only if it
is right. Long hexadecimal strings have no keyword, so their own pattern scans for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_WORDS = ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_")
#: Order of kinds that start at the same character. The first three need no checksum.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPAN = "array<struct<kind:string,start:int,end:int>>"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits, as such tokens carry it at their end."""
    value, out = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _automaton() -> ahocorasick.Automaton:
    """All keywords, in either case where their kind allows it."""
    found = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        for letters in product(*({c.lower(), c.upper()} for c in word)):
            found.add_word("".join(letters), ("assign", len(word)))
    for word, kind in [("AKIA", "access"), *((w, "checked") for w in CHECKED_WORDS)]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _match(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the match that starts at ``start``, and whether it counts as a secret."""
    if kind == "assign":
        return (m.end(), len(m[2]) >= 6) if (m := _ASSIGN.match(text, start)) else None
    if kind == "access":
        return (m.end(), m.end() - start >= 20) if (m := _ACCESS.match(text, start)) else None
    return (m.end(), checksum(m[1]) == m[2]) if (m := _CHECKED.match(text, start)) else None


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets in ``text``, by start and kind; matches of one kind don't overlap."""
    spans = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in automaton.iter(text):
        start = last - size + 1
        if start >= done[kind] and (m := _match(kind, text, start)):
            done[kind] = m[0]
            if m[1]:
                spans.append((kind, start, m[0]))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column) -> Column:
    """The spans of all secrets in ``text`` as an array of ``(kind, start, end)``, in code points, end exclusive."""

    @F.arrow_udf(SPAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            rows = [find_spans(x.as_py() or "", automaton) for x in texts]
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows], kind)

    return scan(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, spans)`` per row of ``docs``; a null text has no spans."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of secrets of each kind without checksum, a digest of these and all spans as text."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
