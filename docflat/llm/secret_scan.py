"""Secret scan: fixed patterns, and literals assigned to names that suggest a secret.

The second part reads source and configuration syntax as name-value pairs, follows constants
from name to name, and scores each literal by the names it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.llm.arrow_columns import add_arrow_columns
from docflat.llm.assignments import assigned_literals
from docflat.session import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: An XML element that holds nothing but text.
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>]*[^<>\s])\s*+</\1\s*+>", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: How strongly a part of a name, or two parts in a row, suggests a secret.
NAME_SCORES = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3,
    "credentials": 3, "apikey": 3, "api key": 3, "private key": 3, "access key": 3,
    "signing key": 3, "encryption key": 3, "token": 2, "auth": 2, "bearer": 2, "pass": 1, "key": 1,
}
#: Names that end like this hold something about a secret, or a key of another kind.
HARMLESS_ENDS = {
    "url", "uri", "host", "path", "file", "name", "id", "type", "length", "size", "ttl", "expiry", "header",
    "primary key", "foreign key", "public key", "sort key", "partition key", "cache key", "unique key",
}
MIN_SCORE = 4
#: Words and short numbers, as in ``customer_id_2024``.
_IDENTIFIER = re.compile(r"(?:[A-Za-z]+|\d{1,4})(?:[_./:-]+(?:[A-Za-z]+|\d{1,4}))*")


def name_score(name: str) -> int:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    if parts and (parts[-1] in HARMLESS_ENDS or " ".join(parts[-2:]) in HARMLESS_ENDS):
        return 0
    return max((NAME_SCORES.get(p, 0) for p in [*parts, *map(" ".join, zip(parts, parts[1:]))]),
               default=0)


def literal_score(value: str) -> int:
    """0 for what can't be a secret; up to 3 for long, mixed, evenly spread characters."""
    if len(value) < 6 or re.search(r"\s|^[<$%{]|^(.)\1*$", value) or _IDENTIFIER.fullmatch(value):
        return 0
    if "://" in value and not re.search(r"://[^/@]*:[^/@]+@", value):
        return 0
    counts = Counter(value)
    entropy = -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values())
    mixed = bool(re.search(r"\d", value)) and bool(re.search(r"[A-Za-z]", value))
    return mixed + (len(value) >= 12) + (entropy >= 3)


def named_literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    Values without quotes count if they mix letters and digits, as plain words are names of constants.
    """
    found = set()
    for literal, score in assigned_literals(text, name_score):
        weight = literal_score(literal.text)
        if weight and score + weight >= MIN_SCORE and (literal.quoted or re.search(r"\d", literal.text)):
            found.add((literal.start, literal.end))
    for match in _ELEMENT.finditer(text):
        if (score := name_score(match[1])) and (weight := literal_score(match[2])) and score + weight >= MIN_SCORE:
            found.add(match.span(2))
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all secrets, by start, then kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        patterns = sorted(spans)
        spans += [(start, 3, end) for start, end in named_literals(text)
                  if not any(a <= start and end <= b for a, _, b in patterns)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to every document.

    - assign, access, hex: matches of the fixed patterns, leftmost and non-overlapping per kind
    - named: literals assigned to a sensitive name, also through constants, outside those matches

    Null and empty texts give an empty array; repeated rows and other columns stay.
    """
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")

    def compute(batch: pa.RecordBatch) -> list[list]:
        return [[[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text or "")]
                 for text in batch.column("text").to_pylist()]]

    return add_arrow_columns(docs, T.StructType().add("secrets", T.ArrayType(span)), compute)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, spans and a digest of the pattern matches of every document."""
    docs = scan_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return docs.select(
        "doc_id", *counts,
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "named")), 256)
        .alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
