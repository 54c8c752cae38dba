"""Passwords, keys and tokens in texts: fixed patterns and unusually random strings.

Beside strings that keep to a fixed pattern, a window slides over every long
run of token characters.  Where the characters within it are as mixed as in a
random string of their class, the stretch is marked, unless it is on the
allow-list.  A placeholder word clears its own piece between separators only.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.llm import spans as marks
from villus.llm import texts

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORTH_READING = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{20}"

# Character classes, narrowest first, and the entropy in bits of a window that counts as random.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # numbers are no secrets of this kind
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[a-z]+|[A-Z][a-z]+|[A-Z]+"), None),  # words
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# Strings that look random and are none: UUIDs, paths and joined words.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"[/_=-]*([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))*[/_=-]*",
)

# Alphabets, counting and placeholders, in lower case: what is joined to them without a separator is no secret.
PLACEHOLDERS = ("abcdefgh", "01234567", "12345678", "example", "placeholder", "xxxx")
PIECE = re.compile(r"[^/_=-]+")

SPANS = "spans array<struct<kind:string,start:int,end:int,base:boolean>>"


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything that keeps to its pattern, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def random_stretches(text: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Union of the windows whose character entropy is at least `least` bits.

    Each step of the window changes two counts, so the sum of n log n is kept up to date.
    """
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n] if n < window else 0.0
        counts[char] = n + 1
        if i + 1 > window:
            old = text[i - window]
            n = counts[old]
            total -= weight[min(n, window)] - weight[n - 1]
            counts[old] = n - 1
        if i + 1 >= window and math.log2(window) - total / window >= least:
            start = i + 1 - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def without_placeholders(string: str, placeholders: tuple[str, ...]) -> list[tuple[int, str]]:
    """What is left of a string, and where, between the pieces that hold a placeholder; all of it if none does."""
    lower = string.lower()
    if not any(word in lower for word in placeholders):
        return [(0, string)]
    left = []
    for held, group in groupby(PIECE.finditer(lower), lambda piece: any(word in piece[0] for word in placeholders)):
        if not held:
            pieces = list(group)
            left.append((pieces[0].start(), string[pieces[0].start() : pieces[-1].end()]))
    return left


def random_spans(
    text: str, allowed: tuple[re.Pattern, ...], placeholders: tuple[str, ...] = PLACEHOLDERS
) -> list[tuple[int, int]]:
    """Random stretches of every candidate string that is not on the allow-list, outside of placeholders."""
    found = []
    for match in CANDIDATE.finditer(text):
        if any(a.fullmatch(match[0]) for a in allowed):
            continue
        for offset, string in without_placeholders(match[0], placeholders):
            if len(string) < WINDOW or any(a.fullmatch(string) for a in allowed):
                continue
            least = next(bits for pattern, bits in CLASSES if pattern.fullmatch(string))
            if least is not None:
                base = match.start() + offset
                found += [(base + start, base + end) for start, end in random_stretches(string, least)]
    return found


def find_secrets(
    docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, placeholders: tuple[str, ...] = PLACEHOLDERS
) -> DataFrame:
    """Add spans: array<struct<kind, start, end, base>> to the column text and the others of docs.

    Offsets are code points, `end` exclusive; spans are in order of start, then
    kind.  `base` marks those that keep to a fixed pattern; the others have kind
    `entropy` and touch none of them.  `allowed` are patterns of whole strings
    that are no secrets, `placeholders` lower-case words that clear the piece
    they stand in; neither applies to fixed patterns.  Null and empty texts have
    no spans.  Rows stay as they are; a column spans is replaced.
    """

    def find(column: pa.Array) -> list[pa.Array]:
        found: list[list[dict]] = [[] for _ in range(len(column))]
        listed = tuple(map(re.compile, allowed))
        for row, text in marks.chosen_texts(column, WORTH_READING):
            fixed = fixed_spans(text)
            taken = [(start, end) for start, _, end in fixed]
            every = fixed + [(start, 3, end) for start, end in marks.apart(random_spans(text, listed, placeholders), taken)]
            found[row] = [
                {"kind": (*KINDS, "entropy")[kind], "start": start, "end": end, "base": kind < 3}
                for start, kind, end in sorted(every)
            ]
        kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()})
        return [pa.array(found, pa.list_(kind))]

    return texts.map_texts(docs, find, SPANS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed patterns, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["base"])
    return find_secrets(docs).select(
        "doc_id",
        *(marks.count_kind(base, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(marks.digest_text(base), 256).alias("base_sha256"),
        marks.digest_text(F.col("spans")).alias("spans"),
    )
