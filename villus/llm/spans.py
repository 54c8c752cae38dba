"""Helpers for jobs that mark spans of a text by kind."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def chosen_texts(column: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Row and text of the rows that match the RE2 pattern, found without making Python strings."""
    hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(column, pattern), False))
    for row in hits.to_pylist():
        yield row, column[row].as_py()


def apart(found: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans of `found` (in order, without overlaps) that touch none of `taken` (in order of start)."""
    kept, next_taken, reach = [], 0, 0
    for start, end in found:
        while next_taken < len(taken) and taken[next_taken][0] < end:
            reach = max(reach, taken[next_taken][1])
            next_taken += 1
        if reach <= start:
            kept.append((start, end))
    return kept


def digest_text(spans: Column) -> Column:
    """`kind:start:end` of each span in its order, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
