"""Column functions for the lab's sample ID layouts.

A farm sample ID is ``<animal id><site letter>-<assay letter>``, a pet sample
ID ``<sampling id>F-<assay letter>`` where the sampling ID is
``<pet animal id>_T<n>``.  The assays of one sample share the ID up to the
assay letter (``M`` microbiome, ``G`` gene expression, ``H`` histology).

All functions are built-in Spark expressions, so they stay inside whole-stage
code generation.  Regular expressions use ``(?d)`` (Unix lines) so that ``.``
and ``$`` treat only a line feed as a line end, the same rules the lab's ID
checks have always used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sample ID ends in capital letter, hyphen, capital letter; anchored at the
# start, with ``$`` also matching just before one final line feed.
SAMPLE_ID_PATTERN = r"(?d)^.*[A-Z]-[A-Z]$"
WHOLE_SAMPLE_ID_PATTERN = r"(?d)^.*[A-Z]-[A-Z]\z"


def strip_assay_suffix(c: Column, letter: str) -> Column:
    """Remove one final ``-<letter>`` (case-sensitive), also before a final line feed."""
    if len(letter) != 1 or not letter.isalpha():
        raise ValueError(f"assay letter must be one letter, got {letter!r}")
    return F.regexp_replace(c, F.lit(f"(?d)-{letter}$"), F.lit(""))


def strip_trailing_chars(c: Column, char: str = "F") -> Column:
    """Remove every trailing ``char`` (only that exact character)."""
    return F.rtrim(c, F.lit(char))


def drop_last_chars(c: Column, n: int) -> Column:
    """``c`` without its last ``n`` characters (code points); ``''`` if too short."""
    return F.left(c, F.length(c) - F.lit(n))


def concat_key(a: Column, b: Column) -> Column:
    """``a-b``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(a, F.lit("-"), b)


def matches_sample_pattern(c: Column) -> Column:
    """True where ``c`` ends in capital, hyphen, capital; null IDs give null (dropped by a filter)."""
    return c.rlike(SAMPLE_ID_PATTERN)


def is_whole_sample_id(c: Column) -> Column:
    """Like :func:`matches_sample_pattern`, but nothing may follow, not even a line feed."""
    return c.rlike(WHOLE_SAMPLE_ID_PATTERN)


@dataclass(frozen=True)
class IdLayout:
    """How an OTU count's sample ID encodes its animal and its matrix column.

    ``animal_cut`` characters are removed to get the animal ID, ``label_cut``
    to get the sample label that becomes a matrix column.
    """

    name: str
    animal_cut: int
    label_cut: int = 2

    def animal_id(self, sample_id: Column) -> Column:
        return drop_last_chars(sample_id, self.animal_cut)

    def label(self, sample_id: Column) -> Column:
        return drop_last_chars(sample_id, self.label_cut)


# Farm: ``AN000012345C-M`` -> animal ``AN000012345``, label ``AN000012345C``.
FARM_LAYOUT = IdLayout("prod", animal_cut=3)
# Pets: ``DG000001234_T2F-M`` -> animal ``DG000001234``, label ``DG000001234_T2F``.
PET_LAYOUT = IdLayout("pets", animal_cut=6)
