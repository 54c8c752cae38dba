"""Conflicting records against a plain-Python version, and a case worked by hand."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.conftest import write_tables
from villus.plans.conflicts import conflicting_records
from villus.schemas import TABLES
from villus.sources.lab_tables import read_source, scan


def as_text(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return f"{value:.6f}" if isinstance(value, float) else str(value)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_conflicts_equal_those_found_row_by_row(spark, data_dir, size):
    folder, expected = f"{data_dir}/{size}", {}
    for spec in TABLES.values():
        if spec.key is None:
            continue
        values = defaultdict(set)
        for row in read_source(spark, folder, spec.name).collect():
            for c in spec.columns:
                values[row[spec.key], c.source].add(as_text(row[c.source]))
        kept = {row[spec.display_key()]: row for row in scan(spark, folder, spec.name).collect()}
        for (key, column), versions in values.items():
            if len(versions) > 1:
                ordered = sorted(versions, key=lambda v: (v is not None, v or ""))
                expected[spec.name, key, column] = (ordered, as_text(kept[key][spec.column(column).display]))
    rows = conflicting_records(spark, folder).collect()
    assert expected
    assert len(rows) == len(expected)
    assert {(r.Table, r.Key, r.Column): (r.Versions, r.Used) for r in rows} == expected


def test_null_is_a_version_and_repeats_are_none(spark, scratch):
    well = {"uniquekey": "W1", "sampleid": "A1C-G", "targetgene": "IL10"}
    sent_again = {"kitid": "K1", "projectid": "P1", "treatmentnumber": 2}
    folder = write_tables(
        spark,
        scratch,
        {
            "geneexpression": [well | {"deltacq": 1.5}, well | {"deltacq": math.nan}, well | {"deltacq": None}],
            "kits_prod": [sent_again, sent_again, {"kitid": "K2", "projectid": "P1"}],
        },
    )
    rows = conflicting_records(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("geneexpression", "W1", "deltacq", [None, "1.500000"], None)]
