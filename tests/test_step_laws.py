"""Laws of the build steps over the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from villus.plans import steps
from villus.sources.lab_tables import scan


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_collected_lists_are_aligned_and_complete(spark, odd):
    lists = steps.group_collect(spark, odd).collect()
    histo = scan(spark, odd, "histo").where(F.col("SampleID").isNotNull()).collect()
    assert sum(len(r["UniqueKeys"]) for r in lists) == len(histo)
    by_key = {r["UniqueKey"]: r for r in histo}
    for r in lists:
        assert r["UniqueKeys"] and len(r["UniqueKeys"]) == len(r["Scores"]) == len(r["Values"])
        assert r["UniqueKeys"] == sorted(r["UniqueKeys"])
        for key, score, value in zip(r["UniqueKeys"], r["Scores"], r["Values"]):
            src = by_key[key]
            assert (src["SampleID"], src["Score"], src["Value"]) == (r["SampleID"], score, value)


def test_animals_ranked_by_kit_nulls_last(spark, odd):
    ranked = sorted(steps.sort_animals_by_kit(spark, odd).collect(), key=lambda r: r["Rank"])
    assert [r["Rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    order = [(r["KitID"] is None, r["KitID"] or "", r["AnimalID"]) for r in ranked]
    assert order == sorted(order)
    assert {r["AnimalID"] for r in ranked} == {r["AnimalID"] for r in steps.scope_animals(spark, odd).collect()}


def test_label_tables_are_the_pivot_keys(spark, odd):
    scores = {tuple(r) for r in steps.histology_labels(spark, odd).collect()}
    keys = {k for r in steps.pivot_histology(spark, odd).collect() for k in r["Scores"]}
    assert {label for label, _ in scores} == keys
    assert all(column == label.replace(" ", "") for label, column in scores)
    genes = {r["Label"] for r in steps.gene_labels(spark, odd).collect()}
    assert genes == {k for r in steps.pivot_gene_expression(spark, odd).collect() for k in r["Genes"]}


def test_pet_join_pairs_samplings_with_their_samples(spark, odd):
    rows = steps.join_pet_samples(spark, odd).collect()
    assert rows
    for r in rows:
        sample = r["SampleID"]
        assert sample.rstrip("F") == r["AnimalSampleID"]
    assert steps.join_pet_samples(spark, odd).columns[:3] == ["AnimalSampleID", "AnimalID_x", "KitID"]


def test_coalesced_columns_prefer_the_microbiome_row(spark, odd):
    merged = {r["SampleID"]: r for r in steps.suffix_overlapping_columns(spark, odd).collect()}
    for r in steps.coalesce_columns(spark, odd).collect():
        m = merged[r["SampleID"]]
        expected = m["AnimalID_x"] if m["AnimalID_x"] is not None else m["AnimalID_y"]
        assert r["AnimalID"] == expected
        loc = m["SampleLocation_x"] if m["SampleLocation_x"] is not None else m["SampleLocation_y"]
        assert r["SampleLocation"] == loc
