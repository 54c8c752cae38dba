"""Comparisons of communities and treatments against plain-Python versions over the same tables."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from villus.plans import otu_matrix
from villus.schemas import RANKS
from villus.sources.lab_tables import LabTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return LabTables(spark, folder)


@pytest.fixture(scope="module")
def farm_cells(spark, folder):
    return {(r.OTU, r.SampleID): r.Value for r in otu_matrix.prod_otu_long(spark, folder, None).collect()}


@pytest.fixture(scope="module")
def cells(spark, folder, farm_cells):
    return farm_cells | {(r.OTU, r.SampleID): r.Value for r in otu_matrix.pets_otu_long(spark, folder, None).collect()}


@pytest.fixture(scope="module")
def lineages(tables):
    return {r.OTU: tuple(r[rank] for rank in RANKS) for r in tables.scan("taxonomy").collect()}


def close(a, b):
    return a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9))


def mean_ranks(values):
    ranks, place = {}, 0
    for value, same in groupby(sorted(values)):
        n = len(list(same))
        ranks[value] = place + (n + 1) / 2
        place += n
    return ranks


def test_strict_pet_matrix_is_part_of_the_pet_matrix(spark, folder, tables):
    own = {r.KitID for r in tables.scan("kits_pets").collect() if r.ProjectID == "PRJ0000002"}
    samplings = {r.AnimalSampleID for r in tables.scan("animals_pets").collect() if r.KitID in own}
    full = {r.OTU: r for r in otu_matrix.pets_otu_matrix(spark, folder).collect()}
    cells = {(r.OTU, r.SampleID) for r in otu_matrix.pets_otu_long(spark, folder).collect() if r.SampleID.rstrip("F") in samplings}
    strict = {r.OTU: r for r in otu_matrix.pets_otu_matrix_strict(spark, folder).collect()}
    labels = {sample for _, sample in cells}
    assert set(strict) == {otu for otu, _ in cells}
    for otu, r in strict.items():
        assert r.Samples == {s: full[otu].Samples[s] for s in labels} and tuple(r)[2:] == tuple(full[otu])[2:]
