"""Hand-worked cases for the four dataset builds on tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from villus.plans import otu_matrix, sample_tables

# All rows below are made up for the test: a two-study lab with farm animals
# B1-B3 and pets D1-D3, built to exercise one rule per row.
PROJECTS = [{"projectid": "PRJ1", "animaltype": "Broiler"}, {"projectid": "PRJ2", "animaltype": "Swine"}]
KITS_PROD = [{"kitid": "KIT1", "projectid": "PRJ1"}, {"kitid": "KIT2", "projectid": "PRJ2"}]
ANIMALS_PROD = [
    {"animalid": "B1", "kitid": "KIT1"},
    {"animalid": "B2", "kitid": "KIT1"},
    {"animalid": "B3", "kitid": "KIT2"},
]
MICROBIOME = [
    {"sampleid": "B1C-M", "animalid": "B1", "samplelocation": "Cecum"},
    {"sampleid": "B1I-M", "animalid": "B1", "samplelocation": None},
    {"sampleid": "B2C-M", "animalid": "B2", "samplelocation": None},
    {"sampleid": "B3C-M", "animalid": "B3", "samplelocation": "Cecum"},
    {"sampleid": "D1_T1F-M", "animalid": "D1"},
    {"sampleid": "D1_T2F-M", "animalid": "D1"},
    {"sampleid": "D2_T1F-M", "animalid": "D2"},
    {"sampleid": "D3_T1FF-M", "animalid": "D3"},
]


def h(key, sid, animal, loc, rn, score, value):
    return {"uniquekey": key, "sampleid": sid, "animalid": animal, "samplelocation": loc,
            "researchnumber": rn, "score": score, "value": value}


HISTO = [
    h("h1", "B1C-H", "B1", "Cecum", None, "Villus Height", None),
    h("h2", "B1C-H", "B1", "Cecum", "RN1", "Villus Height", 2.0),
    h("h3", "B1C-H", "B1", "Cecum", "RN2", "Villus Height", 9.0),
    h("h4", "B2C-H", "B2", "Cecum", "RN1", "Villus Height", 3.0),
    h("h5", "B1I-H", "B1", "Ileum", None, "Villus Height", 4.0),
    h("h6", "B3C-H", "B3", "Cecum", "RN1", "Necrosis", 1.0),
    h("h7", "B2I-H", "B2", "Ileum", "RN1", "Villus Height", 5.0),
    h("h8", "B1C-H", "B1", "Cecum", "RN1", "Edema", None),
]
GENES = [
    {"uniquekey": "g1", "sampleid": "B1I-G", "animalid": "B1", "samplelocation": "Ileum",
     "platecode": "PL1", "targetgene": "IL10", "deltacq": 1.5},
    {"uniquekey": "g2", "sampleid": "B1C-G", "animalid": "B1", "samplelocation": "Cecum",
     "platecode": "PL1", "targetgene": "IL10", "deltacq": 0.5},
    {"uniquekey": "g3", "sampleid": "B1C-G", "animalid": "B1", "samplelocation": "Cecum",
     "platecode": "PL2", "targetgene": "MUC2", "deltacq": 2.5},
]
KITS_PETS = [{"kitid": "PKIT1", "projectid": "PRJ1"}, {"kitid": "PKIT2", "projectid": "PRJ2"}]
ANIMALS_PETS = [
    {"animalsampleid": "D1_T1", "animalid": "D1", "kitid": "PKIT1"},
    {"animalsampleid": "D1_T2", "animalid": "D1", "kitid": "PKIT2"},
    {"animalsampleid": "D2_T1", "animalid": "D2", "kitid": "PKIT2"},
    {"animalsampleid": "D3_T1", "animalid": "D3", "kitid": "PKIT1"},
]
TAXONOMY = [
    {"otu": "OTU1", "kingdom": "Bacteria", "species": "s1"},
    {"otu": "OTU2", "kingdom": "Bacteria", "species": None},
    {"otu": "OTU3", "kingdom": "Bacteria", "species": "s3"},
]
COUNTS = [
    {"sampleid": "B1C-M", "otu": "OTU1", "value": 10.0, "uniquekey": "c1"},
    {"sampleid": "B1C-X", "otu": "OTU1", "value": 20.0, "uniquekey": "c2"},
    {"sampleid": "B2C-M", "otu": "OTU2", "value": 4.0, "uniquekey": "c3"},
    {"sampleid": "B1C-M", "otu": "OTU9", "value": 7.0, "uniquekey": "c4"},
    {"sampleid": "B1C-ctl", "otu": "OTU1", "value": 99.0, "uniquekey": "c5"},
    {"sampleid": "B3C-M", "otu": "OTU3", "value": 5.0, "uniquekey": "c6"},
    {"sampleid": "B1I-M", "otu": "OTU1", "value": None, "uniquekey": "c7"},
    {"sampleid": "D1_T1F-M", "otu": "OTU1", "value": 6.0, "uniquekey": "c8"},
    {"sampleid": "D3_T1FF-M", "otu": "OTU1", "value": 8.0, "uniquekey": "c9"},
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, folder, {
        "projects": PROJECTS, "kits_prod": KITS_PROD, "animals_prod": ANIMALS_PROD,
        "microbiome": MICROBIOME, "histo": HISTO, "geneexpression": GENES,
        "kits_pets": KITS_PETS, "animals_pets": ANIMALS_PETS, "taxonomy": TAXONOMY,
        "otucount": COUNTS,
    })


def test_prod_sample_table(spark, golden):
    df = sample_tables.prod_sample_table(spark, golden, ["PRJ1"])
    rows = {r["SampleID"]: r for r in df.collect()}
    assert set(rows) == {"B1C", "B1I", "B2C"}
    b1c, b1i, b2c = rows["B1C"], rows["B1I"], rows["B2C"]
    # First non-null value in key order wins; the key column is the sample's first key.
    assert (b1c["AnimalID"], b1c["PlateCode"], b1c["ResearchNumber"], b1c["UniqueKey"]) == ("B1", "PL1", "RN1", "h1")
    assert b1c["Genes"] == {"IL10": 0.5, "MUC2": 2.5}
    # A label of another study stays; a label without any value has no entry.
    assert b1c["Scores"] == {"Necrosis": None, "VillusHeight": 2.0}
    # Python dicts lose the map order, so check the keys' order on the Spark side.
    keys = {tuple(r[0]) for r in df.select(F.map_keys("Scores")).collect()}
    assert keys == {("Necrosis", "VillusHeight")}
    # A null research number drops the whole histology sample.
    assert (b1i["PlateCode"], b1i["Genes"]["IL10"], b1i["SampleLocation"]) == ("PL1", 1.5, "Ileum")
    assert b1i["ResearchNumber"] is None and b1i["Scores"] == {"Necrosis": None, "VillusHeight": None}
    # Location falls back to the gene row, never to histology.
    assert b2c["SampleLocation"] is None and b2c["Scores"]["VillusHeight"] == 3.0
    assert b2c["Genes"] == {"IL10": None, "MUC2": None}
    assert b1c["AnimalType"] == "Broiler" and b1c["ProjectID"] == "PRJ1"


def test_pets_sample_table(spark, golden):
    df = sample_tables.pets_sample_table(spark, golden, ["PRJ1"])
    got = sorted((r["SampleID"], r["KitID"], r["ProjectID"], r["AnimalID"]) for r in df.collect())
    assert got == [
        ("D1_T1F", "PKIT1", "PRJ1", "D1"),
        ("D1_T2F", "PKIT2", "PRJ2", "D1"),
        ("D3_T1FF", "PKIT1", "PRJ1", "D3"),
    ]
    strict = sample_tables.pets_sample_table_strict(spark, golden, ["PRJ1"])
    assert sorted(r["SampleID"] for r in strict.collect()) == ["D1_T1F", "D3_T1FF"]


def test_prod_otu_matrix(spark, golden):
    rows = {r["OTU"]: r for r in otu_matrix.prod_otu_matrix(spark, golden, ["PRJ1"]).collect()}
    assert set(rows) == {"OTU1", "OTU2"}
    assert rows["OTU1"]["Samples"] == {"B1C": 15.0, "B2C": 0.0}
    assert rows["OTU2"]["Samples"] == {"B1C": 0.0, "B2C": 4.0}
    assert rows["OTU2"]["Species"] is None and rows["OTU1"]["Kingdom"] == "Bacteria"


def test_pets_otu_matrix(spark, golden):
    rows = otu_matrix.pets_otu_matrix(spark, golden, ["PRJ1"]).collect()
    assert [(r["OTU"], r["Samples"]) for r in rows] == [("OTU1", {"D1_T1F": 6.0})]


def test_unfilled_matrix_keeps_nulls(spark, golden):
    rows = {r["OTU"]: r["Samples"] for r in otu_matrix.pivot_otu_mean(spark, golden, ["PRJ1"]).collect()}
    assert rows == {"OTU1": {"B1C": 15.0, "B2C": None}, "OTU2": {"B1C": None, "B2C": 4.0}}


def test_maps_have_as_many_labels_as_the_data(spark):
    cells = spark.range(10_001).selectExpr("'OTU1' AS OTU", "concat('S', id) AS SampleID", "1.0D AS Value")
    assert len(otu_matrix.otu_mean_matrix(cells).first()["Samples"]) == 10_001
