"""Edge cases of the dataset steps on small tables built here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from villus.functions.columns import drop_columns
from villus.operators.reshape import group_first
from villus.plans import otu_matrix, sample_tables, steps
from villus.sources.lab_tables import dedupe_by_key, scan


def test_clashing_labels_fail_naming_them(spark, scratch):
    # Made-up histology scores that differ only in case and spaces.
    folder = write_tables(spark, scratch, {"histo": [
        {"uniquekey": "h1", "sampleid": "A1C-H", "animalid": "A1", "samplelocation": "Cecum",
         "researchnumber": "R1", "score": "Villus Height", "value": 1.0},
        {"uniquekey": "h2", "sampleid": "A1C-H", "animalid": "A1", "samplelocation": "Cecum",
         "researchnumber": "R1", "score": "villus height", "value": 2.0},
    ]})
    assert steps.pivot_histology(spark, folder).count() == 1
    with pytest.raises(Exception, match="VillusHeight"):
        steps.compact_column_names(spark, folder).collect()


def test_drop_missing_column_fails(spark, data_dir):
    df = scan(spark, f"{data_dir}/sf0.001", "microbiome")
    with pytest.raises(ValueError, match="Nope"):
        drop_columns(df, ["Nope"])


def test_pet_ids_with_doubled_f(spark, scratch):
    # Made-up pet study: one sample ID carries a doubled F.
    folder = write_tables(spark, scratch, {
        "kits_pets": [{"kitid": "PK1", "projectid": "P"}],
        "animals_pets": [
            {"animalsampleid": "DG1_T1", "animalid": "DG1", "kitid": "PK1"},
            {"animalsampleid": "DG2_T1", "animalid": "DG2", "kitid": "PK1"},
        ],
        "microbiome": [
            {"sampleid": "DG1_T1F-M", "animalid": "DG1"},
            {"sampleid": "DG2_T1FF-M", "animalid": "DG2"},
        ],
        "taxonomy": [{"otu": "OTU1"}],
        "otucount": [
            {"sampleid": "DG1_T1F-M", "otu": "OTU1", "value": 2.0, "uniquekey": "a"},
            {"sampleid": "DG2_T1FF-M", "otu": "OTU1", "value": 4.0, "uniquekey": "b"},
        ],
    })
    table = sample_tables.pets_sample_table(spark, folder, ["P"])
    assert sorted(r["SampleID"] for r in table.collect()) == ["DG1_T1F", "DG2_T1FF"]
    matrix = otu_matrix.pets_otu_matrix(spark, folder, ["P"]).collect()
    assert [r["Samples"] for r in matrix] == [{"DG1_T1F": 2.0}]


def test_null_pet_animal_id_scopes_null_samples(spark, scratch):
    # Made-up pet samplings without an animal ID.
    folder = write_tables(spark, scratch, {
        "kits_pets": [{"kitid": "PK1", "projectid": "P"}],
        "animals_pets": [{"animalsampleid": "X_T1", "animalid": None, "kitid": "PK1"}],
        "microbiome": [{"sampleid": "X_T1F-M", "animalid": None}],
    })
    rows = sample_tables.pets_sample_table(spark, folder, ["P"]).collect()
    assert [(r["SampleID"], r["AnimalID"]) for r in rows] == [("X_T1F", None)]
    assert [r["AnimalID"] for r in steps.distinct_keys(spark, folder, ["P"]).collect()] == [None]


def test_choices_do_not_depend_on_partitioning_or_order(spark, data_dir):
    histo = scan(spark, f"{data_dir}/odd", "histo")
    rows = histo.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, histo.schema).repartition(7)
    attrs = ("AnimalID", "SampleLocation", "ResearchNumber")
    assert sorted(group_first(shuffled, attrs).collect(), key=str) == sorted(
        group_first(histo, attrs).collect(), key=str
    )
    raw = spark.read.parquet(f"{data_dir}/odd/animals_prod.parquet")
    a = sorted(dedupe_by_key(raw.repartition(5), "animalid").collect(), key=str)
    b = sorted(dedupe_by_key(raw.coalesce(1), "animalid").collect(), key=str)
    assert a == b


def test_every_matrix_cell_is_filled(spark, data_dir):
    matrix = otu_matrix.prod_otu_matrix(spark, f"{data_dir}/odd")
    nulls = matrix.select(F.explode(F.map_values("Samples")).alias("v")).where(F.col("v").isNull())
    assert nulls.count() == 0
    sizes = {r[0] for r in matrix.select(F.size("Samples")).collect()}
    assert len(sizes) == 1
