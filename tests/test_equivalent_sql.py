"""Each query against its equivalent SQL in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from villus.plans import otu_matrix, sample_tables, steps
from villus.schemas import TABLES
from villus.sources import extracts

CASES = [
    ("pets_sample_table", sample_tables.pets_sample_table, sample_tables.PETS_SAMPLE_TABLE_SQL),
    ("pets_sample_table_strict", sample_tables.pets_sample_table_strict,
     sample_tables.PETS_SAMPLE_TABLE_STRICT_SQL),
    ("prod_sample_table", sample_tables.prod_sample_table, sample_tables.PROD_SAMPLE_TABLE_SQL),
    ("prod_otu_long", otu_matrix.prod_otu_long, otu_matrix.PROD_OTU_LONG_SQL),
    ("pets_otu_long", otu_matrix.pets_otu_long, otu_matrix.PETS_OTU_LONG_SQL),
    ("otu_sample_labels", otu_matrix.otu_sample_labels, otu_matrix.FARM_SAMPLE_LABELS_SQL),
    ("scope_animals", steps.scope_animals, steps.SCOPED_FARM_ANIMALS_SQL),
    ("distinct_keys", steps.distinct_keys, steps.SCOPED_PET_ANIMAL_IDS_SQL),
    ("filter_projects", steps.filter_projects, steps.KITS_OF_PROJECTS_SQL),
    ("filter_sample_pattern", steps.filter_sample_pattern, steps.WELL_FORMED_COUNTS_SQL),
    ("drop_last_chars", steps.cut_sample_ids, steps.CUT_SAMPLE_IDS_SQL),
    ("strip_assay_suffix", steps.strip_microbiome_suffix, steps.STRIPPED_MICROBIOME_IDS_SQL),
    ("strip_trailing_chars", steps.pet_sampling_ids, steps.PET_SAMPLING_IDS_SQL),
    ("concat_key", steps.sample_location_keys, steps.SAMPLE_LOCATION_KEYS_SQL),
    ("join_animal_kits", steps.join_animal_kits, steps.ANIMALS_WITH_KITS_SQL),
    ("join_project_metadata", steps.join_project_metadata, steps.KITS_WITH_PROJECTS_SQL),
    ("join_known_otus", steps.join_known_otus, steps.KNOWN_OTU_COUNTS_SQL),
    ("group_first", steps.group_first, steps.HISTOLOGY_FIRSTS_SQL),
    ("scan_projects", extracts.scan_projects, extracts.SCAN_PROJECTS_SQL),
    ("scan_kits_prod", extracts.scan_kits_prod, extracts.SCAN_KITS_PROD_SQL),
    ("scan_kits_pets", extracts.scan_kits_pets, extracts.SCAN_KITS_PETS_SQL),
    ("scan_animals_prod", extracts.scan_animals_prod, extracts.SCAN_ANIMALS_PROD_SQL),
    ("scan_animals_pets", extracts.scan_animals_pets, extracts.SCAN_ANIMALS_PETS_SQL),
    ("scan_microbiome", extracts.scan_microbiome, extracts.SCAN_MICROBIOME_SQL),
    ("scan_histo", extracts.scan_histo, extracts.SCAN_HISTO_SQL),
    ("scan_gene_expression", extracts.scan_gene_expression, extracts.SCAN_GENE_EXPRESSION_SQL),
    ("scan_taxonomy", extracts.scan_taxonomy, extracts.SCAN_TAXONOMY_SQL),
    ("scan_otu_counts", extracts.scan_otu_counts, extracts.SCAN_OTU_COUNTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return Counter(tuple(norm(v) for v in r) for r in records)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_db(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, folder_and_db, name, query, sql):
    folder, con = folder_and_db
    df = query(spark, folder)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = rows(cur.fetchall())
    assert df.columns == expected_cols
    got = rows(df.collect())
    assert sum(got.values()) == sum(expected.values())
    assert got == expected
