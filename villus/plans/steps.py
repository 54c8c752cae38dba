"""Each step of the dataset builds, run on its own over a snapshot folder.

The full builds live in :mod:`villus.plans.sample_tables`,
:mod:`villus.plans.otu_matrix` and :mod:`villus.plans.publish`.  The
functions here expose their intermediate steps over the whole tables, so a
data team can inspect what a build sees at every stage (which animals are in
scope, which labels become columns, how IDs are cut) with the same code the
build runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.functions import columns as colfn
from villus.functions.columns import drop_columns, merge, move_column_first
from villus.functions.ids import (
    FARM_LAYOUT,
    concat_key,
    drop_last_chars,
    strip_assay_suffix,
    strip_trailing_chars,
)
from villus.operators import joins, reshape, scope
from villus.operators.order import rank_by
from villus.plans import sample_tables as st
from villus.plans.otu_matrix import FARM_PROJECTS, PET_PROJECTS, otu_long, scoped_animal_ids
from villus.schemas import RANKS
from villus.session import staged
from villus.sources import extracts
from villus.sources.lab_tables import LabTables

# A kit list that mixes a study ID with a legacy hyphenated one.
MIXED_PROJECTS = ("PRJ0000001", "BR-19-0000")


def _farm_scope(t: LabTables, project_ids: Sequence[str]) -> DataFrame:
    return scope.distinct_animal_ids(t.scan("animals_prod"), t.scan("kits_prod"), project_ids)


# Scope ----------------------------------------------------------------------

def filter_projects(spark: SparkSession, folder: str, project_ids: Sequence[str] = MIXED_PROJECTS) -> DataFrame:
    """Farm kits of the listed studies."""
    return scope.filter_projects(LabTables(spark, folder).scan("kits_prod"), project_ids)


def scope_animals(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Farm animals whose kit belongs to a listed study."""
    t = LabTables(spark, folder)
    return scope.scope_animals(t.scan("animals_prod"), t.scan("kits_prod"), project_ids)


def scope_samples(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Microbiome samples of the listed studies' farm animals."""
    t = LabTables(spark, folder)
    return scope.scope_by_animal(t.scan("microbiome"), _farm_scope(t, project_ids))


def scope_otu_counts(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Raw count rows of well-formed sample IDs whose cut animal ID is in scope."""
    t = LabTables(spark, folder)
    return scope.scope_counts(t.source("otucount"), _farm_scope(t, project_ids), FARM_LAYOUT)


def distinct_keys(spark: SparkSession, folder: str, project_ids: Sequence[str] = PET_PROJECTS) -> DataFrame:
    """Distinct pet animal IDs in the listed studies' scope (null kept once)."""
    t = LabTables(spark, folder)
    return scope.distinct_animal_ids(t.scan("animals_pets"), t.scan("kits_pets"), project_ids)


def sort_animals_by_kit(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Scoped farm animals ranked by kit (nulls last), then animal ID."""
    animals = scope_animals(spark, folder, project_ids)
    return rank_by(animals, [F.asc_nulls_last("KitID"), F.asc("AnimalID")])


def filter_sample_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Raw count rows whose sample ID ends in capital, hyphen, capital."""
    return scope.filter_sample_pattern(LabTables(spark, folder).source("otucount"))


# Sample ID functions --------------------------------------------------------

def strip_microbiome_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw microbiome sample ID with its ``-M`` suffix removed."""
    raw = LabTables(spark, folder).source("microbiome")
    return raw.select("sampleid", strip_assay_suffix(F.col("sampleid"), "M").alias("StrippedID"))


def pet_sampling_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sample IDs without ``-M`` and the sampling IDs they encode (trailing F removed)."""
    micro = LabTables(spark, folder).scan("microbiome")
    stripped = strip_assay_suffix(F.col("SampleID"), "M")
    return micro.select(stripped.alias("SampleID"), strip_trailing_chars(stripped).alias("AnimalSampleID"))


def cut_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw count sample ID without its last 2, 3 and 6 characters."""
    raw = LabTables(spark, folder).source("otucount")
    sid = F.col("sampleid")
    return raw.select(
        "sampleid",
        drop_last_chars(sid, 2).alias("Cut2"),
        drop_last_chars(sid, 3).alias("Cut3"),
        drop_last_chars(sid, 6).alias("Cut6"),
    )


def sample_location_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each microbiome sample with its ``SampleID-SampleLocation`` key."""
    micro = LabTables(spark, folder).scan("microbiome")
    return micro.select("SampleID", concat_key(F.col("SampleID"), F.col("SampleLocation")).alias("Key"))


def drop_location_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The microbiome extract without its animal and location columns."""
    return drop_columns(LabTables(spark, folder).scan("microbiome"), ["AnimalID", "SampleLocation"])


# Grouping and pivots --------------------------------------------------------

def group_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per histology sample, the first non-null attribute values and smallest key."""
    return reshape.group_first(LabTables(spark, folder).scan("histo"), st.HISTO_ATTRIBUTES)


def group_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Per histology sample, aligned key, score and value lists in key order."""
    histo = LabTables(spark, folder).scan("histo")
    return reshape.group_collect(
        histo, [("UniqueKey", "UniqueKeys"), ("Score", "Scores"), ("Value", "Values")]
    )


def zip_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Histology readings with the attributes chosen for their sample in place of their own."""
    histo = LabTables(spark, folder).scan("histo")
    firsts = reshape.group_first(histo, st.HISTO_ATTRIBUTES)
    return firsts.join(histo.select("SampleID", "Score", "Value"), "SampleID")


def pivot_histology(spark: SparkSession, folder: str) -> DataFrame:
    """One row per histology sample with a ``Scores`` map over all studies' labels."""
    return st.pivot_histology(LabTables(spark, folder).scan("histo")).frame


def pivot_gene_expression(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gene-expression sample with a ``Genes`` map over all studies' labels."""
    return st.pivot_gene_expression(LabTables(spark, folder).scan("geneexpression")).frame


def compact_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The histology pivot with spaces removed from its labels; clashes fail."""
    return st.pivot_histology(LabTables(spark, folder).scan("histo"), compact_keys=True).frame


def _labels(pivot: st.AssayPivot) -> DataFrame:
    listed = pivot.rows.sparkSession.range(1).select(F.explode(F.map_keys(pivot.empty)).alias("Label"))
    return listed.select("Label", F.replace("Label", F.lit(" "), F.lit("")).alias("Column"))


def histology_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Score labels that become columns of every farm sample table, and their column names."""
    return _labels(st.pivot_histology(LabTables(spark, folder).scan("histo")))


def gene_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Gene labels that become columns of every farm sample table, and their column names."""
    return _labels(st.pivot_gene_expression(LabTables(spark, folder).scan("geneexpression")))


def sort_matrix(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Rows of the farm matrix ranked by OTU, with the matrix's column names in order."""
    t = LabTables(spark, folder)
    cells = otu_long(
        t.counts(), t.source("taxonomy").select(F.col("otu").alias("OTU")),
        scoped_animal_ids(t, FARM_LAYOUT, project_ids), FARM_LAYOUT,
    )
    cells = staged(cells.select("OTU", "SampleID"), "matrix-cells")  # both orders come from one read of the counts
    labels = reshape.label_array(cells, "SampleID")
    columns = F.concat(F.array(F.lit("OTU")), labels, F.array(*[F.lit(r) for r in RANKS]))
    otus = cells.select("OTU").distinct().join(t.scan("taxonomy").select("OTU"), "OTU", "left_semi")
    ranked = rank_by(otus, [F.asc("OTU")])
    return ranked.select("Rank", "OTU", columns.alias("Columns"))


# Joins ----------------------------------------------------------------------

def join_animal_kits(spark: SparkSession, folder: str) -> DataFrame:
    """Every farm animal with its kit's attributes."""
    t = LabTables(spark, folder)
    return joins.join_animal_kits(t.scan("animals_prod"), t.scan("kits_prod"))


def join_project_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Every farm kit with its study's attributes."""
    t = LabTables(spark, folder)
    return joins.join_project_metadata(t.scan("kits_prod"), t.scan("projects"))


def join_known_otus(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose OTU is in the taxonomy."""
    t = LabTables(spark, folder)
    return joins.join_known_otus(t.counts(), t.source("taxonomy").select(F.col("otu").alias("OTU")))


def _farm_pivots(t: LabTables) -> tuple[st.AssayPivot, st.AssayPivot]:
    return st.pivot_gene_expression(t.scan("geneexpression")), st.pivot_histology(t.scan("histo"))


def join_assays(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Scoped microbiome samples with their gene-expression and histology results."""
    t = LabTables(spark, folder)
    pivots = _farm_pivots(t)
    return st.fill_assays(st.join_assays(t.scan("microbiome"), *pivots, _farm_scope(t, project_ids)), *pivots)


def join_animal_samples(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Combined farm samples with their animal and kit attributes."""
    t = LabTables(spark, folder)
    pivots = _farm_pivots(t)
    assays = st.join_assays(t.scan("microbiome"), *pivots, _farm_scope(t, project_ids))
    animals = joins.join_animal_kits(t.scan("animals_prod"), t.scan("kits_prod"))
    return st.fill_assays(st.join_animal_samples(animals, assays), *pivots)


def move_sample_id_first(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Combined farm samples with ``SampleID`` as the first column."""
    return move_column_first(join_animal_samples(spark, folder, project_ids), "SampleID")


def join_pet_samples(spark: SparkSession, folder: str, project_ids: Sequence[str] = PET_PROJECTS) -> DataFrame:
    """Pet samplings matched with the study's microbiome samples."""
    t = LabTables(spark, folder)
    return st.join_pet_samples(t.scan("animals_pets"), t.scan("kits_pets"), t.scan("microbiome"), project_ids)


def _microbiome_with_genes(t: LabTables, project_ids: Sequence[str]) -> DataFrame:
    ids = _farm_scope(t, project_ids)
    micro = scope.scope_by_animal(t.scan("microbiome"), ids).withColumn(
        "SampleID", strip_assay_suffix(F.col("SampleID"), "M")
    )
    gene = st.pivot_gene_expression(t.scan("geneexpression"))
    right = scope.scope_by_animal(gene.rows, ids).withColumn(
        "SampleID", strip_assay_suffix(F.col("SampleID"), "G")
    )
    return gene.fill(merge(micro, right, on="SampleID", how="left"))


def suffix_overlapping_columns(
    spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS
) -> DataFrame:
    """Scoped microbiome samples left-joined to gene rows, overlaps named ``_x``/``_y``."""
    return _microbiome_with_genes(LabTables(spark, folder), project_ids)


def coalesce_columns(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Animal ID and location of each combined sample: microbiome's, else the gene row's."""
    merged = _microbiome_with_genes(LabTables(spark, folder), project_ids)
    return merged.select(
        "SampleID",
        colfn.coalesce_columns(F.col("AnimalID_x"), F.col("AnimalID_y")).alias("AnimalID"),
        colfn.coalesce_columns(F.col("SampleLocation_x"), F.col("SampleLocation_y")).alias("SampleLocation"),
    )


def pair_sample_locations(spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS) -> DataFrame:
    """Scoped microbiome and gene rows of the same sample and location (column ``Key``).

    Rows without a sample ID or a location belong to no pair.
    """
    t = LabTables(spark, folder)
    ids = _farm_scope(t, project_ids)
    keyed = []
    for table, letter in (("microbiome", "M"), ("geneexpression", "G")):
        rows = scope.scope_by_animal(t.scan(table), ids)
        rows = rows.withColumn("SampleID", strip_assay_suffix(F.col("SampleID"), letter))
        keyed.append(rows.withColumn("Key", concat_key(F.col("SampleID"), F.col("SampleLocation"))))
    return merge(*keyed, on="Key")


# Equivalent SQL for the steps with a fixed result, default studies, used by
# the tests (DuckDB, lab tables as views under their names).
SCOPED_FARM_ANIMALS_SQL = (
    "SELECT * FROM (" + extracts.SCAN_ANIMALS_PROD_SQL + ") a WHERE \"KitID\" IN "
    "(SELECT \"KitID\" FROM (" + extracts.SCAN_KITS_PROD_SQL + ") k WHERE \"ProjectID\" IN ('PRJ0000001'))"
)

SCOPED_PET_ANIMAL_IDS_SQL = (
    "SELECT DISTINCT \"AnimalID\" FROM (" + extracts.SCAN_ANIMALS_PETS_SQL + ") a WHERE \"KitID\" IN "
    "(SELECT \"KitID\" FROM (" + extracts.SCAN_KITS_PETS_SQL + ") k WHERE \"ProjectID\" IN ('PRJ0000002'))"
)

KITS_OF_PROJECTS_SQL = (
    "SELECT * FROM (" + extracts.SCAN_KITS_PROD_SQL + ") k "
    "WHERE \"ProjectID\" IN ('PRJ0000001', 'BR-19-0000')"
)

WELL_FORMED_COUNTS_SQL = (
    "SELECT * FROM otucount WHERE regexp_matches(sampleid, '^[^\\n]*[A-Z]-[A-Z]\\n?$')"
)

CUT_SAMPLE_IDS_SQL = (
    "SELECT sampleid, substring(sampleid, 1, greatest(length(sampleid) - 2, 0)) AS \"Cut2\", "
    "substring(sampleid, 1, greatest(length(sampleid) - 3, 0)) AS \"Cut3\", "
    "substring(sampleid, 1, greatest(length(sampleid) - 6, 0)) AS \"Cut6\" FROM otucount"
)

STRIPPED_MICROBIOME_IDS_SQL = (
    "SELECT sampleid, regexp_replace(sampleid, '-M(\\n?)$', '\\1') AS \"StrippedID\" FROM microbiome"
)

PET_SAMPLING_IDS_SQL = (
    "SELECT s AS \"SampleID\", rtrim(s, 'F') AS \"AnimalSampleID\" FROM ("
    "SELECT regexp_replace(\"SampleID\", '-M(\\n?)$', '\\1') AS s FROM ("
    + extracts.SCAN_MICROBIOME_SQL + "))"
)

SAMPLE_LOCATION_KEYS_SQL = (
    "SELECT \"SampleID\", \"SampleID\" || '-' || \"SampleLocation\" AS \"Key\" FROM ("
    + extracts.SCAN_MICROBIOME_SQL + ")"
)

ANIMALS_WITH_KITS_SQL = (
    "SELECT a.*, k.\"ProjectID\", k.\"Treatment\", k.\"TreatmentNumber\", k.\"Age\", k.\"Farm\", "
    "k.\"FarmLocation\" FROM (" + extracts.SCAN_ANIMALS_PROD_SQL + ") a LEFT JOIN ("
    + extracts.SCAN_KITS_PROD_SQL + ") k ON a.\"KitID\" = k.\"KitID\""
)

KITS_WITH_PROJECTS_SQL = (
    "SELECT k.*, p.\"AnimalType\", p.\"GeneticLine\", p.\"Client\", p.\"ExternalClient\", p.\"Country\", "
    "p.\"SamplingDate\" FROM (" + extracts.SCAN_KITS_PROD_SQL + ") k LEFT JOIN ("
    + extracts.SCAN_PROJECTS_SQL + ") p ON k.\"ProjectID\" = p.\"ProjectID\""
)

KNOWN_OTU_COUNTS_SQL = (
    "SELECT sampleid, otu AS \"OTU\", CASE WHEN isnan(value) THEN NULL ELSE value END AS value, uniquekey "
    "FROM otucount WHERE otu IN (SELECT otu FROM taxonomy)"
)

HISTOLOGY_FIRSTS_SQL = (
    "SELECT \"SampleID\", "
    + ", ".join(
        f'arg_min("{c}", "UniqueKey") FILTER (WHERE "{c}" IS NOT NULL) AS "{c}"'
        for c in ("AnimalID", "SampleLocation", "ResearchNumber")
    )
    + ", min(\"UniqueKey\") AS \"UniqueKey\" FROM (" + extracts.SCAN_HISTO_SQL + ") "
    "WHERE \"SampleID\" IS NOT NULL GROUP BY \"SampleID\""
)
