"""OTU-by-sample abundance matrices of a study, farm or pet.

The counts table is the largest input.  The build keeps it narrow and cheap:

* only ``sampleid``, ``otu`` and ``value`` are read (column pruning), and the
  ``sampleid IS NOT NULL`` guard reaches the Parquet scan;
* unknown OTUs are removed by a map-side semi join against the fixed-size
  taxonomy key list;
* the ID pattern and the animal cut are built-in string expressions, and the
  animal scope is a semi join planned by Spark;
* means are taken per (OTU, sample label) with partial aggregation, so the one
  OTU that holds a tenth of all rows is reduced before any shuffle;
* each OTU row then collects only its own cells (bounded by the study's label
  count) and the missing labels are filled with zero.

The long form (one row per OTU and label) is the same plan without the last
step, for studies too wide to read as a matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.functions.columns import q
from villus.functions.ids import FARM_LAYOUT, PET_LAYOUT, IdLayout, is_whole_sample_id, strip_trailing_chars
from villus.operators.joins import join_known_otus, join_matrix_taxonomy
from villus.operators.reshape import cells_to_map, mean_cells
from villus.operators.scope import distinct_animal_ids, scope_animals, scope_counts
from villus.session import check_pages_early
from villus.sources import extracts
from villus.sources.lab_tables import LabTables

FARM_PROJECTS = ("PRJ0000001",)
PET_PROJECTS = ("PRJ0000002",)


def scoped_animal_ids(tables: LabTables, layout: IdLayout, project_ids: Sequence[str] | None) -> DataFrame:
    """Distinct animal IDs of the study's animals, farm or pet, per ``layout``."""
    if layout is PET_LAYOUT:
        return distinct_animal_ids(tables.scan("animals_pets"), tables.scan("kits_pets"), project_ids)
    return distinct_animal_ids(tables.scan("animals_prod"), tables.scan("kits_prod"), project_ids)


def kept_counts(
    counts: DataFrame, taxonomy: DataFrame, animal_ids: DataFrame, layout: IdLayout
) -> DataFrame:
    """Count rows of known OTUs and well-formed, in-scope sample IDs, with their label.

    Columns: ``OTU``, ``Label`` (the sample ID without its assay letter),
    ``sampleid`` (raw) and ``value``; repeats kept.
    """
    counts = counts.where(F.col("sampleid").isNotNull()).select("sampleid", "OTU", "value")
    known = join_known_otus(counts, taxonomy)
    scoped = scope_counts(known.where(is_whole_sample_id(F.col("sampleid"))), animal_ids, layout)
    return scoped.select("OTU", layout.label(F.col("sampleid")).alias("Label"), "sampleid", "value")


def otu_long(
    counts: DataFrame, taxonomy: DataFrame, animal_ids: DataFrame, layout: IdLayout
) -> DataFrame:
    """One row per OTU and sample label with the mean of its kept non-null values."""
    kept = kept_counts(counts, taxonomy, animal_ids, layout).select("OTU", "Label", "value")
    return mean_cells(kept, "OTU", "Label", "value").select(
        "OTU", F.col("Label").alias("SampleID"), F.col("value").alias("Value")
    )


def otu_mean_matrix(
    cells: DataFrame, fill: float | None = None, attach: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Rows per OTU with map ``Samples`` of every label to its mean, ``fill`` elsewhere."""
    # At most one row per taxonomy entry (a fixed-size table) is built here,
    # each as wide as the study, so the rows are spread over all cores by OTU
    # instead of leaving adaptive execution to pack the small shuffle into
    # one task.
    check_pages_early(cells.sparkSession)  # whoever writes the matrix writes very wide rows
    cores = cells.sparkSession.sparkContext.defaultParallelism
    return cells_to_map(cells.repartition(cores, "OTU"), "OTU", "SampleID", "Value", fill, "Samples", attach)


def fill_zero(matrix: DataFrame, column: str = "Samples") -> DataFrame:
    """Missing abundance cells become 0.0; other columns (ranks) keep their nulls."""
    filled = F.transform_values(q(column), lambda k, v: F.coalesce(v, F.lit(0.0)))
    return matrix.select(*[filled.alias(c) if c == column else q(c) for c in matrix.columns])


def otu_matrix(
    counts: DataFrame,
    taxonomy_source: DataFrame,
    taxonomy: DataFrame,
    animal_ids: DataFrame,
    layout: IdLayout,
) -> DataFrame:
    """The filled, annotated matrix: ``OTU``, ``Samples``, seven ranks.

    ``taxonomy_source`` decides which OTUs are known; ``taxonomy`` (one row
    per OTU) supplies the ranks.
    """
    return annotated_matrix(otu_long(counts, taxonomy_source, animal_ids, layout), taxonomy)


def annotated_matrix(cells: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The matrix of long-form ``cells``, 0.0 where one is missing, with the seven ranks."""
    return otu_mean_matrix(cells, 0.0, lambda rows: join_matrix_taxonomy(rows, taxonomy))


def _otu_matrix_job(
    spark: SparkSession, folder: str, project_ids: Sequence[str], layout: IdLayout
) -> DataFrame:
    t = LabTables(spark, folder)
    ids = scoped_animal_ids(t, layout, project_ids)
    return otu_matrix(
        t.counts(), t.source("taxonomy").select(F.col("otu").alias("OTU")), t.scan("taxonomy"),
        ids, layout,
    )


def prod_otu_matrix(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = FARM_PROJECTS,
) -> DataFrame:
    """OTU-by-sample mean abundance of the farm samples of the listed studies."""
    return _otu_matrix_job(spark, folder, project_ids, FARM_LAYOUT)


def pets_otu_matrix(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = PET_PROJECTS,
) -> DataFrame:
    """OTU-by-sample mean abundance of the pet samples of the listed studies."""
    return _otu_matrix_job(spark, folder, project_ids, PET_LAYOUT)


def pets_otu_matrix_strict(spark: SparkSession, folder: str, project_ids: Sequence[str] = PET_PROJECTS) -> DataFrame:
    """The pet matrix without samples that a pet brings from a sampling for another study.

    A label's own sampling is its ID without every trailing F.  All count rows of
    a label share it, so whole cells are kept or dropped.
    """
    t = LabTables(spark, folder)
    own = scope_animals(t.scan("animals_pets"), t.scan("kits_pets"), project_ids).select("AnimalSampleID")
    cells = pets_otu_long(spark, folder, project_ids)
    kept = cells.join(own, strip_trailing_chars(cells["SampleID"]) == own["AnimalSampleID"], "left_semi")
    return annotated_matrix(kept, t.scan("taxonomy"))


def _otu_long_job(spark: SparkSession, folder: str, project_ids: Sequence[str] | None, layout: IdLayout) -> DataFrame:
    t = LabTables(spark, folder)
    ids = scoped_animal_ids(t, layout, project_ids)
    return otu_long(t.counts(), t.source("taxonomy").select(F.col("otu").alias("OTU")), ids, layout)


def prod_otu_long(spark: SparkSession, folder: str, project_ids: Sequence[str] | None = FARM_PROJECTS) -> DataFrame:
    """The farm matrix cells in long form: ``OTU``, ``SampleID``, ``Value``."""
    return _otu_long_job(spark, folder, project_ids, FARM_LAYOUT)


def pets_otu_long(spark: SparkSession, folder: str, project_ids: Sequence[str] | None = PET_PROJECTS) -> DataFrame:
    """The pet matrix cells in long form: ``OTU``, ``SampleID``, ``Value``."""
    return _otu_long_job(spark, folder, project_ids, PET_LAYOUT)


def pivot_otu_mean(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = FARM_PROJECTS,
) -> DataFrame:
    """Farm matrix of means before filling and ranks: null where a cell has no count."""
    return otu_mean_matrix(prod_otu_long(spark, folder, project_ids))


def matrix_with_taxonomy(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = FARM_PROJECTS,
) -> DataFrame:
    """The unfilled farm matrix with the seven taxonomy ranks appended."""
    taxonomy = LabTables(spark, folder).scan("taxonomy")
    cells = prod_otu_long(spark, folder, project_ids)
    return otu_mean_matrix(cells, attach=lambda rows: join_matrix_taxonomy(rows, taxonomy))


def filled_matrix(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = FARM_PROJECTS,
) -> DataFrame:
    """The annotated farm matrix with missing cells set to 0.0 (equals the farm matrix)."""
    return fill_zero(matrix_with_taxonomy(spark, folder, project_ids))


def otu_sample_labels(
    spark: SparkSession, folder: str, project_ids: Sequence[str] = FARM_PROJECTS
) -> DataFrame:
    """Sample labels that become matrix columns, with how many raw IDs feed each."""
    t = LabTables(spark, folder)
    ids = scoped_animal_ids(t, FARM_LAYOUT, project_ids)
    kept = kept_counts(t.counts(), t.source("taxonomy").select(F.col("otu").alias("OTU")), ids, FARM_LAYOUT)
    return (
        kept.where(F.col("value").isNotNull())
        .groupBy("Label")
        .agg(F.countDistinct("sampleid").alias("RawIDs"))
    )


# Equivalent SQL for the long forms and labels of the default studies, used
# by the tests (DuckDB, lab tables as views under their names).  The sample
# pattern and cuts are written with RE2 and code-point substrings.
_KEPT_COUNTS_SQL = """
kept AS (
  SELECT otu AS "OTU",
         substring(sampleid, 1, greatest(length(sampleid) - 2, 0)) AS "SampleID",
         sampleid AS raw,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM otucount
  WHERE otu IN (SELECT otu FROM taxonomy)
    AND regexp_matches(sampleid, '^[^\\n]*[A-Z]-[A-Z]$')
    AND substring(sampleid, 1, greatest(length(sampleid) - {cut}, 0))
        IN (SELECT "AnimalID" FROM scoped WHERE "AnimalID" IS NOT NULL AND "AnimalID" <> '')
)"""

_FARM_SCOPE_SQL = """
scoped AS (
  SELECT DISTINCT "AnimalID" FROM ({animals}) a
  WHERE "KitID" IN (SELECT "KitID" FROM ({kits}) k WHERE "ProjectID" IN ({projects}))
)"""

PROD_OTU_LONG_SQL = (
    "WITH" + _FARM_SCOPE_SQL.format(
        animals=extracts.SCAN_ANIMALS_PROD_SQL, kits=extracts.SCAN_KITS_PROD_SQL, projects="'PRJ0000001'"
    ) + "," + _KEPT_COUNTS_SQL.format(cut=3)
    + '\nSELECT "OTU", "SampleID", avg(v) AS "Value" FROM kept WHERE v IS NOT NULL GROUP BY "OTU", "SampleID"'
)

PETS_OTU_LONG_SQL = (
    "WITH" + _FARM_SCOPE_SQL.format(
        animals=extracts.SCAN_ANIMALS_PETS_SQL, kits=extracts.SCAN_KITS_PETS_SQL, projects="'PRJ0000002'"
    ) + "," + _KEPT_COUNTS_SQL.format(cut=6)
    + '\nSELECT "OTU", "SampleID", avg(v) AS "Value" FROM kept WHERE v IS NOT NULL GROUP BY "OTU", "SampleID"'
)

FARM_SAMPLE_LABELS_SQL = (
    "WITH" + _FARM_SCOPE_SQL.format(
        animals=extracts.SCAN_ANIMALS_PROD_SQL, kits=extracts.SCAN_KITS_PROD_SQL, projects="'PRJ0000001'"
    ) + "," + _KEPT_COUNTS_SQL.format(cut=3)
    + '\nSELECT "SampleID" AS "Label", count(DISTINCT raw) AS "RawIDs" FROM kept WHERE v IS NOT NULL GROUP BY 1'
)
