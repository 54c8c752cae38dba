"""Per-sample tables of a study: farm (multi-assay) and pets.

Farm sample table
-----------------
One row per scoped microbiome sample, with the gene-expression and histology
results of the same sample as two label maps (``Genes``, ``Scores``) and the
animal, kit and project attributes.  The order of steps matters:

1. per raw assay sample ID, the sample attributes are chosen first (first
   non-null value in ``UniqueKey`` order), over *all* rows of that sample;
2. samples missing an attribute or any value are dropped;
3. labels are found over every study, so every farm table has the same keys;
4. only then are rows limited to the study's animals and joined on the sample
   ID without its assay letter.

Pet sample table
----------------
Microbiome samples of the study's pets matched to pet samplings through the
sampling ID encoded in the sample ID.  Each sampling brings its own kit and
that kit's project, so a pet that changed study between samplings brings rows
of the other study; ``strict_project`` keeps only rows of the listed studies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.functions.columns import coalesce_columns, merge, q, quote, select_as
from villus.functions.ids import strip_assay_suffix, strip_trailing_chars
from villus.operators.joins import join_animal_kits, join_project_metadata
from villus.operators.reshape import filled_label_map, merge_into
from villus.operators.scope import distinct_animal_ids, scope_animals, scope_by_animal
from villus.schemas import PETS_SAMPLE_TABLE_COLUMNS, PROD_SAMPLE_TABLE_COLUMNS
from villus.session import staged
from villus.sources import extracts
from villus.sources.lab_tables import LabTables

FARM_PROJECTS = ("PRJ0000001",)
PET_PROJECTS = ("PRJ0000002",)

HISTO_ATTRIBUTES = ("AnimalID", "SampleLocation", "ResearchNumber")
GENE_ATTRIBUTES = ("PlateCode", "AnimalID", "SampleLocation")


@dataclass(frozen=True)
class AssayPivot:
    """One row per assay sample with its attributes and its cells.

    ``rows`` holds the cells in the column ``out`` as (label, value) entries, which
    stay small in joins; ``labels`` has their labels as they are read (``__label``),
    and ``empty`` maps each to null.  The maps are built by :meth:`fill`, last of all.
    """

    rows: DataFrame
    out: str
    labels: DataFrame
    empty: Column

    def fill(self, df: DataFrame) -> DataFrame:
        """``df`` with the entries in ``out`` turned into a map of every label; no entries give null cells."""
        filled = df.select("*", self.empty.alias("__empty"))
        cells = F.coalesce(merge_into(F.col("__empty"), q(self.out)), F.col("__empty")).alias(self.out)
        return filled.select(*[cells if c == self.out else q(c) for c in df.columns])

    @property
    def frame(self) -> DataFrame:
        """One row per assay sample with its map of every label."""
        return self.fill(self.rows)


def assay_pivot(
    rows: DataFrame,
    attributes: Sequence[str],
    label: str,
    value: str,
    out: str,
    keep_order_column: bool,
    compact_keys: bool = False,
) -> AssayPivot:
    """One row per assay sample with its attributes and its cells, ``out``.

    Samples whose attributes are not all present, or that have no value, are
    dropped.  Labels are those with a value in a kept sample; each cell is the
    first non-null value in ``UniqueKey`` order, null where the sample has none.

    Two aggregation levels, both with partial aggregation: per (sample,
    label) the first value and, per attribute, its first non-null value with
    the key it came from; then per sample the attribute with the smallest
    key and the list of cells.  The result is staged, so that labels and cells
    come from one aggregation.
    """
    key, lab, val = quote("UniqueKey"), quote(label), quote(value)
    rows = rows.where(q("SampleID").isNotNull())
    level1 = []
    for a in attributes:
        attr = quote(a)
        level1.append(F.expr(f"min(CASE WHEN {attr} IS NOT NULL THEN {key} END)").alias(f"__k_{a}"))
        level1.append(F.expr(f"min_by({attr}, CASE WHEN {attr} IS NOT NULL THEN {key} END)").alias(f"__v_{a}"))
    level1.append(F.expr(f"min({key})").alias("__uk"))
    level1.append(F.expr(f"min_by({val}, CASE WHEN {val} IS NOT NULL THEN {key} END)").alias("__cell"))
    per_label = rows.groupBy("SampleID", label).agg(*level1)
    level2 = [F.expr(f"min_by(__v_{a}, __k_{a})").alias(a) for a in attributes]
    if keep_order_column:
        level2.append(F.expr("min(__uk)").alias("UniqueKey"))
    level2.append(F.expr(
        f"collect_list(CASE WHEN {lab} IS NOT NULL AND __cell IS NOT NULL "
        f"THEN named_struct('label', {lab}, 'value', __cell) END)"
    ).alias("__entries"))
    per_sample = per_label.groupBy("SampleID").agg(*level2)
    index = list(attributes) + (["UniqueKey"] if keep_order_column else [])
    complete = reduce(lambda x, y: x & y, [q(c).isNotNull() for c in index])
    kept = staged(per_sample.where(complete & (F.size("__entries") > 0)), "assay-samples")
    labels = kept.select(F.explode(F.col("__entries").getField("label")).alias("__label"))
    entries = F.col("__entries")
    if compact_keys:
        entries = F.transform(entries, lambda e: F.struct(
            F.replace(e.getField("label"), F.lit(" "), F.lit("")).alias("label"),
            e.getField("value").alias("value"),
        ))
    return AssayPivot(kept.select("SampleID", *index, entries.alias(out)), out, labels, filled_label_map(labels, "__label", None, compact_keys))


def pivot_histology(
    histo: DataFrame, compact_keys: bool = False
) -> AssayPivot:
    """Histology per sample: index columns and ``Scores``."""
    return assay_pivot(histo, HISTO_ATTRIBUTES, "Score", "Value", "Scores", True, compact_keys)


def pivot_gene_expression(
    gene: DataFrame, compact_keys: bool = False
) -> AssayPivot:
    """Gene expression per sample: index columns and ``Genes``."""
    return assay_pivot(gene, GENE_ATTRIBUTES, "TargetGene", "DeltaCq", "Genes", False, compact_keys)


def join_assays(
    microbiome: DataFrame,
    gene_pivot: AssayPivot,
    histo_pivot: AssayPivot,
    animal_ids: DataFrame,
) -> DataFrame:
    """Scoped microbiome samples left-joined to gene and histology rows.

    All three are keyed by the sample ID without its assay letter.  Animal ID
    and location come from the microbiome row, else the gene row, never the
    histology row.  ``Genes`` and ``Scores`` are entries, see :func:`fill_assays`.
    """
    micro = scope_by_animal(microbiome, animal_ids).withColumn(
        "SampleID", strip_assay_suffix(F.col("SampleID"), "M")
    )
    gene = scope_by_animal(gene_pivot.rows, animal_ids).withColumn(
        "SampleID", strip_assay_suffix(F.col("SampleID"), "G")
    )
    histo = scope_by_animal(histo_pivot.rows, animal_ids).withColumn(
        "SampleID", strip_assay_suffix(F.col("SampleID"), "H")
    )
    return combine_assays(micro, gene, histo)


def combine_assays(micro: DataFrame, gene: DataFrame, histo: DataFrame) -> DataFrame:
    """The join of :func:`join_assays` for rows in scope whose ``SampleID`` has no assay letter."""
    with_gene = merge(micro, gene, on="SampleID", how="left")
    joined = merge(with_gene, histo.drop("AnimalID", "SampleLocation"), on="SampleID", how="left")
    return joined.select(
        "SampleID", "RunID", "AlphaShannon", "AlphaObserved", "PlateCode", "Genes",
        coalesce_columns(F.col("AnimalID_x"), F.col("AnimalID_y")).alias("AnimalID"),
        coalesce_columns(F.col("SampleLocation_x"), F.col("SampleLocation_y")).alias("SampleLocation"),
        "ResearchNumber", "UniqueKey", "Scores",
    )


def fill_assays(rows: DataFrame, gene_pivot: AssayPivot, histo_pivot: AssayPivot) -> DataFrame:
    """``rows`` with the maps ``Genes`` and ``Scores`` in place of entries.

    A sample without gene or histology rows still carries every label, with null
    cells.  This is the last step of a build, so that no join carries the maps.
    """
    return histo_pivot.fill(gene_pivot.fill(rows))


def join_animal_samples(animal_kits: DataFrame, assays: DataFrame) -> DataFrame:
    """Animal and kit attributes of each combined sample (inner join on ``AnimalID``)."""
    joined = animal_kits.join(assays, "AnimalID", "inner")
    names = [*animal_kits.columns, *[c for c in assays.columns if c != "AnimalID"]]
    return select_as(joined, [(quote(c), c) for c in names])


def prod_sample_frame(
    projects: DataFrame,
    kits: DataFrame,
    animals: DataFrame,
    microbiome: DataFrame,
    histo: DataFrame,
    gene: DataFrame,
    project_ids: Sequence[str] | None,
) -> DataFrame:
    """The farm sample table from scanned tables; map keys lose their spaces."""
    scoped = scope_animals(animals, kits, project_ids)
    animal_ids = scoped.select("AnimalID").distinct()
    pivots = pivot_gene_expression(gene, compact_keys=True), pivot_histology(histo, compact_keys=True)
    assays = join_assays(microbiome, *pivots, animal_ids)
    # Every assay row carries a scoped animal ID, so only scoped animals can
    # meet it in the inner join; joining kits to them alone is exact.
    combined = join_animal_samples(join_animal_kits(scoped, kits), assays)
    table = select_as(join_project_metadata(combined, projects), [(quote(c), c) for c in PROD_SAMPLE_TABLE_COLUMNS])
    return fill_assays(table, *pivots)


def prod_sample_table(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] | None = FARM_PROJECTS,
) -> DataFrame:
    """One row per farm microbiome sample of the listed studies, with assays and attributes."""
    t = LabTables(spark, folder)
    return prod_sample_frame(
        t.scan("projects"), t.scan("kits_prod"), t.scan("animals_prod"), t.scan("microbiome"),
        t.scan("histo"), t.scan("geneexpression"), project_ids,
    )


def join_pet_samples(
    pets: DataFrame, kits: DataFrame, microbiome: DataFrame, project_ids: Sequence[str] | None
) -> DataFrame:
    """Pet samplings (with their kit) matched to the study's microbiome samples.

    The sampling ID is the sample ID without ``-M`` and without every trailing
    capital F.  Overlapping ``AnimalID`` becomes ``AnimalID_x`` (sampling) and
    ``AnimalID_y`` (microbiome).
    """
    return match_samplings(pets, kits, scope_by_animal(microbiome, distinct_animal_ids(pets, kits, project_ids)))


def match_samplings(pets: DataFrame, kits: DataFrame, micro: DataFrame) -> DataFrame:
    """The join of :func:`join_pet_samples` for microbiome rows in scope."""
    micro = micro.withColumn("SampleID", strip_assay_suffix(F.col("SampleID"), "M"))
    micro = micro.select(strip_trailing_chars(F.col("SampleID")).alias("AnimalSampleID"), *micro.columns)
    left = join_animal_kits(pets, kits)
    return merge(left, micro, on="AnimalSampleID", how="inner")


def pets_sample_frame(
    projects: DataFrame,
    kits: DataFrame,
    pets: DataFrame,
    microbiome: DataFrame,
    project_ids: Sequence[str],
    strict_project: bool = False,
) -> DataFrame:
    """The pet sample table from scanned tables."""
    matched = join_pet_samples(pets, kits, microbiome, project_ids)
    merged = matched.withColumn(
        "AnimalID", coalesce_columns(F.col("AnimalID_x"), F.col("AnimalID_y"))
    )
    if strict_project:
        merged = merged.where(F.col("ProjectID").isin(list(project_ids)))
    table = join_project_metadata(merged, projects)
    return select_as(table, [(quote(c), c) for c in PETS_SAMPLE_TABLE_COLUMNS])


def pets_sample_table(
    spark: SparkSession,
    folder: str,
    project_ids: Sequence[str] = PET_PROJECTS,
    strict_project: bool = False,
) -> DataFrame:
    """One row per pet microbiome sample of the listed studies, with sampling, kit and project."""
    t = LabTables(spark, folder)
    return pets_sample_frame(
        t.scan("projects"), t.scan("kits_pets"), t.scan("animals_pets"), t.scan("microbiome"),
        project_ids, strict_project,
    )


def pets_sample_table_strict(
    spark: SparkSession, folder: str, project_ids: Sequence[str] = PET_PROJECTS
) -> DataFrame:
    """The pet sample table without rows whose own project is not listed."""
    return pets_sample_table(spark, folder, project_ids, strict_project=True)



# Equivalent SQL for the pet sample table of the default study, used by the
# tests (DuckDB, lab tables as views under their names).
_PETS_SAMPLE_SQL = """
WITH projects_x AS ({projects}), kits AS ({kits}), pets AS ({pets}), micro AS ({micro}),
scoped AS (
  SELECT DISTINCT "AnimalID" FROM pets
  WHERE "KitID" IN (SELECT "KitID" FROM kits WHERE "ProjectID" IN ('PRJ0000002'))
),
m AS (
  SELECT regexp_replace("SampleID", '-M(\\n?)$', '\\1') AS sid, * FROM micro
  WHERE "AnimalID" IN (SELECT "AnimalID" FROM scoped WHERE "AnimalID" IS NOT NULL)
     OR ("AnimalID" IS NULL AND EXISTS (SELECT 1 FROM scoped WHERE "AnimalID" IS NULL))
),
l AS (
  SELECT p.*, k."ProjectID", k."GroupingVariable", k."Value"
  FROM pets p LEFT JOIN kits k ON p."KitID" = k."KitID"
)
SELECT m.sid AS "SampleID", l."KitID", l."Name", l."LocationCity", l."Breed", l."Species",
       l."AgeYears", l."SampleTime", l."Sex", l."ProjectID", l."GroupingVariable", l."Value",
       m."RunID", m."SampleLocation", m."AlphaShannon", m."AlphaObserved",
       coalesce(l."AnimalID", m."AnimalID") AS "AnimalID",
       pr."AnimalType", pr."GeneticLine", pr."Client", pr."ExternalClient", pr."Country", pr."SamplingDate"
FROM l JOIN m ON l."AnimalSampleID" = rtrim(m.sid, 'F')
LEFT JOIN projects_x pr ON l."ProjectID" = pr."ProjectID"
{where}"""

PETS_SAMPLE_TABLE_SQL = _PETS_SAMPLE_SQL.format(
    projects=extracts.SCAN_PROJECTS_SQL, kits=extracts.SCAN_KITS_PETS_SQL,
    pets=extracts.SCAN_ANIMALS_PETS_SQL, micro=extracts.SCAN_MICROBIOME_SQL, where="",
)

PETS_SAMPLE_TABLE_STRICT_SQL = _PETS_SAMPLE_SQL.format(
    projects=extracts.SCAN_PROJECTS_SQL, kits=extracts.SCAN_KITS_PETS_SQL,
    pets=extracts.SCAN_ANIMALS_PETS_SQL, micro=extracts.SCAN_MICROBIOME_SQL,
    where="WHERE l.\"ProjectID\" IN ('PRJ0000002')",
)

# Equivalent SQL (DuckDB) for the farm sample table of the default study; label maps are
# built with DuckDB's map_from_entries over every label found in any study.
_ASSAY_PIVOT_SQL = """
{p}_rows AS (SELECT * FROM ({scan}) WHERE "SampleID" IS NOT NULL),
{p}_first AS (
  SELECT "SampleID", {firsts}, min("UniqueKey") AS "UniqueKey" FROM {p}_rows GROUP BY "SampleID"
),
{p}_kept AS (SELECT * FROM {p}_first WHERE {complete}),
{p}_cells AS (
  SELECT "SampleID", replace("{label}", ' ', '') AS label, arg_min("{value}", "UniqueKey") AS v
  FROM {p}_rows
  WHERE "{label}" IS NOT NULL AND "{value}" IS NOT NULL AND "SampleID" IN (SELECT "SampleID" FROM {p}_kept)
  GROUP BY "SampleID", "{label}"
),
{p}_labels AS (SELECT DISTINCT label FROM {p}_cells),
{p}_null AS (
  SELECT map_from_entries(list(struct_pack(k := label, v := NULL::DOUBLE) ORDER BY label)) AS m
  FROM {p}_labels
),
{p}_pivot AS (
  SELECT regexp_replace(k."SampleID", '-{letter}(\\n?)$', '\\1') AS "SampleID", {index},
         (SELECT map_from_entries(list(struct_pack(k := l.label, v := c.v) ORDER BY l.label))
          FROM {p}_labels l LEFT JOIN {p}_cells c ON c."SampleID" = k."SampleID" AND c.label = l.label)
         AS "{out}"
  FROM {p}_kept k
  WHERE k."AnimalID" IN (SELECT "AnimalID" FROM scoped)
)"""


def _first(cols):
    return ", ".join(
        f'arg_min("{c}", "UniqueKey") FILTER (WHERE "{c}" IS NOT NULL) AS "{c}"' for c in cols
    )


def _complete(cols):
    return " AND ".join(f'"{c}" IS NOT NULL' for c in cols)


PROD_SAMPLE_TABLE_SQL = (
    "WITH projects_x AS (" + extracts.SCAN_PROJECTS_SQL + "),\n"
    "kits AS (" + extracts.SCAN_KITS_PROD_SQL + "),\n"
    "animals AS (" + extracts.SCAN_ANIMALS_PROD_SQL + "),\n"
    "micro AS (" + extracts.SCAN_MICROBIOME_SQL + "),\n"
    "scoped AS (SELECT DISTINCT \"AnimalID\" FROM animals WHERE \"KitID\" IN "
    "(SELECT \"KitID\" FROM kits WHERE \"ProjectID\" IN ('PRJ0000001'))),"
    + _ASSAY_PIVOT_SQL.format(
        p="g", scan=extracts.SCAN_GENE_EXPRESSION_SQL, firsts=_first(GENE_ATTRIBUTES),
        complete=_complete(GENE_ATTRIBUTES), label="TargetGene", value="DeltaCq", letter="G",
        index='k."PlateCode", k."AnimalID", k."SampleLocation"', out="Genes",
    ) + ","
    + _ASSAY_PIVOT_SQL.format(
        p="h", scan=extracts.SCAN_HISTO_SQL, firsts=_first(HISTO_ATTRIBUTES),
        complete=_complete(HISTO_ATTRIBUTES + ("UniqueKey",)), label="Score", value="Value", letter="H",
        index='k."ResearchNumber", k."UniqueKey"', out="Scores",
    ) + """,
m AS (
  SELECT regexp_replace("SampleID", '-M(\\n?)$', '\\1') AS "SampleID", "AnimalID", "RunID",
         "SampleLocation", "AlphaShannon", "AlphaObserved"
  FROM micro WHERE "AnimalID" IN (SELECT "AnimalID" FROM scoped)
),
j AS (
  SELECT m."SampleID", m."RunID", m."AlphaShannon", m."AlphaObserved", g."PlateCode",
         coalesce(g."Genes", (SELECT m FROM g_null)) AS "Genes",
         coalesce(m."AnimalID", g."AnimalID") AS "AnimalID",
         coalesce(m."SampleLocation", g."SampleLocation") AS "SampleLocation",
         h."ResearchNumber", h."UniqueKey", coalesce(h."Scores", (SELECT m FROM h_null)) AS "Scores"
  FROM m LEFT JOIN g_pivot g ON m."SampleID" = g."SampleID"
  LEFT JOIN h_pivot h ON m."SampleID" = h."SampleID"
),
ak AS (
  SELECT a.*, k."ProjectID", k."Treatment", k."TreatmentNumber", k."Age", k."Farm", k."FarmLocation"
  FROM animals a LEFT JOIN kits k ON a."KitID" = k."KitID"
)
SELECT j."SampleID", ak."AnimalID", ak."Identifier", ak."KitID", ak."Sex", ak."House", ak."Pen",
       ak."Panels", ak."ProjectID", ak."Treatment", ak."TreatmentNumber", ak."Age", ak."Farm",
       ak."FarmLocation", j."RunID", j."AlphaShannon", j."AlphaObserved", j."PlateCode", j."Genes",
       j."SampleLocation", j."ResearchNumber", j."UniqueKey", j."Scores",
       p."AnimalType", p."GeneticLine", p."Client", p."ExternalClient", p."Country", p."SamplingDate"
FROM ak JOIN j ON ak."AnimalID" = j."AnimalID"
LEFT JOIN projects_x p ON ak."ProjectID" = p."ProjectID"
"""
)
