"""The extract of each lab table, as every dataset build reads it.

Each function reads one whole table from a snapshot folder under display
names, with NaN as null and one row per declared key (see
:func:`villus.sources.lab_tables.scan`).  Counts keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from villus.schemas import ANIMALS_PROD, HISTO, TABLES
from villus.sources.lab_tables import counts_for_matrix, dedupe_by_key, read_source, relabel, scan


def scan_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Studies, one row per project ID."""
    return scan(spark, folder, "projects")


def scan_kits_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Farm sampling kits, one row per kit ID."""
    return scan(spark, folder, "kits_prod")


def scan_kits_pets(spark: SparkSession, folder: str) -> DataFrame:
    """Pet sampling kits, one row per kit ID."""
    return scan(spark, folder, "kits_pets")


def scan_animals_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Farm animals, one row per animal ID."""
    return scan(spark, folder, "animals_prod")


def scan_animals_pets(spark: SparkSession, folder: str) -> DataFrame:
    """Pet samplings, one row per animal sample ID."""
    return scan(spark, folder, "animals_pets")


def scan_microbiome(spark: SparkSession, folder: str) -> DataFrame:
    """Sequenced samples with their diversity indices, one row per sample ID."""
    return scan(spark, folder, "microbiome")


def scan_histo(spark: SparkSession, folder: str) -> DataFrame:
    """Histology readings, one row per unique key."""
    return scan(spark, folder, "histo")


def scan_gene_expression(spark: SparkSession, folder: str) -> DataFrame:
    """qPCR wells, one row per unique key."""
    return scan(spark, folder, "geneexpression")


def scan_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy, one row per OTU, ranks ordered kingdom to species."""
    return scan(spark, folder, "taxonomy")


def scan_otu_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every OTU count row under display names; nothing is deduplicated."""
    return scan(spark, folder, "otucount")


def read_count_batches(spark: SparkSession, folder: str, batch_rows: int = 10_000) -> DataFrame:
    """OTU counts as the matrix jobs read them, in batches of ``batch_rows`` rows appended to one table.

    The Parquet reader makes the batches; its batch size is set in a session of
    the frame's own, so that other reads keep theirs.  Every row comes once.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(batch_rows))
    return counts_for_matrix(own, folder)


def relabel_histology(spark: SparkSession, folder: str) -> DataFrame:
    """Histology rows renamed to display names, every row and NaN kept."""
    return relabel(read_source(spark, folder, "histo"), HISTO)


def dedupe_animals(spark: SparkSession, folder: str) -> DataFrame:
    """Farm animals under source names, one row per declared key."""
    df = read_source(spark, folder, "animals_prod")
    return dedupe_by_key(df, ANIMALS_PROD.key)


def _nan_null(c) -> str:
    name = f'"{c.source}"'
    if c.dtype.simpleString() == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
    return name


def scan_sql(spec) -> str:
    """DuckDB SQL for the extract of one table: display names, NaN as null, one row per key."""
    cols = ", ".join(f"{_nan_null(c)} AS \"{c.display}\"" for c in spec.scan_columns())
    if spec.key is None:
        return f"SELECT {cols} FROM {spec.name}"
    display = [c.display for c in spec.scan_columns()]
    key = spec.display_key()
    order = ", ".join(f'"{d}" NULLS FIRST' for d in display if d != key) or f'"{key}"'
    return (
        f"SELECT {', '.join(chr(34) + d + chr(34) for d in display)} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY \"{key}\" ORDER BY {order}) AS rn "
        f"FROM (SELECT {cols} FROM {spec.name})) WHERE rn = 1"
    )


# Equivalent SQL (DuckDB, tables as views under their names) for each extract, used by the tests.
SCAN_PROJECTS_SQL = scan_sql(TABLES["projects"])
SCAN_KITS_PROD_SQL = scan_sql(TABLES["kits_prod"])
SCAN_KITS_PETS_SQL = scan_sql(TABLES["kits_pets"])
SCAN_ANIMALS_PROD_SQL = scan_sql(TABLES["animals_prod"])
SCAN_ANIMALS_PETS_SQL = scan_sql(TABLES["animals_pets"])
SCAN_MICROBIOME_SQL = scan_sql(TABLES["microbiome"])
SCAN_HISTO_SQL = scan_sql(TABLES["histo"])
SCAN_GENE_EXPRESSION_SQL = scan_sql(TABLES["geneexpression"])
SCAN_TAXONOMY_SQL = scan_sql(TABLES["taxonomy"])
SCAN_OTU_COUNTS_SQL = scan_sql(TABLES["otucount"])
