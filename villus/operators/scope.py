"""Project scope: which kits, animals, samples and counts belong to a study.

Scoping is expressed as semi joins against one-column key tables, never as a
key list collected to the driver, so it scales with the number of animals in
a study.  Spark picks the join strategy; with adaptive execution enabled a
small key side becomes a broadcast once its real size is measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from villus.functions.ids import IdLayout, matches_sample_pattern


def project_list(project_ids: Sequence[str] | str) -> list[str]:
    ids = [project_ids] if isinstance(project_ids, str) else list(project_ids)
    if not ids:
        raise ValueError("at least one project ID is required")
    return ids


def filter_projects(kits: DataFrame, project_ids: Sequence[str] | None) -> DataFrame:
    """Kits whose ``ProjectID`` is listed (exact match; null never matches), or of every project for None."""
    if project_ids is None:
        return kits.where(F.col("ProjectID").isNotNull())
    return kits.where(F.col("ProjectID").isin(project_list(project_ids)))


def scope_animals(animals: DataFrame, kits: DataFrame, project_ids: Sequence[str] | None) -> DataFrame:
    """Animals whose kit belongs to a listed project; each animal once."""
    kit_ids = filter_projects(kits, project_ids).select("KitID")
    return animals.join(kit_ids, "KitID", "left_semi").select(*animals.columns)


def distinct_animal_ids(animals: DataFrame, kits: DataFrame, project_ids: Sequence[str] | None) -> DataFrame:
    """Distinct ``AnimalID`` values of scoped animals; null is kept as a value."""
    return scope_animals(animals, kits, project_ids).select("AnimalID").distinct()


def scope_by_animal(rows: DataFrame, animal_ids: DataFrame, column: str = "AnimalID") -> DataFrame:
    """Rows whose ``column`` is a scoped animal ID; null matches null.

    A null-safe equality still plans as an equi join (hash or sort-merge),
    never as a nested loop.
    """
    ids = animal_ids.select(F.col("AnimalID").alias("__scope_id"))
    return rows.join(ids, rows[column].eqNullSafe(ids["__scope_id"]), "left_semi")


def filter_sample_pattern(counts: DataFrame, column: str = "sampleid") -> DataFrame:
    """Count rows whose sample ID ends in capital, hyphen, capital; null IDs drop."""
    return counts.where(matches_sample_pattern(F.col(column)))


def scope_counts(
    counts: DataFrame, animal_ids: DataFrame, layout: IdLayout, column: str = "sampleid"
) -> DataFrame:
    """Count rows of a well-formed sample ID whose cut animal ID is in scope.

    The cut ID of a too-short sample ID is the empty string, which matches
    no animal, not even one recorded with an empty ID.  Null animal IDs in
    scope never match a cut ID.
    """
    ids = animal_ids.where(F.col("AnimalID").isNotNull() & (F.col("AnimalID") != "")).select(
        F.col("AnimalID").alias("__scope_id")
    )
    patterned = filter_sample_pattern(counts, column)
    cond = layout.animal_id(patterned[column]) == ids["__scope_id"]
    return patterned.join(ids, cond, "left_semi")
