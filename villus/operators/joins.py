"""Joins of the dataset builds.

No join forces a broadcast.  Spark broadcasts a side only when its size,
estimated from file statistics at planning or measured at run time by
adaptive execution, is under ``spark.sql.autoBroadcastJoinThreshold``;
beyond that it shuffles both sides.  The fixed-size taxonomy is therefore
broadcast, and a study's kits or animals are broadcast only while they are
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from villus.functions.columns import merge, q
from villus.schemas import RANKS


def join_animal_kits(animals: DataFrame, kits: DataFrame) -> DataFrame:
    """Every animal with its kit's attributes, or nulls (left join on ``KitID``)."""
    return merge(animals, kits, on="KitID", how="left")


def join_project_metadata(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows with their project's attributes, or nulls (left join on ``ProjectID``)."""
    return merge(rows, projects, on="ProjectID", how="left")


def join_known_otus(counts: DataFrame, taxonomy_otus: DataFrame) -> DataFrame:
    """Count rows whose ``OTU`` has a taxonomy row; each kept row once.

    Taxonomy has a fixed size, so the planner broadcasts its key list and the
    semi join runs map-side, without shuffling the counts.
    """
    known = taxonomy_otus.select(F.col("OTU").alias("__otu")).distinct()
    return counts.join(known, counts["OTU"] == known["__otu"], "left_semi")


def join_matrix_taxonomy(matrix: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Append the seven taxonomy ranks to each OTU row (inner join on ``OTU``)."""
    ranks = taxonomy.select("OTU", *RANKS)
    return matrix.join(ranks, "OTU", "inner").select(
        *[q(c) for c in matrix.columns], *[q(r) for r in RANKS]
    )
