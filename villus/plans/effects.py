"""Which measurements of a study differ between its treatments.

The measurements are those of the farm sample table: diversity indices, gene
expression and histology scores.  Treatments are compared as they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.functions.distributions import f_upper_tail
from villus.plans.sample_tables import prod_sample_table

DIVERSITY = ("AlphaShannon", "AlphaObserved")
GROUP = ("ProjectID", "Site", "Assay", "Label")


def _entries(assay: str, cells: Column) -> Column:
    return F.transform(
        F.map_entries(cells), lambda e: F.struct(F.lit(assay).alias("Assay"), e["key"].alias("Label"), e["value"].alias("Value"))
    )


def measured_values(samples: DataFrame) -> DataFrame:
    """One row per sample and non-null measurement: ``GROUP`` columns, ``Treatment`` and ``Value``."""
    indices = F.create_map(*(x for name in DIVERSITY for x in (F.lit(name), F.col(name))))
    assays = {"microbiome": indices, "genes": F.col("Genes"), "histology": F.col("Scores")}
    entries = F.flatten(F.array(*(_entries(assay, cells) for assay, cells in assays.items())))
    present = F.filter(entries, lambda e: e["Value"].isNotNull())
    site = F.right("SampleID", F.lit(1)).alias("Site")
    return samples.select("ProjectID", site, "Treatment", F.explode(present).alias("__e")).select("ProjectID", "Site", "Treatment", "__e.*")


def variance_analysis(values: DataFrame) -> DataFrame:
    """One-way analysis of variance between the treatments of each group.

    Each treatment is reduced to its count, mean and squared deviations before
    it is compared, so no group's values meet in one task.  ``FValue`` and
    ``PValue`` are null with fewer than two treatments, with no more values than
    treatments, or if no treatment's values vary.
    """
    treatments = values.groupBy(*GROUP, "Treatment").agg(
        F.count("*").alias("n"),
        F.avg("Value").alias("mean"),
        (F.var_pop("Value") * F.count("*")).alias("deviation"),
        (F.min("Value") < F.max("Value")).alias("varies"),
    )
    groups = treatments.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("Treatment", "mean", "n"))).alias("parts"),
        F.sum("n").alias("Samples"),
        F.count("*").alias("k"),
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("middle"),
        F.sum("deviation").alias("within"),
        F.max("varies").alias("varies"),
    )
    between = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * F.pow(p["mean"] - F.col("middle"), 2))
    free = F.col("k") - 1, F.col("Samples") - F.col("k")
    tested = F.when((free[0] > 0) & (free[1] > 0) & F.col("varies"), (between / free[0]) / (F.col("within") / free[1]))
    means = F.map_from_entries(F.transform("parts", lambda p: F.struct(p["Treatment"], p["mean"])))
    return groups.select(*GROUP, means.alias("Means"), "Samples", tested.alias("FValue"), f_upper_tail(tested, *free).alias("PValue"))


def treatment_effects(spark: SparkSession, folder: str) -> DataFrame:
    """For every farm study, gut site and measurement, the mean of each treatment and whether they differ."""
    return variance_analysis(measured_values(prod_sample_table(spark, folder, None).where(F.col("Treatment").isNotNull())))
