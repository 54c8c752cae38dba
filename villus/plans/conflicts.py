"""Records that the warehouse holds in several versions, since it does not enforce its keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villus.schemas import TABLES, TableSpec
from villus.sources.lab_tables import nan_as_null, read_source


def _text(value: Column, dtype: T.DataType) -> Column:
    """A value as people compare it: doubles with six decimals, everything else as it is written."""
    if isinstance(dtype, T.DoubleType):
        return F.when(value.isNotNull(), F.format_string("%.6f", value))
    return value.cast("string")


def find_conflicts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key and column of a table in which the rows that share the key disagree.

    `rows` has the source columns of `spec`.  Used is the value of the row that
    the table's extract keeps: the smallest, column by column, nulls first.
    Versions lists all values as text, null first.  NaN counts as null, and rows
    repeated exactly change nothing.

    One aggregation, combined before its shuffle, finds the keys that conflict;
    only their rows are then compared column by column.
    """
    others = [c for c in spec.scan_columns() if c.source != spec.key]
    rows = nan_as_null(rows).select(F.col(spec.key).alias("Key"), F.struct(*(c.source for c in others)).alias("row"))
    kept = rows.groupBy("Key").agg(F.min("row").alias("kept"), F.max("row").alias("last")).where("kept <> last")
    kept = kept.select(F.col("Key").alias("kept_key"), "kept")
    cells = [
        F.struct(
            F.lit(c.source).alias("Column"),
            _text(F.col("row").getField(c.source), c.dtype).alias("Value"),
            _text(F.col("kept").getField(c.source), c.dtype).alias("Used"),
        )
        for c in others
    ]
    found = rows.join(kept, F.col("Key").eqNullSafe(F.col("kept_key"))).select("Key", F.inline(F.array(*cells)))
    # A struct around each value keeps nulls in the set.
    versions = F.sort_array(F.collect_set(F.struct("Value"))).getField("Value").alias("Versions")
    found = found.groupBy("Key", "Column", "Used").agg(versions).where(F.size("Versions") > 1)
    return found.select(F.lit(spec.name).alias("Table"), "Key", "Column", "Versions", "Used")


def conflicting_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every conflict in the tables that declare a key, with the value that all datasets use."""
    keyed = [spec for spec in TABLES.values() if spec.key]
    return reduce(DataFrame.union, [find_conflicts(read_source(spark, folder, spec.name), spec) for spec in keyed])
