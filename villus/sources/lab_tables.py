"""Read the lab warehouse tables from a folder of Parquet tables.

A folder holds one ``<table>.parquet`` dataset per table (a staged snapshot,
see :mod:`villus.sources.warehouse`).  Reading checks the declared schema:
source names are matched ignoring case, since the warehouse returns them in
lower case, and a missing or differently typed column fails at once.

``scan`` is what every extract does: rename to display names, turn NaN into
null (NaN means "missing" for every downstream rule) and keep one row per
declared key, because the warehouse does not enforce its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from villus.functions.columns import quote, select_as
from villus.schemas import TABLES, TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def source_expressions(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    """SQL expression reading each declared source column of ``spec`` from ``df``.

    Names are matched ignoring case.  A missing column, and one of another type
    than declared, raises ``ValueError`` naming the column.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    exprs = {}
    for c in spec.columns:
        field = by_lower.get(c.source)
        if field is None:
            raise ValueError(f"{spec.name}: missing column {c.source!r}")
        actual = field.dataType
        if actual != c.dtype:
            raise ValueError(
                f"{spec.name}: column {c.source!r} is {actual.simpleString()}, declared {c.dtype.simpleString()}"
            )
        exprs[c.source] = quote(field.name)
    return exprs


def conform_source(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared source columns of ``spec`` from ``df``, in declaration order.

    See :func:`source_expressions` for name matching and type checks.
    """
    exprs = source_expressions(df, spec)
    return select_as(df, [(exprs[c.source], c.source) for c in spec.columns])


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` under its declared source names, nothing changed."""
    spec = TABLES[name]
    return conform_source(spark.read.parquet(table_path(folder, name)), spec)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column; other columns untouched."""
    cols = [
        (f"IF(isnan({quote(f.name)}), NULL, {quote(f.name)})", f.name)
        if isinstance(f.dataType, T.DoubleType)
        else (quote(f.name), f.name)
        for f in df.schema.fields
    ]
    return select_as(df, cols)


def relabel(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename source columns to display names, in the order a scan returns them.

    Source names are matched ignoring case.  Rows, repeats and NaN are kept.
    """
    by_lower = {name.lower(): name for name in df.columns}
    missing = [c.source for c in spec.scan_columns() if c.source not in by_lower]
    if missing:
        raise ValueError(f"{spec.name}: missing columns {missing}")
    return select_as(df, [(quote(by_lower[c.source]), c.display) for c in spec.scan_columns()])


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``: the one whose other columns are smallest.

    The other columns are compared in column order, null first, strings by
    code point, numbers by value; exact repeats therefore collapse and the
    choice does not depend on input order or partitioning.  Written as one
    grouped ``min`` over a struct, so it aggregates map-side
    first: a key repeated on a third of all rows is reduced
    before the shuffle.  Column order is unchanged.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    row = "named_struct(" + ", ".join(f"'{c}', {quote(c)}" for c in others) + ")"
    picked = df.groupBy(key).agg(F.expr(f"min({row})").alias("_row"))
    return select_as(picked, [(quote(c) if c == key else f"_row.{quote(c)}", c) for c in df.columns])


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The extract of one table: display names, NaN as null, one row per key.

    Renaming, type checks and the NaN rule are one projection over the scan.
    ``otucount`` declares a key that is not one, so its rows are all kept.
    """
    spec = TABLES[name]
    raw = spark.read.parquet(table_path(folder, name))
    exprs = source_expressions(raw, spec)
    cols = []
    for c in spec.scan_columns():
        expr = exprs[c.source]
        if isinstance(c.dtype, T.DoubleType):
            expr = f"IF(isnan({expr}), NULL, {expr})"
        cols.append((expr, c.display))
    df = select_as(raw, cols)
    key = spec.display_key()
    return dedupe_by_key(df, key) if key else df


def counts_for_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``otucount`` as the matrix jobs read it: source names, ``otu`` as ``OTU``.

    NaN values become null; nothing is deduplicated.
    """
    df = read_source(spark, folder, "otucount")
    return df.select(
        "sampleid", F.col("otu").alias("OTU"), nan_to_null(F.col("value")).alias("value"), "uniquekey"
    )


class LabTables:
    """The ten lab tables of one snapshot folder, read lazily on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def scan(self, name: str) -> DataFrame:
        return scan(self.spark, self.folder, name)

    def counts(self) -> DataFrame:
        return counts_for_matrix(self.spark, self.folder)
