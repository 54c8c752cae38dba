"""Grouping and reshaping: first values per sample, label maps, OTU means.

Wide results (one column per score, gene or sample) are represented by one
``map<string,double>`` column whose keys are the labels that would have become
columns, in ascending order, every row carrying every label.  The schema stays
fixed however many labels a study has, plans do not grow with the label count,
and each map is built inside one group without a cross join:

1. cells are aggregated to one value per (row key, label) with partial
   aggregation before the shuffle,
2. each row key collects its own (label, value) entries,
3. they are laid over a map of every label to the fill value with
   ``map_zip_with``, which matches keys through a hash table and keeps the
   label order, so no sort and no per-label lookup scan is needed.

The map of every label comes from a scalar subquery: Spark evaluates it once
per query and inlines the result.  It is no larger than one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villus.functions.columns import q


def first_non_null(value: str, order: str) -> Column:
    """The value of the first row, in ``order``, where ``value`` is not null.

    ``min_by`` ignores rows whose ordering is null, so guarding the ordering
    with the value skips null values; the result is independent of shuffle
    order, unlike ``first``.
    """
    return F.min_by(q(value), F.when(q(value).isNotNull(), q(order)))


def group_first(
    rows: DataFrame,
    attributes: Sequence[str],
    key: str = "SampleID",
    order: str = "UniqueKey",
    keep_order_column: bool = True,
) -> DataFrame:
    """Per non-null ``key``, the first non-null value of each attribute in ``order``.

    Attributes are chosen independently, so they may come from different
    rows.  With ``keep_order_column`` the key's smallest ``order`` value is
    added as a column of that name.
    """
    aggs = [first_non_null(a, order).alias(a) for a in attributes]
    if keep_order_column:
        aggs.append(F.min(q(order)).alias(order))
    return rows.where(q(key).isNotNull()).groupBy(key).agg(*aggs)


def group_collect(
    rows: DataFrame,
    fields: Sequence[tuple[str, str]],
    key: str = "SampleID",
    order: str = "UniqueKey",
) -> DataFrame:
    """Per non-null ``key``, aligned lists of ``fields`` in ascending ``order``.

    ``fields`` pairs a source column with the name of its list.  The rows are
    collected as structs, so null elements keep their place and position i of
    every list comes from the same row.
    """
    names = [order] + [src for src, _ in fields if src != order]
    grouped = (
        rows.where(q(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct(*[q(n) for n in names]))).alias("__rows"))
    )
    return grouped.select(
        q(key), *[F.col("__rows").getField(src).alias(out) for src, out in fields]
    )


def label_list(
    cells: DataFrame, label: str, compact: bool = False
) -> DataFrame:
    """One row, one column ``labels``: the sorted distinct non-null labels of ``cells``.

    With ``compact`` the labels lose their space characters, and
    two labels that are then equal ignoring case fail the query, naming both.
    """
    distinct = cells.select(q(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    listed = distinct.agg(F.sort_array(F.collect_list("label")).alias("labels"))
    labels = F.col("labels")
    if compact:
        labels = F.transform(labels, lambda s: F.replace(s, F.lit(" "), F.lit("")))
    checked = listed.select(labels.alias("labels"))
    if compact:
        lowered = F.transform(F.col("labels"), lambda s: F.lower(s))
        checked = checked.select(
            F.when(
                F.size(F.array_distinct(lowered)) != F.size("labels"),
                F.raise_error(F.concat(
                    F.lit("labels equal ignoring case once spaces are removed: "),
                    F.array_join(F.col("labels"), ", "),
                )),
            ).otherwise(F.sort_array("labels")).alias("labels")
        )
    return checked


def label_array(
    cells: DataFrame, label: str, compact: bool = False
) -> Column:
    """The label list of :func:`label_list` as an array column (a scalar subquery).

    Spark evaluates it once per query and inlines the result.
    """
    return label_list(cells, label, compact).scalar()


def filled_label_map(
    cells: DataFrame, label: str, fill: float | None, compact: bool = False
) -> Column:
    """A map from every label to ``fill``, keys ascending, as a scalar subquery."""
    listed = label_list(cells, label, compact)
    filled = listed.select(
        F.map_from_arrays(
            F.col("labels"), F.array_repeat(F.lit(fill).cast("double"), F.size("labels"))
        ).alias("filled")
    )
    return filled.scalar()


def merge_into(filled: Column, entries: Column) -> Column:
    """``filled`` with the values of ``entries`` (``struct<label, value>`` array) laid over it.

    ``map_zip_with`` indexes both maps by key with a hash table and keeps the
    key order of ``filled``, so the result is ascending without a sort and
    costs one pass over the labels per row.
    """
    sparse = F.map_from_entries(entries)
    return F.map_zip_with(filled, sparse, lambda k, base, cell: F.coalesce(cell, base))


def collect_entries(cells: DataFrame, key: Sequence[str] | str, label: str, value: str) -> DataFrame:
    """Per key, the ``struct<label, value>`` entries of its cells."""
    keys = [key] if isinstance(key, str) else list(key)
    entry = F.struct(q(label).cast("string").alias("label"), q(value).cast("double").alias("value"))
    return cells.groupBy(*keys).agg(F.collect_list(entry).alias("__entries"))


def cells_to_map(
    cells: DataFrame,
    key: Sequence[str] | str,
    label: str,
    value: str,
    fill: float | None,
    out: str,
    attach: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """One row per key with a map ``out`` of every label to its cell or ``fill``.

    The label list is read from the grouped entries themselves, so the label
    query and the map query share one shuffle, which adaptive execution runs
    once and reuses.  ``attach`` may join columns to the rows; the maps are
    built after it, so that only cells that exist are shuffled or broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = collect_entries(cells, keys, label, value)
    labels = grouped.select(F.explode(F.col("__entries").getField("label")).alias("__label"))
    filled = filled_label_map(labels, "__label", fill)
    rows = attach(grouped)
    merged = merge_into(F.col("__filled"), F.col("__entries")).alias(out)
    return rows.select("*", filled.alias("__filled")).select(*[merged if c == "__entries" else q(c) for c in rows.columns])


def mean_cells(counts: DataFrame, key: str, label: str, value: str) -> DataFrame:
    """Mean of the non-null values per (key, label); repeated rows count each time.

    ``avg`` is decomposable, so the hot key that holds a tenth of all rows is
    reduced map-side before the shuffle.
    """
    kept = counts.where(q(value).isNotNull())
    return kept.groupBy(key, label).agg(F.avg(q(value)).alias(value))
