"""Column-level helpers shared by the dataset builds: merging, ordering, naming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by exact name, whatever characters it holds."""
    return F.col(quote(name))


def quote(name: str) -> str:
    """``name`` as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def select_as(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Select SQL expressions under new names in one call: ``(expression, name)`` pairs.

    Column lists are passed to Spark as one list of expressions instead of one
    column object per name, which keeps plan building cheap for wide tables.
    """
    return df.selectExpr(*[f"{expr} AS {quote(name)}" for expr, name in pairs])


def coalesce_columns(left: Column, right: Column) -> Column:
    """The left value, else the right (empty strings count as values)."""
    return F.coalesce(left, right)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; naming one that does not exist is an error."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return select_as(df, [(quote(c), c) for c in df.columns if c not in names])


def move_column_first(df: DataFrame, name: str = "SampleID") -> DataFrame:
    """Put ``name`` first, others keep their order; unchanged if absent."""
    if name not in df.columns:
        return df
    return select_as(df, [(quote(c), c) for c in [name] + [c for c in df.columns if c != name]])


def compact_name(name: str) -> str:
    """A display or label name without its space characters (U+0020 only)."""
    return name.replace(" ", "")


def compact_column_names(df: DataFrame) -> DataFrame:
    """Remove spaces from every column name, failing on names equal ignoring case."""
    names = [compact_name(c) for c in df.columns]
    check_distinct_names(names)
    return df.toDF(*names)


def check_distinct_names(names: Sequence[str]) -> None:
    """Raise if two names are equal ignoring case; Parquet and SQL cannot hold both."""
    seen: dict[str, str] = {}
    for n in names:
        other = seen.setdefault(n.lower(), n)
        if other is not n:
            raise ValueError(f"column names clash ignoring case: {other!r} and {n!r}")


def merge(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Join on one key column and name overlapping non-key columns with suffixes.

    The key keeps the left table's position; columns are the left table's
    followed by the right table's without the key, as a data team expects from
    a merge of two extracts.  ``null_safe`` makes null keys match each other.
    """
    overlap = (set(left.columns) & set(right.columns)) - {on}
    lx, ry = suffixes
    rkey = "__merge_key"
    lhs = select_as(left, [(quote(c), c + lx if c in overlap else c) for c in left.columns])
    rhs = select_as(right, [(quote(on), rkey)] + [
        (quote(c), c + ry if c in overlap else c) for c in right.columns if c != on
    ])
    cond = lhs[on].eqNullSafe(rhs[rkey]) if null_safe else lhs[on] == rhs[rkey]
    joined = lhs.join(rhs, cond, how)
    out = [(quote(c + lx if c in overlap else c), c + lx if c in overlap else c) for c in left.columns]
    out += [(quote(c + ry if c in overlap else c), c + ry if c in overlap else c) for c in right.columns if c != on]
    if how in ("right", "right_outer", "outer", "full", "full_outer"):
        out[left.columns.index(on)] = (f"coalesce({quote(on)}, {quote(rkey)})", on)
    return select_as(joined, out)
