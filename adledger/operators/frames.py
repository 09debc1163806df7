"""Generic DataFrame operators: first-row-per-key, unions, layouts, zeroing.

These are the building blocks the ledger jobs compose. None of them collects
data to the driver; the only driver-side values are column names.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the one with the smallest ``order`` values.

    Null key parts form keys like any other value. Spark drops later rows
    before the shuffle too, so a hot key costs one row per map task, never one
    giant group. ``count_as`` adds the number of rows each key had; as every
    row must be counted then, the pick is an aggregate of the minimum struct.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    if not count_as:
        first = Window.partitionBy(*keys).orderBy(*order, *[c for c in keep if c not in order])
        ranked = df.withColumn("_place", F.row_number().over(first)).where(F.col("_place") == 1)
        return ranked.select(*keys, *keep)
    payload = list(order) + [c for c in keep if c not in order]
    aggs = [F.min(F.struct(*[F.col(c) for c in payload])).alias("_first"), F.count(F.lit(1)).alias(count_as)]
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col("_first")[c].alias(c) for c in keep], count_as)


def union_ranked(frames: Sequence[DataFrame], rank_col: str = "src") -> DataFrame:
    """Bag union by column name; ``rank_col`` records each row's input position.

    Missing columns are filled with nulls, like a union of sheets whose layouts
    differ. The rank keeps "earlier input wins" decisions explicit.
    """
    ranked = [f.withColumn(rank_col, F.lit(i)) for i, f in enumerate(frames)]
    out = ranked[0]
    for f in ranked[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform(df: DataFrame, schema_columns: Sequence[str], defaults: dict | None = None,
            types: dict | None = None) -> DataFrame:
    """Select, order and fill columns to fit a target layout in one projection."""
    defaults = defaults or {}
    types = types or {}
    cols = []
    for name in schema_columns:
        if name in df.columns:
            c = F.col(name)
        else:
            c = F.lit(defaults.get(name))
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def zero_where(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set ``columns`` to 0 on rows where ``condition`` holds; a null condition changes nothing."""
    return df.withColumns(
        {
            c: F.when(condition, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
            for c in columns
        }
    )


def apply_layout(df: DataFrame, renames: Sequence[tuple[str, str]], header: Sequence[str]) -> DataFrame:
    """Rename all columns at once, then project onto ``header`` in its order.

    Renames never chain: mapping a to b and b to c gives columns b and c. The
    first rename of a name wins; names absent from the data are ignored. A
    header column that no data column ends up as is an error.
    """
    mapping: dict[str, str] = {}
    for old, new in renames:
        mapping.setdefault(old, new)
    produced: dict[str, str] = {}
    for c in df.columns:
        produced.setdefault(mapping.get(c, c), c)
    missing = [h for h in header if h not in produced]
    if missing:
        raise ValueError(f"export layout names columns the data lacks: {missing}")
    return df.select(*[F.col(produced[h]).alias(h) for h in header])


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_r"):
    """Rename the right side's key columns and return (right, join condition)."""
    renamed = right.select(
        *[F.col(c).alias(c + suffix) if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[k + suffix])
        cond = term if cond is None else cond & term
    return renamed, cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null key parts match each other.

    Spark plans ``<=>`` as an ordinary equi-join (hash or sort-merge), so this
    costs the same as a plain join. Only the left side's key columns remain.
    """
    renamed, cond = null_safe_keys(left, right, keys)
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[k + "_r" for k in keys])
