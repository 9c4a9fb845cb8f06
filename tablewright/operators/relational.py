"""Projections, filters, joins, per-key reductions, sorts and samples."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import column, field, is_floating, is_present


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name, by position."""
    names = df.columns
    seen: set[str] = set()
    keep = []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(i)
    if len(keep) == len(names):
        return df
    tmp = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*tmp)
    return renamed.select(*[F.col(tmp[i]).alias(names[i]) for i in keep])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact name, dots and spaces included; absent names are ignored."""
    return df.select(
        *[column(c).alias(mapping.get(c, c)) for c in df.columns]
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns (for example bin labels to double, ids to text)."""
    return df.withColumns({c: column(c).cast(t) for c, t in types.items() if c in df.columns})


def select_by_kind(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Only the numeric columns, or only the others."""
    from tablewright.functions.missing import is_numeric

    return df.select(*[column(f.name) for f in df.schema.fields if is_numeric(f.dataType) == numeric])


def attach_columns(left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach ``right``'s other columns to ``left`` by an explicit row key
    (inner keeps rows present on both sides, outer keeps all)."""
    return left.join(right, list(key), how)


def align(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Both tables side by side, a row for every ``key`` that either has.

    Each side should hold a key at most once, so that no side multiplies the other.
    Columns of the side that lacks the key are null; name clashes are refused. Null
    keys match nothing and keep their rows.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise ValueError(f"both sides have {', '.join(sorted(shared))}")
    return left.join(right, key, "full_outer")


def stack(tables: Sequence[DataFrame]) -> DataFrame:
    """The rows of all tables under each other by column name, copies kept."""
    return functools.reduce(union_all, tables)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; names not present are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def filter_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows where every named column holds a value (not null, not NaN)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & is_present(column(n), field(df, n).dataType)
    return df.filter(cond)


def filter_not_sentinel(df: DataFrame, names: Sequence[str], sentinel=0) -> DataFrame:
    """Rows where every named column holds a value that is not ``sentinel``."""
    cond = F.lit(True)
    for n in names:
        c = column(n)
        cond = cond & is_present(c, field(df, n).dataType) & (c != F.lit(sentinel))
    return df.filter(cond)


def filter_in(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Rows whose ``name`` is one of ``values``; null never matches."""
    return df.filter(column(name).isin(list(values)))


def latest_order_key(date: Column, tiebreak: Column) -> Column:
    """Sort key under which the latest row is the greatest.

    A null date counts as the latest; equal dates go to the larger tie-break.
    """
    return F.struct(date.isNull().alias("undated"), date.alias("date"), tiebreak.alias("tiebreak"))


def latest_per_key(
    df: DataFrame, key: str, date: str, tiebreak: str, carry: Sequence[str] | None = None
) -> DataFrame:
    """One whole row per ``key``: the latest by ``date``, ties to the larger ``tiebreak``.

    Planned as a partial aggregate of ``max(struct)``, not a window: partial
    aggregation collapses a hot key on the map side before the shuffle, so a
    key holding a third of the rows costs no more than any other.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c != key]
    order = latest_order_key(column(date), column(tiebreak))
    packed = F.struct(order.alias("o"), F.struct(*[column(c) for c in carry]).alias("row"))
    best = df.groupBy(column(key).alias(key)).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best.row").getField(c).alias(c) for c in carry])


def group_max(df: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``, the independent maximum of every other numeric column.

    Maxima of different columns may come from different rows. NaN is skipped.
    """
    from tablewright.functions.missing import value_or_null

    nums = [f for f in df.schema.fields if f.name != key and f.dataType.typeName() in
            ("long", "integer", "short", "byte", "double", "float", "decimal")]
    return (
        df.filter(column(key).isNotNull())
        .groupBy(column(key).alias(key))
        .agg(*[F.max(value_or_null(column(f.name), f.dataType)).alias(f.name) for f in nums])
    )


NUMERIC_TYPES = ("long", "integer", "short", "byte", "double", "float", "decimal")


def numeric_values(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and every numeric column, NaN read as null; text
    and date columns are left out, as in ``group_max``."""
    from tablewright.functions.missing import value_or_null

    return df.select(
        *[column(k) for k in keep],
        *[value_or_null(column(f.name), f.dataType).alias(f.name) for f in df.schema.fields
          if f.name not in keep and f.dataType.typeName() in NUMERIC_TYPES],
    )


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order_by`` (a distributed top-k)."""
    return df.orderBy(*[column(c).asc_nulls_last() for c in order_by]).limit(n)


def sort_rows(df: DataFrame, by: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """All rows ascending by ``by``, missing values (null or NaN) last."""
    c = column(by)
    f = field(df, by)
    missing_last = (c.isNull() | F.isnan(c)) if is_floating(f.dataType) else c.isNull()
    value = F.when(~F.isnan(c), c) if is_floating(f.dataType) else c
    return df.orderBy(missing_last.asc(), value.asc(), *[column(t).asc_nulls_last() for t in tiebreak])


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen uniformly without replacement.

    Each row gets a seeded hash of its key as its random draw, so the choice
    does not depend on partitioning; the ``n`` smallest draws are kept by a
    distributed top-k.
    """
    draw = F.xxhash64(F.lit(seed), *[column(k) for k in key])
    return df.orderBy(draw, *[column(k) for k in key]).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack rows by column name, keeping duplicates; absent columns become null."""
    return a.unionByName(b, allowMissingColumns=True)
