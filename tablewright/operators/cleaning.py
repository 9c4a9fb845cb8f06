"""Outlier fences, outlier removal and detection, sparsity drops and imputation.

Removal and detection are deliberately not complements:

* ``remove_outliers`` refits the fences on the rows that survived the
  previous columns, removes values on a fence and removes missing values;
* ``detect_outliers`` fits every fence on the whole input, reports only values
  strictly outside, skips missing values, and reports a row once per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tablewright.functions.missing import column, field, is_floating, is_missing, present_double, sql_missing
from tablewright.operators.quantiles import column_quartiles, wide_quantiles


def iqr_bounds(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column_name, q1, median, q3, lower_bound, upper_bound`` per column, from
    exact quartiles of all its non-missing values; null for a column without any."""
    q = column_quartiles(df, columns)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "median", "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
    )


def _fences(df: DataFrame, name: str, k: float) -> tuple[float, float] | None:
    row = iqr_bounds(df, [name], k).select("lower_bound", "upper_bound").first()
    if row is None or row[0] is None:
        return None
    return float(row[0]), float(row[1])


def remove_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows strictly inside every column's k-IQR fences, fitted column by column
    on the rows that survived the previous columns.

    The fits run on a persisted projection of just the listed columns; each
    fit is a small aggregate whose two bounds come back to the driver and
    become literals of the next filter. The full rows are filtered once, at
    the end, with all the bounds. A missing value or a value on a fence
    removes its row; a column whose fences cannot be fitted (no values left)
    removes every row.
    """
    columns = list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    narrow = df.select(*[present_double(df, c).alias(f"_v{i}") for i, c in enumerate(columns)]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    conds = []
    try:
        survivors = narrow
        for i, name in enumerate(columns):
            bounds = _fences(survivors, f"_v{i}", k)
            if bounds is None:
                return df.limit(0)
            lo, hi = bounds
            survivors = survivors.filter((F.col(f"_v{i}") > F.lit(lo)) & (F.col(f"_v{i}") < F.lit(hi)))
            v = column(name).cast("double") if not is_floating(types[name]) else column(name)
            conds.append((v > F.lit(lo)) & (v < F.lit(hi)))
    finally:
        narrow.unpersist()
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.filter(cond)


def detect_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                    label: str = "outlier_column") -> DataFrame:
    """Rows strictly outside a column's k-IQR fences (fitted on the whole input),
    once per offending column, with ``label`` naming the column."""
    b = iqr_bounds(df, columns, k).select("column_name", "lower_bound", "upper_bound").collect()
    bounds = {r["column_name"]: (r["lower_bound"], r["upper_bound"]) for r in b if r["lower_bound"] is not None}
    flags = []
    for name in columns:
        if name not in bounds:
            continue
        lo, hi = bounds[name]
        v = present_double(df, name)
        flags.append(F.when((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(name)))
    if not flags:
        return df.withColumn(label, F.lit(None).cast("string")).limit(0)
    return df.withColumn(label, F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())))


def python_round_half_even(x: float) -> int:
    return int(round(x))


def sparse_column_threshold(n_rows: int, proportion: float) -> int:
    """Minimum non-missing count for a column to stay: ``proportion * rows``,
    rounded half to even."""
    return python_round_half_even(proportion * n_rows)


def drop_sparse_columns(df: DataFrame, proportion: float = 0.5) -> DataFrame:
    """Drop columns whose non-missing count is below ``round(proportion * rows)``,
    rounded half to even. One aggregate fits the column counts."""
    fields = df.schema.fields
    row = df.agg(
        F.expr("count(1)").alias("_n"),
        *[F.expr(f"count_if(NOT {sql_missing(f.name, f.dataType)})").alias(f"_{i}") for i, f in enumerate(fields)],
    ).first()
    t = sparse_column_threshold(row["_n"], proportion)
    keep = [f.name for i, f in enumerate(fields) if row[f"_{i}"] >= t]
    return df.select(*[column(c) for c in keep])


def present_count(df: DataFrame):
    return sum(
        ((~is_missing(column(f.name), f.dataType)).cast("int") for f in df.schema.fields), F.lit(0)
    )


def drop_sparse_rows(df: DataFrame, proportion: float = 0.5) -> DataFrame:
    """Keep rows holding at least ``round(proportion * columns)`` values (rounded
    half to even); NaN counts as missing, unlike ``DataFrame.dropna``."""
    t = python_round_half_even(proportion * len(df.columns))
    return df.filter(present_count(df) >= F.lit(t))


def handle_missing(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.5) -> DataFrame:
    """Drop sparse columns, then rows sparse over the surviving columns."""
    return drop_sparse_rows(drop_sparse_columns(df, prop_required_column), prop_required_row)


@dataclass(frozen=True)
class ImputerModel:
    """Fitted fill values per column; ``transform`` is one projection."""

    fills: dict

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for f in df.schema.fields:
            c = column(f.name)
            if f.name in self.fills and self.fills[f.name] is not None:
                # A fractional fill makes an integer column double.
                kind = "double" if isinstance(self.fills[f.name], float) else f.dataType
                c = F.when(is_missing(c, f.dataType), F.lit(self.fills[f.name]).cast(kind)).otherwise(c.cast(kind))
            out.append(c.alias(f.name))
        return df.select(*out)


STRATEGIES = ("mean", "median", "most_frequent", "constant")


def fit_imputer(df: DataFrame, strategy: str, columns: Sequence[str], fill_value=None) -> ImputerModel:
    """Fit one fill value per column over its non-missing values.

    ``mean`` and ``median`` (exact) need numeric columns and fill with a double;
    ``most_frequent`` picks the commonest value, ties to the smallest;
    ``constant`` uses ``fill_value``, by default 0 for numbers and
    ``missing_value`` for text. A column without values keeps its nulls.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    columns = list(columns)
    if strategy == "constant":
        fills = {}
        for c in columns:
            t = field(df, c).dataType
            default = "missing_value" if isinstance(t, StringType) else 0
            fills[c] = default if fill_value is None else fill_value
        return ImputerModel(fills)
    for c in columns:
        if strategy in ("mean", "median") and isinstance(field(df, c).dataType, StringType):
            raise ValueError(f"{strategy} needs a numeric column, {c} is text")
    if strategy == "mean":
        row = df.agg(*[F.avg(present_double(df, c)).alias(f"_{i}") for i, c in enumerate(columns)]).first()
        return ImputerModel({c: row[f"_{i}"] for i, c in enumerate(columns)})
    if strategy == "median":
        q = wide_quantiles(df, columns, (0.5,), ["median"]).collect()
        got = {r["column_name"]: r["median"] for r in q}
        return ImputerModel({c: got.get(c) for c in columns})
    return ImputerModel(_modes(df, columns))


def _modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-missing value per column, ties to the smallest.

    Counts per (column, value) are partially aggregated before the shuffle,
    and the winner per column is a ``min_by`` aggregate, so no column's
    distinct values ever gather in one task.
    """
    def cell(c: str):
        t = field(df, c).dataType
        present = ~is_missing(column(c), t)
        d = F.lit(None).cast("double") if isinstance(t, StringType) else F.when(present, column(c).cast("double"))
        return F.struct(
            F.lit(c).alias("column_name"), F.when(present, column(c).cast("string")).alias("v"), d.alias("d")
        )

    cells = F.array(*[cell(c) for c in columns])
    counts = (
        df.select(F.inline(cells))
        .filter(F.col("v").isNotNull())
        .groupBy("column_name", "v", "d")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("v", "d"), F.struct((-F.col("n")).alias("m"), F.col("d"), F.col("v"))).alias("w")
    ).collect()
    got = {}
    for r in best:
        t = field(df, r["column_name"]).dataType
        got[r["column_name"]] = r["w"]["d"] if isinstance(t, (DoubleType, FloatType)) else (
            r["w"]["v"] if isinstance(t, StringType) else int(r["w"]["v"])
        )
    return {c: got.get(c) for c in columns}


def impute(df: DataFrame, strategy: str, columns: Sequence[str], fill_value=None) -> DataFrame:
    """Fit on ``df`` and fill it in one call."""
    return fit_imputer(df, strategy, columns, fill_value).transform(df)


__all__ = [
    "iqr_bounds", "remove_outliers", "detect_outliers", "drop_sparse_columns", "drop_sparse_rows",
    "handle_missing", "fit_imputer", "impute", "ImputerModel",
]
