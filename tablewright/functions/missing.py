"""Missing-value expressions.

Null and floating NaN both mean "missing". Spark counts NaN as a value and
orders it above every number, so every statistic here goes through these
helpers instead of plain ``isNull``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructField


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote(name))


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def is_missing(c: Column, dtype: DataType) -> Column:
    """True where ``c`` is null, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def is_present(c: Column, dtype: DataType) -> Column:
    return ~is_missing(c, dtype)


def value_or_null(c: Column, dtype: DataType) -> Column:
    """``c`` with NaN turned into null, unchanged for non-floating types."""
    return F.when(~F.isnan(c), c) if is_floating(dtype) else c


def field(df: DataFrame, name: str) -> StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise KeyError(f"no column {name!r} in {df.columns}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer or floating type, in stored order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def present_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` as double with NaN as null."""
    dtype = field(df, name).dataType
    c = column(name)
    return value_or_null(c, dtype).cast("double") if is_floating(dtype) else c.cast("double")


# SQL-text forms of the same expressions. Wide profiles build one SQL
# expression per column instead of a chain of Column calls, which keeps plan
# construction cheap for tables with many columns.


def sql_name(name: str) -> str:
    return quote(name)


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_missing(name: str, dtype: DataType) -> str:
    q = quote(name)
    return f"({q} IS NULL OR isnan({q}))" if is_floating(dtype) else f"({q} IS NULL)"


def sql_double(name: str, dtype: DataType) -> str:
    """Numeric column as double with NaN as null."""
    q = quote(name)
    if is_floating(dtype):
        return f"(CASE WHEN NOT isnan({q}) THEN CAST({q} AS DOUBLE) END)"
    return f"CAST({q} AS DOUBLE)"
