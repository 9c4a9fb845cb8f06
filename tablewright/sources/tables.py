"""Parquet table sources read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from tablewright.schemas import TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with an incompatible type."""


# Stored types that widen losslessly to a declared type.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    LongType: (ByteType, ShortType, IntegerType, LongType),
    IntegerType: (ByteType, ShortType, IntegerType),
    DoubleType: (ByteType, ShortType, IntegerType, FloatType, DoubleType),
}


def _compatible(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    return isinstance(stored, _WIDENS_TO.get(type(declared), ()))


def conform(df: DataFrame, schema: StructType, source: str = "source") -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types, nothing else.

    Raises SchemaMismatch when a declared column is absent or has a type that
    does not widen losslessly to the declared one. Extra stored columns are
    pruned, so the parquet scan reads only the declared ones.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{source} lacks required column(s): {', '.join(missing)}")
    wrong = [
        f"{f.name} ({stored[f.name].simpleString()} is not {f.dataType.simpleString()})"
        for f in schema.fields
        if not _compatible(stored[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{source} has column(s) of the wrong type: {', '.join(wrong)}")
    return df.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` checked against its declared schema."""
    schema = schema if schema is not None else TABLES[name]
    path = table_path(tables_dir, name)
    return conform(spark.read.parquet(path), schema, source=path)


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a parquet file or folder at ``path`` checked against ``schema``."""
    return conform(spark.read.parquet(path), schema, source=path)
