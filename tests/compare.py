"""Helpers to compare a Spark result with the same result from DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "parcels", "parcel_sales", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype", "mall_customers", "blooms",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, ordered=False) -> str | None:
    """None when the two row lists hold the same rows (floats compared with a
    tolerance), else a short description of the first difference."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, sql {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"row {i}: widths differ"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} != {v!r}\n spark {x}\n sql   {y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} != {v!r}\n spark {x}\n sql   {y}"
    return None
