"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes a job's result over the tables
registered as views under their own names (``parcels``, ``parcel_sales``,
the lookups, ``mall_customers``, ``blooms``). The SQL is written for DuckDB
and serves as an independent statement of what the job returns; the tests
run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
