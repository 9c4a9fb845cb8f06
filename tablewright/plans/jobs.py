"""Run a job standalone: read the tables from one folder, write the result to another.

    python -m tablewright.plans.jobs acquire_properties --tables IN --output OUT

The result is written as Parquet, replacing whatever was at ``OUT``, so a
rerun after a failure or a change gives exactly one copy of the result.
Keyed results are clustered by their key within each file. Jobs with several
results write each to a folder of its own inside ``OUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import customers, flowers, homes, profiles, properties, sales
from tablewright.session import build_session

# Jobs that write a table, with the key their rows are clustered by.
JOBS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str | None]] = {
    "acquire_properties": (properties.acquire_properties, "parcelid"),
    "acquired_property_features": (properties.acquired_property_features, "parcelid"),
    "prepare_properties": (properties.prepare_properties, "parcelid"),
    "property_features": (properties.property_features, "parcelid"),
    "property_splits": (properties.property_splits, "parcelid"),
    "wrangle_properties": (properties.wrangle_properties, "parcelid"),
    "ingest_parcel_sales": (sales.ingest_parcel_sales, "id"),
    "latest_per_key": (sales.latest_per_key, "parcelid"),
    "parcel_sale_history": (sales.parcel_sale_history, "parcelid"),
    "code_usage": (properties.code_usage, None),
    "estimate_error_report": (homes.estimate_error_report, None),
    "nearest_homes": (homes.nearest_homes, "parcelid"),
    "describe": (profiles.describe, None),
    "summarize": (profiles.summarize, None),
    "nulls_by_column": (profiles.nulls_by_column, None),
    "prepare_customers": (customers.prepare_customers, "customer_id"),
    "cluster_measurements": (flowers.cluster_measurements, None),
}

# Jobs with several results, by name.
TABLE_SETS: dict[str, Callable[[SparkSession, str], dict[str, DataFrame]]] = {
    "create_cluster": customers.create_cluster_tables,
    "segment_customers": customers.segment_customer_tables,
    "training_homes": homes.training_home_tables,
    "segment_homes": homes.segment_home_tables,
    "predict_estimate_error": homes.predict_estimate_error_tables,
}


def run(spark: SparkSession, job: str, tables_dir: str, output: str) -> None:
    if job in TABLE_SETS:
        for name, table in TABLE_SETS[job](spark, tables_dir).items():
            table.write.mode("overwrite").parquet(f"{output}/{name}")
        return
    fn, key = JOBS[job]
    out = fn(spark, tables_dir)
    if key:
        out = out.sortWithinPartitions(key)
    out.write.mode("overwrite").parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *TABLE_SETS]))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder the result is written to (replaced)")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"tablewright-{args.job}")
    run(spark, args.job, args.tables, args.output)


if __name__ == "__main__":
    main()
