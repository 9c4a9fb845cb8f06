"""The sales feed read as a stream.

The feed lands as Parquet files in a folder. Each job reads it with the
declared schema, processes it in micro-batches and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off without
losing or doubling rows:

* ``start_ingest``: deduplicate sales by id (streaming state keyed by id)
  into a Parquet table written by the exactly-once file sink;
* ``start_latest``: keep each parcel's latest sale as streaming aggregate
  state and write the parcels that changed in each micro-batch to the
  latest-sale table;
* ``start_errors``: running errors of the price estimates by county and month;
* ``start_nulls``: running count and share of missing values per column.

``run_available`` processes everything that has landed and stops, which is
how a scheduled job or a test drives a stream to completion.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.features import county
from tablewright.operators.relational import latest_per_key
from tablewright.plans.sales import LatestSalesTable
from tablewright.schemas import PARCEL_SALES
from tablewright.sources.manifest import Manifests
from tablewright.sources.tables import conform

SALE_FIELDS = ["id", "parcelid", "logerror", "transactiondate"]


def read_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream with the declared sales schema.

    The files already landed are checked against the schema first, so a
    feed with a missing or retyped column fails instead of streaming nulls.
    """
    conform(spark.read.parquet(source_dir), PARCEL_SALES, source=source_dir)
    reader = spark.readStream.schema(PARCEL_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write every distinct sale id once to the Parquet table at ``table_dir``.

    A repeated delivery, however late, is dropped by the deduplication state.
    """
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    writer = (
        feed.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def start_latest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain each parcel's latest sale in the latest-sale table at ``table_dir``.

    The streaming aggregate keeps the current winner per parcel; in update mode
    only parcels whose winner changed are merged after each micro-batch.
    Merging a replayed micro-batch again changes nothing.
    """
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    best = latest_per_key(feed, "parcelid", "transactiondate", "id", carry=["id", "logerror", "transactiondate"])
    table = LatestSalesTable(spark, table_dir)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed)

    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_nulls(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running missing-value counts of every feed column over all delivered rows.

    Each micro-batch writes the complete running result as its own part.
    """
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    missing = {
        "id": F.col("id").isNull(),
        "parcelid": F.col("parcelid").isNull(),
        "logerror": F.col("logerror").isNull() | F.isnan("logerror"),
        "transactiondate": F.col("transactiondate").isNull(),
    }
    counts = feed.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(m).alias(c) for c, m in missing.items()])

    def write_result(result: DataFrame, batch_id: int) -> None:
        rows = result.select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("num_rows_missing"),
                         (F.col(c) / F.col("n")).alias("pct_rows_missing"))
                for c in missing
            ]))
        )
        rows.write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id:012d}"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_result)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_errors(spark: SparkSession, source_dir: str, parcels: DataFrame, result_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running number of sales and sums of their estimate errors, by county and month.

    A stream can't aggregate what it has deduplicated unless a watermark drops late
    rows. So the stream itself only lets each sale id through once, however late, and
    every micro-batch adds its few group sums to the stored ones. The commit names the
    micro-batch: one that is replayed after a stop isn't added again. Sums are
    decimals, so they don't depend on the order of arrival.

    ``parcels`` is a fixed table with ``parcelid``, at most once each, and ``fips``.
    """
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    manifests = Manifests(spark, result_dir)
    error = F.col("logerror").cast("decimal(28,18)")
    keys = ["county", "month"]
    counties = parcels.select("parcelid", county(F.col("fips")).alias("county"))

    def add(sales: DataFrame, batch_id: int) -> None:
        state = manifests.read()
        if state and state["batch"] >= batch_id:
            # Counted before the stop, but the stream still has to learn these ids.
            sales.write.format("noop").mode("overwrite").save()
            return
        month = F.trunc("transactiondate", "month").alias("month")
        fresh = sales.join(counties, "parcelid", "left").select("county", month, F.lit(1).cast("long").alias("n_sales"), error.alias("error"), F.abs(error).alias("abs_error"))
        rows = fresh.unionByName(_read_sums(spark, result_dir, state))
        folder = f"sums-{uuid.uuid4().hex}"
        sums = [F.sum(c).cast(t).alias(c) for c, t in _SUMS.items()]
        rows.groupBy(*keys).agg(*sums).coalesce(1).write.parquet(f"{result_dir}/{folder}")
        manifests.commit({"batch": batch_id, "folder": folder})

    writer = feed.dropDuplicates(["id"]).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_SUMS = {"n_sales": "bigint", "error": "decimal(38,18)", "abs_error": "decimal(38,18)"}


def _read_sums(spark: SparkSession, result_dir: str, state: dict | None) -> DataFrame:
    schema = ", ".join(["county string", "month date", *[f"{c} {t}" for c, t in _SUMS.items()]])
    if state is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{result_dir}/{state['folder']}")


def read_errors(spark: SparkSession, result_dir: str) -> DataFrame:
    """Sales, mean error and mean absolute error by county and month, as of the last micro-batch."""
    sums = _read_sums(spark, result_dir, Manifests(spark, result_dir).read())
    mean = lambda c: (F.col(c).cast("double") / F.col("n_sales"))
    return sums.select("county", "month", "n_sales", mean("error").alias("mean_logerror"), mean("abs_error").alias("mean_abs_logerror"))


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deduplicated sales table (only files the sink committed)."""
    return conform(spark.read.parquet(table_dir), PARCEL_SALES, source=table_dir)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return LatestSalesTable(spark, table_dir).current()


def read_nulls(spark: SparkSession, result_dir: str) -> DataFrame:
    """The running null counts as of the last completed micro-batch."""
    parts = spark.read.schema(
        "column_name string, num_rows_missing bigint, pct_rows_missing double, batch string"
    ).parquet(result_dir)
    last = parts.agg(F.max("batch").alias("batch"))
    return parts.join(last, "batch").select("column_name", "num_rows_missing", "pct_rows_missing")
