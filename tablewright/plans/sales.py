"""Sales-feed jobs: clean ingestion, latest sale per parcel, feed checks.

The feed delivers some sales twice as exact copies of one id, may name
parcels that are not on record, and carries late and undated rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import relational
from tablewright.plans.properties import SALE_COLUMNS, latest_sale_per_parcel
from tablewright.session import materialize
from tablewright.sources.manifest import Manifests
from tablewright.sources.tables import read_table


def sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcel_sales")


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id. Copies are identical, so any one stands for all;
    the deduplication is a partially aggregated hash aggregate on id."""
    return sales.dropDuplicates(["id"])


def ingest_parcel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales feed with repeated deliveries removed, nothing else changed."""
    return distinct_sales(sales_table(spark, tables_dir)).select("id", "parcelid", "logerror", "transactiondate")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parcel's latest sale (null date latest, ties to the larger id)."""
    return latest_sale_per_parcel(sales_table(spark, tables_dir))


def group_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel, the largest sale id and the largest logerror, taken independently."""
    sales = sales_table(spark, tables_dir).select("parcelid", "id", "logerror")
    return relational.group_max(sales, "parcelid")


def sales_per_parcel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcels have one, two, three or more distinct sales."""
    sales = distinct_sales(sales_table(spark, tables_dir).select("id", "parcelid"))
    per_parcel = sales.groupBy("parcelid").agg(F.count(F.lit(1)).alias("n_sales"))
    return per_parcel.groupBy("n_sales").agg(F.count(F.lit(1)).alias("n_parcels"))


def repeated_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales delivered more than once, with their copy counts."""
    sales = sales_table(spark, tables_dir)
    return (
        sales.groupBy("id")
        .agg(F.first("parcelid").alias("parcelid"), F.first("transactiondate").alias("transactiondate"),
             F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales whose parcel is not on record (an anti join)."""
    sales = distinct_sales(sales_table(spark, tables_dir))
    parcels = read_table(spark, tables_dir, "parcels").select("parcelid")
    return sales.join(parcels, "parcelid", "left_anti").select("id", "parcelid", "logerror", "transactiondate")


def parcel_sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel on record or in the feed: its record, number of distinct sales,
    known first and last sale date, and mean logerror.

    Sales are reduced to one row per parcel before they meet the records, so a
    parcel with very many of them adds one row to the join like any other.
    """
    history = distinct_sales(sales_table(spark, tables_dir)).groupBy("parcelid").agg(
        F.count("*").alias("n_sales"), F.min("transactiondate").alias("first_sale"),
        F.max("transactiondate").alias("last_sale"), F.avg("logerror").alias("mean_logerror"))
    records = read_table(spark, tables_dir, "parcels").select("parcelid", F.col("id").alias("record_id"))
    return relational.align(records, history, "parcelid").select(
        "parcelid", "record_id", F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        "first_sale", "last_sale", "mean_logerror")


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` sale rows by id (copies are separate rows)."""
    return relational.head_rows(sales_table(spark, tables_dir), ["id"], n)


class LatestSalesTable:
    """A stored table of each parcel's latest sale, kept current by merging batches.

    Parcels are dealt to buckets by a hash of their number. A merge reads and rewrites
    only the buckets that its batch touches, in a folder of its own, and then commits a
    manifest that names the folder of every bucket. A merge that was stopped leaves
    the table as it was, so its batch can simply be merged again. The latest-sale rule
    is associative and idempotent: any batch split or order gives the same table, and
    merging a batch twice changes nothing. One writer at a time.

    ``buckets`` counts when the table is made; afterwards it keeps its number.
    """

    SCHEMA = "parcelid bigint, id bigint, logerror double, transactiondate date"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.manifests = Manifests(spark, path)

    def _state(self) -> dict:
        return self.manifests.read() or {"buckets": self.buckets, "folders": {}}

    def _read(self, folders: dict[str, str]) -> DataFrame:
        """The rows of the given buckets, each in its folder."""
        if not folders:
            return self.spark.createDataFrame([], self.SCHEMA)
        paths = [f"{self.path}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def current(self) -> DataFrame:
        return self._read(self._state()["folders"])

    def unused(self) -> list[str]:
        """Bucket folders that the table no longer reads.

        Their owner may remove them once no query that began before the last merge is running.
        """
        used = {f"{folder}/bucket={bucket}" for bucket, folder in self._state()["folders"].items()}
        files, path = self.manifests._files()
        found = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path, "merge-*/bucket=*")) or []
        names = [f"{s.getPath().getParent().getName()}/{s.getPath().getName()}" for s in found]
        return sorted(f"{self.path}/{name}" for name in names if name not in used)

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of sale rows into the buckets of its parcels."""
        state = self._state()
        bucket = F.pmod(F.xxhash64("parcelid"), F.lit(state["buckets"])).cast("int").alias("bucket")
        # Read twice, for its buckets and its rows.
        batch = materialize(latest_sale_per_parcel(batch.select("parcelid", *SALE_COLUMNS)))
        touched = [str(r["bucket"]) for r in batch.select(bucket).distinct().collect()]
        if not touched:
            return
        old = self._read({b: f for b, f in state["folders"].items() if b in touched})
        latest = latest_sale_per_parcel(old.unionByName(batch)).select("parcelid", *SALE_COLUMNS, bucket)
        folder = f"merge-{uuid.uuid4().hex}"
        latest.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        self.manifests.commit(state | {"folders": state["folders"] | dict.fromkeys(touched, folder)})


def upsert_latest_sales(spark: SparkSession, table_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge ``batches`` in order into the latest-sale table at ``table_path``
    and return its current contents."""
    table = LatestSalesTable(spark, table_path)
    for batch in batches:
        table.merge(batch)
    return table.current()
