"""Jobs without reference SQL, checked against brute-force forms and their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from tablewright.operators import cleaning, relational
from tablewright.plans import customers, flowers, properties


def test_wrangle_equals_join_then_reduce(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    tables = properties.load_property_tables(spark, tables_dir)
    parcels = relational.filter_not_sentinel(tables["parcels"], ["latitude", "longitude"], 0)
    joined = parcels.join(tables["parcel_sales"].drop("id"), "parcelid", "inner")
    brute = relational.group_max(properties.with_descriptions(joined, tables), "parcelid")
    brute = relational.filter_in(brute, "propertylandusetypeid", properties.SINGLE_UNIT_LAND_USES)
    brute = cleaning.remove_outliers(brute, properties.OUTLIER_COLUMNS, 1.5)
    brute = relational.drop_columns(cleaning.drop_sparse_columns(brute, 0.5), properties.FIXED_DROP)
    brute = cleaning.impute(brute, "most_frequent", [c for c in properties.MODE_FILL if c in brute.columns])
    brute = cleaning.impute(brute, "median", [c for c in properties.MEDIAN_FILL if c in brute.columns])
    got = properties.wrangle_properties(spark, tables_dir)
    assert got.columns == brute.columns
    assert same_rows(got.collect(), brute.collect()) is None


def test_property_splits_have_exact_sizes(spark, data_root):
    out = properties.property_splits(spark, os.path.join(data_root, "sf0.01"))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    n = sum(counts.values())
    test = math.ceil(0.2 * n)
    validate = math.ceil(0.3 * (n - test))
    assert (counts["train"], counts["validate"], counts["test"]) == (n - test - validate, validate, test)
    assert out.select("parcelid").distinct().count() == n


def test_prepared_homes_drop_fixed_columns(spark, data_root):
    out = properties.prepare_properties(spark, os.path.join(data_root, "odd"))
    assert not set(properties.FIXED_DROP) & set(out.columns)
    assert out.filter(F.col("propertylandusetypeid") != 261).count() == 0


def test_prepare_customers_scales_train_to_unit_range(spark, data_root):
    out = customers.prepare_customers(spark, os.path.join(data_root, "odd"))
    train = out.filter(F.col("split") == "train")
    r = train.agg(F.min("age_scaled"), F.max("age_scaled")).first()
    assert r[0] == 0.0 and r[1] == 1.0


def test_elbow_inertia_falls_with_k(spark, data_root):
    rows = flowers.bloom_elbow(spark, os.path.join(data_root, "sf0.001")).orderBy("k").collect()
    values = [r["inertia"] for r in rows]
    assert [r["k"] for r in rows] == list(range(2, 12))
    assert all(b <= a * 1.01 for a, b in zip(values, values[1:]))


def test_split_profile_counts_cover_the_splits(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    prof = {r["split"]: r["n"] for r in properties.split_profile(spark, tables_dir).collect()}
    splits = properties.property_splits(spark, tables_dir)
    assert prof == {r["split"]: r["count"] for r in splits.groupBy("split").count().collect()}


def test_standalone_job_rerun_replaces_output(spark, data_root, tmp_path):
    from tablewright.plans import jobs

    out = str(tmp_path / "homes")
    tables_dir = os.path.join(data_root, "sf0.001")
    jobs.run(spark, "acquire_properties", tables_dir, out)
    jobs.run(spark, "acquire_properties", tables_dir, out)
    written = spark.read.parquet(out)
    assert written.count() == written.select("parcelid").distinct().count()
    assert written.count() == properties.acquire_properties(spark, tables_dir).count()


def test_source_missing_a_column_fails(spark, tmp_path):
    import pytest

    from tablewright.sources.tables import SchemaMismatch, read_table

    # A sales table without its date column, written for the test.
    spark.createDataFrame([(1, 2, 0.1)], "id long, parcelid long, logerror double").write.parquet(
        str(tmp_path / "parcel_sales.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "parcel_sales")


def test_source_with_wrong_type_fails(spark, tmp_path):
    import pytest

    from tablewright.sources.tables import SchemaMismatch, read_table

    # A shopper table whose age is text, written for the test.
    spark.createDataFrame([(1, "F", "x", 3, 4)],
                          "customer_id long, gender string, age string, annual_income long, spending_score long"
                          ).write.parquet(str(tmp_path / "mall_customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "mall_customers")


def test_latest_sales_survive_separate_calls_replays_and_stops(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from tablewright.plans import sales

    tables_dir, path = os.path.join(data_root, "odd"), str(tmp_path / "latest")
    feed = sales.sales_table(spark, tables_dir)
    batches = [feed.filter(F.pmod(F.col("id"), F.lit(3)) == i) for i in range(3)]
    sales.upsert_latest_sales(spark, path, batches[:2])
    # A merge that stopped while writing leaves a folder that no manifest names.
    os.makedirs(os.path.join(path, "merge-stopped", "bucket=1"))
    sales.upsert_latest_sales(spark, path, [batches[2], batches[0]])
    stored = sales.LatestSalesTable(spark, path).current()
    assert same_rows(stored.collect(), sales.latest_per_key(spark, tables_dir).collect()) is None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_gender_indicators_can_be_stored(spark, data_root, tmp_path, scale):
    tables_dir = os.path.join(data_root, scale)
    for job in (customers.one_hot, customers.prepare_customers):
        job(spark, tables_dir).write.parquet(out := str(tmp_path / job.__name__))
        rows = spark.read.parquet(out)
        fitted = rows.where("split = 'train'") if "split" in rows.columns else rows
        values = sorted(r[0] for r in fitted.select("gender").distinct().collect() if r[0] is not None)
        names = [c for c in rows.columns if c.split("_")[0].strip().lower() in {v.strip().lower() for v in values}]
        assert len({c.lower() for c in rows.columns}) == len(rows.columns)
        assert len(names) == len(values) - 1
        for r in rows.select("gender", *[f"`{c}`" for c in names]).distinct().collect():
            assert sum(r[1:]) == (r[0] in values[1:])


def test_fills_keep_their_value(spark):
    from tablewright.operators.cleaning import impute

    halves = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    assert sorted(r.v for r in impute(halves, "median", ["v"]).collect()) == [1.0, 1.5, 2.0]
    large = spark.createDataFrame([(9007199254740993,), (None,)], "v long")
    assert {r.v for r in impute(large, "most_frequent", ["v"]).collect()} == {9007199254740993}


def test_segment_sizes_cover_every_shopper_for_each_k(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = customers.segment_sizes_by_k(spark, tables_dir).collect()
    n = customers.shoppers(spark, tables_dir).count()
    by_k = {}
    for r in rows:
        by_k.setdefault(r["k"], []).append(r["n"])
    assert sorted(by_k) == list(range(2, 12))
    assert all(sum(v) == n and len(v) == k for k, v in by_k.items())
