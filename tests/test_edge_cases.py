"""Hand-worked cases for the operators, on small frames built here."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions.bins import cut
from tablewright.functions.features import AGE_EDGES, AGE_LABELS, property_feature_columns
from tablewright.operators import cleaning, kmeans, preprocessing, profiling, relational
from tablewright.operators.quantiles import exact_quantiles

NAN = float("nan")


def values_frame(spark, values, name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} double")


def test_quartiles_interpolate(spark):
    q = exact_quantiles(values_frame(spark, [1.0, 2.0, 3.0, 4.0]), ["x"], [0.25, 0.5, 0.75]).collect()
    assert sorted((r["p"], r["value"]) for r in q) == [(0.25, 1.75), (0.5, 2.5), (0.75, 3.25)]


def test_quartiles_use_sketch_brackets_exactly(spark):
    # Small accuracy forces the bracket path on a small input.
    vals = [float((i * 37) % 1001) for i in range(3000)] + [None, NAN]
    df = values_frame(spark, vals)
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9], accuracy=100).collect()}
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))

    def interp(p):
        pos = p * (len(clean) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return clean[lo] + (clean[hi] - clean[lo]) * (pos - lo)

    for p, v in got.items():
        assert v == pytest.approx(interp(p))


def test_fences_remove_and_detect(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0, None])
    b = cleaning.iqr_bounds(df, ["x"]).first()
    assert (b["lower_bound"], b["upper_bound"]) == (-1.0, 7.0)
    kept = sorted(r["x"] for r in cleaning.remove_outliers(df, ["x"]).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    assert cleaning.detect_outliers(df, ["x"]).count() == 0


def test_zero_iqr(spark):
    df = values_frame(spark, [5.0, 5.0, 5.0, 5.0, 9.0])
    assert cleaning.remove_outliers(df, ["x"]).count() == 0
    assert [r["x"] for r in cleaning.detect_outliers(df, ["x"]).collect()] == [9.0]


def test_removal_order_matters(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 8.0), (100.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert cleaning.remove_outliers(df, ["a", "b"]).count() == 4
    assert cleaning.remove_outliers(df, ["b", "a"]).count() == 5


def test_detection_reports_each_column(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (100.0, 100.0)]
    out = cleaning.detect_outliers(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()
    assert sorted((r["a"], r["outlier_column"]) for r in out) == [(100.0, "a"), (100.0, "b")]


def test_sparse_columns_round_half_even(spark):
    rows = [(1.0, 1.0), (2.0, None), (None, None), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert cleaning.drop_sparse_columns(df, 0.5).columns == ["a"]


def test_nulls_by_column_and_row(spark):
    rows = [(1.0, 1.0), (None, 2.0), (NAN, None), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    by_col = {r["column_name"]: (r["num_rows_missing"], r["pct_rows_missing"])
              for r in profiling.nulls_by_column(df).collect()}
    assert by_col == {"a": (2, 0.5), "b": (1, 0.25)}
    by_row = sorted(tuple(r) for r in profiling.nulls_by_row(df).collect())
    assert by_row == [(0, 0.0, 2), (1, 50.0, 1), (2, 100.0, 1)]


def test_two_kinds_of_equal_width_bins(spark):
    df = values_frame(spark, [float(i) for i in range(11)])
    right = [r["n"] for r in profiling.binned_counts(df, "x").orderBy("bin").collect()]
    left = [r["n"] for r in profiling.histogram(df, ["x"]).orderBy("bin").collect()]
    assert right == [2] + [1] * 9
    assert left == [1] * 9 + [2]


def test_constant_column_bins(spark):
    df = values_frame(spark, [3.0, 3.0])
    left = profiling.histogram(df, ["x"]).orderBy("bin").collect()
    assert left[0]["lo"] == 2.5 and left[-1]["hi"] == 3.5 and sum(r["n"] for r in left) == 2
    right = profiling.binned_counts(df, "x").orderBy("bin").collect()
    assert right[0]["lo"] == pytest.approx(2.997) and sum(r["n"] for r in right) == 2


def test_age_bins_are_right_closed(spark):
    df = values_frame(spark, [0.0, 5.0, 6.0, 140.0, 141.0, None])
    got = [r["b"] for r in df.select(cut(F.col("x"), AGE_EDGES, AGE_LABELS).alias("b")).orderBy("id").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == 0.066 and got[3] == 0.933
    assert got[4] is None and got[5] is None


def test_unknown_county_and_zero_bedrooms(spark):
    schema = ("fips long, yearbuilt double, taxamount double, taxvaluedollarcnt double, "
              "lotsizesquarefeet double, calculatedfinishedsquarefeet double, bathroomcnt double, bedroomcnt double")
    df = spark.createDataFrame([(6000, 2017.0, 1.0, 0.0, NAN, 900.0, 2.0, 0.0)], schema)
    r = df.withColumns(property_feature_columns()).first()
    assert r["county"] is None and r["bath_bed_ratio"] is None and r["taxrate"] is None
    assert r["acres"] is None and r["age"] == 0.0 and r["age_bin"] is None and r["sqft_bin"] == 0.1


def test_imputation_strategies(spark):
    df = values_frame(spark, [1.0, 1.0, 2.0, 4.0, 4.0, 12.0, None])
    fills = {s: cleaning.fit_imputer(df, s, ["x"]).fills["x"] for s in ("most_frequent", "median", "mean", "constant")}
    assert fills == {"most_frequent": 1.0, "median": 3.0, "mean": 4.0, "constant": 0}
    filled = cleaning.impute(df, "median", ["x"]).orderBy("id").collect()
    assert filled[-1]["x"] == 3.0 and filled[0]["x"] == 1.0


def test_latest_and_group_max(spark):
    rows = [(1, 7, datetime.date(2017, 1, 5), 9.0), (2, 7, datetime.date(2017, 6, 5), 1.0)]
    df = spark.createDataFrame(rows, "id long, parcelid long, transactiondate date, price double")
    latest = relational.latest_per_key(df, "parcelid", "transactiondate", "id").first()
    assert latest["price"] == 1.0
    assert relational.group_max(df, "parcelid").first()["price"] == 9.0


def test_null_date_counts_as_latest(spark):
    rows = [(1, 7, datetime.date(2017, 6, 5)), (2, 7, None), (3, 8, datetime.date(2017, 1, 1)),
            (4, 8, datetime.date(2017, 1, 1))]
    df = spark.createDataFrame(rows, "id long, parcelid long, transactiondate date")
    got = {r["parcelid"]: r["id"] for r in relational.latest_per_key(df, "parcelid", "transactiondate", "id").collect()}
    assert got == {7: 2, 8: 4}


@pytest.mark.parametrize("n,sizes", [(7, (3, 2, 2)), (200, (112, 48, 40)), (1500, (840, 360, 300))])
def test_split_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "k")
    out = preprocessing.split_three_way(df, ["k"], seed=123)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == sizes
    again = preprocessing.split_three_way(df.repartition(5), ["k"], seed=123)
    assert sorted(out.collect()) == sorted(again.collect())


def test_one_hot_drops_first_and_ignores_unseen(spark):
    fit = spark.createDataFrame([("a",), ("b",), ("c",)], "g string")
    apply = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "g string")
    out = preprocessing.fit_one_hot(fit, ["g"]).transform(apply).collect()
    assert [(r["b"], r["c"]) for r in out] == [(0, 0), (0, 1), (0, 0), (0, 0)]


def test_min_max_scaling(spark):
    fit = values_frame(spark, [10.0, 20.0, 30.0])
    m = preprocessing.fit_min_max(fit, ["x"])
    got = [r["x_scaled"] for r in m.transform(values_frame(spark, [5.0, 40.0])).orderBy("id").collect()]
    assert got == [-0.25, 1.5]
    m2 = preprocessing.fit_min_max(values_frame(spark, [5.0, 5.0]), ["x"])
    assert [r["x_scaled"] for r in m2.transform(values_frame(spark, [5.0, 7.0])).orderBy("id").collect()] == [0.0, 2.0]


def test_standard_scaling_round_trip(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0])
    m = preprocessing.fit_standard(df, ["x"])
    assert m.means["x"] == 2.5 and m.scales["x"] == pytest.approx(1.118034, abs=1e-6)
    z = m.transform(df).orderBy("id").collect()
    assert z[0]["x"] == pytest.approx(-1.341641, abs=1e-6)
    back = [r["x"] for r in m.inverse(m.transform(df)).orderBy("id").collect()]
    assert back == pytest.approx([1.0, 2.0, 3.0, 4.0])


def test_lloyd_from_given_centres(spark):
    rows = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 10.0, 0.0), (3, 10.0, 2.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    m = kmeans.lloyd_from(df, ["a", "b"], [(0.0, 0.0), (10.0, 0.0)])
    assert [tuple(c) for c in m.centers] == [(0.0, 1.0), (10.0, 1.0)]
    assert m.inertia == 4.0 and list(m.sizes) == [2, 2]


def test_kmeans_fit_invariants(spark):
    # Three well separated blobs, made up for the test.
    rows = [(i, float(cx + (i % 7) * 0.1), float(cy + (i % 5) * 0.1))
            for i, (cx, cy) in enumerate([(0, 0), (50, 50), (0, 80)] * 40)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    m = kmeans.fit_kmeans(df, ["a", "b"], 3, seed=42)
    assert list(m.centers) == sorted(m.centers)
    labelled = m.predict(df)
    means = labelled.groupBy("cluster").agg(F.avg("a").alias("a"), F.avg("b").alias("b")).collect()
    for r in means:
        assert (r["a"], r["b"]) == pytest.approx(m.centers[r["cluster"]])
    direct = kmeans.inertia(df, m).first()["inertia"]
    assert direct == pytest.approx(m.inertia)
    again = kmeans.fit_kmeans(df.repartition(3), ["a", "b"], 3, seed=42)
    assert [v for c in again.centers for v in c] == pytest.approx([v for c in m.centers for v in c])


def test_dedupe_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, x long, b long").toDF("id", "x", "id")
    out = relational.dedupe_columns(df)
    assert out.columns == ["id", "x"] and tuple(out.first()) == (1, 2)


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = relational.sample_rows(df, 40, 7, ["k"]).collect()
    b = relational.sample_rows(df.repartition(7), 40, 7, ["k"]).collect()
    assert len(a) == 40 and sorted(a) == sorted(b) and len(set(a)) == 40


def test_rename_cast_select_attach(spark):
    df = spark.createDataFrame([(1, 2.5, "a")], "id long, x double, t string").toDF("id", "Sepal.Length", "t")
    renamed = relational.rename_columns(df, {"Sepal.Length": "sepal_length", "missing": "y"})
    assert renamed.columns == ["id", "sepal_length", "t"]
    cast = relational.cast_columns(renamed, {"id": "string", "sepal_length": "int"})
    assert [f.dataType.simpleString() for f in cast.schema.fields] == ["string", "int", "string"]
    assert relational.select_by_kind(renamed).columns == ["id", "sepal_length"]
    assert relational.select_by_kind(renamed, numeric=False).columns == ["t"]
    other = spark.createDataFrame([(1, 7), (2, 8)], "id long, z long")
    assert relational.attach_columns(renamed, other, ["id"]).count() == 1
    assert relational.attach_columns(renamed, other, ["id"], "outer").count() == 2
