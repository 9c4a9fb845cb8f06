"""Jobs on acquired homes against pandas and NumPy."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.cleaning import handle_missing
from tablewright.operators.regression import fit_linear
from tablewright.plans import homes
from tablewright.plans.properties import MEDIAN_FILL, MODE_FILL


def plain_homes(tables_dir, zero_is_missing=False):
    """Single-family parcels with coordinates and the logerror of their latest sale."""
    parcels = pd.read_parquet(f"{tables_dir}/parcels.parquet")
    sales = pd.read_parquet(f"{tables_dir}/parcel_sales.parquet")
    sales["date"] = pd.to_datetime(sales["transactiondate"]).fillna(pd.Timestamp("2100-01-01"))
    latest = sales.sort_values(["date", "id"]).drop_duplicates("parcelid", keep="last")[["parcelid", "logerror"]]
    found = parcels[parcels["propertylandusetypeid"] == 261].dropna(subset=["latitude", "longitude"])
    if zero_is_missing:
        found = found[(found["latitude"] != 0) & (found["longitude"] != 0)]
    return found.drop(columns="id").merge(latest, on="parcelid").set_index("parcelid").sort_index()


def sized(n):
    test = math.ceil(0.2 * n)
    validate = math.ceil(0.3 * (n - test))
    return {"test": test, "validate": validate, "train": n - test - validate}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_homes_learn_from_train_only(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = homes.training_homes(spark, tables_dir).toPandas().set_index("parcelid").sort_index()
    want = plain_homes(tables_dir)
    assert list(got.index) == list(want.index) and (got["logerror"] == want["logerror"]).all()
    assert got["split"].value_counts().to_dict() == sized(len(want))
    train = want[got["split"] == "train"]
    for c in [*MODE_FILL, *MEDIAN_FILL]:
        fill = train[c].mode().min() if c in MODE_FILL else train[c].median()
        assert np.allclose(got[c].astype(float), want[c].fillna(fill).astype(float), equal_nan=True), c


def test_training_home_tables(spark, data_root):
    tables = homes.training_home_tables(spark, os.path.join(data_root, "sf0.001"))
    sizes = {name: table.count() for name, table in tables.items()}
    assert sizes == sized(sum(sizes.values()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    tables = homes.segment_home_tables(spark, tables_dir)
    want = plain_homes(tables_dir, zero_is_missing=True)
    want["age"] = 2017 - want["yearbuilt"]
    rows = tables["homes"].toPandas().set_index("parcelid").sort_index()
    assert list(rows.index) == list(want.index)
    features = list(homes.SEGMENT_FEATURES)
    aged = want.dropna(subset=["age"])
    scaler = tables["scaler"].toPandas().set_index("column_name")
    assert np.allclose(scaler.loc[features, "mean"], aged[features].mean())
    assert np.allclose(scaler.loc[features, "deviation"], aged[features].std(ddof=0))
    # Every home is nearest to the mean of its own segment.
    scaled = (aged[features] - aged[features].mean()) / aged[features].std(ddof=0)
    names = rows.loc[aged.index, "cluster"]
    means = scaled.groupby(names).mean()
    nearest = means.index[((scaled.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(2).argmin(1)]
    assert (nearest == names).mean() > 0.999 and rows["cluster"].isna().sum() == len(want) - len(aged)
    report = tables["segments"].toPandas().sort_values("cluster", na_position="last")
    want["cluster"] = rows["cluster"].fillna("none")
    grouped = want.groupby("cluster").agg(n=("logerror", "size"), latitude=("latitude", "mean"), longitude=("longitude", "mean"),
                                          age=("age", "mean"), e=("logerror", "mean"), a=("logerror", lambda x: x.abs().mean()))
    assert np.allclose(report.drop(columns="cluster").astype(float), grouped.astype(float), equal_nan=True)
    first = report.dropna()[features].to_numpy().tolist()
    assert first == sorted(first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predicted_errors(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    tables = homes.predict_estimate_error_tables(spark, tables_dir)
    got = tables["homes"].toPandas().set_index("parcelid").sort_index()
    want = plain_homes(tables_dir)
    train = got["split"] == "train"
    want["yearbuilt"] = want["yearbuilt"].fillna(want["yearbuilt"][train].mode().min())
    for c in ("lotsizesquarefeet", "taxamount", "taxvaluedollarcnt"):
        want[c] = want[c].fillna(want[c][train].median())
    x = pd.DataFrame({
        "age": 2017 - want["yearbuilt"], "acres": want["lotsizesquarefeet"] / 43560, "tax": want["taxamount"] / want["taxvaluedollarcnt"],
        "sqft": want["calculatedfinishedsquarefeet"], "ratio": want["bathroomcnt"] / want["bedroomcnt"]}).replace([np.inf, -np.inf], np.nan)
    x = x.fillna(x[train].median())
    z = np.column_stack([np.ones(len(x)), (x - x[train].mean()) / x[train].std()])
    solution = np.linalg.lstsq(z[train], want["logerror"][train], rcond=None)[0]
    assert np.allclose(got["predicted"], z @ solution, atol=1e-8)
    assert np.allclose(got["baseline"], want["logerror"][train].mean())
    errors = tables["errors"].toPandas().set_index("split")
    for split, part in got.groupby("split"):
        assert np.isclose(errors.loc[split, "predicted"], ((part["predicted"] - part["logerror"]) ** 2).mean() ** 0.5)


def test_dependent_and_constant_features(spark):
    rows = [(float(i), 2.0 * i + 1, 7.0, 3.0 * i - 2) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = fit_linear(df, ["a", "b", "c"], "y")
    assert all(abs(r.p - r.y) < 1e-9 for r in df.withColumn("p", model.predict()).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("columns, rows", [(0.5, 0.5), (0.9, 0.95), (0.0, 1.0)])
def test_sparse_columns_then_rows_go(spark, data_root, folder, columns, rows):
    tables_dir = os.path.join(data_root, folder)
    want = pd.read_parquet(f"{tables_dir}/parcels.parquet")
    want = want.loc[:, want.notna().sum() >= round(columns * len(want))]
    want = want[want.notna().sum(axis=1) >= round(rows * len(want.columns))]
    got = handle_missing(spark.read.parquet(f"{tables_dir}/parcels.parquet"), columns, rows)
    assert got.columns == list(want.columns)
    assert sorted(r[0] for r in got.select("parcelid").collect()) == sorted(want["parcelid"])
