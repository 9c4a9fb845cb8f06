"""Jobs on acquired homes: where price estimates miss, and data to learn it from.

A home is a single-family parcel with coordinates and at least one sale. Its
``logerror``, the log of estimate over price, is that of its latest sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.bins import cut
from tablewright.functions.features import (ACRES_EDGES, AGE_EDGES, SQFT_EDGES, acres, age, label_with_prefix, num,
                                            safe_divide)
from tablewright.functions.missing import column, field, value_or_null
from tablewright.operators import kmeans, relational
from tablewright.operators.cleaning import ImputerModel, fit_imputer
from tablewright.operators.neighbours import nearest
from tablewright.operators.preprocessing import fit_standard, split_three_way
from tablewright.operators.regression import fit_linear
from tablewright.plans.properties import MEDIAN_FILL, MODE_FILL, SINGLE_FAMILY
from tablewright.session import stage
from tablewright.sources.tables import read_table

SPLITS = ("train", "validate", "test")


def acquired_homes(spark: SparkSession, tables_dir: str, columns: Sequence[str], placeholders: bool = True) -> DataFrame:
    """``parcelid``, ``logerror`` and the named parcel ``columns`` of every home.

    Coordinates of zero, which stand for unknown ones, count as present unless
    ``placeholders`` is false. Both sides of the join have one row per parcel.
    """
    parcels = read_table(spark, tables_dir, "parcels").where(F.col("propertylandusetypeid") == SINGLE_FAMILY)
    place = ["latitude", "longitude"]
    parcels = relational.filter_present(parcels, place) if placeholders else relational.filter_not_sentinel(parcels, place)
    sales = read_table(spark, tables_dir, "parcel_sales")
    latest = relational.latest_per_key(sales, "parcelid", "transactiondate", "id", carry=["logerror"])
    return latest.join(parcels.select("parcelid", *columns), "parcelid")


def _errors() -> list:
    return [F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"), F.avg(F.abs("logerror")).alias("mean_abs_logerror")]


def estimate_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean error and mean absolute error of the estimates, by county code and by bins
    of age, lot size and floor area.

    ``value`` is the code or the lower edge of the bin; homes whose value is missing or
    out of range share a row without one. All four breakdowns come from one pass, as
    grouping sets.
    """
    homes = acquired_homes(spark, tables_dir, ["fips", "yearbuilt", "lotsizesquarefeet", "calculatedfinishedsquarefeet"])
    values = {
        "fips": F.col("fips").cast("double"),
        "age": cut(age(num("yearbuilt")), AGE_EDGES, AGE_EDGES[:-1]),
        "acres": cut(acres(num("lotsizesquarefeet")), ACRES_EDGES, ACRES_EDGES[:-1]),
        "sqft": cut(num("calculatedfinishedsquarefeet"), SQFT_EDGES, SQFT_EDGES[:-1]),
    }
    binned = homes.select("logerror", *[v.alias(k) for k, v in values.items()])
    # A null value is a group of its own, so only grouping() tells which feature a row is about.
    feature = F.coalesce(*[F.when(F.grouping(k) == 0, k) for k in values])
    grouped = binned.groupingSets([[F.col(k)] for k in values], *values)
    return grouped.agg(feature.alias("feature"), *_errors()).select(
        "feature", F.coalesce(*values).alias("value"), "n", "mean_logerror", "mean_abs_logerror")


def fit_on_train(homes: DataFrame, fills: dict[str, Sequence[str]]) -> ImputerModel:
    """Fill values per strategy and column, learned from the train rows only."""
    train = homes.where(F.col("split") == "train")
    found = {}
    for strategy, columns in fills.items():
        found |= fit_imputer(train, strategy, columns).fills
    return ImputerModel(found)


def _split_homes(spark: SparkSession, tables_dir: str, columns: Sequence[str], seed: int) -> DataFrame:
    """Homes with a ``split`` in exact 56/24/20 sizes; NaN is read as null."""
    homes = acquired_homes(spark, tables_dir, columns)
    homes = homes.withColumns({c: value_or_null(column(c), field(homes, c).dataType) for c in columns})
    return stage(split_three_way(stage(homes), key=["parcelid"], seed=seed))


def training_homes(spark: SparkSession, tables_dir: str, seed: int = 123) -> DataFrame:
    """Homes split into train, validate and test, with missing attributes filled.

    Fills are learned after the split and from train homes alone: the most frequent
    value for counts and regions, the exact median for areas and amounts. So nothing
    about the homes held out reaches a model through them.
    """
    columns = [*MODE_FILL, *MEDIAN_FILL]
    homes = _split_homes(spark, tables_dir, columns, seed)
    filled = fit_on_train(homes, {"most_frequent": MODE_FILL, "median": MEDIAN_FILL}).transform(homes)
    return filled.select("parcelid", "split", "logerror", *columns)


def training_home_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The filled homes as one table for each split."""
    homes = training_homes(spark, tables_dir)
    return {name: homes.where(F.col("split") == name) for name in SPLITS}


SEGMENT_FEATURES = ("latitude", "longitude", "age")
# Segments are done when their centres move by less than a ten-thousandth of a deviation.
STILL = 1e-8


def _segments(spark: SparkSession, tables_dir: str, k: int, seed: int):
    """Homes with ``cluster`` (null without an age), and the scaler of the features."""
    homes = acquired_homes(spark, tables_dir, ["latitude", "longitude", "yearbuilt"], placeholders=False)
    homes = stage(homes.withColumn("age", age(num("yearbuilt"))).drop("yearbuilt"))
    aged = homes.where("age is not null")
    scaler = fit_standard(aged, SEGMENT_FEATURES)
    scaled = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    # Centres are ordered by their scaled coordinates, which is the order of the members' means.
    model = kmeans.fit_kmeans(scaler.transform(aged, suffix="_scaled"), scaled, k, seed=seed, still=STILL)
    cluster = F.when(F.col("age").isNotNull(), model.cluster_expr())
    return scaler.transform(homes, suffix="_scaled").withColumn("cluster", cluster).drop(*scaled), scaler


def _segment_report(homes: DataFrame) -> DataFrame:
    return homes.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES], *_errors()).select(
        "cluster", "n", *SEGMENT_FEATURES, "mean_logerror", "mean_abs_logerror")


def segment_homes(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Homes clustered by place and age, with the mean errors of each segment's estimates.

    Homes without a build year form a last row without a cluster.
    """
    return _segment_report(_segments(spark, tables_dir, k, seed)[0])


def segment_home_tables(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> dict[str, DataFrame]:
    """The segments, every home with the name of its segment, and the fitted scaler."""
    homes, scaler = _segments(spark, tables_dir, k, seed)
    return {
        "segments": _segment_report(homes),
        "homes": homes.withColumn("cluster", label_with_prefix(F.col("cluster"), "cluster_")),
        "scaler": spark.createDataFrame(scaler.as_rows(), "column_name string, mean double, deviation double"),
    }


ERROR_INPUTS = ("yearbuilt", "lotsizesquarefeet", "taxamount", "taxvaluedollarcnt", "calculatedfinishedsquarefeet",
                "bathroomcnt", "bedroomcnt")


def _error_model(spark: SparkSession, tables_dir: str, seed: int):
    """Homes with ``predicted`` and ``baseline``, the linear model, and all fill values."""
    homes = _split_homes(spark, tables_dir, ERROR_INPUTS, seed)
    inputs = fit_on_train(homes, {"most_frequent": ["yearbuilt"], "median": ["lotsizesquarefeet", "taxamount", "taxvaluedollarcnt"]})
    features = {
        "age": age(F.col("yearbuilt")),
        "acres": acres(F.col("lotsizesquarefeet")),
        "tax_share": safe_divide(F.col("taxamount"), F.col("taxvaluedollarcnt")),
        "sqft": F.col("calculatedfinishedsquarefeet"),
        "bath_bed_ratio": safe_divide(F.col("bathroomcnt"), F.col("bedroomcnt")),
    }
    homes = inputs.transform(homes).select("parcelid", "split", "logerror", *[v.alias(k) for k, v in features.items()])
    # A feature that no train home has tells nothing; it is 0 everywhere.
    fills = {c: 0.0 if v is None else v for c, v in fit_on_train(homes, {"median": list(features)}).fills.items()}
    homes = ImputerModel(fills).transform(homes)
    model = fit_linear(homes.where(F.col("split") == "train"), list(features), "logerror")
    return homes.withColumns({"predicted": model.predict(), "baseline": F.lit(model.mean)}), model, inputs.fills | fills


def predict_estimate_error(spark: SparkSession, tables_dir: str, seed: int = 123) -> DataFrame:
    """The estimate error that a linear model expects of every home, beside the plain mean.

    The model, the fill values and the mean come from train homes only, so the homes
    in validate and test show whether the model is of use.
    """
    return _error_model(spark, tables_dir, seed)[0].select("parcelid", "split", "logerror", "predicted", "baseline")


def predict_estimate_error_tables(spark: SparkSession, tables_dir: str, seed: int = 123) -> dict[str, DataFrame]:
    """The predictions, their root mean squared error per split, and the fitted numbers."""
    homes, model, fills = _error_model(spark, tables_dir, seed)
    error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("logerror")) ** 2)).alias(c)
    fitted = [("intercept", "", model.intercept), *(("coefficient", f, b) for f, b in zip(model.features, model.coefficients)),
              *(("fill", c, v) for c, v in fills.items())]
    return {
        "homes": homes.select("parcelid", "split", "logerror", "predicted", "baseline"),
        "errors": homes.groupBy("split").agg(F.count("*").alias("n"), error("predicted"), error("baseline")),
        "model": spark.createDataFrame(fitted, "kind string, column_name string, value double"),
    }


def nearest_homes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every home's nearest other homes, and how far their price estimates missed."""
    homes = stage(acquired_homes(spark, tables_dir, ["latitude", "longitude"], placeholders=False))
    # The records hold millionths of a degree.
    degrees = homes.select(F.col("parcelid").alias("id"), *[(F.col(c) / 1e6).alias(c) for c in ("latitude", "longitude")], "logerror")
    return nearest(degrees, k).withColumnRenamed("id", "parcelid")
